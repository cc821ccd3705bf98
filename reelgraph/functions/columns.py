"""Column expressions shared by the rating and graph jobs.

Every helper returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so it stays inside whole-stage code generation and never
round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A calendar date written exactly as four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column, limit: int | None = None, drop_trailing_empty: bool = True) -> Column:
    """Split a comma-separated line into an array of field strings.

    Without ``limit`` trailing empty fields are dropped, as a plain split of a
    delimited line does. With ``limit`` the last field keeps the rest of the
    line whole, commas included (titles after the second comma).
    """
    c = col(line)
    if limit is not None:
        return F.split(c, ",", limit)
    if drop_trailing_empty:
        c = F.regexp_replace(c, r",+\z", "")
    return F.split(c, ",")


def field(arr: Column, i: int) -> Column:
    """The ``i``-th (0-based) field of an array, or null when it is missing."""
    return F.get(arr, i)


def strip_cr(line: str | Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(col(line), r"\r\z", "")


def parse_long(text: str | Column) -> Column:
    """Integer text (surrounding spaces allowed) as BIGINT, null when not an integer."""
    t = F.trim(col(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def parse_int(text: str | Column) -> Column:
    t = F.trim(col(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def parse_double(text: str | Column) -> Column:
    """Decimal text such as ``4`` or ``3.5`` as DOUBLE, null otherwise."""
    t = F.trim(col(text))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), t.try_cast("double"))


def rating_year_text(date_text: str | Column) -> Column:
    """First four characters of the stored date, or the whole text if shorter."""
    return F.substring(col(date_text), 1, 4)


def movie_year_key(movie_id: str | Column, year_text: str | Column) -> Column:
    """The ``movie-YYYY`` key of the yearly averages."""
    return F.concat(col(movie_id).cast("string"), F.lit("-"), col(year_text))


def valid_iso_date(date_text: str | Column) -> Column:
    """The date when the text is a real calendar date written exactly YYYY-MM-DD, else null."""
    t = col(date_text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def utc_midnight_micros(day: str | Column) -> Column:
    """Microseconds since the epoch of midnight UTC of a DATE (time-zone independent)."""
    return F.unix_date(col(day)).cast("bigint") * F.lit(MICROS_PER_DAY)


def utc_midnight(day: str | Column) -> Column:
    """Midnight UTC of a DATE as a TIMESTAMP instant."""
    return F.timestamp_micros(utc_midnight_micros(day))


def delay_days(received_at: str | Column, day: str | Column) -> Column:
    """Days, as a fraction, from midnight UTC of ``day`` to the ``received_at`` instant."""
    return (F.unix_micros(col(received_at)) - utc_midnight_micros(day)) / F.lit(float(MICROS_PER_DAY))


def year_title_label(year: str | Column, title: str | Column, missing: str | None = "NULL") -> Column:
    """``year: title``.

    ``missing`` is the text written for a null year (``'NULL'`` or ``'0'``);
    ``None`` makes the whole label null when the year is null.
    """
    y = col(year).cast("string")
    if missing is not None:
        y = F.coalesce(y, F.lit(missing))
    return F.concat(y, F.lit(": "), col(title))


def title_with_year(title: str | Column, year: str | Column) -> Column:
    """``title year``, the output title of the top-titles report."""
    return F.concat_ws(" ", col(title), col(year).cast("string"))


def cut_title(title: str | Column) -> Column:
    """Title up to, not including, its first comma; the whole title when it has none."""
    return F.substring_index(col(title), ",", 1)


def round_half_up(x: str | Column, digits: int = 7) -> Column:
    """Round by scaling: ``floor(x * 10^d + 0.5) / 10^d`` (ties go up, not to even)."""
    scale = float(10**digits)
    return F.floor(col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def exact_mean_text(total: str | Column, n: str | Column, digits: int = 2) -> Column:
    """Text of ``total / n`` with ``digits`` decimals, rounded half up from the exact
    fraction, for a ``total`` of at most ten decimals and a positive integer ``n``.

    Decimals avoid the binary representation of the mean, so a tie such as
    25/8 always prints as ``3.13``.
    """
    mean = col(total).cast("decimal(28,10)") / col(n).cast("decimal(12,0)")
    return F.round(mean, digits).cast(f"decimal(28,{digits})").cast("string")


def shortest_decimal_text(scaled: str | Column, digits: int = 7) -> Column:
    """Text of ``scaled / 10^digits`` with trailing zeros removed but at least one
    decimal digit, e.g. 45000000 -> ``4.5`` and 40000000 -> ``4.0``.

    For a value rounded to ``digits`` decimals this equals the shortest decimal
    text that reads back to the same double.
    """
    scale = 10**digits
    s = col(scaled).cast("bigint")
    whole = F.floor(s / F.lit(scale)).cast("string")
    frac = F.regexp_replace(F.lpad((s % F.lit(scale)).cast("string"), digits, "0"), "0+$", "")
    return F.concat(whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))


def damped_score(x: str | Column, damping: float, n: str | Column | float) -> Column:
    """``(1 - a) / n + a * x``, the update of the rank job."""
    nn = n if isinstance(n, Column) else F.lit(float(n))
    return (F.lit(1.0 - damping) / nn) + F.lit(damping) * col(x)


def tsv_line(*cols: str | Column) -> Column:
    """Join columns with tabs; a null becomes an empty field so the line keeps its width."""
    return F.concat_ws("\t", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols])


def utc_timestamp_text(ts: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    rem = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = ((micros - rem) / F.lit(MICROS_PER_DAY)).cast("bigint")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(rem / F.lit(3_600_000_000))),
        F.lit(":"),
        two(F.floor(rem / F.lit(60_000_000)) % 60),
        F.lit(":"),
        two(F.floor(rem / F.lit(1_000_000)) % 60),
        F.lit("."),
        F.lpad((rem % F.lit(1_000_000)).cast("string"), 6, "0"),
    )
