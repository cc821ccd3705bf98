"""Raw delimited text: reading delivered files and parsing their lines.

Deliveries are comma-separated text with no quoting and no header handling.
Reading keeps each line's file and 1-based line number; parsing marks every
bad line with a reason instead of failing the whole job, and a ``malformed``
mode decides whether bad lines fail the load, are dropped or are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.functions.columns import field, parse_double, parse_int, parse_long, split_fields, strip_cr

RATING_FIELDS = "movie_id BIGINT, user_id BIGINT, rating DOUBLE, rating_date STRING"


def read_lines(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Scan text files into ``(path, line_no, line)``, one row per line.

    Files are split and read in parallel as usual. Line numbers are rebuilt
    without reading any file in one piece: each split's rows are numbered by
    their position in the split, and the line counts of the earlier splits of
    the same file (one small row per split) are added. ``path`` is the file
    path, relative to ``root`` when given.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    blocks = raw.groupBy("path", "block").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("lines").over(w), F.lit(0)))
    numbered = raw.join(blocks, ["path", "block"]).select(
        "path", (F.col("row_id") - F.col("first_row") + F.col("before") + 1).alias("line_no"), "line"
    )
    if root:
        prefix = root.rstrip("/") + "/"
        numbered = numbered.withColumn(
            "path",
            F.when(
                F.col("path").contains(prefix),
                F.substring_index(F.col("path"), prefix, -1),
            ).otherwise(F.col("path")),
        )
    return numbered


def _mode_filter(df: DataFrame, malformed: str, fail_on: list[str], drop: list[str]) -> DataFrame:
    if malformed not in ("fail", "drop_short", "null"):
        raise ValueError("malformed must be 'fail', 'drop_short' or 'null'")
    if drop:
        df = df.where(F.col("error").isNull() | ~F.col("error").isin(drop))
    if fail_on:
        bad = F.col("error").isNotNull() & F.col("error").isin(fail_on)
        failure = F.raise_error(
            F.concat(F.lit("bad line "), F.col("path"), F.lit(":"), F.col("line_no").cast("string"),
                     F.lit(" ("), F.col("error"), F.lit(")"))
        )
        df = df.where(F.when(bad, failure.cast("boolean")).otherwise(F.lit(True)))
    return df


def parse_rating_lines(lines: DataFrame, malformed: str = "fail") -> DataFrame:
    """Parse ``movie,user,rating,YYYY-MM-DD`` lines into typed ratings with an ``error``.

    One trailing carriage return is removed, trailing empty fields are
    dropped and fields after the fourth are ignored. ``error`` is ``'short'``
    (fewer than four fields), ``'bad_number'`` (ids not integers or the
    rating not a decimal number; spaces around them are allowed) or null.
    ``malformed='fail'`` fails on any bad line, ``'drop_short'`` drops short
    lines and fails on the others, ``'null'`` keeps every line.
    """
    f = split_fields(strip_cr("line"))
    parsed = lines.select(
        "path", "line_no", F.col("line"), f.alias("__f")
    ).select(
        "path",
        "line_no",
        "line",
        parse_long(field(F.col("__f"), 0)).alias("movie_id"),
        parse_long(field(F.col("__f"), 1)).alias("user_id"),
        parse_double(field(F.col("__f"), 2)).alias("rating"),
        F.trim(field(F.col("__f"), 3)).alias("rating_date"),
        F.size("__f").alias("__n"),
    )
    error = (
        F.when(F.col("__n") < 4, F.lit("short"))
        .when(
            F.col("movie_id").isNull() | F.col("user_id").isNull() | F.col("rating").isNull(),
            F.lit("bad_number"),
        )
    )
    parsed = parsed.withColumn("error", error).drop("__n")
    if malformed == "fail":
        parsed = _mode_filter(parsed, malformed, ["short", "bad_number"], [])
    elif malformed == "drop_short":
        parsed = _mode_filter(parsed, malformed, ["bad_number"], ["short"])
    else:
        _mode_filter(parsed, malformed, [], [])
    return parsed.select("path", "line_no", "movie_id", "user_id", "rating", "rating_date", "error", "line")


def load_ratings(lines: DataFrame, malformed: str = "fail") -> DataFrame:
    """``(path, line_no, movie_id, user_id, rating, rating_date, error)`` for every line."""
    return parse_rating_lines(lines, malformed).drop("line")


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``movie,year,title`` lines; the title is everything after the second
    comma, unchanged. ``error`` is ``'short'``, ``'bad_id'``, ``'bad_year'``
    (neither the text ``NULL`` nor an integer) or null; ``NULL`` gives a null year."""
    parts = split_fields(strip_cr("line"), limit=3)
    p = lines.select("path", "line_no", "line", parts.alias("__f"))
    year_text = field(F.col("__f"), 1)
    year_ok = (year_text == F.lit("NULL")) | parse_int(year_text).isNotNull()
    return p.select(
        "path",
        "line_no",
        parse_long(field(F.col("__f"), 0)).alias("movie_id"),
        F.when(year_text != F.lit("NULL"), parse_int(year_text)).alias("year"),
        field(F.col("__f"), 2).alias("title"),
        F.when(F.size("__f") < 3, F.lit("short"))
        .when(parse_long(field(F.col("__f"), 0)).isNull(), F.lit("bad_id"))
        .when(~F.coalesce(year_ok, F.lit(False)), F.lit("bad_year"))
        .alias("error"),
        "line",
    )


def load_movies(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(path, line_no, movie_id, year, title, error)``; ``strict`` fails on any bad line."""
    out = parse_movie_lines(lines)
    if strict:
        out = _mode_filter(out, "fail", ["short", "bad_id", "bad_year"], [])
    return out.drop("line")


def parse_follow_lines(lines: DataFrame) -> DataFrame:
    """Parse ``id,follower`` lines into ``user_id`` (followed) and ``follower_id``.

    ``error`` is ``'short'`` when one of the first two fields is missing or empty,
    ``'bad_number'`` when either of the first two fields is not an integer
    after trimming spaces, else null. Fields after the second are ignored.
    """
    f = F.split(strip_cr("line"), ",")
    p = lines.select("path", "line_no", "line", f.alias("__f"))
    non_empty = F.size(F.filter(F.slice("__f", 1, 2), lambda x: x != F.lit("")))
    uid = parse_long(field(F.col("__f"), 0))
    fid = parse_long(field(F.col("__f"), 1))
    return p.select(
        "path",
        "line_no",
        uid.alias("user_id"),
        fid.alias("follower_id"),
        F.when(non_empty < 2, F.lit("short")).when(uid.isNull() | fid.isNull(), F.lit("bad_number")).alias("error"),
        "line",
    )


def load_follows(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(path, line_no, user_id, follower_id, error)``; ``strict`` fails on any bad line."""
    out = parse_follow_lines(lines)
    if strict:
        out = _mode_filter(out, "fail", ["short", "bad_number"], [])
    return out.drop("line")


def read_delimited(lines: DataFrame, schema: str = RATING_FIELDS, sep: str = ",") -> DataFrame:
    """Lenient positional load by a declared schema.

    Field ``i`` fills column ``i``; numeric columns are parsed after trimming
    and become null when empty, missing or unparsable; string columns keep
    the field unchanged. Extra fields are dropped and a line that is empty
    after removing one trailing carriage return gives no row.
    """
    text = strip_cr("line")
    p = lines.where(text != F.lit("")).select("path", "line_no", F.split(text, _regex_quote(sep)).alias("__f"))
    cols: list[Column] = []
    for i, part in enumerate(schema.split(",")):
        name, typ = part.split()
        raw = field(F.col("__f"), i)
        t = typ.lower()
        if t in ("bigint", "long"):
            c = parse_long(raw)
        elif t in ("int", "integer"):
            c = parse_int(raw)
        elif t in ("double", "float"):
            c = parse_double(raw).cast(t)
        else:
            c = raw.cast(t)
        cols.append(c.alias(name))
    return p.select("path", "line_no", *cols)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def split_valid_and_quarantine(parsed: DataFrame, typed_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Valid rows (``error`` null) as a typed table, and bad lines as
    ``(path, line_no, line, reason)``."""
    valid = parsed.where(F.col("error").isNull()).select(*typed_cols)
    bad = parsed.where(F.col("error").isNotNull()).select("path", "line_no", "line", F.col("error").alias("reason"))
    return valid, bad


# --- the same parsing stated as SQL over the views of delivered lines -----------------

_INT_RE = "'[+-]?[0-9]+'"
_DEC_RE = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _num_sql(field: str, typ: str, pattern: str = _INT_RE) -> str:
    return f"CASE WHEN regexp_full_match(trim({field}), {pattern}) THEN TRY_CAST(trim({field}) AS {typ}) END"


LOAD_RATINGS_SQL = f"""
WITH f AS (SELECT path, line_no,
                  string_split(regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', ''), ',') AS a
           FROM rating_lines),
p AS (SELECT path, line_no, len(a) AS n,
             {_num_sql("a[1]", "BIGINT")} AS movie_id, {_num_sql("a[2]", "BIGINT")} AS user_id,
             {_num_sql("a[3]", "DOUBLE", _DEC_RE)} AS rating, trim(a[4]) AS rating_date FROM f)
SELECT path, line_no, movie_id, user_id, rating, rating_date,
       CASE WHEN n < 4 THEN 'short'
            WHEN movie_id IS NULL OR user_id IS NULL OR rating IS NULL THEN 'bad_number' END AS error
FROM p
"""

LOAD_DELIMITED_RATINGS_SQL = f"""
WITH l AS (SELECT path, line_no, regexp_replace(line, '\\r$', '') AS t FROM rating_lines),
f AS (SELECT path, line_no, string_split(t, ',') AS a FROM l WHERE t <> '')
SELECT path, line_no, {_num_sql("a[1]", "BIGINT")} AS movie_id, {_num_sql("a[2]", "BIGINT")} AS user_id,
       {_num_sql("a[3]", "DOUBLE", _DEC_RE)} AS rating, a[4] AS rating_date
FROM f
"""

LOAD_FOLLOWS_SQL = f"""
WITH f AS (SELECT path, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS a FROM follow_lines),
p AS (SELECT path, line_no, len(list_filter(a[1:2], lambda x: x <> '')) AS n,
             {_num_sql("a[1]", "BIGINT")} AS user_id, {_num_sql("a[2]", "BIGINT")} AS follower_id FROM f)
SELECT path, line_no, user_id, follower_id,
       CASE WHEN n < 2 THEN 'short' WHEN user_id IS NULL OR follower_id IS NULL THEN 'bad_number' END AS error
FROM p
"""

LOAD_MOVIES_SQL = f"""
WITH l AS (SELECT path, line_no, regexp_replace(line, '\\r$', '') AS t FROM movie_lines),
p AS (SELECT path, line_no, len(string_split(t, ',')) AS parts, split_part(t, ',', 1) AS f1,
             CASE WHEN len(string_split(t, ',')) >= 2 THEN split_part(t, ',', 2) END AS f2,
             CASE WHEN len(string_split(t, ',')) >= 3 THEN regexp_extract(t, '^[^,]*,[^,]*,(.*)$', 1) END AS title
      FROM l),
q AS (SELECT *, {_num_sql("f1", "BIGINT")} AS movie_id, {_num_sql("f2", "INTEGER")} AS y FROM p)
SELECT path, line_no, movie_id, CASE WHEN f2 <> 'NULL' THEN y END AS year, title,
       CASE WHEN parts < 3 THEN 'short' WHEN movie_id IS NULL THEN 'bad_id'
            WHEN NOT (f2 = 'NULL' OR y IS NOT NULL) THEN 'bad_year' END AS error
FROM q
"""
