"""Column expressions built from Spark's own functions, with no Python UDFs."""

from reelgraph.functions.columns import (
    cut_title,
    damped_score,
    delay_days,
    exact_mean_text,
    field,
    movie_year_key,
    parse_double,
    parse_int,
    parse_long,
    rating_year_text,
    round_half_up,
    shortest_decimal_text,
    split_fields,
    strip_cr,
    title_with_year,
    tsv_line,
    utc_midnight,
    utc_midnight_micros,
    utc_timestamp_text,
    valid_iso_date,
    year_title_label,
)

__all__ = [
    "cut_title",
    "damped_score",
    "delay_days",
    "exact_mean_text",
    "field",
    "movie_year_key",
    "parse_double",
    "parse_int",
    "parse_long",
    "rating_year_text",
    "round_half_up",
    "shortest_decimal_text",
    "split_fields",
    "strip_cr",
    "title_with_year",
    "tsv_line",
    "utc_midnight",
    "utc_midnight_micros",
    "utc_timestamp_text",
    "valid_iso_date",
    "year_title_label",
]
