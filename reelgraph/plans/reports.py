"""Text reports: the printed and written line layouts of the rating and graph jobs.

Each report is a DataFrame ``(position, line)``; ``position`` is the 1-based
place of the line in the report order. Numbers are rendered from exact
integers where the value is a ratio of integers, so ties such as 25/8 print
as ``3.13`` on every engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.columns import exact_mean_text, shortest_decimal_text
from reelgraph.plans.ratings import (
    ranked_movies_with_sums,
    ranked_order,
    top_titles_with_sums,
    yearly_avg_ratings,
)
from reelgraph.sources.sinks import report_lines


def ranked_movies_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``mean with two decimals<TAB>year: title`` per ranked movie, best first."""
    rows = ranked_movies_with_sums(ratings, movies)
    line = F.concat(exact_mean_text("rating_sum", "rated", 2), F.lit("\t"), F.col("label"))
    return report_lines(rows, ranked_order(), line)


def top_titles_report(ratings: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """``mean<TAB>year<TAB>title year`` for the best ``k`` title groups."""
    rows = top_titles_with_sums(ratings, movies, k)
    line = F.concat_ws(
        "\t", exact_mean_text("total", "n", 2), F.col("year").cast("string"), F.col("title")
    )
    order = [F.col("avg_rating").desc(), F.col("year").asc(), F.col("stored_title").asc_nulls_first()]
    return report_lines(rows, order, line)


def top_pagerank_report(top: DataFrame) -> DataFrame:
    """``%12d<TAB>%.6f`` lines of the top-ranked users, rank descending, ties by id."""
    line = F.format_string("%12d\t%.6f", F.col("id"), F.col("rank"))
    return report_lines(top, [F.col("rank").desc(), F.col("id").asc()], line)


def distance_histogram_report(histogram: DataFrame) -> DataFrame:
    """``(distance,count)`` lines in ascending distance."""
    line = F.concat(
        F.lit("("), F.col("distance").cast("string"), F.lit(","), F.col("vertex_count").cast("string"), F.lit(")")
    )
    return report_lines(histogram, [F.col("distance").asc()], line)


def yearly_avg_report(ratings: DataFrame) -> DataFrame:
    """``movie-YYYY<TAB>mean`` lines ordered by the key as UTF-8 bytes; the mean
    is written as the shortest text that reads back to the same double."""
    rows = yearly_avg_ratings(ratings)
    scaled = F.round(F.col("avg_rating") * F.lit(1e7)).cast("bigint")
    line = F.concat(F.col("movie_year"), F.lit("\t"), shortest_decimal_text(scaled, 7))
    # Spark compares strings by their UTF-8 bytes, which is the required key order.
    return report_lines(rows, [F.col("movie_year").asc()], line)


# --- the same reports stated as SQL over the views ``ratings``, ``movies`` and ``follows``


def _two_decimals_sql(total: str, n: str) -> str:
    """SQL text of ``total / n`` with two decimals, rounded half up with integers."""
    scaled = f"((200 * ({total}) + ({n})) // (2 * ({n})))"
    return f"CAST({scaled} // 100 AS VARCHAR) || '.' || lpad(CAST({scaled} % 100 AS VARCHAR), 2, '0')"


RANKED_MOVIES_REPORT_SQL = f"""
WITH a AS (SELECT movie_id, CAST(sum(rating) AS BIGINT) AS s, count(rating) AS c FROM ratings GROUP BY movie_id HAVING count(rating) > 0),
j AS (SELECT a.movie_id, coalesce(CAST(m.year AS VARCHAR), '0') || ': ' || m.title AS label, a.s / a.c AS avg_rating, a.s, a.c
      FROM a JOIN movies m USING (movie_id))
SELECT row_number() OVER (ORDER BY avg_rating DESC, movie_id, label) AS position,
       {_two_decimals_sql("s", "c")} || chr(9) || label AS line
FROM j
"""

TOP_TITLES_REPORT_SQL = f"""
WITH r AS (SELECT movie_id, sum(coalesce(rating, 0)) AS s, count(*) AS n FROM ratings GROUP BY movie_id),
g AS (SELECT coalesce(m.year, 0) AS year, m.title AS stored,
             CAST(sum(coalesce(r.s, 0)) AS BIGINT) AS s, CAST(sum(coalesce(r.n, 1)) AS BIGINT) AS n
      FROM movies m LEFT JOIN r USING (movie_id) GROUP BY 1, 2),
t AS (SELECT *, s / n AS avg_rating FROM g WHERE s / n > 0 ORDER BY avg_rating DESC, year, stored LIMIT 100)
SELECT row_number() OVER (ORDER BY avg_rating DESC, year, stored) AS position,
       {_two_decimals_sql("s", "n")} || chr(9) || CAST(year AS VARCHAR) || chr(9)
       || concat_ws(' ', stored, CAST(year AS VARCHAR)) AS line
FROM t
"""
