"""Rating jobs: counts, averages, labelled and ranked titles, and rating statistics.

Every job is a function of typed DataFrames. Ratings are always reduced to
per-movie partial results (sum, count) before they meet the catalogue, so
the join moves one row per movie instead of one per rating, and the hot
movie's rows are combined map-side before any shuffle.

Each ``*_SQL`` constant states the same result as SQL over the views
``ratings`` and ``movies``; the tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions.columns import (
    cut_title,
    movie_year_key,
    rating_year_text,
    round_half_up,
    title_with_year,
    valid_iso_date,
    year_title_label,
)
from reelgraph.operators.relational import (
    group_collect_sorted,
    least_row_per_key,
    top_k,
    top_k_per_group,
    unmatched_keys,
)


def one_movie_row_per_id(movies: DataFrame, with_copies: bool = False) -> DataFrame:
    """The catalogue with one row per id: the least by year (null first), then
    by title (code point order, null last)."""
    return least_row_per_key(
        movies.select("movie_id", "year", "title"),
        "movie_id",
        ["year", "title"],
        nulls_last=["title"],
        count_as="copies" if with_copies else None,
    )


def rating_sums(ratings: DataFrame) -> DataFrame:
    """Per movie: ``rating_sum`` and ``rated`` over non-null ratings, ``rows`` over all rows."""
    return ratings.groupBy("movie_id").agg(
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
        F.count(F.lit(1)).alias("rows"),
    )


# --- review_counts -----------------------------------------------------------

def review_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie id; a row counts when it has a rating date."""
    return (
        ratings.where(F.col("rating_date").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


REVIEW_COUNTS_SQL = """
SELECT movie_id, count(*) AS review_count
FROM ratings WHERE rating_date IS NOT NULL
GROUP BY movie_id
"""


# --- yearly_avg_ratings ------------------------------------------------------

def yearly_avg_ratings(ratings: DataFrame, digits: int = 7) -> DataFrame:
    """Mean rating per ``movie-YYYY`` key (year = first four characters of the
    stored date), rounded half up."""
    keyed = ratings.where(F.col("rating_date").isNotNull() & F.col("rating").isNotNull()).select(
        movie_year_key("movie_id", rating_year_text("rating_date")).alias("movie_year"), "rating"
    )
    return keyed.groupBy("movie_year").agg(round_half_up(F.avg("rating"), digits).alias("avg_rating"))


YEARLY_AVG_RATINGS_SQL = """
SELECT CAST(movie_id AS VARCHAR) || '-' || substring(rating_date, 1, 4) AS movie_year,
       floor(avg(rating) * 1e7 + 0.5) / 1e7 AS avg_rating
FROM ratings
WHERE rating_date IS NOT NULL AND rating IS NOT NULL
GROUP BY 1
"""


# --- titled_avg_ratings ------------------------------------------------------

def titled_avg_ratings(
    ratings: DataFrame, movies: DataFrame, on_orphan: str = "error", full_titles: bool = False
) -> DataFrame:
    """Mean rating per movie id, rounded to seven decimals, labelled
    ``year: title`` from one catalogue row per id (``NULL`` for a missing year,
    title cut at its first comma unless ``full_titles``).

    ``on_orphan='error'`` fails naming a rated id missing from the catalogue;
    ``'drop'`` ignores its ratings.
    """
    if on_orphan not in ("error", "drop"):
        raise ValueError("on_orphan must be 'error' or 'drop'")
    sums = rating_sums(ratings)
    one = one_movie_row_per_id(movies).withColumn("__matched", F.lit(True))
    joined = sums.join(one, "movie_id", "left")
    if on_orphan == "error":
        failure = F.raise_error(
            F.concat(F.lit("rated movie_id has no catalogue row: "), F.col("movie_id").cast("string"))
        )
        joined = joined.where(F.coalesce(F.col("__matched"), failure.cast("boolean")))
    else:
        joined = joined.where(F.col("__matched"))
    title = F.col("title") if full_titles else cut_title("title")
    return joined.where(F.col("rated") > 0).select(
        "movie_id",
        year_title_label("year", title, missing="NULL").alias("label"),
        round_half_up(F.col("rating_sum") / F.col("rated"), 7).alias("avg_rating"),
    )


TITLED_AVG_RATINGS_SQL = """
WITH one AS (
  SELECT movie_id, year, title FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY year ASC NULLS FIRST, title ASC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1)
SELECT r.movie_id,
       coalesce(CAST(one.year AS VARCHAR), 'NULL') || ': ' || split_part(one.title, ',', 1) AS label,
       floor(avg(r.rating) * 1e7 + 0.5) / 1e7 AS avg_rating
FROM ratings r JOIN one USING (movie_id)
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, one.year, one.title
"""


# --- ranked_movies -----------------------------------------------------------

def ranked_movies_with_sums(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``ranked_movies`` rows with the exact ``rating_sum`` and ``rated`` kept
    for exact text rendering."""
    sums = rating_sums(ratings).where(F.col("rated") > 0)
    return sums.join(movies.select("movie_id", "year", "title"), "movie_id", "inner").select(
        "movie_id",
        year_title_label("year", "title", missing="0").alias("label"),
        (F.col("rating_sum") / F.col("rated")).alias("avg_rating"),
        "rating_sum",
        "rated",
    )


def ranked_order() -> list:
    """Best mean first, then movie id, then label."""
    return [F.col("avg_rating").desc(), F.col("movie_id").asc(), F.col("label").asc()]


def ranked_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rated movie joined to each of its catalogue rows, best mean first."""
    return ranked_movies_with_sums(ratings, movies).select("movie_id", "label", "avg_rating").orderBy(*ranked_order())


RANKED_MOVIES_SQL = """
WITH a AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings
           WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT a.movie_id, coalesce(CAST(m.year AS VARCHAR), '0') || ': ' || m.title AS label, a.avg_rating
FROM a JOIN movies m USING (movie_id)
ORDER BY avg_rating DESC, movie_id ASC, label ASC NULLS FIRST
"""


# --- title_avg_ratings -------------------------------------------------------

def title_avg_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per (release year, title cut at its first comma), pooling the
    rating rows of every catalogue row with that pair. The label is null when
    the year is."""
    sums = rating_sums(ratings)
    joined = movies.select("movie_id", "year", cut_title("title").alias("title")).join(sums, "movie_id", "inner")
    grouped = joined.groupBy("year", "title").agg(
        F.sum("rating_sum").alias("s"), F.sum("rated").alias("c")
    )
    return grouped.select(
        "year",
        "title",
        year_title_label("year", "title", missing=None).alias("label"),
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("avg_rating"),
    )


TITLE_AVG_RATINGS_SQL = """
WITH r AS (SELECT movie_id, sum(rating) AS s, count(rating) AS c FROM ratings GROUP BY movie_id),
j AS (SELECT m.year, split_part(m.title, ',', 1) AS cut, r.s, r.c FROM movies m JOIN r USING (movie_id))
SELECT year, cut AS title, CAST(year AS VARCHAR) || ': ' || cut AS label,
       CASE WHEN sum(c) > 0 THEN sum(s) / sum(c) END AS avg_rating
FROM j GROUP BY year, cut
"""


# --- top_titles ----------------------------------------------------------------

def top_title_groups(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """All (year, title) groups with a positive mean, where an unrated catalogue
    row counts as one zero rating and a null rating as zero. Keeps the exact
    group ``total`` and ``n``."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.sum(F.coalesce(F.col("rating"), F.lit(0))).alias("total"), F.count(F.lit(1)).alias("n")
    )
    joined = movies.select("movie_id", F.coalesce(F.col("year"), F.lit(0)).alias("year"), "title").join(
        per_movie, "movie_id", "left"
    )
    groups = joined.groupBy("year", "title").agg(
        F.sum(F.coalesce(F.col("total"), F.lit(0))).alias("total"),
        F.sum(F.coalesce(F.col("n"), F.lit(1))).alias("n"),
    )
    return groups.withColumn("avg_rating", F.col("total") / F.col("n")).where(F.col("avg_rating") > 0)


def top_titles_order() -> list:
    """Best mean first, then year, then stored title by code point."""
    return [F.col("avg_rating").desc(), F.col("year").asc(), F.col("title").asc_nulls_first()]


def top_titles_with_sums(ratings: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    best = top_k(top_title_groups(ratings, movies), top_titles_order(), k)
    return best.select(
        "year", title_with_year("title", "year").alias("title"), "avg_rating", "total", "n",
        F.col("title").alias("stored_title"),
    )


def top_titles(ratings: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best (year, title) groups by mean rating; output title is
    ``title year``."""
    return top_titles_with_sums(ratings, movies, k).orderBy(
        F.col("avg_rating").desc(), F.col("year").asc(), F.col("stored_title").asc_nulls_first()
    ).select("year", "title", "avg_rating")


TOP_TITLES_SQL = """
WITH r AS (SELECT movie_id, sum(coalesce(rating, 0)) AS s, count(*) AS n FROM ratings GROUP BY movie_id),
g AS (SELECT coalesce(m.year, 0) AS year, m.title AS stored,
             sum(coalesce(r.s, 0)) AS s, sum(coalesce(r.n, 1)) AS n
      FROM movies m LEFT JOIN r USING (movie_id) GROUP BY 1, 2)
SELECT year, concat_ws(' ', stored, CAST(year AS VARCHAR)) AS title, s / n AS avg_rating
FROM g WHERE s / n > 0
ORDER BY avg_rating DESC, year ASC, stored ASC NULLS FIRST
LIMIT 100
"""


# --- unmatched_movie_ids -------------------------------------------------------

def unmatched_movie_ids(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated ids missing from the catalogue (``missing_side='movies'``) and
    catalogue ids never rated (``'ratings'``), with the id's rating rows."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_rows"))
    sides = unmatched_keys(counts, movies.select("movie_id"), "movie_id", "ratings", "movies")
    return sides.join(counts, "movie_id", "left").select(
        "movie_id", "missing_side", F.coalesce(F.col("rating_rows"), F.lit(0)).alias("rating_rows")
    )


UNMATCHED_MOVIE_IDS_SQL = """
WITH r AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
m AS (SELECT DISTINCT movie_id FROM movies)
SELECT r.movie_id, 'movies' AS missing_side, r.n AS rating_rows FROM r ANTI JOIN m USING (movie_id)
UNION ALL
SELECT m.movie_id, 'ratings' AS missing_side, 0 AS rating_rows FROM m ANTI JOIN r USING (movie_id)
"""


# --- movie_rating_lists --------------------------------------------------------

def movie_rating_lists(ratings: DataFrame) -> DataFrame:
    """Each movie's non-null ratings as one ascending array, repeats kept."""
    return group_collect_sorted(ratings, "movie_id", "rating", "ratings")


MOVIE_RATING_LISTS_SQL = """
SELECT movie_id, list(rating ORDER BY rating) AS ratings
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


# --- statistics ------------------------------------------------------------------

def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rows, distinct raters, rated rows and mean/min/max/sample
    standard deviation of the non-null ratings."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("raters"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS rows, count(DISTINCT user_id) AS raters, count(rating) AS rated,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       stddev_samp(rating) AS stddev_rating
FROM ratings GROUP BY movie_id
"""


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per rater: rows, distinct movies, mean rating and first/last valid rating day."""
    day = valid_iso_date("rating_date")
    return (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("movie_id").alias("movies"),
            F.avg("rating").alias("avg_rating"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )


VALID_DATE_SQL = "CASE WHEN regexp_full_match(rating_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rating_date, '%Y-%m-%d')::DATE END"

USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS rows, count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating,
       min({VALID_DATE_SQL}) AS first_day, max({VALID_DATE_SQL}) AS last_day
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def with_valid_day(ratings: DataFrame) -> DataFrame:
    """Ratings whose date is a valid YYYY-MM-DD calendar date, with it as ``day``."""
    return ratings.withColumn("day", valid_iso_date("rating_date")).where(F.col("day").isNotNull())


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Rows, mean rating, distinct raters and distinct movies per calendar year of the rating."""
    return (
        with_valid_day(ratings)
        .groupBy(F.year("day").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("user_id").alias("raters"),
            F.count_distinct("movie_id").alias("movies"),
        )
    )


RATINGS_BY_YEAR_SQL = f"""
WITH d AS (SELECT *, {VALID_DATE_SQL} AS day FROM ratings)
SELECT CAST(year(day) AS INTEGER) AS year, count(*) AS rows, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS raters, count(DISTINCT movie_id) AS movies
FROM d WHERE day IS NOT NULL GROUP BY 1
"""


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows and mean rating per month, with the cumulative row count.

    The running sum is over the month table (a few rows per year), which is
    small by construction, so its single-partition window is bounded.
    """
    months = (
        with_valid_day(ratings)
        .groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("rating").alias("avg_rating"))
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("cumulative_rows", F.sum("rows").over(w))


MONTHLY_RATING_COUNTS_SQL = f"""
WITH d AS (SELECT *, {VALID_DATE_SQL} AS day FROM ratings),
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS rows, avg(rating) AS avg_rating
      FROM d WHERE day IS NOT NULL GROUP BY 1)
SELECT month, rows, avg_rating, CAST(sum(rows) OVER (ORDER BY month) AS BIGINT) AS cumulative_rows FROM m
"""


def movie_star_histogram(ratings: DataFrame) -> DataFrame:
    """Ratings of each star value per movie, with its share of the movie's rated rows."""
    counts = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id", "rating").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("movie_id")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


MOVIE_STAR_HISTOGRAM_SQL = """
WITH c AS (SELECT movie_id, rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, rating, n, n / sum(n) OVER (PARTITION BY movie_id) AS share FROM c
"""


def decade_avg_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating by release decade, from one catalogue row per movie id."""
    one = one_movie_row_per_id(movies).select(
        "movie_id", (F.col("year") - F.pmod(F.col("year"), F.lit(10))).alias("decade")
    )
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("rating").alias("s"), F.count("rating").alias("c")
    )
    return (
        per_movie.join(one, "movie_id", "inner")
        .groupBy("decade")
        .agg(
            F.sum("rows").alias("rows"),
            F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("avg_rating"),
            F.count(F.lit(1)).alias("movies"),
        )
    )


ONE_MOVIE_SQL = """
  SELECT movie_id, year, title FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY year ASC NULLS FIRST, title ASC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1"""

DECADE_AVG_RATINGS_SQL = f"""
WITH one AS ({ONE_MOVIE_SQL})
SELECT one.year - (one.year % 10) AS decade, count(*) AS rows, avg(r.rating) AS avg_rating,
       count(DISTINCT r.movie_id) AS movies
FROM ratings r JOIN one USING (movie_id) GROUP BY 1
"""


def yearly_top_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies of each rating year, ties by movie id."""
    per = (
        with_valid_day(ratings)
        .groupBy(F.year("day").alias("year"), "movie_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("rating").alias("avg_rating"))
    )
    ranked = top_k_per_group(per, "year", [F.col("rows").desc(), F.col("movie_id").asc()], k)
    return ranked.select("year", "position", "movie_id", "rows", "avg_rating")


YEARLY_TOP_MOVIES_SQL = f"""
WITH d AS (SELECT *, {VALID_DATE_SQL} AS day FROM ratings),
p AS (SELECT CAST(year(day) AS INTEGER) AS year, movie_id, count(*) AS rows, avg(rating) AS avg_rating
      FROM d WHERE day IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY rows DESC, movie_id) AS INTEGER) AS position FROM p)
SELECT year, position, movie_id, rows, avg_rating FROM r WHERE position <= 10
"""


def most_active_raters(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` raters with the most rating rows, ties by user id."""
    per = (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("movie_id").alias("movies"))
    )
    best = top_k(per, [F.col("rows").desc(), F.col("user_id").asc()], k)
    w = Window.orderBy(F.col("rows").desc(), F.col("user_id").asc())
    return best.select(F.row_number().over(w).alias("position"), "user_id", "rows", "movies")


MOST_ACTIVE_RATERS_SQL = """
WITH p AS (SELECT user_id, count(*) AS rows, count(DISTINCT movie_id) AS movies
           FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id) AS INTEGER) AS position, user_id, rows, movies
FROM p ORDER BY rows DESC, user_id LIMIT 100
"""


def cumulative_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Per movie and day: that day's rows and the running count and mean up to it.

    Rows are first reduced to one per (movie, day) with the day's sum, so the
    window runs over at most one row per day for each movie (a few thousand
    even for the hottest movie) instead of over its raw ratings.
    """
    daily = (
        with_valid_day(ratings.where(F.col("rating").isNotNull()))
        .groupBy("movie_id", "day")
        .agg(F.count(F.lit(1)).alias("day_rows"), F.sum("rating").alias("day_sum"))
    )
    w = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "movie_id",
        "day",
        "day_rows",
        F.sum("day_rows").over(w).alias("running_rows"),
        (F.sum("day_sum").over(w) / F.sum("day_rows").over(w)).alias("running_avg"),
    )


CUMULATIVE_MOVIE_RATINGS_SQL = f"""
WITH d AS (SELECT movie_id, {VALID_DATE_SQL} AS day, rating FROM ratings WHERE rating IS NOT NULL),
p AS (SELECT movie_id, day, count(*) AS day_rows, sum(rating) AS day_sum FROM d WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, day, day_rows,
       CAST(sum(day_rows) OVER w AS BIGINT) AS running_rows,
       sum(day_sum) OVER w / sum(day_rows) OVER w AS running_avg
FROM p WINDOW w AS (PARTITION BY movie_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def movie_rank_in_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank each rated catalogue movie within its release year by mean rating
    (ties share a rank)."""
    sums = rating_sums(ratings).where(F.col("rated") > 0)
    one = one_movie_row_per_id(movies).select("movie_id", "year")
    joined = sums.join(one, "movie_id", "inner").select(
        "movie_id", "year", (F.col("rating_sum") / F.col("rated")).alias("avg_rating"), "rated"
    )
    w = Window.partitionBy("year").orderBy(F.col("avg_rating").desc())
    return joined.withColumn("year_rank", F.rank().over(w))


MOVIE_RANK_IN_RELEASE_YEAR_SQL = f"""
WITH one AS ({ONE_MOVIE_SQL}),
a AS (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS rated FROM ratings
      WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT a.movie_id, one.year, a.avg_rating, a.rated,
       CAST(rank() OVER (PARTITION BY one.year ORDER BY a.avg_rating DESC) AS INTEGER) AS year_rank
FROM a JOIN one USING (movie_id)
"""

