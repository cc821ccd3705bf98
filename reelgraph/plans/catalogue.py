"""Feed hygiene jobs: validation, de-duplication, upserts, quality profiles,
catalogue merges and exports.

Checks that compare whole rows (repeats) first collapse identical rows into
one counted row, so the shuffle carries each distinct row once, and then
expand the counts back to one output row per input row. Joins to the
catalogue use only its distinct ids; adaptive execution broadcasts them
when they are small and splits the hot movie's partition otherwise.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from reelgraph.functions.columns import delay_days, tsv_line, utc_timestamp_text, valid_iso_date
from reelgraph.operators.graph import weakly_connected_components
from reelgraph.operators.relational import latest_row_per_key, lookup_join
from reelgraph.plans.ratings import one_movie_row_per_id
from reelgraph.session import cut_lineage
from reelgraph.sources.sinks import write_table
from reelgraph.sources.tables import RATINGS_COLUMNS
from reelgraph.sources.text import parse_movie_lines

VALID_STARS = (1, 5)


def _movie_ids(movies: DataFrame) -> DataFrame:
    """The distinct ids, shuffled once more so that a join with them can split a hot movie."""
    return movies.select("movie_id").distinct().withColumn("__known", F.lit(True)).hint("rebalance")


def _counted_rows(ratings: DataFrame) -> DataFrame:
    """Identical rating rows collapsed into one row with their number ``__n``."""
    return ratings.groupBy(*RATINGS_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))


def _bad_rating(rating) -> F.Column:
    return rating.isNull() | (rating < VALID_STARS[0]) | (rating > VALID_STARS[1])


# --- validate_ratings -----------------------------------------------------------

def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with ``reason``, the first failed check or null.

    Checks in order: ``null_user``, ``bad_rating`` (null or outside 1..5),
    ``bad_date`` (not a real date written YYYY-MM-DD), ``unknown_movie``,
    ``duplicate`` (all copies of an identical row but one).
    """
    rows = _counted_rows(ratings).join(_movie_ids(movies), "movie_id", "left")
    first = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(_bad_rating(F.col("rating")), F.lit("bad_rating"))
        .when(valid_iso_date("rating_date").isNull(), F.lit("bad_date"))
        .when(F.col("__known").isNull(), F.lit("unknown_movie"))
    )
    copies = rows.select(*RATINGS_COLUMNS, first.alias("__first"), F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))).alias("__copy"))
    reason = F.when(F.col("__first").isNotNull(), F.col("__first")).when(F.col("__copy") > 1, F.lit("duplicate"))
    return copies.select(*RATINGS_COLUMNS, reason.alias("reason"))


VALID_DATE_SQL = (
    "CASE WHEN regexp_full_match(rating_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(rating_date, '%Y-%m-%d')::DATE END"
)

VALIDATE_RATINGS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id, user_id, rating, rating_date, received_at) AS copy,
         movie_id IN (SELECT movie_id FROM movies) AS known
  FROM ratings)
SELECT movie_id, user_id, rating, rating_date, received_at,
  CASE WHEN user_id IS NULL THEN 'null_user'
       WHEN rating IS NULL OR rating < 1 OR rating > 5 THEN 'bad_rating'
       WHEN {VALID_DATE_SQL} IS NULL THEN 'bad_date'
       WHEN NOT known THEN 'unknown_movie'
       WHEN copy > 1 THEN 'duplicate' END AS reason
FROM r
"""


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(clean, quarantine, counts)``: rows without a reason, rows with one, and
    the number of rows per reason (null for clean)."""
    clean = validated.where(F.col("reason").isNull()).drop("reason")
    quarantine = validated.where(F.col("reason").isNotNull())
    counts = validated.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return clean, quarantine, counts


# --- dedup_ratings ----------------------------------------------------------------

def dedup_ratings(ratings: DataFrame) -> DataFrame:
    """One copy of each distinct rating row; nulls equal nulls."""
    return ratings.select(*RATINGS_COLUMNS).distinct()


DEDUP_RATINGS_SQL = "SELECT DISTINCT movie_id, user_id, rating, rating_date, received_at FROM ratings"


# --- latest_ratings -----------------------------------------------------------------

LATEST_ORDER = ["received_at", "rating_date", "rating"]
LATEST_COLUMNS = ["movie_id", "user_id", "rating", "rating_date", "received_at", "versions"]


def applicable_changes(ratings: DataFrame) -> DataFrame:
    """Rating rows that count as changes: user and rating both present."""
    return ratings.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull())


def fold_changes(changes: DataFrame) -> DataFrame:
    """Reduce changes to one current row per (movie, user): greatest
    ``(received_at, rating_date, rating)`` wins and ``versions`` counts rows."""
    latest = latest_row_per_key(
        changes.select("movie_id", "user_id", "rating", "rating_date", "received_at"),
        ["movie_id", "user_id"],
        LATEST_ORDER,
        count_as="versions",
    )
    return latest.select(*LATEST_COLUMNS)


def combine_folded(folded: DataFrame) -> DataFrame:
    """One current table from folded parts of the feed, however it was cut.

    Each key keeps the greatest of its rows and the sum of their versions.
    """
    best = folded.groupBy("movie_id", "user_id").agg(
        F.max(F.struct(*[F.col(c) for c in LATEST_ORDER])).alias("__b"),
        F.sum("versions").alias("versions"),
    )
    return best.select(
        "movie_id", "user_id", "__b.rating", "__b.rating_date", "__b.received_at", F.col("versions").cast("bigint")
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The current (movie, user) rating table after applying every change."""
    return fold_changes(applicable_changes(ratings))


LATEST_RATINGS_SQL = """
WITH c AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id, user_id
        ORDER BY received_at DESC, rating_date DESC NULLS LAST, rating DESC) AS rn,
        count(*) OVER (PARTITION BY movie_id, user_id) AS versions FROM c)
SELECT movie_id, user_id, rating, rating_date, received_at, versions FROM r WHERE rn = 1
"""


# --- dedup_movies -------------------------------------------------------------------

def dedup_movies(movies: DataFrame) -> DataFrame:
    """One catalogue row per id, least (year null first, title null last), with
    the number of rows the id had."""
    return one_movie_row_per_id(movies, with_copies=True)


DEDUP_MOVIES_SQL = """
SELECT movie_id, year, title, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY year ASC NULLS FIRST, title ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY movie_id) AS copies
  FROM movies) WHERE rn = 1
"""


# --- duplicate_title_groups -----------------------------------------------------------

@pandas_udf(StringType())
def normalised_title(title: pd.Series) -> pd.Series:
    """Title for duplicate matching: Unicode NFC, outer white space removed,
    inner white-space runs made one space, lower case. Runs in Python
    because Spark has no Unicode normaliser."""

    def norm(s):
        return " ".join(unicodedata.normalize("NFC", s).split()).lower() if isinstance(s, str) else None

    return title.map(norm)


def duplicate_title_groups(movies: DataFrame) -> DataFrame:
    """(year, normalised title) pairs held by two or more distinct movie ids."""
    ids = (
        movies.select("year", normalised_title("title").alias("norm_title"), "movie_id")
        .where(F.col("norm_title").isNotNull() & (F.col("norm_title") != ""))
        .distinct()
    )
    return (
        ids.groupBy("year", "norm_title")
        .agg(F.sort_array(F.collect_list("movie_id")).alias("movie_ids"), F.count(F.lit(1)).alias("n_ids"))
        .where(F.col("n_ids") >= 2)
    )


# --- merge_duplicate_titles -------------------------------------------------------------

def canonical_movie_ids(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(movie_id, canonical_id)`` for every id of either table.

    Ids denote one title if a chain of catalogue rows links them in which
    neighbours share the year and the normalised title. The smallest id of a
    chain names it; ids without a title stand alone.
    """
    titled = movies.select("year", normalised_title("title").alias("norm_title"), "movie_id").where("norm_title != ''").distinct()
    titled = cut_lineage(titled)
    first = titled.groupBy("year", "norm_title").agg(F.min("movie_id").alias("first_id"))
    same = titled["year"].eqNullSafe(first["year"]) & (titled["norm_title"] == first["norm_title"])
    links = titled.join(first, same).select(F.col("movie_id").alias("src"), F.col("first_id").alias("dst"))
    alone = movies.select("movie_id").union(ratings.select("movie_id")).distinct().select(F.col("movie_id").alias("src"), F.col("movie_id").alias("dst"))
    found = weakly_connected_components(links.union(alone).where("src is not null and dst is not null"))
    return found.select(F.col("id").alias("movie_id"), F.col("component").alias("canonical_id"))


def merge_duplicate_titles(movies: DataFrame, ratings: DataFrame, ids_path: str, ratings_path: str) -> DataFrame:
    """Rating counts and means per title, whatever ids it goes by.

    Writes ``(movie_id, canonical_id)`` to ``ids_path`` and the ratings with
    their ``canonical_id`` to ``ratings_path``. Returns ``canonical_id,
    movie_ids, rating_rows, raters, avg_rating``; titles nobody rated have 0 rows.
    """
    spark = movies.sparkSession
    write_table(canonical_movie_ids(movies, ratings), ids_path)
    ids = spark.read.parquet(ids_path)
    write_table(lookup_join(ratings, ids, "movie_id", on_orphan="keep"), ratings_path)
    rated = spark.read.parquet(ratings_path).groupBy("canonical_id").agg(
        F.count(F.lit(1)).alias("rating_rows"), F.count_distinct("user_id").alias("raters"), F.avg("rating").alias("avg_rating")
    )
    titles = ids.groupBy("canonical_id").agg(F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
    return titles.join(rated, "canonical_id", "left").select(
        "canonical_id", "movie_ids", F.coalesce("rating_rows", F.lit(0)).alias("rating_rows"), F.coalesce("raters", F.lit(0)).alias("raters"), "avg_rating"
    )


# --- ratings_quality_summary ------------------------------------------------------------

def ratings_quality_summary(ratings: DataFrame, movies: DataFrame, late_after_days: float = 2.0) -> DataFrame:
    """One row counting the defects of the rating feed."""
    rows = _counted_rows(ratings).join(_movie_ids(movies), "movie_id", "left")
    day = valid_iso_date("rating_date")
    n = F.col("__n")

    def count_if(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return rows.agg(
        count_if(F.lit(True)).alias("rows"),
        count_if(F.col("user_id").isNull()).alias("null_user"),
        count_if(F.col("rating").isNull()).alias("null_rating"),
        count_if(F.col("rating_date").isNull()).alias("null_date"),
        count_if(F.col("rating").isNotNull() & _bad_rating(F.col("rating"))).alias("bad_rating"),
        count_if(F.col("rating_date").isNotNull() & day.isNull()).alias("bad_date"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        count_if(F.col("__known").isNull()).alias("orphan_rows"),
        count_if(day.isNotNull() & (delay_days("received_at", day) > late_after_days)).alias("late_rows"),
    )


RATINGS_QUALITY_SUMMARY_SQL = f"""
WITH d AS (SELECT *, {VALID_DATE_SQL} AS day FROM ratings)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE rating_date IS NULL) AS null_date,
       count(*) FILTER (WHERE rating < 1 OR rating > 5) AS bad_rating,
       count(*) FILTER (WHERE rating_date IS NOT NULL AND day IS NULL) AS bad_date,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT movie_id, user_id, rating, rating_date, received_at FROM ratings))) AS repeated_rows,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS orphan_rows,
       count(*) FILTER (WHERE day IS NOT NULL AND
         (epoch_us(received_at) - epoch_us(CAST(day AS TIMESTAMP))) / 86400000000.0 > 2) AS late_rows
FROM d
"""


# --- late_ratings -------------------------------------------------------------------------

def late_ratings(ratings: DataFrame, max_delay_days: float = 2.0) -> DataFrame:
    """Rows with a valid date that arrived more than ``max_delay_days`` after
    midnight UTC of it, with the delay in days."""
    d = ratings.select(
        "movie_id", "user_id", "rating_date", "received_at",
        delay_days("received_at", valid_iso_date("rating_date")).alias("delay_days"),
    )
    return d.where(F.col("delay_days") > max_delay_days)


LATE_RATINGS_SQL = f"""
WITH d AS (SELECT *, {VALID_DATE_SQL} AS day FROM ratings),
e AS (SELECT movie_id, user_id, rating_date, received_at,
             (epoch_us(received_at) - epoch_us(CAST(day AS TIMESTAMP))) / 86400000000.0 AS delay_days
      FROM d WHERE day IS NOT NULL)
SELECT * FROM e WHERE delay_days > 2
"""


# --- merge_movie_lines ----------------------------------------------------------------------

def catalogue_updates(movie_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(updates, quarantine)``: the last valid line per movie id by (path,
    line_no), and the lines that failed to parse with their reason."""
    parsed = parse_movie_lines(movie_lines)
    valid = parsed.where(F.col("error").isNull()).select("movie_id", "path", "line_no", "year", "title")
    updates = latest_row_per_key(valid, "movie_id", ["path", "line_no"]).select("movie_id", "year", "title")
    quarantine = parsed.where(F.col("error").isNotNull()).select(
        "path", "line_no", "line", F.col("error").alias("reason")
    )
    return updates, quarantine


def merge_catalogue(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by movie id: the update's year and title replace the current ones."""
    cur = current.select("movie_id", F.struct("year", "title").alias("__c"))
    upd = updates.select("movie_id", F.struct("year", "title").alias("__u"))
    merged = cur.join(upd, "movie_id", "full_outer")
    pick = F.when(F.col("__u").isNotNull(), F.col("__u")).otherwise(F.col("__c"))
    return merged.select(
        "movie_id",
        pick["year"].alias("year"),
        pick["title"].alias("title"),
        F.when(F.col("__u").isNotNull(), F.lit("update")).otherwise(F.lit("current")).alias("source"),
    )


def merge_movie_lines(movies: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """The de-duplicated catalogue with the delivered lines applied."""
    updates, _ = catalogue_updates(movie_lines)
    return merge_catalogue(dedup_movies(movies), updates)


# --- enriched_ratings ---------------------------------------------------------------------------

def enriched_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with the year and title of its movie's catalogue row."""
    one = one_movie_row_per_id(movies)
    return lookup_join(
        ratings.select(*RATINGS_COLUMNS), one, "movie_id", on_orphan="keep", order=["year", "title"], nulls_last=["title"]
    ).select(*RATINGS_COLUMNS, "year", "title")


ENRICHED_RATINGS_SQL = f"""
WITH one AS (
  SELECT movie_id, year, title FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY year ASC NULLS FIRST, title ASC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1)
SELECT r.movie_id, r.user_id, r.rating, r.rating_date, r.received_at, one.year, one.title
FROM ratings r LEFT JOIN one USING (movie_id)
"""


def rating_year_partition(df: DataFrame) -> DataFrame:
    """Adds ``rating_year`` (from a valid date, else null) for partitioned writes."""
    return df.withColumn("rating_year", F.year(valid_iso_date("rating_date")))


# --- ratings_tsv_export ----------------------------------------------------------------------------

def ratings_tsv_export(ratings: DataFrame) -> DataFrame:
    """``(line)``: the five rating columns joined by tabs, nulls empty,
    ``received_at`` as UTC ``YYYY-MM-DD HH:MM:SS.ffffff``."""
    return ratings.select(
        tsv_line("movie_id", "user_id", "rating", "rating_date", utc_timestamp_text("received_at")).alias("line")
    )

