"""Ratings as they changed: every version with the time it held, and a current table that deliveries update.

The current table is a log of changes. An update appends one file set with only the rows
that differ from what the table holds, so files written before stay as they are and a
repeated delivery appends nothing. Reading keeps the newest change of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.plans import graphs
from reelgraph.plans.catalogue import latest_ratings
from reelgraph.session import cut_lineage, path_exists
from reelgraph.sources.sinks import write_table
from reelgraph.sources.text import parse_follow_lines, parse_rating_lines, split_valid_and_quarantine

PAIR = ["movie_id", "user_id"]


# --- rating_history ---------------------------------------------------------------------

def rating_history(ratings: DataFrame) -> DataFrame:
    """``(movie_id, user_id, rating, valid_from, valid_to)``: each rating a user gave a movie and how long it held.

    A version starts when a row brings another rating than the one before and ends where the next starts; ``valid_to`` is null for
    the last. Of rows received at the same moment the one with the greatest date, then the greatest rating, counts.
    """
    rows = ratings.where("user_id is not null and rating is not null")
    moments = rows.groupBy(*PAIR, "received_at").agg(F.max(F.struct("rating_date", "rating")).alias("row"))
    in_time = Window.partitionBy(*PAIR).orderBy("received_at")
    before = moments.select(*PAIR, "received_at", "row.rating", F.lag("row.rating").over(in_time).alias("before"))
    starts = before.where(F.col("before").isNull() | (F.col("before") != F.col("rating")))
    return starts.select(*PAIR, "rating", F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to"))


RATING_HISTORY_SQL = """
WITH m AS (SELECT *, row_number() OVER (PARTITION BY movie_id, user_id, received_at
                                        ORDER BY rating_date DESC NULLS LAST, rating DESC) AS rn
           FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL),
s AS (SELECT *, lag(rating) OVER (PARTITION BY movie_id, user_id ORDER BY received_at) AS before FROM m WHERE rn = 1)
SELECT movie_id, user_id, rating, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY movie_id, user_id ORDER BY received_at) AS valid_to
FROM s WHERE before IS NULL OR before <> rating
"""


# --- the current table ------------------------------------------------------------------------

def create_current(rows: DataFrame, path: str) -> None:
    """Start a current table at ``path``, which must not exist, from one row per key."""
    write_table(rows.withColumn("change", F.lit(0).cast("bigint")), path)


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key."""
    log = spark.read.parquet(path)
    columns = [c for c in log.columns if c not in (*keys, "change")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*columns), "change").alias("row")).select(*keys, "row.*")


def update_current(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace or add the given rows, one per key, and leave the table untouched where they say what it holds already."""
    spark = rows.sparkSession
    current = read_current(spark, path, keys)
    columns = [c for c in current.columns if c not in keys]
    held = current.select(*keys, F.struct(*columns).alias("held"))
    changed = rows.join(held, list(keys), "left").where(~F.struct(*columns).eqNullSafe(F.col("held"))).select(*keys, *columns)
    changed = cut_lineage(changed)
    if not changed.isEmpty():
        newest = spark.read.parquet(path).agg(F.max("change")).first()[0]
        changed.withColumn("change", F.lit((newest if newest is not None else -1) + 1).cast("bigint")).write.mode("append").parquet(path)


# --- apply_rating_delivery -------------------------------------------------------------------------

def create_current_ratings(ratings: DataFrame, path: str) -> None:
    """A current table with the latest rating of each user for each movie. Scores may be fractional."""
    create_current(latest_ratings(ratings).select(*PAIR, F.col("rating").cast("double").alias("rating")), path)


def _without_bad_lines(parsed: DataFrame, columns: list[str], quarantine: str) -> DataFrame:
    """The valid lines; the others are added to the table ``quarantine`` with their reason, each once."""
    valid, bad = split_valid_and_quarantine(parsed, columns)
    if path_exists(parsed.sparkSession, quarantine):
        bad = bad.join(parsed.sparkSession.read.parquet(quarantine), ["path", "line_no"], "left_anti").select(*bad.columns)
    cut_lineage(bad).write.mode("append").parquet(quarantine)
    return valid


def _per_movie(current: DataFrame, touched: DataFrame, when: str) -> DataFrame:
    return current.join(touched, "movie_id", "left_semi").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias(f"ratings_{when}"), F.avg("rating").alias(f"avg_{when}")
    )


def apply_rating_delivery(lines: DataFrame, current: str, quarantine: str) -> DataFrame:
    """Merge delivered rating lines into the table ``current``; what changed for each movie with a valid line.

    ``(movie_id, ratings_before, avg_before, ratings_after, avg_after, new_pairs)``. The last line of a user and movie, by file name and
    number, replaces their current rating. Bad lines are added to the table ``quarantine`` with their reason, each once.
    """
    spark = lines.sparkSession
    valid = _without_bad_lines(parse_rating_lines(lines, malformed="null"), [*PAIR, "rating", "path", "line_no"], quarantine)
    delivered = cut_lineage(valid.groupBy(*PAIR).agg(F.max_by("rating", F.struct("path", "line_no")).alias("rating")))
    touched = delivered.select("movie_id").distinct()
    held = read_current(spark, current, PAIR)
    added = delivered.join(held, PAIR, "left_anti").groupBy("movie_id").agg(F.count(F.lit(1)).alias("new_pairs"))
    # Both describe the table before the update, so they are settled first.
    before = cut_lineage(touched.join(_per_movie(held, touched, "before"), "movie_id", "left").join(added, "movie_id", "left"))
    update_current(delivered, current, PAIR)
    after = _per_movie(read_current(spark, current, PAIR), touched, "after")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return before.join(after, "movie_id").select(
        "movie_id", count("ratings_before"), "avg_before", "ratings_after", "avg_after", count("new_pairs")
    )


# --- apply_follow_delivery ----------------------------------------------------------------------------

def apply_follow_delivery(
    lines: DataFrame, current: str, quarantine: str, seeds: Sequence[int] = graphs.SEEDS, max_hops: int = graphs.MAX_HOPS
) -> DataFrame:
    """Add delivered edges to the edge table ``current``; every user whom they bring nearer to the seeds.

    ``(id, distance_before, distance_after)``; ``distance_before`` is null for users that were out of reach. Only edges that the table lacks are
    appended, so a repeated delivery leaves it as it is and gives no rows. Bad lines go to ``quarantine``, each once.
    """
    spark = lines.sparkSession
    ends = ["user_id", "follower_id"]
    delivered = _without_bad_lines(parse_follow_lines(lines), ends, quarantine)
    held = spark.read.parquet(current).select(*ends)
    before = cut_lineage(graphs.hop_distances(held, seeds, max_hops))
    added = cut_lineage(delivered.distinct().join(held, ends, "left_anti"))
    if not added.isEmpty():
        added.write.mode("append").parquet(current)
    after = graphs.hop_distances(spark.read.parquet(current), seeds, max_hops)
    both = after.withColumnRenamed("distance", "distance_after").join(before.withColumnRenamed("distance", "distance_before"), "id", "left")
    nearer = F.col("distance_before").isNull() | (F.col("distance_after") < F.col("distance_before"))
    return both.where(nearer).select("id", "distance_before", "distance_after")
