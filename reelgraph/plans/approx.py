"""Approximate and sampled rating summaries for dashboards and review queues.

Sketches (HyperLogLog distinct counts, quantile summaries) are Spark's own
aggregate functions: each task builds a small sketch per group and only the
sketches are shuffled and merged, so a group holding a third of the rows
costs no more shuffle than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.columns import valid_iso_date
from reelgraph.operators.relational import top_k_per_group
from reelgraph.sources.tables import RATINGS_COLUMNS


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(movie_id, raters)``: HyperLogLog estimate of distinct non-null raters.

    ``rsd`` is the relative standard error. A sketch grows with the raters it has seen, up to
    its full size, so a catalogue of many little-rated movies takes little memory.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return ratings.groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", registers)).alias("raters"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(movie_id, median_rating, p90_rating)`` from a mergeable quantile
    summary of each movie's non-null ratings (rank error about 1/accuracy)."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(q.alias("__q"))
        .select("movie_id", F.col("__q")[0].alias("median_rating"), F.col("__q")[1].alias("p90_rating"))
    )


def approx_top_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """``(movie_id, est_rows)`` for movies holding at least ``share`` of all rows.

    Per-movie counts are combined map-side, so only one partial count per
    movie and task is shuffled; the total is a scalar subquery over the
    same counts. The counts are exact, which is within any error bound.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(share))


def sampled_yearly_avg(
    ratings: DataFrame, fraction: float = 0.01, seed: int = 7, min_rows: int = 30
) -> DataFrame:
    """``(year, sampled_rows, est_avg, std_error)`` from a Bernoulli sample.

    Each usable row (valid date, non-null rating) is kept independently with
    probability ``fraction``; years with fewer than ``min_rows`` sampled rows
    are left out because their error estimate is not reliable.
    """
    usable = ratings.select(F.year(valid_iso_date("rating_date")).alias("year"), "rating").where(
        F.col("year").isNotNull() & F.col("rating").isNotNull()
    )
    sample = usable.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (
        sample.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("sampled_rows"),
            F.avg("rating").alias("est_avg"),
            F.stddev_samp("rating").alias("__sd"),
        )
        .where(F.col("sampled_rows") >= min_rows)
        .select("year", "sampled_rows", "est_avg", (F.col("__sd") / F.sqrt(F.col("sampled_rows"))).alias("std_error"))
    )


def stratified_rating_sample(ratings: DataFrame, k: int = 100, seed: int = 11) -> DataFrame:
    """Up to ``k`` rows per movie drawn uniformly without replacement.

    A row's key is a hash of the seed, the row and the number of its copy, so the
    same seed draws the same rows however the table is split; a movie's sample
    is its ``k`` smallest keys. The per-group limit is applied inside each task before the
    shuffle, so the hot movie sends at most ``k`` rows per task.
    """
    copies = ratings.groupBy(*RATINGS_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    rows = copies.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n"))))
    keyed = rows.withColumn("__key", F.xxhash64(F.lit(seed), *RATINGS_COLUMNS, "__copy"))
    best = top_k_per_group(keyed, "movie_id", [F.col("__key").asc()], k, position="__pos")
    return best.select(*RATINGS_COLUMNS)

