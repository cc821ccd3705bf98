"""What raters come back for: titles liked together, and how long raters stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions.columns import valid_iso_date

#: Liked movies of a rater that one task pairs with each other at a time.
PAIRED = 500


# --- also_liked_movies ---------------------------------------------------------------------

def _liked_together(likes: DataFrame, paired: int) -> DataFrame:
    """``(a, b, both)``: users who like both movies, for ``a < b``.

    A user's movies are dealt into groups of about ``paired``, and every two groups meet under a key of their own, so a very
    busy user is spread over many tasks.
    """
    groups = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / paired).alias("groups"))
    dealt = likes.join(groups, "user_id").withColumn("own", F.pmod(F.xxhash64("movie_id"), "groups"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1))
    left = dealt.select("user_id", F.col("movie_id").alias("a"), F.col("own").alias("i"), every.alias("j"))
    right = dealt.select("user_id", F.col("movie_id").alias("b"), every.alias("i"), F.col("own").alias("j"))
    return left.join(right, ["user_id", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))


def also_liked_movies(ratings: DataFrame, k: int = 10, min_both: int = 5, paired: int = PAIRED) -> DataFrame:
    """``(movie_id, position, also_liked_id, both, lift)``: the movies that those who like a movie like beyond what popularity explains.

    A user likes a movie that they once gave 4 or 5 stars. ``both`` users like both movies, at least ``min_both``; ``lift`` is how many
    times more than if the two had nothing to do with each other. The ``k`` greatest, compared as exact fractions, ties by smaller id.
    """
    likes = ratings.where("user_id is not null and rating in (4, 5)").select("user_id", "movie_id").distinct()
    raters = likes.agg(F.count_distinct("user_id")).scalar()
    popular = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likes")).where(F.col("likes") >= min_both)
    # A movie with fewer admirers cannot share enough of them with another.
    pairs = _liked_together(likes.join(popular, "movie_id", "left_semi"), paired).where(F.col("both") >= min_both)
    ways = F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("also_liked_id")), F.struct(F.col("b").alias("movie_id"), F.col("a").alias("also_liked_id"))))
    scored = pairs.select("both", ways.alias("way")).select("way.*", "both")
    scored = scored.join(popular.withColumnRenamed("likes", "own"), "movie_id")
    scored = scored.join(popular.select(F.col("movie_id").alias("also_liked_id"), F.col("likes").alias("other")), "also_liked_id")
    # For one movie the order is that of both / other. 26 decimals keep different fractions apart and equal ones equal.
    share = F.col("both").cast("decimal(32,20)") / F.col("other").cast("decimal(12,0)")
    best = Window.partitionBy("movie_id").orderBy(F.desc(share), "also_liked_id")
    top = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    lift = F.col("both") * raters / (F.col("own") * F.col("other"))
    return top.select("movie_id", "position", "also_liked_id", "both", lift.alias("lift"))


ALSO_LIKED_MOVIES_SQL = """
WITH l AS (SELECT DISTINCT user_id, movie_id FROM panel_ratings WHERE user_id IS NOT NULL AND rating IN (4, 5)),
n AS (SELECT movie_id, count(*) AS likes FROM l GROUP BY 1),
p AS (SELECT x.movie_id, y.movie_id AS also_liked_id, count(*) AS n_both
      FROM l x JOIN l y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2 HAVING count(*) >= 5),
s AS (SELECT p.*, a.likes AS own, b.likes AS other, (SELECT count(DISTINCT user_id) FROM l) AS raters
      FROM p JOIN n a ON p.movie_id = a.movie_id JOIN n b ON p.also_liked_id = b.movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id
        ORDER BY CAST(n_both AS HUGEINT) * 1000000000000000000000 // other DESC, also_liked_id) AS position FROM s)
SELECT movie_id, position, also_liked_id, n_both AS both, n_both * raters / (own * other) AS lift FROM r WHERE position <= 10
"""


# --- rater_retention -----------------------------------------------------------------------------

def rater_retention(ratings: DataFrame) -> DataFrame:
    """``(cohort, months_since, active, cohort_size, share)``: of the raters who began in a month, those who rate again months later.

    Months follow ``rating_date``; rows without a user or a valid date don't count.
    """
    day = valid_iso_date("rating_date")
    dated = ratings.select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    months = dated.where("user_id is not null and month is not null").distinct()
    begun = months.groupBy("user_id").agg(F.min("month").alias("first"))
    active = months.join(begun, "user_id").groupBy("first", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = active.where("month = first").select("first", F.col("active").alias("cohort_size"))
    cohort = F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1))
    return active.join(sizes, "first").select(
        cohort.alias("cohort"), (F.col("month") - F.col("first")).cast("int").alias("months_since"), "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("share"),
    )


RATER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, date_trunc('month', try_cast(rating_date AS DATE)) AS month FROM ratings
           WHERE user_id IS NOT NULL AND regexp_full_match(rating_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_cast(rating_date AS DATE) IS NOT NULL),
b AS (SELECT user_id, min(month) AS cohort FROM d GROUP BY 1),
a AS (SELECT cohort, datediff('month', cohort, month) AS months_since, count(*) AS active FROM d JOIN b USING (user_id) GROUP BY 1, 2)
SELECT CAST(a.cohort AS DATE) AS cohort, CAST(months_since AS INT) AS months_since, active, z.n AS cohort_size, active / z.n AS share
FROM a JOIN (SELECT cohort, count(*) AS n FROM b GROUP BY 1) z USING (cohort)
"""
