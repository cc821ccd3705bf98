"""Time-based activity jobs: rater sessions and weekly trending movies.

Sessions use Spark's session windows: rows are shuffled by rater, sorted by
time within each task (spilling to disk when large) and cut at the gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.columns import valid_iso_date
from reelgraph.operators.relational import top_k_per_group

GAP_MINUTES = 30


def rater_sessions(ratings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``(user_id, session_start, session_end, rows, movies)``.

    A new session starts when a row comes more than ``gap_minutes`` after the
    previous row of the same rater; a row exactly ``gap_minutes`` later stays
    in the session. ``session_end`` is the last row plus the gap.
    """
    rows = ratings.where(F.col("user_id").isNotNull()).select("user_id", "movie_id", "received_at")
    gap = f"{gap_minutes} minutes"
    sessions = rows.groupBy("user_id", F.session_window("received_at", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("movie_id").alias("movies"),
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("__last"),
    )
    return sessions.select(
        "user_id",
        "session_start",
        (F.col("__last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        "rows",
        "movies",
    )


def day_movie_counts(ratings: DataFrame) -> DataFrame:
    """Rows per (valid rating day, movie)."""
    return (
        ratings.select(valid_iso_date("rating_date").alias("day"), "movie_id")
        .where(F.col("day").isNotNull())
        .groupBy("day", "movie_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def trending_movies_weekly(day_counts: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """Top ``k`` movies of every ``days``-day window starting on each day.

    Each (day, movie) count is added to the ``days`` windows that contain the
    day, then the best ``k`` per window are kept (ties by movie id).
    """
    spread = day_counts.select(
        F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))).alias("window_start"), "movie_id", "rows"
    )
    per_window = spread.groupBy("window_start", "movie_id").agg(F.sum("rows").alias("rows"))
    best = top_k_per_group(per_window, "window_start", [F.col("rows").desc(), F.col("movie_id").asc()], k)
    return best.select("window_start", F.col("position").cast("int"), "movie_id", F.col("rows").cast("bigint"))


# --- the same results stated as SQL over the view ``ratings`` -------------------------

RATER_SESSIONS_SQL = """
WITH r AS (SELECT user_id, movie_id, received_at,
                  lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS prev
           FROM ratings WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR received_at - prev > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS sid FROM r)
SELECT user_id, min(received_at) AS session_start, max(received_at) + INTERVAL 30 MINUTES AS session_end,
       count(*) AS rows, count(DISTINCT movie_id) AS movies
FROM s GROUP BY user_id, sid
"""

VALID_DAY_SQL = (
    "CASE WHEN regexp_full_match(rating_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(rating_date, '%Y-%m-%d')::DATE END"
)

TRENDING_MOVIES_WEEKLY_SQL = f"""
WITH d AS (SELECT {VALID_DAY_SQL} AS day, movie_id FROM ratings),
c AS (SELECT day, movie_id, count(*) AS rows FROM d WHERE day IS NOT NULL GROUP BY 1, 2),
w AS (SELECT CAST(ws AS DATE) AS window_start, movie_id, sum(rows) AS rows
      FROM c, LATERAL (SELECT unnest(generate_series(day - INTERVAL 6 DAY, CAST(day AS TIMESTAMP), INTERVAL 1 DAY)) AS ws)
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY rows DESC, movie_id) AS INTEGER) AS position FROM w)
SELECT window_start, position, movie_id, CAST(rows AS BIGINT) AS rows FROM r WHERE position <= 10
"""
