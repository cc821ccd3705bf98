"""The rating feed as a stream: counts, de-duplication, upserts, windows and
parsing of landing files.

Every job reads its source with a declared schema through Spark's file
stream source, keeps progress (and any aggregation state) in a checkpoint
folder, and writes through ``foreachBatch`` what a micro-batch changed into a
partition of its own (see ``reelgraph.streaming.state``), so a
restart continues where the last committed batch ended and never counts a
row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgraph.functions.columns import delay_days, utc_midnight, valid_iso_date
from reelgraph.plans.catalogue import applicable_changes, combine_folded, fold_changes
from reelgraph.sources.tables import LINES_SCHEMA, RATINGS_COLUMNS, RATINGS_SCHEMA
from reelgraph.sources.text import parse_rating_lines
from reelgraph.streaming import state

LATEST_SCHEMA = (
    "movie_id BIGINT, user_id BIGINT, rating INT, rating_date STRING, received_at TIMESTAMP, versions BIGINT"
)
COUNTS_SCHEMA = "movie_id BIGINT, review_count BIGINT"
DAILY_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, rows BIGINT, rating_sum BIGINT, rated BIGINT, late_dropped BIGINT"
)
HOURLY_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, rows BIGINT, late_rows BIGINT, bad_rows BIGINT"
DAY_MOVIE_SCHEMA = "day DATE, movie_id BIGINT, rows BIGINT"


def source_path(path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single file
    as a pattern that matches only that file."""
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def rating_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating files (Parquet) under ``path`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path(path))


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered ``(path, line_no, line)`` files (Parquet) as a stream."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path(path))


def _start(df: DataFrame, checkpoint: str, handler, mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- streaming_review_counts ------------------------------------------------------------

def review_counts_query(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running review counts per movie; the aggregation state lives in the
    checkpoint and every batch's changed counts replace those in ``sink``."""
    counts = (
        stream.where(F.col("rating_date").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    return _start(counts, checkpoint, lambda b, i: state.append_batch(b, i, sink), "update", once)


def read_review_counts(spark: SparkSession, sink: str) -> DataFrame:
    return state.read_newest(spark, sink, COUNTS_SCHEMA, ["movie_id"])


# --- streaming_latest_ratings ---------------------------------------------------------------

def latest_ratings_query(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Each micro-batch is folded to one row per (movie, user); reading combines the rows of all batches."""
    return _start(
        stream.select(*RATINGS_COLUMNS),
        checkpoint,
        lambda b, i: state.append_batch(fold_changes(applicable_changes(b)), i, sink),
        "append",
        once,
    )


def read_latest_ratings(spark: SparkSession, sink: str) -> DataFrame:
    return combine_folded(state.read_appended(spark, sink, LATEST_SCHEMA))


# --- streaming_dedup_ratings --------------------------------------------------------------------

def _dedup_batch(sink: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*RATINGS_COLUMNS).distinct()
        span = rows.agg(F.min("received_at"), F.max("received_at")).first()
        earlier = state.read_appended(spark, sink, RATINGS_SCHEMA)
        if span[0] is not None and "batch" in earlier.columns:
            seen = earlier.where(
                F.col("received_at").between(span[0], span[1]) & (F.col("batch") < batch_id)
            ).select(*RATINGS_COLUMNS)
            rows = rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in RATINGS_COLUMNS], "left_anti")
        state.append_batch(rows.sortWithinPartitions("received_at"), batch_id, sink)

    return handle


def dedup_ratings_query(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Appends each distinct rating row once.

    Copies share ``received_at``, so a batch's rows are compared only with
    earlier output received within the batch's own time span. Output files
    are sorted by ``received_at``, so that range filter skips the files and
    row groups outside the span through their Parquet statistics.
    """
    return _start(stream, checkpoint, _dedup_batch(sink), "append", once)


def read_dedup_ratings(spark: SparkSession, sink: str) -> DataFrame:
    return state.read_appended(spark, sink, RATINGS_SCHEMA).select(*RATINGS_COLUMNS)


# --- daily_rating_windows -----------------------------------------------------------------------

def daily_windows_query(
    stream: DataFrame, sink: str, checkpoint: str, max_late_days: float = 30.0, once: bool = True
) -> StreamingQuery:
    """Per rating day: rows, rating sum and count of the rows that arrived at
    most ``max_late_days`` after midnight UTC of their day, and the number of
    rows dropped as later than that. One state row per day."""
    day = valid_iso_date("rating_date")
    rows = stream.select(day.alias("day"), "rating", "received_at").where(F.col("day").isNotNull())
    rows = rows.withColumn("__ok", delay_days("received_at", F.col("day")) <= max_late_days)
    agg = rows.groupBy(F.window(utc_midnight(F.col("day")), "1 day").alias("w")).agg(
        F.count(F.when(F.col("__ok"), F.lit(1))).alias("rows"),
        F.sum(F.when(F.col("__ok"), F.col("rating"))).cast("bigint").alias("rating_sum"),
        F.count(F.when(F.col("__ok"), F.col("rating"))).alias("rated"),
        F.count(F.when(~F.col("__ok"), F.lit(1))).alias("late_dropped"),
    )
    out = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "rows", "rating_sum", "rated", "late_dropped",
    )
    return _start(out, checkpoint, lambda b, i: state.append_batch(b, i, sink), "update", once)


def read_daily_windows(spark: SparkSession, sink: str) -> DataFrame:
    t = state.read_newest(spark, sink, DAILY_SCHEMA, ["window_start"])
    return t.where(F.col("rows") > 0).select(
        "window_start",
        "window_end",
        "rows",
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"),
        "late_dropped",
    )


# --- hourly_arrivals -------------------------------------------------------------------------------

def hourly_arrivals_query(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Rows received per UTC hour, with late and bad rows."""
    day = valid_iso_date("rating_date")
    late = day.isNotNull() & (delay_days("received_at", day) > 2.0)
    bad = (
        F.col("user_id").isNull()
        | F.col("rating").isNull()
        | (F.col("rating") < 1)
        | (F.col("rating") > 5)
        | day.isNull()
    )
    agg = stream.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.count(F.when(bad, F.lit(1))).alias("bad_rows"),
    )
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "late_rows", "bad_rows")
    return _start(out, checkpoint, lambda b, i: state.append_batch(b, i, sink), "update", once)


def read_hourly_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    return state.read_newest(spark, sink, HOURLY_SCHEMA, ["window_start"])


# --- trending_movies_weekly ------------------------------------------------------------------------

def day_movie_counts_query(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running rows per (rating day, movie), the input of the weekly trend."""
    day = valid_iso_date("rating_date")
    agg = (
        stream.select(day.alias("day"), "movie_id")
        .where(F.col("day").isNotNull())
        .groupBy("day", "movie_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return _start(agg, checkpoint, lambda b, i: state.append_batch(b, i, sink), "update", once)


def read_day_movie_counts(spark: SparkSession, sink: str) -> DataFrame:
    return state.read_newest(spark, sink, DAY_MOVIE_SCHEMA, ["day", "movie_id"])


# --- stream_load_ratings ---------------------------------------------------------------------------

def _load_batch(table: str, quarantine: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch, malformed="null").persist()
        try:
            state.append_batch(parsed.where(F.col("error").isNull()).drop("error", "line"), batch_id, table)
            state.append_batch(
                parsed.where(F.col("error").isNotNull()).withColumnRenamed("error", "reason"), batch_id, quarantine
            )
        finally:
            parsed.unpersist()

    return handle


def load_ratings_query(stream: DataFrame, table: str, quarantine: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Parses landing files of rating lines: valid rows to ``table``, bad lines
    with their text and reason to ``quarantine``. The file source's checkpoint
    makes each file part of exactly one committed batch."""
    return _start(stream, checkpoint, _load_batch(table, quarantine), "append", once)


VALID_SCHEMA = "path STRING, line_no BIGINT, movie_id BIGINT, user_id BIGINT, rating DOUBLE, rating_date STRING"
QUARANTINE_SCHEMA = VALID_SCHEMA + ", reason STRING, line STRING"


def read_loaded_ratings(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """Every parsed line once: valid rows with a null error, bad lines with their reason."""
    cols = ["path", "line_no", "movie_id", "user_id", "rating", "rating_date"]
    valid = state.read_appended(spark, table, VALID_SCHEMA).select(*cols, F.lit(None).cast("string").alias("error"))
    bad = state.read_appended(spark, quarantine, QUARANTINE_SCHEMA).select(*cols, F.col("reason").alias("error"))
    return valid.unionByName(bad)


# --- the same final results stated as SQL over the view ``ratings`` --------------------

VALID_DAY_SQL = (
    "CASE WHEN regexp_full_match(rating_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(rating_date, '%Y-%m-%d')::DATE END"
)

DAILY_RATING_WINDOWS_SQL = f"""
WITH d AS (SELECT {VALID_DAY_SQL} AS day, rating, received_at FROM ratings),
e AS (SELECT day, rating,
             (epoch_us(received_at) - epoch_us(CAST(day AS TIMESTAMP))) / 86400000000.0 <= 30 AS ok
      FROM d WHERE day IS NOT NULL)
SELECT CAST(day AS TIMESTAMP) AS window_start, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       count(*) FILTER (WHERE ok) AS rows, avg(rating) FILTER (WHERE ok) AS avg_rating,
       count(*) FILTER (WHERE NOT ok) AS late_dropped
FROM e GROUP BY day HAVING count(*) FILTER (WHERE ok) > 0
"""

HOURLY_ARRIVALS_SQL = f"""
WITH d AS (SELECT *, {VALID_DAY_SQL} AS day FROM ratings)
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, received_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows,
       count(*) FILTER (WHERE day IS NOT NULL AND
         (epoch_us(received_at) - epoch_us(CAST(day AS TIMESTAMP))) / 86400000000.0 > 2) AS late_rows,
       count(*) FILTER (WHERE user_id IS NULL OR rating IS NULL OR rating < 1 OR rating > 5 OR day IS NULL) AS bad_rows
FROM d GROUP BY 1, 2
"""
