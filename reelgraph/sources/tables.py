"""Typed tables of the rating service and its follower graph.

Each table is one Parquet data set ``<folder>/<name>.parquet``. Readers only
declare the scan; Catalyst prunes the columns a query does not use and pushes
its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS_SCHEMA = "movie_id BIGINT, user_id BIGINT, rating INT, rating_date STRING, received_at TIMESTAMP"
MOVIES_SCHEMA = "movie_id BIGINT, year INT, title STRING"
FOLLOWS_SCHEMA = "user_id BIGINT, follower_id BIGINT"
LINES_SCHEMA = "path STRING, line_no BIGINT, line STRING"

RATINGS_COLUMNS = ["movie_id", "user_id", "rating", "rating_date", "received_at"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _typed(df: DataFrame, schema: str) -> DataFrame:
    cols = []
    for part in schema.split(","):
        name, typ = part.split()
        cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``ratings(movie_id, user_id, rating, rating_date, received_at)``."""
    return _typed(read_table(spark, folder, "ratings"), RATINGS_SCHEMA)


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    """``movies(movie_id, year, title)``; ids may repeat."""
    return _typed(read_table(spark, folder, "movies"), MOVIES_SCHEMA)


def read_follows(spark: SparkSession, folder: str) -> DataFrame:
    """``follows(user_id, follower_id)``: an edge from ``follower_id`` to ``user_id``."""
    return _typed(read_table(spark, folder, "follows"), FOLLOWS_SCHEMA)


def read_lines_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw delivered text: ``(path, line_no, line)``."""
    return _typed(read_table(spark, folder, name), LINES_SCHEMA)


def edges(follows: DataFrame) -> DataFrame:
    """The follower graph as ``(src, dst)``: ``src`` follows ``dst``."""
    return follows.select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))


def register_views(spark: SparkSession, folder: str, names=("ratings", "movies", "follows")) -> None:
    """Register typed tables as temporary views under their own names."""
    readers = {"ratings": read_ratings, "movies": read_movies, "follows": read_follows}
    for name in names:
        if name in readers:
            readers[name](spark, folder).createOrReplaceTempView(name)
        else:
            read_table(spark, folder, name).createOrReplaceTempView(name)
