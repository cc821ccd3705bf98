"""Sink tables that hold what each micro-batch changed.

Every batch writes its rows once, as the partition ``batch=<id>``; a batch that is replayed after a
restart writes the same partition again. Nothing written by earlier batches is touched. A table
with keys is read by taking the newest row of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.session import path_exists


def append_batch(batch: DataFrame, batch_id: int, table_dir: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>``, replacing a
    partly or fully written earlier attempt of the same batch."""
    out = f"{table_dir.rstrip('/')}/batch={int(batch_id)}"
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batches of an appended table (``batch`` column included)."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema + ", batch BIGINT")
    return spark.read.option("basePath", table_dir).parquet(table_dir)


def read_newest(spark: SparkSession, table_dir: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The row of each key that the latest batch wrote."""
    rows = read_appended(spark, table_dir, schema)
    columns = [part.split()[0] for part in schema.split(",")]
    rest = [c for c in columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("__row"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"__row.{c}") for c in columns])
