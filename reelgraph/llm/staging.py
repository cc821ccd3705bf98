"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.session import new_state_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later steps then neither repeat the work behind ``df`` nor depend on the
    executors that did it. What was shuffled for the table is removed once it is
    written, so that a job of many steps holds the shuffles of one at a time.
    """
    spark, path = df.sparkSession, new_state_dir(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def has_unique_ids(docs: DataFrame) -> bool:
    """Whether every row has a ``doc_id`` of its own that is a whole number."""
    if docs.schema["doc_id"].dataType.simpleString() not in ("tinyint", "smallint", "int", "bigint"):
        return False
    return docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null").isEmpty()


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as a written table with a number for each row in ``_row``, in the order of ``doc_id`` (null: last)."""
    # The first numbers only spread rows of equal id over the ranges.
    order = [F.col("doc_id").asc_nulls_last(), F.col("_row")]
    dealt = docs.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return stage_table(dealt.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row in ``_row``: its id, or its number where ids are missing or repeat."""
    return docs.withColumn("_row", F.col("doc_id").cast("bigint")) if has_unique_ids(docs) else numbered_rows(docs)
