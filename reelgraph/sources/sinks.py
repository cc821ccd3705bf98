"""Sinks: typed tables, tab-separated text, ordered text reports and saved state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions.columns import tsv_line
from reelgraph.session import cut_lineage


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write a typed Parquet table, optionally partitioned by columns."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def tsv_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(line)``: the columns joined by tabs, nulls as empty fields, no quoting."""
    return df.select(tsv_line(*(columns or df.columns)).alias("line"))


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None, order: Sequence[Column | str] = ()) -> None:
    """Write unquoted tab-separated lines. With ``order`` the rows are range
    partitioned and sorted, so the part files read in name order give the
    lines in order."""
    data = df.orderBy(*order) if order else df
    tsv_lines(data, columns).write.text(path)


def report_lines(df: DataFrame, order: Sequence[Column], line: Column, position: str = "position") -> DataFrame:
    """``(position, line)``: the rendered ``line`` of each row with its 1-based
    place in ``order``.

    Positions come from a global sort followed by per-partition counts (one
    small row per partition) instead of a single-partition window, so a long
    report is numbered in parallel. The sorted rows are written to the
    checkpoint folder first: both uses below must see the same partitions.
    """
    ordered = df.orderBy(*order).select(line.alias("__line"))
    with_ids = cut_lineage(
        ordered.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    )
    sizes = with_ids.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    return with_ids.join(sizes, "__pid").select(
        (F.col("__mid") - F.col("__first") + F.col("__before") + 1).cast("bigint").alias(position),
        F.col("__line").alias("line"),
    )


def write_report(lines: DataFrame, path: str, position: str = "position") -> None:
    """Write ``line`` text ordered by ``position`` so part files in name order
    hold the lines in order."""
    lines.repartitionByRange(position).sortWithinPartitions(position).select("line").write.text(path)
