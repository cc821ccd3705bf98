"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, copies of one text by their id.
Size-weighted samples of that order give the boundaries of many ranges, exact
totals of the ranges say where the shard borders lie, and a range that a border
crosses is divided record by record. A text with very many copies is thus spread
over as many ranges as its bytes demand, while few copies stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.staging import stage_table

#: Bytes counted for a record beside its text.
RECORD_BYTES = 8
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 40


def _range_of(key: Column, cuts: list[tuple[int, int]]) -> Column:
    """How many of the ascending ``cuts`` are at most ``key``.

    The count is found bit by bit, in as many comparisons as it has bits.
    """
    n = len(cuts)
    firsts, seconds = (F.split(F.lit(",".join(map(str, x))), ",").cast("array<bigint>") for x in zip(*cuts))
    bound = lambda i: F.struct(F.get(firsts, i).alias("h"), F.get(seconds, i).alias("tie"))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
    climb = lambda at, step: F.when((at + step <= n) & (bound(at + step - 1) <= key), at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), climb)


def size_balanced_shards(docs: DataFrame, shards: int, ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards with near-equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``: the size is the text's
    UTF-8 bytes (null: none) plus ``RECORD_BYTES``, the slot counts from 0
    within the shard without gaps. Shard totals differ by about one record.
    Null ids and repeated rows are placed like any others; an empty table gives
    no rows. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    records = stage_table(
        docs.select(
            "doc_id",
            (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("h"),
        ).withColumn("tie", F.xxhash64("doc_id")),
        "shard-records",
    )
    total = records.agg(F.sum("size").alias("bytes")).first()["bytes"] or 0
    n_ranges = shards * ranges_per_shard
    # A record of s bytes is drawn with a chance in proportion to s.
    chance = F.col("size") * (n_ranges * SAMPLES_PER_RANGE / max(total, 1))
    drawn = F.pmod(F.xxhash64("doc_id", "h", F.lit(1)), F.lit(1 << 30)) / (1 << 30) < chance
    place = F.struct("h", "tie")
    sample = records.where(drawn).select(place.alias("place")).orderBy("place").collect()
    cuts = sorted({tuple(sample[i * len(sample) // n_ranges]["place"]) for i in range(1, n_ranges)}) if sample else []
    ranged = records.withColumn("range", _range_of(place, cuts) if cuts else F.lit(0))

    # Totals before each range: one row for each of a fixed number of ranges.
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    bytes_before, rows_before, b, r = {}, {}, 0, 0
    for x in sorted(totals, key=lambda x: x["range"]):
        bytes_before[x["range"]], rows_before[x["range"]] = b, r
        b, r = b + x["bytes"], r + x["rows"]
    before = records.sparkSession.createDataFrame(
        [(k, bytes_before[k], rows_before[k]) for k in bytes_before], "range int, bytes_before bigint, rows_before bigint"
    )
    within = Window.partitionBy("range").orderBy("h", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        ranged.withColumn("b", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("r", F.count(F.lit(1)).over(within))
        .join(F.broadcast(before), "range")
        .withColumn("middle", F.col("bytes_before") + F.col("b") + F.floor(F.col("size") / 2))
        .select(
            "doc_id", "size", "text_crc32",
            F.least(F.floor(F.col("middle") * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("r")).alias("row"),
        )
    )
    placed = stage_table(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))  # one row a shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
