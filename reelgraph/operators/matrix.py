"""Products of a large sparse matrix with a vector, for loops that repeat them.

Ids are dealt into blocks of about ``BLOCK`` and numbered there. A vector is one row
of packed numbers for each block, the matrix one row for each two blocks that have entries
in common. A product takes each block of the vector to the entries that read it, adds up
there what goes to the same id, and brings these sums to the blocks of the result. So
no task holds more than one block of a vector, and what moves is two numbers for each sum.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ids in a block, on average.
BLOCK = 250_000


def placed(ids: DataFrame, n: int, block: int = BLOCK) -> DataFrame:
    """``ids`` (``n`` rows with an ``id`` of their own) with the ``block`` of each and its place ``at`` there, from 0."""
    dealt = ids.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(n / block)))).cast("int"))
    return dealt.withColumn("at", F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1)


def _kept(blocks: DataFrame) -> DataFrame:
    """The rows partitioned by ``block``, sorted and kept, so that a loop moves and sorts them once."""
    parts = 2 * (1 + (blocks.agg(F.max("block")).first()[0] or 0))
    return blocks.repartition(parts, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)


def packed(places: DataFrame, *columns: str) -> DataFrame:
    """``(block, *columns)``: the numbers of each block in the order of their places, as packed doubles or 64-bit ids. Kept in memory."""

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        return pa.table({"block": rows["block"][:1]} | {c: pa.array([rows[c].to_numpy().tobytes()], pa.binary()) for c in columns})

    kinds = ", ".join(f"{c} binary" for c in columns)
    return _kept(places.select("block", "at", *columns).groupBy("block").applyInArrow(pack, f"block int, {kinds}"))


def matrix_blocks(entries: DataFrame, places: DataFrame) -> DataFrame:
    """The matrix with the ``entries`` ``(src, dst, w)``, each pair at most once, for ``product``. Kept in memory."""

    def pack(rows: pa.Table) -> pa.Table:
        to = rows["to"].to_numpy()
        order = np.argsort(to, kind="stable")
        goals, starts = np.unique(to[order], return_index=True)
        parts = {
            "sources": rows["at"].to_numpy()[order].astype(np.int32), "weights": rows["w"].to_numpy()[order],
            "starts": starts.astype(np.int64), "goals": goals.astype(np.int32),
        }
        head = {"block": rows["block"][:1], "goal": rows["goal"][:1]}
        return pa.table(head | {c: pa.array([x.tobytes()], pa.binary()) for c, x in parts.items()})

    sources = places.select(F.col("id").alias("src"), "block", "at")
    goals = places.select(F.col("id").alias("dst"), F.col("block").alias("goal"), F.col("at").alias("to"))
    cells = entries.join(sources, "src").join(goals, "dst").select("block", "goal", "at", "to", "w").groupBy("block", "goal")
    return _kept(cells.applyInArrow(pack, "block int, goal int, sources binary, weights binary, starts binary, goals binary"))


def product(matrix: DataFrame, x: DataFrame, base: DataFrame) -> DataFrame:
    """``base`` plus, for each id, the sum of ``w * x[src]`` over the entries that lead to it: ``(block, x)``.

    ``x`` holds packed doubles in the column ``x``, ``base`` in the column ``base``, for every block.
    """

    def send(x: pa.Table, cells: pa.Table) -> pa.Table:
        values, sums = np.frombuffer(x["x"][0].as_py()), []
        for sources, weights, starts in zip(cells["sources"], cells["weights"], cells["starts"]):
            sent = values[np.frombuffer(sources.as_py(), np.int32)] * np.frombuffer(weights.as_py())
            sums.append(np.add.reduceat(sent, np.frombuffer(starts.as_py(), np.int64)).tobytes())
        return pa.table({"block": cells["goal"], "goals": cells["goals"], "sums": pa.array(sums, pa.binary())})

    def receive(sent: pa.Table, base: pa.Table) -> pa.Table:
        values = np.frombuffer(base["base"][0].as_py()).copy()
        for goals, sums in zip(sent["goals"], sent["sums"]):
            values[np.frombuffer(goals.as_py(), np.int32)] += np.frombuffer(sums.as_py())
        return pa.table({"block": base["block"], "x": pa.array([values.tobytes()], pa.binary())})

    sent = x.groupBy("block").cogroup(matrix.groupBy("block")).applyInArrow(send, "block int, goals binary, sums binary")
    return sent.groupBy("block").cogroup(base.groupBy("block")).applyInArrow(receive, "block int, x binary")


def largest_change(x: DataFrame, before: DataFrame) -> tuple[float, float]:
    """The largest change of a positive number of ``x`` as a share of it, and the sum of ``x``."""

    def compare(batches):
        for batch in batches:
            pairs = [(np.frombuffer(a.as_py()), np.frombuffer(b.as_py())) for a, b in zip(batch["x"], batch["before"])]
            change = [np.max(np.abs(a - b)[a > 0] / a[a > 0], initial=0.0) for a, b in pairs]
            yield pa.record_batch([pa.array(change, pa.float64()), pa.array([a.sum() for a, _ in pairs], pa.float64())], ["change", "total"])

    both = x.join(before.select("block", F.col("x").alias("before")), "block").select("x", "before")
    return tuple(both.mapInArrow(compare, "change double, total double").agg(F.max("change"), F.sum("total")).first())


def unpacked(x: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, x)`` of a vector; ``ids`` holds the packed ids of every block."""

    def unpack(batches):
        for batch in batches:
            for names, values in zip(batch["id"], batch["x"]):
                rows = pa.record_batch([pa.array(np.frombuffer(names.as_py(), np.int64)), pa.array(np.frombuffer(values.as_py()))], ["id", "x"])
                yield from (rows.slice(i, 10_000) for i in range(0, len(rows), 10_000))

    return x.join(ids, "block").select("id", "x").mapInArrow(unpack, "id bigint, x double")
