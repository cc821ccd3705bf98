"""Relational operators composed from DataFrame built-ins.

They keep the work on the executors: aggregations run partial-then-final
(map-side combine), joins let Catalyst and adaptive execution choose the
strategy, and per-group limits use a window whose group limit Spark applies
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list:
    if isinstance(cs, (str, Column)):
        return [cs]
    return list(cs)


def least_row_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    nulls_last: Iterable[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row least by ``order`` (nulls first, except the
    columns named in ``nulls_last``), optionally with the number of rows per key.

    Implemented as ``min(struct(...))``, an ordinary partial aggregation, so a
    key with many rows never gathers them in one task.
    """
    keys = _cols(key)
    nulls_last = set(nulls_last)
    parts = []
    for c in order:
        if c in nulls_last:
            parts.append(F.col(c).isNull().alias(f"__null_{c}"))
        parts.append(F.col(c).alias(c))
    payload = [c for c in df.columns if c not in keys and c not in order]
    parts.extend(F.col(c).alias(c) for c in payload)
    aggs = [F.min(F.struct(*parts)).alias("__best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"__best.{c}").alias(c) for c in df.columns if c not in keys]
    extra = [count_as] if count_as else []
    return out.select(*keys, *picked, *extra)


def latest_row_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row greatest by ``order`` (then by the remaining
    columns), optionally with the number of rows per key. A partial
    ``max(struct(...))`` aggregation."""
    keys = _cols(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    aggs = [F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("__best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"__best.{c}").alias(c) for c in df.columns if c not in keys]
    extra = [count_as] if count_as else []
    return out.select(*keys, *picked, *extra)


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    on_orphan: str = "error",
    order: Sequence[str] | None = None,
    nulls_last: Iterable[str] = (),
) -> DataFrame:
    """Attach one dimension row per key to every fact row.

    The dimension is first reduced to its least row per key (``order``), so a
    repeated key never multiplies facts. ``on_orphan`` decides what happens to
    a fact whose key has no dimension row: ``'error'`` fails the job naming
    the key, ``'drop'`` skips the fact, ``'keep'`` keeps it with nulls.
    """
    if on_orphan not in ("error", "drop", "keep"):
        raise ValueError(f"on_orphan must be 'error', 'drop' or 'keep', not {on_orphan!r}")
    order = list(order or [c for c in dim.columns if c != key])
    one = least_row_per_key(dim, key, order, nulls_last=nulls_last).withColumn("__matched", F.lit(True))
    # Adaptive execution splits a hot key only if the join reads both sides straight from a shuffle, not from an aggregate.
    joined = facts.join(one.hint("rebalance"), key, "left")
    if on_orphan == "drop":
        joined = joined.where(F.col("__matched"))
    elif on_orphan == "error":
        joined = joined.where(
            F.coalesce(
                F.col("__matched"),
                F.raise_error(F.concat(F.lit(f"no dimension row for {key} "), F.col(key).cast("string"))).cast("boolean"),
            )
        )
    return joined.drop("__matched")


def unmatched_keys(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Keys present on one side only: ``(key, missing_side)`` where
    ``missing_side`` names the side that lacks the key."""
    lk = left.select(key).distinct()
    rk = right.select(key).distinct()
    return lk.join(rk, key, "left_anti").withColumn("missing_side", F.lit(right_name)).unionByName(
        rk.join(lk, key, "left_anti").withColumn("missing_side", F.lit(left_name))
    )


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a per-partition
    top-k followed by a merge (``TakeOrderedAndProject``), never a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of every group with their 1-based ``position``.

    ``row_number() <= k`` lets Spark insert a window group limit on each
    partition before the shuffle, so only ``k`` rows per group and partition
    move, however large a group is.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def group_collect_sorted(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Each key's values as one ascending array, repeats kept.

    Values are first counted per ``(key, value)`` (partial aggregation), and
    the array is rebuilt from those counts, so the shuffle carries one row per
    distinct value rather than one per input row.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    runs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("__n").alias("n"))))
    return counted.groupBy(key).agg(
        F.flatten(F.transform(runs, lambda r: F.array_repeat(r["v"], r["n"].cast("int")))).alias(out)
    )
