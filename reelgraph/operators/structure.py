"""How vertices hold a graph together: core numbers and shares of shortest paths.

Like the operators of ``reelgraph.operators.graph`` these are joins and
aggregations over an edge table ``(src, dst)``, with the state of each vertex
checkpointed between rounds.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.operators.graph import both_directions, partitioned_edges, simple_edges, undirected_simple_edges, vertex_ids
from reelgraph.session import cut_lineage, cut_measured


def _peeled_cores(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(id, core)`` of the sources of a small edge table, by removing the vertex of least degree again and again.

    No core is below ``least``. Edges whose ``dst`` is null lead to vertices that outlast all sources.
    """

    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, list[int]] = {}
        degree: dict[int, int] = {}
        for batch in batches:
            for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
                degree[a] = degree.get(a, 0) + 1
                others = joined.setdefault(a, [])
                if b is not None:
                    others.append(b)
        waiting = [(d, v) for v, d in degree.items()]
        heapq.heapify(waiting)
        core: dict[int, int] = {}
        level = least
        while waiting:
            d, v = heapq.heappop(waiting)
            if v in core or d != degree[v]:
                continue
            core[v] = level = max(level, d)
            for other in joined[v]:
                if other not in core:
                    degree[other] -= 1
                    heapq.heappush(waiting, (degree[other], other))
        yield pa.record_batch([pa.array(core.keys(), pa.int64()), pa.array(core.values(), pa.int32())], ["id", "peeled"])

    return peel


def core_numbers(edges: DataFrame, in_memory: int = 100_000) -> DataFrame:
    """``(id, core, neighbours)``: the greatest k for which each vertex lies in the undirected k-core.

    Every vertex starts with its number of neighbours and takes, round after
    round, the greatest h for which h neighbours have at least h (Lü et al.,
    "The H-index of a network node", 2016). Values only fall, and once none
    does they are the core numbers. Neighbours are counted per value before they
    are ranked, so a hub brings one row for each distinct value.

    Each vertex also keeps how many neighbours back its value, that is, have at
    least the same. Those that fell tell their neighbours, and only a vertex with too
    few backers left looks at its neighbours again, so that a late round costs
    as much as the few vertices that it changes.

    Values above all that fell in a round, and those up to the least one that
    they fell to, are final. Once the others have at most ``in_memory`` edges,
    one task finishes them, as a long chain would take a round for each of its
    vertices. Vertices joined to no other have core 0.
    """
    both = both_directions(cut_lineage(undirected_simple_edges(edges)))
    degrees = both.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))
    state = cut_measured(degrees.select("id", "neighbours", F.col("neighbours").cast("int").alias("core"), F.lit(0).cast("bigint").alias("backers")))
    both = partitioned_edges(both, "dst")
    highest = Window.partitionBy("id").orderBy(F.desc("core"))
    touched = state.select("id", "core", "backers")
    least, most = 0, state.agg(F.max("core")).first()[0]
    try:
        while most is not None:
            is_open = (F.col("core") > least) & (F.col("core") <= most)
            if (state.where(is_open).agg(F.sum("neighbours")).first()[0] or 0) <= 2 * in_memory:
                sources = state.where(is_open).select(F.col("id").alias("src"))
                targets = state.where(F.col("core") > least).select(F.col("id").alias("dst"), is_open.alias("open"))
                left = both.join(sources, "src").join(targets, "dst").select("src", F.when(F.col("open"), F.col("dst")).alias("dst"))
                peeled = left.repartition(1).mapInArrow(_peeled_cores(least), "id bigint, peeled int")
                final = F.when(is_open, F.coalesce("peeled", F.lit(least))).otherwise(F.col("core"))
                state = cut_measured(state.join(peeled, "id", "left").select("id", "neighbours", final.alias("core")))
                break
            # Edges lie both ways, so those that end in a vertex name all its neighbours.
            unbacked = touched.where("backers < core").select(F.col("id").alias("dst"))
            asked = both.join(unbacked, "dst").select(F.col("dst").alias("id"), "src")
            held = asked.join(state.select(F.col("id").alias("src"), "core"), "src").groupBy("id", "core").agg(F.count(F.lit(1)).alias("n"))
            held = held.withColumn("n", F.sum("n").over(highest))
            # Of the values that give the same h, the one with most neighbours counts all that have at least h.
            best = held.groupBy("id").agg(F.max(F.struct(F.least("core", "n").cast("int").alias("h"), "n")).alias("best"))
            new = best.select("id", F.col("best.h").alias("new"), F.col("best.n").alias("left"))
            new = new.unionByName(touched.where("backers >= core").select("id", F.col("core").alias("new"), F.col("backers").alias("left")))
            state = cut_measured(
                state.join(new, "id", "left").select(
                    "id", "neighbours", F.coalesce("new", "core").alias("core"), F.coalesce("left", "backers").alias("backers"), F.col("core").alias("before")
                )
            )
            fell = state.where("core < before")
            least, most = fell.agg(F.min("core"), F.max("before")).first()
            told = both.join(fell.select(F.col("id").alias("dst"), F.col("core").alias("low"), F.col("before").alias("high")), "dst")
            told = told.select(F.col("src").alias("id"), "low", "high").join(state.select("id", "core", "backers"), "id")
            lost = told.where("low < core and core <= high").groupBy("id", "core", "backers").agg(F.count(F.lit(1)).alias("n"))
            touched = cut_measured(lost.select("id", "core", (F.col("backers") - F.col("n")).alias("backers")))
    finally:
        both.unpersist()
    return vertex_ids(edges).join(state, "id", "left").select(
        "id", F.coalesce("core", F.lit(0)).cast("int").alias("core"), F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours")
    )


def shortest_path_shares(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """``(id, distance, carried)``: how much of the reach of some seeds passes through each vertex.

    ``distances`` holds ``id, distance`` for every vertex within reach, seeds at
    0. ``carried`` sums, over all vertices farther away, the share of their
    shortest paths from any seed that contain the vertex. Paths are counted
    outwards, one distance after the other, and the shares are summed on the way
    back (Brandes, "A faster algorithm for betweenness centrality", 2001).
    Repeated edges count once.
    """
    distances = cut_lineage(distances.select("id", "distance"))
    farthest = distances.agg(F.max("distance")).first()[0] or 0
    end = lambda name: distances.select(F.col("id").alias(name), F.col("distance").alias(f"{name}_distance"))
    steps = simple_edges(edges).join(end("src"), "src").join(end("dst"), "dst").where("dst_distance = src_distance + 1")
    steps = cut_lineage(steps.select("src", "dst", F.col("src_distance").alias("distance")))

    at = distances.where("distance = 0").select("id", F.lit(1.0).alias("paths"))
    levels = [at]
    for d in range(farthest):
        sent = steps.where(F.col("distance") == d).join(at.withColumnRenamed("id", "src"), "src")
        at = cut_lineage(sent.groupBy(F.col("dst").alias("id")).agg(F.sum("paths").alias("paths")))
        levels.append(at)

    carried = levels[-1].select("id", "paths", F.lit(0.0).alias("carried"))
    found = carried.withColumn("distance", F.lit(farthest))
    for d in reversed(range(farthest)):
        share = carried.select(F.col("id").alias("dst"), ((F.col("carried") + 1) / F.col("paths")).alias("share"))
        back = steps.where(F.col("distance") == d).join(share, "dst").groupBy(F.col("src").alias("id")).agg(F.sum("share").alias("share"))
        carried = cut_lineage(
            levels[d].join(back, "id", "left").select("id", "paths", F.coalesce(F.col("paths") * F.col("share"), F.lit(0.0)).alias("carried"))
        )
        found = found.unionByName(carried.withColumn("distance", F.lit(d)))
    return found.select("id", F.col("distance").cast("int").alias("distance"), "carried")
