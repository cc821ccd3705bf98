"""Nearest vectors by inner product from balanced posting lists.

Vectors are lifted by one dimension so that the largest inner product becomes
the smallest distance. Centroids are fitted on a bounded sample; every vector is
posted to the list of its nearest centroid, and those near a border to several.
A query finds its centroids by walking a neighbour graph in memory and reads the
lists whose centroid is not much farther than the nearest one. The nearest few
come first: what they hold sets a score that items of the others must reach. How many lists
that takes depends on the table's size and on how its vectors are spread, so it
is measured: some queries are also answered exactly, over all vectors, and the
number grows until their neighbours are found. Lists above the block size are
divided, so no task holds more than one block of vectors and one of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.staging import stage_table

#: Most vectors that centroids are fitted on.
SAMPLE = 20_000
LIST_SIZE = 250
BLOCK = 4096
#: Lists that a vector is posted to, and how much farther than the nearest their centroids may be.
REPLICAS, REPLICA_RATIO = 4, 1.10
#: The same for the lists that a query reads, before recall is measured.
PROBES, PROBE_RATIO = 16, 1.6
#: Of these, the nearest ones that are scored first.
FIRST_LISTS = 3
#: Queries that are also answered exactly, and the share of their neighbours that must be found.
MEASURED, RECALL = 256, 0.95
NEIGHBOURS, BEAM = 16, 32


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Append the coordinate that gives every vector the same length."""
    rest = np.maximum(longest**2 - (vectors**2).sum(1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def balanced_centroids(sample: np.ndarray, list_size: int, seed: int = 7) -> np.ndarray:
    """Split the sample in two around its means until no part exceeds ``list_size``."""
    rng, todo, done = np.random.default_rng(seed), [np.arange(len(sample))], []
    while todo:
        part = todo.pop()
        points = sample[part]
        if len(part) <= list_size:
            done.append(points.mean(0))
            continue
        ends = points[rng.choice(len(part), 2, replace=False)]
        for _ in range(8):
            gap = np.subtract(*squared_distances(points, ends).T)
            near = gap <= 0
            if near.all() or not near.any():
                break
            ends = np.stack([points[near].mean(0), points[~near].mean(0)])
        # Neither side gets less than a quarter, which keeps the lists balanced.
        least = len(part) // 4
        order = np.argsort(gap, kind="stable")
        cut = int(np.clip(near.sum(), least, len(part) - least))
        todo += [part[order[:cut]], part[order[cut:]]]
    return np.array(done)


class CentroidGraph:
    """Greedy search over a graph that joins each centroid to its nearest and to some far ones."""

    def __init__(self, centroids: np.ndarray, neighbours: int = NEIGHBOURS, seed: int = 7):
        self.centroids, n = centroids, len(centroids)
        rng, near = np.random.default_rng(seed), []
        for i in range(0, n, 512):
            d = squared_distances(centroids[i : i + 512], centroids)
            near.append(np.argsort(d, axis=1, kind="stable")[:, 1 : neighbours + 1])
        links = np.concatenate(near) if near else np.zeros((0, 0), int)
        self.links = np.hstack([links, rng.integers(0, n, (n, 4))])
        self.entries = np.unique(np.linspace(0, n - 1, BEAM).astype(int))

    def search(self, queries: np.ndarray, k: int, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of about the ``k`` nearest centroids of each query, nearest first.

        All queries walk at once; a walk ends when its best ``beam`` centroids
        and all their neighbours have been seen. Where that would be about all
        centroids, they are compared without a walk.
        """
        q, n = len(queries), len(self.centroids)
        if beam * self.links.shape[1] >= n:
            far = squared_distances(queries, self.centroids)
            order = np.argsort(far, axis=1, kind="stable")[:, : min(k, beam)]
            return order, np.sqrt(np.take_along_axis(far, order, 1))
        best = np.tile(self.entries, (q, 1))
        far = np.full((q, n), np.inf, np.float32) if q else np.zeros((0, n), np.float32)
        opened = np.zeros((q, n), bool)
        rows = np.arange(q)[:, None]

        def look(who: np.ndarray, at: np.ndarray) -> None:
            new = np.isinf(far[who, at])
            who, at = np.divmod(np.unique(who[new] * n + at[new]), n)
            for i in range(0, len(who), 100_000):
                a, b = who[i : i + 100_000], at[i : i + 100_000]
                far[a, b] = ((queries[a] - self.centroids[b]) ** 2).sum(1)

        look(np.repeat(np.arange(q), best.shape[1]), best.reshape(-1))
        width = min(beam, n)
        while q:
            best = np.argpartition(far, width - 1, axis=1)[:, :width] if width < n else np.tile(np.arange(n), (q, 1))
            who, slot = np.nonzero(~opened[rows, best] & np.isfinite(far[rows, best]))
            if not len(who):
                break
            at = best[who, slot]
            opened[who, at] = True
            look(np.repeat(who, self.links.shape[1]), self.links[at].reshape(-1))
        order = np.take_along_axis(best, np.argsort(far[rows, best], axis=1, kind="stable"), 1)[:, :k]
        return order, np.sqrt(far[rows, order])


def near_lists(far: np.ndarray, ratio: float) -> np.ndarray:
    """Which of the distances, nearest first, are within ``ratio`` of the nearest."""
    return np.ones(far.shape, bool) if ratio == np.inf else far <= far[:, :1] * ratio + 1e-9


def exact_neighbours(items: DataFrame, asked: np.ndarray, keys: np.ndarray, k: int) -> DataFrame:
    """``(query, item)``: the ``k`` largest inner products of each row of ``asked`` with all of ``items``.

    Items whose key is the query's own are left out.
    """

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, ids = np.zeros((len(asked), 0)), np.zeros((len(asked), 0), np.int64)
        for batch in batches:
            if batch.empty:
                continue
            new = np.where(keys[:, None] == batch["key"].to_numpy(), -np.inf, asked @ np.stack(batch["v"].to_numpy()).T)
            scores = np.hstack([scores, new])
            ids = np.hstack([ids, np.broadcast_to(batch["item"].to_numpy(), new.shape)])
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            scores, ids = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)
        query, slot = np.nonzero(scores > -np.inf)
        yield pd.DataFrame({"query": query, "item": ids[query, slot], "score": scores[query, slot]})

    found = items.select("item", "v", "key").mapInPandas(best, "query bigint, item bigint, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "item")
    return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).select("query", "item")


def lists_to_read(graph: CentroidGraph, lifted: np.ndarray, wanted: np.ndarray, probes: int) -> tuple[int, float]:
    """How many lists a query must read, and how far they may be, to find ``RECALL`` of its neighbours.

    ``wanted`` has a row ``(query, item, list)`` for each list that holds a
    neighbour of a row of ``lifted``. In the end all lists are read.
    """
    n, ratio = len(graph.centroids), PROBE_RATIO
    _, pair = np.unique(wanted[:, :2], axis=0, return_inverse=True)
    while probes < n:
        ids, far = graph.search(lifted, probes, 2 * probes)
        row, slot = np.nonzero(near_lists(far, ratio))
        read = np.zeros((len(lifted), n), bool)
        read[row, ids[row, slot]] = True
        if (np.bincount(pair.reshape(-1), read[wanted[:, 0], wanted[:, 2]]) > 0).mean() >= RECALL:
            return probes, ratio
        probes, ratio = probes + max(1, probes // 4), 1 + (ratio - 1) * 1.25
    return n, np.inf


def _valid(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components and is not zero, as doubles."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), v.alias("v")).where(
        "vec_id is not null and v is not null"
    ).where(finite & F.exists("v", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int = PROBES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query.

    A query reads ``probes`` lists, or more where these hold too few of the true neighbours.

    Both tables hold ``vec_id, embedding``; vectors must have equal length. A
    query's own id is no candidate; equal scores go to the smaller id. Vectors
    that are null, zero or have null or non-finite components take no part. Equal
    vectors are searched once: of each, the ``k + 1`` smallest ids can appear in
    any answer, and only these are kept. Repeated ids count once.
    """
    spark = vectors.sparkSession
    rows = stage_table(_valid(vectors).withColumn("key", F.xxhash64("v")), "vectors")
    asked = stage_table(_valid(queries).withColumn("key", F.xxhash64("v")), "queries")
    smallest = Window.partitionBy("key", "v").orderBy("vec_id")
    members = stage_table(
        rows.dropDuplicates(["vec_id"]).withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1), "distinct-vectors"
    )
    items = members.where("n = 1").select(F.col("vec_id").alias("item"), "v", "key")
    stats = items.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")).first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if not stats["n"]:
        return empty
    longest = float(np.sqrt(stats["longest"]))
    share = min(1.0, SAMPLE / stats["n"])
    drawn = items.where(F.pmod(F.xxhash64("item", F.lit(3)), F.lit(1 << 30)) < share * (1 << 30)).select("item", "v").orderBy("item").limit(2 * SAMPLE)
    sample = np.array([r["v"] for r in drawn.collect()] or [items.first()["v"]])
    centroids = balanced_centroids(lift(sample, longest), max(2, int(LIST_SIZE * share)))

    # A query's length doesn't change its order, so it is scaled to the vectors' length.
    lift_query = lambda v: np.hstack([v / np.linalg.norm(v, axis=1)[:, None] * longest, np.zeros((len(v), 1))])

    def post(lists: int, ratio: float, is_query: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            graph = CentroidGraph(centroids)
            for batch in batches:
                for i in range(0, len(batch), 2048):
                    part = batch.iloc[i : i + 2048]
                    v = np.stack(part["v"].to_numpy())
                    ids, far = graph.search(lift_query(v) if is_query else lift(v, longest), lists, max(BEAM, 2 * lists))
                    row, slot = np.nonzero(near_lists(far, ratio))
                    yield pd.DataFrame({"item": part["item"].to_numpy()[row], "v": part["v"].to_numpy()[row], "list": ids[row, slot], "nth": slot})

        return run

    shape = "item bigint, v array<double>, list bigint, nth bigint"
    posted = stage_table(items.select("item", "v").mapInPandas(post(REPLICAS, REPLICA_RATIO, False), shape).drop("nth"), "postings")
    # Equal query vectors are searched once, under their smallest id.
    query_items = asked.groupBy("key", "v").agg(F.min("vec_id").alias("item")).select("item", "v", "key")
    query_items = stage_table(query_items, "query-vectors")
    measured = query_items.orderBy(F.xxhash64("item", F.lit(5)), "item").limit(MEASURED).collect()
    if not measured:
        return empty
    asking = np.array([r["v"] for r in measured])
    nearest = exact_neighbours(items, asking, np.array([r["key"] for r in measured]), k)
    places = stage_table(nearest, "exact-neighbours").join(posted.select("item", "list"), "item").select("query", "item", "list")
    wanted = np.array(places.collect(), np.int64).reshape(-1, 3)
    reach = lists_to_read(CentroidGraph(centroids), lift_query(asking), wanted, probes) if len(wanted) else (probes, PROBE_RATIO)
    routed = stage_table(query_items.select("item", "v").mapInPandas(post(*reach, True), shape), "routes")

    def score(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        """The ``k + 1`` best items of a block for each query, without those below the query's ``least``."""
        if block.empty or asking.empty:
            return pd.DataFrame({"query": [], "item": [], "score": []})
        block = block.sort_values("item")
        v, ids = np.stack(block["v"].to_numpy()), block["item"].to_numpy()
        out = []
        for i in range(0, len(asking), 512):
            part = asking.iloc[i : i + 512]
            scores = np.stack(part["v"].to_numpy()) @ v.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            scores = np.take_along_axis(scores, best, 1)
            least = part["least"].to_numpy()[:, None]
            row, slot = np.nonzero(scores >= least - 1e-12 * np.abs(least))  # the order of a sum may change its last digit
            out.append(pd.DataFrame({"query": part["item"].to_numpy()[row], "item": ids[best[row, slot]], "score": scores[row, slot]}))
        return pd.concat(out)

    def scored(routes: DataFrame) -> DataFrame:
        """``(query, item, score)`` over the lists of ``routes``, in blocks of bounded size."""
        # One row of counts for each centroid.
        blocks = lambda t, name: t.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
        sizes = F.broadcast(blocks(posted, "parts").join(blocks(routes, "query_parts"), "list"))
        spread = lambda t, own, other: (
            t.join(sizes, "list")
            .withColumn("a", F.pmod(F.xxhash64("item"), F.col(own)).cast("int"))
            .withColumn("b", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        )
        left = spread(posted, "parts", "query_parts").select("list", F.col("a").alias("part"), F.col("b").alias("query_part"), "item", "v")
        right = spread(routes, "query_parts", "parts").select("list", F.col("b").alias("part"), F.col("a").alias("query_part"), "item", "v", "least")
        keys = ["list", "part", "query_part"]
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(score, "query bigint, item bigint, score double")
        return found.groupBy("query", "item").agg(F.max("score").alias("score"))

    # The score that a query's last neighbour has after the first lists is one that all better items reach.
    first = stage_table(scored(routed.where(F.col("nth") < FIRST_LISTS).withColumn("least", F.lit(-np.inf))), "first-scores")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    least = first.withColumn("n", place).where(F.col("n") <= k + 1).groupBy(F.col("query").alias("item")).agg(
        F.min(F.when(F.col("n") == k + 1, F.col("score"))).alias("least")
    )
    later = routed.where(F.col("nth") >= FIRST_LISTS).join(stage_table(least, "least-scores"), "item", "left")
    later = later.withColumn("least", F.coalesce("least", F.lit(-np.inf)))
    found = first.union(scored(later)).groupBy("query", "item").agg(F.max("score").alias("score"))
    order = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    top = found.withColumnRenamed("item", "vec_id").withColumn("n", F.row_number().over(order("query"))).where(F.col("n") <= k + 1)
    same = members.select(F.col("vec_id").alias("other"), "key", "v")
    named = items.select("item", "key", "v").join(same, ["key", "v"]).select("item", "other")
    answers = (
        top.select("query", F.col("vec_id").alias("item"), "score").join(named, "item")
        .select("query", F.col("other").alias("vec_id"), "score")
        .withColumn("n", F.row_number().over(order("query"))).where(F.col("n") <= k + 1)
    )
    # Back to every query row: without itself, k of the k + 1 nearest remain.
    who = asked.select(F.col("vec_id").alias("query_id"), "key", "v").dropDuplicates(["query_id"]).join(query_items, ["key", "v"])
    full = stage_table(answers.select(F.col("query").alias("item"), "vec_id", "score"), "answers").join(
        who.select("query_id", "item"), "item"
    ).where("query_id != vec_id")
    ranked = full.withColumn("rank", F.row_number().over(order("query_id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
