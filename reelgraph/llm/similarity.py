"""From band hashes to groups of similar items: candidates, exact checks, components.

Shared by the operators that look for near copies. An item is a number with a
text; items whose signatures agree in a band share a bucket. All items of a bucket
are first compared with one of them, its head, so that n near copies cost n
comparisons. What this leaves in different components is compared exactly: no two
items of a bucket end in different components unless their own texts, or pairs
between the two components, were found unlike.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.staging import stage_table

#: Items on each side of a block of comparisons, on average.
BLOCK = 200
#: Buckets beyond a block get new heads while this share of the comparisons finds a link.
WORTHWHILE = 0.1
#: Links that one task joins.
LINKS = 500_000
#: Shingles that a block of comparisons looks at in one step.
STEP = 20_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number (the finaliser of splitmix64)."""
    x = x + MIX
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def band_hashes(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One signed 64-bit hash for each run of ``rows`` values of each signature."""
    n, m = signatures.shape
    parts = signatures.reshape(n, m // rows, rows)
    out = np.broadcast_to(np.arange(m // rows, dtype=np.uint64), (n, m // rows)).copy()
    for i in range(rows):
        out = mix(out ^ parts[:, :, i])
    return out.view(np.int64)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Of two arrays without repeats."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(len(a) + len(b) - common, 1)


def similar_pairs(pairs: DataFrame, texts: DataFrame, shingles: Callable[[str], np.ndarray], threshold: float) -> DataFrame:
    """Those ``(id, rep)`` pairs whose texts' shingle sets have at least this Jaccard similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.array([])
        for batch in batches:
            found = []
            for rep, a, b in zip(batch.column("rep").to_pylist(), batch.column("a"), batch.column("b")):
                if rep != last:
                    last, known = rep, shingles(b.as_py())
                found.append(jaccard(shingles(a.as_py()), known) >= threshold)
            yield batch.select(["id", "rep"]).filter(pa.array(found, pa.bool_()))

    with_texts = pairs.join(texts.select("id", F.col("text").alias("a")), "id").join(
        texts.select(F.col("id").alias("rep"), F.col("text").alias("b")), "rep"
    )
    return with_texts.select("id", "rep", "a", "b").mapInArrow(check, "id bigint, rep bigint")


def _common_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each of the sets ``left`` has in common with each of ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(names) > 1
    keep = shared[names]
    column, owner = (np.cumsum(shared) - 1)[names][keep], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), STEP):
        a, b = np.searchsorted(column, [start, start + STEP])
        marks = np.zeros((len(sets), STEP), np.float32)
        marks[owner[a:b], column[a:b] - start] = 1
        common += marks[left] @ marks[right].T
    return common


def _links_between_components(items: DataFrame, texts: DataFrame, shingles: Callable[[str], np.ndarray], threshold: float) -> DataFrame:
    """Links ``(id, rep)`` between components of which a bucket holds similar items.

    ``items``: ``id, band, component``. The items outside the component of the
    bucket's head meet all items of the bucket, in blocks on both sides. A block
    links each component to the first one that its similar items lead to, so it
    returns fewer links than it has components.
    """

    def compare(block: pa.Table) -> pa.Table:
        component = block.column("component").to_numpy()
        sets = [shingles(t) for t in block.column("text").to_pylist()]
        apart = block.column("apart").to_numpy()
        right = np.flatnonzero(~apart)
        left = np.flatnonzero(apart) if apart.any() else right
        size = np.array([len(x) for x in sets])
        common = _common_shingles(sets, left, right)
        similar = common >= threshold * (size[left][:, None] + size[right] - common)
        i, j = np.nonzero(similar & (component[left][:, None] != component[right]))
        names, node = np.unique(component, return_inverse=True)
        linked = np.zeros((len(names), len(names)), bool)
        linked[node[left[i]], node[right[j]]] = True
        linked |= linked.T
        first, before = np.arange(len(names)), None
        while before is None or (first != before).any():
            before, first = first, np.minimum(first, np.where(linked, first, len(names)).min(1, initial=len(names)))
        one = np.flatnonzero(first != np.arange(len(names)))
        return pa.table({"id": names[one], "rep": names[first[one]]})

    head = items.groupBy("band").agg(F.min_by("component", F.xxhash64("id")).alias("main"))
    apart = F.col("component") != F.col("main")
    sizes = items.join(head, "band").groupBy("band", "main").agg(F.count_if(apart).alias("m"), F.count(F.lit(1)).alias("n"))
    blocks = sizes.select("band", "main", F.ceil(F.col("m") / BLOCK).alias("rows"), F.ceil(F.col("n") / BLOCK).alias("columns"))
    every = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    own = lambda n: F.array(F.pmod(F.xxhash64("id", "band"), F.col(n)))
    cells = lambda rows, columns, side: F.struct(rows.alias("rows"), columns.alias("columns"), F.lit(side).alias("apart"))
    # A bucket of one block needs no second copy of its items.
    sides = F.when(apart & (F.col("columns") > 1), F.array(cells(every("rows"), own("columns"), False), cells(own("rows"), every("columns"), True)))
    sides = sides.otherwise(F.array(cells(every("rows"), own("columns"), False)))
    placed = items.join(stage_table(blocks, "blocks"), "band").join(texts, "id").select("id", "band", "component", "text", F.explode(sides).alias("at"))
    placed = placed.select("id", "band", "component", "text", "at.apart", F.explode("at.rows").alias("row"), "at.columns")
    placed = placed.select("id", "band", "component", "text", "apart", "row", F.explode("columns").alias("column"))
    return placed.groupBy("band", "row", "column").applyInArrow(compare, "id bigint, rep bigint")


def _different_buckets(items: DataFrame) -> DataFrame:
    """One ``band`` of all those that hold the same items; ``items`` has each ``id, band`` once."""
    same = [F.count(F.lit(1)).alias("n"), F.min("id").alias("a"), F.max("id").alias("b")]
    same += [F.bit_xor(F.xxhash64("id", F.lit(seed))).alias(f"h{seed}") for seed in (0, 1)]
    return items.groupBy("band").agg(*same).groupBy("n", "a", "b", "h0", "h1").agg(F.min("band").alias("band")).select("band")


def similar_classes(
    banded: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    shingles: Callable[[str], np.ndarray],
    threshold: float,
) -> DataFrame:
    """``(id, component)`` of all items joined by verified links, as ``components`` returns them.

    ``banded``: ``id, bands array<bigint>``; an id may repeat with the same bands.
    ``fetch_texts`` gets a table of ids and returns ``id, text`` for them.
    """
    entries = banded.select("id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("band")
    # Tables that are joined by bucket are written first, so that a bucket with very many items can be split.
    items = stage_table(entries.join(stage_table(shared, "buckets"), "band").distinct(), "candidates")
    # Near copies agree in many bands. Of buckets with the same items, one is enough.
    items = stage_table(items.join(_different_buckets(items), "band", "left_semi"), "candidates-once")
    texts = stage_table(fetch_texts(items.select("id").distinct()), "candidate-texts")
    items, joined, turn = items.withColumn("component", F.col("id")), None, 0
    compared = items
    while True:
        # Another head each time.
        head = F.min_by(F.struct(F.col("id").alias("rep"), F.col("component").alias("main")), F.xxhash64("id", F.lit(turn)))
        heads = stage_table(compared.groupBy("band").agg(head.alias("head")).select("band", "head.*"), "bucket-heads")
        pairs = compared.join(heads, "band").where("component != main").select("id", "rep").distinct()
        pairs = stage_table(pairs, "pairs")
        links = stage_table(similar_pairs(pairs, texts, shingles, threshold), "links")
        joined = components(links, joined)
        items = items.select("id", "band").join(joined, "id", "left").select("id", "band", F.coalesce("component", "id").alias("component"))
        # A bucket of two items has been compared in full.
        size = items.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count(F.lit(1)).alias("n"))
        left = stage_table(size.where("a < b and n > 2").select("band", "n"), "open-buckets")
        items = stage_table(items.join(left, "band"), "open-items")
        compared, turn = items.where(F.col("n") > BLOCK), turn + 1
        if compared.isEmpty() or links.count() < WORTHWHILE * pairs.count():
            break
    return components(_links_between_components(items.drop("n"), texts, shingles, threshold), joined)


def _local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one partition: each item with the smallest one it is linked to.

    So many links of one group become one fewer than it has items. The partition holds all links of the items in ``id``. Such an item is at rest
    if its links lead to one smaller item alone, or to larger ones only.
    """
    parent: dict[int, int] = {}
    nearest: dict[int, int] = {}
    at_rest = True

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for x, y in zip(batch.column("id").to_pylist(), batch.column("rep").to_pylist()):
            known = nearest.setdefault(x, y)
            at_rest = at_rest and (known == y or min(known, y) > x)
            a, b = root(x), root(y)
            parent[max(a, b)] = min(a, b)
    rows = [(x, r, x in nearest) for x in parent if (r := root(x)) != x]
    ids, roots, own = zip(*rows) if rows else ((), (), ())
    yield pa.record_batch(
        [pa.array(ids, pa.int64()), pa.array(roots, pa.int64()), pa.array(own, pa.bool_()), pa.array([at_rest] * len(rows), pa.bool_())],
        ["id", "rep", "own", "at_rest"],
    )


def components(links: DataFrame, joined: DataFrame | None = None) -> DataFrame:
    """``(id, component)`` for linked items other than the smallest of their component, which names it.

    ``joined``: an earlier result that ``links`` are added to. First every task
    joins the links that it reads, about ``LINKS``, into trees. If that took more
    than one task, every round brings all links of an item into one partition and
    joins what is linked there. It ends when a round finds that all links led
    straight to an item that is the smallest of its component.
    """
    links = stage_table(links.select("id", "rep"), "all-links")
    if joined is not None:
        links = links.union(joined.select("id", F.col("component").alias("rep")))
    found = "id bigint, rep bigint, own boolean, at_rest boolean"
    tasks = max(1, math.ceil(links.count() / LINKS))
    # An item may be linked through many buckets; what follows needs no more than a tree.
    links = stage_table(links.coalesce(tasks).mapInArrow(_local_roots, found).select("id", "rep"), "link-trees")
    if tasks == 1:
        return links.select("id", F.col("rep").alias("component"))
    while True:
        both = links.select(F.explode(F.array(F.struct("id", "rep"), F.struct(F.col("rep").alias("id"), F.col("id").alias("rep")))).alias("link"))
        roots = both.select("link.*").repartition("id").mapInArrow(_local_roots, found)
        roots = stage_table(roots, "roots")
        if roots.agg(F.count_if(~F.col("at_rest"))).first()[0] == 0:
            return roots.where("own").select("id", F.col("rep").alias("component"))
        links = roots.select("id", "rep")
