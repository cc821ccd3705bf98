"""Graph operators over an edge table ``(src, dst)`` (``src`` follows ``dst``).

There is no graph runtime: every operator is joins and aggregations on
DataFrames. Iterative operators keep the static edge table hash-partitioned
by source and persisted, carry only per-vertex state between rounds, and cut
the lineage of that state every round through the session's reliable
checkpoint folder (or a written table in it), so a lost executor recomputes
one round and plans never grow with the number of rounds.

Hot vertices (one user may be followed by a few percent of all edges) are
handled by partial aggregation before every shuffle on the target and by
adaptive skew-join splitting on the source side; nothing gathers a vertex's
neighbours into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.columns import damped_score
from reelgraph.operators.matrix import largest_change, matrix_blocks, packed, placed, product, unpacked
from reelgraph.operators.relational import group_collect_sorted
from reelgraph.session import cut_lineage, path_exists

# Two-hop paths that one task makes.
PATHS_PER_TASK = 2_000_000


# --- basic structure -----------------------------------------------------------

def vertex_ids(edges: DataFrame) -> DataFrame:
    """Every id that occurs at either end of an edge."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)``: edges leaving each source, repeats and self-loops counted."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def source_vertex_count(edges: DataFrame) -> DataFrame:
    """One row ``n``: the number of distinct sources (0 for no edges)."""
    return edges.agg(F.count_distinct("src").alias("n"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(id, following)``: each source's targets as an ascending array, repeats kept."""
    return group_collect_sorted(edges.select(F.col("src").alias("id"), "dst"), "id", "dst", "following")


def simple_edges(edges: DataFrame) -> DataFrame:
    """Each directed edge once, self-loops removed."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def undirected_simple_edges(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as ``(a, b)`` with ``a < b``."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """``(a, b)`` pairs as directed ``(src, dst)`` rows both ways."""
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def partitioned_edges(edges: DataFrame, key: str = "src", rows: int | None = None) -> DataFrame:
    """Hash-partition edges by ``key`` once and keep them, sorted, for every round.

    As their number of partitions is fixed, a join on ``key`` brings its other side
    to them and neither moves nor sorts the edges again. It follows ``rows``, about
    how many there are (counted when not given), so that few edges make few tasks.
    """
    rows = edges.count() if rows is None else rows
    usual = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, math.ceil(rows / 1_000_000), min(usual, math.ceil(rows / 50_000)))
    return edges.repartition(parts, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)


def two_hop_pairs(first: DataFrame, second: DataFrame, *counts: Column, per_task: int = PATHS_PER_TASK) -> DataFrame:
    """``counts`` over the paths from each ``user_id`` to each ``candidate_id`` other than itself.

    ``first`` (``user_id, via``) leads to the middle account, ``second`` (``via, candidate_id``)
    on from there. A few edges can make very many paths, so the number of tasks follows that of
    the paths, about ``per_task`` for each. Paths through a hub are dealt to several tasks.
    """
    size = lambda side, n: side.groupBy("via").agg(F.count(F.lit(1)).alias(n))
    sizes = size(first, "n_first").join(size(second, "n_second"), "via").select("via", (F.col("n_first") * F.col("n_second")).alias("paths"))
    sizes = cut_lineage(sizes)
    usual = int(first.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(usual, math.ceil((sizes.agg(F.sum("paths")).first()[0] or 0) / per_task))
    hubs = sizes.where(F.col("paths") > per_task).select("via", F.ceil(F.col("paths") / per_task).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    left = first.join(hubs, "via", "left").withColumn("part", F.pmod(F.xxhash64("user_id"), parts)).drop("parts")
    right = second.join(hubs, "via", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("parts")
    paths = left.repartition(tasks, "via", "part").join(right.repartition(tasks, "via", "part"), ["via", "part"])
    # Few pairs have many paths, so counting before the shuffle would hardly make it smaller.
    paths = paths.where("user_id != candidate_id").drop("via", "part").repartition(tasks, "user_id", "candidate_id")
    return paths.groupBy("user_id", "candidate_id").agg(*counts)


# --- hop distances (breadth-first search with saved rounds) ---------------------

def _round_path(state_dir: str, d: int) -> str:
    return f"{state_dir.rstrip('/')}/round={d:03d}"


def completed_rounds(spark, state_dir: str, max_hops: int) -> int:
    """The last round ``d`` such that rounds 0..d were all written completely
    (a round is complete once its ``_SUCCESS`` marker exists); -1 if none."""
    last = -1
    for d in range(max_hops + 1):
        if path_exists(spark, _round_path(state_dir, d) + "/_SUCCESS"):
            last = d
        else:
            break
    return last


def bfs_distances(
    edges: DataFrame,
    seeds: Sequence[int],
    max_hops: int,
    state_dir: str,
    per_seed: bool = False,
) -> DataFrame:
    """Least number of hops from the seeds to every vertex within ``max_hops``.

    A seed counts only if it has an outgoing edge, be it to itself. Returns ``(id, distance)``
    (nearest seed) or ``(seed, id, distance)`` with ``per_seed``.

    Round ``d`` writes the vertices first reached at distance ``d`` to
    ``state_dir/round=ddd`` as Parquet. Only the frontier is expanded, and a
    candidate is kept only if no earlier round reached it. A run that finds
    complete rounds in ``state_dir`` continues after the last one; a partly
    written round (no ``_SUCCESS`` marker) is rewritten. Reading rounds back
    from files also gives Catalyst exact frontier sizes, so it broadcasts a
    small frontier and shuffles a large one.
    """
    spark = edges.sparkSession
    seeds = [int(s) for s in seeds]
    keys = ["seed", "id"] if per_seed else ["id"]
    adj = partitioned_edges(simple_edges(edges), rows=edges.count())
    try:
        last = completed_rounds(spark, state_dir, max_hops)
        if last < 0:
            start = edges.where(F.col("src").isin(seeds)).select(F.col("src").alias("id")).distinct()
            if per_seed:
                start = start.withColumn("seed", F.col("id"))
            start.select(*keys, F.lit(0).cast("int").alias("distance")).write.mode("overwrite").parquet(
                _round_path(state_dir, 0)
            )
            last = 0
        for d in range(last + 1, max_hops + 1):
            frontier = spark.read.parquet(_round_path(state_dir, d - 1))
            if frontier.isEmpty():
                spark.createDataFrame([], frontier.schema).write.mode("overwrite").parquet(_round_path(state_dir, d))
                continue
            visited = spark.read.parquet(*[_round_path(state_dir, r) for r in range(d)]).select(*keys)
            reached = frontier.join(adj, frontier["id"] == adj["src"]).select(
                *([frontier["seed"]] if per_seed else []), adj["dst"].alias("id")
            ).distinct()
            new = reached.join(visited, keys, "left_anti").select(*keys, F.lit(d).cast("int").alias("distance"))
            new.write.mode("overwrite").parquet(_round_path(state_dir, d))
    finally:
        adj.unpersist()
    return spark.read.parquet(*[_round_path(state_dir, r) for r in range(max_hops + 1)]).select(*keys, "distance")



# --- the project's rank variant -----------------------------------------------------

def rank_start(edges: DataFrame) -> tuple[DataFrame, int]:
    """Start state of the rank job: every endpoint with its out-degree and rank
    1/N, where N counts vertices with an outgoing edge. Returns ``(vertices, N)``."""
    deg = out_degrees(edges)
    n = deg.count()
    verts = vertex_ids(edges).join(deg, "id", "left").select(
        "id", F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("out_degree")
    )
    rank = F.lit(1.0 / n) if n else F.lit(None).cast("double")
    return verts.withColumn("rank", rank), n


def rank_contributions(edges: DataFrame) -> DataFrame:
    """One message round from the start state: per target, the sum over its
    incoming edges of (1/N) / out_degree(source)."""
    verts, n = rank_start(edges)
    if n == 0:
        return edges.sparkSession.createDataFrame([], "id BIGINT, contribution DOUBLE")
    share = verts.where(F.col("out_degree") > 0).select(
        F.col("id").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share")
    )
    weighted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    return (
        weighted.join(share, "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("share") * F.col("mult")).alias("contribution"))
    )


def edge_weights(edges: DataFrame) -> DataFrame:
    """``(src, dst, w)`` with ``w = copies / out_degree(src)``: repeated edges
    are merged into one row carrying their weight."""
    weighted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return weighted.join(deg, "src").select("src", "dst", (F.col("mult") / F.col("out_degree")).alias("w"))


def pagerank_variant(edges: DataFrame, damping: float = 0.85, iterations: int = 10) -> DataFrame:
    """The project's ten-round, unnormalised rank: ``(id, out_degree, rank)``.

    N counts vertices with an outgoing edge; every endpoint starts at 1/N;
    each round every vertex with an incoming edge becomes
    ``(1-a)/N + a * sum(rank(u) / out(u))`` over its incoming edges (repeats
    weigh, self-loops count); a vertex with no incoming edge keeps 1/N. Rank
    on vertices without outgoing edges is not redistributed.
    """
    spark = edges.sparkSession
    verts, n = rank_start(edges)
    if n == 0:
        return spark.createDataFrame([], "id BIGINT, out_degree BIGINT, rank DOUBLE")
    w = partitioned_edges(edge_weights(edges), rows=edges.count())
    verts = verts.repartition("id").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = verts
    try:
        for _ in range(iterations):
            msgs = (
                w.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("rank") * F.col("w")).alias("msg"))
            )
            ranks = cut_lineage(
                verts.join(msgs, "id", "left").select(
                    "id",
                    "out_degree",
                    F.when(F.col("msg").isNull(), F.lit(1.0 / n))
                    .otherwise(damped_score("msg", damping, float(n)))
                    .alias("rank"),
                )
            )
    finally:
        w.unpersist()
        verts.unpersist()
    return ranks


# --- textbook and personalised PageRank -----------------------------------------------

def _power_iteration(
    edges: DataFrame,
    damping: float,
    restart: dict[int, float] | None,
    tol: float,
    max_iter: int,
    stretch: int,
) -> DataFrame:
    """PageRank whose dangling rank returns along the teleport vector ``r``.

    ``restart=None`` teleports uniformly over all n vertices; otherwise to the
    given restart vector. When dangling rank follows the teleport vector, the
    ranks are the solution of ``x = (1-d) r + d * sum(x(u) / out(u))``,
    normalised to sum 1, so the loop needs no per-round global sum.

    Rounds run in stretches of ``stretch`` without an action; after each
    stretch the state is checkpointed and the largest relative change over
    the stretch is measured. It stops when that change is below ``tol``,
    which bounds the change of any later round.
    """
    spark = edges.sparkSession
    verts = vertex_ids(edges)
    if restart:
        seeds_df = spark.createDataFrame([(int(k), float(v)) for k, v in restart.items()], "id BIGINT, r DOUBLE")
        verts = verts.unionByName(seeds_df.select("id")).distinct().join(seeds_df, "id", "left")
        verts = verts.select("id", F.coalesce(F.col("r"), F.lit(0.0)).alias("r"))
    verts = cut_lineage(verts)
    n = verts.count()
    if n == 0:
        return spark.createDataFrame([], "id BIGINT, rank DOUBLE")
    if not restart:
        verts = verts.withColumn("r", F.lit(1.0 / n))
    places = cut_lineage(placed(verts.withColumn("base", F.lit(1.0 - damping) * F.col("r")), n))
    vectors = packed(places, "id", "r", "base")
    w = matrix_blocks(edge_weights(edges).withColumn("w", F.lit(damping) * F.col("w")), places)
    x = vectors.select("block", F.col("r").alias("x"))
    base = vectors.select("block", "base")
    done = 0
    try:
        while done < max_iter:
            start = x
            for _ in range(min(stretch, max_iter - done)):
                # Each round reads the previous state once, so the plan of a
                # stretch grows linearly with its length.
                x = product(w, x, base)
                done += 1
            x = cut_lineage(x)
            delta, total = largest_change(x, start)
            if delta < tol:
                break
        else:
            raise RuntimeError(f"ranks still change after {max_iter} rounds")
        result = cut_lineage(unpacked(x, vectors.select("block", "id")).select("id", (F.col("x") / total).alias("rank")))
    finally:
        w.unpersist()
        vectors.unpersist()
    return result


def standard_pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-8, max_iter: int = 400, stretch: int = 10
) -> DataFrame:
    """Textbook PageRank: uniform teleport over all vertices, rank of vertices
    without outgoing edges spread evenly, ranks summing to 1."""
    return _power_iteration(edges, damping, None, tol, max_iter, stretch)


def personalized_pagerank(
    edges: DataFrame,
    seeds: Sequence[int],
    damping: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 400,
    stretch: int = 10,
    min_rank: float = 1e-12,
) -> DataFrame:
    """PageRank restarting at the seeds (equal shares); dangling rank also
    returns to the seeds. Rows with rank above ``min_rank``, which is not negative.

    Only vertices that the seeds reach have any rank, so the rounds leave out all
    other edges."""
    seeds = sorted({int(s) for s in seeds})
    restart = {s: 1.0 / len(seeds) for s in seeds}
    start = edges.sparkSession.createDataFrame([(s, 0) for s in seeds], "id BIGINT, c BIGINT")
    reached = _flood(edges.select("src", "dst").distinct(), start).select(F.col("id").alias("src"))
    return _power_iteration(edges.join(reached, "src", "left_semi"), damping, restart, tol, max_iter, stretch).where(F.col("rank") > min_rank)


# --- connected components --------------------------------------------------------------

def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
    return (row["n"], row["h"])


def weakly_connected_components(edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """``(id, component, size)``: the smallest id of each vertex's undirected component.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014) on the edge set
    until it stops changing, which takes a logarithmic number of rounds; the
    result is one star per component centred on its smallest id.
    """
    spark = edges.sparkSession
    verts = vertex_ids(edges).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = cut_lineage(undirected_simple_edges(edges))
    before = _fingerprint(pairs)
    try:
        for _ in range(max_iter):
            # large-star: connect every larger neighbour of u to the least of u's neighbourhood.
            both = both_directions(pairs)
            m = both.groupBy("src").agg(F.min("dst").alias("m"))
            large = both.join(m, "src").where(F.col("dst") > F.col("src")).select(
                F.col("dst").alias("a"), F.least(F.col("m"), F.col("src")).alias("b")
            )
            large = large.where(F.col("a") != F.col("b")).select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
            # small-star: connect u and its smaller neighbours to the least of them.
            down = both_directions(large).where(F.col("dst") < F.col("src"))
            m2 = down.groupBy("src").agg(F.min("dst").alias("m"))
            small = down.join(m2, "src").select(F.col("dst").alias("x"), F.col("m")).union(
                m2.select(F.col("src").alias("x"), F.col("m"))
            )
            pairs = cut_lineage(
                small.where(F.col("x") != F.col("m"))
                .select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b"))
                .distinct()
            )
            after = _fingerprint(pairs)
            if after == before:
                break
            before = after
        else:
            raise RuntimeError(f"components still change after {max_iter} rounds")
        parent = both_directions(pairs).groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("m"))
        labelled = verts.join(parent, "id", "left").select(
            "id", F.least(F.col("id"), F.coalesce(F.col("m"), F.col("id"))).alias("component")
        )
        labelled = cut_lineage(labelled)
        sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
        return labelled.join(sizes, "component").select("id", "component", "size")
    finally:
        verts.unpersist()


# --- strongly connected components -------------------------------------------------------

def _flood(edges: DataFrame, start: DataFrame) -> DataFrame:
    """``(id, c)``: the least ``c`` of ``start`` that reaches each vertex along the edges; unreached ones are absent."""
    edges = partitioned_edges(edges)
    state = cut_lineage(start.select("id", "c", F.lit(True).alias("moved")))
    try:
        while not (moved := state.where("moved")).isEmpty():
            sent = edges.join(moved.select(F.col("id").alias("src"), "c"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("c").alias("c"))
            both = state.select("id", "c", F.col("c").alias("held")).unionByName(sent.withColumn("held", F.lit(None).cast("bigint")))
            best = both.groupBy("id").agg(F.min("c").alias("c"), F.min("held").alias("held"))
            state = cut_lineage(best.select("id", "c", (F.col("held").isNull() | (F.col("c") < F.col("held"))).alias("moved")))
    finally:
        edges.unpersist()
    return state.select("id", "c")


def _without_dead_ends(edges: DataFrame, enough: int) -> tuple[DataFrame, int]:
    """The edges without those that no cycle can use, as far as a few rounds find them, and their number.

    An edge goes if nothing leads to its source or nothing leaves its target. Ends once ``enough`` or fewer are left, or a round removes little.
    """
    n = edges.count()
    while n > enough:
        entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = cut_lineage(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"))
        before, n = n, edges.count()
        if n > 0.9 * before:
            break
    return edges, n


def _components_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, component)`` of a small edge table, by one depth-first search that keeps the open path as a stack of groups."""
    following: dict[int, list[int]] = {}
    for batch in batches:
        for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
            following.setdefault(a, []).append(b)
    number: dict[int, int] = {}
    component: dict[int, int] = {}
    for root in following:
        if root in number:
            continue
        path, open_ids, groups = [(root, iter(following[root]))], [root], [0]
        number[root] = 0
        while path:
            at, rest = path[-1]
            for to in rest:
                if to not in number:
                    number[to] = len(open_ids)
                    groups.append(len(open_ids))
                    open_ids.append(to)
                    path.append((to, iter(following.get(to, ()))))
                    break
                if to not in component:
                    # A way back: everything since ``to`` is one group.
                    while groups[-1] > number[to]:
                        groups.pop()
            else:
                path.pop()
                if groups[-1] == number[at]:
                    members = open_ids[groups.pop():]
                    del open_ids[number[at]:]
                    component.update(dict.fromkeys(members, min(members)))
    yield pa.record_batch([pa.array(component.keys(), pa.int64()), pa.array(component.values(), pa.int64())], ["id", "component"])


def strongly_connected_components(edges: DataFrame, in_memory: int = 100_000) -> DataFrame:
    """``(id, component, size)``: the smallest id among the vertices that each vertex reaches and is reached by.

    Edges that lead nowhere are trimmed. Then every vertex takes the smallest id that reaches it as its colour; those
    that reach the vertex of their colour back, along vertices of the same colour, form its component. The rest goes through the same
    again, colour by colour. Each round works on the whole edge table; the number of rounds follows the longest of the shortest
    paths. What is left once at most ``in_memory`` edges remain is solved by one task.
    """
    left, found = cut_lineage(simple_edges(edges)), None
    while True:
        left, n = _without_dead_ends(left, in_memory)
        if n <= in_memory:
            part = left.coalesce(1).mapInArrow(_components_in_memory, "id bigint, component bigint")
        else:
            colours = _flood(left, vertex_ids(left).withColumn("c", F.col("id")))
            of = lambda end: colours.select(F.col("id").alias(end), F.col("c").alias(f"{end}_colour"))
            inside = left.join(of("src"), "src").join(of("dst"), "dst").where("src_colour = dst_colour")
            inside = cut_lineage(inside.select("src", "dst"))
            back = _flood(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), colours.where("id = c"))
            part = back.select("id", F.col("c").alias("component"))
            settled = lambda end: back.select(F.col("id").alias(end))
            left = cut_lineage(inside.join(settled("src"), "src", "left_anti").join(settled("dst"), "dst", "left_anti").select("src", "dst"))
        found = part if found is None else found.unionByName(part)
        if n <= in_memory:
            break
    labelled = vertex_ids(edges).join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    labelled = cut_lineage(labelled)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("id", "component", "size")


# --- triangles ------------------------------------------------------------------------------

def triangle_counts(edges: DataFrame) -> DataFrame:
    """``(id, triangles)`` in the undirected simple graph, 0 for vertices in none.

    Edges are oriented from the lower to the higher (degree, id) end, so each
    vertex keeps at most about sqrt(2m) outgoing edges; the wedges are pairs of
    those, and a wedge closes when its two far ends are joined. This is the
    node-iterator++ method of Suri and Vassilvitskii ("Counting triangles and
    the curse of the last reducer", 2011): a hub's quadratic neighbourhood is
    never enumerated.
    """
    verts = vertex_ids(edges)
    pairs = undirected_simple_edges(edges)
    both = both_directions(pairs)
    deg = both.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    ranked = pairs.join(deg.select(F.col("id").alias("a"), F.col("deg").alias("da")), "a").join(
        deg.select(F.col("id").alias("b"), F.col("deg").alias("db")), "b"
    )
    a_first = F.struct(F.col("da"), F.col("a")) < F.struct(F.col("db"), F.col("b"))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("dv"),
    )
    oriented = cut_lineage(oriented)
    o1 = oriented.select("u", F.col("v").alias("v1"), F.col("dv").alias("d1"))
    o2 = oriented.select("u", F.col("v").alias("v2"), F.col("dv").alias("d2"))
    wedges = o1.join(o2, "u").where(F.struct("d1", "v1") < F.struct("d2", "v2"))
    closing = oriented.select(F.col("u").alias("v1"), F.col("v").alias("v2"))
    tri = wedges.join(closing, ["v1", "v2"], "left_semi")
    per_vertex = (
        tri.select(F.explode(F.array("u", "v1", "v2")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return verts.join(per_vertex, "id", "left").select(
        "id", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )


# --- label propagation -------------------------------------------------------------------------

def label_propagation(edges: DataFrame, iterations: int = 5) -> DataFrame:
    """``(id, community)`` by synchronous label propagation on the undirected
    simple graph: every round each vertex adopts the label most common among
    its neighbours (ties to the smallest label). Starts from each vertex's own
    id and stops early when no label changes."""
    verts = vertex_ids(edges)
    both = partitioned_edges(both_directions(undirected_simple_edges(edges)), rows=2 * edges.count())
    labels = cut_lineage(verts.select("id", F.col("id").alias("label")))
    try:
        for _ in range(iterations):
            votes = (
                both.join(labels.select(F.col("id").alias("dst"), "label"), "dst")
                .groupBy("src", "label")
                .agg(F.count(F.lit(1)).alias("votes"))
            )
            best = votes.groupBy(F.col("src").alias("id")).agg(
                F.max(F.struct(F.col("votes"), (-F.col("label")).alias("neg"))).alias("b")
            )
            nxt = labels.join(best, "id", "left").select(
                "id",
                F.coalesce(-F.col("b.neg"), F.col("label")).alias("label"),
                F.col("label").alias("old"),
            )
            nxt = cut_lineage(nxt)
            changed = nxt.where(F.col("label") != F.col("old")).limit(1).count()
            labels = nxt.drop("old")
            if changed == 0:
                break
    finally:
        both.unpersist()
    return labels.select("id", F.col("label").alias("community"))
