"""Follower-graph jobs over ``follows(user_id, follower_id)``.

An edge runs from ``follower_id`` to ``user_id``; the jobs turn the table into
``(src, dst)`` edges and call the operators of ``reelgraph.operators.graph``.
Iterative jobs keep their per-round state under the session's checkpoint
folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.operators import graph as G
from reelgraph.operators import structure
from reelgraph.operators.relational import top_k, top_k_per_group
from reelgraph.session import new_state_dir
from reelgraph.sources.tables import edges

SEEDS = (14701391, 1)
MAX_HOPS = 5
DAMPING = 0.85
ROUNDS = 10


# --- distances ---------------------------------------------------------------------

def hop_distances(
    follows: DataFrame, seeds: Sequence[int] = SEEDS, max_hops: int = MAX_HOPS, state_dir: str | None = None
) -> DataFrame:
    """``(id, distance)``: fewest hops from the nearer counting seed, at most ``max_hops``.

    Each round is saved under ``state_dir`` (a fresh folder under the
    checkpoint folder when not given); a run over a folder holding complete
    rounds resumes after the last of them.
    """
    spark = follows.sparkSession
    state_dir = state_dir or new_state_dir(spark, "hop-distances")
    return G.bfs_distances(edges(follows), seeds, max_hops, state_dir)


def distance_histogram(distances: DataFrame) -> DataFrame:
    """``(distance, vertex_count)`` from a distance table, ascending."""
    return (
        distances.groupBy("distance")
        .agg(F.count(F.lit(1)).alias("vertex_count"))
        .orderBy("distance")
    )


def seed_distances(
    follows: DataFrame, seeds: Sequence[int] = SEEDS, max_hops: int = MAX_HOPS, state_dir: str | None = None
) -> DataFrame:
    """``(seed, id, distance)``: hops from every counting seed separately."""
    spark = follows.sparkSession
    state_dir = state_dir or new_state_dir(spark, "seed-distances")
    return G.bfs_distances(edges(follows), seeds, max_hops, state_dir, per_seed=True).select("seed", "id", "distance")


# --- the project's rank variant ------------------------------------------------------

def pagerank_scores(follows: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """``(id, out_degree, rank)`` for every user after ``rounds`` updates."""
    return G.pagerank_variant(edges(follows), damping, rounds)


def top_pagerank(
    follows: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS, k: int = 30, scores: DataFrame | None = None
) -> DataFrame:
    """The ``k`` highest ranks, ties by id."""
    scores = scores if scores is not None else pagerank_scores(follows, damping, rounds)
    return top_k(scores.select("id", "rank"), [F.col("rank").desc(), F.col("id").asc()], k)


def pagerank_vertices(follows: DataFrame) -> DataFrame:
    """The start state of the rank job: every user, its out-degree and 1/N."""
    verts, _ = G.rank_start(edges(follows))
    return verts


def rank_contributions(follows: DataFrame) -> DataFrame:
    """``(id, contribution)`` after one message round from the start state."""
    return G.rank_contributions(edges(follows))


def source_vertex_count(follows: DataFrame) -> DataFrame:
    return G.source_vertex_count(edges(follows))


def out_degrees(follows: DataFrame) -> DataFrame:
    return G.out_degrees(edges(follows))


def adjacency_lists(follows: DataFrame) -> DataFrame:
    return G.adjacency_lists(edges(follows))


def distance_rank_summary(distances: DataFrame, scores: DataFrame) -> DataFrame:
    """Per distance: users, mean and greatest rank, and the top user (ties by id)."""
    joined = distances.join(scores.select("id", "rank"), "id")
    return joined.groupBy("distance").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("rank").alias("avg_rank"),
        F.max("rank").alias("max_rank"),
        F.max(F.struct(F.col("rank"), (-F.col("id")).alias("neg_id")))["neg_id"].alias("neg_top"),
    ).select("distance", "users", "avg_rank", "max_rank", (-F.col("neg_top")).alias("top_id"))


# --- structure --------------------------------------------------------------------------

def follower_counts(follows: DataFrame) -> DataFrame:
    """``(user_id, in_edges, followers, follows_anyone)`` per followed user."""
    e = follows.select("user_id", "follower_id")
    followers = e.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("in_edges"),
        F.count_distinct(F.when(F.col("follower_id") != F.col("user_id"), F.col("follower_id"))).alias("followers"),
    )
    active = e.select(F.col("follower_id").alias("user_id")).distinct().withColumn("__f", F.lit(True))
    return followers.join(active, "user_id", "left").select(
        "user_id", "in_edges", "followers", F.coalesce(F.col("__f"), F.lit(False)).alias("follows_anyone")
    )


def degree_distribution(follows: DataFrame) -> DataFrame:
    """``(direction, degree, users)`` over all users, zero degrees included."""
    e = edges(follows)
    verts = G.vertex_ids(e)
    ins = verts.join(G.in_degrees(e), "id", "left").select(
        F.lit("in").alias("direction"), F.coalesce(F.col("in_degree"), F.lit(0)).alias("degree")
    )
    outs = verts.join(G.out_degrees(e), "id", "left").select(
        F.lit("out").alias("direction"), F.coalesce(F.col("out_degree"), F.lit(0)).alias("degree")
    )
    return (
        ins.unionByName(outs)
        .groupBy("direction", "degree")
        .agg(F.count(F.lit(1)).alias("users"))
        .select("direction", F.col("degree").cast("bigint"), "users")
    )


def distinct_follows(follows: DataFrame) -> DataFrame:
    """Each directed follow once, self-loops removed, with its number of copies."""
    return (
        follows.where(F.col("follower_id") != F.col("user_id"))
        .groupBy("follower_id", "user_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def mutual_follows(follows: DataFrame) -> DataFrame:
    """``(user_a, user_b)``, ``a < b``, for pairs following each other."""
    s = G.simple_edges(edges(follows))
    fwd = s.where(F.col("src") < F.col("dst")).select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"))
    back = s.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("user_a"), F.col("src").alias("user_b"))
    return fwd.join(back, ["user_a", "user_b"], "left_semi")


def follow_suggestions(follows: DataFrame, k: int = 10) -> DataFrame:
    """Per user the ``k`` accounts most followed by the accounts it follows.

    Score is the number of distinct followed accounts that follow the
    candidate. Candidates already followed, and the user itself, are excluded.
    Only the best ``k`` per user leave each partition.
    """
    s = G.simple_edges(edges(follows))
    first = s.select(F.col("src").alias("user_id"), F.col("dst").alias("via"))
    second = s.select(F.col("src").alias("via"), F.col("dst").alias("candidate_id"))
    scored = G.two_hop_pairs(first, second, F.count(F.lit(1)).alias("score"))
    known = s.select(F.col("src").alias("user_id"), F.col("dst").alias("candidate_id"))
    fresh = scored.join(known, ["user_id", "candidate_id"], "left_anti")
    best = top_k_per_group(fresh, "user_id", [F.col("score").desc(), F.col("candidate_id").asc()], k)
    return best.select("user_id", F.col("position").cast("int"), "candidate_id", "score")


def weakly_connected_components(follows: DataFrame) -> DataFrame:
    return G.weakly_connected_components(edges(follows))


def strongly_connected_components(follows: DataFrame) -> DataFrame:
    """``(id, component, size)``: groups of users who all reach one another by following, named by their smallest id."""
    return G.strongly_connected_components(edges(follows))


def core_numbers(follows: DataFrame) -> DataFrame:
    """``(id, core, neighbours)``: how deep each user sits in the densely connected core, direction ignored."""
    return structure.core_numbers(edges(follows))


def seed_reach_brokers(follows: DataFrame, seeds: Sequence[int] = SEEDS, max_hops: int = MAX_HOPS) -> DataFrame:
    """``(id, distance, carried)``: the users through whom the reach of the seeds passes.

    ``carried`` is the number of farther users, within ``max_hops``, whose
    shortest follow chains run through the user, each counted by the share of its chains.
    """
    return structure.shortest_path_shares(edges(follows), hop_distances(follows, seeds, max_hops))


def triangle_counts(follows: DataFrame) -> DataFrame:
    return G.triangle_counts(edges(follows))


def label_propagation_communities(follows: DataFrame, iterations: int = 5) -> DataFrame:
    """``(id, community, size)``: label-propagation communities with their sizes."""
    labels = G.label_propagation(edges(follows), iterations)
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "community").select("id", "community", "size")


def standard_pagerank(follows: DataFrame, damping: float = DAMPING) -> DataFrame:
    return G.standard_pagerank(edges(follows), damping)


def personalized_pagerank(follows: DataFrame, seeds: Sequence[int] = SEEDS, damping: float = DAMPING) -> DataFrame:
    return G.personalized_pagerank(edges(follows), seeds, damping)


def approx_two_hop_reach(follows: DataFrame, lg_k: int = 12) -> DataFrame:
    """``(id, reach)``: estimated distinct users within one or two hops of each follower.

    Each user's HyperLogLog sketch of itself and its targets is built once;
    a follower's reach is the union of the sketches of the users it follows.
    Sketch unions merge map-side, so no neighbourhood is ever materialised.
    The follower itself is subtracted exactly when it lies within two hops
    (a self-loop or a follow that is returned).
    """
    e = edges(follows).select("src", "dst").distinct()
    closed = e.select("src", "dst").unionByName(e.select(F.col("src"), F.col("src").alias("dst")))
    sketches = closed.groupBy(F.col("src").alias("dst")).agg(F.hll_sketch_agg("dst", lg_k).alias("sk"))
    # Users that follow nobody contribute only themselves.
    lone = e.select(F.col("dst")).distinct().join(sketches.select("dst"), "dst", "left_anti")
    lone_sk = lone.groupBy("dst").agg(F.hll_sketch_agg("dst", lg_k).alias("sk"))
    all_sk = sketches.unionByName(lone_sk)
    reach = e.join(all_sk, "dst").groupBy(F.col("src").alias("id")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("est")
    )
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    own = (
        e.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id"))
        .unionByName(e.join(back, ["src", "dst"], "left_semi").select(F.col("src").alias("id")))
        .distinct()
        .withColumn("__self", F.lit(1))
    )
    return reach.join(own, "id", "left").select(
        "id", F.greatest(F.col("est") - F.coalesce(F.col("__self"), F.lit(0)), F.lit(0)).cast("bigint").alias("reach")
    )


# --- the same results stated as SQL over the view ``follows`` ------------------------

HOP_DISTANCES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT follower_id AS src, user_id AS dst FROM follows),
seeds AS (SELECT DISTINCT src AS id FROM e WHERE src IN (14701391, 1)),
walk(id, d) AS (
  SELECT id, 0 FROM seeds
  UNION
  SELECT e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.d < 5)
SELECT id, CAST(min(d) AS INTEGER) AS distance FROM walk GROUP BY id
"""

SEED_DISTANCES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT follower_id AS src, user_id AS dst FROM follows),
seeds AS (SELECT DISTINCT src AS id FROM e WHERE src IN (14701391, 1)),
walk(seed, id, d) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT walk.seed, e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.d < 5)
SELECT seed, id, CAST(min(d) AS INTEGER) AS distance FROM walk GROUP BY seed, id
"""

DISTANCE_HISTOGRAM_SQL = f"""
WITH h AS ({HOP_DISTANCES_SQL})
SELECT distance, count(*) AS vertex_count FROM h GROUP BY distance ORDER BY distance
"""

OUT_DEGREES_SQL = "SELECT follower_id AS id, count(*) AS out_degree FROM follows GROUP BY follower_id"

SOURCE_VERTEX_COUNT_SQL = "SELECT count(DISTINCT follower_id) AS n FROM follows"

ADJACENCY_LISTS_SQL = """
SELECT follower_id AS id, list(user_id ORDER BY user_id) AS following FROM follows GROUP BY follower_id
"""

PAGERANK_VERTICES_SQL = """
WITH v AS (SELECT user_id AS id FROM follows UNION SELECT follower_id FROM follows),
d AS (SELECT follower_id AS id, count(*) AS out_degree FROM follows GROUP BY 1)
SELECT v.id, coalesce(d.out_degree, 0) AS out_degree,
       1.0 / (SELECT count(DISTINCT follower_id) FROM follows) AS rank
FROM v LEFT JOIN d USING (id)
"""

RANK_CONTRIBUTIONS_SQL = """
WITH d AS (SELECT follower_id AS id, count(*) AS out_degree FROM follows GROUP BY 1),
n AS (SELECT count(DISTINCT follower_id) AS n FROM follows)
SELECT f.user_id AS id, sum((1.0 / n.n) / d.out_degree) AS contribution
FROM follows f JOIN d ON d.id = f.follower_id, n GROUP BY f.user_id
"""


def pagerank_scores_sql(damping: float = DAMPING, rounds: int = ROUNDS) -> str:
    """The rank variant as ``rounds`` chained SQL steps."""
    steps = [
        "v AS (SELECT user_id AS id FROM follows UNION SELECT follower_id FROM follows)",
        "d AS (SELECT follower_id AS id, count(*) AS out_degree FROM follows GROUP BY 1)",
        "n AS (SELECT count(DISTINCT follower_id) AS n FROM follows)",
        "r0 AS (SELECT v.id, coalesce(d.out_degree, 0) AS out_degree, 1.0 / n.n AS rank FROM v LEFT JOIN d USING (id), n)",
    ]
    for i in range(1, rounds + 1):
        steps.append(
            f"m{i} AS (SELECT f.user_id AS id, sum(r.rank / r.out_degree) AS msg "
            f"FROM follows f JOIN r{i - 1} r ON r.id = f.follower_id GROUP BY f.user_id)"
        )
        steps.append(
            f"r{i} AS MATERIALIZED (SELECT r.id, r.out_degree, CASE WHEN m.msg IS NULL THEN 1.0 / n.n "
            f"ELSE (1 - {damping}) / n.n + {damping} * m.msg END AS rank "
            f"FROM r{i - 1} r LEFT JOIN m{i} m USING (id), n)"
        )
    return "WITH " + ",\n".join(steps) + f"\nSELECT id, out_degree, rank FROM r{rounds}"


PAGERANK_SCORES_SQL = pagerank_scores_sql()

TOP_PAGERANK_SQL = f"""
WITH s AS ({PAGERANK_SCORES_SQL})
SELECT id, rank FROM s ORDER BY rank DESC, id LIMIT 30
"""

DISTANCE_RANK_SUMMARY_SQL = f"""
WITH h AS ({HOP_DISTANCES_SQL}), s AS ({PAGERANK_SCORES_SQL})
SELECT distance, count(*) AS users, avg(rank) AS avg_rank, max(rank) AS max_rank,
       arg_max(id, (rank, -id)) AS top_id
FROM h JOIN s USING (id) GROUP BY distance
"""

FOLLOWER_COUNTS_SQL = """
SELECT user_id, count(*) AS in_edges,
       count(DISTINCT CASE WHEN follower_id <> user_id THEN follower_id END) AS followers,
       user_id IN (SELECT follower_id FROM follows) AS follows_anyone
FROM follows GROUP BY user_id
"""

DEGREE_DISTRIBUTION_SQL = """
WITH v AS (SELECT user_id AS id FROM follows UNION SELECT follower_id FROM follows),
i AS (SELECT user_id AS id, count(*) AS n FROM follows GROUP BY 1),
o AS (SELECT follower_id AS id, count(*) AS n FROM follows GROUP BY 1)
SELECT 'in' AS direction, coalesce(i.n, 0) AS degree, count(*) AS users FROM v LEFT JOIN i USING (id) GROUP BY 2
UNION ALL
SELECT 'out', coalesce(o.n, 0), count(*) FROM v LEFT JOIN o USING (id) GROUP BY 2
"""

DISTINCT_FOLLOWS_SQL = """
SELECT follower_id, user_id, count(*) AS copies FROM follows WHERE follower_id <> user_id GROUP BY 1, 2
"""

MUTUAL_FOLLOWS_SQL = """
SELECT DISTINCT a.follower_id AS user_a, a.user_id AS user_b
FROM follows a JOIN follows b ON a.follower_id = b.user_id AND a.user_id = b.follower_id
WHERE a.follower_id < a.user_id
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS src, user_id AS dst FROM follows WHERE follower_id <> user_id),
c AS (SELECT a.src AS user_id, b.dst AS candidate_id, count(*) AS score
      FROM e a JOIN e b ON b.src = a.dst WHERE b.dst <> a.src GROUP BY 1, 2),
f AS (SELECT * FROM c ANTI JOIN e ON e.src = c.user_id AND e.dst = c.candidate_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id) AS INTEGER) AS position FROM f)
SELECT user_id, position, candidate_id, score FROM r WHERE position <= 10
"""

TRIANGLE_COUNTS_SQL = """
WITH u AS (SELECT DISTINCT least(user_id, follower_id) AS a, greatest(user_id, follower_id) AS b
           FROM follows WHERE user_id <> follower_id),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON y.a = x.b JOIN u z ON z.a = x.a AND z.b = y.b),
v AS (SELECT user_id AS id FROM follows UNION SELECT follower_id FROM follows),
c AS (SELECT id, count(*) AS n FROM (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t) GROUP BY id)
SELECT v.id, coalesce(c.n, 0) AS triangles FROM v LEFT JOIN c USING (id)
"""
