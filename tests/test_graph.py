"""Golden cases and brute-force checks of the follower-graph jobs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgraph.operators import graph as G
from reelgraph.plans import graphs, reports
from reelgraph.sources.tables import edges, read_follows
from tests.fixtures import edges_follows, follows_df

EXPECTED_DISTANCES = {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: 4, 7: 5, 14701391: 2}


def as_dict(df, k="id", v="distance"):
    return {r[k]: r[v] for r in df.collect()}


def test_hop_distances(spark, scratch_dir):
    got = as_dict(graphs.hop_distances(follows_df(spark), state_dir=f"{scratch_dir}/s"))
    assert got == EXPECTED_DISTANCES


def test_distance_histogram_report(spark, scratch_dir):
    hist = graphs.distance_histogram(graphs.hop_distances(follows_df(spark), state_dir=f"{scratch_dir}/s"))
    got = [r["line"] for r in reports.distance_histogram_report(hist).orderBy("position").collect()]
    assert got == ["(0,1)", "(1,2)", "(2,2)", "(3,1)", "(4,1)", "(5,1)"]


def test_seed_without_outgoing_edge_is_ordinary(spark, scratch_dir):
    f = edges_follows(spark, [(5, 6), (7, 5)])
    got = as_dict(graphs.hop_distances(f, seeds=(5, 7, 99), state_dir=f"{scratch_dir}/s"))
    assert got == {5: 0, 7: 0, 6: 1}
    assert graphs.hop_distances(f, seeds=(6, 99), state_dir=f"{scratch_dir}/t").count() == 0


def test_seed_distances(spark, scratch_dir):
    got = {(r[0], r[1]): r[2] for r in graphs.seed_distances(follows_df(spark), state_dir=f"{scratch_dir}/s").collect()}
    assert got[(1, 1)] == 0 and got[(1, 7)] == 5
    assert all(seed == 1 for seed, _ in got)


def test_resume_after_stop_and_partial_round(spark, scratch_dir, data_dir):
    f = read_follows(spark, f"{data_dir}/sf0.001")
    fresh = as_dict(graphs.hop_distances(f, state_dir=f"{scratch_dir}/fresh"))
    state = f"{scratch_dir}/resumed"
    graphs.hop_distances(f, max_hops=2, state_dir=state).count()
    # A round left half written by a stop: data without its completion marker.
    spark.createDataFrame([(123456789, 3)], "id BIGINT, distance INT").write.parquet(f"{state}/round=003")
    os.remove(f"{state}/round=003/_SUCCESS")
    assert G.completed_rounds(spark, state, 5) == 2
    resumed = as_dict(graphs.hop_distances(f, state_dir=state))
    assert resumed == fresh


def test_distances_ignore_repeated_edges_and_agree_with_rounds(spark, scratch_dir, data_dir):
    f = read_follows(spark, f"{data_dir}/sf0.001")
    once = as_dict(graphs.hop_distances(f, state_dir=f"{scratch_dir}/a"))
    twice = as_dict(graphs.hop_distances(f.unionByName(f), state_dir=f"{scratch_dir}/b"))
    assert once == twice
    adj = {}
    for r in f.collect():
        adj.setdefault(r["follower_id"], set()).add(r["user_id"])
    for v, d in once.items():
        if d > 0:
            assert any(once.get(u) == d - 1 and v in adj.get(u, ()) for u in adj)


@pytest.mark.parametrize(
    "pairs,expected",
    [
        ([(1, 2), (2, 1)], {1: 0.5, 2: 0.5}),
        ([(1, 2), (1, 3), (2, 3)], {1: 0.5, 2: 0.2875, 3: 0.531875}),
        ([(1, 2), (1, 2), (1, 3)], {1: 1.0, 2: 0.716667, 3: 0.433333}),
        ([(1, 2), (2, 2)], {1: 0.5, 2: 10 / 3 - (17 / 6) * 0.85**10}),
    ],
)
def test_project_pagerank_cases(spark, pairs, expected):
    got = as_dict(graphs.pagerank_scores(edges_follows(spark, pairs)), v="rank")
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=5e-7)


def test_pagerank_of_empty_graph(spark):
    empty = edges_follows(spark, [])
    assert graphs.pagerank_scores(empty).count() == 0
    assert graphs.top_pagerank(empty).count() == 0


def test_top_pagerank_report_layout(spark):
    top = graphs.top_pagerank(edges_follows(spark, [(1, 2), (2, 2)]))
    got = [r["line"] for r in reports.top_pagerank_report(top).orderBy("position").collect()]
    assert got == [f"{2:12d}\t{10 / 3 - (17 / 6) * 0.85**10:.6f}", f"{1:12d}\t0.500000"]


def _dense(f_rows, restart=None, d=0.85):
    ids = sorted({x for r in f_rows for x in r})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for dst, src in f_rows:
        m[ix[dst], ix[src]] += 1
        out[ix[src]] += 1
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    r = np.full(n, 1.0 / n) if restart is None else np.array([restart.get(v, 0.0) for v in ids])
    dangling = (out == 0).astype(float)
    a = d * (p + np.outer(r, dangling))
    x = np.linalg.solve(np.eye(n) - a, (1 - d) * r)
    return dict(zip(ids, x))


def test_standard_pagerank_matches_linear_solve(spark, data_dir):
    f = read_follows(spark, f"{data_dir}/sf0.001")
    want = _dense([(r[0], r[1]) for r in f.collect()])
    got = as_dict(graphs.standard_pagerank(f), v="rank")
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-6) for k, v in want.items())


def test_personalized_pagerank_matches_linear_solve(spark, data_dir):
    f = read_follows(spark, f"{data_dir}/sf0.001")
    want = _dense([(r[0], r[1]) for r in f.collect()], restart={14701391: 0.5, 1: 0.5})
    got = as_dict(graphs.personalized_pagerank(f), v="rank")
    assert got.keys() == {k for k, v in want.items() if v > 1e-12}
    assert all(got[k] == pytest.approx(want[k], rel=1e-6) for k in got)


def test_personalized_pagerank_leaves_out_what_the_seeds_do_not_reach(spark, monkeypatch):
    # Made-up users: 1 leads to 2 and 3; 7, 8 and 9 follow them or one another, but nobody leads there.
    pairs = [(1, 2), (1, 2), (2, 3), (3, 1), (2, 4), (7, 1), (7, 8), (8, 9), (9, 7)]
    packed, blocks = [], G.matrix_blocks
    monkeypatch.setattr(G, "matrix_blocks", lambda entries, places: packed.append(entries.count()) or blocks(entries, places))
    got = as_dict(G.personalized_pagerank(spark.createDataFrame(pairs, "src bigint, dst bigint"), [1, 4]), v="rank")
    want = _dense([(b, a) for a, b in pairs], restart={1: 0.5, 4: 0.5})
    assert packed == [4]
    assert got == pytest.approx({k: v for k, v in want.items() if v > 1e-12}, rel=1e-6)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_weakly_connected_components_match_union_find(spark, data_dir):
    f = read_follows(spark, f"{data_dir}/sf0.001")
    want = _components([(r[0], r[1]) for r in f.collect()])
    got = {r["id"]: (r["component"], r["size"]) for r in graphs.weakly_connected_components(f).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(v[1] == sizes[v[0]] for v in got.values())


def test_label_propagation_labels_lie_in_component(spark, data_dir):
    f = read_follows(spark, f"{data_dir}/sf0.001")
    comp = _components([(r[0], r[1]) for r in f.collect()])
    got = graphs.label_propagation_communities(f).collect()
    assert {r["id"] for r in got} == set(comp)
    assert all(comp[r["community"]] == comp[r["id"]] for r in got)


def test_two_hop_reach_is_within_bounds(spark, data_dir):
    f = read_follows(spark, f"{data_dir}/sf0.01")
    adj = {}
    for r in f.collect():
        adj.setdefault(r["follower_id"], set()).add(r["user_id"])
    exact = {}
    for u, first in adj.items():
        reach = set(first)
        for v in first:
            reach |= adj.get(v, set())
        reach.discard(u)
        exact[u] = len(reach)
    got = as_dict(graphs.approx_two_hop_reach(f), v="reach")
    assert got.keys() == exact.keys()
    close = sum(abs(got[u] - e) <= 0.05 * e + 1 for u, e in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[u] - e) <= 0.15 * e + 2 for u, e in exact.items())


def test_triangles_sum_to_three_per_triangle(spark):
    f = edges_follows(spark, [(1, 2), (2, 3), (3, 1), (3, 1), (1, 4), (4, 4)])
    got = as_dict(graphs.triangle_counts(f), v="triangles")
    assert got == {1: 1, 2: 1, 3: 1, 4: 0}


def test_adjacency_lists_keep_repeats(spark):
    got = {r["id"]: list(r["following"]) for r in graphs.adjacency_lists(follows_df(spark)).collect()}
    assert got[1] == [2, 2, 3]
    assert sum(len(v) for v in got.values()) == follows_df(spark).count()


def test_edges_run_from_follower(spark):
    e = edges(follows_df(spark)).where(F.col("src") == 9).collect()
    assert [(r["src"], r["dst"]) for r in e] == [(9, 1)]
