"""Strongly connected components against reachability by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from reelgraph.operators.graph import strongly_connected_components


def reachable(edges):
    """For each vertex all that it reaches, itself included."""
    following = {}
    for a, b in edges:
        following.setdefault(a, set()).add(b)
        following.setdefault(b, set())
    found = {}
    for start in following:
        seen, todo = {start}, [start]
        while todo:
            new = following[todo.pop()] - seen
            seen |= new
            todo += new
        found[start] = seen
    return found


def by_brute_force(edges):
    reach = reachable(edges)
    groups = {v: [u for u in reach[v] if v in reach[u]] for v in reach}
    return {v: (min(g), len(g)) for v, g in groups.items()}


def components(spark, edges, in_memory):
    table = spark.createDataFrame(edges, "src bigint, dst bigint")
    return {r["id"]: (r["component"], r["size"]) for r in strongly_connected_components(table, in_memory).collect()}


@pytest.mark.parametrize("in_memory", [0, 12, 10_000])
def test_random_graphs_and_their_reverse(spark, in_memory):
    draw = np.random.default_rng(8)
    edges = [(int(a), int(b)) for a, b in draw.integers(0, 60, (75, 2))]
    edges += [(100, 101), (101, 102), (102, 100), (102, 60), (7, 100), (200, 200), *edges[:5]]
    want = by_brute_force(edges)
    assert components(spark, edges, in_memory) == want
    assert components(spark, [(b, a) for a, b in edges], in_memory) == want


def test_a_long_cycle_and_a_long_chain(spark):
    cycle = [(i, (i + 1) % 500) for i in range(500)]
    chain = [(1000 + i, 1001 + i) for i in range(500)]
    got = components(spark, cycle + chain, 10_000)
    assert {got[i] for i in range(500)} == {(0, 500)}
    assert all(got[1000 + i] == (1000 + i, 1) for i in range(501))


def test_no_edges(spark):
    assert components(spark, [], 0) == {}
