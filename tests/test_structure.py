"""Core numbers, reach brokers and merged titles against plain Python over small invented tables."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from reelgraph.operators.structure import core_numbers
from reelgraph.plans import catalogue, graphs
from tests.fixtures import edges_follows, movies_df, ratings_df


def _random_edges(seed: int, users: int, n: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(users), int(users * rng.random() ** 2)) for _ in range(n)]


def _plain_cores(edges):
    joined = defaultdict(set)
    for a, b in edges:
        joined[a], joined[b]
        if a != b:
            joined[a].add(b)
            joined[b].add(a)
    core = dict.fromkeys(joined, 0)
    for k in itertools.count(1):
        left = set(joined)
        while gone := {v for v in left if len(joined[v] & left) < k}:
            left -= gone
        if not left:
            return {(v, core[v], len(joined[v])) for v in joined}
        core.update(dict.fromkeys(left, k))


@pytest.mark.parametrize("in_memory", [0, 30, 150, 100_000])
def test_core_numbers_equal_repeated_removal(spark, in_memory):
    # A dense part, a chain that hangs off it, a user who follows only themself and repeated edges.
    pairs = _random_edges(3, 60, 400) + [(i, i + 1) for i in range(59, 75)] + [(99, 99), (1, 2), (1, 2), (2, 1)]
    for edges in (pairs, [(b, a) for a, b in pairs]):
        found = core_numbers(spark.createDataFrame(edges, "src bigint, dst bigint"), in_memory).collect()
        assert len(found) == len({r["id"] for r in found})
        assert {tuple(r) for r in found} == _plain_cores(pairs)


def test_core_numbers_of_a_long_chain_end_after_many_rounds(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(70)], "src bigint, dst bigint")
    found = core_numbers(edges, in_memory=0).collect()
    assert {tuple(r) for r in found} == {(i, 1, 1 if i in (0, 70) else 2) for i in range(71)}


@pytest.mark.parametrize("in_memory", [0, 100_000])
def test_core_numbers_without_edges(spark, in_memory):
    assert core_numbers(spark.createDataFrame([], "src bigint, dst bigint"), in_memory).collect() == []


def _plain_shares(edges, seeds, max_hops):
    following = defaultdict(set)
    sources = {a for a, _ in edges}
    for a, b in edges:
        if a != b:
            following[a].add(b)
    chains = [[s] for s in seeds if s in sources]
    distance = {c[0]: 0 for c in chains}
    every = defaultdict(list)
    for d in range(max_hops + 1):
        for chain in chains:
            every[chain[-1]].append(chain)
        longer = [[*c, b] for c in chains for b in following[c[-1]] if b not in distance]
        distance.update({c[-1]: d + 1 for c in longer if d < max_hops})
        chains = longer
    carried = dict.fromkeys(distance, 0.0)
    for target in distance:
        for chain in every[target]:
            for v in chain[:-1]:
                carried[v] += 1 / len(every[target])
    return {v: (distance[v], carried[v]) for v in distance}


def test_brokers_equal_listed_chains(spark):
    pairs = _random_edges(5, 80, 170) + [(1, 3), (1, 3), (4, 4), (200, 201)]
    seeds, hops = (1, 4, 999), 4
    found = graphs.seed_reach_brokers(edges_follows(spark, pairs), seeds, hops).collect()
    wanted = _plain_shares(pairs, seeds, hops)
    assert {r["id"]: r["distance"] for r in found} == {v: d for v, (d, _) in wanted.items()}
    assert len(found) == len(wanted) > 20
    for r in found:
        assert r["carried"] == pytest.approx(wanted[r["id"]][1])
    for d in range(hops):
        farther = sum(r["distance"] > d for r in found)
        assert sum(r["carried"] for r in found if r["distance"] == d) == pytest.approx(farther)


def test_no_seed_follows_anyone(spark):
    assert graphs.seed_reach_brokers(edges_follows(spark, [(2, 1), (3, 2)]), (1,)).collect() == []


def test_titles_are_merged_along_chains(spark, scratch_dir):
    movies = [
        (7, 1999, "Twin"), (3, 1999, " twin "), (3, 2001, "Other"), (5, 2001, "OTHER"),  # 7 - 3 - 5
        (8, None, "Undated"), (9, None, "undated"), (9, None, "undated"),
        (10, 1999, None), (11, 1999, None), (12, 1999, " "), (13, 1999, ""), (14, 2000, "Twin"),
    ]
    rows = [(7, 1, 5, "2004-01-01"), (5, 1, 2, "2004-01-02"), (5, 1, 2, "2004-01-02"), (5, None, None, "2004-01-03"), (77, 2, 4, "2004-01-01")]
    paths = f"{scratch_dir}/ids", f"{scratch_dir}/ratings"
    found = catalogue.merge_duplicate_titles(movies_df(spark, movies), ratings_df(spark, rows), *paths)
    alone = {i: ([i], 0, 0, None) for i in (10, 11, 12, 13, 14)}
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {3: ([3, 5, 7], 4, 1, 3.0), 8: ([8, 9], 0, 0, None), 77: ([77], 1, 1, 4.0), **alone}
    assert {tuple(r) for r in spark.read.parquet(paths[0]).where("canonical_id = 3").collect()} == {(3, 3), (5, 3), (7, 3)}
    written = spark.read.parquet(paths[1])
    assert written.count() == 5 and written.where("canonical_id = 3").count() == 4
