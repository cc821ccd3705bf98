"""Matrix products in blocks against plain sums."""

from __future__ import annotations

import random

import pytest

from reelgraph.operators import matrix


def test_product_of_many_small_blocks(spark):
    rng = random.Random(5)
    ids = [i * i - 50 for i in range(60)]
    entries = {(rng.choice(ids[:50]), rng.choice(ids[10:])): rng.random() for _ in range(400)}
    x = {i: rng.random() for i in ids}
    rows = spark.createDataFrame([(i, v, 1.0) for i, v in x.items()], "id bigint, x double, base double")
    places = matrix.placed(rows, len(ids), block=7).localCheckpoint()
    assert places.select("block").distinct().count() > 5
    vectors = matrix.packed(places, "id", "x", "base")
    cells = matrix.matrix_blocks(spark.createDataFrame([(a, b, w) for (a, b), w in entries.items()], "src bigint, dst bigint, w double"), places)
    start = vectors.select("block", "x")
    got = matrix.product(cells, start, vectors.select("block", "base"))
    found = {r["id"]: r["x"] for r in matrix.unpacked(got, vectors.select("block", "id")).collect()}
    wanted = {i: 1.0 + sum(w * x[a] for (a, b), w in entries.items() if b == i) for i in ids}
    assert found == pytest.approx(wanted, rel=1e-12)
    change, total = matrix.largest_change(got, start)
    assert change == pytest.approx(max(abs(wanted[i] - x[i]) / wanted[i] for i in ids)) and total == pytest.approx(sum(wanted.values()))
