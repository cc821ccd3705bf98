"""Rows at the very edge of a rule, and reports too long for one partition."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelgraph.operators.graph import bfs_distances, standard_pagerank, two_hop_pairs, weakly_connected_components
from reelgraph.plans.activity import rater_sessions
from reelgraph.plans.approx import approx_distinct_raters, stratified_rating_sample
from reelgraph.sources.sinks import report_lines
from reelgraph.sources.text import parse_follow_lines, parse_movie_lines


@pytest.mark.parametrize("partitions", [16, 200])
def test_long_report_keeps_every_line_in_order(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(200_000).select("id", F.concat(F.lpad(F.col("id").cast("string"), 9, "0"), F.repeat(F.lit("-"), 300)).alias("text"))
        report = report_lines(rows.repartition(7), [F.col("id").asc()], F.col("text"))
        found = report.agg(
            F.count("line").alias("n"), F.count_distinct("position").alias("places"),
            F.sum((F.substring("line", 1, 9).cast("bigint") + 1 != F.col("position")).cast("int")).alias("misplaced"),
        ).first()
        assert tuple(found) == (200_000, 200_000, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_seed_that_follows_only_itself_counts(spark, scratch_dir):
    edges = spark.createDataFrame([(1, 1)], "src bigint, dst bigint")
    assert [tuple(r) for r in bfs_distances(edges, [1], 3, f"{scratch_dir}/a").collect()] == [(1, 0)]
    assert [tuple(r) for r in bfs_distances(edges, [1], 3, f"{scratch_dir}/b", per_seed=True).collect()] == [(1, 1, 0)]


def test_one_carriage_return_goes(spark):
    lines = spark.createDataFrame([("p", 1, "5,1999,A title\r\r")], "path string, line_no bigint, line string")
    assert parse_movie_lines(lines).first()["title"] == "A title\r"


def test_only_the_first_two_follow_fields_count(spark):
    lines = spark.createDataFrame([("p", 1, "4,,6"), ("p", 2, "4,5,")], "path string, line_no bigint, line string")
    assert [r["error"] for r in parse_follow_lines(lines).orderBy("line_no").collect()] == ["short", None]


def test_sample_does_not_depend_on_the_split(spark):
    schema = "movie_id bigint, user_id bigint, rating int, rating_date string, received_at timestamp"
    now = dt.datetime(2005, 1, 1)
    ratings = spark.createDataFrame([(i % 3, i // 2, 3, "2005-01-01", now) for i in range(900)], schema)
    one, other = (sorted(map(tuple, stratified_rating_sample(ratings.repartition(n), 20).collect())) for n in (1, 9))
    assert one == other and len(one) == 60


def test_session_ends_after_thirty_minutes(spark):
    start = dt.datetime(2005, 1, 1)
    late = dt.timedelta(minutes=30)
    rows = [(1, 1, start), (1, 1, start + late), (2, 1, start), (2, 1, start + late + dt.timedelta(microseconds=1))]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, received_at timestamp")
    counts = rater_sessions(ratings).groupBy("user_id").count().collect()
    assert {r["user_id"]: r["count"] for r in counts} == {1: 1, 2: 2}


def test_rater_sketches_start_small(spark):
    rows = spark.range(30_000).select((F.col("id") % 3000).alias("movie_id"), F.when(F.col("id") >= 3000, F.col("id")).alias("user_id"))
    rows = rows.union(spark.createDataFrame([(-1, None)], "movie_id bigint, user_id bigint"))
    found = approx_distinct_raters(rows)
    # A sketch of fixed size stands in the plan as more than a thousand columns for each movie.
    assert "MS[" not in found._jdf.queryExecution().executedPlan().toString()
    raters = {r["movie_id"]: r["raters"] for r in found.collect()}
    assert raters == {-1: 0} | dict.fromkeys(range(3000), 9)


def test_tasks_follow_the_two_hop_paths(spark):
    # Account 0 is followed by 30 and follows 20: 600 paths from 50 edges.
    first = spark.createDataFrame([(u, 0) for u in range(1, 31)] + [(1, 50)], "user_id bigint, via bigint")
    second = spark.createDataFrame([(0, c) for c in range(21, 41)] + [(50, 40)], "via bigint, candidate_id bigint")
    found = two_hop_pairs(first, second, F.count(F.lit(1)).alias("n"), per_task=20)
    assert found.rdd.getNumPartitions() == 31
    want = {(u, c): 1 for u in range(1, 31) for c in range(21, 41) if u != c} | {(1, 40): 2}
    assert {(r["user_id"], r["candidate_id"]): r["n"] for r in found.collect()} == want
