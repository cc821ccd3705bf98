"""Streaming jobs: results equal the batch jobs, across restarts and replays."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelgraph.plans import catalogue, ratings
from reelgraph.sources.tables import read_lines_table, read_ratings
from reelgraph.sources.text import load_ratings
from reelgraph.streaming import feeds, state
from tests.compare import assert_same_rows, spark_rows


def landing_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files ordered by ``order``; return them."""
    df.repartitionByRange(parts, order).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def run_in_two_deliveries(spark, scratch_dir, files, start):
    """Deliver the first half of ``files``, run, deliver the rest, run again
    from the same checkpoint (a restart)."""
    land = f"{scratch_dir}/landing"
    os.makedirs(land)
    half = len(files) // 2
    for group in (files[:half], files[half:]):
        for f in group:
            shutil.copy(f, land)
        start(land).awaitTermination()


@pytest.fixture()
def feed(spark, data_dir, scratch_dir):
    r = read_ratings(spark, f"{data_dir}/odd")
    return r, landing_files(r, f"{scratch_dir}/source", 4, "received_at")


def test_review_counts_survive_restart(spark, scratch_dir, feed):
    r, files = feed
    sink, cp = f"{scratch_dir}/sink", f"{scratch_dir}/cp"
    run_in_two_deliveries(
        spark, scratch_dir, files,
        lambda land: feeds.review_counts_query(feeds.rating_stream(spark, land, max_files_per_trigger=1), sink, cp),
    )
    assert_same_rows(spark_rows(feeds.read_review_counts(spark, sink)), spark_rows(ratings.review_counts(r)))


def test_latest_ratings_survive_restart(spark, scratch_dir, feed):
    r, files = feed
    sink, cp = f"{scratch_dir}/sink", f"{scratch_dir}/cp"
    run_in_two_deliveries(
        spark, scratch_dir, files,
        lambda land: feeds.latest_ratings_query(feeds.rating_stream(spark, land, max_files_per_trigger=1), sink, cp),
    )
    assert_same_rows(spark_rows(feeds.read_latest_ratings(spark, sink)), spark_rows(catalogue.latest_ratings(r)))


def test_dedup_emits_each_row_once(spark, scratch_dir, feed):
    r, files = feed
    sink, cp = f"{scratch_dir}/sink", f"{scratch_dir}/cp"
    run_in_two_deliveries(
        spark, scratch_dir, files,
        lambda land: feeds.dedup_ratings_query(feeds.rating_stream(spark, land, max_files_per_trigger=1), sink, cp),
    )
    assert_same_rows(spark_rows(feeds.read_dedup_ratings(spark, sink)), spark_rows(catalogue.dedup_ratings(r)))


def test_replayed_batch_changes_nothing(spark, scratch_dir, data_dir):
    r = read_ratings(spark, f"{data_dir}/sf0.001")
    sink = f"{scratch_dir}/sink"
    write = lambda: state.append_batch(catalogue.fold_changes(catalogue.applicable_changes(r)), 0, sink)
    write()
    once = spark_rows(feeds.read_latest_ratings(spark, sink))
    write()
    assert_same_rows(spark_rows(feeds.read_latest_ratings(spark, sink)), once)


def test_newest_batch_wins_and_earlier_files_stay(spark, scratch_dir):
    sink = f"{scratch_dir}/sink"
    state.append_batch(spark.createDataFrame([(1, 10), (2, 20)], feeds.COUNTS_SCHEMA), 0, sink)
    files = set(glob.glob(f"{sink}/*/part-*"))
    state.append_batch(spark.createDataFrame([(2, 21), (3, 30)], feeds.COUNTS_SCHEMA), 1, sink)
    assert files < set(glob.glob(f"{sink}/*/part-*"))
    assert sorted(map(tuple, feeds.read_review_counts(spark, sink).collect())) == [(1, 10), (2, 21), (3, 30)]


def test_stream_load_processes_each_line_once(spark, scratch_dir, data_dir):
    lines = read_lines_table(spark, f"{data_dir}/odd", "rating_lines")
    files = landing_files(lines, f"{scratch_dir}/source", 4, "line_no")
    table, quarantine, cp = f"{scratch_dir}/t", f"{scratch_dir}/q", f"{scratch_dir}/cp"
    run_in_two_deliveries(
        spark, scratch_dir, files,
        lambda land: feeds.load_ratings_query(feeds.line_stream(spark, land, max_files_per_trigger=1), table, quarantine, cp),
    )
    got = feeds.read_loaded_ratings(spark, table, quarantine)
    assert_same_rows(spark_rows(got), spark_rows(load_ratings(lines, malformed="null")))
    assert state.read_appended(spark, quarantine, feeds.QUARANTINE_SCHEMA).where(F.col("line").isNull()).count() == 0
