"""Text files in, result files out. All lines are made up for these tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException

from reelgraph import delivery, jobs


def lines_of(folder):
    return [line for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part, encoding="utf-8").read().splitlines()]


def delivered(scratch_dir, name, text):
    path = os.path.join(scratch_dir, f"{name}.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


@pytest.fixture()
def loaded(spark, scratch_dir):
    folder = f"{scratch_dir}/tables"
    files = {
        "ratings": "8,1,5,2004-01-02\r\n8,2,4,2004-03-04\n9,1,3,2005-01-02\nbroken\n9,3,2.5,2005-01-02\n",
        "movies": "8,1999,Alpha, the First\n9,2001,Beta\nx,2001,Gamma\n",
        "follows": "1,2\n2,3\n4,,6\n",
    }
    for feed, text in files.items():
        delivery.load_text(spark, delivered(scratch_dir, feed, text), feed, folder, dt.datetime(2006, 1, 1))
    return folder


def test_bad_lines_are_kept_apart(spark, loaded):
    reasons = {
        feed: [(r["line_no"], r["line"], r["reason"]) for r in spark.read.parquet(f"{loaded}/{feed}_quarantine.parquet").orderBy("line_no").collect()]
        for feed in delivery.FEEDS
    }
    assert [(line, reason) for _, line, reason in reasons["ratings"]] == [("broken", "short"), ("9,3,2.5,2005-01-02", "not_whole")]
    assert [(line, reason) for _, line, reason in reasons["movies"]] == [("x,2001,Gamma", "bad_id")]
    assert [(line, reason) for _, line, reason in reasons["follows"]] == [("4,,6", "short")]
    assert spark.read.parquet(f"{loaded}/ratings.parquet").count() == 3


def test_results_are_written_in_order(spark, loaded, scratch_dir):
    out = f"{scratch_dir}/results"
    delivery.write_text_results(spark, loaded, out, ["ranked_movies", "yearly_avg_ratings", "review_counts"])
    for name in ("ranked_movies", "yearly_avg_ratings"):
        expected = [r["line"] for r in delivery.REPORTS[name](spark, loaded).orderBy("position").collect()]
        assert lines_of(f"{out}/{name}") == expected and expected
    counts = sorted(tuple(r) for r in jobs.review_counts(spark, loaded).collect())
    assert lines_of(f"{out}/review_counts") == ["\t".join(map(str, r)) for r in counts] and len(counts) == 2


def test_nothing_is_overwritten(spark, loaded, scratch_dir):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        delivery.load_text(spark, f"{scratch_dir}/movies.txt", "movies", loaded)


def test_distances_continue_in_a_given_folder(spark, loaded, scratch_dir):
    state = f"{scratch_dir}/rounds"
    first = sorted(map(tuple, jobs.resumable_hop_distances(spark, loaded, state).collect()))
    written = {path: os.path.getmtime(path) for path in glob.glob(f"{state}/round=*/_SUCCESS")}
    again = sorted(map(tuple, jobs.resumable_hop_distances(spark, loaded, state).collect()))
    assert first == again and written
    assert {path: os.path.getmtime(path) for path in written} == written
