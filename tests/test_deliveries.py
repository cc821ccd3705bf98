"""Jobs from delivered text: written reports, resumed runs and repeated deliveries."""

from __future__ import annotations

import glob
import os

import pytest

from reelgraph import jobs
from reelgraph.plans import deliveries, graphs, history, ratings, reports
from reelgraph.sources import tables, text
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def written_lines(folder):
    return [line for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part, encoding="utf-8").read().split("\n")[:-1]]


@pytest.fixture()
def lines(spark, data_dir):
    return lambda name: tables.read_lines_table(spark, f"{data_dir}/sf0.01", name)


@pytest.fixture()
def delivered(data_dir):
    """The valid lines as the tables that the SQL statements read."""
    con = duck(f"{data_dir}/sf0.01")
    con.execute(f"CREATE TABLE r AS SELECT * FROM ({text.LOAD_RATINGS_SQL}) WHERE error IS NULL")
    con.execute(f"CREATE TABLE m AS SELECT * FROM ({text.LOAD_MOVIES_SQL}) WHERE error IS NULL")
    con.execute("CREATE OR REPLACE VIEW ratings AS SELECT * FROM r")
    con.execute("CREATE OR REPLACE VIEW movies AS SELECT * FROM m")
    return con


def test_rating_reports(spark, lines, delivered, scratch_dir):
    out = f"{scratch_dir}/out"
    got = deliveries.rating_text_reports(lines("rating_lines"), lines("movie_lines"), out)
    of = {name: got.where(f"report = '{name}'").orderBy("position").collect() for name in ("review_counts", "yearly_avg", "ranked_movies")}
    for name, rows in of.items():
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert written_lines(f"{out}/{name}") == [r["line"] for r in rows]
    want = duck_rows(delivered, f"SELECT movie_id || chr(9) || review_count FROM ({ratings.REVIEW_COUNTS_SQL}) ORDER BY movie_id")
    assert [(r["line"],) for r in of["review_counts"]] == want
    want = duck_rows(delivered, f"SELECT movie_year || chr(9) || avg_rating FROM ({ratings.YEARLY_AVG_RATINGS_SQL}) ORDER BY movie_year")
    assert [(r["line"],) for r in of["yearly_avg"]] == want
    # Half stars make the sums fractional: twice the sum over twice the count is the same mean in whole numbers.
    whole = reports.RANKED_MOVIES_REPORT_SQL.replace("CAST(sum(rating) AS BIGINT) AS s, count(rating) AS c", "CAST(10 * sum(rating) AS BIGINT) AS s, 10 * count(rating) AS c")
    assert [(r["position"], r["line"]) for r in of["ranked_movies"]] == sorted(duck_rows(delivered, whole))
    bad = duck_rows(delivered, f"SELECT path, line_no, error FROM ({text.LOAD_RATINGS_SQL}) WHERE error IS NOT NULL")
    assert_same_rows(spark_rows(spark.read.parquet(f"{out}/ratings_quarantine").select("path", "line_no", "reason")), bad)


def test_title_reports(spark, lines, delivered, scratch_dir):
    got = deliveries.title_text_reports(lines("rating_lines"), lines("movie_lines"), f"{scratch_dir}/out", on_orphan="drop")
    of = lambda name: [(r["line"],) for r in got.where(f"report = '{name}'").orderBy("position").collect()]
    assert of("titled_avg") == duck_rows(delivered, f"SELECT label || chr(9) || avg_rating FROM ({ratings.TITLED_AVG_RATINGS_SQL}) ORDER BY movie_id")
    want = duck_rows(delivered, f"SELECT coalesce(label, '') || chr(9) || avg_rating FROM ({ratings.TITLE_AVG_RATINGS_SQL}) ORDER BY year NULLS FIRST, title")
    assert of("title_avg") == want
    assert len(of("top_titles")) == 100
    with pytest.raises(Exception, match="no catalogue row"):
        deliveries.title_text_reports(lines("rating_lines"), lines("movie_lines").where("line like '1,%'"), f"{scratch_dir}/failed")


def test_follower_reach_goes_on_after_a_stop(spark, lines, data_dir, scratch_dir):
    run = lambda name, state: deliveries.follower_text_reach(lines("follow_lines"), f"{scratch_dir}/{state}", f"{scratch_dir}/{name}")
    fresh = run("fresh", "a")
    want = spark_rows(fresh)
    # The first run stopped after its second round, in the middle of the third.
    deliveries.follower_text_reach(lines("follow_lines"), f"{scratch_dir}/b", f"{scratch_dir}/stopped", max_hops=2)
    spark.createDataFrame([(5, 3)], "id BIGINT, distance INT").write.parquet(f"{scratch_dir}/b/round=003")
    os.remove(f"{scratch_dir}/b/round=003/_SUCCESS")
    assert_same_rows(spark_rows(run("resumed", "b")), want)
    reached = sorted((d, i) for i, d, *_ in want if d is not None)
    assert written_lines(f"{scratch_dir}/fresh/distances") == [f"{i}\t{d}" for d, i in reached]
    assert len(written_lines(f"{scratch_dir}/fresh/top_pagerank")) == 30
    assert written_lines(f"{scratch_dir}/fresh/distance_histogram")[0].startswith("(0,")


def test_repeated_delivery_changes_nothing(spark, lines, data_dir, scratch_dir):
    current, quarantine = f"{scratch_dir}/current", f"{scratch_dir}/quarantine"
    history.create_current_ratings(tables.read_ratings(spark, f"{data_dir}/sf0.01"), current)
    files = set(glob.glob(f"{current}/part-*"))
    first = spark_rows(history.apply_rating_delivery(lines("rating_lines"), current, quarantine))
    after = set(glob.glob(f"{current}/part-*"))
    assert files < after
    state, bad = spark_rows(history.read_current(spark, current, history.PAIR)), spark.read.parquet(quarantine).count()
    again = spark_rows(history.apply_rating_delivery(lines("rating_lines"), current, quarantine))
    assert set(glob.glob(f"{current}/part-*")) == after and spark.read.parquet(quarantine).count() == bad
    assert_same_rows(spark_rows(history.read_current(spark, current, history.PAIR)), state)
    assert {r[0] for r in again} == {r[0] for r in first} and all(r[1] == r[3] and r[2] == r[4] and r[5] == 0 for r in again)
    assert all(r[3] == r[1] + r[5] for r in first)


def test_delivery_counts_equal_a_plain_merge(spark, data_dir, lines):
    current, touched = {}, {}
    for r in jobs.latest_ratings(spark, f"{data_dir}/sf0.01").collect():
        current.setdefault(r["movie_id"], {})[r["user_id"]] = float(r["rating"])
    for r in sorted(text.load_ratings(lines("rating_lines"), "null").where("error is null").collect(), key=lambda r: (r["path"], r["line_no"])):
        touched.setdefault(r["movie_id"], {})[r["user_id"]] = r["rating"]
    mean = lambda x: sum(x.values()) / len(x) if x else None
    want = []
    for movie, new in touched.items():
        old = current.get(movie, {})
        merged = old | new
        want.append((movie, len(old), mean(old), len(merged), mean(merged), len(merged) - len(old)))
    assert_same_rows(spark_rows(jobs.apply_rating_delivery(spark, f"{data_dir}/sf0.01")), want)


def test_numbers_end_where_the_field_ends(spark):
    rows = [("f", 1, "5,6\r\r"), ("f", 2, "5,6\r"), ("f", 3, "5,6")]
    follows = text.load_follows(spark.createDataFrame(rows, tables.LINES_SCHEMA)).orderBy("line_no").collect()
    assert [r["error"] for r in follows] == ["bad_number", None, None]
    rated = text.load_ratings(spark.createDataFrame([("f", 1, "1,2,3,\r\r")], tables.LINES_SCHEMA), "null").first()
    assert rated["error"] is None


def test_followers_brought_nearer(spark, data_dir, scratch_dir, lines):
    follows, quarantine = f"{scratch_dir}/follows", f"{scratch_dir}/quarantine"
    tables.read_follows(spark, f"{data_dir}/sf0.01").write.parquet(follows)
    got = spark_rows(history.apply_follow_delivery(lines("follow_lines"), follows, quarantine))
    con = duck(f"{data_dir}/sf0.01")
    before = dict(duck_rows(con, graphs.HOP_DISTANCES_SQL))
    con.execute(f"""CREATE TABLE f AS SELECT user_id, follower_id FROM follows
                    UNION ALL SELECT user_id, follower_id FROM ({text.LOAD_FOLLOWS_SQL}) WHERE error IS NULL""")
    con.execute("CREATE OR REPLACE VIEW follows AS SELECT * FROM f")
    after = dict(duck_rows(con, graphs.HOP_DISTANCES_SQL))
    assert_same_rows(got, [(i, before.get(i), d) for i, d in after.items() if before.get(i) != d])
    assert len(got) > 0
    edges = spark.read.parquet(follows).count()
    assert history.apply_follow_delivery(lines("follow_lines"), follows, quarantine).count() == 0
    assert spark.read.parquet(follows).count() == edges
