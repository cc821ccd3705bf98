"""Loaders, hygiene jobs, approximate summaries and sinks."""

from __future__ import annotations

import datetime as dt
import glob
import math
import unicodedata

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelgraph.plans import approx, catalogue
from reelgraph.plans.ratings import with_valid_day
from reelgraph.sources import sinks, text
from reelgraph.sources.tables import LINES_SCHEMA, RATINGS_COLUMNS, read_movies, read_ratings
from tests.fixtures import RATING_ROWS, ratings_df


def lines_df(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)], LINES_SCHEMA)


# Made-up delivered lines, some deliberately malformed.
RATING_LINES = [
    "1,10,5,2004-01-01",
    "1,10,5",
    "1,10,5,",
    "x,10,5,2004-01-01",
    "1,10,5,2004-01-01,extra",
    "1,10,3.5,2004-01-01",
    " 2 , 11 ,4, 2004-02-02 \r",
    "",
    "movie,user,rating,date",
]


def test_load_ratings_marks_bad_lines(spark):
    got = {r["line_no"]: r for r in text.load_ratings(lines_df(spark, RATING_LINES), malformed="null").collect()}
    assert [got[i]["error"] for i in range(1, 10)] == [
        None, "short", "short", "bad_number", None, None, None, "short", "bad_number",
    ]
    assert got[6]["rating"] == 3.5
    assert (got[7]["movie_id"], got[7]["user_id"], got[7]["rating_date"]) == (2, 11, "2004-02-02")
    assert got[5]["rating_date"] == "2004-01-01"


def test_load_ratings_modes(spark):
    with pytest.raises(PySparkException):
        text.load_ratings(lines_df(spark, RATING_LINES[:2]), malformed="fail").collect()
    kept = text.load_ratings(lines_df(spark, RATING_LINES[:3] + RATING_LINES[4:6]), malformed="drop_short")
    assert kept.count() == 3
    with pytest.raises(PySparkException):
        text.load_ratings(lines_df(spark, RATING_LINES[:4]), malformed="drop_short").collect()


def test_load_movies_keeps_commas(spark):
    lines = ["1,2003,Salt, Sand and Sea", "2,NULL,Undated\r", "3,19x4,Bad", "4,,Empty", "x,2000,Id", "5,2001", ""]
    got = {r["line_no"]: r for r in text.load_movies(lines_df(spark, lines)).collect()}
    assert (got[1]["title"], got[1]["year"], got[1]["error"]) == ("Salt, Sand and Sea", 2003, None)
    assert (got[2]["title"], got[2]["year"], got[2]["error"]) == ("Undated", None, None)
    assert [got[i]["error"] for i in range(3, 8)] == ["bad_year", "bad_year", "bad_id", "short", "short"]


def test_load_follows(spark):
    lines = ["2,1", "3", "", "4,5,6", "@7,8", "9, 10"]
    got = {r["line_no"]: (r["user_id"], r["follower_id"], r["error"]) for r in text.load_follows(lines_df(spark, lines)).collect()}
    assert got == {
        1: (2, 1, None), 2: (3, None, "short"), 3: (None, None, "short"), 4: (4, 5, None),
        5: (None, 8, "bad_number"), 6: (9, 10, None),
    }


def test_read_delimited_is_lenient(spark):
    got = text.read_delimited(lines_df(spark, ["1,2,x", "", "3,4,5,d,e", "\r"])).orderBy("line_no").collect()
    assert [(r["movie_id"], r["user_id"], r["rating"], r["rating_date"]) for r in got] == [(1, 2, None, None), (3, 4, 5.0, "d")]


def test_read_lines_numbers_lines(spark, scratch_dir):
    path = f"{scratch_dir}/in"
    with open(path + ".txt", "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(1, 2001)))
    got = text.read_lines(spark, path + ".txt", root=scratch_dir).collect()
    assert sorted((r["line_no"], r["line"]) for r in got) == [(i, f"line {i}") for i in range(1, 2001)]
    assert {r["path"] for r in got} == {"in.txt"}


def test_validate_ratings_reasons(spark):
    t = dt.datetime(2005, 1, 1)
    rows = [
        (1, None, 5, "2004-01-01", t), (1, 2, 0, "2004-01-01", t), (1, 2, 4, "2004-13-01", t),
        (99, 2, 4, "2004-01-01", t), (1, 2, 4, "2004-01-01", t), (1, 2, 4, "2004-01-01", t),
    ]
    r = spark.createDataFrame(rows, "movie_id BIGINT, user_id BIGINT, rating INT, rating_date STRING, received_at TIMESTAMP")
    m = spark.createDataFrame([(1, 2000, "a")], "movie_id BIGINT, year INT, title STRING")
    got = sorted((x["reason"] or "") for x in catalogue.validate_ratings(r, m).collect())
    assert got == ["", "bad_date", "bad_rating", "duplicate", "null_user", "unknown_movie"]


SMALL_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("job", [catalogue.enriched_ratings, catalogue.validate_ratings, catalogue.ratings_quality_summary])
def test_catalogue_joins_split_a_hot_movie(spark, job):
    hot = F.when(F.col("id") % 3 == 0, 8).otherwise(F.col("id") % 500).cast("bigint")
    ratings = spark.range(60000).select(
        hot.alias("movie_id"), F.col("id").alias("user_id"), F.lit(4.0).alias("rating"), F.lit("2004-05-06").alias("rating_date"),
        F.timestamp_seconds(F.lit(1083801600) + F.col("id")).alias("received_at"),
    ).repartition(8)
    movies = spark.range(500).repartition(4).select(F.col("id").alias("movie_id"), F.lit(1999).alias("year"), F.lit("a").alias("title"))
    before = {k: spark.conf.get(k, None) for k in SMALL_SKEW}
    try:
        for k, v in SMALL_SKEW.items():
            spark.conf.set(k, v)
        result = job(ratings, movies)
        assert result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_latest_ratings_do_not_depend_on_batches(spark, data_dir):
    r = read_ratings(spark, f"{data_dir}/sf0.001")
    whole = sorted(catalogue.latest_ratings(r).collect())
    cut = r.withColumn("__b", F.pmod(F.xxhash64(*RATINGS_COLUMNS), F.lit(3)))
    parts = [catalogue.fold_changes(catalogue.applicable_changes(cut.where(F.col("__b") == b).drop("__b"))) for b in range(3)]
    current = catalogue.combine_folded(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert sorted(current.collect()) == whole


def test_duplicate_title_groups_normalise(spark):
    decomposed = unicodedata.normalize("NFD", "Café")
    m = spark.createDataFrame(
        [(1, 2000, "Café"), (2, 2000, f"  {decomposed.upper()} "), (3, 2000, "cafe"), (4, None, "X  y"), (5, None, "x y"),
         (6, 2000, ""), (7, 2000, "  "), (1, 2000, "café")],
        "movie_id BIGINT, year INT, title STRING",
    )
    got = {(r["year"], r["norm_title"]): list(r["movie_ids"]) for r in catalogue.duplicate_title_groups(m).collect()}
    assert got == {(2000, "café"): [1, 2], (None, "x y"): [4, 5]}


def test_merge_movie_lines(spark):
    current = spark.createDataFrame([(1, 2000, "a"), (2, 2001, "b")], "movie_id BIGINT, year INT, title STRING")
    lines = spark.createDataFrame(
        [("a.csv", 1, "2,2002,b2"), ("b.csv", 1, "2,2003,b3"), ("a.csv", 2, "3,NULL,c"), ("a.csv", 3, "4,x,bad")],
        LINES_SCHEMA,
    )
    got = {r[0]: tuple(r[1:]) for r in catalogue.merge_movie_lines(current, lines).collect()}
    assert got == {1: (2000, "a", "current"), 2: (2003, "b3", "update"), 3: (None, "c", "update")}
    again = catalogue.merge_catalogue(
        catalogue.merge_movie_lines(current, lines).drop("source"), catalogue.catalogue_updates(lines)[0]
    )
    assert {r[0]: tuple(r[1:3]) for r in again.collect()} == {k: v[:2] for k, v in got.items()}


def test_ratings_tsv_export(spark):
    t = dt.datetime(2005, 1, 2, 3, 4, 5, 60)
    r = spark.createDataFrame([(1, None, 4, "2004-01-01", t)], "movie_id BIGINT, user_id BIGINT, rating INT, rating_date STRING, received_at TIMESTAMP")
    assert catalogue.ratings_tsv_export(r).first()[0] == "1\t\t4\t2004-01-01\t2005-01-02 03:04:05.000060"


def test_write_tsv_and_report_round_trip(spark, scratch_dir):
    r = ratings_df(spark)
    sinks.write_tsv(r.select("movie_id", "rating_date"), f"{scratch_dir}/tsv", order=["movie_id", "rating_date"])
    back = [row[0] for row in spark.read.text(f"{scratch_dir}/tsv").collect()]
    assert sorted(back) == sorted(f"{x[0]}\t{x[3]}" for x in RATING_ROWS)
    rep = sinks.report_lines(spark.range(0, 500).repartition(7), [F.col("id").desc()], F.col("id").cast("string"))
    sinks.write_report(rep, f"{scratch_dir}/rep")
    text_lines = []
    for part in sorted(glob.glob(f"{scratch_dir}/rep/part-*")):
        with open(part) as fh:
            text_lines += fh.read().splitlines()
    assert text_lines == [str(i) for i in range(499, -1, -1)]


def test_approx_summaries_within_bounds(spark, data_dir):
    r = read_ratings(spark, f"{data_dir}/sf0.01")
    exact = {x[0]: x[1] for x in r.groupBy("movie_id").agg(F.count_distinct("user_id")).collect()}
    est = {x[0]: x[1] for x in approx.approx_distinct_raters(r).collect()}
    assert est.keys() == exact.keys()
    assert sum(abs(est[k] - v) <= 0.05 * v + 1 for k, v in exact.items()) >= 0.95 * len(exact)
    rows = r.count()
    counts = {x[0]: x[1] for x in r.groupBy("movie_id").count().collect()}
    top = {x[0]: x[1] for x in approx.approx_top_movies(r).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * rows} <= top.keys()
    assert all(counts[k] >= 0.005 * rows and abs(top[k] - counts[k]) <= 0.002 * rows for k in top)


def test_quantiles_are_ranks_within_bounds(spark, data_dir):
    r = read_ratings(spark, f"{data_dir}/sf0.001").where("rating IS NOT NULL")
    values = {}
    for x in r.select("movie_id", "rating").collect():
        values.setdefault(x[0], []).append(x[1])
    for x in approx.approx_rating_quantiles(r).collect():
        v = sorted(values[x["movie_id"]])
        n = len(v)
        for q, got in ((0.5, x["median_rating"]), (0.9, x["p90_rating"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, y in enumerate(v) if y == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sampled_yearly_avg_within_error(spark, data_dir):
    r = read_ratings(spark, f"{data_dir}/sf0.1")
    usable = with_valid_day(r).where("rating IS NOT NULL")
    exact = {x[0]: (x[1], x[2]) for x in usable.groupBy(F.year("day")).agg(F.avg("rating"), F.count(F.lit(1))).collect()}
    got = {x["year"]: x for x in approx.sampled_yearly_avg(r).collect()}
    assert {y for y, (_, n) in exact.items() if n >= 10_000} <= got.keys()
    assert all(abs(x["est_avg"] - exact[y][0]) <= 4 * x["std_error"] + 0.01 for y, x in got.items())


def test_stratified_sample(spark, data_dir):
    r = read_ratings(spark, f"{data_dir}/sf0.01")
    s = approx.stratified_rating_sample(r, k=100, seed=3)
    per_movie = {x[0]: x[1] for x in s.groupBy("movie_id").count().collect()}
    rows = {x[0]: x[1] for x in r.groupBy("movie_id").count().collect()}
    assert per_movie == {k: min(100, v) for k, v in rows.items()}
    over = s.groupBy(*RATINGS_COLUMNS).count().join(
        r.groupBy(*RATINGS_COLUMNS).agg(F.count(F.lit(1)).alias("have")), RATINGS_COLUMNS
    ).where("count > have")
    assert over.count() == 0
    def key(row):
        return tuple((v is None, v) for v in row)

    again = approx.stratified_rating_sample(r, k=100, seed=3)
    assert sorted(s.collect(), key=key) == sorted(again.collect(), key=key)


def test_movies_reader_keeps_repeats(spark, data_dir):
    m = read_movies(spark, f"{data_dir}/sf0.01")
    assert catalogue.dedup_movies(m).agg(F.sum("copies")).first()[0] == m.count()
