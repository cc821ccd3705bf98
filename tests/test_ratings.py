"""Golden cases of the rating jobs and reports on small invented tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelgraph.functions.columns import exact_mean_text, round_half_up, shortest_decimal_text
from reelgraph.plans import ratings, reports
from tests.fixtures import MOVIE_ROWS, RATING_ROWS, movies_df, ratings_df


def lines(df):
    return [r["line"] for r in df.orderBy("position").collect()]


def test_review_counts(spark):
    got = {r[0]: r[1] for r in ratings.review_counts(ratings_df(spark)).collect()}
    assert got == {1: 3, 2: 1, 3: 1, 4: 2, 10: 1}


def test_review_counts_skip_rows_without_date(spark):
    rows = RATING_ROWS + [(2, 99, 4, None)]
    got = {r[0]: r[1] for r in ratings.review_counts(ratings_df(spark, rows)).collect()}
    assert got[2] == 1


def test_yearly_avg_report_orders_keys_as_text(spark):
    assert lines(reports.yearly_avg_report(ratings_df(spark))) == [
        "1-2004\t4.5", "1-2005\t4.0", "10-2004\t1.0", "2-2005\t3.0", "3-2003\t2.0", "4-2005\t4.5",
    ]


def test_titled_avg_ratings(spark):
    got = {r[0]: (r[1], r[2]) for r in ratings.titled_avg_ratings(ratings_df(spark), movies_df(spark)).collect()}
    assert got == {
        1: ("2003: Salt", 4.3333333),
        2: ("NULL: Undated", 3.0),
        3: ("1999: Twin", 2.0),
        4: ("1999: Twin", 4.5),
        10: ("2000: Tenth", 1.0),
    }


def test_titled_avg_ratings_fails_naming_an_uncatalogued_movie(spark):
    r = ratings_df(spark, RATING_ROWS + [(99, 10, 5, "2004-01-01")])
    with pytest.raises(PySparkException, match="99"):
        ratings.titled_avg_ratings(r, movies_df(spark)).collect()
    kept = ratings.titled_avg_ratings(r, movies_df(spark), on_orphan="drop")
    assert sorted(x[0] for x in kept.collect()) == [1, 2, 3, 4, 10]


def test_titled_avg_ratings_takes_one_catalogue_row(spark):
    m = movies_df(spark, MOVIE_ROWS + [(10, 2002, "Tenth Again")])
    got = ratings.titled_avg_ratings(ratings_df(spark), m).where("movie_id = 10").collect()
    assert [(r[1], r[2]) for r in got] == [("2000: Tenth", 1.0)]


def test_ranked_movies_report(spark):
    assert lines(reports.ranked_movies_report(ratings_df(spark), movies_df(spark))) == [
        "4.50\t1999: Twin", "4.33\t2003: Salt, Sand and Sea", "3.00\t0: Undated", "2.00\t1999: Twin", "1.00\t2000: Tenth",
    ]


def test_ranked_movies_repeats_catalogue_rows(spark):
    m = movies_df(spark, MOVIE_ROWS + [(10, 2002, "Tenth Again")])
    got = ratings.ranked_movies(ratings_df(spark), m).where("movie_id = 10").collect()
    assert sorted(r[1] for r in got) == ["2000: Tenth", "2002: Tenth Again"]


def test_title_avg_ratings(spark):
    got = {(r["label"], r["avg_rating"]) for r in ratings.title_avg_ratings(ratings_df(spark), movies_df(spark)).collect()}
    assert got == {("2003: Salt", 13 / 3), (None, 3.0), ("1999: Twin", 11 / 3), ("2000: Tenth", 1.0)}


def test_top_titles_report_counts_unrated_rows_as_zero(spark):
    assert lines(reports.top_titles_report(ratings_df(spark), movies_df(spark))) == [
        "4.33\t2003\tSalt, Sand and Sea 2003", "3.00\t0\tUndated 0", "2.75\t1999\tTwin 1999", "1.00\t2000\tTenth 2000",
    ]


def test_top_titles_ties_break_by_year_then_title(spark):
    r = ratings_df(spark, [(1, 1, 4, "2004-01-01"), (2, 1, 4, "2004-01-01"), (3, 1, 4, "2004-01-01")])
    m = movies_df(spark, [(1, 2001, "b"), (2, 2001, "a"), (3, 2000, "z")])
    got = [r["title"] for r in ratings.top_titles(r, m, k=2).collect()]
    assert got == ["z 2000", "a 2001"]


@pytest.mark.parametrize(
    "total,n,seven,two",
    [(769, 256, 3.0039063, "3.00"), (6407, 6400, 1.0010937, "1.00"), (25, 8, 3.125, "3.13"), (13, 3, 4.3333333, "4.33")],
)
def test_rounding(spark, total, n, seven, two):
    row = spark.range(1).select(
        round_half_up(F.lit(total) / F.lit(n), 7).alias("r"), exact_mean_text(F.lit(total), F.lit(n), 2).alias("t")
    ).first()
    assert row["r"] == seven
    assert row["t"] == two


def test_shortest_decimal_text(spark):
    got = spark.createDataFrame([(45000000,), (40000000,), (30039063,)], "s BIGINT").select(
        shortest_decimal_text("s", 7).alias("t")
    )
    assert [r[0] for r in got.collect()] == ["4.5", "4.0", "3.0039063"]


def test_review_counts_sum_to_dated_rows(spark, data_dir):
    from reelgraph.sources.tables import read_ratings

    r = read_ratings(spark, f"{data_dir}/sf0.001")
    total = ratings.review_counts(r).agg(F.sum("review_count")).first()[0]
    assert total == r.where("rating_date IS NOT NULL").count()
