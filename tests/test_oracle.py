"""Every job with a SQL statement of its result is compared with DuckDB
running that statement over the same tables."""

from __future__ import annotations

import pytest

from reelgraph import jobs
from reelgraph.plans import activity, catalogue, engagement, graphs, history, ratings, reports
from reelgraph.sources import text
from reelgraph.streaming import feeds
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = {
    "review_counts": ratings.REVIEW_COUNTS_SQL,
    "yearly_avg_ratings": ratings.YEARLY_AVG_RATINGS_SQL,
    "titled_avg_ratings_known": ratings.TITLED_AVG_RATINGS_SQL,
    "ranked_movies": ratings.RANKED_MOVIES_SQL,
    "title_avg_ratings": ratings.TITLE_AVG_RATINGS_SQL,
    "top_titles": ratings.TOP_TITLES_SQL,
    "unmatched_movie_ids": ratings.UNMATCHED_MOVIE_IDS_SQL,
    "movie_rating_lists": ratings.MOVIE_RATING_LISTS_SQL,
    "movie_rating_stats": ratings.MOVIE_RATING_STATS_SQL,
    "user_rating_stats": ratings.USER_RATING_STATS_SQL,
    "ratings_by_year": ratings.RATINGS_BY_YEAR_SQL,
    "monthly_rating_counts": ratings.MONTHLY_RATING_COUNTS_SQL,
    "movie_star_histogram": ratings.MOVIE_STAR_HISTOGRAM_SQL,
    "decade_avg_ratings": ratings.DECADE_AVG_RATINGS_SQL,
    "yearly_top_movies": ratings.YEARLY_TOP_MOVIES_SQL,
    "most_active_raters": ratings.MOST_ACTIVE_RATERS_SQL,
    "cumulative_movie_ratings": ratings.CUMULATIVE_MOVIE_RATINGS_SQL,
    "movie_rank_in_release_year": ratings.MOVIE_RANK_IN_RELEASE_YEAR_SQL,
    "ranked_movies_report": reports.RANKED_MOVIES_REPORT_SQL,
    "top_titles_report": reports.TOP_TITLES_REPORT_SQL,
    "validate_ratings": catalogue.VALIDATE_RATINGS_SQL,
    "dedup_ratings": catalogue.DEDUP_RATINGS_SQL,
    "latest_ratings": catalogue.LATEST_RATINGS_SQL,
    "dedup_movies": catalogue.DEDUP_MOVIES_SQL,
    "ratings_quality_summary": catalogue.RATINGS_QUALITY_SUMMARY_SQL,
    "late_ratings": catalogue.LATE_RATINGS_SQL,
    "enriched_ratings": catalogue.ENRICHED_RATINGS_SQL,
    "hop_distances": graphs.HOP_DISTANCES_SQL,
    "seed_distances": graphs.SEED_DISTANCES_SQL,
    "distance_histogram": graphs.DISTANCE_HISTOGRAM_SQL,
    "out_degrees": graphs.OUT_DEGREES_SQL,
    "source_vertex_count": graphs.SOURCE_VERTEX_COUNT_SQL,
    "adjacency_lists": graphs.ADJACENCY_LISTS_SQL,
    "pagerank_vertices": graphs.PAGERANK_VERTICES_SQL,
    "rank_contributions": graphs.RANK_CONTRIBUTIONS_SQL,
    "pagerank_scores": graphs.PAGERANK_SCORES_SQL,
    "top_pagerank": graphs.TOP_PAGERANK_SQL,
    "distance_rank_summary": graphs.DISTANCE_RANK_SUMMARY_SQL,
    "follower_counts": graphs.FOLLOWER_COUNTS_SQL,
    "degree_distribution": graphs.DEGREE_DISTRIBUTION_SQL,
    "distinct_follows": graphs.DISTINCT_FOLLOWS_SQL,
    "mutual_follows": graphs.MUTUAL_FOLLOWS_SQL,
    "follow_suggestions": graphs.FOLLOW_SUGGESTIONS_SQL,
    "triangle_counts": graphs.TRIANGLE_COUNTS_SQL,
    "load_ratings": text.LOAD_RATINGS_SQL,
    "load_movies": text.LOAD_MOVIES_SQL,
    "load_follows": text.LOAD_FOLLOWS_SQL,
    "load_delimited_ratings": text.LOAD_DELIMITED_RATINGS_SQL,
    "rater_sessions": activity.RATER_SESSIONS_SQL,
    "trending_movies_weekly": activity.TRENDING_MOVIES_WEEKLY_SQL,
    "daily_rating_windows": feeds.DAILY_RATING_WINDOWS_SQL,
    "hourly_arrivals": feeds.HOURLY_ARRIVALS_SQL,
    "streaming_review_counts": ratings.REVIEW_COUNTS_SQL,
    "streaming_dedup_ratings": catalogue.DEDUP_RATINGS_SQL,
    "streaming_latest_ratings": catalogue.LATEST_RATINGS_SQL,
    "stream_load_ratings": text.LOAD_RATINGS_SQL,
    "rating_history": history.RATING_HISTORY_SQL,
    "also_liked_movies": engagement.ALSO_LIKED_MOVIES_SQL,
    "rater_retention": engagement.RATER_RETENTION_SQL,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    got = spark_rows(getattr(jobs, name)(spark, path))
    want = duck_rows(duck(path), CASES[name])
    assert_same_rows(got, want)
