"""Every job as ``job(spark, folder) -> DataFrame`` over a folder of tables.

``folder`` holds the service's tables as ``<folder>/<name>.parquet``
(``ratings``, ``movies``, ``follows`` and the raw ``*_lines`` deliveries).
Each job reads whole tables and returns its result lazily; writing it is up
to the caller (see ``reelgraph.sources.sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgraph.plans import activity, approx, catalogue, deliveries, engagement, graphs, history, learned, links, ratings, reports
from reelgraph.session import new_state_dir
from reelgraph.sources import tables, text
from reelgraph.sources.sinks import write_table
from reelgraph.streaming import feeds


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_ratings(spark, folder)


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_movies(spark, folder)


def _follows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_follows(spark, folder)


# --- rating aggregates -------------------------------------------------------------

def review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.review_counts(_ratings(spark, folder))


def yearly_avg_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.yearly_avg_ratings(_ratings(spark, folder))


def titled_avg_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.titled_avg_ratings(_ratings(spark, folder), _movies(spark, folder))


def titled_avg_ratings_known(spark: SparkSession, folder: str) -> DataFrame:
    """``titled_avg_ratings`` with ratings of uncatalogued movies ignored."""
    return ratings.titled_avg_ratings(_ratings(spark, folder), _movies(spark, folder), on_orphan="drop")


def ranked_movies(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.ranked_movies(_ratings(spark, folder), _movies(spark, folder))


def title_avg_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.title_avg_ratings(_ratings(spark, folder), _movies(spark, folder))


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.top_titles(_ratings(spark, folder), _movies(spark, folder))


def unmatched_movie_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.unmatched_movie_ids(_ratings(spark, folder), _movies(spark, folder))


def movie_rating_lists(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_rating_lists(_ratings(spark, folder))


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_rating_stats(_ratings(spark, folder))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_rating_stats(_ratings(spark, folder))


def ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.ratings_by_year(_ratings(spark, folder))


def monthly_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.monthly_rating_counts(_ratings(spark, folder))


def movie_star_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_star_histogram(_ratings(spark, folder))


def decade_avg_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.decade_avg_ratings(_ratings(spark, folder), _movies(spark, folder))


def yearly_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.yearly_top_movies(_ratings(spark, folder))


def most_active_raters(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.most_active_raters(_ratings(spark, folder))


def cumulative_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.cumulative_movie_ratings(_ratings(spark, folder))


def movie_rank_in_release_year(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_rank_in_release_year(_ratings(spark, folder), _movies(spark, folder))


# --- reports -----------------------------------------------------------------------------

def ranked_movies_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ranked_movies_report(_ratings(spark, folder), _movies(spark, folder))


def top_titles_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_titles_report(_ratings(spark, folder), _movies(spark, folder))


def top_pagerank_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_pagerank_report(graphs.top_pagerank(_follows(spark, folder)))


def distance_histogram_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distance_histogram_report(distance_histogram(spark, folder))


def yearly_avg_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_avg_report(_ratings(spark, folder))


# --- loads ---------------------------------------------------------------------------------

def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered rating line parsed, bad lines marked (``malformed='null'``)."""
    return text.load_ratings(tables.read_lines_table(spark, folder, "rating_lines"), malformed="null")


def load_movies(spark: SparkSession, folder: str) -> DataFrame:
    return text.load_movies(tables.read_lines_table(spark, folder, "movie_lines"))


def load_follows(spark: SparkSession, folder: str) -> DataFrame:
    return text.load_follows(tables.read_lines_table(spark, folder, "follow_lines"))


def load_delimited_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return text.read_delimited(tables.read_lines_table(spark, folder, "rating_lines"))


# --- feed hygiene ------------------------------------------------------------------------------

def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.validate_ratings(_ratings(spark, folder), _movies(spark, folder))


def dedup_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.dedup_ratings(_ratings(spark, folder))


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.latest_ratings(_ratings(spark, folder))


def dedup_movies(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.dedup_movies(_movies(spark, folder))


def duplicate_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.duplicate_title_groups(_movies(spark, folder))


def merge_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    state = new_state_dir(spark, "merged-titles")
    return catalogue.merge_duplicate_titles(_movies(spark, folder), _ratings(spark, folder), f"{state}/movie_ids", f"{state}/ratings")


def ratings_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.ratings_quality_summary(_ratings(spark, folder), _movies(spark, folder))


def late_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.late_ratings(_ratings(spark, folder))


def merge_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.merge_movie_lines(_movies(spark, folder), tables.read_lines_table(spark, folder, "movie_lines"))


def enriched_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.enriched_ratings(_ratings(spark, folder), _movies(spark, folder))


def ratings_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.ratings_tsv_export(_ratings(spark, folder))


# --- approximate and sampled -----------------------------------------------------------------

def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_raters(_ratings(spark, folder))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_rating_quantiles(_ratings(spark, folder))


def approx_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_movies(_ratings(spark, folder))


def sampled_yearly_avg(spark: SparkSession, folder: str) -> DataFrame:
    return approx.sampled_yearly_avg(_ratings(spark, folder))


def stratified_rating_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stratified_rating_sample(_ratings(spark, folder))


# --- graph -----------------------------------------------------------------------------------------

def hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.hop_distances(_follows(spark, folder))


def resumable_hop_distances(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Hop distances that go on after the last complete round saved in ``state_dir``, if there is any."""
    return graphs.hop_distances(_follows(spark, folder), state_dir=state_dir)


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.distance_histogram(graphs.hop_distances(_follows(spark, folder)))


def seed_distances(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.seed_distances(_follows(spark, folder))


def top_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.top_pagerank(_follows(spark, folder))


def pagerank_scores(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.pagerank_scores(_follows(spark, folder))


def pagerank_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.pagerank_vertices(_follows(spark, folder))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.rank_contributions(_follows(spark, folder))


def source_vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.source_vertex_count(_follows(spark, folder))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.out_degrees(_follows(spark, folder))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.adjacency_lists(_follows(spark, folder))


def distance_rank_summary(spark: SparkSession, folder: str) -> DataFrame:
    follows = _follows(spark, folder)
    return graphs.distance_rank_summary(graphs.hop_distances(follows), graphs.pagerank_scores(follows))


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.follower_counts(_follows(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.degree_distribution(_follows(spark, folder))


def distinct_follows(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.distinct_follows(_follows(spark, folder))


def mutual_follows(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.mutual_follows(_follows(spark, folder))


def follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.follow_suggestions(_follows(spark, folder))


def weakly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.weakly_connected_components(_follows(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.strongly_connected_components(_follows(spark, folder))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.core_numbers(_follows(spark, folder))


def seed_reach_brokers(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.seed_reach_brokers(_follows(spark, folder))


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.triangle_counts(_follows(spark, folder))


def label_propagation_communities(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.label_propagation_communities(_follows(spark, folder))


def standard_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.standard_pagerank(_follows(spark, folder))


def personalized_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.personalized_pagerank(_follows(spark, folder))


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.approx_two_hop_reach(_follows(spark, folder))


# --- learned rating models ---------------------------------------------------------

def rating_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the factor model; the fitted model is saved in a
    fresh folder under the checkpoint folder and read back before scoring."""
    return learned.rating_factorization(_ratings(spark, folder), new_state_dir(spark, "rating-model"))


def rating_model_report(spark: SparkSession, folder: str) -> DataFrame:
    return learned.rating_model_report(_ratings(spark, folder))


def rating_prediction_eval(spark: SparkSession, folder: str) -> DataFrame:
    return learned.rating_prediction_eval(_ratings(spark, folder))


def movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return learned.movie_recommendations(_ratings(spark, folder), _movies(spark, folder))


def similar_movies_learned(spark: SparkSession, folder: str) -> DataFrame:
    return learned.similar_movies_learned(_ratings(spark, folder))


def follow_link_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return links.follow_link_prediction(_follows(spark, folder))


def follow_link_report(spark: SparkSession, folder: str) -> DataFrame:
    return links.follow_link_report(_follows(spark, folder))


# --- SQL ---------------------------------------------------------------------------------------------

def sql_over_views(spark: SparkSession, folder: str, statement: str | None = None) -> DataFrame:
    """Registers ``ratings``, ``movies`` and ``follows`` as temporary views and
    answers ``statement`` over them (by default: rating rows and mean rating
    per catalogue row, unrated rows included)."""
    tables.register_views(spark, folder)
    return spark.sql(statement or SAMPLE_STATEMENT)


SAMPLE_STATEMENT = """
SELECT m.movie_id, m.year, m.title, count(r.movie_id) AS rating_rows, avg(r.rating) AS avg_rating
FROM movies m LEFT JOIN ratings r ON r.movie_id = m.movie_id
GROUP BY m.movie_id, m.year, m.title
"""


# --- streams ------------------------------------------------------------------------------------------
# Each streaming job reads the whole table as a file stream, runs until every
# file present has been processed, and returns the resulting sink table. Its
# checkpoint and sink live in a fresh folder under the checkpoint folder.


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_state_dir(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def _ratings_stream(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.rating_stream(spark, tables.table_path(folder, "ratings"))


def streaming_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "streaming-review-counts")
    feeds.review_counts_query(_ratings_stream(spark, folder), sink, checkpoint).awaitTermination()
    return feeds.read_review_counts(spark, sink)


def streaming_dedup_ratings(spark: SparkSession, folder: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "streaming-dedup-ratings")
    feeds.dedup_ratings_query(_ratings_stream(spark, folder), sink, checkpoint).awaitTermination()
    return feeds.read_dedup_ratings(spark, sink)


def streaming_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "streaming-latest-ratings")
    feeds.latest_ratings_query(_ratings_stream(spark, folder), sink, checkpoint).awaitTermination()
    return feeds.read_latest_ratings(spark, sink)


def daily_rating_windows(spark: SparkSession, folder: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "daily-rating-windows")
    feeds.daily_windows_query(_ratings_stream(spark, folder), sink, checkpoint).awaitTermination()
    return feeds.read_daily_windows(spark, sink)


def hourly_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "hourly-arrivals")
    feeds.hourly_arrivals_query(_ratings_stream(spark, folder), sink, checkpoint).awaitTermination()
    return feeds.read_hourly_arrivals(spark, sink)


def trending_movies_weekly(spark: SparkSession, folder: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "trending-movies-weekly")
    feeds.day_movie_counts_query(_ratings_stream(spark, folder), sink, checkpoint).awaitTermination()
    return activity.trending_movies_weekly(feeds.read_day_movie_counts(spark, sink))


def stream_load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    root = new_state_dir(spark, "stream-load-ratings")
    lines = feeds.line_stream(spark, tables.table_path(folder, "rating_lines"))
    feeds.load_ratings_query(lines, f"{root}/ratings", f"{root}/quarantine", f"{root}/checkpoint").awaitTermination()
    return feeds.read_loaded_ratings(spark, f"{root}/ratings", f"{root}/quarantine")


def rater_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rater_sessions(_ratings(spark, folder))


# --- changes over time and whole deliveries --------------------------------------------------------

def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each rating with the time it held, written as a table."""
    path = new_state_dir(spark, "rating-history")
    write_table(history.rating_history(_ratings(spark, folder)), path)
    return spark.read.parquet(path)


def apply_rating_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered rating lines merged into a current table of ``ratings``."""
    state = new_state_dir(spark, "current-ratings")
    history.create_current_ratings(_ratings(spark, folder), f"{state}/ratings")
    lines = tables.read_lines_table(spark, folder, "rating_lines")
    return history.apply_rating_delivery(lines, f"{state}/ratings", f"{state}/quarantine")


def apply_follow_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered follower lines merged into a copy of ``follows``."""
    state = new_state_dir(spark, "current-follows")
    write_table(_follows(spark, folder), f"{state}/follows")
    lines = tables.read_lines_table(spark, folder, "follow_lines")
    return history.apply_follow_delivery(lines, f"{state}/follows", f"{state}/quarantine")


def rating_text_reports(spark: SparkSession, folder: str) -> DataFrame:
    rated, movies = (tables.read_lines_table(spark, folder, name) for name in ("rating_lines", "movie_lines"))
    return deliveries.rating_text_reports(rated, movies, new_state_dir(spark, "rating-reports"))


def title_text_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of movies that the delivered catalogue lacks don't count."""
    rated, movies = (tables.read_lines_table(spark, folder, name) for name in ("rating_lines", "movie_lines"))
    return deliveries.title_text_reports(rated, movies, new_state_dir(spark, "title-reports"), on_orphan="drop")


def follower_text_reach(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """``state_dir``: where an earlier run may have left its rounds."""
    lines = tables.read_lines_table(spark, folder, "follow_lines")
    return deliveries.follower_text_reach(lines, state_dir or new_state_dir(spark, "follower-rounds"), new_state_dir(spark, "follower-reports"))


def also_liked_movies(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.also_liked_movies(tables.read_table(spark, folder, "panel_ratings"))


def rater_retention(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.rater_retention(_ratings(spark, folder))
