"""Whole jobs that start from delivered text lines and end in written reports.

``lines`` tables hold ``path, line_no, line``, as ``reelgraph.sources.text.read_lines`` reads them
from files. Every job writes to the new folder ``out``: typed tables of the valid lines,
``<feed>_quarantine`` tables with the bad ones and the reason, and each report as text in a folder of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from reelgraph.operators import graph as G
from reelgraph.operators.relational import top_k
from reelgraph.plans import graphs, ratings, reports
from reelgraph.session import cut_lineage
from reelgraph.sources.sinks import report_lines, write_report, write_table, write_tsv
from reelgraph.sources.tables import edges
from reelgraph.sources.text import parse_follow_lines, parse_movie_lines, parse_rating_lines, split_valid_and_quarantine

TOP_RANKED = 30


def _typed(parsed: DataFrame, columns: Sequence[str], out: str, feed: str) -> DataFrame:
    """Write valid and bad lines to two tables of ``out``; the valid ones, read back."""
    valid, bad = split_valid_and_quarantine(parsed, list(columns))
    write_table(valid, f"{out}/{feed}")
    write_table(bad, f"{out}/{feed}_quarantine")
    return parsed.sparkSession.read.schema(valid.schema).parquet(f"{out}/{feed}")


def _feeds(rating_lines: DataFrame, movie_lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Typed ratings, whose scores may be fractional, and the typed catalogue."""
    return (
        _typed(parse_rating_lines(rating_lines, malformed="null"), ["movie_id", "user_id", "rating", "rating_date"], out, "ratings"),
        _typed(parse_movie_lines(movie_lines), ["movie_id", "year", "title"], out, "movies"),
    )


def _written(named: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each report to its folder in order; all of them as ``(report, position, line)``."""
    found = None
    for name, lines in named.items():
        lines = cut_lineage(lines)
        write_report(lines, f"{out}/{name}")
        rows = lines.select(F.lit(name).alias("report"), "position", "line")
        found = rows if found is None else found.unionByName(rows)
    return found


@pandas_udf(StringType())
def shortest_text(x: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back to the same number, at least one digit after the point."""
    return x.map(repr, na_action="ignore")


def _labelled_mean(label: Column) -> Column:
    return F.concat(F.coalesce(label, F.lit("")), F.lit("\t"), F.coalesce(shortest_text("avg_rating"), F.lit("")))


# --- ratings -------------------------------------------------------------------------------

def rating_text_reports(rating_lines: DataFrame, movie_lines: DataFrame, out: str) -> DataFrame:
    """Review counts, yearly means and the ranked titles of a delivery: ``(report, position, line)``.

    Repeated lines count each time. Movies without a catalogue line are missing from the ranking alone.
    """
    rated, movies = _feeds(rating_lines, movie_lines, out)
    count = F.concat(F.col("movie_id").cast("string"), F.lit("\t"), F.col("review_count").cast("string"))
    return _written(
        {
            "review_counts": report_lines(ratings.review_counts(rated), [F.asc("movie_id")], count),
            "yearly_avg": reports.yearly_avg_report(rated),
            "ranked_movies": reports.ranked_movies_report(rated, movies),
        },
        out,
    )


def title_text_reports(rating_lines: DataFrame, movie_lines: DataFrame, out: str, on_orphan: str = "error") -> DataFrame:
    """Mean ratings per catalogue id and per pooled title, and the 100 best titles: ``(report, position, line)``.

    With ``on_orphan='error'`` the job fails naming a rated movie that the catalogue lines lack, with ``'drop'`` its ratings don't count.
    """
    rated, movies = _feeds(rating_lines, movie_lines, out)
    titled, pooled = ratings.titled_avg_ratings(rated, movies, on_orphan), ratings.title_avg_ratings(rated, movies)
    return _written(
        {
            "titled_avg": report_lines(titled, [F.asc("movie_id")], _labelled_mean(F.col("label"))),
            "title_avg": report_lines(pooled, [F.asc_nulls_first("year"), F.asc("title")], _labelled_mean(F.col("label"))),
            "top_titles": reports.top_titles_report(rated, movies),
        },
        out,
    )


# --- followers ---------------------------------------------------------------------------------

def follower_text_reach(
    lines: DataFrame,
    state_dir: str,
    out: str,
    seeds: Sequence[int] = graphs.SEEDS,
    max_hops: int = graphs.MAX_HOPS,
    damping: float = graphs.DAMPING,
    rounds: int = graphs.ROUNDS,
) -> DataFrame:
    """Every user's distance from the seeds, number of follows and rank: ``(id, distance, out_degree, rank)``.

    Each round of distances is saved under ``state_dir``; a run that finds complete rounds there goes on after them. Reports:
    ``distances`` (``id<TAB>distance`` of reached users), ``distance_histogram`` and ``top_pagerank``.
    """
    follows = _typed(parse_follow_lines(lines), ["user_id", "follower_id"], out, "follows")
    distances = G.bfs_distances(edges(follows), seeds, max_hops, state_dir)
    ranks = G.pagerank_variant(edges(follows), damping, rounds)
    write_tsv(distances, f"{out}/distances", ["id", "distance"], order=["distance", "id"])
    write_report(reports.distance_histogram_report(graphs.distance_histogram(distances)), f"{out}/distance_histogram")
    write_report(reports.top_pagerank_report(top_k(ranks, [F.desc("rank"), F.asc("id")], TOP_RANKED)), f"{out}/top_pagerank")
    return ranks.join(distances, "id", "left").select("id", "distance", "out_degree", "rank")
