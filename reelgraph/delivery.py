"""From delivered text files to tables, and from tables to result files.

``load_text`` turns raw lines into the tables that all jobs read;
``write_text_results`` runs jobs over such a folder and writes each result as
text. Both refuse to write where something exists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelgraph import jobs
from reelgraph.sources import tables, text
from reelgraph.sources.sinks import write_report, write_table, write_tsv

FEEDS = {
    "ratings": (text.parse_rating_lines, tables.RATINGS_SCHEMA),
    "movies": (text.parse_movie_lines, tables.MOVIES_SCHEMA),
    "follows": (text.parse_follow_lines, tables.FOLLOWS_SCHEMA),
}

#: Results whose lines are laid out by a report job.
REPORTS = {
    "ranked_movies": jobs.ranked_movies_report,
    "top_titles": jobs.top_titles_report,
    "yearly_avg_ratings": jobs.yearly_avg_report,
    "top_pagerank": jobs.top_pagerank_report,
    "distance_histogram": jobs.distance_histogram_report,
}
#: Results written as tab-separated columns, sorted by them.
COLUMNS = {
    "review_counts": jobs.review_counts,
    "title_avg_ratings": jobs.title_avg_ratings,
    "hop_distances": jobs.hop_distances,
}


def load_text(
    spark: SparkSession, paths: str | list[str], feed: str, folder: str, received_at: dt.datetime | None = None
) -> None:
    """Parse text files of one feed into the table ``feed`` of ``folder``.

    Lines that don't parse go to the table ``<feed>_quarantine`` with their
    path, number and reason; so do ratings that aren't whole stars
    (``not_whole``). ``received_at`` is stored with every rating.
    """
    parse, schema = FEEDS[feed]
    lines = text.read_lines(spark, paths)
    if feed == "ratings":
        parsed = parse(lines, malformed="null").withColumn("received_at", F.lit(received_at).cast("timestamp"))
        parsed = parsed.withColumn("error", F.coalesce("error", F.when(F.col("rating") != F.floor("rating"), "not_whole")))
    else:
        parsed = parse(lines)
    kinds = [column.split() for column in schema.split(",")]
    valid, bad = text.split_valid_and_quarantine(parsed, [name for name, _ in kinds])
    write_table(valid.select(*[F.col(name).cast(kind) for name, kind in kinds]), tables.table_path(folder, feed))
    write_table(bad, tables.table_path(folder, f"{feed}_quarantine"))


def write_text_results(spark: SparkSession, folder: str, out: str, names: Iterable[str] = (*REPORTS, *COLUMNS)) -> None:
    """Write each named result over the tables of ``folder`` to ``<out>/<name>``; part files in name order hold the lines in order."""
    for name in names:
        if name in REPORTS:
            write_report(REPORTS[name](spark, folder), f"{out}/{name}")
        else:
            result = COLUMNS[name](spark, folder)
            write_tsv(result, f"{out}/{name}", order=result.columns)
