"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables. ``run`` applies them in order and writes each result to
the session's shared folder, so that a stage starts from a table, not from the
work of all earlier ones. Each row is judged for itself, as ids may be missing or
repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm import jobs, lines, near_dedup, outliers, packing, toxicity
from reelgraph.llm.staging import keyed_rows, stage_table
from reelgraph.sources.tables import read_table


def without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """``docs`` without the rows that ``rejected`` returns; it gets them with a ``doc_id`` for each row."""
    rows = keyed_rows(docs)
    gone = rejected(rows.withColumn("doc_id", F.col("_row"))).select(F.col("doc_id").alias("_row"))
    return rows.join(stage_table(gone, name), "_row", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = jobs.toxicity_model(spark, sf_dir)
    return without(docs, lambda rows: toxicity.toxicity_scores(rows, model).where(F.col("score") >= jobs.TOXIC_SCORE), "toxic-documents")


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return without(docs, lambda rows: outliers.quality_verdicts(rows).where("not kept"), "rejected-documents")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one.

    One that loses at least half of its lines and keeps too few words for the quality rules is what remains of a copied page, and goes.
    """
    words = F.size(F.array_remove(F.split("text", r"[\s\x0B]+"), ""))
    whole = (F.col("n_dropped") == 0) | (words >= outliers.MIN_WORDS) | ((words > 0) & (2 * F.col("n_dropped") < F.col("n_lines")))
    left = lines.drop_repeated_lines(docs).where(whole)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return without(docs, lambda rows: near_dedup.near_duplicates(rows).where("not kept"), "near-copies")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and places in training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_outliers),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
