"""The operators of ``reelgraph.llm`` applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm import bpe, collocations, lexical, lines, near_dedup, outliers, packing, ppm, sharding, toxicity, vectors, warc
from reelgraph.session import new_state_dir
from reelgraph.sources.tables import read_table

SHARDS = 24
TOXIC_SCORE = 0.7
BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.fit_toxicity(read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    scores = toxicity.toxicity_scores(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(bpe.encode_and_decode(read_table(spark, folder, "documents"), vocabulary_path()))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of near-equal bytes."""
    placed = sharding.size_balanced_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and the verdict of the quality rules."""
    return outliers.quality_verdicts(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    archives = new_state_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.record_report(warc.read_archives(spark, archives))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    table = read_table(spark, folder, "embeddings")
    return vectors.nearest_vectors(table, table.where("vec_id % 20 = 0"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each line's near copies removed after its first place."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into training sequences, with checksums of the pieces."""
    return packing.piece_report(packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_path()))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a byte model and under word counts, learned from nine tenths of all ids."""
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = ppm.text_scores(read_table(spark, folder, "documents"), ~unseen)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical.ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
