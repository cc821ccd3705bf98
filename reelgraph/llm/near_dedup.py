"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every five-word shingle of a text gets a weight that grows with the logarithm of
its count. Its arrivals form a Poisson process of that rate, seeded by the
shingle alone; each arrival falls on one of the signature's places, which keeps
the shingle that came first. Two signatures then agree in a place with the
probability Jaccard similarity of the texts. Arrivals later than the time by
which all places should be taken are never generated; if a place is still free,
the document is done again with more time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.bpe import text_blocks
from reelgraph.llm.similarity import band_hashes, mix, similar_classes
from reelgraph.llm.staging import has_unique_ids, numbered_rows, stage_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
PLACES, BAND_ROWS = 64, 4
KNOWN_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word.encode("utf-8"))
        return h


_hashes = WordHashes()


def word_shingles(text: str, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the text's runs of ``n`` words; a shorter text is one shingle, one without words none."""
    words = text.split()
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(n, len(ids))
    out = np.zeros(len(ids) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        out = mix(out ^ ids[i : len(ids) - size + 1 + i])
    return out


def shingle_set(text: str) -> np.ndarray:
    return np.unique(word_shingles(text))


def prob_minhash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, places: int = PLACES) -> np.ndarray:
    """Signatures (``n`` rows of ``places`` elements) of weighted sets given as one flat list.

    ``owner`` says whose each element is, in ascending order. ``places`` must be
    a power of two. Sets without elements get zeros.
    """
    signatures = np.zeros((n, places), np.uint64)
    total = np.bincount(owner, weights, n)
    todo, patience = total > 0, math.log(places) + 4
    while todo.any():
        limit = np.where(todo, places * patience / np.maximum(total, 1e-300), -1.0)
        left = np.flatnonzero(todo[owner])
        e, w, o, now, state = elements[left], weights[left], owner[left], np.zeros(len(left)), elements[left]
        slots, times, who = [], [], []
        while len(e):
            state = mix(state)
            now = now - np.log1p(-((state >> np.uint64(11)) * 2.0**-53)) / w
            early = now <= limit[o]
            e, w, o, now, state = e[early], w[early], o[early], now[early], state[early]
            slots.append(o * places + (mix(state ^ MIX_PLACE) & np.uint64(places - 1)).astype(np.int64))
            times.append(now)
            who.append(e)
        slot, when, element = map(np.concatenate, (slots, times, who))
        order = np.lexsort((element, when, slot))
        slot, first = np.unique(slot[order], return_index=True)
        signatures.reshape(-1)[slot] = element[order][first]
        filled = np.bincount(slot // places, minlength=n) == places
        todo, patience = todo & ~filled, patience * 2
    return signatures


MIX_PLACE = np.uint64(0xD6E8FEB86659FD93)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in text_blocks(batches, 2_000_000):
        sets = [np.unique(word_shingles(t), return_counts=True) for t in texts]
        owner = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
        weights = 1 + np.log(np.concatenate([c for _, c in sets]))
        signed = prob_minhash(np.concatenate([s for s, _ in sets]), weights, owner, len(sets))
        bands = band_hashes(signed, BAND_ROWS)
        worded = np.array([len(s) > 0 for s, _ in sets])
        ends = np.cumsum([0, *(worded * bands.shape[1])]).astype(np.int32)
        yield pa.record_batch(
            [block.column("doc_id"), block.column("key"), pa.ListArray.from_arrays(ends, pa.array(bands[worded].reshape(-1)))],
            ["doc_id", "key", "bands"],
        )


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, class_id, kept``.

    Documents are in one class if a chain of texts links them in which
    neighbours are equal or have a Jaccard similarity of at least ``threshold``
    over their sets of five-word shingles. The class is named by its smallest
    ``doc_id``, and one row of it is kept, which has this id. Null texts and
    texts without words are classes of their own; texts of fewer than five words
    match only equal ones. Of rows that repeat both id and text, at most one is
    kept. Ids must be whole numbers; a class whose rows all have a null id has
    no name.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    if has_unique_ids(docs):
        return _classes(docs, threshold)
    rows = numbered_rows(docs)
    found = stage_table(_classes(rows.select(F.col("_row").alias("doc_id"), "text"), threshold), "row-classes")
    named = found.select(F.col("doc_id").alias("_row"), F.col("class_id").alias("_first"), "kept")
    # Texts without words are not compared, but may be delivered twice too.
    first = rows.where("doc_id is not null").groupBy("doc_id", F.md5("text")).agg(F.min("_row").alias("_row")).select("_row", F.lit(True).alias("_new"))
    ids = rows.select("_row", "doc_id")
    return (
        ids.join(named, "_row").join(first, "_row", "left")
        .join(ids.select(F.col("_row").alias("_first"), F.col("doc_id").alias("class_id")), "_first")
        .select("doc_id", "class_id", (F.col("kept") & (F.col("doc_id").isNull() | F.col("_new").isNotNull())).alias("kept"))
    )


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    """``near_duplicates`` of rows that each have an id of their own."""
    keyed = docs.select("doc_id", "text", F.md5("text").alias("key"))
    signed = stage_table(keyed.mapInArrow(_signatures, "doc_id bigint, key string, bands array<bigint>"), "signatures")
    worded = signed.where(F.size("bands") > 0)
    # Equal texts are one item, named by their smallest id.
    items = stage_table(
        worded.groupBy("key").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "distinct-texts"
    )

    def texts(ids: DataFrame) -> DataFrame:
        wanted = ids.join(items.select("id", "key"), "id")
        return keyed.withColumnRenamed("doc_id", "id").join(wanted, ["id", "key"], "left_semi").dropDuplicates(["id"]).select("id", "text")

    linked = similar_classes(items.select("id", "bands"), texts, shingle_set, threshold)
    named = stage_table(
        items.join(linked, "id", "left").select("key", F.coalesce("component", "id").alias("class_id")), "text-classes"
    )
    classed = signed.select("doc_id", F.when(F.size("bands") > 0, F.col("key")).alias("key")).join(named, "key", "left")
    out = classed.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("class_id"))
