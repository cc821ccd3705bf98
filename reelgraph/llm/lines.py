"""Removal of lines that say what another line says, small changes aside.

Equal lines are found by their hash, however short they are. All but the
shortest also get a MinHash signature over their character shingles. Lines whose
signatures share a band are compared exactly, similar ones are linked, and of
each connected group of lines only the first stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.bpe import text_blocks
from reelgraph.llm.similarity import band_hashes, mix, similar_classes
from reelgraph.llm.staging import keyed_rows, stage_table

#: Characters in a shingle (a power of two): few, so that a changed word in a short line leaves most of them.
SHINGLE_CHARS = 4
#: The same for signatures: unrelated lines share next to none of this length, so they don't meet in a band.
#: Shorter lines have too few shingles to be similar without being equal.
SIGNED_CHARS = 8
THRESHOLD = 0.8
BANDS, BAND_ROWS = 16, 3

_FACTORS = mix(np.arange(BANDS * BAND_ROWS, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def line_shingles(text: str, chars: int = SHINGLE_CHARS) -> np.ndarray:
    """A hash of the ``chars`` characters that start at each place of ``text``."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    factor, width = 0x100000001B3, 1
    while width < chars:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % 2**64, width * 2
    return mix(h)


def shingle_set(text: str) -> np.ndarray:
    return np.unique(line_shingles(text))


def _line_signatures(lines: list[str]) -> np.ndarray:
    """One row of minima for each line; every line has at least ``SIGNED_CHARS`` characters."""
    size = np.array([len(x) for x in lines])
    hashes = line_shingles("".join(lines), SIGNED_CHARS)
    # Shingles that reach into the next line don't count.
    inside = np.ones(size.sum(), bool)
    ends = np.cumsum(size)
    for i in range(1, SIGNED_CHARS):
        inside[ends - i] = False
    kept = (hashes[inside[: len(hashes)]] >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(size - (SIGNED_CHARS - 1)) - (size - (SIGNED_CHARS - 1))
    return np.stack([np.minimum.reduceat(kept * f, starts) for f in _FACTORS], axis=1).astype(np.uint64)


def _signed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in text_blocks(batches, 1_000_000):
        owner, number, lines = [], [], []
        for i, text in enumerate(texts):
            for j, line in enumerate(text.split("\n")):
                if line.strip():
                    owner.append(i)
                    number.append(j)
                    lines.append(line.strip(" "))
        if not lines:
            continue
        nodes = np.array([xxhash.xxh64_intdigest(x.encode("utf-8", "surrogatepass")) for x in lines], np.uint64)
        # One signature for all repeats of a line in the block.
        signed = np.zeros(len(lines), bool)
        signed[np.unique(nodes, return_index=True)[1]] = True
        signed &= np.array([len(x) >= SIGNED_CHARS for x in lines])
        long = [lines[i] for i in np.flatnonzero(signed)]
        bands = band_hashes(_line_signatures(long), BAND_ROWS) if long else np.zeros((0, BANDS), np.int64)
        ends = np.cumsum([0, *(signed * BANDS)]).astype(np.int32)
        yield pa.record_batch(
            [
                block.column("doc_id").take(pa.array(owner)),
                pa.array(number, pa.int32()),
                pa.array(nodes.view(np.int64)),
                pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1))),
            ],
            ["doc_id", "line_no", "id", "bands"],
        )


def _line(text: Column, number: Column) -> Column:
    return F.btrim(F.get(F.split(text, "\n"), number), F.lit(" "))


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, line_no, class_id)`` of every line that repeats an earlier one.

    Lines are in one class if a chain links them in which neighbours are equal
    or have a Jaccard similarity of at least ``threshold`` over their character
    shingles. Lines count from 0 and are compared without spaces at their ends;
    blank ones are left alone. The first line of a
    class, by ``doc_id`` and place, is not listed. Classes are 64-bit hashes.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    lines = stage_table(
        texts.mapInArrow(_signed_lines, "doc_id bigint, line_no int, id bigint, bands array<bigint>"), "line-signatures"
    )

    def fetch(ids: DataFrame) -> DataFrame:
        # Reduced before the join, so that a very common line is one row in it.
        places = lines.groupBy("id").agg(F.min("doc_id").alias("doc_id")).join(ids, "id")
        numbers = lines.select("id", "doc_id", "line_no").join(places, ["id", "doc_id"]).groupBy("id", "doc_id").agg(F.min("line_no").alias("line_no"))
        return numbers.join(texts, "doc_id").select("id", _line(F.col("text"), F.col("line_no")).alias("text"))

    linked = similar_classes(lines.select("id", "bands"), fetch, shingle_set, threshold)
    placed = lines.select("doc_id", "line_no", "id").join(linked, "id", "left").select(
        "doc_id", "line_no", F.coalesce("component", "id").alias("class_id")
    )
    place = F.struct("doc_id", "line_no")
    first = placed.groupBy("class_id").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    return placed.join(stage_table(first.drop("last"), "first-lines"), "class_id").where(place != F.col("first")).select(
        "doc_id", "line_no", "class_id"
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and ``n_lines``, ``n_dropped``.

    Other columns stay as they are, but for earlier ones of these two names; null and empty texts stay. A text whose
    lines all go becomes empty. Rows that repeat an id or have none are documents of their own; those without come last.
    """
    rows = keyed_rows(docs)
    gone = repeated_lines(rows.select(F.col("_row").alias("doc_id"), "text"), threshold).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    gone = gone.withColumnRenamed("doc_id", "of")
    joined = rows.join(gone, rows["_row"] == gone["of"], "left")
    text, numbers = rows["text"], gone["gone"]
    lines = F.split(text, "\n")
    left = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains(numbers, i)), "\n")
    new = {
        "text": F.when(numbers.isNull(), text).otherwise(left),
        "n_lines": F.when(text.isNull(), 0).otherwise(F.size(lines)),
        "n_dropped": F.when(numbers.isNull(), 0).otherwise(F.size(numbers)),
    }
    kept = [new["text"].alias(c) if c == "text" else rows[c] for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*kept, *[new[c].alias(c) for c in ("n_lines", "n_dropped")])
