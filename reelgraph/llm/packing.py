"""Packing documents into training sequences along a space-filling curve.

The token counts of a document, hashed to a few dimensions, say roughly what it
is about. Sorting by position on a Hilbert curve through these dimensions puts
like documents side by side; they are then laid end to end and cut into
sequences, so that a sequence holds related texts and next to no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.bpe import ship_encoder, text_blocks, worker_encoder
from reelgraph.llm.similarity import mix
from reelgraph.llm.staging import stage_table

SEQUENCE = 2048
END_OF_DOCUMENT = 1
DIMENSIONS, BITS = 4, 12


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of points with whole coordinates below 2**bits (Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    n, q = len(x), 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    t, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        t ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= t
    key = np.zeros_like(t)
    for b in reversed(range(bits)):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def document_points(codes: list[np.ndarray], dimensions: int = DIMENSIONS, bits: int = BITS) -> np.ndarray:
    """Each document's mean of random signs of its token ids, as whole coordinates.

    The mean shrinks with a document's length, so it is scaled by the root of
    the length before it is squeezed into the curve's range.
    """
    size = np.array([len(c) for c in codes])
    signs = (mix(np.concatenate(codes).astype(np.uint64))[:, None] >> np.arange(dimensions, dtype=np.uint64)) & np.uint64(1)
    sums = np.add.reduceat(signs.astype(np.int32) * 2 - 1, np.cumsum(size) - size, axis=0)
    return ((np.tanh(sums / np.sqrt(size)[:, None] / 4) + 1) / 2 * ((1 << bits) - 1)).astype(np.int64)


def sequence_ends(total: int, sequence: int = SEQUENCE) -> np.ndarray:
    """Where sequences end when ``total`` ids are laid end to end.

    What is left after the full ones makes shorter sequences, each a power of
    two long, which need no padding.
    """
    ends = list(range(sequence, total + 1, sequence))
    at, rest = len(ends) * sequence, total % sequence
    for size in (1 << i for i in reversed(range(sequence.bit_length()))):
        if rest & size:
            at += size
            ends.append(at)
    return np.array(ends, np.int64)


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Cut all documents of ``docs`` into pieces and place these in sequences.

    One row for each piece: ``doc_id``, ``start`` and ``length`` within the
    document's ids, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and the piece's ``offset`` there. A document's ids are those
    of its text and one end mark; a null or empty text has the end mark alone.
    Repeated rows are packed like any others. ``sequence`` must be a power of two.
    """
    names, largest = ship_encoder(docs.sparkSession, tokenizer_file)
    width = "<u2" if largest < 1 << 16 else "<u4"  # between the steps, ids take as little room as they can
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(*names), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for block, texts in text_blocks(batches, 2_000_000):
            codes = [np.frombuffer(c + end, "<u4") for c in encoder.encode(texts)]
            keys = hilbert_key(document_points(codes))
            stored = pa.array([c.astype(width).tobytes() for c in codes], pa.binary())
            yield pa.record_batch([block.column("doc_id"), pa.array(keys), stored], ["doc_id", "place", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lay out one range of the curve; only the documents of an unfinished sequence are held."""
        base, at, waiting, held = TaskContext.get().partitionId() << 40, 0, [], 0

        def pieces(ends: np.ndarray) -> pa.RecordBatch:
            nonlocal at, waiting, held
            rows, i, begin, kept = [], 0, 0, []
            for doc_id, ids, start in waiting:
                size, left = len(ids), start
                while left < size and i < len(ends):
                    n = min(size - left, int(ends[i]) - begin)
                    offset = begin - (int(ends[i - 1]) if i else 0)
                    rows.append((doc_id, left, n, ids[left : left + n].astype("<u4").tobytes(), size, base + at + i, offset))
                    left, begin = left + n, begin + n
                    i += begin == ends[i]
                if left < size:
                    kept.append((doc_id, ids, left))
            at, held = at + len(ends), held - begin
            waiting = kept
            columns = list(zip(*rows)) or [[]] * 7
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("doc_id", batch.schema.field("doc_id").type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
            ])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                ids = np.frombuffer(ids, width)
                waiting.append((doc_id, ids, 0))
                held += len(ids)
                if held >= 64 * sequence:
                    yield pieces(np.arange(sequence, held + 1, sequence))
        if held:
            yield pieces(sequence_ends(held, sequence))

    # Written once: the range partitioning looks at its input twice.
    encoded = stage_table(docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, place bigint, ids binary"), "encoded")
    ordered = encoded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.select("doc_id", "ids").mapInArrow(
        cut,
        f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )


def piece_report(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
