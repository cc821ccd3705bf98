"""Phrases whose words stand together far more often than their own frequency explains.

Every text counts. Two passes read it: the first finds which phrases can be
frequent at all, the second counts only those, exactly. In the first pass every block of
texts becomes one summary of phrase hashes per hash partition. A partition merges
its summaries by the rule of Misra and Gries: beyond its capacity the
same amount is cut from all counts and what reaches zero goes. The capacity exceeds the
partition's mass divided by the least frequency asked for, so no frequent phrase
is ever lost. The survivors are marked in a filter of fixed size that
every task of the second pass receives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.bpe import text_blocks
from reelgraph.llm.similarity import mix
from reelgraph.llm.staging import stage_table

#: Words of the longest phrase.
LONGEST = 3
#: Counters that one hash partition should need at most.
COUNTERS = 500_000
#: The filter of frequent phrases has two to this power bits (32 MB), however many texts there are.
FILTER_BITS = 28
#: Phrases in one row of a summary, so that a batch of rows stays small.
ROW_PHRASES = 1024
BLOCK_CHARS = 3_000_000
NO_LANGUAGE = "und"

BREAKS = ".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS.encode(), b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(BREAKS))


class Words:
    """The words of a block of texts in order, with the piece and the text that each stands in."""

    def __init__(self, texts: list[str]):
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = b"\n".join(encoded).translate(_FOLD)
        chars = np.frombuffer(data, np.uint8)
        gap = (chars == 32) | (chars == 10)
        starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]])) if len(chars) else np.zeros(0, np.int64)
        ends = np.cumsum([len(x) + 1 for x in encoded])
        self.words = pa.array(data.split(), pa.large_binary())
        self.piece = np.cumsum(chars == 10)[starts]
        self.text = np.searchsorted(ends, starts, "right")

    def phrase_starts(self, n: int) -> np.ndarray:
        """Numbers of the words that start a phrase of ``n`` words within one piece."""
        return np.flatnonzero(self.piece[: len(self.piece) - n + 1] == self.piece[n - 1 :])

    def phrase_hashes(self, languages: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1 to ``LONGEST``: where phrases start, and their hashes."""
        named = self.words.dictionary_encode()
        hashed = lambda values: np.array([xxhash.xxh64_intdigest(x) for x in values], np.uint64)
        word = hashed(named.dictionary.to_pylist())[named.indices.to_numpy()]
        phrase = mix(word ^ hashed(languages)[self.text])
        for n in range(1, LONGEST + 1):
            starts = self.phrase_starts(n)
            if n > 1:
                phrase = mix(phrase[: len(word) - n + 1] * np.uint64(3) + word[n - 1 :])
            yield starts, phrase[starts]


def _language(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(NO_LANGUAGE))


def _summaries(parts: int):
    shift = np.uint64(64 - (parts.bit_length() - 1))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, BLOCK_CHARS):
            words = Words(texts)
            if not len(words.words):
                continue
            hashes, counts = np.unique(np.concatenate([h for _, h in words.phrase_hashes(block.column("lang").to_pylist())]), return_counts=True)
            counts = counts.astype(np.uint32)
            part = (hashes >> shift).astype(np.int64) if parts > 1 else np.zeros(len(hashes), np.int64)
            edges = np.flatnonzero(np.diff(part, prepend=-1))
            cuts = [c for a, b in zip(edges, [*edges[1:], len(part)]) for c in range(a, b, ROW_PHRASES)] + [len(part)]
            rows = list(zip(cuts, cuts[1:]))
            yield pa.record_batch(
                [
                    pa.array(part[cuts[:-1]], pa.int32()),
                    pa.array([hashes[a:b].tobytes() for a, b in rows], pa.binary()),
                    pa.array([counts[a:b].tobytes() for a, b in rows], pa.binary()),
                ],
                ["part", "hashes", "counts"],
            )

    return summarise


class FrequentItems:
    """A Misra-Gries summary of item counts that takes in others and keeps every item counted ``least`` times.

    Each stored count is too low by ``cut`` at most. Cuts end before they could hide a
    frequent item; should the capacity ever be too small for that, the summary grows instead.
    """

    def __init__(self, least: int, capacity: int):
        self.least, self.capacity, self.cut = least, capacity, 0
        self.items, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((items, counts))
        self.n_waiting += len(items)
        if self.n_waiting > self.capacity:
            self.merge()

    def merge(self) -> None:
        every = np.concatenate([self.items, *[i for i, _ in self.waiting]])
        counts = np.concatenate([self.counts, *[c.astype(np.int64) for _, c in self.waiting]])
        order = np.argsort(every)
        every, counts = every[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
        self.items, self.counts = every[first], np.add.reduceat(counts, first) if len(first) else counts
        self.waiting, self.n_waiting = [], 0
        if len(self.items) > self.capacity:
            excess = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            excess = min(int(excess), self.least - 1 - self.cut)
            self.cut += excess
            kept = self.counts > excess
            self.items, self.counts = self.items[kept], self.counts[kept] - excess

    def frequent(self) -> np.ndarray:
        """All items that may have been counted ``least`` times."""
        self.merge()
        return self.items[self.counts + self.cut >= self.least]


def frequent_phrase_filter(docs: DataFrame, least: int, mass: int) -> np.ndarray:
    """A bit for the hash of every phrase of ``lang, text`` rows that occurs ``least`` times in its language, and for few others.

    ``mass``: occurrences of all phrases, an upper bound.
    """
    parts = 1
    while parts * COUNTERS < mass / least and parts < 2**FILTER_BITS // 8:
        parts *= 2
    # Hashing deals phrases almost evenly; the slack covers the rest.
    capacity = int(1.2 * mass / least / parts) + 1000
    width = 2**FILTER_BITS // parts

    def marked(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = FrequentItems(least, capacity)
        for batch in batches:
            for hashes, counts in zip(batch.column("hashes"), batch.column("counts")):
                summary.add(np.frombuffer(hashes.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32))
        bits = np.zeros(width, bool)
        bits[((summary.frequent() >> np.uint64(64 - FILTER_BITS)) % np.uint64(width)).astype(np.int64)] = True
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(bits).tobytes()])], ["part", "bits"])

    summaries = docs.mapInArrow(_summaries(parts), "part int, hashes binary, counts binary")
    segments = summaries.groupBy("part").applyInArrow(marked, "part int, bits binary")
    found = np.zeros((parts, width // 8), np.uint8)
    for row in segments.toLocalIterator():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, words, f)``: every phrase of up to ``LONGEST`` words that occurs at least ``least`` times in its language.

    ``docs`` needs ``lang`` and ``text``; a null language counts as ``und``, a null text as empty.
    Words are joined by one space. Overlapping occurrences count each, those across punctuation or lines don't.
    """
    texts = docs.select(_language(F.col("lang")).alias("lang"), F.col("text").cast("string").alias("text"))
    # A word takes at least a byte and a gap.
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    passing = docs.sparkSession.sparkContext.broadcast(frequent_phrase_filter(texts, least, LONGEST * size // 2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = passing.value
        for block, texts in text_blocks(batches, BLOCK_CHARS):
            words, languages = Words(texts), block.column("lang")
            if not len(words.words):
                continue
            for n, (starts, hashes) in enumerate(words.phrase_hashes(languages.to_pylist()), 1):
                at = hashes >> np.uint64(64 - FILTER_BITS)
                starts = starts[(bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1]
                phrases = pc.binary_join_element_wise(*[words.words.take(pa.array(starts + i)) for i in range(n)], pa.scalar(b" ", pa.large_binary()))
                found = pa.table({"lang": languages.take(pa.array(words.text[starts])), "phrase": phrases})
                found = found.group_by(["lang", "phrase"]).aggregate([([], "count_all")])
                found = found.append_column("words", pa.array(np.full(len(found), n, np.int32)))
                found = found.select(["lang", "phrase", "words", "count_all"]).rename_columns(["lang", "phrase", "words", "f"])
                yield from found.cast(pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("words", pa.int32()), ("f", pa.int64())])).to_batches()

    counted = texts.mapInArrow(count, "lang string, phrase binary, words int, f bigint")
    counted = counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return counted.select("lang", F.col("phrase").cast("string").alias("phrase"), "words", "f")


def word_totals(docs: DataFrame) -> DataFrame:
    """``(lang, n)``: occurrences of all words of a language."""
    word = "[^ \\t" + BREAKS + "]+"
    return docs.groupBy(_language(F.col("lang")).alias("lang")).agg(F.sum(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(word))).alias("n"))


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words of each language by the strength of their weakest cut.

    ``(lang, rank, phrase, a, l, r, n, score)``. A phrase that occurs ``a`` times, at least ``least``, is cut in two;
    ``l`` and ``r`` count its parts and the score is the whole part of ``1000000 a² / (l r)``. The cut of the lowest score
    counts, of equal ones the first. A phrase goes if a longer frequent one that contains it occurs at least
    ``covered_percent`` percent as often. ``n`` counts all words of the language. Ties rank by ``a`` and then the text.
    Texts without words add nothing, so an empty table gives no rows; repeated rows count each time, other columns are not used.
    """
    counts = stage_table(phrase_counts(docs, least), "phrase-counts")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    longer = counts.where(F.col("words") > 2)
    inside = F.explode(F.array_distinct(F.array(part(1, LONGEST - 1), part(2, LONGEST - 1)))).alias("phrase")
    covering = longer.select("lang", inside, F.col("f").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    candidates = counts.where(F.col("words") > 1).join(covering, ["lang", "phrase"], "left")
    candidates = candidates.where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("f")))

    cuts = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cut = candidates.select("lang", "phrase", F.col("f").alias("a"), "words", cuts)
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words")).alias("right"))
    counted = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    cut = cut.join(counted("left", "l"), ["lang", "left"]).join(counted("right", "r"), ["lang", "right"])
    # Products of two counts pass 64 bits; decimals hold them exactly.
    score = F.expr("cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(word_totals(docs), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
