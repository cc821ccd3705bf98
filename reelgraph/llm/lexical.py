"""Ranked search by the words of a text, with bounds that spare most documents the full score.

A document is a vector of impacts, one for each term of the queries that it holds; a
query is a vector of term weights, and the score is their product. Documents are dealt into
buckets by the length of their vectors. A bucket is skipped where even its longest vector
could not reach the score that a query's results already have (Cauchy-Schwarz). Inside a bucket the
heaviest terms of the query are multiplied out, which bounds what the others can add; only
documents that may still get in are scored in full, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.bpe import text_blocks
from reelgraph.llm.staging import stage_table

#: Queries that are answered together; what they need on every executor is bounded by their number.
QUERY_BLOCK = 5_000
#: Documents in a bucket, all of nearly the same length.
BUCKET = 2_000
#: Share of a query's squared length that its heaviest terms, multiplied out for all documents of a bucket, have to hold.
HEAVY = 0.8
#: Share of the documents, those with the longest vectors, that give every query its first results.
FIRST = 0.02

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_KEPT = frozenset(b"0123456789" + _UPPER + _LOWER)
_FOLD = bytes(b if b > 127 or b in _KEPT else 32 for b in range(256)).translate(bytes.maketrans(_UPPER, _LOWER))


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all that is not ASCII; ASCII letters in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Queries:
    """Terms, weights and ids of a block of queries."""

    def __init__(self, ids: list, texts: list[str | None]):
        counted = [Counter(terms(t)) for t in texts]
        self.ids = ids
        self.vocabulary = sorted(set().union(*counted))
        number = {t: i for i, t in enumerate(self.vocabulary)}
        self.terms = [np.array([number[t] for t in c], np.int64) for c in counted]
        self.repeats = [np.array(list(c.values()), np.int64) for c in counted]

    def weigh(self, documents: int, df: np.ndarray) -> None:
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df], np.int64)
        self.weights = [weight[t] * r for t, r in zip(self.terms, self.repeats)]


def _term_counts(vocabulary: list[bytes]):
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""
    known = pa.array(vocabulary, pa.binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches):
            split = [terms(t) for t in texts]
            size = np.array([len(x) for x in split], np.int64)
            named = pa.array([t for x in split for t in x], pa.binary()).dictionary_encode()
            number = pc.fill_null(pc.index_in(named.dictionary, value_set=known), -1).to_numpy()[named.indices.to_numpy()]
            place = np.repeat(np.arange(len(texts)), size) * len(vocabulary) + number
            found, tf = np.unique(place[number >= 0], return_counts=True)
            cuts = np.searchsorted(found, np.arange(len(texts) + 1) * len(vocabulary))
            number, tf = (found % max(len(vocabulary), 1)).astype(np.int32), tf.astype(np.int32)
            packed = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
            yield pa.record_batch([block.column("doc_id"), pa.array(size), packed(number), packed(tf)], ["doc_id", "n", "terms", "tf"])

    return count


def _numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers packed in a column, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind), np.array([len(x) for x in rows], np.int64) // np.dtype(kind).itemsize


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term, df = np.unique(_numbers(batch.column("terms"), np.int32)[0], return_counts=True)
        yield pa.record_batch([pa.array(term), pa.array(df)], ["term", "df"])


def _impacts(documents: int, all_terms: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tf, size = _numbers(batch.column("tf"), np.int32)
            m = 25 + 75 * batch.column("n").to_numpy() * documents // all_terms
            tf = tf.astype(np.int64)
            impact = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, size))
            of = np.repeat(np.arange(len(size)), size)
            length = np.sqrt(np.bincount(of, impact.astype(np.float64) ** 2, len(size)))
            cuts = np.cumsum([0, *size])
            packed = pa.array([impact[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), batch.column("terms"), packed, pa.array(length)], ["doc_id", "terms", "impacts", "length"])

    return weigh


class Bucket:
    """Documents of nearly equal length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int):
        self.ids = batch.column("doc_id").to_numpy()
        self.lengths = batch.column("length").to_numpy()
        self.terms, size = _numbers(batch.column("terms"), np.int32)
        self.impacts = _numbers(batch.column("impacts"), np.int32)[0].astype(np.int64)
        self.starts = np.cumsum([0, *size])
        self.of = np.repeat(np.arange(len(size)), size)
        self.by_term = np.argsort(self.terms, kind="stable")
        self.term_starts = np.searchsorted(self.terms[self.by_term], np.arange(vocabulary + 1))

    def candidates(self, query: np.ndarray, weights: np.ndarray, floor: int) -> np.ndarray:
        """Documents whose score for the query may be ``floor`` or more."""
        squares = weights.astype(np.float64) ** 2
        slack = 1 + 1e-9
        if math.sqrt(squares.sum()) * self.lengths.max() * slack < floor:
            return np.zeros(0, np.int64)
        order = np.argsort(-squares)
        held = np.cumsum(squares[order])
        heavy = order[: np.searchsorted(held, HEAVY * held[-1]) + 1]
        lists = [self.by_term[self.term_starts[t] : self.term_starts[t + 1]] for t in query[heavy]]
        at, weight = np.concatenate(lists), np.repeat(weights[heavy], [len(x) for x in lists])
        impact = self.impacts[at].astype(np.float64)
        known = np.bincount(self.of[at], impact * weight, len(self.ids))
        rest = np.maximum(self.lengths**2 * slack - np.bincount(self.of[at], impact**2, len(self.ids)), 0)
        light = math.sqrt(max(held[-1] * slack - squares[heavy].sum(), 0))
        return np.flatnonzero((known + light * np.sqrt(rest)) * slack + 1 >= floor)

    def scores(self, rows: np.ndarray, query: np.ndarray, weights: np.ndarray, vocabulary: int) -> np.ndarray:
        size = self.starts[rows + 1] - self.starts[rows]
        of = np.repeat(np.arange(len(rows)), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + self.starts[rows][of]
        weight = np.zeros(vocabulary, np.int64)
        weight[query] = weights
        sums = np.zeros(len(rows), np.int64)
        np.add.at(sums, of, weight[self.terms[at]] * self.impacts[at])
        return sums


def _best(queries: Queries, top: int, floors: list[int]):
    """The ``top`` documents of a partition for each query, without those that score below the query's floor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        own = list(floors)
        for batch in batches:
            for start in range(0, len(batch), BUCKET):
                bucket = Bucket(batch.slice(start, BUCKET), len(queries.vocabulary))
                for i, (query, weights) in enumerate(zip(queries.terms, queries.weights)):
                    if not len(query):
                        continue
                    rows = bucket.candidates(query, weights, own[i])
                    if not len(rows):
                        continue
                    score = np.concatenate([best[i][0], bucket.scores(rows, query, weights, len(queries.vocabulary))])
                    ids = np.concatenate([best[i][1], bucket.ids[rows]])
                    order = np.lexsort((ids, -score))[:top]
                    best[i] = score[order], ids[order]
                    if len(order) == top:
                        own[i] = max(own[i], int(score[order[-1]]))
        for i, (score, ids) in enumerate(best):
            score, ids = score[score > 0], ids[score > 0]
            yield pa.record_batch([pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(score)], ["query", "doc_id", "score"])

    return search


def _answers(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    spark = docs.sparkSession
    counts = stage_table(docs.mapInArrow(_term_counts(queries.vocabulary), "doc_id bigint, n bigint, terms binary, tf binary"), "term-counts")
    total = counts.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = np.zeros(len(queries.vocabulary), np.int64)
    for r in counts.mapInArrow(_frequencies, "term int, df bigint").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[r["term"]] = r["df"]
    queries.weigh(total["documents"], df)

    with_terms = counts.where("doc_id is not null and length(terms) > 0")
    vectors = with_terms.mapInArrow(_impacts(total["documents"], max(total["terms"], 1)), "doc_id bigint, terms binary, impacts binary, length double")
    vectors = stage_table(vectors.repartitionByRange(F.desc("length"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("length")), "impact-vectors")
    found = "query bigint, doc_id bigint, score bigint"
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    long = vectors.agg(F.percentile_approx("length", 1 - FIRST)).first()[0]
    floors = [1] * len(queries.ids)
    for r in ranked(vectors.where(F.col("length") >= F.lit(long)).mapInArrow(_best(queries, top, floors), found)).where(F.col("rank") == top).collect():
        floors[r["query"]] = r["score"]
    ids = spark.createDataFrame(list(enumerate(queries.ids)), "query bigint, item_id bigint")
    return ranked(vectors.mapInArrow(_best(queries, top, floors), found)).join(ids, "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for the terms of each item, best first, ties by ``doc_id``.

    ``docs``: ``doc_id, text``; ``items``: ``item_id, text``; other columns are not used. The score adds up, over an item's terms with repeats,
    a term's weight (the rarer the greater) times its impact, which grows with its share in the document and levels off. All of it is whole
    numbers but for the logarithm in the weights. Documents that share no term are not listed, so null, empty and termless texts find nothing
    and are never found. Rows without a ``doc_id`` count in the statistics alone; repeated rows count and are listed each. Without
    documents or items there are no rows. Items are answered in blocks of ``QUERY_BLOCK``, each with a pass over the documents.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found, ids, asked = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint"), [], []
    for row in items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").toLocalIterator():
        ids.append(row["item_id"])
        asked.append(row["text"])
        if len(ids) == QUERY_BLOCK:
            found, ids, asked = found.union(_answers(texts, Queries(ids, asked), top)), [], []
    return found.union(_answers(texts, Queries(ids, asked), top)) if ids else found
