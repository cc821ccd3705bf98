"""How likely a text is under what the training texts say: prediction by partial matching.

A text is read as bytes, each predicted from the ones before it. The trie of
contexts is a table: a node is a byte string of up to ``ORDER`` bytes of context and the
byte that followed it, with its count. A byte that never followed the longest context
costs the probability of an escape and is looked for in the next shorter one,
where the bytes known to the longer one no longer count. How often contexts of some size
meet a new byte is measured on the training texts, each occurrence judged by all others.

The table grows with the texts and stays spread over the executors. Texts are cut into
blocks; each block asks for the distinct windows of bytes that it holds, and the answers
come back to it through one join.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.bpe import text_blocks
from reelgraph.llm.similarity import mix
from reelgraph.llm.staging import stage_table

#: Bytes of the longest context.
ORDER = 5
BLOCK_CHARS = 8_000_000
#: Bytes of text for each part that the windows are dealt into.
PART_BYTES = 8_000_000
#: Places that are looked at in one step.
STEP = 1_000_000
#: Added to the count of every token in the word model that scores are compared with.
SMOOTHING = 0.1
#: Weight of the plain escape estimate (new bytes against all) beside the measured one.
PRIOR = 2.0

_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _compressed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def _plain(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _packed_numbers(x: np.ndarray | pa.Array) -> bytes:
    """Steps between neighbours, all first bytes before all second ones: for sorted or small numbers most are zeros."""
    return _compressed(np.diff(x, prepend=0).astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())


def _numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_plain(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).reshape(-1).view(np.int64))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks of bounded size, one row each: their words in lower case, one space apart, a line for each text."""
    number = TaskContext.get().partitionId() << 32
    for block, texts in text_blocks(batches, BLOCK_CHARS):
        pa.default_memory_pool().release_unused()
        words = [b" ".join(t.encode("utf-8", "surrogatepass").translate(_FOLD).split()) for t in texts]
        number += 1
        ids, learn = ([column.to_pylist()] for column in (block.column("doc_id"), block.column("learn")))
        lines = b"\n".join(words)
        yield pa.record_batch(
            [pa.array([number]), pa.array(ids, pa.list_(block.column("doc_id").type)), pa.array(learn), pa.array([len(lines) + 1]), pa.array([_compressed(lines)])],
            ["block", "doc_ids", "learn", "size", "words"],
        )


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    for batch in batches:
        for block, learn, words in zip(batch.column("block"), batch.column("learn"), batch.column("words")):
            # What the last block needed would otherwise stay with the worker.
            pa.default_memory_pool().release_unused()
            yield block.as_py(), _plain(words.as_py()).split(b"\n"), np.array(learn.as_py())


def byte_windows(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text, and a line break after it: itself below the ``order`` bytes before it, in one number.

    Also the place where each text starts. What lies before a text counts as line breaks.
    """
    pad = b"\n" * order
    data = np.frombuffer(b"".join(pad + t + b"\n" for t in texts), np.uint8)
    size = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(size) - size
    windows = np.zeros(max(len(data) - order, 0), np.int64)
    for i in range(order + 1):
        windows <<= 8
        windows |= data[i : len(data) - order + i]
    # Windows that end between two texts belong to none.
    inside = np.ones(len(windows), bool)
    for i in range(order):
        inside[(starts + np.arange(len(texts)) * order)[1:] - 1 - i] = False
    return windows[inside], starts


def _packed(block: int, part: np.ndarray, n: np.ndarray, pack: Callable[[int, int], bytes]) -> pa.RecordBatch:
    """One row for each part of a block's keys: the keys as ``pack`` joins them, and their counts."""
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
    rows = list(zip(cuts, cuts[1:]))
    keys, counts = [pack(a, b) for a, b in rows], [_packed_numbers(n[a:b]) for a, b in rows]
    return pa.record_batch(
        [pa.array(np.full(len(rows), block)), pa.array(part[cuts[:-1]]), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())],
        ["block", "part", "keys", "n"],
    )


class Distinct:
    """The distinct keys of a block in the order in which it asks for them: by part, then by key.

    ``at`` leads from each place to its key; ``n`` counts the places where ``learn`` holds.
    """

    def __init__(self, places: pa.Array, learn: np.ndarray, part: Callable[[pa.Array], np.ndarray]):
        named = places.dictionary_encode()
        del places
        parts, at = part(named.dictionary), named.indices.to_numpy()
        order = pc.sort_indices(pa.table({"part": parts, "key": named.dictionary}), [("part", "ascending"), ("key", "ascending")])
        rank = np.empty(len(order), np.int32)
        rank[order.to_numpy()] = np.arange(len(order), dtype=np.int32)
        self.part, self.keys, self.at = parts[order.to_numpy()], named.dictionary.take(order), rank[at]
        self.n = np.zeros(len(order), np.int64)
        for i in range(0, len(learn), STEP):
            self.n += np.bincount(self.at[i : i + STEP][learn[i : i + STEP]], minlength=len(order))


def window_part(windows: pa.Array, parts: int) -> np.ndarray:
    return (mix(windows.to_numpy().view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _all_windows(texts: list[bytes], size: np.ndarray) -> pa.Array:
    """``byte_windows`` of all texts, made a few texts at a time so that memory holds little else."""
    windows, ends = np.empty(size.sum(), np.int64), np.cumsum(size)
    first = np.flatnonzero(np.diff(ends // STEP, prepend=-1))
    for a, b in zip(first, [*first[1:], len(texts)]):
        windows[ends[a] - size[a] : ends[b - 1]], _ = byte_windows(texts[a:b])
    return pa.array(windows)


def distinct_windows(texts: list[bytes], learn: np.ndarray, parts: int) -> tuple[Distinct, np.ndarray]:
    """Also returns where each text starts."""
    size = np.array([len(t) + 1 for t in texts], np.int64)
    return Distinct(_all_windows(texts, size), np.repeat(learn, size), lambda keys: window_part(keys, parts)), np.cumsum(size) - size


def distinct_words(texts: list[bytes], learn: np.ndarray, parts: int) -> tuple[Distinct, np.ndarray]:
    """Also returns the number of words of each text."""
    split = [t.split() for t in texts]
    size = np.array([len(of) for of in split], np.int64)
    part = lambda keys: np.fromiter(map(zlib.crc32, keys.to_pylist()), np.int64, len(keys)) % parts
    return Distinct(pa.array([w for of in split for w in of], pa.binary()), np.repeat(learn, size), part), size


def _asked(parts: int, distinct: Callable, pack: Callable):
    """The distinct windows or words of each block, packed by part, and how often training texts hold them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts, learn in _by_block(batches):
            found, _ = distinct(texts, learn, parts)
            yield _packed(block, found.part, found.n, lambda a, b: pack(found.keys[a:b]))

    return ask


def _packed_words(words: pa.Array) -> bytes:
    return _compressed(b" ".join(words.to_pylist()))


def _integers(packed: pa.ChunkedArray) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.int64), *[_numbers(x) for x in packed.to_pylist()]]))


def _words(packed: pa.ChunkedArray) -> pa.Array:
    return pa.array([w for x in packed.to_pylist() for w in _plain(x).split()], pa.binary())


def _window_counts(asked: pa.Table) -> pa.Table:
    found = pa.table({"window": _integers(asked.column("keys")), "n": _integers(asked.column("n"))})
    return found.group_by("window").aggregate([("n", "sum")]).rename_columns(["window", "n"])


def _word_counts(asked: pa.Table) -> pa.Table:
    """One row for a part: its words, packed again, and the count of each in the training texts."""
    found = pa.table({"word": _words(asked.column("keys")), "n": _integers(asked.column("n"))}).group_by("word").aggregate([("n", "sum")])
    n = found.column("n_sum").to_numpy()
    packed = [[asked.column("part")[0].as_py()], [_packed_words(found.column("word"))], [_packed_numbers(n)], [int(n.sum())], [int((n > 0).sum())]]
    return pa.table(packed, ["part", "words", "c", "total", "kinds"])


def _answers(asked: pa.Table, keys: pa.Array, values: np.ndarray, unpack: Callable, pack: Callable, about_words: bool) -> pa.Table:
    """For each row of ``asked`` the values of its keys, in their order."""
    wanted = [unpack(asked.column("keys").slice(i, 1)) for i in range(len(asked))]
    found = values[pc.index_in(pa.chunked_array(wanted), value_set=keys).to_numpy()]
    packed = [pack(x) for x in np.split(found, np.cumsum([len(x) for x in wanted])[:-1])]
    return pa.table({"block": asked.column("block"), "part": asked.column("part"), "about_words": [about_words] * len(asked), "found": pa.array(packed, pa.binary())})


def _window_answers(asked: pa.Table, judged: pa.Table) -> pa.Table:
    values = judged.column("value").to_numpy().astype(np.float32)
    return _answers(asked, judged.column("window").combine_chunks(), values, _integers, lambda x: x.tobytes(), False)


def _word_answers(asked: pa.Table, counted: pa.Table) -> pa.Table:
    counts = _numbers(counted.column("c")[0].as_py())
    return _answers(asked, _words(counted.column("words")), counts, _words, _packed_numbers, True)


# --- the trie as tables: a node or context is its order in the top byte and its bytes below ----

def _key(order: Column, content: Column) -> Column:
    return F.shiftleft(order.cast("bigint"), 56).bitwiseOR(content)


def _last_bytes(content: Column, n: Column) -> Column:
    return content.bitwiseAND(F.pow(F.lit(256), n).cast("bigint") - 1)


def _content(key: str) -> Column:
    return F.col(key).bitwiseAND(F.lit((1 << 56) - 1))


def trie_nodes(windows: DataFrame, order: int = ORDER) -> DataFrame:
    """``(node, c)``: how often each byte followed each context of up to ``order`` bytes. ``windows``: ``window, n``."""
    orders = F.explode(F.sequence(F.lit(0), F.lit(order))).alias("o")
    below = windows.where("n > 0").select("window", "n", orders)
    return below.groupBy(_key(F.col("o"), _last_bytes(F.col("window"), F.col("o") + 1)).alias("node")).agg(F.sum("n").alias("c"))


def trie_contexts(nodes: DataFrame) -> DataFrame:
    """``(context, total, kinds, hidden)`` of every context: its occurrences, the different bytes that followed it,
    and how often the next shorter context was followed by one of these."""
    order = F.shiftright("node", 56)
    shorter = F.when(order > 0, _key(order - 1, _last_bytes(_content("node"), order)))
    below = nodes.select(F.col("node").alias("shorter"), F.col("c").alias("c_shorter"))
    linked = nodes.withColumn("shorter", shorter).join(below, "shorter", "left")
    context = _key(order, F.shiftright(_content("node"), 8)).alias("context")
    return linked.groupBy(context).agg(
        F.sum("c").alias("total"), F.count(F.lit(1)).alias("kinds"), F.coalesce(F.sum("c_shorter"), F.lit(0)).alias("hidden")
    )


def trie_paths(windows: DataFrame, order: int = ORDER) -> DataFrame:
    """``(window, n, c, total, kinds, hidden)``: what the trie knows about each window, one array entry per order from 0.

    ``c`` is the count of the window's last byte after the context of that order; the rest describes the context.
    A window that was met more than once never needs a shorter context: there its entries are 0.
    """
    nodes = stage_table(trie_nodes(windows, order), "trie-nodes")
    contexts = stage_table(trie_contexts(nodes), "trie-contexts")
    steps = windows.select("window", "n", F.explode(F.sequence(F.when(F.col("n") > 1, order).otherwise(0), F.lit(order))).alias("o"))
    steps = steps.withColumn("node", _key(F.col("o"), _last_bytes(F.col("window"), F.col("o") + 1)))
    steps = steps.withColumn("context", _key(F.col("o"), F.shiftright(_content("node"), 8)))
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("c", "total", "kinds", "hidden")]
    found = steps.join(nodes, "node", "left").join(contexts, "context", "left").select("window", "n", F.struct("o", *known).alias("step"))
    path = found.groupBy("window", "n").agg(F.array_sort(F.collect_list("step")).alias("path"))
    shorter = F.array_repeat(F.expr("named_struct('o', 0, 'c', 0L, 'total', 0L, 'kinds', 0L, 'hidden', 0L)"), order)
    path = path.withColumn("path", F.when(F.col("n") > 1, F.concat(shorter, "path")).otherwise(F.col("path")))
    return path.select("window", "n", "path.c", "path.total", "path.kinds", "path.hidden")


# --- probabilities -------------------------------------------------------------------------

class Path:
    """Rows of ``trie_paths``, each column as one array per order."""

    def __init__(self, batch: pa.RecordBatch, order: int):
        column = lambda name: batch.column(name).flatten().to_numpy().reshape(-1, order + 1).T
        self.c, self.total, self.kinds, self.hidden = (column(name) for name in ("c", "total", "kinds", "hidden"))
        self.order = order


def _size_class(n: np.ndarray) -> np.ndarray:
    return np.log2(n + 1).astype(np.int64)


def _escapes(order: int):
    """How often contexts of some size met a byte that was new to them.

    Every occurrence in the training texts is taken out in turn and looked for in what the others leave; it gets to a
    shorter context only if it was alone in the longer one. Sizes go in powers of two, so there are few classes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros((order + 1, 64, 10, 2), np.int64)
        for batch in batches:
            path, n = Path(batch, order), batch.column("n").to_numpy()
            for o in range(order + 1):
                new = path.c[o] == 1
                left, kinds, weight = path.total[o] - 1, path.kinds[o] - new, n
                if o < order:
                    # Without this occurrence the longer context no longer knows the byte.
                    left = left - path.hidden[o + 1] + path.c[o]
                    kinds = kinds - path.kinds[o + 1] + 1
                    weight = (path.c[o + 1] == 1).astype(np.int64)
                at = np.flatnonzero((left > 0) & (weight > 0) & (n > 0))
                cell = (_size_class(left[at]), _size_class(kinds[at]))
                np.add.at(met[o, ..., 0], cell, weight[at])
                np.add.at(met[o, ..., 1], cell, new[at])
        o, left, kinds = np.nonzero(met[..., 0])
        cells = met[o, left, kinds]
        yield pa.record_batch([pa.array(x) for x in (o, left, kinds, cells[:, 0], cells[:, 1])], ["o", "left", "kinds", "met", "escaped"])

    return count


def escape_counts(paths: DataFrame, order: int = ORDER) -> np.ndarray:
    """Bytes met and new ones among them, by order and the size classes of what the context still holds."""
    found = paths.mapInArrow(_escapes(order), "o bigint, left bigint, kinds bigint, met bigint, escaped bigint")
    met = np.zeros((order + 1, 64, 10, 2))
    for r in found.groupBy("o", "left", "kinds").agg(F.sum("met").alias("met"), F.sum("escaped").alias("escaped")).collect():
        met[r["o"], r["left"], r["kinds"]] = r["met"], r["escaped"]
    return met


def log_probabilities(path: Path, met: np.ndarray) -> np.ndarray:
    """The base-10 logarithm of each window's last byte being what it is, after the bytes before it."""
    score = np.zeros(path.c.shape[1])
    open_ = np.ones(len(score), bool)
    for o in range(path.order, -1, -1):
        left, kinds = path.total[o], path.kinds[o]
        if o < path.order:
            left, kinds = left - path.hidden[o + 1], kinds - path.kinds[o + 1]
        at = np.flatnonzero(open_ & (left > 0))
        left, kinds, c = left[at], kinds[at], path.c[o][at]
        seen, new = met[o, _size_class(left), _size_class(kinds)].T
        escape = (new + PRIOR * kinds / (left + kinds)) / (seen + PRIOR)
        score[at] += np.log10(np.where(c > 0, (1 - escape) * c / left, escape))
        open_[at[c > 0]] = False
    score[open_] -= np.log10(256 - path.kinds[0][open_])
    return score


# --- scores of texts ----------------------------------------------------------------------------

def _scored(parts: int, train_tokens: int, train_kinds: int, train_texts: int):
    def base(c: np.ndarray) -> np.ndarray:
        return np.log10((c + SMOOTHING) / (train_tokens + SMOOTHING * (train_kinds + 1)))

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        texts, learn = _plain(block.column("words")[0].as_py()).split(b"\n"), block.column("learn")[0].values
        answers = answers.sort_by("part")
        of_windows, of_words = (answers.filter(x).column("found") for x in (pc.invert(answers.column("about_words")), answers.column("about_words")))
        # Answers come in the order in which the same block asked.
        windows, starts = distinct_windows(texts, np.array(learn), parts)
        score = np.add.reduceat(np.frombuffer(b"".join(of_windows.to_pylist()), np.float32)[windows.at], starts, dtype=np.float64)
        words, size = distinct_words(texts, np.array(learn), parts)
        count, of = _integers(of_words).to_numpy()[words.at], np.repeat(np.arange(len(texts)), size)
        # The end of a text is a token of its own.
        base_score = np.bincount(of, base(count), len(texts)) + base(np.array(float(train_texts)))
        n_known = np.bincount(of, count > 0, len(texts)).astype(np.int64) + (train_texts > 0)
        return pa.table(
            {
                "doc_id": block.column("doc_ids")[0].values, "learned": learn, "n_tokens": size + 1, "n_known": n_known,
                "train_tokens": np.full(len(texts), train_tokens), "base_score": base_score, "score": score,
            }
        )

    return score


def text_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """How likely every text is, by a byte model and by plain word counts, both learned from the rows where ``learn`` holds.

    ``(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score)``, one row for each of ``docs``; other columns are not used.
    Texts are compared as their words in lower case (ASCII letters only), with an end after the last; scores are base-10 logarithms of the
    probability of the whole. ``base_score`` multiplies smoothed word frequencies, ``score`` predicts byte by byte. ``n_known`` counts tokens that
    the training texts hold, of ``train_tokens`` in all. Null and empty texts consist of the end alone. Repeated rows each count.
    An empty table gives no rows; with nothing to learn from, all bytes are equally likely.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("string").alias("text"))
    texts = stage_table(rows.mapInArrow(_blocks, f"block bigint, doc_ids array<{id_type}>, learn array<boolean>, size bigint, words binary"), "word-blocks")
    parts = 1 + (texts.agg(F.sum("size")).first()[0] or 0) // PART_BYTES
    packed = "block bigint, part bigint, keys binary, n binary"
    asked = stage_table(texts.mapInArrow(_asked(parts, distinct_windows, _packed_numbers), packed), "asked-windows")
    words = stage_table(texts.mapInArrow(_asked(parts, distinct_words, _packed_words), packed), "asked-words")

    windows = stage_table(asked.groupBy("part").applyInArrow(_window_counts, "window bigint, n bigint"), "window-counts")
    paths = stage_table(trie_paths(windows), "trie-paths")
    met = escape_counts(paths)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, values = batch.column("window"), log_probabilities(Path(batch, ORDER), met)
            yield pa.record_batch([pa.array(window_part(windows, parts)), windows, pa.array(values)], ["part", "window", "value"])

    judged = paths.mapInArrow(judge, "part bigint, window bigint, value double")
    counts = "part bigint, words binary, c binary, total bigint, kinds bigint"
    counted = stage_table(words.groupBy("part").applyInArrow(_word_counts, counts), "word-counts")
    seen = counted.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("kinds")).first()
    train_texts = rows.where("learn").count()

    answer = "block bigint, part bigint, about_words boolean, found binary"
    answers = asked.groupBy("part").cogroup(judged.groupBy("part")).applyInArrow(_window_answers, answer)
    answers = answers.union(words.groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(_word_answers, answer))
    score = _scored(parts, seen["total"] + train_texts, seen["kinds"] + (train_texts > 0), train_texts)
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
