"""Byte-pair encoding and decoding with a memory-mapped lexicon automaton.

Frequent words are encoded once and compiled into a minimal acyclic automaton
whose states share suffixes; the path of a word yields its number, and the
number its token ids. Spark ships the automaton as a file to every executor,
where the workers map it into memory. Words outside the lexicon are merged
pair by pair, exactly as the vocabulary's merge list demands, so the result
never depends on what the lexicon holds.
"""

from __future__ import annotations

import functools
import json
import os
import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into words before merging.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space before a visible character always begins a word, so a text may be cut there.
CUT = re.compile(r" (?=\S)")
UNCLEAR_SPACE = re.compile(r" (?:\s|\Z)")

LEXICON_WORDS = 50_000
MEMO_ENTRIES = 250_000
COUNTED_WORDS = 200_000


def cut_at_spaces(text: str) -> list[str]:
    """The text's pieces; every piece but the first has lost its leading space."""
    return CUT.split(text) if UNCLEAR_SPACE.search(text) else text.split(" ")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Token ids, merge ranks and special tokens of a byte-level ``tokenizers`` file."""

    def __init__(self, text: str):
        spec, letters = json.loads(text), _byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = ids[letter]
        merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            merges[ids[a] << 32 | ids[b]] = (rank, ids[a + b])
        self.pairs = np.array(sorted(merges) or [-1], np.int64)
        self.ranks, self.merged = np.array([merges.get(p, (0, 0)) for p in self.pairs.tolist()], np.int64).T
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids, as little-endian unsigned 32-bit numbers: its pair of lowest rank is joined until no pair is known.

        All words take a step at once, over one flat list of their parts.
        """
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        parts, none = self.of_byte[np.frombuffer(b"".join(words), np.uint8)], np.iinfo(np.int64).max
        done_parts, done_owner = [], []
        while len(parts):
            key = parts << 32 | np.append(parts[1:], 0)
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            inside = np.append(owner[1:] == owner[:-1], False)
            rank = np.where(inside & (self.pairs[at] == key), self.ranks[at], none)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(parts))))
            over = best == none
            done_parts.append(parts[over])
            done_owner.append(owner[over])
            # Of overlapping equal pairs, as in "aaa", every second one is joined.
            hit, place = (rank == best) & ~over, np.arange(len(parts))
            begins = hit & ~np.append(False, hit[:-1])
            hit &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            parts = np.where(hit, self.merged[at], parts)
            left = ~over & ~np.append(False, hit[:-1])
            parts, owner = parts[left], owner[left]
        owner = np.concatenate([*done_owner, np.zeros(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        flat = np.concatenate([*done_parts, np.zeros(0, np.int64)])[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", errors="replace")


# --- the lexicon ----------------------------------------------------------------------

def compile_lexicon(outputs: dict[bytes, Sequence[int] | bytes]) -> np.ndarray:
    """The words as a minimal acyclic automaton, in one int32 array.

    Words are added in byte order; once a state can get no more words, it is
    replaced by an equal earlier one, so equal suffixes exist once. Each edge
    carries the count of words that sort before it below its state; the sum
    along a word's path is the word's number. Sections: sizes, edge keys
    (state * 256 + byte, ascending), edge targets, edge counts, final flags,
    offsets into the ids by word number, ids. Outputs are ids or what ``merge`` returns.
    """
    words = sorted(w for w in outputs if w)
    states: list[tuple[bool, dict[int, int]]] = []
    known: dict[tuple, int] = {}

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1].items()))
        if key not in known:
            known[key] = len(states)
            states.append((node[0], node[1]))
        return known[key]

    path: list[list] = [[False, {}]]
    last = b""
    for word in [*words, b""]:
        common = len(os.path.commonprefix([word, last]))
        while len(path) > common + 1:
            done = settle(path.pop())
            path[-1][1][last[len(path) - 1]] = done
        for _ in word[common:]:
            path.append([False, {}])
        path[-1][0] = bool(word)
        last = word
    path[0][0] = False
    states.append((False, path[0][1]))  # the start is the last state

    below = np.zeros(len(states), np.int64)
    keys, targets, before = [], [], []
    for i, (final, edges) in enumerate(states):  # targets are settled before their sources
        n = int(final)
        for byte, to in edges.items():
            keys.append(i * 256 + byte)
            targets.append(to)
            before.append(n)
            n += below[to]
        below[i] = n
    ids = [np.frombuffer(x, "<u4") if isinstance(x, bytes) else x for x in map(outputs.__getitem__, words)]
    offsets = np.cumsum([0, *map(len, ids)])
    sections = [keys, targets, before, [f for f, _ in states], offsets, [x for y in ids for x in y]]
    return np.concatenate([[len(s) for s in sections], *map(np.asarray, sections)]).astype(np.int32)


class Lexicon:
    """Looks up many words at once in a compiled automaton."""

    def __init__(self, packed: np.ndarray):
        ends = 6 + np.cumsum(packed[:6])
        self.keys, self.targets, self.before, self.final, self.offsets, self.ids = (
            packed[e - n : e] for e, n in zip(ends, packed[:6])
        )
        self.start = len(self.final) - 1

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1 if the lexicon lacks it."""
        found = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not words:
            return found
        size = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words) or b"\0", np.uint8)
        begin = np.cumsum(size) - size
        at = np.flatnonzero(size)
        state, number, step = np.full(len(at), self.start, np.int64), np.zeros(len(at), np.int64), 0
        while len(at):
            key = state * 256 + text[begin[at] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[edge] == key
            at, edge = at[ok], edge[ok]
            state, number, step = self.targets[edge].astype(np.int64), number[ok] + self.before[edge], step + 1
            over = size[at] == step
            hit = over & (self.final[state] == 1)
            found[at[hit]] = number[hit]
            at, state, number = at[~over], state[~over], number[~over]
        return found


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Pieces of text seen before are kept in a table of bounded size.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.memo: dict[str, bytes] = {}
        #: No special token could stand in a word of letters alone.
        self.letters_are_plain = not any(t.strip(" ").isalpha() for t in vocabulary.special)

    def _learn(self, pieces: Iterable[str]) -> None:
        special, cut = self.vocabulary.special, self.vocabulary.split_special
        parts = {}
        for piece in pieces:
            if self.letters_are_plain and piece.isascii() and piece[:1] == " " and piece[1:].isalpha():
                parts[piece] = [piece]
                continue
            runs = cut.split(piece) if cut and cut.search(piece) else [piece]
            parts[piece] = [w for run in runs for w in ([run] if run in special else WORD.findall(run))]
        words = list({w for ws in parts.values() for w in ws})
        raw = [w.encode("utf-8") for w in words]
        ids, offsets, found = self.lexicon.ids, self.lexicon.offsets, self.lexicon.find(raw).tolist()
        codes = {w: ids[offsets[n] : offsets[n + 1]].tobytes() for w, n in zip(words, found) if n >= 0}
        unseen = [i for i, n in enumerate(found) if n < 0]
        codes |= zip([words[i] for i in unseen], self.vocabulary.merge([raw[i] for i in unseen]))
        codes |= {w: np.array(i, "<u4").tobytes() for w, i in special.items()}
        for piece, ws in parts.items():
            self.memo[piece] = codes[ws[0]] if len(ws) == 1 else b"".join([codes[w] for w in ws])

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = []
        for text in texts:
            first, *rest = cut_at_spaces(text)
            cut.append([first, *[" " + x for x in rest]])
        if len(self.memo) > MEMO_ENTRIES:
            # Pieces that come again are likely to be frequent ones.
            self.memo = {p: self.memo[p] for pieces in cut for p in pieces if p in self.memo}
        unseen = {p for pieces in cut for p in pieces if p not in self.memo}
        if unseen:
            self._learn(unseen)
        return [b"".join(map(self.memo.__getitem__, pieces)) for pieces in cut]


@functools.lru_cache(maxsize=2)
def worker_encoder(vocabulary_file: str, lexicon_file: str) -> Encoder:
    """The worker's encoder over files that Spark has sent to its executor."""
    with open(SparkFiles.get(vocabulary_file), encoding="utf-8") as f:
        vocabulary = Vocabulary(f.read())
    return Encoder(vocabulary, Lexicon(np.load(SparkFiles.get(lexicon_file), mmap_mode="r")))


def ship_encoder(spark, tokenizer_file: str, words: Iterable[str] | None = None) -> tuple[tuple[str, str], int]:
    """Compile a lexicon of ``words`` (unset: the vocabulary's own tokens) and send it
    with the vocabulary to the executors, also to those that start later. Returns
    the two names that ``worker_encoder`` takes, and the largest token id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    vocabulary = Vocabulary(text)
    if words is None:
        raw = set(vocabulary.tokens.values())
    else:
        raw = {w.encode("utf-8") for piece in words for w in WORD.findall(piece)}
    raw -= {t.encode() for t in vocabulary.special}
    folder, tag = os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), uuid.uuid4().hex
    names = f"vocabulary-{tag}.json", f"lexicon-{tag}.npy"
    with open(os.path.join(folder, names[0]), "w", encoding="utf-8") as f:
        f.write(text)
    known = sorted(raw)
    np.save(os.path.join(folder, names[1]), compile_lexicon(dict(zip(known, vocabulary.merge(known)))))
    for name in names:
        spark.sparkContext.addFile(os.path.join(folder, name))
    return names, max(vocabulary.tokens)


# --- Spark jobs -------------------------------------------------------------------------

def text_blocks(batches: Iterator[pa.RecordBatch], block_chars: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The batches in blocks of bounded text size, with their texts (null: empty)."""
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        start = chars = 0
        for i, t in enumerate(texts):
            chars += len(t)
            if chars >= block_chars or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, chars = i + 1, 0


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["piece", "n"])

    counts: Counter = Counter()
    for _, texts in text_blocks(batches):
        for text in texts:
            counts.update(text.split(" "))
        if len(counts) > COUNTED_WORDS:
            yield rows(counts)
            counts = Counter()
    yield rows(counts)


def frequent_words(docs: DataFrame, n: int = LEXICON_WORDS) -> list[str]:
    """The ``n`` most frequent space-separated pieces of all texts, with a leading space."""
    counted = docs.select("text").mapInArrow(_count_pieces, "piece string, n bigint")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "piece").limit(n)
    return [" " + r["piece"] for r in top.collect()]


def encode_and_decode(docs: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    ``(doc_id, ids array<int>, decoded string)``. A null or empty text has no
    ids and decodes to the empty text; repeated rows are encoded each. The
    strings of special tokens inside a text get the special ids. Other columns
    of ``docs`` are not used.
    """
    names, _ = ship_encoder(docs.sparkSession, tokenizer_file, frequent_words(docs, lexicon_words))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(*names)
        for block, texts in text_blocks(batches):
            codes = encoder.encode(texts)
            ends = np.cumsum([0, *[len(c) // 4 for c in codes]]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(codes), "<u4").astype(np.int32))
            decoded = [encoder.vocabulary.decode(np.frombuffer(c, "<u4").tolist()) for c in codes]
            yield pa.record_batch(
                [block.column("doc_id"), pa.ListArray.from_arrays(ends, values), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids (decimal, joined
    by commas) and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
