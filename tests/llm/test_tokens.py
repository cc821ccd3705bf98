"""Encoding, packing and their parts against the tokenizers library and brute force."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelgraph.llm import bpe, packing

TEXTS = [
    "", " ", "  two  spaces ", "a \n b\n\n c\t\td", "it's we'll don't", "x" * 5000, "naïve Größe 東京 🙂 ½²", "tail  \n",
    "\x1c\x1d odd\x85blanks here now", "before<|endoftext|>after <|endoftext|> end", "12345 67,89 !!! ...", " \n x",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    words = bpe.Vocabulary(open(vocabulary, encoding="utf-8").read())
    known = [b" the", b" it", b"it", b" two", b" spaces", b"12345"]
    return bpe.Encoder(words, bpe.Lexicon(bpe.compile_lexicon(dict(zip(known, words.merge(known))))))


def test_lexicon_finds_its_words_and_no_others():
    words = [b"tap", b"taps", b"top", b"tops", b"stop", b"stops"]
    lexicon = bpe.Lexicon(bpe.compile_lexicon({w: [i] for i, w in enumerate(words)}))
    found = lexicon.find([*words, b"", b"ta", b"tapsy", b"x"])
    assert [lexicon.ids[lexicon.offsets[n]] for n in found[:6]] == [0, 1, 2, 3, 4, 5]
    assert set(found[6:]) == {-1}
    assert len(lexicon.final) < 10  # "s", "p" and "op" exist once


def test_ids_equal_the_library(encoder, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for text, code in zip(TEXTS, encoder.encode(TEXTS)):
        assert np.frombuffer(code, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert encoder.vocabulary.decode(np.frombuffer(code, "<u4").tolist()) == text


def test_encoding_of_odd_documents(odd_documents, no_documents, vocabulary):
    rows = bpe.encode_and_decode(odd_documents, vocabulary, 10).collect()
    assert len(rows) == 9
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    assert all(r["decoded"] == texts[r["doc_id"]] for r in rows)
    assert bpe.encode_and_decode(no_documents, vocabulary).count() == 0


def test_hilbert_neighbours_touch():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    order = np.argsort(packing.hilbert_key(points, 3))
    assert sorted(packing.hilbert_key(points, 3)) == list(range(512))
    assert (np.abs(np.diff(points[order], axis=0)).sum(1) == 1).all()


def test_sequence_ends():
    assert packing.sequence_ends(21, 8).tolist() == [8, 16, 20, 21]
    assert packing.sequence_ends(16, 8).tolist() == [8, 16]


def test_pieces_cover_documents_and_sequences(odd_documents, no_documents, vocabulary):
    rows = packing.pack_documents(odd_documents, vocabulary, 64).collect()
    library, texts = Tokenizer.from_file(vocabulary), {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append((r["start"], bytes(r["ids"])))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    for doc_id, parts in documents.items():
        want = [*library.encode(texts[doc_id], add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        got = np.frombuffer(b"".join(b for _, b in sorted(parts)), "<u4").tolist()
        assert sorted(got) == sorted(want * 2) if doc_id == 4 else got == want
    assert packing.pack_documents(no_documents, vocabulary).count() == 0
