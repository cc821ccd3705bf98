"""Collocations against a plain count, and the frequent-item summary against its guarantee."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from reelgraph.llm import collocations


def plain_collocations(rows, top, least):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = []
    for (lang, words), a in f.items():
        if len(words) == 1 or a < least:
            continue
        longer = [c for (other, w), c in f.items() if other == lang and len(w) > len(words) and words in (w[:-1], w[1:]) and c >= least]
        if any(100 * c >= 50 * a for c in longer):
            continue
        cuts = [(f[lang, words[:k]], f[lang, words[k:]], k) for k in range(1, len(words))]
        score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for l, r, k in cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), l, r, n[lang]))
    ranked, last = [], Counter()
    for lang, score, a, phrase, l, r, total in sorted(found):
        last[lang] += 1
        if last[lang] <= top:
            ranked.append((lang, last[lang], phrase.decode(), -a, l, r, total, -score))
    return ranked


def test_collocations_equal_a_plain_count(spark):
    draw = np.random.default_rng(5)
    words = np.array(["New", "york", "City", "the", "año", "of", "x" * 3000, "東京", "it's", "\x1cq"])
    chance = np.array([9, 9, 5, 30, 4, 20, 1, 3, 6, 2]) / 89
    rows = [(lang, " ".join(draw.choice(words, 60, p=chance)) + draw.choice([".", " ", "\t\n", "!?"])) for lang in ["en", "en", None, "und", "de"] for _ in range(8)]
    rows += [("en", None), ("en", ""), ("fr", " .,\n"), ("en", "Of The. of the\x0bof the"), ("en", "new york city " * 30)] + rows[:3]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "lang string, text string, f int, phrase string").repartition(5)
    for top, least in ((2000, 10), (7, 3)):
        got = [tuple(r) for r in collocations.collocations(docs, top, least).orderBy("lang", "rank").collect()]
        assert got == plain_collocations(rows, top, least)


def test_no_texts_have_no_collocations(spark, no_documents):
    assert collocations.collocations(no_documents).count() == 0


def test_summary_keeps_every_frequent_item():
    draw = np.random.default_rng(3)
    stream = np.concatenate([draw.zipf(1.3, 20_000), np.arange(10**6, 10**6 + 20_000)]).astype(np.uint64)
    draw.shuffle(stream)
    summary = collocations.FrequentItems(10, len(stream) // 10)
    for block in np.array_split(stream, 50):
        summary.add(*np.unique(block, return_counts=True))
    items, counts = np.unique(stream, return_counts=True)
    kept = summary.frequent()
    assert set(items[counts >= 10]) <= set(kept)
    assert len(kept) < len(stream) // 10 and summary.cut > 0
