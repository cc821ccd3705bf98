"""Ranked search against a plain score of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from reelgraph.llm import lexical


def plain_search(docs, items, top):
    terms = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scored = []
        for doc, c in counted:
            m = 25 + 75 * c.total() * n_docs // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return found


def test_search_equals_a_plain_score(spark, monkeypatch):
    draw = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(300)] + ["Año", "東京", "it's", "a_b", "\x1cq", "x" * 2000])
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(draw.choice(words, n, p=chance / chance.sum()))
    docs = [(i, text(draw.integers(1, 80))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " .-"), (None, text(9)), (3, docs[3][1]), (2003, "w1 " * 9000)]
    items = [(i, text(12)) for i in range(25)] + [(90, docs[5][1]), (91, None), (92, "unheard"), (93, "W1 w1 w1"), (94, "...")]
    monkeypatch.setattr(lexical, "QUERY_BLOCK", 20)
    table = spark.createDataFrame([(*d, 1, "z") for d in docs], "doc_id bigint, text string, score int, terms string").repartition(6)
    got = lexical.ranked_search(table, spark.createDataFrame(items, "item_id bigint, text string"))
    assert [tuple(r) for r in got.orderBy("item_id", "rank").collect()] == plain_search(docs, items, 10)


def test_no_rows(spark, no_documents, odd_documents):
    item = spark.createDataFrame([(1, "the river")], "item_id int, text string")
    assert lexical.ranked_search(no_documents, item).count() == 0
    assert lexical.ranked_search(odd_documents, item.where("false")).count() == 0
    assert {r["doc_id"] for r in lexical.ranked_search(odd_documents, item).collect()} == {1, 4, 8}
