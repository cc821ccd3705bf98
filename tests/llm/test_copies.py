"""Near copies of documents and lines against brute force."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from reelgraph.llm import lines, near_dedup, similarity, toxicity


def classes(links, ids):
    """Smallest linked id of each id, by repeated relabelling."""
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def made_up_texts(seed=3):
    """Random texts, some with a few words changed."""
    rng, words, out = random.Random(seed), [f"w{i}" for i in range(3000)], {}
    for i in range(60):
        base = rng.choices(words, k=200)
        out[i * 10] = " ".join(base)
        for j in range(rng.choice([0, 0, 1, 4])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3, 12])):
                copy[rng.randrange(200)] = rng.choice(words)
            out[i * 10 + j + 1] = " ".join(copy)
    return out


def test_classes_equal_brute_force(spark):
    texts = made_up_texts()
    sets = {i: set(near_dedup.shingle_set(t).tolist()) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == classes(links, texts)
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in rows)


def test_no_link_is_lost_in_large_buckets(spark, monkeypatch):
    """Copies of one text that are often just too far from each other, in many small blocks."""
    monkeypatch.setattr(similarity, "BLOCK", 7)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(120):
        copy = list(base)
        for _ in range(rng.choice([1, 3, 4, 5])):
            copy[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(copy)
    sets = {i: near_dedup.shingle_set(t) for i, t in texts.items()}
    links = {(a, b) for a in sets for b in sets if a < b and similarity.jaccard(sets[a], sets[b]) >= 0.8}
    ids = spark.createDataFrame([(i, [1, 2 + i % 2]) for i in texts], "id bigint, bands array<bigint>")
    table = spark.createDataFrame(list(texts.items()), "id bigint, text string")
    rows = similarity.similar_classes(ids, lambda x: table.join(x, "id"), near_dedup.shingle_set, 0.8).collect()
    assert len(rows) == len({r["id"] for r in rows})
    assert {i: i for i in texts} | {r["id"]: r["component"] for r in rows} == classes(links, texts)
    assert len(set(classes(links, texts).values())) > 1


def test_signatures_estimate_probability_jaccard():
    a, b = np.arange(0, 900, dtype=np.uint64), np.arange(300, 1200, dtype=np.uint64)
    both = near_dedup.prob_minhash(np.concatenate([a, b]), np.ones(1800), np.repeat([0, 1], 900), 2, 4096)
    assert abs((both[0] == both[1]).mean() - 0.5) < 0.04


def test_near_copies_of_odd_documents(odd_documents, no_documents):
    rows = [(r["doc_id"], r["class_id"]) for r in near_dedup.near_duplicates(odd_documents).orderBy("doc_id").collect()]
    assert rows == [(1, 1), (2, 2), (3, 3), (4, 1), (4, 1), (5, 5), (6, 6), (7, 7), (8, 8)]
    assert near_dedup.near_duplicates(no_documents).count() == 0


def test_components_need_no_more_rows_than_links(spark, monkeypatch):
    """Many items that are all linked to the same few others, whatever the number of partitions."""
    staged = {}

    def stage(df, name):
        out = real(df, name)
        staged[name] = max(staged.get(name, 0), out.count())
        return out

    real = similarity.stage_table
    monkeypatch.setattr(similarity, "stage_table", stage)
    links = spark.createDataFrame([(1000 + i, i % 40) for i in range(400)] + [(1000 + i, (i + 1) % 40) for i in range(400)], "id bigint, rep bigint")
    for most in (similarity.LINKS, 300):
        monkeypatch.setattr(similarity, "LINKS", most)
        rows = similarity.components(links.repartition(30)).collect()
        assert {r["id"]: r["component"] for r in rows} == {i: 0 for i in [*range(1, 40), *range(1000, 1400)]} and len(rows) == 439
        assert staged["link-trees"] <= 800


def test_buckets_with_the_same_items_are_compared_once(spark):
    items = spark.createDataFrame([(i, b) for b in (5, 6, 7) for i in (1, 2, 3)] + [(1, 8), (2, 8), (4, 9), (3, 9)], "id bigint, band bigint")
    assert sorted(r["band"] for r in similarity._different_buckets(items).collect()) == [5, 8, 9]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(500)] + [(1000, 900)], "id bigint, rep bigint")
    found = similarity.components(links.repartition(7))
    assert {r["id"]: r["component"] for r in found.collect()} == {i: 0 for i in range(1, 501)} | {1000: 900}
    more = spark.createDataFrame([(0, -5), (2000, 1000), (2000, 1000)], "id bigint, rep bigint")
    rows = similarity.components(more, found).collect()
    assert sorted(map(tuple, rows)) == [(i, -5) for i in range(501)] + [(1000, 900), (2000, 900)]


def test_similar_lines_go_but_for_the_first(spark):
    line = "the quick brown fox jumps over the lazy dog and then sleeps for many hours in the warm sun"
    rows = [(1, f"first\n{line}"), (2, f"{line}!\nsomething else that nobody has ever written before"), (3, f"{line}\n{line}"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in lines.drop_repeated_lines(docs).collect()}
    assert left == {
        1: (f"first\n{line}", 2, 0), 2: ("something else that nobody has ever written before", 2, 1), 3: ("", 2, 2), 4: (None, 0, 0),
    }


def test_short_lines_repeat_once_and_small_edits_count(spark):
    rows = [
        (1, "Menu\n-\n\nOrders placed before noon on working days are sent today from our warehouse in the old harbour"), (2, "Menu\n\n-\n\t\nown text"),
        (3, "Orders placed before noon on working days are sent early from our warehouse in the old harbour\nMend"), (4, "Orders for large parcels go abroad by ship and need two more weeks to arrive"),
    ]
    left = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert left == {1: rows[0][1], 2: "\n\t\nown text", 3: "Mend", 4: rows[3][1]}


def test_lines_of_odd_documents(odd_documents, no_documents):
    left = lines.drop_repeated_lines(odd_documents)
    assert {"gone", "kept", "size"} <= set(left.columns) and left.count() == 9
    assert {r["doc_id"]: r["n_dropped"] for r in left.collect()} == {1: 0, 2: 0, 3: 0, 4: 1, 5: 0, 6: 0, 7: 0, 8: 3}
    assert lines.drop_repeated_lines(no_documents).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_judged(spark, monkeypatch):
    # Made-up insult; every text twice, under one id or none.
    monkeypatch.setattr(corpus_pipeline.jobs, "toxicity_model", lambda *_: toxicity.ToxicityModel({"grulb": 9.0}, (-4.0, 4.0, 1.0)))
    rng = random.Random(4)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))
    a, b, c, bad = text(), text(), text(), "you grulb " + text()
    rows = [(None, a), (None, a), (2, a), (2, a), (3, b), (3, b), (None, c), (None, bad), (5, bad), (5, c + " end"), (3, None), (3, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id bigint, text string, n_chars int")
    found = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    clean = corpus_pipeline.drop_toxic(spark, docs, "")
    assert found(clean) == sorted([x for x in rows if x[1] != bad], key=str)
    assert found(corpus_pipeline.drop_near_copies(spark, clean, "")) == sorted([(2, a), (3, b), (5, c + " end"), (3, None), (3, None)], key=str)
    assert found(corpus_pipeline.drop_repeated_lines(spark, clean.where("text is not null"), "")) == sorted([(2, a), (3, b), (5, c + " end")], key=str)
    verdicts = near_dedup.near_duplicates(clean)
    kept = sorted((r["doc_id"], r["class_id"]) for r in verdicts.where("kept").collect())
    assert verdicts.count() == 10 and kept == [(2, 2), (3, 3), (3, 3), (5, 5)]


def test_leftovers_of_copied_pages_go(spark):
    page = ["the first paragraph of a page that was copied from somewhere", "its second paragraph says something else entirely", "and a third one closes it"]
    own = " ".join(f"word{i}" for i in range(25))
    rows = [(1, "\n\n".join(page)), (2, "\n\n".join(page)), (3, page[0] + "\n" + own), (4, page[1] + "\nfew words of its own"), (5, "short but whole")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars int")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, "\n\n".join(page)), (3, own), (5, "short but whole")]
