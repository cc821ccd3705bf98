"""Sharding, quality rules, toxicity, chats, archives and vector search."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
import pytest

from reelgraph.llm import chat, outliers, sharding, toxicity, vectors, warc


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(1)
    rows = [(i, "same text" * 20 if i % 3 else "x" * rng.randrange(400)) for i in range(3000)]
    placed = sharding.size_balanced_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 7).collect()
    sums, slots = np.zeros(7), [[] for _ in range(7)]
    for r in placed:
        sums[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == 3000 and sums.max() - sums.min() < 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_shards_of_odd_documents(odd_documents, no_documents):
    sizes = sorted((r["doc_id"], r["size"]) for r in sharding.size_balanced_shards(odd_documents, 3).collect())
    assert len(sizes) == 9 and (2, 8) in sizes and (5, 150_008) in sizes
    assert sharding.size_balanced_shards(no_documents, 3).count() == 0


def test_repeated_words_by_hand(spark):
    eight = "a b c d e f g h"
    rows = [(1, f"{eight} x {eight} y"), (2, f"{eight} a b c d e f g h i"), (3, "a " * 12), (4, eight), (5, "one\ntwo\none\n\n\n #*")]
    found = outliers.text_statistics(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r["n_repeat_words"] for r in found] == [16, 16, 12, 0, 0]
    assert (found[4]["n_words"], found[4]["n_dup_lines"], found[4]["n_symbols"]) == (4, 1, 2)


def test_outliers_are_rejected_and_regular_texts_kept(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(2000)]
    rows = [(i, " ".join(rng.choices(words, k=150)), "en", "s") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "$$$" for w in rng.choices(words, k=150)), "en", "s") for i in range(20)]
    verdicts = outliers.quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()
    assert {r["doc_id"] for r in verdicts if not r["kept"]} == set(range(1000, 1020))


def test_quality_of_odd_documents(odd_documents, no_documents):
    rows = outliers.quality_verdicts(odd_documents).collect()
    assert len(rows) == 9 and not any(r["kept"] for r in rows if r["doc_id"] in (2, 3, 5, 6, 7))
    assert outliers.quality_verdicts(no_documents).count() == 0


def test_toxic_texts_with_new_endings_are_found(spark):
    # Made-up insults: "grulb" with any ending.
    rng, words = random.Random(2), [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    text = lambda bad: " ".join([*rng.choices(words, k=40), *[f"grulb{rng.choice('aeiou')}{rng.choice('lmn')}" for _ in range(3 * bad)]])
    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    new = spark.createDataFrame([(1, "you grulbax grulbex"), (2, "a calm worda"), (3, None), (4, "")], "doc_id bigint, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(new, model).collect()}
    assert scores[1] >= 0.7 and max(scores[2], scores[3], scores[4]) < 0.3


def test_grammar_weighs_context():
    grammar = toxicity.ClauseGrammar({"moron": 2.0})
    aimed, plain, negated = (grammar.totals(t)[0] for t in ("You moron.", "Moron.", "He is not a moron."))
    assert aimed > plain > negated > 0
    assert grammar.totals("oxymoron") == (0.0, 0.0) and grammar.totals("you, kill")[1] == 1.0


def test_threats_count_before_and_after_their_target():
    grammar = toxicity.ClauseGrammar({})
    # Made-up threats.
    for text in ("I will kill you", "Je vais te tuer.", "Te voy a matar", "You I will kill"):
        assert grammar.totals(text)[1] == 1.0, text
    for text in ("I will not kill you", "Kill the process.", "Kill the lights. You can stay"):
        assert grammar.totals(text)[1] == 0.0, text


def test_threat_words_keep_their_learned_weight():
    assert toxicity.ClauseGrammar({"kill ": 2.0}).totals("kill")[0] == 2.0


def test_long_clauses_are_read_once():
    grammar = toxicity.ClauseGrammar({"moron": 2.0})
    assert grammar.totals("moron. " + "word " * 1000 + "moron") == (4.0, 0.0)
    assert grammar.totals("you " + "word " * 1000 + "moron") == (2.5, 0.0)


def test_threats_alone_are_learned_from_labels(spark):
    # Made-up threats, and the same words without a target.
    rng, words = random.Random(9), [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    text = lambda bad: " ".join(rng.choices(words, k=40)) + (". I will kill you" if bad else ". I will kill the process")
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    new = spark.createDataFrame([(1, "now I will kill them"), (2, "now I will kill the lights")], "doc_id bigint, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(new, model).collect()}
    assert scores[1] >= 0.7 and scores[2] < 0.3


def test_toxicity_without_labels(odd_documents, no_documents, spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id bigint, text string, toxic int"))
    assert all(0 <= r["score"] < 0.7 for r in toxicity.toxicity_scores(odd_documents, model).collect())
    assert toxicity.toxicity_scores(no_documents, model).count() == 0


def test_events_fold_into_messages_and_back(spark):
    # Made-up chat turns with control strings and backslashes in them.
    rows = [
        ("c", 1, 1, "delta", "user", "Hi <|end|>"), ("c", 1, 2, "delta", "user", " there\\"), ("c", 2, 1, "delta", "assistant", "wrong"),
        ("c", 2, 2, "regenerate", "assistant", "ri"), ("c", 2, 3, "delta", None, "ght</s>"), ("c", 3, 1, "edit", "user", None), ("d", 1, 1, None, None, "x"),
    ]
    events = spark.createDataFrame(rows, "conv_id string, message int, seq int, kind string, role string, text string")
    found = {r["conv_id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in chat.format_chats(events).collect()}
    assert found == {"c": [("user", "Hi <|end|> there\\"), ("assistant", "right</s>"), ("user", "")], "d": [("", "x")]}
    assert chat.format_chats(events.limit(0)).count() == 0


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, "assistant", None)], "conv_id int, turn int, role string, text string")
    digest = chat.chat_digests(chat.format_chats(chat.rows_as_events(rows))).first()
    assert digest["n_turns"] == 3 and digest["turns_sha256"] == hashlib.sha256(b"user\na\nuser\na\nassistant\n\n").hexdigest()


def test_archives_take_less_room_than_their_pages(spark, scratch_dir):
    pages = [(i, "http://a.example/", f"<p>page {i}</p>" + "<li>one more line</li>" * 200) for i in range(50)]
    folder = f"{scratch_dir}/small-archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    assert sum(r["length"] for r in files.select("length").collect()) < sum(len(html) for *_, html in pages) / 4
    plain = f"{scratch_dir}/plain-archives"
    spark.createDataFrame([(gzip.decompress(r["content"]).decode(),) for r in files.select("content").collect()], "value string").write.option("lineSep", "\r\n").text(plain)
    for at in (folder, plain):
        assert sorted((r["page_id"], r["payload_bytes"]) for r in warc.record_report(warc.read_archives(spark, at)).collect()) == [(i, len(html)) for i, _, html in pages]


def test_archives_return_every_page(spark, scratch_dir):
    # Made-up payloads, one with a whole record inside.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a\r\nX: y", fake * 9), (2, None, "é" * 80), (3, "u", "é" * 80), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short")]
    folder = f"{scratch_dir}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder, archive_bytes=2000)
    found = {r["page_id"]: r for r in warc.record_report(warc.read_archives(spark, folder)).collect()}
    assert len(found) == 7 and found[3]["record_type"] == "revisit" and found[3]["refers_to"] == 2
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())


def test_pages_without_an_id_leave_the_others_readable(spark, scratch_dir):
    pages = [(None, "u", "first"), (1, "u", "one"), (None, "u", "x" * 200), (2, "u", "x" * 200), (None, None, None), (3, "u", "three")]
    folder = f"{scratch_dir}/archives-without-ids"
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), folder)
    found = [(r["page_id"], r["payload_digest"]) for r in warc.record_report(warc.read_archives(spark, folder)).collect()]
    digest = lambda html: hashlib.sha256((html or "").encode()).hexdigest()
    assert sorted(found, key=str) == sorted([(i, digest(html)) for i, _, html in pages], key=str)


def test_chain_skips_records_inside_payloads():
    starts, ends = np.array([0, 40, 100, 130]), np.array([100, 70, 200, -1])
    assert warc.reachable_records(starts, ends).tolist() == [True, False, True, False]


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    v[700:1000] = v[700]  # a vector with very many copies
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] + [1.0] * 11)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in vectors.nearest_vectors(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 1500, 50):
        scores = np.round(v @ v[q], 9)
        scores[q] = -np.inf
        best = np.argsort(-scores, kind="stable")[:10]
        hits += len(set(best.tolist()) & set(found[q]))
        assert len(found[q]) == 10 and q not in found[q]
    assert len(found) == 30 and hits >= 0.9 * 300
    assert vectors.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("n", [4000, 12_000])
def test_recall_holds_with_many_lists(spark, monkeypatch, n):
    """Evenly spread vectors, whose neighbours lie in more lists the larger the table is."""
    monkeypatch.setattr(vectors, "LIST_SIZE", 30)
    v = np.random.default_rng(6).normal(size=(n, 64))
    v /= np.linalg.norm(v, axis=1)[:, None]
    assert len(vectors.balanced_centroids(v, 30)) > 100
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id bigint, embedding array<double>")
    found = vectors.nearest_vectors(table, table.where("vec_id % 40 = 0")).collect()
    scores = v[::40] @ v.T
    scores[np.arange(n // 40), np.arange(0, n, 40)] = -np.inf
    best = {(40 * i, j) for i, row in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()) for j in row}
    assert len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.92 * len(best)
