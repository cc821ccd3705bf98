"""Text scores against a plain implementation of the same model, and its probabilities as a whole."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgraph.llm import ppm

TRAIN = ["the cat sat on the mat", "The cat  ate\tthe rat", "a b c d", None, "", "ñandú über 東京 " * 3, "the cat sat on the mat"]
OTHER = ["the cat sat", "zebra \x00 quiz", None, "THE MAT ate ñ", "x" * 4000, "\x1c odd \x85 blanks"]


def plain_stream(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", folded)


class PlainModel:
    """Prediction by partial matching over dictionaries, with the escape counts of the model under test."""

    def __init__(self, texts, met):
        self.follow, self.met = defaultdict(Counter), met
        for t in texts:
            data = b"\n" * ppm.ORDER + " ".join(plain_stream(t)).encode() + b"\n"
            for i in range(ppm.ORDER, len(data)):
                for o in range(ppm.ORDER + 1):
                    self.follow[data[i - o : i]][data[i]] += 1

    def probability(self, context, byte):
        p, known = 1.0, set()
        for o in range(ppm.ORDER, -1, -1):
            seen = self.follow.get(context[len(context) - o :], {})
            left = {b: n for b, n in seen.items() if b not in known}
            known |= set(seen)
            if left:
                n, kinds = sum(left.values()), len(left)
                seen, new = self.met[o, int(math.log2(n + 1)), int(math.log2(kinds + 1))]
                escape = (new + ppm.PRIOR * kinds / (n + kinds)) / (seen + ppm.PRIOR)
                if byte in left:
                    return p * (1 - escape) * left[byte] / n
                p *= escape
        return p / (256 - len(known))

    def score(self, text):
        data = b"\n" * ppm.ORDER + " ".join(plain_stream(text)).encode() + b"\n"
        return sum(math.log10(self.probability(data[i - ppm.ORDER : i], data[i])) for i in range(ppm.ORDER, len(data)))


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, t, True, 1) for i, t in enumerate(TRAIN)] + [(100 + i, t, False, 1) for i, t in enumerate(OTHER)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, train boolean, n int").repartition(3)
    kept, count = {}, ppm.escape_counts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ppm, "escape_counts", lambda paths: kept.setdefault("met", count(paths)))
        found = {r["doc_id"]: r for r in ppm.text_scores(docs, F.col("train")).collect()}
    return found, kept["met"]


def test_scores_equal_a_plain_model(scored):
    found, met = scored
    model, counts = PlainModel(TRAIN, met), Counter()
    for t in TRAIN:
        counts.update([*plain_stream(t), "\n"])
    for i, t in [*enumerate(TRAIN), *enumerate(OTHER, 100)]:
        tokens, row = [*plain_stream(t), "\n"], found[i]
        assert row["score"] == pytest.approx(model.score(t), rel=1e-6)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), counts.total())
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in tokens))
    assert len(found) == len(TRAIN) + len(OTHER)


def test_probabilities_of_all_bytes_add_up_to_one(scored):
    model = PlainModel(TRAIN, scored[1])
    for context in (b"\n\n\n\n\n", b" the ", b"qqqqq", b"at th"):
        assert sum(model.probability(context, b) for b in range(256)) == pytest.approx(1)


def test_escapes_are_counted_by_leaving_one_out(scored):
    met = scored[1]
    windows = Counter()
    for t in TRAIN:
        found, _ = ppm.byte_windows([" ".join(plain_stream(t)).encode()])
        windows.update(found.tolist())
    contexts = Counter()
    for w, n in windows.items():
        contexts[w >> 8] += n
    again = [(w, n) for w, n in windows.items() if contexts[w >> 8] > 1]
    assert met[ppm.ORDER].sum((0, 1)).tolist() == [sum(n for _, n in again), sum(n == 1 for _, n in again)]


def test_odd_tables(spark, odd_documents, no_documents):
    assert ppm.text_scores(odd_documents, F.col("doc_id") < 0).count() == 9
    assert ppm.text_scores(no_documents, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(None, None), (None, "ab")], "doc_id int, text string")
    scores = sorted(r["score"] for r in ppm.text_scores(alone, F.lit(False)).collect())
    assert np.allclose(scores, [-3 * math.log10(256), -math.log10(256)])
