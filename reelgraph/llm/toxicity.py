"""Toxicity scores from a weighted finite-state grammar over clauses.

A first transducer turns letters into symbols: word stems learned from labelled
texts become insults with a weight, short word lists give threats, targets,
negations and words of reported speech. A second one reads a clause's symbols
and moves between plain, negated and reported speech, which changes how much an
insult or threat counts. A threat may stand before or after its target. A document's clause totals give its score by a logistic
curve, also fitted on the labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.bpe import text_blocks

#: Most labelled documents that the lexicon and the curve are fitted on.
MOST_LABELLED = 20_000
#: Lengths of learned word stems, and how sure their link with toxic texts must be (in nats).
STEM_CHARS = range(4, 10)
LEAST_EVIDENCE = 12.0
#: Share of the texts with a stem that must be toxic, and of the toxic texts that must have it.
LEAST_RATE, LEAST_SHARE = 0.9, 0.01
MOST_STEMS = 20_000
COUNTED_STEMS = 300_000

#: Words of the grammar in English, German, French and Spanish.
THREATS = "kill hurt destroy punish umbringen töten verletzen tuer frapper détruire matar golpear destruir"
TARGETS = "you your he she they him her them du dich dir ihr euch ihn ihnen tu te toi vous ils lui leur eux tú ti usted ustedes ellos ellas"
NEGATIONS = "not never no isn't don't nicht nie kein keine pas jamais aucun nunca jamás ningún"
REPORTS = "said says wrote claimed called sagte schrieb behauptete dit écrit prétend dijo escribió afirma"

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

#: States of the clause transducer, and how it moves on a symbol.
PLAIN, AIMED, NEGATED, REPORTED = range(4)
MOVES = {
    (PLAIN, "target"): AIMED, (PLAIN, "negation"): NEGATED, (PLAIN, "report"): REPORTED,
    (AIMED, "negation"): NEGATED, (AIMED, "report"): REPORTED, (NEGATED, "report"): REPORTED,
}
#: What an insult or a threat counts in each state.
EMPHASIS = {PLAIN: 1.0, AIMED: 1.25, NEGATED: 0.6, REPORTED: 0.6}
THREAT_WEIGHT = {PLAIN: 0.0, AIMED: 1.0, NEGATED: 0.0, REPORTED: 0.0}

_GRAMMAR = {w: s for s, ws in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in ws.split()}


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems (a whole word ends with a space) with their weights, and the curve's coefficients."""

    stems: dict[str, float]
    curve: tuple[float, ...] = (-4.0, 2.0, 1.0)


class ClauseGrammar:
    """The composed transducers of a lexicon; gives a text's insult and threat totals."""

    def __init__(self, stems: dict[str, float]):
        self.stems, self.longest = stems, max(map(len, stems), default=0)
        self.automaton = ahocorasick.Automaton()
        for stem in [*stems, *[w + " " for w in THREATS.split()]]:
            self.automaton.add_word(stem.strip(), len(stem.strip()))
        self.automaton.make_automaton()

    def weight(self, word: str) -> float:
        """Of the longest learned stem that begins the word."""
        whole = self.stems.get(word + " ")
        if whole is not None:
            return whole
        return next((self.stems[word[:n]] for n in range(min(len(word), self.longest), 0, -1) if word[:n] in self.stems), 0.0)

    def clause(self, clause: str) -> tuple[float, float]:
        # Threats of plain speech wait for a target.
        state, insult, threat, waiting = PLAIN, 0.0, 0.0, 0
        for word in WORD.findall(clause):
            symbol = _GRAMMAR.get(word)
            if symbol == "threat":
                threat += THREAT_WEIGHT[state]
                waiting += state == PLAIN
            elif symbol:
                state = MOVES.get((state, symbol), state)
                if state == AIMED:
                    threat, waiting = threat + waiting * THREAT_WEIGHT[AIMED], 0
            if symbol in (None, "threat"):
                insult += self.weight(word) * EMPHASIS[state]
        return max(insult, 0.0), threat

    def totals(self, text: str) -> tuple[float, float]:
        """Clauses without a hit of the automaton count nothing and are not read."""
        text, done, insult, threat = text.lower(), 0, 0.0, 0.0
        for end, size in self.automaton.iter(text) if len(self.automaton) else ():
            start = end + 1 - size
            if start < done or (start and text[start - 1].isalpha()):
                continue
            # Back to the end of the last clause read, at most.
            begin = max(done, *(text.rfind(c, done, start) + 1 for c in ".!?;:\n"))
            stop = CLAUSE_END.search(text, end)
            done = stop.start() if stop else len(text)
            a, b = self.clause(text[begin:done])
            insult, threat = insult + a, threat + b
        return insult, threat


def _score(curve: tuple[float, ...], totals: np.ndarray) -> np.ndarray:
    z = curve[0] + np.log1p(totals) @ np.array(curve[1:])
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        stems = list(seen)
        return pa.record_batch([pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()), pa.array([seen[s] for s in stems], pa.int64())], ["stem", "toxic", "seen"])

    seen, toxic = Counter(), Counter()
    for block, texts in text_blocks(batches):
        for text, label in zip(texts, block.column("toxic").to_pylist()):
            words = set(WORD.findall(text.lower()))
            stems = {w[:n] for w in words for n in STEM_CHARS if len(w) >= n} | {w + " " for w in words if len(w) > 2}
            seen.update(stems)
            if label:
                toxic.update(stems)
            if len(seen) > COUNTED_STEMS:
                yield rows()
                seen, toxic = Counter(), Counter()
    yield rows()


def fit_toxicity(labelled: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn stems and curve from ``doc_id, text, toxic`` rows.

    At most about ``most`` rows are used, drawn by a hash of their id; equal texts
    count once, or the words of a text with many copies would stand out. Without
    labels of both kinds the lexicon is empty and every text scores low.
    """
    labelled = labelled.where("toxic is not null and text is not null").select("doc_id", "text", "toxic")
    share = min(1.0, most / max(labelled.count(), 1))
    rows = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates(["text"]).persist()
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("toxic").cast("bigint")).alias("toxic")).first()
    n, bad = counts["n"], counts["toxic"] or 0
    if not 0 < bad < n:
        return ToxicityModel({})
    base = bad / n
    rate = F.col("toxic") / F.col("seen")
    # How surprising so many toxic texts among those with the stem would be by chance.
    other = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - base))).otherwise(0.0)
    evidence = F.col("seen") * (rate * F.log(rate / base) + other)
    stems = (
        rows.select("text", "toxic").mapInArrow(_count_stems, "stem string, toxic bigint, seen bigint")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .where((F.col("toxic") > 0) & (rate > base)).where((evidence >= LEAST_EVIDENCE) & (rate >= LEAST_RATE) & (F.col("toxic") >= LEAST_SHARE * bad))
        .orderBy(evidence.desc(), "stem").limit(MOST_STEMS).collect()
    )
    odds = lambda t, s: math.log((t + 0.5) / (s - t + 0.5) * (n - bad) / bad)
    weights = {r["stem"]: odds(r["toxic"], r["seen"]) for r in stems}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar(weights)
        for block, texts in text_blocks(batches):
            found = np.array([grammar.totals(t) for t in texts]).reshape(-1, 2)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1]), block.column("toxic").cast(pa.float64())], ["a", "b", "y"])

    fitted = np.array(rows.select("text", "toxic").mapInArrow(features, "a double, b double, y double").collect())
    rows.unpersist()
    return ToxicityModel(weights, _fit_curve(fitted[:, :2], fitted[:, 2]))


def _fit_curve(totals: np.ndarray, y: np.ndarray, penalty: float = 0.5) -> tuple[float, ...]:
    """Ridge-penalised logistic regression on the logarithms of the totals, by Newton steps."""
    x = np.hstack([np.ones((len(y), 1)), np.log1p(totals)])
    ridge, w = np.diag([1e-3, penalty, penalty]), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, from 0 to 1.

    Only the text counts; null and empty texts get the score of a text without
    insults. Repeated rows are scored alike.
    """
    stems, curve = model.stems, model.curve

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar(stems)
        for block, texts in text_blocks(batches):
            totals = np.array([grammar.totals(t) for t in texts]).reshape(-1, 2)
            yield pa.record_batch([block.column("doc_id"), pa.array(_score(curve, totals))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
