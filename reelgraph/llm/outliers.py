"""Quality rules: multivariate outliers among documents of one language and source.

Each text becomes a vector of transformed statistics. For every (language,
source) group the minimum-covariance-determinant estimate finds the centre and
scatter of its most regular rows: starting from medians, it repeatedly keeps the
rows nearest to the centre and estimates both anew from these. A document whose
Mahalanobis distance from its group's centre is too large is rejected. All of it
is DataFrame expressions; the per-group estimates are rows of a table, never a
loop over groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.staging import stage_table

BLANKS = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Share of a group's rows that the estimate rests on.
CORE_SHARE = 0.75
ROUNDS = 6
#: Spread below which a statistic counts as constant in a group.
LEAST_SPREAD = {"word_length": 0.05, "symbols": 0.05, "repeated_lines": 0.15, "capitals": 0.08, "digits": 0.08, "vocabulary": 0.04}
STATISTICS = list(LEAST_SPREAD)
#: Squared distance beyond which a document is an outlier.
CUTOFF = 36.0
#: Groups with fewer rows use the estimate of all rows of their language.
LEAST_GROUP = 50


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of every whole text (null: all 0).

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word, equal to an earlier line), ``n_repeat_words`` (words inside windows of
    eight words that occur twice or more in the text), ``base_failed`` (too few
    words or too many repeated) and the transformed ``STATISTICS``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda pattern: F.length("_solid") - F.length(F.regexp_replace("_solid", pattern, ""))
    # A window's hash joins those of its halves. Each step is a column of its own, so
    # that the next one looks the hashes up instead of computing them for every word.
    joined = lambda column, step: F.transform(column, lambda x, i: F.xxhash64(x, F.get(F.col(column), i + step)))
    d = docs.withColumns({
        "_words": F.array_remove(F.split(text, BLANKS), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")),
    })
    d = d.withColumns({"_solid": F.array_join("_words", ""), "_two": joined("_words", 1)}).withColumn("_four", joined("_two", 2))
    d = d.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length("_solid").cast("bigint"),
        "n_symbols": without(SYMBOLS).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_capitals": without(r"\p{Lu}+"),
        "_digits": without("[0-9]+"),
        "_windows": F.when(
            F.size("_words") > WINDOW_WORDS, F.slice(joined("_four", 4), F.lit(1), F.size("_words") - (WINDOW_WORDS - 1))
        ),
    })
    d = d.withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows"))
    d = d.withColumn("n_repeat_words", F.when(F.col("_repeats"), _covered_words(F.col("_windows"))).otherwise(F.lit(0)).cast("bigint"))
    chars, n = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    return d.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "word_length": F.log(chars / n),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1))),
        "capitals": F.sqrt(F.col("_capitals") / chars),
        "digits": F.sqrt(F.col("_digits") / chars),
        "vocabulary": F.log(1.0 + F.size(F.array_distinct("_words"))) / F.log(1.0 + n),
    }).drop("_words", "_lines", "_solid", "_two", "_four", "_capitals", "_digits", "_windows", "_repeats")


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once.

    The windows are sorted by hash, so equal ones are neighbours; the sorted
    starts of these then say how many new words each covers.
    """
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.filter(
        F.transform(
            F.arrays_zip(ordered.alias("x"), F.slice(ordered, 2, F.size(ordered)).alias("y"), F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ordered).alias("z")),
            lambda t: F.when((t["x"]["h"] == t["y"]["h"]) | (t["x"]["h"] == t["z"]["h"]), t["x"]["i"]),
        ),
        lambda i: i.isNotNull(),
    )
    starts = F.array_sort(twice)
    step = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    return F.aggregate(step, F.lit(0), lambda total, x: total + x)


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance by forward substitution in the group's Cholesky factor."""
    solved: list[Column] = []
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mean_{a}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"root_{i}_{j}") * y
        solved.append(rest / F.col(f"root_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _estimate(rows: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Size, mean and Cholesky factor of the covariance matrix of each group."""
    moments = [F.avg(a).alias(f"mean_{a}") for a in names]
    moments += [F.covar_pop(a, b).alias(f"cov_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])]
    out = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *moments)
    for i, a in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
            if i == j:
                root = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[a] ** 2)
            else:
                root = rest / F.col(f"root_{j}_{j}")
            out = out.withColumn(f"root_{i}_{j}", root)
    return out.drop(*[f"cov_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def robust_estimates(rows: DataFrame, key: str, names: list[str] = STATISTICS, rounds: int = ROUNDS) -> DataFrame:
    """The minimum-covariance-determinant estimate of each group of ``rows``."""
    start = rows.groupBy(key).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"mean_{a}") for a in names])
    for i, a in enumerate(names):
        for j in range(i + 1):
            start = start.withColumn(f"root_{i}_{j}", F.lit(LEAST_SPREAD[a] if i == j else 0.0))
    found = stage_table(start, "scatter")
    for _ in range(rounds):
        near = rows.join(found, key).select(key, *names, _distance(names).alias("d"))
        reach = near.groupBy(key).agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("reach"))
        # A written table is known to be small, so a large group's rows need not move to meet it.
        core = near.join(stage_table(reach, "reach"), key).where("d <= reach")
        found = stage_table(_estimate(core, key, names), "scatter")
    return found


def quality_verdicts(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Text statistics and verdict of every row of ``docs``.

    Returns ``doc_id``, the counts of ``text_statistics``, ``distance`` and ``kept``.
    A document that fails the base rule is not kept; any other is kept unless
    its statistics lie beyond ``cutoff`` from the robust centre of its language
    and source. A null language or source is a group of its own. Repeated rows
    are judged alike; an empty table gives no rows.
    """
    grouped = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("_lang"), F.coalesce("source", F.lit("")).alias("_source"))
    counted = stage_table(text_statistics(grouped).drop("text"), "text-statistics")
    # Each row counts in its own group and in that of its whole language, which has no source.
    both = F.explode(F.array(F.col("_source"), F.lit(None).cast("string"))).alias("_of")
    rows = counted.where("not base_failed").select("_lang", both, *STATISTICS).select(
        F.struct("_lang", "_of").alias("_group"), *STATISTICS
    )
    found = robust_estimates(rows, "_group")
    estimate = [c for c in found.columns if c not in ("_group", "n")]
    named = found.select(F.col("_group._lang").alias("_lang"), F.col("_group._of").alias("_source"), "n", F.struct(*estimate).alias("_used"))
    own = named.where(F.col("_source").isNotNull() & (F.col("n") >= LEAST_GROUP * CORE_SHARE)).select("_lang", "_source", F.col("_used").alias("_own"))
    whole = named.where(F.col("_source").isNull()).select("_lang", F.col("_used").alias("_whole"))
    judged = counted.join(whole, "_lang", "left").join(own, ["_lang", "_source"], "left")
    judged = judged.withColumn("_used", F.coalesce("_own", "_whole"))
    judged = judged.select("doc_id", *_COUNTS, "base_failed", *STATISTICS, *[F.col("_used")[c].alias(c) for c in estimate])
    distance = F.coalesce(_distance(STATISTICS), F.lit(0.0))
    return judged.withColumn("distance", distance).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= cutoff)
    ).select("doc_id", *_COUNTS, "base_failed", "distance", "kept")


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
