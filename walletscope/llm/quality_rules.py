"""Reject poor documents by a learned decision list over text statistics.

The list is learned by sequential covering. A rule is a conjunction of
thresholds such as ``symbols_per_word > 0.8 and words > 40`` that marks poor
documents:

* grow: starting from no condition, add the threshold with the highest
  information gain on the growing rows, until the rule covers no good document
  or nothing is gained;
* prune: drop final conditions while that improves the rule on the pruning rows;
* cover: remove what the rule matches, and learn the next one on the rest. The
  list ends when a new rule isn't right on most of the pruning rows it matches.

All labelled rows count. They are first summed up as counts by threshold
interval, and each step is one aggregation over these sums that returns a number
per statistic and threshold. The list is emitted as one chained Spark
conditional expression, so applying it is part of the scan.

Null texts count as empty. Documents under ``MIN_WORDS`` words, or with more than
half of their words in repeated 3-word windows, fail the base rule before the
list is asked. Without labels of both kinds the list is empty and the base rule
alone decides. Labels that contradict each other for one doc_id are left out.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.llm.text_statistics import COUNTS, text_counts
from walletscope.session import materialize

MIN_WORDS = 50
CUTS = 24  # thresholds tried for each statistic, halfway between even quantiles of its values above 0
MAX_RULES = 12
MAX_CONDITIONS = 4
LEAST_ROWS = 5  # poor growing rows that a rule has to match

# Condition: (statistic, index of the threshold, whether values above it match).
Condition = tuple[str, int, bool]


def ratios() -> dict[str, Column]:
    """The statistics that rules may use, on a row of text counts."""
    n_words = F.greatest("n_words", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / n_words,
        "symbols_per_word": F.col("n_symbols") / n_words,
        "repeated_lines_per_word": F.col("n_dup_lines") / n_words,
        "repeated_share": F.col("n_repeat_words") / n_words,
        "capitals_per_word": F.col("n_upper") / n_words,
        "marks_per_word": F.col("n_marks") / n_words,
        "doubled_share": F.col("n_single") / n_words,
    }


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def matches(rule: list[Condition]) -> Column:
    """Rows of interval counts that meet every condition."""
    return reduce(and_, [(F.col(name) > cut) if above else (F.col(name) <= cut)
                         for name, cut, above in rule], F.lit(True))


def summed_labels(counts: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[str, list[float]]]:
    """Labelled rows summed by threshold interval, and the thresholds.

    Columns: each statistic's number of thresholds below the value, ``growing``,
    and the counts ``good`` and ``poor``.
    """
    agreed = (labels.where("quality is not null").groupBy(F.col("doc_id").alias("labelled_id"))
              .agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high"))
    rows = (counts.where(~base_failed()).join(agreed, F.col("doc_id") == F.col("labelled_id"))
            .select(*(c.alias(n) for n, c in ratios().items()), F.col("low").alias("quality"),
                    (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("growing")))
    quantiles = [i / CUTS for i in range(CUTS + 1)]
    found = rows.agg(*(F.percentile_approx(F.when(F.col(n) > 0, F.col(n)), quantiles).alias(n)
                       for n in ratios())).first()
    values = {n: sorted({0.0, *(found[n] or [])}) for n in ratios()}
    cuts = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in values.items()}
    below = {n: sum(((F.col(n) > c).cast("int") for c in cuts[n]), F.lit(0)) for n in cuts}
    summed = rows.select(*(c.alias(n) for n, c in below.items()), "growing", "quality").groupBy(
        *cuts, "growing").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("poor"))
    return materialize(summed.coalesce(8)), cuts


def gain(poor: int, good: int, before: float) -> float:
    """Information gained on the poor rows that stay matched."""
    return poor * (math.log2(poor / (poor + good)) - before) if poor else 0.0


def grown_rule(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Condition]:
    rule: list[Condition] = []
    intervals = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("interval"))
                                    for n in cuts))).alias("at")
    while len(rule) < MAX_CONDITIONS:
        matched = rows.where(matches(rule)).select("good", "poor", intervals)
        # One row for each statistic and interval.
        table = matched.groupBy("at.name", "at.interval").agg(
            F.sum("good").alias("good"), F.sum("poor").alias("poor")).collect()
        good, poor = (sum(r[c] for r in table if r["name"] == next(iter(cuts))) for c in ("good", "poor"))
        if not good or poor < LEAST_ROWS:
            break
        before, tried = math.log2(poor / (poor + good)), []
        for name in cuts:
            for cut in range(len(cuts[name])):
                above = [r for r in table if r["name"] == name and r["interval"] > cut]
                p, g = sum(r["poor"] for r in above), sum(r["good"] for r in above)
                tried += [(gain(p, g, before), name, cut, True),
                          (gain(poor - p, good - g, before), name, cut, False)]
        best = max(tried)
        if best[0] <= 1e-9:
            break
        rule.append(best[1:])
    return rule


def pruned_rule(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The best beginning of ``rule`` on the pruning rows; none if it isn't mostly right."""
    sums = rows.agg(*(F.sum(F.when(matches(rule[:n]), F.col(c))).alias(f"{c}{n}")
                      for n in range(1, len(rule) + 1) for c in ("good", "poor"))).first()
    scored = []
    for n in range(1, len(rule) + 1):
        poor, good = sums[f"poor{n}"] or 0, sums[f"good{n}"] or 0
        if poor > good:
            scored.append(((poor - good) / (poor + good), poor, n))
    return rule[:max(scored)[2]] if scored else []


def learned_rules(counts: DataFrame, labels: DataFrame) -> list[list[tuple[str, float, bool]]]:
    """The decision list: rules of (statistic, threshold, above), in order."""
    left, cuts = summed_labels(counts, labels)
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        rule = grown_rule(left.where("growing"), cuts)
        rule = pruned_rule(left.where("not growing"), rule) if rule else []
        if not rule:
            break
        rules.append(rule)
        left = left.where(~matches(rule))
    return [[(name, cuts[name][cut], above) for name, cut, above in rule] for rule in rules]


def matched_rule(rules: list[list[tuple[str, float, bool]]]) -> Column:
    """The text of the first rule that a row of text counts meets, else null."""
    value, chain = ratios(), F.when(F.lit(False), "")
    for rule in rules:
        met = [value[n] > cut if above else value[n] <= cut for n, cut, above in rule]
        said = " and ".join(f"{n} {'>' if above else '<='} {cut:g}" for n, cut, above in rule)
        chain = chain.when(reduce(and_, met), said)
    return chain


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the text counts, base_failed, kept and ``rule`` (why the list rejects)."""
    counts = materialize(text_counts(documents))
    rules = learned_rules(counts, labels)
    return (counts.withColumns({"base_failed": base_failed(), "rule": matched_rule(rules)})
            .select("doc_id", *COUNTS, "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))
