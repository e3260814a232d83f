"""Text quality by a learned decision list over text statistics, as Spark expressions only.

Sequential covering learns the list from labelled statistics: a conjunction of
thresholds is grown on one part of the examples until it covers hardly a good
text, pruned on the other part, and kept if it stays precise there; the examples
it covers are then set aside and the next one is learned. The list becomes one
``CASE WHEN`` that runs inside the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.expressions import let

#: Words in a window, fewest words of a text, and most words in repeated windows (per cent).
WINDOW, LEAST_WORDS, MOST_REPEATED = 8, 20, 30
#: Labelled texts to learn from, at most.
EXAMPLES = 20_000
#: A rule must cover this many bad texts and be this precise on both parts; a list has so many rules at most.
LEAST_COVER, LEAST_PRECISION, MOST_RULES, MOST_CONDITIONS = 4, 0.95, 12, 3
#: Statistics that rules may use.
FEATURES = ("symbol_share", "repeated_share", "repeated_lines", "word_length")


def _neighbours(codes: Column, distance: int) -> Column:
    """Hash each element together with the one ``distance`` places on."""
    return F.zip_with(codes, F.slice(codes, distance + 1, F.greatest(F.size(codes) - distance, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _repeated_words(fours: Column) -> Column:
    """Words in windows that occur twice or more, from the hashes of each place's next four words.

    Two equal windows share five runs of four words, so texts with fewer
    repeated runs are done.
    """

    def covered(ordered: Column) -> Column:
        same = lambda k, other: F.coalesce(F.get(ordered, k)["hash"] == F.get(ordered, other)["hash"], F.lit(False))
        repeated = F.filter(ordered, lambda window, k: same(k, k - 1) | same(k, k + 1))
        starts = F.array_sort(F.transform(repeated, lambda window: window["place"]))
        add = lambda done, start: F.struct(
            (done["words"] + start + WINDOW - F.greatest(start, done["end"])).alias("words"), (start + WINDOW).alias("end"))
        return F.aggregate(starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), add, lambda done: done["words"])

    windows = F.slice(_neighbours(fours, 4), 1, F.greatest(F.size(fours) - 4, F.lit(0)))
    placed = F.transform(windows, lambda code, k: F.struct(code.alias("hash"), k.alias("place")))
    return F.when(F.size(fours) - F.size(F.array_distinct(fours)) < 5, 0).otherwise(let(F.sort_array(placed), covered))


def text_statistics(text: Column) -> Column:
    """Struct of counts of a text; null texts are empty."""
    lines = lambda t: F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    fours = lambda words: let(_neighbours(words, 1), lambda pairs: F.slice(
        _neighbours(pairs, 2), 1, F.greatest(F.size(pairs) - 3, F.lit(0))))

    def counted(words: Column, t: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.size(F.split(t, "[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
            let(lines(t), lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            let(fours(words), _repeated_words).cast("long").alias("n_repeat_words"))

    return let(F.coalesce(text, F.lit("")), lambda t: let(
        F.array_remove(F.split(t, r"[\x20\x09-\x0D]+"), ""), lambda words: counted(words, t)))


def features(counts: Column) -> dict[str, Column]:
    """Statistics that do not depend on a text's length."""
    characters, words = F.greatest(counts["word_chars"], F.lit(1)), F.greatest(counts["n_words"], F.lit(1))
    return dict(zip(FEATURES, (counts["n_symbols"] / characters, counts["n_repeat_words"] / words,
                               counts["n_dup_lines"].cast("double"), counts["word_chars"] / words)))


def base_failed(counts: Column) -> Column:
    """Too short, or mostly repetition."""
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, FEATURES.index(self.feature)]
        return column >= self.threshold if self.above else column < self.threshold

    def column(self, named: dict[str, Column]) -> Column:
        return named[self.feature] >= self.threshold if self.above else named[self.feature] < self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(values), dtype=bool), *(c.holds(values) for c in rule)])


def _grow(values: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until no good text is covered."""
    rule: Rule = ()
    covered = np.ones(len(bad), dtype=bool)
    while covered.any() and not bad[covered].all() and len(rule) < MOST_CONDITIONS:
        hits, all_ = bad[covered].sum(), covered.sum()
        best, gain = None, 1e-9
        for k, feature in enumerate(FEATURES):
            for threshold in np.unique(np.quantile(values[covered, k], np.linspace(0.02, 0.98, 49))):
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    now = covered & condition.holds(values)
                    p, n = bad[now].sum(), now.sum()
                    if p and (new := p * (np.log2(p / n) - np.log2(hits / all_))) > gain:
                        best, gain = condition, new
        if best is None:
            break
        rule, covered = (*rule, best), covered & best.holds(values)
    return rule


def _prune(rule: Rule, values: np.ndarray, bad: np.ndarray) -> Rule:
    """Drop last conditions where that improves (bad - good) / covered."""
    def worth(candidate: Rule) -> float:
        covered = _covers(candidate, values)
        return (2 * bad[covered].sum() - covered.sum()) / max(1, covered.sum())
    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(values: np.ndarray, bad: np.ndarray, seed: int = 3) -> list[Rule]:
    """Ordered rules for bad texts from rows of :data:`FEATURES` and their labels."""
    rules: list[Rule] = []
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < MOST_RULES and bad[left & growing].any():
        rule = _grow(values[left & growing], bad[left & growing])
        rule = _prune(rule, values[left & ~growing], bad[left & ~growing])
        covered = _covers(rule, values) & left
        if not rule or bad[covered].sum() < LEAST_COVER or any(
                bad[covered & part].mean() < LEAST_PRECISION for part in (growing, ~growing) if (covered & part).any()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def rejected(rules: list[Rule], counts: Column) -> Column:
    """Number of the first rule that a text meets, as one ``CASE WHEN``; null if none."""
    named, chosen = features(counts), F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules))):
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column(named)
        chosen = F.when(meets, k).otherwise(chosen)
    return chosen


def rules_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", most: int = EXAMPLES) -> list[Rule]:
    """Learn from up to ``most`` labelled texts, those first in a fixed random order of ids.

    Texts that fail the base limits are left to them. Only statistics reach the
    driver. No labelled texts: no rules.
    """
    sample = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(most))
    counts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
              .select("label", text_statistics(F.col("text")).alias("counts")))
    rows = counts.where(~base_failed(F.col("counts"))).select("label", *(
        value.alias(name) for name, value in features(F.col("counts")).items())).collect()
    rows = sorted(tuple(row) for row in rows)
    values = np.array([row[1:] for row in rows], dtype=float).reshape(len(rows), len(FEATURES))
    return learn_rules(values, np.array([row[0] == 0 for row in rows], dtype=bool))


def judge_texts(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, counts, base_failed, rule) per row; ``rule`` is null for texts that no rule rejects."""
    counted = docs.select(F.col(id_col).alias("id"), text_statistics(F.col(text_col)).alias("counts"))
    return counted.select("id", "counts", base_failed(F.col("counts")).alias("base_failed"), rejected(rules, F.col("counts")).alias("rule"))


def document_rules(spark, folder: str) -> DataFrame:
    """Statistics and verdict for every document of ``folder``, with rules learned from its labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_texts(docs, rules_from_labels(docs, labels))
    return judged.select(F.col("id").alias("doc_id"), *(f"counts.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))
