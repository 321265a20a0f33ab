"""Quality rules for documents, learned from labelled examples as a readable list.

Every text gets a few statistics, worked out in its own row with SQL functions. Sequential
covering then learns an ordered list of rules that reject documents, each a conjunction of
thresholds such as ``symbols_per_word > 0.4 and n_words > 60``: a rule grows condition by
condition while that makes it purer, is cut back on examples it has not seen, and takes the
examples it covers away before the next one grows. The list becomes one Spark expression, so
applying it costs a few comparisons a row.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that ends a word: tab to carriage return, and the space.
SPACE = r"[\x09-\x0D\x20]+"
WINDOW_WORDS = 3


def _ratio(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda counts: counts[part] / F.greatest(counts[whole], F.lit(1))


# What rules may ask about, each from the counts of ``text_statistics``.
STATISTICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda counts: counts["n_words"].cast("double"),
    "chars_per_word": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "marks_per_word": _ratio("n_marks", "n_words"),
    "capitals_per_char": _ratio("n_capitals", "word_chars"),
    "digits_per_char": _ratio("n_digits", "word_chars"),
    "repeated_lines": _ratio("n_dup_lines", "n_lines"),
    "repeated_words": _ratio("n_repeat_words", "n_words"),
}


def _count_of(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(characters)).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in ``words``.

    Windows are told apart by 64-bit hashes; in a text of a million words, two different
    ones share a hash with a probability of one in 30 million.
    """
    last = F.size(words) - WINDOW_WORDS
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))

    def count(hashes: Column) -> Column:
        # Most texts repeat nothing, which takes no sorting to see.
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        found = F.flatten(F.transform(F.array(ordered), repeats))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.aggregate(found, start, cover, lambda s: s["n"]))

    def repeats(ordered: Column) -> Column:
        """Starts of windows whose neighbour in the order has the same hash."""
        same = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"]) | (x["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def cover(state: Column, at: Column) -> Column:
        end = at + WINDOW_WORDS
        return F.struct((state["n"] + end - F.greatest(at, state["end"])).alias("n"), end.alias("end"))

    # A lambda's argument is worked out once, however often the body reads it.
    return F.when(last < 1, 0).otherwise(F.transform(F.array(hashes), count)[0]).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``statistics`` of counts about ``text``.

    Words are runs of characters other than white space. ``n_words``, ``word_chars`` (their
    characters), ``n_symbols`` (of ``#*$%&|<>``), ``n_marks`` (of ``.!?``), ``n_capitals``,
    ``n_digits``, ``n_lines`` (with a word), ``n_dup_lines`` (of these, equal to an earlier
    one) and ``n_repeat_words`` (in three-word windows found twice or more). Null and empty
    texts count 0 throughout. Each row is worked out by itself, so repeated rows and ids
    don't matter; an input column named ``statistics`` is replaced.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "statistics"]
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))
    row = docs.select(F.struct(*rest).alias("row"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    n_lines = F.size("lines").cast("long")
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), "[#*$%&|<>]").alias("n_symbols"),
        _count_of(F.col("text"), "[.!?]").alias("n_marks"),
        _count_of(F.col("text"), r"\p{Lu}").alias("n_capitals"),
        _count_of(F.col("text"), "[0-9]").alias("n_digits"),
        n_lines.alias("n_lines"),
        (n_lines - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    return row.select("row.*", counts.alias("statistics"))


@dataclass(frozen=True)
class Condition:
    """``statistic > threshold`` where ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.statistic] > self.threshold) == self.above

    def sql(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class QualityRules:
    """An ordered list of rules; the first that holds rejects the document."""

    rules: tuple[Rule, ...]

    def first_rule(self, statistics: Column) -> Column:
        """Number of the first rule that holds, from 1; null if none does."""
        number = F.lit(None).cast("int")
        values = {name: value(statistics) for name, value in STATISTICS.items()}
        for i, rule in reversed(list(enumerate(self.rules, 1))):
            holds = [values[c.statistic] > c.threshold if c.above else values[c.statistic] <= c.threshold for c in rule]
            number = F.when(reduce(Column.__and__, holds), i).otherwise(number)
        return number

    def __str__(self) -> str:
        return "\n".join(f"reject if {' and '.join(c.sql() for c in rule)}" for rule in self.rules) or "keep all"


Example = tuple[dict[str, float], bool]


def _cuts(examples: list[Example], statistic: str, parts: int) -> list[float]:
    """Thresholds between neighbouring values, about ``parts`` of them."""
    values = sorted({row[statistic] for row, _ in examples})
    step = max(1, len(values) // parts)
    return [(a + b) / 2 for a, b in zip(values, values[1:])][::step]


def _grow(examples: list[Example], cuts: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition with the best information gain until no kept example is covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        bad, good = sum(y for _, y in examples), sum(not y for _, y in examples)
        if not bad or not good:
            break
        best = (1e-9, None)
        for statistic, thresholds in cuts.items():
            # How many of each kind lie between neighbouring thresholds.
            bins = [[0, 0] for _ in range(len(thresholds) + 1)]
            for row, y in examples:
                bins[bisect_left(thresholds, row[statistic])][y] += 1
            below_good = below_bad = 0
            for threshold, (n_good, n_bad) in zip(thresholds, bins):
                below_good, below_bad = below_good + n_good, below_bad + n_bad
                for above, p, n in ((False, below_bad, below_good), (True, bad - below_bad, good - below_good)):
                    if p:
                        gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))
                        if gain > best[0]:
                            best = (gain, Condition(statistic, above, threshold))
        if best[1] is None:
            break
        rule += (best[1],)
        examples = [e for e in examples if best[1].holds(e[0])]
    return rule


def _covered(rule: Rule, examples: list[Example]) -> tuple[int, int]:
    """How many rejected and kept examples a rule covers."""
    hits = [y for row, y in examples if all(c.holds(row) for c in rule)]
    return sum(hits), len(hits) - sum(hits)


def learn_rules(examples: list[Example], min_precision: float = 0.9, max_rules: int = 12, max_conditions: int = 4, cuts: int = 64) -> QualityRules:
    """Sequential covering over (statistics, is to be rejected).

    Two thirds of the examples grow each rule and the rest prune it. The list ends with the
    first rule that is right in less than ``min_precision`` of the pruning examples.
    """
    growing = [e for i, e in enumerate(examples) if i % 3 != 2]
    pruning = [e for i, e in enumerate(examples) if i % 3 == 2]
    thresholds = {name: _cuts(growing, name, cuts) for name in STATISTICS}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _grow(growing, thresholds, max_conditions)
        if not rule:
            break

        def worth(n: int) -> tuple[float, int]:
            p, q = _covered(rule[:n], pruning)
            return ((p - q) / (p + q) if p + q else -1.0, -n)

        rule = rule[: max(range(1, len(rule) + 1), key=worth)]
        p, q = _covered(rule, pruning)
        if not p or p < min_precision * (p + q):
            break
        rules.append(rule)
        growing, pruning = ([e for e in part if not all(c.holds(e[0]) for c in rule)] for part in (growing, pruning))
    return QualityRules(tuple(rules))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, rows_per_class: int = 5000) -> QualityRules:
    """Learn from documents that ``labels`` (doc_id, quality 0 or 1) marks as good or bad.

    At most ``rows_per_class`` documents of each class are looked at, those with the least
    hash of their id. Labels that are null or belong to no document are passed over; if one
    class is missing, the list is empty and keeps every document.
    """
    marked = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("_quality")).distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    sample = reduce(DataFrame.unionAll, [marked.where(F.col("_quality") == q).orderBy(*order).limit(rows_per_class) for q in (0, 1)])
    # The sample is bounded, so it can go to every task.
    known = text_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    values = [value(F.col("statistics")).alias(name) for name, value in STATISTICS.items()]
    rows = sorted(known.select(order[0].alias("order"), "_quality", *values).collect())
    if len({r["_quality"] for r in rows}) < 2:
        return QualityRules(())
    return learn_rules([({name: r[name] for name in STATISTICS}, r["_quality"] == 0) for r in rows])


def judge_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """``docs`` with ``statistics`` and ``rejected_by``, the number of the first rule that
    rejects the document, null where it stays. Input columns of these names are replaced."""
    return text_statistics(docs.drop("rejected_by")).withColumn("rejected_by", rules.first_rule(F.col("statistics")))
