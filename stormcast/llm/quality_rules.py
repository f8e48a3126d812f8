"""Quality filter learned as an ordered list of threshold rules.

Sequential covering: a rule is grown one threshold at a time on labelled
documents' statistics until it covers (almost) only low-quality ones, pruned
on documents set aside, and the documents that it covers are removed before the
next rule is learned. The result is a decision list that a person can read,
evaluated as one chain of Spark conditional expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from stormcast.llm.arrays import let, words_of


def _repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a ``window``-word run found twice or more in the text."""
    def covered(places: Column) -> Column:
        # Places ascend; each covers ``window`` words, less what the next one covers too.
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                           lambda acc, at: F.struct((acc.n + F.least(at - acc.last, F.lit(window))).alias("n"),
                                                    at.alias("last")), lambda acc: acc.n)

    def repeats(runs: Column) -> Column:
        twice = F.filter(runs, lambda run, i: (
            (run.hash == F.get(runs, i - 1).hash) | (run.hash == F.get(runs, i + 1).hash)))
        return covered(F.array_sort(F.transform(twice, lambda run: run.at)))

    def runs_of(found: Column) -> Column:
        return F.sort_array(F.transform(
            F.slice(found, 1, F.greatest(F.size(found) - window + 1, F.lit(0))),
            lambda first, i: F.struct(
                F.xxhash64(first, *[F.get(found, i + k) for k in range(1, window)]).alias("hash"), i.alias("at"))))

    return let(words, lambda found: let(runs_of(found), repeats))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the statistics of the whole text that rules are made of; a null text counts as empty.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters
    of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    line); ``n_repeat_words`` (words in three-word runs that occur twice or
    more, the first time included); ``n_lines``; ``n_upper`` (capitals A-Z);
    ``n_digits``; ``n_marks`` (exclamation and question marks).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def count(chars: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")

    def line_counts(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("dup"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    word_counts = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n"), _repeated_words(words).cast("long").alias("repeated")))
    return (docs.withColumn("_words", word_counts).withColumn("_lines", let(lines, line_counts))
            .withColumns({
                "n_words": F.col("_words.n"),
                "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
                "n_symbols": count("#*$%&|<>"), "n_dup_lines": F.col("_lines.dup"),
                "n_repeat_words": F.col("_words.repeated"), "n_lines": F.col("_lines.n"),
                "n_upper": count("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "n_digits": count("0123456789"),
                "n_marks": count("!?")})
            .drop("_words", "_lines"))


def rule_features() -> dict[str, Column]:
    """Ratios that rules compare with thresholds, independent of the text's length where possible."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words, "capitals": F.col("n_upper") / chars,
        "digits": F.col("n_digits") / chars, "marks_per_word": F.col("n_marks") / words,
    }


@dataclass(frozen=True)
class Threshold:
    """``feature >= value`` or ``feature < value``."""

    feature: str
    at_least: bool
    value: float

    def covers(self, row: dict) -> bool:
        return (row[self.feature] >= self.value) == self.at_least

    def column(self, features: dict[str, Column]) -> Column:
        column = features[self.feature]
        return column >= self.value if self.at_least else column < self.value


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, row: dict) -> bool:
    return all(part.covers(row) for part in rule)


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Bad rows still covered, times the bits by which a threshold makes them purer."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _best_threshold(rows: list[dict], features: list[str]) -> Threshold | None:
    total_bad = sum(row["bad"] for row in rows)
    total_good, best = len(rows) - total_bad, (1e-9, None)
    for name in features:
        ordered, bad, good = sorted(rows, key=lambda row: row[name]), 0, 0
        for before, row in zip(ordered, ordered[1:]):
            bad, good = bad + before["bad"], good + (not before["bad"])
            if before[name] < row[name]:
                middle = (before[name] + row[name]) / 2
                best = max(best, (_gain(bad, good, total_bad, total_good), Threshold(name, False, middle)),
                           (_gain(total_bad - bad, total_good - good, total_bad, total_good),
                            Threshold(name, True, middle)), key=lambda x: x[0])
    return best[1]


def _worth(rule: Rule, rows: list[dict]) -> float:
    """Share by which bad rows outnumber good ones among those the rule covers."""
    covered = [row["bad"] for row in rows if _covers(rule, row)]
    return (2 * sum(covered) - len(covered)) / len(covered) if covered else -1.0


def learn_rules(rows: list[dict], features: list[str], least_precision: float = 0.95,
                least_covered: int = 3, max_thresholds: int = 4) -> list[Rule]:
    """Decision list of rules for bad rows, in the order learned.

    ``rows`` hold the features and ``bad``. Every third row is set aside for
    pruning. A rule is kept if its precision over all remaining rows is at least
    ``least_precision`` and it covers at least ``least_covered`` of them.
    """
    rules: list[Rule] = []
    while any(row["bad"] for row in rows):
        grow, prune = [row for i, row in enumerate(rows) if i % 3], rows[::3]
        rule, covered = (), grow
        while len(rule) < max_thresholds and any(r["bad"] for r in covered) and not all(r["bad"] for r in covered):
            part = _best_threshold(covered, features)
            if part is None:
                break
            rule, covered = (*rule, part), [row for row in covered if part.covers(row)]
        while len(rule) > 1 and _worth(rule[:-1], prune) >= _worth(rule, prune):
            rule = rule[:-1]
        hit = [row["bad"] for row in rows if _covers(rule, row)] if rule else []
        if not any(hit):
            break
        precise = len(hit) >= least_covered and sum(hit) >= least_precision * len(hit)
        if precise:
            rules.append(rule)
        # A rule that isn't precise enough is left out, and so are the bad rows that led to it.
        rows = [row for row in rows if not (_covers(rule, row) and (precise or row["bad"]))]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
              text_col: str = "text", sample_rows: int = 6000) -> list[Rule]:
    """Rules for documents labelled 0, learned from at most ``sample_rows`` labelled documents.

    The sample is the labelled ids with the smallest hashes, the same for any
    partitioning. Without labels of both kinds there are no rules.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(id_col).agg((F.min(label_col) == 0).cast("int").alias("bad"))
              .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))
    features = rule_features()
    labelled = text_statistics(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col)
    rows = [row.asDict() for row in labelled.select(
        id_col, "bad", *[column.alias(name) for name, column in features.items()])
        .orderBy(F.xxhash64(id_col), id_col).collect()]
    return learn_rules(rows, list(features))


def rejected_by(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that covers a row of ``text_statistics``, else null."""
    features, chain = rule_features(), None
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for part in rule:
            holds = holds & part.column(features)
        chain = F.when(holds, number) if chain is None else chain.when(holds, number)
    return F.lit(None).cast("int") if chain is None else chain


def judge_quality(docs: DataFrame, rules: list[Rule], text_col: str = "text", least_words: int = 50,
                  most_repeated: int = 50) -> DataFrame:
    """Add the text's statistics, ``base_failed``, ``rule`` and ``kept`` to every row.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them repeated; so null and empty texts fail.
    ``rule``: number of the learned rule that rejects the text, null for none.
    ``kept``: neither. Columns of ``docs`` that share a statistic's name are replaced.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (text_statistics(docs, text_col).withColumn("base_failed", failed)
            .withColumn("rule", rejected_by(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
