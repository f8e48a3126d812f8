"""Secrets in texts: known patterns, and random strings told from identifiers by character statistics.

Two first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are learned from labelled samples. A long run of
identifier characters is a secret when the first model explains it better by
a set margin of log-likelihood. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, functions as F

from stormcast.llm.arrays import let

# Kinds in their order of listing: pattern, group that holds the secret, and its least length.
PATTERNS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
# The same matches of at least the length asked for, found without listing every short one.
_SEARCHED = PATTERNS | {"access": (r"AKIA[A-Z0-9]{14,}", 0, 18), "hex": (r"[0-9a-f]{16,}", 0, 16)}
KINDS = [*PATTERNS, "random"]
RUN = r"[A-Za-z0-9+/_=-]{16,}"
_SHORT_RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,15}(?![A-Za-z0-9+/_=-])"
_BLOCK = 256  # spans put into one list before lists are joined
_FIRST, _LAST = ord("+"), ord("z")  # ASCII range of a run's characters
_WIDTH = _LAST - _FIRST + 1
_SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``(start, end, value)``; offsets count characters.

    Spans are gathered in blocks, since adding to one long list copies it each time.
    """
    def step(found: Column, part: Column) -> Column:
        start = found.at + part.gap
        end = start + F.length(part.value)
        return F.struct(end.alias("at"), F.concat(found.spans, F.array(F.struct(
            start.alias("start"), end.alias("end"), part.value.alias("value")))).alias("spans"))

    def block(found: Column, parts: Column) -> Column:
        inner = F.aggregate(parts, F.struct(found.at.alias("at"), F.array().cast(_SPANS).alias("spans")), step)
        return let(inner, lambda new: F.struct(new.at.alias("at"), F.concat(found.spans, F.array(new.spans)).alias("spans")))

    parts = F.filter(F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))),
        lambda part: part.value.isNotNull())
    blocks = let(parts, lambda found: F.transform(F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(_BLOCK)),
                                                  lambda first: F.slice(found, first, F.lit(_BLOCK))))
    spans = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans")),
                        block, lambda found: F.flatten(found.spans))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def _base_spans(text: Column, place: int, pattern: str, group: int, least: int) -> Column:
    def span(found: Column) -> Column:
        return F.struct(found.start.alias("start"), F.lit(place).alias("kind"), found.end.alias("end"),
                        F.regexp_extract(found.value, pattern, group).alias("secret"))

    return F.filter(F.transform(matches(text, pattern), span), lambda x: F.length(x.secret) >= least)


def find_patterns(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base`` and ``runs``; a null text has neither.

    ``base``: matches of ``PATTERNS`` as start, place of the kind, end and secret.
    ``runs``: long runs of identifier characters that no match overlaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*[_base_spans(text, place, *rule) for place, rule in enumerate(_SEARCHED.values())])
    runs = F.filter("runs", lambda run: ~F.exists("base", lambda b: (b.start < run.end) & (run.start < b.end)))
    return (docs.withColumn("base", F.array_sort(base)).withColumn("runs", matches(text, RUN))
            .withColumn("runs", runs))


def _character(text: Column, at: Column) -> Column:
    return F.ascii(F.substring(text, at, F.lit(1))) - _FIRST


def _steps(value: Column) -> Column:
    """Place in the model's table of each pair of neighbouring characters."""
    return F.transform(F.sequence(F.lit(2), F.length(value)),
                       lambda at: _character(value, at - 1) * _WIDTH + _character(value, at))


def fit_models(samples: DataFrame, weight: float = 64.0) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of every character after every other.

    ``samples`` hold ``value`` (at least two characters from ``+`` to ``z``) and
    the label ``random``. All samples are counted; what comes back has one
    number per pair of characters at most. A character's chance after another
    leans on its overall chance as if that had been seen ``weight`` times. The
    runs to be judged are ordinary samples themselves, so each ordinary pair
    counts one time less: a run must not vouch for itself.
    """
    pairs: dict[bool, Counter] = {True: Counter(), False: Counter()}
    counts = (samples.where("value is not null and random is not null and length(value) > 1")
              .select("random", F.explode(_steps(F.col("value"))).alias("step"))
              .where(F.col("step").between(0, _WIDTH * _WIDTH - 1)).groupBy("random", "step").count())
    for row in counts.collect():
        pairs[row["random"]][row["step"]] = row["count"] - (not row["random"])

    def log_chances(seen: Counter) -> list[float]:
        before, after = Counter(), Counter()
        for step, n in seen.items():
            before[step // _WIDTH] += n
            after[step % _WIDTH] += n
        overall = [(after[c] + 0.5) / (seen.total() + 0.5 * _WIDTH) for c in range(_WIDTH)]
        return [math.log((seen[step] + weight * overall[step % _WIDTH]) / (before[step // _WIDTH] + weight))
                for step in range(_WIDTH * _WIDTH)]

    return [a - b for a, b in zip(log_chances(pairs[True]), log_chances(pairs[False]))]


def pattern_samples(found: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled samples: secrets that patterns matched are random, all other runs of eight characters or more ordinary.

    ``found`` is what ``find_patterns`` gives for ``docs``. Random strings that
    no pattern marks are among the ordinary samples too, but words and names
    are in every text: the model of ordinary runs stays a mixture in which
    random strings have a limited share, whatever the size of the corpus, and
    a random string remains likelier under the other model.
    """
    labelled = lambda rows, value, random: rows.select(F.explode(value).alias("value"), F.lit(random).alias("random"))
    return (labelled(found, "base.secret", True).unionByName(labelled(found, "runs.value", False))
            .unionByName(labelled(docs, F.regexp_extract_all(text_col, F.lit(_SHORT_RUN), F.lit(0)), False)))


def add_spans(found: DataFrame, models: list[float], least_evidence: float = 8.0) -> DataFrame:
    """Add ``spans``: the base spans and the runs whose log-likelihood ratio is ``least_evidence`` or more.

    Each span has ``start``, ``kind`` (place in ``KINDS``) and ``end``; they are in that order.
    """
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in models)), ",").cast("array<double>")
    evidence = lambda value: F.aggregate(_steps(value), F.lit(0.0), lambda total, step: total + F.get(table, step))
    span = lambda x, kind: F.struct(x.start.alias("start"), kind.alias("kind"), x.end.alias("end"))
    added = F.transform(F.filter("runs", lambda run: evidence(run.value) >= least_evidence),
                        lambda run: span(run, F.lit(len(KINDS) - 1)))
    return found.withColumn("spans", F.array_sort(F.concat(F.transform("base", lambda b: span(b, b.kind)), added)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x.kind), x.start.cast("string"), x.end.cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch that spans cover replaced by ``mark``."""
    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done.at + 1, span.start - done.at)
        return (F.when(span.start >= done.at, F.struct(
            F.concat(done.out, gap, F.lit(mark)).alias("out"), span.end.alias("at")))
            .otherwise(F.struct(done.out.alias("out"), F.greatest(done.at, span.end).alias("at"))))

    whole = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, lambda done: F.concat(
        done.out, F.substring(text, done.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
