"""What each of several document filters removes, in every order they can be applied.

Documents are reduced to which filters they fail, and those masks to counts per
part of the corpus. The step at which an order removes a mask is the least
position of any filter it fails: a product of the masks with the orders' inverse
permutations in which entries are added and the minimum taken. Everything that is
reported follows from these steps, weighted by the counts, so no document is
tested or moved once per order.
"""

from __future__ import annotations

import hashlib
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that don't begin a character


@dataclass(frozen=True)
class TextLimits:
    """When a text fails: too few words, too few distinct ones, too many capitals, any of the symbols.

    Words are runs of characters other than ASCII white space, compared with
    their case. Percentages are of all words and of all characters.
    """

    words: int = 100
    distinct_percent: int = 80
    capital_percent: int = 10
    symbols: str = "#$%&*|"

    def failed(self, text: bytes) -> int:
        """Bits 0 to 3: the text fails the limit on words, distinct words, capitals, symbols."""
        words, chars = text.split(), len(text.translate(None, _CONTINUED))
        capitals = len(text) - len(text.translate(None, _CAPITALS))
        symbols = len(text) - len(text.translate(None, self.symbols.encode()))
        return ((len(words) < self.words) + 2 * (100 * len(set(words)) < self.distinct_percent * len(words))
                + 4 * (100 * capitals > self.capital_percent * chars) + 8 * (symbols > 0))


def failed_limits(docs: DataFrame, id_col: str, text_col: str, part_col: str, limits: TextLimits) -> DataFrame:
    """Per document ``(id, part, digest, mask)``: a hash of the text, and the limits that it fails."""
    def judge(batches):
        for batch in batches:
            texts = [text or b"" for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
                 pa.array([limits.failed(text) for text in texts], pa.int32())], names=["id", "part", "digest", "mask"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(judge, f"id {kind}, part string, digest binary, mask int"))


def with_copies(judged: DataFrame, bit: int, weights: tuple[str, ...]) -> DataFrame:
    """``(part, mask, documents, *weights)``: counts by mask, in which ``bit`` marks copies of a text with a smaller id.

    Equal texts collapse where they are read, so a text that a large part of
    the corpus shares is one row for each task and kind of document.
    """
    kinds = ["digest", "part", "mask", *weights]
    by_id = judged.groupBy("id", *kinds).agg(F.count("*").alias("n"))
    order = lambda n: F.struct(F.col("id").isNull().alias("none"), "id", n)  # rows without an id come last
    texts = by_id.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(order("n")).alias("first"))
    smallest = texts.groupBy("digest").agg(F.min(F.struct("first.none", "first.id")).alias("smallest"))
    firsts = F.when(F.col("smallest").eqNullSafe(F.struct("first.none", "first.id")), F.col("first.n")).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("mask"), firsts.alias("n")),
                              F.struct((F.col("mask") + (1 << bit)).alias("mask"), (F.col("n") - firsts).alias("n"))))
    return (texts.join(smallest, "digest").select("part", *weights, split.alias("s")).where("s.n > 0")
            .groupBy("part", F.col("s.mask").alias("mask"))
            .agg(F.sum("s.n").alias("documents"), *[F.sum(F.when(F.col(w), F.col("s.n")).otherwise(0)).alias(w)
                                                    for w in weights]))


def removal_steps(failed: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Step (from 0) at which each order removes each mask; the number of filters if it never does.

    ``failed`` has a row per mask and a column per filter; ``orders`` a row
    per order that lists filters as they are applied.
    """
    n = orders.shape[1]
    masks, positions = np.where(failed, 0, n), np.argsort(orders, axis=1)
    return np.minimum((masks[:, None, :] + positions[None, :, :]).min(axis=2), n)


def order_report(failed: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Per order and step, in order of ``itertools.permutations``, counts that the filter there is answerable for.

    ``weights`` has a row per mask: documents, then any further counts.
    ``lost`` gives all of these that the step removes.
    """
    n = failed.shape[1]
    orders = np.array(list(itertools.permutations(range(n))), np.int64).reshape(-1, n)
    steps = removal_steps(failed, orders)
    lost = np.zeros((len(orders), n + 1, weights.shape[1]), np.int64)
    np.add.at(lost, (np.arange(len(orders))[None, :], steps), weights[:, None, :])
    lost = lost[:, :n]
    removed, documents = lost[:, :, 0], weights[:, 0]
    fails = failed.T @ documents
    alone = (failed & (failed.sum(axis=1, keepdims=True) == 1)).T @ documents
    everywhere = np.bincount(orders.ravel(), removed.ravel(), minlength=n).astype(np.int64)
    return {"orders": orders, "kept": documents.sum() - np.cumsum(removed, axis=1), "removed": removed,
            "redundant": fails[orders] - removed, "unique_fails": alone[orders], "shapley": everywhere[orders],
            "lost": lost}


def filter_interactions(masks: DataFrame, filters: str, weights: tuple[str, ...] = ()) -> DataFrame:
    """Effect of every filter at every place of every order, per part.

    ``masks`` has ``part``, ``mask`` (bit i: fails the filter named by letter
    i of ``filters``), ``documents`` and more counts named in ``weights``. One
    row per part, ``filter_order`` and ``step`` (from 1): documents ``kept``
    after the step and ``removed`` by it; ``redundant`` ones that fail its
    filter but were removed before; ``unique_fails`` that fail no other
    filter; each weight's count removed, as ``<weight>_lost``; ``shapley``,
    documents that the filter removes, summed over all orders. No masks give
    no rows.
    """
    counts = ["kept", "removed", "redundant", "unique_fails", *[f"{w}_lost" for w in weights], "shapley"]
    n = len(filters)

    def report(table: pa.Table) -> pa.Table:
        failed = (np.array(table["mask"])[:, None] >> np.arange(n)) & 1 == 1
        found = order_report(failed, np.stack([np.array(table[c]) for c in ("documents", *weights)], axis=1))
        found |= {f"{w}_lost": found["lost"][:, :, i] for i, w in enumerate(weights, 1)}
        names = ["".join(filters[i] for i in order) for order in found["orders"]]
        return pa.table({"part": [table["part"][0].as_py()] * (n * len(names)), "filter_order": np.repeat(names, n),
                         "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(names)),
                         **{c: found[c].ravel() for c in counts}})

    return (masks.select("part", "mask", "documents", *weights).groupBy("part")
            .applyInArrow(report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts)))


def audit_filters(docs: DataFrame, labels: DataFrame, marks: dict[str, str], id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "lang", limits: TextLimits = TextLimits()) -> DataFrame:
    """Interactions of the filters A to D (the limits, in their order) and E (copies of a smaller id's text).

    ``marks`` names SQL conditions on ``labels``; documents that meet one are
    counted when lost. Null texts and parts count as empty ones. Several
    labels of a document count as one that meets all their conditions; labels
    without a document are ignored. Of rows that repeat an id, none is a copy
    of another; a row without an id comes after all others. Other columns are
    ignored.
    """
    marked = (labels.select(F.col(id_col).alias("id"), *[F.coalesce(F.expr(c), F.lit(False)).alias(m) for m, c in marks.items()])
              .groupBy("id").agg(*[F.max(m).alias(m) for m in marks]))
    judged = (failed_limits(docs, id_col, text_col, part_col, limits).join(marked, "id", "left")
              .withColumns({m: F.coalesce(m, F.lit(False)) for m in marks}))
    return filter_interactions(with_copies(judged, 4, tuple(marks)), "ABCDE", tuple(marks))
