"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each document becomes its set of word shingles and a MinHash signature.
   Documents with the same set are represented by the one with the smallest id.
2. Signature bands put representatives into buckets. Inside a bucket, signatures
   are compared a batch of hashes at a time. A pair is dropped as soon as the
   posterior probability that its similarity reaches the threshold falls below
   ``miss``. Pairs that survive join their documents to families, so documents
   that share only some boilerplate do not chain a corpus together.
3. Surviving pairs of a family are verified on their full sets.
4. Verified links give the connected components.

Large families are cut into blocks of bounded size that are compared two at a
time, so no task holds more than two blocks; tasks return a spanning forest of
the links that they find, never all pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stormcast.llm.components import connected_components
from stormcast.llm.membership import likely_members
from stormcast.llm.storage import stored
from stormcast.llm.words import mix64, shingle_set


@dataclass(frozen=True)
class NearDuplicates:
    """Settings: two documents are linked when 100 * |A and B| >= percent * |A or B|.

    ``miss`` bounds both the chance that a linked pair shares no bucket and
    the posterior chance at which a candidate is dropped unverified.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss: float = 1e-6
    batch: int = 20
    block_shingles: int = 1_000_000
    block_signatures: int = 4096

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.band_rows))

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def least_matches(self) -> dict[int, int]:
        """Matches needed to go on after each batch, from a uniform prior.

        After m of n equal hashes the similarity follows Beta(m + 1, n - m + 1),
        whose upper tail at t is the chance of at most m successes in n + 1 trials.
        """
        t, needed = self.percent / 100, {}
        for n in [*range(self.batch, self.hashes, self.batch), self.hashes]:
            tail = m = 0
            while m <= n:
                tail += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
                if tail >= self.miss:
                    break
                m += 1
            needed[n] = m
        return needed


def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mix64(np.arange(1, 2 * n + 1, dtype=np.uint64))
    return (seeds[:n].astype(np.uint32) | np.uint32(1))[:, None], seeds[n:].astype(np.uint32)[:, None]


def minhash(shingles: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values (32 bits each) of a non-empty set of 64-bit hashes."""
    factors, shifts = _hash_functions(n)
    low, values = np.full(n, 0xFFFFFFFF, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(low, (values[None, at:at + 1024] * factors + shifts).min(axis=1), out=low)
    return low


def sketches(docs: DataFrame, settings: NearDuplicates) -> DataFrame:
    """Per document: size of its shingle set, a 128-bit key of the set, and its signature."""
    words, n = settings.shingle_words, settings.hashes

    def sketch(batches):
        for batch in batches:
            sizes, first, second, signatures = [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingle_set(text, words)
                sizes.append(len(found))
                first.append(int(found.sum().view(np.int64)))
                second.append(int(mix64(found).sum().view(np.int64)))
                signatures.append(minhash(found, n).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(signatures, pa.binary())],
                names=["id", "n_shingles", "set_a", "set_b", "signature"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        sketch, f"id {kind}, n_shingles long, set_a long, set_b long, signature binary")


def similar_signatures(a: np.ndarray, b: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Row numbers of ``b`` that stay likely matches of the same row of ``a`` (or of its only row) after every batch."""
    rows, matches, done = np.arange(len(b)), np.zeros(len(b), np.int64), 0
    for upto, least in needed.items():
        own = a[:, done:upto] if len(a) == 1 else a[rows, done:upto]
        matches += (b[rows, done:upto] == own).sum(axis=1)
        rows, matches, done = rows[matches >= least], matches[matches >= least], upto
    return rows


def _signature_rows(column: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, n)


def in_block_pairs(members: DataFrame) -> DataFrame:
    """Deal the rows of each group over its number of ``blocks`` and repeat them so that any two blocks meet.

    Blocks ``low`` and ``high`` meet in one place; ``upper`` tells the rows of the higher one.
    """
    return (members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other"),
                          "upper": F.col("block") > F.col("other")}).drop("block", "other", "blocks"))


def _sides(table: pa.Table) -> np.ndarray:
    """0 or 1 for rows of two different blocks, all zeros for one block."""
    if table["low"][0] == table["high"][0]:
        return np.zeros(len(table), np.int8)
    return np.array(table["upper"].to_pylist(), np.int8)


def candidate_families(representatives: DataFrame, settings: NearDuplicates) -> DataFrame:
    """``(id, component_id)`` of documents joined by pairs that share a bucket and have similar signatures.

    Each bucket's documents are first compared with the one of smallest id. If
    all are similar to it, the bucket is done; only in other buckets do more
    pairs meet, and those with the same members are handled once.
    """
    width, n, needed = 4 * settings.band_rows, settings.hashes, settings.least_matches()
    kind = representatives.schema["id"].dataType.simpleString()
    bands = representatives.select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(settings.bands - 1)),
        lambda band: F.xxhash64(band, F.substring("signature", band * width + 1, F.lit(width))))).alias("band"))
    buckets = (bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n"),
                                         F.bit_xor(F.xxhash64("id")).alias("members")).where("n > 1")
               .groupBy("first", "n", "members").agg(F.min("band").alias("band")).drop("members"))
    members = stored(bands.join(buckets, "band"))
    signatures = stored(likely_members(representatives.select("id", "signature"), members))

    def compare(batches):
        for batch in batches:
            close = np.zeros(len(batch), bool)
            close[similar_signatures(_signature_rows(batch["signature"], n), _signature_rows(batch["other"], n), needed)] = True
            yield pa.RecordBatch.from_arrays([batch["id"], batch["first"], pa.array(close)], names=["id", "first", "close"])

    stars = stored(members.where("id != first").select("id", "first").distinct().join(signatures, "id")
                   .join(signatures.toDF("first", "other"), "first").select("id", "first", "signature", "other")
                   .mapInArrow(compare, f"id {kind}, first {kind}, close boolean"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        rows, sides = _signature_rows(table["signature"], n), _sides(table)
        forest = _Forest(len(rows))
        for i in range(len(rows) - 1):
            others = forest.apart(i, sides)
            for j in others[similar_signatures(rows[i:i + 1], rows[others], needed)]:
                forest.join(i, j)
        linked = np.flatnonzero(forest.label != np.arange(len(rows)))
        return pa.table({"id": table["id"].take(linked), "first": table["id"].take(forest.label[linked])})

    mixed = members.join(stars.where("not close"), ["id", "first"]).select("band").distinct()
    meeting = in_block_pairs(members.join(mixed, "band", "left_semi").select(
        "id", "band", F.ceil(F.col("n") / settings.block_signatures).alias("blocks")))
    others = (meeting.join(signatures, "id").groupBy("band", "low", "high")
              .applyInArrow(link, f"id {kind}, first {kind}"))
    return connected_components(stars.where("close").select("id", "first").unionByName(others), "id", "first")


class _Forest:
    """Component labels of a block's documents; the label is the smallest position."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def join(self, a: int, b: int) -> None:
        a, b = self.label[a], self.label[b]
        if a != b:
            self.label[self.label == max(a, b)] = min(a, b)

    def apart(self, i: int, sides: np.ndarray) -> np.ndarray:
        """Later documents not joined with ``i`` yet; with two ``sides``, only those on the other one."""
        later = np.arange(i + 1, len(self.label))
        return later[(self.label[later] != self.label[i]) & ((sides[later] != sides[i]) | (not sides.any()))]


def linked_components(texts: list[str], sides: np.ndarray, settings: NearDuplicates) -> np.ndarray:
    """For each text, the position of the first text of its component.

    ``sides`` holds 0 or 1 for texts of two different blocks, of which only
    pairs across are compared, or all zeros for one block.
    """
    sets = [shingle_set(text, settings.shingle_words) for text in texts]
    signatures = np.stack([minhash(x, settings.hashes) for x in sets])
    sizes = np.array([len(x) for x in sets])
    stops = np.cumsum(sizes)
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    needed, forest = settings.least_matches(), _Forest(len(texts))
    for i in range(len(texts) - 1):
        others = forest.apart(i, sides)
        others = others[similar_signatures(signatures[i:i + 1], signatures[others], needed)]
        if not len(others):
            continue
        own = np.zeros(len(names), bool)
        own[flat[stops[i] - sizes[i]:stops[i]]] = True
        for j in others:
            if forest.label[i] != forest.label[j]:
                common = int(np.count_nonzero(own[flat[stops[j] - sizes[j]:stops[j]]]))
                if 100 * common >= settings.percent * (int(sizes[i] + sizes[j]) - common):
                    forest.join(i, j)
    return forest.label


def verified_links(docs: DataFrame, families: DataFrame, sizes: DataFrame, settings: NearDuplicates) -> DataFrame:
    """Links ``(id, other)`` between documents of a family that are similar enough."""
    members = families.join(sizes, "id")
    blocks = members.groupBy("component_id").agg(
        F.ceil(F.sum("n_shingles") / settings.block_shingles).alias("blocks"))
    placed = in_block_pairs(members.join(blocks, "component_id").drop("n_shingles"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        label = linked_components(table["text"].to_pylist(), _sides(table), settings)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"id": table["id"].take(linked), "other": table["id"].take(label[linked])})

    kind = docs.schema["id"].dataType.simpleString()
    return (likely_members(docs.select("id", "text"), families).join(placed, "id")
            .groupBy("component_id", "low", "high").applyInArrow(compare, f"id {kind}, other {kind}"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    settings: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Component of near-duplicates of every document.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of the
    shingle set), ``component_id`` (smallest id reachable through links, its
    own included) and ``kept`` (whether it is that document). A text with
    fewer words than a shingle has one shingle of all its words. Null, empty
    and blank texts have no shingles and are linked with nothing. Rows that
    repeat an id share its result; a row without an id gets the component of
    its exact copies, if any, and is never the kept one. Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = stored(sketches(docs, settings))
    copies = (sketched.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
              .agg(F.min("id").alias("first")))
    firsts = stored(sketched.join(copies.select(F.col("first").alias("id")), "id", "left_semi")
                    .dropDuplicates(["id"]))
    families = stored(candidate_families(firsts, settings))
    links = verified_links(docs, families, firsts.select("id", "n_shingles"), settings)
    components = connected_components(links, "id", "other").withColumnRenamed("id", "first")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "first")).otherwise(F.col("id"))
    return (sketched.select("id", "n_shingles", "set_a", "set_b")
            .join(copies, ["n_shingles", "set_a", "set_b"], "left")
            .join(components, "first", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
