"""Passages that recur in other documents, possibly with small changes, by collinear chaining.

Documents are sampled at k-word seeds (the smallest hash in every window of
seeds, so that a long enough common stretch always shares one). A seed found
again is matched with its first occurrence. Between two documents, matches in
the same order on both sides form chains, scored by matched words less a cost
for gaps; a Fenwick tree finds each match's best predecessor. The gaps of a
chain are then aligned word by word, and the chain is cut where they agree too
little.

A passage can be missed that way if its parts occur first in different places.
So where seeds found again lie close together outside the passages found, every
stretch of the least length is looked up as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stormcast.llm.membership import PAGES, key_bitmap, likely_members
from stormcast.llm.storage import stored, stored_table
from stormcast.llm.words import normal_bytes, shingles_in_order


@dataclass(frozen=True)
class Passages:
    """Settings: stretches of ``least_words`` words of which ``percent`` percent agree."""

    least_words: int = 50
    percent: int = 80
    seed_words: int = 8
    window: int = 10
    gap_cost: float = 0.05  # per word between two matches, on either side


def seed_places(text: str | None, settings: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of a text's seeds; none if it has fewer than ``least_words`` words."""
    hashes = shingles_in_order(text, settings.seed_words)
    if len(hashes) + settings.seed_words - 1 < settings.least_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(settings.window, len(hashes)))
    places = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return hashes[places], places


def find_seeds(docs: DataFrame, settings: Passages) -> DataFrame:
    """``seed``, ``id`` and ``place`` of all documents' seeds."""
    def seeds(batches):
        for batch in batches:
            found = [seed_places(text, settings) for text in batch.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(x[1]) for x in found])
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x[0] for x in found]).view(np.int64)),
                     batch.column(0).take(pa.array(rows)),
                     pa.array(np.concatenate([x[1] for x in found]).astype(np.int32))], names=["seed", "id", "place"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(seeds, f"seed long, id {kind}, place int")


def best_chains(places: list[int], others: list[int], settings: Passages) -> list[list[int]]:
    """Chains of matches that ascend on both sides, best first; each match is in one chain at most.

    With a gap cost linear in both distances, a predecessor's worth does not
    depend on its successor but for a constant, so prefix maxima suffice.
    """
    order = sorted(range(len(places)), key=lambda i: (places[i], -others[i]))
    ranks = {value: rank for rank, value in enumerate(sorted(set(others)), 1)}
    score, before, floor = [0.0] * len(places), [-1] * len(places), float("-inf")
    tree = [(floor, -1)] * (len(ranks) + 1)
    for i in order:
        best, rank = (floor, -1), ranks[others[i]] - 1
        while rank:
            best = max(best, tree[rank])
            rank &= rank - 1
        cost = settings.gap_cost * (places[i] + others[i])
        gained = max(0.0, best[0] - cost)
        score[i], before[i] = settings.seed_words + gained, best[1] if gained else -1
        entry, rank = (score[i] + cost, i), ranks[others[i]]
        while rank < len(tree):
            tree[rank] = max(tree[rank], entry)
            rank += rank & -rank
    chains, used = [], [False] * len(places)
    for i in sorted(range(len(places)), key=score.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def find_chains(matches: DataFrame, settings: Passages) -> DataFrame:
    """Chains between two documents: ``chain``, ``id``, ``source_id`` and the places of their matches on both sides."""
    def chain(table: pa.Table) -> pa.Table:
        places, others = table["place"].to_pylist(), table["source_place"].to_pylist()
        reach = settings.least_words - 2 * (settings.window + settings.seed_words)  # seeds may lie that far inside
        found = [x for x in best_chains(places, others, settings) if places[x[-1]] - places[x[0]] >= reach]
        first = pa.array([0] * len(found), pa.int64())
        return pa.table({
            "id": table["id"].take(first), "source_id": table["source_id"].take(first),
            "places": pa.array([[places[i] for i in x] for x in found], pa.list_(pa.int32())),
            "source_places": pa.array([[others[i] for i in x] for x in found], pa.list_(pa.int32()))})

    kind = matches.schema["id"].dataType.simpleString()
    chains = matches.groupBy("id", "source_id").applyInArrow(
        chain, f"id {kind}, source_id {kind}, places array<int>, source_places array<int>")
    return chains.withColumn("chain", F.monotonically_increasing_id())


def align_chain(words: list[bytes], others: list[bytes], places: list[int], other_places: list[int],
                seed_words: int) -> list[list[int]]:
    """Equal stretches that hold a chain's matches, as long as they go.

    Each has its start and end on both sides, and how many words agree in order
    between it and the stretch before. The words are those of the whole texts.
    """
    found: list[list[int]] = []
    for place, other_place in zip(places, other_places):
        at, other = (found[-1][1], found[-1][3]) if found else (0, 0)
        skip = max(0, at - place, other - other_place)
        if skip >= seed_words:
            continue
        start, other_start, end, other_end = place + skip, other_place + skip, place + seed_words, other_place + seed_words
        while found and at < start and other < other_start and words[at] == others[other]:
            at, other = at + 1, other + 1
        if found:
            found[-1][1], found[-1][3] = at, other
        while at < start and other < other_start and words[start - 1] == others[other_start - 1]:
            start, other_start = start - 1, other_start - 1
        if found and (at, other) == (start, other_start):
            found[-1][1], found[-1][3] = end, other_end
            continue
        between = SequenceMatcher(None, words[at:start], others[other:other_start], autojunk=False) if found else None
        found.append([start, end, other_start, other_end,
                      sum(x.size for x in between.get_matching_blocks()) if between else 0])
    last = found[-1]
    while last[1] < len(words) and last[3] < len(others) and words[last[1]] == others[last[3]]:
        last[1], last[3] = last[1] + 1, last[3] + 1
    return found


def agreeing_parts(stretches: list[list[int]], settings: Passages) -> list[tuple[int, int, int, int, int]]:
    """Passages in an aligned chain: start and end on both sides, and how many words agree.

    A passage goes from one stretch to the furthest one up to which enough words
    agree, so a chain is cut only where the words between its matches differ too
    much. Every stretch that is in some passage is in one of those returned; they
    may overlap.
    """
    start, end, other_start, other_end, between = np.array(stretches, np.int64).T
    upto = np.cumsum(between + end - start)
    before = upto - (end - start)
    worth = [(100 * before - settings.percent * x, 100 * upto - settings.percent * y)
             for x, y in ((start, end), (other_start, other_end))]
    parts, last = [], -1
    for i in range(len(start)):
        reached = np.flatnonzero(np.logical_and(*(y[last + 1:] >= x[i] for x, y in worth)))
        if not len(reached):
            continue
        last += 1 + int(reached[-1])
        if end[last] - start[i] >= settings.least_words:
            if len(parts) > 1 and i <= parts[-2][1] + 1:
                parts.pop()  # its neighbours cover it
            parts.append((i, last))
        if last == len(start) - 1:
            break
    return [(int(start[i]), int(end[j]), int(other_start[i]), int(other_end[j]), int(upto[j] - before[i]))
            for i, j in parts]


def open_places(seeds: list[int], passages: list[tuple[int, int]], settings: Passages) -> np.ndarray:
    """Words where a whole stretch of the least length may recur, though no passage found holds it.

    Such a stretch has a seed found again in each of its windows of seeds.
    """
    seeds = np.unique(seeds)
    inside = settings.least_words - settings.seed_words + 1 - settings.window
    marks = np.zeros(int(seeds[-1]) + 1, bool)
    cuts = np.flatnonzero(np.diff(seeds) > settings.window) + 1
    for run in np.split(seeds, cuts):
        marks[max(0, run[0] - settings.window + 1):max(0, run[-1] - inside + 1)] = True
    for start, end in passages:
        marks[start:end - settings.least_words + 1] = False
    return np.flatnonzero(marks)


def whole_passages(docs: DataFrame, matches: DataFrame, found: DataFrame, settings: Passages) -> DataFrame:
    """Exact passages that ``found`` lacks, in its columns, each from the first document that has them."""
    kind, size = docs.schema["id"].dataType.simpleString(), settings.least_words

    def choose(batches):
        for batch in batches:
            places = [open_places(seeds, [(x["start"], x["end"]) for x in passages], settings) if seeds else []
                      for seeds, passages in zip(batch["seeds"].to_pylist(), batch["passages"].to_pylist())]
            some = [i for i, x in enumerate(places) if len(x)]
            if some:
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(some)), pa.array([places[i] for i in some], pa.list_(pa.int32()))],
                    names=["id", "places"])

    def rows(batch, hashes, places):
        owner = np.repeat(np.arange(len(places)), [len(x) for x in places])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(hashes).view(np.int64)), batch["id"].take(pa.array(owner)),
             pa.array(np.concatenate(places).astype(np.int32))], names=["stretch", "id", "place"])

    def look_up(batches):
        for batch in batches:
            hashes, places = [], []
            for text, chosen in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
                of_text, chosen = shingles_in_order(text, size), np.array(chosen)
                places.append(chosen[chosen < len(of_text)])
                hashes.append(of_text[places[-1]])
            if hashes:
                yield rows(batch, hashes, places)

    spots = (matches.select("id", F.col("place").alias("seed"), F.lit(None).cast("struct<start:int,end:int>").alias("passage"))
             .unionByName(found.select("id", F.lit(None).cast("int").alias("seed"), F.struct("start", "end").alias("passage"))))
    places = stored_table(spots.groupBy("id").agg(F.collect_list("seed").alias("seeds"), F.collect_list("passage").alias("passages"))
                          .mapInArrow(choose, f"id {kind}, places array<int>"))
    wanted = stored_table(likely_members(docs, places).join(places, "id").select("id", "text", "places")
                          .mapInArrow(look_up, f"stretch long, id {kind}, place int"))
    bits = np.zeros((PAGES, 4096), np.uint8)
    for page in key_bitmap(wanted, F.col("stretch")).collect():
        bits[page["page"] - 1] = np.frombuffer(page["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def holders(batches):
        marked = shared.value
        for batch in batches:
            hashes, places = [], []
            for text in batch["text"].to_pylist():
                of_text = shingles_in_order(text, size)
                at = of_text & np.uint64(8 * len(marked) - 1)
                places.append(np.flatnonzero((marked[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1))
                hashes.append(of_text[places[-1]])
            if hashes:
                yield rows(batch, hashes, places)

    first = (docs.select("id", "text").mapInArrow(holders, f"stretch long, id {kind}, place int")
             .groupBy("stretch").agg(F.min(F.struct("id", "place")).alias("first")))

    names = found.columns

    def join_up(batches):
        for batch in batches:
            owner, parts = [], []
            for i, stretches in enumerate(batch["stretches"].to_pylist()):
                own: list[list] = []
                for x in sorted(stretches, key=lambda x: x["place"]):
                    start, source, other = x["place"], x["source_id"], x["source_place"]
                    if own and own[-1][2] == source and (own[-1][1], own[-1][4]) == (start + size - 1, other + size - 1):
                        own[-1][1], own[-1][4] = start + size, other + size
                        continue
                    if len(own) > 1 and start <= own[-2][1]:
                        own.pop()  # its neighbours cover it
                    own.append([start, start + size, source, other, other + size])
                owner += [i] * len(own)
                parts += own
            start, end, source, other, other_end = zip(*parts) if parts else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owner, pa.int64())), pa.array(start, pa.int32()), pa.array(end, pa.int32()),
                 pa.array(source, batch["id"].type), pa.array(other, pa.int32()), pa.array(other_end, pa.int32()),
                 pa.array([1.0] * len(parts), pa.float64())], names=names)

    return (wanted.join(first, "stretch").where("id != first.id")
            .groupBy("id").agg(F.collect_list(F.struct("place", F.col("first.id").alias("source_id"),
                                                       F.col("first.place").alias("source_place"))).alias("stretches"))
            .mapInArrow(join_up, found.schema))


def repeated_passages(docs: DataFrame, settings: Passages = Passages(), id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Passages of each document that another document has earlier.

    Earlier means a smaller ``id_col``. One row per passage: ``id_col``,
    ``start`` and ``end`` (words, end exclusive), ``source_id``,
    ``source_start``, ``source_end`` and ``similarity`` (words that agree, of
    the longer side). Null, empty and shorter texts, and rows without an id,
    have none.
    """
    docs = (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    seeds = find_seeds(docs, settings)  # cheaper to find twice than to store
    first = (seeds.groupBy("seed").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("seed", F.col("first.id").alias("source_id"),
                                    F.col("first.place").alias("source_place")))
    matches = stored_table(seeds.join(first, "seed").where("id != source_id").drop("seed"))
    chains = stored(find_chains(matches, settings))
    sides = chains.select("chain", F.explode(F.array(
        F.struct("id", F.lit(0).alias("side")), F.struct(F.col("source_id").alias("id"), F.lit(1).alias("side"))))
        .alias("x")).select("chain", "x.*")
    # Both texts of a chain come from one pass over the documents.
    texts = likely_members(docs, sides).join(sides, "id").groupBy("chain").agg(
        F.max(F.when(F.col("side") == 0, F.col("text"))).alias("text"),
        F.max(F.when(F.col("side") == 1, F.col("text"))).alias("source_text"))
    both = chains.join(texts, "chain")

    def align(batches):
        for batch in batches:
            rows = zip(*(batch.column(x).to_pylist() for x in ("text", "source_text", "places", "source_places")))
            found = [agreeing_parts(align_chain(normal_bytes(a).split(), normal_bytes(b).split(), x, y,
                                                settings.seed_words), settings) for a, b, x, y in rows]
            chain = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            start, end, other_start, other_end, same = np.array(
                [part for parts in found for part in parts], np.int32).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(chain), pa.array(start), pa.array(end), batch.column("source_id").take(chain),
                 *map(pa.array, (other_start, other_end, same))],
                names=["id", "start", "end", "source_id", "source_start", "source_end", "same"])

    kind = docs.schema["id"].dataType.simpleString()
    longer = F.greatest(F.col("end") - F.col("start"), F.col("source_end") - F.col("source_start"))
    found = stored_table(
        both.select("id", "source_id", "text", "source_text", "places", "source_places")
        .mapInArrow(align, f"id {kind}, start int, end int, source_id {kind}, source_start int, source_end int, same int")
        .select("id", "start", "end", "source_id", "source_start", "source_end", (F.col("same") / longer).alias("similarity"))
        .distinct())
    return found.unionByName(whole_passages(docs, matches, found, settings)).withColumnRenamed("id", id_col)
