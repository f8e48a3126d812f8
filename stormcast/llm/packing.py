"""Documents packed into training sequences by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its
smallest piece gives way to two unpacked ones that fill the widened gap more
tightly. Pieces of one length are interchangeable, so the plan is made on
counts by length: a table as long as a sequence, whatever the input, in which
one pattern of lengths fills many sequences at once. Pieces then find their
places by their rank.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stormcast.llm.storage import stored
from stormcast.llm.tokens import share_tokenizer, worker_encoder
from stormcast.operators.ordinal import global_ordinal


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ids and ``end_id``, cut only where they exceed ``capacity``.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers).
    """
    shared, end, step = share_tokenizer(docs.sparkSession, tokenizer), end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches):
        encoder = worker_encoder(shared)
        for batch in batches:
            rows, pieces, starts, lengths, checks = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    checks.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(checks, pa.int64())],
                names=[id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def _fill(counts: np.ndarray, capacity: int) -> list[int]:
    """Lengths of one sequence, longest first; ``counts`` says how many pieces of each length are left."""
    left = counts.copy()
    fits = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))  # longest available up to a length
    chosen, gap = [], capacity

    def take(length: int) -> None:
        left[length] -= 1
        if not left[length]:
            stop = length
            while stop <= capacity and fits[stop] == length:
                stop += 1
            fits[length:stop] = fits[length - 1]

    while fits[gap]:
        chosen.append(int(fits[gap]))
        gap -= chosen[-1]
        take(chosen[-1])
    if gap and len(chosen) > 1:
        room = gap + chosen[-1]
        ones = np.flatnonzero(left[:room] > 0)
        twos = fits[room - ones]
        sums = np.where((twos > 0) & ((twos != ones) | (left[ones] > 1)), ones + twos, 0)
        if len(sums) and sums.max() > chosen[-1]:
            best = int(sums.argmax())
            chosen[-1:] = sorted((int(ones[best]), int(twos[best])), reverse=True)
    return chosen


def pack_lengths(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences each fills, until no piece is left.

    ``counts[n]`` is the number of pieces of length ``n``; ``counts[0]`` is 0.
    """
    counts, patterns = counts.copy(), []
    while counts.any():
        pattern = _fill(counts, capacity)
        lengths, times = np.unique(pattern, return_counts=True)
        copies = int((counts[lengths] // times).min())
        counts[lengths] -= copies * times
        patterns.append((pattern, copies))
    return patterns


def _places(patterns: list[tuple[list[int], int]], counts: np.ndarray) -> np.ndarray:
    """Rows (first rank, first sequence, offset): runs of pieces, ranked by length, that go to successive sequences."""
    next_rank = np.cumsum(counts) - counts
    runs, sequence = [], 0
    for pattern, copies in patterns:
        offset = 0
        for length in pattern:
            runs.append((next_rank[length], sequence, offset))
            next_rank[length] += copies
            offset += length
        sequence += copies
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` tokens.

    The columns of ``token_pieces`` and ``sequence_id`` and ``offset`` (the
    piece's first token there). Sequences have no gaps. Null and empty texts
    are documents of the end id alone; rows that repeat an id, or have none,
    are packed like any other. Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = _places(pack_lengths(counts, capacity), counts)

    def place(batches):
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            first, sequence, offset = places[np.searchsorted(places[:, 0], rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + rank - first), pa.array(offset)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = global_ordinal(pieces, ["length", id_col, "piece"], "rank").select(*pieces.columns, "rank")
    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
