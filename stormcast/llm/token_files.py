"""Token ids of a corpus in compact files, and their way back.

A file table has one row per block: its shard and place there, the documents
in it with their numbers of ids, and the coded ids. Shards hold ascending ranges
of document ids. A block is decoded and checked without any other, so readers
can split the table at will, and a lost task repeats only its own shard.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stormcast.llm.range_coder import decode_block, encode_block
from stormcast.llm.tokens import share_tokenizer, worker_encoder


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, vocabulary: int = 1 << 16,
                      block_ids: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts in ascending ``id_col`` order and write them to the new folder ``path``.

    ``end_id`` follows every document; null and empty texts have only that.
    A block ends with the document that brings it to ``block_ids`` ids. Rows
    without an id come first; rows that repeat an id are documents of their
    own. Other columns are ignored.
    """
    shared, end = share_tokenizer(docs.sparkSession, tokenizer), end_id.to_bytes(4, "little")

    def encode(batches):
        encoder, names, lengths, parts = worker_encoder(shared), [], [], []

        def block():
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([names], pa.list_(kind)), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([len(ids)], pa.int64()), pa.array([encode_block(ids, vocabulary)], pa.binary())],
                names=["docs", "lengths", "n_ids", "ids"])

        filled = 0
        for batch in batches:
            kind = batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                names.append(name)
                lengths.append(len(ids) // 4)
                parts.append(ids)
                filled += lengths[-1]
                if filled >= block_ids:
                    yield block()
                    names, lengths, parts, filled = [], [], [], 0
        if names:
            yield block()

    kind_name = docs.schema[id_col].dataType.simpleString()
    place = F.monotonically_increasing_id()  # partition in the upper bits, row in the lower 33
    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
     .mapInArrow(encode, f"docs array<{kind_name}>, lengths array<long>, n_ids long, ids binary")
     .select(F.shiftright(place, 33).alias("shard"), place.bitwiseAND((1 << 33) - 1).alias("block"), "*")
     .write.parquet(path))


def _block_starts(blocks: DataFrame) -> DataFrame:
    """``(shard, block, first)``: ids in all blocks before each one; reads no ids."""
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    shards = shards.withColumn("shard_first", F.coalesce(F.sum("shard_ids").over(before().orderBy("shard")), F.lit(0)))
    within = F.coalesce(F.sum("n_ids").over(before("shard").orderBy("block")), F.lit(0))
    return (blocks.select("shard", "block", within.alias("in_shard"))
            .join(shards, "shard").select("shard", "block", (F.col("shard_first") + F.col("in_shard")).alias("first")))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Documents decoded from token files: ``id_col``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` (left out
    without ``with_ids``) and the checksum include the end id.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["docs"].dataType.elementType

    def decode(batches):
        for batch in batches:
            for first, names, lengths, coded in zip(*(column.to_pylist() for column in batch.columns)):
                ids, stops = decode_block(coded).astype("<u4"), np.cumsum(lengths)
                starts = stops - lengths
                columns = [pa.array(names, batch.column(1).type.value_type), pa.array(first + starts),
                           pa.array(lengths, pa.int64()),
                           pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, stops)], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(0, stops), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    columns, names=[id_col, "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    return (blocks.join(_block_starts(blocks), ["shard", "block"]).select("first", "docs", "lengths", "ids")
            .mapInArrow(decode, f"`{id_col}` {kind.simpleString()}, start long, n_tokens long, ids_crc32 long"
                        + ", ids array<int>" * with_ids))
