"""Numbered samples stored in chunks, with an index from sample number to chunk.

A store is a Parquet table with one folder per range of sample numbers. A small
table inside it lists each chunk's range, so that a lookup opens only the chunks it
needs. That list is written last: a store whose writing was cut short has none and
counts as absent.

A dataset that several jobs build and read gets a new store for every build, in a
folder of its own, and readers take the newest whole one. So a build never disturbs
another one, nor a job that still reads the store before.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormcast.session import new_run_id
from stormcast.sources.tables import table_exists

N_CHUNKS = 20
_INDEX = "_chunks"  # readers of the table skip names that begin with an underscore


def write_samples(samples: DataFrame, path: str, n_samples: int, keys: list[str], n_chunks: int = N_CHUNKS,
                  n_tasks: int | None = None, repeats: bool = True) -> None:
    """Replace the store at ``path``; ``keys`` begin with ``sample_idx`` and tell its rows apart.

    Sample ``i`` of ``n`` (from 0) goes to chunk ``floor(i * n_chunks / n)``: the
    chunks differ by one sample at most, none is empty when there are enough
    samples, and all rows of a sample are in one chunk. Rows are
    range-partitioned on ``keys``; exact repeats are dropped within that same
    partitioning (no second shuffle), and each task writes sorted files into the
    chunk folders that its range covers. Callers with many copies of one row
    should drop them before, since a range partition cannot collapse copies where
    they are read. Dropping repeats holds all of a task's rows in memory; pass
    ``repeats=False`` if the rows are known to differ.
    """
    spark = samples.sparkSession
    tasks = n_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = samples.repartitionByRange(tasks, *keys)
    chunked = ((ranged.dropDuplicates() if repeats else ranged)
               .withColumn("chunk", F.expr(f"sample_idx * {n_chunks} div {max(1, n_samples)}").cast("int"))
               .sortWithinPartitions(*keys))
    (chunked.write.mode("overwrite").option("partitionOverwriteMode", "static")
            .partitionBy("chunk").parquet(path))
    stored = spark.read.schema(chunked.schema).parquet(path)
    (stored.groupBy("chunk").agg(F.min("sample_idx").alias("first"), F.max("sample_idx").alias("last"))
     .coalesce(1).write.parquet(f"{path}/{_INDEX}"))


def new_build(dataset: str) -> str:
    """Where the next store of ``dataset`` goes; the names of later builds sort last."""
    return os.path.join(dataset, f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{new_run_id()}")


def latest_build(spark: SparkSession, dataset: str) -> str | None:
    """The newest whole store of ``dataset``, if there is one."""
    lists = f"{dataset}/*/{_INDEX}"
    if not table_exists(spark, lists):
        return None
    builds = [os.path.basename(file.split(f"/{_INDEX}/")[0]) for file in spark.read.parquet(lists).inputFiles()]
    return os.path.join(dataset, max(builds))


def read_samples(spark: SparkSession, path: str, schema: str, indices: Iterable[int] | None = None) -> DataFrame:
    """Stored rows, all or those of the samples named in ``indices``; unknown numbers give nothing.

    ``schema`` names the columns wanted, so that a store without samples can
    be read too. Only the folders of chunks that can hold a wanted sample are
    listed and opened.
    """
    rows = spark.read.schema(f"{schema}, chunk int").parquet(path)
    if indices is not None:
        wanted = sorted({int(i) for i in indices})
        # One row per chunk, whose number is fixed when the store is written.
        chunks = [c.chunk for c in spark.read.parquet(f"{path}/{_INDEX}").collect()
                  if any(c.first <= i <= c.last for i in wanted)]
        rows = rows.where(F.col("chunk").isin(chunks) & F.col("sample_idx").isin(wanted))
    return rows.drop("chunk")
