"""Lineage cuts on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormcast.session import checkpoint_root, scratch_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps then neither recompute it nor see other rows after an executor
    is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame) -> DataFrame:
    """Like ``stored``, as a compressed Parquet table: smaller, and later steps read only the columns they use."""
    path = scratch_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
