"""Table sources and sinks on a Parquet warehouse.

Tables are Parquet folders. Jobs write through two sinks:

* ``overwrite_table`` replaces a table as a whole (a rerun gives the same table);
* ``append_table`` adds one run's rows as a ``load_id=<run>`` partition, so each
  run's rows stay addressable and a rerun appends them again.

Each sink returns the rows it stored, read back from storage, so callers never
recompute the plan that produced them.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormcast.session import new_run_id


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def full_location(path: str) -> str:
    """``path`` made absolute, so that it names one place from any working folder; URIs stay as they are."""
    return path if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path) else os.path.abspath(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table.

    Only a missing or empty folder means no; any other error, such as storage
    that fails for a moment, is raised.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def table_version(*tables: DataFrame) -> str:
    """A name for the present content of tables that are read from files, by the files' names, sizes and times.

    No column of the tables is read.
    """
    file = [F.col(f"_metadata.{part}") for part in ("file_path", "file_size", "file_modification_time")]
    sums = [table.select(F.xxhash64(*file).alias("file")).distinct().agg(F.bit_xor("file")).first()[0] for table in tables]
    return "_".join(f"{(value or 0) % (1 << 64):016x}" for value in sums)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, run_id: str | None = None) -> DataFrame:
    """Append ``df`` to the table at ``path`` and return the rows this run added.

    The rows land in partition ``load_id=<run_id>``; the table is created when
    absent. Reading ``path`` as a whole shows every run with its ``load_id``.
    """
    run_id = run_id or new_run_id()
    part = os.path.join(path, f"load_id={run_id}")
    df.write.mode("append").parquet(part)
    return df.sparkSession.read.parquet(part)
