"""Session construction and shared-storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clocks, adaptive execution with skew
# splitting and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Frame rows are wide (a radar frame is ~300 KB): keep columnar read
    # batches and Arrow batches to Python at a size that fits task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Streaming aggregation state (one entry per counted grid cell) lives in
    # RocksDB on local disk, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def recommended_conf(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = 256 * 1024 * 1024,
                     shuffle_fraction: float = 0.25, max_per_core: int = 8) -> dict[str, str]:
    """Shuffle and scan sizing for a cluster run over ``input_bytes`` of input.

    Shuffle partitions are sized on the bytes a job shuffles, which after
    column pruning, filters and map-side partial aggregation is a fraction
    (``shuffle_fraction``) of what it reads, at about
    ``target_partition_bytes`` each. The count stays between two and
    ``max_per_core`` per core: every map task writes one block per reduce
    partition, so an unbounded count multiplies shuffle metadata, while
    adaptive execution merges partitions that come out small and splits
    skewed ones. Files are read in splits of half the target size.
    """
    wanted = -(-int(input_bytes * shuffle_fraction) // target_partition_bytes)
    partitions = min(max(2 * total_cores, wanted), max_per_core * total_cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "stormcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and streaming progress.

    Uses the context's checkpoint folder, else the cluster's
    ``spark.checkpoint.dir`` setting, else a folder in the warehouse. These
    files must live on storage every executor (and a restarted driver) can
    reach, never on one machine's local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        # Unset (as in local runs): keep checkpoints beside the warehouse tables.
        root = os.path.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the tables jobs write (the session's warehouse)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_id() -> str:
    """Identifier of one job run, used to name the files a run writes."""
    return uuid.uuid4().hex[:12]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's files."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{new_run_id()}")


def ship_code_to_workers(*modules: str) -> None:
    """Send the named packages' Python functions to workers by value.

    Jobs that run Python on executors (Pandas UDFs, model scoring) then work
    on clusters where this package is not installed on every node.
    """
    import sys

    from pyspark import cloudpickle

    for name in modules or ("stormcast",):
        cloudpickle.register_pickle_by_value(sys.modules[name])
