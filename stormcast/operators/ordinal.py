"""Gapless global positions without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
task. Here rows are range-partitioned on the sort key, numbered within each
range, and shifted by the sizes of the ranges before them. Only the per-range
counts (one row per range) are combined in one place, and that small table
is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stormcast.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_ordinal(df: DataFrame, order: list[str | Column], name: str = "position",
                   total_name: str | None = None, n_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (no two rows tie). With ``total_name``,
    also add the number of rows. The ordered rows are
    checkpointed to the shared checkpoint folder, which keeps positions fixed
    if executors are lost and spares later stages the sort.
    """
    spark = df.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_range", F.shiftright("_mid", _LOCAL_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    # Sampled ranges can differ each time they are computed, so the ranged rows
    # are stored before they are counted: counts and rows always agree.
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_range").alias("_r"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    out = (ranged.join(F.broadcast(offsets), F.col("_range") == F.col("_r"))
                 .withColumn(name, F.col("_offset") + F.col("_local")))
    if total_name:
        out = out.withColumn(total_name, F.col("_total"))
    return out.drop("_mid", "_range", "_local", "_r", "_offset", "_total")


def seeded_order_key(seed: int, epoch: int, key: Column) -> Column:
    """Pseudo-random sort key that depends only on seed, epoch and the key value."""
    return F.xxhash64(F.lit(int(seed)), F.lit(int(epoch)), key)
