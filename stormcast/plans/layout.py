"""Storage layouts that let reads skip whole folders.

The archive is organized by sensor and year. Writing the catalog partitioned
by ``img_type`` and ``year`` (and frames by ``img_type``) turns the common
per-sensor, per-period filters into partition pruning: Spark lists and reads
only the matching folders. Within a partition rows are range-partitioned and
sorted by event and frame, so Parquet row-group statistics also narrow
id-restricted reads. The range key ends with each row's position in its
input, so one event stored in very many rows (or many copies of one row) is
split over several writer tasks instead of landing in one.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormcast.session import warehouse_root
from stormcast.sources.tables import read_table


def _spread_by_range(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """Range-partition ``df`` into ``n`` tasks on ``order`` and sort each task by it.

    A final tie-break on the row's position in its input lets range bounds
    fall inside a single value of ``order``. The position is fixed by the
    input files, so a recomputed task sees the same rows.
    """
    spread = df.withColumn("_pos", F.monotonically_increasing_id())
    return (spread.repartitionByRange(n, *order, "_pos").sortWithinPartitions(*order, "_pos")
                  .drop("_pos"))


def write_catalog_by_sensor_year(catalog: DataFrame, path: str, n_tasks: int | None = None) -> DataFrame:
    """Replace ``path`` with the catalog partitioned by ``img_type`` and ``year`` of ``time_utc``."""
    spark = catalog.sparkSession
    n = n_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = catalog.withColumn("year", F.year("time_utc"))
    (_spread_by_range(laid, n, ["img_type", "year", "id"])
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("img_type", "year").parquet(path))
    return spark.read.schema(laid.schema).parquet(path)


def write_frames_by_sensor(frames: DataFrame, path: str, n_tasks: int | None = None) -> DataFrame:
    """Replace ``path`` with frame rows partitioned by ``img_type``, sorted by id and frame."""
    spark = frames.sparkSession
    n = n_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (_spread_by_range(frames, n, ["img_type", "id", "frame"])
           .write.mode("overwrite").option("partitionOverwriteMode", "static")
           .partitionBy("img_type").parquet(path))
    return spark.read.schema(frames.schema).parquet(path)


def read_catalog_partitions(spark: SparkSession, path: str, img_types: Sequence[str] | None = None,
                            years: Sequence[int] | None = None) -> DataFrame:
    """Catalog rows of the given sensors and years, reading only their folders."""
    df = spark.read.parquet(path)
    if img_types is not None:
        df = df.filter(F.col("img_type").isin(list(img_types)))
    if years is not None:
        df = df.filter(F.col("year").isin([int(y) for y in years]))
    return df


def catalog_sensor_year_layout_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the catalog by sensor and year; report rows and events per stored partition."""
    stored = write_catalog_by_sensor_year(read_table(spark, root, "event_catalog"),
                                          os.path.join(warehouse_root(spark), "catalog_by_sensor_year"))
    return stored.groupBy("img_type", "year").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.count_distinct("id").alias("n_events"))


CATALOG_SENSOR_YEAR_LAYOUT_SQL = """
SELECT img_type, CAST(year(time_utc) AS INTEGER) AS year, count(*) AS n_rows, count(DISTINCT id) AS n_events
FROM event_catalog GROUP BY 1, 2"""
