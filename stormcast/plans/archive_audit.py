"""The stored image archive held against the catalog that describes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormcast.operators.frames import IDENTITY, with_identity
from stormcast.schemas import LIGHTNING_TYPE
from stormcast.sources.tables import read_table


def archive_completeness_audit(catalog: DataFrame, frames: DataFrame) -> DataFrame:
    """Per event and raster sensor of either table: frames missing, repeated and in conflict.

    The catalog's minute offsets say how many frames there should be.
    ``missing_frames`` lists the frame numbers among these that aren't stored,
    ``repeated_rows`` counts exact copies and ``conflicting_frames`` frame
    numbers stored with different contents. Frames are told apart by hashes of
    their pixels, taken where they are read; no pixels are shuffled.
    """
    keys = ["id", "img_type"]
    raster = ~F.col("img_type").eqNullSafe(LIGHTNING_TYPE)
    versions = with_identity(frames.where(raster)).groupBy(*IDENTITY).agg(F.count("*").alias("rows"))
    numbers = versions.groupBy(*keys, "frame").agg(F.count("*").alias("versions"), F.sum("rows").alias("rows"))
    stored = numbers.groupBy(*keys).agg(
        F.collect_set("frame").alias("frames"), F.sum(F.col("rows") - F.col("versions")).alias("repeated_rows"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("conflicting"))
    listed = catalog.where(raster).groupBy(*keys).agg(
        F.count("*").alias("catalog_rows"), F.max(F.size(F.split("minute_offsets", ":"))).alias("expected"))
    # Stacked and grouped rather than joined, so that rows without a sensor or id meet too.
    nothing = lambda kind: F.lit(None).cast(kind)
    both = (stored.select(*keys, "frames", "repeated_rows", "conflicting", nothing("long").alias("catalog_rows"),
                          nothing("int").alias("expected"))
            .unionByName(listed.select(*keys, nothing("array<int>").alias("frames"), nothing("long").alias("repeated_rows"),
                                       nothing("long").alias("conflicting"), "catalog_rows", "expected")))
    zero = lambda name: F.coalesce(F.max(name), F.lit(0))
    audit = both.groupBy(*keys).agg(
        zero("catalog_rows").alias("catalog_rows"), zero("expected").cast("int").alias("expected_frames"),
        F.coalesce(F.max("frames"), F.array().cast("array<int>")).alias("frames"),
        zero("repeated_rows").alias("repeated_rows"), zero("conflicting").cast("int").alias("conflicting_frames"))
    wanted = F.when(F.col("expected_frames") > 0, F.sequence(F.lit(0), F.col("expected_frames") - 1)).otherwise(
        F.array().cast("array<int>"))
    return audit.select(*keys, "catalog_rows", "expected_frames", F.size("frames").alias("stored_frames"),
                        F.array_sort(F.array_except(wanted, "frames")).alias("missing_frames"), "repeated_rows",
                        "conflicting_frames")


def archive_completeness_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return archive_completeness_audit(read_table(spark, root, "event_catalog"), read_table(spark, root, "sensor_frames"))


# Expected frame numbers per catalog row, against distinct rows of stored frames.
ARCHIVE_COMPLETENESS_SQL = """
WITH c AS (SELECT id, img_type, count(*) AS n, max(len(string_split(minute_offsets, ':'))) AS expected
           FROM event_catalog WHERE img_type <> 'lght' GROUP BY 1, 2),
d AS (SELECT id, img_type, frame, height, width, pixels, count(*) AS copies
      FROM sensor_frames WHERE img_type <> 'lght' GROUP BY ALL),
f AS (SELECT id, img_type, frame, count(*) AS versions, sum(copies) AS copies FROM d GROUP BY 1, 2, 3),
s AS (SELECT id, img_type, list(frame) AS frames, sum(copies - versions) AS repeated,
             count(CASE WHEN versions > 1 THEN 1 END) AS conflicting FROM f GROUP BY 1, 2),
j AS (SELECT coalesce(c.id, s.id) AS id, coalesce(c.img_type, s.img_type) AS img_type, coalesce(n, 0) AS n,
             coalesce(expected, 0) AS expected, coalesce(frames, []) AS frames, repeated, conflicting
      FROM c FULL JOIN s ON c.id = s.id AND c.img_type = s.img_type)
SELECT id, img_type, n AS catalog_rows, CAST(expected AS INTEGER) AS expected_frames, CAST(len(frames) AS INTEGER) AS stored_frames,
       list_filter(range(expected), lambda k: NOT list_contains(frames, k)) AS missing_frames,
       CAST(coalesce(repeated, 0) AS BIGINT) AS repeated_rows, CAST(coalesce(conflicting, 0) AS INTEGER) AS conflicting_frames
FROM j"""
