"""Exact-repeat handling for frame rows without shuffling pixel arrays.

Frame rows repeat exactly at times. Removing repeats with ``dropDuplicates``
over the whole row would shuffle every pixel array. Jobs that only need
per-frame reductions instead reduce each row where it is read, tag it with a
compact identity (its key columns plus two independent hashes of the pixel
array, 96 bits together), and remove repeats among these small rows. Exact
copies share an identity and identical reductions; two different rows would
need to collide in both hashes to be confused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stormcast.operators.sizing import broadcast_if_small

KEYS = ["id", "img_type", "frame", "height", "width"]
IDENTITY = [*KEYS, "_fp1", "_fp2"]


def with_identity(frames: DataFrame) -> DataFrame:
    """Add the pixel-array hashes that, with the key columns, identify a frame row."""
    return frames.withColumn("_fp1", F.xxhash64("pixels")).withColumn("_fp2", F.hash("pixels"))


def distinct_reductions(frames: DataFrame, **reductions: Column) -> DataFrame:
    """One row per distinct frame row: key columns plus per-row ``reductions``.

    Reductions are computed on each row's pixel array before any shuffle;
    only identities and reductions are exchanged to drop repeats.
    """
    tagged = with_identity(frames)
    cols = [F.col(c) for c in IDENTITY] + [expr.alias(name) for name, expr in reductions.items()]
    return tagged.select(*cols).dropDuplicates(IDENTITY).drop("_fp1", "_fp2")


def distinct_value_counts(frames: DataFrame, value: Column | None = None) -> DataFrame:
    """Per distinct frame row and value, the number of its pixels with that value.

    ``value`` maps the exploded pixel column ``_v`` to the counted value
    (default: the pixel itself). Counts are reduced map-side per (row, value)
    in one pass over the pixels; the number of copies of a row is counted in
    the same pass (its pixels at position 0) and divided out, so each
    distinct row counts once. The copy count is spread over a row's value
    counts with a window on the compact per-row histogram.
    """
    tagged = with_identity(frames)
    v = value if value is not None else F.col("_v")
    exploded = (tagged.select(*IDENTITY, F.posexplode("pixels").alias("_pos", "_v"))
                      .select(*IDENTITY, v.alias("value"), "_pos"))
    counts = exploded.groupBy(*IDENTITY, "value").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_pos") == 0, 1)).alias("_first"))
    copies = F.sum("_first").over(Window.partitionBy(*IDENTITY))
    return counts.select(*KEYS, "value", (F.col("_n") / copies).cast("bigint").alias("n"))


def distinct_value_totals(frames: DataFrame, *by: str) -> DataFrame:
    """How many pixels of distinct frame rows have each ``value``, over all rows alike in the columns ``by``.

    The copies of a row are counted first. Pixels are then summed up apart for
    rows with one copy, two copies and so on, and each sum is divided by that
    number. So tasks keep one small row per frame and then one per value,
    never the values of every frame.
    """
    tagged = with_identity(frames)
    repeated = (tagged.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
                .select("_copies", *[F.col(c).alias(f"_of_{c}") for c in IDENTITY]))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in IDENTITY]
    return (tagged.join(broadcast_if_small(repeated), same, "left")
            .select(*by, F.coalesce("_copies", F.lit(1)).alias("_copies"), F.explode("pixels").alias("value"))
            .groupBy(*by, "_copies", "value").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*by, "value").agg(F.sum(F.expr("_n div _copies")).alias("n")))


def distinct_on_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows of ``df``, hash-partitioned on ``keys`` by a single shuffle.

    Each key gathers the set of its distinct remaining columns (as structs,
    so NULL values are kept). The set is built partially on the map side,
    so a group of exact copies, however large, collapses to one row per task
    before the shuffle, and joins on ``keys`` reuse the resulting
    partitioning. A key's set holds only its distinct rows, which for frames
    is one per stored version.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).dropDuplicates()
    return (df.groupBy(*keys).agg(F.collect_set(F.struct(*rest)).alias("_rows"))
              .select(*keys, F.explode("_rows").alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))
