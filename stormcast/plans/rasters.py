"""Image-frame jobs: statistics, timestamps, unit decoding, scaling and histograms.

Frames are rows ``(id, img_type, frame, height, width, pixels)`` with pixel
``(y, x)`` at ``y * width + x``. Exact repeated frame rows are removed where a
job counts pixels; element-wise transforms keep every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stormcast.functions import pixels as px
from stormcast.functions.times import plus_minutes
from stormcast.operators.frames import distinct_reductions, distinct_value_counts, distinct_value_totals
from stormcast.operators.sizing import broadcast_if_small
from stormcast.schemas import LIGHTNING_TYPE
from stormcast.sources.tables import read_table

QUANTILES = (0.5, 0.9, 0.99)


def distinct_frames(frames: DataFrame) -> DataFrame:
    """Frame rows with exact repeats removed."""
    return frames.dropDuplicates()


def frame_stats(frames: DataFrame, missing: dict[str, int] | None = None) -> DataFrame:
    """Per (id, img_type): distinct frames, least and greatest value, missing-value share.

    ``missing`` maps a sensor to its missing-data marker (vil: 255); sensors
    without one report 0. Each row is reduced to a few numbers where it is
    read; exact repeats are removed among those small rows.
    """
    markers = missing if missing is not None else {"vil": px.VIL_MISSING}
    marker = F.try_element_at(F.create_map(*[x for k, v in markers.items() for x in (F.lit(k), F.lit(v))]),
                              F.col("img_type"))
    n_missing = F.when(marker.isNull(), F.lit(0)).otherwise(
        F.size("pixels") - F.size(F.array_remove("pixels", marker)))
    per_frame = distinct_reductions(frames, _lo=F.array_min("pixels"), _hi=F.array_max("pixels"),
                                    _n=F.size("pixels"), _miss=n_missing)
    return per_frame.groupBy("id", "img_type").agg(
        F.count_distinct("frame").cast("int").alias("n_frames"),
        F.min("_lo").cast("int").alias("data_min"), F.max("_hi").cast("int").alias("data_max"),
        (F.try_divide(F.sum("_miss").cast("double"), F.sum("_n").cast("double")) * 100).alias("pct_missing"))


def frame_timestamps(catalog: DataFrame) -> DataFrame:
    """Each raster catalog row's frames with ``time_utc`` plus the frame's minute offset."""
    rows = catalog.dropDuplicates().filter(F.col("img_type") != LIGHTNING_TYPE)
    exploded = rows.select("id", "img_type", "time_utc",
                           F.posexplode(F.split("minute_offsets", ":")).alias("frame", "_off"))
    minutes = F.when(F.col("_off").rlike(r"^[+-]?[0-9]+$"), F.col("_off").try_cast("int"))
    return exploded.select("id", "img_type", F.col("frame").cast("int").alias("frame"),
                           plus_minutes(F.col("time_utc"), minutes).alias("frame_time"))


def vil_pixel_quantiles(catalog: DataFrame, frames: DataFrame,
                        quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Monthly exact quantiles of radar pixel values (rank ``ceil(q n)``, from 1).

    A month becomes a value histogram with at most one row per distinct value,
    counted where the pixels are read; the quantile is the least value whose
    cumulative count reaches the rank.
    """
    months = (catalog.filter(F.col("img_type") == "vil").groupBy("id")
                     .agg(F.date_format(F.min("time_utc"), "yyyy-MM").alias("month"))
                     .withColumnRenamed("id", "_id"))
    dated = frames.filter(F.col("img_type") == "vil").join(broadcast_if_small(months), F.col("id") == F.col("_id"))
    hist = distinct_value_totals(dated, "month").select("month", F.col("value").alias("v"), F.col("n").alias("c"))
    upto = Window.partitionBy("month").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("c").over(upto)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("month")))
    aggs = [F.first("n").cast("bigint").alias("n_pixels")]
    for q in quantiles:
        rank = F.ceil(F.col("n") * F.lit(q))
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("v"))).cast("int")
                    .alias(f"p{int(round(q * 100))}"))
    return cum.groupBy("month").agg(*aggs)


def vil_standardization_fit(frames: DataFrame) -> DataFrame:
    """Count, mean and population standard deviation of all stored radar values.

    Built from one histogram of all distinct frame rows' values, so sums are exact
    integers and the per-pixel work is a code-generated aggregation.
    """
    hist = distinct_value_totals(frames.filter(F.col("img_type") == "vil"))
    v = F.col("value").cast("bigint")
    tot = hist.agg(F.sum("n").alias("n"), F.sum(v * F.col("n")).cast("double").alias("s"),
                   F.sum(v * v * F.col("n")).cast("double").alias("ss"))
    mean = F.col("s") / F.col("n")
    return tot.select(F.col("n").cast("bigint").alias("n_pixels"), mean.alias("mean"),
                      F.sqrt(F.greatest(F.col("ss") / F.col("n") - mean * mean, F.lit(0.0))).alias("std"))


def vil_level_histogram(frames: DataFrame) -> DataFrame:
    """Pixel count per (id, frame, display band) of distinct radar frames."""
    per_row = distinct_value_counts(frames.filter(F.col("img_type") == "vil"), px.band_of(F.col("_v")))
    return per_row.groupBy("id", "frame", F.col("value").alias("band")).agg(F.sum("n").cast("bigint").alias("n"))


def select_frames(frames: DataFrame, wanted: Sequence[int]) -> DataFrame:
    """Frame rows whose frame number is in ``wanted`` (the filter reaches the scan)."""
    return frames.filter(F.col("frame").isin([int(f) for f in wanted]))


def cast_pixels(frames: DataFrame, to: str = "float") -> DataFrame:
    """Pixels converted from the stored integer type to ``array<to>``."""
    return frames.withColumn("pixels", F.col("pixels").cast(f"array<{to}>"))


def every_third_frame(frames: DataFrame) -> DataFrame:
    """Distinct frame rows of frames 0, 3, ..., 48."""
    return distinct_frames(select_frames(frames, range(0, 49, 3)))


# ------------------------------------------------------------------- jobs


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_frames")


def frame_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return frame_stats(_frames(spark, root))


def frame_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    return frame_timestamps(read_table(spark, root, "event_catalog"))


def physical_units_decode_job(spark: SparkSession, root: str) -> DataFrame:
    f = _frames(spark, root)
    return f.select("id", "img_type", "frame", px.decode_physical(F.col("pixels"), F.col("img_type")).alias("values"))


def frame_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    f = _frames(spark, root)
    return f.select("id", "img_type", "frame", px.normalize(F.col("pixels"), F.col("img_type")).alias("z"))


def standardized_vil_frames_job(spark: SparkSession, root: str) -> DataFrame:
    f = _frames(spark, root).filter(F.col("img_type") == "vil")
    return f.select("id", "frame", px.standardize(F.col("pixels")).alias("z"))


def vil_level_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return vil_level_histogram(_frames(spark, root))


def display_scaling_job(spark: SparkSession, root: str) -> DataFrame:
    f = _frames(spark, root)
    return f.select("id", "img_type", "frame", px.display_scale(F.col("pixels"), F.col("img_type")).alias("scaled"))


def every_third_frame_job(spark: SparkSession, root: str) -> DataFrame:
    return every_third_frame(_frames(spark, root))


def vil_pixel_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return vil_pixel_quantiles(read_table(spark, root, "event_catalog"), _frames(spark, root))


def vil_standardization_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return vil_standardization_fit(_frames(spark, root))


# ------------------------------------------------------- reference SQL (DuckDB)

FRAME_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_frames)
SELECT id, img_type, CAST(count(DISTINCT frame) AS INTEGER) AS n_frames,
       CAST(min(list_min(pixels)) AS INTEGER) AS data_min, CAST(max(list_max(pixels)) AS INTEGER) AS data_max,
       100.0 * sum(CASE WHEN img_type = 'vil' THEN len(list_filter(pixels, lambda p: p = 255)) ELSE 0 END)
             / sum(len(pixels)) AS pct_missing
FROM d GROUP BY id, img_type"""

FRAME_TIMESTAMPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM event_catalog WHERE img_type <> 'lght'),
e AS (SELECT id, img_type, time_utc, unnest(string_split(minute_offsets, ':')) AS off,
             unnest(range(len(string_split(minute_offsets, ':')))) AS frame FROM d)
SELECT id, img_type, CAST(frame AS INTEGER) AS frame,
       CASE WHEN regexp_matches(off, '^[+-]?[0-9]+$') THEN time_utc + to_minutes(CAST(off AS INTEGER)) END AS frame_time
FROM e"""

PHYSICAL_UNITS_DECODE_SQL = """
SELECT id, img_type, frame, CASE img_type
  WHEN 'vis' THEN list_transform(pixels, lambda x: x * 1e-4)
  WHEN 'ir069' THEN list_transform(pixels, lambda x: x * 1e-2)
  WHEN 'ir107' THEN list_transform(pixels, lambda x: x * 1e-2)
  WHEN 'vil' THEN list_transform(pixels, lambda x: CASE WHEN x <= 5 THEN 0.0 WHEN x <= 18 THEN (x - 2) / 90.66
                                                   ELSE exp((x - 83.9) / 38.9) END) END AS "values"
FROM sensor_frames"""

FRAME_NORMALIZE_SQL = """
SELECT id, img_type, frame, CASE img_type
  WHEN 'vil' THEN list_transform(pixels, lambda x: (x - 30.0) * 0.02)
  WHEN 'vis' THEN list_transform(pixels, lambda x: (x - 0.0) * 0.0002)
  WHEN 'ir069' THEN list_transform(pixels, lambda x: (x + 4500.0) * 0.001)
  WHEN 'ir107' THEN list_transform(pixels, lambda x: (x + 1000.0) * 0.001) END AS z
FROM sensor_frames"""

STANDARDIZED_VIL_FRAMES_SQL = """
SELECT id, frame, list_transform(pixels, lambda x: CAST((x - 33.44) / 47.54 AS FLOAT)) AS z
FROM sensor_frames WHERE img_type = 'vil'"""

VIL_LEVEL_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_frames WHERE img_type = 'vil'),
v AS (SELECT id, frame, unnest(pixels) AS v FROM d)
SELECT id, frame, CAST(CASE WHEN v < 0 THEN -1 WHEN v >= 255 THEN 10
       ELSE len(list_filter([0, 16, 31, 59, 74, 100, 133, 160, 181, 219, 255], lambda l: l <= v)) - 1 END AS INTEGER) AS band,
       count(*) AS n
FROM v GROUP BY 1, 2, 3"""

DISPLAY_SCALING_SQL = """
SELECT id, img_type, frame, CASE img_type
  WHEN 'vis' THEN list_transform(pixels, lambda x: least(greatest((x - 0.0) / 10000.0, 0.0), 1.0))
  WHEN 'ir069' THEN list_transform(pixels, lambda x: least(greatest((x + 8000.0) / 7000.0, 0.0), 1.0))
  WHEN 'ir107' THEN list_transform(pixels, lambda x: least(greatest((x + 7000.0) / 9000.0, 0.0), 1.0))
  WHEN 'vil' THEN list_transform(pixels, lambda x: CAST(x AS DOUBLE)) END AS scaled
FROM sensor_frames"""

EVERY_THIRD_FRAME_SQL = "SELECT DISTINCT * FROM sensor_frames WHERE frame % 3 = 0 AND frame BETWEEN 0 AND 48"

VIL_STANDARDIZATION_FIT_SQL = """
WITH v AS (SELECT unnest(pixels) AS v FROM (SELECT DISTINCT * FROM sensor_frames WHERE img_type = 'vil'))
SELECT count(*) AS n_pixels, avg(v) AS mean, stddev_pop(v) AS std FROM v"""

VIL_PIXEL_QUANTILES_SQL = """
WITH m AS (SELECT id, strftime(min(time_utc), '%Y-%m') AS month FROM event_catalog
           WHERE img_type = 'vil' GROUP BY id),
v AS (SELECT m.month, unnest(d.pixels) AS v
      FROM (SELECT DISTINCT * FROM sensor_frames WHERE img_type = 'vil') d JOIN m ON d.id = m.id),
h AS (SELECT month, v, count(*) AS c FROM v GROUP BY 1, 2),
c AS (SELECT month, v, sum(c) OVER (PARTITION BY month ORDER BY v) AS cum,
             sum(c) OVER (PARTITION BY month) AS n FROM h)
SELECT month, max(n) AS n_pixels,
       CAST(min(CASE WHEN cum >= ceil(n * 0.5) THEN v END) AS INTEGER) AS p50,
       CAST(min(CASE WHEN cum >= ceil(n * 0.9) THEN v END) AS INTEGER) AS p90,
       CAST(min(CASE WHEN cum >= ceil(n * 0.99) THEN v END) AS INTEGER) AS p99
FROM c GROUP BY month"""
