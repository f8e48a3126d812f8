"""Selecting training samples from the event catalog.

An event (``id``) has one catalog row per sensor. A sample is an event that,
after time and data-quality filters, has exactly one row for each requested
sensor. Selected samples are pivoted into a sample index, numbered in id
order (or a seeded shuffle), cut into batches and sharded across workers.

Per-event tests use one grouped aggregation (partial on the map side), never
a window over an event, so a hot event id costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormcast.operators.ordinal import global_ordinal, seeded_order_key
from stormcast.operators.sizing import broadcast_if_small
from stormcast.schemas import CATALOG_NAMES, LIGHTNING_TYPE, RASTER_TYPES
from stormcast.sources.tables import read_table

# Defaults of the nowcasting selection: events after this time, radar and lightning.
DEFAULT_AFTER = "2019-06-01 00:00:00"
DEFAULT_TYPES = ("vil", "lght")
DEFAULT_BATCH = 8


def filter_time_range(catalog: DataFrame, after: str | None = None,
                      until: str | None = None) -> DataFrame:
    """Rows with ``after < time_utc <= until``; either bound may be omitted."""
    out = catalog
    if after is not None:
        out = out.filter(F.col("time_utc") > F.lit(after).cast("timestamp_ntz"))
    if until is not None:
        out = out.filter(F.col("time_utc") <= F.lit(until).cast("timestamp_ntz"))
    return out


def filter_time_of_day(catalog: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Rows whose ``time_utc`` passes ``predicate`` (a Column -> Column function)."""
    return catalog.filter(predicate(F.col("time_utc")))


def complete_data(catalog: DataFrame) -> DataFrame:
    """Rows with no missing data (``pct_missing = 0``; NULL fails)."""
    return catalog.filter(F.col("pct_missing") == 0)


def select_rows(catalog: DataFrame, types: Sequence[str] = DEFAULT_TYPES,
                after: str | None = DEFAULT_AFTER, until: str | None = None,
                row_filter: Callable[[DataFrame], DataFrame] | None = complete_data) -> DataFrame:
    """Catalog rows passing the time and row filters, of the requested sensors only."""
    out = filter_time_range(catalog, after, until)
    if row_filter is not None:
        out = row_filter(out)
    return out.filter(F.col("img_type").isin(list(types)))


def sample_index(catalog: DataFrame, types: Sequence[str] = DEFAULT_TYPES,
                 after: str | None = DEFAULT_AFTER, until: str | None = None,
                 row_filter: Callable[[DataFrame], DataFrame] | None = complete_data) -> DataFrame:
    """One row per event with exactly one row of each requested sensor.

    Columns: ``id``, then ``<type>_filename`` and ``<type>_index`` per sensor;
    the lightning index is the event id itself, since flashes are keyed by event.
    An event with a repeated requested sensor is dropped entirely. Rows of
    other sensors are filtered out first, so they never affect the test.
    """
    rows = select_rows(catalog, types, after, until, row_filter)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for t in types:
        is_t = F.col("img_type") == t
        aggs += [F.count(F.when(is_t, 1)).alias(f"_has_{t}"),
                 F.max(F.when(is_t, F.col("file_name"))).alias(f"{t}_filename"),
                 F.max(F.when(is_t, F.col("file_index"))).alias(f"{t}_index")]
    per_event = rows.groupBy("id").agg(*aggs)
    keep = F.col("_rows") == len(types)
    for t in types:
        keep = keep & (F.col(f"_has_{t}") == 1)
    cols = ["id"]
    for t in types:
        index = F.col("id") if t == LIGHTNING_TYPE else F.col(f"{t}_index")
        cols += [F.col(f"{t}_filename"), index.alias(f"{t}_index")]
    return per_event.filter(keep).select(*cols)


def required_files(index: DataFrame, types: Sequence[str] = DEFAULT_TYPES) -> DataFrame:
    """Per sensor, the distinct files the samples need and how many samples need each."""
    stacked = index.select("id", F.explode(F.array(*[
        F.struct(F.lit(t).alias("img_type"), F.col(f"{t}_filename").alias("file_name"))
        for t in types])).alias("_f")).select("id", "_f.*")
    return stacked.groupBy("img_type", "file_name").agg(F.count_distinct("id").alias("n_events"))


def numbered_samples(index: DataFrame) -> DataFrame:
    """Samples in id order (binary) with ``position`` from 0 and ``n_samples``."""
    return global_ordinal(index.select("id"), ["id"], "position", "n_samples")


def assign_batches(numbered: DataFrame, batch_size: int = DEFAULT_BATCH,
                   max_batches: int | None = None) -> DataFrame:
    """``batch = floor(position / batch_size)``; drop the incomplete last batch.

    With ``max_batches``, keep at most that many batches.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    n_batches = F.floor(F.col("n_samples") / batch_size)
    if max_batches is not None:
        n_batches = F.least(n_batches, F.lit(max_batches))
    batch = F.floor(F.col("position") / batch_size)
    return numbered.withColumn("batch", batch.cast("bigint")).filter(F.col("batch") < n_batches)


def batch_count(index: DataFrame, batch_size: int = DEFAULT_BATCH, max_batches: int | None = None) -> DataFrame:
    """Number of full batches: ``floor(n / batch_size)``, capped by ``max_batches``."""
    n = F.floor(F.count(F.lit(1)) / batch_size)
    if max_batches is not None:
        n = F.least(n, F.lit(max_batches))
    return index.agg(n.cast("bigint").alias("n_batches"))


def unwrap_time(index: DataFrame, n_frames: int = 49) -> DataFrame:
    """One single-frame sample per event and frame (``frame`` 0 .. n_frames-1)."""
    return index.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_frames - 1))).alias("frame"))


def lookup_event(catalog: DataFrame, ids: DataFrame | Sequence[str], img_type: str | None = None) -> DataFrame:
    """Catalog rows of the given events (a list, or a DataFrame with ``id``), optionally one sensor."""
    out = catalog if img_type is None else catalog.filter(F.col("img_type") == img_type)
    if isinstance(ids, DataFrame):
        return out.join(broadcast_if_small(ids.select("id").distinct()), "id", "left_semi")
    return out.filter(F.col("id").isin(list(ids)))


def batch_range(batched: DataFrame, offset: int = 0, n_batches: int = -1) -> DataFrame:
    """Batches ``offset .. offset + n_batches - 1`` (-1: all from offset), clipped at the end."""
    out = batched.filter(F.col("batch") >= offset)
    if n_batches != -1:
        out = out.filter(F.col("batch") < offset + n_batches)
    return out


def strided(numbered: DataFrame, rank: int, size: int, end: int | Column | None = None,
            position: str = "position") -> DataFrame:
    """Positions ``rank, rank + size, ...`` below ``end`` (all when ``end`` is None)."""
    if size <= 0 or rank < 0:
        raise ValueError("size must be positive and rank non-negative")
    p = F.col(position)
    cond = (p >= rank) & (F.pmod(p - rank, F.lit(size)) == 0)
    if end is not None:
        cond = cond & (p < (end if isinstance(end, Column) else F.lit(end)))
    return numbered.filter(cond)


def shuffled_samples(index: DataFrame, seed: int, epochs: Sequence[int]) -> DataFrame:
    """Per epoch, the samples in a seeded pseudo-random order with positions from 0.

    The order depends only on seed, epoch and the set of ids. All epochs are
    numbered in one distributed pass over ``(epoch, key, id)``; an epoch's
    positions start after the rows of the epochs before it.
    """
    ids = index.select("id")
    per_epoch = None
    for e in epochs:
        part = ids.select(F.lit(int(e)).alias("epoch"), "id",
                          seeded_order_key(seed, e, F.col("id")).alias("_key"))
        per_epoch = part if per_epoch is None else per_epoch.unionByName(part)
    numbered = global_ordinal(per_epoch, ["epoch", "_key", "id"], "_global", "_all")
    n = F.col("_all") / F.lit(len(epochs))
    epoch_rank = F.array_position(F.array(*[F.lit(int(e)) for e in sorted(epochs)]), F.col("epoch")) - 1
    position = (F.col("_global") - epoch_rank * n).cast("bigint")
    return numbered.select(F.col("epoch").cast("int").alias("epoch"), "id",
                           position.alias("position"), n.cast("bigint").alias("n_samples"))


def complete_event_ids(catalog: DataFrame, types: Sequence[str] = RASTER_TYPES) -> DataFrame:
    """Distinct ids with at least one row for each sensor in ``types``."""
    return (catalog.filter(F.col("img_type").isin(list(types)))
                   .groupBy("id").agg(F.count_distinct("img_type").alias("_n"))
                   .filter(F.col("_n") == len(types)).select("id"))


def last_event_rows(catalog: DataFrame, types: Sequence[str] = RASTER_TYPES) -> DataFrame:
    """All catalog rows of the greatest complete id (binary order)."""
    last = complete_event_ids(catalog, types).agg(F.max("id").alias("_last"))
    # A global aggregate: exactly one row, so broadcasting it is safe.
    return catalog.join(F.broadcast(last), F.col("id") == F.col("_last"), "left_semi")


# ------------------------------------------------------------------- jobs


def _index(spark: SparkSession, root: str) -> DataFrame:
    return sample_index(read_table(spark, root, "event_catalog"))


def aligned_sample_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Radar-and-lightning sample index of complete events after 2019-06-01."""
    return _index(spark, root)


def complete_event_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of events with imagery from all four raster sensors."""
    ids = complete_event_ids(read_table(spark, root, "event_catalog"))
    return ids.agg(F.count(F.lit(1)).alias("n_events"))


def required_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Files per sensor that the selected samples must open."""
    return required_files(_index(spark, root))


def batch_assignment_job(spark: SparkSession, root: str) -> DataFrame:
    """Samples in id order cut into batches of eight, short tail dropped."""
    return assign_batches(numbered_samples(_index(spark, root))).select("id", "position", "batch")


def batch_range_select_job(spark: SparkSession, root: str) -> DataFrame:
    """Batches 1 and 2 of the batched sample index."""
    batched = assign_batches(numbered_samples(_index(spark, root)))
    return batch_range(batched, offset=1, n_batches=2).select("id", "position", "batch")


def strided_shard_job(spark: SparkSession, root: str) -> DataFrame:
    """Worker 1 of 3's strided share of the samples in id order."""
    numbered = numbered_samples(_index(spark, root))
    return strided(numbered, rank=1, size=3, end=F.col("n_samples")).select("id", "position")


def seeded_shuffle_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Samples in the seeded pseudo-random order for seed 42, epoch 0."""
    return shuffled_samples(_index(spark, root), 42, [0]).select("id", "position")


def epoch_shuffled_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Epochs 0-2, each reshuffled (seed 42) and cut into full batches of eight."""
    shuffled = shuffled_samples(_index(spark, root), 42, [0, 1, 2])
    batched = assign_batches(shuffled, DEFAULT_BATCH)
    return batched.select("epoch", "id", "position", "batch")


def last_event_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of the last complete event in id order."""
    return last_event_rows(read_table(spark, root, "event_catalog")).select(*CATALOG_NAMES)


def catalog_hour_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows of summer 2019 (June to August) imaged between 18:00 and 23:59."""
    catalog = filter_time_range(read_table(spark, root, "event_catalog"),
                                "2019-06-01 00:00:00", "2019-09-01 00:00:00")
    catalog = filter_time_of_day(catalog, lambda t: F.hour(t).between(18, 23))
    return complete_data(catalog).select(*CATALOG_NAMES)


def single_frame_samples_job(spark: SparkSession, root: str) -> DataFrame:
    """Each selected radar event's stored frames as single-frame samples."""
    ids = _index(spark, root).select("id")
    frames = read_table(spark, root, "sensor_frames").filter(F.col("img_type") == "vil")
    chosen = frames.join(broadcast_if_small(ids), "id", "left_semi").dropDuplicates()
    return chosen.select("id", "frame", "pixels")


# ------------------------------------------------------- reference SQL (DuckDB)

_SELECTED_SQL = """
sel AS (SELECT * FROM event_catalog
        WHERE time_utc > TIMESTAMP '2019-06-01 00:00:00' AND pct_missing = 0
          AND img_type IN ('vil', 'lght')),
idx AS (SELECT id,
               max(CASE WHEN img_type = 'vil' THEN file_name END) AS vil_filename,
               max(CASE WHEN img_type = 'vil' THEN file_index END) AS vil_index,
               max(CASE WHEN img_type = 'lght' THEN file_name END) AS lght_filename,
               id AS lght_index
        FROM sel GROUP BY id
        HAVING count(*) = 2 AND count(CASE WHEN img_type = 'vil' THEN 1 END) = 1
           AND count(CASE WHEN img_type = 'lght' THEN 1 END) = 1),
num AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS position,
               count(*) OVER () AS n FROM idx)"""

# Radar-and-lightning sample index of complete events after 2019-06-01.
ALIGNED_SAMPLE_INDEX_SQL = f"WITH {_SELECTED_SQL} SELECT * FROM idx"

REQUIRED_FILES_SQL = f"""WITH {_SELECTED_SQL}
SELECT img_type, file_name, count(DISTINCT id) AS n_events FROM (
  SELECT id, 'vil' AS img_type, vil_filename AS file_name FROM idx
  UNION ALL SELECT id, 'lght', lght_filename FROM idx) GROUP BY 1, 2"""

BATCH_ASSIGNMENT_SQL = f"""WITH {_SELECTED_SQL}
SELECT id, position, position // 8 AS batch FROM num WHERE position // 8 < n // 8"""

BATCH_RANGE_SELECT_SQL = f"""WITH {_SELECTED_SQL}
SELECT id, position, position // 8 AS batch FROM num
WHERE position // 8 < n // 8 AND position // 8 BETWEEN 1 AND 2"""

STRIDED_SHARD_SQL = f"""WITH {_SELECTED_SQL}
SELECT id, position FROM num WHERE position >= 1 AND (position - 1) % 3 = 0 AND position < n"""

COMPLETE_EVENT_COUNT_SQL = """
SELECT count(*) AS n_events FROM (
  SELECT id FROM event_catalog WHERE img_type IN ('vis', 'ir069', 'ir107', 'vil')
  GROUP BY id HAVING count(DISTINCT img_type) = 4)"""

LAST_EVENT_ROWS_SQL = """
SELECT * FROM event_catalog WHERE id = (
  SELECT max(id) FROM (SELECT id FROM event_catalog
                       WHERE img_type IN ('vis', 'ir069', 'ir107', 'vil')
                       GROUP BY id HAVING count(DISTINCT img_type) = 4))"""

CATALOG_HOUR_FILTER_SQL = """
SELECT * FROM event_catalog
WHERE time_utc > TIMESTAMP '2019-06-01 00:00:00' AND time_utc <= TIMESTAMP '2019-09-01 00:00:00'
  AND hour(time_utc) BETWEEN 18 AND 23 AND pct_missing = 0"""

SINGLE_FRAME_SAMPLES_SQL = f"""WITH {_SELECTED_SQL}
SELECT id, frame, pixels FROM (
  SELECT DISTINCT * FROM sensor_frames
  WHERE img_type = 'vil' AND id IN (SELECT id FROM idx))"""
