"""Radar nowcasting dataset: aligned 13-frame inputs and 12-frame targets.

Events: radar catalog rows after a cut-off time with no missing data, one
such row per event, and all 49 radar frames stored exactly once (exact
repeats removed). Window ``w`` (0..2) of an event takes input frames
``12w .. 12w+12`` and target frames ``12w+13 .. 12w+24``; target step ``s``
has a lead time of ``5 (s + 1)`` minutes.

Events in id order get positions ``p``; with batch size ``B`` (8), batch
``b = p // B``, ``q = p % B``, the incomplete last batch is dropped and
``sample_idx = 3 B b + B w + q`` (window-major within a batch).

The dataset is one row per (sample, role, step) holding that frame's
pixels. Numbering runs on the one-row-per-event table; pixels join it only
afterwards, and each frame row fans out to the (window, role, step) slots it
fills without any per-event grouping of pixel data.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormcast.functions.pixels import standardize
from stormcast.operators.frames import IDENTITY, with_identity
from stormcast.operators.ordinal import global_ordinal, seeded_order_key
from stormcast.operators.sizing import broadcast_if_small
from stormcast.plans.samples import DEFAULT_AFTER, complete_data, filter_time_range
from stormcast.session import warehouse_root
from stormcast.sources.sample_store import latest_build, new_build, read_samples, write_samples
from stormcast.sources.tables import read_table, table_version

N_WINDOWS = 3
N_IN = 13
N_OUT = 12
STRIDE = 12
BATCH = 8
FRAMES = 49
STORED_SCHEMA = ("sample_idx bigint, id string, window int, role string, step int, height int, width int, "
                 "pixels array<smallint>")


def nowcast_events(catalog: DataFrame, frames: DataFrame, after: str | None = DEFAULT_AFTER,
                   img_type: str = "vil", until: str | None = None) -> DataFrame:
    """Ids of events eligible for the nowcast set (see module docstring).

    ``after`` and ``until`` bound ``time_utc`` as ``after < time_utc <= until``.
    """
    rows = complete_data(filter_time_range(catalog.filter(F.col("img_type") == img_type), after, until))
    single = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).select("id")
    chosen = (frames.filter((F.col("img_type") == img_type) & F.col("frame").between(0, FRAMES - 1))
                    .join(broadcast_if_small(single), "id", "left_semi"))
    stored = with_identity(chosen).select(*IDENTITY).dropDuplicates()
    full = (stored.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"),
                                     F.count_distinct("frame").alias("_frames"))
                  .filter((F.col("_rows") == FRAMES) & (F.col("_frames") == FRAMES)))
    return full.select("id")


def event_frames(frames: DataFrame, events: DataFrame, img_type: str = "vil", distinct: bool = True) -> DataFrame:
    """Stored frames 0..48 of ``events`` (exact repeats removed when ``distinct``)."""
    chosen = frames.filter((F.col("img_type") == img_type) & F.col("frame").between(0, FRAMES - 1))
    chosen = chosen.join(broadcast_if_small(events.select("id")), "id", "left_semi")
    return chosen.dropDuplicates() if distinct else chosen


def window_slots(frame: Column) -> Column:
    """Array of (window, role, step) slots a frame fills across the three windows."""
    slots = []
    for w in range(N_WINDOWS):
        start = STRIDE * w
        slots.append(F.when(frame.between(start, start + N_IN - 1), F.struct(
            F.lit(w).alias("window"), F.lit("IN").alias("role"), (frame - start).alias("step"))))
        slots.append(F.when(frame.between(start + N_IN, start + N_IN + N_OUT - 1), F.struct(
            F.lit(w).alias("window"), F.lit("OUT").alias("role"), (frame - start - N_IN).alias("step"))))
    return F.filter(F.array(*slots), lambda s: s.isNotNull())


def numbered_events(events: DataFrame, batch: int = BATCH, drop_tail: bool = True) -> DataFrame:
    """Events in id order with position, batch ``b`` and slot ``q``; optionally without the short tail."""
    numbered = global_ordinal(events.select("id"), ["id"], "position", "n_events")
    numbered = numbered.withColumn("b", F.floor(F.col("position") / batch)).withColumn(
        "q", F.pmod(F.col("position"), F.lit(batch)))
    if drop_tail:
        numbered = numbered.filter(F.col("b") < F.floor(F.col("n_events") / batch))
    return numbered


def dataset_from_events(numbered: DataFrame, frames: DataFrame, batch: int = BATCH,
                        distinct: bool = True) -> DataFrame:
    """Dataset rows (sample, role, step) for numbered events (id, b, q).

    With ``distinct=False`` exact repeats of a frame row are left in (each
    repeat yields identical dataset rows); the writer removes them inside its
    own range shuffle instead of shuffling pixels twice.
    """
    keyed = numbered.select(F.col("id").alias("_id"), "b", "q")
    pix = event_frames(frames, numbered, distinct=distinct).join(broadcast_if_small(keyed),
                                                                  F.col("id") == F.col("_id"))
    slots = pix.select("*", F.explode(window_slots(F.col("frame"))).alias("_s"))
    sample_idx = (F.lit(N_WINDOWS * batch) * F.col("b") + F.lit(batch) * F.col("_s.window") + F.col("q"))
    return slots.select(sample_idx.cast("bigint").alias("sample_idx"), "id",
                        F.col("_s.window").cast("int").alias("window"), F.col("_s.role").alias("role"),
                        F.col("_s.step").cast("int").alias("step"), "height", "width", "pixels")


def nowcast_dataset(catalog: DataFrame, frames: DataFrame, batch: int = BATCH,
                    after: str | None = DEFAULT_AFTER, distinct: bool = True) -> DataFrame:
    """The nowcast dataset rows (sample, role, step) with their pixels."""
    numbered = numbered_events(nowcast_events(catalog, frames, after), batch)
    return dataset_from_events(numbered, frames, batch, distinct)


def split_datasets(catalog: DataFrame, frames: DataFrame, cutoff: str = DEFAULT_AFTER,
                   batch: int = BATCH, distinct: bool = True) -> DataFrame:
    """Training and test datasets in one table, told apart by ``split``.

    ``test`` holds events after ``cutoff`` and ``train`` those at or before
    it; each side is numbered and batched on its own, so ``sample_idx`` runs
    from 0 within a split.
    """
    parts = []
    for name, after, until in (("train", None, cutoff), ("test", cutoff, None)):
        numbered = numbered_events(nowcast_events(catalog, frames, after, until=until), batch)
        parts.append(dataset_from_events(numbered, frames, batch, distinct).withColumn("split", F.lit(name)))
    return parts[0].unionByName(parts[1])


def build_nowcast_dataset(spark: SparkSession, root: str, out_path: str, batch: int = BATCH) -> DataFrame:
    """Build the dataset from the tables under ``root`` and store it at ``out_path``.

    The sample count comes from the stored (checkpointed) event numbering, so
    sizing the chunks costs no pass over the frames. Exact repeats of frame
    rows are dropped before the windows are laid out: that aggregation
    collapses copies map-side, so a frame stored many times never sends all
    its copies to the single task that owns its range in the chunked write.
    """
    frames = read_table(spark, root, "sensor_frames")
    numbered = numbered_events(nowcast_events(read_table(spark, root, "event_catalog"), frames), batch)
    n_samples = numbered.count() * N_WINDOWS
    write_samples(dataset_from_events(numbered, frames, batch, distinct=True), out_path, n_samples,
                  ["sample_idx", "role", "step"])
    return read_samples(spark, out_path, STORED_SCHEMA)


def training_samples(catalog: DataFrame, frames: DataFrame, until: str = DEFAULT_AFTER, seed: int = 42) -> DataFrame:
    """``(id, window, sample_idx)`` of the training side: events up to ``until``, in a seeded pseudo-random order.

    An event also needs to have no radar row after ``until``, so none is in the
    dataset of later events too. Every window of an event is a sample with its
    own place in the order; no samples are dropped to fill batches. The order
    depends on the seed and on the samples alone.
    """
    later = catalog.where((F.col("img_type") == "vil") & (F.col("time_utc") > F.lit(until).cast("timestamp_ntz")))
    events = nowcast_events(catalog, frames, after=None, until=until).join(later.select("id").distinct(), "id", "left_anti")
    windows = events.select("id", F.explode(F.sequence(F.lit(0), F.lit(N_WINDOWS - 1))).alias("window"))
    key = seeded_order_key(seed, 0, F.concat_ws(":", "window", "id"))
    return global_ordinal(windows.withColumn("_key", key), ["_key", "id", "window"], "sample_idx").drop("_key")


def training_set(samples: DataFrame, frames: DataFrame) -> DataFrame:
    """Dataset rows of ``training_samples``, which give each window its sample number."""
    slots = event_frames(frames, samples.select("id").distinct()).select("*", F.explode(window_slots(F.col("frame"))).alias("_s"))
    placed = slots.select("id", F.col("_s.window").cast("int").alias("window"), F.col("_s.role").alias("role"),
                          F.col("_s.step").cast("int").alias("step"), "height", "width", "pixels")
    return placed.join(broadcast_if_small(samples), ["id", "window"]).select(
        "sample_idx", "id", "window", "role", "step", "height", "width", "pixels")


def make_trigger_handler(spark: SparkSession, root: str, out_path: str) -> Callable[[object, object], dict]:
    """A handler for an event trigger (such as a file-arrival notice) that rebuilds the dataset.

    The trigger's payload and context are ignored: every call rebuilds the
    whole dataset from the current tables.
    """
    def handler(event: object = None, context: object = None) -> dict:
        stored = build_nowcast_dataset(spark, root, out_path)
        shape = stored.groupBy("role").agg(F.count_distinct("sample_idx").alias("n")).collect()
        return {"path": out_path, "samples": {r.role: r.n for r in shape}}
    return handler


def read_training_shard(dataset: DataFrame, rank: int, size: int, end: int | None = None,
                        standardized: bool = True) -> DataFrame:
    """Samples ``rank, rank + size, ...`` (below ``end``), optionally standardized to ``z``."""
    if size <= 0 or rank < 0:
        raise ValueError("size must be positive and rank non-negative")
    idx = F.col("sample_idx")
    cond = (idx >= rank) & (F.pmod(idx - rank, F.lit(size)) == 0)
    if end is not None:
        cond = cond & (idx < end)
    shard = dataset.filter(cond)
    if standardized:
        return shard.select("sample_idx", "role", "step", standardize(F.col("pixels")).alias("z"))
    return shard


def dataset_shape(dataset: DataFrame) -> DataFrame:
    """Per role: distinct samples, greatest frame height and width, distinct steps."""
    return dataset.groupBy("role").agg(
        F.count_distinct("sample_idx").alias("n_samples"), F.max("height").cast("int").alias("height"),
        F.max("width").cast("int").alias("width"), F.count_distinct("step").cast("int").alias("n_steps"))


def persistence_forecast(catalog: DataFrame, frames: DataFrame, after: str | None = DEFAULT_AFTER) -> DataFrame:
    """Per eligible event and window, frame ``12w + 12`` repeated for the 12 lead times."""
    events = nowcast_events(catalog, frames, after)
    last_inputs = [STRIDE * w + N_IN - 1 for w in range(N_WINDOWS)]
    last = event_frames(frames, events).filter(F.col("frame").isin(last_inputs))
    window = ((F.col("frame") - (N_IN - 1)) / STRIDE).cast("int")
    steps = last.select("id", window.alias("window"), "pixels",
                        F.explode(F.sequence(F.lit(0), F.lit(N_OUT - 1))).alias("step"))
    return steps.select("id", "window", F.col("step").cast("int").alias("step"),
                        (F.lit(5) * (F.col("step") + 1)).cast("int").alias("lead_minutes"), "pixels")


# ------------------------------------------------------------------- jobs


def dataset_root(spark: SparkSession, root: str) -> str:
    """Folder of the datasets made from the present tables under ``root``, one for each build.

    Changed tables get a new place; earlier datasets stay until their owner removes them.
    """
    version = table_version(read_table(spark, root, "event_catalog"), read_table(spark, root, "sensor_frames"))
    return os.path.join(warehouse_root(spark), f"nowcast_dataset_{version}")


def dataset_path(spark: SparkSession, root: str) -> str:
    """Where the newest dataset made from the present tables is stored; it is built first if there is none."""
    dataset = dataset_root(spark, root)
    path = latest_build(spark, dataset)
    if path is None:
        path = new_build(dataset)
        build_nowcast_dataset(spark, root, path)
    return path


def stored_dataset(spark: SparkSession, root: str, indices: list[int] | None = None) -> DataFrame:
    """Rows of the stored dataset (of the samples in ``indices``); it is built first if the present tables have none."""
    return read_samples(spark, dataset_path(spark, root), STORED_SCHEMA, indices)


def nowcast_dataset_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the nowcast dataset from a trigger (its payload is ignored); return the stored rows."""
    path = new_build(dataset_root(spark, root))
    make_trigger_handler(spark, root, path)({"ignored": True}, None)
    return read_samples(spark, path, STORED_SCHEMA)


def nowcast_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the training side apart from the dataset of later events; return the stored rows."""
    frames, path = read_table(spark, root, "sensor_frames"), new_build(dataset_root(spark, root) + "_training")
    samples = training_samples(read_table(spark, root, "event_catalog"), frames)
    write_samples(training_set(samples, frames), path, samples.count(), ["sample_idx", "role", "step"])
    return read_samples(spark, path, STORED_SCHEMA)


def training_shard_read_job(spark: SparkSession, root: str) -> DataFrame:
    """Worker 1 of 4's samples of the stored dataset, standardized."""
    return read_training_shard(stored_dataset(spark, root), rank=1, size=4)


def samples_at_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Samples 0, 9, 25 and 1000000 of the stored dataset."""
    return stored_dataset(spark, root, [0, 9, 25, 1000000])


def dataset_shape_job(spark: SparkSession, root: str) -> DataFrame:
    """Shape of the stored dataset per role."""
    return dataset_shape(stored_dataset(spark, root))


def persistence_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return persistence_forecast(read_table(spark, root, "event_catalog"), read_table(spark, root, "sensor_frames"))


# ------------------------------------------------------- reference SQL (DuckDB)

NOWCAST_DATASET_SQL = """
WITH r AS (SELECT id FROM event_catalog
           WHERE img_type = 'vil' AND time_utc > TIMESTAMP '2019-06-01 00:00:00' AND pct_missing = 0
           GROUP BY id HAVING count(*) = 1),
f AS (SELECT DISTINCT * FROM sensor_frames WHERE img_type = 'vil' AND frame BETWEEN 0 AND 48
        AND id IN (SELECT id FROM r)),
ev AS (SELECT id FROM f GROUP BY id HAVING count(*) = 49 AND count(DISTINCT frame) = 49),
num AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS p, count(*) OVER () AS n FROM ev),
kept AS (SELECT id, p // 8 AS b, p % 8 AS q FROM num WHERE p // 8 < n // 8),
slots AS (SELECT w, 'IN' AS role, s AS step, 12 * w + s AS frame FROM range(3) a(w), range(13) b(s)
          UNION ALL SELECT w, 'OUT', s, 12 * w + 13 + s FROM range(3) a(w), range(12) b(s))
SELECT 24 * k.b + 8 * sl.w + k.q AS sample_idx, f.id, CAST(sl.w AS INTEGER) AS window, sl.role,
       CAST(sl.step AS INTEGER) AS step, f.height, f.width, f.pixels
FROM kept k JOIN f ON f.id = k.id JOIN slots sl ON sl.frame = f.frame"""

TRAINING_SHARD_READ_SQL = f"""
SELECT sample_idx, role, step, list_transform(pixels, lambda x: CAST((x - 33.44) / 47.54 AS FLOAT)) AS z
FROM ({NOWCAST_DATASET_SQL}) WHERE sample_idx >= 1 AND (sample_idx - 1) % 4 = 0"""

SAMPLES_AT_INDEX_SQL = f"SELECT * FROM ({NOWCAST_DATASET_SQL}) WHERE sample_idx IN (0, 9, 25, 1000000)"

DATASET_SHAPE_SQL = f"""
SELECT role, count(DISTINCT sample_idx) AS n_samples, CAST(max(height) AS INTEGER) AS height,
       CAST(max(width) AS INTEGER) AS width, CAST(count(DISTINCT step) AS INTEGER) AS n_steps
FROM ({NOWCAST_DATASET_SQL}) GROUP BY role"""

PERSISTENCE_FORECAST_SQL = """
WITH r AS (SELECT id FROM event_catalog
           WHERE img_type = 'vil' AND time_utc > TIMESTAMP '2019-06-01 00:00:00' AND pct_missing = 0
           GROUP BY id HAVING count(*) = 1),
f AS (SELECT DISTINCT * FROM sensor_frames WHERE img_type = 'vil' AND frame BETWEEN 0 AND 48
        AND id IN (SELECT id FROM r)),
ev AS (SELECT id FROM f GROUP BY id HAVING count(*) = 49 AND count(DISTINCT frame) = 49)
SELECT f.id, CAST((f.frame - 12) // 12 AS INTEGER) AS window, CAST(s.step AS INTEGER) AS step,
       CAST(5 * (s.step + 1) AS INTEGER) AS lead_minutes, f.pixels
FROM f JOIN ev ON f.id = ev.id, range(12) s(step) WHERE f.frame IN (12, 24, 36)"""
