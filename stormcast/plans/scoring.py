"""Batch model scoring and multi-channel / aligned training inputs.

Models are the caller's: a model is given as a factory returning a predict
function over a NumPy batch, so it is loaded once per Python worker and fed
Arrow batches through ``predict_batch_udf``. Sample inputs are assembled per
sample from a bounded number of frame rows (13 input frames, or one frame per
channel), never from an unbounded group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from stormcast.functions.pixels import NORMALIZE_PARAMS, VIL_MEAN, VIL_SCALE, normalize, standardize
from stormcast.operators.grids import cell_counts, dense_grids, of_events
from stormcast.operators.ordinal import global_ordinal, seeded_order_key
from stormcast.operators.sizing import broadcast_if_small
from stormcast.plans.nowcast import N_IN, N_OUT
from stormcast.plans.samples import DEFAULT_AFTER, assign_batches, sample_index, strided, unwrap_time
from stormcast.schemas import LIGHTNING_TYPE
from stormcast.session import ship_code_to_workers
from stormcast.sources.tables import read_table

ModelFactory = Callable[[], Callable[..., object]]
MULTICHANNEL_INPUTS = ("ir069", "ir107", LIGHTNING_TYPE)
MULTICHANNEL_TARGET = "vil"


def _first_output(out: object, n: int) -> np.ndarray:
    if isinstance(out, (list, tuple)):
        out = out[0]
    return np.asarray(out, dtype=np.float32).reshape(n, -1)


def model_inputs(dataset: DataFrame) -> DataFrame:
    """Per sample: its 13 standardized input frames flattened step-major into ``x``."""
    ins = dataset.filter(F.col("role") == "IN").select(
        "sample_idx", "id", "window", "height", "width", "step", standardize(F.col("pixels")).alias("z"))
    grouped = ins.groupBy("sample_idx", "id", "window", "height", "width").agg(
        F.sort_array(F.collect_list(F.struct("step", "z"))).alias("_steps"))
    complete = grouped.filter(F.size("_steps") == N_IN)
    return complete.select("sample_idx", "id", "window", "height", "width",
                           F.flatten(F.transform("_steps", lambda s: s["z"])).alias("x"))


def score_models(inputs: DataFrame, models: Mapping[str, ModelFactory], height: int, width: int,
                 batch_size: int = 32) -> DataFrame:
    """Run each named model on every sample; return forecasts restored to stored units.

    Each model maps a batch shaped ``(n, 13, height, width)`` of standardized
    frames to 12 forecast frames (if it returns several outputs, the first is
    used). Output: one row per model, sample and step with ``lead_minutes``
    and ``pixels`` as doubles in stored units.
    """
    ship_code_to_workers()
    frame = height * width
    scored = None
    for name, factory in models.items():
        def make(factory=factory):
            model = factory()
            return lambda x: _first_output(model(x), len(x))
        udf = predict_batch_udf(make, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                                input_tensor_shapes=[[N_IN, height, width]])
        part = inputs.select(F.lit(name).alias("model"), "sample_idx", "id", "window", udf("x").alias("_y"))
        scored = part if scored is None else scored.unionByName(part)
    steps = scored.select("*", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(N_OUT - 1)),
        lambda s: F.slice("_y", s * frame + 1, frame))).alias("step", "_z"))
    restored = F.transform("_z", lambda v: v.cast("double") * VIL_SCALE + VIL_MEAN)
    return steps.select("model", "sample_idx", "id", "window", F.col("step").cast("int").alias("step"),
                        (F.lit(5) * (F.col("step") + 1)).cast("int").alias("lead_minutes"),
                        restored.alias("pixels"))


# ------------------------------------------------------------ multi-channel


def multichannel_events(catalog: DataFrame, types: Sequence[str] = (*MULTICHANNEL_INPUTS, MULTICHANNEL_TARGET)
                        ) -> DataFrame:
    """Ids with exactly one catalog row for each of ``types`` (no date or quality filter)."""
    return sample_index(catalog, types, after=None, row_filter=None).select("id")


def multichannel_frames(catalog: DataFrame, frames: DataFrame, flashes: DataFrame, rank: int = 0,
                        size: int = 1, end: int | None = None) -> DataFrame:
    """Per kept event and frame present for every raster channel: channel arrays as floats.

    Events are numbered in id order; positions ``rank, rank + size, ...``
    below ``end`` are kept. Lightning is the frame's 48 x 48 flash counts.
    """
    numbered = global_ordinal(multichannel_events(catalog), ["id"], "position")
    kept = strided(numbered, rank, size, end).select("position", "id")
    rasters = [t for t in (*MULTICHANNEL_INPUTS, MULTICHANNEL_TARGET) if t != LIGHTNING_TYPE]
    raw = (frames.filter(F.col("img_type").isin(rasters))
                 .join(broadcast_if_small(kept.select("id")), "id", "left_semi"))
    # min() ignores exact repeats, so one grouped shuffle both drops them and
    # assembles the channels of a frame.
    per_frame = raw.groupBy("id", "frame").agg(*[
        F.min(F.when(F.col("img_type") == t, F.col("pixels"))).alias(t) for t in rasters])
    complete = per_frame.filter(F.greatest(*[F.col(t).isNull().cast("int") for t in rasters]) == 0)
    grids = dense_grids(of_events(cell_counts(flashes), kept), kept).select(
        F.col("id").alias("_gid"), F.col("frame").alias("_gf"), F.col("counts"))
    joined = (complete.join(kept, "id")
                      .join(grids, (F.col("id") == F.col("_gid")) & (F.col("frame") == F.col("_gf")), "left"))
    as_float = lambda c: F.col(c).cast("array<float>")
    return joined.select("position", "id", F.col("frame").cast("int").alias("frame"),
                         *[as_float(t).alias(t) for t in ("ir069", "ir107")],
                         as_float("counts").alias(LIGHTNING_TYPE), as_float("vil").alias("vil"))


def score_multichannel(samples: DataFrame, factory: ModelFactory, shapes: Sequence[Sequence[int]],
                       batch_size: int = 32) -> DataFrame:
    """Predict radar from the two infrared channels and lightning, ``batch_size`` samples at a time.

    ``shapes`` gives each input channel's frame shape (ir069, ir107, lght).
    """
    ship_code_to_workers()

    def make():
        model = factory()
        return lambda a, b, c: _first_output(model(a, b, c), len(a))
    udf = predict_batch_udf(make, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                            input_tensor_shapes=[list(s) for s in shapes])
    return samples.select("position", "id", "frame", udf(*MULTICHANNEL_INPUTS).alias("vil_pred"), "vil")


# ---------------------------------------------------------- aligned batches


def aligned_batches(catalog: DataFrame, frames: DataFrame, flashes: DataFrame,
                    x_types: Sequence[str] = MULTICHANNEL_INPUTS, y_types: Sequence[str] = (MULTICHANNEL_TARGET,),
                    batch_size: int = 8, normalized: bool = True, after: str | None = DEFAULT_AFTER,
                    params: Mapping[str, tuple[float, float]] = NORMALIZE_PARAMS,
                    shuffle_seed: int | None = None, epoch: int = 0, unwrap: bool = False,
                    n_frames: int = 49, value_type: str = "float") -> DataFrame:
    """Batches of co-located input (``x``) and target (``y``) sequences, long form.

    Samples are the events with exactly one row of every requested sensor
    (after ``after``, no missing data); with ``unwrap`` each (event, frame) is
    a sample of its own. Samples are ordered by id (and frame), or by a seeded
    pseudo-random key for ``shuffle_seed`` and ``epoch``, numbered, and cut
    into full batches. One row per sample, role, sensor and frame: raster
    pixels (normalized per sensor when ``normalized``) or lightning cell
    counts, as ``array<value_type>``.
    """
    types = [*x_types, *y_types]
    index = sample_index(catalog, types, after).select("id")
    keys = ["id"]
    if unwrap:
        index = unwrap_time(index, n_frames).withColumn("frame", F.col("frame").cast("int"))
        keys = ["id", "frame"]
    if shuffle_seed is not None:
        sample_key = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
        index = index.withColumn("_key", seeded_order_key(shuffle_seed, epoch, sample_key))
        order = ["_key", *keys]
    else:
        order = keys
    numbered = global_ordinal(index, order, "position", "n_samples")
    kept = assign_batches(numbered, batch_size).select(*keys, "position", "batch")
    role = F.when(F.col("img_type").isin(list(x_types)), "x").otherwise("y")
    events = kept.select("id").distinct()
    parts = []
    rasters = [t for t in types if t != LIGHTNING_TYPE]
    if rasters:
        raw = (frames.filter(F.col("img_type").isin(rasters))
                     .join(broadcast_if_small(events), "id", "left_semi").dropDuplicates())
        values = (normalize(F.col("pixels"), F.col("img_type"), params) if normalized
                  else F.col("pixels").cast("array<double>"))
        parts.append(raw.select("id", "img_type", "frame", values.alias("values")))
    if LIGHTNING_TYPE in types:
        grids = dense_grids(of_events(cell_counts(flashes), events), events)
        parts.append(grids.select("id", F.lit(LIGHTNING_TYPE).alias("img_type"), "frame",
                                  F.col("counts").cast("array<double>").alias("values")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.join(kept, keys)
                   .select("batch", "position", "id", role.alias("role"), "img_type",
                           F.col("frame").cast("int").alias("frame"),
                           F.col("values").cast(f"array<{value_type}>").alias("values")))


# ------------------------------------------------------------------- jobs


def multichannel_shard_read_job(spark: SparkSession, root: str) -> DataFrame:
    """Worker 0 of 2's share of the first 100 multi-channel events, unscaled floats."""
    return multichannel_frames(read_table(spark, root, "event_catalog"), read_table(spark, root, "sensor_frames"),
                               read_table(spark, root, "flashes"), rank=0, size=2, end=100)


def aligned_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalized infrared-and-lightning inputs with radar targets, in batches of eight."""
    return aligned_batches(read_table(spark, root, "event_catalog"), read_table(spark, root, "sensor_frames"),
                           read_table(spark, root, "flashes"))


# ------------------------------------------------------- reference SQL (DuckDB)

# Worker 0 of 2's share of the first 100 multi-channel events, with lightning grids.
MULTICHANNEL_SHARD_READ_SQL = """
WITH mc AS (SELECT id FROM event_catalog WHERE img_type IN ('ir069', 'ir107', 'lght', 'vil') GROUP BY id
            HAVING count(*) = 4 AND count(CASE WHEN img_type = 'ir069' THEN 1 END) = 1
               AND count(CASE WHEN img_type = 'ir107' THEN 1 END) = 1
               AND count(CASE WHEN img_type = 'lght' THEN 1 END) = 1
               AND count(CASE WHEN img_type = 'vil' THEN 1 END) = 1),
num AS (SELECT a.id, count(b.id) AS pos FROM mc a LEFT JOIN mc b ON b.id < a.id GROUP BY a.id),
kept AS (SELECT id, pos FROM num WHERE pos < 100 AND pos % 2 = 0),
fr AS (SELECT * FROM sensor_frames WHERE img_type IN ('ir069', 'ir107', 'vil') AND id IN (SELECT id FROM kept)),
pf AS (SELECT id, frame, min(CASE WHEN img_type = 'ir069' THEN pixels END) AS ir069,
              min(CASE WHEN img_type = 'ir107' THEN pixels END) AS ir107,
              min(CASE WHEN img_type = 'vil' THEN pixels END) AS vil FROM fr GROUP BY id, frame),
c AS (SELECT id, CAST(least(greatest(floor((t + 7200) / 300), 0), 48) AS INTEGER) AS frame,
             CAST(floor(y) * 48 + floor(x) AS INTEGER) AS k, count(*) AS n
      FROM flashes WHERE id IN (SELECT id FROM kept) AND x >= 0 AND x < 48 AND y >= 0 AND y < 48
      GROUP BY 1, 2, 3),
cells AS (SELECT kept.id, f.frame, k.k FROM kept, (SELECT CAST(range AS INTEGER) AS frame FROM range(49)) f,
          (SELECT CAST(range AS INTEGER) AS k FROM range(2304)) k),
g AS (SELECT cells.id, cells.frame, list(CAST(coalesce(c.n, 0) AS FLOAT) ORDER BY cells.k) AS lght
      FROM cells LEFT JOIN c ON cells.id = c.id AND cells.frame = c.frame AND cells.k = c.k
      GROUP BY cells.id, cells.frame)
SELECT k.pos AS position, pf.id, pf.frame, CAST(pf.ir069 AS FLOAT[]) AS ir069, CAST(pf.ir107 AS FLOAT[]) AS ir107,
       g.lght, CAST(pf.vil AS FLOAT[]) AS vil
FROM pf JOIN kept k ON pf.id = k.id LEFT JOIN g ON g.id = pf.id AND g.frame = pf.frame
WHERE pf.ir069 IS NOT NULL AND pf.ir107 IS NOT NULL AND pf.vil IS NOT NULL"""
