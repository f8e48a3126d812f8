"""Multi-channel samples (infrared and lightning against radar), and a radar estimate fitted to them.

A sample is one frame of an event that has every channel. The dataset is stored in
chunks by sample number. The fit needs only sums of products, which every task
takes over its own samples' grids and which add up exactly, so its result does not
depend on how the work was split.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormcast.operators.grids import GRIDS_AT_ONCE, cell_counts, dense_grids, of_events
from stormcast.operators.ordinal import global_ordinal
from stormcast.operators.sizing import broadcast_if_small
from stormcast.plans.samples import DEFAULT_AFTER
from stormcast.plans.scoring import MULTICHANNEL_INPUTS, MULTICHANNEL_TARGET, multichannel_events
from stormcast.schemas import GRID_SIDE, LIGHTNING_TYPE, N_FRAMES
from stormcast.session import ship_code_to_workers, warehouse_root
from stormcast.sources.sample_store import latest_build, new_build, read_samples, write_samples
from stormcast.sources.tables import read_table, table_version

CHANNELS = (*MULTICHANNEL_INPUTS, MULTICHANNEL_TARGET)
RASTERS = tuple(c for c in CHANNELS if c != LIGHTNING_TYPE)
SAMPLE_COLUMNS = ["sample_idx", "id", "frame", *CHANNELS]
# Each raster's height and width are stored beside its pixels.
STORED_SCHEMA = ("sample_idx bigint, id string, frame int, lght array<int>, "
                 + ", ".join(f"{t} array<smallint>, {t}_height int, {t}_width int" for t in RASTERS))


def _raster_frames(frames: DataFrame, events: DataFrame) -> DataFrame:
    return (frames.where(F.col("img_type").isin(*RASTERS) & F.col("frame").between(0, N_FRAMES - 1))
            .join(broadcast_if_small(events), "id", "left_semi"))


def _of_type(name: str, value: Column) -> Column:
    return F.when(F.col("img_type") == name, value)


def numbered_samples(catalog: DataFrame, frames: DataFrame) -> DataFrame:
    """``(id, frame, sample_idx)``: frames that every channel has, numbered from 0 by event id and frame.

    Exact repeats of a frame count once; a frame stored with two different
    contents of one sensor is left out. Contents are told apart by hashes, so
    no pixels are shuffled.
    """
    content = F.struct("height", "width", F.xxhash64("pixels"), F.hash("pixels"))
    versions = _raster_frames(frames, multichannel_events(catalog)).groupBy("id", "frame").agg(*[
        F.struct(F.min(_of_type(t, content)).alias("low"), F.max(_of_type(t, content)).alias("high")).alias(t) for t in RASTERS])
    for t in RASTERS:
        versions = versions.where(F.col(f"{t}.low") == F.col(f"{t}.high"))
    return global_ordinal(versions.select("id", "frame"), ["id", "frame"], "sample_idx")


def multichannel_samples(numbered: DataFrame, frames: DataFrame, flashes: DataFrame) -> DataFrame:
    """Samples of ``numbered_samples`` with all channels, in the columns of ``STORED_SCHEMA``.

    Pixels are shuffled once, to bring a sample's channels together.
    """
    events, row = numbered.select("id").distinct(), F.struct("pixels", "height", "width")
    together = _raster_frames(frames, events).groupBy("id", "frame").agg(*[F.min(_of_type(t, row)).alias(t) for t in RASTERS])
    # Grids are mostly zeros: by their compressed size, adaptive execution would merge far too many into one task.
    n_tasks = int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grids = (dense_grids(of_events(cell_counts(flashes), events), events).withColumnRenamed("counts", LIGHTNING_TYPE)
             .repartition(n_tasks, "id", "frame"))
    return (together.join(broadcast_if_small(numbered), ["id", "frame"]).join(grids, ["id", "frame"])
            .select("sample_idx", "id", F.col("frame").cast("int").alias("frame"), LIGHTNING_TYPE,
                    *[c for t in RASTERS for c in (F.col(f"{t}.pixels").alias(t), F.col(f"{t}.height").alias(f"{t}_height"),
                                                   F.col(f"{t}.width").alias(f"{t}_width"))]))


def build_multichannel_dataset(spark: SparkSession, root: str, path: str) -> None:
    """Store the dataset made from the tables under ``root`` at ``path``."""
    frames = read_table(spark, root, "sensor_frames")
    numbered = numbered_samples(read_table(spark, root, "event_catalog"), frames)
    write_samples(multichannel_samples(numbered, frames, read_table(spark, root, "flashes")), path, numbered.count(),
                  ["sample_idx"], repeats=False)


def stored_samples(spark: SparkSession, root: str, indices: list[int] | None = None, rebuild: bool = False) -> DataFrame:
    """The stored dataset made from the present tables, or some of its samples; built if absent or on ``rebuild``."""
    version = table_version(*(read_table(spark, root, t) for t in ("event_catalog", "sensor_frames", "flashes")))
    dataset = os.path.join(warehouse_root(spark), f"multichannel_dataset_{version}")
    path = None if rebuild else latest_build(spark, dataset)
    if path is None:
        path = new_build(dataset)
        build_multichannel_dataset(spark, root, path)
    return read_samples(spark, path, STORED_SCHEMA, indices)


def by_channel(samples: DataFrame) -> DataFrame:
    """One row per sample and channel: its role (IN or OUT), grid size and values as floats."""
    def channel(name: str):
        size = [F.lit(GRID_SIDE)] * 2 if name == LIGHTNING_TYPE else [F.col(f"{name}_height"), F.col(f"{name}_width")]
        return F.struct(F.lit(name).alias("channel"), F.lit("OUT" if name == MULTICHANNEL_TARGET else "IN").alias("role"),
                        size[0].alias("height"), size[1].alias("width"), F.col(name).cast("array<float>").alias("pixels"))
    return samples.select("sample_idx", F.explode(F.array(*map(channel, CHANNELS))).alias("c")).select("sample_idx", "c.*")


# ------------------------------------------------------------ radar estimate


def _per_pixel(grids: np.ndarray, height: int, width: int) -> tuple[np.ndarray, int]:
    """Sums of grids ``(n, rows, columns)`` over the areas that the pixels of a ``height`` x ``width`` grid cover.

    Where the grids are the coarser ones, a cell's value is shared out evenly:
    the sums are to be divided by the number returned.
    """
    n, rows, columns = grids.shape
    if rows % height == columns % width == 0:
        return grids.reshape(n, height, rows // height, width, columns // width).sum(axis=(2, 4)), 1
    if height % rows == width % columns == 0:
        return grids.repeat(height // rows, axis=1).repeat(width // columns, axis=2), height * width // (rows * columns)
    raise ValueError(f"grids of {rows} x {columns} and {height} x {width} don't fit into each other")


def observation_sums(samples: pa.RecordBatch, missing: int = 255) -> list[dict]:
    """Products of all pairs of 1, ir069, ir107, lght and vil, summed over the observations of a batch of samples.

    An observation is an infrared pixel: its two values, the flashes in it and
    the mean radar value over it; those with a missing radar pixel are left
    out. To keep sums whole, lght and vil stand for their values times
    ``light_parts`` and ``radar_area``. One result per side and shape of grids.
    """
    shapes = ["side", *[f"{t}_{edge}" for t in RASTERS for edge in ("height", "width")]]
    kinds, found = {}, []
    for i, kind in enumerate(zip(*(samples.column(c).to_pylist() for c in shapes))):
        kinds.setdefault(kind, []).append(i)
    for (side, *sizes), rows in kinds.items():
        size = dict(zip(RASTERS, zip(sizes[::2], sizes[1::2]))) | {LIGHTNING_TYPE: (GRID_SIDE, GRID_SIDE)}
        grid = {t: samples.column(t).take(pa.array(rows)).flatten().to_numpy().astype(np.int64).reshape(-1, *size[t]) for t in CHANNELS}
        pixels = size["ir069"]
        if size["ir107"] != pixels or size["vil"][0] < pixels[0] or size["vil"][1] < pixels[1]:
            raise ValueError(f"infrared grids differ or are finer than the radar grid: {size}")
        light, parts = _per_pixel(grid[LIGHTNING_TYPE], *pixels)
        whole = _per_pixel((grid["vil"] == missing).astype(np.int64), *pixels)[0] == 0
        columns = np.stack([np.ones(whole.sum(), np.int64),
                            *[g[whole] for g in (grid["ir069"], grid["ir107"], light, _per_pixel(grid["vil"], *pixels)[0])]])
        found.append({"side": side, "light_parts": parts, "radar_area": size["vil"][0] * size["vil"][1] // (pixels[0] * pixels[1]),
                      "sums": (columns @ columns.T).ravel().tolist()})
    return found


def batch_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``observation_sums`` of all samples, a few at a time, so that a task never holds many as whole numbers."""
    result = pa.schema([("side", pa.string()), ("light_parts", pa.int64()), ("radar_area", pa.int64()), ("sums", pa.list_(pa.int64()))])
    for batch in batches:
        for start in range(0, len(batch), GRIDS_AT_ONCE):
            yield pa.RecordBatch.from_pylist(observation_sums(batch.slice(start, GRIDS_AT_ONCE)), schema=result)


def solve_least_squares(products: list[list[Fraction]]) -> list[Fraction]:
    """Coefficients of the last variable on the others, from the products of all pairs, the constant first.

    An input that is constant, or made up of earlier ones, gets 0.
    """
    rows, n = [list(row) for row in products[:-1]], len(products) - 1
    used = []
    for i in range(n):
        if rows[i][i]:
            used.append(i)
            for k in range(n):
                if k != i and rows[k][i]:
                    factor = rows[k][i] / rows[i][i]
                    rows[k] = [a - factor * b for a, b in zip(rows[k], rows[i])]
    return [rows[i][n] / rows[i][i] if i in used else Fraction(0) for i in range(n)]


def synthetic_radar_fit(samples: DataFrame, catalog: DataFrame, until: str = DEFAULT_AFTER) -> DataFrame:
    """Linear estimate of radar from infrared and lightning, fitted to events up to ``until``, and its error on either side.

    Each infrared pixel is an observation: its two infrared values, the
    flashes in it and the mean radar value over it. One row per side with
    observations (``train``, ``test``): ``n_obs``, the fitted values and
    ``rmse``; no rows without observations to learn from. Only sums of
    products leave the tasks, as whole numbers; the small system is solved
    exactly.
    """
    ship_code_to_workers()
    side = F.when(F.max("time_utc") <= F.lit(until).cast("timestamp_ntz"), "train").otherwise("test")
    sides = catalog.where(F.col("img_type") == MULTICHANNEL_TARGET).groupBy("id").agg(side.alias("side"))
    n = len(CHANNELS) + 1
    totals = (samples.join(broadcast_if_small(sides), "id").drop("id", "frame")
              .mapInArrow(batch_sums, "side string, light_parts long, radar_area long, sums array<long>")
              .groupBy("side", "light_parts", "radar_area")
              .agg(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(n * n)])).collect()
    products = {}
    for row in totals:  # two sides times the few shapes of grids
        table, scale = products.setdefault(row["side"], [[Fraction(0)] * n for _ in range(n)]), [1, 1, 1, row["light_parts"], row["radar_area"]]
        for i in range(n * n):
            table[i // n][i % n] += Fraction(int(row[f"s{i}"]), scale[i // n] * scale[i % n])
    rows = []
    if products.get("train", [[0]])[0][0]:
        fitted = solve_least_squares(products["train"])
        errors = [*fitted, Fraction(-1)]
        for name, table in products.items():
            if table[0][0]:
                squares = sum(a * b * table[i][j] for i, a in enumerate(errors) for j, b in enumerate(errors))
                rows.append((name, int(table[0][0]), *map(float, fitted), float(squares / table[0][0]) ** 0.5))
    return samples.sparkSession.createDataFrame(
        rows, "side string, n_obs bigint, intercept double, b_ir069 double, b_ir107 double, b_lght double, rmse double")


# ------------------------------------------------------------------- jobs


def multichannel_dataset_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the multi-channel dataset; return the stored samples."""
    return stored_samples(spark, root, rebuild=True).select(*SAMPLE_COLUMNS)


def multichannel_samples_at_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Channels of samples 0, 9, 100 and 1000000000."""
    return by_channel(stored_samples(spark, root, [0, 9, 100, 1000000000]))


def synthetic_radar_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return synthetic_radar_fit(stored_samples(spark, root), read_table(spark, root, "event_catalog"))


# ------------------------------------------------------- reference SQL (DuckDB)

# Frames with one version of every raster, in order of event and frame, with their flash counts.
MULTICHANNEL_DATASET_SQL = """
WITH mc AS (SELECT id FROM event_catalog WHERE img_type IN ('ir069', 'ir107', 'lght', 'vil') GROUP BY id
            HAVING count(*) = 4 AND count(DISTINCT img_type) = 4),
d AS (SELECT DISTINCT id, frame, img_type, height, width, pixels FROM sensor_frames
      WHERE img_type IN ('ir069', 'ir107', 'vil') AND frame BETWEEN 0 AND 48 AND id IN (SELECT id FROM mc)),
s AS (SELECT id, frame, max(CASE WHEN img_type = 'ir069' THEN pixels END) AS ir069,
             max(CASE WHEN img_type = 'ir107' THEN pixels END) AS ir107, max(CASE WHEN img_type = 'vil' THEN pixels END) AS vil
      FROM d GROUP BY id, frame HAVING count(*) = 3 AND count(DISTINCT img_type) = 3),
c AS (SELECT id, CAST(least(greatest(floor((t + 7200) / 300), 0), 48) AS INTEGER) AS frame,
             CAST(floor(y) * 48 + floor(x) AS INTEGER) AS k, count(*) AS n
      FROM flashes WHERE id IN (SELECT id FROM mc) AND x >= 0 AND x < 48 AND y >= 0 AND y < 48 GROUP BY 1, 2, 3),
cells AS (SELECT s.id, s.frame, CAST(range AS INTEGER) AS k FROM s, range(2304)),
g AS (SELECT cells.id, cells.frame, list(CAST(coalesce(n, 0) AS INTEGER) ORDER BY cells.k) AS lght
      FROM cells LEFT JOIN c ON cells.id = c.id AND cells.frame = c.frame AND cells.k = c.k GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY s.id, s.frame) - 1 AS sample_idx, s.id, s.frame, ir069, ir107, lght, vil
FROM s JOIN g ON s.id = g.id AND s.frame = g.frame"""
