"""Lightning cells followed over time, and sudden rises of an event's flash rate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stormcast.functions.times import plus_seconds
from stormcast.operators.grids import clamped_frame, in_grid, lightning_event_ids, lightning_event_times, of_events
from stormcast.operators.storm_cells import track_clusters
from stormcast.schemas import FIRST_FRAME_SECONDS, GRID_SIDE
from stormcast.session import ship_code_to_workers
from stormcast.sources.tables import read_table

PERIOD_SECONDS = 120
N_PERIODS = 120


def flash_cluster_tracks(catalog: DataFrame, flashes: DataFrame) -> DataFrame:
    """One row per cluster of touching grid cells with flashes, in one event and frame.

    ``cell`` is the cluster's lowest ``y * 48 + x``; ``track_frame`` and
    ``track_cell`` name the first cluster of its track, itself if it has no
    forerunner. ``n_cells`` and ``n_flashes`` give its size, ``x`` and ``y``
    the mean position of its flashes. Frames follow the full-grid rule.

    Flashes are counted per grid cell before anything is shuffled; what one
    event then brings to a task is bounded by its grid.
    """
    ship_code_to_workers()
    cells = (flashes.filter(in_grid())
             .groupBy("id", clamped_frame(F.col("t")).alias("frame"), F.floor("y").cast("long").alias("row"),
                      F.floor("x").cast("long").alias("column"))
             .agg(F.count("*").alias("n"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"))
             .transform(lambda counts: of_events(counts, lightning_event_ids(catalog))))

    def track(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("frame", "row", "column")])
        frame, row, column, n = (table[c].to_numpy().astype(np.int64) for c in ("frame", "row", "column", "n"))
        firsts, member, tracks = track_clusters(frame, row, column, n)
        total = np.bincount(member, n)
        cell = (row * GRID_SIDE + column)[firsts]
        return pa.table({
            "id": table["id"].take(pa.array(firsts)), "frame": pa.array(frame[firsts], pa.int32()),
            "cell": pa.array(cell, pa.int32()), "track_frame": pa.array(frame[firsts][tracks], pa.int32()),
            "track_cell": pa.array(cell[tracks], pa.int32()), "n_cells": pa.array(np.bincount(member), pa.int32()),
            "n_flashes": pa.array(total, pa.int64()),
            "x": np.bincount(member, table["sum_x"]) / total, "y": np.bincount(member, table["sum_y"]) / total})

    return cells.groupBy("id").applyInArrow(
        track, "id string, frame int, cell int, track_frame int, track_cell int, n_cells int, n_flashes long, x double, y double")


def lightning_jumps(catalog: DataFrame, flashes: DataFrame, least_flashes: int = 20, deviations: int = 2) -> DataFrame:
    """Two-minute periods in which an event's flash rate rises abruptly.

    Periods without flashes count as zero. A period's ``rise`` is its flashes
    less those of the period before; ``sigma`` is the population standard
    deviation of the five rises before it. A jump has at least
    ``least_flashes`` and rises by more than ``deviations`` sigma; the test is
    done in whole numbers, so equality is told exactly.
    """
    guess = F.floor((F.col("t") - FIRST_FRAME_SECONDS) / PERIOD_SECONDS)
    # The division may round a time just before an edge up to it.
    period = guess - F.when(F.col("t") < guess * PERIOD_SECONDS + FIRST_FRAME_SECONDS, 1).otherwise(0)
    last = FIRST_FRAME_SECONDS + PERIOD_SECONDS * N_PERIODS
    counts = (flashes.filter(in_grid() & (F.col("t") >= FIRST_FRAME_SECONDS) & (F.col("t") < last))
              .groupBy("id", period.cast("int").alias("period")).agg(F.count("*").alias("n")))
    # Events that never reach the least number have no jump, and need no periods filled in.
    busy = of_events(counts, lightning_event_ids(catalog)).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "n"))).alias("_n"), F.max("n").alias("_most"))
    filled = (busy.where(F.col("_most") >= least_flashes)
              .select("id", "_n", F.explode(F.sequence(F.lit(0), F.lit(N_PERIODS - 1))).alias("period"))
              .select("id", "period", F.coalesce(F.try_element_at("_n", F.col("period")), F.lit(0)).alias("n_flashes")))
    order = Window.partitionBy("id").orderBy("period")
    before = order.rowsBetween(-5, -1)
    rises = filled.withColumn("rise", F.col("n_flashes") - F.lag("n_flashes").over(order))
    spread = rises.withColumns({"_sum": F.sum("rise").over(before), "_squares": F.sum(F.col("rise") * F.col("rise")).over(before)})
    variance = 5 * F.col("_squares") - F.col("_sum") * F.col("_sum")  # times 25
    jumps = spread.where((F.col("period") >= 6) & (F.col("n_flashes") >= least_flashes) & (F.col("rise") > 0)
                         & (25 * F.col("rise") * F.col("rise") > deviations ** 2 * variance))
    start = (FIRST_FRAME_SECONDS + PERIOD_SECONDS * F.col("period")).cast("double")
    return jumps.join(lightning_event_times(catalog), "id").select(
        "id", "period", plus_seconds(F.col("time_utc"), start).alias("jump_time"), "n_flashes", "rise",
        (F.sqrt(variance.cast("double")) / 5).alias("sigma"))


def flash_cluster_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    return flash_cluster_tracks(read_table(spark, root, "event_catalog"), read_table(spark, root, "flashes"))


def lightning_jumps_job(spark: SparkSession, root: str) -> DataFrame:
    return lightning_jumps(read_table(spark, root, "event_catalog"), read_table(spark, root, "flashes"))


# Periods of two minutes with every zero filled in, their rises, and the spread of the five rises before.
LIGHTNING_JUMPS_SQL = """
WITH ev AS (SELECT id, min(time_utc) AS time_utc FROM event_catalog WHERE img_type = 'lght' GROUP BY id),
p AS (SELECT ev.id, ev.time_utc, CAST(range AS INTEGER) AS period FROM ev, range(120)),
c AS (SELECT id, CAST(floor((t + 7200) / 120) AS INTEGER) AS period, count(*) AS n FROM flashes
      WHERE x >= 0 AND x < 48 AND y >= 0 AND y < 48 AND t >= -7200 AND t < 7200 GROUP BY 1, 2),
f AS (SELECT p.*, coalesce(n, 0) AS n FROM p LEFT JOIN c ON p.id = c.id AND p.period = c.period),
r AS (SELECT *, n - lag(n) OVER (PARTITION BY id ORDER BY period) AS rise FROM f),
s AS (SELECT *, stddev_pop(rise) OVER (PARTITION BY id ORDER BY period ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS sigma
      FROM r)
SELECT id, period, time_utc + to_seconds(120 * period - 7200) AS jump_time, n AS n_flashes, rise, sigma
FROM s WHERE period >= 6 AND n >= 20 AND rise > 0 AND rise > 2 * sigma + 1e-9"""
