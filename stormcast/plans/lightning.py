"""Lightning jobs: gridded counts, per-event activity and tracks, rankings and daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stormcast.functions.times import plus_seconds
from stormcast.operators.grids import (GRID_SIDE, cell_counts, clamped_frame, dense_grids,
                                       frame_cell_counts, in_grid, lightning_event_ids, lightning_event_times, of_events)
from stormcast.operators.sizing import broadcast_if_small
from stormcast.schemas import FRAME_SECONDS
from stormcast.sources.tables import read_table


def lightning_grid_counts(catalog: DataFrame, flashes: DataFrame) -> DataFrame:
    """Per lightning event and frame 0..48, the 2304 cell counts (zeros included)."""
    events = lightning_event_ids(catalog)
    return dense_grids(of_events(cell_counts(flashes), events), events)


def lightning_frame_grid(catalog: DataFrame, flashes: DataFrame, frame: int = 0) -> DataFrame:
    """Per lightning event and cell with flashes, the count in one frame (exact edges)."""
    return of_events(frame_cell_counts(flashes, frame), lightning_event_ids(catalog))


def flash_activity(catalog: DataFrame, flashes: DataFrame) -> DataFrame:
    """Per lightning event: flash count, in-grid count, first and last flash time.

    Flashes are reduced per id first (partial aggregation), then joined to the
    one-row-per-event table, so a hot event never meets a row-level join.
    """
    events = lightning_event_times(catalog)
    in_window = in_grid() & F.col("t").between(-7200, 7200)
    per_id = (flashes.groupBy("id").agg(F.count(F.lit(1)).alias("n_flashes"),
                                 F.count(F.when(in_window, 1)).alias("n_in_grid"),
                                 F.min("t").alias("_t0"), F.max("t").alias("_t1"))
              .withColumnRenamed("id", "_id"))
    joined = events.join(per_id, F.col("id") == F.col("_id"), "left")
    return joined.select(
        "id", F.coalesce("n_flashes", F.lit(0)).alias("n_flashes"),
        F.coalesce("n_in_grid", F.lit(0)).alias("n_in_grid"),
        plus_seconds(F.col("time_utc"), F.col("_t0")).alias("first_flash"),
        plus_seconds(F.col("time_utc"), F.col("_t1")).alias("last_flash"))


def top_flash_events(flashes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ids with the most flash rows (ties by id), ranked from 1."""
    counts = flashes.groupBy("id").agg(F.count(F.lit(1)).alias("n_flashes"))
    top = counts.orderBy(F.desc("n_flashes"), F.asc("id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_flashes"), F.asc("id")))
    return top.select(rank.cast("int").alias("rank"), "id", "n_flashes")


def daily_lightning_events(catalog: DataFrame, flashes: DataFrame, parts: int = 16) -> DataFrame:
    """Per UTC day of flash time: flash rows and distinct events with flashes.

    Both counts are exact: a first aggregation to (day, id) collapses each
    event's flashes, and a second counts rows per day. The flashes of an
    event are dealt by time into ``parts``, so that a join too large for a
    broadcast spreads a busy event over as many tasks.
    """
    events = (lightning_event_times(catalog).withColumnRenamed("id", "_id")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    part = F.pmod(F.xxhash64("t"), F.lit(parts)).cast("int")
    timed = flashes.join(broadcast_if_small(events), (F.col("id") == F.col("_id")) & (part == F.col("_part")))
    day = F.to_date(plus_seconds(F.col("time_utc"), F.col("t")))
    per_event_day = timed.groupBy(day.alias("day"), "id").agg(F.count(F.lit(1)).alias("n"))
    return per_event_day.groupBy("day").agg(F.sum("n").cast("bigint").alias("n_flashes"),
                                            F.count(F.lit(1)).alias("n_events"))


def flash_centroid_tracks(catalog: DataFrame, flashes: DataFrame, cell_km: float = 8.0) -> DataFrame:
    """Per lightning event and active frame, where the lightning is and how it moved.

    Frames follow the full-grid rule; only in-bounds flashes with a time
    count. ``centroid_x`` / ``centroid_y`` are the mean flash position in grid
    cells (y grows northward). Each frame is linked to the event's previous
    frame with flashes: ``step_km`` is the centroid displacement, ``speed_kmh``
    that distance over the elapsed frames, ``heading_deg`` the compass bearing
    of the move (0 north, 90 east; NULL when the centroid did not move). The
    first active frame of an event has NULL link columns.

    Flashes collapse per (id, frame) in a grouped aggregation whose map-side
    step bounds a hot event to one row per frame in each task; the window then
    runs over at most 49 rows per event.
    """
    events = lightning_event_ids(catalog)
    per_frame = (flashes.filter(in_grid() & F.col("t").isNotNull())
                 .groupBy("id", clamped_frame(F.col("t")).alias("frame"))
                 .agg(F.count(F.lit(1)).alias("n_flashes"),
                      F.avg("x").alias("centroid_x"), F.avg("y").alias("centroid_y"))
                 .transform(lambda counts: of_events(counts, events)))
    track = Window.partitionBy("id").orderBy("frame")
    prev_frame = F.lag("frame").over(track)
    dx = (F.col("centroid_x") - F.lag("centroid_x").over(track)) * F.lit(cell_km)
    dy = (F.col("centroid_y") - F.lag("centroid_y").over(track)) * F.lit(cell_km)
    linked = per_frame.select("id", "frame", "n_flashes", "centroid_x", "centroid_y",
                              prev_frame.alias("prev_frame"), dx.alias("_dx"), dy.alias("_dy"))
    step = F.sqrt(F.col("_dx") * F.col("_dx") + F.col("_dy") * F.col("_dy"))
    elapsed_hours = (F.col("frame") - F.col("prev_frame")) * F.lit(FRAME_SECONDS / 3600.0)
    moved = (F.col("_dx") != 0) | (F.col("_dy") != 0)
    heading = F.pmod(F.degrees(F.atan2(F.col("_dx"), F.col("_dy"))), F.lit(360.0))
    return linked.select("id", "frame", "n_flashes", "centroid_x", "centroid_y", "prev_frame",
                         step.alias("step_km"), (step / elapsed_hours).alias("speed_kmh"),
                         F.when(moved, heading).alias("heading_deg"))


# ------------------------------------------------------------------- jobs


def lightning_grid_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return lightning_grid_counts(read_table(spark, root, "event_catalog"),
                                 read_table(spark, root, "flashes"))


def lightning_frame_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return lightning_frame_grid(read_table(spark, root, "event_catalog"),
                                read_table(spark, root, "flashes"), 0)


def flash_activity_by_event_job(spark: SparkSession, root: str) -> DataFrame:
    return flash_activity(read_table(spark, root, "event_catalog"), read_table(spark, root, "flashes"))


def top_flash_events_job(spark: SparkSession, root: str) -> DataFrame:
    return top_flash_events(read_table(spark, root, "flashes"), 20)


def flash_centroid_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    return flash_centroid_tracks(read_table(spark, root, "event_catalog"), read_table(spark, root, "flashes"))


def daily_lightning_events_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_lightning_events(read_table(spark, root, "event_catalog"),
                                  read_table(spark, root, "flashes"))


# ------------------------------------------------------- reference SQL (DuckDB)

_EVENTS_SQL = "ev AS (SELECT id, min(time_utc) AS time_utc FROM event_catalog WHERE img_type = 'lght' GROUP BY id)"

LIGHTNING_FRAME_GRID_SQL = f"""WITH {_EVENTS_SQL}
SELECT id, CAST(floor(y) AS INTEGER) AS y, CAST(floor(x) AS INTEGER) AS x, count(*) AS n
FROM flashes WHERE id IN (SELECT id FROM ev) AND x >= 0 AND x < 48 AND y >= 0 AND y < 48
  AND t >= -7200 AND t < -6900
GROUP BY 1, 2, 3"""

FLASH_ACTIVITY_BY_EVENT_SQL = f"""WITH {_EVENTS_SQL},
agg AS (SELECT id, count(*) AS n, count(CASE WHEN x >= 0 AND x < 48 AND y >= 0 AND y < 48
                                        AND t BETWEEN -7200 AND 7200 THEN 1 END) AS g,
               min(t) AS t0, max(t) AS t1 FROM flashes GROUP BY id)
SELECT ev.id, coalesce(n, 0) AS n_flashes, coalesce(g, 0) AS n_in_grid,
       ev.time_utc + to_microseconds(CAST(round(t0 * 1000000) AS BIGINT)) AS first_flash,
       ev.time_utc + to_microseconds(CAST(round(t1 * 1000000) AS BIGINT)) AS last_flash
FROM ev LEFT JOIN agg ON ev.id = agg.id"""

TOP_FLASH_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, id) AS INTEGER) AS rank, id, n AS n_flashes
FROM (SELECT id, count(*) AS n FROM flashes GROUP BY id) ORDER BY n DESC, id LIMIT 20"""

DAILY_LIGHTNING_EVENTS_SQL = f"""WITH {_EVENTS_SQL}
SELECT CAST(ev.time_utc + to_microseconds(CAST(round(f.t * 1000000) AS BIGINT)) AS DATE) AS day,
       count(*) AS n_flashes, count(DISTINCT f.id) AS n_events
FROM flashes f JOIN ev ON f.id = ev.id GROUP BY 1"""

FLASH_CENTROID_TRACKS_SQL = """
WITH ev AS (SELECT DISTINCT id FROM event_catalog WHERE img_type = 'lght'),
c AS (SELECT id, CAST(least(greatest(floor((t + 7200) / 300), 0), 48) AS INTEGER) AS frame,
             count(*) AS n, avg(x) AS cx, avg(y) AS cy
      FROM flashes WHERE id IN (SELECT id FROM ev) AND x >= 0 AND x < 48 AND y >= 0 AND y < 48
        AND t IS NOT NULL
      GROUP BY 1, 2),
s AS (SELECT *, lag(frame) OVER w AS pf, (cx - lag(cx) OVER w) * 8 AS dx, (cy - lag(cy) OVER w) * 8 AS dy
      FROM c WINDOW w AS (PARTITION BY id ORDER BY frame))
SELECT id, frame, n AS n_flashes, cx AS centroid_x, cy AS centroid_y, pf AS prev_frame,
       sqrt(dx * dx + dy * dy) AS step_km,
       sqrt(dx * dx + dy * dy) / ((frame - pf) * 300 / 3600.0) AS speed_kmh,
       CASE WHEN dx <> 0 OR dy <> 0 THEN (degrees(atan2(dx, dy)) + 360) % 360 END AS heading_deg
FROM s"""

LIGHTNING_GRID_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT id FROM event_catalog WHERE img_type = 'lght'),
c AS (SELECT id, CAST(least(greatest(floor((t + 7200) / 300), 0), 48) AS INTEGER) AS frame,
             CAST(floor(y) * 48 + floor(x) AS INTEGER) AS k, count(*) AS n
      FROM flashes WHERE id IN (SELECT id FROM ev) AND x >= 0 AND x < 48 AND y >= 0 AND y < 48
      GROUP BY 1, 2, 3),
cells AS (SELECT ev.id, f.frame, k.k FROM ev,
          (SELECT CAST(range AS INTEGER) AS frame FROM range(49)) f,
          (SELECT CAST(range AS INTEGER) AS k FROM range(2304)) k)
SELECT cells.id, cells.frame, list(CAST(coalesce(c.n, 0) AS INTEGER) ORDER BY cells.k) AS counts
FROM cells LEFT JOIN c ON cells.id = c.id AND cells.frame = c.frame AND cells.k = c.k
GROUP BY cells.id, cells.frame"""


def lightning_radar_overlap(catalog: DataFrame, flashes: DataFrame, frames: DataFrame,
                            threshold: int = 74, missing: int = 255) -> DataFrame:
    """Per lightning event and frame: how much lightning falls on heavy radar echo.

    Each in-bounds flash cell (full-grid frame rule) is mapped onto the
    event's stored radar frame of the same number: pixel
    ``(floor(y * height / 48), floor(x * width / 48))``. Heavy means a radar
    value ``>= threshold`` that is not the missing marker. Frames with no
    flashes, no radar frame, or two different radar rows are left out.
    Output: cells with flashes, flash count, and both counted on heavy echo,
    plus the heavy share of flashes.
    """
    cells = of_events(cell_counts(flashes), lightning_event_ids(catalog))
    radar = (frames.filter(F.col("img_type") == "vil")
                   .groupBy("id", "frame")
                   .agg(F.min(F.struct("height", "width", "pixels")).alias("_lo"),
                        F.max(F.struct("height", "width", "pixels")).alias("_hi"))
                   .filter(F.col("_lo") == F.col("_hi"))
                   .select(F.col("id").alias("_id"), F.col("frame").alias("_frame"), "_lo.*"))
    joined = cells.join(radar, (F.col("id") == F.col("_id")) & (F.col("frame") == F.col("_frame")))
    ry = F.floor(F.col("y") * F.col("height") / GRID_SIDE)
    rx = F.floor(F.col("x") * F.col("width") / GRID_SIDE)
    value = F.try_element_at("pixels", (ry * F.col("width") + rx + 1).cast("int"))
    heavy = (value >= threshold) & (value != missing)
    return (joined.groupBy("id", "frame")
                  .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("n").cast("bigint").alias("n_flashes"),
                       F.count(F.when(heavy, 1)).alias("n_cells_heavy"),
                       F.coalesce(F.sum(F.when(heavy, F.col("n"))), F.lit(0)).cast("bigint").alias("n_flashes_heavy"))
                  .withColumn("heavy_share", F.col("n_flashes_heavy") / F.col("n_flashes")))


def lightning_radar_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    return lightning_radar_overlap(read_table(spark, root, "event_catalog"), read_table(spark, root, "flashes"),
                                   read_table(spark, root, "sensor_frames"))


LIGHTNING_RADAR_OVERLAP_SQL = """
WITH ev AS (SELECT DISTINCT id FROM event_catalog WHERE img_type = 'lght'),
c AS (SELECT id, CAST(least(greatest(floor((t + 7200) / 300), 0), 48) AS INTEGER) AS frame,
             floor(y) AS y, floor(x) AS x, count(*) AS n
      FROM flashes WHERE id IN (SELECT id FROM ev) AND x >= 0 AND x < 48 AND y >= 0 AND y < 48
      GROUP BY 1, 2, 3, 4),
d AS (SELECT DISTINCT id, frame, height, width, pixels FROM sensor_frames WHERE img_type = 'vil'),
r AS (SELECT d.* FROM d JOIN (SELECT id, frame FROM d GROUP BY 1, 2 HAVING count(*) = 1) u USING (id, frame)),
j AS (SELECT c.id, c.frame, c.n,
             r.pixels[CAST(floor(c.y * r.height / 48) * r.width + floor(c.x * r.width / 48) + 1 AS INTEGER)] AS v
      FROM c JOIN r ON c.id = r.id AND c.frame = r.frame)
SELECT id, frame, count(*) AS n_cells, CAST(sum(n) AS BIGINT) AS n_flashes,
       count(CASE WHEN v >= 74 AND v <> 255 THEN 1 END) AS n_cells_heavy,
       CAST(coalesce(sum(CASE WHEN v >= 74 AND v <> 255 THEN n END), 0) AS BIGINT) AS n_flashes_heavy,
       coalesce(sum(CASE WHEN v >= 74 AND v <> 255 THEN n END), 0) / sum(n) AS heavy_share
FROM j GROUP BY id, frame"""
