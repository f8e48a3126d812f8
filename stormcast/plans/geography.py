"""Georeferencing jobs: projection parameters, flash pixels, pixel lon/lat and grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormcast.functions.geo import forward, inverse, with_projection
from stormcast.operators.sizing import broadcast_if_small
from stormcast.schemas import LIGHTNING_TYPE
from stormcast.sources.tables import read_table

PARAMS = ["lat0", "lon0", "radius", "ref_x", "ref_y", "bin_x", "bin_y"]


def projection_params(catalog: DataFrame) -> DataFrame:
    """Per distinct catalog row: centre, radius, projected lower-left corner, pixel size."""
    return with_projection(catalog.dropDuplicates()).select("id", "img_type", *PARAMS)


def _lightning_params(catalog: DataFrame) -> DataFrame:
    rows = catalog.filter(F.col("img_type") == LIGHTNING_TYPE).dropDuplicates()
    return with_projection(rows).select(F.col("id").alias("_id"), *PARAMS)


def flash_pixel_coords(catalog: DataFrame, flashes: DataFrame) -> DataFrame:
    """Each flash projected to pixel coordinates of its event's lightning grid.

    One row per flash row and distinct lightning catalog row of its event.
    The per-event parameter table is small (one row per lightning row) and is
    broadcast when its size is checked; flashes are never shuffled for it then.
    """
    params = broadcast_if_small(_lightning_params(catalog))
    joined = flashes.join(params, F.col("id") == F.col("_id"))
    x, y = forward(F.col("lat"), F.col("lon"), F.col("lat0"), F.col("lon0"), F.col("radius"))
    return joined.select("id", "t", "lat", "lon", ((x - F.col("ref_x")) / F.col("bin_x")).alias("px"),
                         ((y - F.col("ref_y")) / F.col("bin_y")).alias("py"))


def pixel_to_geo(catalog: DataFrame, flashes: DataFrame) -> DataFrame:
    """Each flash's grid position turned back into longitude and latitude."""
    params = broadcast_if_small(_lightning_params(catalog))
    joined = flashes.join(params, F.col("id") == F.col("_id"))
    big_x = F.col("ref_x") + F.col("x") * F.col("bin_x")
    big_y = F.col("ref_y") + F.col("y") * F.col("bin_y")
    lon, lat = inverse(big_x, big_y, F.col("lat0"), F.col("lon0"), F.col("radius"))
    return joined.select("id", "t", "x", "y", lon.alias("lon_deg"), lat.alias("lat_deg"))


def georeference_grid(catalog: DataFrame, img_type: str = "vil", side: int = 8) -> DataFrame:
    """Longitude and latitude of every pixel (y, x) of each distinct ``img_type`` row's stored grid."""
    rows = with_projection(catalog.filter(F.col("img_type") == img_type).dropDuplicates())
    cells = rows.select("id", "lat0", "lon0", "radius", "ref_x", "ref_y", "width_m", "height_m",
                        F.explode(F.sequence(F.lit(0), F.lit(side - 1))).alias("y")) \
                .select("*", F.explode(F.sequence(F.lit(0), F.lit(side - 1))).alias("x"))
    big_x = F.col("ref_x") + F.col("x") * F.col("width_m") / side
    big_y = F.col("ref_y") + F.col("y") * F.col("height_m") / side
    lon, lat = inverse(big_x, big_y, F.col("lat0"), F.col("lon0"), F.col("radius"))
    return cells.select("id", F.col("y").cast("int").alias("y"), F.col("x").cast("int").alias("x"),
                        lon.alias("lon_deg"), lat.alias("lat_deg"))


def projection_params_job(spark: SparkSession, root: str) -> DataFrame:
    return projection_params(read_table(spark, root, "event_catalog"))


def flash_pixel_coords_job(spark: SparkSession, root: str) -> DataFrame:
    return flash_pixel_coords(read_table(spark, root, "event_catalog"), read_table(spark, root, "flashes"))


def pixel_to_geo_job(spark: SparkSession, root: str) -> DataFrame:
    return pixel_to_geo(read_table(spark, root, "event_catalog"), read_table(spark, root, "flashes"))


def georeference_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return georeference_grid(read_table(spark, root, "event_catalog"))


# ------------------------------------------------------- reference SQL (DuckDB)

_PARAMS_SQL = """
p AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(proj, '\\+lat_0=([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS lat0,
                TRY_CAST(NULLIF(regexp_extract(proj, '\\+lon_0=([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS lon0,
                TRY_CAST(NULLIF(regexp_extract(proj, '\\+a=([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS radius
      FROM (SELECT DISTINCT * FROM event_catalog {where})),
q AS (SELECT *, radians(llcrnrlat) AS phi, radians(llcrnrlon) - radians(lon0) AS d, radians(lat0) AS phi0 FROM p),
r AS (SELECT *, radius * sqrt(2 / (1 + sin(phi0) * sin(phi) + cos(phi0) * cos(phi) * cos(d))) AS k FROM q),
pr AS (SELECT *, k * cos(phi) * sin(d) AS ref_x, k * (cos(phi0) * sin(phi) - sin(phi0) * cos(phi) * cos(d)) AS ref_y,
              width_m / size_x AS bin_x, height_m / size_y AS bin_y FROM r)"""

PROJECTION_PARAMS_SQL = ("WITH " + _PARAMS_SQL.format(where="")
                         + " SELECT id, img_type, lat0, lon0, radius, ref_x, ref_y, bin_x, bin_y FROM pr")

FLASH_PIXEL_COORDS_SQL = ("WITH " + _PARAMS_SQL.format(where="WHERE img_type = 'lght'") + """,
f AS (SELECT f.id, f.t, f.lat, f.lon, pr.*, radians(f.lat) AS fphi, radians(f.lon) - radians(pr.lon0) AS fd
      FROM flashes f JOIN pr ON f.id = pr.id),
g AS (SELECT *, radius * sqrt(2 / (1 + sin(phi0) * sin(fphi) + cos(phi0) * cos(fphi) * cos(fd))) AS fk FROM f)
SELECT id, t, lat, lon, (fk * cos(fphi) * sin(fd) - ref_x) / bin_x AS px,
       (fk * (cos(phi0) * sin(fphi) - sin(phi0) * cos(fphi) * cos(fd)) - ref_y) / bin_y AS py FROM g""")


def _inverse_sql(x: str, y: str) -> str:
    """DuckDB select list turning projected metres into lon_deg, lat_deg (see ``functions.geo``)."""
    u, v = f"(({x}) / radius)", f"(({y}) / radius)"
    rho = f"sqrt({u} * {u} + {v} * {v})"
    c = f"(2 * asin({rho} / 2))"
    lat = f"degrees(asin(cos({c}) * sin(phi0) + {v} * sin({c}) * cos(phi0) / {rho}))"
    dlon = f"degrees(atan2({u} * sin({c}), {rho} * cos(phi0) * cos({c}) - {v} * sin(phi0) * sin({c})))"
    wrap = lambda e: f"((((({e}) + 180) % 360) + 360) % 360 - 180)"
    return (f"CASE WHEN {rho} = 0 THEN {wrap('lon0')} ELSE {wrap('lon0 + ' + dlon)} END AS lon_deg, "
            f"CASE WHEN {rho} = 0 THEN lat0 ELSE {lat} END AS lat_deg")


# Each flash's grid position back to longitude and latitude.
PIXEL_TO_GEO_SQL = ("WITH " + _PARAMS_SQL.format(where="WHERE img_type = 'lght'") + """
SELECT f.id, f.t, f.x, f.y, """ + _inverse_sql("pr.ref_x + f.x * pr.bin_x", "pr.ref_y + f.y * pr.bin_y")
                    + " FROM flashes f JOIN pr ON f.id = pr.id")

# Every pixel of each distinct radar row's 8 x 8 grid with its longitude and latitude.
GEOREFERENCE_GRID_SQL = ("WITH " + _PARAMS_SQL.format(where="WHERE img_type = 'vil'") + """,
cells AS (SELECT pr.*, CAST(gy.range AS INTEGER) AS gy, CAST(gx.range AS INTEGER) AS gx
          FROM pr, range(8) gy, range(8) gx)
SELECT id, gy AS y, gx AS x, """ + _inverse_sql("ref_x + gx * width_m / 8", "ref_y + gy * height_m / 8")
                         + " FROM cells")
