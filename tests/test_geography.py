import math

import pytest
from pyspark.sql import functions as F

from stormcast.functions.geo import forward, inverse
from stormcast.plans import geography
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (geography.projection_params_job, geography.PROJECTION_PARAMS_SQL),
    (geography.flash_pixel_coords_job, geography.FLASH_PIXEL_COORDS_SQL),
    (geography.pixel_to_geo_job, geography.PIXEL_TO_GEO_SQL),
    (geography.georeference_grid_job, geography.GEOREFERENCE_GRID_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_geography_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql, digits=4)


def test_known_point_and_round_trip(spark):
    df = spark.createDataFrame([(-20.0, 100.0), (40.0, -100.0), (35.0, -97.0)], "lat double, lon double")
    x, y = forward(F.col("lat"), F.col("lon"), F.lit(40.0), F.lit(-100.0), F.lit(3.0))
    proj = df.select("lat", "lon", x.alias("x"), y.alias("y"))
    lon, lat = inverse(F.col("x"), F.col("y"), F.lit(40.0), F.lit(-100.0), F.lit(3.0))
    rows = proj.select("lat", "lon", "x", "y", lon.alias("lon2"), lat.alias("lat2")).collect()
    assert round(rows[0].x, 5) == -4.23393 and round(rows[0].y, 5) == 4.02578
    assert rows[1].x == 0 and rows[1].y == 0
    for r in rows:
        assert math.isclose(r.lat2, r.lat, abs_tol=1e-9) and math.isclose(r.lon2, r.lon, abs_tol=1e-9)


def test_pixel_round_trip_and_corner(spark, sf):
    catalog = spark.read.parquet(f"{sf}/event_catalog.parquet")
    flashes = (spark.read.parquet(f"{sf}/flashes.parquet").limit(200)
               .withColumn("t", F.monotonically_increasing_id().cast("double")))
    pix = geography.flash_pixel_coords(catalog, flashes)
    geo = geography.pixel_to_geo(catalog, pix.withColumnRenamed("px", "x").withColumnRenamed("py", "y"))
    for r in geo.join(pix.select("id", "t", "lat", "lon").distinct(), ["id", "t"]).collect():
        assert math.isclose(r.lat_deg, r.lat, abs_tol=1e-6) and math.isclose(r.lon_deg, r.lon, abs_tol=1e-6)
    grid = geography.georeference_grid(catalog)
    corner = grid.filter("x = 0 AND y = 0").join(
        catalog.filter("img_type = 'vil'").select("id", "llcrnrlat", "llcrnrlon").distinct(), "id").collect()
    for r in corner:
        assert math.isclose(r.lat_deg, r.llcrnrlat, abs_tol=1e-6)
        assert math.isclose(r.lon_deg, r.llcrnrlon, abs_tol=1e-6)
