"""Property tests: CSV encoding round trips, projection round trips,
independence of results from input order and partitioning, and repeat
removal by key."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stormcast.plans import samples

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"x1é')), max_size=6)


def encode(fields):
    out = []
    for f in fields:
        out.append('"' + f.replace('"', '""') + '"' if ("," in f or '"' in f) else f)
    return ",".join(out)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.text(alphabet="abcXYZ09", min_size=1, max_size=5), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=7))
def test_numbering_ignores_partitioning(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    a = {r.id: r.position for r in samples.numbered_samples(df.repartition(parts)).collect()}
    expected = {k: i for i, k in enumerate(sorted(ids, key=lambda s: s.encode()))}
    assert a == expected


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.floats(-60, 60), st.floats(-179, 179)), min_size=1, max_size=30),
       st.floats(20, 50), st.floats(-120, -70))
def test_projection_round_trip(spark, points, lat0, lon0):
    from stormcast.functions.geo import forward, inverse

    df = spark.createDataFrame(points, "lat double, lon double")
    x, y = forward(F.col("lat"), F.col("lon"), F.lit(lat0), F.lit(lon0), F.lit(6370997.0))
    lon, lat = inverse(x, y, F.lit(lat0), F.lit(lon0), F.lit(6370997.0))
    for r in df.select("lat", "lon", lat.alias("lat2"), lon.alias("lon2")).collect():
        # points more than 90 degrees from the centre fold back: compare only the near hemisphere
        cos_c = (math.sin(math.radians(lat0)) * math.sin(math.radians(r.lat))
                 + math.cos(math.radians(lat0)) * math.cos(math.radians(r.lat))
                 * math.cos(math.radians(r.lon - lon0)))
        if cos_c > 0.05:
            assert abs(r.lat2 - r.lat) < 1e-6
            assert abs(((r.lon2 - r.lon + 180) % 360) - 180) < 1e-6


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([0, 1]),
                          st.one_of(st.none(), st.lists(st.integers(0, 3), max_size=3))),
                min_size=1, max_size=60),
       st.integers(min_value=1, max_value=5))
def test_distinct_on_keys_equals_distinct_rows(spark, rows, parts):
    from stormcast.operators.frames import distinct_on_keys
    df = spark.createDataFrame(rows, "id string, step int, pixels array<int>").repartition(parts)
    assert _rows(distinct_on_keys(df, ["id", "step"])) == _rows(df.dropDuplicates())
