import pytest
from pyspark.sql import functions as F

from stormcast.functions import pixels as px
from stormcast.plans import rasters
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (rasters.frame_stats_job, rasters.FRAME_STATS_SQL),
    (rasters.frame_timestamps_job, rasters.FRAME_TIMESTAMPS_SQL),
    (rasters.physical_units_decode_job, rasters.PHYSICAL_UNITS_DECODE_SQL),
    (rasters.frame_normalize_job, rasters.FRAME_NORMALIZE_SQL),
    (rasters.standardized_vil_frames_job, rasters.STANDARDIZED_VIL_FRAMES_SQL),
    (rasters.vil_level_histogram_job, rasters.VIL_LEVEL_HISTOGRAM_SQL),
    (rasters.display_scaling_job, rasters.DISPLAY_SCALING_SQL),
    (rasters.every_third_frame_job, rasters.EVERY_THIRD_FRAME_SQL),
    (rasters.vil_standardization_fit_job, rasters.VIL_STANDARDIZATION_FIT_SQL),
    (rasters.vil_pixel_quantiles_job, rasters.VIL_PIXEL_QUANTILES_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rasters_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql, digits=4)


def test_value_cases(spark):
    df = spark.createDataFrame([([5, 6, 18, 19, 255],)], "p array<smallint>")
    got = df.select(F.transform("p", px.vil_to_kg_m2).alias("v")).first().v
    assert [round(v, 4) for v in got] == [0.0, 0.0441, 0.1765, 0.1886, 81.3253]
    levels = spark.createDataFrame([([-1, 0, 16, 74, 254, 255],)], "p array<int>")
    bands = levels.select(F.transform("p", lambda v: px.band_of(v)).alias("b")).first().b
    assert bands == [-1, 0, 1, 4, 9, 10]
    std = spark.createDataFrame([([33.44, 80.98],)], "p array<double>")
    z = std.select(px.standardize(F.col("p")).alias("z")).first().z
    assert [round(v, 6) for v in z] == [0.0, 1.0]


def test_normalize_round_trip_and_zero_scale(spark):
    df = spark.createDataFrame([("t", [14])], "img_type string, p array<int>")
    params = {"t": (0.5, 10.0)}
    z = df.select(px.normalize(F.col("p"), F.col("img_type"), params).alias("z"))
    assert z.first().z == [2.0]
    back = z.select(px.unnormalize(F.col("z"), F.lit("t"), params).alias("b")).first().b
    assert back == [14.0]
    with pytest.raises(ValueError):
        px.normalize(F.col("p"), F.col("img_type"), {"t": (0.0, 1.0)})


def test_repeats_count_once_but_different_rows_both_count(spark):
    from stormcast.operators.frames import distinct_reductions, distinct_value_counts
    rows = [("e", "vil", 0, 1, 3, [1, 1, 2])] * 3 + [("e", "vil", 0, 1, 3, [2, 2, 2]), ("f", "vil", 1, 1, 3, [])]
    frames = spark.createDataFrame(rows, "id string, img_type string, frame int, height int, width int, "
                                         "pixels array<smallint>")
    counts = sorted((r.id, r.value, r.n) for r in distinct_value_counts(frames).collect())
    assert counts == [("e", 1, 2), ("e", 2, 1), ("e", 2, 3)]
    sizes = sorted(r.n for r in distinct_reductions(frames, n=F.size("pixels")).collect())
    assert sizes == [0, 3, 3]


def test_value_totals_count_repeats_once_and_keep_no_frames(spark):
    from stormcast.operators.frames import distinct_value_totals
    rows = ([("e", "vil", 0, 1, 3, [1, 1, 2])] * 3 + [("e", "vil", 0, 1, 3, [2, 2, 2]), (None, "vil", 0, 1, 2, [2, 4])]
            + [(None, "vil", 1, 1, 2, [1, 4])] * 2 + [("f", "vil", 1, 1, 3, []), ("f", "vil", 2, 1, 3, None)])
    frames = spark.createDataFrame(rows, "id string, img_type string, frame int, height int, width int, "
                                         "pixels array<smallint>").repartition(4)
    totals = distinct_value_totals(frames)
    assert sorted(map(tuple, totals.collect())) == [(1, 3), (2, 5), (4, 2)]
    assert sorted((str(r.id), r.value, r.n) for r in distinct_value_totals(frames, "id").collect()) == [
        ("None", 1, 1), ("None", 2, 1), ("None", 4, 2), ("e", 1, 2), ("e", 2, 4)]
    plan = rasters.vil_standardization_fit(frames)._jdf.queryExecution().optimizedPlan().toString()
    exploded = plan.splitlines().index(next(x for x in plan.splitlines() if "explode(pixels" in x))
    grouped = [x for x in plan.splitlines()[:exploded] if "Aggregate [" in x]
    assert grouped and not any("frame#" in x for x in grouped)


def test_distinct_on_keys_matches_drop_duplicates(spark):
    from stormcast.operators.frames import distinct_on_keys
    # Made-up rows: one key repeated many times as exact copies, NULL keys and
    # pixels, and one key with two different pixel arrays.
    rows = ([("a", 1, [1, 2])] * 500 + [("a", 1, [1, 3]), ("b", 2, None), ("b", 2, None),
                                        (None, 3, [0]), (None, 3, [0]), ("c", None, [])])
    df = spark.createDataFrame(rows, "id string, step int, pixels array<int>").repartition(4)
    got = distinct_on_keys(df, ["id", "step"])
    assert got.columns == ["id", "step", "pixels"]

    def key(r):
        return (str(r.id), str(r.step), str(r.pixels))
    assert sorted(got.collect(), key=key) == sorted(df.dropDuplicates().collect(), key=key)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "partial_collect_set" in plan
    only_keys = distinct_on_keys(df.select("id", "step"), ["id", "step"])
    assert sorted(map(key, only_keys.withColumn("pixels", F.lit(None)).collect())) == \
        sorted(map(key, df.select("id", "step").dropDuplicates().withColumn("pixels", F.lit(None)).collect()))
