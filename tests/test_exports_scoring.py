import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from stormcast.plans import exports, nowcast, scoring


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_quoting(spark):
    df = spark.createDataFrame([("a,b", 'q"x', " lead ", "", None)], "a string, b string, c string, d string, e string")
    path = os.path.join(tempfile.mkdtemp(), "out")
    exports.export_csv(df, path)
    assert [r.line for r in exports.exported_lines(spark, path, df.columns).collect()] == [
        '"a,b","q""x", lead ,"",']


def test_inferred_read(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "c.csv"), "w") as fh:
        fh.write("id,file_index,time_utc,pct\nS1,3,2019-06-02 10:05:00,0.5\nR2,4,2019-07-01 00:00:00,0\n")
    df = exports.read_inferred_csv(spark, folder)
    types = dict(df.dtypes)
    assert types["file_index"] == "int" and types["pct"] == "double" and types["time_utc"] == "timestamp_ntz"


def test_label_images_once_per_partition(spark):
    uris = spark.createDataFrame([("u://a/b.jpg",), ("u://c/d.jpg",), ("u://none",)], "uri string")

    def make():  # a made-up labelling client for the test
        return lambda u: [] if u.endswith("none") else u.split("/")[-2:]
    got = {r.image_location: r.labels for r in exports.label_images(uris, make).collect()}
    assert got == {"u://a/b.jpg": "a, b.jpg", "u://c/d.jpg": "c, d.jpg", "u://none": ""}


def test_score_models_restores_units(spark, sf):
    dataset = nowcast.stored_dataset(spark, sf)
    inputs = scoring.model_inputs(dataset)

    def last_frame():  # a made-up model: repeat the last input frame
        return lambda x: np.repeat(x[:, -1:, :, :], 12, axis=1)
    out = scoring.score_models(inputs, {"last": last_frame}, 8, 8)
    truth = dataset.filter("role = 'IN' AND step = 12").select("sample_idx", F.col("pixels").alias("p"))
    joined = out.join(truth, "sample_idx").collect()
    assert len(joined) == inputs.count() * 12
    for r in joined[:50]:
        assert np.allclose(r.pixels, r.p, atol=1e-3)


def test_multichannel_shard_partition(spark, sf):
    args = [spark.read.parquet(f"{sf}/{t}.parquet") for t in ("event_catalog", "sensor_frames", "flashes")]
    everything = scoring.multichannel_frames(*args)
    halves = [scoring.multichannel_frames(*args, rank=k, size=2) for k in range(2)]
    keys = lambda df: set((r.id, r.frame) for r in df.select("id", "frame").collect())
    a, b = keys(halves[0]), keys(halves[1])
    assert not (a & b) and a | b == keys(everything)
    row = everything.first()
    assert len(row.lght) == 2304 and len(row.ir069) == 16 and len(row.vil) == 64


def test_aligned_batches_options(spark, sf):
    args = [spark.read.parquet(f"{sf}/{t}.parquet") for t in ("event_catalog", "sensor_frames", "flashes")]
    plain = scoring.aligned_batches(*args, x_types=("lght",), y_types=("vil",))
    shuffled = scoring.aligned_batches(*args, x_types=("lght",), y_types=("vil",), shuffle_seed=42, epoch=1)
    ids = lambda df: {r.id for r in df.select("id").distinct().collect()}
    n_events = len(ids(plain))
    assert n_events % 8 == 0 and len(ids(shuffled)) == n_events
    assert plain.filter("img_type = 'lght'").groupBy("id").count().filter("count != 49").count() == 0
    unwrapped = scoring.aligned_batches(*args, x_types=("lght",), y_types=("vil",), unwrap=True)
    per_sample = unwrapped.groupBy("position").agg(F.countDistinct("frame").alias("f"))
    assert per_sample.filter("f != 1").count() == 0
    assert dict(unwrapped.dtypes)["values"] == "array<float>"


def test_multichannel_shard_matches_sql(spark, odd):
    from tests.oracle import assert_same_rows
    assert_same_rows(scoring.multichannel_shard_read_job(spark, odd), odd, scoring.MULTICHANNEL_SHARD_READ_SQL)
