import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from stormcast.plans import rasters, samples


def test_sample_helpers(spark):
    index = spark.range(10).select(F.format_string("e%02d", "id").alias("id"))
    assert samples.batch_count(index, 3).first().n_batches == 3
    assert samples.batch_count(index, 3, max_batches=2).first().n_batches == 2
    assert samples.unwrap_time(index.limit(2), 49).count() == 98
    catalog = spark.createDataFrame([("e01", "vil"), ("e01", "lght"), ("e02", "vil")], "id string, img_type string")
    assert samples.lookup_event(catalog, ["e01"], "vil").count() == 1
    assert samples.lookup_event(catalog, index, None).count() == 3


def test_frame_selection_and_casts(spark):
    frames = spark.createDataFrame([("e", "vil", f, [f, 255]) for f in range(6)],
                                   "id string, img_type string, frame int, pixels array<smallint>")
    assert [r.frame for r in rasters.select_frames(frames, [0, 3]).collect()] == [0, 3]
    assert dict(rasters.cast_pixels(frames).dtypes)["pixels"] == "array<float>"
