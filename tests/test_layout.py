import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from stormcast.plans import layout
from tests.oracle import assert_same_rows


def test_layout_summary_matches_sql(spark, odd):
    assert_same_rows(layout.catalog_sensor_year_layout_job(spark, odd), odd, layout.CATALOG_SENSOR_YEAR_LAYOUT_SQL)


def test_partition_pruning_and_round_trip(spark, sf):
    catalog = spark.read.parquet(f"{sf}/event_catalog.parquet")
    path = os.path.join(tempfile.mkdtemp(), "cat")
    stored = layout.write_catalog_by_sensor_year(catalog, path)
    assert stored.count() == catalog.count()
    part = layout.read_catalog_partitions(spark, path, ["vil"], [2019])
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        part.explain("formatted")
    assert "PartitionFilters" in buf.getvalue() and "img_type" in buf.getvalue()
    assert part.count() == catalog.filter((F.col("img_type") == "vil") & (F.year("time_utc") == 2019)).count()
    frames = spark.read.parquet(f"{sf}/sensor_frames.parquet")
    fpath = os.path.join(tempfile.mkdtemp(), "frames")
    assert layout.write_frames_by_sensor(frames, fpath).count() == frames.count()


def test_hot_event_spreads_over_writer_tasks(spark, tmp_path):
    # Made-up catalog: one event stored as 400 copies of the same row, plus
    # three ordinary events.
    import datetime as dt
    t = dt.datetime(2019, 6, 1)
    rows = [("hot", "vil", t)] * 400 + [(f"e{i}", "vil", t) for i in range(3)]
    catalog = spark.createDataFrame(rows, "id string, img_type string, time_utc timestamp").repartition(4)
    stored = layout.write_catalog_by_sensor_year(catalog, str(tmp_path / "cat"), n_tasks=4)
    assert stored.count() == 403
    assert stored.filter("id = 'hot'").count() == 400
    files = list((tmp_path / "cat" / "img_type=vil" / "year=2019").glob("*.parquet"))
    assert len(files) > 1
