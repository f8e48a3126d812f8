import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stormcast.functions.times import report_time_utc


def test_report_time_zones(spark):
    df = spark.createDataFrame([("30-apr-19 14:52:00", "CST-6"), ("30-APR-19 14:52:00", "EST"),
                                ("30-APR-19 14:52:00", "XYZ"), ("bad", "CST")], "t string, z string")
    got = [r.u for r in df.select(report_time_utc(F.col("t"), F.col("z")).alias("u")).collect()]
    assert got[0] == dt.datetime(2019, 4, 30, 20, 52)
    assert got[1] == dt.datetime(2019, 4, 30, 19, 52)
    assert got[2] is None and got[3] is None


def test_report_times_ignore_session_zone(spark):
    df = spark.createDataFrame([("10-MAR-19 02:30:00", "EST-5")], "t string, z string")
    expr = report_time_utc(F.col("t"), F.col("z")).cast("long").alias("s")
    utc = df.select(expr).first().s
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = df.select(expr).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other == int(dt.datetime(2019, 3, 10, 7, 30, tzinfo=dt.timezone.utc).timestamp())
