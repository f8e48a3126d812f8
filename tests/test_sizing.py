from pyspark.sql import types as T

from stormcast.operators import sizing
from stormcast.session import recommended_conf


def test_fits_broadcast_by_rows_and_bytes(spark):
    df = spark.range(100)
    assert sizing.fits_broadcast(df, max_rows=100)
    assert not sizing.fits_broadcast(df, max_rows=99)
    assert not sizing.fits_broadcast(df, max_rows=1000, max_bytes=8 * 50)


def _plan(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_broadcast_only_after_the_check(spark):
    big, small = spark.range(1000), spark.range(100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hinted = big.join(sizing.broadcast_if_small(small, max_rows=100), "id")
        refused = big.join(sizing.broadcast_if_small(small, max_rows=10), "id")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "SortMergeJoin" in _plan(refused)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_row_width_estimate():
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.ArrayType(T.ShortType()))])
    assert sizing.estimated_row_bytes(schema) == 8 + 64 + 512


def test_recommended_conf_scales_with_input():
    small = recommended_conf(10 * 2**30, total_cores=64)
    big = recommended_conf(100 * 2**40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    # 25 TiB shuffled / 256 MiB asks for 102,400 partitions; capped at 8 per core.
    assert int(big["spark.sql.shuffle.partitions"]) == 64000
    mid = recommended_conf(4 * 2**40, total_cores=1000)
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096
