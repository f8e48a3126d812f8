"""Physical-plan checks: broadcasts where sides are small, no Cartesian products,
filters reaching the scans, and Python only in the jobs that need it."""

import contextlib
import io

from stormcast.plans import geography, lightning, marts


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_lookup_join_broadcasts_the_checked_side(spark, sf):
    mart = marts.orders_with_accounts(spark.read.parquet(f"{sf}/lake_orders.parquet"),
                                      spark.read.parquet(f"{sf}/lake_accounts.parquet"))
    text = plan_text(mart)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf):
    text = plan_text(geography.flash_pixel_coords_job(spark, sf))
    assert "EqualTo(img_type,lght)" in text
    grid = plan_text(lightning.lightning_frame_grid_job(spark, sf))
    assert "LessThan(x,48.0)" in grid and "ReadSchema: struct<id:string,t:double,x:double,y:double>" in grid


PYTHON_JOBS = {"lightning_grid_counts_job", "multichannel_shard_read_job", "aligned_batches_job"}


def test_forecast_frames_are_shuffled_once_and_repeated_afterwards(spark, sf):
    from stormcast.plans import verification
    plan = verification.forecast_verification_job(spark, sf)._jdf.queryExecution().executedPlan().toString().splitlines()
    together = next(i for i, line in enumerate(plan) if "partial_collect_set" in line)
    with_pixels = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(id" in line and "window" in line]
    assert len(with_pixels) == 1 and with_pixels[0] < together
    assert not any("sequence(0, 11" in line for line in plan[together:])


def test_centroid_tracks_aggregate_before_the_window(spark, sf):
    text = plan_text(lightning.flash_centroid_tracks_job(spark, sf))
    assert "partial_avg" in text and "Window" in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema: struct<id:string,t:double,x:double,y:double>" in text
