import pyarrow as pa
import pytest
from stormcast.plans import lightning
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (lightning.lightning_frame_grid_job, lightning.LIGHTNING_FRAME_GRID_SQL),
    (lightning.flash_activity_by_event_job, lightning.FLASH_ACTIVITY_BY_EVENT_SQL),
    (lightning.top_flash_events_job, lightning.TOP_FLASH_EVENTS_SQL),
    (lightning.daily_lightning_events_job, lightning.DAILY_LIGHTNING_EVENTS_SQL),
    (lightning.lightning_radar_overlap_job, lightning.LIGHTNING_RADAR_OVERLAP_SQL),
    (lightning.flash_centroid_tracks_job, lightning.FLASH_CENTROID_TRACKS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_lightning_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


def test_edge_cells(spark):
    catalog = spark.createDataFrame([("e", "lght"), ("quiet", "lght")], "id string, img_type string")
    flashes = spark.createDataFrame(
        [("e", 0.0, 47.9, 0.0), ("e", 0.0, -0.5, 1.0), ("e", 0.0, 48.0, 1.0), ("other", 0.0, 1.0, 1.0)],
        "id string, t double, x double, y double")
    grid = {(r.id, r.frame): r.counts for r in lightning.lightning_grid_counts(catalog, flashes).collect()}
    assert grid[("e", 24)][47] == 1 and sum(grid[("e", 24)]) == 1
    assert all(sum(grid[("quiet", f)]) == 0 for f in range(49))
    assert ("other", 24) not in grid


def test_centroid_tracks_against_brute_force(spark):
    # Made-up flashes: event "a" moves one cell east per frame, skips frame 2,
    # then one cell north; "b" has off-grid, untimed and repeated flashes.
    catalog = spark.createDataFrame([("a", "lght"), ("b", "lght"), ("c", "vil")], "id string, img_type string")
    rows = [("a", -7100.0, 10.5, 20.0), ("a", -7100.0, 11.5, 20.0),
            ("a", -6800.0, 12.0, 20.0),
            ("a", -6200.0, 12.0, 21.0),
            ("b", 0.0, 5.0, 5.0), ("b", 0.0, 5.0, 5.0), ("b", 10.0, 48.0, 5.0), ("b", None, 1.0, 1.0),
            ("c", 0.0, 1.0, 1.0)]
    flashes = spark.createDataFrame(rows, "id string, t double, x double, y double")
    out = {(r.id, r.frame): r for r in lightning.flash_centroid_tracks(catalog, flashes).collect()}
    assert sorted(out) == [("a", 0), ("a", 1), ("a", 3), ("b", 24)]
    first = out[("a", 0)]
    assert (first.n_flashes, first.centroid_x, first.centroid_y) == (2, 11.0, 20.0)
    assert first.prev_frame is None and first.speed_kmh is None and first.heading_deg is None
    east = out[("a", 1)]
    assert east.step_km == pytest.approx(8.0) and east.speed_kmh == pytest.approx(96.0)
    assert east.heading_deg == pytest.approx(90.0)
    north = out[("a", 3)]
    assert north.prev_frame == 1 and north.speed_kmh == pytest.approx(48.0)
    assert north.heading_deg == pytest.approx(0.0)
    still = out[("b", 24)]
    assert still.n_flashes == 2 and still.prev_frame is None
