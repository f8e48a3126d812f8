"""Multi-channel samples against SQL, and the radar fit against a direct solve over all observations."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from stormcast.plans import multichannel
from stormcast.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_dataset_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(multichannel.multichannel_dataset_build_job(spark, root), root, multichannel.MULTICHANNEL_DATASET_SQL)


def test_builds_leave_each_other_alone(spark, odd):
    before = multichannel.multichannel_dataset_build_job(spark, odd)
    with ThreadPoolExecutor(3) as pool:
        counts = list(pool.map(lambda _: multichannel.multichannel_dataset_build_job(spark, odd).count(), range(3)))
    assert [before.count()] * 3 == counts and multichannel.stored_samples(spark, odd).count() == counts[0]


def test_samples_are_distinct_and_stay_spread_over_tasks(spark, sf):
    frames, catalog, flashes = (read_table(spark, sf, t) for t in ("sensor_frames", "event_catalog", "flashes"))
    numbered = multichannel.numbered_samples(catalog, twice := frames.union(frames))
    samples = multichannel.multichannel_samples(numbered, twice, flashes)
    assert samples.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert samples.count() == samples.select("sample_idx").distinct().count() == numbered.count() > 0


def test_samples_by_channel(spark, sf):
    rows = {(r.sample_idx, r.channel): r for r in multichannel.multichannel_samples_at_index_job(spark, sf).collect()}
    stored = {r.sample_idx: r for r in multichannel.stored_samples(spark, sf).where("sample_idx in (0, 9, 100)").collect()}
    assert set(rows) == {(i, c) for i in (0, 9, 100) for c in ("ir069", "ir107", "lght", "vil")}
    for (i, channel), row in rows.items():
        assert row.pixels == stored[i][channel] and row.height * row.width == len(row.pixels)
        assert row.role == ("OUT" if channel == "vil" else "IN")


def _direct(samples, times, until) -> dict:
    """Coefficients and errors from one matrix of all observations."""
    found = {"train": [], "test": []}
    for s in samples:
        side = "train" if str(times[s["id"]]) <= until else "test"
        h, w = s["ir069_height"], s["ir069_width"]
        block = lambda values, rows, columns, y, x: np.reshape(values, (rows, columns))[
            y * rows // h:(y + 1) * rows // h, x * columns // w:(x + 1) * columns // w]
        for y in range(h):
            for x in range(w):
                radar = block(s["vil"], s["vil_height"], s["vil_width"], y, x)
                if not (radar == 255).any():
                    found[side].append([1, s["ir069"][y * w + x], s["ir107"][y * w + x], block(s["lght"], 48, 48, y, x).sum(), radar.mean()])
    train = np.array(found["train"], float)
    fitted = np.linalg.lstsq(train[:, :4], train[:, 4], rcond=None)[0]
    return {side: (len(rows), *fitted, np.sqrt(np.mean((np.array(rows)[:, :4] @ fitted - np.array(rows)[:, 4]) ** 2)))
            for side, rows in found.items() if rows}


def test_fit_equals_direct_solve(spark, sf):
    samples = multichannel.stored_samples(spark, sf)
    _, times = duckdb_rows(sf, "SELECT id, max(time_utc) FROM event_catalog WHERE img_type = 'vil' GROUP BY id")
    expected = _direct([r.asDict() for r in samples.collect()], dict(times), "2019-06-01 00:00:00")
    found = {r.side: tuple(r)[1:] for r in multichannel.synthetic_radar_fit_job(spark, sf).collect()}
    assert set(found) == set(expected)
    for side in found:
        assert found[side] == pytest.approx(expected[side], rel=1e-6)


def test_fit_adds_a_few_samples_at_a_time(monkeypatch):
    sizes = []
    monkeypatch.setattr(multichannel, "observation_sums", lambda batch: sizes.append(len(batch)) or [])
    n = 3 * multichannel.GRIDS_AT_ONCE + 5
    list(multichannel.batch_sums([pa.RecordBatch.from_pydict({"side": ["train"] * n})]))
    assert sizes == [multichannel.GRIDS_AT_ONCE] * 3 + [5]


def test_fit_of_larger_grids_constant_inputs_and_nothing(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i, (side, ratio) in enumerate([(3, 2), (6, 4), (6, 1), (12, 2)] * 2):
        grid = lambda n, high: rng.integers(0, high, n * n).tolist()
        rows.append((i, f"e{i}", 0, grid(48, 3), grid(side, 900), side, side, [7] * side ** 2, side, side, grid(side * ratio, 256),
                     side * ratio, side * ratio))
    samples = spark.createDataFrame(rows, multichannel.STORED_SCHEMA)
    catalog = lambda year: spark.createDataFrame([(f"e{i}", "vil", f"{year + i % 2}-01-01 00:00:00") for i in range(8)],
                                                 "id string, img_type string, t string").selectExpr("*", "cast(t as timestamp_ntz) as time_utc")
    found = {r.side: tuple(r)[1:] for r in multichannel.synthetic_radar_fit(samples, catalog(2019)).collect()}
    times = {f"e{i}": f"{2019 + i % 2}-01-01 00:00:00" for i in range(8)}
    expected = _direct([r.asDict() for r in samples.collect()], times, "2019-06-01 00:00:00")
    for side in ("train", "test"):
        n, _, first, constant, light, error = found[side]
        assert constant == 0 and (n, first, light, error) == pytest.approx([expected[side][i] for i in (0, 2, 4, 5)])
    assert multichannel.synthetic_radar_fit(samples, catalog(2020)).collect() == []
