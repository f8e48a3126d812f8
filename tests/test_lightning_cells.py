"""Lightning cells against plain search over generated grids; jumps and the archive audit against SQL."""

import random

import pytest

from stormcast.plans import archive_audit, lightning_cells
from tests.oracle import assert_same_rows

CATALOG = "id string, img_type string, time_utc timestamp_ntz"


def _clusters(cells: set) -> list[set]:
    found, left = [], set(cells)
    while left:
        group, edge = set(), [left.pop()]
        while edge:
            y, x = edge.pop()
            group.add((y, x))
            near = {(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)} & left
            left -= near
            edge += near
        found.append(group)
    return found


def _expected(flashes) -> dict:
    """Per (id, frame, cell): track, sizes and mean position, by comparing all clusters of successive frames."""
    out = {}
    for event in {f[0] for f in flashes}:
        frames, placed = {}, {}
        for _, t, y, x in (f for f in flashes if f[0] == event and 0 <= f[2] < 48 and 0 <= f[3] < 48):
            placed.setdefault(min(max(int((t + 7200) // 300), 0), 48), []).append((y, x))
        for frame, points in placed.items():
            inside = lambda c: [p for p in points if (int(p[0]), int(p[1])) in c]
            frames[frame] = [(min(y * 48 + x for y, x in c), c, inside(c)) for c in _clusters({(int(y), int(x)) for y, x in points})]
        best = lambda own, others: max(((sum(abs(a - c) < 2 and abs(b - d) < 2 for a, b in own[1] for c, d in o[1]), len(o[2]), -o[0])
                                        for o in others), default=(0,))
        for frame in sorted(frames):
            for own in frames[frame]:
                track, back = (frame, own[0]), best(own, frames.get(frame - 1, []))
                if back[0]:
                    earlier = next(c for c in frames[frame - 1] if c[0] == -back[2])
                    if best(earlier, frames[frame])[2] == -own[0]:
                        track = out[event, frame - 1, earlier[0]][:2]
                out[event, frame, own[0]] = (*track, len(own[1]), len(own[2]), pytest.approx(sum(p[1] for p in own[2]) / len(own[2])),
                                             pytest.approx(sum(p[0] for p in own[2]) / len(own[2])))
    return out


def test_cells_and_tracks_equal_plain_search(spark):
    rng = random.Random(2)
    flashes = [(f"e{e}", rng.uniform(-7400, -5000) if rng.random() < .9 else 7300.0, rng.choice([rng.uniform(-1, 49), rng.uniform(0, 12)]),
                rng.choice([rng.uniform(-1, 49), 47.5, rng.uniform(0, 12)])) for e in range(6) for _ in range(60 * e * e + 3)]
    flashes += [("e1", -7200.0, 5.0, 5.0)] * 30 + [("unlisted", 0.0, 1.0, 1.0)]
    catalog = spark.createDataFrame([(f"e{e}", "lght", None) for e in range(7)] * 2 + [("unlisted", "vil", None)], CATALOG)
    rows = lightning_cells.flash_cluster_tracks(catalog, spark.createDataFrame(flashes, "id string, t double, y double, x double")).collect()
    assert {(r.id, r.frame, r.cell): tuple(r)[3:] for r in rows} == _expected([f for f in flashes if f[0] != "unlisted"])
    assert any((r.track_frame, r.track_cell) != (r.frame, r.cell) for r in rows)


def test_jumps_with_quiet_periods_and_ties(spark):
    # Flashes per two-minute period: a steady start, then rises at and above twice the deviation.
    counts = {"quiet": {50: 25}, "tie": {6: 8, 7: 8, 8: 8, 9: 8, 10: 28}, "low": {30: 19},
              "steps": {k: 20 + 10 * (k % 2) for k in range(20)} | {20: 60, 119: 30}}
    flashes = [(e, -7200.0 + 120 * k, 1.0, 1.0) for e, periods in counts.items() for k, n in periods.items() for _ in range(n)]
    catalog = spark.createDataFrame([(e, "lght", None) for e in counts], CATALOG)
    rows = lightning_cells.lightning_jumps(catalog, spark.createDataFrame(flashes, "id string, t double, y double, x double")).collect()
    assert {(r.id, r.period, r.n_flashes, r.rise) for r in rows} == {
        ("quiet", 50, 25, 25), ("tie", 10, 28, 20), ("steps", 20, 60, 30), ("steps", 119, 30, 30)}


@pytest.mark.parametrize("job, sql", [(lightning_cells.lightning_jumps_job, lightning_cells.LIGHTNING_JUMPS_SQL),
                                      (archive_audit.archive_completeness_audit_job, archive_audit.ARCHIVE_COMPLETENESS_SQL)])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


def test_audit_tells_missing_repeated_and_conflicting_frames_apart(spark):
    catalog = spark.createDataFrame([("a", "vil", "-5:0:5:10"), ("a", "vil", "-5:0"), ("b", "vil", "0"), ("a", "lght", "0")],
                                    "id string, img_type string, minute_offsets string")
    frame = lambda e, k, pixel: (e, "vil", k, 1, 1, [pixel])
    frames = spark.createDataFrame([frame("a", 0, 1)] * 3 + [frame("a", 2, 1), frame("a", 2, 2), frame("a", 9, 1), frame("c", 0, 1)],
                                   "id string, img_type string, frame int, height int, width int, pixels array<smallint>")
    audit = archive_audit.archive_completeness_audit(catalog, frames)
    assert sorted(tuple(r) for r in audit.collect()) == [("a", "vil", 2, 4, 3, [1, 3], 2, 1), ("b", "vil", 1, 1, 0, [0], 0, 0),
                                                         ("c", "vil", 0, 0, 1, [], 0, 0)]
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert "pixels" not in plan.split("Aggregate")[1]
