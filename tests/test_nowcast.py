import pytest
from pyspark.sql import functions as F

from stormcast.plans import nowcast, verification
from stormcast.sources.tables import table_version
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("job, sql", [
    (nowcast.nowcast_dataset_build_job, nowcast.NOWCAST_DATASET_SQL),
    (nowcast.training_shard_read_job, nowcast.TRAINING_SHARD_READ_SQL),
    (nowcast.samples_at_index_job, nowcast.SAMPLES_AT_INDEX_SQL),
    (nowcast.dataset_shape_job, nowcast.DATASET_SHAPE_SQL),
    (nowcast.persistence_forecast_job, nowcast.PERSISTENCE_FORECAST_SQL),
    (verification.forecast_verification_job, verification.FORECAST_VERIFICATION_SQL),
    (verification.forecast_skill_scores_job, verification.FORECAST_SKILL_SCORES_SQL),
    (verification.forecast_mse_by_lead_job, verification.FORECAST_MSE_BY_LEAD_SQL),
    (verification.forecast_skill_by_month_job, verification.FORECAST_SKILL_BY_MONTH_SQL),
    (verification.hit_miss_maps, verification.HIT_MISS_MAPS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_nowcast_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql, digits=5)


def test_window_slots(spark):
    df = spark.range(49).select(F.col("id").cast("int").alias("frame"))
    rows = df.select("frame", F.explode(nowcast.window_slots(F.col("frame"))).alias("s")).collect()
    ins = sorted((r.s.window, r.s.step, r.frame) for r in rows if r.s.role == "IN")
    outs = sorted((r.s.window, r.s.step, r.frame) for r in rows if r.s.role == "OUT")
    assert len(ins) == 39 and len(outs) == 36
    assert [f for w, s, f in ins if w == 2] == list(range(24, 37))
    assert [f for w, s, f in outs if w == 0] == list(range(13, 25))


def test_chunks_hold_each_sample_once(spark, sf):
    stored = nowcast.nowcast_dataset_build_job(spark, sf)
    path = nowcast.dataset_path(spark, sf)
    chunks = spark.read.parquet(path).groupBy("sample_idx").agg(F.count_distinct("chunk").alias("c"))
    assert chunks.filter("c != 1").count() == 0
    assert spark.read.parquet(path).select("chunk").distinct().count() == 20
    shards = [nowcast.read_training_shard(stored, k, 4, standardized=False).select("sample_idx").distinct()
              for k in range(4)]
    total = sum(s.count() for s in shards)
    assert total == stored.select("sample_idx").distinct().count()


def test_lookup_reads_only_the_chunks_of_its_samples(spark, sf):
    n = nowcast.stored_dataset(spark, sf).select("sample_idx").distinct().count()
    few = nowcast.stored_dataset(spark, sf, [0, 1, n - 1, n + 5])
    assert few.count() == 3 * 25
    scan = next(line for line in few._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "chunk#" in scan.split("PartitionFilters: [")[1].split("]")[0]
    chunks = {r.path.split("chunk=")[1].split("/")[0] for r in few.select(F.col("_metadata.file_path").alias("path")).collect()}
    assert chunks == {"0", "19"}


def test_rebuilding_leaves_earlier_rows_readable(spark, odd):
    for build in (nowcast.nowcast_dataset_build_job, nowcast.nowcast_training_set_job):
        before = build(spark, odd)
        assert build(spark, odd).count() == before.count()


def test_changed_tables_are_told_apart(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    before = table_version(spark.read.parquet(path))
    assert before == table_version(spark.read.parquet(path))
    spark.range(3).write.mode("append").parquet(path)
    assert before != table_version(spark.read.parquet(path))


def test_contingency_classes(spark):
    pairs = spark.createDataFrame([("m", 0, [74, 74, 73, 73, None], [74, 73, 74, 73, 74])],
                                  "model string, step int, truth array<int>, forecast array<int>")
    row = verification.contingency_counts(pairs).first()
    assert (row.hits, row.misses, row.false_alarms, row.correct_negatives) == (1, 1, 1, 1)


def test_split_datasets(spark, sf):
    catalog = spark.read.parquet(f"{sf}/event_catalog.parquet")
    frames = spark.read.parquet(f"{sf}/sensor_frames.parquet")
    both = nowcast.split_datasets(catalog, frames)
    test_side = both.filter("split = 'test'").drop("split")
    expected = nowcast.nowcast_dataset(catalog, frames)
    key = lambda df: sorted((r.sample_idx, r.id, r.role, r.step) for r in df.select("sample_idx", "id", "role", "step").collect())
    assert key(test_side) == key(expected)
    train_ids = {r.id for r in both.filter("split = 'train'").select("id").distinct().collect()}
    assert not train_ids & {r.id for r in expected.select("id").distinct().collect()}
    if train_ids:
        assert both.filter("split = 'train'").agg(F.min("sample_idx")).first()[0] == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_training_set_is_the_other_side_in_a_repeatable_order(spark, request, which):
    root = request.getfixturevalue(which)
    rows = nowcast.nowcast_training_set_job(spark, root).select("sample_idx", "id", "window", "role", "step").collect()
    order = {r.sample_idx: (r.id, r.window) for r in rows}
    assert sorted(order) == list(range(len(order))) and len(rows) == 25 * len(order) == 25 * len(set(order.values()))
    assert [order[i] for i in range(len(order))] != sorted(order.values())
    _, expected = duckdb_rows(root, """
        WITH r AS (SELECT id FROM event_catalog WHERE img_type = 'vil' GROUP BY id
                   HAVING max(time_utc) <= '2019-06-01' AND count(CASE WHEN pct_missing = 0 THEN 1 END) = 1),
        f AS (SELECT DISTINCT * FROM sensor_frames WHERE img_type = 'vil' AND frame BETWEEN 0 AND 48)
        SELECT id FROM f SEMI JOIN r USING (id) GROUP BY id HAVING count(*) = 49 AND count(DISTINCT frame) = 49""")
    assert {e for e, _ in order.values()} == {r[0] for r in expected}
    frames = spark.read.parquet(f"{root}/sensor_frames.parquet").repartition(7, "frame").orderBy(F.desc("frame"))
    again = nowcast.training_samples(spark.read.parquet(f"{root}/event_catalog.parquet"), frames)
    assert {r.sample_idx: (r.id, r.window) for r in again.collect()} == order
