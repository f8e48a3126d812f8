import pytest
from pyspark.sql import functions as F

from stormcast.plans import samples
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (samples.aligned_sample_index_job, samples.ALIGNED_SAMPLE_INDEX_SQL),
    (samples.required_files_job, samples.REQUIRED_FILES_SQL),
    (samples.batch_assignment_job, samples.BATCH_ASSIGNMENT_SQL),
    (samples.batch_range_select_job, samples.BATCH_RANGE_SELECT_SQL),
    (samples.strided_shard_job, samples.STRIDED_SHARD_SQL),
    (samples.complete_event_count_job, samples.COMPLETE_EVENT_COUNT_SQL),
    (samples.last_event_rows_job, samples.LAST_EVENT_ROWS_SQL),
    (samples.catalog_hour_filter_job, samples.CATALOG_HOUR_FILTER_SQL),
    (samples.single_frame_samples_job, samples.SINGLE_FRAME_SAMPLES_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_selection_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


def _catalog(spark, rows):
    cols = ["id", "file_name", "file_index", "img_type", "time_utc", "pct_missing"]
    return spark.createDataFrame(rows, cols).withColumn("time_utc", F.col("time_utc").cast("timestamp_ntz"))


def test_selection_cases(spark):
    t = "2019-07-01 00:00:00"
    rows = [("e1", "a", 0, "vil", t, 0.0), ("e1", "b", 0, "lght", t, 0.0),
            ("e2", "a", 1, "vil", t, 0.0),
            ("e3", "a", 2, "vil", t, 0.0), ("e3", "a", 3, "vil", t, 0.0), ("e3", "b", 1, "lght", t, 0.0),
            ("e4", "a", 4, "vil", t, 0.0), ("e4", "b", 2, "lght", t, 0.0),
            ("e4", "c", 0, "vis", t, 0.0), ("e4", "c", 1, "vis", t, 0.0),
            ("e5", "a", 5, "vil", "2019-06-01 00:00:00", 0.0), ("e5", "b", 3, "lght", t, 0.0),
            ("e6", "a", 6, "vil", t, None), ("e6", "b", 4, "lght", t, 0.0)]
    index = samples.sample_index(_catalog(spark, rows))
    assert sorted(r.id for r in index.collect()) == ["e1", "e4"]


def test_ordinal_batches_and_shards(spark):
    ids = spark.range(10).select(F.format_string("id%02d", "id").alias("id")).repartition(3)
    numbered = samples.numbered_samples(ids)
    got = {r.id: r.position for r in numbered.collect()}
    assert got == {f"id{i:02d}": i for i in range(10)}
    batched = samples.assign_batches(numbered, 3)
    assert sorted(r.batch for r in batched.collect()) == [0, 0, 0, 1, 1, 1, 2, 2, 2]
    shard = samples.strided(numbered, rank=1, size=3, end=10)
    assert sorted(r.position for r in shard.collect()) == [1, 4, 7]
    shards = [set(r.position for r in samples.strided(numbered, k, 3, 10).collect()) for k in range(3)]
    assert set().union(*shards) == set(range(10)) and sum(map(len, shards)) == 10


def test_seeded_shuffle_is_a_stable_permutation(spark):
    ids = spark.range(50).select(F.format_string("x%03d", "id").alias("id"))
    a = {r.id: r.position for r in samples.shuffled_samples(ids.repartition(5), 42, [0]).collect()}
    b = {r.id: r.position for r in samples.shuffled_samples(ids.orderBy(F.desc("id")).coalesce(1), 42, [0]).collect()}
    c = {r.id: r.position for r in samples.shuffled_samples(ids, 42, [1]).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(50))
    assert a != c and sorted(c.values()) == list(range(50))


def test_epoch_batches(spark, sf):
    out = samples.epoch_shuffled_batches_job(spark, sf)
    n = samples.aligned_sample_index_job(spark, sf).count()
    for e in range(3):
        rows = out.filter(F.col("epoch") == e).collect()
        assert len(rows) == (n // 8) * 8
        assert len({r.id for r in rows}) == len(rows)
