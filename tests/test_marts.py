import pytest

from stormcast.plans import marts
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (marts.orders_accounts_mart_job, marts.ORDERS_WITH_ACCOUNTS_SQL),
    (marts.orders_accounts_inner_mart_job, marts.ORDERS_WITH_ACCOUNTS_INNER_SQL),
    (marts.orders_missing_accounts_job, marts.ORDERS_MISSING_ACCOUNTS_SQL),
    (marts.storm_catalog_mart_job, marts.STORM_CATALOG_MART_SQL),
    (marts.catalog_storm_first_mart_job, marts.CATALOG_STORM_FIRST_MART_SQL),
    (marts.catalog_storm_pairs_mart_job, marts.CATALOG_STORM_PAIRS_MART_SQL),
    (marts.storms_without_events_job, marts.STORMS_WITHOUT_EVENTS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_mart_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


def test_lookup_keeps_left_count_and_inner_plus_missing_is_all(spark, odd):
    orders = spark.read.parquet(f"{odd}/lake_orders.parquet")
    left = marts.orders_accounts_mart_job(spark, odd)
    inner = marts.orders_accounts_inner_mart_job(spark, odd)
    missing = marts.orders_missing_accounts_job(spark, odd)
    assert left.count() == orders.count()
    assert inner.count() + missing.count() == orders.count()


def test_cogroup_lists_every_row_once(spark, odd):
    out = marts.orders_accounts_cogroup_job(spark, odd)
    orders = spark.read.parquet(f"{odd}/lake_orders.parquet")
    accounts = spark.read.parquet(f"{odd}/lake_accounts.parquet")
    sizes = out.selectExpr("sum(size(orders)) o", "sum(size(accounts)) a").first()
    assert sizes.o == orders.count() and sizes.a == accounts.count()
    keys = out.select("acct_number").distinct().count()
    expected = orders.select("acct_number").union(accounts.select("acct_number")).distinct().count()
    assert keys == expected
