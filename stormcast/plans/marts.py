"""Lake-to-mart jobs: orders with accounts, storm reports with catalog events.

Four join semantics denormalize two lake tables into one mart:

* lookup (left) join to one account / catalog row per key;
* inner join to the first row of the key;
* many-to-many pairs;
* cogroup, with a list of either side's rows for every key.

Plus the anti-join reports of rows the lookup leaves unfilled. Marts are
replaced as a whole on each run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormcast.functions.keys import decimal_key
from stormcast.operators.joins import cogroup, lookup_join, pair_join, unmatched_rows
from stormcast.schemas import ACCOUNT_DETAIL_COLUMNS, CATALOG_NAMES, STORM_COLUMNS
from stormcast.session import warehouse_root
from stormcast.sources.tables import overwrite_table, read_table

# ---------------------------------------------------------------- orders


def orders_with_accounts(orders: DataFrame, accounts: DataFrame, how: str = "left") -> DataFrame:
    """Every order row with the nine detail columns of one account row of its number."""
    details = accounts.select("acct_number", *ACCOUNT_DETAIL_COLUMNS)
    return lookup_join(orders, details, ["acct_number"], how=how)


def orders_accounts_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the order mart with all orders and their account details (left lookup)."""
    mart = orders_with_accounts(read_table(spark, root, "lake_orders"),
                                read_table(spark, root, "lake_accounts"), "left")
    return overwrite_table(mart, os.path.join(warehouse_root(spark), "order_mart"))


def orders_accounts_inner_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the inner order mart: orders paired with the first account row of their number."""
    mart = orders_with_accounts(read_table(spark, root, "lake_orders"),
                                read_table(spark, root, "lake_accounts"), "inner")
    return overwrite_table(mart, os.path.join(warehouse_root(spark), "order_inner_mart"))


def orders_missing_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose account number (NULL matching NULL) has no account row."""
    return unmatched_rows(read_table(spark, root, "lake_orders"),
                          read_table(spark, root, "lake_accounts"), ["acct_number"])


def orders_accounts_cogroup_job(spark: SparkSession, root: str) -> DataFrame:
    """For each account number, the list of its orders and that of its account rows, in numbered parts."""
    return cogroup(read_table(spark, root, "lake_orders"),
                   read_table(spark, root, "lake_accounts"),
                   ["acct_number"], left_name="orders", right_name="accounts")


# ----------------------------------------------------------------- storms

# Catalog columns renamed in marts, where the storm table has the same names in capitals.
CATALOG_RENAMES = {"episode_id": "episode_id_1", "event_type": "event_type_1"}
# The 20 catalog columns a mart carries next to the key (event_id becomes EVENT_ID).
CATALOG_MART_COLUMNS = [CATALOG_RENAMES.get(c, c) for c in CATALOG_NAMES if c != "event_id"]
# Columns the storm marts return: report key and labels, then the catalog columns.
STORM_MART_VIEW = ["EVENT_ID", "EPISODE_ID", "EVENT_TYPE", "BEGIN_DATE_TIME", *CATALOG_MART_COLUMNS]
EVENT_MART_VIEW = ["EVENT_ID", *CATALOG_MART_COLUMNS, "EPISODE_ID", "EVENT_TYPE", "BEGIN_DATE_TIME"]


def keyed_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows keyed by ``EVENT_ID`` (event_id as a decimal), clashing names suffixed."""
    return catalog.select(decimal_key(F.col("event_id")).alias("EVENT_ID"),
                          *[F.col(c).alias(CATALOG_RENAMES.get(c, c))
                            for c in CATALOG_NAMES if c != "event_id"])


def storm_catalog_mart(storms: DataFrame, catalog: DataFrame) -> DataFrame:
    """71 columns: every report row, then one matching catalog row's 20 columns (or NULLs)."""
    return lookup_join(storms.select(*STORM_COLUMNS), keyed_catalog(catalog), ["EVENT_ID"])


def catalog_storm_first_mart(catalog: DataFrame, storms: DataFrame) -> DataFrame:
    """71 columns: every catalog row with the first report of its key, NULLs when none."""
    others = [c for c in STORM_COLUMNS if c != "EVENT_ID"]
    return lookup_join(keyed_catalog(catalog), storms.select("EVENT_ID", *others), ["EVENT_ID"])


def catalog_storm_pairs_mart(catalog: DataFrame, storms: DataFrame) -> DataFrame:
    """71 columns: one row per (report, catalog row) pair with equal keys."""
    return pair_join(storms.select(*STORM_COLUMNS), keyed_catalog(catalog), ["EVENT_ID"])


def storm_catalog_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the storm mart; return its key, labels and catalog columns."""
    mart = storm_catalog_mart(read_table(spark, root, "storm_reports"),
                              read_table(spark, root, "event_catalog"))
    stored = overwrite_table(mart, os.path.join(warehouse_root(spark), "storm_mart"))
    return stored.select(*STORM_MART_VIEW)


def catalog_storm_first_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the event mart (catalog rows with their first report)."""
    mart = catalog_storm_first_mart(read_table(spark, root, "event_catalog"),
                                    read_table(spark, root, "storm_reports"))
    stored = overwrite_table(mart, os.path.join(warehouse_root(spark), "event_mart"))
    return stored.select(*EVENT_MART_VIEW)


def catalog_storm_pairs_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the pair mart (every matching catalog row and report pair)."""
    mart = catalog_storm_pairs_mart(read_table(spark, root, "event_catalog"),
                                    read_table(spark, root, "storm_reports"))
    stored = overwrite_table(mart, os.path.join(warehouse_root(spark), "pair_mart"))
    return stored.select(*STORM_MART_VIEW)


def storms_without_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Report rows whose EVENT_ID matches no catalog key."""
    storms = read_table(spark, root, "storm_reports").select(*STORM_COLUMNS)
    keys = keyed_catalog(read_table(spark, root, "event_catalog")).select("EVENT_ID")
    return unmatched_rows(storms, keys, ["EVENT_ID"])


# ------------------------------------------------------- reference SQL (DuckDB)

_ACCOUNT_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ACCOUNT_DETAIL_COLUMNS)
_ACCOUNT_LIST = ", ".join(f"a.{c}" for c in ACCOUNT_DETAIL_COLUMNS)

# Orders with the least account row (in column order) of their number, NULL matching NULL.
ORDERS_WITH_ACCOUNTS_SQL = f"""
WITH acc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY acct_number ORDER BY {_ACCOUNT_ORDER}) AS rn
    FROM lake_accounts) WHERE rn = 1)
SELECT o.*, {_ACCOUNT_LIST}
FROM lake_orders o LEFT JOIN acc a ON o.acct_number IS NOT DISTINCT FROM a.acct_number
"""

ORDERS_WITH_ACCOUNTS_INNER_SQL = ORDERS_WITH_ACCOUNTS_SQL.replace("LEFT JOIN", "JOIN")

ORDERS_MISSING_ACCOUNTS_SQL = """
SELECT o.* FROM lake_orders o
WHERE NOT EXISTS (SELECT 1 FROM lake_accounts a
                  WHERE a.acct_number IS NOT DISTINCT FROM o.acct_number)
"""

_KEY_SQL = ("CASE WHEN regexp_matches(event_id, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            "THEN TRY_CAST(event_id AS DECIMAL(38,9)) END")
_CAT_COLS = ", ".join(
    f"{c} AS {CATALOG_RENAMES[c]}" if c in CATALOG_RENAMES else c
    for c in CATALOG_NAMES if c != "event_id")
_CAT_ORDER = ", ".join(f"{c} NULLS FIRST" for c in CATALOG_MART_COLUMNS)
_CAT_VIEW = ", ".join(f"c.{c}" for c in CATALOG_MART_COLUMNS)

# Storm reports with the least catalog row (in column order) of their key.
STORM_CATALOG_MART_SQL = f"""
WITH cat AS (SELECT {_KEY_SQL} AS EVENT_ID, {_CAT_COLS} FROM event_catalog),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EVENT_ID ORDER BY {_CAT_ORDER}) AS rn
                       FROM cat) WHERE rn = 1)
SELECT s.EVENT_ID, s.EPISODE_ID, s.EVENT_TYPE, s.BEGIN_DATE_TIME, {_CAT_VIEW}
FROM storm_reports s LEFT JOIN one c ON s.EVENT_ID IS NOT DISTINCT FROM c.EVENT_ID
"""

_STORM_OTHERS = [c for c in STORM_COLUMNS if c != "EVENT_ID"]
_STORM_ORDER = ", ".join(f"{c} NULLS FIRST" for c in _STORM_OTHERS)

# Catalog rows with the least report row (in column order) of their key.
CATALOG_STORM_FIRST_MART_SQL = f"""
WITH cat AS (SELECT {_KEY_SQL} AS EVENT_ID, {_CAT_COLS} FROM event_catalog),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EVENT_ID ORDER BY {_STORM_ORDER}) AS rn
                       FROM storm_reports) WHERE rn = 1)
SELECT c.EVENT_ID, {_CAT_VIEW}, s.EPISODE_ID, s.EVENT_TYPE, s.BEGIN_DATE_TIME
FROM cat c LEFT JOIN one s ON c.EVENT_ID IS NOT DISTINCT FROM s.EVENT_ID
"""

# Every catalog row and report pair with equal keys.
CATALOG_STORM_PAIRS_MART_SQL = f"""
WITH cat AS (SELECT {_KEY_SQL} AS EVENT_ID, {_CAT_COLS} FROM event_catalog)
SELECT s.EVENT_ID, s.EPISODE_ID, s.EVENT_TYPE, s.BEGIN_DATE_TIME, {_CAT_VIEW}
FROM storm_reports s JOIN cat c ON s.EVENT_ID IS NOT DISTINCT FROM c.EVENT_ID
"""

STORMS_WITHOUT_EVENTS_SQL = f"""
SELECT s.* FROM storm_reports s
WHERE NOT EXISTS (SELECT 1 FROM (SELECT {_KEY_SQL} AS k FROM event_catalog) c
                  WHERE c.k IS NOT DISTINCT FROM s.EVENT_ID)
"""
