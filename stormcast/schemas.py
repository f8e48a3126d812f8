"""Column layouts and types of the archive's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 event-catalog columns in file order, with their table types.
CATALOG_COLUMNS = [
    ("id", "string"), ("file_name", "string"), ("file_index", "bigint"),
    ("img_type", "string"), ("time_utc", "timestamp_ntz"), ("minute_offsets", "string"),
    ("episode_id", "string"), ("event_id", "string"), ("event_type", "string"),
    ("llcrnrlat", "double"), ("llcrnrlon", "double"), ("urcrnrlat", "double"),
    ("urcrnrlon", "double"), ("proj", "string"), ("size_x", "bigint"), ("size_y", "bigint"),
    ("height_m", "double"), ("width_m", "double"), ("data_min", "double"),
    ("data_max", "double"), ("pct_missing", "double"),
]
CATALOG_NAMES = [name for name, _ in CATALOG_COLUMNS]

# Catalog columns a slim load leaves out: the projection text and patch corners.
CATALOG_GEO_COLUMNS = ["proj", "llcrnrlat", "llcrnrlon", "urcrnrlat", "urcrnrlon"]

# The 51 storm-report columns in the public export's order.
STORM_COLUMNS = [
    "BEGIN_YEARMONTH", "BEGIN_DAY", "BEGIN_TIME", "END_YEARMONTH", "END_DAY", "END_TIME",
    "EPISODE_ID", "EVENT_ID", "STATE", "STATE_FIPS", "YEAR", "MONTH_NAME", "EVENT_TYPE",
    "CZ_TYPE", "CZ_FIPS", "CZ_NAME", "WFO", "BEGIN_DATE_TIME", "CZ_TIMEZONE", "END_DATE_TIME",
    "INJURIES_DIRECT", "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT",
    "DAMAGE_PROPERTY", "DAMAGE_CROPS", "SOURCE", "MAGNITUDE", "MAGNITUDE_TYPE",
    "FLOOD_CAUSE", "CATEGORY", "TOR_F_SCALE", "TOR_LENGTH", "TOR_WIDTH", "TOR_OTHER_WFO",
    "TOR_OTHER_CZ_STATE", "TOR_OTHER_CZ_FIPS", "TOR_OTHER_CZ_NAME", "BEGIN_RANGE",
    "BEGIN_AZIMUTH", "BEGIN_LOCATION", "END_RANGE", "END_AZIMUTH", "END_LOCATION",
    "BEGIN_LAT", "BEGIN_LON", "END_LAT", "END_LON", "EPISODE_NARRATIVE", "EVENT_NARRATIVE",
    "DATA_SOURCE",
]
# Storm-report key type: report ids are whole numbers held as decimals.
EVENT_KEY_TYPE = "decimal(38,9)"

# Account detail columns of the sales lake, in mart order.
ACCOUNT_DETAIL_COLUMNS = [
    "acct_company_name", "acct_group_name", "acct_name", "acct_org_name",
    "address", "city", "state", "zip_code", "country",
]

# Sensors of the archive: four rasters and the lightning point stream.
RASTER_TYPES = ["vis", "ir069", "ir107", "vil"]
LIGHTNING_TYPE = "lght"

# Time layout of one event: 49 frames, 5 minutes apart, frame 24 at time_utc.
N_FRAMES = 49
FRAME_SECONDS = 300
FIRST_FRAME_SECONDS = -7200

# Lightning grid: 48 x 48 cells of 8 km.
GRID_SIDE = 48

# Registry type names accepted by routed ingestion and their Spark types.
REGISTRY_TYPES = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
    "NUMERIC": T.DecimalType(38, 9),
    "DATETIME": T.TimestampNTZType(),
    "TIMESTAMP": T.TimestampType(),
}
