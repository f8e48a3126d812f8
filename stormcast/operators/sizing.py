"""Size checks that decide between a broadcast and a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

# Upper bounds for broadcasting one side of a join: rows and estimated bytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
    T.LongType: 8, T.FloatType: 4, T.DoubleType: 8, T.TimestampType: 8,
    T.TimestampNTZType: 8, T.DecimalType: 16,
}


def estimated_row_bytes(schema: T.StructType) -> int:
    """Rough width of one row: fixed widths, 64 bytes per string, 512 per array."""
    total = 0
    for field in schema.fields:
        kind = type(field.dataType)
        if kind in _FIXED_WIDTH:
            total += _FIXED_WIDTH[kind]
        elif isinstance(field.dataType, T.StructType):
            total += estimated_row_bytes(field.dataType)
        elif isinstance(field.dataType, (T.ArrayType, T.MapType)):
            total += 512
        else:
            total += 64
    return max(total, 8)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and fits ``max_bytes``.

    Counts at most ``limit + 1`` rows, so the check stays cheap even when the
    side turns out to be large.
    """
    limit = min(max_rows, max(1, max_bytes // estimated_row_bytes(df.schema)))
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its size is checked small, else ``df`` unchanged.

    Beyond the bound the join falls back to a shuffle join, where adaptive
    execution may still switch strategy from measured sizes.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df
