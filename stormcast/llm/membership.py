"""Filters of fixed size that tell which rows can belong to a set of keys.

A set of keys becomes a bitmap of at most ``pages`` rows of 4 KB, whatever its
size, so it can be broadcast and applied where a table is read. Rows whose key is
in the set always pass; a few others pass by chance, and more as the set grows,
so an exact join or grouping has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_PAGE_BITS = 32768  # bits in one page built by bitmap_construct_agg
PAGES = 4096


def _place(key: Column, pages: int) -> Column:
    return F.pmod(key, F.lit(pages * _PAGE_BITS)) + 1


def key_bitmap(keys: DataFrame, key: Column, pages: int = PAGES) -> DataFrame:
    """Pages ``(page, bits)`` that mark every 64-bit ``key`` of ``keys``."""
    place = _place(key, pages)
    return (keys.select(F.bitmap_bucket_number(place).alias("page"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")))


def with_mark(rows: DataFrame, key: Column, bitmap: DataFrame, name: str, pages: int = PAGES) -> DataFrame:
    """Add ``name``: whether the row's ``key`` is marked in ``bitmap``."""
    place = _place(key, pages)
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))), F.lit(2)) == 1
    return (rows.withColumn("_page", F.bitmap_bucket_number(place))
            .join(F.broadcast(bitmap.toDF("_page", "_bits")), "_page", "left")
            .withColumn(name, F.coalesce(marked, F.lit(False))).drop("_page", "_bits"))


def likely_members(rows: DataFrame, members: DataFrame, id_col: str = "id", pages: int = PAGES) -> DataFrame:
    """Rows whose ``id_col`` is among those of ``members``, and a few others: cheap before an exact join."""
    bitmap = key_bitmap(members, F.xxhash64(id_col), pages)
    return with_mark(rows, F.xxhash64(id_col), bitmap, "_member", pages).where("_member").drop("_member")
