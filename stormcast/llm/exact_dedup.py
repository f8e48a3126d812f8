"""Exact duplicates found by progressive refinement.

Documents are first grouped by the length of their normalised text, then by a
hash of its beginning, and only the documents whose group still has another
member have their whole text hashed. Which groups survive is kept as a bitmap
of fixed size that travels with the scan, so no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stormcast.llm.membership import PAGES, key_bitmap, with_mark
from stormcast.llm.storage import stored


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _shared_groups(rows: DataFrame, key: Column, pages: int) -> DataFrame:
    """Bitmap of the keys that two rows or more have."""
    shared = rows.groupBy(key.alias("key")).agg(F.count("*").alias("n")).where("n > 1")
    return stored(key_bitmap(shared, F.col("key"), pages))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: tuple[str, ...] = (), prefix_chars: int = 256, pages: int = PAGES) -> DataFrame:
    """Group of equal texts of every document.

    Texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; a null text counts as empty. Returns one
    row per input row: ``id_col``, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept`` and the columns named in ``carry``. Rows that
    repeat an id are members of their own and share its fate; a row without an
    id is never the kept one unless its whole group has none, when
    ``keep_id`` is null.
    """
    text = normal_text(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), *carry, text.alias("text"))
    by_length = F.xxhash64(F.length("text"))
    by_prefix = F.xxhash64(F.length("text"), F.substring("text", 1, prefix_chars))
    lengths = _shared_groups(rows, by_length, 1)
    prefixes = _shared_groups(with_mark(rows, by_length, lengths, "shared", 1).where("shared"), by_prefix, pages)
    # A text alone in its group keeps a key of its own, so that those rows spread evenly.
    alone = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    keyed = stored(with_mark(rows, by_prefix, prefixes, "shared", pages)
                   .select("id", *carry, F.when(F.col("shared"), F.sha2("text", 256)).otherwise(alone).alias("key")))
    groups = keyed.groupBy("key").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (keyed.join(groups, "key")
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), *carry))
