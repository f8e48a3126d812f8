"""Equi-join variants used to denormalize lake tables into marts.

Semantics shared by all variants:

* Keys may be named differently on each side (``left_keys`` / ``right_keys``).
* By default a NULL key matches a NULL key (``null_safe=True``), as plain
  values do in a keyed lookup; ``null_safe=False`` gives SQL semantics.
* "First" rows (``one_per_key``) are chosen deterministically: the least row
  in column order, found with a partial (map-side) aggregation, so a hot key
  never has to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from stormcast.operators.ordinal import global_ordinal
from stormcast.operators.sizing import broadcast_if_small, fits_broadcast

JOIN_TYPES = ("inner", "left", "right", "full")


def _check_keys(left_keys: list[str], right_keys: list[str]) -> None:
    if not left_keys or len(left_keys) != len(right_keys):
        raise ValueError("join keys must be non-empty and pair up one to one")


def _key_condition(left: DataFrame, right: DataFrame, left_keys: list[str],
                   right_keys: list[str], null_safe: bool) -> Column:
    parts = [left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
             for lk, rk in zip(left_keys, right_keys)]
    return reduce(lambda a, b: a & b, parts)


def _right_wins(lpart: DataFrame, rpart: DataFrame, name: str) -> Column:
    """Clashing column: the right value when a right row matched, else the left one."""
    return F.when(rpart["_matched"].isNotNull(), rpart[name]).otherwise(lpart[name]).alias(name)


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct key (NULL is a key), all columns from the same row.

    The kept row is the least in column order; ``min`` over a struct runs as a
    partial aggregate, so skewed keys are reduced on the map side.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return (df.groupBy(*keys)
              .agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_row"))
              .select(*keys, "_row.*"))


def lookup_join(left: DataFrame, right: DataFrame, left_keys: list[str],
                right_keys: list[str] | None = None, how: str = "left",
                null_safe: bool = True) -> DataFrame:
    """Join each left row to at most one right row of its key.

    ``how='left'`` keeps every left row (right columns NULL without a match);
    ``how='inner'`` drops left rows without a match. The output has the left
    columns, then the right side's other columns; the key appears once, with
    the left side's name. A column on both sides takes the right row's value
    whenever a right row matched, even a NULL one.

    Right rows are first reduced to one per key. When the reduced right side
    passes the broadcast size check, one broadcast hash join does the work
    (the left side is never shuffled, so no key can be hot). Otherwise the
    join shuffles, and left rows with a NULL key (often one hot group) are
    joined apart against the single NULL-key right row (at most one row, so
    broadcasting it is safe) while the rest joins on plain equality.
    """
    right_keys = right_keys or left_keys
    _check_keys(left_keys, right_keys)
    if how not in ("left", "inner"):
        raise ValueError(f"lookup_join supports 'left' and 'inner', not {how!r}")
    clash = (set(left.columns) & set(right.columns)) - set(left_keys) - set(right_keys)
    right_one = one_per_key(right, right_keys).withColumn("_matched", F.lit(True))
    payload = [c for c in right_one.columns if c not in right_keys and c not in clash and c != "_matched"]

    def join(lpart: DataFrame, rpart: DataFrame, eq_null: bool) -> DataFrame:
        cond = _key_condition(lpart, rpart, left_keys, right_keys, eq_null)
        return lpart.join(rpart, cond, how).select(
            *[_right_wins(lpart, rpart, c) if c in clash else lpart[c] for c in left.columns],
            *[rpart[c] for c in payload])

    if fits_broadcast(right_one):
        # Broadcast hash join: no shuffle of the left side, so no key is hot.
        return join(left, F.broadcast(right_one), null_safe)
    if not null_safe or len(left_keys) != 1:
        return join(left, right_one, null_safe)
    lk, rk = left_keys[0], right_keys[0]
    keyed = join(left.filter(F.col(lk).isNotNull()), right_one.filter(F.col(rk).isNotNull()), False)
    nulls = join(left.filter(F.col(lk).isNull()), F.broadcast(right_one.filter(F.col(rk).isNull())), True)
    return keyed.unionByName(nulls)


def pair_join(left: DataFrame, right: DataFrame, left_keys: list[str],
              right_keys: list[str] | None = None, how: str = "inner",
              null_safe: bool = True) -> DataFrame:
    """Many-to-many equi-join: one output row per matching pair of rows.

    ``how`` is one of inner, left, right or full; unmatched rows of an outer
    side carry NULLs for the other side. Keys are coalesced into the left
    names, so each key appears once; a column on both sides takes the right
    row's value when one matched. Skewed keys are split at run time by
    adaptive execution's skew-join handling.
    """
    right_keys = right_keys or left_keys
    _check_keys(left_keys, right_keys)
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; use one of {JOIN_TYPES}")
    clash = (set(left.columns) & set(right.columns)) - set(left_keys) - set(right_keys)
    right = right.withColumn("_matched", F.lit(True))

    def join(lpart: DataFrame, rpart: DataFrame, eq_null: bool) -> DataFrame:
        cond = _key_condition(lpart, rpart, left_keys, right_keys, eq_null)
        keys = [F.coalesce(lpart[lk], rpart[rk]).alias(lk) for lk, rk in zip(left_keys, right_keys)]
        rest_left = [_right_wins(lpart, rpart, c) if c in clash else lpart[c]
                     for c in left.columns if c not in left_keys]
        rest_right = [rpart[c] for c in right.columns
                      if c not in right_keys and c not in clash and c != "_matched"]
        return lpart.join(rpart, cond, how).select(*keys, *rest_left, *rest_right)

    if fits_broadcast(right):
        return join(left, F.broadcast(right), null_safe)
    if not null_safe or len(left_keys) != 1 or how != "inner":
        return join(left, right, null_safe)
    # A shuffle join: NULL keys (often one hot group) pair only with NULL keys,
    # so join them apart, broadcasting the right side's NULL rows when their
    # size is checked small.
    lk, rk = left_keys[0], right_keys[0]
    keyed = join(left.filter(F.col(lk).isNotNull()), right.filter(F.col(rk).isNotNull()), False)
    nulls = join(left.filter(F.col(lk).isNull()), broadcast_if_small(right.filter(F.col(rk).isNull())), True)
    return keyed.unionByName(nulls)


def unmatched_rows(left: DataFrame, right: DataFrame, left_keys: list[str],
                   right_keys: list[str] | None = None, null_safe: bool = True) -> DataFrame:
    """Left rows whose key has no right row (an anti-join), repeats kept."""
    right_keys = right_keys or left_keys
    _check_keys(left_keys, right_keys)
    right_keyset = right.select(*right_keys).distinct()
    cond = _key_condition(left, right_keyset, left_keys, right_keys, null_safe)
    return left.join(broadcast_if_small(right_keyset), cond, "left_anti")


def cogroup(left: DataFrame, right: DataFrame, keys: list[str], left_name: str = "left", right_name: str = "right",
            part_rows: int = 10_000) -> DataFrame:
    """Both inputs' rows of every key, as two lists.

    One row per key and ``part``: lists ``left_name`` and ``right_name`` of
    structs with the other columns, either of which may be empty. A key with
    at most ``part_rows`` rows has part 0 alone. A larger one has its rows,
    left ones first, cut into parts 0, 1, 2 ... of ``part_rows`` rows but for
    the last, so no list outgrows a task; its lists in order of ``part`` give
    all of its rows. NULL keys form a group of their own.
    """
    def side(df: DataFrame, name: str, other: DataFrame, other_name: str) -> DataFrame:
        rest = lambda x: F.struct(*[F.col(c) for c in x.columns if c not in keys])
        empty = F.lit(None).cast(other.select(rest(other).alias("x")).schema["x"].dataType)
        return df.select(*keys, rest(df).alias(name), empty.alias(other_name))

    both = side(left, left_name, right, right_name).unionByName(side(right, right_name, left, left_name))
    renamed = [f"_key_{i}" for i in range(len(keys))]
    apart = lambda df: df.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], *[c for c in df.columns if c not in keys])
    # At most one key in part_rows rows is large.
    large = broadcast_if_small(apart(both.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > part_rows).drop("_n")))
    same = lambda df, other: _key_condition(df, other, keys, renamed, True)
    parts = both.join(large, same(both, large), "left_anti").withColumn("part", F.lit(0))
    if not large.isEmpty():
        split = both.join(large, same(both, large), "left_semi").withColumn("_copy", F.monotonically_increasing_id())
        order = [*keys, F.col(left_name).isNull(), F.xxhash64(left_name, right_name), "_copy"]
        ranked = global_ordinal(split, order, "_at")
        first = broadcast_if_small(apart(ranked.groupBy(*keys).agg(F.min("_at").alias("_first"))))
        parts = parts.unionByName(ranked.join(first, same(ranked, first)).select(
            *keys, left_name, right_name, F.floor((F.col("_at") - F.col("_first")) / part_rows).cast("int").alias("part")))
    return parts.groupBy(*keys, "part").agg(F.collect_list(left_name).alias(left_name), F.collect_list(right_name).alias(right_name))
