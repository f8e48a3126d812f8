"""Repair of conversations whose turns are missing, repeated, empty, cut off or under a wrong role.

Every turn becomes one letter, so a conversation's structure takes one character a
turn, as much as the list of edits that is returned for it. The edits are found on
these strings; then each conversation's edits run ahead of its turns through one
sorted pass that applies them and hashes the result, holding one batch at a time.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from stormcast.llm.edit_audit import CODES, INITIALS, Repair, audit

_SPACE = " \t\n\x0b\x0c\r"
_STATISTICS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
# Turns with the same number are ordered by role, then by text: its beginning, then a hash.
_ORDER = ["turn", "role", "start", "hash_a", "hash_b"]
_TURNS_IN_PART = 4096


def _ordered_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = F.coalesce(role_col, F.lit(" ")), F.coalesce(text_col, F.lit(" "))
    return turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
                        F.substring(text, 1, 64).alias("start"), F.xxhash64(role, text).alias("hash_a"),
                        F.xxhash64(F.lit("b"), text, role).alias("hash_b"), text.alias("text"))


def _letter(initial: Column, fault: Column) -> Column:
    return F.substring(F.lit(CODES), (4 * initial + fault + 1).cast("int"), F.lit(1))


def turn_codes(ordered: DataFrame) -> DataFrame:
    """Per conversation: ``codes``, one letter for each turn in order, and ``gaps`` in the turn numbers."""
    kept = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(kept == "", 3).when(F.right(kept, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    initial = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    # Copies within a turn collapse where they are read.
    turns = (ordered.select("conv", *_ORDER, initial.alias("initial"), fault.alias("fault"))
             .groupBy("conv", *_ORDER, "initial", "fault").agg(F.count("*").alias("copies")))
    again = F.when(F.col("fault") == 3, 3).otherwise(2)
    earlier = F.row_number().over(Window.partitionBy("conv", "hash_a", "hash_b").orderBy("turn")) > 1
    letters = F.concat(_letter(F.col("initial"), F.when(earlier, again).otherwise(F.col("fault"))),
                       F.repeat(_letter(F.col("initial"), again), (F.col("copies") - 1).cast("int")))
    joined = lambda rows: F.array_join(F.transform(F.sort_array(rows), lambda r: r.codes), "")
    parts = (turns.select("conv", *_ORDER, letters.alias("codes"))
             .groupBy("conv", F.floor(F.col("turn") / _TURNS_IN_PART).alias("part"))
             .agg(joined(F.collect_list(F.struct(*_ORDER, "codes"))).alias("codes"),
                  F.size(F.collect_set("turn")).alias("numbers"), F.min("turn").alias("low"), F.max("turn").alias("high")))
    gaps = F.max("high") - F.min("low") + 1 - F.sum("numbers")
    return parts.groupBy("conv").agg(joined(F.collect_list(F.struct("part", "codes"))).alias("codes"),
                                     F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))


def _audited(codes: DataFrame, kind: str) -> DataFrame:
    """Statistics and edits of every conversation; short ones of the same structure are worked out once a task."""
    def run(batches):
        known = {}
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                result = known.get(text) or audit(text)
                if len(text) <= 64 and len(known) < 100_000:
                    known[text] = result
                found.append(result)
            columns = [pa.array([r[i] for r in found], pa.int64()) for i in range(5)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *columns, pa.array([r[5] for r in found], pa.string())],
                names=["conv", *_STATISTICS, "audit"])

    return codes.select("conv", "codes", "gaps").mapInArrow(
        run, f"conv {kind}, " + ", ".join(f"{c} long" for c in _STATISTICS) + ", audit string")


def _hashed(audits: DataFrame, ordered: DataFrame, conv_col: str, kind: str) -> DataFrame:
    """Add ``repaired_sha256`` by passing every conversation's turns behind its audit."""
    missing = [F.lit(None).cast(ordered.schema[c].dataType).alias(c) for c in (*_ORDER, "text")]
    heads = audits.select("conv", F.lit(0).alias("is_turn"), *missing, *_STATISTICS, "audit")
    turns = ordered.select("conv", F.lit(1).alias("is_turn"), *_ORDER, "text",
                           *[F.lit(None).cast("long").alias(c) for c in _STATISTICS], F.lit(None).cast("string").alias("audit"))
    names = [conv_col, *_STATISTICS, "audit", "repaired_sha256"]

    def run(batches):
        head = repair = None
        for batch in batches:
            rows = []
            for is_turn, role, text, *own in zip(*(column.to_pylist() for column in batch.columns)):
                if is_turn:
                    repair.turn(role, text)
                    continue
                if repair:
                    rows.append([*head, repair.end()])
                head, repair = own, Repair(own[-1], hashlib.sha256())
            yield table(rows, batch.schema.field("conv").type)
            kind_of_conv = batch.schema.field("conv").type
        if repair:
            yield table([[*head, repair.end()]], kind_of_conv)

    def table(rows, conv_type):
        kinds = [conv_type, *[pa.int64()] * len(_STATISTICS), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    return (heads.unionByName(turns).repartition("conv").sortWithinPartitions("conv", "is_turn", *_ORDER)
            .select("is_turn", "role", "text", "conv", *_STATISTICS, "audit")
            .mapInArrow(run, f"`{conv_col}` {kind}, " + ", ".join(f"{c} long" for c in _STATISTICS)
                        + ", audit string, repaired_sha256 string"))


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None, conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend its structure.

    Turns go by number, those without one first; turns of one number by role
    and text. A turn's first fault counts: ``blank`` (no text but white
    space), ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (last character other than white space not one of ``.!?``).
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours other than
    system-user, user-assistant and assistant-user. Blank and duplicate turns
    are deleted; ``cost``, ``audit`` and the order wanted are described in
    ``edit_audit``. ``repaired_sha256`` is of the mended conversation's
    ``role:text`` lines. A null role or text counts as one space. Rows without a
    conversation id form one conversation. Conversations named in
    ``expected`` that have no turns get zeros and empty strings' results.
    Other columns are ignored.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    ordered = _ordered_turns(turns, conv_col, turn_col, role_col, text_col)
    codes = turn_codes(ordered)
    if expected is not None:
        ids = expected.select(F.col(conv_col).alias("conv")).distinct()
        codes = (codes.unionByName(ids.withColumns({"codes": F.lit(""), "gaps": F.lit(0).cast("long")}))
                 .groupBy("conv").agg(F.max("codes").alias("codes"), F.max("gaps").alias("gaps")))
    return _hashed(_audited(codes, kind), ordered, conv_col, kind)
