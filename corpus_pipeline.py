"""Corpus preparation as a chain of stages, from raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of tables
that ``docs`` came from, works on everything that the stage before it kept, and
returns a DataFrame. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormcast.llm.exact_dedup import exact_duplicates
from stormcast.llm.near_dedup import near_duplicates
from stormcast.llm.packing import pack_documents
from stormcast.llm.quality_rules import fit_rules, judge_quality
from stormcast.llm.secret_scan import add_spans, find_patterns, fit_models, pattern_samples, redacted
from stormcast.llm.storage import stored
from stormcast.llm.tokens import tokenizer_path
from stormcast.session import new_run_id, warehouse_root
from stormcast.sources.tables import read_table


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` less the documents that ``verdicts`` don't keep; rows without an id stay."""
    return docs.join(verdicts.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by rules learned from the labels."""
    rules = fit_rules(docs, read_table(spark, root, "labels"))
    return judge_quality(docs.select(F.struct("*").alias("row"), "text"), rules).where("kept").select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with the same text up to white space."""
    return _without(docs, exact_duplicates(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by 80 percent or more of their five-word shingles."""
    return _without(docs, near_duplicates(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    models = fit_models(pattern_samples(stored(find_patterns(docs).select("base", "runs")), docs))
    row = docs.select(F.struct("*").alias("row"), "text")
    masked = add_spans(find_patterns(row), models).select("row.*", redacted(F.col("text"), F.col("spans")).alias("_new"))
    changed = {"text": F.col("_new")} | ({"n_chars": F.length("_new").cast("long")} if "n_chars" in docs.columns else {})
    return masked.withColumns(changed).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read by the next."""
    docs, folder = read_table(spark, root, "documents"), os.path.join(warehouse_root(spark), f"corpus_{new_run_id()}")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
