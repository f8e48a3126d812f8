"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormcast.llm.exact_dedup import exact_duplicates, normal_text
from stormcast.llm.filter_audit import audit_filters
from stormcast.llm.line_dedup import repeated_lines
from stormcast.llm.lm_scoring import score_texts
from stormcast.llm.near_dedup import NearDuplicates, near_duplicates
from stormcast.llm.packing import pack_documents
from stormcast.llm.page_text import extract_text
from stormcast.llm.passages import repeated_passages
from stormcast.llm.pieces import piece_digests
from stormcast.llm.quality_rules import fit_rules, judge_quality
from stormcast.llm.secret_scan import (KINDS, PATTERNS, add_spans, find_patterns, fit_models, pattern_samples,
                                       spans_text)
from stormcast.llm.storage import stored
from stormcast.llm.token_files import read_token_files, write_token_files
from stormcast.llm.tokens import tokenizer_path
from stormcast.session import new_run_id, warehouse_root
from stormcast.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose three-word shingle sets overlap by 85 percent or more."""
    return near_duplicates(read_table(spark, root, "documents"),
                           settings=NearDuplicates(shingle_words=3, percent=85))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text up to white space, with the text's SHA-256."""
    docs = read_table(spark, root, "documents").withColumn("text_sha256", F.sha2(normal_text(F.col("text")), 256))
    return exact_duplicates(docs, carry=("text_sha256",))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether rules learned from the labels keep it."""
    docs = read_table(spark, root, "documents")
    rules = fit_rules(docs, read_table(spark, root, "labels"))
    return judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Spans of secrets in every document, from patterns and from character statistics."""
    docs = read_table(spark, root, "documents")
    found = stored(find_patterns(docs).select("doc_id", "base", "runs"))
    scanned = add_spans(found, fit_models(pattern_samples(found, docs)))
    count = lambda kind: F.size(F.filter("base", lambda b: b.kind == KINDS.index(kind))).cast("long")
    return scanned.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
                          F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                          spans_text(F.col("spans")).alias("spans"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to compact files and list what reading them back gives."""
    path = os.path.join(warehouse_root(spark), f"token_files_{new_run_id()}")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=0,
                      vocabulary=50257)
    return read_token_files(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text decoded from them."""
    return piece_digests(read_table(spark, root, "documents"), tokenizer_path("piece_bpe_32k.model"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, without the furniture of its host's template."""
    return extract_text(read_table(spark, root, "pages"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, small changes allowed."""
    return repeated_passages(read_table(spark, root, "documents"))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat an earlier line of any document, exactly or nearly."""
    return repeated_lines(read_table(spark, root, "documents"))


def filter_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from each language's documents, in all orders of applying them."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                         {"good": "quality = 1", "toxic": "toxic = 1"})


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under a model learned from six sevenths of them."""
    scores = score_texts(read_table(spark, root, "documents"), "crc32(cast(doc_id as string)) % 7 != 2")
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
