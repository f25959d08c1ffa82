"""Predefined queries that run each operator with production settings on a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbclock.llm.decontamination import find_contamination
from kerbclock.llm.language_model import score_documents, train_language_model
from kerbclock.llm.licences import scan_licences
from kerbclock.llm.line_templates import drop_recurring_lines
from kerbclock.llm.near_duplicates import group_near_duplicates
from kerbclock.llm.personal_data import (
    find_personal_data,
    train_tagger,
    generate_weak_labels,
)
from kerbclock.llm.personal_patterns import PATTERN_KINDS
from kerbclock.llm.quality import evaluate_quality
from kerbclock.llm.sentence_pieces import SentencePieceTokenizer, encode_documents
from kerbclock.llm.tables import read_corpus_table, read_documents
from kerbclock.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out one seventh."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(cast(doc_id AS string)) % 7 <=> 2")
    scores = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context window."""
    token_counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines whose template recurs across the corpus."""
    return drop_recurring_lines(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_lines",
        "cast(size(dropped_lines) AS long) AS n_dropped",
        "dropped_lines",
        "clean_text AS text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_documents(spark, data_dir)).drop("document")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *base_cols, "kept", "reason", "class_distance", "word_distance"
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with BPE-dropout and check that the token ids decode to its text."""
    tokenizer = SentencePieceTokenizer(spark, tokenizer_file(PIECE_MODEL))
    lossless = tokenizer.decode(F.col("token_ids")).eqNullSafe(F.col("text"))
    encoded = encode_documents(read_documents(spark, data_dir), tokenizer)
    return encoded.select("doc_id", "n_tokens", "token_ids", lossless.alias("lossless"))


def _format_spans(spans_col: str) -> Column:
    formatted = F.expr(
        f"transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end))"
    )
    return F.array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII spans in each document using patterns and a CRF trained on the corpus."""
    docs = read_documents(spark, data_dir)
    tagged = find_personal_data(docs, train_tagger(generate_weak_labels(docs)))
    counts = [
        F.expr(
            f"cast(size(filter(pattern_spans, s -> s.kind = '{kind}')) AS long) AS n_{kind}"
        )
        for kind in PATTERN_KINDS
    ]
    digest = F.sha2(_format_spans("pattern_spans"), 256).alias("base_sha256")
    return tagged.select(
        "doc_id", *counts, digest, _format_spans("spans").alias("spans")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned = scan_licences(read_documents(spark, data_dir))
    return scanned.select("doc_id", "licence", "dice", "licences", "matches")
