"""Queries that run the corpus operators with production settings on a data directory.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from starforge.llm.bin_packing import SequenceLimits
from starforge.llm.chosen_paths import ChosenPathJoin
from starforge.llm.decontamination import find_contamination
from starforge.llm.language_model import fit_language_model, score_texts
from starforge.llm.main_text import extract_main_text
from starforge.llm.near_duplicates import find_near_duplicates
from starforge.llm.packing import (
    conversations_to_examples,
    documents_to_examples,
    pack_examples,
)
from starforge.llm.pseudonyms import pseudonymize
from starforge.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from starforge.llm.quality_rules import apply_rules, learn_rules
from starforge.llm.secret_scan import SECRET_PATTERNS, find_secrets
from starforge.llm.warc import (
    extract_archived_pages,
    pages_to_chunks,
    read_warc,
    write_warc,
)
from starforge.sinks.scratch import new_scratch_path
from starforge.sources.locations import table_location

MIN_QUALITY = 0.7

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1

# Spark config entry for the pseudonymization key. The fallback is public and offers no protection.
PSEUDONYM_KEY_SETTING = "spark.starforge.pseudonyms.secret"
DEMO_KEY = "for demonstration only"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_location(data_dir, table_name))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base check and learned rules."""
    documents = read(spark, data_dir, "documents")
    rules = learn_rules(documents, _read_quality_labels(spark, data_dir))
    return apply_rules(documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule_no",
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, holding out the labels of a quarter of the documents."""
    labels = _read_quality_labels(spark, data_dir).filter(~_is_held_out(4))
    return fit_quality_model(read(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored_df = score_quality(
        read(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern secrets, plus all detected spans."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of two-word shingles."""
    similarity_join = ChosenPathJoin(shingle_words=2, min_percent=80)
    return find_near_duplicates(read(spark, data_dir, "documents"), similarity_join)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 6/7 of the corpus."""
    documents = read(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~_is_held_out(7)))
    return score_texts(documents, model).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the items hit."""
    documents = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment after packing into 2,048-token sequences."""
    return pack_documents(read(spark, data_dir, "documents")).drop("ids")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, splitting them to keep padding under 1%, and add a checksum of ``ids``."""
    examples = documents_to_examples(documents)
    segments_df = pack_examples(
        examples, _get_tokenizer_path(tokenizer_dir), EOS_TOKEN_ID, max_gap=16
    )
    return segments_df.selectExpr(
        "example_id AS doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack conversations with up to 2,048 tokens, 16 segments and 1,536 assistant tokens per sequence."""
    examples = conversations_to_examples(read(spark, data_dir, "conversations"))
    limits = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)
    segments_df = pack_examples(
        examples, _get_tokenizer_path(tokenizer_dir), EOS_TOKEN_ID, limits
    )
    return segments_df.selectExpr(
        "example_id AS conv_id",
        "start",
        "length",
        "loss_tokens",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS conv_tokens",
        "sequence_id",
        "offset",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, along with the number of replacements."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    pseudonymized_df = pseudonymize(read(spark, data_dir, "documents"), key)
    return pseudonymized_df.selectExpr(
        "doc_id", "text", "bigint(size(pseudonyms)) AS n_pseudonyms"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, using revisit records for duplicate payloads, and read them back."""
    folder = new_scratch_path(spark, "archives")
    write_warc(pages_to_chunks(read(spark, data_dir, "pages")), folder)
    return extract_archived_pages(read_warc(spark, folder))


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").selectExpr("doc_id", "quality AS label")


def _is_held_out(n_folds: int) -> Column:
    """Check whether a document is in fold 2 of ``n_folds``. A null ``doc_id`` is never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _get_tokenizer_path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
