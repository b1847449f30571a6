"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from starforge.llm.chosen_paths import ChosenPathJoin
from starforge.llm.decontamination import drop_contaminated
from starforge.llm.near_duplicates import drop_near_duplicates
from starforge.llm.quality_classifier import score_quality
from starforge.llm.queries import MIN_QUALITY, pack_documents, quality_model, read
from starforge.llm.secret_scan import find_secrets, redact_secrets
from starforge.sinks.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, materializing each to shared storage."""
    df = read(spark, data_dir, "documents")
    for name, stage in stages:
        df = materialize(stage(spark, df, data_dir), name)
    return df


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter by quality score. Null text is scored as empty, and duplicates get the same score."""
    scored = score_quality(
        _select_text_and_row_struct(docs), quality_model(spark, data_dir)
    )
    return scored.filter(col("score") >= MIN_QUALITY).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    Each group keeps one row, with the smallest id. Rows with no words or a null id are all kept.
    """
    return drop_near_duplicates(docs, ChosenPathJoin(shingle_words=5, min_percent=80))


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected texts. No rows are dropped."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("secrets") > 0, length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    redacted = redact_secrets(find_secrets(_select_text_and_row_struct(docs)))
    return redacted.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack each row into sequence segments. Null text yields only the end token."""
    return pack_documents(docs)


def _select_text_and_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so added columns cannot overwrite inputs."""
    return docs.select("text", struct("*").alias("row"))
