"""Pipeline that turns raw documents into packed training sequences.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. The data directory holds the Parquet
tables ``documents``, ``labels`` and ``benchmark``, and ``TOKENIZER_DIR`` points to the tokenizer
directory. The output directory must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import stages
from starforge.session import build_session

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("near_dedup", stages.keep_one_of_each_group),
    ("decontamination", stages.keep_uncontaminated),
    ("secret_scan", stages.remove_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages on the documents, each reading the previous stage's materialized output."""
    return stages.run_stages(spark, data_dir, STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
