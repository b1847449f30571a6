"""Tests for the corpus queries and pipeline, using sample and synthetic tables."""

import random
import zlib

import pytest

import corpus_pipeline
from starforge.llm import queries, sql
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    junk,
    prose,
    table,
    add_conflicting_columns,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.warc_round_trip, sql.WARC_ROUND_TRIP),
    ],
    ids=["near_duplicate_groups", "benchmark_overlap", "warc_round_trip"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


@pytest.mark.parametrize(
    "query", [queries.secret_spans, queries.pseudonymized_documents]
)
def test_scans_avoid_python_udfs_and_shuffles(spark, sample_dir, capsys, query):
    result_df = query(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert (
        len(result_df.collect()) == queries.read(spark, sample_dir, "documents").count()
    )


def test_quality_queries_agree_with_labels(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels")
    scores_df = (
        queries.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert scores_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.9
    rule_results_df = queries.quality_rules(spark, sample_dir).where("NOT base_failed")
    rule_results_df = rule_results_df.join(labels_df, "doc_id")
    assert rule_results_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.9


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = [(n, int(zlib.crc32(str(n).encode()) % 4 != 2)) for n in range(40)]
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = ["good" if quality else "BAD!!" for _, quality in labels]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(queries.quality_scores(spark, str(tmp_path)))
    assert rows == [(n, not quality, 1.0, 1) for n, quality in labels]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Create a data directory where documents 0-99 are clean and the rest each have one defect."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("planted")
    texts, benchmark_text = [
        prose(rng, rng.randint(100, 300)) for _ in range(100)
    ], prose(rng, 30)
    # This password is a dummy test value.
    texts += [
        f"{prose(rng, 150)} password=made-up-42",
        f"{prose(rng, 150)} {benchmark_text}",
    ]
    texts += [
        texts[0],
        replace_random_words(rng, texts[1], 1),
        *(junk(rng, 100) for _ in range(40)),
    ]
    labels = [(n, int(n < 104)) for n in range(len(texts))]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    add_conflicting_columns(docs_df, "score", "row", "secrets").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_cleans_documents_and_preserves_schema(spark, planted):
    docs_df, ids_per_stage = queries.read(spark, planted, "documents"), []
    input_rows = collect_sorted_by_id(docs_df)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, planted)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(result_df.toArrow())
        ids_per_stage.append([row.doc_id for row in collect_sorted_by_id(docs_df)])
    assert ids_per_stage == [list(range(count)) for count in (104, 102, 101, 101)]
    *clean_rows, redacted_row = collect_sorted_by_id(docs_df)
    assert clean_rows == input_rows[:100]
    assert redacted_row.text.endswith(" [SECRET]") and redacted_row.n_chars == len(
        redacted_row.text
    )


def test_pipeline_packs_all_tokens_of_retained_documents(spark, planted):
    totals_df = (
        corpus_pipeline.run(spark, planted)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert [(row[0], row[1] == row[2]) for row in collect_sorted_by_id(totals_df)] == [
        (n, True) for n in range(101)
    ]


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stages_handle_null_rows_and_empty_input(spark, planted, name, stage):
    schema = queries.read(spark, planted, "documents").schema
    nulls_df = table(spark, [[None] * len(schema)] * 2, schema.toDDL())
    output_count = stage(spark, nulls_df, planted).count()
    assert output_count == 2 or (name, output_count) == ("quality_classifier", 0)
    assert stage(spark, nulls_df.limit(0), planted).count() == 0
