"""Tests for the built-in queries and the pipeline, using the supplied corpus and synthetic cases."""

import re
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, run_queries_concurrently
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import index_by_key, frame
from wingledger.llm import pieces, queries, queries_sql
from wingledger.llm.corpus import SCHEMAS, get_tokenizer_path
from wingledger.llm.piece_model import PieceModel

QUERIES = {
    query.__name__: query
    for query in (
        queries.substring_dedup,
        queries.near_dedup,
        queries.quality_rules,
        queries.secret_scans,
        queries.token_count,
        queries.sentencepiece_round_trip,
        queries.benchmark_decontamination,
        queries.url_filters,
        queries.html_extraction,
        queries.license_scans,
    )
}
SQL = {
    "quality_rules": queries_sql.TEXT_METRICS,
    "near_dedup": queries_sql.NEAR_DUPLICATE_COMPONENTS,
    "url_filters": queries_sql.URL_VERDICTS,
}


@pytest.fixture(scope="module")
def results(spark, supplied):
    return run_queries_concurrently(spark, QUERIES, str(supplied / "sf0.01"))


@pytest.fixture(scope="module")
def sql(supplied):
    with duckdb.connect() as connection:
        for name in (*SCHEMAS, "labels"):
            connection.read_parquet(
                str(supplied / "sf0.01" / f"{name}.parquet")
            ).create_view(name)
        yield connection


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_one_row_per_input_row(results, sql, name):
    result = results[name].result()
    key = result.column_names[0]
    expected = sql.sql(
        f"SELECT {key} FROM {'pages' if key == 'page_id' else 'documents'}"
    )
    assert_same_rows(result.select([key]), expected.to_arrow_table())


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, sql, name):
    expected = sql.sql(SQL[name]).to_arrow_table()
    assert_same_rows(results[name].result().select(expected.column_names), expected)


def test_quality_predictions_agree_with_held_out_labels(results, sql):
    sql.register("judged", results["quality_rules"].result())
    accuracy_sql = "SELECT avg((kept = (quality = 1))::INT) FROM judged JOIN labels USING (doc_id) WHERE NOT base_failed"
    assert all(
        accuracy >= 0.97
        for (accuracy,) in sql.sql(f"{accuracy_sql} GROUP BY quality").fetchall()
    )


def test_secret_scan_digest_is_sha256_of_spans(results):
    rows = [
        row
        for row in results["secret_scans"].result().to_pylist()
        if not row["n_confirmed"]
    ]
    assert all(
        row["base_sha256"] == sha256(row["spans"].encode()).hexdigest() for row in rows
    )
    assert all(row["n_hex"] == row["spans"].count("hex:") for row in rows) and any(
        row["n_assign"] for row in rows
    )


def test_secret_assignment_span_covers_name_and_value(spark, tmp_path):
    # These are fake credentials for testing.
    texts = [f'🛫 Api_Key": "{"0f" * 8}"', f"token=AKIA{'X' * 14} secret=short", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 0, 1, "assign:2:29,hex:13:29"),
        (1, 1, 0, "assign:0:24,access:6:24"),
        (0, 0, 0, ""),
    ]
    scanned_df = queries.secret_scans(spark, str(tmp_path))
    actual = index_by_key(
        scanned_df, "doc_id", "n_assign", "n_access", "n_hex", "spans", "base_sha256"
    )
    assert actual == {
        doc_id: (*row, sha256(row[-1].encode()).hexdigest())
        for doc_id, row in enumerate(expected)
    }


def test_flags_every_document_containing_a_benchmark_item(results, sql):
    sql.register("scanned", results["benchmark_decontamination"].result())
    from_clause = "documents JOIN benchmark ON contains(documents.text, benchmark.text) JOIN scanned USING (doc_id)"
    assert sql.sql(
        f"SELECT DISTINCT list_contains(item_ids, item_id) FROM {from_clause}"
    ).fetchall() == [(True,)]


@pytest.mark.parametrize("name", ["quality_rules", "url_filters"])
def test_query_plan_has_no_python_udf_join_or_shuffle(spark, supplied, capsys, name):
    QUERIES[name](spark, str(supplied / "sf0.001")).explain()
    assert not re.search("Python|Arrow|Pandas|Join|Exchange", capsys.readouterr().out)


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = generate_text(900, 20)
    secret = "password = made-up-for-a-test"
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)}
    texts_to_drop = [
        generate_text(50).upper(),
        clean_texts[3],
        replace_words(clean_texts[4], 100),
        f"{generate_text(51)} {replace_words(item, 9)}",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        spark, [*clean_texts.values(), f"{generate_text(52)} {secret}", *texts_to_drop]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, SCHEMAS["benchmark"], [(1, item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    model = PieceModel.load(get_tokenizer_path(queries.PIECE_MODEL))
    decoded_df = corpus_pipeline.run(spark, str(tmp_path)).withColumn(
        "text", pieces.decode("token_ids", model)
    )
    assert index_by_key(decoded_df, "doc_id", "text") == {
        **clean_texts,
        20: f"{generate_text(52)} password = [REDACTED]",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, supplied, name, stage
):
    data_dir = str(supplied / "sf0.001")
    edge_case_ids = range(10, 10 + len(EDGE_CASE_TEXTS))
    docs = with_conflicting_columns(
        documents(
            spark,
            [generate_text(1), generate_text(1), generate_text(2), *EDGE_CASE_TEXTS],
            [1, 1, None, *edge_case_ids],
            None,
        )
    )
    result_df = stage(spark, docs, data_dir)
    expected = {1: 1 if name == "near_dedup" else 2, None: 1}
    expected |= {} if name == "quality_rules" else dict.fromkeys(edge_case_ids, 1)
    assert Counter(row.doc_id for row in result_df.collect()) == expected
    assert name == "sentencepiece" or result_df.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), data_dir).collect() == []
