"""Tests for Bloom filter joins that avoid shuffling text, and for intermediate table cleanup."""

from pathlib import Path

import pytest

from tests.rows import count_rows
from wingledger.llm import steps


@pytest.fixture
def texts(spark):
    return spark.range(5_000).selectExpr(
        "nullif(int(id), 1) AS doc_id", "string(id) AS text"
    )


@pytest.fixture
def findings(spark):
    return spark.range(0, 6_000, 50).selectExpr("id AS doc_id", "true AS found")


@pytest.mark.parametrize("max_bits", [steps.MAX_BITS, 0])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bloom_filter_join_matches_plain_join(
    texts, findings, no_broadcast, monkeypatch, how, max_bits
):
    monkeypatch.setattr(steps, "MAX_BITS", max_bits)
    assert count_rows(
        steps.join_with_bloom_filter(texts, findings, ["doc_id"], how)
    ) == count_rows(texts.join(findings, "doc_id", how))


def test_bloom_filter_has_few_false_positives(texts, findings, no_broadcast):
    candidates_df, _ = steps.split_by_bloom_filter(texts, findings, ["doc_id"])
    assert 100 <= candidates_df.count() < 400


def test_run_stages_deletes_intermediate_tables(texts):
    input_files = []

    def stage(df):
        input_files.extend(Path(file.removeprefix("file:")) for file in df.inputFiles())
        return df.filter("doc_id < 3")

    assert count_rows(steps.run_stages(texts, [stage] * 3), "doc_id") == {0: 1, 2: 1}
    assert input_files and not any(file.exists() for file in input_files)
