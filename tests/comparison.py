"""Helpers for comparing Spark query results with reference SQL run in DuckDB."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from wingledger.queries.catalog import Query
from wingledger.sources.dataset import SCHEMAS

_JSON_COLUMNS = ("raw_record", "raw_payload")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Query], data_dir: str
) -> dict[str, Future]:
    """Run queries concurrently, since each leaves most cores idle on small data. Futures capture any exceptions."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), query)
            for name, query in queries.items()
        }


def get_selected_query_names(items: Iterable, module: object) -> set[str]:
    """Return the ``name`` parameter values of the tests that pytest selected from ``module``."""
    parametrized = (
        item for item in items if item.module is module and hasattr(item, "callspec")
    )
    return {
        item.callspec.params["name"]
        for item in parametrized
        if "name" in item.callspec.params
    }


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_rows = _count_rows(actual)
    expected_rows = _count_rows(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        tuple(_normalize_value(name, value) for name, value in row.items())
        for row in table.to_pylist()
    )


def _normalize_value(column_name: str, value: object) -> object:
    if column_name in _JSON_COLUMNS:
        return json.dumps(json.loads(value), sort_keys=True)
    return round(value, 9) if isinstance(value, float) else value
