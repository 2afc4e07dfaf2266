"""Small helpers for composing DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter that uses it, which
    would parse a payload several times. Wrapping it in a generator acts as an optimizer barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown re-evaluating them."""
    return with_computed(df, "_keep", condition).filter("_keep").drop("_keep")


def sum_by(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Union DataFrames of counts and sum them by ``keys``. Missing counts default to 0."""
    combined = union(dfs)
    totals = [total(name).alias(name) for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*totals)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality partition column, such as batch, day or country code."""
    return [row[0] for row in df.select(column).distinct().collect()]


def batches_of(*feeds: DataFrame) -> list[str]:
    """Return the distinct batch IDs across all feeds, oldest first."""
    return sorted(
        partition_values(union(feed.select("batch_id") for feed in feeds), "batch_id")
    )
