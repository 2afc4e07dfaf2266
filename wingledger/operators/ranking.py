"""Deduplicate rows by selecting the highest-ranked row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rank_struct(order_by: Sequence[Column | str]) -> Column:
    """Build a struct sort key that compares by each item of ``order_by`` in turn, with nulls lowest."""
    return F.struct(
        *(
            column if isinstance(column, str) else column.alias(f"_rank{n}")
            for n, column in enumerate(order_by)
        )
    )


def best_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sort_prefix: Column | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the highest-ranked row per key, with ``aggregates`` computed over all of the key's rows.

    Rows are compared by ``order_by``, with the remaining columns as tiebreakers, so the result does not
    depend on partitioning or arrival order. Using a max aggregation instead of a window means each task
    shuffles only one row per key, even for hot keys.

    Data is partitioned and sorted by ``sort_prefix`` followed by the keys. ``sort_prefix`` must be a
    function of the keys and defaults to their hash.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    order_columns = {column for column in order_by if isinstance(column, str)}
    best_row = F.max(
        rank_struct(
            [*order_by, *(name for name in value_columns if name not in order_columns)]
        )
    )
    # Spark's sort for this aggregation uses the leading bytes of the first key, which sequential IDs all share.
    grouped = rows.groupBy(
        F.xxhash64(*keys) if sort_prefix is None else sort_prefix, *keys
    )
    best_df = grouped.agg(
        best_row.alias("_best"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return best_df.select(
        *keys, *(f"_best.{name}" for name in value_columns), *aggregates
    )
