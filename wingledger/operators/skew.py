"""Joins for skewed data, where a few hot keys (such as pooled company accounts) have most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.sources.scratch import materialize

# A hot key's salt buckets are sized so that this many fill an average shuffle partition.
_SALTS_PER_PARTITION = 4
_MIN_HOT_ROWS = 1_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def salt_count_per_key(
    df: DataFrame, keys: Sequence[str], weight_column: str | None = None
) -> Column | None:
    """Return an expression for each key's number of salt buckets, or None if there are no hot keys.

    Rows are counted by key hash in a single pass. A hot key must exceed one salt bucket's share of the
    rows, so at most four keys per shuffle partition are collected to the driver. The counts only affect
    how work is distributed, never the result. If ``df`` is pre-aggregated, ``weight_column`` names its
    count column.
    """
    total_buckets = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(*keys)
    count = F.col("count")
    counts_df = df.groupBy(key_hash.alias("hash")).agg(
        F.sum(weight_column or F.lit(1)).alias("count")
    )
    shares_df = counts_df.filter(count >= _MIN_HOT_ROWS).withColumn(
        "slots", count * total_buckets / counts_df.agg(F.sum(count)).scalar()
    )
    salt_exponent = F.ceil(F.log2("slots"))
    hot_key_groups = (
        shares_df.filter(F.col("slots") > 1)
        .groupBy(salt_exponent)
        .agg(F.collect_list("hash"))
        .collect()
    )
    if not hot_key_groups:
        return None
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), 2**exponent)
            for exponent, hashes in hot_key_groups
        ),
        F.lit(1),
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    materialize_input: bool = False,
    counted_in: str | None = None,
    drawn_from: DataFrame | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A lookup within the session's
    threshold is broadcast. A larger one uses a shuffle join, with hot keys salted across several tasks
    and their lookup rows replicated for each salt. Adaptive query execution alone does not handle skew
    when the join shares its partitioning with an adjacent aggregation.

    Detecting hot keys takes an extra scan of the join keys, so set ``materialize_input`` if ``df`` is
    expensive to recompute. If the lookup already has per-key row counts, pass that column's name as
    ``counted_in`` to skip the scan. If ``df`` derives from a table that is cheap to read, pass it as
    ``drawn_from`` to count the keys there without materializing ``df``.

    ``gathered`` forces a sort-merge join even for a small lookup, so each task outputs a key's rows contiguously.
    """
    join_keys = list(join_keys)
    if gathered:
        lookup_df = lookup_df.hint("merge")
    elif fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    if drawn_from is None:
        df = drawn_from = materialize(df) if materialize_input else df
    salt_count = (
        salt_count_per_key(lookup_df, join_keys, counted_in)
        if counted_in
        else salt_count_per_key(drawn_from, join_keys)
    )
    if salt_count is None:
        return df.join(lookup_df, join_keys, how)
    return (
        _add_salt(df, salt_count, "_piece")
        .join(
            _replicate_per_salt(lookup_df, salt_count, "_piece"),
            [*join_keys, "_piece"],
            how,
        )
        .drop("_piece")
    )


def skew_join_many_to_many(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, either of which may have hot keys."""
    join_keys = list(join_keys)
    if fits_broadcast(left):
        return F.broadcast(left).join(right, join_keys)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), join_keys)
    left_salt_count = salt_count_per_key(left, join_keys)
    right_salt_count = salt_count_per_key(right, join_keys)
    salt_columns = []
    if left_salt_count is not None:
        left = _add_salt(left, left_salt_count, "_left_piece")
        right = _replicate_per_salt(right, left_salt_count, "_left_piece")
        salt_columns.append("_left_piece")
    if right_salt_count is not None:
        left = _replicate_per_salt(left, right_salt_count, "_right_piece")
        right = _add_salt(right, right_salt_count, "_right_piece")
        salt_columns.append("_right_piece")
    return left.join(right, join_keys + salt_columns).drop(*salt_columns)


def _add_salt(df: DataFrame, salt_count: Column, salt_column: str) -> DataFrame:
    # The partition ID spreads identical rows across salts and, unlike a random number, is stable on retry.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), salt_count)
    return df.withColumn(salt_column, F.when(salt_count > 1, salt).otherwise(0))


def _replicate_per_salt(
    df: DataFrame, salt_count: Column, salt_column: str
) -> DataFrame:
    return df.withColumn(salt_column, F.explode(F.sequence(F.lit(0), salt_count - 1)))
