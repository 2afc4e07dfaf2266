"""Compare consecutive rows without sorting all of a hot key's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingledger.operators.frames import union
from wingledger.operators.skew import salt_count_per_key
from wingledger.sources.scratch import materialize


def neighbours(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Pair consecutive distinct rows within each key, sorted ascending by ``order_by``.

    Returns ``key`` plus ``before`` and ``after`` structs of the ``order_by`` columns. Non-skewed keys use
    a single window. Hot keys are range-partitioned and each range is windowed separately. Pairs that cross
    a partition boundary are then built from the first and last row of each range.
    """
    struct_df = df.select(key, F.struct(*order_by).alias("after"))
    salt_count = salt_count_per_key(struct_df, [key])
    if salt_count is None:
        return _transitions_within(struct_df, key)

    skewed_df = (
        struct_df.filter(salt_count > 1).distinct().repartitionByRange(key, "after")
    )
    ranges_df = materialize(skewed_df.withColumn("range_no", F.spark_partition_id()))
    bounds_df = ranges_df.groupBy(key, "range_no").agg(
        F.min("after").alias("after"), F.max("after").alias("last")
    )
    previous_end = F.lag("last").over(Window.partitionBy(key).orderBy("range_no"))
    boundary_pairs_df = bounds_df.select(
        key, previous_end.alias("before"), "after"
    ).filter(F.col("before").isNotNull())
    return union(
        [
            _transitions_within(struct_df.filter(salt_count == 1), key),
            _transitions_within(ranges_df, key, "range_no"),
            boundary_pairs_df,
        ]
    )


def _transitions_within(struct_df: DataFrame, key: str, *subkeys: str) -> DataFrame:
    before = F.lag("after").over(
        Window.partitionBy(F.xxhash64(key), key, *subkeys).orderBy("after")
    )
    return struct_df.select(key, before.alias("before"), "after").filter(
        F.col("before") != F.col("after")
    )
