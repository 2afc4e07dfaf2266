"""Shared helpers for multi-step operators: checkpointing intermediate tables and joining results back to documents."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.llm.bloom import MAX_BITS, BloomFilter, optimal_num_bits
from wingledger.operators.frames import union
from wingledger.operators.skew import fits_broadcast, skew_join
from wingledger.sources.scratch import materialize, materialized

CheckpointFn = Callable[[DataFrame], DataFrame]

_PROBES = 5
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to shared scratch storage for the duration of the ``with`` block.

    Checkpoints survive executor loss, so a step's shuffle files are not needed for recovery. Within the block,
    Spark is configured to clean them up immediately instead of waiting for garbage collection.
    """
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP) != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
            stack.callback(spark.conf.set, _SHUFFLE_CLEANUP, "false")
        yield lambda rows: stack.enter_context(materialized(rows))


def join_without_sort(
    wide_df: DataFrame, narrow_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join without sorting ``wide_df``: broadcast ``narrow_df`` if it fits, otherwise use a shuffle hash join."""
    return wide_df.join(
        narrow_df.hint("broadcast" if fits_broadcast(narrow_df) else "shuffle_hash"),
        list(keys),
        how,
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of the materialized ``lookup_df``, with no shuffle.

    Uses a Bloom filter on the join keys. If ``lookup_df`` can be broadcast or the filter would be too large,
    the filter is skipped and all rows are treated as possible matches.
    """
    if (
        fits_broadcast(lookup_df)
        or (num_bits := optimal_num_bits(lookup_df.count(), _PROBES)) > MAX_BITS
    ):
        return rows, rows.limit(0)
    key = F.xxhash64(
        *(F.col(name).cast(lookup_df.schema[name].dataType) for name in keys)
    )
    may_match = BloomFilter.build(
        lookup_df.select(key.alias("key")), num_bits, _PROBES
    ).may_contain(key)
    return rows.filter(may_match), rows.filter(~may_match)


def join_with_bloom_filter(
    docs: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_without_sort``, but nearly all rows with no match in the materialized ``lookup_df`` skip the shuffle."""
    candidates, unmatched = split_by_bloom_filter(docs, lookup_df, keys)
    joined = join_without_sort(candidates, lookup_df, keys, how)
    return joined if how in ("inner", "left_semi") else union([joined, unmatched])


def join_to_groups(
    rows: DataFrame, groups: DataFrame, key: str, counted_in: str
) -> DataFrame:
    """Join ``rows`` back to ``groups``, a small materialized subset of their group counts, splitting skewed groups."""
    return skew_join(
        split_by_bloom_filter(rows, groups, [key])[0],
        groups,
        [key],
        counted_in=counted_in,
    )


def merge_duplicate_ids(
    docs: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``merge_fn`` to rows with a duplicate ``doc_id``. Duplicates are detected without reading the text column."""
    counts = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize(counts.filter(F.col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    merged = merge_fn(join_without_sort(docs, duplicate_ids, ["doc_id"], "left_semi"))
    return join_without_sort(docs, duplicate_ids, ["doc_id"], "left_anti").unionByName(
        merged
    )


def run_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run the stages in order, materializing each output to scratch storage and deleting it once the next is written."""
    *intermediate_stages, final_stage = stages
    with ExitStack() as stack:
        for stage in intermediate_stages:
            with stack.pop_all():
                rows = stack.enter_context(materialized(stage(rows)))
        return materialize(final_stage(rows))
