"""An exact edit-distance join that avoids comparing all pairs.

Each name is split into segments. Two edits affect at most two segments, so any name within two edits
matches on all the others. Each choice of two segments to omit produces one signature, and only names that
share a signature are compared. This extends the partition filter of Li et al., "Pass-Join" (2011).
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.operators.frames import union, where_computed
from wingledger.operators.skew import skew_join
from wingledger.sources.scratch import materialize

MAX_EDITS = 2
_FIRST_SEGMENTS = 4
_TILE_NAMES = 256
# Generating and shuffling a signature costs about as much as comparing this many pairs.
_PAIRS_PER_SIGNATURE = 4

# Possible length changes of the two omitted segments in the other name. Adjacent segments form a single
# gap that allows both edits; non-adjacent segments allow one edit each.
_ADJACENT_GROWTH = [(0, delta) for delta in range(-MAX_EDITS, MAX_EDITS + 1)]
_APART_GROWTH = [(first, second) for first in (-1, 0, 1) for second in (-1, 0, 1)]


def match_similar_names(
    new: DataFrame, stored: DataFrame, block: str, max_bucket_pairs: int = 4_096
) -> DataFrame:
    """Return ``(block, new_name, stored_name, distance)`` for all name pairs within two edits in the same block.

    Both inputs must contain the blocking key ``block`` and ``name``. A signature bucket is oversized if it
    would produce more than ``max_bucket_pairs`` pairs. Its names are reprocessed with twice as many segments
    as long as that is cheaper than comparing them. Otherwise they are compared in tiles distributed across
    tasks, after stripping their common prefix and suffix.
    """
    new = _distinct_names(new, block)
    stored = _distinct_names(stored, block)
    candidate_dfs, num_segments = [], _FIRST_SEGMENTS
    while True:
        signature_dfs = _signatures(
            new, block, num_segments, shifted=True
        ), _signatures(stored, block, num_segments)
        oversized_df = materialize(
            _oversized_buckets(*signature_dfs, num_segments, max_bucket_pairs)
        )
        if oversized_df.isEmpty():
            candidate_dfs.append(_candidate_pairs(*signature_dfs, block))
            break
        candidate_dfs.append(
            _candidate_pairs(
                *_join_to_buckets(signature_dfs, oversized_df, "left_anti"), block
            )
        )
        candidate_dfs.append(
            _pair_in_tiles(signature_dfs, oversized_df.filter(~F.col("refine")), block)
        )
        if oversized_df.filter("refine").isEmpty():
            break
        deferred_dfs = _join_to_buckets(
            signature_dfs, oversized_df.filter("refine"), "left_semi"
        )
        new, stored = (_distinct_names(df, block) for df in deferred_dfs)
        num_segments *= 2

    distance = F.levenshtein("new_name", "stored_name", MAX_EDITS).cast("long")
    return where_computed(
        union(candidate_dfs).distinct().withColumn("distance", distance),
        F.col("distance") >= 0,
    )


def _distinct_names(rows: DataFrame, block: str) -> DataFrame:
    # Even a few names expand into many signatures, so write one file per core to preserve parallelism.
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return materialize(
        rows.select(block, "name").dropna().distinct().repartition(num_cores)
    )


def _signatures(
    names_df: DataFrame, block: str, num_segments: int, shifted: bool = False
) -> DataFrame:
    """Generate each name's signatures or, if ``shifted``, those of every stored name that could match it."""
    first = F.col("first")
    second = F.col("second")
    name = F.col("name")
    length_deltas = F.lit([[0, 0]])
    if shifted:
        adjacent_deltas, non_adjacent_deltas = (
            F.lit([list(pair) for pair in pairs])
            for pairs in (_ADJACENT_GROWTH, _APART_GROWTH)
        )
        length_deltas = F.when(second == first + 1, adjacent_deltas).otherwise(
            non_adjacent_deltas
        )
    gaps_df = (
        names_df.withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.lit(num_segments - 2)))
        )
        .withColumn("second", F.explode(F.sequence(first + 1, F.lit(num_segments - 1))))
        .withColumn("growth", F.explode(length_deltas))
    )
    first_shift = F.col("growth")[0]
    total_shift = first_shift + F.col("growth")[1]
    gaps_df = gaps_df.withColumn("length", F.length(name) - total_shift)
    length = F.col("length")

    def segment_start(segment: Column) -> Column:
        return F.floor(segment.cast("long") * length / num_segments).cast("int")

    first_size = segment_start(first + 1) - segment_start(first) + first_shift
    middle_size = segment_start(second) - segment_start(first + 1)
    prefix = F.left(name, segment_start(first))
    middle = F.substr(name, segment_start(first + 1) + first_shift + 1, middle_size)
    suffix = F.right(name, length - segment_start(second + 1))
    gap_span = F.substr(
        name,
        segment_start(first) + 1,
        segment_start(second + 1) - segment_start(first) + total_shift,
    )
    return gaps_df.select(
        block,
        "name",
        "length",
        F.xxhash64(block, length, first, second, prefix, middle, suffix).alias(
            "signature"
        ),
        F.overlay(gap_span, F.lit(""), first_size + 1, middle_size).alias("left_out"),
    )


def _oversized_buckets(
    left: DataFrame, right: DataFrame, num_segments: int, max_pairs: int
) -> DataFrame:
    """Return signatures exceeding ``max_pairs``, with ``new`` and ``stored`` name counts and a ``refine`` flag."""
    combined_df = union(
        [
            left.withColumn("is_new", F.lit(True)),
            right.withColumn("is_new", F.lit(False)),
        ]
    )
    buckets_df = combined_df.groupBy("signature").agg(
        F.count_if("is_new").alias("new"),
        F.count_if(~F.col("is_new")).alias("stored"),
        F.min("length").alias("length"),
    )
    new_count = F.col("new").cast("double")
    stored_count = F.col("stored")
    refined_signature_count = math.comb(2 * num_segments, 2) * (
        new_count * len(_APART_GROWTH) + stored_count
    )
    should_refine = (F.col("length") > num_segments) & (
        new_count * stored_count > _PAIRS_PER_SIGNATURE * refined_signature_count
    )
    return buckets_df.filter(new_count * stored_count > max_pairs).select(
        "signature", "new", "stored", should_refine.alias("refine")
    )


def _join_to_buckets(
    signature_dfs: Iterable[DataFrame], buckets_df: DataFrame, how: str = "inner"
) -> list[DataFrame]:
    return [skew_join(df, buckets_df, ["signature"], how) for df in signature_dfs]


def _pair_in_tiles(
    signature_dfs: Iterable[DataFrame], buckets_df: DataFrame, block: str
) -> DataFrame:
    """Hash each side of a bucket into shards and join every pair of shards as a separate tile."""
    signature_dfs, omitted = [
        materialize(df) for df in _join_to_buckets(signature_dfs, buckets_df)
    ], F.col("left_out")
    prefix_length, suffix_length = (
        _common_prefix_length(F.min(text), F.max(text))
        for text in (omitted, F.reverse(omitted))
    )
    affix_aggs = (
        prefix_length.alias("start"),
        suffix_length.alias("end"),
        F.min(F.length(omitted)).alias("shortest"),
    )
    affixes_df = union(signature_dfs).groupBy("signature").agg(*affix_aggs)
    trimmed = F.substr(
        omitted,
        F.col("start") + 1,
        F.length(omitted) - F.least(F.col("start") + F.col("end"), "shortest"),
    )
    tile_keys = ("new_share", "stored_share")
    # Set the partition count explicitly: Spark sizes tasks by input, but tiles have few rows and many pairs.
    num_partitions = int(
        buckets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_shards, num_other_shards = (
            F.ceil(F.col(count_column) / _TILE_NAMES)
            for count_column in (side, other_side)
        )
        df = df.withColumns(
            {
                "left_out": trimmed,
                f"{side}_share": F.pmod(F.xxhash64("name"), num_shards),
            }
        )
        replicated_df = df.withColumn(
            f"{other_side}_share",
            F.explode(F.sequence(F.lit(0).cast("long"), num_other_shards - 1)),
        )
        return replicated_df.repartition(num_partitions, "signature", block, *tile_keys)

    left, right = _join_to_buckets(signature_dfs, materialize(affixes_df))
    return _candidate_pairs(
        assign_tiles(left, "new", "stored"),
        assign_tiles(right, "stored", "new"),
        block,
        *tile_keys,
    )


def _common_prefix_length(min_text: Column, max_text: Column) -> Column:
    """Return the length of the prefix shared by all strings that sort between the two bounds."""
    char_matches = F.zip_with(
        F.split(min_text, ""), F.split(max_text, ""), lambda x, y: x.eqNullSafe(y)
    )
    return F.least(
        F.array_position(F.array_append(char_matches, False), False) - 1,
        F.length(min_text),
    ).cast("int")


def _candidate_pairs(
    left: DataFrame, right: DataFrame, block: str, *tile_keys: str
) -> DataFrame:
    """Pair names that share a signature, using the edit distance of their omitted segments as a cheap prefilter."""
    join_keys = ["signature", block, *tile_keys]
    new_df = left.select(
        *join_keys, F.col("name").alias("new_name"), F.col("left_out").alias("new_rest")
    )
    stored_df = right.select(
        *join_keys,
        F.col("name").alias("stored_name"),
        F.col("left_out").alias("stored_rest"),
    )
    # Force a sort-merge join to prevent a broadcast: Spark's size estimates miss the fan-out from signatures.
    pairs_df = new_df.hint("merge").join(stored_df, join_keys)
    candidates_df = pairs_df.filter(
        F.levenshtein("new_rest", "stored_rest", MAX_EDITS) >= 0
    )
    return candidates_df.select(block, "new_name", "stored_name")
