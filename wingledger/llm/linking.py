"""Cluster similar sets with locality-sensitive hashing (LSH), without materializing all pairs in a bucket.

1. Exact duplicates are grouped by digest and reduced to one representative.
2. Signatures are split into bands. Sets that match on a band share a bucket, whose minimum node ID is its hub.
3. Each member is verified against its hub. This takes linear time and resolves near-duplicate groups of any size.
4. Skewed buckets, such as pages built from one template, are pruned in linear time. Members with too many unique
   elements to match any other are dropped, and the rest are verified against the member with the fewest.
5. Buckets that still span multiple clusters are split into tiles of bounded size. Each task compares the members
   of different clusters in its tile and returns only the edges needed to connect the matches.

Any two sets that share a bucket and meet the threshold end up in one cluster. Every edge is verified on full sets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.llm.steps import (
    CheckpointFn,
    join_without_sort,
    join_to_groups,
    scratch_tables,
)
from wingledger.operators.components import component_roots
from wingledger.operators.frames import union, where_computed
from wingledger.operators.skew import skew_join
from wingledger.sources.scratch import materialize

CandidateFilter = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray, float], np.ndarray
]

# A tile member's load is its shingle count plus this fixed overhead for its pairwise comparisons.
_MEMBER_LOAD = 4_000
# With more blocks than this outside its largest cluster, a bucket is cheaper to prune than to tile directly.
_CROWDED_BLOCKS = 4
_PAIRS_AT_ONCE = 16_384
_SHINGLES_AT_ONCE = 4_096
_LINKS_PER_TASK = 1_000_000
_LINKS = "node bigint, root bigint"


@dataclass(frozen=True)
class LSHConfig:
    """LSH settings: sets match at a Jaccard similarity of at least ``threshold``.

    Signatures have ``bands`` bands of ``band_bytes`` bytes each. ``screen`` is an optional prefilter that takes two
    signature matrices, their set sizes and the threshold, and returns a mask of the pairs to verify. A tile holds
    two blocks of about ``block_load`` shingles; this setting never affects results. ``unique_nodes`` declares that
    each node has one sketch, so an exact duplicate cannot connect two clusters.
    """

    threshold: float
    bands: int
    band_bytes: int
    screen: CandidateFilter | None = None
    block_load: int = 1_000_000
    unique_nodes: bool = False

    def reached(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether Jaccard similarity meets the threshold. Uses integer arithmetic so exact ties match."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            intersection_size * (ratio.denominator + ratio.numerator)
            >= size_sum * ratio.numerator
        )


def cluster_by_similarity(
    sketches: DataFrame, load_sets: Callable[[DataFrame], DataFrame], linking: LSHConfig
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the minimum node ID in its cluster.

    ``sketches`` is a materialized table with the ``node``, ``digest`` and ``signature`` of non-empty sets.
    ``load_sets`` takes a DataFrame of ``node`` and adds ``shingles``, plus ``signature`` if a prefilter is
    configured. This way only the candidates' sets are ever stored or shuffled.
    """
    with scratch_tables(sketches.sparkSession) as checkpoint:
        digest_groups = sketches.groupBy("digest", "signature").agg(
            F.min("node").alias("root"), F.count("*").alias("copies")
        )
        representatives = checkpoint(digest_groups)
        duplicate_groups = checkpoint(
            representatives.filter(F.col("copies") > 1).drop("signature")
        )

        members = checkpoint(
            _get_bucket_members(
                representatives.withColumnRenamed("root", "node"), linking, checkpoint
            )
        )
        candidates = checkpoint(
            members.select(F.explode(F.array("node", "hub")).alias("node")).distinct()
        )
        sets = checkpoint(
            load_sets(candidates).withColumn("size", F.size("shingles").cast("long"))
        )

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return _verify_candidates(
                checkpoint(_prefilter_candidates(pairs.distinct(), sets, linking)),
                sets,
                linking,
            )

        clusters = _compute_components(
            verify_pairs(members.select("node", F.col("hub").alias("root"))), checkpoint
        )
        remaining = members.filter(F.col("members") > 2).select("bucket", "node")
        labelled, buckets = _find_unresolved_buckets(
            remaining, clusters, sets, linking, checkpoint
        )
        if (
            skewed_buckets := _find_skewed_buckets(labelled, buckets, checkpoint)
        ) is not None:
            skewed_members = skew_join(
                labelled, skewed_buckets, ["bucket"], "left_semi", counted_in="members"
            )
            pruned = checkpoint(
                _prune_bucket_members(
                    checkpoint(skewed_members), sets, linking, checkpoint
                )
            )
            centre_pairs = pruned.filter(
                F.col("label") != F.col("centre.label")
            ).selectExpr("node", "centre.node AS root")
            clusters = _compute_components(
                clusters.unionByName(verify_pairs(centre_pairs)), checkpoint
            )
            unskewed_members = skew_join(
                remaining, skewed_buckets, ["bucket"], "left_anti", counted_in="members"
            )
            remaining = unskewed_members.unionByName(
                pruned.select("bucket", "node").distinct()
            )
            labelled, buckets = _find_unresolved_buckets(
                remaining, clusters, sets, linking, checkpoint
            )
        tile_edges = _compare_in_tiles(labelled, buckets, sets, linking, checkpoint)
        if linking.unique_nodes:
            clusters = _compute_components(union([clusters, tile_edges]), checkpoint)
            return materialize(
                union(
                    [
                        clusters,
                        _assign_exact_duplicates(
                            sketches, duplicate_groups, clusters, checkpoint
                        ),
                    ]
                )
            )
        duplicates = join_to_groups(
            sketches.select("node", "digest"), duplicate_groups, "digest", "copies"
        )
        return _compute_components(
            union([duplicates.select("node", "root"), clusters, tile_edges]), checkpoint
        )


def find_local_components(one: np.ndarray, other: np.ndarray) -> pa.Table:
    """Map each non-root node of an in-memory edge list to the minimum node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([one, other]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes != nodes[root]
    return pa.table({"node": nodes[is_non_root], "root": nodes[root][is_non_root]})


def _assign_exact_duplicates(
    sketches: DataFrame,
    duplicate_groups: DataFrame,
    clusters: DataFrame,
    keep: CheckpointFn,
) -> DataFrame:
    """Assign exact duplicates to their representative's cluster, which keeps them out of the graph iterations."""
    representatives = duplicate_groups.withColumnRenamed("root", "node").join(
        clusters, "node", "left"
    )
    roots = representatives.select(
        "digest",
        "copies",
        F.col("node").alias("first"),
        F.coalesce("root", "node").alias("root"),
    )
    duplicates = join_to_groups(
        sketches.select("node", "digest"), keep(roots), "digest", "copies"
    )
    return duplicates.filter(F.col("node") != F.col("first")).select("node", "root")


def _compute_components(edges: DataFrame, keep: CheckpointFn) -> DataFrame:
    """Compute connected components, first contracting each bounded partition to reduce the global iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            yield from find_local_components(
                *(col.to_numpy() for col in pa.Table.from_batches(partition).columns)
            ).to_batches()

    edges = keep(edges.select("node", "root").distinct())
    partitioned = edges.repartition(max(1, math.ceil(edges.count() / _LINKS_PER_TASK)))
    return component_roots(
        partitioned.mapInArrow(contract_partition, _LINKS), "node", "root"
    )


def _get_bucket_members(
    sketches: DataFrame, linking: LSHConfig, keep: CheckpointFn
) -> DataFrame:
    """Return ``bucket``, ``node``, ``hub`` and the bucket size (``members``) for every non-hub bucket member."""
    width = linking.band_bytes
    keys = [
        F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width))
        for band in range(linking.bands)
    ]
    entries = sketches.select("node", F.explode(F.array(keys)).alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"),
        F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    # Near-duplicates collide in many bands, so deduplicate buckets that have identical members.
    by_membership = buckets.filter(F.col("members") > 1).groupBy(
        "hub", "members", "roster"
    )
    distinct_buckets = by_membership.agg(F.min("bucket").alias("bucket"))
    members = join_to_groups(
        entries, keep(distinct_buckets.drop("roster")), "bucket", "members"
    )
    return members.filter(F.col("node") != F.col("hub"))


def _join_endpoints(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` for both endpoints, prefixing the root's with ``root_``. Only the root key can be skewed."""
    roots = nodes.select(
        F.col("node").alias("root"),
        *(F.col(name).alias(f"root_{name}") for name in columns),
    )
    return skew_join(pairs, roots, ["root"]).join(
        nodes.select("node", *columns), "node"
    )


def _prefilter_candidates(
    pairs: DataFrame, sets: DataFrame, linking: LSHConfig
) -> DataFrame:
    """Filter candidate pairs by set size and the optional prefilter, without shuffling the full sets."""

    @F.arrow_udf("boolean")
    def passes_prefilter(
        one: pa.Array, other: pa.Array, one_size: pa.Array, other_size: pa.Array
    ) -> pa.Array:
        sizes = one_size.to_numpy(), other_size.to_numpy()
        return pa.array(
            linking.screen(
                _signatures_to_matrix(one),
                _signatures_to_matrix(other),
                *sizes,
                linking.threshold,
            )
        )

    pairs = _join_endpoints(
        pairs, sets, "size", *(["signature"] if linking.screen else [])
    )
    pairs = pairs.filter(
        linking.reached(
            F.least("size", "root_size"), F.col("size") + F.col("root_size")
        )
    )
    if linking.screen:
        pairs = where_computed(
            pairs, passes_prefilter("signature", "root_signature", "size", "root_size")
        )
    return pairs.select("node", "root")


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, linking: LSHConfig
) -> DataFrame:
    intersection_size = F.size(F.array_intersect("shingles", "root_shingles")).cast(
        "long"
    )
    is_similar = linking.reached(intersection_size, F.col("size") + F.col("root_size"))
    return where_computed(
        _join_endpoints(pairs, sets, "shingles", "size"), is_similar
    ).select("node", "root")


def _find_unresolved_buckets(
    members: DataFrame,
    clusters: DataFrame,
    sets: DataFrame,
    linking: LSHConfig,
    keep: CheckpointFn,
) -> tuple[DataFrame, DataFrame]:
    """Return the members with their cluster ``label``, and the buckets that span multiple clusters.

    A bucket's largest cluster by load, ``main``, takes ``main_blocks`` blocks. The others share ``rest_blocks``.
    """
    nodes = join_without_sort(sets.select("node", "size"), clusters, ["node"], "left")
    load = F.col("size") + _MEMBER_LOAD
    nodes = nodes.select(
        "node", F.coalesce("root", "node").alias("label"), load.alias("load")
    )
    members = keep(members.join(nodes, "node"))

    cluster_loads = members.groupBy("bucket", "label").agg(
        F.sum("load").alias("load"), F.count("*").alias("members")
    )
    max_load = F.max("load")
    total_load = F.sum("load")
    buckets = cluster_loads.groupBy("bucket").agg(
        F.sum("members").alias("members"),
        F.max_by("label", "load").alias("main"),
        F.ceil((total_load - max_load) / linking.block_load).alias("rest_blocks"),
        F.when(total_load > linking.block_load, F.ceil(max_load / linking.block_load))
        .otherwise(0)
        .alias("main_blocks"),
    )
    return members, keep(buckets.filter(F.col("rest_blocks") > 0))


def _find_skewed_buckets(
    members: DataFrame, buckets: DataFrame, keep: CheckpointFn
) -> DataFrame | None:
    """Return oversized buckets and the smaller ones that share a member with them, or None if none is oversized."""
    oversized = buckets.filter(F.col("rest_blocks") > _CROWDED_BLOCKS)
    if oversized.isEmpty():
        return None
    skewed_nodes = keep(
        skew_join(members, oversized, ["bucket"], "left_semi", counted_in="members")
        .select("node")
        .distinct()
    )
    affected_buckets = (
        join_without_sort(members, skewed_nodes, ["node"], "left_semi")
        .select("bucket")
        .distinct()
    )
    return keep(
        buckets.join(affected_buckets, "bucket", "left_semi").select(
            "bucket", "members"
        )
    )


def _prune_bucket_members(
    skewed_members: DataFrame, sets: DataFrame, linking: LSHConfig, keep: CheckpointFn
) -> DataFrame:
    """Return the members that could still match a member of another cluster, each with its bucket's ``centre``.

    ``own`` counts a set's elements that appear in no other cluster. These add to the union with any set from another
    cluster, but never to the intersection. The centre has the fewest, so its count is a lower bound for the bucket.
    """
    labelled = join_without_sort(
        sets, keep(skewed_members.select("node", "label").distinct()), ["node"]
    )
    # A node with multiple texts has multiple sets, so identify each set by its hash.
    hashed_sets = labelled.withColumn("set", F.xxhash64("shingles"))
    elements = hashed_sets.select(
        "node", "label", "size", "set", F.explode("shingles").alias("element")
    )
    spans_clusters = F.min("label") != F.max("label")
    element_counts = elements.groupBy("element").agg(
        F.count("*").alias("holders"), spans_clusters.alias("in_several")
    )
    shared = join_to_groups(
        elements, keep(element_counts.filter("in_several")), "element", "holders"
    )
    unique_counts = shared.groupBy("node", "size", "set").agg(
        F.greatest(F.col("size") - F.count("*"), F.lit(0)).alias("own")
    )

    member_stats = keep(skewed_members.join(unique_counts, "node"))
    centre = F.min(F.struct("own", "node", "label"))
    centres = keep(
        member_stats.groupBy("bucket").agg(
            centre.alias("centre"), F.count("*").alias("members")
        )
    )
    max_intersection = F.col("size") - F.col("own")
    can_match = linking.reached(
        max_intersection, F.col("size") + max_intersection + F.col("centre.own")
    )
    return skew_join(member_stats, centres, ["bucket"], counted_in="members").filter(
        can_match
    )


def _compare_in_tiles(
    members: DataFrame,
    buckets: DataFrame,
    sets: DataFrame,
    linking: LSHConfig,
    keep: CheckpointFn,
) -> DataFrame:
    """Find edges between clusters that share a bucket. A bucket's largest cluster is never compared with itself."""
    rest_blocks = F.col("rest_blocks")
    main_blocks = F.col("main_blocks")
    unresolved = skew_join(members, buckets, ["bucket"], counted_in="members")

    in_main_block = (F.col("label") == F.col("main")) & (main_blocks > 0)
    node_hash = F.xxhash64("node")
    block = F.when(
        in_main_block, rest_blocks + F.pmod(node_hash, main_blocks)
    ).otherwise(F.pmod(node_hash, rest_blocks))
    paired_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(in_main_block, rest_blocks).otherwise(rest_blocks + main_blocks) - 1,
    )
    assignments = unresolved.select(
        "bucket", "node", "label", block.alias("block"), paired_blocks.alias("partners")
    )
    tiles = (
        join_without_sort(sets, keep(assignments), ["node"])
        .withColumn("partner", F.explode("partners"))
        .drop("partners")
    )
    tiles = tiles.withColumns(
        {"row": F.least("block", "partner"), "column": F.greatest("block", "partner")}
    )
    return tiles.groupBy("bucket", "row", "column").applyInArrow(
        lambda tile: _find_tile_links(tile, linking), _LINKS
    )


def _find_tile_links(tile: pa.Table, linking: LSHConfig) -> pa.Table:
    label, block, size = (tile[name].to_numpy() for name in ("label", "block", "size"))
    block_mask = (block[:, None] != block) | (tile["row"][0] == tile["column"][0])
    size_mask = linking.reached(np.minimum(size[:, None], size), size[:, None] + size)
    pairs = np.argwhere(block_mask & size_mask & (label[:, None] < label))
    if linking.screen and len(pairs):
        signatures = _signatures_to_matrix(tile["signature"])
        batches = (
            batch.T for batch in np.array_split(pairs, len(pairs) // _PAIRS_AT_ONCE + 1)
        )
        masks = [
            linking.screen(
                signatures[a], signatures[b], size[a], size[b], linking.threshold
            )
            for a, b in batches
        ]
        pairs = pairs[np.concatenate(masks)]
    if len(pairs):
        indices, inverse = np.unique(pairs, return_inverse=True)
        intersection_sizes = _count_pairwise_intersections(
            tile["shingles"].take(indices).combine_chunks()
        )[tuple(inverse.reshape(-1, 2).T)]
        pairs = pairs[linking.reached(intersection_sizes, size[pairs].sum(axis=1))]
    return find_local_components(label[pairs[:, 0]], label[pairs[:, 1]])


def _count_pairwise_intersections(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose in column chunks."""
    values = sets.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[order]
    is_boundary = np.concatenate([[True], values[1:] != values[:-1], [True]])
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_ids = set_ids[is_shared]
    element_ids = np.cumsum(is_boundary[:-1][is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(
        0, element_ids[-1] + 1 if len(element_ids) else 0, _SHINGLES_AT_ONCE
    ):
        start, end = np.searchsorted(element_ids, [offset, offset + _SHINGLES_AT_ONCE])
        chunk = np.zeros((len(sets), element_ids[end - 1] - offset + 1), np.float32)
        chunk[set_ids[start:end], element_ids[start:end] - offset] = 1
        intersection_sizes += (chunk @ chunk.T).astype(np.int64)
    return intersection_sizes


def _signatures_to_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )
