"""Near-duplicate documents, found by banding SetSketch registers.

One pass sketches each document's set of word shingles. Documents that agree on a band of registers are candidates.
A joint likelihood estimate from the two sketches rules out the hopeless ones, and the full sets decide the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.llm import setsketch
from wingledger.llm.batches import hashes_to_arrow, slice_batches, to_utf8_bytes
from wingledger.llm.linking import LSHConfig, cluster_by_similarity
from wingledger.llm.shingles import (
    bands_needed,
    digest,
    permutation_multipliers,
    shingle_set,
    word_hashes,
)
from wingledger.llm.steps import (
    join_without_sort,
    join_with_bloom_filter,
    merge_duplicate_ids,
    scratch_tables,
)
from wingledger.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked from a Jaccard similarity of ``threshold`` between their sets of shingles.

    There are enough bands of ``band_registers`` for a pair right at the threshold to share none with a chance of
    at most ``miss_rate``; for more similar pairs it falls fast.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_registers: int = 6
    miss_rate: float = 1e-6

    def linking(self) -> LSHConfig:
        """The bands and the screen that follow from these settings."""
        bands = bands_needed(self.threshold, self.band_registers, self.miss_rate)
        return LSHConfig(
            self.threshold,
            bands,
            self.band_registers * setsketch.REGISTER_DTYPE.itemsize,
            setsketch.may_reach,
        )


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least ``doc_id`` that links lead to, and that document is ``kept``. Words are runs
    between ASCII blanks, with A to Z in lower case. A text of fewer words than a shingle is one shingle, and a
    text of any length is read whole. A null, empty or blank text has no shingles and is linked with nothing.

    Rows that share an ID are one document, linked wherever any of its texts is, and all get its verdict. A row
    without an ID is linked with nothing and kept. An empty table gives no rows, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sets_of(nodes: DataFrame) -> DataFrame:
        once_each = merge_duplicate_ids(texts, lambda repeated: repeated.distinct())
        wanted = join_with_bloom_filter(
            once_each, nodes.toDF("doc_id"), ["doc_id"], "left_semi"
        )
        sketched = wanted.select(
            F.col("doc_id").alias("node"),
            _compute_sketch(similarity, with_set=True).alias("sketch"),
        )
        return sketched.select("node", "sketch.signature", "sketch.shingles").filter(
            F.size("shingles") > 0
        )

    with scratch_tables(docs.sparkSession) as keep:
        sketched = texts.select(
            "doc_id", _compute_sketch(similarity, with_set=False).alias("sketch")
        )
        sketches = keep(
            sketched.select(
                "doc_id", "sketch.size", "sketch.digest", "sketch.signature"
            )
        )
        linkable = sketches.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
        roots = cluster_by_similarity(
            linkable.withColumnRenamed("doc_id", "node"), sets_of, similarity.linking()
        )
        sizes = materialize(
            sketches.select("doc_id", F.col("size").alias("n_shingles"))
        )
    return join_without_sort(
        sizes, roots.toDF("doc_id", "root"), ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The rows that ``components`` keeps, with all their columns. Of rows equal in ID and text, one stays."""
    dropped = materialize(
        find_duplicate_clusters(docs, similarity)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    rows = merge_duplicate_ids(
        rows, lambda repeated: repeated.dropDuplicates(["doc_id", "text"])
    )
    return join_with_bloom_filter(
        rows.drop("text"), dropped, ["doc_id"], "left_anti"
    ).select("row.*")


def _compute_sketch(similarity: SimilarityConfig, with_set: bool) -> Column:
    multipliers = permutation_multipliers(
        similarity.linking().bands * similarity.band_registers
    )
    width = similarity.shingle_words

    @F.arrow_udf("size bigint, digest binary, signature binary, shingles array<bigint>")
    def sketch_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            sets = [
                shingle_set(word_hashes(text), width) for text in to_utf8_bytes(texts)
            ]
            columns = {
                "size": np.array([len(one) for one in sets]),
                "digest": [digest(one) for one in sets],
                "signature": [
                    setsketch.compute_registers(one, multipliers).tobytes()
                    for one in sets
                ],
                "shingles": hashes_to_arrow(
                    [one if with_set else one[:0] for one in sets]
                ),
            }
            yield pa.record_batch(columns).to_struct_array()

    # So marked, a function is not run a second time for a filter on its result.
    return sketch_shingles.asNondeterministic()("text")
