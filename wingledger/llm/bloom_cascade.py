"""A Bloom filter cascade for exact membership tests over a known universe of keys.

See Larisch et al., "CRLite" (2017). The first level holds the included keys. The second holds the first level's false
positives among the excluded keys, the third holds the second's false positives among the included keys, and so on
until a level has none. A key is included if the first level to reject it is one that holds excluded keys.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.llm.bloom import MAX_BITS, BloomFilter, optimal_num_bits
from wingledger.llm.steps import scratch_tables

_LATER_LEVEL_PROBES = 6


@dataclass(frozen=True)
class Cascade:
    """A set membership filter that is exact only for keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, included_df: DataFrame, universe_df: DataFrame, max_bits: int = MAX_BITS
    ) -> "Cascade":
        """Build a cascade from the ``key`` column of both DataFrames, ignoring nulls and duplicates.

        The first level yields about as many false positives as there are included keys, so the size grows with
        the included set and only logarithmically with the universe. Raise ``ValueError`` if the total size would
        exceed ``max_bits``.
        """
        levels = []
        with scratch_tables(included_df.sparkSession) as materialize:
            positives_df = materialize(included_df.select("key").dropna().distinct())
            negatives_df = materialize(
                universe_df.select("key")
                .dropna()
                .distinct()
                .join(positives_df, "key", "left_anti")
            )
            while num_keys := positives_df.count():
                num_probes = (
                    _LATER_LEVEL_PROBES
                    if levels
                    else max(
                        1, math.ceil(math.log2(1 + negatives_df.count() / num_keys))
                    )
                )
                num_bits = optimal_num_bits(num_keys, num_probes)
                if num_bits + sum(level.bits for level in levels) > max_bits:
                    raise ValueError(f"the cascade needs more than max_bits={max_bits}")
                levels.append(
                    BloomFilter.build(
                        positives_df, num_bits, num_probes, salt=len(levels)
                    )
                )
                positives_df, negatives_df = (
                    materialize(
                        negatives_df.filter(levels[-1].may_contain(F.col("key")))
                    ),
                    positives_df,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is in the included set, without a join. Null keys return false."""
        is_included = F.when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_included = is_included.when(
                ~level.may_contain_inline(key), depth % 2 == 1
            )
        return is_included.otherwise(len(self.levels) % 2 == 1)
