"""A Bloom filter built and probed with Spark built-in expressions."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.sources.scratch import materialize

# A filter is assembled in a single task and sent to every other task, so cap its size at 16 MB.
MAX_BITS = 1 << 27


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``bits`` bits and ``probes`` hash functions.

    ``stored`` holds the bitset as one array of 64-bit words. A different ``salt`` gives different false positives.
    """

    stored: DataFrame
    bits: int
    probes: int
    salt: int

    @classmethod
    def build(
        cls, keys_df: DataFrame, num_bits: int, num_probes: int, salt: int = 0
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column. Use ``optimal_num_bits`` to compute ``num_bits``."""
        indices = F.array(
            [
                _bit_index(F.col("key"), F.lit(probe), num_bits, salt)
                for probe in range(num_probes)
            ]
        )
        masks_df = keys_df.select(F.explode(indices).alias("bit")).selectExpr(
            "bit div 64", "shiftleft(1L, int(bit % 64))"
        )
        zeros_df = keys_df.sparkSession.range(num_bits // 64).selectExpr(
            "id", "0L AS word"
        )
        words_df = (
            zeros_df.union(masks_df).groupBy("id").agg(F.bit_or("word").alias("word"))
        )
        ordered_words = F.sort_array(F.collect_list(F.struct("id", "word")))["word"]
        return cls(
            materialize(words_df.agg(ordered_words.alias("words"))),
            num_bits,
            num_probes,
            salt,
        )

    def may_contain(self, key: Column) -> Column:
        """Test membership, with no false negatives and a false positive rate of about one in ``2 ** probes``."""
        indices = (
            _bit_index(key, F.lit(probe), self.bits, self.salt)
            for probe in range(self.probes)
        )
        return reduce(
            and_, (_is_bit_set(self.stored.scalar(), index) for index in indices)
        )

    def may_contain_inline(self, key: Column) -> Column:
        """Like ``may_contain``, but inline the bitset as a literal, since a lambda cannot contain a subquery."""
        # Use one JSON string that Spark constant-folds into an array, instead of one expression per word.
        words_json = self.stored.select(F.to_json("words")).first()[0]
        words = F.from_json(F.lit(words_json), "array<bigint>")
        probes = F.lit(list(range(self.probes)))
        return F.forall(
            probes,
            lambda probe: _is_bit_set(
                words, _bit_index(key, probe, self.bits, self.salt)
            ),
        )


def optimal_num_bits(num_keys: int, num_probes: int) -> int:
    """Return the size in bits at which ``num_keys`` keys set half the bits, rounded up to a multiple of 64."""
    return 64 * max(1, math.ceil(num_keys * num_probes / math.log(2) / 64))


def _bit_index(key: Column, probe: Column, num_bits: int, salt: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), probe, key), F.lit(num_bits))


def _is_bit_set(words: Column, index: Column) -> Column:
    return (
        F.getbit(words[F.shiftright(index, 6).cast("int")], (index % 64).cast("int"))
        == 1
    )
