"""SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012) in Spark SQL.

Bit k of a fingerprint is set if the features whose hash has that bit set account for over half the total weight.
The 64 per-bit weight sums are packed two per long into 32 accumulators, followed by one for the total weight.
Accumulators are additive, so their values for any window are the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, shiftleft, shiftright

from blotter.operators.joins import lookup_join

NUM_ACCUMULATORS = 33

# The low bit of each 32-bit half of a long. Each half holds a sum below 2^30, leaving bit 30 for the majority test.
PACKED_LOW_BITS_MASK = 1 << 32 | 1


def bit_votes(hash_col: str, weight_col: str) -> list[Column]:
    """Return a row's contribution to each accumulator, given its 64-bit feature hash and integer weight."""
    packed_votes = [
        expr(
            f"(shiftrightunsigned({hash_col}, {bit}) & {PACKED_LOW_BITS_MASK}) * {weight_col}"
        )
        for bit in range(32)
    ]
    return [*packed_votes, col(weight_col).cast("long")]


def add_fingerprint(
    df: DataFrame, get_accumulator: Callable[[int], Column]
) -> DataFrame:
    """Add a `fingerprint` column. `get_accumulator(i)` must return the sum of the i-th `bit_votes` column.

    The bits are set in several steps separated by generator expressions. A single expression would generate a
    method too large for the JVM to JIT-compile, which runs about 20 times slower.
    """
    bias = (
        2**30 - 1 - shiftright(get_accumulator(NUM_ACCUMULATORS - 1), 1)
    ) * PACKED_LOW_BITS_MASK
    df = df.withColumn("_bias", explode(array(bias))).withColumn(
        "fingerprint", lit(0).cast("long")
    )
    for start_bit in range(0, 32, 8):
        fingerprint = col("fingerprint")
        for bit in range(start_bit, start_bit + 8):
            majority = shiftright(get_accumulator(bit) + col("_bias"), 30).bitwiseAND(
                PACKED_LOW_BITS_MASK
            )
            fingerprint = fingerprint.bitwiseOR(shiftleft(majority, bit))
        df = df.withColumn("fingerprint", explode(array(fingerprint)))
    return df.drop("_bias")


@dataclass(frozen=True)
class HammingIndex:
    """Finds all fingerprint pairs within Hamming distance `radius` using an equi-join.

    When split into `blocks` blocks, a matching pair differs by at most `radius // blocks` bits in at least one block.
    One side is indexed under every value within that distance of each block, and the other probes with its exact blocks.
    """

    radius: int = 17
    blocks: int = 6

    def join(
        self, probe_df: DataFrame, indexed_df: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join rows with equal `join_keys` and `fingerprint` values within the radius, returning each pair once."""
        block_radius = self.radius // self.blocks
        block_bits = [
            [1 << bit for bit in range(block, 64, self.blocks)]
            for block in range(self.blocks)
        ]
        masks = [_to_long_literal(sum(bits)) for bits in block_bits]
        neighbors_sql = ", ".join(
            f"named_struct('mask', {mask}, 'flips', {_to_long_literal(sum(flips))})"
            for mask, bits in zip(masks, block_bits)
            for distance in range(block_radius + 1)
            for flips in combinations(bits, distance)
        )
        entries_df = (
            indexed_df.withColumnRenamed("fingerprint", "indexed_fingerprint")
            .selectExpr("*", f"inline(array({neighbors_sql}))")
            .withColumn("block", expr("(indexed_fingerprint ^ flips) & mask"))
            .drop("flips")
        )
        lookups_df = probe_df.selectExpr(
            "*", f"explode(array({', '.join(masks)})) AS mask"
        )
        lookups_df = lookups_df.withColumn("block", expr("fingerprint & mask"))
        pairs_df = lookup_join(lookups_df, entries_df, [*join_keys, "mask", "block"])
        xor_sql = "(fingerprint ^ indexed_fingerprint)"
        first_match_sql = " ".join(
            f"WHEN bit_count({xor_sql} & {mask}) <= {block_radius} THEN {mask}"
            for mask in masks
        )
        return (
            pairs_df.withColumn("distance", expr(f"bit_count({xor_sql})"))
            .filter(f"distance <= {self.radius} AND mask = CASE {first_match_sql} END")
            .drop("mask", "block", "indexed_fingerprint")
        )


def _to_long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL long literal."""
    return f"{bits - (bits >> 63 << 64)}L"
