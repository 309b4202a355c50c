"""Bloom filters (Bloom, 1970)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, isnotnull

from tallymill.execution import materialize
from tallymill.operators.joins import union_all
from tallymill.operators.keys import distinct_keys
from tallymill.operators.sketches.base import Sketch, explode_hash_positions

MIN_BITS = 1000


def required_bits(n_items: int, bits_per_item: int) -> int:
    """Return the filter size in bits for ``n_items``, with a minimum of ``MIN_BITS``."""
    return max(MIN_BITS, n_items * bits_per_item)


def _compute_bit_masks(
    df: DataFrame, item: str, n_bits: int, n_hashes: int, seed: int
) -> DataFrame:
    positions_df = explode_hash_positions(df.select(item), item, n_hashes, n_bits, seed)
    return positions_df.select(
        item,
        expr("_position div 64 AS word_no"),
        expr("shiftleft(1L, int(_position % 64)) AS _mask"),
    )


@dataclass(frozen=True, eq=False)
class BloomFilter(Sketch):
    """Approximate set membership with no false negatives.

    The bit array is stored as a table of non-zero 64-bit words (``word_no``, ``bits``), so it scales beyond one node.
    """

    n_bits: int
    n_hashes: int
    seed: int

    @classmethod
    def build(
        cls, df: DataFrame, item: str, n_bits: int, n_hashes: int = 3, seed: int = 0
    ) -> Self:
        """Build a filter from the non-null values of a column. Supports streaming DataFrames."""
        if min(n_bits, n_hashes) < 1:
            raise ValueError("a filter needs at least one bit and one hash")
        masks_df = _compute_bit_masks(
            df.filter(isnotnull(item)), item, n_bits, n_hashes, seed
        )
        return cls(
            masks_df.groupBy("word_no").agg(bit_or("_mask").alias("bits")),
            n_bits,
            n_hashes,
            seed,
        )

    def _pool(self, df: DataFrame) -> DataFrame:
        return df.groupBy("word_no").agg(bit_or("bits").alias("bits"))

    def probe(
        self, df: DataFrame, item: str, flag_col: str = "maybe_present"
    ) -> DataFrame:
        """Test each distinct non-null value for membership. ``flag_col`` is false only if it is definitely absent."""
        masks_df = _compute_bit_masks(distinct_keys(df, item), item, **self.parameters)
        joined_df = masks_df.join(self.table, "word_no", "left")
        return joined_df.groupBy(item).agg(
            expr("bool_and((coalesce(bits, 0) & _mask) != 0)").alias(flag_col)
        )


def size_report(
    members_df: DataFrame,
    probes_df: DataFrame,
    item: str,
    bits_per_item: Sequence[int],
    n_hashes: int = 3,
) -> DataFrame:
    """Compare the observed and theoretical false positive rates for each filter size."""
    members_df = materialize(distinct_keys(members_df, item))
    non_members_df = materialize(
        distinct_keys(probes_df, item).join(members_df, item, "left_anti")
    )
    n_members = members_df.count()

    def measure_false_positive_rate(bits: int) -> DataFrame:
        n_bits = required_bits(n_members, bits)
        return (
            BloomFilter.build(members_df, item, n_bits, n_hashes)
            .probe(non_members_df, item)
            .selectExpr(
                f"{bits} AS bits_per_item",
                f"{n_bits}L AS n_bits",
                "count(*) AS n_strangers",
                "avg(int(maybe_present)) AS false_positive_rate",
                f"pow(1 - exp(-{n_hashes * n_members} / {n_bits}), {n_hashes}) AS expected_rate",
            )
        )

    return union_all(map(measure_false_positive_rate, bits_per_item))
