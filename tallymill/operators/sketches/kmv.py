"""Distinct counts from the k minimum hash values (Bar-Yossef et al., 2002)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, when

from tallymill.functions.hashing import seeded_hash, hash_to_unit_interval
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.sketches.base import Sketch


@dataclass(frozen=True, eq=False)
class KMinimumValues(Sketch):
    """Sketch of the ``k`` smallest distinct hashes per group. Counts are exact below ``k`` distinct values."""

    k: int
    by: tuple[str, ...]
    seed: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        item: str,
        k: int = 512,
        by: Sequence[str] = (),
        seed: int = 0,
    ) -> Self:
        """Build a sketch per group from the non-null values of a column."""
        if k < 2:
            raise ValueError("k must be at least 2")
        hashes = df.filter(isnotnull(item)).select(
            *by, seeded_hash(item, seed).alias("hash")
        )
        return cls(hashes, k, tuple(by), seed).merge()

    def _pool(self, rows: DataFrame) -> DataFrame:
        return top_k_per_group(
            rows.distinct(), self.by, ["hash"], self.k, "_place"
        ).drop("_place")

    def estimate(self) -> DataFrame:
        """Return the distinct count ``estimate`` and an ``is_exact`` flag per group."""
        is_exact = count("*") < self.k
        estimate = when(is_exact, count("*")).otherwise(
            (self.k - 1) / hash_to_unit_interval(F.max("hash"))
        )
        return self.table.groupBy(*self.by).agg(
            is_exact.alias("is_exact"), estimate.alias("estimate")
        )
