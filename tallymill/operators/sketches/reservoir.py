"""Fixed-size uniform sampling."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, row_number, xxhash64

from tallymill.execution import coalesce_for_summary
from tallymill.functions.columns import ColumnOrName
from tallymill.operators.sketches.base import Sketch


def random_order(key: str, seed: int) -> list[ColumnOrName]:
    """Return sort keys based on a seeded hash of the unique ``key``, independent of partitioning and input order."""
    return [xxhash64(lit(seed), key), key]


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return the first ``size`` rows in :func:`random_order`. Each task emits only its local top ``size`` rows."""
    return coalesce_for_summary(df).orderBy(*random_order(key, seed)).limit(size)


@dataclass(frozen=True, eq=False)
class Reservoir(Sketch):
    """A uniform sample of exactly ``min(size, n_total)`` rows.

    Merging samples of disjoint inputs gives the same result as sampling their union. In addition to the sampled rows,
    the table has one metadata row containing only ``n_total``, the input row count.
    """

    key: str
    size: int
    seed: int

    @classmethod
    def build(cls, df: DataFrame, key: str, size: int, seed: int = 42) -> Self:
        """Sample a DataFrame. The ``key`` column must be unique."""
        if size < 1:
            raise ValueError("the sample size must be at least 1")
        total = df.agg(count("*").alias("n_total"))
        return cls(
            sample_rows(df, key, size, seed).unionByName(
                total, allowMissingColumns=True
            ),
            key,
            size,
            seed,
        )

    def _pool(self, rows: DataFrame) -> DataFrame:
        total = rows.filter("n_total IS NOT NULL").agg(
            F.sum("n_total").alias("n_total")
        )
        sample = sample_rows(
            rows.filter("n_total IS NULL"), self.key, self.size, self.seed
        )
        return sample.unionByName(total, allowMissingColumns=True)

    def rows(self) -> DataFrame:
        """Return the sampled rows with ``n_total`` and ``sample_no``, a 1-based row number in ascending key order."""
        total = self.table.filter("n_total IS NOT NULL").select("n_total").scalar()
        sample = self.table.filter("n_total IS NULL").withColumn("n_total", total)
        return sample.withColumn(
            "sample_no", row_number().over(Window.orderBy(self.key))
        )
