"""HyperLogLog distinct counts (Flajolet, Fusy, Gandouet and Meunier, 2007)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    when,
)

from tallymill.functions.columns import literal_at
from tallymill.functions.hashing import seeded_hash, sha256_prefix
from tallymill.operators.joins import union_all, add_placeholder_rows
from tallymill.operators.sketches.base import Sketch

# Hash functions and their widths in bits. SHA-256 is reproducible in other tools, but its 32-bit prefix saturates
# above roughly 10^8 distinct values; xxhash64 avoids that limit and is faster.
HASHES = {
    "sha256": (sha256_prefix, 32),
    "xxhash64": (lambda item: shiftrightunsigned(seeded_hash(item, 0), 1), 63),
}


def _rank_sql(bits_sql: str, width: int) -> str:
    """Return SQL for the number of leading zeros in the low ``width`` bits, plus one."""
    low_bits = f"({bits_sql} & {(1 << width) - 1})"
    return f"({width + 1} - if({low_bits} = 0, 0, length(bin({low_bits}))))"


@dataclass(frozen=True, eq=False)
class HyperLogLog(Sketch):
    """Sketch that estimates distinct counts per group using ``2 ** precision`` registers.

    The table stores only non-empty registers, as ``register``, ``rank`` and ``n_added``. A group whose items are all
    null keeps one row with a null register.
    """

    precision: int
    by: tuple[str, ...]
    hash_name: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        item: str,
        precision: int = 8,
        by: Sequence[str] = (),
        hash_name: str = "sha256",
    ) -> Self:
        """Build a sketch per group from the non-null values of a column. Supports streaming DataFrames."""
        if not 4 <= precision <= 18:
            raise ValueError("precision must lie between 4 and 18")
        hash_fn, width = HASHES[hash_name]
        registers = (
            df.select(*by, when(isnotnull(item), hash_fn(item)).alias("_hash")).groupBy(
                *by, expr(f"int(shiftright(_hash, {width - precision})) AS register")
            )
            # The smallest hash in a register has the most leading zeros.
            .agg(
                expr(f"{_rank_sql('min(_hash)', width - precision)} AS rank"),
                count("_hash").alias("n_added"),
            )
        )
        return cls(registers, precision, tuple(by), hash_name)

    def _pool(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.by, "register").agg(
            F.max("rank").alias("rank"), F.sum("n_added").alias("n_added")
        )

    def rolled_up(self, by: Sequence[str] = ()) -> Self:
        """Roll up to the grouping columns in ``by``, or to a single global sketch if ``by`` is empty."""
        regrouped = replace(self, by=tuple(by))
        return replace(regrouped, table=regrouped._pool(self.table))

    def reduced(self, precision: int) -> Self:
        """Reduce the precision by folding the dropped register index bits into the rank.

        The result is identical to a sketch built at the lower precision.
        """
        dropped_bits = self.precision - precision
        if dropped_bits < 0:
            raise ValueError("precision cannot be raised")
        rank_sql = f"if(register % {1 << dropped_bits} = 0, rank + {dropped_bits}, {_rank_sql('register', dropped_bits)})"
        folded = self.table.withColumns(
            {"rank": expr(rank_sql), "register": shiftright("register", dropped_bits)}
        )
        return replace(self, table=self._pool(folded), precision=precision)

    def estimate(self) -> DataFrame:
        """Return ``n_added``, ``estimate`` and ``registers`` (a dense array of ranks in register order) per group."""
        m = 1 << self.precision
        totals = self.table.groupBy(*self.by).agg(
            expr("coalesce(sum(n_added), 0) AS n_added"),
            expr(f"{m} - count(rank) AS _unused"),
            expr("coalesce(sum(pow(2, -rank)), 0) AS _used_sum"),
            expr(
                "sort_array(collect_list(struct(register, rank)) FILTER (WHERE rank > 0)) AS _used"
            ),
        )
        raw_estimate = f"({0.7213 / (1 + 1.079 / m) * m * m}D / (_used_sum + _unused))"
        dense_ranks = """flatten(transform(_used, (used, i) ->
            array_append(array_repeat(0, used.register - coalesce(get(_used, i - 1).register + 1, 0)), used.rank)))"""
        return totals.select(
            *self.by,
            "n_added",
            expr(
                f"if({raw_estimate} <= 2.5 * {m} AND _unused > 0, {m} * ln({m} / _unused), {raw_estimate}) AS estimate"
            ),
            expr(
                f"slice(concat({dense_ranks}, array_repeat(0, {m})), 1, {m}) AS registers"
            ),
        )


def precision_report(
    df: DataFrame, columns: Sequence[str], precisions: Sequence[int]
) -> DataFrame:
    """Return the estimate, exact distinct count and relative error for each column and precision ``p``.

    The exact count already requires deduplication, so each distinct value is hashed once, at the highest precision.
    """
    has_same_type = len({df.schema[name].dataType for name in columns}) == 1
    items = array(
        *(columns if has_same_type else [col(name).cast("string") for name in columns])
    )
    exploded = add_placeholder_rows(
        df.select(posexplode(items).alias("column_no", "item")),
        "column_no",
        len(columns),
    )
    base_sketch = HyperLogLog.build(
        exploded.distinct(), "item", max(precisions), by=["column_no"]
    )
    estimates = union_all(
        base_sketch.reduced(p).estimate().withColumn("p", lit(p)) for p in precisions
    )
    return estimates.withColumn(
        "column_name", literal_at(columns, "column_no")
    ).selectExpr(
        "column_name",
        "p",
        "shiftleft(1, p) AS n_registers",
        "estimate",
        "n_added AS exact_count",
        "try_divide(estimate - n_added, n_added) AS relative_error",
    )
