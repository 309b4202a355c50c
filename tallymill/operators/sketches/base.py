"""Base class and shared hashing logic for sketches."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, fields, replace
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.functions.hashing import seeded_hash
from tallymill.operators.joins import union_all
from tallymill.sources.stored_table import StoredTable


def explode_hash_positions(
    df: DataFrame, item: str, n_hashes: int, size: int, seed: int
) -> DataFrame:
    """Explode each row into one row per ``_hash_no``, with the item's hashed ``_position`` in ``[0, size)``."""
    return (
        df.withColumn("_position", seeded_hash(item, seed))
        .withColumn("_hash_no", expr(f"explode(sequence(0, {n_hashes - 1}))"))
        .withColumn("_position", expr(f"pmod(xxhash64(_hash_no, _position), {size})"))
    )


@dataclass(frozen=True, eq=False)
class Sketch(ABC):
    """Base class for sketches, which hold a lazy DataFrame (``table``) and the parameters used to build it."""

    table: DataFrame

    @property
    def parameters(self) -> dict[str, Any]:
        """All dataclass fields except ``table``, keyed by name."""
        return {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "table"
        }

    def require_like(self, other: "Sketch") -> None:
        """Raise ``ValueError`` if ``other`` has a different type or different parameters."""
        if type(other) is not type(self) or other.parameters != self.parameters:
            raise ValueError(
                f"sketches differ: {self.parameters} and {other.parameters}"
            )

    def merge(self, *others: Self) -> Self:
        """Merge compatible sketches into a sketch of their combined inputs."""
        for other in others:
            self.require_like(other)
        return replace(
            self,
            table=self._pool(union_all(sketch.table for sketch in (self, *others))),
        )

    @abstractmethod
    def _pool(self, df: DataFrame) -> DataFrame:
        """Aggregate the union of several sketch tables into a single sketch table."""

    def save(self, store: StoredTable, batch_id: int | None = None) -> Self:
        """Write the sketch and its parameters, and return a copy backed by the stored table."""
        store.replace(
            self.table,
            batch_id,
            properties={"sketch": type(self).__name__, **self.parameters},
        )
        return replace(self, table=store.read())

    @classmethod
    def load(cls, store: StoredTable) -> Self:
        """Load a sketch from a stored table."""
        properties = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in store.properties.items()
        }
        if properties.pop("sketch", None) != cls.__name__:
            raise ValueError(f"{store.path} does not hold a {cls.__name__}")
        return cls(store.read(), **properties)
