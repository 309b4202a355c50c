"""A versioned Parquet table with properties, for data such as sketches that is fully replaced on each write."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.sources.parquet import read_parquet
from tallymill.sources.versions import VersionStore, resolve_output_path


class StoredTable:
    """A snapshot of the table at ``path``, as of when it was opened or last replaced through this instance."""

    def __init__(
        self, spark: SparkSession, path: str, version_store: VersionStore | None = None
    ):
        self.spark = spark
        self.path = path
        self._versions = version_store or VersionStore(spark, path)
        self._current = self._versions.latest()

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self._current is not None

    @property
    def _facts(self) -> dict[str, Any]:
        if self._current is None:
            raise FileNotFoundError(f"no finished table under {self.path}")
        return self._current.facts

    @property
    def properties(self) -> dict[str, Any]:
        """The table properties stored with the current version."""
        return self._facts["properties"]

    def has_applied(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch has already been applied to the table."""
        return (
            batch_id is not None
            and self.exists
            and batch_id <= self._facts["last_batch"]
        )

    def read(self) -> DataFrame:
        """Read the current version using its stored schema."""
        schema = StructType.fromJson(self._facts["schema"])
        return read_parquet(self.spark, self._current.folder, schema)

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        properties: Mapping | None = None,
    ) -> None:
        """Replace the table with ``df`` unless the batch was already applied. Keep the previous version for readers."""
        if self.has_applied(batch_id):
            return
        with self._versions.publish() as version:
            df.write.parquet(version.folder, mode="append")
            last_batch = -1 if batch_id is None else batch_id
            version.facts.update(
                schema=df.schema.jsonValue(),
                last_batch=last_batch,
                properties=properties or {},
            )
        previous, self._current = self._current or version, version
        self._versions.drop_own(keep=[previous.name, version.name])


def resolve_output_table(
    spark: SparkSession, output: str | None, job: str
) -> StoredTable:
    """Return the table at ``output``, defaulting to a new table in the shared scratch space."""
    return StoredTable(spark, resolve_output_path(spark, output, job))
