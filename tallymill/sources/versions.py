"""Versioned outputs that are replaced atomically and never overwritten in place.

Each attempt writes to a new numbered directory and commits by adding a marker file. Readers use the latest
committed version. A job that fails partway therefore leaves the previous output intact, and rerunning it creates
no duplicates. Only one writer per output is supported at a time.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from tallymill.execution import new_scratch_path
from tallymill.sources import files

COMMIT_MARKER = "_finished.json"
_VERSION_DIGITS = 8


@dataclass(frozen=True)
class Version:
    """A version directory and the metadata stored in its commit marker."""

    name: str
    folder: str
    facts: dict[str, Any] = field(default_factory=dict)


class VersionStore:
    """Manages the version directories under an output path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own: dict[str, files.OwnedDirectory] = {}

    def _names(self) -> list[str]:
        return files.glob_paths(self.spark, self.path, "v" + "[0-9]" * _VERSION_DIGITS)

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for name in reversed(self._names()):
            folder = f"{self.path}/{name}"
            if files.exists(self.spark, f"{folder}/{COMMIT_MARKER}"):
                return Version(
                    name,
                    folder,
                    files.read_json(self.spark, f"{folder}/{COMMIT_MARKER}"),
                )
        return None

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no finished output under {self.path}")
        return version

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version and commit it if the block exits without an error."""
        next_number = max((int(name[1:]) for name in self._names()), default=0) + 1
        name = f"v{next_number:0{_VERSION_DIGITS}d}"
        version = Version(name, f"{self.path}/{name}")
        self._own[name] = files.OwnedDirectory(self.spark, version.folder)
        yield version
        files.commit_json(
            self.spark, f"{version.folder}/{COMMIT_MARKER}", version.facts
        )

    def publish_once(self, write: Callable[[str], Any]) -> str:
        """Return the latest committed version's directory, calling ``write(folder)`` to create one if none exists."""
        version = self.latest()
        if version is None:
            with self.publish() as version:
                write(version.folder)
        return version.folder

    def superseded(self) -> list[str]:
        """List the versions, committed or abandoned, that are older than the latest committed version."""
        latest = self.latest()
        return [name for name in self._names() if name < latest.name] if latest else []

    def drop_own(self, keep: Collection[str]) -> None:
        """Delete the versions created by this instance, except those named in ``keep``."""
        for name in set(self._own).difference(keep):
            self._own.pop(name).remove()


def resolve_output_path(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output``, defaulting to a new path in the shared scratch space."""
    return output or new_scratch_path(spark, job)


@contextmanager
def job_folder(spark: SparkSession, output: str | None, job: str) -> Iterator[str]:
    """Yield the output directory for one job run and commit it atomically when the block succeeds."""
    with VersionStore(
        spark, resolve_output_path(spark, output, job)
    ).publish() as version:
        yield version.folder
