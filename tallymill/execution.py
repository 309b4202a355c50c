"""Cluster-aware partition sizing and scratch storage that survives executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import files

SPLIT_BYTES = 128 << 20
MIN_SPLIT_BYTES = 4 << 20
TASK_WAVES = 4
MAX_SPLITS_PER_TASK = 64
MAX_CONCURRENT_JOBS = 8

_SETTINGS_LOCK = threading.RLock()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily override session settings. A lock ensures that each thread restores the original values."""
    with _SETTINGS_LOCK, ExitStack() as stack:
        for name, value in settings.items():
            original = spark.conf.get(name, None)
            stack.callback(
                partial(spark.conf.unset, name)
                if original is None
                else partial(spark.conf.set, name, original)
            )
            spark.conf.set(name, value)
        yield


def with_session_conf(df: DataFrame, settings: Mapping[str, int | str]) -> DataFrame:
    """Bind ``df`` to a cloned session, so an action can use ``settings`` without affecting concurrent jobs."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(
            cloned_session._jsparkSession, df._jdf.queryExecution().analyzed()
        ),
        cloned_session,
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, allowing for dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    dynamic_allocation_enabled = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    return (
        max(cores, _get_shuffle_partitions(spark))
        if dynamic_allocation_enabled
        else cores
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark uses for broadcast decisions, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _estimate_num_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Return at least one partition per core, scaling with data size up to the configured shuffle partitions."""
    cores = get_parallelism(df.sparkSession)
    shuffle_partitions = _get_shuffle_partitions(df.sparkSession)
    return (
        cores
        if shuffle_partitions <= cores
        else max(
            cores, min(shuffle_partitions, estimate_size_bytes(df) // bytes_per_task)
        )
    )


def repartition_if_small(
    df: DataFrame, at_least: int = 1, enough_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with at least ``enough_bytes`` per core already has enough splits and is not shuffled.
    """
    num_partitions = max(at_least, get_parallelism(df.sparkSession))
    return (
        df.repartition(num_partitions)
        if estimate_size_bytes(df) < num_partitions * enough_bytes
        else df
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before compute-heavy work that AQE would coalesce into too few partitions."""
    return df.repartition(_estimate_num_partitions(df, MIN_SPLIT_BYTES), *keys)


def get_max_summary_tasks(df: DataFrame) -> int:
    """Return the task limit for :func:`coalesce_for_summary`.

    Large inputs get a higher limit if the cluster is still starting up.
    """
    return TASK_WAVES * _estimate_num_partitions(df, MAX_SPLITS_PER_TASK * SPLIT_BYTES)


def coalesce_for_summary(df: DataFrame) -> DataFrame:
    """Coalesce partitions so the number of per-task summaries scales with cluster size rather than data size."""
    return df.coalesce(get_max_summary_tasks(df))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
        root = sc.getCheckpointDir()
    return files.qualify_path(spark, f"{root}/{prefix}-{uuid.uuid4().hex}")


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    path = new_scratch_path(spark, prefix)
    files.OwnedDirectory(spark, path).remove_at_exit()
    return path


class ScratchTable:
    """A DataFrame materialized to shared storage. ``rows`` reads it back with truncated lineage and a known size.

    The files are deleted when the application exits or :meth:`release` is called.
    """

    def __init__(self, df: DataFrame):
        path = new_scratch_path(df.sparkSession, "table")
        self._folder = files.OwnedDirectory(df.sparkSession, path)
        self._folder.remove_at_exit()
        df.write.parquet(f"{path}/rows")
        self.rows = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")

    def release(self) -> None:
        """Delete the underlying files. Call this only when ``rows`` will not be read again."""
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a :class:`ScratchTable` that lasts until the application exits, and read it back."""
    return ScratchTable(df).rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
