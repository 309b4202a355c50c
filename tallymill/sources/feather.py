"""Read and write Feather (Arrow IPC) files on the executors, one record batch at a time."""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.execution import SPLIT_BYTES, get_parallelism
from tallymill.sources.files import (
    OwnedDirectory,
    get_arrow_fs_and_path,
    list_files,
    qualify_path,
)


def write_feather(df: DataFrame, path: str, compression: str | None = "lz4") -> None:
    """Write one Feather file per partition to a new directory, skipping empty partitions other than the first.

    Each file is written to a temporary path and renamed when complete. A retried task overwrites its own file.
    """
    OwnedDirectory(df.sparkSession, path)
    qualified_path = qualify_path(df.sparkSession, path)
    empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(df.schema))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, empty_batch)
        task_context = TaskContext.get()
        if not len(first_batch) and task_context.partitionId() > 0:
            return
        fs, output_dir = get_arrow_fs_and_path(qualified_path)
        file_name = f"part-{task_context.partitionId():06d}.feather"
        temp_path = f"{output_dir}/_{file_name}.{task_context.taskAttemptId()}.draft"
        options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, first_batch.schema, options=options
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        fs.move(temp_path, f"{output_dir}/{file_name}")
        yield pa.record_batch({"file": [file_name]})

    df.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def feather_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the footer of one of the files."""
    fs, file_path = get_arrow_fs_and_path(
        list_files(spark, path, "*.feather").first().path
    )
    with fs.open_input_file(file_path) as source:
        return pa.ipc.open_file(source).schema.names


def read_feather(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the columns named in ``schema`` from every Feather file under ``path``; other columns are not decoded.

    Files larger than ``split_bytes`` are split across tasks by record batch.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, file_path = get_arrow_fs_and_path(split["path"])
            with fs.open_input_file(file_path) as source:
                file_columns = pa.ipc.open_file(source).schema.names
                field_indices = [
                    file_columns.index(column) for column in arrow_schema.names
                ]
                reader = pa.ipc.open_file(
                    source, options=pa.ipc.IpcReadOptions(included_fields=field_indices)
                )
                for batch_index in range(
                    split["share"], reader.num_record_batches, split["n_shares"]
                ):
                    yield reader.get_batch(batch_index).select(arrow_schema.names).cast(
                        arrow_schema
                    )

    splits = (
        list_files(spark, path, "*.feather")
        .withColumn("n_shares", expr(f"length div {split_bytes} + 1"))
        .withColumn("share", expr("explode(sequence(0, n_shares - 1))"))
    )
    return splits.repartition(get_parallelism(spark)).mapInArrow(read_splits, schema)
