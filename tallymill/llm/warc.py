"""Read and write WARC files (ISO 28500) as DataFrames of records with ordered ``headers`` and a binary ``block``.

Executors stream the files, each within a single task, so memory use is bounded by the largest record.
"""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    get,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    transform,
    translate,
)

from tallymill.execution import SPLIT_BYTES, get_parallelism
from tallymill.functions.columns import ColumnOrName, let
from tallymill.sources.files import (
    OwnedDirectory,
    get_arrow_fs_and_path,
    list_files,
    qualify_path,
)

HEADERS_TYPE = "array<struct<name: string, value: string>>"
ARROW_HEADERS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))

VERSION = "WARC/1.1"
BATCH_BYTES = 4 << 20
READ_BYTES = 1 << 16
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_MAGIC = b"WARC/"

# The base-32 alphabets used by Spark and by RFC 4648.
SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

Record = tuple[list | None, bytes | None, str | None]


def get_header(name: str, headers: ColumnOrName = "headers") -> Column:
    """Return the first value of a header, matching its name case-insensitively, or null if it is absent."""
    return get(
        F.filter(headers, lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def build_headers(values: Mapping[str, Column | str]) -> Column:
    """Build a headers array from a mapping, dropping null values and replacing line breaks in values with spaces."""

    def sanitize(value: Column | str) -> Column:
        return replace(
            replace(lit(value).cast("string"), lit("\r"), lit(" ")), lit("\n"), lit(" ")
        )

    fields = [
        struct(lit(name).alias("name"), sanitize(value).alias("value"))
        for name, value in values.items()
    ]
    return F.filter(array(*fields), lambda field: field["value"].isNotNull())


def sha1_digest(data: ColumnOrName) -> Column:
    """Return the labelled base-32 SHA-1 digest used in WARC headers. Ten hex digits map to eight base-32 digits."""

    def to_base32(hex_digest: Column) -> Column:
        parts = [
            lpad(conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        ]
        return concat(
            lit("sha1:"), translate(concat(*parts), SPARK_BASE32_DIGITS, BASE32_DIGITS)
        )

    return let(sha1(data), to_base32)


def record_id(*columns: ColumnOrName) -> Column:
    """Derive a deterministic record id from string columns, so it is stable across task retries. Nulls are skipped."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        sha2(concat_ws("\n", *columns), 256),
        uuid_pattern,
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines up to the next empty line, joining folded values and skipping malformed lines."""
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        name, colon, value = line.partition(":")
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif colon:
            fields.append((name.strip(), value.strip()))
    return fields


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield ``(headers, block, error)`` per record. After corrupt data, parsing resumes at the next version line."""
    is_resyncing = False
    while line := stream.readline(READ_BYTES):
        if not line.startswith(RECORD_MAGIC):
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield None, None, "bytes outside any record"
            continue
        headers, block = read_headers(stream), bytearray()
        length = next(
            (value for name, value in headers if name.lower() == "content-length"), ""
        )
        if is_resyncing := not (length.isdecimal() and len(length) < 19):
            yield headers, None, "no valid Content-Length"
            continue
        while chunk := stream.read(min(int(length) - len(block), BATCH_BYTES)):
            block += chunk
        yield headers, bytes(block), (
            None if len(block) == int(length) else "the file ends within the block"
        )


class _GzipMemberReader(io.RawIOBase):
    """Stream decompressed gzip members from a file offset. ``member_start`` is the current member's offset."""

    def __init__(self, source: pa.NativeFile, offset: int):
        self.member_start, self._chunks, self._chunk = (
            offset,
            self._inflate(source, offset),
            io.BytesIO(),
        )

    def _inflate(self, source: pa.NativeFile, offset: int) -> Iterator[bytes]:
        source.seek(offset)
        data = b""
        while data := data or source.read(READ_BYTES):
            self.member_start, inflater, buffer = (
                source.tell() - len(data),
                zlib.decompressobj(zlib.MAX_WBITS | 16),
                b"",
            )
            while not inflater.eof:
                if not (data := data or source.read(READ_BYTES)):
                    raise zlib.error("the file ends within a member")
                buffer += inflater.decompress(data, BATCH_BYTES)
                data = (
                    inflater.unused_data if inflater.eof else inflater.unconsumed_tail
                )
                # Buffer a member's tail until its checksum is verified, so a corrupt record never appears complete.
                if chunk := buffer if inflater.eof else buffer[:-READ_BYTES]:
                    buffer = buffer[len(chunk) :]
                    yield chunk

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if size := self._chunk.readinto(buffer):
            return size
        self._chunk = io.BytesIO(next(self._chunks, b""))
        return self._chunk.readinto(buffer)


def _find_next_member(source: pa.NativeFile, offset: int) -> int:
    """Return the position of the first gzip member at or after ``offset`` that starts a record, or the file size."""
    while len(data := source.read_at(READ_BYTES, offset)) >= len(GZIP_MAGIC):
        with suppress(zlib.error):
            if (
                zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(
                    data, len(RECORD_MAGIC)
                )
                == RECORD_MAGIC
            ):
                return offset
        offset += (
            magic_index
            if (magic_index := data.find(GZIP_MAGIC, 1)) > 0
            else len(data) - len(GZIP_MAGIC) + 1
        )
    return source.size()


def _parse_members(source: pa.NativeFile) -> Iterator[Record]:
    offset = 0
    while True:
        reader = _GzipMemberReader(source, offset)
        try:
            yield from _parse_records(io.BufferedReader(reader, READ_BYTES))
            return
        except zlib.error as error:
            offset = _find_next_member(source, reader.member_start + 1)
            yield None, None, f"damaged compression in bytes {reader.member_start} to {offset}: {error}"


def _read_file(path: str) -> Iterator[pa.RecordBatch]:
    field_types = [pa.string(), pa.int64(), ARROW_HEADERS, pa.binary(), pa.string()]
    record_type = pa.struct(
        zip(["file", "record_no", "headers", "block", "error"], field_types)
    )
    fs, fs_path = get_arrow_fs_and_path(path)
    with fs.open_input_file(fs_path) as source:
        magic, rows, buffered_bytes = source.read(len(RECORD_MAGIC)), [], 0
        source.seek(0)
        is_gzipped = magic.startswith(GZIP_MAGIC) or (
            fs_path.endswith(".gz") and magic != RECORD_MAGIC
        )
        records = (
            _parse_members(source)
            if is_gzipped
            else _parse_records(io.BufferedReader(source, READ_BYTES))
        )
        for record_no, (headers, block, error) in enumerate(records):
            rows.append((path, record_no, headers, block, error))
            buffered_bytes += len(block or b"") + 1024
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))


def read_warc(
    spark: SparkSession, path: str, pattern: str = "*.{warc,wat,wet}{,.gz}"
) -> DataFrame:
    """Read plain or gzipped WARC files as rows of ``file``, ``record_no``, ``headers``, ``block`` and ``error``.

    Corrupt data does not fail the job: it produces a row with an ``error`` and whatever could be read. Reading
    resumes at the next record or, in a gzipped file, at the next member that starts with a record.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            records
            for batch in batches
            for file in batch["path"].to_pylist()
            for records in _read_file(file)
        )

    files_df = list_files(spark, path, pattern)
    n_files, n_bytes = files_df.agg(count("*"), F.sum("length")).first()
    n_tasks = max(
        1, min(n_files, max(get_parallelism(spark), (n_bytes or 0) // SPLIT_BYTES))
    )
    schema = f"file string, record_no bigint, headers {HEADERS_TYPE}, block binary, error string"
    return files_df.repartitionByRange(n_tasks, "path").mapInArrow(read_files, schema)


def write_warc(records: DataFrame, path: str, extension: str = "warc") -> None:
    """Write records to a new directory, with one file per non-empty partition and one gzip member per record.

    ``Content-Length`` is computed from the block, treating null as empty. Each file is written under a temporary
    name and renamed once complete.
    """
    OwnedDirectory(records.sparkSession, path)
    output_path = qualify_path(records.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task_context, (fs, output_dir) = TaskContext.get(), get_arrow_fs_and_path(
            output_path
        )
        file_name = f"part-{task_context.partitionId():06d}.{extension}.gz"
        temp_path = f"{output_dir}/_{file_name}.{task_context.taskAttemptId()}.draft"
        with fs.open_output_stream(temp_path, compression=None) as sink:
            for record in (
                record
                for batch in chain([first_batch], batches)
                for record in batch["record"]
            ):
                sink.write(gzip.compress(record.as_py(), compresslevel=4, mtime=0))
        fs.move(temp_path, f"{output_dir}/{file_name}")
        yield pa.record_batch({"name": [file_name]})

    block = coalesce("block", lit(b""))
    other_headers = F.filter(
        "headers", lambda field: lower(field["name"]) != "content-length"
    )
    lines = transform(
        other_headers, lambda field: concat(field["name"], lit(": "), field["value"])
    )
    header = concat_ws(
        "\r\n",
        lit(VERSION),
        lines,
        format_string("Content-Length: %d\r\n\r\n", F.length(block)),
    )
    serialized = records.select(
        concat(header.cast("binary"), block, lit(b"\r\n\r\n")).alias("record")
    )
    serialized.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
