"""Parallel reader for CSV files with an unknown schema and multiline quoted fields.

Spark reads a multiline CSV file in a single task, because a line break ends a record only outside quotes. However,
a run of consecutive quotes has only three possible effects on the quote state. An even-length run leaves it unchanged.
An odd-length run at the start of a field toggles it. Any other odd-length run resets it to unquoted, whether it closes
a field or is a stray quote, as in ``5" disk``. The state is therefore a prefix sum that restarts at each reset.

The first pass computes statistics for each byte range under both initial states, unquoted and quoted. A window over
these small statistics resolves the actual state, giving each range the byte span of the records that end in it and
its first record number. The second pass parses the spans in parallel without shuffling any records.
"""

import codecs
import io
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.execution import SPLIT_BYTES, materialize
from tallymill.sources.files import get_arrow_fs_and_path
from tallymill.sources.ranges import plan_byte_ranges

MIN_RANGE_BYTES = 64 << 10
READ_BYTES = 2 << 20
MAX_RECORD_BYTES = 1 << 30

QUOTE, COMMA, CR, LF = b'",\r\n'

# Each bigint array has one value per initial quote state: index 0 for unquoted, index 1 for quoted.
_RANGE_STATS_SCHEMA = """file string, start bigint, is_last boolean, header array<string>,
    n_ends array<bigint>, n_blank array<bigint>, last_end array<bigint>, ends_inside array<bigint>"""


def _iter_line_chunks(
    file: str, start: int, stop: int | None
) -> Iterator[tuple[bytes, int]]:
    """Yield ``(chunk, end_offset)`` for the lines that start in a byte range. Every chunk ends with a line feed."""
    (fs, fs_path), offset, end = (
        get_arrow_fs_and_path(file),
        max(start - 1, 0),
        math.inf if stop is None else stop,
    )
    with (
        fs.open_input_file(fs_path) if start else fs.open_input_stream(fs_path)
    ) as source:
        reader = io.BufferedReader(source, MIN_RANGE_BYTES)
        if start:
            reader.seek(offset)
            offset += len(reader.readline(-1 if stop is None else stop - offset))
        while offset < end and (data := reader.read(min(READ_BYTES, end - offset))):
            if data[-1] != LF:
                if (
                    len(remainder := reader.readline(MAX_RECORD_BYTES))
                    == MAX_RECORD_BYTES
                ):
                    raise ValueError(
                        f"a line of {file} is longer than {MAX_RECORD_BYTES} bytes"
                    )
                data += remainder.removesuffix(b"\n") + b"\n"
            yield data if offset else data.removeprefix(codecs.BOM_UTF8), offset + len(
                data
            )
            offset += len(data)


def _is_delimiter(values: np.ndarray) -> np.ndarray:
    return (values == COMMA) | (values == LF)


def _is_blank(data: np.ndarray, line_ends: np.ndarray) -> np.ndarray:
    return data[line_ends - 1 - (data[line_ends - 1] == CR)] == LF


class _QuoteIndex:
    """Index of quote runs in complete lines. ``inside`` holds the quote state before each run and after the last."""

    def __init__(self, lines: bytes, initial_state: int = 0):
        self.data = data = np.frombuffer(lines, np.uint8)
        # The data ends with a line feed, so index -1 wraps around and acts as a line feed before the first byte.
        self._places = np.flatnonzero(data == QUOTE)
        run_indices = np.flatnonzero(data[self._places - 1] != QUOTE)
        self._starts, self._sizes = self._places[run_indices], np.diff(
            run_indices, append=len(self._places)
        )
        is_odd = self._sizes % 2 == 1
        begins_field = _is_delimiter(data[self._starts - 1])
        flips = np.cumsum(is_odd & begins_field)
        flips_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~begins_field, flips, -initial_state)
        )
        self.inside = np.append(initial_state, (flips - flips_at_reset) % 2)
        self._is_stray = (self.inside[:-1] == 0) & ~begins_field

    def outside(self, mask: np.ndarray) -> np.ndarray:
        """Return the positions of the bytes selected by ``mask`` that are outside quotes."""
        positions = np.flatnonzero(mask)
        return positions[self.inside[np.searchsorted(self._starts, positions)] == 0]

    def syntax(self) -> np.ndarray:
        """Return the positions of opening, closing and escape quotes, which are not part of a field's value."""
        n_literal = np.where(
            self._is_stray, self._sizes, (self._sizes - 1 + self.inside[:-1]) // 2
        )
        return self._places[
            self._places >= np.repeat(self._starts + n_literal, self._sizes)
        ]

    def misplaced(self) -> np.ndarray:
        """Return the positions of runs that violate RFC 4180: stray quotes and closing quotes in mid-field."""
        stops = self._starts + self._sizes
        ends_field = _is_delimiter(self.data[stops + (self.data[stops] == CR)])
        return self._starts[self._is_stray | ((self.inside[1:] == 0) & ~ends_field)]


def _iter_record_chunks(file: str, start: int, stop: int | None) -> Iterator[bytes]:
    """Yield chunks of complete records from a byte span that starts on a record boundary."""
    buffer, in_quotes = bytearray(), 0
    for lines, _ in _iter_line_chunks(file, start, stop):
        quotes = _QuoteIndex(lines, in_quotes)
        if boundary := quotes.outside(quotes.data == LF).max(initial=-1) + 1:
            yield bytes(buffer) + lines[:boundary]
            buffer.clear()
        buffer += lines[boundary:]
        in_quotes = quotes.inside[-1]
        if len(buffer) > MAX_RECORD_BYTES:
            break
    if buffer:
        raise ValueError(
            f"a quote is never closed in the record that starts {bytes(buffer[:60])}"
        )


def _parse_fields(
    records: bytes, width: int | None = None, strict: bool = False
) -> pa.Array:
    """Parse complete records into a flat array of unquoted fields. Blank lines are skipped if ``width`` exceeds 1."""
    data = (quotes := _QuoteIndex(records)).data
    if strict and len(misplaced := quotes.misplaced()):
        raise ValueError(
            f"a quote stands within a field at {records[max(misplaced[0] - 30, 0) : misplaced[0] + 30]}"
        )
    delimiters = quotes.outside(_is_delimiter(data))
    record_ends = delimiters[data[delimiters] == LF]
    dropped = np.concatenate(
        [delimiters, quotes.syntax(), record_ends[data[record_ends - 1] == CR] - 1]
    )
    if width and width > 1:
        delimiters = np.delete(
            delimiters,
            np.searchsorted(delimiters, record_ends[_is_blank(data, record_ends)]),
        )
    field_counts = np.diff(np.flatnonzero(data[delimiters] == LF), prepend=-1)
    if width and (field_counts != width).any():
        raise ValueError(
            f"a record has {field_counts[field_counts != width][0]} fields instead of {width}"
        )
    offsets = np.append(
        0, delimiters - np.searchsorted(np.sort(dropped), delimiters)
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(delimiters), pa.py_buffer(offsets), pa.py_buffer(np.delete(data, dropped))
    )


def _read_header(file: str) -> list[str] | None:
    if not (records := next(_iter_record_chunks(file, 0, None), b"")):
        return None
    quotes = _QuoteIndex(records)
    return _parse_fields(
        records[: quotes.outside(quotes.data == LF)[0] + 1]
    ).to_pylist()


def _compute_range_stats(file: str, start: int, stop: int | None) -> dict:
    n_ends, n_blank, last_end, in_quotes = stats = np.array(
        [[0, 0], [0, 0], [0, 0], [0, 1]]
    )
    for lines, end_offset in _iter_line_chunks(file, start, stop):
        # The two initial states converge at the first closing quote, so later chunks are indexed only once.
        for state, mask in [(state, in_quotes == state) for state in set(in_quotes)]:
            quotes = _QuoteIndex(lines, state)
            if len(record_ends := quotes.outside(quotes.data == LF)):
                n_ends[mask] += len(record_ends)
                n_blank[mask] += _is_blank(quotes.data, record_ends).sum()
                last_end[mask] = end_offset - len(lines) + record_ends[-1] + 1
            in_quotes[mask] = quotes.inside[-1]
    metadata = {
        "file": file,
        "start": start,
        "is_last": stop is None,
        "header": None if start else _read_header(file),
    }
    return metadata | dict(zip(("n_ends", "n_blank", "last_end", "ends_inside"), stats))


def _compute_record_spans(stats_df: DataFrame, width: int) -> DataFrame:
    """Return ``file``, ``start``, ``stop`` and ``first_no`` for each record-aligned span. The header is record 0."""
    preceding = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flips_df = stats_df.withColumn(
        "flips", coalesce(F.sum(expr("ends_inside[0]")).over(preceding), lit(0))
    )
    flips_at_reset = coalesce(
        F.max(expr("if(ends_inside[0] = ends_inside[1], flips, 0)")).over(preceding),
        lit(0),
    )
    state_df = flips_df.withColumn(
        "case", ((col("flips") - flips_at_reset) % 2).cast("int")
    )
    n_records = get("n_ends", "case") - get("n_blank", "case") * int(width > 1)
    spans_df = state_df.select(
        "file",
        F.max(get("last_end", "case")).over(preceding).alias("first"),
        when(~col("is_last"), get("last_end", "case")).alias("stop"),
        F.sum(n_records).over(preceding).alias("first_no"),
    )
    return (
        spans_df.where("stop IS DISTINCT FROM 0")
        .fillna(0, ["first", "first_no"])
        .withColumnRenamed("first", "start")
    )


def _deduplicate_column_names(
    header: list[str], reserved_name: str | None
) -> list[str]:
    """Deduplicate names as Spark does: empty names become ``_c<index>`` and duplicates get their index as a suffix."""
    counts = Counter(name.lower() for name in [*header, reserved_name or ""])
    return [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    ]


def read_csv_text(
    spark: SparkSession,
    path: str,
    record_no: str | None = None,
    range_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of files with identical headers, into string columns.

    Records may end in LF or CRLF, and quoted content is preserved exactly. ``record_no`` names an optional first
    column that numbers each file's records from 1. A record with the wrong number of fields raises an error. A
    misplaced quote within a field also raises if ``strict``; otherwise it is parsed as in Python's ``csv`` module.
    Compressed files are not splittable, so each is read by a single task.
    """
    ranges = plan_byte_ranges(spark, path, MIN_RANGE_BYTES, range_bytes)
    stats_schema = StructType.fromDDL(_RANGE_STATS_SCHEMA)
    arrow_schema = to_arrow_schema(stats_schema)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_compute_range_stats(**row) for row in batch.to_pylist()], arrow_schema
            )

    stats_df = materialize(ranges.rows.mapInArrow(compute_stats, stats_schema))
    headers = [
        header for (header,) in stats_df.select("header").dropna().distinct().take(2)
    ]
    if len(headers) != 1:
        raise ValueError(
            f"the files under {path} must have one header, and have {headers or 'none'}"
        )
    width = len(headers[0])
    temp_names = [f"c{i}" for i in range(len(headers[0]))]

    def parse_span(
        file: str, start: int, stop: int | None, first_no: int
    ) -> Iterator[pa.RecordBatch]:
        for records in _iter_record_chunks(file, start, stop):
            fields = _parse_fields(records, width, strict)
            columns = [
                fields.take(np.arange(i, len(fields), width)) for i in range(width)
            ]
            record_numbers = first_no + np.arange(len(columns[0]))
            yield pa.record_batch(
                [record_numbers, *columns], ["number", *temp_names]
            ).slice(0 if first_no else 1)
            first_no += len(record_numbers)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (span for batch in batches for span in batch.to_pylist()):
            try:
                yield from parse_span(**span)
            except ValueError as error:
                raise ValueError(
                    f"{span['file']}, from byte {span['start']} on: {error}"
                ) from None

    schema = ", ".join(["number bigint", *(f"{name} string" for name in temp_names)])
    records_df = (
        _compute_record_spans(stats_df, width)
        .repartition(ranges.n_tasks)
        .mapInArrow(parse_partition, schema)
    )
    column_names = _deduplicate_column_names(headers[0], record_no)
    return (
        records_df.toDF(record_no, *column_names)
        if record_no
        else records_df.drop("number").toDF(*column_names)
    )
