"""Reader for GRIB2 forecast files (WMO Manual on Codes, FM 92).

A file is a sequence of messages with no index, so it is read in two stages. :func:`index_grib` scans byte ranges of
each file in parallel, reading only the small header sections and decoding them with column expressions. The caller
may filter the index by variable, level or step. :func:`decode_grib` then distributes the remaining fields across all
tasks, regardless of source file, and each task reads only the bytes of its own fields.

Supports regular latitude-longitude grids in row-major order with simple, complex or IEEE packing. Unsupported,
truncated or malformed messages are listed in the index with a ``problem`` and are not decoded.
Packed values that are inconsistent with their header fail the job.
"""

from collections.abc import Collection, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tallymill.execution import (
    MIN_SPLIT_BYTES,
    SPLIT_BYTES,
    ScratchTable,
    repartition_by_keys,
)
from tallymill.functions.numeric import finite_or_null
from tallymill.functions.text import look_up
from tallymill.sources.files import get_arrow_fs_and_path, list_all_files
from tallymill.sources.grib_packing import PACKINGS, unpack_values
from tallymill.sources.ranges import plan_byte_ranges

# WMO code table 4.2: "discipline.category.number" of common variables, mapped to their conventional short names.
SHORT_NAMES = {
    "0.0.0": "t",
    "0.1.0": "q",
    "0.1.1": "r",
    "0.1.8": "tp",
    "0.2.2": "u",
    "0.2.3": "v",
    "0.2.8": "w",
    "0.3.0": "pres",
    "0.3.1": "prmsl",
    "0.3.4": "z",
    "0.3.5": "gh",
}

# Variables whose short name includes their height above ground, in metres.
NAMED_HEIGHTS = ("2t", "2r", "10u", "10v")

# WMO code table 4.5: level types.
LEVEL_TYPES = {
    1: "surface",
    100: "isobaricInhPa",
    101: "meanSea",
    103: "heightAboveGround",
}

# WMO code table 4.4: hours per forecast time unit.
HOURS_PER_UNIT = {1: 1, 2: 24, 10: 3, 11: 6, 12: 12}

_HEADER_SECTIONS = {1: "identification", 3: "grid", 4: "product", 5: "packing"}
_RANGE_KEY = ["file", "start"]
_INDEX_SCHEMA = """file string, start bigint, stop bigint, offset bigint, n_bytes bigint, problem string, discipline int,
    identification binary, grid binary, product binary, packing binary,
    bitmap_at bigint, bitmap_bytes bigint, data_at bigint, data_bytes bigint"""
_START, _END = b"GRIB", b"7777"
_SEARCH_CHUNK_BYTES = 1 << 16
_INDEX_BATCH_ROWS = 10_000
_VALUES_PER_BATCH = 1_000_000


def _find_message(source: pa.NativeFile, offset: int, stop: int) -> int | None:
    """Return the offset of the next start marker before ``stop``, skipping padding or bulletins between messages."""
    chunk_size = 1
    while offset < stop:
        if (
            match_pos := source.read_at(
                min(chunk_size, stop - offset) + len(_START) - 1, offset
            ).find(_START)
        ) >= 0:
            return offset + match_pos
        offset = offset + chunk_size
        chunk_size = _SEARCH_CHUNK_BYTES
    return None


def _parse_message_fields(
    source: pa.NativeFile, offset: int, file_size: int
) -> tuple[list[dict[str, Any]], int]:
    """Return a message's fields and end offset. A section applies to all later fields until it is redefined."""
    indicator = source.read_at(16, offset)
    end = offset + int.from_bytes(indicator[8:])
    if indicator[7:8] != b"\x02":
        raise ValueError("not edition 2")
    if not offset + 20 <= end <= file_size or source.read_at(4, end - 4) != _END:
        raise ValueError("cut short")
    fields = []
    current = {"discipline": indicator[6], "n_bytes": end - offset}
    last_bitmap = {}
    pos = offset + 16
    while pos < end - len(_END):
        header = source.read_at(6, pos).ljust(6)
        length = int.from_bytes(header[:4])
        section_number = header[4]
        if not 5 <= length <= end - len(_END) - pos:
            return [{"n_bytes": end - offset, "problem": "damaged section"}], end
        if section_number in _HEADER_SECTIONS:
            current[_HEADER_SECTIONS[section_number]] = source.read_at(length, pos)
        elif section_number == 6:
            last_bitmap = (
                {"bitmap_at": pos + 6, "bitmap_bytes": length - 6}
                if header[5] == 0
                else last_bitmap
            )
            current |= (
                {"bitmap_at": None, "bitmap_bytes": None}
                if header[5] == 255
                else last_bitmap
            )
            current["problem"] = (
                None if header[5] in (0, 254, 255) else "unsupported bitmap"
            )
        elif section_number == 7:
            fields.append(current | {"data_at": pos + 5, "data_bytes": length - 5})
        pos += length
    return fields or [current | {"problem": "no data section"}], end


def _iter_fields_in_range(
    file: str, start: int, stop: int | None, entry: int
) -> Iterator[dict[str, Any]]:
    """Yield the fields of the messages that start in a byte range, scanning from offset ``entry``."""
    fs, fs_path = get_arrow_fs_and_path(file)
    with fs.open_input_file(fs_path) as source:
        end, file_size = entry, source.size()
        while (offset := _find_message(source, end, stop or file_size)) is not None:
            try:
                fields, end = _parse_message_fields(source, offset, file_size)
            except ValueError as error:
                fields, end = [{"problem": str(error)}], offset + len(_START)
            yield from (
                field | {"file": file, "start": start, "stop": stop, "offset": offset}
                for field in fields
            )


def _scan_ranges(ranges: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(_INDEX_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = (
            field
            for batch in batches
            for row in batch.to_pylist()
            for field in _iter_fields_in_range(**row)
        )
        for chunk in batched(fields, _INDEX_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), schema=arrow_schema)

    return ranges.mapInArrow(index_batches, schema)


def _reconcile_range_boundaries(candidates: DataFrame) -> DataFrame:
    """Reconcile independently scanned byte ranges so that the result matches a sequential scan of each file.

    A range's true entry offset is where the preceding messages end; markers before it are false positives inside those
    messages. Later matches are valid unless a false positive spans the entry offset, which forces a rescan from there.
    """
    scanned = ScratchTable(candidates)
    window = Window.partitionBy("file").orderBy("start")
    while True:
        end_offsets = scanned.rows.groupBy(*_RANGE_KEY).agg(
            expr("max(offset + n_bytes) AS reach")
        )
        entry = greatest(
            "start",
            F.max("reach").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        with_entry = scanned.rows.join(
            end_offsets.select(*_RANGE_KEY, entry.alias("entry")), _RANGE_KEY
        )
        misaligned = with_entry.where("offset < entry AND entry < offset + n_bytes")
        if misaligned.isEmpty():
            return with_entry.where("offset >= entry")
        # Only the first misaligned range in each file is guaranteed to have the correct entry offset.
        to_rescan = (
            misaligned.groupBy("file")
            .agg(expr("min(struct(start, stop, entry)) AS part"))
            .select("file", "part.*")
        )
        scanned, previous = (
            ScratchTable(
                scanned.rows.join(to_rescan, _RANGE_KEY, "left_anti").unionByName(
                    _scan_ranges(to_rescan)
                )
            ),
            scanned,
        )
        previous.release()


def _unsigned_int_sql(section: str, first_octet: int | str, n_octets: int = 1) -> str:
    """Build SQL to decode a big-endian unsigned integer. Octet positions are 1-based, as in the standard."""
    return f"bigint(conv(hex(substring({section}, {first_octet}, {n_octets})), 16, 10))"


def _signed_int_sql(section: str, first_octet: int, n_octets: int = 1) -> str:
    """Build SQL to decode a sign-magnitude integer."""
    unsigned = _unsigned_int_sql(section, first_octet, n_octets)
    sign_bit = 1 << (8 * n_octets - 1)
    return f"if({unsigned} >= {sign_bit}, {sign_bit} - {unsigned}, {unsigned})"


def _decode_headers(
    sections: DataFrame, short_names: Collection[str] | None
) -> DataFrame:
    # Product templates 1 and 11 add an ensemble member; 8 and 11 add a time range, whose end is the forecast step.
    time_range_octet = "if(template = 8, 49, 52)"
    scaled_height = f"{_signed_int_sql('product', 25, 4)} / pow(10, {_signed_int_sql('product', 24)})"
    raw_headers = sections.withColumn(
        "template", expr(_unsigned_int_sql("product", 8, 2))
    ).selectExpr(
        "*",
        f"concat_ws('.', discipline, {_unsigned_int_sql('product', 10)}, {_unsigned_int_sql('product', 11)}) AS variable",
        f"int({_unsigned_int_sql('product', 23)}) AS surface",
        f"if({_unsigned_int_sql('product', 24)} = 255 OR surface IN (1, 101), 0, {scaled_height}) AS height",
        f"int({_unsigned_int_sql('product', 18)}) AS lead_unit",
        f"{_signed_int_sql('product', 19, 4)} AS lead",
        f"if(template IN (8, 11), int({_unsigned_int_sql('product', time_range_octet)}), 1) AS range_unit",
        f"if(template IN (8, 11), {_unsigned_int_sql('product', f'{time_range_octet} + 1', 4)}, 0) AS range",
        f"{_unsigned_int_sql('grid', 72)} AS scanning",
    )
    time_parts_sql = ", ".join(
        f"int({_unsigned_int_sql('identification', octet)})" for octet in range(15, 20)
    )
    step = look_up("lead_unit", HOURS_PER_UNIT) * col("lead") + look_up(
        "range_unit", HOURS_PER_UNIT
    ) * col("range")
    decoded_headers = raw_headers.withColumns(
        {
            "run_time": expr(
                f"try_make_timestamp_ntz(int({_unsigned_int_sql('identification', 13, 2)}), {time_parts_sql})"
            ),
            "step_h": step.try_cast("int"),
            "name": coalesce(look_up("variable", SHORT_NAMES), "variable"),
            "level_type": coalesce(
                look_up("surface", LEVEL_TYPES), expr("string(surface)")
            ),
            "level": expr(
                "try_cast(rint(if(surface = 100, height / 100, height)) AS int)"
            ),
        }
    )
    name_with_height = expr(
        f"if(surface = 103 AND concat(level, name) IN {NAMED_HEIGHTS}, concat(level, name), NULL)"
    )
    name_candidates = [
        name if short_names is None else when(name.isin(list(short_names)), name)
        for name in (name_with_height, col("name"))
    ]
    problem_sql = f"""CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN ({_unsigned_int_sql("grid", 13, 2)} = 0 AND (scanning & 63) = 0) IS NOT TRUE THEN 'unsupported grid'
        WHEN (template IN (0, 1, 8, 11)) IS NOT TRUE THEN 'unsupported product'
        WHEN ({_unsigned_int_sql("packing", 10, 2)} IN {PACKINGS}) IS NOT TRUE THEN 'unsupported packing'
        WHEN run_time IS NULL OR step_h IS NULL THEN 'unsupported time'
        WHEN short_name IS NULL THEN 'unnamed variable' END"""
    return decoded_headers.withColumn(
        "short_name", coalesce(*name_candidates)
    ).selectExpr(
        "file",
        "offset",
        "n_bytes",
        f"{problem_sql} AS problem",
        "run_time",
        "step_h",
        f"if(template IN (1, 11), int({_unsigned_int_sql('product', 36)}), NULL) AS member_no",
        "short_name",
        "level_type",
        "level",
        f"{_unsigned_int_sql('grid', 35, 4)} AS n_lat",
        f"{_unsigned_int_sql('grid', 31, 4)} AS n_lon",
        f"{_signed_int_sql('grid', 47, 4)} AS lat0_micro",
        f"{_signed_int_sql('grid', 51, 4)} AS lon0_micro",
        f"{_unsigned_int_sql('grid', 68, 4)} * if((scanning & 64) = 0, -1, 1) AS lat_step_micro",
        f"{_unsigned_int_sql('grid', 64, 4)} * if((scanning & 128) = 0, 1, -1) AS lon_step_micro",
        f"int({_unsigned_int_sql('packing', 10, 2)}) AS packing",
        "struct(packing, bitmap_at, bitmap_bytes, data_at, data_bytes) AS storage",
    )


def index_grib(
    spark: SparkSession,
    path: str,
    short_names: Collection[str] | None = None,
    range_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Index the GRIB2 files under ``path``, with one row per field giving its metadata, location and any ``problem``.

    ``n_bytes`` is the message length, or null if the start marker does not begin a valid message. Variables without a
    short name use their code. If ``short_names`` is given, variables that match none of them get a ``problem``.
    """
    ranges = plan_byte_ranges(spark, path, MIN_SPLIT_BYTES, range_bytes)
    scanned = _scan_ranges(ranges.rows.withColumn("entry", col("start")))
    return _decode_headers(
        _reconcile_range_boundaries(scanned) if ranges.cuts_a_file else scanned,
        short_names,
    )


def audit_files(index: DataFrame, path: str) -> DataFrame:
    """Count bytes, messages, unreadable messages and bytes outside any message for each ``file`` under ``path``."""
    framed = index.where("n_bytes IS NOT NULL")
    messages = framed.groupBy("file", "offset", "n_bytes").agg(
        F.max("problem").alias("bad")
    )
    message_stats = messages.groupBy(col("file").alias("path")).agg(
        count("*").alias("n_messages"),
        count("bad").alias("n_unreadable"),
        F.sum("n_bytes").alias("framed"),
    )
    file_stats = (
        list_all_files(index.sparkSession, path)
        .join(message_stats, "path", "left")
        .fillna(0)
    )
    metric_exprs = (
        "length AS n_bytes",
        "n_messages",
        "n_unreadable",
        "length - framed AS n_stray_bytes",
    )
    return file_stats.selectExpr("path AS file", *metric_exprs)


def _decode_field_values(fields: pa.RecordBatch) -> Iterator[Any]:
    for path, file_fields in groupby(
        fields.select(["file", "n_lat", "n_lon", "storage"]).to_pylist(),
        itemgetter("file"),
    ):
        fs, fs_path = get_arrow_fs_and_path(path)
        with fs.open_input_file(fs_path) as source:
            for field in file_fields:
                storage = field["storage"]
                bitmap = (
                    source.read_at(storage["bitmap_bytes"], storage["bitmap_at"])
                    if storage["bitmap_at"]
                    else None
                )
                data = source.read_at(storage["data_bytes"], storage["data_at"])
                yield unpack_values(
                    storage["packing"], bitmap, data, field["n_lat"] * field["n_lon"]
                )


def decode_grib(index: DataFrame) -> DataFrame:
    """Decode indexed fields to one row per grid point, with ``member_no`` and the message's ``file`` and ``offset``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_grid_points = (
                batch["n_lat"].to_numpy() * batch["n_lon"].to_numpy()
            ).max(initial=1)
            fields_per_batch = _VALUES_PER_BATCH // max_grid_points + 1
            for start in range(0, len(batch), fields_per_batch):
                fields = batch.slice(start, fields_per_batch)
                yield fields.append_column(
                    "vals",
                    pa.array(
                        list(_decode_field_values(fields)), pa.list_(pa.float64())
                    ),
                )

    valid_fields = repartition_by_keys(index.where("problem IS NULL"), "file", "offset")
    schema = StructType(
        [*index.schema.toNullable(), StructField("vals", ArrayType(DoubleType()))]
    )
    decoded = valid_fields.sortWithinPartitions("file", "offset").mapInArrow(
        decode_batches, schema
    )
    return decoded.select("*", posexplode("vals").alias("node", "value")).select(
        "run_time",
        "step_h",
        "member_no",
        "short_name",
        "level_type",
        "level",
        expr("(lat0_micro + (node div n_lon) * lat_step_micro) / 1000000 AS lat"),
        expr(
            "pmod(lon0_micro + (node % n_lon) * lon_step_micro, 360000000) / 1000000 AS lon"
        ),
        finite_or_null("value").alias("value"),
        "file",
        "offset",
    )
