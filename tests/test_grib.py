"""Tests for the GRIB2 reader, using synthetic messages encoded field by field."""

import struct
from datetime import datetime
from itertools import batched

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.plans.weather.binary_files import (
    decode_forecast_files,
    index_forecast_files,
    report_forecast_runs,
)
from tallymill.sources.grib import decode_grib, index_grib
from tallymill.sources.grib_packing import unpack_values
from tallymill.sources.ranges import plan_byte_ranges
from tests.support import (
    NAN,
    assert_rows,
    read_metrics,
    latest_version_path,
    collect_rows,
)

RUN_TIME = datetime(2024, 3, 31, 2)
NUMBERS = [5, 9, 14, 14, 14, 14, 3, 0, 700, 701, 699]


def encode_octets(*fields):
    """Encode alternating value and size (in octets) arguments as big-endian sign-magnitude integers."""
    return b"".join(
        (abs(n) | (n < 0) << (8 * size - 1)).to_bytes(size)
        for n, size in batched(fields, 2)
    )


def pack_bits(numbers, widths):
    bits = "".join(
        format(number, f"0{width}b") for number, width in zip(numbers, widths) if width
    )
    return bytes(
        int(bits[offset : offset + 8].ljust(8, "0"), 2)
        for offset in range(0, len(bits), 8)
    )


def make_section(number, body):
    return encode_octets(len(body) + 5, 4, number, 1) + body


def make_packing_section(
    n_values, template, bit_width, origin=0.0, binary_scale=0, decimal_scale=0, rest=b""
):
    scaling = struct.pack(">f", origin) + encode_octets(
        binary_scale, 2, decimal_scale, 2, bit_width, 1, 0, 1
    )
    return make_section(5, encode_octets(n_values, 4, template, 2) + scaling + rest)


def encode_complex_packing(numbers, order):
    """Pack values in groups of two after spatial differencing of the given ``order``. None marks a missing value."""
    non_null = [number for number in numbers if number is not None]
    differences = np.diff(np.array(non_null), order).tolist()
    min_difference = min(differences) if order else 0
    residuals = iter(
        [0] * order + [difference - min_difference for difference in differences]
    )
    groups = list(
        batched([None if number is None else next(residuals) for number in numbers], 2)
    )
    group_refs = [
        min((n for n in group if n is not None), default=2**12 - 1) for group in groups
    ]
    widths = [
        0 if len(set(g)) == 1 else (max(n or 0 for n in g) - ref + 1).bit_length()
        for g, ref in zip(groups, group_refs)
    ]
    encoded = [
        (2**w - 1 if n is None else n - ref, w)
        for group, ref, w in zip(groups, group_refs, widths)
        for n in group
    ]
    lengths = [1] * len(groups)
    tables = b"".join(
        pack_bits(table, [bits] * len(groups))
        for table, bits in ((group_refs, 12), (widths, 5), (lengths, 1))
    )
    rest = encode_octets(
        1,
        1,
        None in numbers,
        1,
        0,
        4,
        0,
        4,
        len(groups),
        4,
        0,
        1,
        5,
        1,
        0,
        4,
        2,
        1,
        len(groups[-1]),
        4,
        1,
        1,
    )
    descriptors = (
        b"".join(
            encode_octets(number, 2) for number in [*non_null[:order], min_difference]
        )
        if order
        else b""
    )
    header = make_packing_section(
        len(numbers),
        3 if order else 2,
        12,
        rest=rest + (encode_octets(order, 1, 2, 1) if order else b""),
    )
    return header, descriptors + tables + pack_bits(*zip(*encoded))


def make_grid_section(lat, lon, scanning=0, template=0):
    """Build a grid definition section with two rows of three nodes at 0.5 degree spacing."""
    shape = encode_octets(
        0, 1, 6, 4, 0, 1, 0, 1, template, 2, 6, 1, 0, 15, 3, 4, 2, 4, 0, 4, 0, 4
    )
    return make_section(
        3,
        shape
        + encode_octets(
            int(lat * 1e6),
            4,
            int(lon * 1e6),
            4,
            48,
            1,
            0,
            8,
            500_000,
            4,
            500_000,
            4,
            scanning,
            1,
        ),
    )


def make_product_section(
    category, number, lead, surface_type, level, template=0, rest=b"", lead_unit=1
):
    product = encode_octets(
        0, 2, template, 2, category, 1, number, 1, 2, 1, 0, 5, lead_unit, 1, lead, 4
    )
    return make_section(
        4, product + encode_octets(surface_type, 1, 0, 1, level, 4, 255, 1, 0, 5) + rest
    )


def values(numbers, bitmap=b"\xff"):
    return (
        make_packing_section(len(numbers), 0, 7)
        + make_section(6, bitmap)
        + make_section(7, pack_bits(numbers, [7] * len(numbers)))
    )


def make_message(*sections):
    identification = make_section(
        1, encode_octets(7, 2, 0, 2, 2, 1, 1, 1, 1, 1, 2024, 2, 3, 1, 31, 1, 2, 1, 0, 4)
    )
    body = identification + b"".join(sections) + b"7777"
    return b"GRIB" + encode_octets(0, 2, 0, 1, 2, 1, len(body) + 16, 8) + body


@pytest.mark.parametrize("bits", [10, 16, 31])
def test_simple_packing_with_scale_factors_and_bitmap(bits):
    header = make_packing_section(
        len(NUMBERS), 0, bits, origin=-12.5, binary_scale=-2, decimal_scale=1
    )
    actual = unpack_values(
        header,
        pack_bits([0] + [1] * 11 + [0], [1] * 13),
        pack_bits(NUMBERS, [bits] * 11),
        13,
    )
    np.testing.assert_allclose(
        actual, [NAN, *((-12.5 + number / 4) / 10 for number in NUMBERS), NAN]
    )


def test_constant_and_float_fields():
    assert unpack_values(
        make_packing_section(3, 0, 0, origin=7.0, decimal_scale=-1), None, b"", 3
    ).tolist() == [70, 70, 70]
    floats = unpack_values(
        make_section(5, encode_octets(2, 4, 4, 2, 1, 1)),
        None,
        struct.pack(">2f", 1.5, -2),
        2,
    )
    assert floats.tolist() == [1.5, -2]


@pytest.mark.parametrize("order", [0, 1, 2])
@pytest.mark.parametrize(
    "numbers", [NUMBERS, [None, *NUMBERS[:3], None, None, *NUMBERS[3:], None]]
)
def test_complex_packing(numbers, order):
    header, data = encode_complex_packing(numbers, order)
    np.testing.assert_array_equal(
        unpack_values(header, None, data, len(numbers)), np.array(numbers, float)
    )


def test_unpack_values_rejects_truncated_data():
    with pytest.raises(ValueError, match="shorter"):
        unpack_values(make_packing_section(9, 0, 8), None, b"\x00", 9)


def test_decodes_headers_grids_and_repeated_sections(spark, tmp_path):
    accumulation_6h = encode_octets(
        0, 7, 1, 1, 0, 4, 1, 1, 2, 1, 1, 1, 6, 4, 255, 1, 0, 4
    )
    wind_sections = [
        make_product_section(2, 2, 1, 103, 10, lead_unit=2),
        values([1, 2], b"\x00\x84"),
    ]
    wind_sections += [make_product_section(2, 3, 24, 103, 10), values([3, 4], b"\xfe")]
    (tmp_path / "a.grb2").write_bytes(
        b"bulletin header\r\n"
        + make_message(
            make_grid_section(0, -0.5),
            make_product_section(3, 5, 12, 100, 50_000),
            values([1, 2, 3, 4, 5, 6]),
        )
        + make_message(make_grid_section(-10, 10, scanning=64 + 128), *wind_sections)
        + make_message(
            make_grid_section(50, 5),
            make_product_section(1, 8, 18, 1, 0, template=8, rest=accumulation_6h),
            values([9], b"\x00\x80"),
        )
        + make_message(
            make_grid_section(50, 5),
            make_product_section(
                19, 3, 0, 7, 0, template=1, rest=encode_octets(3, 1, 17, 1, 30, 1)
            ),
            values([8], b"\x00\x80"),
        )
    )
    decoded_df = decode_grib(index_grib(spark, str(tmp_path))).drop("file", "offset")
    nodes = [(lat, lon) for lat in (0.0, -0.5) for lon in (359.5, 0.0, 0.5)]
    expected = [
        (RUN_TIME, 12, None, "gh", "isobaricInhPa", 500, *node, float(n))
        for n, node in enumerate(nodes, start=1)
    ]
    for short_name, first_value in (("10u", 1.0), ("10v", 3.0)):
        field = RUN_TIME, 24, None, short_name, "heightAboveGround", 10
        expected += [
            (*field, -10.0, 10.0, first_value),
            (*field, -9.5, 9.0, first_value + 1),
        ]
    expected += [
        (RUN_TIME, 24, None, "tp", "surface", 0, 50.0, 5.0, 9.0),
        (RUN_TIME, 0, 17, "0.19.3", "7", 0, 50.0, 5.0, 8.0),
    ]
    assert decoded_df.count() == 30
    assert_rows(decoded_df.filter("value IS NOT NULL"), expected)


def test_reports_invalid_messages_and_decodes_valid_ones(spark, tmp_path):
    def make_2t_message(value, **grid_options):
        return make_message(
            make_grid_section(40, 0, **grid_options),
            make_product_section(0, 0, 6, 103, 2),
            values([value] * 6),
        )

    (input_dir := tmp_path / "in").mkdir()
    # Synthetic invalid messages: truncated, wrong edition, unsupported grid template and missing grid section.
    invalid = [
        make_2t_message(1)[:60],
        b"GRIB\x00\x00\x10\x01",
        make_2t_message(1, template=30),
        make_message(values([1])),
    ]
    (input_dir / "a.grb2").write_bytes(
        b"".join([*invalid, make_2t_message(2), make_2t_message(3), b"GRIB"])
    )
    (input_dir / "b.grb2").write_bytes(
        make_message(
            make_grid_section(40, 0),
            make_product_section(3, 1, 6, 101, 0),
            values([9] * 6),
        )
    )
    with pytest.warns(RuntimeWarning, match="'unsupported grid': 2"):
        decoded_df = decode_forecast_files(
            spark, str(input_dir), ["2t"], output=f"{tmp_path}/out"
        )
    assert [(row.short_name, row.value) for row in decoded_df.collect()] == [
        ("2t", 3.0)
    ] * 6
    problems = [
        row.problem
        for row in spark.read.parquet(
            str(latest_version_path(tmp_path / "out") / "index")
        )
        .sort("offset")
        .collect()
    ]
    assert list(filter(None, problems)) == [
        "cut short",
        "not edition 2",
        "unsupported grid",
        "unsupported grid",
        "not edition 2",
    ]


def make_isobaric_message(category, number, step, hpa, *data, member=None):
    ensemble = (
        {}
        if member is None
        else {"template": 1, "rest": encode_octets(3, 1, member, 1, 30, 1)}
    )
    return make_message(
        make_grid_section(40, 0),
        make_product_section(category, number, step, 100, 100 * hpa, **ensemble),
        values(*data),
    )


@pytest.mark.parametrize("range_bytes", [3, 100, 450])
def test_byte_range_index_matches_single_pass_index(spark, tmp_path, range_bytes):
    def wrap_in_message(payload):
        return make_message(
            make_grid_section(40, 0),
            make_product_section(0, 0, 6, 103, 2),
            make_packing_section(6, 50_000, 7),
            make_section(7, b" " * 450 + payload),
        )

    # Synthetic false positives: a message nested in another, and a start marker whose length overruns into the next.
    messages = [make_isobaric_message(0, 0, step, 500, [1] * 6) for step in range(8)]
    false_header = b"GRIB" + encode_octets(2, 4, 20 + len(messages[2] + messages[3]), 8)
    wrappers = [wrap_in_message(messages[1] + b"GRIB"), wrap_in_message(false_header)]
    parts = [
        b"xGRI",
        messages[0],
        *wrappers,
        *messages[2:6],
        messages[6][:70],
        messages[7],
    ]
    (tmp_path / "a.grb2").write_bytes(b"".join(parts * 2))
    single_pass_index = collect_rows(index_grib(spark, str(tmp_path)))
    assert sorted(row[5] for row in single_pass_index if row[3] is None) == sorted(
        [0, 2, 3, 4, 5, 7] * 2
    )
    assert_rows(
        index_grib(spark, str(tmp_path), range_bytes=range_bytes), single_pass_index
    )


def test_single_file_byte_ranges_are_distributed_across_all_cores(spark, tmp_path):
    (tmp_path / "a.grb2").write_bytes(bytes(100_000))
    ranges = collect_rows(
        plan_byte_ranges(spark, str(tmp_path), 100).rows.select(
            "start", "stop", spark_partition_id()
        )
    )
    starts, stops, partition_ids = zip(*sorted(ranges))
    assert (*starts, None) == (0, *stops) and len(
        set(partition_ids)
    ) == spark.sparkContext.defaultParallelism


def test_decode_separates_ensemble_members_and_filters_levels(spark, tmp_path):
    messages_500 = [
        make_isobaric_message(0, 0, 6, 500, [member or 9] * 6, member=member)
        for member in (None, 1, 2)
    ]
    (tmp_path / "a.grb2").write_bytes(
        b"".join([*messages_500, make_isobaric_message(0, 0, 6, 850, [5] * 6)])
    )
    decoded_df = decode_forecast_files(
        spark, str(tmp_path), level_types=["isobaricInhPa"], levels=[500]
    )
    assert_rows(
        decoded_df.select("member_no", "value"), [(None, 9.0), (1, 1.0), (2, 2.0)] * 6
    )


@pytest.mark.filterwarnings("ignore:not everything")
def test_index_and_audit_account_for_every_byte(spark, tmp_path):
    wind = make_message(
        make_grid_section(40, 0),
        make_product_section(2, 2, 6, 103, 10),
        values([1] * 6),
    )
    unsupported = make_message(
        make_grid_section(40, 0),
        make_product_section(0, 0, 6, 103, 2),
        make_packing_section(6, 50_000, 7),
        make_section(7, b"GRIB7777"),
    )
    unknown_param = make_isobaric_message(2, 8, 0, 700, [1] * 6, member=4)
    contents = {
        "a b%.grb2": b"ab" + wind + unsupported + unknown_param + wind[:50],
        "empty": b"",
        "page": b"<html>404",
    }
    (input_dir := tmp_path / "in").mkdir()
    for name, content in contents.items():
        (input_dir / name).write_bytes(content)
    expected = [
        (2, len(wind), RUN_TIME, 6, None, "u", "heightAboveGround", 10, 2, 3, 0, True),
        (
            2 + len(wind),
            len(unsupported),
            RUN_TIME,
            6,
            None,
            "2t",
            "heightAboveGround",
            2,
            2,
            3,
            50_000,
            False,
        ),
        (
            2 + len(wind + unsupported),
            len(unknown_param),
            RUN_TIME,
            0,
            4,
            None,
            "isobaricInhPa",
            700,
            2,
            3,
            0,
            False,
        ),
    ]
    assert_rows(
        index_forecast_files(spark, str(input_dir), output=f"{tmp_path}/out").drop(
            "file"
        ),
        expected,
    )
    audit_df = spark.read.parquet(
        str(latest_version_path(tmp_path / "out") / "files")
    ).drop("file")
    assert_rows(
        audit_df, [(len(contents["a b%.grb2"]), 3, 2, 52), (0, 0, 0, 0), (9, 0, 0, 9)]
    )
    assert (
        read_metrics(tmp_path / "out").items()
        > {"n_files": 3, "n_unreadable": 2, "n_stray_bytes": 61}.items()
    )


def test_run_report_uses_latest_message_even_when_values_are_missing(spark, tmp_path):
    first_two_bitmap = b"\x00\xc0"
    empty_bitmap = b"\x00\x00"
    earlier = [make_isobaric_message(0, 0, step, 500, [99] * 6) for step in (0, 18)] + [
        make_isobaric_message(3, 5, 12, 850, [10] * 6)
    ]
    later = [
        make_isobaric_message(0, 0, 0, 500, [1] * 6),
        make_isobaric_message(0, 0, 0, 500, [10, 20], first_two_bitmap),
        make_isobaric_message(0, 0, 18, 500, [], empty_bitmap),
        make_isobaric_message(0, 0, 6, 500, [30, 80], first_two_bitmap),
        make_isobaric_message(3, 5, 12, 500, [50, 60], first_two_bitmap),
    ]
    (tmp_path / "1.grb2").write_bytes(b"".join(earlier))
    (tmp_path / "2.grb2").write_bytes(
        b"".join([*later, make_isobaric_message(0, 0, 6, 500, [0] * 6, member=1)])
    )
    assert_rows(
        report_forecast_runs(spark, str(tmp_path)),
        [(RUN_TIME, 3, 2, 20 - 273.15, 50 - 273.15, 2, 45.0)],
    )
