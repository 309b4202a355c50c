"""Test raw CSV jobs against synthetic files on disk that deliberately include malformed lines."""

import csv
import gzip
import random
import re
from collections import Counter
from contextlib import suppress
from datetime import datetime
from itertools import product

import pytest

from tallymill.cli import main
from tallymill.plans.storage import shop_orders
from tallymill.plans.streams.running_summaries import watch_order_prices
from tallymill.sources import files, raw_csv
from tallymill.sources.text_lines import read_lines
from tallymill.sources.versions import COMMIT_MARKER
from tests.awkward_tables import BAD_LINES, GOOD_LINES, HEADER
from tests.support import (
    INF,
    assert_rows,
    read_metrics,
    get_physical_plan,
    latest_version_path,
    collect_rows,
)

ORDERS = [
    (None,) * 7,
    (None,) * 7,
    (
        -(2**63),
        7,
        "Electronics",
        50.0,
        -2,
        "Korea, South",
        datetime(2024, 3, 31, 2, 30),
    ),
    (2**63 - 1, 0, '12" "LP"', 1000.0, 1, '"', datetime(2024, 2, 29, 23, 59, 59)),
    (
        1,
        2,
        " Electronics",
        200.0,
        None,
        "\uffff$1\\",
        datetime(1969, 12, 31, 23, 59, 59),
    ),
    (1, 2, "long, " * 3000, 0.0, 1, "Electronics", None),
] * 2


@pytest.fixture
def csv_dir(tmp_path):
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    (input_dir / "unix.csv").write_bytes("\n".join([HEADER, *GOOD_LINES]).encode())
    (input_dir / "windows.csv").write_bytes(
        "\r\n".join([f"\ufeff{HEADER}", *BAD_LINES, *GOOD_LINES, ""]).encode()
    )
    (input_dir / "first-line-is-no-header.csv").write_text("1,2,Home,3,4,Spain,\n")
    (input_dir / "empty.csv").touch()
    return str(input_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_every_line_is_stored_or_quarantined(
    spark, csv_dir, output, settings, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    assert_rows(shop_orders.orders_to_parquet(spark, csv_dir, output), ORDERS)
    quarantined_rows = spark.read.parquet(
        str(latest_version_path(output) / "quarantine")
    ).collect()
    assert Counter(row.line for row in quarantined_rows) == Counter(BAD_LINES)
    assert all(row.file.endswith("/windows.csv") for row in quarantined_rows)
    expected_reasons = {
        "blank line",
        "broken quoting",
        "6 fields instead of 7",
        "price is not a double",
    }
    assert expected_reasons <= {row.reason for row in quarantined_rows}
    assert [
        read_metrics(output)[dataset]["rows"] for dataset in ("orders", "quarantine")
    ] == [len(ORDERS), len(BAD_LINES)]


@pytest.mark.parametrize("first_line", ["", " ", "\r"])
def test_blank_first_line_does_not_drop_records(
    spark, output, tmp_path, settings, first_line
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "orders.csv").write_bytes(
        f"{first_line}\n1,1,Home,10,1,,\n\n2,1,Home,30,1,,\n".encode()
    )
    assert_rows(
        shop_orders.orders_to_parquet(spark, str(input_dir), output).select("order_id"),
        [(1,), (2,)],
    )
    assert read_metrics(output)["quarantine"]["rows"] == 1
    assert_rows(
        watch_order_prices(spark, str(input_dir)), [(2, 20.0, 10.0, 10.0, 30.0)]
    )


@pytest.fixture
def headerless_dir(tmp_path):
    """Create many small files, each with two identical valid lines, that Spark would pack into a few partitions."""
    (input_dir := tmp_path / "headerless").mkdir()
    for order_id in range(20):
        (input_dir / f"{order_id}.csv").write_text(
            f"{order_id},1,Home,{order_id},1,,\n" * 2
        )
    (input_dir / "20.csv.gz").write_bytes(gzip.compress(b"20,1,Home,20,1,,\n" * 2))
    return str(input_dir)


def test_skips_first_line_of_each_file_without_python_udfs(
    spark, headerless_dir, settings
):
    settings(
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    orders_df = raw_csv.read_valid(
        spark, headerless_dir, shop_orders.ORDER_SCHEMA
    ).select("order_id")
    assert (
        not re.search("Python|Arrow|Exchange", get_physical_plan(orders_df))
        and orders_df.sparkSession is spark
    )
    for df in (orders_df, orders_df.coalesce(1), spark.range(0).union(orders_df)):
        assert_rows(df, zip(range(21)))
    assert read_lines(spark, headerless_dir).filter("line LIKE '1_,%'").count() == 10
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "1"


def test_skips_first_line_of_each_file_in_micro_batch(spark, headerless_dir):
    assert_rows(
        watch_order_prices(spark, headerless_dir).select("n_prices", "mean_price"),
        [(21, 10.0)],
    )


def test_accepts_only_valid_dates_and_times(frame):
    dates = product(("0000", "1900", "2000", "2023"), range(14), range(33))
    lines = [f"{year}-{month:02d}-{day:02d} 23:59:59" for year, month, day in dates]
    lines += [
        f"2024-01-01 {time}"
        for time in ("24:00:00", "19:60:00", "00:00:61", "09:09:09")
    ]

    def try_parse_timestamp(line):
        with suppress(ValueError):
            return datetime.fromisoformat(line)

    valid_df = raw_csv.parse_valid_records(
        frame(zip(lines), "line string"), "at timestamp_ntz"
    )
    assert_rows(valid_df, zip(filter(None, map(try_parse_timestamp, lines))))


def test_rejects_are_counted_per_file_and_reason(spark, csv_dir):
    counts = {
        row.reason: row.n_lines
        for row in shop_orders.count_order_rejects(spark, csv_dir).collect()
    }
    assert (sum(counts.values()), counts["blank line"], counts["broken quoting"]) == (
        len(BAD_LINES),
        2,
        3,
    )


def test_conversion_reuses_committed_output_and_rebuilds_uncommitted(
    spark, csv_dir, output, tmp_path
):
    spark.range(3).write.parquet(f"{output}/v00000001/orders")
    for _ in range(2):
        assert_rows(shop_orders.orders_to_parquet(spark, csv_dir, output), ORDERS)
    assert [
        path.parent.name for path in tmp_path.glob(f"output/*/{COMMIT_MARKER}")
    ] == ["v00000002"]


def test_price_totals(spark, csv_dir, output):
    assert_rows(
        shop_orders.order_price_totals(spark, csv_dir, output),
        [(2500.0, 12, 2500 / 12)],
    )
    assert read_metrics(output) == {
        "total_sum": 2500,
        "total_count": 12,
        "avg_price": 2500 / 12,
    }


@pytest.mark.parametrize("category", ["Electronics", '12" "LP"'])
def test_extract_is_replaced_on_rerun(spark, csv_dir, output, category):
    for _ in range(2):
        assert_rows(
            shop_orders.extract_orders(spark, csv_dir, category, output),
            [o for o in ORDERS if o[2] == category],
        )
    assert read_metrics(output)["rows"] == 2


def test_revenue_report_from_cli(spark, csv_dir, output, tmp_path):
    main(
        [
            "order_revenue_report",
            csv_dir,
            "--output",
            output,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    expected = [
        ("Electronics", "low", -200.0, -100.0, 2, -4),
        ('12" "LP"', "premium", 2000.0, 1000.0, 2, 2),
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        [*expected, (" Electronics", "mid", 0.0, None, 0, 0)],
    )
    metrics = read_metrics(output)
    assert (
        metrics["invalid_lines"],
        metrics["slices"]["rows"],
        metrics["report"]["rows"],
    ) == (len(BAD_LINES), 12, 3)


def test_report_rerun_after_failure_does_not_double_count_slices(
    spark, output, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "orders.csv").write_text(
        "\n".join([HEADER, *["1,1,Home,10,2,Spain,"] * 160])
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "commit_json", lambda *_: 1 / 0)
        shop_orders.order_revenue_report(spark, str(input_dir), output=output)
    report_df = shop_orders.order_revenue_report(spark, str(input_dir), output=output)
    assert collect_rows(report_df) == [("Home", "low", 3200, 20, 160, 320)]
    assert len(list(latest_version_path(output).glob("slices/slice_no=*"))) == 16


def test_types_are_inferred_per_file(spark, csv_dir):
    inferred_df = shop_orders.infer_order_types(spark, csv_dir)
    price_type_by_file = {
        row.file.rsplit("/", 1)[1]: row.inferred_type
        for row in inferred_df.filter("column_name = 'price'").collect()
    }
    assert price_type_by_file == {"unix.csv": "double", "windows.csv": "string"}


def test_price_statistics_update_as_files_arrive(spark, output, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    assert collect_rows(watch_order_prices(spark, str(input_dir), output=output)) == [
        (0, 0, 0, INF, -INF)
    ]
    for file_number, expected in enumerate(
        [(1, 10.0, 0.0, 10.0, 10.0), (2, 15.0, 5.0, 10.0, 20.0)], start=1
    ):
        (input_dir / f"{file_number}.csv").write_text(
            "\n".join([HEADER, *BAD_LINES, f"1,1,Home,{10 * file_number},1,Spain,"]),
            "utf-8",
        )
        assert_rows(
            watch_order_prices(spark, str(input_dir), output=output), [expected]
        )


def parse_fields_strict(line):
    """Return a CSV line's fields if they round-trip to the same line with optional quoting, otherwise None."""
    try:
        (fields,) = csv.reader([line], strict=True)
    except csv.Error:
        return None
    quoting_variants = [
        {'"' + field.replace('"', '""') + '"'}
        | (set() if set(field) & set('",\r') else {field})
        for field in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def test_random_lines_match_strict_csv_parser(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        ",",
        ",",
        ",",
        '"',
        '""',
        '","',
        "a",
        " ",
        "\\",
        "$1",
        "#",
        "\r",
        "\x00",
        "\u2028",
        "\ufffe",
        "\uffff",
        "📦",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(20_000)]
    (tmp_path / "random.csv").write_bytes(
        "".join(f"{line}\r\n" for line in ["a,b,c", *lines]).encode()
    )
    fields_by_line = {
        line: fields
        for line in lines
        if len(fields := parse_fields_strict(line) or []) == 3
    }
    schema = "a string, b string, c string"
    expected_valid = [
        [field or None for field in fields_by_line[line]]
        for line in lines
        if line in fields_by_line
    ]
    assert len(expected_valid) > 500
    assert_rows(raw_csv.read_valid(spark, str(tmp_path), schema), expected_valid)
    rejected_df = raw_csv.read_rejected(spark, str(tmp_path), schema).select("line")
    assert_rows(rejected_df, [(line,) for line in lines if line not in fields_by_line])
