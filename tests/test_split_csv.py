"""Test parallel multiline CSV reads against Python's csv module, using synthetic files (some deliberately malformed)."""

import csv
import gzip
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.plans.storage import exports
from tallymill.sources import inferred_csv, split_csv
from tallymill.sources.csv_files import write_csv
from tallymill.sources.split_csv import read_csv_text
from tests.support import assert_rows, read_metrics, get_physical_plan, collect_rows

CSV_FRAGMENTS = [
    ",",
    '"',
    '""',
    "\n",
    "\r",
    "\r\n",
    "\n\n",
    " ",
    "\\",
    "a",
    "\x00",
    "\ufeff",
    "📦",
    '\n1,"2",3\n',
]


def random_records(n_records, n_columns):
    rng = random.Random(n_columns)
    return [
        [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 4)))
            for _ in range(n_columns)
        ]
        for _ in range(n_records)
    ]


def to_csv_text(records, **dialect):
    csv.writer(buffer := io.StringIO(), **dialect).writerows(records)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("width", "range_bytes", "read_bytes"),
    [(3, 1, 64), (3, 37, 5), (1, 2, 1), (4, 1 << 20, 100)],
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, width, range_bytes, read_bytes
):
    monkeypatch.setattr(split_csv, "READ_BYTES", read_bytes)
    records = [*random_records(60, width), ["x\n" * 200] * width]
    text = to_csv_text([[f'name\n"{index}"' for index in range(width)], *records[:30]])
    text += to_csv_text(
        records[30:], lineterminator="\n", quoting=csv.QUOTE_ALL
    ).removesuffix("\n")
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8-sig"))
    df = read_csv_text(spark, f"{tmp_path}/a.csv", "number", range_bytes)
    assert df.columns[:2] == ["number", 'name\n"0"']
    assert_rows(
        df, [(record_no, *record) for record_no, record in enumerate(records, 1)]
    )


@pytest.mark.parametrize(("range_bytes", "read_bytes"), [(3, 64), (101, 7)])
def test_non_strict_mode_parses_unescaped_quotes_across_splits(
    spark, tmp_path, monkeypatch, range_bytes, read_bytes
):
    monkeypatch.setattr(split_csv, "READ_BYTES", read_bytes)
    fields = [
        '5" disk',
        '3"',
        'a""b',
        ' "x',
        '"a"b"c',
        '"\n"',
        '"a,\n,"',
        '"""\n"""',
        '"\n1,2,3\n4"',
        '""',
        "",
        "7",
    ]
    rng = random.Random(range_bytes)
    text = "a,b,c\n" + "".join(
        ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n"])
        for _ in range(200)
    )
    (tmp_path / "a.csv").write_bytes(text.encode())
    expected = [
        (record_no, *record)
        for record_no, record in enumerate(csv.reader(io.StringIO(text, newline="")))
    ]
    assert_rows(
        read_csv_text(spark, f"{tmp_path}/a.csv", "number", range_bytes, strict=False),
        expected[1:],
    )


def test_single_file_is_read_in_parallel_without_shuffling_records(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        to_csv_text([["a", "b", "c"], *random_records(30_000, 3)]).encode()
    )
    df = read_csv_text(spark, str(tmp_path))
    partition_sizes = [
        n for _, n in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000 and len(partition_sizes) >= min(
        spark.sparkContext.defaultParallelism, 4
    )
    assert "Exchange" not in get_physical_plan(df).split("MapInArrow")[0]


@pytest.mark.parametrize("range_bytes", [1, 1000])
def test_blank_lines_are_records_only_in_single_column_files(
    spark, tmp_path, range_bytes
):
    (tmp_path / "one.csv").write_bytes(b"a\n1\n\n\r\n2\n")
    (tmp_path / "two.csv").write_bytes(b"a,b\n\n1,\r\n\r\n,\n\n")
    one_col_df, two_col_df = (
        read_csv_text(spark, f"{tmp_path}/{name}.csv", "n", range_bytes)
        for name in ("one", "two")
    )
    assert_rows(one_col_df, [(1, "1"), (2, ""), (3, ""), (4, "2")])
    assert_rows(two_col_df, [(1, "1", ""), (2, "", "")])


def test_reads_directory_of_spark_written_gzipped_and_empty_files(
    spark, frame, tmp_path
):
    records = random_records(900, 2)
    write_csv(
        frame(records[:800], "a string, b string").repartition(2), f"{tmp_path}/in"
    )
    (tmp_path / "in/more.csv.gz").write_bytes(
        gzip.compress(to_csv_text([["a", "b"], *records[800:]]).encode())
    )
    (tmp_path / "in/header.csv").write_bytes(b"a,b")
    (tmp_path / "in/empty.csv").touch()
    assert_rows(read_csv_text(spark, f"{tmp_path}/in", range_bytes=300), records)


@pytest.mark.parametrize(
    ("texts", "problem"),
    [
        (['a,b\n1,5" disk\n2,3" disk\n'], "a quote stands within a field"),
        (['a,b\n"1"x,2\n'], "a quote stands within a field"),
        (['a,b\n1,2\n3,"4\n5,6\n'], "a quote is never closed"),
        (
            ["a,b\n1,2,3\n4\n"],
            r"0.csv, from byte \d+ on: a record has \d fields instead of 2",
        ),
        (["a,b\n", "a,c\n"], "must have one header"),
        ([""], "must have one header"),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, texts, problem):
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_text(text)
    with pytest.raises(Exception, match=problem):
        collect_rows(read_csv_text(spark, str(tmp_path), range_bytes=6))


def test_load_csv_file_infers_types_and_adds_record_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'Record_No,,x,X\r\n7,1e3,2024-03-31 02:30:00.000001," a\r\nb"\r\n"",-1,,\r\n'
    )
    loaded_df = exports.load_csv_file(spark, f"{tmp_path}/a.csv", f"{tmp_path}/out")
    assert loaded_df.schema.simpleString() == (
        "struct<record_no:bigint,Record_No0:bigint,_c1:double,x2:timestamp_ntz,X3:string>"
    )
    assert_rows(
        loaded_df,
        [
            (1, 7, 1000.0, datetime(2024, 3, 31, 2, 30, 0, 1), " a\r\nb"),
            (2, None, -1.0, None, None),
        ],
    )
    assert read_metrics(tmp_path / "out")["rows"] == 2


def test_empty_fields_in_single_column_file_count_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n\n1\n\n""\n2\n')
    assert_rows(
        exports.load_csv_folder(spark, str(tmp_path)),
        [("n", 1, "bigint", 2, 2, 1.0, 2.0, None)],
    )


@pytest.mark.parametrize(
    ("last", "kinds", "values", "passes"),
    [
        ("2,3,,", "bigint double timestamp_ntz string", (2, 3.0, None, None), 1),
        (
            f"{2**63},1e3,,7",
            "double double timestamp_ntz bigint",
            (2.0**63, 1000.0, None, 7),
            2,
        ),
        (
            " 2,1d,2023-02-29 00:00:00,",
            "string string string string",
            (" 2", "1d", "2023-02-29 00:00:00", None),
            2,
        ),
    ],
)
def test_single_pass_unless_later_record_changes_schema(
    spark, tmp_path, monkeypatch, last, kinds, values, passes
):
    # Any split may be read first, so keep the schema inference sample smaller than the smallest split.
    monkeypatch.setattr(inferred_csv, "PROPOSING_VALUES", 100)
    (tmp_path / "a.csv").write_text(
        "a,b,c,d\n" + "01,1.50,2024-02-29 00:00:00,\n" * 9999 + last
    )
    loaded_df = exports.load_csv_file(spark, f"{tmp_path}/a.csv", f"{tmp_path}/out")
    assert [dtype for _, dtype in loaded_df.dtypes[1:]] == kinds.split()
    assert_rows(loaded_df.filter("record_no = 10000"), [(10_000, *values)])
    assert loaded_df.filter("a = '01' AND b = '1.50'").count() == 9999
    assert read_metrics(tmp_path / "out")["passes"] == passes
    assert not list(tmp_path.glob("out/*/_draft*"))
