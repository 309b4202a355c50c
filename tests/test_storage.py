"""Test file formats, published outputs and the jobs that write them."""

import csv
import json
import random
import struct
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.feather
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from tallymill.execution import materialize, new_scratch_path
from tallymill.plans.retail import column_types, sales
from tallymill.plans.storage import exports
from tallymill.plans.taxi import trips
from tallymill.sources import files
from tallymill.sources.csv_files import read_csv, write_csv
from tallymill.sources.feather import read_feather
from tallymill.sources.footers import read_footers, summarize_footers
from tallymill.sources.parquet import read_by_key, write_by_key
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.tables import read_table
from tallymill.sources.versions import VersionStore
from tallymill.streaming.target import StreamTarget
from tests.support import (
    assert_rows,
    read_metrics,
    latest_version_path,
    collect_rows,
    sql_rows,
)


@pytest.fixture(scope="module")
def purchases(spark, awkward_dir):
    return read_table(spark, awkward_dir, "purchases")


@pytest.mark.parametrize("name", exports.FORMATS)
def test_format_round_trip_is_lossless(spark, purchases, tmp_path, name):
    write, read, read_column_names = exports.FORMATS[name]
    write(purchases, f"{tmp_path}/a 100% odd name")
    assert_rows(
        read(spark, f"{tmp_path}/a 100% odd name", purchases.schema),
        purchases,
        tolerance=0,
    )
    assert read_column_names(spark, f"{tmp_path}/a 100% odd name") == purchases.columns


@pytest.mark.parametrize("columns", [["first", "number", "last"], ["number"], ["last"]])
def test_csv_round_trip_preserves_random_strings_and_doubles(
    spark, frame, tmp_path, columns
):
    rng = random.Random(6)

    def make_text():
        return (
            "".join(rng.choices(',"" \t\r\n\\#a\x00\ufeff📦', k=rng.randint(0, 6)))
            if rng.random() > 0.1
            else None
        )

    rows = [
        (make_text(), *struct.unpack("d", rng.randbytes(8)), make_text())
        for _ in range(20_000)
    ]
    source_df = frame(
        [*rows, (None, None, None)], "first string, number double, last string"
    )
    write_csv(source_df, f"{tmp_path}/csv")
    loaded_df = read_csv(spark, f"{tmp_path}/csv", source_df.schema)
    assert Counter(map(repr, collect_rows(loaded_df.select(columns)))) == Counter(
        map(repr, collect_rows(source_df.select(columns)))
    )


def test_csv_output_supports_stdlib_reader_and_schema_inference(
    spark, purchases, tmp_path
):
    write_csv(purchases.select("purchase_id", "country").coalesce(1), f"{tmp_path}/csv")
    with next(tmp_path.glob("csv/*.csv")).open(newline="", encoding="utf-8") as file:
        records = [
            (int(record["purchase_id"]), record["country"])
            for record in csv.DictReader(file)
        ]
    assert_rows(records, purchases.select("purchase_id", "country").fillna(""))
    assert read_csv(spark, f"{tmp_path}/csv/*.csv").dtypes == [
        ("purchase_id", "int"),
        ("country", "string"),
    ]


def test_read_feather_splits_large_files_and_ignores_temp_files(spark, tmp_path):
    table = pa.table(
        {"a": range(1000), "skipped": ["x"] * 1000, "b": [None, 2**60 + 1] * 500}
    )
    pyarrow.feather.write_feather(table, tmp_path / "large.feather", chunksize=64)
    pyarrow.feather.write_feather(table.slice(0, 0), tmp_path / "empty.feather")
    # Simulate the partial file left by an interrupted export.
    (tmp_path / "_part-000001.feather.7.draft").write_bytes(b"ARROW1")
    assert_rows(
        read_feather(spark, str(tmp_path), "b bigint, a bigint", split_bytes=2000),
        collect_rows(table.select(["b", "a"])),
    )


def test_format_export_metrics_match_source(spark, tables_dir, tmp_path):
    sql = "SELECT count(*), 9, sum(price * quantity) FILTER (isfinite(price)), sum(length(note))::BIGINT FROM purchases"
    report = {
        row[0]: row
        for row in collect_rows(
            exports.purchases_format_export(spark, tables_dir, str(tmp_path))
        )
    }
    assert_rows([row[1:5] for row in report.values()], sql_rows(tables_dir, sql) * 5)
    for name, (*_, size, ratio) in report.items():
        assert size == sum(
            file.stat().st_size
            for file in latest_version_path(tmp_path).glob(f"{name}/part-*")
        )
        assert ratio == pytest.approx(report["csv"][5] / size)


@pytest.mark.parametrize(
    "category", ["Electronics", "a/b=50%", "家電 📦", "007", "x" * 400, None]
)
def test_read_by_key_reads_single_partition(spark, purchases, tmp_path, category):
    write_by_key(purchases, f"{tmp_path}/keyed", "category")
    partition_df = read_by_key(
        spark, f"{tmp_path}/keyed", purchases.schema, "category", [category]
    )
    input_files = {
        row[0] for row in partition_df.select("_metadata.file_path").collect()
    }
    assert len({path.rsplit("/", 1)[0] for path in input_files}) == 1
    assert_rows(
        partition_df,
        purchases.filter(expr("nullif(category, '')").eqNullSafe(category)),
    )


def test_sorted_output_is_globally_ordered_across_files(
    spark, awkward_dir, tmp_path, tiny_blocks
):
    n_rows = exports.purchases_sorted_by_price(
        spark, awkward_dir, str(tmp_path)
    ).count()
    paths = sorted(latest_version_path(tmp_path).glob("purchases/*.parquet"))
    assert len(paths) > 4
    assert [
        n for path in paths for n in pq.read_table(path)["row_no"].to_pylist()
    ] == list(range(1, n_rows + 1))


def test_footer_statistics_match_full_scan(spark, tables_dir):
    audit = exports.parquet_footer_audit(spark, tables_dir).collect()
    assert len(audit) == 9
    for name, *stats, n_files, n_row_groups, stored_bytes in audit:
        min_max_sql = (
            f"min({name}), max({name})"
            if name.endswith("_id") or name == "quantity"
            else "NULL, NULL"
        )
        assert [tuple(stats)] == sql_rows(
            tables_dir,
            f"SELECT count(*), count(*) - count({name}), {min_max_sql} FROM purchases",
        )
        assert min(n_files, n_row_groups, stored_bytes) > 0


def test_data_is_scanned_only_when_footers_lack_statistics(spark, tmp_path):
    table = pa.table({"n": [5, None, -3, None], "none": pa.nulls(4, pa.int64())})
    pq.write_table(table, tmp_path / "bare.parquet", write_statistics=False)
    pq.write_table(table, tmp_path / "full.parquet", row_group_size=1)
    pq.ParquetWriter(tmp_path / "void.parquet", table.schema).close()
    chunks = read_footers(spark, str(tmp_path))
    assert {
        row.file.rsplit("/", 1)[1] for row in chunks.filter("NOT from_footer").collect()
    } == {"bare.parquet"}
    assert_rows(
        summarize_footers(chunks).drop("stored_bytes"),
        [("n", 8, 4, -3, 5, 3, 5), ("none", 8, 8, None, None, 3, 5)],
    )


def test_round_trip_reuses_completed_csv_export(spark, awkward_dir, tmp_path):
    for _ in range(2):
        exports.log_csv_round_trip(
            spark, awkward_dir, str(tmp_path), f"{tmp_path}/m.json", f"{tmp_path}/s.md"
        )
    metrics = json.loads((tmp_path / "m.json").read_text())
    assert (
        len(list(tmp_path.glob("csv/v*"))) == 1
        and metrics["csv"]["rows"] == metrics["parquet"]["rows"] == 601
    )
    assert f"| 601 | 9 | {metrics['csv']['bytes']} |" in (tmp_path / "s.md").read_text()
    assert_rows(
        spark.read.parquet(metrics["parquet"]["path"]),
        read_table(spark, awkward_dir, "user_log"),
    )


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.current()
    with versions.publish() as version:
        version.facts["attempt"] = 1
    with pytest.raises(KeyboardInterrupt), versions.publish():
        raise KeyboardInterrupt
    assert versions.current().facts == {"attempt": 1}
    assert versions.publish_once(pytest.fail) == version.folder


def test_add_batch_is_idempotent_and_atomic(spark, tmp_path):
    target = StreamTarget(spark, str(tmp_path))
    assert target.add_batch("log", spark.range(2), 0) and not target.add_batch(
        "log", spark.range(9), 0
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        target.add_batch("log", spark.range(9), 1)
    assert target.add_batch("log", spark.range(1), 1) and target.add_batch(
        "log", spark.range(0), 2
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/log"), [(0, 0), (1, 0), (0, 1)])


def test_replayed_batch_does_not_overwrite_table(spark, tmp_path):
    for n_rows, batch_id in ((1, 0), (2, 1), (3, 1)):
        StoredTable(spark, str(tmp_path)).replace(spark.range(n_rows), batch_id)
    assert StoredTable(spark, str(tmp_path)).read().count() == 2


def test_table_instance_deletes_only_superseded_versions_it_wrote(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    table = StoredTable(spark, str(tmp_path))
    for n_rows in range(2, 6):
        table.replace(spark.range(n_rows))
    assert (
        sorted(path.name[-1] for path in tmp_path.iterdir()) == ["1", "4", "5"]
        and table.read().count() == 5
    )


def test_scratch_paths_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        checkpoint_dir in new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    )
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "x")


@pytest.mark.parametrize("n_files", [None, 2])
def test_sales_partition_layouts(spark, tables_dir, tmp_path, n_files):
    counts = dict(sql_rows(tables_dir, "SELECT pais, count(*) FROM ventas GROUP BY 1"))
    total = sum(counts.values())
    report = sorted(
        collect_rows(
            sales.sales_layout_report(
                spark, tables_dir, n_files=n_files, output=str(tmp_path)
            )
        )
    )
    assert [row[:3] for row in report] == [
        (name, partition, total) for name in sales.LAYOUTS for partition in range(5)
    ]
    assert Counter(
        country for *_, countries in report[:5] for country in countries
    ) == Counter(counts.keys())
    assert all(
        n_rows == sum(map(counts.get, countries))
        for *_, n_rows, countries in report[:5]
    )
    assert all(abs(n_rows - total / 5) <= 5 for *_, n_rows, _ in report[5:])
    assert len(list(latest_version_path(tmp_path).glob("even/*.parquet"))) == (
        n_files or 5
    )
    for layout in sales.LAYOUTS:
        assert_rows(
            spark.read.parquet(str(latest_version_path(tmp_path) / layout)),
            read_table(spark, tables_dir, "ventas"),
        )


@pytest.mark.parametrize(
    "job, name, sql",
    [
        (
            sales.product_vat,
            "heavily_taxed",
            "SELECT *, importe * 0.21 AS iva FROM ventas WHERE isfinite(iva) AND iva > 100",
        ),
        (
            trips.taxi_zone_mean_fare,
            "dearest_zones",
            """SELECT *, row_number() OVER (ORDER BY fare DESC, pickup_zone) AS place FROM (
                SELECT pickup_zone, count(*), avg(fare_amount) FILTER (isfinite(fare_amount)) AS fare
                FROM taxi_trips WHERE isfinite(trip_distance) AND trip_distance > 2 GROUP BY 1) QUALIFY place <= 5""",
        ),
        (
            trips.taxi_tip_percentage,
            "preview",
            """SELECT trip_id, fare_amount, tip_amount, total_amount, 100 * tip_amount / total_amount
                FROM taxi_trips ORDER BY 1 LIMIT 5""",
        ),
        (
            column_types.purchases_dictionary_encode,
            "country",
            "SELECT rank() OVER (ORDER BY country) - 1, country FROM purchases WHERE country IS NOT NULL GROUP BY 2",
        ),
    ],
)
def test_rerun_replaces_side_outputs(spark, shared_dir, tmp_path, job, name, sql):
    for _ in range(2):
        job(spark, shared_dir, output=str(tmp_path))
    assert_rows(
        spark.read.parquet(str(latest_version_path(tmp_path) / name)),
        sql_rows(shared_dir, sql),
    )


def test_saved_reports(spark, awkward_dir, tmp_path):
    downcast_report = column_types.purchases_narrow_types(
        spark, awkward_dir, f"{tmp_path}/narrow"
    ).collect()
    bytes_saved = sum(row.bytes_before - row.bytes_after for row in downcast_report)
    assert read_metrics(tmp_path / "narrow")["bytes_saved"] == bytes_saved > 0
    assert ("price", "float") in spark.read.parquet(
        str(latest_version_path(tmp_path / "narrow") / "purchases")
    ).dtypes

    column_types.purchases_column_ranges(spark, awkward_dir, f"{tmp_path}/ranges")
    assert read_metrics(tmp_path / "ranges")["total_bytes"] == sum(
        row.bytes_before for row in downcast_report
    )

    trips.taxi_profile(spark, awkward_dir, output=f"{tmp_path}/profile")
    assert (
        "| fare_amount |"
        in (latest_version_path(tmp_path / "profile") / "profile.md").read_text()
    )
    sample = spark.read.parquet(
        str(latest_version_path(tmp_path / "profile") / "sample")
    )
    assert sample.select("trip_id").distinct().count() == 100


def test_superseded_versions_are_listed_but_not_deleted(spark, tmp_path):
    for n_rows in (1, 2, 3):
        StoredTable(spark, str(tmp_path)).replace(spark.range(n_rows))
    superseded = collect_rows(exports.superseded_versions(spark, str(tmp_path)))
    assert [version_dir[-9:] for version_dir, size in superseded if size > 0] == [
        "v00000001",
        "v00000002",
    ]
    assert len(list(tmp_path.iterdir())) == 3


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    header = "whole,long,a.b c,when,late text,nothing"
    file_contents = {
        "a.csv": f'{header}\n-7,1,NaN,2024-02-29 23:59:59.5,1,\n"8",2,1e3,,2,""\n',
        "b.csv": f'{header}\r\n,9223372036854775808,-.5,2024-03-31 02:30:00," 3,""x""\n",\r\n',
    }
    (input_dir := tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (input_dir / name).write_bytes(text.encode())
    expected = [
        ("whole", 1, "bigint", 2, 1, -7.0, 8.0, None),
        ("long", 2, "double", 3, 0, 1.0, 2.0**63, None),
        ("a.b c", 3, "double", 3, 0, -0.5, 1000.0, None),
        ("when", 4, "timestamp", 2, 1, None, None, None),
        ("late text", 5, "string", 3, 0, None, None, 9),
        ("nothing", 6, "string", 0, 3, None, None, None),
    ]
    assert_rows(
        exports.load_csv_folder(spark, str(input_dir), f"{tmp_path}/out"), expected
    )
    assert read_metrics(tmp_path / "out").items() > {"rows": 3, "columns": 6}.items()


def test_batch_partition_discovery_limits_task_count(spark, tmp_path):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    sc = spark.sparkContext
    n_batches = sc.defaultParallelism + 40
    original_value = spark.conf.get(conf_key)
    spark.range(n_batches).withColumn("batch_id", col("id")).write.parquet(
        f"{tmp_path}/log", partitionBy="batch_id"
    )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    df = StreamTarget(spark, str(tmp_path)).batches("log").drop("batch_id")
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows(df, zip(range(n_batches)))
    jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup("listing")))
    # The second job reads one footer for the schema.
    assert [tracker.getStageInfo(job.stageIds[0]).numTasks for job in jobs] == [
        sc.defaultParallelism,
        1,
    ]
    assert spark.conf.get(conf_key) == original_value
