"""Tests for the forecast archive, regional extracts and contour lines."""

import math
import re
from collections import Counter
from datetime import datetime
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.operators import joins
from tallymill.operators.forecast.archive import ForecastArchive, extract_region
from tallymill.operators.forecast.contours import (
    EvenlySpacedLevels,
    compute_contour_segments,
    link_segments,
)
from tallymill.operators.forecast.fields import BoundingBox
from tallymill.operators.forecast.messages import newest, unpack
from tallymill.operators.forecast.nodes import generate_regular_grid
from tallymill.plans.weather import charts, derived, ingest
from tallymill.sources import files
from tallymill.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import write_table
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows,
    expected_sql_path,
    get_physical_plan,
    collect_rows,
    sql_rows,
)


def test_merge_handles_duplicate_messages_and_arbitrary_batches(
    spark, awkward_dir, tmp_path
):
    messages = read_table(spark, awkward_dir, "forecast_messages")
    archive = ForecastArchive(spark, str(tmp_path))
    archive.seed(read_table(spark, awkward_dir, "forecast_grid"))
    first_run_files = set(tmp_path.glob("values/run=20240331T0200/*"))
    for batch_filter in ("message_id > 0", "message_id < 200", "message_id < -100"):
        archive.merge(messages.filter(batch_filter))
    assert_rows(
        archive.read(),
        ingest.forecast_archive_upsert(spark, awkward_dir).drop("valid_time"),
    )
    assert set(tmp_path.glob("values/run=20240331T0200/*")) == first_run_files != set()
    assert "EqualTo(step_h,6)" in get_physical_plan(archive.read().filter("step_h = 6"))


@pytest.mark.parametrize("late_no", [0, 50])
def test_late_message_updates_only_its_run_partition(
    spark, awkward_dir, tmp_path, late_no
):
    messages = read_table(spark, awkward_dir, "forecast_messages")
    archive = ForecastArchive(spark, str(tmp_path))
    complete_sql = "SELECT message_id, len(vals) FROM forecast_messages WHERE len(vals) / n_lat = n_lon ORDER BY 1"
    late_id, n_values = sql_rows(awkward_dir, complete_sql)[late_no]
    archive.catch_up(messages.filter(f"message_id != {late_id}"))
    existing_files = set(tmp_path.glob("values/*/*.parquet"))
    archive.catch_up(messages)
    (new_file,) = set(tmp_path.glob("values/*/*.parquet")) - existing_files
    assert pq.read_table(new_file)["message_id"].to_pylist() == [late_id] * n_values
    assert_rows(archive.read(), newest(unpack(messages)))


def test_archive_bounds_file_and_partition_sizes(
    spark, frame, tmp_path, tiny_forecast_tasks
):
    large_run, *small_runs = (datetime(2025, 1, day) for day in range(1, 12))
    field = (0, "t", "surface", 0)
    grid_rows = [
        (large_run, *field, row / 4, column / 4, 1.0)
        for row in range(300)
        for column in range(10)
    ]
    grid_rows += [
        (run, *field, row / 4, 0.0, 1.0) for run in small_runs for row in range(20)
    ]
    message_rows = [
        (row, large_run, large_run, *field, row / 4, 0.0, 1, 5, [2.0] * 5)
        for row in range(300)
    ]
    archive = ForecastArchive(spark, str(tmp_path))
    archive.seed(frame(grid_rows, SCHEMAS["forecast_grid"]).coalesce(1))
    archive.merge(frame(message_rows, SCHEMAS["forecast_messages"]).coalesce(1))
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("values/*/*.parquet")
        )
        < 400
    )
    assert len(list(tmp_path.glob("values/run=20250102T0000/*.parquet"))) <= 2
    assert (
        max(Counter(collect_rows(archive.read().select(spark_partition_id()))).values())
        < 400
    )
    expected = [
        (
            run,
            *field,
            lat,
            lon,
            *((2.0, int(4 * lat)) if run == large_run and lon <= 1 else (1.0, None)),
        )
        for run, *_, lat, lon, _ in grid_rows
    ]
    assert_rows(archive.read(), expected)


def test_region_extract_bounds_unpacked_rows_per_task(
    spark, frame, tmp_path, forecast_task_rows
):
    run = datetime(2025, 1, 1)
    field = (0, "t", "surface", 0)
    message_rows = [
        (row, run, run, *field, row / 4, 0.0, 1, 10, [2.0] * 10) for row in range(300)
    ]
    messages = frame(message_rows, SCHEMAS["forecast_messages"]).coalesce(1)
    region_df = extract_region(
        messages, str(tmp_path), BoundingBox(0, 90, 0, 10), "true"
    )
    assert_rows(
        region_df,
        [
            (run, *field, row / 4, column / 4, 2.0)
            for row in range(300)
            for column in range(10)
        ],
    )
    unpacked_counts, _ = forecast_task_rows
    assert sum(unpacked_counts) == 3000 and max(unpacked_counts) < 400


def test_applied_ids_are_stored_as_intervals(spark, frame, tmp_path):
    def make_messages(ids):
        header = (
            datetime(2025, 1, 1),
            datetime(2025, 1, 1),
            0,
            "t",
            "surface",
            0,
            1.0,
            1.0,
            1,
            1,
        )
        return frame(
            [(message_id, *header, [float(message_id)]) for message_id in ids],
            SCHEMAS["forecast_messages"],
        )

    archive = ForecastArchive(spark, str(tmp_path))
    ids = [-(2**63), *range(-640, 640, 2), 2**63 - 1]
    for batch_ids in ([], ids, ids[100:200], [], [*ids, 7]):
        archive.catch_up(make_messages(batch_ids))
    assert len(pq.read_table(tmp_path / "applied")) == 23
    assert sorted(
        pq.read_table(tmp_path / "values")["message_id"].to_pylist()
    ) == sorted([*ids, 7])


def test_region_extract_skips_already_extracted_runs(spark, shared_dir, tmp_path):
    job = ingest.forecast_region_extract
    single_run_df = job(spark, shared_dir, "2025-07-01", 12, output=str(tmp_path))
    assert collect_rows(single_run_df.select("run_time").distinct()) == [
        (datetime(2025, 7, 1, 12),)
    ]
    step_files = set(tmp_path.glob("region/run=20250701T1200/step=006/*"))
    assert_matches_sql(
        job(spark, shared_dir, output=str(tmp_path)),
        shared_dir,
        expected_sql_path(job).read_text(),
    )
    assert (
        set(tmp_path.glob("region/run=20250701T1200/step=006/*")) == step_files != set()
    )
    assert_rows(
        job(spark, shared_dir, "2025-07-01", 12, output=str(tmp_path)), single_run_df
    )
    with pytest.raises(ValueError, match="runs start"):
        job(spark, shared_dir, "2025-07-01", 7)
    for overrides in ({"box": (34, 46, 0, 10)}, {"steps": [0, 3]}):
        with pytest.raises(ValueError, match="another extract"):
            job(spark, shared_dir, output=str(tmp_path), **overrides)


def test_interrupted_extract_reprocesses_only_uncommitted_steps(
    spark, awkward_dir, tmp_path
):
    messages = read_table(spark, awkward_dir, "forecast_messages")
    original_rename = files.rename
    attempts = count()

    def run_extract(name):
        return extract_region(
            messages, f"{tmp_path}/{name}", ingest.IBERIA, "true", steps_per_commit=3
        )

    def fail_fourth_step_rename(session, path, new_path):
        if "step=" in new_path and next(attempts) == 3:
            raise OSError("stopped for the test")
        original_rename(session, path, new_path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", fail_fourth_step_rename)
        run_extract("stopped")
    committed = set(tmp_path.glob("stopped/run=*/step=*/*"))
    assert_rows(run_extract("stopped"), run_extract("whole"))
    assert len({path.parent for path in committed}) == 3 and committed < set(
        tmp_path.glob("stopped/run=*/step=*/*")
    )


def test_bounding_box_can_cross_antimeridian(spark):
    bbox = BoundingBox(south=-1, north=0, west=179, east=-179)
    grid_df = generate_regular_grid(spark, bbox, 1)
    assert_rows(
        grid_df.select("lat", "lon"),
        [(lat, lon) for lat in (-1.0, 0.0) for lon in (179.0, -180.0, -179.0)],
    )
    global_grid_df = generate_regular_grid(spark, BoundingBox(-90, 90, -180, 179), 1)
    assert_rows(
        global_grid_df.filter(bbox.contains()).select("lat", "lon"),
        grid_df.select("lat", "lon"),
    )


def test_field_filters_are_pushed_down_to_scan(spark, shared_dir):
    plan = get_physical_plan(charts.forecast_t500_mean(spark, shared_dir))
    assert (
        "EqualTo(short_name,t)" in plan
        and "EqualTo(level,500)" in plan
        and "Window" not in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        charts.forecast_t500_mean,
        charts.forecast_thickness,
        charts.forecast_nearest_level,
    ],
)
def test_grid_rows_are_shuffled_only_by_node(
    spark, awkward_dir, settings, monkeypatch, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    (exchange,) = re.findall(
        r"Exchange hashpartitioning\(.*", get_physical_plan(job(spark, awkward_dir))
    )
    assert "lat" in exchange and "lon" in exchange
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    assert_matches_sql(
        job(spark, awkward_dir), awkward_dir, expected_sql_path(job).read_text()
    )


def test_lifted_parcel_conserves_equivalent_potential_temperature(spark, tmp_path):
    def theta_e(kelvin, hpa):
        e_sat = 6.112 * math.exp(17.67 * (kelvin - 273.15) / (kelvin - 29.65))
        return (
            kelvin
            * (1000 / hpa) ** (287 / 1004)
            * math.exp(2.5e6 * 0.622 * e_sat / (hpa - e_sat) / 1004 / kelvin)
        )

    temps_850 = [149.9, 150, 250, 293.15, 330, 330.1, NAN]
    levels = [
        (step, level, value)
        for step, t850 in enumerate(temps_850)
        for level, value in ((850, t850), (500, 260))
    ]
    rows = [
        (datetime(2025, 1, 1), step, "t", "isobaricInhPa", level, 0, 0, value)
        for step, level, value in levels
    ]
    write_table(tmp_path, "forecast_grid", rows * 2)
    actual = sorted(
        collect_rows(derived.forecast_parcel_stability(spark, str(tmp_path)))
    )
    too_cold, *lifted, too_hot = (row[4:] for row in actual)
    assert too_cold == too_hot == (None, None)
    for t850, (parcel, index) in zip(temps_850[1:5], lifted, strict=True):
        assert (
            theta_e(parcel - 1e-7, 500)
            < theta_e(t850, 850)
            < theta_e(parcel + 1e-7, 500)
            and index == 260 - parcel
        )


@pytest.fixture
def trace(frame):
    """Return a helper that traces the contours of ``value_fn(row, column)`` on a grid around lat 0, lon 0."""

    def trace_contours(value_fn, levels, indices=range(-8, 9)):
        nodes = [
            (row / 4, column / 4 % 360, float(value_fn(row, column)))
            for row in indices
            for column in indices
        ]
        segments = compute_contour_segments(
            frame(nodes * 2, "lat double, lon double, value double"), [], levels
        )
        return sorted(link_segments(segments).collect())

    return trace_contours


def test_peak_produces_closed_counterclockwise_rings(trace):
    rings = trace(lambda row, column: -math.hypot(row, column), [-6.5, -3.2])
    assert [(ring.contour, ring.line_no, ring.is_closed) for ring in rings] == [
        (-6.5, 0, True),
        (-3.2, 0, True),
    ]
    for ring in rings:
        points = list(zip(ring.lons, ring.lats))
        area = sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in pairwise(points)) / 2
        assert points[0] == points[-1] and area == pytest.approx(
            math.pi * (ring.contour / 4) ** 2, rel=0.03
        )


def test_evenly_spaced_levels_cover_value_range(trace):
    lines = trace(
        lambda row, column: 1000 + 30 * column, EvenlySpacedLevels(50, origin=10)
    )
    assert [(line.contour, line.n_points) for line in lines] == [
        (level, 17) for level in range(760, 1240, 50)
    ]


def test_missing_value_splits_contour_line(trace):
    south, north = trace(
        lambda row, column: NAN if (row, column) == (0, 0) else column, [-0.5]
    )
    assert south.lats == [row / 4 for row in range(-1, -9, -1)] and north.lats == [
        row / 4 for row in range(8, 0, -1)
    ]
    assert set(south.lons + north.lons) == {-0.125} and not south.is_closed


@pytest.mark.parametrize(
    "level, cut_off", [(0.4, {(0, 1), (1, 0)}), (0.6, {(0, 0), (1, 1)})]
)
def test_cell_centre_value_resolves_saddle_ambiguity(trace, level, cut_off):
    lines = trace(lambda row, column: row == column, [level], indices=range(2))
    assert {
        (round(2 * sum(line.lats)), round(2 * sum(line.lons))) for line in lines
    } == cut_off


def test_contours_use_each_crossing_of_complete_cells_once(spark, shared_dir):
    sql = """SELECT DISTINCT run_time, step_h, short_name, lat, lon, if(short_name = 'gh', value, value / 100)
        FROM forecast_grid WHERE isfinite(value) AND (short_name = 'prmsl' OR short_name = 'gh' AND level = 500)"""
    values = {row[:5]: row[5] for row in sql_rows(shared_dir, sql)}
    expected = Counter()
    for *chart_key, lat, lon in values:
        corners = [
            (lat + d_lat, (lon + d_lon) % 360)
            for d_lat, d_lon in ((0, 0), (0, 0.25), (0.25, 0.25), (0.25, 0), (0, 0))
        ]
        corner_values = [values.get((*chart_key, *corner)) for corner in corners]
        if None not in corner_values:
            for level in (
                range(4800, 6400, 40) if chart_key[2] == "gh" else range(942, 1080, 4)
            ):
                expected[(*chart_key, level)] += (
                    sum((a > level) != (b > level) for a, b in pairwise(corner_values))
                    // 2
                )
    actual = Counter()
    for line in charts.forecast_contour_lines(spark, shared_dir).toArrow().to_pylist():
        actual[
            line["run_time"], line["step_h"], line["short_name"], line["contour"]
        ] += (line["n_points"] - 1)
        assert all(
            abs(a - b) <= 0.25 + 1e-9
            for axis in ("lats", "lons")
            for a, b in pairwise(line[axis])
        )
    assert actual == +expected and actual


def test_isotherms_are_computed_per_ensemble_member(spark, tmp_path):
    run = datetime(2025, 1, 1)
    field = ("2t", "heightAboveGround", 2)
    rows = [
        (run, 6, m, *field, lat, lon, 297.15 - m + 16 * lon)
        for m in range(3)
        for lat in (0, 0.25)
        for lon in (0, 0.25)
    ]
    write_table(
        tmp_path, "ensemble_grid", [*rows[:-1], *rows[:3], (*rows[-1][:-1], NAN)]
    )
    lines = charts.ensemble_spaghetti_lines(spark, str(tmp_path))
    assert_rows(
        lines,
        [
            (run, 6, m, 25.0, 0, False, 2, [0.25, 0.0], [(m + 1) / 16] * 2)
            for m in range(2)
        ],
    )
