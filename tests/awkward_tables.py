"""Small input tables covering edge cases. All rows are synthetic, and the malformed ones are intentional.

Each table is a directory of files with shuffled rows, including one empty file. The data is skewed so that one key
holds about a third of the rows.
"""

import random
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.tables import SCHEMAS, table_path
from tests.support import INF, NAN

# Start of daylight saving time in the test time zone: the following hour does not exist.
DST_TRANSITION = datetime(2024, 3, 31, 2)

MISSING_VALUES = [None, NAN, INF, -INF]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "a/b=50%",
    "家電 📦",
    "007",
    "null",
]
EDGE_CASE_DATES = [
    "2025-03-07",
    "2024-02-29",
    "2025-02-29",
    "2025-3-7",
    "2025-03-07 ",
    "2025-03-07\n",
    "0000-01-01",
    None,
]
HEADER = "order_id,product_id,category,price,quantity,country,timestamp"
BAD_LINES = [
    "",
    " \t",
    HEADER,
    "1,2,Home,3.5,4,Spain",
    "1,2,Home,3.5,4,Spain,2024-01-01 00:00:00,gift",
    '1,2,"Home,3.5,4,Spain,2024-01-01 00:00:00',
    '1,2,Ho"me,3.5,4,Spain,2024-01-01 00:00:00',
    '1,2,"Home"x,3.5,4,Spain,2024-01-01 00:00:00',
    *(
        f"{number},2,Electronics,3.5,4,Spain,"
        for number in ("+1", " 1", "1.0", "9223372036854775808", "١", "-")
    ),
    *(
        f"1,2,Electronics,{price},4,Spain,"
        for price in ("1e3", "NaN", ".5", "5.", "3.5 ", "5d", '"1,5"')
    ),
    *(
        f"1,2,Home,3.5,4,Spain,{ts}"
        for ts in ("2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01")
    ),
]
GOOD_LINES = [
    ",,,,,,",
    '"","","","","","",""',
    '"-9223372036854775808","007","Electronics","50","-2","Korea, South","2024-03-31 02:30:00"',
    '9223372036854775807,-0,"12"" ""LP""",1000.00,1,"""",2024-02-29 23:59:59',
    "1,2, Electronics,200,,\uffff$1\\,1969-12-31 23:59:59",
    f'1,2,"{"long, " * 3000}",0,1,Electronics,',
]
FIELDS = [
    ("t", "isobaricInhPa", 500),
    ("gh", "isobaricInhPa", 500),
    ("gh", "isobaricInhPa", 850),
    ("u", "isobaricInhPa", 850),
    ("v", "isobaricInhPa", 850),
    ("z", "isobaricInhPa", 700),
    ("2t", "heightAboveGround", 2),
    ("prmsl", "meanSea", 0),
    ("tp", "surface", 0),
]
EDGE_VALUES = {
    "gh": [5400.0, 5440.0, 5880.0, 5880.01, 0.0],
    "prmsl": [99000.0, 99400.0, 102600.1],
    "tp": [0.0, 50.0, 51.0],
}
NODES = [
    (90.0, 0.0),
    (80.0, 180.0),
    (40.0, 359.75),
    (40.0, 0.0),
    (35.0, 350.0),
    (20.0, 179.75),
    (-0.25, 5.0),
]


def _generate_user_log(pick: random.Random) -> Iterator[tuple]:
    for seq in pick.sample(range(-(2**62), 2**62, 2**40), 600):
        ts = DST_TRANSITION + timedelta(
            minutes=15 * pick.randint(-12, 12), microseconds=pick.choice([0, 0, 1, -1])
        )
        yield (
            seq,
            pick.choice([ts] * 12 + [None, datetime(1969, 12, 31, 23, 59, 59, 999999)]),
            pick.choice(
                [7, 7, -(2**63), None, pick.randint(-20, 20), pick.randint(0, 2**40)]
            ),
            pick.choice([None, pick.randint(0, 500)]),
            pick.choice([1, None, pick.randint(0, 30)]),
            pick.choice(["view", "view", "View", None, ""]),
            pick.choice(EDGE_CASE_STRINGS),
            pick.choice(["North"] * 6 + EDGE_CASE_STRINGS),
            pick.choice(
                [pick.uniform(-100, 100)] * 10 + [0.0, -0.0, 1e-300, *MISSING_VALUES]
            ),
        )
    yield 1, DST_TRANSITION, None, None, None, "no values", None, "no users", NAN


def _generate_purchases(pick: random.Random) -> Iterator[tuple]:
    for purchase_id in pick.sample(range(-200, 40_000), 403):
        yield (
            purchase_id,
            pick.choice(
                [
                    None,
                    DST_TRANSITION
                    + timedelta(
                        days=pick.randint(-2, 2), microseconds=pick.randint(0, 9)
                    ),
                ]
            ),
            pick.choice([1, None, pick.randint(0, 255)]),
            pick.choice(
                ["Electronics"] * 8
                + [
                    "electronics",
                    "Home",
                    "x" * 400,
                    "__HIVE_DEFAULT_PARTITION__",
                    *EDGE_CASE_STRINGS,
                ]
            ),
            pick.choice(
                [pick.randint(1, 999_999) / 1000] * 8
                + [0.0, -5.0, 50.0, 200.0, 500.0, 1000.0, 16383.999, *MISSING_VALUES]
            ),
            pick.choice([None, 0, -1, 50, 51, pick.randint(1, 49)]),
            pick.choice([7, None, 2**53 + pick.randint(0, 5)]),
            pick.choice(
                ["Spain"] * 8 + ["spain", "～", "\U0001f600", *EDGE_CASE_STRINGS]
            ),
            pick.choice([f"note {purchase_id}"] * 20 + EDGE_CASE_STRINGS),
        )


def _generate_shop_csv(pick: random.Random) -> Iterator[tuple]:
    simple_lines = [
        f"{n},{n},Electronics,{pick.randint(1, 1100)}.25,3,Spain,2024-01-01 10:00:00"
        for n in range(40)
    ]
    file_contents = [
        [],
        [""],
        GOOD_LINES,
        simple_lines,
        simple_lines + BAD_LINES + GOOD_LINES,
        *([line] for line in BAD_LINES[8:14]),
    ]
    for file_id, lines in enumerate(file_contents):
        yield from (
            (file_id, line_no, line)
            for line_no, line in enumerate([HEADER, *lines], start=1)
        )


def _generate_ventas(pick: random.Random) -> Iterator[tuple]:
    for venta_id in range(300):
        row = (
            venta_id,
            pick.choice(["ES"] * 6 + ["es", "ES ", "FR", "PT", "", None]),
            pick.choice(
                ["fußpedal", "cable 🔌", "", None, f"rare {pick.randint(0, 20)}"]
            ),
            pick.choice(
                [
                    0.01,
                    0.02,
                    -0.01,
                    -0.02,
                    1.005,
                    476.19,
                    476.2,
                    1e9 + 0.5,
                    *MISSING_VALUES,
                ]
            ),
            pick.choice(EDGE_CASE_DATES),
            pick.choice([1, 1, 2, 3, 99, -(2**63), None]),
        )
        yield from [row] * pick.choice([1, 1, 2])


def _generate_clientes(_: random.Random) -> Iterator[tuple]:
    for cliente_id, age in enumerate([None, -1, 0, 17, 18, 64, 65, 2**40], start=1):
        yield cliente_id, None, ["Premium", "premium", "premium", None][
            cliente_id % 4
        ], age


def _generate_taxi_trips(pick: random.Random) -> Iterator[tuple]:
    def random_amount() -> float | None:
        return pick.choice(
            [pick.uniform(-5, 60)] * 6 + [0.0, -0.0, 2.0, *MISSING_VALUES]
        )

    for trip_id in pick.sample(range(10**6), 300):
        zone = pick.choice([132, None, pick.randint(1, 20)])
        passenger_count = pick.choice([None, -1, 0, 1, 6])
        categoricals = (
            None,
            pick.choice(["Y", "N", "", None]),
            zone,
            trip_id % 15,
            pick.choice([1, 2, None]),
        )
        yield trip_id, 1, DST_TRANSITION, None, passenger_count, random_amount(), *categoricals, random_amount(), 0.5, random_amount(), None, random_amount()


def _generate_documents(_: random.Random) -> Iterator[tuple]:
    texts = [
        None,
        "",
        " ",
        "The the THE  the.",
        "a\tb\u00a0c\u2028d\u0085e\u200bf\x1cg \n",
        "ΤΕΛΟΣ ΣΤΟ İstanbul É é",
        " a b ",
    ]
    return ((doc_id, text, None, None, None) for doc_id, text in enumerate(texts * 2))


def _generate_kernel_points(pick: random.Random) -> Iterator[tuple]:
    point_ids = pick.sample(range(-(10**12), 10**12), 330)
    for point_id in point_ids:
        vec = [round(pick.gauss(0, 1), 3) for _ in range(10)]
        invalid_vecs = [
            None,
            [],
            vec[:9],
            [*vec, 0.0],
            *([missing, *vec[1:]] for missing in MISSING_VALUES),
        ]
        yield (
            point_id,
            pick.choice([1, pick.randint(2, 6), pick.randint(7, 90)]),
            pick.choice(
                [point_ids[0], pick.choice(point_ids), pick.choice([None, 0, point_id])]
            ),
            pick.choice([vec] * 40 + [[0.5] * 10] * 5 + invalid_vecs),
            pick.choice([vec[0] + 0.3 * vec[1]] * 20 + MISSING_VALUES),
        )


def _generate_bare_points(pick: random.Random) -> Iterator[tuple]:
    vectors = [[1e200] * 10, *(row[3] for row in _generate_kernel_points(pick))]
    return zip(pick.sample(range(-50, 50), 70), vectors)


def _random_weather_value(pick: random.Random, short_name: str) -> float | None:
    edge_values = EDGE_VALUES.get(
        short_name, [298.15, 283.15] if "t" in short_name else [0.0, 3.0, -4.0, 27.0]
    )
    return pick.choice(
        [
            pick.choice(edge_values),
            pick.choice(edge_values) + round(pick.uniform(-9, 9), 2),
        ]
        * 12
        + MISSING_VALUES
    )


def _forecast_run_steps() -> Iterable[tuple[datetime, int]]:
    return product(
        [DST_TRANSITION + timedelta(hours=hours) for hours in (0, 6, 24)], (0, 6, 24)
    )


def _generate_forecast_grid(pick: random.Random) -> Iterator[tuple]:
    for run_time, step in _forecast_run_steps():
        fields_near_850 = [
            ("t", "isobaricInhPa", level)
            for level in pick.choice([(850, 875), (825, 875), (800, 925)])
        ]
        for field, node in product([*FIELDS, *fields_near_850], NODES):
            yield from [
                (run_time, step, *field, *node, _random_weather_value(pick, field[0]))
            ] * pick.choice([0, 1, 1, 1, 1, 1, 3])


def _generate_ensemble_grid(pick: random.Random) -> Iterator[tuple]:
    for (run_time, step), field, node in product(
        _forecast_run_steps(), [FIELDS[6], FIELDS[8], FIELDS[0]], NODES[:4]
    ):
        is_complete = pick.random() < 0.5
        for member in range(31 if is_complete else pick.randint(1, 4)):
            valid_value = pick.choice([298.15, 283.15, pick.uniform(280, 305)])
            value = (
                valid_value if is_complete else _random_weather_value(pick, field[0])
            )
            yield from [(run_time, step, member, *field, *node, value)] * pick.choice(
                [1, 1, 2]
            )


def _generate_forecast_messages(pick: random.Random) -> Iterator[tuple]:
    for message_id in pick.sample(range(-500, 500), 200):
        run_time, field = DST_TRANSITION + timedelta(
            hours=pick.choice([24, 28])
        ), pick.choice(FIELDS[:2] + FIELDS[5:7])
        grid_origin = pick.choice(
            [
                (40.25, 359.5),
                (40.0, 359.75),
                (46.25, 9.75),
                (34.25, 344.75),
                (0.25, 179.75),
            ]
        )
        n_lat, n_lon = pick.randint(1, 3), pick.randint(1, 4)
        values = [_random_weather_value(pick, field[0]) for _ in range(n_lat * n_lon)]
        values = pick.choice([values] * 6 + [None, values[1:], [*values, 1.0]])
        yield message_id, run_time, run_time, pick.choice(
            [0, 3, 24]
        ), *field, *grid_origin, n_lat, n_lon, values
    yield 501, DST_TRANSITION, DST_TRANSITION, 12, *FIELDS[
        0
    ], 40.0, 0.0, 2**16, 2**16, []


def _generate_climatology(pick: random.Random) -> Iterator[tuple]:
    for field, month, node in product(FIELDS[1:3], (3, 4), NODES):
        yield *field, month, *node, _random_weather_value(pick, "gh")


def _places(pick: random.Random) -> Iterator[tuple]:
    coordinates = [
        (39.875, -0.125),
        (40.125, 0.0),
        (40.1, -0.126),
        (40.0, 719.9),
        (90.1, 0.0),
        (999.0, 0.0),
        (80.0, -180.0),
    ]
    coordinates += (
        [(40.0, 0.01)] * 250
        + [(missing, 0.0) for missing in MISSING_VALUES]
        + [(40.0, missing) for missing in MISSING_VALUES]
    )
    return (
        (place_id, pick.choice(EDGE_CASE_STRINGS), *lat_lon)
        for place_id, lat_lon in enumerate(coordinates)
    )


_TABLE_GENERATORS = {
    "user_log": _generate_user_log,
    "purchases": _generate_purchases,
    "shop_csv": _generate_shop_csv,
    "ventas": _generate_ventas,
    "clientes": _generate_clientes,
    "taxi_trips": _generate_taxi_trips,
    "documents": _generate_documents,
    "kernel_points": _generate_kernel_points,
    "left_points": _generate_bare_points,
    "right_points": _generate_bare_points,
    "forecast_grid": _generate_forecast_grid,
    "ensemble_grid": _generate_ensemble_grid,
    "forecast_messages": _generate_forecast_messages,
    "climatology": _generate_climatology,
    "places": _places,
}


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Convert tuples to an Arrow table, which leaves timezone-naive timestamps unchanged."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_table(
    base_dir: Path | str, table_name: str, rows: Iterable[tuple], n_files: int = 1
) -> None:
    """Append rows to the named input table as ``n_files`` Parquet files."""
    rows = list(rows)
    path = Path(table_path(str(base_dir), table_name))
    path.mkdir(parents=True, exist_ok=True)
    n_existing_files = len(list(path.iterdir()))
    for i in range(n_files):
        pq.write_table(
            to_arrow_table(rows[i::n_files], SCHEMAS[table_name]),
            path / f"part-{n_existing_files + i}.parquet",
        )


def write_edge_case_tables(base_dir: Path) -> None:
    """Generate all edge-case input tables and write them under ``base_dir``."""
    for table_name, generate_rows in _TABLE_GENERATORS.items():
        rng = random.Random(table_name)
        rows = list(generate_rows(rng))
        rng.shuffle(rows)
        write_table(base_dir, table_name, rows, n_files=3)
        write_table(base_dir, table_name, [])
