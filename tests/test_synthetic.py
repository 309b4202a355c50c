"""Test that synthetic tables follow the specified distributions and are deterministic for a given seed."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tallymill.plans.retail.sales import segment_product_sales
from tallymill.plans.storage import load_tests
from tallymill.sources import synthetic
from tallymill.sources.csv_files import read_csv
from tests.support import (
    assert_rows,
    read_metrics,
    latest_version_path,
    collect_rows,
    sql_rows,
)


def assert_shares(labels, proportions):
    observed = labels.value_counts(normalize=True).to_dict()
    assert observed.keys() == proportions.keys()
    assert all(
        abs(observed[label] - p) < 4 * np.sqrt(p * (1 - p) / len(labels))
        for label, p in proportions.items()
    )


def assert_equally_likely(labels, categories):
    assert_shares(labels, dict.fromkeys(categories, 1 / len(categories)))


def assert_uniform(values, low, high):
    assert low <= values.min() and values.max() <= high
    assert abs(values.mean() - (low + high) / 2) < 4 * (high - low) / np.sqrt(
        12 * len(values)
    )


def assert_uncorrelated(pdf):
    correlations = pdf.corr(numeric_only=True).to_numpy()
    assert np.abs(correlations - np.eye(len(correlations))).max() < 4 / np.sqrt(
        len(pdf)
    )


def count(data_dir, table):
    return sql_rows(data_dir, f"SELECT count(*) FROM {table}")[0][0]


def test_event_log(spark, shared_dir, tmp_path):
    for _ in range(2):
        generated_df = load_tests.generate_event_log(
            spark, shared_dir, output=str(tmp_path)
        )
    log = generated_df.toArrow().to_pandas()
    assert log.row_no.tolist() == list(
        range(count(shared_dir, "user_log"))
    ) and log.notna().all(axis=None)
    assert log.ts.tolist() == [
        datetime(2024, 1, 1) + timedelta(seconds=n) for n in range(len(log))
    ]
    assert_uniform(log.user_id, 1, 99_999)
    assert set(log.item_id) == set(range(1, 1000))
    assert abs(log.value.mean() - 50) < 80 / np.sqrt(
        len(log)
    ) and log.value.std() == pytest.approx(20, rel=0.02)
    assert_equally_likely(
        log.category + log.region, [c + r for c in "ABCD" for r in synthetic.REGIONS]
    )
    assert_uncorrelated(log)
    (output_dir,) = tmp_path.iterdir()
    assert latest_version_path(output_dir).name == "v00000001" and read_metrics(
        output_dir
    )["rows"] == len(log)


def test_sales_table(spark, shared_dir, tmp_path):
    generated_df = load_tests.generate_sales_table(
        spark, shared_dir, output=str(tmp_path)
    )
    sales = generated_df.toArrow().to_pandas()
    assert sorted(sales.row_no) == list(range(count(shared_dir, "purchases")))
    assert (sales.price == sales.price.round(2)).all() and set(sales.quantity) == set(
        range(1, 50)
    )
    for column, high in {
        "product_id": 9_999,
        "price": 1000,
        "quantity": 49,
        "customer_id": 99_999,
    }.items():
        assert_uniform(sales[column], 1, high)
    assert_equally_likely(sales.category, synthetic.SALES_CATEGORIES)
    assert_uncorrelated(sales)
    assert_rows(
        read_csv(
            spark, str(latest_version_path(tmp_path) / "csv"), generated_df.schema
        ),
        generated_df,
    )


def test_star_schema_tables(spark, shared_dir, tmp_path):
    sales = (
        load_tests.generate_star_tables(spark, shared_dir, output=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert sorted(sales.venta_id) == list(range(count(shared_dir, "ventas")))
    assert_shares(sales.pais, {"ES": 0.4, "FR": 0.2, "DE": 0.15, "IT": 0.15, "PT": 0.1})
    assert_equally_likely(sales.producto, synthetic.STAR_PRODUCTS)
    assert_equally_likely(
        sales.drop_duplicates("cliente_id").tipo, synthetic.CLIENT_TYPES
    )
    assert_uniform(sales.importe, 10, 2000)
    assert_uniform(sales.cliente_id, 1, count(shared_dir, "clientes"))
    assert set(sales.fecha) == {
        f"2025-{month:02}-{day:02}" for month in range(1, 13) for day in range(1, 29)
    }
    assert (sales.nombre == "Cliente_" + sales.cliente_id.astype(str)).all()
    assert segment_product_sales(spark, str(latest_version_path(tmp_path))).count() == 7


@pytest.mark.parametrize(
    "generate, preset",
    [(synthetic.event_log, name) for name in synthetic.EVENT_PRESETS]
    + [(synthetic.sales_table, name) for name in synthetic.SALES_PRESETS],
)
def test_output_depends_on_seed_not_partitioning(spark, monkeypatch, generate, preset):
    seed_1_rows, seed_2_rows = (
        collect_rows(generate(spark, 60, seed, preset)) for seed in (1, 2)
    )
    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 3)
    assert collect_rows(generate(spark, 60, 1, preset)) == seed_1_rows != seed_2_rows


def test_rejects_unknown_preset(spark):
    with pytest.raises(ValueError, match="unknown preset"):
        synthetic.event_log(spark, 1, preset="weekly")
