"""Test reports on the small shop dataset against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests import small_shop
from tests.compare import get_physical_plan, collect_sorted
from tests.made_up import timestamp_at
from tillhouse.operators.differences import diff_by_key
from tillhouse.operators.joins import union_all
from tillhouse.plans import (
    audits,
    customers,
    gold,
    history,
    landing,
    marts,
    products,
    sales,
    silver,
    snapshots,
)
from tillhouse.plans.totals import SalesAggregates
from tillhouse.sources.extract import UPLOADS_SCHEMA
from tillhouse.sources.scratch import create_literal_df, materialize

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

EXPECTED_DATASETS = {
    "mart_kpis": [(80, 4, 8, 20.0, 3, 3)],
    "mart_daily_trend": [
        (20240105, date(2024, 1, 5), 68, 2, 5),
        (20240303, date(2024, 3, 3), 12, 2, 3),
    ],
    "mart_by_category": [(None, 0, 2), ("Hogar", 80, 6)],
    "mart_by_channel": [(None, 0, 1, 0.0), ("", 40, 1, 40.0), ("portal", 40, 2, 20.0)],
    "mart_by_segment": [("Premium", 40, 1, 1), ("Retail", 40, 2, 3)],
    "mart_by_country": [(None, 0, 1, 1), ("Perú", 80, 2, 3)],
    "mart_top_customers": [
        (1, 1, "Ana Ruiz", "Perú", "Retail", 40, 2),
        (2, 2, "Luis", "Perú", "Premium", 40, 1),
        (3, 3, "", None, "Retail", 0, 1),
    ],
    "mart_by_city": [
        (None, None, 0, 1, 1, 0.0),
        ("Perú", "", 40, 1, 1, 40.0),
        ("Perú", "Lima", 40, 1, 2, 20.0),
    ],
    "mart_product_ranking": [
        (10, "Silla", "Hogar", 40, 4, 1),
        (11, "Mesa", "Hogar", 40, 2, 1),
        (12, "Regalo", None, 0, 2, 3),
    ],
    "mart_subcategory_ranking": [
        (None, "", 0, 2, 1),
        ("Hogar", "Cocina", 40, 2, 1),
        ("Hogar", "Oficina", 40, 4, 1),
    ],
    "mart_inventory": [
        (10, "Hogar", 6, 4, 40, 4 / 6, 3.0),
        (11, "Hogar", 0, 2, 40, None, None),
        (12, None, 4, 2, 0, 0.5, 4.0),
        (13, "", -2, 0, 0, None, None),
    ],
    "mart_order_status": [
        ("cancelado", 1, 1, 12, 0),
        ("completado", 2, 3, 40, 25),
        ("en_proceso", 1, 2, 28, 28),
    ],
    "mart_discount_impact": [
        (0, 3, 3, 52, 52, 0),
        (Decimal("0.1"), 1, 2, 20, 18, 2),
        (Decimal("0.5"), 1, 1, 20, 10, 10),
        (1, 1, 2, 10, 0, 10),
    ],
    "mart_reconciliation": [
        (100, 28, 2, 28, 0, "match"),
        (101, 25, 2, 40, -15, "differs"),
        (102, None, 1, 12, None, "no_total"),
        (103, 0, 1, 0, 0, "match"),
    ],
    "mart_star_coverage": [
        ("dim_cliente", 4, 3, 6, 0, 0.75),
        ("dim_fecha", 3, 2, 6, 0, 2 / 3),
        ("dim_producto", 4, 3, 6, 0, 0.75),
    ],
}


@pytest.fixture(scope="module")
def bronze(spark):
    return small_shop.bronze(spark)


@pytest.fixture(scope="module")
def clean(bronze):
    return silver.EntityFrames(*map(materialize, silver.build_from_bronze(bronze)))


@pytest.fixture(scope="module")
def star(clean):
    return gold.Star(*map(materialize, gold.build_from_silver(clean)))


@pytest.mark.parametrize(
    "name, dataset",
    [entry for page in marts.DASHBOARD_PAGES.values() for entry in page.items()],
)
def test_dashboard_dataset(star, name, dataset):
    assert collect_sorted(dataset(SalesAggregates(star))) == EXPECTED_DATASETS[name]


def test_primary_and_foreign_key_audits(bronze, clean):
    assert collect_sorted(
        union_all(map(audits.primary_keys, silver.SPECS, bronze))
    ) == [
        ("clientes_raw", 7, 5, 1, 1, 3),
        ("detalle_pedidos_raw", 11, 11, 0, 0, 1),
        ("pedidos_raw", 7, 6, 1, 1, 2),
        ("productos_raw", 6, 5, 1, 1, 2),
    ]
    assert collect_sorted(audits.find_orphan_foreign_keys(bronze, clean)) == [
        ("detalle_pedido", 999, 1, "unknown"),
        ("detalle_producto", 14, 1, "dropped"),
        ("pedido_cliente", 5, 1, "dropped"),
    ]


def test_audits_report_cast_failures_label_variants_and_drift(bronze, clean):
    assert collect_sorted(
        union_all(map(audits.typing_failures, silver.SPECS, bronze))
    ) == [
        ("clientes_raw", "fecha_registro", "file-0", 1, 5),
        ("pedidos_raw", "fecha_pedido", "file-103", 1, 1),
    ]
    assert collect_sorted(audits.find_label_variants(clean)) == [
        ("pais", "Peru", "Perú", 1)
    ]
    drift = collect_sorted(
        audits.compute_feed_drift(bronze)
        .filter("columna = 'segmento'")
        .drop("tabla", "columna")
    )
    assert drift == [(JANUARY, 6, 3, None), (FEBRUARY, 1, 0, pytest.approx(5 / 6))]


def test_audits_report_missing_lines_and_reconcile_totals(clean):
    assert collect_sorted(audits.find_lines_missing_from_fact(clean)) == [
        (7, 104, 10, "no_customer", 10),
        (8, 999, 10, "no_order", 10),
        (9, 101, 14, "no_product", 3),
        (10, 103, 10, "rule", None),
    ]
    assert collect_sorted(audits.reconcile_order_totals(clean.orders, clean.lines)) == [
        (100, 28, 2, 28, 0, "match"),
        (101, 25, 3, 43, -18, "differs"),
        (102, None, 1, 12, None, "no_total"),
        (103, 0, 2, 0, 0, "match"),
        (104, 10, 1, 10, 0, "match"),
        (105, 7, 0, 0, 7, "no_lines"),
        (999, None, 1, 10, None, "no_header"),
    ]


def test_ingestion_lag(bronze):
    lag_df = (
        audits.compute_ingestion_lag(bronze)
        .filter("tabla = 'productos_raw'")
        .drop("tabla")
    )
    assert collect_sorted(lag_df) == [
        (JANUARY, 1, 5, 1.0, 1.0, None),
        (FEBRUARY, 1, 1, 1.0, 1.0, 30),
    ]


def test_reports_as_of_order_date(bronze, star):
    valid_customers_df = silver.CUSTOMERS.valid_deliveries(bronze.customers)
    versions_df = history.build_customer_versions(
        history.get_customer_observations(valid_customers_df)
    )
    assert collect_sorted(
        history.compute_sales_by_segment_as_of(star, versions_df)
    ) == [
        (None, "Retail", 1, 0, 0),
        ("Chile", "Premium", 1, 12, 12),
        ("Perú", "Premium", 2, 40, 0),
        ("Perú", "Retail", 2, 28, 0),
    ]
    expected_deviations = [
        (4, 11, date(2024, 1, 5), 30, 20, 10),
        (5, 10, date(2024, 3, 3), 12, 20, -8),
    ]
    assert (
        collect_sorted(history.find_price_deviations(star, bronze.products))
        == expected_deviations
    )


def test_order_lifecycle(bronze, clean):
    hour_exprs = [
        f"(double({milestone}_en) - {timestamp_at(0).timestamp()}) / 3600"
        for milestone in ("recibido", "cancelado", "ultima_linea")
    ]
    lifecycle_df = snapshots.build_order_lifecycle(bronze.orders, clean.lines).filter(
        "order_id IN (100, 102, 105)"
    )
    assert collect_sorted(
        lifecycle_df, "order_id", *hour_exprs, "horas_hasta_cierre", "lineas"
    ) == [
        (100, 100, None, 105, 10, 2),
        (102, 1500, 1500, 1500, 0, 1),
        (105, 103, None, None, 0, 0),
    ]


def test_monthly_stock_snapshot_and_buyer_flows(bronze, star):
    assert collect_sorted(snapshots.build_monthly_stock_snapshot(bronze.products)) == [
        (None, JANUARY, 1, 4, 20),
        (None, FEBRUARY, 1, 4, 20),
        ("", JANUARY, 1, 0, 0),
        ("", FEBRUARY, 1, 0, 0),
        ("Hogar", JANUARY, 2, 6, 60),
        ("Hogar", FEBRUARY, 2, 1, 20),
    ]
    expected_flows = [
        (JANUARY, 2, 2, 0, 0, 0),
        (FEBRUARY, 0, 0, 0, 0, 2),
        (MARCH, 2, 1, 0, 1, 0),
    ]
    assert collect_sorted(customers.compute_monthly_buyer_flows(star)) == expected_flows


def test_reorder_points(bronze):
    one_sigma_level = 0.8413447460685429
    reorder_points = collect_sorted(
        products.compute_reorder_points(
            bronze, date(2024, 1, 6), days=2, lead_days=4, service_level=one_sigma_level
        )
    )
    assert reorder_points == [
        (10, 1.5, 1.5, pytest.approx(9), 1, True),
        (11, 1.0, 1.0, pytest.approx(6), 0, True),
    ]


def test_demand_excludes_future_and_later_cancelled_orders(spark):
    orders = [
        (1400, 106, 1, "2042-01-05", "portal", "completado", 1.0),
        (1400, 101, 2, None, None, "cancelado", None),
    ]
    reorder_points_df = products.compute_reorder_points(
        small_shop.bronze(spark, orders, [(1400, 12, 106, 13, 9, 1.0, 0.0)]), days=100
    )
    expected = [(10, 0.02, True), (11, 0.01, True), (12, 0.02, False)]
    assert (
        collect_sorted(reorder_points_df, "product_key", "demanda_diaria", "reponer")
        == expected
    )
    plan = get_physical_plan(reorder_points_df).splitlines()
    [date_filter_index] = [
        i for i, line in enumerate(plan) if "Filter" in line and "2023-11-25" in line
    ]
    assert "Window" in plan[date_filter_index + 1]


def test_sales_bridge(spark):
    orders = [
        (9000, 200, 1, "2025-01-01", "", "cancelado", 1.0),
        (9000, 201, 1, "2027-01-01", "", "cancelado", 1.0),
    ]
    lines = [
        (9000, 20, 200, 10, 3, 11.0, 0.1),
        (9000, 21, 200, 13, 1, 1.0, 0.0),
        (9000, 22, 201, 10, 1, 1.0, 0.0),
    ]
    bridge_df = sales.build_sales_bridge(
        gold.build_from_silver(
            silver.build_from_bronze(small_shop.bronze(spark, orders, lines))
        )
    )
    assert collect_sorted(bridge_df) == [
        (2025, None, 0, 0, 0, 0, 0, 0, 0),
        (2025, "", 0, 1, 1, 0, 0, 0, 0),
        (2025, "Hogar", 80, Decimal("29.70"), 0, -40, -10.5, 1.5, Decimal("-1.30")),
    ]


def test_detects_duplicate_files_and_pending_corrections(spark):
    original = '[{"order_id": 1}, {"order_id": 2, "total_pedido": 5}, {"order_id": 3}]'
    corrected = '[{"order_id": 4}, {"order_id": 2, "total_pedido": 6}, {"order_id": 1}, {"order_id": 1}, {}]'
    files = [
        ("a", original),
        ("b", original),
        ("a", corrected),
        ("b", original),
        ("c", "[]"),
        ("d", "[]"),
    ]
    rows = [
        (i, "pedidos", path, timestamp_at(i), text)
        for i, (path, text) in enumerate(files)
    ]
    uploads_df = create_literal_df(spark, rows, UPLOADS_SCHEMA)
    assert collect_sorted(landing.find_duplicate_files(uploads_df)) == [
        ("pedidos", "b", "a", 3)
    ]
    expected_corrections = [
        ("a", 2, "changed"),
        ("a", 3, "withdrawn"),
        ("a", 4, "added"),
    ]
    assert (
        collect_sorted(landing.find_pending_corrections(uploads_df).drop("entidad"))
        == expected_corrections
    )


def test_diff_distinguishes_null_from_empty_string(spark):
    before_df = create_literal_df(
        spark, [(1, None, 1), (2, None, 1), (3, "x", 1)], "id int, z string, a int"
    )
    after_df = create_literal_df(
        spark, [(1, None, 1), (2, "", 2), (4, None, None)], "id int, z string, a int"
    )
    actual = collect_sorted(
        diff_by_key(before_df, after_df, "id"), "clave", "cambio", "columnas"
    )
    assert actual == [(2, "changed", "a,z"), (3, "removed", None), (4, "added", None)]
