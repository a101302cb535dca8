"""Test that models and reports recover known signals from small synthetic datasets that include edge cases."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.compare import collect_sorted
from tillhouse.learning import clusters, demand, recommendations, risk
from tillhouse.plans import gold, marts
from tillhouse.plans.gold import Star
from tillhouse.plans.totals import SalesAggregates
from tillhouse.sources.scratch import create_literal_df, materialize

CUTOFF_DATE = date(2024, 10, 1)
PLACEHOLDER_DATE = date(1970, 1, 1)


def days_ago(days: int) -> date:
    return CUTOFF_DATE - timedelta(days)


def create_star(spark, sales: list[tuple], categories: dict[int, str | None]) -> Star:
    """Build a star schema from (customer, product, date, units) tuples, each a single-line order with unit price 1."""
    schema = "order_id bigint, customer_key bigint, product_key bigint, fecha_pedido date, cantidad int"
    lines = create_literal_df(
        spark, [(order_id, *sale) for order_id, sale in enumerate(sales)], schema
    )
    derived_columns = [
        "cast(cantidad AS decimal(18,2)) AS monto_total",
        "int(date_format(fecha_pedido, 'yMMdd')) AS date_key",
    ]
    fact = materialize(lines.selectExpr("*", *derived_columns).coalesce(2))
    customers = fact.selectExpr("customer_key", "'Retail' AS segmento").distinct()
    products = create_literal_df(
        spark, list(categories.items()), "product_key bigint, categoria string"
    )
    return Star(customers, products, gold.build_date_dimension(fact), fact)


def test_recommendations_rank_similar_customers_purchases_above_global_best_seller(
    spark,
):
    categories = {
        1: "Hogar",
        2: "Hogar",
        3: "Hogar",
        4: None,
        5: None,
        6: None,
        7: "Hogar",
    }
    purchases = {
        customer: [1, 2, 3] if customer < 310 else [4, 5, 6] for customer in range(600)
    }
    purchases |= {-1: [1, 1, 2], -2: [4], -3: [1, 2, 3, 4, 5, 6]}
    sales = [
        (customer, product, days_ago(1), 1)
        for customer, products in purchases.items()
        for product in products
    ]
    recommended_df = recommendations.recommend_products(
        create_star(spark, [*sales, (-4, 7, CUTOFF_DATE, 1)], categories),
        CUTOFF_DATE,
        count=3,
    )
    assert collect_sorted(
        recommended_df.filter("customer_key < 0").drop("puntaje")
    ) == [
        (-2, 1, 5),
        (-2, 2, 6),
        (-2, 3, 1),
        (-1, 1, 3),
        (-1, 2, 4),
        (-1, 3, 5),
    ]


def test_cancellation_risk_identifies_high_risk_channel(spark):
    cancellations_per_ten = {"risky": 8, "safe": 1}
    closed_orders = [
        (
            days_ago(age),
            channel,
            "cancelado" if i % 10 < num_cancelled else "completado",
            Decimal(20),
        )
        for age in (5, 0)
        for channel, num_cancelled in cancellations_per_ten.items()
        for i in range(200)
    ]
    edge_cases = [
        (CUTOFF_DATE, None, "cancelado", None),
        (CUTOFF_DATE, "unseen", "completado", Decimal(-1)),
        (None, "safe", "cancelado", None),
    ]
    rows = [
        (order_id, order_id, *values)
        for order_id, values in enumerate(closed_orders + edge_cases)
    ]
    columns = "fecha_pedido date, canal_venta string, estado_pedido string, total_pedido decimal(18,2)"
    orders = create_literal_df(
        spark, rows, f"order_id bigint, customer_id bigint, {columns}"
    )
    customers = orders.selectExpr(
        "customer_id", "'Retail' AS segmento", "date(NULL) AS fecha_registro"
    )
    scored_df = risk.cancellation_risk(orders, customers, CUTOFF_DATE).join(
        orders, "order_id"
    )
    probabilities = dict(scored_df.groupBy("canal_venta").avg("probabilidad").collect())
    assert (probabilities["risky"], probabilities["safe"]) == pytest.approx(
        (0.8, 0.1), abs=0.03
    )
    assert 0 < probabilities[None] < 1 and 0 < probabilities["unseen"] < 1


def test_churn_risk_separates_repeat_and_one_time_buyers(spark):
    repeat_sales = [
        (customer, 1, days_ago(age), 1)
        for customer in range(30)
        for age in range(-80, 700, 30)
    ]
    one_time_sales = [
        (customer, 1, days_ago(7 * customer), 1) for customer in range(30, 100)
    ]
    edge_cases = [(100, 1, PLACEHOLDER_DATE, 1), (101, 1, CUTOFF_DATE, 1)]
    result = collect_sorted(
        risk.churn_risk(
            create_star(spark, repeat_sales + one_time_sales + edge_cases, {1: None}),
            CUTOFF_DATE,
        )
    )
    assert [(customer, inactive) for customer, inactive, _ in result] == [
        (key, key >= 30) for key in range(101)
    ]
    assert all(abs(probability - inactive) < 0.1 for _, inactive, probability in result)


def test_demand_forecast_captures_weekly_seasonality(spark):
    days = [days_ago(age) for age in range(-28, 200)]
    sales = [
        (1, product, day, product * (300 if day.weekday() == 5 else 100))
        for product in (1, 2)
        for day in days
    ]
    star = create_star(
        spark,
        [*sales, (1, 3, PLACEHOLDER_DATE, 2**31 - 1)],
        {1: "Hogar", 2: None, 3: ""},
    )
    result = demand.demand_forecast(star, CUTOFF_DATE).collect()
    assert len(result) == 3 * 28
    assert [row.pronostico for row in result] == pytest.approx(
        [row.unidades for row in result], rel=0.01
    )


def test_identical_customers_share_a_cluster_despite_two_constant_features(spark):
    sales = [(customer, 1, CUTOFF_DATE, 10 ** (customer % 5)) for customer in range(50)]
    clustered_df = clusters.customer_clusters(create_star(spark, sales, {1: None}))
    assert [
        label
        for label, _ in collect_sorted(
            clustered_df.select("grupo", "ventas").distinct()
        )
    ] == [0, 1, 2, 3, 4]


def test_coverage_counts_fact_rows_with_orphaned_product_keys(spark):
    star = create_star(
        spark,
        [(1, 1, CUTOFF_DATE, 1), (1, 9, CUTOFF_DATE, 1), (1, 9, CUTOFF_DATE, 1)],
        {1: None, 2: None},
    )
    coverage = marts.star_coverage(SalesAggregates(star))
    assert collect_sorted(coverage.filter("tabla = 'dim_producto'")) == [
        ("dim_producto", 2, 1, 3, 2, 0.5)
    ]
