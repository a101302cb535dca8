"""Test that sketch-based reports match exact results within their error bounds."""

from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import Row

from tests.compare import connect, run_reference_sql
from tillhouse.model import ENTITIES

pytestmark = pytest.mark.parametrize("data_set", ["sf0.001", "sf0.1", "awkward"])


@pytest.fixture
def data_dir(data_sets, data_set):
    return data_sets[data_set]


@pytest.fixture
def result(result_of, query, data_set) -> list[Row]:
    return [Row(**row) for row in result_of(query, data_set).to_pylist()]


def assert_counts_are_close(count_pairs: list[tuple[int, int]]) -> None:
    within_tolerance = [
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in count_pairs
    ]
    assert sum(within_tolerance) >= 0.95 * len(count_pairs)
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 5) for estimate, exact in count_pairs
    )


@pytest.mark.parametrize("query", ["approx_rolling_buyers"])
def test_rolling_buyers(result, data_dir):
    daily_sql = "SELECT fecha_pedido, canal_venta, sum(monto_total), list(DISTINCT customer_key) FROM result GROUP BY ALL"
    rows = [
        tuple(row.values())
        for row in run_reference_sql(data_dir, "fact_ventas", daily_sql).to_pylist()
    ]
    daily_stats = {
        (day, channel): (sales, buyers) for day, channel, sales, buyers in rows
    }
    assert len(result) == len(daily_stats) and {
        (row.fecha, row.canal_venta) for row in result
    } == set(daily_stats)
    count_pairs = []
    for row in result:
        window = [
            daily_stats.get((row.fecha - timedelta(days_ago), row.canal_venta), (0, []))
            for days_ago in range(30)
        ]
        assert row.ventas_30d == sum(sales for sales, _ in window)
        count_pairs.append(
            (row.clientes_30d, len(set().union(*(buyers for _, buyers in window))))
        )
    assert_counts_are_close(count_pairs)


@pytest.mark.parametrize("query", ["approx_hot_products"])
def test_hot_products(result, data_dir):
    counts = pd.read_parquet(
        f"{data_dir}/detalle_pedidos_raw.parquet"
    ).product_id.value_counts()
    expected = {
        (product_id, line_count, counts.sum())
        for product_id, line_count in counts[counts * 100 >= counts.sum()].items()
    }
    assert expected
    assert sorted(result) == sorted(expected)


@pytest.mark.parametrize("query", ["approx_column_profile"])
def test_column_profile(result, data_dir):
    profile = {(row.tabla, row.columna): row for row in result}
    assert len(profile) == 27
    count_pairs = []
    with connect(data_dir) as connection:
        for entity in ENTITIES:
            for field, data_type in entity.fields.items():
                string_aggs = (
                    f"count(*) FILTER (trim({field}, ' ') = ''), max(length({field}))"
                )
                exact_aggs = f"count(*), count(*) - count({field}), {string_aggs if data_type == 'string' else 'NULL, NULL'}"
                statement = f"SELECT {exact_aggs}, count(DISTINCT {field}) FROM {entity.raw_table}"
                [(*expected, distinct_count)] = connection.sql(statement).fetchall()
                row = profile[entity.raw_table, field]
                assert [row.filas, row.nulos, row.vacios, row.longitud_max] == expected
                count_pairs.append((row.distintos, distinct_count))
    assert_counts_are_close(count_pairs)
