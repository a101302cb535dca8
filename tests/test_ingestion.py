"""Bronze, from files in a real landing folder. All contents, the broken ones too, are made up for the tests."""

import os
from datetime import UTC, date, datetime

import pytest

from tests.compare import collect_sorted
from tests.made_up import timestamp_at, write_landing_file
from tillhouse.model import ORDERS, PRODUCTS
from tillhouse.plans.landing import (
    infer_fields,
    extract_rescued_values,
    with_inferred_fields,
)
from tillhouse.sources.catalog import Namespaces, get_table_properties
from tillhouse.sources.extract import UPLOADS_SCHEMA
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import create_literal_df
from tillhouse.streaming.bronze import BronzeTable, EvolvingBronzeTable

HEADER = ",".join(PRODUCTS.fields)
parametrize_bronze_tables = pytest.mark.parametrize(
    "kind", [BronzeTable, EvolvingBronzeTable]
)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, f"{tmp_path}/landing")


@parametrize_bronze_tables
def test_ingests_raw_csv_records_with_lineage(spark, tmp_path, landing, kind):
    lines = [
        "",
        HEADER,
        '1," Mesa, ""XL"" ",HOGAR,"",1.005,Sur,3,extra',
        "",
        'N/D,#silla,,,"12,50"',
        "2",
    ]
    file_path = write_landing_file(landing.path, PRODUCTS, "a.csv", "\r\n".join(lines))
    os.utime(file_path, (0, timestamp_at(5).timestamp()))
    table = kind(spark, str(tmp_path), PRODUCTS)
    started_at = datetime.now(UTC).timestamp()
    table.ingest(landing)
    assert collect_sorted(table.read(), *PRODUCTS.fields) == [
        (None, "#silla", None, None, None, None, None),
        (1, ' Mesa, "XL" ', "HOGAR", None, 1.005, "Sur", 3),
        (2, None, None, None, None, None, None),
    ]
    lineage_exprs = [
        "_source_file",
        "double(_source_modification_time)",
        f"double(_ingested_at) >= {started_at}",
    ]
    assert set(collect_sorted(table.read(), *lineage_exprs)) == {
        (f"file:{file_path}", timestamp_at(5).timestamp(), True)
    }


@parametrize_bronze_tables
def test_keeps_rows_with_invalid_json_values_but_skips_truncated_files(
    spark, tmp_path, landing, kind
):
    records = '{"total_pedido": "N/D", "order_id": 1, "canal_venta": "\\u00f3"}, {"ORDER_ID": 2, "customer_id": 1.5}'
    write_landing_file(landing.path, ORDERS, "whole.json", f"[\n{records}\n]")
    write_landing_file(landing.path, ORDERS, "cut.json", f"[\n{records}")
    table = kind(spark, str(tmp_path), ORDERS)
    table.ingest(landing)
    assert collect_sorted(table.read(), *ORDERS.fields) == [
        (None,) * 6,
        (1, None, None, "ó", None, None),
    ]


@parametrize_bronze_tables
def test_ingests_each_path_once_regardless_of_file_age(spark, tmp_path, landing, kind):
    def ingest_and_collect() -> list[tuple]:
        table = kind(spark, str(tmp_path), ORDERS)
        table.ingest(landing, max_bytes_per_batch=20)
        return collect_sorted(table.read(), "order_id")

    assert ingest_and_collect() == []
    write_landing_file(landing.path, ORDERS, "a.json", '[{"order_id": 1}]')
    write_landing_file(landing.path, ORDERS, "2025/b.json", '[{"order_id": 2}]')
    assert ingest_and_collect() == ingest_and_collect() == [(1,), (2,)]
    write_landing_file(landing.path, ORDERS, "a.json", '[{"order_id": 9}]')
    os.utime(
        write_landing_file(landing.path, ORDERS, "old.json", '[{"order_id": 3}]'),
        (0, timestamp_at(0).timestamp()),
    )
    assert ingest_and_collect() == [(1,), (2,), (3,)]


def test_schema_evolution_adds_columns_without_rewriting_files(
    spark, tmp_path, landing
):
    table = EvolvingBronzeTable(spark, str(tmp_path), ORDERS)
    namespaces = Namespaces.prefixed("widening_test_")
    write_landing_file(landing.path, ORDERS, "a.json", '[{"order_id": 1}]')
    table.ingest(landing)
    table.publish(namespaces)
    original_files = set(table.read().inputFiles())
    write_landing_file(
        landing.path,
        ORDERS,
        "b.json",
        '[{"order_id": 2, "cupon": " X ", "Cupon": "y", "a.b c": 7}]',
    )
    table.ingest(landing)
    table.publish(namespaces)
    columns = table.added_columns()
    published_df = spark.table("widening_test_bronze.pedidos_raw")
    rows = collect_sorted(
        published_df, "order_id", columns["cupon"], columns["Cupon"], columns["a.b c"]
    )
    assert rows == [(1, None, None, None), (2, " X ", "y", "7")]
    assert original_files < set(table.read().inputFiles())
    assert (
        get_table_properties(spark, "widening_test_bronze.pedidos_raw")["source_format"]
        == "json"
    )


@parametrize_bronze_tables
def test_bronze_and_reports_parse_edge_case_text_consistently(
    spark, tmp_path, landing, kind
):
    names = {1: "Mesa\rXL", 2: '"a, b" ', 3: '"sin cierre', 4: '"'}
    lines = [
        f"{product_id},{name},hogar,x,2.0,Sur,3" for product_id, name in names.items()
    ]
    write_landing_file(
        landing.path, PRODUCTS, "a.csv", "\ufeff" + "\r\n".join([HEADER, *lines]) + "\r"
    )
    write_landing_file(
        landing.path,
        ORDERS,
        "a.json",
        '[{"canal_venta": 10.10, "estado_pedido": "a\\": 1.0", "fecha_pedido": -1e3}]',
    )
    products, orders = (
        kind(spark, str(tmp_path), entity, keep_rescued=True)
        for entity in (PRODUCTS, ORDERS)
    )
    for table in (products, orders):
        table.ingest(landing)
        assert table.rescued.read().isEmpty()
    expected = [
        (product_id, name, 2.0, 3) for product_id, name in (names | {2: "a, b"}).items()
    ]
    assert (
        collect_sorted(
            products.read(),
            "product_id",
            "nombre_producto",
            "precio_unitario",
            "stock_actual",
        )
        == expected
    )
    assert collect_sorted(
        orders.read(), "canal_venta", "estado_pedido", "fecha_pedido"
    ) == [("10.10", 'a": 1.0', "-1e3")]
    assert extract_rescued_values(landing.read_files()).isEmpty()


def test_large_csv_is_split_across_tasks_during_schema_evolution(
    spark, tmp_path, landing, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    lines = [f"{i},,,,,,,{i}.50" for i in range(2_000)]
    write_landing_file(
        landing.path, PRODUCTS, "a.csv", "\n".join([f"{HEADER},peso", *lines])
    )
    table = EvolvingBronzeTable(spark, str(tmp_path), PRODUCTS)
    table.ingest(landing)
    assert collect_sorted(table.read(), "product_id", "peso") == [
        (i, f"{i}.50") for i in range(2_000)
    ]
    assert len(table.read().inputFiles()) > 2


def test_file_with_over_1000_new_fields_does_not_block_ingestion(
    spark, tmp_path, landing
):
    table = EvolvingBronzeTable(spark, str(tmp_path), ORDERS)
    new_fields_json = ", ".join(f'"k{i}": {i}.0' for i in range(1_001))
    for order_id, extra_fields in enumerate([f", {new_fields_json}", ""]):
        write_landing_file(
            landing.path,
            ORDERS,
            f"{order_id}.json",
            f'[{{"order_id": {order_id}{extra_fields}}}]',
        )
        table.ingest(landing)
    assert collect_sorted(table.read(), "order_id", "k1000") == [
        (0, "1000.0"),
        (1, None),
    ]


def test_inferred_schema_can_replace_declared_schema(spark, tmp_path, landing):
    write_landing_file(
        landing.path, PRODUCTS, "a.csv", "product_id,peso,alta,nota\n1,2,2025-01-31,5\n"
    )
    write_landing_file(
        landing.path, PRODUCTS, "b.csv", "product_id,peso,alta,nota\n2,2.5,,N/D\n"
    )
    entity = with_inferred_fields(PRODUCTS, infer_fields(landing.read_files()))
    assert entity.fields == {
        "product_id": "bigint",
        "peso": "double",
        "alta": "date",
        "nota": "string",
    }
    table = BronzeTable(spark, str(tmp_path), entity)
    table.ingest(landing)
    assert collect_sorted(table.read(), *entity.fields) == [
        (1, 2.0, date(2025, 1, 31), "5"),
        (2, 2.5, None, "N/D"),
    ]


def test_rescued_values_preserve_raw_text(landing):
    write_landing_file(
        landing.path, PRODUCTS, "a.csv", f'{HEADER},peso\n1,,,,"12,50",,,1.50,x\n'
    )
    write_landing_file(
        landing.path,
        ORDERS,
        "a.json",
        '[{"order_id": "7", "iva": 0.10}, {"order_id": "7", "iva": null}]',
    )
    assert collect_sorted(
        extract_rescued_values(landing.read_files()),
        "campo",
        "valor",
        "motivo",
        "veces",
    ) == [
        ("", "x", "unknown_field", 1),
        ("iva", "0.10", "unknown_field", 1),
        ("order_id", "7", "bad_type", 2),
        ("peso", "1.50", "unknown_field", 1),
        ("precio_unitario", "12,50", "bad_type", 1),
    ]


def test_upload_preserves_lineage_and_prevents_path_traversal(spark, tmp_path, landing):
    landing.deliver(
        create_literal_df(
            spark,
            [(1, "pedidos", "../../_out.json", timestamp_at(3), "[{}]")],
            UPLOADS_SCHEMA,
        )
    )
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    table = BronzeTable(spark, str(tmp_path), ORDERS)
    table.ingest(landing)
    lineage = collect_sorted(
        table.read(), "_source_file", "double(_source_modification_time)"
    )
    assert lineage == [("../../_out.json", timestamp_at(3).timestamp())]
