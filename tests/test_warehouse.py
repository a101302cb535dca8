"""End-to-end tests of the scheduled job, using a few synthetic files and hand-calculated expected results."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.compare import collect_sorted
from tests.made_up import write_landing_file
from tillhouse.__main__ import main
from tillhouse.jobs.gold import Dashboard
from tillhouse.jobs.ledger import AuditLedger
from tillhouse.jobs.warehouse import Warehouse, WarehouseConfig, run_job
from tillhouse.model import CUSTOMERS, LINES, ORDERS, PRODUCTS, Entity
from tillhouse.operators.expectations import RuleViolationError
from tillhouse.plans import marts
from tillhouse.plans.totals import SalesAggregates
from tillhouse.sources import catalog
from tillhouse.sources.claims import LeaseConflictError, exclusive_run


def deliver(
    config: WarehouseConfig, entity: Entity, file_stem: str, *records: tuple
) -> None:
    if entity.file_format == "csv":
        text = "\n".join(",".join(map(str, row)) for row in (entity.fields, *records))
    else:
        text = json.dumps(
            [dict(zip(entity.fields, record)) for record in records], indent=2
        )
    write_landing_file(
        config.landing, entity, f"{file_stem}.{entity.file_format}", text
    )


def sales(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted(warehouse.gold.read().sales, "sales_key", "monto_total")


def update(spark, config: WarehouseConfig, **options: bool) -> Warehouse:
    return run_job(spark, config, refresh_dashboard=False, **options)


@pytest.fixture
def config(tmp_path) -> WarehouseConfig:
    """Seed the landing folder: line 1 is valid, line 2 has no customer yet, line 3 fails the fact's discount rule."""
    config = WarehouseConfig.under(str(tmp_path))
    deliver(
        config,
        CUSTOMERS,
        "a",
        (1, "ana", "ruiz", "ana@example.com", "lima", "perú", "2024-05-01", "Retail"),
    )
    deliver(config, PRODUCTS, "a", (7, "Silla", "hogar", "oficina", 10.0, "Sur", 5))
    deliver(
        config,
        ORDERS,
        "a",
        *(
            (order_id, order_id, "2025-01-05", "portal", "completado", 18.0)
            for order_id in (1, 2)
        ),
    )
    deliver(
        config,
        LINES,
        "a",
        (1, 1, 7, 2, 10.0, 0.1),
        (2, 2, 7, 1, 10.0, 0.0),
        (3, 1, 7, 1, 10.0, 1.5),
    )
    return config


def test_job_populates_every_layer_and_is_idempotent(spark, config, tmp_path, capsys):
    deliver(config, LINES, "no id", (None, 1, 7, 9, 10.0, 0.0))
    main([str(tmp_path), "--publish", "job_test_"])
    assert "fact_ventas" in capsys.readouterr().out
    warehouse = Warehouse(spark, config)
    assert (
        sales(warehouse)
        == collect_sorted(
            spark.table("job_test_gold.fact_ventas"), "sales_key", "monto_total"
        )
        == [(1, 18)]
    )
    assert collect_sorted(
        spark.table("job_test_gold.dim_cliente"), "nombre_completo", "pais"
    ) == [("Ana Ruiz", "Perú")]
    assert spark.table("job_test_bronze.detalle_pedidos_raw").count() == 4
    assert collect_sorted(warehouse.silver[-1].set_aside.read(), "cantidad") == [(9,)]
    failed_rules = "descuento_fact_en_rango,monto_total_no_negativo"
    assert collect_sorted(
        warehouse.gold.fact.quarantine.read(), "sales_key", "reglas"
    ) == [(3, failed_rules)]
    assert collect_sorted(spark.table("job_test_dashboard.mart_kpis")) == [
        (18, 1, 2, 18.0, 1, 1)
    ]
    cancelled_sales = SalesAggregates(warehouse.gold.read().only_states(["cancelado"]))
    assert collect_sorted(marts.kpis(cancelled_sales)) == [(0, 0, 0, None, 0, 0)]

    file_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    run_job(spark, config)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    } == file_mtimes
    assert collect_sorted(
        warehouse.ledger.read().filter("entidad = 'detalle_pedidos'")
    ) == [
        (1, "detalle_pedidos", 2, 0, 4, 0, 0, 1, 0, 0, 3),
        (2, "detalle_pedidos", 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("incremental_fact", [False, True])
def test_lines_join_to_parent_records_across_updates(spark, config, incremental_fact):
    config = replace(config, incremental_fact=incremental_fact)
    initial_files = set(update(spark, config).gold.fact.read().inputFiles())
    deliver(config, CUSTOMERS, "late", (2, "luis", "paz", "", "", "", "", "Premium"))
    assert sales(update(spark, config)) == [(1, 18), (2, 10)]
    deliver(
        config,
        LINES,
        "late",
        (1, 1, 7, 50, 10.0, 0.0),
        (3, 1, 7, 1, 10.0, 0.0),
        (4, 1, 7, 3, 0.05, 0.1),
    )
    warehouse = update(spark, config)
    assert sales(warehouse) == [(1, 18), (2, 10), (4, Decimal("0.14"))]
    assert (
        initial_files <= set(warehouse.gold.fact.read().inputFiles())
    ) == incremental_fact
    with pytest.raises(ValueError, match="full refresh"):
        update(spark, replace(config, incremental_fact=not incremental_fact))


def test_default_update_appends_to_month_partition_and_audits_rejected_data(
    spark, config
):
    initial_files = {
        file
        for table in update(spark, config).gold.tables
        for file in table.read().inputFiles()
    }
    deliver(
        config,
        ORDERS,
        "b",
        (3, 1, "2025-02-01", "portal", "completado", "N/D"),
        (4, 1, None, None, "perdido", 1),
    )
    deliver(config, LINES, "b", (1, 1, 7, 2, 10.0, 0.1), (4, 3, 7, 1, 5.0, 0.0))
    write_landing_file(config.landing, ORDERS, "cut.json", '[{"order_id": 5')
    write_landing_file(config.landing, ORDERS, "empty.json", "")
    write_landing_file(
        config.landing, ORDERS, "more.json", '[{"order_id": 1, "cupon": 1.50}]'
    )
    warehouse = update(spark, config)
    assert initial_files < {
        file for table in warehouse.gold.tables for file in table.read().inputFiles()
    }
    assert collect_sorted(
        warehouse.ledger.read().filter("actualizacion = 2 AND entidad = 'pedidos'")
    ) == [(2, "pedidos", 4, 2, 3, 1, 1, 0, 1, 1, 1)]
    orders = warehouse.bronze[2]
    assert collect_sorted(orders.rescued.read_update(2), "campo", "valor") == [
        ("cupon", "1.50"),
        ("total_pedido", "N/D"),
    ]
    unreadable_files = collect_sorted(
        orders.files.read().filter("NOT legible"),
        "substring_index(_source_file, '/', -1)",
    )
    assert unreadable_files == [("cut.json",), ("empty.json",)]

    # Corrupt January's files to verify partition pruning: reading February must not open them.
    for file in Path(config.gold).rglob("mes=2025-01-01/*.parquet"):
        file.write_bytes(b"spoilt")
    assert collect_sorted(
        warehouse.gold.fact.read_month(date(2025, 2, 10)), "sales_key"
    ) == [(4,)]


def test_silver_casts_bronze_columns_inferred_as_string(spark, config):
    config = replace(config, infer_schema=True)
    deliver(config, LINES, "b", (4, 1, 7, "N/D", 10.0, 0.0))
    assert sales(update(spark, config)) == [(1, 18)]
    deliver(config, LINES, "c", (5, 1, 7, 3, 2, 0), (6, 1, 7, 1, "12,50", 0))
    warehouse = update(spark, config)
    assert sales(warehouse) == [(1, 18), (5, 6)]
    column_stats_df = (
        warehouse.bronze[-1]
        .describe_columns()
        .filter("campo IN ('cantidad', 'precio_unitario')")
    )
    assert collect_sorted(column_stats_df.drop("entidad")) == [
        ("cantidad", "string", 1, 6, 4, 0),
        ("precio_unitario", "double", 1, 5, 2, 1),
    ]


def test_missing_id_fails_job_until_full_refresh_reads_corrected_file(
    spark, config, tmp_path
):
    config = replace(config, set_aside_missing_ids=False)
    update(spark, config)
    deliver(config, LINES, "b", (4, 1, 7, 1, 10.0, 0.0), (None, 1, 7, 3, 10.0, 0.0))
    for full_refresh in (False, False, True):
        with pytest.raises(RuleViolationError, match="order_item_id_no_nulo"):
            run_job(spark, config, full_refresh=full_refresh)
        assert sales(Warehouse(spark, config)) == [(1, 18)]
    assert not (tmp_path / "dashboard").exists()

    deliver(config, LINES, "b", (5, 1, 7, 3, 10.0, 0.0))
    update(spark, config, full_refresh=True)
    assert sales(Warehouse(spark, config)) == [(1, 18), (5, 30)]


def test_strict_types_error_reports_invalid_value(spark, config):
    deliver(config, ORDERS, "b", (3, 1, "2025-02-30", "portal", "completado", 1.0))
    with pytest.raises(PySparkException, match="fecha_pedido cannot hold 2025-02-30"):
        update(spark, replace(config, strict_types=True))


def test_concurrent_run_is_rejected(spark, config):
    with exclusive_run(spark, config.control), pytest.raises(LeaseConflictError):
        run_job(spark, config)


@pytest.mark.parametrize(
    ("owner", "step", "tables"),
    [(AuditLedger, "record", 0), (Dashboard, "refresh", 12)],
)
def test_run_stops_publishing_after_losing_lease(
    spark, config, tmp_path, monkeypatch, owner, step, tables
):
    published = []
    monkeypatch.setattr(
        catalog,
        "publish",
        lambda _spark, _namespaces, spec, *_: published.append(spec.name),
    )
    monkeypatch.setattr(
        owner, step, lambda *_: Path(config.control, "claims", "2").write_text("300")
    )
    with pytest.raises(LeaseConflictError):
        run_job(
            spark,
            replace(
                config,
                namespaces=catalog.Namespaces.prefixed("stalled_", str(tmp_path)),
            ),
        )
    assert len(published) == tables
