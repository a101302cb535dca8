"""Tests for corrections, compaction and export on persisted layers of the `small_shop` dataset."""

from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import small_shop
from tests.compare import assert_same_rows, run_reference_sql, collect_sorted
from tests.made_up import timestamp_at, create_bronze_df
from tillhouse import model
from tillhouse.jobs import corrections
from tillhouse.jobs.compaction import compact
from tillhouse.jobs.gold import IncrementalGold
from tillhouse.plans import gold, silver
from tillhouse.queries import maintenance
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.runner import run_updates
from tillhouse.streaming.silver import SilverTable


class SimulatedCrash(Exception):
    """Failure injected to test crash recovery."""


def crash(*_):
    raise SimulatedCrash


@pytest.fixture
def layers(spark, tmp_path):
    def write_entity_tables(spec_and_df):
        spec, df = spec_and_df
        bronze_table = AppendTable(spark, f"{tmp_path}/{spec.name}").write(df)
        silver_table = SilverTable(spark, str(tmp_path), spec)
        silver_table.update(bronze_table.read_stream())
        return bronze_table, silver_table

    bronze_tables, silver_tables = zip(
        *run_concurrently(
            spark, write_entity_tables, zip(silver.SPECS, small_shop.bronze(spark))
        )
    )
    gold_layer = IncrementalGold(spark, str(tmp_path))
    gold_layer.follow(silver_tables)
    return bronze_tables, silver_tables, gold_layer


def test_interrupted_rollback_resumes_and_removed_ids_can_be_reingested(
    spark, layers, monkeypatch
):
    bronze_tables, silver_tables, gold_layer = layers
    rollback_window = (timestamp_at(101), timestamp_at(103))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(gold_layer, "correct", crash)
        corrections.roll_back_loads(*layers, *rollback_window)
    changes = corrections.roll_back_loads(*layers, *rollback_window)["fact_ventas"]
    status_changed = [(line_id, "changed", "estado_pedido") for line_id in (1, 2)]
    removed = [(line_id, "removed", None) for line_id in (3, 4)]
    assert (
        collect_sorted(changes, "clave", "cambio", "columnas")
        == status_changed + removed
    )

    redelivered_orders = [
        (2000, order_id, 2, "2024-01-07", "portal", "completado", 40.0)
        for order_id in (100, 101)
    ]
    silver_tables[2].update(
        bronze_tables[2]
        .write(create_bronze_df(spark, model.ORDERS, *redelivered_orders))
        .read_stream()
    )
    gold_layer.follow(silver_tables)
    sale_dates = collect_sorted(gold_layer.read().sales, "sales_key", "date_key % 1000")
    assert sale_dates == [(1, 105), (2, 105), (3, 107), (4, 107), (5, 303), (6, 303)]


def test_quarantine_replay_is_idempotent(layers):
    _, silver_tables, gold_layer = layers
    for expected_changes in ([(7, "added")], []):
        files_before = gold_layer.fact.read().inputFiles()
        _, changes = corrections.replay_quarantine(silver_tables, gold_layer)
        assert (
            collect_sorted(changes["fact_ventas"], "clave", "cambio")
            == expected_changes
        )
        assert (
            set(files_before) <= set(gold_layer.fact.read().inputFiles())
            and gold_layer.fact.read().count() == 7
        )
    assert collect_sorted(
        gold_layer.read().customers.filter("customer_key = 5"), "segmento"
    ) == [("Premium",)]
    assert silver_tables[0].quarantine.read().isEmpty()


def test_erasure_removes_personal_data_from_all_files(spark, tmp_path, layers):
    bronze_tables, silver_tables, gold_layer = layers
    tables = [
        bronze_tables[0],
        silver_tables[0].rows,
        silver_tables[0].quarantine,
        gold_layer.dimensions[0].rows,
    ]
    erasure_log = AppendTable(spark, f"{tmp_path}/erased")
    for _ in range(2):
        inactive_customers = corrections.find_inactive_customers(
            bronze_tables[0].read(), bronze_tables[2].read(), timestamp_at(900)
        )
        assert (
            corrections.erase_customers(tables, inactive_customers, erasure_log) == []
        )
    assert collect_sorted(erasure_log.read()) == [(2,), (4,), (5,)]
    assert [table.read().count() for table in tables] == [7, 4, 1, 4]
    file_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in tmp_path.rglob("*.parquet")
        ]
    ).lower()
    assert "ana@example.com" in file_contents and not any(
        value in file_contents for value in ("luis", "eva", "ivo@", "no address")
    )


def test_compaction_skips_compact_periods_preserves_streams_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, f"{tmp_path}/table")
    streamed_rows = []

    def consume_stream():
        run_updates(
            table.read_stream(),
            f"{tmp_path}/progress",
            lambda batch_df, _: streamed_rows.extend(collect_sorted(batch_df)),
        )

    for start, end, num_files in ((0, 10, 1), (100, 110, 3), (195, 260, 1)):
        table.write(spark.range(start, end, numPartitions=num_files))
    rows, [already_compact_file], period_expr = (
        collect_sorted(table.read()),
        table.read_update(1).inputFiles(),
        F.expr("id div 100"),
    )
    consume_stream()
    with monkeypatch.context() as patch, suppress(SimulatedCrash):
        patch.setattr(table, "mark", crash)
        compact(table, period_expr, "id", rows_per_file=50)
    assert collect_sorted(table.read()) == rows
    assert [compact(table, period_expr, "id", rows_per_file=50) for _ in range(2)] == [
        4,
        0,
    ]
    assert (
        collect_sorted(table.read()) == rows
        and already_compact_file in table.read().inputFiles()
        and len(table.read().inputFiles()) == 4
    )
    table.write(spark.range(300, 301))
    consume_stream()
    assert streamed_rows == [*rows, (300,)]


@pytest.mark.parametrize("data_set", ["sf0.001", "awkward"])
def test_compaction_preserves_order_line_totals(spark, data_sets, data_set):
    monthly_totals = maintenance.silver_compaction(spark, data_sets[data_set])
    assert_same_rows(
        monthly_totals.drop("archivos"),
        run_reference_sql(data_sets[data_set], "monthly_line_totals"),
    )
    assert set(
        collect_sorted(monthly_totals.filter("mes < DATE '2024-12-01'"), "archivos")
    ) == {(1,)}
