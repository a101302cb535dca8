"""Streaming jobs produce the same output regardless of batch boundaries, even if every batch is processed twice."""

from contextlib import suppress
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_reference_sql, collect_sorted
from tests.made_up import START, create_bronze_df
from tillhouse import model
from tillhouse.jobs import fact_maintenance
from tillhouse.jobs.gold import IncrementalGold
from tillhouse.plans import gold, silver
from tillhouse.queries import inputs
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import read_raw
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import AppendTable, Table
from tillhouse.streaming import (
    bounded_dedupe,
    monitors,
    order_matching,
    upserts,
    validate_first,
)
from tillhouse.streaming import silver as stored_silver
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runner import run_updates

BATCH_CUTOFFS = [START + timedelta(days) for days in (331, 337)]


class SimulatedCrash(Exception):
    """A failure injected to test crash recovery."""


@pytest.fixture
def every_update_twice(monkeypatch):
    """Crash each update after its last write but before its progress is checkpointed, then rerun it."""

    def crash_and_resume(stream, progress, apply, **options):
        def apply_and_crash(batch_df, update_id):
            apply(batch_df, update_id)
            raise SimulatedCrash

        with suppress(SimulatedCrash):
            run_updates(stream, progress, apply_and_crash, **options)
        run_updates(stream, progress, apply, **options)

    for module in (
        bounded_dedupe,
        monitors,
        order_matching,
        stored_silver,
        upserts,
        validate_first,
    ):
        monkeypatch.setattr(module, "run_updates", crash_and_resume)


@pytest.fixture
def data_dir(data_sets):
    return data_sets["awkward"]


def stream_in_increments(df):
    """Append `df` to one source table in three time-based batches, yielding the table's stream after each."""
    return (
        source.read_stream()
        for source in replay(df, BATCH_CUTOFFS, create_scratch_folder(df.sparkSession))
    )


def assert_equals_query(df, data_dir: str, query: str) -> None:
    expected = run_reference_sql(data_dir, query)
    assert_same_rows(df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "query, entity, kind, arguments",
    [
        (
            "silver_clientes",
            model.CUSTOMERS,
            stored_silver.SilverTable,
            [silver.CUSTOMERS],
        ),
        (
            "orders_validate_first",
            model.ORDERS,
            validate_first.ValidateFirstTable,
            [silver.ORDERS],
        ),
        (
            "stream_dedupe_bounded",
            model.LINES,
            bounded_dedupe.TimeBoundedDeduplicator,
            [silver.LINES],
        ),
        ("upsert_latest_orders", model.ORDERS, upserts.LatestOrders, [100, 3]),
        ("upsert_product_catalog", model.PRODUCTS, upserts.ProductCatalog, [4, 5]),
        ("customer_history", model.CUSTOMERS, upserts.CustomerHistory, [8, 5]),
    ],
)
def test_single_stream_job_matches_reference_sql(
    spark, tmp_path, every_update_twice, data_dir, query, entity, kind, arguments
):
    for stream in stream_in_increments(read_raw(spark, data_dir, entity)):
        job = kind(spark, str(tmp_path), *arguments)
        job.update(stream)
    assert_equals_query(job.read(), data_dir, query)


def test_silver_recovers_from_crash_between_any_two_commits(
    spark, tmp_path, data_dir, monkeypatch
):
    original_commit = Table.commit

    def commit_and_crash(table, staged, schema, update, notes=None):
        is_new = not table.has(update)
        original_commit(table, staged, schema, update, notes)
        if is_new and update == 2 and table.path.startswith(str(tmp_path)):
            raise SimulatedCrash

    monkeypatch.setattr(Table, "commit", commit_and_crash)
    lines = monitors.MonitoredSilverTable(spark, str(tmp_path), silver.LINES)
    crash_count = 0
    for stream in stream_in_increments(read_raw(spark, data_dir, model.LINES)):
        while True:
            try:
                lines.update(stream)
                break
            except SimulatedCrash:
                crash_count += 1
    assert crash_count == 4
    assert_equals_query(lines.read(), data_dir, "silver_detalle_pedidos")
    assert_equals_query(lines.daily_metrics.read(), data_dir, "dq_metrics_by_update")
    line_metrics_sql = "SELECT regla, cumplidas, incumplidas FROM result WHERE tabla = 'silver_detalle_pedidos'"
    expected = run_reference_sql(data_dir, "dq_silver_metrics", line_metrics_sql)
    metrics_df = lines.metrics.read().groupBy("regla").sum("cumplidas", "incumplidas")
    assert_same_rows(metrics_df.toDF(*expected.column_names), expected)


def test_daily_order_totals(spark, tmp_path, every_update_twice, data_dir):
    totals = monitors.DailyOrderTotals(spark, str(tmp_path))
    for stream in stream_in_increments(
        inputs.build_silver_rows(spark, data_dir, silver.ORDERS)
    ):
        totals.update(stream)
    assert_equals_query(totals.read(), data_dir, "stream_daily_order_totals")


def test_stock_alerts(spark, tmp_path, every_update_twice, data_dir):
    alerts = monitors.StockAlerts(spark, str(tmp_path))
    products_df = materialize(
        gold.build_product_dimension(
            inputs.build_silver_rows(spark, data_dir, silver.PRODUCTS)
        )
    )
    for stream in stream_in_increments(
        inputs.build_silver_rows(spark, data_dir, silver.LINES)
    ):
        alerts.update(stream, products_df)
    assert_equals_query(alerts.read(), data_dir, "stream_stock_alerts")


@pytest.mark.parametrize(
    "turns", ["HHHLLL", "LLHLHH"], ids=["headers ahead", "lines ahead"]
)
def test_stream_stream_join_is_independent_of_batch_interleaving(
    spark, tmp_path, every_update_twice, data_dir, turns
):
    specs = {"H": silver.ORDERS, "L": silver.LINES}
    dfs = {
        side: materialize(inputs.build_silver_rows(spark, data_dir, spec))
        for side, spec in specs.items()
    }
    sources = {
        side: AppendTable(spark, f"{tmp_path}/{side}").create(dfs[side].schema)
        for side in specs
    }
    batches = {
        side: replay(dfs[side], BATCH_CUTOFFS, sources[side].path) for side in specs
    }
    matches = order_matching.OrderLineMatches(spark, f"{tmp_path}/matches")
    alerts = order_matching.MissingLineAlerts(spark, f"{tmp_path}/alerts")
    streams = [source.read_stream() for source in sources.values()]
    for side in turns:
        next(batches[side])
        run_concurrently(spark, lambda job: job.update(*streams), [matches, alerts])
    assert (
        0 < matches.waiting.read().count() < sum(df.count() for df in dfs.values()) / 2
    )
    assert not alerts.read().isEmpty()
    alerts.close()
    alerts.close()
    with pytest.raises(RuntimeError, match="declared ended"):
        alerts.update(*streams)
    assert_equals_query(matches.read(), data_dir, "stream_order_line_join")
    assert_equals_query(alerts.read(), data_dir, "stream_orders_without_lines")


def test_missing_line_alert_fires_immediately_if_line_stream_is_past_deadline(
    spark, tmp_path
):
    header_df = silver.ORDERS.clean(
        create_bronze_df(spark, model.ORDERS, (0, 1, 1, None, None, "completado", 5.0))
    )
    unrelated_line_df = silver.LINES.clean(
        create_bronze_df(spark, model.LINES, (49, 1, 2, 1, 1, 1.0, 0.0))
    )
    headers = AppendTable(spark, f"{tmp_path}/headers").create(header_df.schema)
    lines = AppendTable(spark, f"{tmp_path}/lines").write(unrelated_line_df)
    alerts = order_matching.MissingLineAlerts(spark, f"{tmp_path}/alerts")
    alerts.update(headers.read_stream(), lines.read_stream())
    alerts.update(headers.write(header_df).read_stream(), lines.read_stream())
    assert collect_sorted(alerts.read(), "order_id") == [(1,)]


def test_bounded_dedupe_evicts_id_after_window_expires(spark, tmp_path):
    job = bounded_dedupe.TimeBoundedDeduplicator(spark, f"{tmp_path}/job", silver.LINES)
    source = AppendTable(spark, f"{tmp_path}/feed")
    for batch in ([(0, 1), (0, 2), (168, 3)], [(168, 1), (169, 1)]):
        batch_df = create_bronze_df(
            spark,
            model.LINES,
            *((hour, line_id, 1, 1, 1, 1.0, 0.0) for hour, line_id in batch),
        )
        job.update(source.write(batch_df).read_stream())
    deduplicated_rows = collect_sorted(job.read(), "order_item_id", "_source_file")
    assert deduplicated_rows == [
        (1, "file-0"),
        (1, "file-169"),
        (2, "file-0"),
        (3, "file-168"),
    ]
    assert collect_sorted(job.memory.read(), "order_item_id") == [(1,), (3,)]


@pytest.mark.parametrize(
    "query, kind",
    [
        ("upsert_latest_orders", upserts.LatestOrders),
        ("upsert_product_catalog", upserts.ProductCatalog),
    ],
)
def test_upsert_of_older_files_does_not_overwrite_newer_records(
    spark, tmp_path, data_dir, query, kind
):
    table = kind(spark, f"{tmp_path}/table")
    source = AppendTable(spark, f"{tmp_path}/feed")
    bronze_df = read_raw(spark, data_dir, kind.spec.entity)
    for predicate in (
        bronze_df[model.ARRIVED_AT] >= BATCH_CUTOFFS[0],
        bronze_df[model.ARRIVED_AT] < BATCH_CUTOFFS[1],
    ):
        table.update(source.write(bronze_df.filter(predicate)).read_stream())
    assert_equals_query(table.read(), data_dir, query)


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    orders = upserts.LatestOrders(spark, f"{tmp_path}/table", 10)
    source = AppendTable(spark, f"{tmp_path}/feed")
    for hour, ids, status in ((0, [5, 15, 25], "en_proceso"), (1, [15], "cancelado")):
        batch_df = create_bronze_df(
            spark,
            model.ORDERS,
            *((hour, order_id, 1, None, None, status, 1.0) for order_id in ids),
        )
        orders.update(source.write(batch_df).read_stream())
    assert collect_sorted(
        orders.read().filter("estado_pedido = 'en_proceso'"), "order_id"
    ) == [(5,), (25,)]
    assert collect_sorted(orders.table.read_update(2), "order_id", "estado_pedido") == [
        (15, "cancelado")
    ]


def test_single_key_merge_rewrites_small_fraction_of_large_table_by_default(
    spark, tmp_path
):
    def create_order_df(hour, order_id, status):
        return create_bronze_df(
            spark, model.ORDERS, (hour, order_id, 1, None, None, status, 1.0)
        )

    orders = upserts.LatestOrders(spark, str(tmp_path))
    orders.merge(create_order_df(0, 2**62 + 7, "en_proceso"), 1)
    large_batch_df = create_order_df(1, 0, "en_proceso").withColumn(
        "order_id", F.expr("explode(sequence(-200000L, -1L))")
    )
    orders.merge(large_batch_df, 2)
    orders.merge(create_order_df(2, -77_777, "cancelado"), 3)
    assert (
        orders.table.read_update(3).count() < 20_000
        and orders.read().count() == 200_001
    )
    assert collect_sorted(
        orders.read().filter("estado_pedido = 'cancelado'"), "order_id"
    ) == [(-77_777,)]


def test_late_arriving_record_is_inserted_into_history_in_time_order(spark, tmp_path):
    history = upserts.CustomerHistory(spark, str(tmp_path))
    for update_id, batch in enumerate(
        [[(0, "Lima"), (48, "Lima")], [(24, "Cusco")]], 1
    ):
        rows = (
            (hour, 1, None, None, None, city, None, None, "Retail")
            for hour, city in batch
        )
        history.merge(create_bronze_df(spark, model.CUSTOMERS, *rows), update_id)
    versions = collect_sorted(history.read(), "version", "ciudad", "vigente")
    assert versions == [(1, "Lima", False), (2, "Cusco", False), (3, "Lima", True)]


def test_incremental_gold_matches_full_rebuild(
    spark, tmp_path, every_update_twice, data_dir, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    tables = [
        stored_silver.SilverTable(spark, str(tmp_path), spec) for spec in silver.SPECS
    ]
    streams = {
        table: stream_in_increments(read_raw(spark, data_dir, table.spec.entity))
        for table in tables
    }
    gold_layer = IncrementalGold(spark, str(tmp_path))
    for resume_immediately in (True, False, True):
        run_concurrently(
            spark, lambda table: table.update(next(streams[table])), tables
        )
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(gold_layer.fact.rows, "mark", crash)
            gold_layer.follow(tables)
        if resume_immediately:
            gold_layer.follow(tables)
    for table in gold_layer.tables:
        assert_equals_query(table.read(), data_dir, table.spec.name)


def test_line_is_inserted_once_if_product_arrives_during_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    records = [
        (1, None, None, None, None, None, None, "Retail"),
        (7, None, None, None, 2.0, None, 1),
        (5, 1, "2024-01-01", None, "completado", 2.0),
        (9, 5, 7, 1, 2.0, 0.0),
    ]
    bronze_dfs = [
        create_bronze_df(spark, entity, (0, *record))
        for entity, record in zip(model.ENTITIES, records)
    ]
    full_silver = silver.build_from_bronze(silver.EntityFrames(*bronze_dfs))
    empty_batch = silver.EntityFrames(*(df.limit(0) for df in full_silver))
    first_batch = full_silver._replace(products=empty_batch.products)
    fact = fact_maintenance.IncrementalFact(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(fact, "write", crash)
        fact.merge(first_batch, first_batch, 1)
    fact.merge(first_batch, full_silver, 1)
    fact.merge(empty_batch._replace(products=full_silver.products), full_silver, 2)
    fact.merge(empty_batch, full_silver, 3)
    assert collect_sorted(fact.read(), "sales_key") == [(9,)]
    assert collect_sorted(fact.unmatched.read(), "order_item_id", "causa") == [
        (9, "no_product")
    ]


def test_restating_month_is_idempotent_and_preserves_other_partitions(
    spark, tmp_path, data_dir
):
    def list_other_month_files() -> set[str]:
        return {
            file for file in fact.read().inputFiles() if "mes=2024-11-01" not in file
        }

    fact = fact_maintenance.MonthlyFact(spark, str(tmp_path))
    fact.store(inputs.star(spark, data_dir).sales)
    original_df = fact.read()
    original_files = list_other_month_files()
    cancelled_df = original_df.selectExpr(
        "order_id", "'cancelado' AS estado_pedido"
    ).distinct()
    for _ in range(2):
        fact.restate(date(2024, 11, 15), cancelled_df)
    expected = collect_sorted(
        original_df,
        "sales_key",
        "if(mes = DATE '2024-11-01', 'cancelado', estado_pedido)",
    )
    assert (
        collect_sorted(fact.read(), "sales_key", "estado_pedido")
        == expected
        != collect_sorted(original_df, "sales_key", "estado_pedido")
    )
    assert list_other_month_files() == original_files
