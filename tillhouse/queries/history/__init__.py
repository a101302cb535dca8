"""Tables and reports that track changes to records over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import model
from tillhouse.jobs.fact_maintenance import (
    IncrementalFact,
    MonthlyFact,
    with_change_reason,
)
from tillhouse.plans import history, silver, snapshots
from tillhouse.plans.totals import line_count, net_sales, order_count
from tillhouse.queries import inputs
from tillhouse.queries.inputs import INITIAL_LOAD_UNTIL
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import read_raw
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.streaming.replay import split_into_periods, replay
from tillhouse.streaming.silver import SilverTable
from tillhouse.streaming.upserts import (
    CustomerHistory,
    LatestOrders,
    UpsertTable,
    ProductCatalog,
)

RESTATED_MONTH = date(2024, 11, 1)


def _build_merged_table(
    spark: SparkSession, data_dir: str, kind: type[UpsertTable]
) -> DataFrame:
    table = kind(spark, create_scratch_folder(spark))
    for source in replay(
        read_raw(spark, data_dir, kind.spec.entity),
        [INITIAL_LOAD_UNTIL],
        create_scratch_folder(spark),
    ):
        table.update(source.read_stream())
    return table.read()


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each order, after an initial load and an upsert."""
    return _build_merged_table(spark, data_dir, LatestOrders)


def upsert_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with the last known value of every field, after an initial load and an upsert."""
    return _build_merged_table(spark, data_dir, ProductCatalog)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's SCD Type 2 history of city, country and segment, after an initial load and an upsert."""
    return _build_merged_table(spark, data_dir, CustomerHistory)


def sales_by_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer's country and segment as of the order date."""
    valid_customers = silver.CUSTOMERS.valid_deliveries(
        read_raw(spark, data_dir, model.CUSTOMERS)
    )
    versions = history.build_customer_versions(
        history.get_customer_observations(valid_customers)
    )
    return history.compute_sales_by_segment_as_of(
        inputs.star(spark, data_dir), versions
    )


def price_deviation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose price deviates by more than ten percent from the list price as of the order date."""
    return history.find_price_deviations(
        inputs.star(spark, data_dir), read_raw(spark, data_dir, model.PRODUCTS)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status transitions between successive order versions and their durations."""
    return history.compute_status_transitions(read_raw(spark, data_dir, model.ORDERS))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's receipt, line arrival, completion and cancellation timestamps."""
    lines = inputs.build_silver_rows(spark, data_dir, silver.LINES)
    return snapshots.build_order_lifecycle(
        read_raw(spark, data_dir, model.ORDERS), lines
    )


def stock_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's stock and its value at list price from the latest records as of each month end."""
    return snapshots.build_monthly_stock_snapshot(
        read_raw(spark, data_dir, model.PRODUCTS)
    )


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows inserted by a merge after the initial load, each labelled with its late-arriving input."""
    folder = create_scratch_folder(spark)
    tables = [SilverTable(spark, folder, spec) for spec in silver.SPECS]

    def load_table(table: SilverTable) -> None:
        bronze = read_raw(spark, data_dir, table.spec.entity)
        for batch_id, df in enumerate(
            split_into_periods(bronze, model.ARRIVED_AT, [INITIAL_LOAD_UNTIL]), start=1
        ):
            table.append(df, batch_id)

    run_concurrently(spark, load_table, tables)
    fact = IncrementalFact(spark, folder)
    for batch_id in (1, 2):
        increment = silver.EntityFrames(
            *(table.rows.read_update(batch_id) for table in tables)
        )
        snapshot = silver.EntityFrames(
            *(table.rows.read(before=batch_id + 1) for table in tables)
        )
        fact.merge(increment, snapshot, batch_id)
    return with_change_reason(fact.rows.read_update(2), increment).select(
        "sales_key",
        "order_id",
        "customer_key",
        "product_key",
        "date_key",
        "monto_total",
        "causa",
    )


def fact_restate_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate one month of the stored fact table with the latest order statuses, then aggregate by month and status."""
    fact = MonthlyFact(spark, create_scratch_folder(spark))
    fact.store(inputs.star(spark, data_dir).sales)
    valid_orders = silver.ORDERS.valid_deliveries(
        read_raw(spark, data_dir, model.ORDERS)
    )
    fact.restate(RESTATED_MONTH, silver.ORDERS.last_arrivals(valid_orders))
    return (
        fact.read()
        .groupBy("mes", "estado_pedido")
        .agg(line_count(), order_count(), net_sales())
    )
