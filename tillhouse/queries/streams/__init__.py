"""Stateful streaming jobs that each process their full Bronze input and return the final output table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import INGESTED_AT, LINES
from tillhouse.plans import gold, silver
from tillhouse.queries import inputs
from tillhouse.sources.extract import stream_raw
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.streaming.bounded_dedupe import TimeBoundedDeduplicator
from tillhouse.streaming.monitors import DailyOrderTotals, StockAlerts
from tillhouse.streaming.order_matching import OrderLineMatches, MissingLineAlerts


def _read_silver_streams(
    spark: SparkSession, data_dir: str, *specs: silver.SilverSpec
) -> list[DataFrame]:
    return [
        table.read_stream()
        for table in inputs.write_silver_tables(spark, data_dir, specs)
    ]


def stream_dedupe_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, retaining each id in state for only seven days."""
    job = TimeBoundedDeduplicator(spark, create_scratch_folder(spark), silver.LINES)
    job.update(stream_raw(spark, data_dir, LINES))
    return job.read().drop(INGESTED_AT)


def stream_order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their headers when they arrive within three days of each other."""
    job = OrderLineMatches(spark, create_scratch_folder(spark))
    job.update(*_read_silver_streams(spark, data_dir, silver.ORDERS, silver.LINES))
    return job.read()


def stream_orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each order that has no valid line two days after its header arrived."""
    job = MissingLineAlerts(spark, create_scratch_folder(spark))
    job.update(*_read_silver_streams(spark, data_dir, silver.ORDERS, silver.LINES))
    job.close()
    return job.read()


def stream_daily_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and totals by order date and channel, counting late-arriving orders separately."""
    job = DailyOrderTotals(spark, create_scratch_folder(spark))
    job.update(*_read_silver_streams(spark, data_dir, silver.ORDERS))
    return job.read()


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a product's cumulative ordered units reach its stock level."""
    job = StockAlerts(spark, create_scratch_folder(spark))
    products = gold.build_product_dimension(
        inputs.build_silver_rows(spark, data_dir, silver.PRODUCTS)
    )
    job.update(*_read_silver_streams(spark, data_dir, silver.LINES), products)
    return job.read()
