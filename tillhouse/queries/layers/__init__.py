"""Queries that build, write and read back each Bronze, Silver and Gold table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import model
from tillhouse.model import INGESTED_AT, Entity
from tillhouse.operators.expectations import TableSpec
from tillhouse.plans import gold, silver
from tillhouse.queries import inputs
from tillhouse.sources.checked import ValidatedTable
from tillhouse.sources.extract import stream_raw
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import SnapshotTable
from tillhouse.streaming.bronze import BronzeTable
from tillhouse.streaming.validate_first import ValidateFirstTable


def _load_bronze(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    table = BronzeTable(spark, create_scratch_folder(spark), entity)
    table.ingest(inputs.create_landing_folder(spark, data_dir, [entity]))
    table.publish(inputs.make_isolated_namespaces(spark))
    return table.read().drop(INGESTED_AT)


def _load_silver(
    spark: SparkSession, data_dir: str, spec: silver.SilverSpec
) -> DataFrame:
    [table] = inputs.write_silver_tables(spark, data_dir, [spec])
    return table.read()


def _load_dimension(spec: TableSpec, df: DataFrame) -> DataFrame:
    table = ValidatedTable(
        df.sparkSession, create_scratch_folder(df.sparkSession), spec, SnapshotTable
    )
    table.write(df)
    return table.read()


def bronze_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records from the first upload of each customer CSV file, with source file and arrival time."""
    return _load_bronze(spark, data_dir, model.CUSTOMERS)


def bronze_productos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records from the first upload of each product CSV file, with source file and arrival time."""
    return _load_bronze(spark, data_dir, model.PRODUCTS)


def bronze_pedidos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records from the first upload of each order JSON file, with source file and arrival time."""
    return _load_bronze(spark, data_dir, model.ORDERS)


def bronze_detalle_pedidos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records from the first upload of each order-line JSON file, with source file and arrival time."""
    return _load_bronze(spark, data_dir, model.LINES)


def silver_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest record, cleaned, if its segment is Retail or Premium."""
    return _load_silver(spark, data_dir, silver.CUSTOMERS)


def silver_productos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's earliest record, cleaned, if its price is positive."""
    return _load_silver(spark, data_dir, silver.PRODUCTS)


def silver_pedidos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's earliest record, cleaned, if its status is valid."""
    return _load_silver(spark, data_dir, silver.ORDERS)


def silver_detalle_pedidos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's earliest record, type-cast, if it has an order, a product and a positive quantity."""
    return _load_silver(spark, data_dir, silver.LINES)


def orders_validate_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's earliest valid record, flagging orders recovered by a later correction."""
    table = ValidateFirstTable(spark, create_scratch_folder(spark), silver.ORDERS)
    table.update(stream_raw(spark, data_dir, model.ORDERS))
    return table.read().drop(INGESTED_AT)


def dim_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per Silver customer, with key and full name."""
    return _load_dimension(
        gold.CUSTOMERS,
        gold.build_customer_dimension(
            inputs.build_silver_rows(spark, data_dir, silver.CUSTOMERS)
        ),
    )


def dim_producto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per Silver product, with key and list price."""
    return _load_dimension(
        gold.PRODUCTS,
        gold.build_product_dimension(
            inputs.build_silver_rows(spark, data_dir, silver.PRODUCTS)
        ),
    )


def dim_fecha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: one row per Silver order date, with calendar attributes."""
    return _load_dimension(
        gold.DATES,
        gold.build_date_dimension(
            inputs.build_silver_rows(spark, data_dir, silver.ORDERS)
        ),
    )


def fact_ventas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: one row per valid order line, with dimension keys and net amount."""
    return inputs.write_gold_from_bronze(spark, data_dir).fact.read()
