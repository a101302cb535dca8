"""Dashboard data marts, each computed directly from Bronze."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import marts
from tillhouse.plans.totals import MaterializedSalesAggregates, SalesAggregates
from tillhouse.queries.inputs import star


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs: sales, orders, units, average order value, customers and products."""
    return marts.kpis(
        MaterializedSalesAggregates(star(spark, data_dir), ["customer_key"])
    )


def mart_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, orders and units by order date."""
    return marts.daily_trend(SalesAggregates(star(spark, data_dir)))


def mart_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and units by product category."""
    return marts.by_category(SalesAggregates(star(spark, data_dir)))


def mart_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, orders and average order value by sales channel."""
    return marts.by_channel(SalesAggregates(star(spark, data_dir)))


def mart_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, purchasing customers and orders by customer segment."""
    return marts.by_segment(SalesAggregates(star(spark, data_dir)))


def mart_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, purchasing customers and orders by country."""
    return marts.by_country(SalesAggregates(star(spark, data_dir)))


def mart_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by sales."""
    return marts.top_customers(SalesAggregates(star(spark, data_dir)))


def mart_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, purchasing customers, orders and average order value by city."""
    return marts.by_city(SalesAggregates(star(spark, data_dir)))


def mart_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by sales."""
    return marts.product_ranking(SalesAggregates(star(spark, data_dir)))


def mart_subcategory_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subcategories by sales within each category."""
    return marts.subcategory_ranking(SalesAggregates(star(spark, data_dir)))


def mart_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock, sales, inventory turnover and days of cover for each product."""
    return marts.inventory(
        MaterializedSalesAggregates(star(spark, data_dir), ["fecha_pedido"])
    )


def mart_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, lines, sales and header totals by order status."""
    return marts.order_status(SalesAggregates(star(spark, data_dir)))


def mart_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross sales, net sales and discount amount by discount level."""
    return marts.discount_impact(SalesAggregates(star(spark, data_dir)))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the header total of each order in the fact table against the sum of its lines."""
    return marts.reconciliation(SalesAggregates(star(spark, data_dir)))


def mart_star_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key coverage between the fact table and each dimension, in both directions."""
    return marts.star_coverage(
        MaterializedSalesAggregates(star(spark, data_dir), ["customer_key", "date_key"])
    )
