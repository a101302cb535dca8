"""Exact and approximate sales, customer and product reports that are not part of the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import model
from tillhouse.operators.joins import union_all
from tillhouse.plans import customers, products, sales, sketches
from tillhouse.queries.inputs import read_bronze_frames, star
from tillhouse.sources.extract import read_raw
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import SnapshotTable


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, orders and buyers by month, with quarterly, yearly and grand totals."""
    return sales.build_calendar_rollup(star(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube by country, category and channel."""
    return sales.build_sales_cube(star(spark, data_dir, ["pais", "categoria"]))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date sales per category, with month-over-month and year-over-year growth."""
    return sales.compute_category_monthly_growth(star(spark, data_dir))


def sales_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly sales change into volume, price, discount, and new and lost product effects."""
    return sales.build_sales_bridge(star(spark, data_dir))


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in daily channel sales against the same-weekday median of the previous eight weeks."""
    return sales.detect_daily_anomalies(star(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly registration cohort that buys in each subsequent month."""
    return customers.compute_cohort_retention(star(spark, data_dir))


def customer_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and reactivated buyers per month, and those who churned since the previous month."""
    return customers.compute_monthly_buyer_flows(star(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by grouping IDs linked through shared email addresses."""
    return customers.resolve_customer_identities(
        read_raw(spark, data_dir, model.CUSTOMERS)
    )


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as A, B or C by cumulative share of sales."""
    return products.compute_abc_classes(star(spark, data_dir))


def best_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per city, with their share of the city's sales."""
    return products.get_top_products_by_city(star(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppliers by assortment, stock value, sales and cancelled sales."""
    return products.build_supplier_scorecard(star(spark, data_dir))


def product_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recently sold product's reorder point and compare it with the latest reported stock."""
    return products.compute_reorder_points(read_bronze_frames(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return products.find_basket_pairs(star(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return products.compute_copurchase_rank(star(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products ordered together."""
    return products.find_frequent_product_sets(star(spark, data_dir))


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day distinct buyers per channel and day from stored daily sketches."""
    table = SnapshotTable(spark, create_scratch_folder(spark)).write(
        sketches.build_daily_buyer_sketches(star(spark, data_dir))
    )
    return sketches.estimate_rolling_buyers(table.read())


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per channel and segment."""
    return sketches.estimate_order_value_percentiles(star(spark, data_dir))


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least one percent of Bronze order lines."""
    return sketches.find_heavy_hitter_products(read_raw(spark, data_dir, model.LINES))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every Bronze business column: nulls, blanks, max string length and approximate distinct count."""
    return union_all(
        map(
            sketches.column_profile, model.ENTITIES, read_bronze_frames(spark, data_dir)
        )
    )
