"""Machine learning queries: clustering, recommendations, risk scoring and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import clusters, demand, recommendations, risk
from tillhouse.plans import gold, silver
from tillhouse.queries.inputs import build_silver_rows, star

# Predictive models train on orders before this date; the rest are held out for evaluation.
TRAINING_CUTOFF = date(2024, 10, 1)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    return clusters.customer_clusters(star(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding those they have already purchased."""
    return recommendations.recommend_products(star(spark, data_dir), TRAINING_CUTOFF)


def order_cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order's predicted cancellation probability and actual outcome."""
    customers = gold.build_customer_dimension(
        build_silver_rows(spark, data_dir, silver.CUSTOMERS)
    )
    return risk.cancellation_risk(
        build_silver_rows(spark, data_dir, silver.ORDERS), customers, TRAINING_CUTOFF
    )


def customer_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past buyer's predicted churn probability (no order within 90 days) and actual outcome."""
    return risk.churn_risk(star(spark, data_dir), TRAINING_CUTOFF)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per product category over a four-week horizon."""
    return demand.demand_forecast(star(spark, data_dir), TRAINING_CUTOFF)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how order-line quantity varies with discount for each product category."""
    return demand.discount_response(star(spark, data_dir))
