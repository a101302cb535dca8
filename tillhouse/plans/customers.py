"""Customer analytics: RFM scoring, cohort retention, buyer flows and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import safe_divide, total
from tillhouse.functions.dates import month_index, month_start
from tillhouse.operators.graphs import find_connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sequences import with_count_before
from tillhouse.plans import silver
from tillhouse.plans.gold import Star
from tillhouse.plans.totals import net_sales, order_count
from tillhouse.sources.scratch import materialize


def compute_rfm_metrics(star: Star) -> DataFrame:
    """Compute order count, sales and recency per buyer (`recencia_dias`, relative to the latest order overall)."""
    buyers = materialize(
        star.sales.groupBy("customer_key").agg(
            F.max("fecha_pedido").alias("last_order"), order_count(), net_sales()
        )
    )
    recency = F.datediff(
        F.lit(buyers.agg(F.max("last_order").cast("string")).first()[0]).cast("date"),
        "last_order",
    )
    return buyers.select(
        "customer_key", recency.alias("recencia_dias"), "pedidos", "ventas"
    )


def compute_rfm_scores(star: Star, num_buckets: int = 5) -> DataFrame:
    """Score each RFM metric from 1 to `num_buckets`, based on the share of buyers with a strictly worse value."""
    metrics = compute_rfm_metrics(star)
    num_buyers = metrics.count()
    scored = metrics
    for score_col, metric_col, higher_is_worse in (
        ("puntaje_r", "recencia_dias", True),
        ("puntaje_f", "pedidos", False),
        ("puntaje_m", "ventas", False),
    ):
        scored = with_count_before(
            scored, metric_col, score_col, descending=higher_is_worse, among=metrics
        )
        scored = scored.withColumn(
            score_col, F.expr(f"int(1 + {num_buckets} * {score_col} div {num_buyers})")
        )
    return scored


def compute_cohort_retention(star: Star) -> DataFrame:
    """Compute retention and sales by registration month (`cohorte`) and months since registration (`meses`)."""
    cohorts = star.customers.select(
        "customer_key", month_start("fecha_registro").alias("cohorte")
    ).dropna()
    cohort_sizes = cohorts.groupBy("cohorte").agg(F.count("*").alias("registrados"))
    return (
        star.sales.groupBy("customer_key", month_index("fecha_pedido").alias("month"))
        .agg(net_sales())
        .join(cohorts, "customer_key")
        .groupBy("cohorte", (F.col("month") - month_index("cohorte")).alias("meses"))
        .agg(F.count("*").alias("activos"), total("ventas").alias("ventas"))
        .filter("meses >= 0")
        .join(cohort_sizes, "cohorte")
        .withColumn("retencion", safe_divide("activos", "registrados"))
        .select("cohorte", "meses", "registrados", "activos", "retencion", "ventas")
    )


def compute_monthly_buyer_flows(star: Star) -> DataFrame:
    """Break down the change in active buyers for each month, up to the last month with sales.

    Active buyers are new, retained from the previous month, or reactivated after a gap. Churned buyers
    (`perdidos`) bought in the previous month but not in this one. The window runs over one row per customer and month.
    """
    active = star.sales.select(
        "customer_key", month_start("fecha_pedido").alias("mes")
    ).distinct()
    month_gap = month_index("mes") - month_index(
        F.lag("mes").over(Window.partitionBy("customer_key").orderBy("mes"))
    )
    conditions = {
        "activos": "true",
        "nuevos": "pause IS NULL",
        "retenidos": "pause = 1",
        "recuperados": "pause > 1",
    }
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    monthly_counts = materialize(
        active.withColumn("pause", month_gap).groupBy("mes").agg(*counts)
    )
    previous_counts = monthly_counts.selectExpr(
        "add_months(mes, 1) AS mes", "activos AS before"
    )
    return (
        monthly_counts.join(previous_counts, "mes", "full")
        .filter(F.col("mes") <= monthly_counts.agg(F.max("mes")).scalar())
        .fillna(0)
        .selectExpr("mes", *conditions, "before - retenidos AS perdidos")
    )


def resolve_customer_identities(bronze_customers: DataFrame) -> DataFrame:
    """Group customer ids that share a valid email address, directly or transitively.

    `grupo_id` is the group's smallest id and `cuentas` is its size. All Bronze records are considered. Each id is
    linked only to the smallest id with the same email, so a widely shared email does not create an edge per pair.
    """
    customers = silver.CUSTOMERS.clean(bronze_customers)
    emails = (
        customers.filter(silver.VALID_EMAIL).select("email", "customer_id").distinct()
    )
    min_ids = emails.groupBy("email").agg(F.min("customer_id").alias("first_holder"))
    components = find_connected_components(
        join_lookup(emails, min_ids, "email").drop("email")
    ).toDF("customer_id", "grupo_id")
    group_sizes = components.groupBy("grupo_id").agg(
        (F.count("*") + 1).alias("cuentas")
    )
    ids = (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    grouped = ids.withColumn("grupo_id", F.coalesce("grupo_id", "customer_id"))
    return join_lookup(grouped, group_sizes, "grupo_id", "left").fillna(1, "cuentas")
