"""Historical reports that use every ingested version of a record, not just the first one that Silver keeps."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import TOTAL_TYPE, total
from tillhouse.functions.dates import hours_between, utc_date
from tillhouse.model import ARRIVED_AT, SOURCE_FILE
from tillhouse.operators.dedupe import last_per_key
from tillhouse.operators.joins import join_as_of, join_lookup, union_all
from tillhouse.operators.sequences import (
    with_range_slice,
    with_row_number,
    with_previous_row,
)
from tillhouse.plans import silver
from tillhouse.plans.gold import Star
from tillhouse.plans.totals import line_count, net_sales, order_count
from tillhouse.sources.scratch import materialize

# Customer attributes tracked as a type 2 slowly changing dimension (SCD).
TRACKED_COLUMNS = ("ciudad", "pais", "segmento")


def get_customer_observations(records: DataFrame) -> DataFrame:
    """Return each customer's tracked attributes per arrival time, keeping the last record when timestamps tie."""
    latest = last_per_key(
        records, ["customer_id", ARRIVED_AT], silver.CUSTOMERS.arrival_order
    )
    return latest.select(
        "customer_id",
        *TRACKED_COLUMNS,
        F.col(ARRIVED_AT).alias("valido_desde"),
        SOURCE_FILE,
    )


def build_customer_versions(observations: DataFrame) -> DataFrame:
    """Build numbered, contiguous SCD type 2 versions, starting a new one whenever a tracked attribute changes."""
    keys = ["customer_id"]
    order_by = [F.asc("valido_desde")]
    lagged = with_previous_row(
        with_range_slice(observations, keys, order_by),
        TRACKED_COLUMNS,
        "before",
        order_by,
        keys,
    )
    changes = lagged.filter(~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("before")))
    numbered = with_row_number(changes, "version", order_by, keys)
    return with_previous_row(
        numbered, ["valido_desde"], "next", [F.desc("valido_desde")], keys
    ).selectExpr(
        "customer_id",
        "int(version) AS version",
        *TRACKED_COLUMNS,
        "valido_desde",
        "next.valido_desde AS valido_hasta",
        "next IS NULL AS vigente",
        SOURCE_FILE,
    )


def compute_sales_by_segment_as_of(star: Star, history: DataFrame) -> DataFrame:
    """Aggregate sales by the customer's country and segment as of the order date, using their version history.

    Orders that predate all versions use the first one. `ventas_reasignadas` is the amount that the customer
    dimension, which holds only each customer's first record, attributes to a different country or segment.
    """
    attributes = ["pais", "segmento"]
    # Also emit version 1 with a null date, which sorts before every order.
    effective_dates = F.when(
        F.expr("version = 1"), F.array(F.lit(None), "day")
    ).otherwise(F.array("day"))
    dated = history.withColumn("day", utc_date("valido_desde")).withColumn(
        "fecha_pedido", F.explode(effective_dates)
    )
    versions = last_per_key(dated, ["customer_id", "fecha_pedido"], ["version"])
    versions = versions.selectExpr(
        "customer_id AS customer_key", "fecha_pedido", *attributes
    )

    daily_sales = star.sales.groupBy("customer_key", "fecha_pedido").agg(
        line_count(), net_sales()
    )
    initial_attributes = star.customers.select(
        "customer_key", F.struct(*attributes).alias("first_delivered")
    )
    return (
        join_as_of(daily_sales, versions, "customer_key", "fecha_pedido")
        .join(initial_attributes, "customer_key")
        .withColumn(
            "moved", ~F.struct(*attributes).eqNullSafe(F.col("first_delivered"))
        )
        .groupBy(*attributes)
        .agg(
            F.sum("lineas").alias("lineas"),
            total("ventas").alias("ventas"),
            total("if(moved, ventas, NULL)").alias("ventas_reasignadas"),
        )
    )


def find_price_deviations(
    star: Star, bronze_products: DataFrame, tolerance: Decimal = Decimal("0.10")
) -> DataFrame:
    """Find fact rows priced more than `tolerance` (a fraction) above or below the list price as of the order date.

    The effective list price is the latest valid price received by that UTC date, falling back to the dimension's.
    `diferencia` is the unit price difference times the quantity, and is negative if the line was undercharged.
    """
    join_keys = ["product_key", "fecha_pedido"]
    price_updates = silver.PRODUCTS.valid_deliveries(bronze_products).withColumn(
        "fecha_pedido", utc_date(ARRIVED_AT)
    )
    # The dimension's price gets a null date, which sorts before every order, so the fallback needs no extra join.
    list_prices = star.products.selectExpr(
        "product_key AS product_id", "precio_lista AS precio_unitario", "0 AS priority"
    )
    versions = union_all([price_updates.withColumn("priority", F.lit(1)), list_prices])
    latest = last_per_key(
        versions,
        ["product_id", "fecha_pedido"],
        ["priority", *silver.PRODUCTS.arrival_order],
    )
    prices = latest.selectExpr(
        "product_id AS product_key", "fecha_pedido", "precio_unitario AS precio_vigente"
    )
    sales = materialize(
        star.sales.select("sales_key", *join_keys, "precio_unitario", "cantidad")
    )
    # The (product, date) pairs grow with sales volume, so they should not be broadcast.
    effective_prices = join_as_of(
        sales.select(*join_keys).distinct(), prices, *join_keys
    ).hint("merge")
    price_diff = F.expr("precio_unitario - precio_vigente")
    return (
        join_lookup(sales, effective_prices, join_keys)
        .filter(F.abs(price_diff) > F.col("precio_vigente") * tolerance)
        .withColumn("diferencia", (F.col("cantidad") * price_diff).cast(TOTAL_TYPE))
        .drop("cantidad")
    )


def compute_status_transitions(bronze_orders: DataFrame) -> DataFrame:
    """Compute the transition count, order count and average elapsed hours for each order status transition.

    Includes statuses outside the allowed set, but ignores null and empty ones.
    """
    sort_columns = silver.ORDERS.arrival_order
    # Rows that tie on all sort columns up to and including the status have no transition between them.
    sort_columns = sort_columns[: sort_columns.index("estado_pedido") + 1]
    statuses = (
        silver.ORDERS.clean(bronze_orders)
        .filter("estado_pedido <> ''")
        .select("order_id", *sort_columns)
        .distinct()
    )
    order_by = [F.asc_nulls_last(column) for column in sort_columns]
    lagged = with_previous_row(
        statuses, ["estado_pedido", ARRIVED_AT], "before", order_by, ["order_id"]
    )
    return (
        lagged.filter("before.estado_pedido <> estado_pedido")
        .groupBy(
            F.col("before.estado_pedido").alias("estado_anterior"),
            F.col("estado_pedido").alias("estado_nuevo"),
        )
        .agg(
            F.count("*").alias("transiciones"),
            order_count(),
            F.avg(hours_between(f"before.{ARRIVED_AT}", ARRIVED_AT)).alias(
                "horas_promedio"
            ),
        )
    )
