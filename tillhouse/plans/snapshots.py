"""Snapshot fact tables built from all valid record versions: order milestones and month-end stock."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import TOTAL_TYPE
from tillhouse.functions.dates import hours_between, month_start, utc_date
from tillhouse.model import ARRIVED_AT
from tillhouse.operators.dedupe import last_per_key
from tillhouse.plans import silver


def build_order_lifecycle(bronze_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return when each order was first received, completed and cancelled, and when its Silver lines arrived.

    A milestone that has not been reached is null. `horas_hasta_cierre` is the number of hours from the
    order's first record to its first completed or cancelled record.
    """

    def first_status_time(status: str) -> Column:
        return F.min(F.when(F.col("estado_pedido") == status, F.col(ARRIVED_AT))).alias(
            f"{status}_en"
        )

    headers = silver.ORDERS.valid_deliveries(bronze_orders).groupBy("order_id")
    milestones = headers.agg(
        F.min(ARRIVED_AT).alias("recibido_en"),
        first_status_time("completado"),
        first_status_time("cancelado"),
    )
    line_arrivals = lines.groupBy("order_id").agg(
        F.count("*").alias("lineas"),
        F.min(ARRIVED_AT).alias("primera_linea_en"),
        F.max(ARRIVED_AT).alias("ultima_linea_en"),
    )
    closed_at = F.least("completado_en", "cancelado_en")
    with_duration = milestones.withColumn(
        "horas_hasta_cierre", hours_between("recibido_en", closed_at)
    )
    return with_duration.join(line_arrivals, "order_id", "left").fillna(0, "lineas")


def get_stock_reports(bronze_products: DataFrame) -> DataFrame:
    """Return the valid, cleaned product records with a non-null stock level."""
    return silver.PRODUCTS.valid_deliveries(bronze_products).filter(
        "stock_actual IS NOT NULL"
    )


def build_monthly_stock_snapshot(bronze_products: DataFrame) -> DataFrame:
    """Compute product count, units in stock and stock value at list price per category at each UTC month end.

    Each product uses its latest report as of month end, with negative stock clamped to zero. To avoid a row
    per product per month, a report adds a positive delta when it arrives and a negative one when superseded.
    Only the category running totals are forward-filled, through the month of the latest report.
    """
    reports = get_stock_reports(bronze_products).withColumn(
        "mes", month_start(utc_date(ARRIVED_AT))
    )
    closing_stock = last_per_key(
        reports, ["product_id", "mes"], silver.PRODUCTS.arrival_order
    )
    next_report_month = F.lead("mes").over(
        Window.partitionBy("product_id").orderBy("mes")
    )
    end_month_exclusive = reports.agg(F.add_months(F.max("mes"), 1)).scalar()
    deltas = closing_stock.withColumn(
        "replaced", F.coalesce(next_report_month, end_month_exclusive)
    ).selectExpr(
        "categoria",
        "stack(2, mes, 1, replaced, -1) AS (since, sign)",
        "greatest(stock_actual, 0) AS stock",
        "precio_unitario",
    )
    category_window = Window.partitionBy("categoria").orderBy("since")
    measures = {
        "productos": "sign",
        "unidades": "sign * stock",
        "valor_stock": "sign * stock * precio_unitario",
    }
    return (
        deltas.groupBy("categoria", "since")
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in measures.items()))
        .withColumns({name: F.sum(name).over(category_window) for name in measures})
        .withColumn("until", F.add_months(F.lead("since").over(category_window), -1))
        .filter("productos > 0")
        .selectExpr(
            "categoria",
            "explode(sequence(since, until, INTERVAL 1 MONTH)) AS mes",
            *measures,
        )
        .withColumn("valor_stock", F.col("valor_stock").cast(TOTAL_TYPE))
    )
