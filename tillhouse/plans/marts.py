"""The fifteen data marts behind the sales dashboard, built from the Gold tables and `SalesAggregates`.

Null and the empty string each form their own group. The fact table is aggregated by key before joining
a dimension, which keeps wide rows and skewed keys out of those joins.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import TOTAL_TYPE, safe_divide, tally, total
from tillhouse.operators.expectations import TableSpec
from tillhouse.operators.joins import union_all
from tillhouse.operators.sequences import with_count_before
from tillhouse.plans import gold
from tillhouse.plans.totals import (
    SalesAggregates,
    sum_measures,
    line_count,
    net_sales,
    units_sold,
)
from tillhouse.sources.scratch import materialize


def _with_average_order_value(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ticket_promedio", safe_divide("ventas", "pedidos"))


def _join_dimension_attributes(
    aggregates: DataFrame, dimension: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Join dimension columns to aggregates grouped by that dimension's key.

    Both sides have one row per member, so neither should be broadcast, however small its compressed files are.
    """
    return aggregates.join(dimension.select(key, *columns).hint("merge"), key)


def _aggregate_by_customer_attributes(
    totals: SalesAggregates, *columns: str
) -> DataFrame:
    sales, orders = sum_measures("ventas", "pedidos")
    customers = _join_dimension_attributes(
        totals.per_customer(), totals.star.customers, "customer_key", *columns
    )
    return customers.groupBy(*columns).agg(
        sales, F.count("*").alias("clientes"), orders
    )


def _aggregate_by_product_attributes(
    totals: SalesAggregates, *columns: str
) -> DataFrame:
    products = _join_dimension_attributes(
        totals.per_product(), totals.star.products, "product_key", *columns
    )
    return products.groupBy(*columns).agg(*sum_measures("ventas", "unidades"))


def kpis(totals: SalesAggregates) -> DataFrame:
    """Return one row of KPIs: sales, orders, units, average order value, buyers and products sold."""
    metrics = totals.per_customer().agg(
        *sum_measures("ventas", "pedidos", "unidades"), F.count("*").alias("clientes")
    )
    num_products = totals.per_product().agg(F.count("*")).scalar().alias("productos")
    return _with_average_order_value(metrics).select(
        "ventas", "pedidos", "unidades", "ticket_promedio", "clientes", num_products
    )


def daily_trend(totals: SalesAggregates) -> DataFrame:
    """Aggregate sales, orders and units for each order date with sales."""
    daily_sales = totals.per("date_key", "fecha_pedido")
    return daily_sales.selectExpr(
        "date_key", "fecha_pedido AS fecha", "ventas", "pedidos", "unidades"
    )


def by_category(totals: SalesAggregates) -> DataFrame:
    """Aggregate sales and units by product category."""
    return _aggregate_by_product_attributes(totals, "categoria")


def by_channel(totals: SalesAggregates) -> DataFrame:
    """Aggregate sales, orders and average order value by sales channel."""
    return _with_average_order_value(
        totals.per("canal_venta").select("canal_venta", "ventas", "pedidos")
    )


def by_segment(totals: SalesAggregates) -> DataFrame:
    """Aggregate sales, buyers and orders by customer segment."""
    return _aggregate_by_customer_attributes(totals, "segmento")


def by_country(totals: SalesAggregates) -> DataFrame:
    """Aggregate sales, buyers and orders by country."""
    return _aggregate_by_customer_attributes(totals, "pais")


def top_customers(totals: SalesAggregates, count: int = 20) -> DataFrame:
    """Return the top `count` customers by sales, ranked from 1. Ties are broken by the smaller key."""
    order_by = [F.desc("ventas"), F.asc("customer_key")]
    top_n = totals.per_customer().orderBy(*order_by).limit(count)
    ranked = top_n.withColumn(
        "posicion", F.row_number().over(Window.orderBy(*order_by))
    )
    attributes = ["nombre_completo", "pais", "segmento"]
    return totals.star.with_customer(ranked, attributes).select(
        "posicion", "customer_key", *attributes, "ventas", "pedidos"
    )


def by_city(totals: SalesAggregates) -> DataFrame:
    """Aggregate sales, buyers, orders and average order value by country and city."""
    return _with_average_order_value(
        _aggregate_by_customer_attributes(totals, "pais", "ciudad")
    )


def product_ranking(totals: SalesAggregates) -> DataFrame:
    """Rank all sold products by sales. Ties share a rank and leave a gap after it, as in SQL `RANK`."""
    attributes = ["nombre_producto", "categoria"]
    products = materialize(
        _join_dimension_attributes(
            totals.per_product(), totals.star.products, "product_key", *attributes
        )
    )
    ranked = with_count_before(products, "ventas", "better", descending=True)
    return ranked.selectExpr(
        "product_key", *attributes, "ventas", "unidades", "better + 1 AS posicion"
    )


def subcategory_ranking(totals: SalesAggregates) -> DataFrame:
    """Rank all sold subcategories by sales within their category."""
    category_window = Window.partitionBy("categoria").orderBy(F.desc("ventas"))
    subcategories = _aggregate_by_product_attributes(
        totals, "categoria", "subcategoria"
    )
    return subcategories.withColumn("posicion", F.rank().over(category_window))


def inventory(totals: SalesAggregates) -> DataFrame:
    """Return stock, sales, inventory turnover and days of supply (in selling days) for every product.

    Both ratios are null unless stock and units sold are both positive.
    """
    selling_days = totals.per("fecha_pedido").agg(F.count("*")).scalar()
    has_stock_and_sales = F.expr("stock_actual > 0 AND unidades > 0")
    return (
        totals.star.products.select("product_key", "categoria", "stock_actual")
        .join(
            totals.per_product()
            .select("product_key", "unidades", "ventas")
            .hint("merge"),
            "product_key",
            "left",
        )
        .fillna(0, ["unidades", "ventas"])
        .withColumn(
            "rotacion",
            F.when(has_stock_and_sales, safe_divide("unidades", "stock_actual")),
        )
        .withColumn(
            "cobertura_dias",
            F.when(
                has_stock_and_sales,
                safe_divide("stock_actual", safe_divide("unidades", selling_days)),
            ),
        )
    )


def order_status(totals: SalesAggregates) -> DataFrame:
    """Aggregate orders, lines, sales and header totals by order status, counting each header once."""
    orders_by_status = totals.per_order("estado_pedido", "total_pedido").groupBy(
        "estado_pedido"
    )
    header_total = total("total_pedido").alias("total_cabecera")
    return orders_by_status.agg(
        F.count("*").alias("pedidos"), *sum_measures("lineas", "ventas"), header_total
    )


def discount_impact(totals: SalesAggregates) -> DataFrame:
    """Aggregate gross sales, net sales and the discount amount by discount level."""
    gross_sales = total("cantidad * precio_unitario").alias("bruto")
    sales_by_discount = totals.star.sales.groupBy("descuento").agg(
        line_count(), units_sold(), gross_sales, net_sales()
    )
    return sales_by_discount.withColumn(
        "cedido", F.expr("bruto - ventas").cast(TOTAL_TYPE)
    )


def reconciliation(totals: SalesAggregates) -> DataFrame:
    """Reconcile each sold order's header total with the sum of its lines: `match`, `differs` or `no_total`."""
    outcome = "CASE WHEN total_pedido IS NULL THEN 'no_total' WHEN diferencia = 0 THEN 'match' ELSE 'differs' END"
    return (
        totals.per_order("total_pedido")
        .drop("unidades")
        .withColumn("diferencia", F.expr("total_pedido - ventas").cast(TOTAL_TYPE))
        .withColumn("resultado", F.expr(outcome))
    )


def star_coverage(totals: SalesAggregates) -> DataFrame:
    """Count total members, members with sales and orphaned fact rows for each dimension."""

    def compute_coverage(
        spec: TableSpec, dimension: DataFrame, sales: DataFrame
    ) -> DataFrame:
        joined = dimension.selectExpr(spec.key, "true AS is_member").join(
            sales, spec.key, "full"
        )
        return joined.agg(
            F.lit(spec.name).alias("tabla"),
            F.count("is_member").alias("miembros"),
            F.expr("count_if(is_member AND lineas > 0)").alias("miembros_con_ventas"),
            tally("lineas").alias("filas_fact"),
            tally("if(is_member, 0, lineas)").alias("filas_huerfanas"),
        )

    coverage_dfs = [
        compute_coverage(gold.CUSTOMERS, totals.star.customers, totals.per_customer()),
        compute_coverage(gold.PRODUCTS, totals.star.products, totals.per_product()),
        compute_coverage(gold.DATES, totals.star.dates, totals.per("date_key")),
    ]
    return union_all(coverage_dfs).withColumn(
        "cobertura", safe_divide("miembros_con_ventas", "miembros")
    )


DASHBOARD_PAGES: dict[str, dict[str, Callable[[SalesAggregates], DataFrame]]] = {
    "resumen": {
        "mart_kpis": kpis,
        "mart_daily_trend": daily_trend,
        "mart_by_category": by_category,
        "mart_by_channel": by_channel,
    },
    "clientes": {
        "mart_by_segment": by_segment,
        "mart_by_country": by_country,
        "mart_top_customers": top_customers,
        "mart_by_city": by_city,
    },
    "productos": {
        "mart_product_ranking": product_ranking,
        "mart_subcategory_ranking": subcategory_ranking,
        "mart_inventory": inventory,
    },
    "operacion": {
        "mart_order_status": order_status,
        "mart_discount_impact": discount_impact,
        "mart_reconciliation": reconciliation,
        "mart_star_coverage": star_coverage,
    },
}
