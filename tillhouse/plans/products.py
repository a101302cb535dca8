"""Product analytics: product and supplier performance, inventory planning and market basket analysis."""

import math
from datetime import date
from fractions import Fraction
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import safe_divide, total
from tillhouse.functions.dates import utc_date
from tillhouse.model import ARRIVED_AT
from tillhouse.operators.dedupe import top_n_per_key
from tillhouse.operators.graphs import weighted_pagerank
from tillhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sequences import with_running_total
from tillhouse.plans import gold, silver
from tillhouse.plans.gold import Star
from tillhouse.plans.snapshots import get_stock_reports
from tillhouse.plans.totals import SalesAggregates, net_sales, units_sold
from tillhouse.sources.scratch import materialize


def compute_abc_classes(
    star: Star, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign every product an ABC inventory class based on cumulative sales, in descending sales order.

    A product is class A if the products ranked above it account for less than `a_percent` of total sales, B if less
    than `b_percent`, and C otherwise. The product that crosses a threshold therefore stays in the higher class.
    """
    product_sales = star.products.join(
        SalesAggregates(star).per_product(), "product_key", "left"
    )
    products = materialize(
        product_sales.selectExpr("product_key", "zeroifnull(ventas) AS ventas")
    )
    total_sales = products.agg(total("ventas")).scalar()
    scaled_prior_sales = F.expr("100 * (acumulado - ventas)")
    abc_class = F.when(scaled_prior_sales < total_sales * a_percent, "A").when(
        scaled_prior_sales < total_sales * b_percent, "B"
    )
    cumulative = with_running_total(
        products, "ventas", "acumulado", [F.desc("ventas"), F.asc("product_key")]
    )
    return cumulative.withColumn("clase", abc_class.otherwise("C"))


def get_top_products_by_city(star: Star, count: int = 3) -> DataFrame:
    """Return each city's top products and their share of its sales (`cuota`). Ties are broken by the smaller key."""
    city_keys = ["pais", "ciudad"]
    sales = (
        star.with_customer(star.sales, city_keys)
        .groupBy(*city_keys, "product_key")
        .agg(net_sales())
    )
    city_sales = sales.groupBy(*city_keys).agg(total("ventas").alias("city_sales"))
    top_n = top_n_per_key(
        sales, city_keys, ["ventas DESC", "product_key"], count, "posicion"
    )
    share = safe_divide("ventas", "city_sales").alias("cuota")
    return join_lookup(top_n, city_sales, city_keys, null_safe=True).select(
        *city_keys, "posicion", "product_key", "ventas", share
    )


def build_supplier_scorecard(star: Star) -> DataFrame:
    """Aggregate product count, unsold products, stock value at list price, sales and cancelled sales by supplier."""
    cancelled_sales = total("if(estado_pedido = 'cancelado', monto_total, NULL)").alias(
        "cancelled"
    )
    return (
        star.products.join(
            star.sales.groupBy("product_key").agg(net_sales(), cancelled_sales),
            "product_key",
            "left",
        )
        .groupBy("proveedor")
        .agg(
            F.count("*").alias("productos"),
            F.count_if(F.isnull("ventas")).alias("productos_sin_ventas"),
            total("if(stock_actual > 0, stock_actual * precio_lista, NULL)").alias(
                "valor_stock"
            ),
            total("ventas").alias("ventas"),
            total("cancelled").alias("ventas_canceladas"),
        )
    )


def compute_reorder_points(
    bronze: silver.EntityFrames,
    as_of: date | None = None,
    days: int = 90,
    lead_days: int = 14,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the reorder point and a reorder flag for each product sold in the `days` days ending on `as_of`.

    `as_of` defaults to the UTC date of the latest order arrival. Demand excludes orders dated after it and orders
    whose latest status is cancelled. The reorder point covers demand over a lead time of `lead_days` with probability
    `service_level`, assuming daily demand is independent and its sum is normally distributed. Days without sales
    count as zero demand. Stock is the latest reported level.
    """
    end_date = F.lit(
        as_of or bronze.orders.agg(utc_date(F.max(ARRIVED_AT))).first()[0]
    ).cast("date")
    silver_frames = silver.build_from_bronze(bronze)
    cancelled = silver.ORDERS.last_arrivals(
        silver.ORDERS.valid_deliveries(bronze.orders)
    )
    cancelled = cancelled.filter("estado_pedido = 'cancelado'").select("order_id")
    orders = silver_frames.orders.filter(
        F.col("fecha_pedido").between(F.date_sub(end_date, days - 1), end_date)
    )
    sales = gold.build_from_silver(
        silver_frames._replace(orders=orders.join(cancelled, "order_id", "left_anti"))
    ).sales
    daily_units = sales.groupBy("product_key", "fecha_pedido").agg(units_sold())
    stock = silver.PRODUCTS.last_arrivals(get_stock_reports(bronze.products))
    mean = F.sum("unidades") / days
    variance = F.greatest(F.sum(F.pow("unidades", 2)) / days - mean * mean, F.lit(0.0))
    demand = daily_units.groupBy("product_key").agg(
        mean.alias("demanda_diaria"), F.sqrt(variance).alias("desviacion")
    )
    safety_stock = (
        NormalDist().inv_cdf(service_level) * math.sqrt(lead_days) * F.col("desviacion")
    )
    return (
        demand.withColumn(
            "punto_pedido", lead_days * F.col("demanda_diaria") + safety_stock
        )
        .join(
            stock.selectExpr("product_id AS product_key", "stock_actual"),
            "product_key",
            "left",
        )
        .withColumn("reponer", F.expr("stock_actual <= punto_pedido"))
    )


def _get_basket_items(star: Star) -> DataFrame:
    """Return the distinct products in each order as (basket, item) rows."""
    return materialize(
        star.sales.selectExpr("order_id AS basket", "product_key AS item").distinct()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def find_basket_pairs(star: Star, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, with lift and confidence in both directions."""
    basket_items = _get_basket_items(star)
    num_orders = _count_baskets(basket_items)
    support = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_orders)
    for side in ("a", "b"):
        pairs = join_lookup(pairs, support.toDF(side, f"with_{side}"), side)
    return pairs.selectExpr(
        "a AS producto_a",
        "b AS producto_b",
        "baskets AS pedidos",
        "baskets / with_a AS confianza_ab",
        "baskets / with_b AS confianza_ba",
        f"double(baskets) * {num_orders} / (double(with_a) * with_b) AS lift",
    )


def compute_copurchase_rank(
    star: Star, min_orders: int = 3, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree, weighted degree and PageRank in the graph of pairs from `find_basket_pairs`."""
    scores = weighted_pagerank(
        find_frequent_pairs(_get_basket_items(star), min_orders), iterations, damping
    )
    return scores.toDF("product_key", "vecinos", "peso", "puntaje")


def find_frequent_product_sets(
    star: Star, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find bundle candidates: itemsets in at least `min_orders` orders and a `min_support` fraction of all orders."""
    basket_items = _get_basket_items(star)
    num_orders = _count_baskets(basket_items)
    return find_frequent_itemsets(
        basket_items, max(min_orders, math.ceil(num_orders * min_support))
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("productos"),
        F.size("items").alias("tamano"),
        F.col("baskets").alias("pedidos"),
        safe_divide("baskets", F.lit(num_orders)).alias("soporte"),
    )
