"""Approximate aggregations using bounded-size sketches, which tasks build independently and Spark merges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import TOTAL_TYPE, tally
from tillhouse.model import Entity
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.gold import Star
from tillhouse.plans.totals import net_sales
from tillhouse.sources.scratch import materialize

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# The percentile rank error is at most 1/10,000 of the row count.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Amounts below this limit have at most 15 digits, so they round-trip through a double without precision loss.
EXACT_DOUBLE_LIMIT = 10**13


def build_daily_buyer_sketches(star: Star) -> DataFrame:
    """Aggregate sales and a HyperLogLog sketch of buyers (`compradores`) per order date and channel."""
    grouped = star.sales.groupBy(F.col("fecha_pedido").alias("fecha"), "canal_venta")
    return grouped.agg(
        net_sales(),
        F.hll_sketch_agg("customer_key", HLL_PRECISION).alias("compradores"),
    )


def estimate_rolling_buyers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Compute exact sales and approximate distinct buyers per channel over the `days` ending at each daily sketch."""
    rolling_window = (
        Window.partitionBy("canal_venta")
        .orderBy(F.unix_date("fecha"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "fecha",
        "canal_venta",
        F.sum("ventas").over(rolling_window).alias(f"ventas_{days}d"),
        F.hll_sketch_estimate(
            F.hll_union_agg("compradores").over(rolling_window)
        ).alias(f"clientes_{days}d"),
    )


def estimate_order_value_percentiles(star: Star) -> DataFrame:
    """Count orders and estimate the median, 90th and 99th percentile of order value per channel and segment.

    Each estimate is the value of an actual order. The sketch stores doubles, so an estimate large enough
    to lose cent precision is joined back to its order to recover the exact amount.
    """
    group_cols = ["canal_venta", "segmento"]
    orders = star.sales.groupBy("order_id", "customer_key", "canal_venta").agg(
        net_sales()
    )
    order_values = materialize(
        star.with_customer(orders, ["segmento"]).select(*group_cols, "ventas")
    )
    sales_as_double = F.col("ventas").cast("double")
    stats = order_values.groupBy(*group_cols).agg(
        F.count("*").alias("pedidos"),
        F.percentile_approx(
            sales_as_double, list(PERCENTILES.values()), PERCENTILE_ACCURACY
        ).alias("estimates"),
    )

    def resolve_order_value(index: int) -> Column:
        estimate = F.get("estimates", index)
        return F.coalesce(
            F.min(F.when(sales_as_double == estimate, F.col("ventas"))),
            estimate.cast(TOTAL_TYPE),
        )

    large_orders = join_lookup(
        order_values.filter(f"ventas >= {EXACT_DOUBLE_LIMIT}"),
        stats,
        group_cols,
        null_safe=True,
    )
    return (
        large_orders.unionByName(stats, allowMissingColumns=True)
        .groupBy(*stats.columns)
        .agg(
            *(
                resolve_order_value(index).alias(name)
                for index, name in enumerate(PERCENTILES)
            )
        )
        .drop("estimates")
    )


def find_heavy_hitter_products(
    bronze_lines: DataFrame, min_percent: float = 1.0
) -> DataFrame:
    """Find products with at least `min_percent` of Bronze order lines, with their line counts and the total.

    A Misra-Gries sketch with 200 / `min_percent` counters finds candidates with no false negatives.
    A second scan counts only those, so the result is exact without keeping a count for every product.
    """
    product_ids = bronze_lines.select("product_id").dropna()
    candidates = product_ids.freqItems(["product_id"], min_percent / 200).first()[0]
    candidate_id = F.when(
        F.col("product_id").isin(candidates), F.col("product_id")
    ).alias("product_id")
    counts = product_ids.groupBy(candidate_id).agg(F.count("*").alias("lineas"))
    collected = counts.agg(
        F.collect_list(F.struct("*")).alias("counts"),
        tally("lineas").alias("lineas_totales"),
    )
    with_total = collected.select(F.inline("counts"), "lineas_totales")
    return with_total.filter(
        f"product_id IS NOT NULL AND 100 * lineas >= {min_percent} * lineas_totales"
    )


def column_profile(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Profile all fields in one scan: null and approximate distinct counts, plus blanks and max length for strings."""

    def profile_field(field: str, data_type: str) -> Column:
        is_string = data_type == "string"
        # HLL sketches do not support doubles and ignore empty strings, so hash the values first.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(field), F.xxhash64(field)), HLL_PRECISION
        )
        return F.struct(
            F.lit(entity.raw_table).alias("tabla"),
            F.lit(field).alias("columna"),
            F.count("*").alias("filas"),
            F.count_if(F.isnull(field)).alias("nulos"),
            (
                F.count_if(F.trim(field) == "")
                if is_string
                else F.lit(None).cast("bigint")
            ).alias("vacios"),
            (F.max(F.length(field)) if is_string else F.lit(None).cast("int")).alias(
                "longitud_max"
            ),
            F.hll_sketch_estimate(sketch).alias("distintos"),
        )

    profiles = F.array(
        *(profile_field(field, data_type) for field, data_type in entity.fields.items())
    )
    return bronze.agg(profiles.alias("profiles")).select(F.inline("profiles"))
