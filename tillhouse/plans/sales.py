"""Sales reports by period and dashboard dimension. Window functions run on aggregates, never on order lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import TOTAL_TYPE, safe_divide, tally, total
from tillhouse.functions.dates import month_index, month_start
from tillhouse.plans.gold import Star
from tillhouse.plans.totals import net_sales, order_count, units_sold
from tillhouse.sources.scratch import materialize


def build_calendar_rollup(star: Star) -> DataFrame:
    """Roll up sales, orders and exact distinct buyers by month, quarter, year and overall; `nivel` is the level."""
    period_cols = {
        "anio": F.year("mes"),
        "trimestre": F.quarter("mes"),
        "mes_numero": F.month("mes"),
    }
    level = F.get(
        F.lit(["month", "quarter", "year", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        star.sales.groupBy(month_start("fecha_pedido").alias("mes"), "customer_key")
        .agg(net_sales(), order_count())
        .withColumns(period_cols)
        .rollup(*period_cols)
        .agg(
            level.alias("nivel"),
            total("ventas").alias("ventas"),
            tally("pedidos").alias("pedidos"),
            F.count_distinct("customer_key").alias("clientes"),
        )
        .select("nivel", *period_cols, "ventas", "pedidos", "clientes")
    )


def build_sales_cube(star: Star) -> DataFrame:
    """Build a cube of sales, units and exact distinct orders by country, category and channel.

    `nivel` is a bitmask of the rolled-up dimensions (country 4, category 2, channel 1), which distinguishes
    subtotals from null values. An order has one country and one channel, so order counts are additive over
    those two. Order lines are therefore expanded into just two grouping sets, with and without category,
    and only the small aggregate is expanded further.

    If the star is not materialized, build it with the descriptions `pais` and `categoria`. An order's lines
    are then aggregated in the task that joined them to their header, avoiding a shuffle by product.
    """
    lines = star.described_sales(["pais"], ["categoria"])
    order_cols = ["order_id", "pais", "canal_venta"]
    category_cols = ["categoria", "all_categories"]
    sums = [total("ventas").alias("ventas"), tally("unidades").alias("unidades")]
    level = F.expr(
        "int(4 * grouping(pais) + 2 * all_categories + grouping(canal_venta))"
    )
    grouping_sets = [["pais", "canal_venta"], ["pais"], ["canal_venta"], []]
    return (
        lines.groupingSets(
            [[*order_cols, "categoria"], order_cols], *order_cols, "categoria"
        )
        .agg(F.grouping("categoria").alias("all_categories"), net_sales(), units_sold())
        .groupBy("pais", "canal_venta", *category_cols)
        .agg(*sums, F.count("*").alias("pedidos"))
        .groupingSets(
            [cols + category_cols for cols in grouping_sets],
            "pais",
            "canal_venta",
            *category_cols,
        )
        .agg(level.alias("nivel"), *sums, tally("pedidos").alias("pedidos"))
        .select(
            "nivel", "pais", "categoria", "canal_venta", "ventas", "unidades", "pedidos"
        )
    )


def compute_category_monthly_growth(star: Star) -> DataFrame:
    """Compute monthly and year-to-date sales per category, with month-over-month and year-over-year growth.

    Growth is null if the exact comparison month has no sales.
    """
    category_window = Window.partitionBy("categoria").orderBy(month_index("mes"))
    ytd_window = Window.partitionBy("categoria", F.year("mes")).orderBy("mes")

    def growth_rate(lag_months: int) -> Column:
        prior_sales = F.max("ventas").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(F.col("ventas") - prior_sales, prior_sales)

    return (
        star.with_product(star.sales, ["categoria"])
        .groupBy("categoria", month_start("fecha_pedido").alias("mes"))
        .agg(net_sales())
        .withColumns(
            {
                "crecimiento_mensual": growth_rate(1),
                "crecimiento_anual": growth_rate(12),
            }
        )
        .withColumn("acumulado_anual", F.sum("ventas").over(ytd_window))
        .select(
            "categoria",
            "mes",
            "ventas",
            "acumulado_anual",
            "crecimiento_mensual",
            "crecimiento_anual",
        )
    )


def detect_daily_anomalies(star: Star, weeks: int = 8) -> DataFrame:
    """Find dates when a channel's sales were over twice (`high`) or under half (`low`) its weekday baseline.

    The baseline is the median for that weekday over the previous `weeks`, counting days without sales as 0,
    and must be positive. Each day's sales are exploded to the later weeks whose baseline includes them.
    This finds zero-sales days without a cross join of dates and channels.
    """
    daily_sales = star.sales.groupBy("fecha_pedido", "canal_venta").agg(net_sales())
    exploded = daily_sales.withColumn("weeks", F.explode(F.lit(list(range(weeks + 1)))))
    with_history = exploded.groupBy(
        F.expr("date_add(fecha_pedido, 7 * weeks) AS fecha"), "canal_venta"
    ).agg(
        total("if(weeks = 0, ventas, NULL)").alias("ventas"),
        F.sort_array(
            F.collect_list(F.expr("if(weeks > 0, ventas, NULL)")), asc=False
        ).alias("earlier"),
    )
    # Sales are never negative, so the missing zeros belong at the end of the descending list.
    upper, lower = (
        F.zeroifnull(F.get("earlier", index))
        for index in ((weeks - 1) // 2, weeks // 2)
    )
    label = "CASE WHEN ventas > twice_median THEN 'high' WHEN 4 * ventas < twice_median THEN 'low' END AS tipo"
    return (
        with_history.join(star.dates, "fecha", "left_semi")
        .withColumn("twice_median", (upper + lower).cast(TOTAL_TYPE))
        .selectExpr(
            "fecha",
            "canal_venta",
            "ventas",
            "double(twice_median) / 2 AS mediana",
            label,
        )
        .filter("mediana > 0 AND tipo IS NOT NULL")
    )


def build_sales_bridge(star: Star) -> DataFrame:
    """Decompose each category's year-over-year sales change into five components that sum to it exactly.

    `altas` and `bajas` cover products sold only in the current or the prior year, respectively. For the others,
    current units at the prior average price, rounded to cents, separate the volume effect from the price effect;
    the remainder is the discount effect. A year is included only if both it and the prior year have sales.
    """
    gross = total("cantidad * precio_unitario").alias("bruto")
    yearly = star.sales.groupBy("product_key", F.year("fecha_pedido").alias("anio"))
    yearly = materialize(yearly.agg(units_sold(), gross, net_sales()))
    prior = yearly.selectExpr(
        "product_key",
        "anio + 1 AS anio",
        "unidades AS q0",
        "bruto AS g0",
        "ventas AS v0",
    )
    current = yearly.toDF("product_key", "anio", "q1", "g1", "v1")
    # Compute q1 * g0 / q0 in whole cents from quotient and remainder; decimal division would round too early.
    cents = "(g0 * 100)::decimal(38,0)"
    units = "q1::decimal(19,0)"
    cents_at_prior_price = (
        f"{units} * ({cents} div q0) + (2 * {units} * ({cents} % q0) + q0) div (2 * q0)"
    )
    measures = {
        "ventas_previas": "v0",
        "ventas": "v1",
        "altas": "if(v0 IS NULL, v1, NULL)",
        "bajas": "if(v1 IS NULL, -v0, NULL)",
        "efecto_volumen": "b - g0",
        "efecto_precio": "g1 - b",
        "efecto_descuento": "(g0 - v0) - (g1 - v1)",
    }
    year_window = Window.partitionBy("anio")
    return (
        star.with_product(
            prior.join(current, ["product_key", "anio"], "full"), ["categoria"]
        )
        .withColumn("b", F.expr(f"({cents_at_prior_price}) * 0.01"))
        .groupBy("anio", "categoria")
        .agg(
            *(total(expr).alias(name) for name, expr in measures.items()),
            *map(F.expr, ("max(q0) q0", "max(q1) q1")),
        )
        .withColumn(
            "has_both_years",
            (F.count("q0").over(year_window) > 0)
            & (F.count("q1").over(year_window) > 0),
        )
        .filter("has_both_years")
        .select("anio", "categoria", *measures)
    )
