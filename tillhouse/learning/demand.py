"""Demand forecasting and discount response by product category."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import safe_divide, tally
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.gold import Star
from tillhouse.plans.totals import units_sold
from tillhouse.sources.scratch import materialize

# Both windows are whole weeks, so that every weekday has equal weight.
BASELINE_DAYS = 56
YEAR_DAYS = 364
# Additive smoothing: a uniform prior of this many units shrinks the weekday and seasonal factors toward 1 on sparse data.
PRIOR_UNITS = 500


def _sum_units(max_age: int, min_age: int, condition: str = "true") -> Column:
    """Return an aggregate that sums units sold from `max_age` to `min_age` days before the cutoff, inclusive."""
    return tally(
        f"if(age BETWEEN {min_age} AND {max_age} AND {condition}, unidades, 0)"
    )


def _count_history_days(history: DataFrame) -> int:
    """Return the days of sales history within the last year, rounded down to whole weeks (minimum one week)."""
    max_age = history.filter(f"age <= {YEAR_DAYS}").agg(F.max("age")).first()[0] or 0
    return max(max_age // 7, 1) * 7


def _weekday_factors(history: DataFrame, history_days: int) -> Column:
    """Return an array of each weekday's units relative to the daily average, starting with Monday."""
    smoothed_total = _sum_units(history_days, 1) + PRIOR_UNITS
    weekday_units = [
        _sum_units(history_days, 1, f"weekday(fecha) = {day}") for day in range(7)
    ]
    return history.agg(
        F.array(
            *(
                safe_divide(7 * units + PRIOR_UNITS, smoothed_total)
                for units in weekday_units
            )
        )
    ).scalar()


def _seasonal_factor(history: DataFrame, days: int) -> Column:
    """Return the damped ratio of last year's units over the same `days` to their baseline, or 1 if history is too short."""
    prior_year_baseline = _sum_units(YEAR_DAYS + BASELINE_DAYS, YEAR_DAYS + 1) * (
        days / BASELINE_DAYS
    )
    factor = F.sqrt(
        safe_divide(
            _sum_units(YEAR_DAYS, YEAR_DAYS - days + 1) + PRIOR_UNITS,
            prior_year_baseline + PRIOR_UNITS,
        )
    )
    has_enough_history = (
        _sum_units(YEAR_DAYS + 2 * BASELINE_DAYS, YEAR_DAYS + BASELINE_DAYS) > 0
    )
    return history.agg(F.when(has_enough_history, factor).otherwise(1.0)).scalar()


def demand_forecast(star: Star, cut: date, days: int = 28) -> DataFrame:
    """Return daily forecast and actual units per category for `days` days (under a year) from the cutoff date `cut`.

    The forecast is the category's recent daily average multiplied by weekday and seasonal factors, both
    estimated across all categories. The seasonal factor compares the same days last year with the baseline
    that preceded them. A single year is weak evidence, so the ratio is damped by taking its square root.
    """
    if not 0 < days <= YEAR_DAYS:
        raise ValueError(f"a forecast covers 1 to {YEAR_DAYS} days")
    grouped_sales = star.with_product(star.sales, ["categoria"]).groupBy(
        "categoria", F.col("fecha_pedido").alias("fecha")
    )
    daily_units = materialize(grouped_sales.agg(units_sold()))
    history = daily_units.withColumn(
        "age", F.expr(f"datediff(DATE '{cut}', fecha)")
    ).filter("age > 0")

    history_days = _count_history_days(history)
    baseline_days = min(BASELINE_DAYS, history_days)
    baselines = history.groupBy("categoria").agg(
        (_sum_units(baseline_days, 1) / baseline_days).alias("level")
    )
    horizon = baselines.withColumn(
        "fecha", F.expr(f"explode(sequence(DATE '{cut}', DATE '{cut}' + {days - 1}))")
    )
    weekday_factor = F.get(_weekday_factors(history, history_days), F.weekday("fecha"))
    forecast = F.col("level") * weekday_factor * _seasonal_factor(history, days)
    with_actuals = join_lookup(
        horizon, daily_units, ["categoria", "fecha"], "left", null_safe=True
    ).fillna(0, "unidades")
    return with_actuals.select(
        "categoria", "fecha", "unidades", forecast.alias("pronostico")
    )


def discount_response(star: Star) -> DataFrame:
    """Regress line quantity on discount for each category, returning the least-squares slope, intercept and r2.

    All three are null if the category has a single discount value; r2 is also null if the quantity is constant.
    """
    lines = star.with_product(star.sales, ["categoria"])
    points = lines.selectExpr(
        "categoria", "double(descuento) AS x", "double(cantidad) AS y"
    )
    x_varies = F.expr("min(x) < max(x)")
    y_varies = F.expr("min(y) < max(y)")
    return points.groupBy("categoria").agg(
        F.count("*").alias("lineas"),
        F.when(x_varies, F.when(y_varies, F.regr_slope("y", "x")).otherwise(0.0)).alias(
            "pendiente"
        ),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercepto"),
        F.when(x_varies & y_varies, F.regr_r2("y", "x")).alias("r2"),
    )
