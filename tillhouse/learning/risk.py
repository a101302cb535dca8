"""Predict order cancellation and customer churn probabilities with logistic regression."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.plans.gold import Star
from tillhouse.sources.scratch import materialize

# Clip the log-odds to keep probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 20.0
# Smooth each channel's and customer's cancellation rate with this many pseudo-orders at the overall rate.
PRIOR_ORDERS = 20
NEW_CUSTOMER_DAYS = 30
# Cap date spans so that placeholder dates such as 1970-01-01 do not dominate.
MAX_SPAN_DAYS = 1000


def _outcome_counts(examples: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(examples.agg(F.count("*"), F.count_if(label_col)).first())


def fit_probability_column(
    examples: DataFrame, label_col: str, features: Sequence[str]
) -> Column:
    """Fit a logistic regression on the boolean `label_col` and return the predicted probability as a Column.

    `features` are SQL expressions, with nulls imputed as 0. If either class has no examples, training
    is skipped and the smoothed positive rate is returned.
    """
    num_rows, num_positives = _outcome_counts(examples, label_col)
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    feature_cols = [F.expr(f"zeroifnull(double({feature}))") for feature in features]
    label = F.col(label_col).cast("double")
    train_df = examples.select(
        array_to_vector(F.array(*feature_cols)).alias("features"), label.alias("label")
    )
    model = LogisticRegression(regParam=1 / num_rows).fit(train_df)
    # Round for reproducibility: the trailing digits depend on task completion order.
    weights = [
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    ]
    log_odds = sum(
        (column * weight for column, weight in zip(feature_cols, weights[1:])),
        F.lit(weights[0]),
    )
    return 1 / (
        1
        + F.exp(
            -F.least(F.greatest(log_odds, F.lit(-MAX_LOG_ODDS)), F.lit(MAX_LOG_ODDS))
        )
    )


def cancellation_risk(orders: DataFrame, customers: DataFrame, cut: date) -> DataFrame:
    """Return the cancellation label and probability for each completed or cancelled order on or after `cut`.

    Takes the Silver orders and the customer dimension, and trains on orders before `cut`. Features are
    the order total, the customer's segment and tenure, and the historical cancellation rates of the
    channel and the customer.
    """
    settled_df = orders.filter(
        "fecha_pedido IS NOT NULL AND estado_pedido IN ('completado', 'cancelado')"
    )
    examples = materialize(
        join_lookup(
            settled_df,
            customers.select("customer_id", "segmento", "fecha_registro"),
            "customer_id",
        ).selectExpr(
            "order_id",
            "customer_id",
            "canal_venta",
            "segmento",
            "if(total_pedido > 0, total_pedido, NULL) AS total",
            "datediff(fecha_pedido, fecha_registro) AS tenure",
            "estado_pedido = 'cancelado' AS cancelado",
            f"fecha_pedido < DATE '{cut}' AS trains",
        )
    )
    train_df = examples.filter("trains")
    num_rows, num_cancelled = _outcome_counts(train_df, "cancelado")
    prior = PRIOR_ORDERS * (num_cancelled + 1) / (num_rows + 2)
    # Leave-one-out target encoding: exclude each training order from its own rate to avoid label leakage.
    rate_expr = f"(cancelled - int(trains AND cancelado) + {prior}D) / (settled - int(trains) + {PRIOR_ORDERS})"
    for key, rate_col in (
        ("canal_venta", "channel_rate"),
        ("customer_id", "customer_rate"),
    ):
        counts = train_df.groupBy(key).agg(
            F.count("*").alias("settled"), F.count_if("cancelado").alias("cancelled")
        )
        examples = join_lookup(examples, counts, key, "left", null_safe=True).fillna(
            0, ["settled", "cancelled"]
        )
        examples = examples.withColumn(rate_col, F.expr(rate_expr)).drop(
            "settled", "cancelled"
        )
    features = [
        "ln(channel_rate / (1 - channel_rate))",
        "ln(customer_rate / (1 - customer_rate))",
        "log1p(total)",
        "total IS NULL",
        "segmento = 'Premium'",
        f"tenure < {NEW_CUSTOMER_DAYS}",
    ]
    examples = materialize(examples)
    probability = fit_probability_column(
        examples.filter("trains"), "cancelado", features
    )
    return examples.filter("NOT trains").select(
        "order_id", "cancelado", probability.alias("probabilidad")
    )


def churn_risk(
    star: Star, cut: date, quiet_days: int = 90, training_periods: int = 4
) -> DataFrame:
    """Return the churn label and probability for each customer with a purchase before `cut`.

    Churn means no purchase in the next `quiet_days` days. The model trains on earlier customer snapshots
    whose label windows end before the cutoff, using recency, frequency, tenure and segment features.
    Each customer contributes at most `training_periods` snapshots, spaced `quiet_days` apart. The
    default covers all seasons of a year.
    """
    purchase_dates = star.sales.select("customer_key", "fecha_pedido").distinct()
    snapshots = purchase_dates.withColumn(
        "periods_back", F.explode(F.lit(list(range(training_periods + 1))))
    )
    snapshots = snapshots.withColumn(
        "age",
        F.expr(f"datediff(DATE '{cut}', fecha_pedido) - periods_back * {quiet_days}"),
    )
    purchase_stats = snapshots.groupBy("customer_key", "periods_back").agg(
        F.expr("min(age) FILTER (WHERE age > 0) AS since_last"),
        F.expr(f"least(max(age), {MAX_SPAN_DAYS}) AS since_first"),
        F.expr("count_if(age > 0) AS visits"),
        F.expr("count_if(age BETWEEN 1 AND 365) AS visits_in_year"),
        F.expr(f"count_if(age BETWEEN 1 AND {quiet_days}) AS recent_visits"),
        F.expr(f"count_if(age BETWEEN 1 - {quiet_days} AND 0) = 0 AS inactivo"),
    )
    examples = materialize(
        star.with_customer(purchase_stats.filter("visits > 0"), ["segmento"])
    )
    recency_expr = f"least(since_last, {MAX_SPAN_DAYS})"
    features = [
        f"ln({recency_expr})",
        f"log1p({recency_expr} * visits / since_first)",
        "ln(since_first)",
        "ln(visits)",
        "log1p(visits_in_year)",
        "log1p(recent_visits)",
        "segmento = 'Premium'",
    ]
    probability = fit_probability_column(
        examples.filter("periods_back > 0"), "inactivo", features
    )
    return examples.filter("periods_back = 0").select(
        "customer_key", "inactivo", probability.alias("probabilidad")
    )
