"""Evaluate models on holdout data against naive baselines and check for data leakage past the training cutoff."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_reference_sql
from tillhouse.learning import demand, recommendations, risk
from tillhouse.plans import silver
from tillhouse.plans.gold import Star
from tillhouse.queries import inputs
from tillhouse.queries.learning import TRAINING_CUTOFF
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

# Only the large dataset is used to evaluate accuracy; "awkward" is random and checks that the output is well-formed.
LARGE_DATASET = "sf0.1"
parametrize_datasets = pytest.mark.parametrize("data_set", [LARGE_DATASET, "awkward"])


def roc_auc(y_true: pd.Series, y_prob: pd.Series) -> float:
    num_positives = y_true.sum()
    return (y_prob.rank()[y_true].mean() - (num_positives + 1) / 2) / (
        len(y_true) - num_positives
    )


def log_loss(y_true: pd.Series, y_prob) -> float:
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


@parametrize_datasets
@pytest.mark.parametrize("query", ["customer_clusters"])
def test_clusters_are_compact_and_converged(result_of, data_sets, query, data_set):
    result = result_of(query, data_set)
    rfm = result.drop_columns("grupo")
    assert_same_rows(
        rfm,
        run_reference_sql(data_sets[data_set], "customer_rfm").select(rfm.column_names),
    )
    log_features = np.log1p(
        rfm.drop_columns("customer_key").to_pandas().to_numpy(float)
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = result["grupo"].to_numpy()
    assert set(labels) == set(range(5))
    distances = np.array(
        [((points - points[labels == label].mean(0)) ** 2).sum(1) for label in range(5)]
    )
    assert (distances.argmin(0) == labels).mean() >= 0.95
    assert np.choose(labels, distances).sum() <= 0.35 * (points**2).sum()


@parametrize_datasets
@pytest.mark.parametrize("query", ["order_cancellation_risk"])
def test_cancellation_risk_outperforms_base_rate(result_of, data_sets, query, data_set):
    closed_orders_sql = """
        SELECT order_id, customer_id, fecha_pedido, estado_pedido = 'cancelado' AS cancelado FROM result
        WHERE estado_pedido <> 'en_proceso' AND fecha_pedido IS NOT NULL AND customer_id IS NOT NULL
    """
    orders = run_reference_sql(
        data_sets[data_set], "silver_pedidos", closed_orders_sql
    ).to_pandas()
    orders = orders[
        orders.customer_id.isin(
            run_reference_sql(data_sets[data_set], "dim_cliente")[
                "customer_id"
            ].to_numpy()
        )
    ]
    training = orders[orders.fecha_pedido < TRAINING_CUTOFF]
    holdout = orders[orders.fecha_pedido >= TRAINING_CUTOFF]
    result = result_of(query, data_set).to_pandas()
    assert sorted(zip(result.order_id, result.cancelado)) == sorted(
        zip(holdout.order_id, holdout.cancelado)
    )
    assert result.probabilidad.between(0, 1, inclusive="neither").all()
    if data_set == LARGE_DATASET:
        assert roc_auc(result.cancelado, result.probabilidad) >= 0.68
        assert log_loss(result.cancelado, result.probabilidad) < log_loss(
            result.cancelado, training.cancelado.mean()
        )


@pytest.fixture(scope="module")
def star(spark, data_sets) -> Star:
    return Star(
        *run_concurrently(spark, materialize, inputs.star(spark, data_sets["sf0.001"]))
    )


@pytest.mark.parametrize(
    "model",
    [recommendations.recommend_products, risk.churn_risk, demand.demand_forecast],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(spark, star, model):
    pre_cutoff_star = star._replace(
        sales=star.sales.where(F.col("fecha_pedido") < TRAINING_CUTOFF)
    )

    def predict(input_star: Star):
        return model(input_star, TRAINING_CUTOFF).drop("inactivo", "unidades").toArrow()

    assert_same_rows(*run_concurrently(spark, predict, [star, pre_cutoff_star]))


def test_order_statuses_after_cutoff_do_not_leak_into_cancellation_risk(
    spark, data_sets, star
):
    orders = inputs.build_silver_rows(spark, data_sets["sf0.001"], silver.ORDERS).where(
        "estado_pedido <> 'en_proceso'"
    )
    altered_status = F.when(
        F.col("fecha_pedido") >= TRAINING_CUTOFF, "cancelado"
    ).otherwise(F.col("estado_pedido"))

    def predict(input_orders):
        return (
            risk.cancellation_risk(input_orders, star.customers, TRAINING_CUTOFF)
            .drop("cancelado")
            .toArrow()
        )

    assert_same_rows(
        *run_concurrently(
            spark, predict, [orders, orders.withColumn("estado_pedido", altered_status)]
        )
    )
