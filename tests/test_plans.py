"""Test the physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from tests.compare import get_physical_plan
from tillhouse.plans import marts
from tillhouse.plans.totals import MaterializedSalesAggregates, SalesAggregates
from tillhouse.queries import inputs

DATASETS = {
    name: dataset
    for page in marts.DASHBOARD_PAGES.values()
    for name, dataset in page.items()
}


@pytest.fixture(scope="module")
def stored_star(spark, data_sets):
    return inputs.write_gold_layer(
        spark, inputs.build_silver_frames(spark, data_sets["sf0.001"])
    ).read()


def test_fact_scans_each_table_once_without_forcing_broadcasts(
    spark, data_sets, like_a_cluster
):
    plan = get_physical_plan(inputs.star(spark, data_sets["sf0.001"]).sales)
    assert (
        plan.count("FileScan") == 4
        and len(re.findall("WindowGroupLimit.*Partial", plan)) == 4
    )
    assert "Broadcast" not in plan


def test_fact_does_not_broadcast_order_lines_or_headers(spark, data_sets):
    sales = inputs.star(spark, data_sets["sf0.001"]).sales
    sales.collect()
    joins = [
        line
        for line in get_physical_plan(sales).splitlines()
        if "Join" in line and "order_id" in line
    ]
    assert joins and all("SortMergeJoin" in join for join in joins)


@pytest.mark.parametrize("name", DATASETS)
def test_dashboard_dataset_prunes_columns_and_avoids_python_udfs(
    stored_star, like_a_cluster, settings, name
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(DATASETS[name](SalesAggregates(stored_star)))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)
    assert (
        max(
            columns.count(":")
            for columns in re.findall("ReadSchema: struct<(.*)>", plan)
        )
        <= 5
    )


def test_only_one_dataset_rescans_fact_when_aggregates_are_materialized(stored_star):
    aggregates = MaterializedSalesAggregates(stored_star)
    fact_files = set(stored_star.sales.inputFiles())
    fact_readers = [
        name
        for name, dataset in DATASETS.items()
        if fact_files & set(dataset(aggregates).inputFiles())
    ]
    assert fact_readers == ["mart_discount_impact"]
