from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan, collect_sorted
from tests.llm.corpus import (
    edge_case_rows,
    split_on_whitespace,
    create_documents_df,
    read_document_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.mixing import apply_mix_plan, plan_mix
from tillhouse.sources.scratch import create_literal_df


def create_schedules_df(spark, schedules):
    return create_literal_df(
        spark, list(schedules.items()), "source string, schedule array<double>"
    )


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    """Allocate 150% of the corpus size by weight, capping sources at twice their size and redistributing the excess."""
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        budget_per_weight = (budget - sum(targets.values())) / sum(uncapped.values())
        allocations = {
            source: budget_per_weight * weight for source, weight in uncapped.items()
        }
        if not (
            capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return targets | allocations
        targets |= capped


def assert_matches_round_robin_schedules(plan_rows, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_source_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_sample_data_mix_approximates_source_targets(spark, data_sets):
    plan = queries.curriculum_mix(spark, data_sets["sf0.01"])
    assert_matches_round_robin_schedules(
        plan.collect(),
        read_document_rows(data_sets["sf0.01"], "doc_id", "text", "source"),
    )
    assert not any(
        keyword in get_physical_plan(plan) for keyword in ("Python", "Pandas", "Arrow")
    )


def test_handles_edge_case_rows_and_sources(spark):
    sources = [None, "", "Z", "a", "é", "😀", "￮"]
    rows = [
        (*row, sources[i % len(sources)]) for i, row in enumerate(edge_case_rows() * 2)
    ]
    rows += [(20, None, "wordless"), (21, "a b c", "Z"), (21, "a b c", "Z")]
    docs = create_documents_df(spark, rows)
    plan = queries.curriculum_plan(docs)
    plan_rows = plan.selectExpr("*", "size * size(positions) AS taken").collect()
    assert_matches_round_robin_schedules(plan_rows, rows)
    mixed_df = apply_mix_plan(docs, plan)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.source, row.size) for row in plan_rows for _ in row.positions
    )
    assert (
        Counter(
            (row.doc_id, row.source, len(split_on_whitespace(row.text)))
            for row in mixed_df.collect()
        )
        == expected
    )


def test_positions_follow_inverse_cdf_regardless_of_partitioning(spark, like_a_cluster):
    sources = ["rising", "rising", "fading", "late", "steady", "unlisted"]
    rows = [(doc_id, "two words", sources[doc_id % 6]) for doc_id in range(600)]
    schedules = {
        "rising": [0.0, 2.0],
        "fading": [2.0, 0.0],
        "late": [0.0, None, 4.0],
        "steady": [1.0],
    }
    docs = create_documents_df(spark, rows)
    plan = plan_mix(docs, create_schedules_df(spark, schedules), budget_share=1)
    mixed_rows = apply_mix_plan(docs, plan, position="position").collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )

    cdf_by_source = {
        "rising": lambda t: t * t,
        "fading": lambda t: 2 * t - t * t,
        "late": lambda t: (2 * t - 1) ** 2,
    }
    for source, cdf in (cdf_by_source | {"steady": lambda t: t}).items():
        cdf_values = [cdf(row.position) for row in mixed_rows if row.source == source]
        assert cdf_values == pytest.approx([(i + 0.5) / 150 for i in range(150)])
    assert (
        len(mixed_rows) == 600
        and min(row.position for row in mixed_rows if row.source == "late") > 0.5
    )
    assert len({row.doc_id for row in mixed_rows if row.source == "steady"}) == 100

    single_partition_plan = plan_mix(
        create_documents_df(spark, rows[::-1], partitions=1),
        create_schedules_df(spark, schedules),
        budget_share=1,
    )
    assert collect_sorted(single_partition_plan) == collect_sorted(plan)


def test_heavily_duplicated_row_does_not_skew_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    plan = queries.curriculum_plan(
        create_documents_df(spark, [(None, "two words")] * 3_000)
    )
    assignments = plan.select(
        F.spark_partition_id().alias("task"), F.explode("positions").alias("position")
    ).collect()
    assert len({row.position for row in assignments}) == len(assignments) == 4_500
    assert max(Counter(row.task for row in assignments).values()) < len(assignments) / 3
