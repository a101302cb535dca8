"""Test the generic operators against brute-force implementations on data with one skewed key."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan, collect_sorted
from tests.made_up import timestamp_at
from tillhouse.operators import dedupe, fanout, graphs, itemsets, joins, sequences
from tillhouse.sources.scratch import create_literal_df, materialize


@pytest.fixture
def chance():
    return random.Random(1)


def random_skewed_key(rng: random.Random) -> int | None:
    return rng.choice([0] * 5 + [None, *range(1, 10)])


def test_first_and_last_per_key_sort_nulls_last(spark):
    df = create_literal_df(
        spark,
        [(1, None), (1, "b"), (1, "B"), (1, "B"), (None, "é"), (None, "z")],
        "k int, v string",
    )
    assert collect_sorted(dedupe.first_per_key(df, ["k"], ["v"])) == [
        (None, "z"),
        (1, "B"),
    ]
    assert collect_sorted(dedupe.last_per_key(df, ["k"], ["v"])) == [
        (None, "é"),
        (1, None),
    ]


@pytest.mark.parametrize("count", [1, dedupe.MAX_ROWS_PER_PASS])
def test_top_n_per_key_limits_rows_before_shuffle(spark, count):
    df = spark.range(10 * count).selectExpr("id % 2 AS k", "id")
    pre_shuffle_plan = get_physical_plan(
        dedupe.top_n_per_key(df, ["k"], ["id"], count, "place")
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("per_pass", [12, 1000])
def test_deduplicate_within_gap(spark, chance, per_pass):
    events = [
        (random_skewed_key(chance) or 0, chance.randrange(60)) for _ in range(150)
    ] + [(99, 0), (99, 5)]
    expected = []
    last_accepted = {0: -1, 1: -5, 2: -20, 99: 0}
    history_df = create_literal_df(
        spark,
        [(key, timestamp_at(hour)) for key, hour in last_accepted.items()],
        "k int, at timestamp",
    )
    for key, hour in sorted(events):
        if hour > last_accepted.get(key, -99) + 5:
            last_accepted[key] = hour
            expected.append((key, hour))
    df = create_literal_df(
        spark,
        [(key, hour, timestamp_at(hour)) for key, hour in events],
        "k int, hour int, at timestamp",
    )
    deduplicated_df = dedupe.deduplicate_within_gap(
        df, history_df, "k", ["at"], timedelta(hours=5), per_pass
    )
    assert collect_sorted(deduplicated_df, "k", "hour") == expected


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, like_a_cluster, settings, key_type
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        f"{key_type}(if(id % 3 = 0, 0, id)) AS k", "xxhash64(id) AS noise"
    )
    lookup_df = spark.range(90_000).groupBy(F.expr(f"{key_type}(id) AS k")).count()
    joined_df = (
        joins.join_lookup(df, lookup_df, "k")
        .groupBy("k")
        .agg(F.sum("count").alias("n"), F.max("noise"))
    )
    skewed_key_df = joined_df.filter("n > 1")
    assert [row.n for row in skewed_key_df.collect()] == [30_000]
    assert "skew=true" in get_physical_plan(skewed_key_df)


def test_lookup_join_matches_nulls_only_when_null_safe(spark):
    df = create_literal_df(spark, [(1,), (None,), (3,)], "k int")
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "none")], "k bigint, v string"
    )
    assert collect_sorted(joins.join_lookup(df, lookup_df, "k", "left")) == [
        (None, None),
        (1, "one"),
        (3, None),
    ]
    assert collect_sorted(joins.join_lookup(df, lookup_df, "k", null_safe=True)) == [
        (None, "none"),
        (1, "one"),
    ]
    with pytest.raises(TypeError):
        joins.join_lookup(df, lookup_df.selectExpr("double(k) AS k"), "k")


def test_batch_keys_are_broadcast_only_within_limit(spark, like_a_cluster, monkeypatch):
    history_df = materialize(spark.range(100))
    batch_df = create_literal_df(spark, [(10,), (13,), (None,)], "id bigint")
    assert collect_sorted(joins.prune_to_batch_keys(history_df, batch_df, "id")) == [
        (10,),
        (13,),
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    range_pruned_df = joins.prune_to_batch_keys(history_df, batch_df, "id")
    assert collect_sorted(range_pruned_df) == [(10,), (13,)]
    assert "Broadcast" not in get_physical_plan(
        range_pruned_df
    ) and "GreaterThanOrEqual(id,10)" in get_physical_plan(range_pruned_df)


def test_pruning_skips_history_between_old_and_new_batch_keys(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    history_df = materialize(spark.range(100_000))

    def get_retained_ids(ids):
        batch_df = create_literal_df(spark, [(key,) for key in ids], "id bigint")
        return {
            key
            for (key,) in joins.prune_to_batch_keys(
                history_df, batch_df, "id"
            ).collect()
        }

    assert get_retained_ids([0, -(2**63), 2**63 - 1, *range(99_000, 100_000)]) == {
        0,
        *range(99_000, 100_000),
    }
    sparse_ids = chance.sample(range(100_000), 500)
    assert (
        get_retained_ids(sparse_ids) >= set(sparse_ids)
        and get_retained_ids([None]) == set()
    )


def test_replicated_rows_are_numbered_consecutively_across_blocks(spark):
    replicated_df = fanout.replicate_rows(spark.range(9), "id + 1", "number", block=4)
    assert collect_sorted(replicated_df) == [
        (row_id, number) for row_id in range(9) for number in range(1, row_id + 2)
    ]


def test_as_of_join_uses_latest_version_on_or_before_date_even_if_null(spark):
    dates = [date(2024, 1, day) for day in range(1, 6)]
    dates_df = create_literal_df(
        spark, [(1, day) for day in dates] + [(2, dates[4])], "k int, day date"
    )
    versions_df = create_literal_df(
        spark,
        [(1, dates[1], 10), (1, dates[3], None), (1, dates[4], 30)],
        "k int, day date, v int",
    )
    assert [
        row[2]
        for row in collect_sorted(joins.join_as_of(dates_df, versions_df, "k", "day"))
    ] == [None, 10, 10, None, 30, None]


@pytest.mark.parametrize("share_slices", [False, True])
def test_sequences_continue_across_slices(spark, like_a_cluster, chance, share_slices):
    data = [
        (step, random_skewed_key(chance), chance.randint(-9, 9)) for step in range(400)
    ]
    expected = []
    for key in {key for _, key, _ in data}:
        steps, amounts = zip(
            *((step, amount) for step, row_key, amount in data if row_key == key)
        )
        expected += zip(
            steps,
            accumulate(amounts),
            range(1, 401),
            (None, *steps),
            (*steps[1:], None),
        )
    df = create_literal_df(spark, data, "step int, k int, amount int")
    order_by = [F.asc("step")]
    df = sequences.with_range_slice(df, ["k"], order_by) if share_slices else df
    df = sequences.with_running_total(df, "amount", "total", order_by, ["k"])
    df = sequences.with_row_number(df, "position", order_by, ["k"])
    df = sequences.with_previous_row(df, ["step"], "before", order_by, ["k"])
    df = sequences.with_previous_row(df, ["step"], "after", [F.desc("step")], ["k"])
    assert collect_sorted(
        df, "step", "total", "position", "before.step", "after.step"
    ) == sorted(expected)


def test_skewed_key_is_split_across_slices(spark, like_a_cluster):
    sliced_df = sequences.with_range_slice(
        spark.range(8000).withColumn("k", F.expr("id = 0")), ["k"], [F.asc("id")]
    )
    assert (
        max(
            size for _, size in sliced_df.groupBy(sequences.SLICE_COL).count().collect()
        )
        < 2000
    )


@pytest.mark.parametrize("descending", [False, True])
def test_count_before_is_equal_for_ties(spark, like_a_cluster, chance, descending):
    values = [chance.choice([7, chance.randrange(100)]) for _ in range(300)]
    df = create_literal_df(spark, list(zip(values)), "v int")
    sorted_values = sorted(values, reverse=descending)
    expected = sorted((value, sorted_values.index(value)) for value in values)
    assert (
        collect_sorted(sequences.with_count_before(df, "v", "n", descending=descending))
        == expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, chance):
    nodes = chance.sample(range(-500, 500), 400)
    path = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
    ]
    expected = sorted(
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted(
            graphs.find_connected_components(
                create_literal_df(spark, edges, "a bigint, b bigint")
            )
        )
        == expected
    )


def test_pagerank(spark, chance):
    edges = [
        (a, b, chance.randint(1, 9))
        for a, b in combinations(range(25), 2)
        if a == 0 or chance.random() < 0.1
    ]
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    scores = dict.fromkeys(weights, 1 / 25)
    for _ in range(7):
        contributions = {
            node: scores[node] / sum(weights[node].values()) for node in weights
        }
        scores = {
            a: 0.1 / 25
            + 0.9 * sum(contributions[b] * weights[a][b] for b in weights[a])
            for a in weights
        }
    result = collect_sorted(
        graphs.weighted_pagerank(
            create_literal_df(spark, edges, "a int, b int, w bigint"), 7, 0.9
        )
    )
    assert result == [
        (n, len(weights[n]), sum(weights[n].values()), pytest.approx(scores[n]))
        for n in range(25)
    ]


def create_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(create_literal_df(spark, rows, "basket bigint, item bigint"))


@pytest.mark.parametrize("min_baskets", [1, 3, 12])
def test_frequent_pairs_with_very_large_baskets(spark, chance, min_baskets):
    sizes = [40, 39, 30, 20, 20] + [chance.randint(1, 9) for _ in range(300)]
    baskets = [sorted(chance.sample(range(40), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        collect_sorted(
            itemsets.find_frequent_pairs(
                create_baskets_df(spark, baskets), min_baskets, large=5
            )
        )
        == expected
    )


def test_full_catalogue_baskets_are_not_expanded_into_pairs(spark):
    catalogue = range(60_000)
    baskets = [catalogue, catalogue, *zip(catalogue[::2], catalogue[1::2])]
    assert (
        itemsets.find_frequent_pairs(create_baskets_df(spark, baskets), 3).count()
        == 30_000
    )


@pytest.mark.parametrize("large", [4, 32])
def test_frequent_itemsets(spark, chance, large):
    baskets = [
        sorted(chance.sample(range(12), chance.randint(1, 6))) for _ in range(80)
    ]
    baskets += [list(range(12))] + [[1, 3, 5, 7, 9]] * 4
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 13)
        for items in combinations(basket, size)
    )
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 5
    )
    assert max(len(items) for items, _ in expected) == 5
    assert (
        collect_sorted(
            itemsets.find_frequent_itemsets(create_baskets_df(spark, baskets), 5, large)
        )
        == expected
    )
