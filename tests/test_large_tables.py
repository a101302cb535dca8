"""Scalability tests: broadcasts, shuffles and per-task data must not grow with table size. All data is synthetic."""

import re
from contextlib import ExitStack, redirect_stdout
from datetime import date
from io import StringIO

import pytest
from pyspark.sql import functions as F

from tests import small_shop
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted
from tests.made_up import timestamp_at, write_landing_file
from tillhouse.jobs import fact_maintenance
from tillhouse.learning import recommendations
from tillhouse.model import CUSTOMERS, LINES, ORDERS, PRODUCTS
from tillhouse.operators.joins import (
    KeyBitmap,
    join_lookup,
    prune_to_batch_keys,
    filter_by_membership,
    union_all,
    with_membership_flag,
)
from tillhouse.plans import gold, marts, silver, sketches
from tillhouse.plans.history import find_price_deviations
from tillhouse.plans.totals import MaterializedSalesAggregates
from tillhouse.queries import analytics, history, inputs, quality
from tillhouse.session import setting_unless_set
from tillhouse.sources import records
from tillhouse.sources.extract import UPLOADS_SCHEMA, read_raw, stream_raw
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import create_literal_df, materialize
from tillhouse.streaming.bronze import BronzeTable
from tillhouse.streaming.runner import run_updates
from tillhouse.streaming.silver import SilverTable


@pytest.fixture
def untuned(spark):
    """Return an isolated session with Spark's default file listing and task counts driven only by data size."""
    session = spark.newSession()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.threshold")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


@pytest.fixture
def many_files(untuned, tmp_path):
    landing = LandingFolder(untuned, f"{tmp_path}/landing")
    for order_id in range(100):
        write_landing_file(
            landing.path, ORDERS, f"{order_id}.json", f'[{{"order_id": {order_id}}}]'
        )
    return landing


def test_recommendations_do_not_broadcast_customer_candidates(spark, monkeypatch):
    products = spark.range(3_000).selectExpr(
        "id AS product_key", "string(id % 4) AS categoria"
    )
    columns = [
        "id % 20 AS customer_key",
        "id AS product_key",
        "DATE '2024-01-01' AS fecha_pedido",
    ]
    star = gold.Star(None, products, None, spark.range(3_000).selectExpr(*columns))
    recommended_df = recommendations.recommend_products(star, date(2024, 2, 1))
    joins = [
        line
        for line in get_physical_plan(recommended_df).splitlines()
        if "Join" in line
    ]
    assert joins and not any("BuildLeft" in join for join in joins)
    monkeypatch.setattr(recommendations, "TOP_PLACES", 3)
    rows = collect_sorted(recommendations.recommend_products(star, date(2024, 2, 1)))
    assert rows == collect_sorted(recommended_df) and len(rows) == 200


def test_local_files_are_listed_without_a_spark_job(untuned, many_files, tmp_path):
    metrics = (
        untuned.sparkContext._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    )
    initial_job_count = metrics.METRIC_PARALLEL_LISTING_JOB_COUNT().getCount()
    table = BronzeTable(untuned, str(tmp_path), ORDERS)
    table.ingest(many_files)
    assert (
        metrics.METRIC_PARALLEL_LISTING_JOB_COUNT().getCount() == initial_job_count
        and table.read().count() == 100
    )


def test_temporary_config_persists_until_last_context_exits(untuned):
    config_key = "spark.sql.files.maxPartitionNum"
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(setting_unless_set(untuned, config_key, "5"))
        first.close()
        assert untuned.conf.get(config_key, None) == "5"
    assert untuned.conf.get(config_key, None) is None


def test_small_files_are_coalesced_into_one_task(untuned, many_files, tmp_path):
    table = BronzeTable(untuned, str(tmp_path), ORDERS)
    table.ingest(many_files)
    assert table.read().count() == 100 and len(table.read().inputFiles()) == 1


def test_ingestion_reads_each_landing_file_once(
    untuned, many_files, tmp_path, monkeypatch
):
    original_describe = many_files.describe

    def overwrite_and_describe(*args):
        write_landing_file(many_files.path, ORDERS, "7.json", '[{"other_id": 7}]')
        return original_describe(*args)

    monkeypatch.setattr(many_files, "describe", overwrite_and_describe)
    table = BronzeTable(untuned, str(tmp_path), ORDERS, keep_rescued=True)
    table.ingest(many_files)
    assert collect_sorted(table.read(), "order_id") == [
        (order_id,) for order_id in range(100)
    ]
    assert table.rescued.read().isEmpty()


def test_describe_does_not_broadcast_new_files_or_receipts(
    untuned, many_files, tmp_path, monkeypatch
):
    many_files.deliver(
        create_literal_df(
            untuned, [(1, "pedidos", "a.json", timestamp_at(3), "[{}]")], UPLOADS_SCHEMA
        )
    )
    original_describe, plans = many_files.describe, []

    def describe_and_capture_plan(*args):
        plans.append(get_physical_plan(described_df := original_describe(*args)))
        return described_df

    monkeypatch.setattr(many_files, "describe", describe_and_capture_plan)
    BronzeTable(untuned, str(tmp_path), ORDERS).ingest(many_files)
    assert len(plans) == 1 and "Broadcast" not in plans[0]


@pytest.mark.parametrize("most_words", [1, 100])
def test_key_bitmap_is_exact_and_broadcast_only_within_limit(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr("tillhouse.operators.joins.MAX_BROADCAST_KEYS", most_words)
    members = [(key,) for key in (-(2**63), -65, -1, 0, 0, 63, 64, 2**63 - 1)]
    non_members = [
        (key,) for key in (None, 1 - 2**63, -64, -2, 1, 31, 127, 2**32, 2**63 - 2)
    ]
    bitmap = KeyBitmap(create_literal_df(spark, [*members, (None,)], "id bigint"))
    df = create_literal_df(spark, members + non_members, "id bigint")
    assert ("Broadcast" in get_physical_plan(bitmap.among(df))) == (most_words == 100)
    assert (
        collect_sorted(bitmap.among(df)) == members
        and collect_sorted(bitmap.others(df)) == non_members
    )


def test_small_restatement_does_not_shuffle_full_table(spark, tmp_path, like_a_cluster):
    table = SilverTable(spark, str(tmp_path), silver.LINES)
    table.append(small_shop.bronze(spark).lines, 1)
    changes = table.restate(
        create_literal_df(spark, [(2,)], "id bigint"), table.read().limit(0)
    )
    assert get_physical_plan(changes).count("Exchange hashpartitioning") == 2
    assert (
        collect_sorted(changes, "clave", "cambio") == [(2, "removed")]
        and table.read().count() == 9
    )


def test_batch_keys_are_broadcast_as_a_bitmap(spark):
    pruned_df = prune_to_batch_keys(
        spark.range(-500, 500), spark.range(-300, 900, 3), "id"
    )
    assert "bit_or" in get_physical_plan(pruned_df).partition("BroadcastExchange")[2]
    assert collect_sorted(pruned_df) == [(key,) for key in range(-300, 500, 3)]


def test_values_matching_schema_are_skipped_and_others_are_rescued(spark):
    # Synthetic JSON with deliberately mistyped and misleading fields.
    valid_record = r'{"order_id" : -12 , "total_pedido": 1.5e3, "canal_venta": "a\", \"iva\": 1}", "customer_id": null}'
    invalid_records = [
        '{"order_id": 9223372036854775808, "customer_id": 9223372036854775807, "total_pedido": "7"}',
        r'{"order_id": 1.0, "iva": "order_id", "order_id": true, "ORDER_ID": 3, "order_id2": 4}',
    ]
    payloads = [
        "[]",
        "[{}]",
        f"[{valid_record}]",
        f"[{invalid_records[0]}, {{}}, {valid_record},\n{valid_record}, {invalid_records[1]}]",
    ]
    files = create_literal_df(
        spark, [(payload,) for payload in payloads], "contenido string"
    )
    files = files.selectExpr("*", "'pedidos' AS entidad", "'a.json' AS file_path")
    fields = records.get_declared_fields(ORDERS)
    filtered_df, unfiltered_df = (
        records.extract_json_values(files, ["entidad", "file_path"], known_fields)
        for known_fields in (fields, ())
    )
    assert (filtered_df.count(), unfiltered_df.count()) == (8, 20)
    rescued, expected = (
        collect_sorted(records.find_rescued_values(values, {"pedidos": fields}))
        for values in (filtered_df, unfiltered_df)
    )
    assert rescued == expected and len(rescued) == 7


@pytest.fixture(scope="module")
def many_lines(spark, tmp_path_factory):
    """Return a data directory with about 40 MB of order lines."""
    data_dir = tmp_path_factory.mktemp("lines")
    columns = [
        "id AS order_item_id",
        "xxhash64(id) AS order_id",
        "xxhash64(id, 1) AS product_id",
    ]
    spark.range(0, 2_000_000, 1, 8).selectExpr(*columns).write.parquet(
        f"{data_dir}/{LINES.raw_table}.parquet"
    )
    return str(data_dir)


def largest_share(df):
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_large_table_aggregation_uses_multiple_tasks(untuned, many_lines):
    untuned.conf.set("spark.sql.shuffle.partitions", "1")
    assert (
        largest_share(
            read_raw(untuned, many_lines, LINES)
            .select("order_id", "product_id")
            .distinct()
        )
        < 0.5
    )


def test_large_table_scan_and_sort_use_multiple_tasks(untuned, many_lines):
    assert largest_share(read_raw(untuned, many_lines, LINES)) < 0.5


def test_large_micro_batch_scan_uses_multiple_tasks(untuned, many_lines, tmp_path):
    shares = []
    stream = stream_raw(untuned, many_lines, LINES)
    run_updates(
        stream,
        str(tmp_path),
        lambda batch_df, _: shares.append(largest_share(batch_df)),
    )
    assert len(shares) == 1 and shares[0] < 0.5


@pytest.fixture
def shuffling_joins(monkeypatch, like_a_cluster):
    """Capture the shuffle joins in every intermediate DataFrame that fact maintenance materializes during the test."""
    captured_joins = []

    def capture_joins_and_materialize(df, **kwargs):
        captured_joins.extend(
            line
            for line in get_physical_plan(df).splitlines()
            if "Join" in line and "Broadcast" not in line
        )
        return materialize(df, **kwargs)

    monkeypatch.setattr(fact_maintenance, "materialize", capture_joins_and_materialize)
    return captured_joins


def test_correction_finds_affected_lines_without_full_shuffle(
    spark, tmp_path, shuffling_joins
):
    silver_frames = silver.EntityFrames(
        *map(materialize, silver.build_from_bronze(small_shop.bronze(spark)))
    )
    initial_frames = silver_frames._replace(
        customers=silver_frames.customers.filter("customer_id != 2")
    )
    fact = fact_maintenance.IncrementalFact(spark, str(tmp_path))
    fact.merge(initial_frames, initial_frames, 1)
    empty_keys = silver.EntityFrames(
        *(df.select(spec.key).limit(0) for spec, df in zip(silver.SPECS, silver_frames))
    )
    changes = fact.correct(
        silver_frames,
        empty_keys._replace(
            customers=create_literal_df(spark, [(2,)], "customer_id bigint")
        ),
    )
    assert collect_sorted(changes, "clave", "cambio") == [(3, "added"), (4, "added")]
    assert shuffling_joins and all(
        "LeftOuter" in join and "_word" not in join for join in shuffling_joins
    )


def test_merge_shuffles_lines_only_for_order_header_join(
    spark, tmp_path, shuffling_joins
):
    silver_frames = silver.EntityFrames(
        *map(materialize, silver.build_from_bronze(small_shop.bronze(spark)))
    )
    fact = fact_maintenance.IncrementalFact(spark, str(tmp_path))
    fact.merge(silver_frames, silver_frames, 1)
    assert len(shuffling_joins) == 1 and "order_id" in shuffling_joins[0]
    assert_same_rows(fact.read(), gold.build_from_silver(silver_frames).sales)


@pytest.fixture(scope="module")
def best_seller(spark, tmp_path_factory):
    """Return a skewed data directory: 30,000 orders with two lines worth 1 each, the first always for product 0."""
    data_dir = tmp_path_factory.mktemp("best_seller")
    header_columns = [
        "'2024-01-05' AS fecha_pedido",
        "'portal' AS canal_venta",
        "'completado' AS estado_pedido",
    ]
    line_columns = [
        "id % 2 * (id % 1000) AS product_id",
        "1L AS cantidad",
        "1D AS precio_unitario",
        "0D AS descuento",
    ]
    tables = [
        (
            CUSTOMERS,
            100,
            ["id AS customer_id", "'Retail' AS segmento", "'Chile' AS pais"],
        ),
        (
            PRODUCTS,
            1_000,
            [
                "id AS product_id",
                "1D AS precio_unitario",
                "if(id = 0, 'A', 'B') AS categoria",
            ],
        ),
        (
            ORDERS,
            30_000,
            ["xxhash64(id) AS order_id", "id % 100 AS customer_id", *header_columns],
        ),
        (
            LINES,
            60_000,
            ["id AS order_item_id", "xxhash64(id div 2) AS order_id", *line_columns],
        ),
    ]
    for entity, row_count, columns in tables:
        spark.range(0, row_count, 1, 8).selectExpr(*columns).write.parquet(
            f"{data_dir}/{entity.raw_table}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def scaled_down(untuned):
    """Return a session that simulates large tables by using 64 KB partitions and disabling automatic broadcasts."""
    untuned.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    untuned.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    untuned.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    untuned.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    untuned.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    untuned.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    return untuned


def test_lookup_join_splits_skewed_product_key(scaled_down, best_seller):
    lines, products = (
        read_raw(scaled_down, best_seller, entity) for entity in (LINES, PRODUCTS)
    )
    joined_df = join_lookup(lines, products.select("product_id"), "product_id")
    tasks = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("lines"), F.max("order_id"))
        .collect()
    )
    assert (
        sum(task.lines for task in tasks) == 60_000
        and max(task.lines for task in tasks) < 15_000
    )


def test_sales_cube_reuses_order_join_partitioning(scaled_down, best_seller):
    cube = analytics.sales_cube(scaled_down, best_seller)
    joins = [line for line in get_physical_plan(cube).splitlines() if "Join" in line]
    assert len(joins) == 3 and "order_id" in joins[0]
    assert [
        row
        for row in collect_sorted(cube, "nivel", "categoria", "ventas", "pedidos")
        if row[0] in (0, 7)
    ] == [
        (0, "A", 30_000, 30_000),
        (0, "B", 30_000, 30_000),
        (7, None, 60_000, 30_000),
    ]


def test_dashboard_does_not_broadcast_dimensions_or_their_aggregates(
    spark, monkeypatch
):
    aggregates = MaterializedSalesAggregates(
        gold.Star(
            *map(
                materialize,
                gold.build_from_silver(
                    silver.build_from_bronze(small_shop.bronze(spark))
                ),
            )
        )
    )
    customer_marts = [marts.by_segment, marts.by_country, marts.by_city]
    product_marts = [marts.by_category, marts.subcategory_ranking, marts.inventory]
    plans = [
        get_physical_plan(build_mart(aggregates))
        for build_mart in customer_marts + product_marts
    ]

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(marts, "materialize", capture_plan_and_materialize)
    marts.product_ranking(aggregates)
    assert len(plans) == 7 and not any("Broadcast" in plan for plan in plans)


def test_bronze_stream_uses_small_splits_when_opened_during_another_ingestion(
    untuned, many_lines, many_files, tmp_path
):
    table = BronzeTable(untuned, str(tmp_path), LINES)
    shares = []
    lines = untuned.read.schema(LINES.raw_schema).parquet(
        f"{many_lines}/{LINES.raw_table}.parquet"
    )
    with many_files.tuned_for_reading():
        table.rows.write(lines, 1)
        stream = table.read_stream()
    run_updates(
        stream,
        f"{tmp_path}/progress",
        lambda batch_df, _: shares.append(largest_share(batch_df)),
    )
    assert len(shares) == 1 and shares[0] < 0.5


def splits_skewed_product_key(df):
    """Return whether the product join split a skewed key across tasks. Call after collecting `df`."""
    return any(
        "skew=true" in line and "product_id" in line
        for line in get_physical_plan(df).splitlines()
    )


def test_buyer_sketches_split_skewed_product_key(scaled_down, best_seller):
    daily_df = sketches.build_daily_buyer_sketches(
        inputs.star(scaled_down, best_seller)
    )
    assert [day.ventas for day in daily_df.collect()] == [
        60_000
    ] and splits_skewed_product_key(daily_df)


def test_lost_lines_audit_splits_skewed_product_key(scaled_down, best_seller):
    lost_lines = quality.audit_lost_lines(scaled_down, best_seller)
    assert lost_lines.collect() == [] and splits_skewed_product_key(lost_lines)


def test_fact_metrics_split_skewed_product_key(scaled_down, best_seller):
    metrics = gold.SALES.metrics(
        gold.build_candidates_from_silver(
            inputs.build_silver_frames(scaled_down, best_seller)
        ).sales
    )
    assert [rule.cumplidas + rule.incumplidas for rule in metrics.collect()] == [
        60_000
    ] * 6
    assert splits_skewed_product_key(metrics)


def test_price_deviation_splits_skewed_product_key(
    scaled_down, best_seller, monkeypatch
):
    materializations = []

    def collect_and_materialize(df):
        materializations.append((len(df.collect()), splits_skewed_product_key(df)))
        return materialize(df)

    monkeypatch.setattr("tillhouse.plans.history.materialize", collect_and_materialize)
    assert history.price_deviation_as_of(
        scaled_down, best_seller
    ).collect() == [] and materializations == [(60_000, True)]


@pytest.mark.parametrize("chosen", ["128m", "1GB", "134217728"])
def test_bronze_read_uses_small_splits_without_affecting_other_tables(
    untuned, many_lines, chosen
):
    untuned.conf.set("spark.sql.files.maxPartitionBytes", chosen)
    lines = read_raw(untuned, many_lines, LINES)
    assert largest_share(lines) < 0.5 and lines.count() == 2_000_000
    assert (
        lines.sparkSession is untuned
        and untuned.catalog.listTables("global_temp") == []
    )
    assert (
        largest_share(untuned.read.parquet(f"{many_lines}/{LINES.raw_table}.parquet"))
        == 1
    )


def test_bronze_stream_uses_small_splits_despite_large_session_split_size(
    untuned, many_lines, tmp_path
):
    untuned.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    table = BronzeTable(untuned, str(tmp_path), LINES)
    shares = []
    table.rows.write(read_raw(untuned, many_lines, LINES), 1)
    for name, stream in {
        "given": stream_raw(untuned, many_lines, LINES),
        "stored": table.read_stream(),
    }.items():
        run_updates(
            stream,
            f"{tmp_path}/{name}",
            lambda batch_df, _: shares.append(largest_share(batch_df)),
        )
    assert len(shares) == 2 and max(shares) < 0.5


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_membership_is_exact_with_broadcast_or_shuffled_bitmap(untuned, threshold):
    untuned.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    members = [(key,) for key in (-(2**63), -65, -1, 0, 0, 63, 64, 2**63 - 1)]
    non_members = [
        (key,) for key in (None, 1 - 2**63, -64, -2, 1, 31, 127, 2**32, 2**63 - 2)
    ]
    members_df, df = (
        create_literal_df(untuned, keys, "id bigint")
        for keys in ([*members, (None,)], members + non_members)
    )
    assert collect_sorted(filter_by_membership(df, members_df, "id")) == members
    expected_flags = [(key, True) for (key,) in members] + [
        (key, None) for (key,) in non_members
    ]
    expected = create_literal_df(untuned, expected_flags, "id bigint, known boolean")
    assert collect_sorted(
        with_membership_flag(df, members_df, "id", "known")
    ) == collect_sorted(expected)


def get_broadcast_row_counts(df):
    """Return the sorted row counts of all broadcast stages. Call after collecting `df`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return sorted(
        float(count)
        for count in re.findall(
            r"BroadcastQueryStage.*rowCount=([^,)]+)", output.getvalue()
        )
    )


def test_lost_lines_audit_broadcasts_only_key_bitmaps(untuned, best_seller):
    lost_lines = quality.audit_lost_lines(untuned, best_seller)
    assert lost_lines.collect() == [] and get_broadcast_row_counts(lost_lines) == [
        2,
        16,
    ]


def test_fact_metrics_broadcast_only_key_bitmaps(untuned, best_seller):
    metrics = gold.SALES.metrics(
        gold.build_candidates_from_silver(
            inputs.build_silver_frames(untuned, best_seller)
        ).sales
    )
    assert [rule.cumplidas + rule.incumplidas for rule in metrics.collect()] == [
        60_000
    ] * 6
    assert get_broadcast_row_counts(metrics) == [2, 16]


def test_gold_metrics_share_one_scan_per_source(untuned, best_seller):
    candidates = gold.build_candidates_from_silver(
        inputs.build_silver_frames(untuned, best_seller)
    )
    metrics = union_all(spec.metrics(df) for spec, df in zip(gold.SPECS, candidates))
    assert (
        len(metrics.collect()) == 12
        and get_physical_plan(metrics).partition("Initial Plan")[0].count("FileScan")
        == 4
    )


def test_price_deviation_does_not_broadcast_product_prices(spark):
    bronze = small_shop.bronze(spark)
    star = gold.Star(
        *map(materialize, gold.build_from_silver(silver.build_from_bronze(bronze)))
    )
    deviations = find_price_deviations(star, bronze.products)
    assert sorted(
        (row.sales_key, row.precio_vigente) for row in deviations.collect()
    ) == [(4, 20), (5, 20)]
    assert "Broadcast" not in get_physical_plan(deviations)


def test_price_update_supersedes_list_price_even_with_null_timestamp(spark):
    products = spark.range(3).selectExpr("id AS product_key", "10.00 AS precio_lista")
    line_columns = [
        "id AS sales_key",
        "id % 3 AS product_key",
        "make_date(2024, 1 + 2 * (id div 3), 1) AS fecha_pedido",
    ]
    sales = spark.range(6).selectExpr(
        *line_columns, "99.00 AS precio_unitario", "1 AS cantidad"
    )
    star = gold.Star(None, products, None, sales)
    modified_at_expr = "if(id = 1, TIMESTAMP '2024-02-01 12:00:00Z', NULL) AS _source_modification_time"
    price_updates = spark.range(1, 3).selectExpr(
        "id AS product_id", "5D AS precio_unitario", modified_at_expr
    )
    deviations = find_price_deviations(
        star,
        union_all([create_literal_df(spark, [], PRODUCTS.raw_schema), price_updates]),
    )
    assert collect_sorted(deviations, "sales_key", "precio_vigente") == list(
        enumerate([10, 10, 5, 10, 5, 5])
    )
