"""Data quality metrics, results of warn, drop and fail rules, and audits of data loss between Bronze and Gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import LINES
from tillhouse.operators.expectations import RuleViolationError
from tillhouse.operators.joins import union_all
from tillhouse.plans import audits, gold, silver
from tillhouse.queries import inputs
from tillhouse.queries.inputs import FEBRUARY_UPDATE, MARCH_UPDATE
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import stream_raw
from tillhouse.sources.scratch import create_literal_df, create_scratch_folder
from tillhouse.sources.tables import AppendTable, SnapshotTable
from tillhouse.streaming.bronze import BronzeTable
from tillhouse.streaming.monitors import MonitoredSilverTable
from tillhouse.streaming.replay import replay
from tillhouse.streaming.silver import SilverTable


def dq_silver_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a metrics table of pass and fail counts over deduplicated rows for each of the fourteen Silver rules."""
    feeds = zip(silver.SPECS, inputs.read_bronze_frames(spark, data_dir))
    metrics = union_all(
        spec.metrics(spec.first_arrivals(bronze_df)) for spec, bronze_df in feeds
    )
    return SnapshotTable(spark, create_scratch_folder(spark)).write(metrics).read()


def dq_gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a metrics table of pass and fail counts over candidate rows for each of the twelve Gold rules."""
    candidates = gold.build_candidates_from_silver(
        inputs.build_silver_frames(spark, data_dir)
    )
    metrics = union_all(spec.metrics(df) for spec, df in zip(gold.SPECS, candidates))
    return SnapshotTable(spark, create_scratch_folder(spark)).write(metrics).read()


def dq_warned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published Silver and Gold rows that violate a warn rule."""
    silver_frames = inputs.build_silver_frames(spark, data_dir)
    return audits.find_rows_with_warnings(
        silver_frames, gold.build_from_silver(silver_frames)
    )


def dq_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rows rejected by drop rules in one table and return their ids, violated rules and source files."""
    quarantine = SnapshotTable(spark, create_scratch_folder(spark))
    return (
        quarantine.write(
            audits.find_dropped_rows(inputs.read_bronze_frames(spark, data_dir))
        )
        .read()
        .drop("valores")
    )


def dq_fail_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three updates per Silver table without quarantining null ids, and report which commit and which abort."""
    landing = inputs.create_landing_folder(spark, data_dir)
    folder = create_scratch_folder(spark)

    def try_update(table: SilverTable, feed: AppendTable) -> tuple[str, int, int]:
        try:
            table.update(feed.read_stream())
            outcome = "committed"
        except RuleViolationError:
            outcome = "aborted"
        return (
            outcome,
            feed.read().filter(F.isnull(table.spec.key)).count(),
            table.read().count(),
        )

    def replay_updates(spec: silver.SilverSpec) -> list[tuple]:
        bronze_table = BronzeTable(spark, folder, spec.entity)
        silver_table = SilverTable(spark, folder, spec)
        bronze_table.ingest(landing)
        feeds = replay(
            bronze_table.read(),
            [FEBRUARY_UPDATE, MARCH_UPDATE],
            create_scratch_folder(spark),
        )
        return [
            (spec.entity.name, batch_number, *try_update(silver_table, feed))
            for batch_number, feed in enumerate(feeds, start=1)
        ]

    report = [
        row
        for rows in run_concurrently(spark, replay_updates, silver.SPECS)
        for row in rows
    ]
    schema = "entidad string, actualizacion int, resultado string, ids_nulos bigint, filas bigint"
    return create_literal_df(spark, report, schema)


def dq_metrics_by_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order-line rule's failure rate per ingestion date, updated incrementally from the Bronze stream."""
    lines = MonitoredSilverTable(spark, create_scratch_folder(spark), silver.LINES)
    lines.update(stream_raw(spark, data_dir, LINES))
    return lines.daily_metrics.read()


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys per Bronze table, distinguishing harmless duplicates from conflicting versions."""
    return union_all(
        map(
            audits.primary_keys,
            silver.SPECS,
            inputs.read_bronze_frames(spark, data_dir),
        )
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned customer, order and product foreign keys in Silver, with the reason each parent row is missing."""
    bronze_frames = inputs.read_bronze_frames(spark, data_dir)
    return audits.find_orphan_foreign_keys(
        bronze_frames, silver.build_from_bronze(bronze_frames)
    )


def audit_typing_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dates and numbers that fail to cast to their Silver types, per column and source file."""
    return union_all(
        map(
            audits.typing_failures,
            silver.SPECS,
            inputs.read_bronze_frames(spark, data_dir),
        )
    )


def audit_lost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver order lines missing from the fact table, with the reason for each."""
    return audits.find_lines_missing_from_fact(
        inputs.build_silver_frames(spark, data_dir)
    )


def audit_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all Silver order headers against all Silver order lines."""
    orders, lines = (
        inputs.build_silver_rows(spark, data_dir, spec)
        for spec in (silver.ORDERS, silver.LINES)
    )
    return audits.reconcile_order_totals(orders, lines)


def audit_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily update's ingested volume, file ingestion lag and days missed since the previous update."""
    return audits.compute_ingestion_lag(inputs.read_bronze_frames(spark, data_dir))


def audit_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of countries, cities, categories, suppliers and channels, with their canonical values."""
    return audits.find_label_variants(inputs.build_silver_frames(spark, data_dir))


def audit_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in each feed, which the quality rules cannot detect."""
    return audits.compute_feed_drift(inputs.read_bronze_frames(spark, data_dir))
