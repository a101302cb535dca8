"""End-to-end jobs, each run in an isolated warehouse and returning its persisted output or a summary of it."""

from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import model
from tillhouse.jobs.gold import Dashboard
from tillhouse.jobs.named_layers import publish_star, diff_stars
from tillhouse.jobs.warehouse import Warehouse, WarehouseConfig, run_job
from tillhouse.operators.joins import union_all
from tillhouse.plans import silver
from tillhouse.plans.audits import compute_control_totals
from tillhouse.queries import inputs
from tillhouse.queries.inputs import FEBRUARY_UPDATE, MARCH_UPDATE
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Namespaces, get_table_properties
from tillhouse.sources.claims import WriteLease
from tillhouse.sources.extract import read_uploads
from tillhouse.sources.landing import LandingFolder, earliest_uploads, latest_uploads
from tillhouse.sources.scratch import (
    create_literal_df,
    materialize,
    create_scratch_folder,
)
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.bronze import BronzeTable
from tillhouse.streaming.replay import split_into_periods
from tillhouse.streaming.runner import run_updates
from tillhouse.streaming.silver import SilverTable


class SimulatedFailure(Exception):
    """Raised to abort an update deliberately and exercise failure recovery."""


class _FailBeforeCommit(AppendTable):
    """Simulates a run killed mid-write by leaving an update's files uncommitted."""

    def mark(self, *_) -> None:
        raise SimulatedFailure


def _land_upload_batches(
    spark: SparkSession, data_dir: str, config: WarehouseConfig
) -> Iterator[int]:
    """Land three upload batches (pre-March, remaining and empty), yielding the batch number after each."""
    for batch_number, uploads in enumerate(
        split_into_periods(
            read_uploads(spark, data_dir), "modified_at", [MARCH_UPDATE]
        ),
        1,
    ):
        LandingFolder(spark, config.landing).deliver(earliest_uploads(uploads))
        yield batch_number
    yield 3


def scheduled_job_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all files, run the job once and return row counts and sales for its 27 tables, from Bronze to dashboard."""
    config = WarehouseConfig.under(create_scratch_folder(spark))
    LandingFolder(spark, config.landing).deliver(
        earliest_uploads(read_uploads(spark, data_dir))
    )
    warehouse = run_job(spark, config)
    layers = [(table.spec.name, table.spec.layer) for table in warehouse.tables]
    layers += [(name, "dashboard") for name in warehouse.dashboard.tables]
    totals = compute_control_totals(warehouse.read() | warehouse.dashboard.read())
    return create_literal_df(spark, layers, "tabla string, capa string").join(
        totals, "tabla"
    )


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the twelve tables after each of three updates: pre-March, remaining and no uploads."""
    config = WarehouseConfig.under(create_scratch_folder(spark))
    counts = []
    for batch_number in _land_upload_batches(spark, data_dir, config):
        totals = compute_control_totals(
            run_job(spark, config, refresh_dashboard=False).read()
        )
        counts.append(
            materialize(
                totals.select(
                    F.lit(batch_number).alias("actualizacion"), "tabla", "filas"
                )
            )
        )
    previous_count = F.lag("filas", default=0).over(
        Window.partitionBy("tabla").orderBy("actualizacion")
    )
    return union_all(counts).withColumn("filas_nuevas", F.col("filas") - previous_count)


def job_update_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job's ledger of new files and discarded rows per entity after the three incremental updates."""
    config = WarehouseConfig.under(create_scratch_folder(spark))
    for _ in _land_upload_batches(spark, data_dir, config):
        run_job(spark, config, refresh_dashboard=False)
    return Warehouse(spark, config).ledger.read()


def inferred_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job twice with schema inference and summarize each Bronze column's type, stored and rescued values."""
    config = WarehouseConfig.under(create_scratch_folder(spark), infer_schema=True)
    for _ in islice(_land_upload_batches(spark, data_dir, config), 2):
        run_job(spark, config)
    return union_all(
        table.describe_columns() for table in Warehouse(spark, config).bronze
    )


def job_takeover_after_kill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals visible to readers after a crash during the fact write and after the recovery run."""
    config = WarehouseConfig.under(create_scratch_folder(spark), queue_seconds=60)
    batches = _land_upload_batches(spark, data_dir, config)
    next(batches)
    warehouse = run_job(spark, config)

    next(batches)
    # Simulate a crash: the lease is never renewed or released, and the fact table update stays uncommitted.
    WriteLease(spark, config.control, lease_seconds=1)
    failing_warehouse = Warehouse(spark, config)
    failing_warehouse.gold.fact.rows = _FailBeforeCommit(
        spark,
        failing_warehouse.gold.fact.rows.path,
        failing_warehouse.gold.fact.rows.partition_by,
    )
    failing_warehouse.update_silver()
    with suppress(SimulatedFailure):
        failing_warehouse.gold.follow(failing_warehouse.silver)
    fact = {warehouse.gold.fact.spec.name: warehouse.gold.fact.read()}
    totals_by_phase = {
        "killed": materialize(compute_control_totals(fact | warehouse.dashboard.read()))
    }

    warehouse = run_job(spark, config)
    totals_by_phase["recovered"] = compute_control_totals(
        warehouse.read() | warehouse.dashboard.read()
    )
    return union_all(
        totals.select(F.lit(phase).alias("momento"), "*")
        for phase, totals in totals_by_phase.items()
    )


def published_star_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the star schemas published from the earliest and latest uploads to find rows a full refresh would change."""

    def publish_uploads(select_uploads: Callable[[DataFrame], DataFrame]) -> Namespaces:
        landing = LandingFolder(spark, create_scratch_folder(spark))
        namespaces = inputs.make_isolated_namespaces(spark)
        landing.deliver(select_uploads(read_uploads(spark, data_dir)))
        publish_star(landing, create_scratch_folder(spark), namespaces)
        return namespaces

    return diff_stars(
        spark,
        *run_concurrently(spark, publish_uploads, [earliest_uploads, latest_uploads]),
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load January's uploads, land the latest version of every file, run a full refresh and return the fact table."""
    config = WarehouseConfig.under(create_scratch_folder(spark))
    landing = LandingFolder(spark, config.landing)
    uploads = read_uploads(spark, data_dir)
    landing.deliver(
        earliest_uploads(uploads.filter(F.col("modified_at") < FEBRUARY_UPDATE))
    )
    run_job(spark, config, refresh_dashboard=False)
    landing.deliver(latest_uploads(uploads))
    return run_job(
        spark, config, full_refresh=True, refresh_dashboard=False
    ).gold.fact.read()


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver order lines after the second of two updates fails and is restarted.

    The failure is injected at the worst point: after the rows are written but before progress is checkpointed.
    """
    config = WarehouseConfig.under(create_scratch_folder(spark))
    landing = LandingFolder(spark, config.landing)

    def run_update(inject_failure: bool = False) -> SilverTable:
        bronze = BronzeTable(spark, config.bronze, model.LINES)
        lines = SilverTable(
            spark, config.silver, silver.LINES, set_aside_missing_ids=True
        )

        def append_and_fail(batch_df: DataFrame, batch_id: int) -> None:
            lines.append(batch_df, batch_id)
            raise SimulatedFailure

        bronze.ingest(landing)
        if inject_failure:
            with suppress(SimulatedFailure):
                run_updates(bronze.read_stream(), lines.rows.progress, append_and_fail)
        else:
            lines.update(bronze.read_stream())
        return lines

    initial_uploads, remaining_uploads = split_into_periods(
        read_uploads(spark, data_dir), "modified_at", [MARCH_UPDATE]
    )
    landing.deliver(earliest_uploads(initial_uploads), [model.LINES])
    run_update()
    landing.deliver(earliest_uploads(remaining_uploads), [model.LINES])
    run_update(inject_failure=True)
    return run_update().read().drop(model.INGESTED_AT)


def star_schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish the eight Silver and Gold tables, then return their catalog properties and counts."""
    silver_tables = inputs.write_silver_tables(spark, data_dir)
    gold_layer = inputs.write_gold_layer(
        spark, silver.EntityFrames(*(table.read() for table in silver_tables))
    )
    namespaces = inputs.make_isolated_namespaces(spark)
    summaries = []
    for table in (*silver_tables, *gold_layer.tables):
        table.publish(namespaces)
        name = namespaces.name_of(table.spec)
        df, properties = spark.table(name), get_table_properties(spark, name)
        summary = df.agg(
            F.lit(table.spec.name).alias("tabla"),
            *(
                F.lit(properties.get(key)).cast("string").alias(key)
                for key in ("quality", "model_role", "grain")
            ),
            F.lit(len(df.columns)).alias("columnas"),
            F.count("*").alias("filas"),
            F.count_distinct(table.spec.key).alias("claves"),
        )
        summaries.append(summary)
    return union_all(summaries)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, refresh the fifteen dashboard datasets and return each dataset's page, row count and sales."""
    dashboard = Dashboard(spark, create_scratch_folder(spark))
    dashboard.refresh(inputs.write_gold_from_bronze(spark, data_dir).read())
    pages = create_literal_df(
        spark, list(dashboard.pages.items()), "dataset string, pagina string"
    )
    return pages.join(
        compute_control_totals(dashboard.read()).withColumnRenamed("tabla", "dataset"),
        "dataset",
    )
