"""Queries that inspect landing files for data not captured by the declared Bronze schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import ORDERS, SOURCE_FILE
from tillhouse.plans import landing
from tillhouse.queries.inputs import MARCH_UPDATE
from tillhouse.sources.extract import read_uploads
from tillhouse.sources.landing import LandingFolder, earliest_uploads
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import SnapshotTable
from tillhouse.streaming.bronze import EvolvingBronzeTable
from tillhouse.streaming.replay import split_into_periods


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each entity's schema from all its files and persist it for later ingestion."""
    schema_table = SnapshotTable(spark, create_scratch_folder(spark))
    return (
        schema_table.write(landing.infer_fields(read_uploads(spark, data_dir)))
        .read()
        .drop("posicion")
    )


def landing_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders in two batches with schema evolution, picking up the coupon column added by later files."""
    folder = LandingFolder(spark, create_scratch_folder(spark))
    orders = EvolvingBronzeTable(spark, create_scratch_folder(spark), ORDERS)
    for uploads in split_into_periods(
        read_uploads(spark, data_dir), "modified_at", [MARCH_UPDATE]
    ):
        folder.deliver(earliest_uploads(uploads), [ORDERS])
        orders.ingest(folder)
    column_name = orders.added_columns().get("cupon")
    coupon = F.col(column_name) if column_name else F.lit(None).cast("string")
    return orders.read().select(
        "order_id", "total_pedido", coupon.alias("cupon"), SOURCE_FILE
    )


def landing_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload was ingested and whether any skipped overwrite contained a correction."""
    return landing.audit_uploads(read_uploads(spark, data_dir))


def landing_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write numeric type mismatches and values of unknown fields to a rescued data table."""
    rescued_table = SnapshotTable(spark, create_scratch_folder(spark))
    return rescued_table.write(
        landing.extract_rescued_values(read_uploads(spark, data_dir))
    ).read()


def landing_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were re-uploaded under a new name and therefore ingested into Bronze twice."""
    return landing.find_duplicate_files(read_uploads(spark, data_dir))


def landing_pending_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts, deletes and updates in overwritten files, which only a full refresh picks up."""
    return landing.find_pending_corrections(read_uploads(spark, data_dir))
