"""Build the pipeline layers from a data folder, as lazy DataFrames or as tables in a scratch folder."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.gold import FullRefreshGold
from tillhouse.model import ENTITIES, LINEAGE_COLUMNS, Entity
from tillhouse.plans import gold, silver
from tillhouse.plans.silver import EntityFrames, SilverSpec
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Namespaces
from tillhouse.sources.extract import read_raw, read_uploads, stream_raw
from tillhouse.sources.landing import LandingFolder, earliest_uploads
from tillhouse.sources.scratch import materialize, release, create_scratch_folder
from tillhouse.streaming.silver import SilverTable

# Scheduled update times within the period covered by the upload log.
FEBRUARY_UPDATE = datetime(2025, 2, 1, tzinfo=UTC)
MARCH_UPDATE = datetime(2025, 3, 1, tzinfo=UTC)

# Bronze rows that arrived before this cutoff form the initial load; the rest are loaded incrementally.
INITIAL_LOAD_UNTIL = datetime(2024, 12, 1, tzinfo=UTC)


def create_landing_folder(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> LandingFolder:
    """Create a landing folder containing the earliest version of each file in the upload log."""
    landing = LandingFolder(spark, create_scratch_folder(spark))
    landing.deliver(earliest_uploads(read_uploads(spark, data_dir)), entities)
    return landing


def read_bronze_frames(spark: SparkSession, data_dir: str) -> EntityFrames:
    return EntityFrames(*(read_raw(spark, data_dir, entity) for entity in ENTITIES))


def build_silver_rows(
    spark: SparkSession, data_dir: str, spec: SilverSpec
) -> DataFrame:
    return spec.rows(read_raw(spark, data_dir, spec.entity))


def build_silver_frames(spark: SparkSession, data_dir: str) -> EntityFrames:
    return silver.build_from_bronze(read_bronze_frames(spark, data_dir))


def star(
    spark: SparkSession, data_dir: str, descriptions: Sequence[str] = ()
) -> gold.Star:
    return gold.build_from_silver(build_silver_frames(spark, data_dir), descriptions)


def write_silver_tables(
    spark: SparkSession, data_dir: str, specs: Sequence[SilverSpec] = silver.SPECS
) -> list[SilverTable]:
    """Stream Bronze tables into new Silver tables."""
    folder = create_scratch_folder(spark)
    tables = [SilverTable(spark, folder, spec) for spec in specs]
    run_concurrently(
        spark,
        lambda table: table.update(stream_raw(spark, data_dir, table.spec.entity)),
        tables,
    )
    return tables


def write_gold_layer(
    spark: SparkSession, silver_frames: EntityFrames
) -> FullRefreshGold:
    """Build a new Gold layer from the Silver DataFrames."""
    layer = FullRefreshGold(spark, create_scratch_folder(spark))
    layer.refresh(silver_frames)
    return layer


def write_gold_from_bronze(spark: SparkSession, data_dir: str) -> FullRefreshGold:
    """Build a new Gold layer without storing Silver. Orders are deduplicated once for the date and fact tables."""
    silver_frames = build_silver_frames(spark, data_dir)
    orders = materialize(silver_frames.orders.drop(*LINEAGE_COLUMNS))
    layer = write_gold_layer(spark, silver_frames._replace(orders=orders))
    release(orders)
    return layer


def make_isolated_namespaces(spark: SparkSession) -> Namespaces:
    """Return unique namespaces so that a query never changes the location of a shared table."""
    return Namespaces.prefixed(
        f"scratch_{uuid.uuid4().hex[:12]}_", create_scratch_folder(spark)
    )
