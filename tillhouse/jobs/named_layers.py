"""Build and compare star schemas through the catalog, with layers referencing each other only by table name."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.gold import FullRefreshGold
from tillhouse.operators.differences import diff_by_key
from tillhouse.plans import gold, silver
from tillhouse.plans.audits import build_change_report
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Namespaces
from tillhouse.sources.landing import LandingFolder
from tillhouse.streaming.bronze import BronzeTable
from tillhouse.streaming.silver import SilverTable


def read_silver(spark: SparkSession, namespaces: Namespaces) -> silver.EntityFrames:
    """Read the published Silver tables from the catalog."""
    return silver.EntityFrames(
        *(spark.table(namespaces.name_of(spec)) for spec in silver.SPECS)
    )


def read_star(spark: SparkSession, namespaces: Namespaces) -> gold.Star:
    """Read the published Gold tables from the catalog."""
    return gold.Star(*(spark.table(namespaces.name_of(spec)) for spec in gold.SPECS))


def publish_star(landing: LandingFolder, folder: str, namespaces: Namespaces) -> None:
    """Load landing files through to Gold in `folder`. Each layer is published, and the next reads it by table name."""
    spark = landing.spark

    def load_entity(spec: silver.SilverSpec) -> None:
        bronze_table = BronzeTable(spark, folder, spec.entity)
        silver_table = SilverTable(spark, folder, spec, set_aside_missing_ids=True)
        bronze_table.ingest(landing)
        bronze_table.publish(namespaces)
        silver_table.update(
            spark.readStream.table(namespaces.name_of(bronze_table.spec))
        )
        silver_table.publish(namespaces)

    run_concurrently(spark, load_entity, silver.SPECS)
    gold_layer = FullRefreshGold(spark, folder)
    gold_layer.refresh(read_silver(spark, namespaces))
    for table in gold_layer.tables:
        table.publish(namespaces)


def diff_stars(
    spark: SparkSession, current: Namespaces, candidate: Namespaces
) -> DataFrame:
    """Report every Gold row that differs between the published `current` and `candidate` star schemas."""
    tables = zip(gold.SPECS, read_star(spark, current), read_star(spark, candidate))
    diffs = {
        spec.name: diff_by_key(before, after, spec.key)
        for spec, before, after in tables
    }
    return build_change_report(diffs).select(
        "tabla", "clave", "cambio", "columnas", "diferencia"
    )
