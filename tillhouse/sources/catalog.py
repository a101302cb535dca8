"""Register stored tables in the catalog so that SQL users and BI tools can query them by name."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.model import to_ddl, quoted
from tillhouse.operators.expectations import TableSpec
from tillhouse.sources import filesystem

LAYER_COMMENTS = {
    "bronze": "Delivered records as they were read, with their lineage.",
    "silver": "One cleaned and validated row per id.",
    "gold": "The sales star schema, for dashboards and analysts.",
    "dashboard": "The precomputed datasets of the sales dashboard.",
}


@dataclass(frozen=True)
class Namespaces:
    """The namespace for each layer. Names may be catalog-qualified, e.g. `retail.gold`.

    Missing namespaces are created under `folder`, or in the catalog's default location if it is not set.
    """

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    dashboard: str = "dashboard"
    folder: str | None = None

    @classmethod
    def prefixed(cls, prefix: str, folder: str | None = None) -> Self:
        """Return prefixed namespaces, such as `dev_gold`, so that several environments can share a catalog."""
        return cls(**{layer: prefix + layer for layer in LAYER_COMMENTS}, folder=folder)

    def namespace_of(self, spec: TableSpec) -> str:
        return ".".join(map(quoted, getattr(self, spec.layer).split(".")))

    def name_of(self, spec: TableSpec) -> str:
        return f"{self.namespace_of(spec)}.{quoted(spec.table)}"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_literal(name)} = {sql_literal(value)}"
        for name, value in properties.items()
    )


def _create_namespace(
    spark: SparkSession, namespaces: Namespaces, spec: TableSpec
) -> None:
    clauses = [f"COMMENT {sql_literal(LAYER_COMMENTS[spec.layer])}"]
    if namespaces.folder:
        clauses.append(f"LOCATION {sql_literal(f'{namespaces.folder}/{spec.layer}')}")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespaces.namespace_of(spec)} {' '.join(clauses)}"
    )


def publish(
    spark: SparkSession,
    namespaces: Namespaces,
    spec: TableSpec,
    location: str,
    schema: StructType,
) -> None:
    """Create or update a catalog table over the Parquet files at `location`, including its comment and properties.

    The table is external, so the catalog never owns the files. Republishing switches the location
    atomically: readers see either the old data or the new data.
    """
    name = namespaces.name_of(spec)
    location = filesystem.qualify_path(spark, location)
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    _create_namespace(spark, namespaces, spec)
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(column_types)}) USING parquet OPTIONS (recursiveFileLookup 'true') "
            f"LOCATION {sql_literal(location)} COMMENT {sql_literal(spec.comment)} "
            f"TBLPROPERTIES ({_format_properties(spec.properties)})"
        )
        return
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_literal(location)}")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({_format_properties(spec.properties)})"
    )
    spark.sql(f"COMMENT ON TABLE {name} IS {sql_literal(spec.comment)}")
    existing_cols = spark.table(name).columns
    if new_cols := {
        column: data_type
        for column, data_type in column_types.items()
        if column not in existing_cols
    }:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(new_cols)})")
    spark.catalog.refreshTable(name)


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties from the catalog."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
