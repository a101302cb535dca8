"""Write a table with data quality validation, alongside its quarantine and metrics tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.operators.differences import diff_by_key
from tillhouse.operators.expectations import (
    FAILED_RULES_COL,
    EVALUATED_COL,
    METRICS_SCHEMA,
    TableSpec,
)
from tillhouse.operators.joins import KeyBitmap
from tillhouse.sources import catalog, filesystem
from tillhouse.sources.scratch import create_literal_df, materialize, release, row_count
from tillhouse.sources.tables import (
    COMPRESSION,
    DATA_FILE_COL,
    AppendTable,
    SnapshotTable,
    list_data_files,
)

NO_FAILED_RULES = "-"
KEPT_COL = "_kept"

log = logging.getLogger(__name__)


def _quarantine_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(FAILED_RULES_COL, StringType())])


def replace_rows_by_key(
    table: AppendTable, keys: KeyBitmap, new_df: DataFrame
) -> DataFrame:
    """Replace all stored rows that match `keys` with `new_df`, and return the rows that were replaced.

    Only files that contain matching rows are rewritten. The operation is idempotent.
    """
    replaced_df = materialize(keys.among(table.read_with_files()))
    if row_count(replaced_df) or not new_df.isEmpty():
        affected_files = list_data_files(replaced_df) if row_count(replaced_df) else []
        table.rewrite(
            affected_files,
            lambda existing_df: new_df.unionByName(keys.others(existing_df)),
        )
    return replaced_df.drop(DATA_FILE_COL)


class ValidatedTable:
    """Three tables of the same type in a layer's folder: `<table>`, `<table>_quarantine` and `<table>_metrics`.

    `partitions` defines derived partition columns. They are visible through `rows`, but not `read` or the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        kind: type[AppendTable | SnapshotTable],
        partitions: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.partitions = dict(partitions or {})
        self.rows = kind(spark, f"{folder}/{spec.table}", list(self.partitions))
        self.quarantine = kind(
            spark,
            f"{folder}/{spec.table}_quarantine",
            [FAILED_RULES_COL, *self.partitions],
        )
        self.metrics = kind(spark, f"{folder}/{spec.table}_metrics")

    def create(self, schema: StructType) -> None:
        """Initialize the three tables so that they can be read before their first update."""
        if not self.rows.updates():
            storage_schema = (
                self.spark.createDataFrame([], schema)
                .withColumns(self.partitions)
                .schema
            )
            self.quarantine.create(_quarantine_schema(storage_schema))
            self.metrics.create(f"{METRICS_SCHEMA}, actualizacion int")
            self.rows.create(storage_schema)

    def read(self, before: int | None = None) -> DataFrame:
        return self.rows.read(before).drop(*self.partitions)

    def judged_in(self, update: int) -> DataFrame:
        """Return all rows evaluated in an update, both valid and quarantined."""
        return self.rows.read_update(update).unionByName(
            self.quarantine.read_update(update).drop(FAILED_RULES_COL)
        )

    def publish(self, namespaces: catalog.Namespaces) -> None:
        schema = StructType(
            [field for field in self.rows.schema() if field.name not in self.partitions]
        )
        catalog.publish(self.spark, namespaces, self.spec, self.rows.location(), schema)

    def expire(self) -> None:
        for table in (self.rows, self.quarantine, self.metrics):
            table.expire()

    def write(self, df: DataFrame, update: int | None = None) -> None:
        """Validate `df` and commit it as one update (the next by default), recording `judged` and `kept` row counts.

        The input is computed once: a single job counts each rule's violations and writes the rows to a
        staging folder, partitioned by the drop rules they violate. If a fail rule is violated,
        `RuleViolationError` is raised and none of the three tables changes. The valid rows are
        committed last, so retrying an interrupted update completes it.
        """
        if update is None:
            update = self.quarantine.last_update() + 1
        if self.rows.has(update):
            return
        if self.partitions:
            df = df.withColumns(self.partitions).hint("rebalance", *self.partitions)
        failed_rules = F.coalesce(self.spec.broken_drop_rules(), F.lit(NO_FAILED_RULES))
        counters = [
            *self.spec.counters(),
            F.count_if(F.col(FAILED_RULES_COL) == NO_FAILED_RULES).alias(KEPT_COL),
        ]
        evaluated_df = df.withColumn(FAILED_RULES_COL, failed_rules).observe(
            observation := Observation(), *counters
        )
        with filesystem.staging_folder(self.spark, self.rows.path) as staging_dir:
            evaluated_df.write.partitionBy(*self.quarantine.partition_by).parquet(
                staging_dir, compression=COMPRESSION
            )
            counts = observation.get
            self.spec.raise_if_failed(counts)
            valid_partition = f"{FAILED_RULES_COL}={NO_FAILED_RULES}"
            for name in filesystem.list_names(self.spark, staging_dir):
                if name.startswith(FAILED_RULES_COL) and name != valid_partition:
                    filesystem.rename(
                        self.spark,
                        f"{staging_dir}/{name}",
                        f"{staging_dir}/dropped/{name}",
                    )
            self.quarantine.commit(
                f"{staging_dir}/dropped", _quarantine_schema(df.schema), update
            )
            metrics_df = create_literal_df(
                self.spark, self.spec.metric_rows(counts), METRICS_SCHEMA
            )
            self.metrics.write(
                metrics_df.withColumn("actualizacion", F.lit(update)).coalesce(1),
                update,
            )
            commit_metadata = {
                "judged": counts[EVALUATED_COL],
                "kept": counts[KEPT_COL],
            }
            self.rows.commit(
                f"{staging_dir}/{valid_partition}", df.schema, update, commit_metadata
            )
        violations = {
            rule.name: counts[rule.name]
            for rule in self.spec.rules
            if counts[rule.name]
        }
        log.info(
            "%s, update %d: %d rows judged, broken rules: %s",
            self.spec.name,
            update,
            counts[EVALUATED_COL],
            violations,
        )

    def restate(self, keys_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Validate `new_df` and use it to replace the valid and quarantined rows matching the materialized `keys_df`.

        Keys with no row in `new_df` are deleted. Returns the changes to the valid rows, as computed by `diff_by_key`.
        For append tables only; their metrics still reflect the original results of each update.
        """
        restated_keys = KeyBitmap(keys_df.toDF(self.spec.key))
        new_df = new_df.withColumns(self.partitions)
        new_df = materialize(
            new_df.observe(observation := Observation(), *self.spec.counters())
        )
        self.spec.raise_if_failed(observation.get)
        previous_df = replace_rows_by_key(
            self.rows, restated_keys, self.spec.kept(new_df)
        ).drop(*self.partitions)
        replace_rows_by_key(self.quarantine, restated_keys, self.spec.dropped(new_df))
        release(new_df)
        return diff_by_key(previous_df, restated_keys.among(self.read()), self.spec.key)
