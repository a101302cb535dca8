"""A Silver table that applies its drop rules before deduplicating, so corrections to invalid records are accepted."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import prune_to_batch_keys
from tillhouse.plans.silver import SilverSpec
from tillhouse.sources.checked import ValidatedTable
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.runner import run_updates


class ValidateFirstTable(ValidatedTable):
    """Stores the first valid record for each id. `recuperado` flags ids that had an earlier invalid record.

    The standard Silver table drops those ids. Until an id has a valid record, its first invalid record
    in each update is quarantined, which lets later updates detect that it was previously rejected.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: SilverSpec):
        super().__init__(spark, folder, spec, AppendTable)

    def update(self, bronze_stream: DataFrame) -> None:
        self.create(
            self.spec.clean(bronze_stream).withColumn("recuperado", F.lit(False)).schema
        )
        run_updates(bronze_stream, self.rows.progress, self.append)

    def append(self, bronze: DataFrame, update_id: int) -> None:
        key = self.spec.key
        order_by = self.spec.arrival_order
        cleaned = self.spec.clean(bronze)
        validated = cleaned.withColumn("valid", self.spec.broken_drop_rules().isNull())
        # After deduplication, the window sees at most two rows per id: its first valid and first invalid record.
        row_num = F.row_number().over(
            Window.partitionBy(key).orderBy(*map(F.asc_nulls_last, order_by))
        )
        first_records = first_per_key(validated, [key, "valid"], order_by).withColumn(
            "recuperado", row_num > 1
        )
        first_records = first_records.filter("valid OR NOT recuperado")
        if update_id > 1:
            accepted = self.rows.read(before=update_id).selectExpr(
                key, "true AS accepted"
            )
            rejected = self.quarantine.read(before=update_id).selectExpr(
                key, "false AS accepted"
            )
            seen_keys = prune_to_batch_keys(accepted.union(rejected), cleaned, key)
            first_records = (
                first_records.join(
                    seen_keys.groupBy(key).agg(F.bool_or("accepted").alias("accepted")),
                    key,
                    "left",
                )
                .filter("accepted IS NOT TRUE")
                .withColumn(
                    "recuperado", F.expr("recuperado OR (valid AND accepted IS FALSE)")
                )
            )
        self.write(first_records.select(*cleaned.columns, "recuperado"), update_id)
