"""Append new Bronze rows to Silver: clean, deduplicate by ID keeping the first arrival, and apply data quality rules.

Deduplication checks the IDs already stored in the table and its quarantine, so they are not copied
into a state store. A streaming `dropDuplicates` would need unbounded state and would keep an
arbitrary row among duplicates in the same micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import first_per_key, deduplicate_against_history
from tillhouse.plans.silver import SilverSpec
from tillhouse.sources.checked import ValidatedTable
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.runner import run_updates


class SilverTable(ValidatedTable):
    """A persisted Silver table.

    A row with a null primary key violates the fail rule, blocking the current update and all later ones. With
    `set_aside_missing_ids`, such rows are instead written to `<table>_set_aside` in their raw Bronze form.
    With `strict_types`, a value that cannot be cast to its type fails the update.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: SilverSpec,
        *,
        set_aside_missing_ids: bool = False,
        strict_types: bool = False,
    ):
        super().__init__(spark, folder, spec, AppendTable)
        self.set_aside = (
            AppendTable(spark, f"{folder}/{spec.table}_set_aside")
            if set_aside_missing_ids
            else None
        )
        self.strict_types = strict_types

    def create_for(self, bronze: DataFrame) -> None:
        """Initialize the tables so they can be read before their first update."""
        self.create(self.spec.clean(bronze).schema)
        if self.set_aside:
            self.set_aside.create(bronze.schema)

    def update(self, bronze_stream: DataFrame) -> None:
        """Process the Bronze rows added since the last update.

        Do not set a per-trigger limit on the stream: arrival order is preserved within and across
        updates, but Bronze files are not guaranteed to be sorted by arrival.
        """
        self.create_for(bronze_stream)
        run_updates(bronze_stream, self.rows.progress, self.append)

    def append(self, bronze: DataFrame, update_id: int) -> None:
        """Write one micro-batch of Bronze rows to Silver. Idempotent for a given `update_id`."""
        key = self.spec.key
        order_by = self.spec.arrival_order
        if self.set_aside:
            self.set_aside.write(
                bronze.filter(f"{key} IS NULL"),
                update_id,
                counters=[F.expr("count(*) AS records")],
            )
            bronze = bronze.filter(f"{key} IS NOT NULL")
        cleaned_df = self.spec.clean(bronze, strict=self.strict_types)
        if update_id == 1:
            self.write(first_per_key(cleaned_df, [key], order_by), update_id)
        else:
            existing_keys = (
                self.rows.read(before=update_id)
                .select(key)
                .union(self.quarantine.read(before=update_id).select(key))
            )
            self.write(
                deduplicate_against_history(cleaned_df, existing_keys, key, order_by),
                update_id,
            )

    def read_stream(self) -> DataFrame:
        return self.rows.read_stream()
