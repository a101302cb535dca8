"""Deduplicate redelivered records, retaining each ID in state for a limited time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import shift_timestamp
from tillhouse.model import ARRIVED_AT
from tillhouse.operators.dedupe import deduplicate_within_gap
from tillhouse.plans.silver import SilverSpec
from tillhouse.sources.tables import AppendTable, SnapshotTable
from tillhouse.streaming.runner import run_updates


class TimeBoundedDeduplicator:
    """Keep the first cleaned row per ID, plus any row arriving more than `period` after the last retained one.

    Dropped duplicates do not extend the period, and no rows are dropped by data quality rules. Unlike
    `dropDuplicatesWithinWatermark`, the result does not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: SilverSpec,
        period: timedelta = timedelta(days=7),
    ):
        self.spec = spec
        self.period = period
        self.kept = AppendTable(spark, f"{folder}/kept")
        self.memory = SnapshotTable(spark, f"{folder}/memory")

    def update(self, bronze_stream: DataFrame) -> None:
        self.kept.create(self.spec.clean(bronze_stream).schema)
        self.memory.create(f"{self.spec.key} bigint, {ARRIVED_AT} timestamp")
        run_updates(bronze_stream, self.kept.progress, self.apply)

    def apply(self, bronze: DataFrame, update_id: int) -> None:
        key = self.spec.key
        order_by = self.spec.arrival_order
        state_df = self.memory.read(before=update_id)
        self.kept.write(
            deduplicate_within_gap(
                self.spec.clean(bronze), state_df, key, order_by, self.period
            ),
            update_id,
        )

        watermark = bronze.agg(F.max(ARRIVED_AT)).scalar()
        expired = F.coalesce(
            shift_timestamp(ARRIVED_AT, self.period) < watermark, F.lit(False)
        )
        self.memory.write(
            state_df.union(
                self.kept.read_update(update_id).select(key, ARRIVED_AT)
            ).filter(~expired),
            update_id,
        )

    def read(self) -> DataFrame:
        return self.kept.read()
