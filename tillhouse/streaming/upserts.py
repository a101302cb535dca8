"""Current-state and history tables that upsert re-delivered records."""

import math
from abc import ABC, abstractmethod
from itertools import pairwise
from statistics import median
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import ARRIVED_AT, INGESTED_AT, SOURCE_FILE
from tillhouse.operators.dedupe import last_per_key
from tillhouse.operators.joins import union_all
from tillhouse.plans import silver
from tillhouse.plans.history import (
    TRACKED_COLUMNS,
    get_customer_observations,
    build_customer_versions,
)
from tillhouse.sources.tables import PartitionedTable
from tillhouse.streaming.runner import run_updates

BUCKET = "bucket"
NUM_QUANTILES = 32
GROWTH_FACTOR = 16


class BucketLayout(NamedTuple):
    """Assigns id ranges of size `width` round-robin to `buckets` buckets. `ids` is the id count it was sized for."""

    width: int
    buckets: int
    ids: int

    @classmethod
    def sized_for(cls, rows: DataFrame, key: str) -> Self:
        """Estimate a layout from the cardinality and distribution of `key`.

        The number of populated buckets scales with the square root of the distinct id count, with spare buckets
        for growth. The width uses the median gap between quantiles, so it is robust to outliers and gaps in the ids.
        """
        percentiles = [i / NUM_QUANTILES for i in range(NUM_QUANTILES + 1)]
        num_ids, quantiles = rows.agg(
            F.approx_count_distinct(key), F.percentile_approx(key, percentiles, 1000)
        ).first()
        used_buckets = math.isqrt(num_ids) // 32 + 1
        gaps = [
            upper - lower for lower, upper in pairwise(quantiles or []) if upper > lower
        ] or [1]
        return cls(
            min(math.ceil(median(gaps) * len(gaps) / used_buckets), 2**62),
            GROWTH_FACTOR * used_buckets,
            num_ids,
        )

    def bucket_of(self, key: str) -> Column:
        return F.expr(f"int(pmod({key} div {self.width}, {self.buckets}))")


class UpsertTable(ABC):
    """A table partitioned into buckets by id range. A merge rewrites only the affected buckets.

    New and recently changed records have nearby ids, so few buckets are affected. The layout is sized on the
    initial load, stored with the table, and resized once the merged row count exceeds `GROWTH_FACTOR` times the
    id count it was sized for. It never affects results. Pass `ids_per_bucket` and `buckets` to use a fixed layout
    instead. Records that violate a drop rule of the entity's Silver table are ignored.
    """

    spec: silver.SilverSpec
    bookkeeping: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids_per_bucket: int | None = None,
        buckets: int = 4096,
    ):
        self.table = PartitionedTable(spark, path, BUCKET)
        self.fixed_layout = ids_per_bucket and BucketLayout(
            ids_per_bucket, buckets, 2**63
        )

    @abstractmethod
    def changes(self, valid_df: DataFrame) -> DataFrame:
        """Convert valid, cleaned records to change rows, using only columns present in the stored table."""

    @abstractmethod
    def combine(self, changes: DataFrame) -> DataFrame:
        """Return the rows to store, given the existing and incoming change rows for a set of ids."""

    def update(self, bronze_stream: DataFrame) -> None:
        """Merge the Bronze rows added since the last update."""
        self.table.create(
            self.combine(self._changes_of(bronze_stream))
            .withColumn(BUCKET, F.lit(0))
            .schema
        )
        run_updates(bronze_stream, self.table.progress, self.merge)

    def merge(self, bronze: DataFrame, update_id: int) -> None:
        """Upsert one update's Bronze rows, reading the affected buckets once."""
        if self.table.has(update_id):
            return
        self.table.expire()
        key = self.spec.key
        changes = self._changes_of(bronze)
        metadata = self.table.notes()
        layout = (
            BucketLayout(*metadata["layout"])
            if "layout" in metadata
            else self.fixed_layout
        )
        merged_count = metadata.get("merged", 0)
        affected_buckets = None
        if metadata.get("partitions"):
            row_count, affected_buckets = bronze.agg(
                F.count(key), F.collect_set(layout.bucket_of(key))
            ).first()
            merged_count += row_count
            if merged_count > GROWTH_FACTOR * layout.ids:
                layout = None
                affected_buckets = None
                merged_count = 0
            changes = changes.unionByName(
                self.table.read(affected_buckets).select(*changes.columns)
            )
        if not (layout and layout.ids):
            layout = BucketLayout.sized_for(changes, key)
        combined = self.combine(changes).withColumn(BUCKET, layout.bucket_of(key))
        self.table.write(
            combined,
            update_id,
            {
                "layout": layout,
                "merged": merged_count,
                "replaces_all": affected_buckets is None,
            },
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(BUCKET, *self.bookkeeping)

    def _changes_of(self, bronze: DataFrame) -> DataFrame:
        return self.changes(
            self.spec.valid_deliveries(bronze).dropna(subset=self.spec.key)
        )


class LatestOrders(UpsertTable):
    """Stores the latest valid record for each order in full. An older row never replaces a newer one."""

    spec = silver.ORDERS
    bookkeeping = (INGESTED_AT,)

    def changes(self, valid_df: DataFrame) -> DataFrame:
        return valid_df

    def combine(self, changes: DataFrame) -> DataFrame:
        return self.spec.last_arrivals(changes)


class ProductCatalog(UpsertTable):
    """Stores the latest non-null value of every field for each product. Nulls never overwrite existing values.

    `creado_en` and `actualizado_en` are the arrival times of the product's first and last valid records. Each
    value is stored with its arrival time and source file, so a late-arriving file cannot overwrite a newer value.
    """

    spec = silver.PRODUCTS
    origins = {field: f"_origin_of_{field}" for field in list(spec.cleaners)[1:]}
    bookkeeping = tuple(origins.values())

    def changes(self, valid_df: DataFrame) -> DataFrame:
        # Struct comparison sorts nulls first, so prefix each value with an is-null flag to sort them last.
        sort_key = F.struct(
            *(
                part
                for name in self.spec.arrival_order
                for part in (F.isnull(name), F.col(name))
            )
        )
        latest_non_null = [
            F.max(F.when(F.isnotnull(field), sort_key)).alias(field)
            for field in self.origins
        ]
        per_product = valid_df.groupBy("product_id").agg(
            *latest_non_null,
            F.min(ARRIVED_AT).alias("creado_en"),
            F.max(ARRIVED_AT).alias("actualizado_en"),
        )
        origin_columns = [
            F.struct(f"{field}.{ARRIVED_AT}", f"{field}.{SOURCE_FILE}").alias(origin)
            for field, origin in self.origins.items()
        ]
        value_columns = [f"{field}.{field}" for field in self.origins]
        return per_product.select(
            "product_id", *value_columns, "creado_en", "actualizado_en", *origin_columns
        )

    def combine(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("product_id").agg(
            *(
                F.max_by(field, F.struct(origin, field)).alias(field)
                for field, origin in self.origins.items()
            ),
            F.min("creado_en").alias("creado_en"),
            F.max("actualizado_en").alias("actualizado_en"),
            *(F.max(origin).alias(origin) for origin in self.origins.values()),
        )


class CustomerHistory(UpsertTable):
    """An SCD Type 2 customer dimension: a change of city, country or segment closes the current version.

    All observations are stored alongside the versions, because one that changed nothing can still start a new
    version if an earlier observation arrives late.
    """

    spec = silver.CUSTOMERS
    bookkeeping = (SOURCE_FILE,)

    def changes(self, valid_df: DataFrame) -> DataFrame:
        return get_customer_observations(valid_df)

    def combine(self, changes: DataFrame) -> DataFrame:
        observations = last_per_key(
            changes, ["customer_id", "valido_desde"], [SOURCE_FILE, *TRACKED_COLUMNS]
        )
        return union_all([build_customer_versions(observations), observations])

    def read(self) -> DataFrame:
        return super().read().filter("version IS NOT NULL")
