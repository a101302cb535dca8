"""Refresh the stored star schema and the dashboard datasets derived from it."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.jobs.fact_maintenance import IncrementalFact
from tillhouse.operators.expectations import TableSpec
from tillhouse.operators.joins import union_all
from tillhouse.plans import gold, marts
from tillhouse.plans.gold import Star
from tillhouse.plans.silver import EntityFrames
from tillhouse.plans.totals import MaterializedSalesAggregates
from tillhouse.session import run_concurrently
from tillhouse.sources import catalog
from tillhouse.sources.checked import ValidatedTable
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SnapshotTable, Table
from tillhouse.streaming.silver import SilverTable


def silver_version(silver: Sequence[SilverTable]) -> int:
    """Return a version number that increases whenever a stored Silver table changes."""
    return sum(len(table.rows.updates()) for table in silver)


def _build_dimensions(silver: EntityFrames) -> list[DataFrame]:
    return [
        gold.build_customer_dimension(silver.customers),
        gold.build_product_dimension(silver.products),
        gold.build_date_dimension(silver.orders),
    ]


class GoldLayer(ABC):
    """The four Gold tables in one folder. They share update ids, and the fact table is committed last.

    A table is left unchanged if its new rows violate a fail rule.
    """

    def __init__(self, spark: SparkSession, folder: str, fact: ValidatedTable):
        self.spark = spark
        self.dimensions = [
            ValidatedTable(spark, folder, spec, type(fact.rows))
            for spec in gold.DIMENSIONS
        ]
        self.fact = fact
        self.tables = [*self.dimensions, fact]

    @abstractmethod
    def follow(self, silver: Sequence[SilverTable]) -> None:
        """Bring Gold up to date with the four stored Silver tables."""

    def read(self) -> Star:
        """Read the star schema as of its last committed update, even while another is in progress."""
        last_committed = self.fact.rows.last_update()
        return Star(*(table.read(before=last_committed + 1) for table in self.tables))

    def _write_dimensions(
        self, dimension_dfs: Sequence[DataFrame], update_id: int
    ) -> None:
        df_by_table = dict(zip(self.dimensions, dimension_dfs))
        run_concurrently(
            self.spark,
            lambda table: table.write(df_by_table[table], update_id),
            self.dimensions,
        )


class FullRefreshGold(GoldLayer):
    """Gold layer that is rebuilt from all of Silver on every update."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, ValidatedTable(spark, folder, gold.SALES, SnapshotTable)
        )

    def refresh(self, silver: EntityFrames, update_id: int | None = None) -> None:
        """Overwrite the dimensions, then rebuild the fact table from Silver and the stored dimensions.

        Tables that have already committed `update_id` are skipped.
        """
        if update_id is None:
            update_id = max(table.quarantine.last_update() for table in self.tables) + 1
        self._write_dimensions(_build_dimensions(silver), update_id)
        stored_dimensions = [table.read() for table in self.dimensions]
        self.fact.write(
            gold.build_sales_candidates(
                silver.lines, silver.orders, *stored_dimensions
            ),
            update_id,
        )
        if self.fact.rows.superseded():
            run_concurrently(self.spark, ValidatedTable.expire, self.tables)

    def follow(self, silver: Sequence[SilverTable]) -> None:
        if not self.fact.rows.has(version := silver_version(silver)):
            self.refresh(EntityFrames(*(table.read() for table in silver)), version)


class IncrementalGold(GoldLayer):
    """Gold layer built by appending. It has the same rows as a full refresh, but update cost scales with new Silver data."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, IncrementalFact(spark, folder))
        # Write-ahead offset log: for each Gold update, the last update it covers in each Silver table.
        self.sources = Table(spark, f"{folder}/sources")

    def follow(self, silver: Sequence[SilverTable]) -> None:
        latest_offsets = {table.spec.name: table.rows.last_update() for table in silver}
        while (
            committed_offsets := self.sources.notes(
                last_update := self.fact.rows.last_update()
            )
        ) != latest_offsets:
            end_offsets = self.sources.create(
                StructType(), last_update + 1, latest_offsets
            ).notes(last_update + 1)
            ranges = [
                (
                    table.rows,
                    committed_offsets.get(table.spec.name, 0),
                    end_offsets[table.spec.name],
                )
                for table in silver
            ]
            batch = EntityFrames(
                *(source.read_between(start, end) for source, start, end in ranges)
            )
            customers, products, dates = _build_dimensions(batch)
            if last_update:
                dates = dates.join(
                    self.dimensions[-1].read(before=last_update + 1),
                    "date_key",
                    "left_anti",
                )
            self._write_dimensions([customers, products, dates], last_update + 1)
            self.fact.merge(
                batch,
                EntityFrames(
                    *(source.read(before=end + 1) for source, _, end in ranges)
                ),
                last_update + 1,
            )

    def correct(
        self, silver: EntityFrames, changed_ids: EntityFrames
    ) -> dict[str, DataFrame]:
        """Propagate Silver corrections for `changed_ids` to Gold and return the diffs by table name."""
        customers, products, dates = _build_dimensions(silver)
        dates = materialize(dates)
        added_or_removed_dates = (
            union_all([dates, self.dimensions[-1].read()])
            .groupBy("date_key")
            .count()
            .filter("count = 1")
        )
        affected_keys = [
            changed_ids.customers,
            changed_ids.products,
            materialize(added_or_removed_dates.select("date_key")),
        ]

        def restate_dimension(
            task: tuple[ValidatedTable, DataFrame, DataFrame],
        ) -> tuple[str, DataFrame]:
            table, keys, dimension_df = task
            return table.spec.name, table.restate(
                keys, dimension_df.join(keys, keys.columns, "left_semi")
            )

        diffs = run_concurrently(
            self.spark,
            restate_dimension,
            zip(self.dimensions, affected_keys, [customers, products, dates]),
        )
        return dict(diffs) | {
            self.fact.spec.name: self.fact.correct(silver, changed_ids)
        }


class Dashboard:
    """Stored dashboard datasets, keyed by name, with one subfolder per page."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.pages = {
            name: page
            for page, datasets in marts.DASHBOARD_PAGES.items()
            for name in datasets
        }
        self.tables = {
            name: SnapshotTable(spark, f"{folder}/{page}/{name}")
            for name, page in self.pages.items()
        }

    def refresh(self, star: Star, update_id: int | None = None) -> None:
        """Rebuild all datasets from one snapshot of the star schema, skipping those that already have `update_id`."""
        stale_datasets = [
            name
            for name, table in self.tables.items()
            if update_id is None or not table.has(update_id)
        ]
        if not stale_datasets:
            return
        aggregates = MaterializedSalesAggregates(star)

        def refresh_dataset(name: str) -> None:
            self.tables[name].write(
                marts.DASHBOARD_PAGES[self.pages[name]][name](aggregates), update_id
            ).expire()

        run_concurrently(self.spark, refresh_dataset, stale_datasets)

    def publish(self, namespaces: catalog.Namespaces) -> None:
        for name, table in self.tables.items():
            comment = f"Dataset of the dashboard page {self.pages[name]}."
            spec = TableSpec(
                name=name,
                table=name,
                comment=comment,
                properties={"quality": "dashboard"},
            )
            catalog.publish(
                self.spark, namespaces, spec, table.location(), table.schema()
            )

    def read(self) -> dict[str, DataFrame]:
        return dict(
            zip(
                self.tables,
                run_concurrently(self.spark, SnapshotTable.read, self.tables.values()),
            )
        )
