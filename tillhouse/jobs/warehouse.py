"""Scheduled job that loads landing files through Bronze, Silver and Gold and refreshes the dashboard."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.gold import (
    Dashboard,
    IncrementalGold,
    FullRefreshGold,
    silver_version,
)
from tillhouse.jobs.ledger import AuditLedger
from tillhouse.plans import silver
from tillhouse.session import run_concurrently
from tillhouse.sources import filesystem
from tillhouse.sources.catalog import Namespaces
from tillhouse.sources.claims import LEASE_SECONDS, exclusive_run
from tillhouse.sources.landing import LandingFolder
from tillhouse.streaming.bronze import (
    BronzeTable,
    EvolvingBronzeTable,
    InferredBronzeTable,
)
from tillhouse.streaming.silver import SilverTable

LOCATIONS = ("landing", "bronze", "silver", "gold", "dashboard", "control")
LAYOUT_SETTINGS = ("evolve_schema", "infer_schema", "incremental_fact")


@dataclass(frozen=True, kw_only=True)
class WarehouseConfig:
    """Storage locations and update settings for a warehouse.

    landing, bronze, silver, gold, dashboard: each layer's folder.
    control: folder for the run lock, the audit ledger and the full refresh history.
    namespaces: catalog namespaces to publish the tables to; None disables publishing.
    set_aside_missing_ids: store rows with a missing primary key separately, instead of failing the Silver update.
    strict_types: fail on a date or number that cannot be cast to its Silver type, instead of setting it to null.
    evolve_schema: add a Bronze column for each new field. Changing this requires a full refresh.
    infer_schema: infer field types instead of using declared schemas. Changing this requires a full refresh.
    incremental_fact: append to Gold instead of rebuilding it. Changing this requires a full refresh.
    max_bytes_per_batch: ingest a large backlog in batches of about this size, checkpointing each one.
    queue_seconds: how long to wait for an active run to finish before timing out.
    lease_seconds: how long after this run's last heartbeat another run may take over the lock.
    """

    landing: str
    bronze: str
    silver: str
    gold: str
    dashboard: str
    control: str
    namespaces: Namespaces | None = None
    set_aside_missing_ids: bool = True
    strict_types: bool = False
    evolve_schema: bool = False
    infer_schema: bool = False
    incremental_fact: bool = True
    max_bytes_per_batch: int | None = None
    queue_seconds: float = 0
    lease_seconds: float = LEASE_SECONDS

    @classmethod
    def under(cls, root: str, **overrides) -> "WarehouseConfig":
        """Create a config with every folder under `root`, except those set in `overrides`."""
        return cls(**{name: f"{root}/{name}" for name in LOCATIONS} | overrides)


def _list_generations(
    spark: SparkSession, config: WarehouseConfig, state: str
) -> list[int]:
    return [
        int(name) for name in filesystem.list_names(spark, f"{config.control}/{state}")
    ]


def _record_start(
    spark: SparkSession, config: WarehouseConfig, generation: int
) -> None:
    """Record a generation's storage layout settings, raising an error if it was started with different ones."""
    path = f"{config.control}/started/{generation}"
    layout = ",".join(f"{name}-{getattr(config, name)}" for name in LAYOUT_SETTINGS)
    recorded = filesystem.list_names(spark, path)
    if recorded and recorded != [layout]:
        raise ValueError(
            f"the warehouse was built with {recorded[0]}; changing that takes a full refresh"
        )
    filesystem.make_folder(spark, f"{path}/{layout}")


class Warehouse:
    """The tables of one warehouse generation, by default the current one.

    A full refresh builds a new generation alongside the current one, with empty checkpoints and deduplication state,
    and promotes it only when all twelve tables are complete. No existing data is deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: WarehouseConfig,
        generation: int | None = None,
    ):
        self.spark = spark
        self.config = config
        self.generation = generation or max(
            _list_generations(spark, config, "completed"), default=1
        )
        suffix = f"generation-{self.generation}"
        declared_schema_cls = (
            EvolvingBronzeTable if config.evolve_schema else BronzeTable
        )
        bronze_factory = partial(
            InferredBronzeTable if config.infer_schema else declared_schema_cls,
            keep_rescued=True,
        )
        gold_cls = IncrementalGold if config.incremental_fact else FullRefreshGold
        silver_options = {
            "set_aside_missing_ids": config.set_aside_missing_ids,
            "strict_types": config.strict_types,
        }
        self.landing = LandingFolder(spark, config.landing)
        self.bronze = [
            bronze_factory(spark, f"{config.bronze}/{suffix}", spec.entity)
            for spec in silver.SPECS
        ]
        self.silver = [
            SilverTable(spark, f"{config.silver}/{suffix}", spec, **silver_options)
            for spec in silver.SPECS
        ]
        self.gold = gold_cls(spark, f"{config.gold}/{suffix}")
        self.dashboard = Dashboard(spark, f"{config.dashboard}/{suffix}")
        self.ledger = AuditLedger(spark, f"{config.control}/ledger/{suffix}")
        self.tables = [*self.bronze, *self.silver, *self.gold.tables]

    def read(self) -> dict[str, DataFrame]:
        """Read the twelve Bronze, Silver and Gold tables, keyed by name."""
        return dict(
            run_concurrently(
                self.spark, lambda table: (table.spec.name, table.read()), self.tables
            )
        )

    def update_silver(self) -> None:
        """Ingest each entity's new files into Bronze, then update its Silver table."""
        bronze_by_silver = dict(zip(self.silver, self.bronze))

        def load_entity(table: SilverTable) -> None:
            bronze_by_silver[table].ingest(
                self.landing, self.config.max_bytes_per_batch
            )
            table.update(bronze_by_silver[table].read_stream())

        run_concurrently(self.spark, load_entity, self.silver)


def run_job(
    spark: SparkSession,
    config: WarehouseConfig,
    *,
    full_refresh: bool = False,
    refresh_dashboard: bool = True,
) -> Warehouse:
    """Load new landing files into the warehouse and, on success, refresh the dashboard.

    Only one run is allowed at a time. The next run resumes a failed run, or a killed run once its lease has
    expired. A run with no new files changes no tables and only adds a ledger entry.
    `full_refresh` rebuilds everything from the current contents of the landing folder, which is the only way to
    pick up overwritten files.
    """
    with exclusive_run(
        spark, config.control, config.queue_seconds, config.lease_seconds
    ) as lock:
        generation = (
            max(_list_generations(spark, config, "started"), default=0) + 1
            if full_refresh
            else None
        )
        warehouse = Warehouse(spark, config, generation)
        _record_start(spark, config, warehouse.generation)
        warehouse.update_silver()
        lock.check()
        warehouse.gold.follow(warehouse.silver)
        lock.check()
        warehouse.ledger.record(warehouse.bronze, warehouse.silver)
        lock.check()
        filesystem.make_folder(
            spark, f"{config.control}/completed/{warehouse.generation}"
        )
        if config.namespaces:
            for table in warehouse.tables:
                table.publish(config.namespaces)
        if refresh_dashboard:
            warehouse.dashboard.refresh(
                warehouse.gold.read(), silver_version(warehouse.silver)
            )
            if config.namespaces:
                lock.check()
                warehouse.dashboard.publish(config.namespaces)
    return warehouse
