"""Audit ledger of ingestion counts and record outcomes for each run of the scheduled job."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import ENTITIES, to_ddl
from tillhouse.sources.scratch import create_literal_df
from tillhouse.sources.tables import AppendTable, Table
from tillhouse.streaming.bronze import RESCUE_REASONS, BronzeTable
from tillhouse.streaming.silver import SilverTable

ENTRY_KEY_COLUMNS = {"actualizacion": "int", "entidad": "string"}
COUNT_COLUMNS = "archivos ilegibles registros mal_tipados desconocidos sin_id repetidos descartados publicados".split()


def _sum_recorded_metrics(
    table: Table | None, update_ids: range, *metric_names: str
) -> list[int]:
    """Sum the metrics recorded when the given updates were written. Reads metadata only."""
    totals = Counter()
    for metrics in map(table.notes, update_ids) if table else ():
        totals.update({name: metrics.get(name, 0) for name in metric_names})
    return [totals[name] for name in metric_names]


class AuditLedger:
    """Audit table with one row per run and entity.

    Counts new files, unreadable files, records, and values rescued as type mismatches or unknown fields. Each record
    is also counted under the first outcome that applies: missing id, duplicate, dropped by a rule, or published.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = AppendTable(spark, path)

    def record(
        self, bronze: Sequence[BronzeTable], silver: Sequence[SilverTable]
    ) -> None:
        """Record a run covering all updates not yet in the ledger, so that a resumed run is counted once."""
        previous_offsets = self.table.notes()
        latest_offsets = {
            table.spec.name: table.rows.last_update() for table in (*bronze, *silver)
        }

        def get_new_updates(table: BronzeTable | SilverTable) -> range:
            return range(
                previous_offsets.get(table.spec.name, 0) + 1,
                latest_offsets[table.spec.name] + 1,
            )

        def compute_counts(
            bronze_table: BronzeTable, silver_table: SilverTable
        ) -> list[int]:
            file_counts = _sum_recorded_metrics(
                bronze_table.files, get_new_updates(bronze_table), "files", "illegible"
            )
            rescued_counts = _sum_recorded_metrics(
                bronze_table.rescued, get_new_updates(bronze_table), *RESCUE_REASONS
            )
            [ingested] = _sum_recorded_metrics(
                bronze_table.rows, get_new_updates(bronze_table), "records"
            )
            [missing_id] = _sum_recorded_metrics(
                silver_table.set_aside, get_new_updates(silver_table), "records"
            )
            checked, valid = _sum_recorded_metrics(
                silver_table.rows, get_new_updates(silver_table), "judged", "kept"
            )
            return [
                *file_counts,
                ingested,
                *rescued_counts,
                missing_id,
                ingested - missing_id - checked,
                checked - valid,
                valid,
            ]

        run_id = self.table.last_update() + 1
        schema = to_ddl(ENTRY_KEY_COLUMNS | dict.fromkeys(COUNT_COLUMNS, "bigint"))
        if latest_offsets == previous_offsets:
            self.table.create(schema, run_id, latest_offsets)
        else:
            rows = [
                (run_id, source.entity.name, *compute_counts(source, target))
                for source, target in zip(bronze, silver)
            ]
            self.table.write(
                create_literal_df(self.spark, rows, schema).coalesce(1),
                run_id,
                latest_offsets,
            )

    def read(self) -> DataFrame:
        """Read the ledger. Runs with no new data write no file and are returned with zero counts."""
        entries = [
            (run_id, entity.name)
            for run_id in self.table.updates()
            for entity in ENTITIES
        ]
        return (
            create_literal_df(self.spark, entries, to_ddl(ENTRY_KEY_COLUMNS))
            .join(self.table.read(), list(ENTRY_KEY_COLUMNS), "left")
            .fillna(0)
        )
