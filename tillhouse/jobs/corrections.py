"""Correct stored data: roll back bad loads, replay quarantined rows and erase PII.

Only files that contain affected rows are rewritten. Run these operations between updates, while holding the job's lock
(`tillhouse.sources.claims.exclusive_run`). Each is idempotent and can be rerun to complete an interrupted attempt.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_time_range
from tillhouse.jobs.gold import IncrementalGold
from tillhouse.model import ARRIVED_AT, INGESTED_AT
from tillhouse.operators.expectations import FAILED_RULES_COL
from tillhouse.operators.joins import KeyBitmap, join_lookup, union_all
from tillhouse.plans import silver as silver_plans
from tillhouse.plans.silver import EntityFrames
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import AppendTable, list_data_files
from tillhouse.streaming.silver import SilverTable

# Safe normalisations: trim spaces and tabs, fix segment casing, and replace spaces in order statuses with underscores.
SPELLING_REPAIRS = {
    silver_plans.CUSTOMERS: {"segmento": r"initcap(btrim(segmento, ' \t'))"},
    silver_plans.ORDERS: {
        "estado_pedido": r"replace(btrim(estado_pedido, ' \t'), ' ', '_')"
    },
}

PII_COLUMNS = ("nombre", "apellido", "nombre_completo", "email")


def _journal_pending_rows(
    table: SilverTable, suffix: str, df: DataFrame
) -> tuple[AppendTable, DataFrame]:
    """Journal rows before correcting them. Return the journal and all pending rows, including those of interrupted runs."""
    journal = AppendTable(table.spark, f"{table.rows.path}_{suffix}")
    last_committed = journal.notes().get("finished", 0)
    journal.write(df, notes={"finished": last_committed})
    return journal, journal.read_between(last_committed, journal.last_update())


def _commit_journals(journals: Sequence[AppendTable]) -> None:
    for journal in journals:
        journal.create(
            journal.schema(),
            journal.last_update() + 1,
            {"finished": journal.last_update()},
        )


def roll_back_loads(
    bronze: Sequence[AppendTable],
    silver: Sequence[SilverTable],
    gold: IncrementalGold,
    start: datetime,
    end: datetime,
) -> dict[str, DataFrame]:
    """Delete rows ingested from `start` up to `end` from all layers, and return the Silver and Gold diffs by table.

    If an id's first record is rolled back, its next remaining record replaces it and is validated in turn. An id with
    no remaining records no longer counts as seen, so a later update accepts it.
    """
    in_rollback_range = in_time_range(INGESTED_AT, start, end)
    bronze_by_silver = dict(zip(silver, bronze))

    def roll_back_table(table: SilverTable) -> tuple[AppendTable, DataFrame, DataFrame]:
        bronze_table = bronze_by_silver[table]
        key = table.spec.key
        if files := list_data_files(
            bronze_table.read_with_files().filter(in_rollback_range)
        ):
            bronze_table.rewrite(files, lambda df: df.filter(~in_rollback_range))
        affected_rows = union_all([table.read(), table.quarantine.read()]).filter(
            in_rollback_range
        )
        journal, ids = _journal_pending_rows(
            table, "withdrawn", affected_rows.select(key)
        )
        return (
            journal,
            ids,
            table.restate(
                ids,
                table.spec.first_arrivals(KeyBitmap(ids).among(bronze_table.read())),
            ),
        )

    journals, ids, silver_diffs = zip(
        *run_concurrently(gold.spark, roll_back_table, silver)
    )
    gold_diffs = gold.correct(
        EntityFrames(*(table.read() for table in silver)), EntityFrames(*ids)
    )
    _commit_journals(journals)
    return {
        table.spec.name: diff for table, diff in zip(silver, silver_diffs)
    } | gold_diffs


def replay_quarantine(
    silver: Sequence[SilverTable],
    gold: IncrementalGold,
    repairs: Mapping[silver_plans.SilverSpec, Mapping[str, str]] = SPELLING_REPAIRS,
) -> tuple[EntityFrames, dict[str, DataFrame]]:
    """Repair quarantined rows, move those that now pass validation to Silver, and update Gold.

    `repairs` holds SQL expressions by table spec and column. Rows that still fail stay in quarantine unchanged.
    Returns the replayed ids and the Gold diffs by table.
    """

    def replay_table(table: SilverTable) -> tuple[AppendTable, DataFrame]:
        repair_exprs = {
            column: F.expr(repair) for column, repair in repairs[table.spec].items()
        }
        valid_rows = table.spec.kept(
            table.quarantine.read().drop(FAILED_RULES_COL).withColumns(repair_exprs)
        )
        key = table.spec.key
        journal, ids = _journal_pending_rows(
            table, "readmitted", valid_rows.select(key)
        )
        table.restate(journal.read_update(journal.last_update()), valid_rows)
        return journal, ids

    tables_to_repair = [table for table in silver if table.spec in repairs]
    results = dict(
        zip(
            tables_to_repair,
            run_concurrently(gold.spark, replay_table, tables_to_repair),
        )
    )
    snapshot = EntityFrames(*(table.read() for table in silver))
    empty_ids = [
        df.select(table.spec.key).limit(0) for table, df in zip(silver, snapshot)
    ]
    replayed_ids = EntityFrames(
        *(
            results[table][1] if table in results else empty
            for table, empty in zip(silver, empty_ids)
        )
    )
    gold_diffs = gold.correct(snapshot, replayed_ids)
    _commit_journals([journal for journal, _ in results.values()])
    return replayed_ids, gold_diffs


def find_inactive_customers(
    bronze_customers: DataFrame, bronze_orders: DataFrame, since: datetime
) -> DataFrame:
    """Return the `customer_id`s with no customer record or order, valid or not, that arrived at or after `since`."""
    customer_records = bronze_customers.select(
        "customer_id", (F.col(ARRIVED_AT) >= since).alias("is_recent")
    )
    recent_orders = bronze_orders.filter(F.col(ARRIVED_AT) >= since).select(
        "customer_id", F.lit(True)
    )
    activity = (
        customer_records.union(recent_orders)
        .groupBy("customer_id")
        .agg(F.bool_or("is_recent").alias("is_active"))
    )
    return activity.filter("NOT is_active AND customer_id IS NOT NULL").select(
        "customer_id"
    )


def erase_customers(
    tables: Sequence[AppendTable], customer_ids: DataFrame, erasure_log: AppendTable
) -> list[str]:
    """Add `customer_ids` to `erasure_log`, and set `PII_COLUMNS` to null in `tables` for every logged customer.

    No rows are deleted, and no intermediate copy of the PII is made. Superseded files written by this application
    are deleted. Others are set aside and their paths returned: erasure is complete only once they are deleted too.
    """
    erasure_log.create("customer_id bigint")
    ids_to_erase = erasure_log.write(
        customer_ids.join(erasure_log.read(), "customer_id", "left_anti").distinct()
    ).read()

    def erase_from_table(table: AppendTable) -> list[str]:
        pii_columns = [
            column for column in PII_COLUMNS if column in table.schema().names
        ]
        redaction_exprs = {
            column: F.when(F.isnull("_is_due"), F.col(column)) for column in pii_columns
        }

        def redact_pii(df: DataFrame) -> DataFrame:
            flagged = join_lookup(
                df,
                ids_to_erase.withColumn("_is_due", F.lit(True)),
                "customer_id",
                "left",
            )
            return flagged.withColumns(redaction_exprs).drop("_is_due")

        table.finish_rewrite()
        rows_with_pii = table.read_with_files().filter(
            " OR ".join(f"{column} IS NOT NULL" for column in pii_columns)
        )
        if files := list_data_files(
            join_lookup(rows_with_pii, ids_to_erase, "customer_id", "left_semi")
        ):
            table.rewrite(files, redact_pii)
        return table.superseded()

    return [
        path
        for paths in run_concurrently(erasure_log.spark, erase_from_table, tables)
        for path in paths
    ]
