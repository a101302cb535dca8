"""Data correction and table maintenance scenarios, each run on layers first loaded from the full input."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, utc_date
from tillhouse.jobs import corrections
from tillhouse.jobs.compaction import compact
from tillhouse.jobs.gold import IncrementalGold
from tillhouse.model import ARRIVED_AT, LINES, ORDERS, SOURCE_FILE
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.plans import gold, silver
from tillhouse.plans.audits import build_change_report
from tillhouse.plans.totals import units_sold
from tillhouse.queries.inputs import INITIAL_LOAD_UNTIL, write_silver_tables
from tillhouse.session import run_concurrently
from tillhouse.sources.checked import ValidatedTable
from tillhouse.sources.extract import read_raw
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import DATA_FILE_COL, AppendTable, list_data_files
from tillhouse.streaming.replay import replay
from tillhouse.streaming.silver import SilverTable

ROLLBACK_WINDOW = (
    datetime(2024, 11, 22, tzinfo=UTC),
    datetime(2024, 11, 29, tzinfo=UTC),
)
ACTIVE_SINCE = datetime(2024, 1, 1, tzinfo=UTC)


def _write_bronze_and_silver(
    spark: SparkSession, data_dir: str, specs: Sequence[silver.SilverSpec]
) -> list[tuple[AppendTable, SilverTable]]:
    folder = create_scratch_folder(spark)

    def write_tables(spec: silver.SilverSpec) -> tuple[AppendTable, SilverTable]:
        bronze_table = AppendTable(spark, f"{folder}/{spec.entity.raw_table}").write(
            read_raw(spark, data_dir, spec.entity)
        )
        silver_table = SilverTable(spark, folder, spec)
        silver_table.update(bronze_table.read_stream())
        return bronze_table, silver_table

    return run_concurrently(spark, write_tables, specs)


def _build_incremental_gold(
    spark: SparkSession, clean: Sequence[SilverTable]
) -> IncrementalGold:
    layer = IncrementalGold(spark, create_scratch_folder(spark))
    layer.follow(clean)
    return layer


def bad_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back one week of loads and return the Silver and Gold rows that change."""
    bronze_tables, silver_tables = zip(
        *_write_bronze_and_silver(spark, data_dir, silver.SPECS)
    )
    changes = corrections.roll_back_loads(
        bronze_tables,
        silver_tables,
        _build_incremental_gold(spark, silver_tables),
        *ROLLBACK_WINDOW,
    )
    return build_change_report(changes).select(
        "tabla", "clave", "cambio", SOURCE_FILE, "diferencia"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess customers and orders quarantined for misspellings and return each added fact row with its cause."""
    silver_tables = write_silver_tables(spark, data_dir)
    recovered, changes = corrections.replay_quarantine(
        silver_tables, _build_incremental_gold(spark, silver_tables)
    )
    added_sales = changes[gold.SALES.name].filter("cambio = 'added'").select("after.*")
    customers = recovered.customers.selectExpr(
        "customer_id AS customer_key", "'customer' AS by_customer"
    )
    orders = recovered.orders.selectExpr("order_id", "'order' AS by_order")
    joined_df = join_lookup(
        join_lookup(added_sales, customers, "customer_key", "left"),
        orders,
        "order_id",
        "left",
    )
    cause_expr = "if(by_customer IS NULL OR by_order IS NULL, coalesce(by_customer, by_order), 'both') AS causa"
    keys = ["sales_key", "order_id", "customer_key", "product_key", "date_key"]
    return joined_df.selectExpr(*keys, "estado_pedido", "monto_total", cause_expr)


def customer_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the PII of inactive customers and return the customer rows from every layer."""
    [(bronze_table, silver_table)] = _write_bronze_and_silver(
        spark, data_dir, [silver.CUSTOMERS]
    )
    dimension = ValidatedTable(
        spark, create_scratch_folder(spark), gold.CUSTOMERS, AppendTable
    )
    dimension.write(gold.build_customer_dimension(silver_table.read()))
    tables = {
        "bronze": bronze_table,
        "silver": silver_table.rows,
        "quarantine": silver_table.quarantine,
        "gold": dimension.rows,
    }

    erasure_log = AppendTable(spark, create_scratch_folder(spark))
    inactive_customers = corrections.find_inactive_customers(
        bronze_table.read(), read_raw(spark, data_dir, ORDERS), ACTIVE_SINCE
    )
    corrections.erase_customers(list(tables.values()), inactive_customers, erasure_log)
    labelled_dfs = (
        table.read().withColumn("tabla", F.lit(name)) for name, table in tables.items()
    )
    customers = union_all(df.drop("fecha_registro") for df in labelled_dfs)
    flagged_df = join_lookup(
        customers,
        erasure_log.read().withColumn("borrado", F.lit(True)),
        "customer_id",
        "left",
    ).fillna(False)
    return flagged_df.select(
        "tabla", "customer_id", *corrections.PII_COLUMNS, "pais", "segmento", "borrado"
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact daily Silver order-line files by month, run another update and return monthly row and file counts."""
    lines = SilverTable(spark, create_scratch_folder(spark), silver.LINES)
    arrival_date = utc_date(ARRIVED_AT)
    feeds = replay(
        read_raw(spark, data_dir, LINES),
        [INITIAL_LOAD_UNTIL],
        create_scratch_folder(spark),
    )

    def rebalance_by_day(df: DataFrame) -> DataFrame:
        return df.withColumn("day", arrival_date).hint("rebalance", "day")

    lines.update(next(feeds).read_stream())
    lines.rows.rewrite(
        list_data_files(lines.rows.read_with_files()),
        rebalance_by_day,
        split_by=["day"],
    )
    compact(lines.rows, month_start(arrival_date), lines.spec.key)
    lines.update(next(feeds).read_stream())
    daily_file_stats = (
        lines.rows.read_with_files()
        .groupBy(DATA_FILE_COL, arrival_date.alias("day"))
        .agg(F.count("*").alias("n"), units_sold())
    )
    return daily_file_stats.groupBy(month_start("day").alias("mes")).agg(
        F.sum("n").alias("filas"),
        F.sum("unidades").alias("unidades"),
        F.count_distinct("day").cast("int").alias("dias"),
        F.count_distinct(DATA_FILE_COL).alias("archivos"),
    )
