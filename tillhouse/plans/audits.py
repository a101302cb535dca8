"""Audits of keys, types and totals that surface data silently dropped by cleaning, quality rules and inner joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import TOTAL_TYPE, line_amount, tally, total
from tillhouse.functions.cleaning import folded
from tillhouse.functions.dates import hours_between, month_start, utc_date
from tillhouse.model import (
    ARRIVED_AT,
    ENTITIES,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    SOURCE_FILE,
)
from tillhouse.operators.dedupe import top_n_per_key
from tillhouse.operators.expectations import FAILED_RULES_COL
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.plans import gold, silver
from tillhouse.plans.silver import EntityFrames, SilverSpec
from tillhouse.sources.scratch import create_literal_df, materialize

# Columns whose value distributions are monitored for drift.
DRIFT_COLUMNS = {
    silver.CUSTOMERS: ("pais", "segmento"),
    silver.PRODUCTS: ("categoria", "proveedor"),
    silver.ORDERS: ("canal_venta", "estado_pedido"),
    silver.LINES: ("product_id", "cantidad", "descuento"),
}


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, and the sum of its `monto_total` or `ventas` column if it has one."""

    def select_measures(table_name: str, df: DataFrame) -> DataFrame:
        amount_expr = next(
            (column for column in ("monto_total", "ventas") if column in df.columns),
            "NULL",
        )
        return df.selectExpr(
            "1 AS filas", f"{amount_expr}::{TOTAL_TYPE} AS ventas"
        ).withColumn("tabla", F.lit(table_name))

    measure_dfs = [select_measures(table_name, df) for table_name, df in tables.items()]
    table_names_df = create_literal_df(
        measure_dfs[0].sparkSession,
        [(table_name,) for table_name in tables],
        "tabla string",
    )
    grouped = union_all([*measure_dfs, table_names_df]).groupBy(
        "tabla"
    )  # The names ensure empty tables get a row.
    return grouped.agg(tally("filas").alias("filas"), F.sum("ventas").alias("ventas"))


def build_change_report(diffs: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table `diff_by_key` results, adding the current source file for Silver rows and the amount delta for fact rows."""

    def format_diff(table_name: str, diff_df: DataFrame) -> DataFrame:
        columns = diff_df.schema["after"].dataType.names
        source_file_expr = f"after.{SOURCE_FILE}" if SOURCE_FILE in columns else "NULL"
        delta_expr = (
            "zeroifnull(after.monto_total) - zeroifnull(before.monto_total)"
            if "monto_total" in columns
            else "NULL"
        )
        detail_exprs = [
            f"string({source_file_expr}) AS {SOURCE_FILE}",
            f"({delta_expr})::{TOTAL_TYPE} AS diferencia",
        ]
        return diff_df.selectExpr(
            "clave", "cambio", "columnas", *detail_exprs
        ).withColumn("tabla", F.lit(table_name))

    return union_all(
        format_diff(table_name, diff_df) for table_name, diff_df in diffs.items()
    )


def primary_keys(spec: SilverSpec, bronze: DataFrame) -> DataFrame:
    """Summarize a Bronze table's duplicate primary keys in one row. A key conflicts if its rows still differ after cleaning."""
    versions_df = (
        spec.clean(bronze).groupBy(*spec.cleaners).agg(F.count("*").alias("copies"))
    )
    key_counts_df = versions_df.groupBy(spec.key).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("versions")
    )
    return key_counts_df.agg(
        F.lit(spec.entity.raw_table).alias("tabla"),
        tally("copies").alias("filas"),
        F.count("*").alias("claves"),
        F.expr("count_if(copies > 1)").alias("claves_repetidas"),
        F.expr("count_if(versions > 1)").alias("claves_en_conflicto"),
        F.expr("coalesce(max(copies), 0)").alias("max_filas"),
    )


def find_orphan_foreign_keys(
    bronze: EntityFrames, silver_frames: EntityFrames
) -> DataFrame:
    """Return Silver foreign keys with no Silver parent row, marked `dropped` if the parent is in Bronze, else `unknown`."""

    def find_orphans(
        relation: str,
        child_df: DataFrame,
        key: str,
        parent_df: DataFrame,
        bronze_parent_df: DataFrame,
    ) -> DataFrame:
        references_df = (
            child_df.dropna(subset=key).groupBy(key).agg(F.count("*").alias("filas"))
        )
        bronze_keys_df = (
            bronze_parent_df.select(key)
            .distinct()
            .withColumn("causa", F.lit("dropped"))
        )
        orphans_df = (
            references_df.join(parent_df, key, "left_anti")
            .join(bronze_keys_df, key, "left")
            .fillna("unknown", "causa")
        )
        return orphans_df.select(
            F.lit(relation).alias("relacion"),
            F.col(key).alias("clave"),
            "filas",
            "causa",
        )

    return union_all(
        [
            find_orphans(
                "pedido_cliente",
                silver_frames.orders,
                "customer_id",
                silver_frames.customers,
                bronze.customers,
            ),
            find_orphans(
                "detalle_pedido",
                silver_frames.lines,
                "order_id",
                silver_frames.orders,
                bronze.orders,
            ),
            find_orphans(
                "detalle_producto",
                silver_frames.lines,
                "product_id",
                silver_frames.products,
                bronze.products,
            ),
        ]
    )


def typing_failures(spec: SilverSpec, bronze: DataFrame) -> DataFrame:
    """Count the values lost because they cannot be cast to their Silver type, per column and source file."""
    bronze_types = dict(bronze.dtypes)
    cast_columns = [
        column
        for column, data_type in spec.clean(bronze).dtypes
        if data_type != bronze_types[column]
    ]
    failure_counts = [
        F.expr(f"count_if({spec.untypable(column)}) AS {column}")
        for column in cast_columns
    ]
    return (
        bronze.groupBy(SOURCE_FILE)
        .agg(F.count("*").alias("filas"), *failure_counts)
        .unpivot([SOURCE_FILE, "filas"], cast_columns, "columna", "fallidos")
        .filter("fallidos > 0")
        .select(
            F.lit(spec.entity.raw_table).alias("tabla"),
            "columna",
            SOURCE_FILE,
            "fallidos",
            "filas",
        )
    )


def find_lines_missing_from_fact(silver_frames: EntityFrames) -> DataFrame:
    """Return Silver order lines missing from the fact table, with the first applicable reason and the line amount."""
    reason = F.coalesce(
        "causa", F.when(gold.SALES.broken_drop_rules().isNotNull(), "rule")
    )
    return (
        gold.get_lines_with_exclusion_reason(silver_frames)
        .withColumn("monto_total", line_amount())
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            reason.alias("causa"),
            "monto_total",
        )
        .dropna(subset="causa")
    )


def reconcile_order_totals(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compare each Silver order header's total with the sum of its lines, including unmatched headers and lines."""
    line_amounts_df = lines_df.withColumn("amount", line_amount())
    line_totals_df = line_amounts_df.groupBy("order_id").agg(
        F.count("*").alias("lineas"), total("amount").alias("total_lineas")
    )
    status = (
        F.when(F.isnull("has_header"), "no_header")
        .when(F.expr("lineas = 0"), "no_lines")
        .when(F.isnull("total_pedido"), "no_total")
        .when(F.expr("diferencia = 0"), "match")
        .otherwise("differs")
    )
    return (
        orders_df.selectExpr("order_id", "total_pedido", "true AS has_header")
        .join(line_totals_df, "order_id", "full")
        .withColumns(
            {column: F.zeroifnull(column) for column in ("lineas", "total_lineas")}
        )
        .withColumn(
            "diferencia", F.expr("total_pedido - total_lineas").cast(TOTAL_TYPE)
        )
        .withColumn("resultado", status)
        .drop("has_header")
    )


def find_rows_with_warnings(
    silver_frames: EntityFrames, star_schema: gold.Star
) -> DataFrame:
    """Return the published Silver and Gold rows that violate a WARN rule, so data owners can correct them."""
    return union_all(
        spec.warnings(df)
        for spec, df in zip(silver.SPECS + gold.SPECS, silver_frames + star_schema)
    )


def find_dropped_rows(bronze: EntityFrames) -> DataFrame:
    """Return the key, failed rules, source file and JSON values of each row removed by a Silver or fact table DROP rule."""
    deduplicated_dfs = [
        spec.first_arrivals(df.dropna(subset=spec.key))
        for spec, df in zip(silver.SPECS, bronze)
    ]
    silver_frames = EntityFrames(
        *(spec.kept(df) for spec, df in zip(silver.SPECS, deduplicated_dfs))
    )
    eligible_lines_df = (
        gold.get_lines_with_exclusion_reason(silver_frames)
        .filter("causa IS NULL")
        .drop("causa")
    )
    sales_df = eligible_lines_df.withColumns(
        {"sales_key": F.col("order_item_id"), "monto_total": line_amount()}
    )
    return union_all(
        spec.dropped(df).select(
            F.lit(spec.name).alias("tabla"),
            F.col(spec.key).alias("clave"),
            FAILED_RULES_COL,
            SOURCE_FILE,
            F.to_json(F.struct(*df.columns)).alias("valores"),
        )
        for spec, df in zip([*silver.SPECS, gold.SALES], [*deduplicated_dfs, sales_df])
    )


def compute_ingestion_lag(bronze: EntityFrames) -> DataFrame:
    """Return file counts, row counts and arrival-to-ingestion lag in hours, per Bronze table and UTC ingestion date.

    `dias_omitidos` counts the days skipped since the previous ingestion date, and is null for the first one.
    """
    lineage_df = union_all(
        df.select(F.lit(entity.raw_table).alias("tabla"), *LINEAGE_COLUMNS)
        for entity, df in zip(ENTITIES, bronze)
    )
    lag_hours = hours_between(ARRIVED_AT, INGESTED_AT)
    previous_date = F.lag("fecha_ingesta").over(
        Window.partitionBy("tabla").orderBy("fecha_ingesta")
    )
    return (
        lineage_df.groupBy("tabla", *LINEAGE_COLUMNS)
        .count()
        .groupBy("tabla", utc_date(INGESTED_AT).alias("fecha_ingesta"))
        .agg(
            F.count("*").alias("archivos"),
            F.sum("count").alias("filas"),
            F.avg(lag_hours).alias("espera_promedio"),
            F.max(lag_hours).alias("espera_maxima"),
        )
        .withColumn("dias_omitidos", F.datediff("fecha_ingesta", previous_date) - 1)
    )


def find_label_variants(silver_frames: EntityFrames) -> DataFrame:
    """Find labels that split a dashboard group by differing from the canonical spelling only in case, accents or spaces.

    The canonical spelling (`habitual`) is the one with the most Silver rows; ties go to the first in code point order.
    """
    label_sources = [
        (silver_frames.customers, ["pais", "ciudad"]),
        (silver_frames.products, ["categoria", "subcategoria", "proveedor"]),
        (silver_frames.orders, ["canal_venta"]),
    ]
    variants_df = (
        union_all(
            df.unpivot([], columns, "columna", "variante")
            for df, columns in label_sources
        )
        .filter("variante IS NOT NULL")
        .groupBy("columna", "variante")
        .agg(F.count("*").alias("filas"))
        .withColumn("label", F.expr(folded("variante")))
        .transform(materialize)
    )
    label_keys = ["columna", "label"]
    canonical_df = top_n_per_key(
        variants_df, label_keys, ["filas DESC", "variante"], 1, "place"
    )
    joined_df = join_lookup(
        variants_df,
        canonical_df.selectExpr(*label_keys, "variante AS habitual"),
        label_keys,
    )
    return joined_df.filter("variante <> habitual").select(
        "columna", "variante", "habitual", "filas"
    )


def compute_feed_drift(bronze: EntityFrames) -> DataFrame:
    """Return the row count, first-seen value count and `distancia` per `DRIFT_COLUMNS` column and UTC ingestion month.

    `distancia` is the total variation distance (0 to 1) between the distributions of cleaned values in this month and
    the table's previous one, and is null for its first month. It equals one minus their overlap, so only values present
    in both months are needed. Null is treated as a regular value.
    """

    def unpivot_drift_columns(spec: SilverSpec, df: DataFrame) -> DataFrame:
        ingestion_month = month_start(utc_date(INGESTED_AT)).alias("mes")
        string_values_df = spec.clean(df).select(
            ingestion_month,
            *(F.col(column).cast("string") for column in DRIFT_COLUMNS[spec]),
        )
        return string_values_df.unpivot("mes", None, "columna", "valor").withColumn(
            "tabla", F.lit(spec.entity.raw_table)
        )

    month_keys = ["tabla", "columna", "mes"]
    value_counts_df = materialize(
        union_all(map(unpivot_drift_columns, silver.SPECS, bronze))
        .groupBy(*month_keys, "valor")
        .count()
    )
    value_window, column_window = (
        Window.partitionBy("tabla", "columna", *extra_keys).orderBy("mes")
        for extra_keys in (["valor"], [])
    )
    monthly_totals_df = value_counts_df.groupBy(*month_keys).agg(
        F.sum("count").alias("filas")
    )
    monthly_totals_df = monthly_totals_df.withColumn(
        "earlier",
        F.lag(F.expr("struct(mes, double(filas) AS filas)")).over(column_window),
    )
    lagged_counts_df = value_counts_df.withColumn(
        "seen", F.lag(F.struct("mes", "count")).over(value_window)
    )
    overlap_expr = "sum(if(seen.mes = earlier.mes, least(count * earlier.filas, double(seen.count) * filas), 0))"
    return (
        join_lookup(lagged_counts_df, monthly_totals_df, month_keys)
        .groupBy(*month_keys, "filas")
        .agg(
            F.count_if(F.isnull("seen")).alias("valores_nuevos"),
            F.expr(f"1 - {overlap_expr} / (filas * max(earlier.filas)) AS distancia"),
        )
    )
