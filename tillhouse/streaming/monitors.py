"""Streaming metrics and alerts, updated incrementally as rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import safe_divide, total
from tillhouse.functions.dates import utc_date
from tillhouse.model import ARRIVED_AT, INGESTED_AT
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sequences import with_running_total
from tillhouse.plans.silver import SilverSpec
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import AppendTable, SnapshotTable
from tillhouse.streaming.runner import run_updates
from tillhouse.streaming.silver import SilverTable


class DailyOrderTotals:
    """Order counts and declared totals by order date and channel, with late arrivals aggregated separately.

    A day's cutoff is 00:00 UTC, `grace_days` after it starts. Lateness is computed per row because a
    Spark watermark would drop the late orders. The state holds one row per date and channel.
    """

    def __init__(self, spark: SparkSession, path: str, grace_days: int = 3):
        self.grace_days = grace_days
        self.totals = SnapshotTable(spark, path)

    def update(self, order_stream: DataFrame) -> None:
        """Aggregate the Silver orders added since the last update."""
        totals_df = (
            order_stream.filter("fecha_pedido IS NOT NULL")
            .withColumn(
                "late",
                F.datediff(utc_date(ARRIVED_AT), "fecha_pedido") >= self.grace_days,
            )
            .groupBy("fecha_pedido", "canal_venta")
            .agg(
                F.count_if(~F.col("late")).alias("pedidos"),
                total("if(late, NULL, total_pedido)").alias("total"),
                F.count_if("late").alias("pedidos_tardios"),
                total("if(late, total_pedido, NULL)").alias("total_tardio"),
            )
        )
        self.totals.create(totals_df.schema)
        run_updates(totals_df, self.totals.progress, self.apply, output_mode="complete")

    def apply(self, totals_df: DataFrame, update_id: int) -> None:
        if self.totals.has(update_id):
            # The state store only commits once its rows are consumed, so consume them on replay too.
            totals_df.write.format("noop").mode("append").save()
        self.totals.write(totals_df, update_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class StockAlerts:
    """Emit one alert per in-stock product when its cumulative ordered units first reach its stock (`agotado_en`).

    Lines with the same arrival time are summed together. Units are tracked for all products, so a product
    added to the dimension after its order lines arrive still triggers an alert.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.alerts = AppendTable(spark, f"{folder}/alerts")
        self.ordered = SnapshotTable(spark, f"{folder}/ordered")

    def update(self, line_stream: DataFrame, products: DataFrame) -> None:
        """Check the Silver lines added since the last update against the product dimension."""
        self.alerts.create(
            "product_key bigint, stock_actual int, agotado_en timestamp, unidades bigint"
        )
        self.ordered.create("product_key bigint, at timestamp, units bigint")
        lines = line_stream.selectExpr(
            "product_id AS product_key",
            f"{ARRIVED_AT} AS at",
            "bigint(cantidad) AS units",
        )
        run_updates(
            lines,
            self.alerts.progress,
            lambda batch_df, update_id: self.apply(batch_df, update_id, products),
        )

    def apply(self, lines: DataFrame, update_id: int, products: DataFrame) -> None:
        # Earlier lines are pre-aggregated into one row per product, with their latest arrival time.
        all_lines = lines.union(self.ordered.read(before=update_id))
        units_by_time = materialize(
            all_lines.groupBy("product_key", "at").agg(F.sum("units").alias("units"))
        )
        product_totals = units_by_time.groupBy("product_key").agg(
            F.max("at").alias("at"), F.sum("units").alias("units")
        )
        self.ordered.write(product_totals, update_id)

        new_stockouts = (
            products.join(self.ordered.read(), "product_key")
            .filter("stock_actual > 0 AND units >= stock_actual")
            .join(self.alerts.read(before=update_id), "product_key", "left_anti")
            .select("product_key", "stock_actual")
        )
        stockout_units = join_lookup(units_by_time, new_stockouts, "product_key")
        alerts = (
            with_running_total(
                stockout_units, "units", "running", [F.asc("at")], ["product_key"]
            )
            .filter("running >= stock_actual")
            .groupBy("product_key", "stock_actual")
            .agg(
                F.min("at").alias("agotado_en"),
                F.min_by("running", "at").alias("unidades"),
            )
        )
        self.alerts.write(alerts, update_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


class MonitoredSilverTable(SilverTable):
    """A Silver table that also tracks each rule's failure rate by UTC ingestion date in `<table>_daily_metrics`."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: SilverSpec, **options: bool
    ):
        super().__init__(spark, folder, spec, **options)
        self.daily_metrics = SnapshotTable(
            spark, f"{folder}/{spec.table}_daily_metrics"
        )

    def create_for(self, bronze: DataFrame) -> None:
        super().create_for(bronze)
        self.daily_metrics.create(
            "fecha_ingesta date, regla string, evaluadas bigint, incumplidas bigint, tasa double"
        )

    def append(self, bronze: DataFrame, update_id: int) -> None:
        super().append(bronze, update_id)
        evaluated_df = self.judged_in(update_id).withColumn(
            "fecha_ingesta", utc_date(INGESTED_AT)
        )
        batch_metrics = self.spec.metrics(evaluated_df, ["fecha_ingesta"]).selectExpr(
            "fecha_ingesta",
            "regla",
            "cumplidas + incumplidas AS evaluadas",
            "incumplidas",
        )
        daily_counts = (
            batch_metrics.union(self.daily_metrics.read(before=update_id).drop("tasa"))
            .groupBy("fecha_ingesta", "regla")
            .agg(
                F.sum("evaluadas").alias("evaluadas"),
                F.sum("incumplidas").alias("incumplidas"),
            )
        )
        self.daily_metrics.write(
            daily_counts.withColumn("tasa", safe_divide("incumplidas", "evaluadas")),
            update_id,
        )
