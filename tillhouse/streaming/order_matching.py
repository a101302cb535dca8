"""Streaming jobs over the Silver order header and order line streams.

Each stream is ordered by arrival time, but either may run ahead of the other. A stream's watermark is
its maximum timestamp so far, and a row is buffered until the other stream's watermark has passed it.

Buffered rows are stored in state tables and each update is a batch join. A stream-stream join would load
an entire backfill into its state store before evicting any rows, and send all lines of a hot order to one task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import line_amount
from tillhouse.functions.dates import shift_timestamp
from tillhouse.model import ARRIVED_AT
from tillhouse.operators.joins import join_lookup, prune_to_batch_keys, union_all
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import AppendTable, SnapshotTable
from tillhouse.streaming.runner import run_updates


def _get_max_timestamps(rows: DataFrame, *timestamp_cols: str) -> list[Column]:
    """Return the maximum of each timestamp column as a literal, or null if the column has no values."""
    max_micros = rows.agg(
        *(F.max(F.unix_micros(col_name)) for col_name in timestamp_cols)
    ).first()
    return [F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in max_micros]


def _is_expired(expires_at: Column, watermark: Column) -> Column:
    return F.coalesce(expires_at < watermark, F.lit(False))


class OrderLineMatches:
    """Join each order line to its header when they arrive within `tolerance` of each other.

    `espera_segundos` is the line's arrival time minus the header's, negative if the line arrived first.
    """

    HEADER = ("order_id", "customer_id", "canal_venta", "header_at")
    LINE = ("order_id", "order_item_id", "product_id", "monto_total", "line_at")

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: timedelta = timedelta(days=3)
    ):
        self.tolerance = tolerance
        self.matches = AppendTable(spark, f"{folder}/matches")
        self.waiting = SnapshotTable(spark, f"{folder}/waiting")

    def update(self, header_stream: DataFrame, line_stream: DataFrame) -> None:
        headers = header_stream.withColumnRenamed(ARRIVED_AT, "header_at")
        lines = line_stream.withColumnRenamed(ARRIVED_AT, "line_at").withColumn(
            "monto_total", line_amount()
        )
        events = union_all([headers.select(*self.HEADER), lines.select(*self.LINE)])
        self.waiting.create(events.schema)
        self.matches.create(
            self._new_pairs(events.withColumn("is_new", F.lit(True))).schema
        )
        run_updates(events, self.matches.progress, self.apply)

    def apply(self, batch_df: DataFrame, update_id: int) -> None:
        rows = union_all(
            [
                batch_df.withColumn("is_new", F.lit(True)),
                self.waiting.read(before=update_id),
            ]
        )
        self.matches.write(self._new_pairs(rows), update_id)
        header_watermark, line_watermark = _get_max_timestamps(
            rows, "header_at", "line_at"
        )
        is_header_expired = _is_expired(
            shift_timestamp("header_at", self.tolerance), line_watermark
        )
        is_line_expired = _is_expired(
            shift_timestamp("line_at", self.tolerance), header_watermark
        )
        self.waiting.write(
            rows.filter(~(is_header_expired | is_line_expired)).drop("is_new"),
            update_id,
        )

    def read(self) -> DataFrame:
        return self.matches.read()

    def _new_pairs(self, rows: DataFrame) -> DataFrame:
        """Return matches where the header or line is new; pairs of buffered rows were already emitted."""
        headers = rows.filter("header_at IS NOT NULL").selectExpr(
            *self.HEADER, "is_new AS header_is_new"
        )
        lines = rows.filter("line_at IS NOT NULL").select(*self.LINE, "is_new")
        within_tolerance = F.col("line_at").between(
            shift_timestamp("header_at", -self.tolerance),
            shift_timestamp("header_at", self.tolerance),
        )
        pairs = (
            join_lookup(lines, headers, "order_id")
            .filter(within_tolerance)
            .filter("is_new OR header_is_new")
        )
        delay_expr = (
            "unix_seconds(line_at) - unix_seconds(header_at) AS espera_segundos"
        )
        return pairs.selectExpr(
            "order_item_id",
            "order_id",
            "customer_id",
            "product_id",
            "canal_venta",
            "monto_total",
            delay_expr,
        )


class MissingLineAlerts:
    """Emit one alert per order with no line by its deadline, `vencimiento` (header arrival plus `patience`).

    Lines that arrive before the header always count. A line arriving after the deadline does not retract the alert.
    """

    HEADER = ("order_id", "customer_id", "total_pedido", "vencimiento")

    def __init__(
        self, spark: SparkSession, folder: str, patience: timedelta = timedelta(days=2)
    ):
        self.patience = patience
        self.alerts = AppendTable(spark, f"{folder}/alerts")
        self.waiting = SnapshotTable(spark, f"{folder}/waiting")
        self.first_lines = AppendTable(spark, f"{folder}/first_lines")
        self.line_clock = SnapshotTable(spark, f"{folder}/line_clock")

    def update(self, header_stream: DataFrame, line_stream: DataFrame) -> None:
        if self.alerts.last_update() > self.first_lines.last_update():
            raise RuntimeError(
                "the input was declared ended, so no further update can be taken"
            )
        headers = header_stream.withColumn(
            "vencimiento", shift_timestamp(ARRIVED_AT, self.patience)
        ).select(*self.HEADER)
        lines = line_stream.selectExpr("order_id", f"{ARRIVED_AT} AS line_at")
        self.alerts.create(headers.schema)
        self.waiting.create(headers.schema)
        self.first_lines.create(lines.schema)
        self.line_clock.create("line_at timestamp")
        run_updates(union_all([headers, lines]), self.alerts.progress, self.apply)

    def apply(self, batch_df: DataFrame, update_id: int) -> None:
        lines = batch_df.filter("line_at IS NOT NULL")
        self.first_lines.write(
            lines.groupBy("order_id").agg(F.min("line_at").alias("line_at")), update_id
        )
        line_timestamps = lines.select("line_at").union(
            self.line_clock.read(before=update_id)
        )
        self.line_clock.write(
            line_timestamps.agg(F.max("line_at").alias("line_at")), update_id
        )

        headers = batch_df.filter("vencimiento IS NOT NULL").select(*self.HEADER)
        headers = headers.union(self.waiting.read(before=update_id))
        line_arrivals = prune_to_batch_keys(
            self.first_lines.read(), headers, "order_id"
        ).withColumnRenamed("order_id", "served")
        is_on_time_match = F.expr("order_id = served AND line_at <= vencimiento")
        unmatched_headers = materialize(
            headers.join(line_arrivals, is_on_time_match, "left_anti")
        )
        is_overdue = _is_expired(F.col("vencimiento"), self.line_clock.read().scalar())
        self.alerts.write(unmatched_headers.filter(is_overdue), update_id)
        self.waiting.write(unmatched_headers.filter(~is_overdue), update_id)

    def close(self) -> None:
        """Mark the end of input, treating every deadline as expired and emitting alerts for all pending orders."""
        last_update_id = self.first_lines.last_update()
        if not self.waiting.has(last_update_id):
            raise RuntimeError("the last update is not complete; run it before closing")
        self.alerts.write(self.waiting.read(), last_update_id + 1)

    def read(self) -> DataFrame:
        return self.alerts.read()
