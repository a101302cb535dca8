"""Update the stored fact table without a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import (
    KeyBitmap,
    join_lookup,
    prune_to_batch_keys,
    union_all,
)
from tillhouse.plans import gold
from tillhouse.plans.silver import EntityFrames
from tillhouse.session import run_concurrently
from tillhouse.sources.checked import ValidatedTable, replace_rows_by_key
from tillhouse.sources.scratch import materialize, release
from tillhouse.sources.tables import COMPRESSION, AppendTable, PartitionedTable


class IncrementalFact(ValidatedTable):
    """Append-only fact table partitioned by `mes`. Appending is enough because Silver updates never modify a row.

    A line whose order, customer or product is missing is appended to `unmatched`, and retried only when
    its first missing parent arrives. An id enters Silver once, so each entry is retried at most once,
    no entry needs deleting, and lines that remain orphaned are not rejoined on every merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, gold.SALES, AppendTable, {"mes": month_start("fecha_pedido")}
        )
        self.unmatched = AppendTable(spark, f"{folder}/{gold.SALES.table}_unmatched")

    def read_month(self, month: date) -> DataFrame:
        """Read one month of sales. Partition pruning skips the files of other months."""
        return self.rows.read().filter(F.col("mes") == month.replace(day=1)).drop("mes")

    def merge(
        self, batch: EntityFrames, snapshot: EntityFrames, update_id: int
    ) -> None:
        """Append the fact rows completed by the new Silver rows in `batch`. `snapshot` is all of Silver, including `batch`.

        Update ids start at 1, and merging again with the same id is a no-op.
        """
        lines = batch.lines
        if self.unmatched.updates(before=update_id):
            lines = materialize(
                union_all([lines, *self._woken_by(batch, update_id)]).select(
                    *lines.columns
                )
            )
            snapshot = snapshot._replace(
                orders=prune_to_batch_keys(snapshot.orders, lines, "order_id")
            )
        classified_lines = self._traced(snapshot._replace(lines=lines))
        if self.unmatched.has(update_id):
            # A resumed merge may see parents that the first attempt did not, so the stored unmatched lines take precedence.
            matched_lines = classified_lines.join(
                self.unmatched.read_update(update_id), "order_item_id", "left_anti"
            )
        else:
            self.unmatched.write(_unmatched(classified_lines, lines), update_id)
            matched_lines = classified_lines.filter("causa IS NULL")
        self.write(gold.select_fact_columns(matched_lines), update_id)
        release(classified_lines, *([] if lines is batch.lines else [lines]))

    def correct(self, snapshot: EntityFrames, changed_ids: EntityFrames) -> DataFrame:
        """Reprocess the lines that depend on Silver's `changed_ids` and return the fact table's diff."""
        customer_keys, product_keys = run_concurrently(
            self.spark, KeyBitmap, [changed_ids.customers, changed_ids.products]
        )
        order_keys = KeyBitmap(
            customer_keys.among(snapshot.orders)
            .select("order_id")
            .union(changed_ids.orders)
        )
        dependent_lines = [
            order_keys.among(snapshot.lines),
            product_keys.among(snapshot.lines),
        ]
        affected_ids = materialize(
            union_all(
                df.select("order_item_id")
                for df in (changed_ids.lines, *dependent_lines)
            )
        )
        line_keys = KeyBitmap(affected_ids)
        lines = line_keys.among(snapshot.lines)
        parent_order_keys = KeyBitmap(lines.select("order_id"))
        classified_lines = self._traced(
            snapshot._replace(
                lines=lines, orders=parent_order_keys.among(snapshot.orders)
            )
        )
        replace_rows_by_key(
            self.unmatched, line_keys, _unmatched(classified_lines, lines)
        )
        diff = self.restate(
            affected_ids,
            gold.select_fact_columns(classified_lines.filter("causa IS NULL")),
        )
        release(classified_lines)
        for bitmap in (
            customer_keys,
            product_keys,
            order_keys,
            line_keys,
            parent_order_keys,
        ):
            bitmap.release()
        return diff

    def _traced(self, silver: EntityFrames) -> DataFrame:
        """Materialize `gold.get_lines_with_exclusion_reason`.

        Customers and products are looked up in bitmaps, so lines are shuffled only by order.
        """
        ids = [
            silver.customers.select("customer_id"),
            silver.products.select("product_id"),
        ]
        bitmaps = run_concurrently(self.spark, KeyBitmap, ids)
        classified_lines = materialize(
            gold.get_lines_with_exclusion_reason(silver, bitmaps),
            options={"compression": COMPRESSION},
        )
        for bitmap in bitmaps:
            bitmap.release()
        return classified_lines

    def _woken_by(self, batch: EntityFrames, update_id: int) -> list[DataFrame]:
        unmatched = self.unmatched.read(before=update_id)
        new_ids_by_reason = {
            "no_order": batch.orders.select("order_id"),
            "no_customer": batch.customers.select("customer_id"),
            "no_product": batch.products.select("product_id"),
        }

        def find_retryable_lines(reason: str) -> DataFrame:
            parent_ids, [join_key] = (
                new_ids_by_reason[reason],
                new_ids_by_reason[reason].columns,
            )
            pending_lines = prune_to_batch_keys(
                unmatched.filter(F.col("causa") == reason), parent_ids, join_key
            )
            return join_lookup(pending_lines, parent_ids, join_key, "left_semi")

        return run_concurrently(self.spark, find_retryable_lines, new_ids_by_reason)


def _unmatched(classified_lines: DataFrame, lines: DataFrame) -> DataFrame:
    return classified_lines.filter("causa IS NOT NULL").select(
        *lines.columns, "customer_id", "causa"
    )


def with_change_reason(sales: DataFrame, batch: EntityFrames) -> DataFrame:
    """Add a `causa` column naming the first of a fact row's line, order, customer and product found in the Silver `batch`."""
    lookups = {
        "line": (batch.lines, "order_item_id", "order_item_id"),
        "order": (batch.orders, "order_id", "order_id"),
        "customer": (batch.customers, "customer_id", "customer_key"),
        "product": (batch.products, "product_id", "product_key"),
    }
    for entity, (df, source_key, fact_key) in lookups.items():
        sales = join_lookup(
            sales,
            df.select(F.col(source_key).alias(fact_key), F.lit(entity).alias(entity)),
            fact_key,
            "left",
        )
    return sales.withColumn("causa", F.coalesce(*lookups)).drop(*lookups)


class MonthlyFact:
    """Fact table partitioned by `mes`, the order month, so that each month can be corrected independently."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, "mes")

    def store(self, sales: DataFrame) -> None:
        """Write fact rows, overwriting the partitions of the months they cover."""
        self.table.write(sales.withColumn("mes", month_start("fecha_pedido")))

    def restate(self, month: date, current_orders: DataFrame) -> None:
        """Update one month's order statuses from `current_orders`. No other partition is read or written."""
        month_sales = self.table.read([month.replace(day=1)])
        statuses = prune_to_batch_keys(
            current_orders, month_sales, "order_id"
        ).selectExpr("order_id", "estado_pedido AS current")
        joined = join_lookup(month_sales, statuses, "order_id", "left")
        self.table.write(
            joined.withColumn(
                "estado_pedido", F.coalesce("current", "estado_pedido")
            ).drop("current")
        )

    def read(self) -> DataFrame:
        return self.table.read()
