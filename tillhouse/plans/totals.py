"""Sales fact measures and the order, customer and product aggregates that feed the dashboard.

`ventas` is the sum of net line amounts, `unidades` the sum of quantities, `lineas` the line count and
`pedidos` the exact order count. An order has one customer, date, channel and status, so lines are
aggregated to order grain once and later aggregations need no distinct count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import tally, total
from tillhouse.plans.gold import Star
from tillhouse.sources.scratch import materialize

# Fact table columns that are constant across all lines of an order.
HEADER = (
    "customer_key",
    "date_key",
    "fecha_pedido",
    "canal_venta",
    "estado_pedido",
    "total_pedido",
)
MEASURES = ("lineas", "ventas", "unidades")


def net_sales() -> Column:
    return total("monto_total").alias("ventas")


def units_sold() -> Column:
    return tally("cantidad").alias("unidades")


def line_count() -> Column:
    return F.count("*").alias("lineas")


def order_count() -> Column:
    return F.count_distinct("order_id").alias("pedidos")


def sum_measures(*measures: str) -> list[Column]:
    """Return sum expressions that roll measures up to a coarser grain, preserving their names."""
    return [
        (total if measure == "ventas" else tally)(measure).alias(measure)
        for measure in measures
    ]


class SalesAggregates:
    """Lazy fact table aggregates. Best for a report that needs only one, since unused columns are pruned."""

    def __init__(self, star: Star):
        self.star = star

    def per_order(self, *header_cols: str) -> DataFrame:
        """Return one row per order, with the given `HEADER` columns."""
        return self.star.sales.groupBy("order_id", *header_cols).agg(
            line_count(), net_sales(), units_sold()
        )

    def per_product(self) -> DataFrame:
        return self.star.sales.groupBy("product_key").agg(
            line_count(), net_sales(), units_sold()
        )

    def per_customer(self) -> DataFrame:
        return self.per("customer_key")

    def per(self, *keys: str) -> DataFrame:
        """Aggregate the measures by the given `HEADER` columns, adding the order count `pedidos`."""
        return (
            self.per_order(*keys)
            .groupBy(*keys)
            .agg(F.count("*").alias("pedidos"), *sum_measures(*MEASURES))
        )


class MaterializedSalesAggregates(SalesAggregates):
    """Aggregates computed in one fact table scan and materialized in scratch storage, for reports that need several.

    `header_cols` lists the columns available in the order-level aggregates.
    """

    def __init__(self, star: Star, header_cols: Sequence[str] = HEADER):
        super().__init__(star)
        order_cols = ["order_id", *header_cols]
        grouped = star.sales.groupingSets(
            [order_cols, ["product_key"]], *order_cols, "product_key"
        )
        aggregated = grouped.agg(
            F.grouping("product_key").alias("is_order"),
            line_count(),
            net_sales(),
            units_sold(),
        )
        self._rows = materialize(aggregated, partition_by=["is_order"])

    def per_order(self, *header_cols: str) -> DataFrame:
        return self._rows.filter("is_order = 1").select(
            "order_id", *header_cols, *MEASURES
        )

    def per_product(self) -> DataFrame:
        return self._rows.filter("is_order = 0").select("product_key", *MEASURES)
