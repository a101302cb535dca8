"""Gold layer: a star schema with customer, product and date dimensions and a fact table at order-line grain.

Silver has one row per id, so Gold tables need no further deduplication.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import line_amount
from tillhouse.functions.dates import date_key
from tillhouse.model import LINEAGE_COLUMNS
from tillhouse.operators.expectations import Rule, Severity, TableSpec
from tillhouse.operators.joins import (
    KeyBitmap,
    join_lookup,
    filter_by_membership,
    with_membership_flag,
)
from tillhouse.plans.silver import ALLOWED_SEGMENT, EntityFrames


def _build_dimension_spec(
    name: str, key: str, comment: str, warning_rule: Rule
) -> TableSpec:
    return TableSpec(
        name=name,
        table=name,
        key=key,
        comment=comment,
        properties={"quality": "gold", "model_role": "dimension"},
        rules=(
            Rule(f"{key}_no_nulo", f"{key} IS NOT NULL", Severity.FAIL),
            warning_rule,
        ),
    )


CUSTOMERS = _build_dimension_spec(
    "dim_cliente",
    "customer_key",
    "Every valid customer, with or without orders.",
    Rule("segmento_dimension_valido", ALLOWED_SEGMENT, Severity.WARN),
)

PRODUCTS = _build_dimension_spec(
    "dim_producto",
    "product_key",
    "Every valid product, sold or not.",
    Rule("precio_lista_positivo", "precio_lista > 0", Severity.WARN),
)

DATES = _build_dimension_spec(
    "dim_fecha",
    "date_key",
    "Every date on which an order was placed.",
    Rule("anio_valido", "anio >= 2020", Severity.WARN),
)

DIMENSIONS = (CUSTOMERS, PRODUCTS, DATES)

SALES = TableSpec(
    name="fact_ventas",
    table="fact_ventas",
    key="sales_key",
    comment="Every valid order line, with its dimension keys and net amount.",
    properties={"quality": "gold", "model_role": "fact", "grain": "order_item_id"},
    rules=(
        Rule(
            "llaves_dimensionales_presentes",
            " AND ".join(f"{dimension.key} IS NOT NULL" for dimension in DIMENSIONS),
            Severity.FAIL,
        ),
        Rule("cantidad_fact_positiva", "cantidad > 0", Severity.DROP),
        Rule("precio_fact_positivo", "precio_unitario > 0", Severity.DROP),
        Rule("descuento_fact_en_rango", "descuento BETWEEN 0 AND 1", Severity.DROP),
        Rule("monto_total_no_negativo", "monto_total >= 0", Severity.DROP),
        Rule("total_cabecera_no_negativo", "total_pedido >= 0", Severity.WARN),
    ),
)

SPECS = (*DIMENSIONS, SALES)

# Date dimension attributes. Month and day names are in English, Sunday is day 1 and weeks are ISO weeks.
CALENDAR_ATTRIBUTES = {
    "anio": "year(fecha)",
    "trimestre": "quarter(fecha)",
    "mes_numero": "month(fecha)",
    "mes_nombre": "date_format(fecha, 'MMMM')",
    "dia_mes": "day(fecha)",
    "dia_semana_numero": "dayofweek(fecha)",
    "dia_semana_nombre": "date_format(fecha, 'EEEE')",
    "semana_anio": "weekofyear(fecha)",
}

# Fact table columns, in published schema order.
FACT_COLUMNS = (
    "sales_key order_item_id order_id customer_key product_key date_key fecha_pedido canal_venta "
    "estado_pedido cantidad precio_unitario descuento monto_total total_pedido"
).split()


class Star(NamedTuple):
    """The four Gold tables, in the order of `SPECS`."""

    customers: DataFrame
    products: DataFrame
    dates: DataFrame
    sales: DataFrame

    def only_states(self, statuses: Collection[str]) -> "Star":
        """Return a copy with sales filtered to the given order statuses. Reports include all statuses by default."""
        return self._replace(
            sales=self.sales.filter(F.col("estado_pedido").isin(*statuses))
        )

    def with_customer(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the given customer dimension columns to `df` on `customer_key`."""
        return join_lookup(
            df, self.customers.select("customer_key", *columns), "customer_key"
        )

    def with_product(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the given product dimension columns to `df` on `product_key`."""
        return join_lookup(
            df, self.products.select("product_key", *columns), "product_key"
        )

    def described_sales(
        self, customer_columns: Sequence[str], product_columns: Sequence[str]
    ) -> DataFrame:
        """Enrich sales with the given customer and product columns, looking up only those not already present."""
        enriched = self.sales
        for enrich, columns in (
            (self.with_customer, customer_columns),
            (self.with_product, product_columns),
        ):
            if missing := [
                column for column in columns if column not in enriched.columns
            ]:
                enriched = enrich(enriched, missing)
        return enriched


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from Silver, adding the key and full name and dropping lineage columns."""
    leading_columns = ["customer_id", "nombre", "apellido"]
    attributes = customers.drop(*leading_columns, *LINEAGE_COLUMNS).columns
    full_name = "concat_ws(' ', nombre, apellido) AS nombre_completo"
    return customers.selectExpr(
        "customer_id AS customer_key", *leading_columns, full_name, *attributes
    )


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension from Silver: add the key, drop lineage columns and use unit price as list price."""
    renamed = products.drop(*LINEAGE_COLUMNS).withColumnRenamed(
        "precio_unitario", "precio_lista"
    )
    return renamed.selectExpr("product_id AS product_key", "*")


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct Silver order dates. Gaps between dates are not filled."""
    order_dates = (
        orders.filter("fecha_pedido IS NOT NULL")
        .selectExpr("fecha_pedido AS fecha")
        .distinct()
    )
    attributes = [
        f"{expression} AS {name}" for name, expression in CALENDAR_ATTRIBUTES.items()
    ]
    return order_dates.withColumn("date_key", date_key("fecha")).selectExpr(
        "date_key", "fecha", *attributes
    )


def select_fact_columns(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact columns from Silver lines joined to their order headers. Dimension keys are natural keys."""
    keys = {
        "sales_key": "order_item_id",
        "customer_key": "customer_id",
        "product_key": "product_id",
    }
    derived = {"date_key": date_key("fecha_pedido"), "monto_total": line_amount()}
    keyed = lines.withColumns(
        {key: F.col(natural_key) for key, natural_key in keys.items()} | derived
    )
    return keyed.selectExpr(*FACT_COLUMNS, *extra_columns)


def build_sales_candidates(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame | None = None,
    descriptions: Sequence[str] = (),
) -> DataFrame:
    """Build unvalidated fact rows from Silver lines that have a dated order and a known customer and product.

    Dimensions are only needed to check that a key exists. Customer and date are checked on the order
    headers, which have fewer rows than the lines. Omit `dates` if that dimension was built from the same
    orders, since it already contains all their dates. `descriptions` lists customer and product columns
    to carry through these joins, which saves a denormalized table two more shuffles of all sales.
    """

    def join_dimension(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
        if attributes := [
            column for column in descriptions if column in dimension.columns
        ]:
            # Descriptive columns compress so well that on-disk size is a poor estimate of broadcast size.
            return join_lookup(
                df, dimension.select(key, *attributes).hint("merge"), key
            )
        return filter_by_membership(df, dimension, key)

    dated_orders = orders.filter("fecha_pedido IS NOT NULL")
    if dates is not None:
        dated_orders = join_lookup(
            dated_orders,
            dates.selectExpr("fecha AS fecha_pedido"),
            "fecha_pedido",
            "left_semi",
        )
    headers = join_dimension(dated_orders, customers, "customer_id")
    matched_lines = join_dimension(lines, products, "product_id")
    # Lines and headers both grow with sales volume, so neither should be broadcast.
    return select_fact_columns(
        join_lookup(matched_lines, headers.hint("merge"), "order_id"), *descriptions
    )


def get_lines_with_exclusion_reason(
    silver: EntityFrames, key_bitmaps: Sequence[KeyBitmap] = ()
) -> DataFrame:
    """Return all Silver lines with their header columns and `causa`, the first reason a line is not a fact candidate.

    `causa` is `no_order`, `no_customer`, `no_product` or `no_date`, or null if the line qualifies. If `key_bitmaps`
    holds the customer or product ids, the bitmap is used instead of the corresponding table.
    """
    bitmaps_by_key = {bitmap.key: bitmap for bitmap in key_bitmaps}

    def flag_membership(
        df: DataFrame, lookup: DataFrame, key: str, flag_col: str
    ) -> DataFrame:
        if key in bitmaps_by_key:
            return bitmaps_by_key[key].marked(df, flag_col)
        return with_membership_flag(df, lookup, key, flag_col)

    orders = silver.orders.drop(*LINEAGE_COLUMNS).withColumn("has_order", F.lit(True))
    # As in the fact table join, headers grow with sales volume and should not be broadcast.
    headers = flag_membership(
        orders, silver.customers, "customer_id", "has_customer"
    ).hint("merge")
    lines = join_lookup(
        flag_membership(silver.lines, silver.products, "product_id", "has_product"),
        headers,
        "order_id",
        "left",
    )
    exclusion_reason = (
        F.when(F.isnull("has_order"), "no_order")
        .when(F.isnull("has_customer"), "no_customer")
        .when(F.isnull("has_product"), "no_product")
        .when(F.isnull("fecha_pedido"), "no_date")
    )
    return lines.withColumn("causa", exclusion_reason).drop(
        "has_order", "has_customer", "has_product"
    )


def build_candidates_from_silver(
    silver: EntityFrames, descriptions: Sequence[str] = ()
) -> Star:
    """Build each Gold table as a lazy DataFrame, before its own data quality rules are applied."""
    customers = build_customer_dimension(silver.customers)
    products = build_product_dimension(silver.products)
    valid_dimensions = CUSTOMERS.kept(customers), PRODUCTS.kept(products)
    sales = build_sales_candidates(
        silver.lines, silver.orders, *valid_dimensions, descriptions=descriptions
    )
    return Star(customers, products, build_date_dimension(silver.orders), sales)


def build_from_silver(silver: EntityFrames, descriptions: Sequence[str] = ()) -> Star:
    """Build all four Gold tables as lazy DataFrames. Sales also include the dimension columns in `descriptions`."""
    return Star(
        *(
            spec.kept(df)
            for spec, df in zip(
                SPECS, build_candidates_from_silver(silver, descriptions)
            )
        )
    )
