"""Silver layer: cast and clean Bronze rows, keep the earliest record per key, and apply the drop rules.

Deduplication runs before validation, so a key whose first record is invalid is dropped entirely, and
later versions of a record are ignored. `tillhouse.streaming.validate_first` and
`tillhouse.streaming.upserts` implement the alternative policies.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse import model
from tillhouse.functions.cleaning import (
    fraction,
    identifier,
    iso_date,
    lower_cased,
    money,
    title_cased,
    trimmed,
    units,
)
from tillhouse.model import (
    ARRIVED_AT,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    SOURCE_FILE,
    Entity,
)
from tillhouse.operators.dedupe import first_per_key, last_per_key
from tillhouse.operators.expectations import Rule, Severity, TableSpec

# SQL predicates that validate email format, customer segment and order status.
VALID_EMAIL = r"email RLIKE r'\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}\z'"
ALLOWED_SEGMENT = "segmento IN ('Retail', 'Premium')"
ALLOWED_STATE = "estado_pedido IN ('completado', 'en_proceso', 'cancelado')"


class EntityFrames(NamedTuple):
    """One DataFrame per entity, all from the same layer."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame


@dataclass(frozen=True, kw_only=True, eq=False)
class SilverSpec(TableSpec):
    """Specification of a Silver table: its entity, per-field cleaners and data quality rules."""

    entity: Entity
    cleaners: Mapping[str, Callable[[str], str]]

    @property
    def arrival_order(self) -> list[str]:
        """Sort columns for deduplication: arrival time and file, then cleaned values to break ties within a file."""
        return [
            ARRIVED_AT,
            SOURCE_FILE,
            *(name for name in self.cleaners if name != self.key),
            INGESTED_AT,
        ]

    def untypable(self, field: str) -> str:
        """Return a SQL predicate matching Bronze rows whose non-null `field` becomes null when cleaned."""
        return f"{field} IS NOT NULL AND {self.cleaners[field](field)} IS NULL"

    def clean(self, bronze: DataFrame, *, strict: bool = False) -> DataFrame:
        """Cast and clean every Bronze row. With `strict`, a value that cannot be converted fails the job."""
        exprs = {field: cleaner(field) for field, cleaner in self.cleaners.items()}
        if strict:
            for field, expr in exprs.items():
                message = f"format_string('{self.name}.{field} cannot hold %s, from %s', {field}, {SOURCE_FILE})"
                exprs[field] = (
                    f"if({self.untypable(field)}, raise_error({message}), {expr})"
                )
        return bronze.selectExpr(
            *(f"{expr} AS {field}" for field, expr in exprs.items()), *LINEAGE_COLUMNS
        )

    def first_arrivals(self, bronze: DataFrame) -> DataFrame:
        """Return the earliest cleaned record per key, before validation."""
        return first_per_key(self.clean(bronze), [self.key], self.arrival_order)

    def rows(self, bronze: DataFrame) -> DataFrame:
        """Build the table from Bronze rows with a non-null key, matching any chronological incremental load."""
        return self.kept(self.first_arrivals(bronze.filter(f"{self.key} IS NOT NULL")))

    def valid_deliveries(self, bronze: DataFrame) -> DataFrame:
        """Return all cleaned records that pass the drop rules, without deduplication."""
        return self.kept(self.clean(bronze))

    def last_arrivals(self, records: DataFrame) -> DataFrame:
        """Return the latest record per key from already cleaned records."""
        return last_per_key(records, [self.key], self.arrival_order)


def _build_silver_spec(
    entity: Entity, comment: str, cleaners: Mapping, rules: Sequence[Rule]
) -> SilverSpec:
    key_not_null = Rule(
        f"{entity.key}_no_nulo", f"{entity.key} IS NOT NULL", Severity.FAIL
    )
    return SilverSpec(
        name=f"silver_{entity.name}",
        table=entity.name,
        key=entity.key,
        comment=comment,
        properties={"quality": "silver"},
        rules=(key_not_null, *rules),
        entity=entity,
        cleaners={entity.key: identifier, **cleaners},
    )


CUSTOMERS = _build_silver_spec(
    model.CUSTOMERS,
    "Each customer as first delivered, cleaned and validated.",
    {
        "nombre": title_cased,
        "apellido": title_cased,
        "email": lower_cased,
        "ciudad": title_cased,
        "pais": title_cased,
        "fecha_registro": iso_date,
        "segmento": trimmed,
    },
    [
        Rule("segmento_permitido", ALLOWED_SEGMENT, Severity.DROP),
        Rule("email_formato_valido", VALID_EMAIL, Severity.WARN),
    ],
)

PRODUCTS = _build_silver_spec(
    model.PRODUCTS,
    "Each product as first delivered, cleaned and validated.",
    {
        "nombre_producto": trimmed,
        "categoria": title_cased,
        "subcategoria": title_cased,
        "precio_unitario": money,
        "proveedor": trimmed,
        "stock_actual": units,
    },
    [
        Rule("precio_unitario_positivo", "precio_unitario > 0", Severity.DROP),
        Rule("stock_no_negativo", "stock_actual >= 0", Severity.WARN),
    ],
)

ORDERS = _build_silver_spec(
    model.ORDERS,
    "Each order header as first delivered, cleaned and validated.",
    {
        "customer_id": identifier,
        "fecha_pedido": iso_date,
        "canal_venta": lower_cased,
        "estado_pedido": lower_cased,
        "total_pedido": money,
    },
    [
        Rule("estado_pedido_permitido", ALLOWED_STATE, Severity.DROP),
        Rule("total_pedido_no_negativo", "total_pedido >= 0", Severity.WARN),
    ],
)

LINES = _build_silver_spec(
    model.LINES,
    "Each order line as first delivered, typed and validated.",
    {
        "order_id": identifier,
        "product_id": identifier,
        "cantidad": units,
        "precio_unitario": money,
        "descuento": fraction,
    },
    [
        Rule("cantidad_positiva", "cantidad > 0", Severity.DROP),
        Rule("order_id_no_nulo", "order_id IS NOT NULL", Severity.DROP),
        Rule("product_id_no_nulo", "product_id IS NOT NULL", Severity.DROP),
        Rule("descuento_en_rango", "descuento BETWEEN 0 AND 1", Severity.WARN),
    ],
)

SPECS = (CUSTOMERS, PRODUCTS, ORDERS, LINES)


def build_from_bronze(bronze: EntityFrames) -> EntityFrames:
    """Build all four Silver tables as lazy DataFrames."""
    return EntityFrames(*(spec.rows(df) for spec, df in zip(SPECS, bronze)))
