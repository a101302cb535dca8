"""Bronze schemas for the four entities delivered by the source sales systems."""

from collections.abc import Mapping
from dataclasses import dataclass

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
ARRIVED_AT = "_source_modification_time"

LINEAGE_COLUMNS = {
    INGESTED_AT: "timestamp",
    SOURCE_FILE: "string",
    ARRIVED_AT: "timestamp",
}


def quoted(name: str) -> str:
    """Quote and escape a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """A source entity: its landing subdirectory, file format and fields. The first field is the primary key."""

    name: str
    file_format: str
    fields: Mapping[str, str]

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def raw_schema(self) -> str:
        return to_ddl({**self.fields, **LINEAGE_COLUMNS})


CUSTOMERS = Entity(
    "clientes",
    "csv",
    {
        "customer_id": "bigint",
        "nombre": "string",
        "apellido": "string",
        "email": "string",
        "ciudad": "string",
        "pais": "string",
        "fecha_registro": "string",
        "segmento": "string",
    },
)

PRODUCTS = Entity(
    "productos",
    "csv",
    {
        "product_id": "bigint",
        "nombre_producto": "string",
        "categoria": "string",
        "subcategoria": "string",
        "precio_unitario": "double",
        "proveedor": "string",
        "stock_actual": "bigint",
    },
)

ORDERS = Entity(
    "pedidos",
    "json",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "fecha_pedido": "string",
        "canal_venta": "string",
        "estado_pedido": "string",
        "total_pedido": "double",
    },
)

LINES = Entity(
    "detalle_pedidos",
    "json",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "cantidad": "bigint",
        "precio_unitario": "double",
        "descuento": "double",
    },
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, LINES)
