"""Synthetic shop data, small enough to verify by hand. Each row starts with its arrival time in hours since 2024-01-01.

The fact table has six order lines totaling 80. Customers 1 and 2 tie at 40, as do products 10 and 11; order 103 totals 0.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tests.made_up import create_bronze_df
from tillhouse.model import ENTITIES
from tillhouse.plans.silver import EntityFrames

CUSTOMERS = [
    (0, 1, "ana", "ruiz", "ana@example.com", "lima", "perú", "2023-12-01", "Retail"),
    (1, 1, "ANA ", "ruiz", "ana@example.com", "lima", "perú", "2023-12-01", "Retail"),
    (
        960,
        1,
        "ana",
        "ruiz",
        "ana@example.com",
        "santiago",
        "chile",
        "2023-12-01",
        "Premium",
    ),
    (0, 2, "luis", None, "no address", "", "perú", "2023-02-30", "Premium"),
    (0, 3, None, None, "c@example.com", None, None, None, "Retail"),
    (0, 4, "eva", "paz", "eva@example.com", "lima", "peru", None, "Retail"),
    (0, 5, "ivo", "sol", "ivo@example.com", "lima", "perú", None, "premium\t"),
]
PRODUCTS = [
    (0, 10, "Silla", "hogar", "oficina", 10.0, "Sur", 6),
    (744, 10, "Silla", "hogar", "oficina", 20.0, "Sur", 1),
    (0, 11, "Mesa", "hogar", "cocina", 20.0, "Sur", 0),
    (0, 12, "Regalo", None, "", 5.0, None, 4),
    (0, 13, "Lápiz", "", "", 1.0, "Norte", -2),
    (0, 14, "Roto", "hogar", "cocina", 0.0, "Sur", 1),
]
ORDERS = [
    (100, 100, 1, "2024-01-05", "portal", "en_proceso", 28.0),
    (110, 100, 1, "2024-01-05", "portal", "completado", 28.0),
    (101, 101, 2, "2024-01-05", "", "completado", 25.0),
    (1500, 102, 1, "2024-03-03", "portal", "cancelado", None),
    (1501, 103, 3, "2024-03-03", None, "completado", 0.0),
    (102, 104, 5, "2024-01-06", "portal", "completado", 10.0),
    (103, 105, 4, "06/01/2024", "portal", "completado", 7.0),
]
ORDER_LINES = [
    (104, 1, 100, 10, 2, 10.0, 0.1),
    (105, 2, 100, 11, 1, 20.0, 0.5),
    (104, 3, 101, 10, 1, 10.0, 0.0),
    (104, 4, 101, 11, 1, 30.0, 0.0),
    (1500, 5, 102, 10, 1, 12.0, 0.0),
    (1500, 6, 103, 12, 2, 5.0, 1.0),
    (104, 7, 104, 10, 1, 10.0, 0.0),
    (104, 8, 999, 10, 1, 10.0, 0.0),
    (104, 9, 101, 14, 1, 3.0, 0.0),
    (1500, 10, 103, 10, 1, 10.0, None),
    (104, 11, 100, 10, 0, 10.0, 0.0),
]


def bronze(
    spark: SparkSession,
    extra_orders: Sequence[tuple] = (),
    extra_lines: Sequence[tuple] = (),
) -> EntityFrames:
    """Create the shop's Bronze DataFrames, appending any extra orders and order lines."""
    entity_rows = (
        CUSTOMERS,
        PRODUCTS,
        [*ORDERS, *extra_orders],
        [*ORDER_LINES, *extra_lines],
    )
    return EntityFrames(
        *(
            create_bronze_df(spark, entity, *rows).coalesce(1)
            for entity, rows in zip(ENTITIES, entity_rows)
        )
    )
