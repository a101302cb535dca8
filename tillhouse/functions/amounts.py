"""Monetary arithmetic on column names or SQL expressions. Amounts and sums are exact; only ratios are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def line_amount() -> Column:
    """Return the order line amount after discount, rounded once to cents, or null on overflow."""
    return F.expr(
        "try_cast(cantidad * precio_unitario * (1 - descuento) AS decimal(18,2))"
    )


def total(amount: str) -> Column:
    """Sum the non-null amounts as exact decimals, returning 0 if there are none."""
    return F.expr(f"coalesce(sum(cast({amount} AS {TOTAL_TYPE})), 0)")


def tally(count: str) -> Column:
    """Sum integer counts, returning 0 if there are none."""
    return F.expr(f"coalesce(sum({count}), 0)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    operands = (
        F.expr(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(*(operand.cast("double") for operand in operands))
