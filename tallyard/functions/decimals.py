"""Exact decimal arithmetic for quantities and monetary amounts.

Amounts have four decimal places and are rounded once using HALF_UP (ties away from zero), the
rounding mode Spark applies when casting between decimal types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, try_divide

QUANTITY = "decimal(12,4)"
UNIT_COST = "decimal(14,4)"
AMOUNT = "decimal(20,4)"
UNROUNDED = "decimal(24,8)"
RATE = "decimal(16,10)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_amount(value: Column | str) -> Column:
    """Sum a column and cast to AMOUNT, returning null if there are no non-null values."""
    return F.sum(value).cast(AMOUNT)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column and cast to AMOUNT, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value)).cast(AMOUNT)


def sign_of(value: Column | str) -> Column:
    """Return the sign as an integer: -1, 0 or 1."""
    return signum(value).cast("int")


def extended_cost(units: Column | str, unit_cost: Column | str) -> Column:
    """Multiply units by unit cost and cast to AMOUNT.

    Spark reduces the product of two 20-digit decimals to scale 6, which would cause double
    rounding. Casting the operands to precision 18 and 19 preserves the full scale of 8.
    """
    product = _to_column(units).cast("decimal(18,4)") * _to_column(unit_cost).cast(
        "decimal(19,4)"
    )
    return product.cast(AMOUNT)


def convert_currency(amount: Column | str, rate: Column | str) -> Column:
    """Convert an amount to another currency at the given exchange rate."""
    return (_to_column(amount) * _to_column(rate)).cast(AMOUNT)


def per_unit(amount: Column | str, units: Column | str) -> Column:
    """Return the amount per unit, or null if `units` is zero."""
    return try_divide(amount, units).cast(AMOUNT)
