"""Exact decimal arithmetic for money and quantities.

Reports use HALF_UP rounding (ties away from zero); the price list and booked documents use HALF_EVEN.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(38, 2)
QUANTITY_TYPE = DecimalType(38, 3)
WHOLE_NUMBER_TYPE = DecimalType(38, 0)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return coalesce_zero(F.sum(when(condition, as_column(value))))


def round_money(value: Column | str) -> Column:
    """Round an amount to 2 decimal places using HALF_UP."""
    return F.round(value, 2).cast(MONEY_TYPE)


def round_money_half_even(value: Column | str) -> Column:
    """Round an amount to 2 decimal places using HALF_EVEN (banker's rounding)."""
    return bround(value, 2).cast(MONEY_TYPE)


def cast_quantity(value: Column | str) -> Column:
    """Cast to `QUANTITY_TYPE`, which has enough precision for any total."""
    return as_column(value).cast(QUANTITY_TYPE)


def overflows_type(value: Column | str, column_type: DecimalType) -> Column:
    """Check whether a value has more integer digits than `column_type` allows; false for null."""
    return coalesce(
        F.abs(value) >= 10 ** (column_type.precision - column_type.scale), lit(False)
    )


def to_thousandths(quantity: Column | str) -> Column:
    """Convert a quantity to thousandths of a unit for exact integer arithmetic."""
    return (as_column(quantity) * 1000).cast("long")


def from_thousandths(thousandths: Column | str) -> Column:
    """Convert thousandths back to a decimal quantity. Inverse of `to_thousandths`."""
    return cast_quantity(as_column(thousandths) * lit(Decimal("0.001")))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide two decimals and round the exact quotient once using HALF_UP; null for a zero denominator.

    Spark's decimal division already rounds, to as few as six places, and double rounding can give the wrong
    result near a tie. Subtracting the remainder first makes the division exact.
    """
    scale_factor = 10 ** (places + 1)
    scaled = as_column(numerator) * scale_factor
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return F.round(truncated / scale_factor, places).cast(DecimalType(38, places))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two decimals as a percentage rounded to 2 places; null for a zero denominator."""
    return rounded_ratio(as_column(numerator) * 100, denominator)


def ceiling_ratio(numerator: Column, denominator: int) -> Column:
    """Perform exact ceiling division of a decimal by a positive integer."""
    return ((numerator + pmod(-numerator, lit(denominator))) / denominator).cast("long")


def shipment_line_amount() -> Column:
    """Return the unrounded sales amount of a shipment line."""
    return col("quantity") * col("actual_price")
