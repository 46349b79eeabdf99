"""Derive selling prices from USD prices. Every step rounds to 2 decimal places using HALF_EVEN."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, lit, when

from hopledger.business import (
    FALLBACK_PRICE_RUB,
    INSTALMENT_DAYS,
    RETAIL_MARKUP,
    WHOLESALE_MARKUP,
)
from hopledger.functions.money import as_column, coalesce_zero
from hopledger.sources.schema import AMOUNT


def decimal_lit(value: Decimal | float | str) -> Column:
    """Create a decimal literal. A float literal would promote the whole expression to floating point."""
    return lit(Decimal(str(value)))


def convert_usd_to_rub(price_usd: Column | str, exchange_rate: Column | str) -> Column:
    """Convert a USD amount to RUB at the given exchange rate."""
    return bround(as_column(price_usd) * as_column(exchange_rate), 2)


def wholesale_price(cost_rub: Column, markup: Decimal = WHOLESALE_MARKUP) -> Column:
    """Apply the wholesale markup to get the price charged to venues."""
    return bround(cost_rub * decimal_lit(markup), 2)


def retail_price(wholesale_rub: Column, markup: Decimal = RETAIL_MARKUP) -> Column:
    """Apply the retail markup to get the recommended retail price for venues."""
    return bround(wholesale_rub * decimal_lit(markup), 2)


def is_price_missing() -> Column:
    """Check whether a catalogue row's wholesale price is null or zero."""
    return coalesce_zero("wholesale_price_rub") == 0


def selling_price() -> Column:
    """Return a catalogue row's wholesale price, or the fallback price if it is null or zero."""
    return (
        when(is_price_missing(), lit(FALLBACK_PRICE_RUB))
        .otherwise(col("wholesale_price_rub"))
        .cast(AMOUNT)
    )


def instalment_amount(
    total_usd: Column | str, num_instalments: int = len(INSTALMENT_DAYS)
) -> Column:
    """Return one equal instalment of a contract total. Rounding may leave the instalments' sum off by a cent."""
    return bround(as_column(total_usd) / num_instalments, 2)
