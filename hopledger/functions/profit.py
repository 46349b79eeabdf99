"""Profit metrics based on a weighted average unit cost, with no intermediate rounding.

Each metric uses a single integer division. When the product of an amount and a quantity would overflow the 38-digit
decimal precision, long division avoids computing that product, so the metrics are exact at any turnover.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    sign,
    try_divide,
    try_mod,
    try_multiply,
    when,
)

from hopledger.functions.money import WHOLE_NUMBER_TYPE, round_money, coalesce_zero

# Fixed-point scales: amounts are in units of 1e-5 roubles, quantities in units of 1e-3, and ratios in units of 1e-5.
AMOUNT_DIGITS = 5
QUANTITY_DIGITS = 3
SHARE_DIGITS = 5

# Processes the factor `y` in six-digit chunks, accumulating the quotient and the remainders modulo `d` and `e`.
LONG_DIVISION_SQL = """
aggregate(
    regexp_extract_all(concat(repeat('0', pmod(-length({digits}), 6)), {digits}), '[0-9]{{6}}', 0),
    named_struct('quotient', {zero}, 'by_d', {zero}, 'by_e', {zero}),
    (so_far, part) -> transform(
        transform(
            array(so_far.by_d * 1000000 + abs({x}) * int(part)),
            rest -> array(rest % abs({d}), so_far.by_e * 1000000 + CAST((rest - rest % {d}) / abs({d}) AS {whole}))
        ),
        next -> named_struct(
            'quotient', so_far.quotient * 1000000 + CAST((next[1] - next[1] % {e}) / abs({e}) AS {whole}),
            'by_d', next[0],
            'by_e', CAST(next[1] % {e} AS {whole})
        )
    )[0],
    done -> (done.quotient + IF(done.by_d > 0 OR done.by_e > 0, 0.5, 0))
        * int(sign({x}) * sign({y}) * sign({d}) * sign({e}))
)
"""


def _scaled_ratio(x: str, y: str, d: str, e: str = "1", zeros: int = 0) -> Column:
    """Compute `x * y * 10^zeros / (d * e)` for integer SQL operands, replacing any fractional part with 0.5.

    No integer lies between the result and the exact value, so both round identically at any coarser scale.
    """
    dividend = try_multiply(try_multiply(x, y), lit(10**zeros))
    divisor = try_multiply(d, expr(e))
    remainder = try_mod(dividend, divisor)
    fraction = (sign(remainder) * sign(divisor)).cast("int") * lit(Decimal("0.5"))
    return coalesce(
        try_divide(dividend - remainder, divisor).cast(WHOLE_NUMBER_TYPE) + fraction,
        _long_ratio(x, y, d, e, zeros),
    )


def _long_ratio(x: str, y: str, d: str, e: str, zeros: int) -> Column:
    """Compute `_scaled_ratio` by long division, avoiding both products. This is several times more expensive."""
    int_type = WHOLE_NUMBER_TYPE.simpleString()
    digits = f"concat(string(abs({y})), '{'0' * zeros}')"
    return expr(
        LONG_DIVISION_SQL.format(
            x=x,
            y=y,
            d=d,
            e=e,
            digits=digits,
            whole=int_type,
            zero=f"CAST(0 AS {int_type})",
        )
    )


def with_cost_fraction(df: DataFrame) -> DataFrame:
    """Add the fixed-point columns the metrics need from `qty_sold`, `sales`, `received_qty` and `received_value`.

    The unit cost is stored as the integer fraction `cost_value / cost_steps`, which is 0 when there are no receipts.
    """

    def to_fixed_point(col_name: str, scale: int) -> Column:
        return (coalesce_zero(col_name) * 10**scale).cast(WHOLE_NUMBER_TYPE)

    has_receipts = coalesce_zero("received_qty") != 0
    return df.withColumns(
        {
            "qty_sold": coalesce_zero("qty_sold"),
            "sales": coalesce_zero("sales"),
            "sold_value": to_fixed_point("sales", AMOUNT_DIGITS),
            "sold_steps": to_fixed_point("qty_sold", QUANTITY_DIGITS),
            "cost_value": when(
                has_receipts, to_fixed_point("received_value", AMOUNT_DIGITS)
            ).otherwise(0),
            "cost_steps": when(
                has_receipts, to_fixed_point("received_qty", QUANTITY_DIGITS)
            ).otherwise(1),
        }
    )


def _scaled_cost(per_unit: bool) -> Column:
    if not per_unit:
        return _scaled_ratio("cost_value", "sold_steps", "cost_steps")
    # The multiplier for one unit is small, so direct division gives the same result as `_scaled_ratio`.
    dividend = col("cost_value") * 10**QUANTITY_DIGITS
    divisor = col("cost_steps")
    fraction = (sign(dividend % divisor) * sign(divisor)).cast("int") * lit(
        Decimal("0.5")
    )
    return ((dividend - dividend % divisor) / divisor).cast(
        WHOLE_NUMBER_TYPE
    ) + fraction


def _to_roubles(amount: Column) -> Column:
    return round_money(amount * lit(Decimal(1).scaleb(-AMOUNT_DIGITS)))


def _to_percent(ratio: Column) -> Column:
    return round_money(ratio * lit(Decimal(1).scaleb(2 - SHARE_DIGITS)))


def unit_cost() -> Column:
    """Return the weighted average cost per unit."""
    return _to_roubles(_scaled_cost(per_unit=True))


def total_cost() -> Column:
    """Return the cost of goods sold."""
    return _to_roubles(_scaled_cost(per_unit=False))


def gross_profit(per_unit: bool = False) -> Column:
    """Return sales minus the cost of goods sold, or minus the cost of a single unit if `per_unit` is set."""
    return _to_roubles(col("sold_value") - _scaled_cost(per_unit))


def return_on_cost(per_unit: bool = False) -> Column:
    """Return profit as a percentage of total cost, or of unit cost if `per_unit` is set; null if total cost is 0."""
    if per_unit:
        zeros = SHARE_DIGITS - QUANTITY_DIGITS
        ratio = (
            _scaled_ratio("sold_value", "cost_steps", "cost_value", zeros=zeros)
            - col("sold_steps") * 10**zeros
        )
    else:
        ratio = (
            _scaled_ratio(
                "sold_value", "cost_steps", "cost_value", "sold_steps", SHARE_DIGITS
            )
            - 10**SHARE_DIGITS
        )
    return when(expr("cost_value != 0 AND sold_steps != 0"), _to_percent(ratio))


def profit_margin() -> Column:
    """Return profit as a percentage of sales; null if sales are 0."""
    ratio = 10**SHARE_DIGITS - _scaled_ratio(
        "cost_value", "sold_steps", "cost_steps", "sold_value", SHARE_DIGITS
    )
    return when(col("sold_value") != 0, _to_percent(ratio))
