import random
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from hopledger.functions import profit, typed_input
from hopledger.functions.dates import utc_date
from hopledger.functions.draws import SeededSampler
from hopledger.functions.money import (
    ceiling_ratio,
    round_money,
    round_money_half_even,
    rounded_ratio,
)
from hopledger.sources.schema import SCORE
from tests.support.datasets import to_decimals, collect_rows


def to_cents(value):
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Fraction(cents if value > 0 else -cents, 100)


def evaluate_expression(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return tuple(value for (value,) in collect_rows(df, expression))


def test_ties_round_away_from_zero_or_to_even(spark):
    ties = to_decimals("177.885", "177.875", "-0.005")
    assert evaluate_expression(
        spark, round_money("x"), ties, "decimal(9,3)"
    ) == to_decimals("177.89", "177.88", "-0.01")
    assert evaluate_expression(
        spark, round_money_half_even("x"), ties, "decimal(9,3)"
    ) == to_decimals("177.88", "177.88", "0")


def test_rounded_ratio_avoids_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        to_decimals("49999996", "10000000000"),
        to_decimals("1", "200"),
        to_decimals("-1", "200"),
        to_decimals("1", "-200"),
        to_decimals("1e28", "3"),
    ]
    pairs += [
        (
            Decimal(rng.randint(-(10**12), 10**12)) / 10**5,
            Decimal(rng.randint(1, 10**6)) / 1000,
        )
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        [*pairs, to_decimals("1", "0")], "n decimal(38,5), d decimal(38,3)"
    )
    *ratios, zero_division_result = [
        value for (value,) in collect_rows(df, rounded_ratio("n", "d"))
    ]
    assert list(map(Fraction, ratios)) == [
        to_cents(Fraction(n) / Fraction(d)) for n, d in pairs
    ]
    assert zero_division_result is None


def test_ceiling_ratio_rounds_up_smallest_remainder(spark):
    values = to_decimals("273", "273.001", "0", "-0.001", "-274")
    assert evaluate_expression(
        spark, ceiling_ratio(col("x"), 273), values, "decimal(38,3)"
    ) == (1, 2, 0, 0, -1)


@pytest.mark.parametrize("per_unit", [False, True])
def test_profit_measures_match_exact_arithmetic_across_magnitudes(spark, per_unit):
    rng = random.Random(2)

    def random_decimal(precision, scale):
        return Decimal(
            f"{rng.choice('++++-')}{rng.randint(10 ** (precision - 1), 10**precision)}e-{scale}"
        )

    cases = [
        to_decimals("3.1e13", "2.1e16", "3.7e13", "1.3e16"),
        to_decimals("1", "0.01", "2", "0.01"),
        to_decimals("3", "-8", "-6", "0.0008"),
    ]
    for digits in [*range(1, 22)] * 10:
        cases.append(
            (
                random_decimal(digits, 3),
                random_decimal(digits + 7, 5),
                random_decimal(digits, 3),
                random_decimal(digits + 7, 5),
            )
        )
    schema = "qty_sold decimal(22,3), sales decimal(37,5), received_qty decimal(22,3), received_value decimal(37,5)"
    df = profit.with_cost_fraction(spark.createDataFrame(cases, schema))
    measures = (
        profit.unit_cost(),
        profit.total_cost(),
        profit.gross_profit(per_unit),
        profit.return_on_cost(per_unit),
    )
    for case, actual in zip(
        cases, collect_rows(df, *measures, profit.profit_margin()), strict=True
    ):
        qty_sold, sales, received_qty, received_value = map(Fraction, case)
        unit_cost = received_value / received_qty
        total_cost = qty_sold * received_value / received_qty
        cost_basis = unit_cost if per_unit else total_cost
        expected = (
            unit_cost,
            total_cost,
            sales - cost_basis,
            100 * (sales - total_cost) / cost_basis,
            100 * (sales - total_cost) / sales,
        )
        assert list(map(Fraction, actual)) == list(map(to_cents, expected))


def test_parse_json_object_accepts_only_a_single_complete_object(spark):
    valid = [' {"a": "1"} ', '{"a": null}', "{}"]
    # Synthetic payloads, deliberately malformed for this test.
    malformed = [
        None,
        "",
        "null",
        "5",
        '[{"a": "1"}]',
        '{"a": "1"',
        '{"a": "1"} x',
        '{"a": "1"}]',
        "{},{}",
        "{'a': '1'}",
    ]
    parsed = evaluate_expression(
        spark, typed_input.parse_json_object("x"), valid + malformed, "string"
    )
    assert parsed == ([("a", "1")], [("a", None)], [], *[None] * len(malformed))


def test_decimals_and_dates_are_parsed_strictly(spark):
    numbers = ["9.95", "-0.04", "007", "100", "1e1", " 5", "5\n", "+5", "5.", ""]
    parsed = evaluate_expression(
        spark, typed_input.parse_decimal(col("x"), SCORE), numbers, "string"
    )
    assert parsed == to_decimals("10.0", "0.0", "7.0", *[None] * 7)
    dates = ["2024-02-29", "2026-02-29", "2026-8-1", "2026-08-01T00", "0000-01-01"]
    assert evaluate_expression(
        spark, typed_input.parse_date(col("x")), dates, "string"
    ) == (date(2024, 2, 29), *[None] * 4)


def test_utc_date_ignores_session_time_zone(small_blocks):
    dates = evaluate_expression(
        small_blocks, utc_date(timestamp_micros("x")), [-1, 0, 86_399_999_999], "long"
    )
    assert dates == (date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1))


def test_sampling_without_replacement_is_uniform(spark):
    sample_col = SeededSampler(7, "test", ["id"]).different_wholes("pick", lit(3), 5)
    counts = Counter(
        tuple(sample) for (sample,) in collect_rows(spark.range(20_000), sample_col)
    )
    assert all(
        len(set(sample)) == 3 and set(sample) <= {1, 2, 3, 4, 5} for sample in counts
    )
    assert len(counts) == 10 and all(1800 < count < 2200 for count in counts.values())
