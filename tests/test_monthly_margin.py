"""Tests for the monthly margin job: edge-case rows, shuffle volume, skew and decimal division."""

from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from hopledger import jobs, open_tables
from hopledger.functions import profit
from hopledger.plans.sales import products
from tests.support.datasets import to_multiset, to_decimals, collect_rows

MARCH_START = date(2026, 3, 1)


@pytest.fixture
def fixed_plans(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_removes_only_exact_duplicates_and_keeps_null_keys(spark, dataset):
    shipments = [
        dict(quantity=2),
        dict(quantity=3),
        dict(quantity=None),
        dict(beer_id=None),
        dict(transfer_date=None),
    ]
    receipts = [dict(price_rub=40), dict(price_rub=60), dict(beer_id=None)]
    data = dataset(
        transfer_line=[dict(line, document_id=1) for line in shipments * 2]
        + [dict(document_id=None)] * 2,
        invoice_line=[dict(line, invoice_id=1) for line in receipts + receipts[:1]],
    )
    assert to_multiset(collect_rows(jobs.monthly_product_margin(spark, data))) == {
        (1, MARCH_START, *to_decimals("6", "600", "300", "300", "100", "50")): 1,
        (1, None, *to_decimals("1", "100", "50", "50", "100", "50")): 1,
        (None, MARCH_START, *to_decimals("1", "100", "0", "100", None, "100")): 1,
    }
    assert jobs.monthly_product_margin(spark, dataset()).isEmpty()


def test_shuffles_lines_once_then_only_aggregates(fixed_plans, dataset):
    num_beers = 500
    lines = [dict(beer_id=i % num_beers) for i in range(8 * num_beers)]
    margins_df = jobs.monthly_product_margin(
        fixed_plans, dataset(transfer_line=lines, invoice_line=lines)
    )
    assert len(margins_df.collect()) == num_beers
    assert (
        count_shuffled_rows(margins_df._jdf.queryExecution().executedPlan())
        < 2 * len(lines) + 4 * num_beers
    )


def test_skewed_beer_and_date_is_split_across_partitions(fixed_plans, dataset):
    tables = products._range_partition_by_beer(
        open_tables(fixed_plans, dataset(transfer_line=[{}] * 4000))
    )
    partition_sizes = [
        size
        for _, size in collect_rows(
            tables.shipments().groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 500


def test_small_amounts_skip_long_division(spark, dataset, monkeypatch):
    original_long_ratio = profit._long_ratio

    def fail_on_column_x(x, *args):
        return (
            raise_error("long division") if x == "x" else original_long_ratio(x, *args)
        )

    monkeypatch.setattr(profit, "_long_ratio", fail_on_column_x)
    operands_df = spark.range(1).select(
        lit(-7).cast(profit.WHOLE_NUMBER_TYPE).alias("x"),
        lit(3).cast(profit.WHOLE_NUMBER_TYPE).alias("d"),
    )
    assert collect_rows(operands_df, profit._scaled_ratio("x", "d", "d", "d", 1)) == [
        to_decimals("-23.5")
    ]


@pytest.mark.parametrize("zeros", [0, 5])
def test_scaled_ratio_matches_long_division_near_decimal_precision_limit(spark, zeros):
    values = [1, -7, 10**14 + 3, -(10**16) - 1, 10**19 - 1, 10**19 + 1]
    cases = [
        dict(zip("xyde", to_decimals(x, y, d, e)))
        for x, y, d, e in product([0, *values], [0, *values], values, values)
        if abs(x * y) * 10**zeros < abs(d * e) * 10**36
    ]
    operands_df = spark.createDataFrame(
        pa.Table.from_pylist(cases, pa.schema(dict.fromkeys("xyde", pa.decimal128(38))))
    )
    results = collect_rows(
        operands_df,
        profit._scaled_ratio(*"xyde", zeros),
        profit._long_ratio(*"xyde", zeros),
    )
    assert len(results) == len(cases) and all(
        actual is not None and actual == expected for actual, expected in results
    )
