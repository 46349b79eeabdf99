"""Tests for the management reports, using a small dataset with hand-calculated expected values."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hopledger import jobs
from hopledger.sources.releases import list_releases
from tests.support.datasets import to_decimals, collect_rows, arrow_to_tuples

AS_OF_DATE = date(2026, 3, 29)


@pytest.fixture
def company(dataset):
    """Build a dataset with one purchase (beers 1 and 4, two equal instalments) and one sale (beers 1 and 3)."""
    return dataset(
        partner=[
            dict(kind="brewery", partner_name="Heron Brewery"),
            dict(partner_name="The Otter"),
        ],
        beer=[
            dict(beer_name=name)
            for name in ("Wheat", "Gueuze", "Stout", "Pils", "Bitter")
        ],
        warehouse_stock=[
            *[
                dict(beer_id=beer_id, quantity=quantity)
                for beer_id, quantity in enumerate((500, 300, 1500, 450, 650), 1)
            ],
            dict(warehouse_id=2, beer_id=1, quantity=200),
        ],
        contract=[
            dict(total_amount_usd=5250, exchange_rate=90),
            dict(kind="delivery", partner_id=2),
        ],
        contract_item=[
            dict(beer_id=1),
            dict(beer_id=4),
            dict(contract_id=2, beer_id=1),
            dict(contract_id=2, beer_id=3),
        ],
        plan_item=[
            dict(item_no=n, due_date="2026-01-15", amount_usd=2625) for n in (1, 2)
        ],
        payment=[dict(item_nos=[n], amount=2625) for n in (1, 2)],
        invoice_line=[
            dict(
                invoice_id=1,
                beer_id=1,
                invoice_date="2026-01-20",
                quantity=1000,
                price_usd=2.1,
                price_rub=189,
            ),
            dict(
                invoice_id=1,
                beer_id=4,
                invoice_date="2026-01-20",
                quantity=500,
                price_usd=2.2,
                price_rub=198,
            ),
        ],
        transfer_line=[
            dict(
                contract_id=2,
                beer_id=1,
                transfer_date="2026-02-10",
                quantity=200,
                actual_price=245.7,
            ),
            dict(
                contract_id=2,
                beer_id=3,
                transfer_date="2026-02-15",
                quantity=300,
                actual_price=327.6,
            ),
        ],
    )


def test_stock_cover(spark, company):
    assert collect_rows(jobs.stock_cover(spark, company, today=AS_OF_DATE)) == [
        ("Stout", 3, 98280, 300, 1500, "440 дн."),
        ("Wheat", 1, 49140, 200, 700, "308 дн."),
        ("Gueuze", 2, 0, 0, 300, "не определено"),
        ("Pils", 4, 0, 0, 450, "не определено"),
        ("Bitter", 5, 0, 0, 650, "не определено"),
    ]
    later_period_df = jobs.stock_cover(
        spark, company, period_start=date(2026, 2, 15), today=date(2026, 2, 16)
    )
    assert collect_rows(later_period_df, "beer_id", "forecast")[:2] == [
        (3, "10 дн."),
        (1, "не определено"),
    ]


def test_stock_cover_distinguishes_sold_out_from_under_half_a_day(spark, dataset):
    sales = [dict(beer_id=1, quantity=1000), dict(beer_id=2)]
    data = dataset(
        beer=[{}, {}], warehouse_stock=[dict(quantity=1)], transfer_line=sales
    )
    assert collect_rows(
        jobs.stock_cover(spark, data, today=AS_OF_DATE), "forecast"
    ) == [("0 дн.",), ("0",)]


def test_product_profitability(spark, company):
    assert collect_rows(
        jobs.product_profitability(spark, company).drop("beer_name")
    ) == [
        (3, 300, 0, 0, 98280, 98280, *to_decimals("327.60", None, "100")),
        (1, 200, 189, 37800, 49140, 48951, *to_decimals("245.70", "6000", "23.08")),
        (2, 0, 0, 0, 0, 0, 0, None, None),
        (4, 0, 198, 0, 0, -198, 0, None, None),
        (5, 0, 0, 0, 0, 0, 0, None, None),
    ]
    total_cost_basis_df = jobs.product_profitability(
        spark, company, cost_basis="total"
    ).filter("beer_id IN (1, 4)")
    assert collect_rows(total_cost_basis_df, "gross_profit_rub", "efficiency_pct") == [
        (11340, 30),
        (0, None),
    ]


def test_average_price_is_not_weighted_by_quantity(spark, dataset):
    data = dataset(
        beer=[{}],
        transfer_line=[
            dict(quantity=1, actual_price=100),
            dict(quantity=9, actual_price=200),
        ],
    )
    assert collect_rows(
        jobs.product_profitability(spark, data), "avg_sell_price_rub"
    ) == [(150,)]


def test_fully_paid_supplier_appears_with_zeros(spark, company):
    assert collect_rows(jobs.payables_calendar(spark, company, today=AS_OF_DATE)) == [
        ("Heron Brewery", "Нет", 0, 0, 0, 0)
    ]


def test_payables_group_by_supplier_name_and_any_payment_clears_instalment(
    spark, dataset
):
    instalments = [
        (1, 1, "2026-03-28"),
        (1, 2, "2026-03-28"),
        (2, 1, "2026-03-29"),
        (2, 2, "2026-04-01"),
        (2, 3, None),
    ]
    data = dataset(
        partner=[dict(kind="brewery")] * 2,
        contract=[dict(partner_id=n, exchange_rate=90) for n in (1, 2)],
        plan_item=[
            dict(contract_id=contract_id, item_no=n, due_date=day, amount_usd=100)
            for contract_id, n, day in instalments
        ],
        payment=[dict(item_nos=[2], amount=1)],
    )
    calendar_df = jobs.payables_calendar(spark, data, today=AS_OF_DATE, days=4)
    assert collect_rows(calendar_df) == [("Somewhere", "Да", 9000, 9000, 0, 0, 9000)]


def test_product_supply_profile(spark, company):
    receipt_date = date(2026, 1, 20)
    assert collect_rows(jobs.product_supply_profile(spark, company)) == [
        ("Bitter", 5, 650, 0, None, None, None),
        ("Gueuze", 2, 300, 0, None, None, None),
        ("Pils", 4, 450, 0, receipt_date, receipt_date, *to_decimals("2.20")),
        ("Stout", 3, 1500, 1, None, None, None),
        ("Wheat", 1, 700, 1, receipt_date, receipt_date, *to_decimals("2.10")),
    ]


def test_sorts_names_with_russian_collation(spark, dataset):
    data = dataset(beer=[dict(beer_name=name) for name in ("Ёж", "Яр", "ель")])
    assert collect_rows(
        jobs.product_supply_profile(spark, data, collation="ru"), "beer_name"
    ) == [("Ёж",), ("ель",), ("Яр",)]


def test_customer_activity(spark, company):
    assert collect_rows(jobs.customer_activity(spark, company)) == [
        (2, "The Otter", 147420, 500, "Нет")
    ]
    assert collect_rows(
        jobs.customer_activity(spark, company, gap_days=5), "had_long_gap"
    ) == [("Нет",)]
    assert collect_rows(
        jobs.customer_activity(spark, company, gap_days=4), "had_long_gap"
    ) == [("Да",)]


def test_report_pack_preserves_row_order_of_each_report(spark, tiny_data, out):
    jobs.publish_report_pack(spark, tiny_data, out)
    [release] = list_releases(spark, out)
    assert len(release.schemas) == 5
    for name in release.schemas:
        part_files = sorted(Path(out).glob(f"*/{name}.parquet/part-*"))
        assert [
            row for path in part_files for row in arrow_to_tuples(pq.read_table(path))
        ] == collect_rows(jobs.JOBS[name](spark, tiny_data))


def test_as_of_date_before_period_start_raises_without_writing(spark, company, out):
    with pytest.raises(ValueError, match="before the period start"):
        jobs.publish_report_pack(spark, company, out, today=date(2025, 12, 31))
    assert not Path(out).exists()
