"""Small test cases with expected results calculated by hand from each job's business rules."""

from datetime import date, timedelta

from hopledger import jobs
from hopledger.business import TODAY
from tests.support.datasets import to_multiset, to_decimals, collect_rows

MARCH_START = date(2026, 3, 1)


def test_payables_aging_buckets_outstanding_balances(spark, dataset):
    days_overdue = [0, 1, 30, 31, 90, 91]
    data = dataset(
        contract=[dict(partner_id=7, exchange_rate="88.505"), dict(partner_id=8)],
        plan_item=[
            *[
                dict(item_no=days, amount_usd=100, due_date=TODAY - timedelta(days))
                for days in days_overdue
            ],
            dict(contract_id=2, amount_usd=5, due_date=TODAY),
        ],
        payment=[
            dict(item_nos=[1, 30], amount=99),
            dict(item_nos=[31], amount=150),
            dict(item_nos=[90], amount=100, payment_date="2026-10-01"),
            dict(item_nos=[], amount=100),
        ],
    )
    assert to_multiset(collect_rows(jobs.payables_aging(spark, data))) == to_multiset(
        [
            (7, "not_due", 1, *to_decimals("100", "8850.50")),
            (7, "1-30", 2, *to_decimals("101", "8939.01")),
            (7, "61-90", 1, *to_decimals("100", "8850.50")),
            (7, "over_90", 1, *to_decimals("100", "8850.50")),
            (8, "not_due", 1, 5, 0),
        ]
    )


def test_delivery_is_fulfilled_when_cumulative_quantity_reaches_plan(spark, dataset):
    delivery_item = dict(kind="delivery", beer_id=1, quantity=10, due_date="2026-03-10")
    data = dataset(
        contract=[dict(kind="delivery", manager_id=3)],
        plan_item=[
            *[dict(delivery_item, item_no=item_no) for item_no in (1, 2, 3)],
            dict(delivery_item, item_no=4, due_date="2026-10-01"),
        ],
        transfer_line=[
            dict(item_no=1, quantity=10, transfer_date="2026-03-10"),
            *[
                dict(item_no=2, quantity=6, transfer_date=day)
                for day in ("2026-03-01", "2026-03-14", "2026-03-20")
            ],
            *[dict(document_id=9, item_no=3, quantity=6)] * 2,
            dict(item_no=3, quantity=10, beer_id=2),
            dict(item_no=3, quantity=10, transfer_date="2026-10-01"),
        ],
    )
    assert collect_rows(jobs.delivery_punctuality(spark, data)) == [
        (3, MARCH_START, 3, 1, 1, 1, 4)
    ]


def test_rollup_counts_distinct_venues_per_level_and_rounds_after_aggregation(
    spark, dataset
):
    half_kopeck_line = dict(quantity="0.5", actual_price="0.01")
    data = dataset(
        partner=[dict(kind="brewery", country="Chile")],
        beer=[dict(style="Bock"), {}],
        contract=[dict(kind="delivery", partner_id=5)],
        transfer_line=[
            half_kopeck_line,
            dict(half_kopeck_line, beer_id=2),
            dict(beer_id=9, contract_id=9),
        ],
    )
    assert to_multiset(collect_rows(jobs.sales_rollup(spark, data))) == to_multiset(
        [
            (3, 2026, "Chile", "Bock", 1, *to_decimals("0.5", "0.01"), 1),
            (3, 2026, "Chile", "unknown", 1, *to_decimals("0.5", "0.01"), 1),
            (3, 2026, "unknown", "unknown", 1, 1, 100, 0),
            (2, 2026, "Chile", None, 2, *to_decimals("1", "0.01"), 1),
            (2, 2026, "unknown", None, 1, 1, 100, 0),
            (1, 2026, None, None, 3, *to_decimals("2", "100.01"), 1),
            (0, None, None, None, 3, *to_decimals("2", "100.01"), 1),
        ]
    )


def test_scorecard_ignores_over_delivery_and_uses_median_lead_time(spark, dataset):
    data = dataset(
        partner=[dict(kind="brewery")] * 2,
        contract=[{}] * 3,
        contract_item=[dict(contract_id=contract_id) for contract_id in (1, 2, 3)],
        invoice_line=[
            dict(quantity=70, invoice_date="2026-03-11"),
            dict(quantity=70, invoice_date="2026-03-30", price_usd=6),
            dict(contract_id=2, quantity=10, invoice_date="2026-03-16"),
            dict(contract_id=3, beer_id=2),
        ],
    )
    expected = [
        (1, 3, 300, 110, *to_decimals("36.67"), 1, *to_decimals("12.5")),
        (2, 0, 0, 0, None, 0, None),
    ]
    assert to_multiset(
        collect_rows(jobs.supplier_scorecard(spark, data))
    ) == to_multiset(expected)


def test_payment_above_contract_rate_is_an_exchange_loss(spark, dataset):
    payments = [dict(amount=100, exchange_rate=rate) for rate in (93, 89, None)]
    data = dataset(contract=[dict(exchange_rate=90)], payment=payments)
    assert collect_rows(jobs.exchange_gain_loss(spark, data)) == [
        (1, MARCH_START, 2, 200, 18_000, 18_200, -200)
    ]


def test_customer_statement_computes_daily_running_balance(spark, dataset):
    data = dataset(
        contract=[dict(kind="delivery")],
        payment=[dict(kind="incoming", amount=250), dict(amount=999)],
        transfer_line=[{}, dict(quantity=2, transfer_date="2026-03-05")],
    )
    expected = [(1, MARCH_START, 250, 100, 150), (1, date(2026, 3, 5), 0, 200, -50)]
    assert to_multiset(
        collect_rows(jobs.customer_statement(spark, data))
    ) == to_multiset(expected)


def test_sales_reconciliation_reports_first_matching_discrepancy(spark, dataset):
    data = dataset(
        contract=[dict(kind="delivery")],
        contract_item=[
            dict(beer_id=beer_id, quantity=10, price=100) for beer_id in (2, 3, 4, 5)
        ],
        plan_item=[dict(kind="delivery", beer_id=5, quantity=10)],
        transfer_line=[
            {},
            dict(beer_id=2, quantity=11, actual_price=99),
            dict(beer_id=3, actual_price=101),
        ],
    )
    assert to_multiset(
        collect_rows(jobs.reconcile_sales_contracts(spark, data).drop("contract_id"))
    ) == to_multiset(
        [
            (1, "not_in_contract", None, 0, 1, 0, 0),
            (2, "over_shipped", 10, 0, 11, 1, -11),
            (3, "off_price", 10, 0, 1, 1, 1),
            (4, "plan_differs", 10, 0, 0, 0, 0),
        ]
    )
