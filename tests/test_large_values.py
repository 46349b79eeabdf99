"""Test column overflow: valid but oversized values are returned in full and quarantined; the rest is published."""

from hopledger import jobs, open_tables, read_published
from tests.support.datasets import collect_sorted, collect_rows

LARGE_VALUE = 900_000_000
ORDER_FIELDS = dict(partner_id=1, warehouse_id=1, beer_id=1)


def read_rejected_requests(spark, out):
    return collect_sorted(
        read_published(spark, out, "rejected_request"), "seq", "reason"
    )


def test_balance_overflow_leaves_stored_balance_unchanged(spark, dataset, out):
    movement = dict(kind="move", warehouse_id=1, beer_id=1, quantity=600_000_000)
    data = dataset(
        warehouse_stock=[dict(quantity=7)],
        request_log=[movement, movement, dict(movement, beer_id=2, quantity=5)],
    )
    assert collect_sorted(
        jobs.upsert_stock_receipts(spark, data, out), "beer_id", "quantity"
    ) == [(1, 1_200_000_007), (2, 5)]
    assert collect_sorted(
        open_tables(spark, [data, out])["warehouse_stock"], "beer_id", "quantity"
    ) == [(1, 7), (2, 5)]
    assert collect_rows(read_published(spark, out, "quarantined_warehouse_stock")) == [
        (1, 1, 1_200_000_007, "overflow")
    ]


def test_purchase_order_overflow_rejects_entire_order(spark, dataset, out):
    base_order = dict(ORDER_FIELDS, kind="buy", exchange_rate=90, price_usd=2000)
    orders = [dict(base_order, quantity=LARGE_VALUE), dict(base_order, quantity=3)]
    data = dataset(
        partner=[dict(kind="brewery")], warehouse=[{}], beer=[{}], request_log=orders
    )
    booked_df = jobs.book_purchase_orders(spark, data, out)
    assert collect_sorted(booked_df, "contract_id", "total_usd") == [
        (1, LARGE_VALUE * 2000),
        (2, 6000),
    ]
    tables = open_tables(spark, [data, out])
    assert collect_rows(tables["contract"], "contract_id") == [(2,)] and collect_rows(
        tables["warehouse_stock"], "quantity"
    ) == [(3,)]
    assert read_rejected_requests(spark, out) == [(1, "overflow")]


def test_sales_order_overflow_rejects_entire_order(spark, dataset, out):
    orders = [
        dict(ORDER_FIELDS, kind="sell", quantity=quantity)
        for quantity in (LARGE_VALUE, 3)
    ]
    data = dataset(
        partner=[{}],
        warehouse=[{}],
        beer=[dict(wholesale_price_rub=1200)],
        request_log=orders,
    )
    booked_df = jobs.book_sales_orders(spark, data, out)
    assert collect_sorted(booked_df, "call_id", "prepayment_rub") == [
        (1, LARGE_VALUE * 1200),
        (2, 3600),
    ]
    assert collect_rows(
        open_tables(spark, [data, out])["payment"], "contract_id", "amount"
    ) == [(2, 3600)]
    assert read_rejected_requests(spark, out) == [(1, "overflow")]


def test_prepayment_is_rejected_on_missing_accountant_or_overflow(spark, dataset, out):
    data = dataset(
        contract=[dict(kind="delivery")] * 2,
        contract_item=[dict(quantity=LARGE_VALUE, price=1200), dict(contract_id=2)],
        plan_item=[dict(kind="delivery", contract_id=n) for n in (1, 2)],
        request_log=[
            dict(kind="prepay", contract_id=n, employee_id=employee_id)
            for n, employee_id in [(2, None), (1, 4), (2, 4)]
        ],
    )
    prepayments_df = jobs.build_prepayments(spark, data, out)
    assert collect_sorted(prepayments_df, "contract_id", "amount_rub") == [
        (1, LARGE_VALUE * 1200),
        (2, 500),
    ]
    assert collect_sorted(
        open_tables(spark, [data, out])["contract"], "contract_id", "is_paid"
    ) == [(1, False), (2, True)]
    assert read_rejected_requests(spark, out) == [(1, "no_accountant"), (2, "overflow")]


def test_price_overflow_leaves_stored_prices_unchanged(spark, dataset, out):
    items = [dict(price=20_000_000_000), dict(beer_id=2)]
    data = dataset(
        beer=[dict(last_price_usd=1)] * 2,
        contract=[dict(exchange_rate=2)],
        contract_item=items,
    )
    refreshed_df = jobs.refresh_catalog_prices(spark, data, out)
    assert collect_sorted(refreshed_df, "beer_id", "wholesale_price_rub") == [
        (1, 52_000_000_000),
        (2, 13),
    ]
    assert collect_sorted(
        open_tables(spark, [data, out])["beer"], "beer_id", "last_price_usd"
    ) == [(1, 1), (2, 5)]
    assert collect_rows(
        read_published(spark, out, "quarantined_beer"), "beer_id", "last_price_usd"
    ) == [(1, 20_000_000_000)]


def test_overflowing_instalments_are_quarantined(spark, dataset, out):
    data = dataset(
        contract=[dict(total_amount_usd=total) for total in (40_000_000_000, 10)]
    )
    assert jobs.plan_instalments(spark, data, out).count() == 4
    assert (
        collect_rows(open_tables(spark, [data, out])["plan_item"], "amount_usd")
        == [(5,)] * 2
    )
    assert (
        collect_rows(read_published(spark, out, "quarantined_plan_item"), "amount_usd")
        == [(20_000_000_000,)] * 2
    )
