from collections import defaultdict

import pytest

from hopledger import jobs
from tests.support.clerk import ReferenceModel, RequestRejected
from tests.support.datasets import (
    to_multiset,
    to_decimals,
    collect_sorted,
    read_table,
    collect_rows,
)

SESSION_AND_DATA_FIXTURES = [("spark", "small_data"), ("small_blocks", "odd_data")]


@pytest.mark.parametrize("session, data", SESSION_AND_DATA_FIXTURES)
def test_moving_average_cost_matches_sequential_reference(request, session, data):
    folder = request.getfixturevalue(data)
    histories = defaultdict(list)
    for line in read_table(folder, "invoice_line"):
        if line["quantity"] > 0 and line["price_rub"] >= 0:
            histories[line["beer_id"]].append(
                (line["invoice_date"], 0, line["invoice_id"], line)
            )
    for line in read_table(folder, "transfer_line"):
        if line["quantity"] > 0:
            histories[line["beer_id"]].append(
                (line["transfer_date"], 1, line["document_id"], line)
            )

    result = {
        beer_id: metrics
        for beer_id, *metrics in collect_rows(
            jobs.moving_average_cost(request.getfixturevalue(session), folder)
        )
    }
    assert result.keys() == histories.keys()
    for beer_id, history in histories.items():
        balance = unit_cost = cost_of_sales = shortfall = 0
        for _, is_shipment, _, line in sorted(history):
            if is_shipment:
                issued_qty = min(line["quantity"], balance)
                balance -= issued_qty
                cost_of_sales += issued_qty * unit_cost
                shortfall += line["quantity"] - issued_qty
            else:
                stock_value = balance * unit_cost + line["quantity"] * line["price_rub"]
                balance += line["quantity"]
                unit_cost = stock_value / balance
        expected_costs = [
            pytest.approx(float(cost), rel=1e-11) for cost in (unit_cost, cost_of_sales)
        ]
        assert result[beer_id] == [balance, *expected_costs, shortfall]


@pytest.mark.parametrize("session, data", SESSION_AND_DATA_FIXTURES)
def test_placements_consume_capacity_sequentially(request, session, data):
    folder = request.getfixturevalue(data)
    reference, expected = ReferenceModel(folder), []
    for (kind, seq), (purchase, *_) in reference.calls.items():
        if kind == "place":
            try:
                warehouse = reference.nearest_with_room(purchase)
                warehouse["capacity"] -= purchase["quantity"]
                expected.append(
                    (
                        seq,
                        "placed",
                        warehouse["warehouse_id"],
                        reference.rooms()[warehouse["warehouse_id"]],
                    )
                )
            except RequestRejected as exc:
                expected.append((seq, str(exc), None, None))
    assert to_multiset(
        collect_rows(
            jobs.place_purchases_with_capacity(request.getfixturevalue(session), folder)
        )
    ) == to_multiset(expected)


def test_stock_ledger_clamps_issues_at_zero_without_carrying_shortfall(spark, dataset):
    movements = [(1, -15), (1, 5), (2, -1), (2, 3), (3, 2), (3, -1)]
    data = dataset(
        warehouse_stock=[dict(beer_id=1, quantity=10), dict(beer_id=3, quantity=-5)],
        request_log=[
            dict(kind="move", warehouse_id=1, beer_id=beer_id, quantity=delta)
            for beer_id, delta in movements
        ],
    )
    ledger = collect_sorted(jobs.stock_ledger(spark, data), "seq", "balance_after")
    assert [balance for _, balance in ledger] == [0, 5, None, 3, -3, 0]


def test_fifo_consumes_oldest_receipts_first(spark, dataset):
    data = dataset(
        invoice_line=[
            dict(quantity=10, price_rub=1),
            dict(quantity=0.5, price_rub=10),
            dict(quantity=4, price_rub=100),
        ],
        transfer_line=[dict(quantity=quantity) for quantity in (10, 2, 5, 1)],
    )
    assert collect_rows(
        jobs.fifo_cost_of_sales(spark, data)
        .orderBy("document_id")
        .drop("document_id", "beer_id")
    ) == [
        (10, 0, 1, 10),
        (2, 0, 2, 155),
        (*to_decimals("2.5", "2.5"), 1, 250),
        (0, 1, 0, 0),
    ]


def test_warehouse_with_incomplete_coordinates_is_not_assigned(spark, dataset):
    request = dict(kind="place", purchase_type="order", partner_id=1, quantity=1)
    data = dataset(
        warehouse=[dict(latitude=55)],
        partner=[dict(latitude=55, longitude=37)],
        request_log=[request],
    )
    assert collect_rows(jobs.place_purchases_with_capacity(spark, data)) == [
        (1, "no_room", None, None)
    ]
    assert collect_rows(jobs.nearest_warehouse(spark, data)) == [(1, None, None, None)]
