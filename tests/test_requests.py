"""Tests for the validation rules and published output of the request-processing jobs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from hopledger import jobs, open_tables
from hopledger.plans.outputs import REJECTED_REQUESTS_TABLE, RequestRejected
from hopledger.sources.releases import read_published
from hopledger.sources.schema import RECORD_TABLES
from tests.support.clerk import ReferenceModel
from tests.support.datasets import (
    to_multiset,
    to_decimals,
    collect_sorted,
    collect_rows,
)
from tests.support.stops import stop_at_release

REQUEST_KINDS_BY_JOB = {
    "receive_goods": ["receipt"],
    "admit_receipt_lines": ["line"],
    "settle_payments": ["payment"],
    "schedule_deliveries": ["schedule"],
    "build_prepayments": ["prepay"],
    "build_shipments": ["ship"],
    "book_purchase_orders": ["buy"],
    "book_sales_orders": ["sell"],
    "cancel_contracts": ["cancel"],
    "import_catalog_rows": ["new_beer"],
    "import_purchase_headers": ["new_contract"],
    "apply_staff_changes": ["hire", "dismiss"],
}


@pytest.fixture(scope="module")
def published(request, spark, odd_data, tmp_path_factory):
    """Run each selected job twice, then on its own output; yield futures of (output directory, rejected requests)."""

    def run_job(name, output_dir):
        for _ in range(2):
            jobs.JOBS[name](spark, odd_data, output_dir)
        rejected_df = open_tables(spark, [odd_data, output_dir]).accumulated(
            REJECTED_REQUESTS_TABLE
        )
        jobs.JOBS[name](spark, [odd_data, output_dir], output_dir)
        return output_dir, rejected_df

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "published" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", REQUEST_KINDS_BY_JOB)
def test_job_is_idempotent_and_matches_reference_model(
    spark, odd_data, published, name
):
    model = ReferenceModel(odd_data)
    outcomes = model.work(REQUEST_KINDS_BY_JOB[name]).values()
    assert "applied" in outcomes
    output_dir, rejected_df = published[name].result()
    tables = open_tables(spark, [odd_data, output_dir])
    for table in RECORD_TABLES:
        assert to_multiset(collect_rows(tables.unique_rows(table))) == to_multiset(
            row.values() for row in model.find(table)
        ), table
    if name != "cancel_contracts":
        deduplicated_df = rejected_df.dropDuplicates(
            ["call_id" if "call_id" in rejected_df.columns else "seq"]
        )
        assert to_multiset(collect_rows(deduplicated_df, "reason")) == to_multiset(
            (outcome,) for outcome in outcomes if outcome != "applied"
        )


@pytest.mark.parametrize(
    "session, data", [("spark", "small_data"), ("small_blocks", "odd_data")]
)
def test_receipt_validation_and_pricing_match_reference_model(request, session, data):
    data_dir = request.getfixturevalue(data)
    model = ReferenceModel(data_dir)
    outcomes = model.work(["receipt"])
    call_id_by_seq = {
        call[0]["seq"]: call[0]["call_id"] for call in model.calls.values()
    }
    expected = [
        (
            (call_id_by_seq[seq], None, *model.invoices[seq])
            if outcome == "applied"
            else (call_id_by_seq[seq], outcome, None, None, None)
        )
        for seq, outcome in outcomes.items()
    ]
    assert to_multiset(
        collect_rows(jobs.receive_goods(request.getfixturevalue(session), data_dir))
    ) == to_multiset(expected)


def test_receipt_is_accepted_or_rejected_atomically(spark, dataset, out):
    calls = [
        [(1, 50, 5)],
        [(1, 10, 4)],
        [(1, 60, 5)],
        [(2, 100, 5), (1, 51, 5)],
        [(2, 60, 5), (2, 60, 5)],
        [(2, 100, 5)],
    ]
    header = dict(kind="receipt", contract_id=1, warehouse_id=1)
    data = dataset(
        warehouse=[{}],
        contract=[dict(exchange_rate=95)],
        contract_item=[dict(beer_id=1), dict(beer_id=2)],
        request_log=[
            dict(
                header,
                call_id=call_id,
                beer_id=beer_id,
                quantity=quantity,
                price_usd=price,
            )
            for call_id, items in enumerate(calls, 1)
            for beer_id, quantity, price in items
        ],
    )
    assert collect_sorted(
        jobs.receive_goods(spark, data, out), "call_id", "reason"
    ) == [
        (1, None),
        (2, "price_mismatch"),
        (3, "over_quantity"),
        (4, "over_quantity"),
        (5, "over_quantity"),
        (6, None),
    ]
    headers = collect_sorted(
        read_published(spark, out, "invoice"),
        "invoice_id",
        "invoice_date",
        "total_usd",
        "total_rub",
    )
    assert headers == [
        (1, date(2026, 9, 30), 250, 23750),
        (2, date(2026, 9, 30), 500, 47500),
    ]


@pytest.fixture
def three_lines(dataset):
    line = dict(kind="line", beer_id=2, price_usd=5, price_rub=450)
    return dataset(
        contract_item=[dict(beer_id=2)],
        invoice_line=[{}, {}, {}],
        request_log=[
            dict(line, invoice_id=n, quantity=quantity)
            for n, quantity in enumerate((50, 60, 50), 1)
        ],
    )


def test_rejected_line_does_not_consume_quota(spark, three_lines, out):
    decisions = collect_sorted(
        jobs.admit_receipt_lines(spark, three_lines, out),
        "seq",
        "reason",
        "received_after",
    )
    assert decisions == [(1, None, 50), (2, "over_quantity", 50), (3, None, 100)]
    assert read_published(spark, out, "invoice_line").count() == 5


def test_publishes_new_rows_without_copying_table(spark, three_lines, out):
    jobs.admit_receipt_lines(spark, three_lines, out, copy_tables=False)
    assert read_published(spark, out, "added_invoice_line").count() == 2
    assert open_tables(spark, [three_lines, out])["invoice_line"].count() == 5


def payments(dataset, amounts, already_paid=0):
    base_request = dict(
        kind="payment",
        contract_id=1,
        item_no=1,
        employee_id=1,
        exchange_rate=92,
        purchase_type="order",
    )
    return dataset(
        employee=[{}],
        contract=[dict(total_amount_usd=100)],
        plan_item=[{}],
        payment=[dict(amount=already_paid)],
        request_log=[dict(base_request, amount_usd=amount) for amount in amounts],
    )


@pytest.mark.parametrize(
    "already_paid, amounts, expected",
    [
        (
            0,
            [50, 50, 1],
            [(None, 50, False), (None, 100, True), ("already_paid", None, False)],
        ),
        (
            0,
            [60, -1, 60],
            [(None, 60, False), ("invalid_value", None, False), (None, 120, True)],
        ),
        (100, [1, 1], [(None, 101, True), ("already_paid", None, False)]),
    ],
)
def test_contract_accepts_payments_until_settled(
    spark, dataset, already_paid, amounts, expected
):
    decisions_df = jobs.settle_payments(spark, payments(dataset, amounts, already_paid))
    assert (
        collect_rows(decisions_df.orderBy("seq"), "reason", "paid_usd", "settles")
        == expected
    )


def test_strict_mode_publishes_all_or_nothing(spark, dataset, three_lines, out):
    with pytest.raises(RequestRejected, match="request 2 is refused: over_quantity"):
        jobs.admit_receipt_lines(spark, three_lines, out, strict=True)
    with pytest.raises(RequestRejected, match="request 2 is refused: already_paid"):
        jobs.settle_payments(spark, payments(dataset, [100, 1]), out, strict=True)
    for job, kind in (
        (jobs.receive_goods, "receipt"),
        (jobs.schedule_deliveries, "schedule"),
    ):
        with pytest.raises(
            RequestRejected, match="request 1 is refused: contract_not_found"
        ):
            job(
                spark,
                dataset(request_log=[dict(kind=kind, deliveries=1)]),
                out,
                strict=True,
            )
    assert not Path(out).exists()
    jobs.settle_payments(spark, payments(dataset, [50, 50]), out, strict=True)
    assert read_published(spark, out, "payment").count() == 3


def test_last_delivery_gets_remainder_and_contract_is_scheduled_once(spark, dataset):
    data = dataset(
        contract=[dict(kind="delivery", contract_date="2026-03-29")],
        contract_item=[dict(quantity=10.5)],
        request_log=[
            dict(kind="schedule", contract_id=1, deliveries=count, interval_days=7)
            for count in (0, 11, 3, 3)
        ],
    )
    assert collect_sorted(
        jobs.schedule_deliveries(spark, data),
        "seq",
        "reason",
        "planned_date",
        "quantity",
    ) == [
        (1, "bad_count", None, None),
        (2, "quantity_too_small", None, None),
        (3, None, date(2026, 4, 5), 3),
        (3, None, date(2026, 4, 12), 3),
        (3, None, date(2026, 4, 19), *to_decimals("4.5")),
        (4, "plan_exists", None, None),
    ]


def test_interrupted_booking_commits_nothing_and_retry_books_once(spark, dataset, out):
    order = dict(kind="sell", partner_id=1, warehouse_id=1, beer_id=1, quantity=3)
    data = dataset(
        warehouse=[{}],
        partner=[{}],
        beer=[{}],
        warehouse_stock=[dict(quantity=10)],
        request_log=[order],
    )

    def get_contract_count_and_stock():
        tables = open_tables(spark, [data, out])
        return (
            tables["contract"].count(),
            *collect_rows(tables["warehouse_stock"], "quantity")[0],
        )

    with stop_at_release(out, 1), pytest.raises(InterruptedError):
        jobs.book_sales_orders(spark, [data, out], out)
    assert get_contract_count_and_stock() == (0, 10)
    jobs.book_sales_orders(spark, [data, out], out)
    assert get_contract_count_and_stock() == (1, 7)
