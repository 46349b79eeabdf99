"""Jobs that update or append to a table are idempotent: rerunning them on their own output changes nothing."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hopledger import jobs, open_tables
from hopledger.sources import scratch
from hopledger.sources.releases import read_published
from tests.support.datasets import (
    to_multiset,
    to_decimals,
    collect_sorted,
    collect_rows,
)


@pytest.mark.parametrize(
    "job, kind",
    [(jobs.purchase_completion, "purchase"), (jobs.delivery_completion, "delivery")],
)
def test_completion_updates_flags_only_for_matching_contract_kind(
    spark, odd_data, out, job, kind
):
    assert job(spark, odd_data, out).filter("flags_changed").count() > 0
    assert job(spark, [odd_data, out]).filter("flags_changed").isEmpty()
    before_df, after_df = (
        open_tables(spark, source)["contract"] for source in (odd_data, [odd_data, out])
    )
    assert to_multiset(
        collect_rows(after_df.filter(after_df.kind != kind))
    ) == to_multiset(collect_rows(before_df.filter(before_df.kind != kind)))
    assert to_multiset(
        collect_rows(after_df.drop("is_paid", "is_completed"))
    ) == to_multiset(collect_rows(before_df.drop("is_paid", "is_completed")))


def test_plan_item_completion_is_derived_from_shipments(spark, dataset, out):
    delivery_item = dict(kind="delivery", beer_id=1, quantity=2)
    data = dataset(
        plan_item=[
            dict(delivery_item, is_completed=False),
            dict(delivery_item, item_no=2, is_completed=True),
            dict(item_no=3),
        ],
        transfer_line=[{}, {}, dict(item_no=2)],
    )
    jobs.delivery_completion(spark, data, out)
    plan_items_df = read_published(spark, out, "plan_item")
    assert collect_sorted(plan_items_df, "item_no", "is_completed") == [
        (1, True),
        (2, False),
        (3, None),
    ]


def test_instalment_planning_is_idempotent(spark, dataset, out):
    data = dataset(
        contract=[dict(total_amount_usd=5), dict(total_amount_usd=100.01)],
        plan_item=[{}],
    )
    assert collect_rows(
        jobs.plan_instalments(spark, data, out), "contract_id", "amount_usd"
    ) == [(2, 50), (2, 50)]
    assert (
        read_published(spark, out, "plan_item").filter("kind = 'instalment'").count()
        == 3
    )
    assert jobs.plan_instalments(spark, [data, out]).isEmpty()
    instalments = collect_rows(
        jobs.plan_instalments(spark, data, due_days=(0, 1, 2)), "due_date", "amount_usd"
    )
    assert instalments == [
        (date(2026, 3, day), *to_decimals("33.34")) for day in (1, 2, 3)
    ]


def test_price_refresh_is_idempotent(spark, odd_data, out):
    first_run_rows = collect_rows(jobs.refresh_catalog_prices(spark, odd_data, out))
    assert to_multiset(
        collect_rows(jobs.refresh_catalog_prices(spark, [odd_data, out]))
    ) == to_multiset(first_run_rows)
    price_columns = ("last_price_usd", "last_price_rub", "wholesale_price_rub")
    before_df, after_df = (
        open_tables(spark, source)["beer"].drop(*price_columns)
        for source in (odd_data, [odd_data, out])
    )
    assert to_multiset(collect_rows(after_df)) == to_multiset(collect_rows(before_df))


def test_price_ladder_applies_exchange_rate_and_markups(spark, dataset):
    data = dataset(beer=[dict(last_price_usd=2.01)])
    assert collect_rows(jobs.price_ladder(spark, data)) == [
        (1, *to_decimals("177.88", "231.24", "265.93"))
    ]
    custom_prices_df = jobs.price_ladder(
        spark, data, exchange_rate=100, wholesale_markup=1.005, retail_markup=2
    )
    assert collect_rows(custom_prices_df) == [(1, 201, 202, 404)]


def test_price_list_is_written_sorted_by_line_number(small_blocks, small_data, out):
    row_count = jobs.publish_price_list(small_blocks, small_data, out).count()
    part_files = sorted(Path(out).glob("*/price_list.parquet/part-*"))
    assert [
        n for path in part_files for n in pq.read_table(path)["line_no"].to_pylist()
    ] == list(range(1, row_count + 1))


@pytest.mark.parametrize(
    "job", [jobs.upsert_stock_receipts, jobs.decrement_stock_issues]
)
def test_stock_updates_are_idempotent(spark, odd_data, out, job):
    expected = to_multiset(
        collect_rows(job(spark, odd_data, out), "warehouse_id", "beer_id", "quantity")
    )
    job(spark, odd_data, out)
    job(spark, [odd_data, out], out)
    assert (
        to_multiset(
            collect_rows(open_tables(spark, [odd_data, out])["warehouse_stock"])
        )
        == expected
    )


def test_deleting_documents_removes_all_lines_and_unblocks_cancellation(
    spark, dataset, out
):
    data = dataset(
        contract=[{}, {}],
        invoice_line=[
            dict(invoice_id=1),
            dict(invoice_id=1),
            dict(invoice_id=1, beer_id=2, contract_id=2),
        ],
        transfer_line=[{}, dict(contract_id=2)],
        payment=[dict(kind="incoming", item_nos=[1, 1, None]), dict(contract_id=2)],
        request_log=[dict(kind="cancel", contract_id=1)],
    )
    deleted_rows = collect_sorted(
        jobs.delete_documents(spark, data, out),
        "document_kind",
        "lines_deleted",
        "value_rub",
    )
    assert deleted_rows == [
        ("payment", 1, 1),
        ("receipt", 2, 900),
        ("shipment", 1, 100),
    ]
    updated_tables = open_tables(spark, [data, out])
    assert [
        updated_tables[name].count()
        for name in ("invoice_line", "transfer_line", "payment")
    ] == [0, 1, 1]
    assert jobs.delete_documents(spark, updated_tables).isEmpty()
    assert collect_rows(jobs.cancel_contracts(spark, updated_tables), "outcome") == [
        ("deleted",)
    ]


@pytest.mark.parametrize(
    "job", [jobs.receive_goods, jobs.book_sales_orders, jobs.source_deliveries]
)
def test_job_returns_published_output_and_cleans_up_staging_tables(
    spark, tiny_data, tmp_path, out, monkeypatch, job
):
    session = spark.newSession()
    original_shared_folder = scratch.shared_folder
    monkeypatch.setattr(
        scratch,
        "shared_folder",
        lambda s: str(tmp_path) if s is session else original_shared_folder(s),
    )
    result_df = job(session, tiny_data, out)
    assert result_df.count() and all(out in path for path in result_df.inputFiles())
    assert (tmp_path / "hopledger").is_dir() and not list(
        tmp_path.glob("hopledger/*/*")
    )
