from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hopledger import jobs, open_tables
from hopledger.plans.maintenance.daily_totals import DAILY_BEER_SALES
from hopledger.plans.maintenance.layout import read_sales_between
from hopledger.sources.incremental import IncrementalStore
from hopledger.sources.releases import list_releases
from hopledger.sources.schema import RECORD_TABLES
from tests.support.datasets import (
    to_multiset,
    collect_sorted,
    read_table,
    collect_rows,
    arrow_to_tuples,
    write_table,
)
from tests.support.stops import stop_at_release


def test_clustered_sales_are_complete_sorted_and_pruned_by_month(
    spark, odd_data, out, capsys
):
    for _ in range(2):
        jobs.cluster_sales_by_month(spark, odd_data, out)
    lines = read_table(odd_data, "transfer_line")
    all_sales_df = read_sales_between(spark, out, date(2000, 1, 1), date(2100, 1, 1))
    assert to_multiset(collect_rows(all_sales_df)) == to_multiset(
        line.values() for line in lines
    )
    for part_file in Path(out).glob("*/sales_by_month.parquet/*/part-*"):
        sort_keys = arrow_to_tuples(
            pq.read_table(
                part_file, columns=["transfer_date", "document_id", "beer_id"]
            )
        )
        assert sort_keys == sorted(sort_keys)
        assert {f"month_start={day.replace(day=1)}" for day, _, _ in sort_keys} == {
            part_file.parent.name
        }

    start_date = date(2026, 3, 2)
    end_date = date(2026, 4, 1)
    period_df = read_sales_between(spark, out, start_date, end_date)
    assert period_df.count() == sum(
        start_date <= line["transfer_date"] <= end_date for line in lines
    )
    period_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(month_start" in capsys.readouterr().out


def test_extract_respects_period_start(spark, dataset):
    data = dataset(
        transfer_line=[
            dict(transfer_date="2025-05-31"),
            dict(transfer_date="2025-06-01"),
        ]
    )
    assert collect_rows(
        jobs.write_recent_sales_extract(spark, data, period_start=date(2025, 6, 1)),
        "document_id",
    ) == [(2,)]


def test_report_rejects_extract_that_starts_too_late(spark, empty_data, out):
    jobs.write_recent_sales_extract(
        spark, empty_data, out, period_start=date(2026, 2, 1)
    )
    with pytest.raises(ValueError, match="before 2026-02-01"):
        jobs.stock_cover(spark, empty_data, sales_layout=out)


def test_late_sales_merge_is_idempotent_and_atomic(spark, dataset, out):
    lines = [
        dict(quantity=1),
        dict(quantity=5, beer_id=2),
        dict(quantity=10, recorded_at="2026-09-01T00:00:00"),
    ]
    initial_data = dataset(transfer_line=lines)
    updated_data = dataset(
        transfer_line=[*lines, dict(recorded_at="2026-09-02T00:00:00")]
    )

    def read_stored_totals():
        return dict(
            collect_rows(
                IncrementalStore(spark, out).read(DAILY_BEER_SALES),
                "beer_id",
                "qty_sold",
            )
        )

    for _ in range(2):
        merged_df = jobs.merge_late_sales(spark, initial_data, out)
        assert dict(collect_rows(merged_df, "beer_id", "merge_action")) == {
            1: "updated",
            2: "unchanged",
        }
    assert read_stored_totals() == {1: 11, 2: 5} and len(list_releases(spark, out)) == 2

    with stop_at_release(out, 3), pytest.raises(InterruptedError):
        jobs.merge_late_sales(spark, updated_data, out)
    assert read_stored_totals() == {1: 11, 2: 5}
    jobs.merge_late_sales(spark, updated_data, out)
    assert read_stored_totals() == {1: 12, 2: 5}


def test_merge_applies_inserts_and_deletes_regardless_of_recorded_at(
    spark, dataset, tmp_path, out
):
    late_line = dict(recorded_at="2026-09-20T00:00:00")
    sale = dict(kind="sell", partner_id=1, warehouse_id=1, beer_id=1, quantity=10)
    data = dataset(
        partner=[{}],
        warehouse=[{}],
        beer=[{}],
        transfer_line=[late_line, dict(late_line, beer_id=2, contract_id=7)],
        request_log=[sale, dict(kind="cancel", contract_id=7)],
    )
    sources = [data, tmp_path / "ledger"]

    def run_merge():
        return collect_sorted(
            jobs.merge_late_sales(spark, sources, out),
            "beer_id",
            "line_count",
            "qty_sold",
        )

    assert run_merge() == [(1, 1, 1), (2, 1, 1)]
    jobs.book_sales_orders(spark, sources, sources[1])
    assert run_merge() == [(1, 2, 11), (2, 1, 1)]
    jobs.delete_documents(spark, sources, sources[1])
    assert run_merge() == [(1, 2, 11)]


def test_purge_applies_thresholds_and_writes_all_tables(spark, dataset, out):
    data = dataset(
        beer=[{}] * 3,
        warehouse=[{}],
        warehouse_stock=[dict(beer_id=1), dict(beer_id=3)],
    )
    report = {
        name: counts
        for name, *counts in collect_rows(
            jobs.purge_above_thresholds(spark, data, out, thresholds={"beer": 2})
        )
    }
    assert report["beer"] == [1, 2, 2] and report["warehouse_stock"] == [0, 2, 1]
    [release] = list_releases(spark, out)
    assert (
        open_tables(spark, release.folder).verified(*RECORD_TABLES)["beer"].count() == 2
    )
    assert len(read_table(data, "beer")) == 3
    with pytest.raises(ValueError, match="beers"):
        jobs.purge_above_thresholds(spark, data, out, thresholds={"beers": 2})


def test_consolidation_writes_base_snapshot_without_processed_requests(
    spark, dataset, tmp_path, out
):
    move = dict(kind="move", warehouse_id=1, beer_id=1)
    data = dataset(
        request_log=[
            dict(move, quantity=5),
            *[dict(move, seq=2, call_id=2, quantity=-2)] * 2,
        ]
    )
    jobs.upsert_stock_receipts(spark, data, out)
    jobs.consolidate_data_set(spark, [data, out], tmp_path / "next")
    base_tables = open_tables(spark, tmp_path / "next/release-00000001")
    assert collect_rows(base_tables["warehouse_stock"]) == [(1, 1, 5)] and collect_rows(
        base_tables["request_log"], "seq"
    ) == [(2,)]


def test_consolidation_preserves_rates_request_journal_and_issued_ids(
    spark, dataset, tmp_path, out
):
    move = dict(seq=1, kind="move", warehouse_id=1, beer_id=1, quantity=5)
    data = dataset(
        partner=[{}],
        warehouse=[{}],
        beer=[dict(last_price_usd=2)],
        contract=[dict(kind="delivery"), {}],
        contract_item=[{}],
        request_log=[
            move,
            dict(kind="rate", exchange_rate=90),
            dict(kind="cancel", contract_id=2),
        ],
    )
    jobs.replay_request_log(spark, data, out)
    jobs.consolidate_data_set(spark, [data, out], out)
    base_dir = list_releases(spark, out)[-1].folder
    assert collect_rows(
        jobs.price_at_current_rate(spark, base_dir), "exchange_rate", "wholesale_rub"
    ) == [(90, 234)]
    assert open_tables(spark, [data, out]).accumulated("request_journal").count() == 3

    sale = dict(seq=4, kind="sell", partner_id=1, warehouse_id=1, beer_id=1, quantity=1)
    write_table(tmp_path / "resent/request_log.parquet", "request_log", [move, sale])
    assert collect_rows(
        jobs.upsert_stock_receipts(spark, [base_dir, tmp_path / "resent"]), "quantity"
    ) == [(5,)]
    assert collect_rows(
        jobs.book_sales_orders(spark, [base_dir, tmp_path / "resent"]), "contract_id"
    ) == [(3,)]
