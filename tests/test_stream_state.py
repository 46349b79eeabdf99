"""Tests for the streaming state persisted between micro-batches and how much of it each batch reads."""

from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from hopledger import jobs, open_tables
from hopledger.session import BLOCK_ROWS_SETTING
from hopledger.sources.incremental import IncrementalStore, StoredTable
from hopledger.streaming import decisions, purchases
from hopledger.streaming.state import SEEN_REQUESTS
from tests.support.datasets import (
    collect_sorted,
    collect_rows,
    write_dataset,
    write_table,
)
from tests.support.stops import stop_at_release
from tests.test_streaming import read_feed_streams


def requests(kind, **values):
    def make_request(key, seq):
        id_fields = dict(
            invoice_id=key,
            contract_id=key,
            item_no=1,
            employee_id=1,
            warehouse_id=key,
            beer_id=2,
        )
        return dict(seq=seq, kind=kind, **id_fields, **values)

    return make_request


# Per stream: builder, input tables, row factory for the first table, and expected condition after a key's second row.
KEYED_STREAMS = {
    "receipts": (
        decisions.receipt_guard,
        ["request_log"],
        requests("line", quantity=60, price_usd=5, price_rub=9),
        "reason = 'over_quantity' AND received_after = 60",
    ),
    "payments": (
        decisions.payment_settlement,
        ["request_log"],
        requests("payment", amount_usd=60, exchange_rate=90, purchase_type="order"),
        "settles AND paid_usd = 121",
    ),
    "stock": (
        decisions.stock_balance,
        ["request_log"],
        requests("move", quantity=60),
        "balance = 125",
    ),
    "closings": (
        purchases.purchase_closing,
        ["invoice_line", "payment"],
        lambda key, invoice_id: dict(
            invoice_id=invoice_id, contract_id=key, beer_id=2, quantity=60
        ),
        "excess_qty = 20",
    ),
}


@pytest.mark.parametrize("stream", KEYED_STREAMS)
def test_bytes_read_by_small_batch_do_not_scale_with_history(
    spark, tmp_path, monkeypatch, stream
):
    build_stream, table_names, make_row, expected_condition = KEYED_STREAMS[stream]
    session = spark.newSession()
    input_files = set()
    original_write = DataFrameWriter.parquet
    session.conf.set(BLOCK_ROWS_SETTING, "60")

    def write_and_record_inputs(writer, *args, **kwargs):
        if writer._df.sparkSession is session:
            input_files.update(
                Path(unquote(urlparse(uri).path)) for uri in writer._df.inputFiles()
            )
        original_write(writer, *args, **kwargs)

    def measure_bytes_read(history_size):
        run_dir = tmp_path / str(history_size)
        keys = range(1, history_size + 1)
        contract_tables = dict.fromkeys(
            ("plan_item", "payment", "invoice_line"),
            [dict(contract_id=key) for key in keys],
        )
        data = write_dataset(
            run_dir / "data",
            employee=[{}] * history_size,
            contract=[dict(total_amount_usd=100)] * history_size,
            contract_item=[dict(contract_id=key, beer_id=2) for key in keys],
            warehouse_stock=[
                dict(warehouse_id=key, beer_id=2, quantity=5) for key in keys
            ],
            **contract_tables,
        )
        for batch_id, batch in enumerate(
            [[make_row(key, key) for key in keys], [make_row(7, history_size + 1)]]
        ):
            write_table(
                run_dir / table_names[0] / f"{batch_id}.parquet", table_names[0], batch
            )
            input_files.clear()
            input_streams = read_feed_streams(session, table_names, run_dir)
            result_df = build_stream(
                *input_streams, open_tables(session, data), f"{run_dir}/out"
            ).catch_up()
        assert result_df.filter(expected_condition).count() == 1
        assert not any(path.is_relative_to(data) for path in input_files)
        return sum(
            path.stat().st_size for path in input_files if path.is_relative_to(run_dir)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_inputs)
    assert 0 < measure_bytes_read(1800) < 1.3 * measure_bytes_read(180)


def test_bucketed_store_upserts_across_compactions(small_blocks, out):
    table, expected = StoredTable("keyed", "key int, step long", key=("key",)), {}
    for step, keys in enumerate([range(300), range(100, 500, 2), [7] * 200, [7, 900]]):
        changes_df = small_blocks.createDataFrame(
            [(key, step) for key in keys], table.columns
        )
        IncrementalStore(small_blocks, out, merge_width=2).commit({table: changes_df})
        expected |= {key: [(key, step)] * list(keys).count(key) for key in keys}
        for lookup_keys in (range(7, 8), range(101, 103), range(0), range(1000)):
            lookup_keys_df = small_blocks.range(
                lookup_keys.start, lookup_keys.stop
            ).toDF("key")
            actual = collect_sorted(
                IncrementalStore(small_blocks, out).read(table, lookup_keys_df),
                "key",
                "step",
            )
            assert actual == [
                row for key in lookup_keys for row in expected.get(key, ())
            ]


def test_seen_requests_are_stored_as_merged_intervals(spark, dataset, out):
    def run_and_get_intervals(seqs):
        kinds = ("move", "line", "sell")
        log = [
            dict(seq=seq, kind=kinds[seq % 3], warehouse_id=1, beer_id=1, quantity=1)
            for seq in seqs
        ]
        balances_df = jobs.stream_stock_balance(
            spark, dataset(request_log=log + log[::5]), out, batches=2
        )
        assert collect_rows(balances_df, "balance") == [
            (sum(seq % 3 == 0 for seq in seqs),)
        ]
        return collect_sorted(
            IncrementalStore(spark, out).read(SEEN_REQUESTS), "first", "last"
        )

    assert run_and_get_intervals([seq for seq in range(3001) if seq != 300]) == [
        (0, 299),
        (301, 3000),
    ]
    assert run_and_get_intervals(range(3001)) == [(0, 3000)]


def test_backdated_entry_updates_closing_and_restart_does_not_double_count(
    spark, dataset, tmp_path, out
):
    data = dataset(
        contract=[dict(total_amount_usd=100), {}], contract_item=[dict(quantity=10)]
    )

    def run_and_get_closing(batch_id, table, *entries):
        write_table(tmp_path / table / f"{batch_id}.parquet", table, entries)
        input_streams = read_feed_streams(spark, ["invoice_line", "payment"], tmp_path)
        closings_df = purchases.purchase_closing(
            *input_streams, open_tables(spark, data), out
        ).catch_up()
        (_, *dates, excess_qty, paid_after), unaffected_row = collect_rows(
            closings_df.orderBy("contract_id")
        )
        assert unaffected_row == (2, None, None, None, 0, 0)
        return (
            *(event_date and event_date.day for event_date in dates),
            excess_qty,
            paid_after,
        )

    def make_payment(day, amount):
        return dict(payment_id=day, payment_date=date(2026, 3, day), amount=amount)

    assert run_and_get_closing(
        0, "payment", make_payment(2, 100), make_payment(9, 30)
    ) == (None, 2, None, 0, 30)
    line = dict(invoice_date="2026-03-05", quantity=12)
    with stop_at_release(out, 2), pytest.raises(StreamingQueryException):
        run_and_get_closing(1, "invoice_line", line)
    assert run_and_get_closing(2, "invoice_line", line) == (5, 2, 5, 2, 30)
    assert run_and_get_closing(
        3, "payment", make_payment(4, -20), make_payment(9, 30)
    ) == (5, 2, 9, 2, 10)
