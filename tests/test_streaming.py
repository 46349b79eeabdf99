"""Streaming jobs must match the batch result despite multiple micro-batches, duplicate rows and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hopledger import jobs, open_tables
from hopledger.sources.incremental import IncrementalStore
from hopledger.sources.releases import list_releases
from hopledger.streaming import catalogue, decisions, intake, matching, purchases, sales
from hopledger.streaming.feed import REQUEST_BYTES
from hopledger.streaming.runtime import BATCH_BYTES_SETTING, read_stream
from tests.support.datasets import (
    to_multiset,
    collect_sorted,
    query_duckdb,
    read_table,
    collect_rows,
    arrow_to_tuples,
    write_table,
)
from tests.support.stops import stop_at_release

# Job name -> (input tables, builder). Each builder takes the input streams, the static tables and an output directory.
STREAMS = {
    "stream_receipt_guard": (["request_log"], decisions.receipt_guard),
    "stream_payment_settlement": (["request_log"], decisions.payment_settlement),
    "stream_stock_balance": (["request_log"], decisions.stock_balance),
    "stream_purchase_closing": (
        ["invoice_line", "payment"],
        purchases.purchase_closing,
    ),
    "stream_catalog_prices": (["contract_item"], catalogue.catalog_prices),
    "stream_customer_spells": (["transfer_line"], sales.customer_spells),
    "stream_daily_sales": (
        ["transfer_line"],
        lambda lines, _, output_dir: sales.build_daily_sales_job(lines, output_dir),
    ),
    "stream_prepayment_match": (
        ["transfer_line", "payment"],
        lambda lines, payments, _, output_dir: matching.build_prepayment_match_job(
            lines, payments, output_dir
        ),
    ),
}
NUM_BATCHES = 3


def write_feed_batch(data_dir, table_name, feed_dir, batch_index):
    """Write one batch of a table to its feed, plus some duplicate rows. All tables but request_log are shuffled."""
    records = read_table(data_dir, table_name)
    if table_name != "request_log":
        random.Random(8).shuffle(records)
    start, end = (
        len(records) * n // NUM_BATCHES for n in (batch_index, batch_index + 1)
    )
    write_table(
        feed_dir / table_name / f"{batch_index}.parquet",
        table_name,
        records[start:end] + records[:end:7],
    )


def read_feed_streams(spark, table_names, feed_dir):
    for name in table_names:
        (feed_dir / name).mkdir(parents=True, exist_ok=True)
    return [read_stream(spark, name, str(feed_dir / name)) for name in table_names]


@pytest.fixture(scope="module")
def fed_in_batches(request, spark, odd_data, tmp_path_factory):
    """Map each selected job to a future of its rows after three batches, restarting from saved state for each batch."""

    def run_job(job_name, work_dir):
        session = spark.newSession()
        table_names, build_job = STREAMS[job_name]
        for batch_index in range(NUM_BATCHES):
            for table in table_names:
                write_feed_batch(odd_data, table, work_dir, batch_index)
            streams = read_feed_streams(session, table_names, work_dir)
            result_df = build_job(
                *streams, open_tables(session, odd_data), str(work_dir / "out")
            ).catch_up()
        return collect_rows(result_df)

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "fed_in_batches" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


def test_intake_deduplicates_requests_and_partitions_by_route(
    spark, odd_data, tmp_path, out
):
    for batch_index in range(NUM_BATCHES):
        write_feed_batch(odd_data, "request_log", tmp_path, batch_index)
        stored_df = intake.build_request_intake_job(
            *read_feed_streams(spark, ["request_log"], tmp_path), out
        ).catch_up()
    assert to_multiset(collect_rows(stored_df.drop("route"))) == to_multiset(
        row.values() for row in read_table(odd_data, "request_log")
    )
    assert set(
        pq.read_table(Path(out) / "requests/route=unknown_kind")["kind"].to_pylist()
    ) == {"memo"}
    assert (Path(out) / "requests/route=bad_payload").is_dir()


@pytest.mark.parametrize("after_commit", [False, True])
def test_recovery_is_exactly_once_after_failure_around_commit(
    spark, odd_data, out, after_commit
):
    with stop_at_release(out, 2, after_commit), pytest.raises(StreamingQueryException):
        jobs.stream_stock_balance(spark, odd_data, out)
    assert len(list_releases(spark, out)) == 1 + after_commit

    expected = query_duckdb(
        odd_data, jobs.get_cross_check_sql(jobs.stream_stock_balance)
    )
    assert to_multiset(
        collect_rows(jobs.stream_stock_balance(spark, odd_data, out, batches=1))
    ) == to_multiset(arrow_to_tuples(expected))


def test_resumed_stock_stream_counts_out_of_order_movements(spark, dataset, out):
    for seqs in ([10, 20, 30, 40], [10, 15, 20, 30, 35, 40, 50]):
        data = dataset(
            request_log=[
                dict(seq=seq, kind="move", warehouse_id=1, beer_id=1, quantity=1)
                for seq in seqs
            ]
        )
        balances_df = jobs.stream_stock_balance(spark, data, out, batches=2)
        assert collect_rows(balances_df, "balance", "movement_count", "last_seq") == [
            (len(seqs), len(seqs), seqs[-1])
        ]


@pytest.mark.parametrize(
    "job, asked, refusal",
    [
        (
            jobs.stream_receipt_guard,
            dict(kind="line", quantity=60, price_usd=5, price_rub=9),
            "over_quantity",
        ),
        (
            jobs.stream_payment_settlement,
            dict(kind="payment", amount_usd=100, exchange_rate=90),
            "already_paid",
        ),
    ],
)
def test_out_of_order_request_is_processed_once(
    spark, dataset, out, job, asked, refusal
):
    common_fields = dict(
        invoice_id=1,
        beer_id=2,
        contract_id=1,
        item_no=1,
        employee_id=1,
        purchase_type="order",
    )
    static_tables = dict(
        contract=[dict(total_amount_usd=100)],
        contract_item=[dict(beer_id=2)],
        invoice_line=[{}],
    )
    for seqs in ([20], [10, 20], [10, 20]):
        data = dataset(
            employee=[{}],
            plan_item=[{}],
            request_log=[asked | common_fields | dict(seq=n) for n in seqs],
            **static_tables,
        )
        decisions_df = job(spark, data, out)
    assert collect_sorted(decisions_df, "seq", "reason") == [(10, refusal), (20, None)]


def test_batch_count_scales_with_input_size(spark, dataset, out):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, str(5 * REQUEST_BYTES))
    data = dataset(
        request_log=[dict(kind="move", warehouse_id=1, beer_id=1, quantity=1)] * 10
    )
    assert collect_rows(
        jobs.stream_stock_balance(session, data, out, batches=1), "balance"
    ) == [(10,)]
    assert len(list_releases(spark, out)) == 2


def test_running_stream_quarantines_late_lines(spark, tmp_path, out):
    job = sales.build_daily_sales_job(
        *read_feed_streams(spark, ["transfer_line"], tmp_path), out
    )
    query = job.start()
    try:
        for index, recorded_at in enumerate(
            ["2026-03-31T23:59:59", "2026-04-01T00:00:00"]
        ):
            staging_path = tmp_path / "transfer_line" / f".{index}.parquet"
            write_table(
                staging_path,
                "transfer_line",
                [dict(document_id=index, recorded_at=recorded_at)],
            )
            staging_path.rename(staging_path.with_name(f"{index}.parquet"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result(), "line_count", "sales_rub", "late_lines") == [
        (1, 100, 1)
    ]
    assert collect_rows(
        IncrementalStore(spark, out).read(sales.LATE_LINES), "document_id"
    ) == [(1,)]
