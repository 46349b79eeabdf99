from datetime import UTC, datetime
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from hopledger import jobs, open_tables, read_published
from hopledger.plans.outputs import RequestRejected
from hopledger.plans.requests.nested_receipts import (
    RECORD_SCHEMA,
    RECORDS,
    REJECTED_RECORDS,
)
from tests.support.datasets import to_multiset, collect_sorted, read_table, collect_rows
from tests.support.stops import stop_at_release


def write_records(directory, records):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(RECORD_SCHEMA)),
        directory / f"{RECORDS}.parquet",
    )
    return directory


def make_receipt_record(seq, items, **overrides):
    item_structs = items and [
        item and dict(zip(("beer_id", "quantity"), item), price_usd=Decimal(5))
        for item in items
    ]
    metadata = dict(
        call_id=-seq, record_no=1, seq=seq, recorded_at=datetime(2026, 3, 1, tzinfo=UTC)
    )
    return (
        metadata | dict(contract_id=1, warehouse_id=1, items=item_structs) | overrides
    )


@pytest.fixture
def data(dataset):
    return dataset(
        warehouse=[{}],
        contract=[dict(exchange_rate=90)],
        contract_item=[{}, dict(beer_id=2)],
    )


def test_nested_receipts_match_equivalent_flat_rows(
    small_blocks, spark, odd_data, tmp_path
):
    receipt_rows = [
        row for row in read_table(odd_data, "request_log") if row["kind"] == "receipt"
    ]
    calls = [
        list(call)
        for _, call in groupby(
            sorted(receipt_rows, key=lambda r: r["call_id"]), lambda r: r["call_id"]
        )
    ]
    input_dir = write_records(
        tmp_path / "inbox",
        [dict(call[0], record_no=1, items=call) for call in calls + calls[:9]],
    )
    nested_df = jobs.receive_nested_receipts(
        small_blocks, [odd_data, input_dir], tmp_path / "nested"
    )
    assert to_multiset(collect_rows(nested_df.drop("record_no"))) == to_multiset(
        collect_rows(jobs.receive_goods(spark, odd_data, tmp_path / "flat"))
    )
    for name in ("invoice", "added_invoice_line"):
        nested_rows, flat_rows = (
            to_multiset(collect_rows(read_published(spark, tmp_path / subdir, name)))
            for subdir in ("nested", "flat")
        )
        assert nested_rows and nested_rows == flat_rows


def test_handles_empty_and_null_item_arrays(spark, data, out):
    item_arrays = [
        [],
        None,
        [(1, 60), (2, 1)],
        [(2, 1), (1, 60)],
        [None],
        [(2, 1), (2, 1)],
    ]
    invalid_header_records = [
        make_receipt_record(7, [], contract_id=9),
        make_receipt_record(8, None, warehouse_id=9),
    ]
    write_records(
        data,
        [make_receipt_record(seq, items) for seq, items in enumerate(item_arrays, 1)]
        + invalid_header_records,
    )
    result_df = jobs.receive_nested_receipts(spark, data, out)
    rejection_reasons = [
        "over_quantity",
        "not_in_contract",
        "duplicate_line",
        "contract_not_found",
        "warehouse_not_found",
    ]
    assert collect_rows(
        result_df.orderBy(result_df.call_id.desc()),
        "reason",
        "invoice_id",
        "total_usd",
        "total_rub",
    ) == [
        (None, 1, 0, 0),
        ("invalid_value", None, None, None),
        (None, 2, 305, 27450),
        *[(reason, None, None, None) for reason in rejection_reasons],
    ]
    assert collect_sorted(
        read_published(spark, out, "invoice"), "invoice_id", "total_usd"
    ) == [(1, 0), (2, 305)]
    assert (
        collect_sorted(
            open_tables(spark, [data, out])["invoice_line"], "invoice_id", "price_rub"
        )
        == [(2, 450)] * 2
    )
    assert read_published(spark, out, REJECTED_RECORDS).count() == 6
    with pytest.raises(RequestRejected, match="request 2 is refused: invalid_value"):
        jobs.receive_nested_receipts(spark, data, strict=True)


def test_empty_invoice_is_created_once_and_id_is_not_reused(spark, data, out):
    write_records(data, [make_receipt_record(1, [])])
    with stop_at_release(out, 1, after_commit=True), pytest.raises(InterruptedError):
        jobs.receive_nested_receipts(spark, data, out)
    write_records(data, [make_receipt_record(1, []), make_receipt_record(2, [(1, 1)])])
    assert collect_rows(
        jobs.receive_nested_receipts(spark, [data, out], out), "call_id", "invoice_id"
    ) == [(-2, 2)]
    assert jobs.receive_nested_receipts(spark, [data, out], out).isEmpty()
    assert collect_sorted(
        open_tables(spark, [data, out]).accumulated("invoice"), "invoice_id"
    ) == [(1,), (2,)]
