"""Test that key-based storage layouts reduce shuffles and I/O without changing query results."""

import re
from collections import Counter
from pathlib import Path

import pytest

from hopledger import jobs, open_tables
from hopledger.plans.maintenance.contract_layout import (
    CONTRACTS_BY_ID,
    SALES_BY_CONTRACT,
    ContractLayout,
)
from hopledger.plans.maintenance.key_layout import (
    SALES_BY_KEY,
    STOCK_BY_BEER,
    KeyLayout,
)
from hopledger.session import BLOCK_ROWS_SETTING
from hopledger.sources.releases import read_published, list_releases
from tests.support.datasets import (
    to_multiset,
    collect_sorted,
    query_duckdb,
    read_table,
    collect_rows,
    arrow_to_tuples,
)
from tests.support.stops import stop_at_release


def read_stored_rows(folder, name):
    return to_multiset(row.values() for row in read_table(folder, name))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def test_new_session_joins_bucketed_sales_and_contracts_without_shuffle(
    spark, tiny_data, out
):
    for _ in range(2):
        jobs.store_sales_by_contract(spark, tiny_data, out)
    new_session = spark.newSession()
    # Drop both tables from the catalog to simulate a new Spark application.
    for table in new_session.catalog.listTables(pattern="hopledger_*"):
        if out in new_session.sql(f"SHOW CREATE TABLE {table.name}").first()[0]:
            new_session.sql(f"DROP TABLE {table.name}")

    layout = ContractLayout(list_releases(new_session, out)[-1])
    for joined_df in (layout.lines_with_venue(), layout.totals()):
        plan = get_executed_plan(joined_df).toString()
        assert (
            "Exchange" not in plan
            and "SortMergeJoin" in plan
            and plan.count("Bucketed: true") == 2
        )
    source_columns = open_tables(spark, tiny_data)["transfer_line"].columns
    assert to_multiset(
        collect_rows(layout.lines_with_venue(), *source_columns)
    ) == read_stored_rows(tiny_data, "transfer_line")
    assert to_multiset(
        collect_rows(read_published(spark, out, CONTRACTS_BY_ID))
    ) == read_stored_rows(tiny_data, "contract")
    for report in (jobs.customer_activity, jobs.stock_cover):
        report_df = report(new_session, tiny_data, sales_layout=out)
        assert not re.search(
            r"hashpartitioning\([^\n]*(contract_id|document_id)",
            get_executed_plan(report_df).toString(),
        )
        assert collect_rows(report_df) == collect_rows(report(spark, tiny_data))


def test_skewed_contract_is_spread_across_files_instead_of_one_bucket(
    small_blocks, dataset, out
):
    lines = [dict(contract_id=i if i % 3 else 1) for i in range(2, 400)] + [
        dict(contract_id=-5)
    ] * 100
    data = dataset(
        contract=[dict(kind="delivery", partner_id=9)] * 300, transfer_line=lines
    )
    totals_df = jobs.store_sales_by_contract(small_blocks, data, out, buckets=8)
    assert to_multiset(collect_rows(totals_df)) == to_multiset(
        arrow_to_tuples(
            query_duckdb(data, jobs.get_cross_check_sql(jobs.store_sales_by_contract))
        )
    )
    assert list_releases(small_blocks, out)[0].notes["busy_contracts"] == [-5, 1]
    rows_per_file_df = (
        read_published(small_blocks, out, SALES_BY_CONTRACT)
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(collect_rows(rows_per_file_df, "count")) < (60,)


def test_point_lookup_skips_most_row_groups(spark, small_data, out):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "100")
    KeyLayout.store(open_tables(session, small_data), out)
    layout = KeyLayout.open(spark, out)
    lines = read_table(small_data, "transfer_line")
    stock = read_table(small_data, "warehouse_stock")
    assert to_multiset(
        collect_rows(layout.release.read(SALES_BY_KEY))
    ) == read_stored_rows(small_data, "transfer_line")
    assert to_multiset(
        collect_rows(layout.release.read(STOCK_BY_BEER))
    ) == read_stored_rows(small_data, "warehouse_stock")

    for lookup, table, key in (
        (layout.lines_of_documents, lines, "document_id"),
        (layout.lines_of_beers, lines, "beer_id"),
        (layout.stock_of_beers, stock, "beer_id"),
    ):
        lookup_id, expected_count = Counter(row[key] for row in table).most_common()[20]
        result_df = lookup([lookup_id])
        assert len(result_df.collect()) == expected_count
        assert get_executed_plan(result_df).collectLeaves().head().metrics().apply(
            "numOutputRows"
        ).value() <= min(600, len(table) / 4)


def test_lookup_accepts_duplicate_and_out_of_range_ids(spark, dataset):
    data = dataset(
        transfer_line=[{}, dict(beer_id=2), dict(document_id=2, beer_id=2)],
        warehouse_stock=[{}],
    )
    result_df = jobs.lookup_by_document_or_beer(
        spark, data, document_ids=[2, 2, 2**40], beer_ids=[1]
    )
    expected = [("beer", 1, 1), ("document", 2, 2), ("stock", None, 1)]
    assert collect_sorted(result_df, "lookup", "document_id", "beer_id") == expected


def test_delete_by_month_rewrites_only_affected_partitions(spark, dataset, out):
    lines = [
        dict(contract_id=i, transfer_date=f"2026-0{i // 2}-15") for i in range(2, 10)
    ]
    data = dataset(transfer_line=lines, payment=[dict(kind="incoming", contract_id=4)])

    def cancel_and_get_written_months(*contract_ids):
        request_tables = open_tables(
            spark,
            dataset(
                request_log=[dict(kind="cancel", contract_id=n) for n in contract_ids]
            ),
        )
        tables = open_tables(spark, [data, out]).replacing(
            request_log=request_tables["request_log"]
        )
        jobs.delete_documents(spark, tables, out, by_month=True)
        partition_dirs = Path(out).glob(
            f"{list_releases(spark, out)[-1].name}/*transfer_line.parquet/*=*"
        )
        return sorted(partition_dir.name[-2:] for partition_dir in partition_dirs)

    assert cancel_and_get_written_months(2) == ["01", "02", "03", "04"]
    with stop_at_release(out, 2), pytest.raises(InterruptedError):
        cancel_and_get_written_months(9)
    assert cancel_and_get_written_months(3, 4) == ["02"]
    updated_tables = open_tables(spark, [data, out]).verified(
        "transfer_line", "payment"
    )
    assert to_multiset(collect_rows(updated_tables["transfer_line"])) == to_multiset(
        row.values() for row in read_table(data, "transfer_line")[3:]
    )
    assert updated_tables["payment"].isEmpty()


def test_each_task_writes_about_one_block_of_lines_or_stock(spark, dataset, out):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "50")
    lines = [dict(document_id=i, beer_id=max(1, i - 400)) for i in range(600)]
    data = dataset(
        transfer_line=lines + lines[:50],
        warehouse_stock=[dict(beer_id=i) for i in range(600)],
    )
    release = KeyLayout.store(open_tables(session, data), out).release
    for name in (SALES_BY_KEY, STOCK_BY_BEER):
        rows_per_file = [
            count
            for _, count in collect_rows(
                release.read(name).groupBy("_metadata.file_path").count()
            )
        ]
        assert sum(rows_per_file) == 600 and max(rows_per_file) <= 100
