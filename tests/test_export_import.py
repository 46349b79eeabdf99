"""Test the stacked export import against a row-by-row reference implementation."""

import shutil
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hopledger import jobs, open_tables
from hopledger.business import TODAY
from hopledger.plans.loading.exports import STACKED_EXPORTS, _read_stacked_export
from hopledger.session import BLOCK_ROWS_SETTING
from hopledger.sources.schema import NOT_NULL_COLUMNS, TABLES
from hopledger.sources.tables import SchemaMismatchError
from tests.support.datasets import to_multiset, collect_rows
from tests.test_loading import TARGET_TABLES


@pytest.fixture(scope="module")
def export(small_data, tmp_path_factory):
    """Copy the export, adding one row from an unknown table to each file.

    Return the directory and the original rows, deduplicated and indexed by table and key.
    """
    folder = tmp_path_factory.mktemp("export")
    tables = defaultdict(dict)
    for name in STACKED_EXPORTS:
        table = pq.read_table(small_data / f"{name}.parquet")
        unknown_row = pa.Table.from_pylist(
            [dict(id=1, parent_id=1, item_id=1, table_name="Beer")], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, unknown_row]), folder / f"{name}.parquet"
        )
        for row in table.to_pylist():
            tables[row["table_name"]][
                row["id"] if "id" in row else (row["parent_id"], row["item_id"])
            ] = row
    return folder, tables


@pytest.fixture(scope="module")
def imported(spark, export, tmp_path_factory):
    out = tmp_path_factory.mktemp("imported")
    return out / "release-00000001", collect_rows(
        jobs.import_normalized_schema(spark, export[0], out).drop("contract_id")
    )


def get_expected_contracts(tables):
    def lookup(table, key, *required):
        row = tables[table].get(key, {})
        return row if None not in map(row.get, required) else {}

    def get_valid_rows(table, *required):
        return [
            row for key, row in tables[table].items() if lookup(table, key, *required)
        ]

    def get_plan_contract_id(item_id):
        return lookup(
            "delivery_plan", lookup("delivery_plan_item", item_id).get("plan_id")
        ).get("contract_id")

    item_counts = Counter()
    plan_counts = Counter()
    paid_amounts = Counter()
    moved_qty = Counter()
    paid_item_ids = defaultdict(set)
    for kind, price_col in (("purchase", "price_usd"), ("delivery", "price_rub")):
        item_counts.update(
            (kind, row["parent_id"])
            for row in get_valid_rows(f"{kind}_contract_item", "quantity", price_col)
        )
    plan_counts.update(
        ("purchase", row["contract_id"]) for row in get_valid_rows("payment_plan_item")
    )
    plan_counts.update(
        ("delivery", get_plan_contract_id(key)) for key in tables["delivery_plan_item"]
    )
    for row in get_valid_rows(
        "outgoing_payment", "accountant_id", "payment_date", "amount_usd"
    ):
        contract_key = "purchase", lookup(
            "payment_plan_item", row["payment_plan_item_id"]
        ).get("contract_id")
        paid_amounts[contract_key] += row["amount_usd"]
        paid_item_ids[contract_key].add(row["payment_plan_item_id"])
    for row in get_valid_rows("incoming_payment", "accountant_id", "amount"):
        paid_amounts["delivery", row["contract_id"]] += row["amount"]
    for payment_id, item_id in tables["incoming_payment_item"]:
        if lookup("incoming_payment", payment_id, "accountant_id", "amount").get(
            "contract_id"
        ) == get_plan_contract_id(item_id):
            paid_item_ids["delivery", get_plan_contract_id(item_id)].add(item_id)
    for row in get_valid_rows("invoice_item", "quantity", "price_usd", "price_rub"):
        moved_qty[
            "purchase",
            lookup("invoice", row["parent_id"], "warehouse_id").get("contract_id"),
        ] += row["quantity"]
    for row in get_valid_rows("transfer_document_item", "quantity", "actual_price"):
        header = lookup(
            "transfer_document", row["parent_id"], "warehouse_id", "sales_manager_id"
        )
        if header and header["contract_id"] == get_plan_contract_id(
            header["plan_item_id"]
        ):
            moved_qty["delivery", header["contract_id"]] += row["quantity"]

    for kind, partner_table, *required in (
        ("purchase", "brewery"),
        ("delivery", "venue", "start_date"),
    ):
        for row in get_valid_rows(
            f"{kind}_contract", f"{partner_table}_id", "manager_id", *required
        ):
            key, partner = (kind, row["id"]), lookup(
                partner_table, row[f"{partner_table}_id"], "name"
            )
            header = (
                *key,
                row["start_date"] or row["contract_date"] or TODAY,
                bool(row["is_paid"]),
                partner.get("name"),
            )
            country = lookup("country", partner.get("country_id"))
            address = lookup("address", partner.get("address_id"))
            position = lookup(
                "position_dir", lookup("employee", row["manager_id"]).get("position_id")
            )
            totals = (
                item_counts[key],
                plan_counts[key],
                paid_amounts[key],
                len(paid_item_ids[key]),
                moved_qty[key],
            )
            yield *header, country.get("name"), address.get("city"), position.get(
                "code"
            ), *totals


def test_imported_contracts_match_reference(export, imported):
    assert imported[1] and to_multiset(imported[1]) == to_multiset(
        get_expected_contracts(export[1])
    )


def test_output_tables_satisfy_constraints_and_row_counts_reconcile(
    spark, export, imported
):
    folder = imported[0]
    open_tables(spark, folder).verified(*TABLES)
    rejected_counts = Counter(
        pq.read_table(folder / "set_aside_row.parquet")["table_name"].to_pylist()
    )
    assert rejected_counts["Beer"] == len(STACKED_EXPORTS)
    for name, sources in TARGET_TABLES.items():
        written, key = pq.read_table(folder / f"{name}.parquet"), TABLES[name].key
        assert not any(
            written[column].null_count for column in (*key, *NOT_NULL_COLUMNS[name])
        )
        assert len(written.group_by(key).aggregate([])) == len(written)
        assert len(written) == sum(
            len(export[1][source]) - rejected_counts[source] for source in sources
        )


def test_reports_invoices_without_items(export, imported):
    empty_invoices = pq.read_table(
        imported[0] / "empty_document.parquet", filters=[("table_name", "=", "invoice")]
    )
    ids_with_items = {invoice_id for invoice_id, _ in export[1]["invoice_item"]}
    assert (
        set(empty_invoices["source_id"].to_pylist())
        == export[1]["invoice"].keys() - ids_with_items
    )


def test_rejects_export_with_schema_mismatch(spark, export, tmp_path):
    folder = shutil.copytree(export[0], tmp_path / "export")
    path = folder / "export_line.parquet"
    pq.write_table(pq.read_table(path).drop_columns("quantity"), path)
    with pytest.raises(SchemaMismatchError, match="export_line"):
        jobs.import_normalized_schema(spark, folder)


def test_each_task_deduplicates_about_one_block(spark, tiny_data, tmp_path):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "100")
    records = [dict(id=i % 1000, table_name="invoice") for i in range(1200)]
    schema = pq.read_schema(tiny_data / "export_document.parquet")
    pq.write_table(
        pa.Table.from_pylist(records, schema), tmp_path / "export_document.parquet"
    )
    staged_df = _read_stacked_export(open_tables(session, tmp_path), "export_document")
    rows_per_file = [
        count
        for _, count in collect_rows(staged_df.groupBy("_metadata.file_path").count())
    ]
    assert sum(rows_per_file) == 1000 and max(rows_per_file) <= 150
