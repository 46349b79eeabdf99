from collections import Counter
from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from hopledger import jobs, open_tables
from hopledger.operators.changes import append_rows
from hopledger.plans.loading.cascade import delete_cascade
from hopledger.plans.loading.enforcement import with_defaults
from hopledger.plans.loading.folding import denormalize_tables
from hopledger.plans.loading.normal_form import NORMALIZED_TABLES
from hopledger.plans.measures import PLAN_ITEM_KEY
from hopledger.sources.releases import read_published, list_releases
from hopledger.sources.schema import TABLES
from hopledger.sources.tables import SchemaMismatchError
from tests.support.datasets import to_multiset, collect_sorted, read_table, collect_rows

TARGET_TABLES = {
    "employee": ["employee"],
    "warehouse": ["warehouse"],
    "partner": ["brewery", "venue"],
    "beer": ["beer"],
    "warehouse_stock": ["warehouse_stock"],
    "contract": ["purchase_contract", "delivery_contract"],
    "contract_item": ["purchase_contract_item", "delivery_contract_item"],
    "plan_item": ["payment_plan_item", "delivery_plan_item"],
    "payment": ["outgoing_payment", "incoming_payment"],
    "invoice_line": ["invoice_item"],
    "transfer_line": ["transfer_document_item"],
}


@pytest.fixture(scope="module")
def normalized(small_blocks, odd_data, tmp_path_factory):
    """Build the normalized tables and return their release directory and the job summary."""
    output_dir = tmp_path_factory.mktemp("normalized")
    summary = collect_rows(
        jobs.build_normalized_schema(small_blocks, odd_data, output_dir)
    )
    return output_dir / "release-00000001", summary


def test_loaded_and_quarantined_rows_add_up_to_input(spark, odd_data, out):
    jobs.load_master_data(spark, odd_data, out)
    for name in ("employee", "warehouse", "partner", "beer"):
        quarantined_df = read_published(spark, out, f"quarantined_{name}").drop(
            "outcome"
        )
        written_df = read_published(spark, out, name).union(quarantined_df)
        assert to_multiset(collect_rows(written_df)) == to_multiset(
            collect_rows(open_tables(spark, odd_data)[name])
        )


@pytest.mark.parametrize(
    "job",
    [jobs.load_master_data, jobs.load_purchase_documents, jobs.load_sales_documents],
)
def test_reloading_loaded_rows_is_lossless(spark, tiny_data, out, job):
    loaded = collect_rows(job(spark, tiny_data, out).where("outcome = 'loaded'"))
    assert to_multiset(collect_rows(job(spark, [tiny_data, out]))) == to_multiset(
        loaded
    )


def test_normalized_tables_satisfy_database_constraints(normalized):
    release_dir, _ = normalized
    with duckdb.connect() as conn:
        for name, table in NORMALIZED_TABLES.items():
            columns = []
            for column, field in table.fields.items():
                clauses = {
                    "NOT NULL": field.required,
                    "UNIQUE": field.unique,
                    f"CHECK (length({column}) <= {field.max_length})": field.max_length,
                    f"CHECK ({column} {field.check})".format(year=2026): field.check,
                    f"CHECK ({column} IN {field.allowed})": field.allowed,
                    f"REFERENCES {field.parent} (id)": field.parent,
                }
                columns.append(
                    " ".join(
                        [
                            column,
                            field.data_type.simpleString(),
                            *filter(clauses.get, clauses),
                        ]
                    )
                )
            conn.execute(
                f"CREATE TABLE {name} ({', '.join(columns)}, PRIMARY KEY ({', '.join(table.key)}))"
            )
            conn.execute(
                f"INSERT INTO {name} FROM '{release_dir}/{name}.parquet/*.parquet'"
            )
            assert conn.execute(f"SELECT count(*) FROM {name}").fetchone()[0] > 0, name
        mismatched_totals_sql = """SELECT id FROM invoice LEFT JOIN invoice_item ON id = invoice_id GROUP BY id, total_rub
                          HAVING total_rub <> round(coalesce(sum(quantity * price_rub), 0), 2)"""
        assert conn.execute(mismatched_totals_sql).fetchall() == []


def test_normalization_accounts_for_every_source_row(normalized, odd_data):
    row_counts = Counter()
    for name, _, count in normalized[1]:
        row_counts[name] += count
    for source, targets in TARGET_TABLES.items():
        assert sum(row_counts[name] for name in targets) == len(
            read_table(odd_data, source)
        ), source


def test_normalized_export_round_trips_to_source_rows(
    spark, normalized, odd_data, tmp_path, out
):
    release_dir, summary = normalized
    with duckdb.connect() as conn:
        for name in NORMALIZED_TABLES:
            conn.execute(
                f"COPY (FROM '{release_dir}/{name}.parquet/*.parquet') TO '{tmp_path}/{name}.csv'"
            )
    jobs.import_table_files(spark, tmp_path, out)
    counts = dict(collect_rows(list_releases(spark, out)[0].row_counts()))
    loaded = {name: count for name, outcome, count in summary if outcome == "loaded"}
    assert counts.pop("imported_key") == sum(
        counts[name] for name in ("partner", "contract", "payment", "plan_item")
    )
    assert (
        counts.pop("empty_document")
        <= loaded["invoice"] + loaded["transfer_document"] + loaded["delivery_plan"]
    )
    assert counts == {
        source: sum(loaded[name] for name in targets)
        for source, targets in TARGET_TABLES.items()
    }

    # The normalized schema has no recorded_at column and renumbers plan items.
    views = {
        "employee": lambda tables: tables["employee"],
        "warehouse": lambda tables: tables["warehouse"],
        "beer": lambda tables: tables["beer"],
        "breweries": lambda tables: tables.breweries(
            "partner_name", "country", "city", "latitude", "founded_year"
        ),
        "venues": lambda tables: tables.venues(
            "partner_name", "street", "longitude", "phone", "venue_type"
        ),
        "purchases": lambda tables: tables.purchase_contracts(
            "partner_id", "total_amount_usd", "is_paid"
        ),
        "sales": lambda tables: tables.delivery_contracts(
            "partner_id", "contract_date", "end_date"
        ),
        "items": lambda tables: tables["contract_item"],
        "receipts": lambda tables: tables["invoice_line"].drop("recorded_at"),
        "shipments": lambda tables: with_due_date(
            tables, tables["transfer_line"].drop("recorded_at")
        ),
        "paid": lambda tables: with_due_date(
            tables,
            tables["payment"].selectExpr(
                "payment_id", "contract_id", "amount", "explode(item_nos) AS item_no"
            ),
        ),
    }
    original = open_tables(spark, odd_data)
    denormalized = open_tables(spark, f"{out}/release-00000001").verified(*TABLES)
    for name, view in views.items():
        assert (
            set()
            < set(collect_rows(view(denormalized)))
            <= set(collect_rows(view(original)))
        ), name


def test_empty_export_imports_as_empty_dataset(spark, tmp_path, out):
    for name, table in NORMALIZED_TABLES.items():
        pq.write_table(
            to_arrow_schema(table.schema).empty_table(), tmp_path / f"{name}.parquet"
        )
    totals_df = jobs.import_table_files(spark, tmp_path, out)
    assert set(collect_rows(totals_df, "row_count", "null_count", "control_total")) == {
        (0, 0, 0)
    }
    open_tables(spark, f"{out}/release-00000001").verified(*TABLES)


def with_due_date(tables, documents_df):
    return documents_df.join(
        tables["plan_item"].select(*PLAN_ITEM_KEY, "due_date"), PLAN_ITEM_KEY
    ).drop("item_no")


def test_defaults_apply_only_to_missing_columns(spark):
    input_df = spark.range(1).selectExpr(
        "id", "1 AS position_id", "'Somebody' AS full_name"
    )
    today = date(2026, 3, 29)
    assert collect_rows(with_defaults(input_df, "employee", today)) == [
        (0, 1, "Somebody", None, None, today, None, True)
    ]
    assert collect_rows(
        with_defaults(input_df.selectExpr("*", "NULL AS is_active"), "employee", today),
        "is_active",
    ) == [(None,)]
    with pytest.raises(SchemaMismatchError, match="full_name"):
        with_defaults(input_df.drop("full_name"), "employee", today)


def test_denormalization_resolves_purchase_and_sales_id_collisions(spark):
    tables = {
        name: spark.createDataFrame([], table.schema)
        for name, table in NORMALIZED_TABLES.items()
    }
    seed_df = spark.range(1, 2).selectExpr(
        "id", "id AS brewery_id", "id AS venue_id", "id AS contract_id"
    )
    required_cols = (
        "manager_id",
        "beer_id",
        "quantity",
        "price_rub",
        "is_paid",
        "is_completed",
        "name",
    )
    date_exprs = [
        f"DATE '2026-03-01' AS {name}" for name in ("contract_date", "start_date")
    ]
    seed_df = seed_df.selectExpr(
        "*", *[f"1 AS {name}" for name in required_cols], *date_exprs
    )
    for name in (
        "brewery",
        "venue",
        "purchase_contract",
        "delivery_contract",
        "delivery_contract_item",
    ):
        tables[name] = append_rows(tables[name], seed_df)
    denormalized = denormalize_tables(tables)
    assert collect_sorted(denormalized["partner"], "partner_id", "kind") == [
        (1, "brewery"),
        (2, "venue"),
    ]
    assert collect_sorted(
        denormalized["contract"], "contract_id", "kind", "partner_id"
    ) == [(1, "purchase", 1), (2, "delivery", 2)]
    assert collect_rows(denormalized["contract_item"], "contract_id") == [(2,)]

    tables["beer"] = append_rows(tables["beer"], seed_df.replace(1, 2, "brewery_id"))
    assert collect_sorted(
        denormalize_tables(tables)["partner"], "partner_id", "kind"
    ) == [(1, "brewery"), (3, "venue")]


def test_delete_cascades_unless_blocked_by_foreign_key(spark):
    rows_by_table = {
        "delivery_contract": [dict(id=n) for n in (1, 2, 3, 4)],
        "delivery_contract_item": [
            dict(contract_id=n, beer_id=1) for n in (1, 2, 3, 4)
        ],
        "delivery_plan": [dict(id=10 + n, contract_id=n) for n in (1, 2)],
        "delivery_plan_item": [dict(id=20 + n, plan_id=10 + n) for n in (1, 2)],
        "incoming_payment": [dict(id=1, contract_id=3)],
        "incoming_payment_item": [dict(payment_id=1, plan_item_id=22)],
    }
    tables = {
        name: spark.createDataFrame(rows_by_table.get(name, []), table.schema)
        for name, table in NORMALIZED_TABLES.items()
    }
    remaining, blocked_df = delete_cascade(tables, "delivery_contract", spark.range(4))
    assert collect_sorted(blocked_df, "id") == [(2,), (3,)]
    assert {
        name: sorted(row[0] for row in collect_rows(df))
        for name, df in remaining.items()
    } == {
        "delivery_contract": [2, 3, 4],
        "delivery_contract_item": [2, 3, 4],
        "delivery_plan": [12],
        "delivery_plan_item": [22],
    }


def test_unknown_beer_id_does_not_orphan_installment(spark, dataset):
    data = dataset(
        employee=[{}],
        partner=[dict(kind="brewery")],
        contract=[dict(total_amount_usd=10, exchange_rate=90)],
        plan_item=[dict(due_date="2026-04-01", amount_usd=10, beer_id=99)],
        payment=[dict(item_nos=[1], exchange_rate=90, purchase_type="order")],
    )
    outcomes = collect_sorted(
        jobs.load_purchase_documents(spark, data), "table_name", "outcome"
    )
    assert outcomes == [
        ("contract", "loaded"),
        ("payment", "loaded"),
        ("plan_item", "loaded"),
    ]
