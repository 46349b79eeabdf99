"""Helpers to write small datasets and read results. All people, companies and documents in the tests are fictional."""

from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hopledger.sources.schema import TABLES

DEFAULT_DATE = "2026-03-01"
DEFAULT_RECORDED_AT = "2026-03-01T12:00:00"

# Defaults for non-nullable columns, so each test only specifies the values relevant to it.
DEFAULTS = {
    "employee": dict(
        position_code="accountant",
        full_name="Somebody",
        hire_date="2020-01-01",
        is_active=True,
    ),
    "warehouse": dict(code="WH", capacity=1000),
    "partner": dict(kind="venue", partner_name="Somewhere"),
    "beer": dict(brewery_id=1, beer_name="Something"),
    "warehouse_stock": dict(warehouse_id=1, beer_id=1, quantity=0),
    "contract": dict(
        kind="purchase",
        partner_id=1,
        manager_id=1,
        contract_date=DEFAULT_DATE,
        is_paid=False,
        is_completed=False,
    ),
    "contract_item": dict(contract_id=1, beer_id=1, quantity=100, price=5),
    "plan_item": dict(contract_id=1, item_no=1, kind="instalment"),
    "payment": dict(
        kind="outgoing",
        contract_id=1,
        accountant_id=1,
        payment_date=DEFAULT_DATE,
        amount=1,
        recorded_at=DEFAULT_RECORDED_AT,
    ),
    "invoice_line": dict(
        beer_id=1,
        contract_id=1,
        warehouse_id=1,
        invoice_date=DEFAULT_DATE,
        quantity=1,
        price_usd=5,
        price_rub=450,
        recorded_at=DEFAULT_RECORDED_AT,
    ),
    "transfer_line": dict(
        beer_id=1,
        contract_id=1,
        item_no=1,
        warehouse_id=1,
        sales_manager_id=1,
        transfer_date=DEFAULT_DATE,
        quantity=1,
        actual_price=100,
        recorded_at=DEFAULT_RECORDED_AT,
    ),
    "request_log": dict(request_date=DEFAULT_DATE, recorded_at=DEFAULT_RECORDED_AT),
}


def _cast_value(value, data_type):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value


def write_table(path, name, rows):
    """Write dicts as a Parquet source table. A row's ID and a request's `call_id` default to its 1-based position."""
    schema = to_arrow_schema(TABLES[name].schema)
    filled_rows = [
        {schema.names[0]: position, "call_id": position, **DEFAULTS[name], **row}
        for position, row in enumerate(rows, 1)
    ]
    typed_rows = [
        {field.name: _cast_value(row.get(field.name), field.type) for field in schema}
        for row in filled_rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_dataset(dataset_dir, **tables):
    for name in TABLES:
        write_table(dataset_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return dataset_dir


def read_table(dataset_dir, name):
    """Read a table's rows as dicts, deduplicated and sorted by key."""
    rows_by_key = {
        tuple(row[column] for column in TABLES[name].key): row
        for row in pq.read_table(Path(dataset_dir) / f"{name}.parquet").to_pylist()
    }
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def query_duckdb(dataset_dir, sql):
    """Run a DuckDB query against a dataset and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df, *columns):
    """Collect a DataFrame, or only the given columns, as tuples, preserving row order."""
    return arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_sorted(df, *columns):
    """Collect the given columns of a DataFrame as sorted tuples."""
    return collect_rows(df.select(*columns).orderBy(*columns))


def to_multiset(records):
    """Convert tuples to a multiset, rounding floats to nine significant digits and making lists hashable."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, record)) for record in records)


def to_decimals(*values):
    """Parse strings as decimals, preserving nulls."""
    return tuple(None if value is None else Decimal(value) for value in values)
