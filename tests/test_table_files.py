from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hopledger import open_tables
from hopledger.plans.loading.table_files import (
    compute_control_totals,
    read_table_file,
    write_table_file,
)
from hopledger.sources.tables import SchemaMismatchError
from tests.support.datasets import collect_sorted, collect_rows

# Synthetic strings that a CSV round trip tends to corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a\t",
    '"',
    '""',
    'a "b", c\\',
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "#",
    "null",
    "\0",
    "Пиво 🍺",
]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, file_format):
    input_df = spark.createDataFrame(
        pa.table({"name": EDGE_CASE_STRINGS, "id": range(len(EDGE_CASE_STRINGS))})
    )
    write_table_file(input_df.coalesce(2), tmp_path, "country", file_format)
    assert collect_sorted(
        read_table_file(spark, tmp_path, "country"), "id", "name"
    ) == list(enumerate(EDGE_CASE_STRINGS))
    write_table_file(input_df.limit(0), tmp_path, "beer_style", file_format)
    assert read_table_file(spark, tmp_path, "beer_style").isEmpty()


def test_rejects_file_with_schema_mismatch(spark, tmp_path):
    (tmp_path / "country.csv").write_text("id,name,capital\n")
    (tmp_path / "address.csv").write_text("id,city,street\n1,Somewhere,Some Street\n")
    (tmp_path / "position_dir.csv").write_text("id,code,name\none,a,b\n")
    pq.write_table(
        pa.table({"id": ["1"], "name": ["Lager"]}), tmp_path / "beer_style.parquet"
    )
    for name in ("country", "address", "beer_style"):
        with pytest.raises(SchemaMismatchError, match=name):
            read_table_file(spark, tmp_path, name)
    assert read_table_file(spark, tmp_path, "address", allow_omitted=True).count() == 1
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_table_file(spark, tmp_path, "position_dir").collect()
    with pytest.raises(FileNotFoundError, match="venue"):
        read_table_file(spark, tmp_path, "venue")


def test_control_totals_sum_numbers_string_lengths_epoch_days_and_booleans(
    spark, dataset
):
    employees = [
        dict(full_name="Ян🍺", hire_date=date(1970, 1, 11)),
        dict(full_name=None, hire_date=date(1969, 12, 31)),
    ]
    totals_df = compute_control_totals(
        open_tables(
            spark, dataset(employee=employees, warehouse_stock=[dict(quantity=-1.5)])
        )
    )
    totals_by_column = {
        f"{table}.{column}": tuple(metrics)
        for table, column, *metrics in collect_rows(totals_df)
    }
    assert [
        totals_by_column[f"employee.{name}"]
        for name in ("full_name", "hire_date", "is_active", "phone")
    ] == [
        (2, 1, 3),
        (2, 0, 9),
        (2, 0, 2),
        (2, 2, 0),
    ]
    assert totals_by_column["warehouse_stock.quantity"] == (
        1,
        0,
        -1.5,
    ) and totals_by_column["beer.rating"] == (0, 0, 0)
    assert (
        not {
            "payment.item_nos",
            "plan_item.item_no",
            "beer.brewery_id",
            "request_log.kind",
        }
        & totals_by_column.keys()
    )
