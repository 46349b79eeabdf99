"""Compare each job's output with its reference SQL on realistic, edge-case and empty datasets."""

import pytest

from hopledger.jobs import JOBS, get_cross_check_sql
from tests.support.datasets import to_multiset, query_duckdb, arrow_to_tuples

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_cross_check_sql(job)]
JOBS_READING_OTHER_TABLES = [
    "import_normalized_schema",
    "import_table_files",
    "receive_nested_receipts",
]
JOBS_WITHOUT_SQL = [
    name for name in JOBS if name not in JOBS_WITH_SQL + JOBS_READING_OTHER_TABLES
]
REPORT_JOBS = [
    "stock_cover",
    "product_profitability",
    "payables_calendar",
    "product_supply_profile",
    "customer_activity",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_job_matches_reference_sql(request, job_result, data, name):
    expected = query_duckdb(
        request.getfixturevalue(data), get_cross_check_sql(JOBS[name])
    )
    assert job_result.column_names == expected.column_names
    assert to_multiset(arrow_to_tuples(job_result)) == to_multiset(
        arrow_to_tuples(expected)
    )
    if name in REPORT_JOBS:
        assert arrow_to_tuples(job_result) == arrow_to_tuples(expected)
    assert len(expected) or data == "empty_data"


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty_data"])
def test_job_without_sql_handles_empty_tables(job_result, data, name):
    expected_row_counts = {
        "generate_dimensions": 5,
        "build_normalized_schema": 1,
        "generate_data_set": 1,
    }
    assert len(job_result) == expected_row_counts.get(name, 0)
