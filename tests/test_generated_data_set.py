from collections import Counter

import pytest

from hopledger import jobs, open_tables
from hopledger.plans.quality.constraints import (
    ConstraintViolation,
    require_valid,
    write_validated,
)
from hopledger.sources.releases import list_releases
from hopledger.sources.schema import TABLES
from tests.support.datasets import query_duckdb, read_table, collect_rows

DATASET_SIZES = dict(
    breweries=3, venues=5, beers=8, warehouses=2, purchases=6, sales=20
)


@pytest.fixture(scope="module")
def generated(spark, empty_data, tmp_path_factory):
    out = tmp_path_factory.mktemp("generated")
    summary = collect_rows(
        jobs.generate_data_set(spark, empty_data, out, **DATASET_SIZES)
    )
    return out / "release-00000001", {
        (name, kind): metrics for name, kind, *metrics in summary
    }


def test_document_counts_and_totals_reconcile(generated):
    _, summary = generated
    counts = {key: count for key, (count, _) in summary.items()}
    assert [
        counts["partner", "brewery"],
        counts["partner", "venue"],
        counts["employee", "all"],
    ] == [3, 5, 4]
    assert counts["contract", "purchase"] == 6
    assert counts["plan_item", "instalment"] == counts["payment", "outgoing"] == 12
    assert counts["payment", "incoming"] == counts["contract", "delivery"] == 20
    assert summary["invoice_line", "all"] == summary["contract_item", "purchase"]
    assert (
        summary["transfer_line", "all"]
        == summary["plan_item", "delivery"]
        == summary["contract_item", "delivery"]
    )


@pytest.mark.parametrize(
    "job",
    [job for job in jobs.JOBS_BY_AREA["quality"] if "profiles" not in job.__module__],
)
def test_generated_data_passes_quality_checks(generated, job):
    assert not query_duckdb(generated[0], jobs.get_cross_check_sql(job))


def test_prices_and_stock_are_consistent_with_documents(generated):
    folder, expected_stock = generated[0], Counter()
    for name, sign in (("invoice_line", 1), ("transfer_line", -1)):
        for line in read_table(folder, name):
            expected_stock[line["warehouse_id"], line["beer_id"]] += (
                sign * line["quantity"]
            )
    actual_stock = {
        (row["warehouse_id"], row["beer_id"]): row["quantity"]
        for row in read_table(folder, "warehouse_stock")
    }
    assert +Counter(actual_stock) == +expected_stock

    refreshed = query_duckdb(
        folder, jobs.get_cross_check_sql(jobs.refresh_catalog_prices)
    ).to_pylist()
    prices = {
        beer["beer_id"]: beer["wholesale_price_rub"]
        for beer in read_table(folder, "beer")
    }
    assert prices == {
        beer["beer_id"]: beer["wholesale_price_rub"] for beer in refreshed
    }
    assert all(
        line["actual_price"] == prices[line["beer_id"]]
        for line in read_table(folder, "transfer_line")
    )


def test_same_seed_generates_same_rows_regardless_of_partitioning(
    small_blocks, empty_data, generated, tmp_path
):
    jobs.generate_data_set(small_blocks, empty_data, tmp_path, **DATASET_SIZES)
    for name in TABLES:
        assert read_table(tmp_path / "release-00000001", name) == read_table(
            generated[0], name
        )


def test_rejects_dataset_with_constraint_violations(spark, dataset):
    with pytest.raises(ConstraintViolation, match="capacity.*copies"):
        require_valid(
            open_tables(
                spark,
                dataset(
                    warehouse=[dict(capacity=0)], employee=[dict(employee_id=1)] * 2
                ),
            )
        )


def test_row_level_violations_are_counted_on_write_and_block_release(
    spark, dataset, out, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "agg",
        lambda *_: pytest.fail("the row rules need no scan of their own"),
    )
    venue = dict(venue_type="pb", partner_name="x" * 301)
    tables = open_tables(
        spark, dataset(warehouse=[dict(capacity=0), dict(code=None)], partner=[venue])
    )
    with pytest.raises(ConstraintViolation) as exc_info, tables.publishing(
        out, job="copy"
    ) as release:
        write_validated(release, {name: tables[name] for name in TABLES})
    for violation in (
        "capacity is out of range",
        "code is missing",
        "venue_type is unknown",
        "partner_name is too long",
    ):
        assert f"{violation}': 1" in str(exc_info.value)
    assert not list_releases(spark, out)
