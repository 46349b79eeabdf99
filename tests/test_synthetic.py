from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, datediff, get

from hopledger import jobs, open_tables
from hopledger.business import VENUE_TYPES
from hopledger.sources.releases import read_published
from tests.support.datasets import to_multiset, to_decimals, collect_rows


def get_min_max(df, column):
    return collect_rows(df.agg(F.min(column), F.max(column)))[0]


@pytest.fixture
def master_data(dataset):
    return dataset(
        employee=[
            dict(position_code=code)
            for code in ("director", "purchase_manager", "sales_manager", "accountant")
        ],
        warehouse=[dict(warehouse_id=n, code=f"WH{n}") for n in (3, 70)],
        partner=[
            dict(
                partner_id=n * n, kind="brewery" if n < 3 else "venue", country="Чехия"
            )
            for n in range(1, 7)
        ],
        beer=[
            dict(beer_id=10**n, style="Ale", alcohol_pct=5, wholesale_price_rub=price)
            for n, price in enumerate((None, 0, 120, 250, 410))
        ],
        warehouse_stock=[
            dict(warehouse_id=3, quantity=10**8),
            dict(warehouse_id=70, quantity=5),
        ],
    )


def assert_valid(spark, source):
    checks = (
        jobs.check_not_null,
        jobs.check_value_rules,
        jobs.check_enums,
        jobs.check_unique_keys,
    )
    audits = (
        jobs.check_foreign_keys,
        jobs.audit_contract_totals,
        jobs.prepayment_breaches,
        jobs.signer_role_breaches,
    )
    for check in checks + audits:
        assert collect_rows(check(spark, source)) == [], check.__name__


def test_generated_dimensions_have_realistic_row_counts_and_valid_values(
    spark, medium_data
):
    dimensions_pdf = jobs.generate_dimensions(spark, medium_data).toArrow().to_pandas()
    expected_counts = dict(
        address=4865, brewery=600, venue=4200, beer=5000, warehouse=60
    )
    entities = dict(list(dimensions_pdf.groupby("entity")))
    for entity, row_count in expected_counts.items():
        assert sorted(entities[entity].entity_id) == list(range(1, row_count + 1))
        parent_ids = entities[entity].parent_id
        assert (
            parent_ids.between(
                1, expected_counts["brewery" if entity == "beer" else "address"]
            ).all()
            or entity == "address"
        )
    assert dimensions_pdf.label.str.len().min() > 0 and entities["beer"].label.is_unique
    assert (
        entities["warehouse"].label.is_unique
        and entities["warehouse"].label.str.startswith("WH-").all()
    )
    assert set(entities["venue"].venue_type) == set(VENUE_TYPES)
    expected_ranges = [
        ("address", "latitude", 50, 70),
        ("address", "longitude", 30, 80),
        ("brewery", "founded_year", 1800, 2010),
        ("warehouse", "capacity", 5000, 100_000),
        ("beer", "alcohol_pct", 3, 12),
        ("beer", "price_usd", 1.5, 8),
    ]
    for entity, column, low, high in expected_ranges:
        values = entities[entity][column].astype(float)
        assert (
            values.between(low, high).all()
            and dimensions_pdf[column].count() == expected_counts[entity]
        )
        assert values.mean() == pytest.approx(
            (low + high) / 2, abs=(high - low) / len(values) ** 0.5
        )


def test_generated_purchases_are_complete_and_pass_every_check(spark, master_data, out):
    lines_df = jobs.generate_purchases(spark, master_data, out, count=9000)
    assert get_min_max(lines_df, "contract_no") == (1, 9000)
    assert get_min_max(lines_df, "contract_date") == (
        date(2023, 1, 1),
        date(2025, 12, 31),
    )
    assert get_min_max(lines_df, datediff("invoice_date", "contract_date")) == (45, 90)
    assert get_min_max(lines_df, "quantity") == (100, 2000) and get_min_max(
        lines_df, "price_usd"
    ) == to_decimals("1.50", "7")
    size_counts = Counter(
        size
        for _, size in collect_rows(
            lines_df.groupBy("contract_no").agg(count_distinct("beer_id"))
        )
    )
    assert size_counts == {size: pytest.approx(3000, rel=0.05) for size in (2, 3, 4)}

    tables = open_tables(spark, [master_data, out])
    assert_valid(spark, tables)
    assert jobs.purchase_completion(spark, tables).where("NOT fully_received").isEmpty()
    assert jobs.stock_reconciliation(spark, tables).isEmpty()
    payments_df = tables["payment"].withColumn("item_no", get("item_nos", 0))
    payments_df = payments_df.join(tables["plan_item"], ["contract_id", "item_no"])
    assert payments_df.select("payment_id").distinct().count() == 18_000
    assert get_min_max(payments_df, datediff("due_date", "payment_date")) == (1, 3)


def test_generated_sales_are_complete_and_pass_every_check(spark, master_data, out):
    lines_df = jobs.generate_sales(spark, master_data, out, count=9000)
    assert get_min_max(lines_df, "start_date") == (date(2024, 1, 1), date(2025, 12, 31))
    expected_offsets = dict(
        end_date=(30, 180),
        payment_date=(-7, -1),
        planned_date=(5, 20),
        transfer_date=(10, 30),
    )
    assert {
        name: get_min_max(lines_df, datediff(name, "start_date"))
        for name in expected_offsets
    } == expected_offsets
    assert get_min_max(lines_df, "quantity") == (50, 500)
    assert get_min_max(lines_df.groupBy("contract_no").count(), "count") == (2, 3)
    assert dict(collect_rows(lines_df, "beer_id", "price_rub")) == {
        1: 300,
        10: 300,
        100: 120,
        1000: 250,
        10_000: 410,
    }

    tables = open_tables(spark, [master_data, out])
    assert_valid(spark, tables)
    assert (
        jobs.delivery_completion(spark, tables)
        .where("completed AND NOT flags_changed")
        .count()
        == 9000
    )
    [(shipped_quantity,)] = collect_rows(
        lines_df.where("warehouse_id = 3 AND beer_id = 1").agg(F.sum("quantity"))
    )
    stock_df = read_published(spark, out, "warehouse_stock")
    assert dict(collect_rows(stock_df, "warehouse_id", "quantity")) == {
        3: 10**8 - shipped_quantity,
        70: 0,
    }


def test_same_seed_generates_same_rows_regardless_of_partitioning(
    spark, small_blocks, small_data
):
    baseline_rows = to_multiset(collect_rows(jobs.generate_sales(spark, small_data)))
    assert (
        to_multiset(collect_rows(jobs.generate_sales(small_blocks, small_data)))
        == baseline_rows
    )
    assert (
        to_multiset(collect_rows(jobs.generate_sales(spark, small_data, seed=1)))
        != baseline_rows
    )


def test_items_per_contract_are_capped_at_catalogue_size(spark, dataset):
    data = dataset(
        warehouse=[{}], partner=[dict(kind="brewery")], beer=[{}], contract=[{}] * 7
    )
    assert to_multiset(
        collect_rows(jobs.generate_purchases(spark, data), "contract_no", "beer_id")
    ) == to_multiset((n, 1) for n in range(1, 8))
