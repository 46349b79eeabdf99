"""Tests for the jobs that allocate demand across supplies, checked against sequential implementations."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest

from hopledger import jobs, open_tables, read_published
from hopledger.operators import drawing
from hopledger.session import BLOCK_ROWS_SETTING
from tests.support.clerk import (
    ReferenceModel,
    haversine,
    round_half_up,
    located,
    all_positive,
)
from tests.support.datasets import (
    to_multiset,
    collect_sorted,
    read_table,
    collect_rows,
    arrow_to_tuples,
)

DATA_FIXTURES = ["small_data", "odd_data"]


def sort_warehouses_by_distance(model, origin):
    def distance_sort_key(site):
        return (
            haversine(origin, site) if located(origin) and located(site) else math.inf
        ), site["warehouse_id"]

    return [
        site["warehouse_id"]
        for site in sorted(model.find("warehouse"), key=distance_sort_key)
    ]


def split_demand(demand, supply_order, balances):
    """Return (part number, supply, amount, remaining balance) for each part of the demand, updating ``balances``."""
    parts = []
    for supply in supply_order:
        if demand and balances.get(supply, 0) > 0:
            allocated = min(demand, balances[supply])
            demand, balances[supply] = demand - allocated, balances[supply] - allocated
            parts.append((supply, allocated, balances[supply]))
    return [
        (part_no, *part)
        for part_no, part in enumerate(parts + [(None, demand, None)] * bool(demand), 1)
    ]


@pytest.mark.parametrize("name", ["split_purchases_over_warehouses"])
@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_purchases_overflow_to_next_nearest_warehouse(request, job_result, data, name):
    data_dir = request.getfixturevalue(data)
    model, expected = ReferenceModel(data_dir), []
    capacities = {
        site: capacity
        for site, capacity in model.rooms().items()
        if located(model.get("warehouse", site))
    }
    for purchase in (
        row for row in read_table(data_dir, "request_log") if row["kind"] == "place"
    ):
        brewery_id = (model.get("beer", purchase["beer_id"]) or {}).get("brewery_id")
        origin = model.get(
            "partner",
            (
                purchase["partner_id"]
                if purchase["purchase_type"] == "order"
                else brewery_id
            ),
        )
        if rejection_reason := (
            "bad_quantity"
            if not all_positive(purchase["quantity"])
            else None if located(origin) else "no_origin"
        ):
            expected.append((purchase["seq"], 1, rejection_reason, None, None, None))
            continue
        for part_no, site, *amounts in split_demand(
            purchase["quantity"], sort_warehouses_by_distance(model, origin), capacities
        ):
            expected.append(
                (
                    purchase["seq"],
                    part_no,
                    "no_room" if site is None else "placed",
                    site,
                    *amounts,
                )
            )
    assert expected and to_multiset(arrow_to_tuples(job_result)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", ["source_deliveries"])
@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_deliveries_consume_nearest_stock_in_due_date_order(
    request, job_result, data, name
):
    model = ReferenceModel(request.getfixturevalue(data))
    shipped = Counter()
    stock = {}
    expected = []
    for line in model.find("transfer_line"):
        shipped[line["contract_id"], line["item_no"], line["beer_id"]] += line[
            "quantity"
        ]
    for row in model.find("warehouse_stock"):
        stock.setdefault(row["beer_id"], {})[row["warehouse_id"]] = row["quantity"]
    for item in sorted(
        model.find("plan_item", kind="delivery"),
        key=lambda item: item["due_date"] or date.max,
    ):
        key, beer_id = (item["contract_id"], item["item_no"]), item["beer_id"]
        if (
            None not in (beer_id, item["quantity"])
            and (demand := item["quantity"] - shipped[*key, beer_id]) > 0
        ):
            customer = model.get(
                "partner", (model.get("contract", key[0]) or {}).get("partner_id")
            )
            parts = split_demand(
                demand,
                sort_warehouses_by_distance(model, customer),
                stock.get(beer_id, {}),
            )
            expected += [(*key, part_no, beer_id, *rest) for part_no, *rest in parts]
    assert expected and to_multiset(arrow_to_tuples(job_result)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", ["allocate_prepayments"])
@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_payments_are_allocated_to_referenced_deliveries_in_order(
    request, job_result, data, name
):
    model = ReferenceModel(request.getfixturevalue(data))
    owed = {}
    expected = []
    for item in model.find("plan_item", kind="delivery"):
        price = (
            model.get("contract_item", item["contract_id"], item["beer_id"]) or {}
        ).get("price")
        if all_positive(item["quantity"], price):
            owed[item["contract_id"], item["item_no"]] = round_half_up(
                item["quantity"] * price
            )
    for payment in sorted(
        model.find("payment", kind="incoming"), key=lambda row: row["payment_date"]
    ):
        contract_id, remaining = payment["contract_id"], payment["amount"]
        for item_no in sorted(
            {
                number
                for number in payment["item_nos"] or ()
                if (contract_id, number) in owed
            }
        ):
            allocated = max(min(remaining, owed[contract_id, item_no]), 0)
            remaining, owed[contract_id, item_no] = (
                remaining - allocated,
                owed[contract_id, item_no] - allocated,
            )
            expected.append(
                (
                    payment["payment_id"],
                    item_no,
                    contract_id,
                    allocated,
                    owed[contract_id, item_no],
                )
            )
        expected += [
            (payment["payment_id"], None, contract_id, remaining, None)
        ] * bool(remaining)
    assert expected and to_multiset(arrow_to_tuples(job_result)) == to_multiset(
        expected
    )


def test_repeated_supply_exhaustion_takes_at_most_three_passes_over_claims(
    spark, monkeypatch
):
    session = spark.newSession()
    rng = Random(5)
    row_counts = []
    original_tried = drawing._tried
    session.conf.set(BLOCK_ROWS_SETTING, 100)

    def record_row_count(claims_df, *args):
        if claims_df.sparkSession is session:
            row_counts.append(claims_df.count())
        return original_tried(claims_df, *args)

    monkeypatch.setattr(drawing, "_tried", record_row_count)
    claims = [
        dict(
            pool=pool, turn=seq, need=rng.randint(1, 9), visits=pool and list(range(12))
        )
        for seq, pool in enumerate(rng.choices([1, 2, 3, None], [80, 16, 2, 2], k=1300))
    ]
    balances = {
        pool: dict.fromkeys(range(12), amount)
        for pool, amount in ((1, 420), (2, 70), (3, 0))
    }
    supplies = [
        dict(pool=pool, supply=supply, left=balances[pool][supply])
        for pool in balances
        for supply in balances[pool]
    ]
    input_dfs = [
        session.createDataFrame(pa.Table.from_pylist(records))
        for records in (claims, supplies)
    ]
    allocations_df = drawing.allocate_supplies_in_order(*input_dfs, ["turn"])

    reference_allocations = (
        (
            claim,
            split_demand(
                claim["need"], claim["visits"] or (), balances.get(claim["pool"])
            ),
        )
        for claim in claims
    )
    expected = [
        (claim["turn"], *part)
        for claim, parts in reference_allocations
        for part in parts
    ]
    assert to_multiset(
        collect_rows(allocations_df, "turn", "part_no", "supply", "taken", "left_after")
    ) == to_multiset(expected)
    assert len(row_counts) > 5 and sum(row_counts) <= 3 * len(claims)


def test_source_deliveries_is_idempotent(spark, dataset, out):
    data = dataset(
        warehouse=[{}, {}],
        warehouse_stock=[dict(quantity=4), dict(warehouse_id=2, quantity=20)],
        plan_item=[
            dict(kind="delivery", item_no=beer_id, beer_id=beer_id, quantity=10)
            for beer_id in (1, 2)
        ],
        transfer_line=[{}],
    )
    for source in (data, data, [data, out]):
        jobs.source_deliveries(spark, source, out)
        assert collect_sorted(
            open_tables(spark, [data, out])["warehouse_stock"], "quantity"
        ) == [(0,), (15,)]
        assert collect_rows(
            read_published(spark, out, "unmet_delivery"), "item_no", "quantity"
        ) == [(2, 10)]


def test_unpaid_deliveries_include_those_not_referenced_by_any_payment(
    spark, dataset, out
):
    data = dataset(
        contract_item=[dict(price=10)],
        plan_item=[
            dict(kind="delivery", item_no=item_no, beer_id=1, quantity=10)
            for item_no in (1, 2, 3)
        ],
        payment=[dict(kind="incoming", item_nos=[2, 1, 1, None], amount=130)],
    )
    assert collect_sorted(
        jobs.allocate_prepayments(spark, data, out), "item_no", "allocated_rub"
    ) == [(1, 100), (2, 30)]
    assert collect_sorted(
        read_published(spark, out, "unpaid_delivery"), "item_no", "owed_rub"
    ) == [(2, 70), (3, 100)]


def test_blocks_are_sized_by_output_row_count(spark, monkeypatch):
    session = spark.newSession()
    block_sizes = []
    original_tried = drawing._tried
    session.conf.set(BLOCK_ROWS_SETTING, "1000")

    def record_block_sizes(df, *args):
        if df.sparkSession is session:
            block_sizes.extend(
                count for _, count in collect_rows(df.groupBy(drawing.BLOCK).count())
            )
        return original_tried(df, *args)

    monkeypatch.setattr(drawing, "_tried", record_block_sizes)
    claims_df = session.range(200).selectExpr(
        "id AS pool", "id AS turn", "70 AS need", "sequence(1L, 50L) AS visits"
    )
    supplies_df = claims_df.selectExpr("pool", "explode(visits) AS supply", "2 AS left")
    allocations_df = drawing.allocate_supplies_in_order(
        claims_df.repartition(40), supplies_df, ["turn"], every_visit=True
    )
    assert collect_rows(
        allocations_df.selectExpr("count(*)", "sum(taken)", "sum(left_after)")
    ) == [(10_000, 14_000, 6_000)]
    assert 50 * max(block_sizes) <= 2500


def test_block_is_processed_in_slices(monkeypatch):
    monkeypatch.setattr(drawing, "SLICE_ROWS", 7)
    pools = [None, *sorted([*range(20)] * 2)]
    claims = [
        dict(pool=pool, need=Decimal(5), visits=[1, 2, 3] if pool else None)
        for pool in pools
    ]
    balances = {
        pool: dict.fromkeys([1, 2, 3], Decimal(pool)) for pool in range(19, 0, -1)
    }
    supplies = [
        dict(pool=pool, supply=supply, left=balances[pool][supply])
        for pool in balances
        for supply in balances[pool]
    ]
    allocations = drawing._allocate_block(
        pa.Table.from_pylist(claims), pa.Table.from_pylist(supplies), False
    )

    reference_allocations = (
        (
            claim,
            split_demand(
                claim["need"], claim["visits"] or (), balances.get(claim["pool"])
            ),
        )
        for claim in claims
    )
    expected = [
        (claim["pool"], claim["need"], *part)
        for claim, parts in reference_allocations
        for part in parts
    ]
    assert [tuple(row.values()) for row in allocations.to_pylist()] == expected
    assert max(map(len, allocations.to_batches())) == 7
