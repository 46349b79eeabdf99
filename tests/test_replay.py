"""Test that the bulk replay matches a reference model that processes requests sequentially."""

import json
from unittest.mock import patch

import pytest

from hopledger import open_tables
from hopledger.business import REQUEST_KINDS
from hopledger.operators.changes import conform_to_schema
from hopledger.plans.replay import dependencies
from hopledger.plans.replay.job import replay_request_log
from hopledger.session import broadcast_bytes
from hopledger.sources.releases import list_releases
from hopledger.sources.schema import RECORD_TABLES, TABLES
from tests.support.clerk import ReferenceModel
from tests.support.datasets import to_multiset, collect_sorted, collect_rows
from tests.support.stops import stop_at_release


def assert_matches_reference(spark, data, out, journal_df):
    reference = ReferenceModel(data)
    assert to_multiset(collect_rows(journal_df, "seq", "outcome")) == to_multiset(
        reference.work().items()
    )
    tables = open_tables(spark, [data, out])
    for name in RECORD_TABLES:
        assert to_multiset(collect_rows(tables.unique_rows(name))) == to_multiset(
            row.values() for row in reference.find(name)
        ), name
    placements = [
        row
        for release in list_releases(spark, out)
        for row in collect_rows(release.read("placement"))
    ]
    assert dict(placements) == reference.placements


def test_interrupted_replay_resumes_to_same_final_state(spark, odd_data, out):
    with stop_at_release(out, 1, after_commit=True), pytest.raises(InterruptedError):
        replay_request_log(spark, odd_data, out, batches=2)
    assert len(list_releases(spark, out)) == 1

    journal_df = replay_request_log(spark, odd_data, out)
    assert_matches_reference(spark, odd_data, out, journal_df)
    assert {
        kind
        for (kind,) in collect_rows(journal_df.filter("outcome = 'applied'"), "kind")
    } == set(REQUEST_KINDS)

    assert replay_request_log(spark, odd_data, out).count() == journal_df.count()
    assert len(list_releases(spark, out)) == 2


def test_multi_block_replay_matches_reference(small_blocks, odd_data, out):
    assert_matches_reference(
        small_blocks, odd_data, out, replay_request_log(small_blocks, odd_data, out)
    )


def test_request_can_reference_id_created_by_earlier_request(spark, dataset, out):
    line = dict(
        kind="line", invoice_id=1, beer_id=2, quantity=5, price_usd=5, price_rub=450
    )
    data = dataset(
        warehouse=[{}],
        contract=[dict(exchange_rate=90)],
        contract_item=[dict(beer_id=1), dict(beer_id=2)],
        request_log=[
            line,
            dict(kind="dismiss", employee_id=1),
            dict(
                kind="receipt",
                contract_id=1,
                warehouse_id=1,
                beer_id=1,
                quantity=5,
                price_usd=5,
            ),
            dict(
                kind="hire",
                payload='{"full_name": "Newcomer", "position_code": "director"}',
            ),
            line,
            dict(kind="dismiss", employee_id=1),
        ],
    )
    journal_df = replay_request_log(spark, data, out)
    outcomes = [outcome for _, outcome in collect_sorted(journal_df, "seq", "outcome")]
    assert outcomes == ["not_in_contract", "employee_not_found", *["applied"] * 4]
    assert_matches_reference(spark, data, out, journal_df)


def replay_and_count_passes(spark, data, out):
    with patch.object(
        dependencies, "build_journal", wraps=dependencies.build_journal
    ) as build_journal_spy:
        return replay_request_log(spark, data, out), build_journal_spy.call_count


def test_many_dependent_request_pairs_take_two_passes_and_one_release(
    spark, dataset, out
):
    hire = dict(
        kind="hire", payload='{"full_name": "Newcomer", "position_code": "director"}'
    )
    data = dataset(
        request_log=[
            row
            for n in range(1, 1001)
            for row in (hire, dict(kind="dismiss", employee_id=n))
        ]
    )
    journal_df, num_passes = replay_and_count_passes(spark, data, out)
    assert (num_passes, len(list_releases(spark, out))) == (2, 1)
    assert_matches_reference(spark, data, out, journal_df)


def test_dependency_chains_and_overflowing_requests_match_reference(
    spark, dataset, out
):
    beer = dict(name="New", brewery="Brewer", style="Ale", alcohol_pct="5")
    contract_header = dict(
        brewery="Brewer", passport="1", total_amount_usd="10", exchange_rate="90"
    )
    base_fields = dict(
        employee_id=1,
        warehouse_id=1,
        item_no=1,
        deliveries=1,
        interval_days=1,
        purchase_type="order",
    )
    defaults = dict(
        base_fields,
        quantity=2,
        price_usd=5,
        price_rub=450,
        amount_usd=1,
        exchange_rate=90,
    )
    contract_referencing_kinds = dependencies.REFERENCING_KINDS["contract"]
    dependent_requests = [
        *[
            dict(defaults, kind=kind, contract_id=n, beer_id=2)
            for kind in contract_referencing_kinds
            for n in (1, 2, 3, 4)
        ],
        *[dict(defaults, kind="line", invoice_id=n, beer_id=2) for n in (1, 2)],
    ]
    orders = [
        dict(defaults, kind="buy", partner_id=1, beer_id=2),
        dict(defaults, kind="sell", partner_id=2, beer_id=2),
    ]
    data = dataset(
        employee=[dict(passport_number="1")],
        warehouse=[dict(latitude=1, longitude=1)],
        partner=[
            dict(kind="brewery", partner_name="Brewer", latitude=2, longitude=2),
            {},
        ],
        beer=[dict(style="Ale", wholesale_price_rub=1200)],
        request_log=[
            *orders,
            dict(kind="new_beer", payload=json.dumps(beer)),
            *dependent_requests,
            *[
                dict(order, beer_id=1, quantity=900_000_000, price_usd=2000)
                for order in orders
            ],
            *orders,
            dict(kind="new_contract", payload=json.dumps(contract_header)),
            dict(kind="place", beer_id=2, quantity=1),
            *dependent_requests * 2,
        ],
    )
    journal_df, num_passes = replay_and_count_passes(spark, data, out)
    assert num_passes == 3 and journal_df.filter("outcome = 'overflow'").count() == 2
    assert_matches_reference(spark, data, out, journal_df)


def test_highly_compressed_table_is_not_broadcast(spark, dataset, out, tmp_path):
    data = dataset(request_log=[dict(kind="rate", exchange_rate=90)])
    update_dir = tmp_path / "update"
    items_df = spark.range(300_000).selectExpr(
        "id AS contract_id", "id % 50 AS beer_id", "1 AS quantity", "1 AS price"
    )
    conform_to_schema(items_df, TABLES["contract_item"].schema).write.parquet(
        str(update_dir / "contract_item.parquet")
    )
    original_threshold = broadcast_bytes(spark)
    with patch.object(
        dependencies, "decide_batch", side_effect=InterruptedError
    ) as decide_batch_mock:
        with pytest.raises(InterruptedError):
            replay_request_log(spark, [data, update_dir], out)

    def is_broadcast(tables):
        joined_df = tables["request_log"].join(
            tables["contract_item"], "contract_id", "left"
        )
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert not is_broadcast(decide_batch_mock.call_args.args[0])
    assert (
        is_broadcast(open_tables(spark, [data, update_dir]))
        and broadcast_bytes(spark) == original_threshold
    )
