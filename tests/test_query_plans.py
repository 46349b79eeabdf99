"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from hopledger import jobs
from hopledger.session import BLOCK_ROWS_SETTING, DEFAULT_BLOCK_ROWS
from tests.support.datasets import collect_rows

LAZY_JOBS = [
    *jobs.JOBS_BY_AREA["reports"][:5],
    jobs.monthly_financials,
    jobs.payables_aging,
    jobs.exchange_gain_loss,
    jobs.reconcile_sales_contracts,
    jobs.customer_statement,
    jobs.sales_rollup,
    jobs.top_products_by_city,
    jobs.delivery_punctuality,
    jobs.price_at_current_rate,
    jobs.month_end_stock,
    jobs.moving_average_cost,
    jobs.nearest_warehouse,
    jobs.supplier_scorecard,
    jobs.stock_ledger,
    jobs.prepayment_breaches,
]


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    """Return a function that captures a job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(job, block_rows=DEFAULT_BLOCK_ROWS, **options):
        session.conf.set(BLOCK_ROWS_SETTING, block_rows)
        job(session, tiny_data, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(plan_of, job):
    assert not re.findall(r"Cartesian|Broadcast|Python|InArrow|InPandas", plan_of(job))


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_multi_block_plan_broadcasts_only_stock_ledger_carryovers(plan_of, job):
    plan = plan_of(job, block_rows=10)
    assert not re.findall(r"Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
    assert len(re.findall(r"\) BroadcastExchange", plan)) == (job is jobs.stock_ledger)


def test_multi_block_stock_ledger_scans_once_then_shuffles_only_carryovers(plan_of):
    plan = plan_of(jobs.stock_ledger, block_rows=10)
    assert "request_log" not in plan and len(re.findall(r"\) Exchange", plan)) == 2


@pytest.mark.parametrize(
    "store", [jobs.write_recent_sales_extract, jobs.cluster_sales_by_month]
)
def test_reports_on_stored_layout_match_source_prune_and_skip_deduplication(
    spark, tiny_data, out, plan_of, store
):
    store(spark, tiny_data, out)
    for report in (jobs.stock_cover, jobs.customer_activity):
        assert collect_rows(report(spark, tiny_data, sales_layout=out)) == collect_rows(
            report(spark, tiny_data)
        )
        plan = plan_of(report, sales_layout=out)
        assert "transfer_line" not in plan and "document_id" not in plan
        assert "GreaterThanOrEqual(transfer_date,2026-01-01)" in plan
        assert ("PartitionFilters: [isnotnull(month_start" in plan) == (
            store is jobs.cluster_sales_by_month
        )


def test_date_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of(jobs.stock_cover)
    assert "GreaterThanOrEqual(transfer_date,2026-01-01)" in plan
    assert "description" not in plan and "recorded_at" not in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(jobs.top_products_by_city))


def test_value_rule_predicates_are_pushed_down(plan_of):
    assert "Or(LessThanOrEqual(quantity,0.000),LessThan(actual_price,0.00))" in plan_of(
        jobs.check_value_rules
    )
