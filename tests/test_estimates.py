"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from hopledger import jobs
from hopledger.plans.sales.estimates import estimate_reach
from hopledger.sources.releases import read_published
from tests.support.datasets import query_duckdb, collect_rows, arrow_to_tuples

DELIVERY_LINES_SQL = "FROM transfer_line JOIN contract USING (contract_id) WHERE kind = 'delivery' AND quantity > 0"


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated_rows, exact_rows):
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_reach_estimate_is_within_tolerance_for_any_set_of_years(spark, data, out):
    sql = f"""SELECT beer_id, coalesce(year(transfer_date)::VARCHAR, 'all'), count(DISTINCT partner_id) {DELIVERY_LINES_SQL}
                GROUP BY beer_id, ROLLUP (year(transfer_date))"""
    assert_close_counts(
        collect_rows(jobs.approx_product_reach(spark, data, out)),
        arrow_to_tuples(query_duckdb(data, sql)),
    )
    sql = f"SELECT beer_id, count(DISTINCT partner_id) {DELIVERY_LINES_SQL} AND year(transfer_date) IN (2024, 2026) GROUP BY 1"
    merged_reach_df = estimate_reach(
        read_published(spark, out, "reach_sketch"), [2024, 2026]
    )
    assert_close_counts(
        collect_rows(merged_reach_df), arrow_to_tuples(query_duckdb(data, sql))
    )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, data):
    sql = """SELECT beer_id, list(actual_price ORDER BY actual_price) FROM (SELECT DISTINCT * FROM transfer_line)
               WHERE quantity > 0 AND actual_price > 0 GROUP BY 1"""
    sorted_prices = dict(arrow_to_tuples(query_duckdb(data, sql)))
    for beer_id, count, min_price, *quantiles, max_price in collect_rows(
        jobs.approx_price_quantiles(spark, data)
    ):
        prices = sorted_prices.pop(beer_id)
        assert (count, min_price, max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        ) and quantiles == sorted(quantiles)
        for probability, price in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
    assert not sorted_prices


def test_best_sellers_have_no_false_negatives(spark, data):
    sql = """SELECT warehouse_id, beer_id, count(*), sum(count(*)) OVER (PARTITION BY warehouse_id)::BIGINT
               FROM (SELECT DISTINCT * FROM transfer_line) GROUP BY 1, 2"""
    reported = {
        row[:2]: row[2:] for row in collect_rows(jobs.approx_best_sellers(spark, data))
    }
    for warehouse_id, beer_id, line_count, total_lines in arrow_to_tuples(
        query_duckdb(data, sql)
    ):
        if (warehouse_id, beer_id) in reported:
            estimate, reported_total = reported.pop((warehouse_id, beer_id))
            assert reported_total == total_lines and line_count >= 0.008 * total_lines
            assert abs(estimate - line_count) <= 0.002 * total_lines
        else:
            assert line_count < 0.01 * total_lines
    assert not reported
