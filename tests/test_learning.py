"""Test the models for held-out accuracy and temporal data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from hopledger import jobs, open_tables
from hopledger.plans.learning.customers import PRIOR_BEERS
from tests.support.datasets import (
    to_multiset,
    query_duckdb,
    collect_rows,
    arrow_to_tuples,
)


def area_under_roc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_forecast_beats_naive_last_month_baseline(spark, medium_data):
    monthly_sql = """SELECT beer_id, date_trunc('month', transfer_date)::DATE::VARCHAR, sum(quantity)
                 FROM (SELECT DISTINCT * FROM transfer_line) JOIN beer USING (beer_id)
                 WHERE quantity > 0 GROUP BY ALL"""
    shipped = {
        (beer_id, month): quantity
        for beer_id, month, quantity in arrow_to_tuples(
            query_duckdb(medium_data, monthly_sql)
        )
    }
    result = collect_rows(jobs.forecast_product_demand(spark, medium_data))
    beers = {beer_id for beer_id, month in shipped if month < "2026-07"}
    expected_keys = [
        (beer_id, f"2026-0{month}-01") for beer_id in beers for month in (7, 8, 9)
    ]
    assert to_multiset(
        (b, str(m), actual) for b, m, _, actual in result
    ) == to_multiset((*key, shipped.get(key, 0)) for key in expected_keys)

    forecast, actual, baseline = np.array(
        [(f, a, shipped.get((b, "2026-06-01"), 0)) for b, _, f, a in result], float
    ).T
    assert (
        forecast.min() >= 0
        and np.abs(forecast - actual).mean() < np.abs(baseline - actual).mean()
    )
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_late_instalment_model_meets_auc_and_calibration_thresholds(spark, medium_data):
    labels_sql = """SELECT contract_id, item_no, NOT EXISTS (
                   FROM payment p WHERE p.kind = 'outgoing' AND p.contract_id = i.contract_id
                   AND list_contains(item_nos, item_no) AND payment_date <= due_date)
               FROM plan_item i JOIN contract c USING (contract_id)
               WHERE i.kind = 'instalment' AND c.kind = 'purchase' AND due_date BETWEEN '2026-04-01' AND '2026-09-30'
            """
    scores = jobs.predict_late_instalments(spark, medium_data).toArrow().to_pandas()
    assert to_multiset(
        zip(scores.contract_id, scores.item_no, scores.was_late)
    ) == to_multiset(arrow_to_tuples(query_duckdb(medium_data, labels_sql)))
    assert (
        len(scores) >= 1000
        and area_under_roc(scores.late_probability, scores.was_late) >= 0.70
    )
    assert scores.late_probability.mean() == pytest.approx(
        scores.was_late.mean(), abs=0.05
    )


def test_customer_pause_model_meets_auc_threshold(spark, medium_data):
    labels_sql = """SELECT partner_id, NOT bool_or(transfer_date BETWEEN '2026-07-01' AND '2026-09-28')
               FROM transfer_line JOIN contract USING (contract_id) WHERE kind = 'delivery' AND quantity > 0
               GROUP BY 1 HAVING min(transfer_date) < '2026-07-01'"""
    scores = jobs.predict_customer_pause(spark, medium_data).toArrow().to_pandas()
    assert to_multiset(zip(scores.venue_id, scores.paused)) == to_multiset(
        arrow_to_tuples(query_duckdb(medium_data, labels_sql))
    )
    assert area_under_roc(scores.pause_probability, scores.paused) >= 0.80


def test_venue_clusters_are_compact_and_converged(spark, medium_data):
    rfm_sql = """SELECT partner_id, DATE '2026-09-30' - max(transfer_date), count(DISTINCT transfer_date),
                       round(sum(quantity * actual_price), 2)
                FROM (SELECT DISTINCT * FROM transfer_line) JOIN contract USING (contract_id)
                WHERE kind = 'delivery' AND quantity > 0 AND actual_price > 0 AND transfer_date <= '2026-09-30'
                GROUP BY 1"""
    result = collect_rows(jobs.segment_venues(spark, medium_data))
    assert to_multiset(row[:4] for row in result) == to_multiset(
        arrow_to_tuples(query_duckdb(medium_data, rfm_sql))
    )

    matrix = np.array(result, float)
    features, segments = np.log1p(matrix[:, 1:4]), matrix[:, 4].astype(int)
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    request, spark, data
):
    folder = request.getfixturevalue(data)
    purchases_sql = """SELECT DISTINCT transfer_date < '2026-04-01', partner_id, beer_id FROM transfer_line
                JOIN contract USING (contract_id) JOIN beer USING (beer_id) WHERE kind = 'delivery' AND quantity > 0"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for is_history, venue_id, beer_id in arrow_to_tuples(
        query_duckdb(folder, purchases_sql)
    ):
        (history if is_history else holdout)[venue_id].add(beer_id)
    buyer_counts = Counter(beer_id for beers in history.values() for beer_id in beers)
    best_sellers = sorted(
        buyer_counts, key=lambda beer_id: (-buyer_counts[beer_id], beer_id)
    )
    for venue_id, rank, beer_id, score in sorted(
        collect_rows(jobs.recommend_products(spark, folder))
    ):
        recommendations[venue_id].append((-score, beer_id))
        assert (
            rank == len(recommendations[venue_id])
            and beer_id in buyer_counts
            and beer_id not in history.get(venue_id)
        )

    hits = baseline_hits = 0
    for venue_id, purchased in history.items():
        recommended = {beer_id for _, beer_id in recommendations[venue_id]}
        assert recommendations[venue_id] == sorted(recommendations[venue_id])
        assert (
            len(recommended)
            == len(recommendations[venue_id])
            == min(10, len(buyer_counts) - len(purchased))
        )
        hits += bool(recommended & holdout[venue_id])
        baseline_hits += bool(
            holdout[venue_id].intersection(
                islice((b for b in best_sellers if b not in purchased), 10)
            )
        )
    assert hits > 1.1 * baseline_hits or data == "odd_data"


def test_recommendation_scores_match_brute_force_top_k(small_blocks, small_data):
    brute_force_sql = f"""
        WITH had AS (SELECT DISTINCT partner_id, beer_id, coalesce(style, '?') AS style
                     FROM transfer_line JOIN contract USING (contract_id) JOIN beer USING (beer_id)
                     WHERE kind = 'delivery' AND quantity > 0 AND transfer_date < '2026-04-01'),
        beers AS (SELECT beer_id, style, count(*) / sum(count(*)) OVER (PARTITION BY style) AS of_style,
                         count(*) / sum(count(*)) OVER () AS of_all FROM had GROUP BY 1, 2)
        SELECT partner_id, (coalesce(in_style, 0) * of_style + {PRIOR_BEERS} * of_all) / (n + {PRIOR_BEERS}) AS score
        FROM (SELECT partner_id, count(*) AS n FROM had GROUP BY 1) CROSS JOIN beers
        LEFT JOIN (SELECT partner_id, style, count(*) AS in_style FROM had GROUP BY 1, 2) USING (partner_id, style)
        ANTI JOIN had USING (partner_id, beer_id)
        QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY score DESC) <= 10"""
    recommendations = sorted(
        collect_rows(
            jobs.recommend_products(small_blocks, small_data), "venue_id", "score"
        )
    )
    np.testing.assert_allclose(
        recommendations,
        sorted(arrow_to_tuples(query_duckdb(small_data, brute_force_sql))),
        rtol=1e-12,
    )


@pytest.mark.parametrize(
    "job, table, day, cutoff, outcome",
    [
        (
            jobs.forecast_product_demand,
            "transfer_line",
            "transfer_date",
            "2026-07-01",
            "actual_qty",
        ),
        (
            jobs.predict_customer_pause,
            "transfer_line",
            "transfer_date",
            "2026-07-01",
            "paused",
        ),
        (
            jobs.predict_late_instalments,
            "payment",
            "payment_date",
            "2026-04-01",
            "was_late",
        ),
        (jobs.recommend_products, "transfer_line", "transfer_date", "2026-04-01", None),
        (jobs.segment_venues, "transfer_line", "transfer_date", "2026-10-01", None),
    ],
)
def test_scores_are_independent_of_future_data_and_partitioning(
    spark, odd_data, job, table, day, cutoff, outcome
):
    tables = open_tables(spark, odd_data)
    inverted_flags_df = tables["contract"].withColumns(
        {"is_paid": ~col("is_paid"), "is_completed": ~col("is_completed")}
    )
    perturbed_tables = tables.replacing(
        contract=inverted_flags_df,
        **{table: tables[table].where(col(day) < cutoff).repartition(5)},
    )
    scores, perturbed_scores = (
        collect_rows(job(spark, source).drop(*filter(None, [outcome])))
        for source in (tables, perturbed_tables)
    )
    assert scores and all(
        isinstance(value, date) or math.isfinite(value)
        for row in scores
        for value in row
    )
    assert sorted(scores) == sorted(perturbed_scores)
