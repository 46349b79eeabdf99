"""Risk scoring for late instalment payments and venue churn."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    pmod,
    when,
    xxhash64,
)

from hopledger.business import PAUSE_DAYS, TODAY
from hopledger.functions.logic import is_true
from hopledger.functions.money import clamp_non_negative
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.models import fit_probability
from hopledger.plans import measures
from hopledger.plans.measures import PLAN_ITEM_KEY
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Source, open_tables

INSTALMENT_SCORING_START_DATE = date(2026, 4, 1)
VENUE_SCORING_DATE = date(2026, 7, 1)

NUM_FOLDS = 8

# Pseudo-count that smooths a supplier's late rate towards the global late rate.
PRIOR_INSTALMENTS = 4

# Training snapshots for the churn model, in multiples of `pause_days` before the scoring date.
TRAINING_PERIODS = (1, 2, 3, 4)


def _with_supplier_late_rate(instalments: DataFrame) -> DataFrame:
    """Add `late_rate`, the supplier's smoothed share of late instalments among the training (`known`) rows.

    Training rows use an out-of-fold rate, with folds assigned by contract, to avoid target leakage.
    """
    is_known = col("known")
    is_known_late = col("known") & col("was_late")
    (global_late_rate,) = instalments.agg(
        (count_if(is_known_late) + 1) / (count_if(is_known) + 2)
    ).first()
    with_folds = instalments.withColumn(
        "fold", pmod(xxhash64("contract_id"), lit(NUM_FOLDS))
    )
    supplier_window = Window.partitionBy("partner_id")
    fold_stats = (
        with_folds.groupBy("partner_id", "fold")
        .agg(
            count_if(is_known).alias("fold_due"),
            count_if(is_known_late).alias("fold_late"),
        )
        .withColumns(
            {
                "all_due": F.sum("fold_due").over(supplier_window),
                "all_late": F.sum("fold_late").over(supplier_window),
            }
        )
    )
    due_count = col("all_due") - is_known.cast("int") * col("fold_due")
    late_count = col("all_late") - is_known.cast("int") * col("fold_late")
    smoothed_rate = (late_count + PRIOR_INSTALMENTS * global_late_rate) / (
        due_count + PRIOR_INSTALMENTS
    )
    return skew_safe_join(
        with_folds, fold_stats, ["partner_id", "fold"], "inner"
    ).withColumn("late_rate", smoothed_rate)


def predict_late_instalments(
    spark: SparkSession,
    source: Source,
    *,
    scored_from: date = INSTALMENT_SCORING_START_DATE,
    today: date = TODAY
) -> DataFrame:
    """Predict the late payment probability of instalments due from `scored_from` to today, with the actual outcome.

    An instalment is late if nothing was paid on it by its due date. A logistic regression is trained on the
    instalments due earlier, using the supplier's late rate, the amount and the payment term.
    """
    tables = open_tables(spark, source)
    due_instalments = tables.instalments("due_date", "amount_usd").filter(
        col("due_date") <= lit(today)
    )
    with_payments = due_instalments.join(
        measures.paid_plan_items(tables, "outgoing"), PLAN_ITEM_KEY, "left"
    )
    contracts = tables.purchase_contracts("partner_id", "contract_date")
    labelled_instalments = skew_safe_join(
        with_payments, contracts, "contract_id", "inner"
    ).withColumns(
        {
            "was_late": ~is_true(col("first_payment_date") <= col("due_date")),
            "known": col("due_date") < lit(scored_from),
        }
    )
    instalments = _with_supplier_late_rate(stage(labelled_instalments))

    features = {
        "supplier's odds": log(col("late_rate") / (1 - col("late_rate"))),
        "amount": log1p(clamp_non_negative("amount_usd")),
        "no amount": (clamp_non_negative("amount_usd") == 0).cast("int"),
        "term": log1p(clamp_non_negative(datediff("due_date", "contract_date"))),
    }
    probability = fit_probability(
        instalments.filter("known"), features, col("was_late")
    )
    return instalments.filter("NOT known").select(
        *PLAN_ITEM_KEY, probability.alias("late_probability"), "was_late"
    )


def _build_churn_features(
    events: DataFrame, origins: Sequence[int], pause_days: int
) -> DataFrame:
    """Build point-in-time features and the `paused` label for each origin day and venue with an earlier purchase."""
    days_ago = col("origin") - col("day")
    is_sale, is_past = col("is_sale"), days_ago > 0
    return (
        events.withColumn("origin", explode(lit(list(origins))))
        .groupBy("venue_id", "origin")
        .agg(
            F.min(when(is_sale & is_past, days_ago)).alias("since_last_sale"),
            F.max(when(is_sale & is_past, days_ago)).alias("since_first_sale"),
            count_if(is_sale & days_ago.between(1, 90)).alias("sale_days_in_quarter"),
            count_if(is_sale & days_ago.between(1, 365)).alias("sale_days_in_year"),
            F.min(when(~is_sale & is_past, days_ago)).alias("since_last_contract"),
            count_if(~is_sale & days_ago.between(1, 30)).alias("new_contracts"),
            count_if(is_past & (col("end_day") >= col("origin"))).alias(
                "running_contracts"
            ),
            (~bool_or(is_sale & days_ago.between(1 - pause_days, 0))).alias("paused"),
        )
        .filter(isnotnull("since_last_sale"))
        .withColumn(
            "since_last_contract", coalesce("since_last_contract", "since_last_sale")
        )
    )


def predict_customer_pause(
    spark: SparkSession,
    source: Source,
    *,
    scored_on: date = VENUE_SCORING_DATE,
    pause_days: int = PAUSE_DAYS
) -> DataFrame:
    """Predict each venue's probability of no shipments in the `pause_days` from `scored_on`, with the actual outcome.

    A logistic regression is trained on earlier snapshots of purchase and contract recency and frequency, labelled
    by whether a pause followed. Training and features use only shipments and contracts dated before `scored_on`.
    """
    tables = open_tables(spark, source)
    scoring_date = lit(scored_on)
    sale_days = measures.venue_purchases(
        tables, datediff("transfer_date", scoring_date).alias("day")
    ).distinct()
    contracts = tables.delivery_contracts(
        col("partner_id").alias("venue_id"),
        datediff("contract_date", scoring_date).alias("day"),
        datediff("end_date", scoring_date).alias("end_day"),
    )
    events = stage(
        union_by_name([sale_days, contracts])
        .withColumn("is_sale", isnull("contract_id"))
        .drop("contract_id")
    )

    training_data = _build_churn_features(
        events, [-periods * pause_days for periods in TRAINING_PERIODS], pause_days
    )
    features = {
        name: log1p(name)
        for name in training_data.columns
        if name not in ("venue_id", "origin", "paused")
    }
    probability = fit_probability(training_data, features, col("paused"))
    return _build_churn_features(events, [0], pause_days).select(
        "venue_id", probability.alias("pause_probability"), "paused"
    )
