"""Scheduling of evenly spaced deliveries for delivery contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    isnull,
    lit,
    try_multiply,
    when,
)

from hopledger.functions.logic import first_matching_condition, any_null_or_non_positive
from hopledger.operators.expansion import replicate_rows
from hopledger.operators.joins import skew_safe_join, flag_key_exists, union_by_name
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import with_running_aggregates, running_sum
from hopledger.plans import documents
from hopledger.plans.outputs import (
    REJECTED_REQUESTS_TABLE,
    filter_accepted,
    publish_result,
    filter_rejected,
    require_all_accepted,
)
from hopledger.plans.requests.turns import flag_duplicate_claims
from hopledger.sources.schema import QUANTITY
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, Tables, open_tables

SCHEDULE_FIELDS = ("contract_id", "deliveries", "interval_days")


def _get_planned_contracts(tables: Tables) -> DataFrame:
    """Return the ids of contracts with a plan. A plan without items appears only in previously published headers."""
    plan_dfs = [tables["plan_item"], tables.accumulated("delivery_plan")]
    return union_by_name(
        df.select("contract_id") for df in plan_dfs if df is not None
    ).distinct()


def decide_schedules(tables: Tables, requests: DataFrame) -> DataFrame:
    """Accept the first valid schedule request per contract and reject the rest, adding the contract's `item_count`."""
    items_by_contract = tables["contract_item"].groupBy("contract_id")
    contracts = tables.delivery_contracts("contract_date").join(
        items_by_contract.agg(
            F.min("quantity").alias("least_qty"), count("*").alias("item_count")
        ),
        "contract_id",
        "left",
    )
    contracts = flag_key_exists(contracts, _get_planned_contracts(tables), "has_plan")
    validation_error = first_matching_condition(
        bad_count=any_null_or_non_positive("deliveries"),
        contract_not_found=isnull("contract_date"),
        plan_exists=col("has_plan"),
        quantity_too_small=(col("deliveries") > 1)
        & (col("least_qty") < col("deliveries")),
    )
    validated = stage(
        skew_safe_join(
            requests.select("seq", *SCHEDULE_FIELDS), contracts, "contract_id"
        ).withColumn("fault", validation_error)
    )
    is_duplicate = col("comes_late") & ~col("fault").eqNullSafe("bad_count")
    reason = when(is_duplicate, "plan_exists").otherwise(col("fault"))
    return flag_duplicate_claims(validated, "contract_id", isnull("fault")).select(
        "seq", *SCHEDULE_FIELDS, "contract_date", "item_count", reason.alias("reason")
    )


def build_plan_items(tables: Tables, schedules: DataFrame) -> DataFrame:
    """Build `plan_item` rows from accepted requests, including their `seq` and `delivery_no`."""
    items = skew_safe_join(tables["contract_item"], schedules, "contract_id", "inner")
    item_ordering = Ordering.of(tables["contract_item"], ["contract_id"], ["beer_id"])
    delivery_count = col("deliveries")
    delivery_no = col("delivery_no").cast("int")
    deliveries = replicate_rows(
        with_running_aggregates(items, item_ordering, position=running_sum(lit(1))),
        delivery_count,
        "delivery_no",
    )
    base_qty = expr("quantity DIV deliveries")
    final_qty = col("quantity") - base_qty * (delivery_count - 1)
    return deliveries.select(
        "seq",
        "contract_id",
        ((delivery_no - 1) * col("item_count") + col("position"))
        .cast("int")
        .alias("item_no"),
        lit("delivery").alias("kind"),
        "beer_id",
        delivery_no,
        when(delivery_no < delivery_count, base_qty)
        .otherwise(final_qty)
        .cast(QUANTITY)
        .alias("quantity"),
        date_add("contract_date", try_multiply(delivery_no, "interval_days")).alias(
            "due_date"
        ),
        lit(False).alias("is_completed"),
    )


@removes_staging
def schedule_deliveries(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Create delivery plans by splitting every contracted quantity into evenly spaced deliveries.

    Each delivery gets the same whole number of units, and the last also gets the remainder. The first is due one
    interval after the contract date. A request that yields no deliveries appears once, with any rejection reason.

    Publishes the new `delivery_plan` headers, their plan items, and the rejected requests. In `strict` mode
    any rejection raises `RequestRejected`, and nothing is published.
    """
    tables = open_tables(spark, source)
    decisions = decide_schedules(tables, tables.requests("schedule", *SCHEDULE_FIELDS))
    if strict:
        require_all_accepted(decisions)
    deliveries = stage(build_plan_items(tables, filter_accepted(decisions)))
    without_deliveries = decisions.filter("reason IS NOT NULL OR item_count IS NULL")
    result = union_by_name([without_deliveries, deliveries]).select(
        "seq",
        "contract_id",
        "reason",
        "beer_id",
        "delivery_no",
        "quantity",
        col("due_date").alias("planned_date"),
    )
    return publish_result(
        result,
        tables,
        output_dir,
        job="schedule_deliveries",
        written={
            "delivery_plan": documents.build_plan_headers(
                filter_accepted(decisions), completed=False
            ),
            REJECTED_REQUESTS_TABLE: filter_rejected(decisions).select(
                "seq", *SCHEDULE_FIELDS, "reason"
            ),
        },
        added={"plan_item": deliveries},
        handled=decisions,
    )
