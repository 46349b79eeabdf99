"""Fulfil planned delivery contracts by recording their prepayments and shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    when,
)

from hopledger.functions.logic import first_matching_condition, is_true
from hopledger.functions.money import round_money, overflows_type
from hopledger.operators.changes import update_rows
from hopledger.operators.joins import skew_safe_join, flag_key_exists, union_by_name
from hopledger.operators.running import number_rows
from hopledger.plans.measures import CONTRACT_ITEM_KEY, PLAN_ITEM_KEY
from hopledger.plans.outputs import (
    OVERFLOW,
    REJECTED_REQUESTS_TABLE,
    filter_accepted,
    reject_overflows,
    publish_result,
    filter_rejected,
)
from hopledger.plans.requests.settlement import mark_contracts_paid
from hopledger.plans.requests.turns import last_ids, assign_ids_to_accepted
from hopledger.sources.schema import AMOUNT
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, Tables, open_tables

PREPAY_FIELDS = ("request_date", "recorded_at", "contract_id", "employee_id")
SHIP_FIELDS = (*PREPAY_FIELDS, "warehouse_id")


def decide_prepayments(tables: Tables, requests: DataFrame) -> DataFrame:
    """Validate prepayment requests, adding the contract value as `amount_rub` and a `too_large` overflow flag.

    For each contract, only the first request that specifies an accountant can be accepted.
    """
    prepay_requests = requests.select("seq", *PREPAY_FIELDS)
    contract_facts = union_by_name(
        [
            prepay_requests.filter(isnotnull("employee_id")).select(
                "contract_id", "seq"
            ),
            tables.delivery_contracts(
                lit(True).alias("found"), col("is_paid").alias("paid")
            ),
            tables.payments("incoming", lit(True).alias("paid")),
            tables.planned_deliveries(lit(True).alias("planned")),
            tables["contract_item"].select(
                "contract_id", (col("quantity") * col("price")).alias("value")
            ),
        ]
    )
    contracts = contract_facts.groupBy("contract_id").agg(
        *[is_true(bool_or(name)).alias(name) for name in ("found", "paid", "planned")],
        round_money(F.sum("value")).alias("amount_rub"),
        F.min("seq").alias("first_seq"),
    )
    validation_reason = first_matching_condition(
        no_accountant=isnull("employee_id"),
        contract_not_found=~is_true("found"),
        already_paid=col("paid"),
        no_items=isnull("amount_rub"),
        no_plan=~col("planned"),
    )
    too_large = overflows_type("amount_rub", AMOUNT)
    duplicate_reason = when(
        col("seq") > col("first_seq"),
        when(too_large, OVERFLOW).otherwise("already_paid"),
    )
    return skew_safe_join(
        prepay_requests, contracts.filter(isnotnull("first_seq")), "contract_id"
    ).select(
        *prepay_requests.columns,
        "amount_rub",
        too_large.alias("too_large"),
        coalesce(validation_reason, duplicate_reason).alias("reason"),
    )


def build_incoming_payments(tables: Tables, prepayments: DataFrame) -> DataFrame:
    """Build `payment` rows from accepted prepayments with an allocated `payment_id`.

    The table stores a payment's plan items in an array column, so they are collected here and nowhere else.
    """
    items = skew_safe_join(
        tables.planned_deliveries(),
        prepayments.select("contract_id"),
        "contract_id",
        "left_semi",
    )
    item_arrays = items.groupBy("contract_id").agg(
        sort_array(collect_list("item_no")).alias("item_nos")
    )
    column_mapping = {
        "employee_id": "accountant_id",
        "request_date": "payment_date",
        "amount_rub": "amount",
    }
    return (
        prepayments.join(item_arrays, "contract_id")
        .withColumnsRenamed(column_mapping)
        .withColumn("kind", lit("incoming"))
    )


@removes_staging
def build_prepayments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    copy_tables: bool = True
) -> DataFrame:
    """Record one payment for the full value of each unpaid, planned delivery contract with a prepayment request.

    Returns one row per payment and covered plan item. Publishes `payment` with the new payments, `contract` with
    those contracts marked paid, and the rejected requests. Rejections include requests with no accountant and
    requests whose amount overflows the `payment` column; the latter still appear in the returned rows.
    """
    tables = open_tables(spark, source)
    decisions = decide_prepayments(tables, tables.requests("prepay", *PREPAY_FIELDS))
    decisions = stage(assign_ids_to_accepted(decisions, tables, "prepay", "payment"))
    valid_prepayments = filter_accepted(reject_overflows(decisions))
    result = skew_safe_join(
        tables.planned_deliveries(), filter_accepted(decisions), "contract_id", "inner"
    ).select(
        "payment_id",
        "item_no",
        "contract_id",
        col("employee_id").alias("accountant_id"),
        col("request_date").alias("payment_date"),
        "amount_rub",
    )
    return publish_result(
        result,
        tables,
        output_dir,
        job="build_prepayments",
        written={
            "contract": mark_contracts_paid(tables["contract"], valid_prepayments),
            REJECTED_REQUESTS_TABLE: filter_rejected(
                reject_overflows(decisions)
            ).select("seq", *PREPAY_FIELDS, "reason"),
        },
        added={"payment": build_incoming_payments(tables, valid_prepayments)},
        copy_tables=copy_tables,
        handled=decisions,
    )


def decide_shipments(tables: Tables, requests: DataFrame) -> DataFrame:
    """Validate requests to ship a contract's plan. Repeated requests are accepted but ship nothing further."""
    ship_requests = requests.select("seq", *SHIP_FIELDS)
    flagged = flag_key_exists(
        ship_requests, tables.delivery_contracts(), "contract_known"
    )
    flagged = flag_key_exists(
        flagged, tables["warehouse"].select("warehouse_id"), "warehouse_known"
    )
    reason = first_matching_condition(
        contract_not_found=~col("contract_known"),
        warehouse_not_found=~col("warehouse_known"),
        no_manager=isnull("employee_id"),
    )
    return flagged.select(*ship_requests.columns, reason.alias("reason"))


def shipment_lines(tables: Tables, requests: DataFrame) -> DataFrame:
    """Build a `transfer_line` row, without an id, for each unshipped plan item using its contract's first request."""
    first_requests = requests.groupBy("contract_id").agg(
        F.min("seq").alias("seq"),
        min_by("warehouse_id", "seq").alias("warehouse_id"),
        min_by("employee_id", "seq").alias("sales_manager_id"),
        min_by("request_date", "seq").alias("transfer_date"),
        min_by("recorded_at", "seq").alias("recorded_at"),
    )
    planned_items = tables.planned_deliveries("beer_id", "quantity").filter(
        col("quantity") > 0
    )
    shipped_keys = tables["transfer_line"].select(*PLAN_ITEM_KEY).distinct()
    unshipped_items = skew_safe_join(
        planned_items, first_requests, "contract_id", "inner"
    ).join(shipped_keys, PLAN_ITEM_KEY, "left_anti")
    prices = tables["contract_item"].select(
        *CONTRACT_ITEM_KEY, col("price").alias("actual_price")
    )
    return skew_safe_join(unshipped_items, prices, CONTRACT_ITEM_KEY, "inner")


def close_shipped_contracts(
    tables: Tables, requests: DataFrame, lines: DataFrame
) -> dict[str, DataFrame]:
    """Mark shipped items completed in `plan_item`, and requested contracts with no open items in `contract`."""
    completed_flag = lit(True).alias("is_completed")
    plan_items = update_rows(
        tables["plan_item"], lines.select(*PLAN_ITEM_KEY, completed_flag), PLAN_ITEM_KEY
    )
    requested_items = skew_safe_join(
        plan_items,
        requests.select("contract_id").distinct(),
        "contract_id",
        "left_semi",
    )
    contract_status = requested_items.groupBy("contract_id").agg(
        bool_and(is_true("is_completed")).alias("is_completed")
    )
    return {
        "plan_item": plan_items,
        "contract": update_rows(
            tables["contract"], contract_status.filter("is_completed"), "contract_id"
        ),
    }


@removes_staging
def build_shipments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    copy_tables: bool = True
) -> DataFrame:
    """Ship every plan item of the requested contracts that has no shipment yet, at the contract price.

    Each item gets its own document; payment and stock are not checked. Publishes `transfer_line` with the new
    lines, `plan_item` and `contract` with updated completion flags, and the rejected requests. Requests with no
    sales manager are rejected because every shipment requires one.
    """
    tables = open_tables(spark, source)
    decisions = decide_shipments(tables, tables.requests("ship", *SHIP_FIELDS))
    lines = stage(shipment_lines(tables, filter_accepted(decisions)))
    document_id = col("position") + last_ids(tables, ["transfer_line"])["transfer_line"]
    shipments = number_rows(lines, ["seq", "item_no"], "position").withColumn(
        "document_id", document_id
    )
    result = shipments.select(
        "document_id",
        *PLAN_ITEM_KEY,
        "warehouse_id",
        "sales_manager_id",
        "transfer_date",
        "beer_id",
        "quantity",
        "actual_price",
    )
    return publish_result(
        result,
        tables,
        output_dir,
        job="build_shipments",
        written={
            **close_shipped_contracts(tables, filter_accepted(decisions), lines),
            REJECTED_REQUESTS_TABLE: filter_rejected(decisions),
        },
        added={"transfer_line": shipments},
        copy_tables=copy_tables,
        handled=tables.requests("ship", "seq"),
    )
