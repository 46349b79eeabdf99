"""Supplier payment settlement, which accepts payments until the contract total is reached."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, when

from hopledger.business import PURCHASE_TYPES
from hopledger.functions.logic import (
    first_matching_condition,
    is_true,
    any_null_or_non_positive,
)
from hopledger.functions.money import round_money, coalesce_zero
from hopledger.operators.changes import update_rows
from hopledger.operators.joins import skew_safe_join, flag_key_exists
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import with_running_aggregates, running_sum
from hopledger.plans import measures
from hopledger.plans.outputs import (
    REJECTED_REQUESTS_TABLE,
    filter_accepted,
    publish_result,
    filter_rejected,
    require_all_accepted,
)
from hopledger.plans.requests.turns import assign_ids_to_accepted
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, Tables, open_tables

PAYMENT_FIELDS = (
    "request_date",
    "recorded_at",
    "contract_id",
    "item_no",
    "employee_id",
    "amount_usd",
    "exchange_rate",
    "purchase_type",
)
PAYMENT_DECISION_COLUMNS = ("seq", "contract_id", "reason", "paid_usd", "settles")


def get_purchase_accounts(tables: Tables) -> DataFrame:
    """Return each purchase contract's `total_amount_usd`, `is_paid` flag and `paid_usd` to date."""
    contracts = tables.purchase_contracts("total_amount_usd", "is_paid")
    accounts = contracts.join(measures.paid_per_purchase(tables), "contract_id", "left")
    return accounts.withColumn("paid_usd", round_money(coalesce_zero("paid_usd")))


def decide_payments(
    tables: Tables, requests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Accept or reject payments, adding the contract's cumulative `paid_usd` and a `settles` flag.

    `accounts` follows the schema of `get_purchase_accounts`. Every valid payment is accepted until the contract
    is settled, and none afterwards, so a running sum of valid payments is enough to decide each one without
    processing them sequentially.
    """
    payments = requests.select("seq", *PAYMENT_FIELDS)
    enriched = flag_key_exists(payments, tables.instalments(), "is_instalment")
    enriched = flag_key_exists(
        enriched, tables["employee"].select("employee_id"), "signed"
    )
    enriched = skew_safe_join(enriched, accounts, "contract_id")

    instalment_exists = col("is_instalment") & isnotnull("is_paid")
    is_well_formed = col("signed") & is_true(col("purchase_type").isin(*PURCHASE_TYPES))
    is_valid = is_well_formed & ~any_null_or_non_positive("amount_usd", "exchange_rate")
    valid_amount = coalesce_zero(when(instalment_exists & is_valid, col("amount_usd")))
    running_totals = with_running_aggregates(
        enriched,
        Ordering.of(payments, ["contract_id"], ["seq"]),
        offered=running_sum(valid_amount),
    )

    prior_total = col("offered") - valid_amount
    outstanding = col("total_amount_usd") - col("paid_usd")
    reason = first_matching_condition(
        instalment_not_found=~instalment_exists,
        already_paid=col("is_paid")
        | ((prior_total > 0) & (prior_total >= outstanding)),
        invalid_value=~is_valid,
    )
    total_paid = when(isnull("reason"), col("paid_usd") + col("offered"))
    return running_totals.withColumn("reason", reason).select(
        *payments.columns,
        "reason",
        total_paid.alias("paid_usd"),
        is_true(total_paid >= col("total_amount_usd")).alias("settles"),
    )


def build_outgoing_payments(payments: DataFrame) -> DataFrame:
    """Build `payment` rows from accepted requests that have been assigned a `payment_id`."""
    column_mapping = {
        "employee_id": "accountant_id",
        "request_date": "payment_date",
        "amount_usd": "amount",
    }
    renamed = payments.withColumnsRenamed(column_mapping)
    return renamed.withColumns({"kind": lit("outgoing"), "item_nos": array("item_no")})


def mark_contracts_paid(contracts: DataFrame, paid_contracts: DataFrame) -> DataFrame:
    """Set `is_paid` for the contracts in `paid_contracts`, which must be unique by `contract_id`."""
    return update_rows(
        contracts,
        paid_contracts.select("contract_id", lit(True).alias("is_paid")),
        "contract_id",
    )


@removes_staging
def settle_payments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    copy_tables: bool = True,
) -> DataFrame:
    """Accept supplier payments until the contract total is reached, mark the contract paid and reject the rest.

    The payment that settles a contract is accepted in full, even if it overpays. Publishes `payment` with the
    accepted payments, `contract` with the updated flags, and the rejected payments with their reason. In
    `strict` mode any rejection raises `RequestRejected`, and nothing is published.
    """
    tables = open_tables(spark, source)
    decisions = stage(
        decide_payments(
            tables,
            tables.requests("payment", *PAYMENT_FIELDS),
            get_purchase_accounts(tables),
        )
    )
    if strict:
        require_all_accepted(decisions)
    result = decisions.select(*PAYMENT_DECISION_COLUMNS)
    return publish_result(
        result,
        tables,
        output_dir,
        job="settle_payments",
        written={
            "contract": mark_contracts_paid(
                tables["contract"], decisions.filter("settles")
            ),
            REJECTED_REQUESTS_TABLE: filter_rejected(decisions),
        },
        added={
            "payment": build_outgoing_payments(
                assign_ids_to_accepted(
                    filter_accepted(decisions), tables, "payment", "payment"
                )
            )
        },
        copy_tables=copy_tables,
        handled=decisions,
    )
