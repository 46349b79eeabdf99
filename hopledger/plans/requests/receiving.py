"""Goods receipt processing, which caps the received quantity of each beer at its contracted quantity.

Full receipts and individually added lines share three steps: `validate_*` runs the order-independent checks,
`build_*_claims` builds quantity claims for `admit_claims_in_order`, and `finalize_*` reports the first failure.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from hopledger.business import TODAY
from hopledger.functions.logic import (
    first_matching_condition,
    is_true,
    any_null_or_non_positive,
)
from hopledger.functions.money import (
    from_thousandths,
    round_money,
    coalesce_zero,
    to_thousandths,
)
from hopledger.operators.admission import admit_claims_in_order
from hopledger.operators.joins import skew_safe_join, flag_key_exists, union_by_name
from hopledger.plans import measures
from hopledger.plans.documents import INVOICE_HEADER_COLUMNS
from hopledger.plans.measures import CONTRACT_ITEM_KEY
from hopledger.plans.outputs import (
    REJECTED_REQUESTS_TABLE,
    filter_accepted,
    publish_result,
    filter_rejected,
    get_rejected_call_rows,
    require_all_accepted,
)
from hopledger.plans.requests.turns import get_call_headers, assign_ids_to_accepted
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.sizes import stage_if_large
from hopledger.sources.tables import Source, Tables, open_tables

CALL_HEADER_COLUMNS = ("contract_id", "warehouse_id")
CALL_ITEM_COLUMNS = ("call_id", "recorded_at", "beer_id", "quantity", "price_usd")
LINE_FIELDS = (
    "recorded_at",
    "invoice_id",
    "beer_id",
    "quantity",
    "price_usd",
    "price_rub",
)
LINE_DECISION_COLUMNS = ("seq", "contract_id", "beer_id", "reason", "received_after")


def _build_quantity_claims(
    df: DataFrame, order_column: str, eligible: Column
) -> DataFrame:
    return df.select(
        "seq",
        col(order_column).alias("turn"),
        col("contract_id").alias("pool"),
        col("beer_id").cast("string").alias("resource"),
        to_thousandths("quantity").alias("amount"),
        to_thousandths(col("ordered_qty") - col("received_qty")).alias("room"),
        eligible.alias("eligible"),
    )


def _with_claim_outcome(df: DataFrame, claim_results: DataFrame) -> DataFrame:
    """Add the `granted` flag and `open_qty`, the quantity still available before the row's claim."""
    outcomes = claim_results.select(
        "seq", "granted", from_thousandths("room_left").alias("open_qty")
    )
    return df.join(outcomes, "seq", "left")


def validate_calls(tables: Tables, requests: DataFrame) -> DataFrame:
    """Validate receipt items. `contract_fault` takes precedence over an excess quantity; `line_fault` does not."""
    calls = skew_safe_join(
        get_call_headers(requests, CALL_HEADER_COLUMNS),
        tables.purchase_contracts("exchange_rate"),
        "contract_id",
    )
    calls = flag_key_exists(
        calls, tables["warehouse"].select("warehouse_id"), "warehouse_known"
    )
    first_occurrences = requests.groupBy("call_id", "beer_id").agg(
        F.min("seq").alias("first_seq"), min_by("quantity", "seq").alias("first_qty")
    )
    items = skew_safe_join(
        requests.select("seq", *CALL_ITEM_COLUMNS), calls, "call_id", "inner"
    )
    items = skew_safe_join(items, first_occurrences, ["call_id", "beer_id"])
    items = skew_safe_join(
        items, measures.items_with_receipts(tables), CONTRACT_ITEM_KEY
    )

    is_duplicate = col("seq") > col("first_seq")
    derived_columns = {
        "contract_fault": first_matching_condition(
            contract_not_found=isnull("exchange_rate"),
            warehouse_not_found=~col("warehouse_known"),
            not_in_contract=isnull("ordered_qty"),
            price_mismatch=col("price_usd") != col("price"),
        ),
        "line_fault": first_matching_condition(
            invalid_value=isnull("price_usd") | any_null_or_non_positive("quantity"),
            duplicate_line=is_duplicate,
        ),
        "asked_qty": col("quantity")
        + coalesce_zero(when(is_duplicate, col("first_qty"))),
        "price_rub": F.round(col("price_usd") * col("exchange_rate"), 2),
    }
    return stage(
        items.withColumns(derived_columns).drop(
            "warehouse_known", "first_seq", "first_qty", "price"
        )
    )


def build_call_claims(items: DataFrame) -> DataFrame:
    """Build quantity claims for validated receipt items.

    An invalid call consumes no quota. Its items up to the first validation error are still checked, because
    an excess quantity among them takes precedence as the rejection reason.
    """
    invalid_items = items.filter("contract_fault IS NOT NULL OR line_fault IS NOT NULL")
    flagged_items = skew_safe_join(
        items,
        invalid_items.groupBy("call_id").agg(F.min("seq").alias("first_fault")),
        "call_id",
    )
    is_valid_call = isnull("first_fault")
    items_to_check = flagged_items.filter(
        isnull("contract_fault") & (is_valid_call | (col("seq") <= col("first_fault")))
    )
    return _build_quantity_claims(items_to_check, "turn", is_valid_call)


def finalize_call_decisions(items: DataFrame, claim_results: DataFrame) -> DataFrame:
    """Return one decision per call, with totals for the accepted calls."""
    quantity_error = when(col("asked_qty") > col("open_qty"), "over_quantity")
    item_results = _with_claim_outcome(items, claim_results).withColumn(
        "fault", coalesce("contract_fault", quantity_error, "line_fault")
    )
    is_accepted = count("fault") == 0
    return item_results.groupBy("call_id", "turn", *CALL_HEADER_COLUMNS).agg(
        min_by("fault", when(isnotnull("fault"), col("seq"))).alias("reason"),
        when(is_accepted, round_money(F.sum(col("quantity") * col("price_usd")))).alias(
            "total_usd"
        ),
        when(is_accepted, round_money(F.sum(col("quantity") * col("price_rub")))).alias(
            "total_rub"
        ),
    )


def build_invoice_lines(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build `invoice_line` rows from the validated items of calls assigned an `invoice_id` and `invoice_date`."""
    return skew_safe_join(
        items,
        invoices.select("call_id", "invoice_id", "invoice_date"),
        "call_id",
        "inner",
    )


@removes_staging
def receive_goods(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Validate goods receipts against their purchase contracts, and create priced invoices for those that pass.

    The whole receipt is rejected on its first failure: an unknown contract or warehouse, or an item that is
    not in the contract, has a different price, exceeds the outstanding quantity, lacks a value or duplicates
    a beer. Unit prices are converted at the contract's exchange rate. Stock and contract flags are not updated.

    Publishes the new `invoice` headers, dated today, their lines, and the rejected receipts. In `strict` mode
    any rejection raises `RequestRejected`, and nothing is published.
    """
    tables = open_tables(spark, source)
    requests = stage_if_large(
        tables.requests("receipt", *CALL_HEADER_COLUMNS, *CALL_ITEM_COLUMNS)
    )
    items = validate_calls(tables, requests)
    decisions = finalize_call_decisions(
        items, admit_claims_in_order(build_call_claims(items))
    )
    decisions = stage(
        assign_ids_to_accepted(decisions, tables, "receipt", "invoice_line", "turn")
    )
    if strict:
        require_all_accepted(decisions.withColumnRenamed("turn", "seq"))

    invoices = filter_accepted(decisions).withColumn("invoice_date", lit(today))
    result = decisions.select(
        "call_id", "reason", "invoice_id", "total_usd", "total_rub"
    )
    return publish_result(
        result,
        tables,
        output_dir,
        job="receive_goods",
        written={
            "invoice": invoices.select(*INVOICE_HEADER_COLUMNS),
            REJECTED_REQUESTS_TABLE: get_rejected_call_rows(requests, decisions),
        },
        added={"invoice_line": build_invoice_lines(items, invoices)},
        handled=items,
    )


def get_invoiced_beers(tables: Tables) -> DataFrame:
    """Return the beers on each existing invoice, with the invoice's header columns."""
    return tables["invoice_line"].select(
        "invoice_id", "beer_id", *CALL_HEADER_COLUMNS, "invoice_date"
    )


def get_invoice_headers(invoiced_beers: DataFrame) -> DataFrame:
    """Return one header per invoice in `invoiced_beers`, using the minimum value where its lines conflict."""
    return invoiced_beers.groupBy("invoice_id").agg(
        *[F.min(name).alias(name) for name in (*CALL_HEADER_COLUMNS, "invoice_date")]
    )


def validate_lines(
    requests: DataFrame, invoiced_beers: DataFrame, contract_items: DataFrame
) -> DataFrame:
    """Join requested lines to their invoice header and contract item, and add row-level validation flags.

    `invoiced_beers` and `contract_items` follow the schemas of `get_invoiced_beers` and `items_with_receipts`.
    """
    lines = skew_safe_join(
        requests.select("seq", *LINE_FIELDS),
        get_invoice_headers(invoiced_beers),
        "invoice_id",
    )
    lines = flag_key_exists(
        lines,
        invoiced_beers.select("invoice_id", "beer_id").distinct(),
        "already_stored",
    )
    lines = skew_safe_join(lines, contract_items.drop("price"), CONTRACT_ITEM_KEY)
    has_valid_prices = is_true((col("price_usd") >= 0) & (col("price_rub") >= 0))
    return stage(
        lines.withColumn(
            "is_invalid", any_null_or_non_positive("quantity") | ~has_valid_prices
        )
    )


def build_line_claims(lines: DataFrame) -> DataFrame:
    """Build quantity claims for validated lines, plus uniqueness claims that allow one line per invoice and beer."""
    contracted_lines = lines.filter(isnotnull("ordered_qty"))
    is_eligible = ~col("is_invalid") & ~col("already_stored")
    uniqueness_claims = contracted_lines.filter(is_eligible).select(
        col("seq").alias("turn"),
        col("contract_id").alias("pool"),
        concat_ws(" on invoice ", "beer_id", "invoice_id").alias("resource"),
        lit(1).alias("amount"),
        lit(1).alias("room"),
        lit(True).alias("eligible"),
    )
    return union_by_name(
        [
            _build_quantity_claims(contracted_lines, "seq", is_eligible),
            uniqueness_claims,
        ]
    )


def finalize_line_decisions(lines: DataFrame, claim_results: DataFrame) -> DataFrame:
    """Return one decision per line, with the contract item's cumulative received quantity after that line."""
    reason = first_matching_condition(
        not_in_contract=isnull("ordered_qty"),
        over_quantity=col("quantity") > col("open_qty"),
        invalid_value=col("is_invalid"),
        duplicate_line=~col("granted"),
    )
    received_after = (
        col("ordered_qty")
        - col("open_qty")
        + coalesce_zero(when(col("granted"), col("quantity")))
    )
    return _with_claim_outcome(lines, claim_results).select(
        "seq",
        *LINE_FIELDS,
        *CALL_HEADER_COLUMNS,
        "invoice_date",
        reason.alias("reason"),
        received_after.alias("received_after"),
    )


def decide_lines(
    requests: DataFrame, invoiced_beers: DataFrame, contract_items: DataFrame
) -> DataFrame:
    """Accept or reject requests to add a line to an existing invoice. Takes the same inputs as `validate_lines`."""
    lines = validate_lines(requests, invoiced_beers, contract_items)
    return finalize_line_decisions(
        lines, admit_claims_in_order(build_line_claims(lines))
    )


@removes_staging
def admit_receipt_lines(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    copy_tables: bool = True,
) -> DataFrame:
    """Add lines to existing invoices, provided the received quantity stays within the ordered quantity.

    A rejected line consumes no quota: with 100 outstanding, lines of 50, 60 and 50 are accepted, rejected and
    accepted. Publishes `invoice_line` with the accepted lines, and the rejected lines with their reason. In
    `strict` mode any rejection raises `RequestRejected`, and nothing is published.
    """
    tables = open_tables(spark, source)
    requests = tables.requests("line", *LINE_FIELDS)
    decisions = stage(
        decide_lines(
            requests, get_invoiced_beers(tables), measures.items_with_receipts(tables)
        )
    )
    if strict:
        require_all_accepted(decisions)
    result = decisions.select(*LINE_DECISION_COLUMNS)
    return publish_result(
        result,
        tables,
        output_dir,
        job="admit_receipt_lines",
        written={REJECTED_REQUESTS_TABLE: filter_rejected(decisions)},
        added={"invoice_line": filter_accepted(decisions)},
        copy_tables=copy_tables,
        handled=decisions,
    )
