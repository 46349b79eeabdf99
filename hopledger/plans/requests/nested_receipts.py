"""Process goods receipts that arrive as nested records, each with an array of items.

The arrays are exploded into the rows that `receiving` validates, so nested and flat receipts share the same rules.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, TimestampType

from hopledger.business import TODAY
from hopledger.functions.money import round_money, coalesce_zero
from hopledger.operators.admission import admit_claims_in_order
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import number_rows
from hopledger.plans.documents import INVOICE_HEADER_COLUMNS
from hopledger.plans.outputs import (
    filter_accepted,
    publish_result,
    filter_rejected,
    require_all_accepted,
)
from hopledger.plans.requests.receiving import (
    CALL_HEADER_COLUMNS,
    build_call_claims,
    validate_calls,
    finalize_call_decisions,
    build_invoice_lines,
)
from hopledger.plans.requests.turns import last_ids, allocate_ids
from hopledger.sources.schema import ID, QUANTITY, USD, columns
from hopledger.sources.scratch import stage, temporary_tables
from hopledger.sources.tables import Source, Tables, open_tables, require_schema

RECORDS = "receipt_record"
HANDLED_RECORDS = "handled_receipt_record"
REJECTED_RECORDS = "rejected_receipt_record"

TOTALS = ("total_usd", "total_rub")
RECORD_KEY = ["call_id", "record_no"]
RECORD_SCHEMA = columns(
    call_id=ID,
    record_no=IntegerType(),
    seq=ID,
    recorded_at=TimestampType(),
    contract_id=ID,
    warehouse_id=ID,
    items=ArrayType(columns(beer_id=ID, price_usd=USD, quantity=QUANTITY)),
)


def receive_nested_receipts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Validate the receipts in the source's `receipt_record` table, and create priced invoices for the accepted ones.

    Each record is keyed by `call_id` and `record_no`, and has `seq`, `recorded_at`, `contract_id`, `warehouse_id`
    and `items`, an array of (`beer_id`, `price_usd`, `quantity`) structs. Records are processed in order of `seq`
    and then key, using the same rules as `receive_goods`. An empty array produces an invoice with zero totals, and
    a null array is rejected as 'invalid_value'.

    Publishes the new `invoice` headers dated `today`, their lines, and `rejected_receipt_record`.
    """
    tables = open_tables(spark, source)
    return process_receipt_records(
        tables,
        spark.read.parquet(*tables.paths(RECORDS)),
        output_dir,
        today=today,
        strict=strict,
    )


def process_receipt_records(
    tables: Tables,
    records: DataFrame,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Apply the `receive_nested_receipts` logic to a DataFrame, skipping exact duplicates and already processed records."""
    require_schema(RECORDS, records.schema, RECORD_SCHEMA)
    if (processed_keys := tables.accumulated(HANDLED_RECORDS)) is not None:
        records = records.join(processed_keys, RECORD_KEY, "left_anti")

    with temporary_tables(tables.spark):
        records = stage(records.distinct())
        exploded_rows = stage(_explode_records(records))
        items = validate_calls(tables, exploded_rows)
        validated = stage(
            _with_empty_record_decisions(
                finalize_call_decisions(
                    items, admit_claims_in_order(build_call_claims(items))
                ),
                exploded_rows,
            )
        )
        max_ids = last_ids(tables, ["invoice_line"])
        decisions = stage(
            allocate_ids(
                validated,
                Ordering.of(validated, [], ["turn"]),
                max_ids,
                {"invoice_line": lit(1)},
            )
        )
        if strict:
            require_all_accepted(decisions.withColumn("seq", col("record.seq")))

        invoices = filter_accepted(decisions).withColumn("invoice_date", lit(today))
        result = decisions.select(
            "record.call_id", "record.record_no", "reason", "invoice_id", *TOTALS
        )
        output_tables = {
            "invoice": invoices.select(*INVOICE_HEADER_COLUMNS),
            REJECTED_RECORDS: records.join(
                filter_rejected(result).select(*RECORD_KEY, "reason"), RECORD_KEY
            ),
            HANDLED_RECORDS: result.select(*RECORD_KEY),
        }
        return publish_result(
            result,
            tables,
            output_dir,
            job="receive_nested_receipts",
            written=output_tables,
            added={
                "invoice_line": build_invoice_lines(
                    items.filter(isnotnull("beer_id")), invoices
                )
            },
            # An empty invoice adds no `invoice_line` rows but still consumes an id, so set the last id explicitly.
            last_ids={"invoice_line": max_ids["invoice_line"] + invoices.count()},
        )


def _explode_records(records: DataFrame) -> DataFrame:
    """Explode records into one request row per item, numbered sequentially as `seq`.

    A record with no items yields one row with null item fields. Each row's `call_id` is set to the first `seq`
    assigned to its record, and the original identifiers are kept in the `record` struct.
    """
    record_struct = struct("seq", *RECORD_KEY, array_size("items").alias("size")).alias(
        "record"
    )
    exploded = records.select(
        record_struct,
        "recorded_at",
        *CALL_HEADER_COLUMNS,
        posexplode_outer("items").alias("position", "item"),
    )
    with_sort_keys = exploded.withColumns(
        {name: col("record")[name] for name in ("seq", *RECORD_KEY)}
    )
    numbered = number_rows(with_sort_keys, ["seq", *RECORD_KEY, "position"], "number")
    id_cols = col("number").alias("seq"), (
        col("number") - coalesce_zero("position")
    ).alias("call_id")
    return numbered.select(
        "record", *id_cols, "recorded_at", *CALL_HEADER_COLUMNS, "item.*"
    )


def _with_empty_record_decisions(
    decisions: DataFrame, exploded_rows: DataFrame
) -> DataFrame:
    """Add the `record` struct to each decision, and override the decision for records with no items.

    If such a record passes the header checks, its placeholder row is ignored: an empty array is accepted and a
    null array is rejected as 'invalid_value'.
    """
    item_count = col("record.size")
    reason = col("reason")
    is_placeholder_rejection = (reason == "not_in_contract") & (
        coalesce_zero(item_count) == 0
    )
    with_record = decisions.join(
        exploded_rows.filter("seq = call_id").select("call_id", "record"), "call_id"
    )
    updated_decisions = with_record.withColumn(
        "reason",
        when(~is_placeholder_rejection, reason).when(
            item_count.isNull(), "invalid_value"
        ),
    )
    return updated_decisions.withColumns(
        {
            name: when(reason.isNull(), round_money(coalesce_zero(name)))
            for name in TOTALS
        }
    )
