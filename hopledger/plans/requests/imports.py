"""Parse and validate manually entered JSON records, and import them as table rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, length, lit, when

from hopledger.business import MAX_NAME_LENGTH, TODAY
from hopledger.functions import typed_input
from hopledger.functions.logic import (
    any_null,
    any_of,
    first_matching_condition,
    is_true,
    any_null_or_non_positive,
)
from hopledger.operators.joins import flag_key_exists, resolve_natural_key
from hopledger.plans.outputs import (
    REJECTED_REQUESTS_TABLE,
    filter_accepted,
    publish_result,
    filter_rejected,
)
from hopledger.plans.quality.rules import get_value_rules
from hopledger.plans.requests.turns import assign_ids_to_accepted
from hopledger.sources.schema import TABLES
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, Tables, open_tables

BEER_NUMERIC_FIELDS = ("alcohol_pct", "rating", "last_price_usd")
BEER_FIELDS = ("beer_name", "brewery_id", *BEER_NUMERIC_FIELDS)
CONTRACT_NUMERIC_FIELDS = ("total_amount_usd", "exchange_rate")
CONTRACT_FIELDS = (
    "partner_id",
    "manager_id",
    "contract_date",
    *CONTRACT_NUMERIC_FIELDS,
    "is_paid",
)


def with_payload_fields(requests: DataFrame) -> DataFrame:
    """Parse the JSON payload into a `fields` column, which is null if parsing fails."""
    return requests.withColumn("fields", typed_input.parse_json_object("payload"))


def _parse_numeric_fields(
    table_name: str, field_names: Sequence[str]
) -> dict[str, Column]:
    """Return expressions that parse the numeric payload fields to the target table's column types."""
    schema = TABLES[table_name].schema
    return {
        name: typed_input.parse_decimal(col("fields")[name], schema[name].dataType)
        for name in field_names
    }


def _has_malformed_number(field_names: Sequence[str]) -> Column:
    return any_of(~typed_input.is_number(col("fields")[name]) for name in field_names)


def _decided(df: DataFrame, reason: Column, value_cols: Sequence[str]) -> DataFrame:
    accepted_values = [
        when(isnull("reason"), col(name)).alias(name) for name in value_cols
    ]
    return df.withColumn("reason", reason).select(
        "seq", "payload", "reason", *accepted_values
    )


def _publish_import(
    tables: Tables,
    output_dir: str | None,
    decisions: DataFrame,
    request_kind: str,
    table_name: str,
    copy_tables: bool,
    job: str,
) -> DataFrame:
    decisions_with_ids = stage(
        assign_ids_to_accepted(decisions, tables, request_kind, table_name)
    )
    return publish_result(
        decisions_with_ids,
        tables,
        output_dir,
        job=job,
        written={
            REJECTED_REQUESTS_TABLE: filter_rejected(decisions_with_ids).select(
                "seq", "payload", "reason"
            )
        },
        added={table_name: filter_accepted(decisions_with_ids)},
        copy_tables=copy_tables,
        handled=decisions_with_ids,
    )


def decide_new_beers(tables: Tables, requests: DataFrame) -> DataFrame:
    """Validate manually entered beers. Accepted rows have their catalogue columns populated, except the id."""
    fields = col("fields")
    text_cols = {
        "beer_name": fields["name"],
        "brewery": fields["brewery"],
        "style": fields["style"],
    }
    rows = with_payload_fields(requests.select("seq", "payload")).withColumns(
        text_cols | _parse_numeric_fields("beer", BEER_NUMERIC_FIELDS)
    )
    rows = flag_key_exists(
        rows, tables["beer"].select("style").distinct(), "style_known"
    )
    breweries = tables.breweries("partner_name").toDF("brewery_id", "brewery")
    rows = resolve_natural_key(rows, breweries, "brewery", "brewery_id")

    range_rules = get_value_rules()["beer"]
    reason = first_matching_condition(
        bad_json=fields.isNull(),
        missing=any_null(*text_cols) | fields["alcohol_pct"].isNull(),
        too_long=length("beer_name") > MAX_NAME_LENGTH,
        bad_number=_has_malformed_number(BEER_NUMERIC_FIELDS),
        out_of_range=any_of(
            fields[name].isNotNull() & ~is_true(expr(range_rules[name]))
            for name in BEER_NUMERIC_FIELDS
        ),
        unknown_style=~col("style_known"),
        unknown_brewery=col("brewery_matches") == 0,
        ambiguous_brewery=col("brewery_matches") > 1,
    )
    return _decided(rows, reason, (*BEER_FIELDS, "style"))


@removes_staging
def import_catalog_rows(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    copy_tables: bool = True,
) -> DataFrame:
    """Import manually entered beers as catalogue rows with new ids.

    Numbers are rounded to their column's scale before validation. The style must exist, and the brewery name must
    match exactly one brewery. Publishes `beer` with the new rows, and the rejected requests with their payload.
    """
    tables = open_tables(spark, source)
    decisions = decide_new_beers(tables, tables.requests("new_beer", "payload"))
    imported = _publish_import(
        tables,
        output_dir,
        decisions,
        "new_beer",
        "beer",
        copy_tables,
        "import_catalog_rows",
    )
    return imported.select("seq", "reason", "beer_id", *BEER_FIELDS)


def decide_new_contracts(tables: Tables, requests: DataFrame, today: date) -> DataFrame:
    """Validate manually entered purchase headers. Accepted rows have their contract columns populated, except the id."""
    fields = col("fields")
    text_cols = {
        "brewery": fields["brewery"],
        "passport": fields["passport"],
        "date_text": typed_input.field_or_default(
            fields, "contract_date", today.isoformat()
        ),
        "paid_text": typed_input.field_or_default(fields, "is_paid", "false"),
    }
    contract_cols = {
        "contract_date": typed_input.parse_date(col("date_text")),
        "is_paid": typed_input.parse_boolean(col("paid_text")),
        "kind": lit("purchase"),
        "is_completed": lit(False),
        **_parse_numeric_fields("contract", CONTRACT_NUMERIC_FIELDS),
    }
    rows = (
        with_payload_fields(requests.select("seq", "payload"))
        .withColumns(text_cols)
        .withColumns(contract_cols)
    )
    breweries = tables.breweries(col("partner_name").alias("brewery"))
    employees = (
        tables["employee"]
        .select("employee_id", "passport_number")
        .toDF("manager_id", "passport")
    )
    rows = resolve_natural_key(rows, breweries, "brewery", "partner_id")
    rows = resolve_natural_key(rows, employees, "passport", "manager_id")

    reason = first_matching_condition(
        bad_json=fields.isNull(),
        missing=any_null(*text_cols)
        | any_of(fields[name].isNull() for name in CONTRACT_NUMERIC_FIELDS),
        bad_value=any_null("contract_date", "is_paid")
        | _has_malformed_number(CONTRACT_NUMERIC_FIELDS),
        out_of_range=any_null_or_non_positive(*CONTRACT_NUMERIC_FIELDS),
        brewery_unresolved=isnull("partner_id"),
        manager_unresolved=isnull("manager_id"),
    )
    return _decided(rows, reason, (*CONTRACT_FIELDS, "kind", "is_completed"))


@removes_staging
def import_purchase_headers(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    copy_tables: bool = True,
) -> DataFrame:
    """Import manually entered purchase headers as contracts with new ids.

    An omitted date defaults to `today` and an omitted paid flag to false, but an explicit null is rejected as missing.
    The brewery is looked up by name and the manager by passport number, and each must match exactly one record.
    Publishes `contract` with the new rows, and the rejected requests with their payload.
    """
    tables = open_tables(spark, source)
    decisions = decide_new_contracts(
        tables, tables.requests("new_contract", "payload"), today
    )
    job = "import_purchase_headers"
    imported = _publish_import(
        tables, output_dir, decisions, "new_contract", "contract", copy_tables, job
    )
    return imported.select("seq", "reason", "contract_id", *CONTRACT_FIELDS)
