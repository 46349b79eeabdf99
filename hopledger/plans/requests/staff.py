"""Processing of employee hire and dismissal requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from hopledger.business import POSITIONS
from hopledger.functions.logic import first_matching_condition, is_true
from hopledger.operators.changes import append_rows, update_rows
from hopledger.operators.joins import skew_safe_join, flag_key_exists, union_by_name
from hopledger.plans.outputs import (
    REJECTED_REQUESTS_TABLE,
    filter_accepted,
    publish_result,
    filter_rejected,
)
from hopledger.plans.requests.imports import with_payload_fields
from hopledger.plans.requests.turns import assign_ids_to_accepted, flag_duplicate_claims
from hopledger.sources.scratch import removes_staging, stage
from hopledger.sources.tables import Source, Tables, open_tables

HIRE_FIELDS = ("request_date", "payload")
DISMISS_FIELDS = ("request_date", "employee_id")
PERSONAL_DETAILS = ("full_name", "position_code", "passport_number")


def decide_hires(tables: Tables, requests: DataFrame) -> DataFrame:
    """Accept or reject hire requests. Accepted rows have the employee columns and the next available `employee_id`."""
    hire_requests = requests.select("seq", *HIRE_FIELDS)
    parsed = with_payload_fields(hire_requests).withColumns(
        {name: col("fields")[name] for name in PERSONAL_DETAILS}
    )
    parsed = flag_key_exists(
        parsed, tables["employee"].select("passport_number").distinct(), "on_staff"
    )
    validation_error = first_matching_condition(
        bad_json=isnull("fields"),
        missing=isnull("full_name"),
        unknown_position=~is_true(col("position_code").isin(*POSITIONS)),
        passport_taken=col("on_staff"),
    )
    decisions = flag_duplicate_claims(
        parsed.withColumn("fault", validation_error), "passport_number", isnull("fault")
    ).select(
        *hire_requests.columns,
        *PERSONAL_DETAILS,
        col("request_date").alias("hire_date"),
        lit(True).alias("is_active"),
        coalesce("fault", when(col("comes_late"), "passport_taken")).alias("reason"),
    )
    return assign_ids_to_accepted(decisions, tables, "hire", "employee")


def decide_dismissals(tables: Tables, requests: DataFrame) -> DataFrame:
    """Accept the first valid dismissal request per employee and reject the rest."""
    dismissal_requests = requests.select("seq", *DISMISS_FIELDS)
    enriched = skew_safe_join(
        dismissal_requests,
        tables["employee"].select("employee_id", "hire_date", "dismiss_date"),
        "employee_id",
    )
    has_started = col("hire_date") <= col("request_date")
    reason = first_matching_condition(
        employee_not_found=isnull("hire_date"),
        already_dismissed=isnotnull("dismiss_date") | col("comes_late"),
        not_yet_hired=~has_started,
    )
    flagged = flag_duplicate_claims(
        enriched, "employee_id", has_started & isnull("dismiss_date")
    )
    return flagged.select(*dismissal_requests.columns, reason.alias("reason"))


def apply_dismissals(
    employees: DataFrame, dismissals: DataFrame, *extra_updates: Column
) -> DataFrame:
    """Mark employees with an accepted dismissal as inactive, setting `dismiss_date` to the request date."""
    dismissal_updates = col("request_date").alias("dismiss_date"), lit(False).alias(
        "is_active"
    )
    return update_rows(
        employees,
        dismissals.select("employee_id", *dismissal_updates, *extra_updates),
        "employee_id",
    )


def merge_staff_changes(
    tables: Tables, hires: DataFrame, dismissals: DataFrame
) -> DataFrame:
    """Merge accepted hires and dismissals into the employee table, recording each row's `staff_change`."""
    existing_employees = tables["employee"].withColumn("staff_change", lit("none"))
    updated_employees = apply_dismissals(
        existing_employees, dismissals, lit("dismissed").alias("staff_change")
    )
    return append_rows(
        updated_employees, hires.withColumn("staff_change", lit("hired"))
    )


@removes_staging
def apply_staff_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge hires and dismissals into the employee table, and return every employee with their change type.

    A hire requires a name, one of the four positions, and a unique passport number if one is given. A dismissal
    requires an existing employee who has started and not left. Publishes `employee` and the rejected requests.
    """
    tables = open_tables(spark, source)
    hires = decide_hires(tables, tables.requests("hire", *HIRE_FIELDS)).withColumn(
        "kind", lit("hire")
    )
    dismissals = decide_dismissals(tables, tables.requests("dismiss", *DISMISS_FIELDS))
    decisions = stage(
        union_by_name([hires, dismissals.withColumn("kind", lit("dismiss"))])
    )

    changes = filter_accepted(decisions)
    staff = merge_staff_changes(
        tables, changes.filter("kind = 'hire'"), changes.filter("kind = 'dismiss'")
    )
    rejected = filter_rejected(decisions).select(
        "seq", "kind", "request_date", "employee_id", "payload", "reason"
    )
    output_tables = {
        "employee": staff.drop("staff_change"),
        REJECTED_REQUESTS_TABLE: rejected,
    }
    result = staff.drop("phone")
    return publish_result(
        result,
        tables,
        output_dir,
        job="apply_staff_changes",
        written=output_tables,
        handled=decisions,
    )
