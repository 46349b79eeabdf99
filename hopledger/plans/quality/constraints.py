"""Checks that list rows violating the declared constraints. Duplicate rows are reported once."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit

from hopledger.business import POSITIONS, TODAY
from hopledger.operators.integrity import (
    ForeignKey,
    find_dangling_references,
    extract_key_references,
)
from hopledger.operators.joins import union_by_name
from hopledger.plans.measures import PLAN_ITEM_KEY
from hopledger.plans.quality.rules import (
    ENUMS,
    MAX_LENGTHS,
    REQUIRED_WHERE,
    get_value_rules,
)
from hopledger.session import run_concurrently
from hopledger.sources.releases import Release
from hopledger.sources.schema import (
    NOT_NULL_COLUMNS,
    PARENT_TABLE_BY_COLUMN,
    RECORD_TABLES,
    TABLES,
    parents_of,
)
from hopledger.sources.tables import Source, Tables, open_tables, require_schema

VIOLATION_COLUMNS = ("table_name", "column_name", "row_key")

# Keys whose uniqueness is enforced only by `check_unique_keys`.
UNIQUE_KEYS = {
    "employee": ("passport_number",),
    "warehouse": ("code",),
    **{name: table.key for name, table in TABLES.items() if table.repeats},
}


class ConstraintViolation(ValueError):
    """Raised when a dataset fails constraint validation."""


def _concat_key(key_columns: Sequence[str]) -> Column:
    return expr(f"concat_ws('/', {', '.join(key_columns)})")


def _row_identifier_columns(table: str) -> list[Column]:
    return [
        lit(table).alias("table_name"),
        _concat_key(TABLES[table].key).alias("row_key"),
    ]


def _find_violations(
    tables: Tables, table: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Return one violation per row and column whose SQL condition is true. The filter is pushed down to the scan."""
    invalid_rows = tables[table].filter(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    check_exprs = ", ".join(
        f"IF({condition}, '{column}', NULL)" for column, condition in conditions.items()
    )
    failed_columns = expr(f"array_compact(array({check_exprs}))")
    violations = invalid_rows.select(
        *_row_identifier_columns(table), explode(failed_columns).alias("column_name")
    ).select(*VIOLATION_COLUMNS)
    return violations.distinct() if TABLES[table].repeats else violations


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """List nulls in required columns, by table, column and row key."""
    tables = open_tables(spark, source)
    return union_by_name(
        _find_violations(
            tables,
            table,
            {
                column: f"{column} IS NULL AND ({predicate})"
                for column, predicate in required.items()
            },
        )
        for table, required in REQUIRED_WHERE.items()
    )


def check_value_rules(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """List values that violate a sign, range or date-order rule, by table, column and row key."""
    tables = open_tables(spark, source)
    return union_by_name(
        _find_violations(
            tables, table, {column: f"NOT ({rule})" for column, rule in rules.items()}
        )
        for table, rules in get_value_rules(today).items()
    )


def check_text_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """List strings that exceed their column's maximum length, by table, column and row key."""
    tables = open_tables(spark, source)
    return union_by_name(
        _find_violations(
            tables,
            table,
            {column: f"length({column}) > {limit}" for column, limit in limits.items()},
        )
        for table, limits in MAX_LENGTHS.items()
    )


def check_enums(spark: SparkSession, source: Source) -> DataFrame:
    """List venue types and purchase types that do not exactly match an allowed value."""
    tables = open_tables(spark, source)
    violations = union_by_name(
        tables[table]
        .filter(~col(column).isin(*allowed))
        .select(
            *_row_identifier_columns(table),
            lit(column).alias("column_name"),
            col(column).alias("bad_value"),
        )
        for table, (column, allowed) in ENUMS.items()
    )
    return violations.select(*VIOLATION_COLUMNS, "bad_value").distinct()


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate values of keys and unique columns. Nulls are never treated as duplicates."""
    tables = open_tables(spark, source)
    return union_by_name(
        tables[table]
        .dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(
            lit(table).alias("table_name"),
            lit("/".join(key)).alias("key_name"),
            _concat_key(key).alias("key_value"),
            "copies",
        )
        for table, key in UNIQUE_KEYS.items()
    )


def get_foreign_keys(table: str) -> list[ForeignKey]:
    """Return the table's single-column foreign keys."""
    return [
        ForeignKey((column,), parent) for column, parent in parents_of(table).items()
    ]


def get_parent_keys(tables: Tables) -> dict[str, DataFrame]:
    """Return the key columns of every table referenced by a foreign key."""
    parent_names = dict.fromkeys((*PARENT_TABLE_BY_COLUMN.values(), "plan_item"))
    return {name: tables[name].select(*TABLES[name].key) for name in parent_names}


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List ids, plan item numbers and position codes that have no parent row, by table, column and row key.

    Any stored parent row matches, regardless of kind or validity. A payment with several bad plan items is listed once.
    """
    tables = open_tables(spark, source)
    foreign_keys = {table: get_foreign_keys(table) for table in RECORD_TABLES}
    foreign_keys["transfer_line"].append(ForeignKey(tuple(PLAN_ITEM_KEY), "plan_item"))
    payment_items = tables["payment"].withColumn("item_nos", explode("item_nos"))
    references = union_by_name(
        [
            *[
                extract_key_references(
                    tables[table], keys, *_row_identifier_columns(table)
                )
                for table, keys in foreign_keys.items()
                if keys
            ],
            extract_key_references(
                payment_items,
                [ForeignKey(("contract_id", "item_nos"), "plan_item")],
                *_row_identifier_columns("payment"),
            ),
        ]
    )
    dangling = find_dangling_references(references, get_parent_keys(tables))
    unknown_positions = _find_violations(
        tables, "employee", {"position_code": f"position_code NOT IN {POSITIONS}"}
    )
    return union_by_name(
        [dangling.select(*VIOLATION_COLUMNS).distinct(), unknown_positions]
    )


def _row_violation_counts(table: str, today: date) -> list[Column]:
    """Return one aggregate expression per row-level rule, counting the rows that violate it."""
    conditions = {
        f"{column} is missing": f"{column} IS NULL"
        for column in (*TABLES[table].key, *NOT_NULL_COLUMNS[table])
    }
    for column, predicate in REQUIRED_WHERE.get(table, {}).items():
        conditions.setdefault(
            f"{column} is missing", f"{column} IS NULL AND ({predicate})"
        )
    for column, rule in get_value_rules(today).get(table, {}).items():
        conditions[f"{column} is out of range"] = f"NOT ({rule})"
    for column, limit in MAX_LENGTHS.get(table, {}).items():
        conditions[f"{column} is too long"] = f"length({column}) > {limit}"
    if table in ENUMS:
        column, allowed = ENUMS[table]
        conditions[f"{column} is unknown"] = f"{column} NOT IN {allowed}"
    return [
        count_if(expr(condition)).alias(f"{table}: {rule}")
        for rule, condition in conditions.items()
    ]


def _find_duplicate_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find duplicate primary keys. The other checks assume that primary keys are unique."""
    keys = union_by_name(
        tables[name].select(*_row_identifier_columns(name)) for name in TABLES
    )
    return (
        keys.groupBy(*keys.columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def _require_no_violations(
    tables: Tables, violation_counts: Sequence[Mapping[str, int]]
) -> None:
    """Raise `ConstraintViolation` if a row-level rule has a nonzero count or a cross-row check finds a violation."""
    checks = (check_unique_keys, check_foreign_keys, _find_duplicate_keys)
    samples = run_concurrently(
        tables.spark, lambda check: check(tables.spark, tables).first(), checks
    )
    violations = [
        {rule: count}
        for table_counts in violation_counts
        for rule, count in table_counts.items()
        if count
    ]
    if violations := violations + [sample.asDict() for sample in samples if sample]:
        raise ConstraintViolation(f"the data set breaks its constraints: {violations}")


def require_valid(tables: Tables, today: date = TODAY) -> None:
    """Raise `ConstraintViolation` with details if any constraint fails. Row-level rules take one scan per table."""
    violation_counts = run_concurrently(
        tables.spark,
        lambda name: tables[name].agg(*_row_violation_counts(name, today)).first(),
        TABLES,
    )
    _require_no_violations(tables, [row.asDict() for row in violation_counts])


def write_validated(
    release: Release, dataframes: Mapping[str, DataFrame], today: date = TODAY
) -> Tables:
    """Write all twelve tables to an in-progress release, and fail the release if any constraint is violated.

    Row-level violations are counted as observed metrics during the write, so only keys and references are read back.
    """
    observations = {name: Observation() for name in TABLES}
    for name, table in TABLES.items():
        require_schema(name, dataframes[name].schema, table.schema)
    release.write_all(
        {
            name: dataframes[name].observe(
                observations[name], *_row_violation_counts(name, today)
            )
            for name in TABLES
        }
    )
    written_tables = Tables(release.spark, release.folder)
    _require_no_violations(
        written_tables, [observation.get for observation in observations.values()]
    )
    return written_tables
