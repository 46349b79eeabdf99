"""Import an export that has one CSV or Parquet file, or folder of files, per normalised table."""

from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from hopledger.business import TODAY
from hopledger.functions.money import coalesce_zero
from hopledger.operators.joins import union_by_name
from hopledger.plans.loading.enforcement import fill_nulls_with_defaults, with_defaults
from hopledger.plans.loading.folding import denormalize_tables
from hopledger.plans.loading.normal_form import NORMALIZED_TABLES
from hopledger.session import run_concurrently
from hopledger.sources import files
from hopledger.sources.schema import RECORD_TABLES, TABLES
from hopledger.sources.scratch import stage, temporary_tables
from hopledger.sources.tables import Source, Tables, open_tables, require_schema

# Match typical database CSV exports: a header row, doubled quotes, quoted line breaks and significant whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The import generates the values of columns with these suffixes, so their totals cannot be reconciled with the source.
GENERATED_COLUMN_SUFFIXES = ("_id", "item_no", "item_nos", "recorded_at")


def import_table_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    allow_omitted: bool = False,
) -> DataFrame:
    """Denormalise an export with one file or folder per table into the 12 source tables and return control totals.

    The source folder must contain either `TABLE.csv` or `TABLE.parquet` for each normalised table, with exactly its
    declared columns in any order. With `allow_omitted`, columns that are nullable or have a default can be left out.
    Rows are deduplicated and nulls are replaced with column defaults. Publishes the same tables as
    `import_normalized_schema`.

    Returns the row count, null count and control total (the sum of numbers, string lengths, epoch days or true flags)
    of each non-generated output column, for reconciliation with the exporting system. Each CSV file is read by a
    single task because values may contain line breaks, so export large tables as folders of files.
    """
    export = open_tables(spark, source)

    def stage_table(table_name: str) -> DataFrame:
        raw_df = read_table_file(spark, export.folder, table_name, allow_omitted)
        return stage(
            fill_nulls_with_defaults(
                with_defaults(raw_df, table_name, today), table_name, today
            ).distinct()
        )

    with temporary_tables(spark):
        normalized_dfs = dict(
            zip(
                NORMALIZED_TABLES,
                run_concurrently(spark, stage_table, NORMALIZED_TABLES),
            )
        )
        release = export.publish(
            output_dir,
            denormalize_tables(normalized_dfs, today),
            job="import_table_files",
        )
    return compute_control_totals(Tables(spark, release.folder))


def read_table_file(
    spark: SparkSession, folder: str, table_name: str, allow_omitted: bool = False
) -> DataFrame:
    """Read one exported table with its declared schema. A CSV value that cannot be parsed as its type fails the read."""
    paths = files.glob_paths(spark, f"{folder}/{table_name}.{{csv,parquet}}")
    if len(paths) != 1:
        raise FileNotFoundError(
            f"{folder} must hold either {table_name}.csv or {table_name}.parquet"
        )
    is_csv = paths[0].endswith(".csv")
    # Use a null marker that never occurs in the data, so empty fields are null but quoted empty strings are preserved.
    csv_reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=uuid4().hex,
    )
    raw_df = (
        csv_reader.csv(paths)
        if is_csv
        else spark.read.parquet(*paths, mergeSchema=True)
    )

    declared_fields = {
        field.name: field for field in NORMALIZED_TABLES[table_name].schema
    }
    file_schema = (
        StructType([declared_fields.get(field.name, field) for field in raw_df.schema])
        if is_csv
        else raw_df.schema
    )
    expected_fields = [
        field
        for column, field in declared_fields.items()
        if column in raw_df.columns or not allow_omitted
    ]
    require_schema(table_name, file_schema, StructType(expected_fields))
    return csv_reader.schema(file_schema).csv(paths) if is_csv else raw_df


def write_table_file(
    df: DataFrame, folder: str, table_name: str, file_format: str
) -> None:
    """Export one table as 'csv' or 'parquet' so that it round-trips losslessly through `read_table_file`."""
    df.write.save(
        f"{folder}/{table_name}.{file_format}",
        file_format,
        **(CSV_OPTIONS if file_format == "csv" else {}),
    )


def compute_control_totals(tables: Tables) -> DataFrame:
    """Compute `row_count`, `null_count` and `control_total` for each non-generated column, in one scan per table."""

    def build_column_metrics(field: StructField) -> Column:
        value = col(field.name)
        measure_by_type = {
            StringType(): length(value),
            DateType(): unix_date(value),
            BooleanType(): value.cast("int"),
        }
        total = F.sum(measure_by_type.get(field.dataType, value).cast("decimal(28,6)"))
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            coalesce_zero(total).alias("control_total"),
        )

    def compute_table_totals(table_name: str) -> DataFrame:
        imported_fields = [
            field
            for field in TABLES[table_name].schema
            if not field.name.endswith(GENERATED_COLUMN_SUFFIXES)
        ]
        totals_df = tables[table_name].agg(
            array(*map(build_column_metrics, imported_fields)).alias("columns")
        )
        return totals_df.select(lit(table_name).alias("table_name"), inline("columns"))

    return union_by_name(map(compute_table_totals, RECORD_TABLES))
