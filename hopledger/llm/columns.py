"""Column expressions shared by the text operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(coalesce_empty(text), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it per element in array functions."""
    return transform(array(value), lambda x: body(x))[0]


def ngrams(tokens: Column, n: int) -> Column:
    """Return every sequence of `n` consecutive tokens, joined by spaces."""

    def build_ngrams(arr: Column) -> Column:
        first_tokens = F.slice(arr, 1, greatest(size(arr) - (n - 1), lit(0)))
        return transform(
            first_tokens,
            lambda _, i: concat_ws(" ", *[get(arr, i + offset) for offset in range(n)]),
        )

    return let(tokens, build_ngrams)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array, using a Hillis-Steele scan so that long arrays stay cheap."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(arr: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        )

    return let(numbers.cast("array<long>"), scan)


def document_key() -> Column:
    """Return a null-safe join key that sorts by id and distinguishes documents even with null or duplicate ids."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace one column per field of a struct.

    Exploding a single-element array evaluates the struct once. Spark would otherwise inline its expression into every
    field reference, and re-evaluate it for every row produced by a later explode.
    """
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, explode(array(struct_col)))
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join `results` to `docs` and add the fields of `build_struct(result)` as columns.

    `results` must have at most one row per document key `doc`. `result` is that row as a struct, or null if unmatched.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    result_structs = results.select(struct("*").alias(result_col))
    joined = docs.withColumn(key_col, document_key()).join(
        result_structs, col(key_col) == col(result_col)["doc"], "left"
    )
    return with_struct_fields(joined, build_struct(col(result_col))).drop(
        key_col, result_col
    )
