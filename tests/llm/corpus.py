"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopledger.llm.columns import WORD_PATTERN

DOCUMENT_SCHEMA = "doc_id long, text string"


def words(text):
    return re.findall(WORD_PATTERN, text or "")


def random_words(rng: Random, count, vocab_size=5000):
    """Generate random words of varying length, some with non-ASCII characters."""
    return [
        f"{'wörd😀extra'[: number % 11]}{number}"
        for number in (rng.randrange(vocab_size) for _ in range(count))
    ]


def apply_random_edits(rng: Random, items, num_edits, new_items):
    """Return a copy of `items` with random substitutions, insertions and deletions."""
    items = list(items)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(items) + 1), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        items[position : position + num_removed] = [rng.choice(new_items)] * num_added
    return items


def edit_distance(pattern, text, anywhere=False):
    """Return the Levenshtein distance from `pattern` to `text` or, with `anywhere`, to its best-matching substring."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_item in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_item in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_item != text_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def make_df(spark, records, schema_ddl=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
    )


def make_documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts))


def with_colliding_columns(df, *column_names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("mine")))
