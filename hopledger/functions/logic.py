"""Boolean expressions for nullable columns."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, when


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(or_, conditions, lit(False))


def any_null(*col_names: str) -> Column:
    """Check whether any of the columns is null."""
    return any_of(isnull(name) for name in col_names)


def any_null_or_non_positive(*col_names: str) -> Column:
    """Check whether any of the columns is null, zero or negative."""
    return any_of(~is_true(col(name) > 0) for name in col_names)


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
