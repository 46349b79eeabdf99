"""Strict parsing of manually entered input. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    md5,
    rlike,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_json_object(payload: Column | str) -> Column:
    """Parse a JSON object into a string map; null unless the payload is exactly one complete object.

    Spark stops parsing after the first value and ignores trailing text. To detect it, the payload is wrapped
    in an array whose next element must be a sentinel that the payload cannot contain.
    """
    sentinel = md5(payload)
    wrapped = concat(lit("["), payload, lit(',{"end":"'), sentinel, lit('"}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    validated = transform(
        array(parsed),
        lambda values: when(get(values, 1)["end"] == sentinel, get(values, 0)),
    )
    return validated[0]


def field_or_default(fields: Column, name: str, default: str) -> Column:
    """Return a field's value, or `default` if the key is absent. Explicit nulls are preserved."""
    return when(map_contains_key(fields, name), fields[name]).otherwise(default)


def is_number(text: Column | str) -> Column:
    """Check whether the text is a plain decimal number, without spaces, a plus sign or an exponent."""
    return rlike(text, lit(NUMBER_PATTERN))


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding HALF_UP to the scale of `data_type`; null if malformed or out of range."""
    return when(is_number(text), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date; null if malformed or not a valid calendar date."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_boolean(text: Column) -> Column:
    """Parse exactly 'true' or 'false'; null for any other value."""
    return when(text.isin("true", "false"), text == "true")
