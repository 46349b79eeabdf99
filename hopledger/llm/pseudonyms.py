"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value is validated, mapped to another valid value of its type by a keyed permutation, and written back in its
original format. The mapping is deterministic and one-to-one across all documents, and needs no lookup table or
shuffle. This is not anonymization: anyone with the key can reverse it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    day,
    decode,
    element_at,
    floor,
    format_string,
    get,
    left,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    unhex,
    when,
    zip_with,
)

from hopledger.llm.columns import let, coalesce_empty, prefix_sums, with_struct_fields
from hopledger.llm.feistel import FeistelCipher, make_symbol

Permute = Callable[[Column], Column]

DIGIT, ALPHANUMERIC = "[0-9]", "[0-9A-Za-z]"

# Each digit or letter is replaced by one from the same range. Covers ASCII, accented Latin, Greek and Cyrillic.
ALPHABETS = (
    "09",
    "AZ",
    "az",
    "ÀÖ",
    "ØÞ",
    "ßö",
    "øÿ",
    "Āɏ",
    "ΑΡ",
    "ΣΩ",
    "άώ",
    "ЀЯ",
    "аџ",
)
LETTERS = "".join(f"{first}-{last}" for first, last in ALPHABETS)

# Dates from 1900 to 2099 are permuted. That range has 73,049 days, which factors as 17 * 4,297.
FIRST_DAY = date(1900, 1, 1)
DAY_GROUPS = 17
DAYS_PER_GROUP = 4297

# The first matching pattern wins, so ambiguous slash-separated dates are parsed month-first.
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"(?:0\d|1[0-2])/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d/\d\d/\d{4}": "dd/MM/yyyy",
}

# Over a third of all dates terminate a cycle walk, so in practice this limit is never reached.
MAX_CYCLE_WALK_STEPS = 100

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

PAGE_CHARS = 1024
SECRET_PREFIX_PATTERN = r"""AKIA(?=[0-9A-Z]{16})|(?i:password|passwd|secret|token|api[_-]?key) ?(?:= ?["']?|: ?["'])"""


@dataclass(frozen=True)
class PiiType:
    """A type of PII, defined by a regex `pattern` and a `pseudonym` function.

    The function returns the pseudonym of a match or of its valid prefix, or null if neither is valid.
    The pattern must not contain capturing groups or match a newline.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permute], Column]


def _extract_chars(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str = DIGIT) -> Column:
    return _extract_chars(value, pattern).cast("array<long>")


def _replace_matches(value: Column, pattern: str, substitutes: Column) -> Column:
    """Replace each match of `pattern` in `value` with the corresponding element of `substitutes`."""
    separators = split(value, pattern)
    parts = zip_with(
        separators,
        substitutes.cast("array<string>"),
        lambda sep, substitute: concat_ws("", sep, substitute),
    )
    return array_join(parts, "")


def _slice_from(items: Column, position: int) -> Column:
    return F.slice(items, position, size(items))


def _pseudonymize_alphanumeric(value: Column, permute: Permute) -> Column:
    """Map digits to digits and letters to letters of the same case, leaving other characters unchanged."""

    def to_symbol(char: Column) -> Column:
        low, high = (
            coalesce(*[when(char <= bounds[1], ord(bounds[i])) for bounds in ALPHABETS])
            for i in (0, 1)
        )
        return make_symbol(F.ascii(char), low, high - low + 1)

    def to_char(code_point: Column) -> Column:
        return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

    code_points = permute(transform(_extract_chars(value, f"[{LETTERS}]"), to_symbol))
    return _replace_matches(value, f"[{LETTERS}]", transform(code_points, to_char))


def _luhn_check_digit(payload: Column) -> Column:
    terms = transform(
        F.reverse(payload),
        lambda digit, i: when((i % 2 == 0) & (digit < 9), digit * 2 % 9).otherwise(
            digit
        ),
    )
    return pmod(
        -aggregate(terms, lit(0).cast("long"), lambda acc, term: acc + term), 10
    )


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    digits = _extract_numbers(value)
    payload = F.slice(digits, 1, size(digits) - 1)
    account = permute(
        transform(_slice_from(payload, 2), lambda digit: make_symbol(digit, 0, 10))
    )
    new_digits = let(
        array_prepend(account, digits[0]),
        lambda new_payload: array_append(new_payload, _luhn_check_digit(new_payload)),
    )
    return when(
        _luhn_check_digit(payload) == element_at(digits, -1),
        _replace_matches(value, DIGIT, new_digits),
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    numbers = transform(
        _extract_chars(concat(account, country), ALPHANUMERIC),
        lambda char: conv(char, 36, 10),
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, number: concat_ws("", acc, number).cast("int") % 97
    )
    return format_string("%02d", 98 - remainder * 100 % 97)


def _pseudonymize_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits.

    Words and amounts after an IBAN can look like extra groups and pass the checksum 1 time in 97, so the IBAN must
    have its country's length. For unlisted countries, the longest valid prefix of groups is used.
    """

    def is_valid(iban: Column) -> Column:
        country = substring(iban, 1, 2)
        length = F.length(replace(iban, lit(" ")))
        length_checks = [
            when(country.isin(codes.split()), length == expected)
            for expected, codes in IBAN_COUNTRIES_BY_LENGTH.items()
        ]
        check_digits = _iban_check_digits(country, substr(iban, lit(5)))
        return coalesce(*length_checks, length >= min(IBAN_COUNTRIES_BY_LENGTH)) & (
            check_digits == substring(iban, 3, 2)
        )

    def build_pseudonym(iban: Column) -> Column:
        country = substring(iban, 1, 2)
        account = _pseudonymize_alphanumeric(substr(iban, lit(5)), permute)
        return let(
            account,
            lambda new_account: concat(
                country, _iban_check_digits(country, new_account), new_account
            ),
        )

    prefixes = transform(
        split(value, " "),
        lambda _, i: call_function("substring_index", value, lit(" "), i + 1),
    )
    return let(array_max(F.filter(prefixes, is_valid)), build_pseudonym)


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1 to 899 except 666, and nonzero group and serial numbers."""
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = array(
        make_symbol(area - (area > 666).cast("int"), 1, 898),
        make_symbol(group, 1, 99),
        make_symbol(serial, 1, 9999),
    )

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + (parts[0] >= 666).cast("int"),
            parts[1],
            parts[2],
        )

    return when(is_valid, let(permute(symbols), format_ssn))


def _pseudonymize_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymize a phone number, preserving the leading digits of the country code.

    Valid North American area codes and exchanges stay valid, so they never start with 0 or 1.
    """
    digits = _extract_numbers(value)
    is_north_american = ~value.rlike(r"^\+[2-9]")
    prefix_length = when(is_north_american, size(digits) - 10).otherwise(2)

    def to_symbol(digit: Column, index: Column) -> Column:
        leading_symbol = when(digit >= 2, make_symbol(digit, 2, 8)).otherwise(
            make_symbol(digit, 0, 2)
        )
        return when(is_north_american & index.isin(0, 3), leading_symbol).otherwise(
            make_symbol(digit, 0, 10)
        )

    subscriber = permute(
        transform(F.slice(digits, prefix_length + 1, size(digits)), to_symbol)
    )
    return when(
        size(digits) >= 8,
        _replace_matches(
            value, DIGIT, concat(F.slice(digits, 1, prefix_length), subscriber)
        ),
    )


def _pseudonymize_ip_address(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def to_symbol(octet: Column) -> Column:
        short_octet_symbol = when(octet < 10, make_symbol(octet, 0, 10)).when(
            octet < 100, make_symbol(octet, 10, 90)
        )
        return short_octet_symbol.otherwise(make_symbol(octet, 100, 156))

    octets = _extract_numbers(value, r"\d+")
    is_valid = (array_max(octets) <= 255) & ~value.rlike(r"\b0\d")
    return when(
        is_valid, _replace_matches(value, r"\d+", permute(transform(octets, to_symbol)))
    )


def _pseudonymize_date(value: Column, permute: Permute) -> Column:
    """Pseudonymize a date, mapping it to the same date in every format.

    Cycle walking preserves whether the day of month exceeds 12, so the pseudonym parses with the original's format.
    """

    def apply_matching_format(convert: Callable[[str], Column]) -> Column:
        return coalesce(
            *[
                when(value.rlike(pattern), convert(fmt))
                for pattern, fmt in DATE_FORMATS.items()
            ]
        )

    def permute_date(input_date: Column) -> Column:
        ordinal = datediff(input_date, lit(FIRST_DAY))
        group = floor(ordinal / DAYS_PER_GROUP)
        offset = ordinal % DAYS_PER_GROUP
        permuted = permute(
            array(
                make_symbol(group, 0, DAY_GROUPS),
                make_symbol(offset, 0, DAYS_PER_GROUP),
            )
        )
        return let(
            permuted,
            lambda parts: date_add(
                lit(FIRST_DAY), (parts[0] * DAYS_PER_GROUP + parts[1]).cast("int")
            ),
        )

    def build_pseudonym(original_date: Column) -> Column:
        def cycle_walk_step(candidate: Column, step: Column) -> Column:
            is_done = (step > 0) & ((day(candidate) > 12) == (day(original_date) > 12))
            return when(is_done, candidate).otherwise(permute_date(candidate))

        new_date = aggregate(
            sequence(lit(0), lit(MAX_CYCLE_WALK_STEPS)), original_date, cycle_walk_step
        )
        is_in_range = datediff(original_date, lit(FIRST_DAY)).between(
            0, DAY_GROUPS * DAYS_PER_GROUP - 1
        )
        return when(
            is_in_range,
            let(
                new_date,
                lambda result: apply_matching_format(
                    lambda fmt: date_format(result, fmt)
                ),
            ),
        )

    return let(
        apply_matching_format(lambda fmt: try_to_date(value, fmt)), build_pseudonym
    )


def _pseudonymize_email(value: Column, permute: Permute) -> Column:
    """Pseudonymize an email address, preserving only the top-level domain."""
    tld = substring_index(value, ".", -1)
    return concat(
        _pseudonymize_alphanumeric(
            left(value, F.length(value) - F.length(tld)), permute
        ),
        tld,
    )


def _pseudonymize_secret(value: Column, permute: Permute) -> Column:
    """Pseudonymize a secret, preserving its identifying prefix, such as `password=`."""
    prefix = regexp_extract(value, SECRET_PREFIX_PATTERN, 0)
    return concat(
        prefix, _pseudonymize_alphanumeric(substr(value, F.length(prefix) + 1), permute)
    )


PII_TYPES = (
    PiiType(
        "email",
        rf"[{LETTERS}][{LETTERS}_.%+-]{{0,63}}+@(?:[{LETTERS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymize_email,
    ),
    PiiType(
        "secret", rf"(?:{SECRET_PREFIX_PATTERN})[\w/+-]{{8,}}+", _pseudonymize_secret
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4})",
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _pseudonymize_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType("date", "|".join(DATE_FORMATS), _pseudonymize_date),
    PiiType(
        "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address
    ),
    PiiType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
        r"|\+[2-9](?:(?:[ -]?\(|\)?[ -]?)\d){7,14}(?!\.\d)",
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    reverse: bool = False,
) -> DataFrame:
    """Replace the PII in each row's `text`, or restore it with `reverse`. Lengths and offsets are preserved.

    Adds `n_pseudonyms`, and `pseudonyms` with the `kind`, `start` (0-based, in code points) and `length` of each span.
    Every PII type is tried at every candidate offset, so a match that fails validation, such as a card number with a
    bad check digit, is left unchanged and does not shadow other matches. Overlaps are resolved by earliest start, then
    longest match. A pseudonym can by chance form a valid value with adjacent text; `depseudonymize` is exact even then.
    The key is embedded in the query plan, so plans and event logs must be protected like the key itself.

    Null text stays null and has no pseudonyms. Rows are processed independently and without truncation, so IDs and
    duplicate rows have no effect. Added columns overwrite any with the same name. Empty input produces empty output.
    """
    if not key or not pii_types:
        raise ValueError("a key and at least one kind of data are needed")
    # Prepend a space so that a value at offset 0 has a preceding segment like any other.
    padded_text = concat(lit(" "), coalesce_empty("text"))
    # A value must not be adjacent to a letter or digit, except for the T between a date and its time.
    patterns = [
        rf"(?:{pii_type.pattern})(?=T\d\d:|(?!{ALPHANUMERIC}))"
        for pii_type in pii_types
    ]
    start_pattern = rf"(?<!{ALPHANUMERIC})(?={'|'.join(patterns)})"
    pseudonymizer = _build_pseudonymizer(FeistelCipher(key, reverse), pii_types)

    def find_replacements(segments: Column) -> Column:
        matches = _match_patterns_at(padded_text, start_pattern, patterns)
        starts = prefix_sums(transform(segments, lambda segment: F.length(segment)))

        def select_longest(
            values: Column, start: Column, start_index: Column
        ) -> Column:
            def try_pii_type(type_name: Column, type_index: Column) -> Column:
                value = get(values, start_index * len(pii_types) + type_index)
                return when(
                    value != "",
                    let(
                        pseudonymizer(type_name, value),
                        lambda pseudonym: _make_replacement(
                            type_name, start - 1, pseudonym
                        ),
                    ),
                )

            return array_max(
                transform(lit([pii_type.name for pii_type in pii_types]), try_pii_type)
            )

        candidates = let(
            matches,
            lambda values: transform(
                starts, lambda start, i: select_longest(values, start, i)
            ),
        )
        return when(
            size(segments) > 1, let(array_compact(candidates), _drop_overlaps)
        ).otherwise(array())

    return with_struct_fields(
        docs,
        let(
            let(split(padded_text, start_pattern), find_replacements),
            _apply_replacements,
        ),
    )


def depseudonymize(
    docs: DataFrame, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Reverse `pseudonymize` at exactly the spans recorded in the `pseudonyms` column."""
    depseudonymizer = _build_pseudonymizer(FeistelCipher(key, reverse=True), pii_types)

    def restore_span(span: Column) -> Column:
        value = let(
            substring("text", span["start"] + 1, span["length"]),
            lambda pseudonym: depseudonymizer(span["kind"], pseudonym),
        )
        return let(
            value,
            lambda original: _make_replacement(span["kind"], span["start"], original),
        )

    return with_struct_fields(
        docs, let(transform("pseudonyms", restore_span), _apply_replacements)
    )


def _match_patterns_at(
    text: Column, start_pattern: str, patterns: Sequence[str]
) -> Column:
    """Return a flat array of each pattern's match (or an empty string) at each start offset, in one pass over the text."""
    captures = "".join(f"(?=({pattern})|)" for pattern in patterns)
    output_template = "".join(f"${group}\n" for group in range(1, len(patterns) + 1))
    return split(
        regexp_replace(
            text, f"(?s:.+?){start_pattern}{captures}|(?s:.+)", output_template
        ),
        "\n",
    )


def _build_pseudonymizer(
    cipher: FeistelCipher, pii_types: Sequence[PiiType]
) -> Callable[[Column, Column], Column]:
    """Return a function that maps a PII type name and a value to the value's pseudonym."""

    def pseudonymize_value(type_name: Column, value: Column) -> Column:
        pseudonyms_by_type = {
            pii_type.name: pii_type.pseudonym(
                value, partial(cipher.permute, tweak=pii_type.name)
            )
            for pii_type in pii_types
        }
        return coalesce(
            *[
                when(type_name == name, pseudonym)
                for name, pseudonym in pseudonyms_by_type.items()
            ]
        )

    return pseudonymize_value


def _make_replacement(type_name: Column, start: Column, new_value: Column) -> Column:
    record = struct(
        F.length(new_value).alias("length"),
        type_name.alias("kind"),
        start.alias("start"),
        new_value.alias("new"),
    )
    return when(new_value.isNotNull(), record)


def _drop_overlaps(replacements: Column) -> Column:
    def make_state(end: Column, skipped_starts: Column) -> Column:
        return struct(
            end.cast("long").alias("end"),
            skipped_starts.cast("array<long>").alias("covered"),
        )

    def update_state(acc: Column, replacement: Column) -> Column:
        skipped_state = make_state(
            acc["end"], array_append(acc["covered"], replacement["start"])
        )
        accepted_state = make_state(
            replacement["start"] + replacement["length"], acc["covered"]
        )
        return when(replacement["start"] < acc["end"], skipped_state).otherwise(
            accepted_state
        )

    overlapping_starts = aggregate(
        replacements, make_state(lit(0), array()), update_state
    )["covered"]
    return let(
        overlapping_starts,
        lambda starts: F.filter(
            replacements,
            lambda replacement: ~array_contains(starts, replacement["start"]),
        ),
    )


def _apply_replacements(replacements: Column) -> Column:
    """Apply sorted, non-overlapping replacements, and return a struct of the new text and the span metadata."""

    # Spark locates an offset by scanning from the start of the string, so long text is split into pages first.
    def rebuild_text(pages: Column) -> Column:
        def build_segment(replacement: Column, index: Column) -> Column:
            previous = get(replacements, index - 1)
            start = coalesce(previous["start"] + previous["length"], lit(0)).cast("int")
            length = (
                coalesce(replacement["start"], size(pages) * PAGE_CHARS).cast("int")
                - start
            )
            spanned_pages = F.slice(
                pages,
                (start / PAGE_CHARS).cast("int") + 1,
                (length / PAGE_CHARS).cast("int") + 2,
            )
            return concat_ws(
                "",
                substring(
                    array_join(spanned_pages, ""), start % PAGE_CHARS + 1, length
                ),
                replacement["new"],
            )

        return array_join(
            transform(concat(replacements, array(lit(None))), build_segment), ""
        )

    def to_span(replacement: Column) -> Column:
        return struct(
            *[replacement[name].alias(name) for name in ("kind", "start", "length")]
        )

    new_text = let(
        regexp_extract_all("text", lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0), rebuild_text
    )
    return struct(
        when(size(replacements) > 0, new_text).otherwise(col("text")).alias("text"),
        size(replacements).cast("long").alias("n_pseudonyms"),
        transform(replacements, to_span).alias("pseudonyms"),
    )
