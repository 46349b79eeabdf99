"""Partition lines into more segments than their maximum edit count, and extract the substrings a segment can match.

Based on Li, Deng, Wang and Feng, "Pass-Join" (2011): of any `edits + 1` disjoint segments, at least one is unchanged
by the edits. In addition, some unchanged segment is followed by a segment-width span with at most one edit (Kärkkäinen
and Na, "Faster filters for approximate string matching", 2007), which is checked using its `context`.

Segments start at longer words, so a line only needs to index its substrings at those positions. A line with too few
such words is "dense". It indexes substrings at every position and has two sets of segments: evenly spaced ones to
match other dense lines, and one at every longer word to match non-dense lines. No matching pair is missed, regardless
of length or script.
"""

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    col,
    concat,
    encode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from hopledger.functions.logic import any_of
from hopledger.llm.columns import let, prefix_sums, with_struct_fields
from hopledger.operators.joins import union_by_name

# The settings below affect performance only, never results.

# Ratio between the lower bounds of consecutive length classes. Two lines are compared in the longer one's class.
LENGTH_CLASS_RATIO = 1.3

# Segment width as a fraction of the maximum possible width, leaving slack to advance to the next word.
SEGMENT_WIDTH_RATIO = 0.6

# Longer lines, and lines with few distinct segments, may repeat a substring many times. Their substrings are
# deduplicated and emitted without positions.
PLACED_CHARS = 4096

# Minimum length of a word that starts a segment. Shorter words are very frequent and begin the most common substrings.
WORD_CHARS = 4

COUNTED_CHARS = f" .,{ascii_lowercase}"
PARITY_WORDS = 8
CONTEXT_BITS = 16


def max_line_edits(percent: int) -> Column:
    """Return the maximum edit distance between a line and its longest possible near duplicate."""
    return expr(f"BIGINT(length) * {percent} DIV {100 - percent}")


def max_pair_edits(percent: int) -> Column:
    """Return the maximum edit distance between the lines of two joined DataFrames aliased `asking` and `listed`."""
    return expr(f"BIGINT(greatest(asking.length, listed.length)) * {percent} DIV 100")


def length_classes(percent: int) -> Column:
    """Return the length classes for a line's `length`, or null if the line is too short to allow any edit."""
    min_class, max_class = (
        floor(log(LENGTH_CLASS_RATIO, col("length") + extra_chars))
        for extra_chars in (0, max_line_edits(percent))
    )
    return when(max_line_edits(percent) > 0, sequence(min_class, max_class))


def with_segments(lines: DataFrame, percent: int) -> DataFrame:
    """Add the segment `width` for each `length_class`, segment `starts`, and the `may_repeat` and `is_dense` flags."""
    min_length = F.pow(lit(LENGTH_CLASS_RATIO), "length_class") * (1 - percent / 100)
    max_width = min_length / (min_length * percent / (100 - percent) + 1)
    lines_with_width = lines.withColumn(
        "width", greatest((max_width * SEGMENT_WIDTH_RATIO).cast("int"), lit(1))
    )

    width = col("width")
    prefix_length, suffix_length = (
        count.cast("string")
        for count in (_word_prefix_length(), width - 1 - _word_prefix_length())
    )
    chunk_pattern = concat(
        lit(r"(?s)\G[^ ]*+.*? [^ ]{"),
        prefix_length,
        lit("}.{"),
        suffix_length,
        lit("}"),
    )
    chunks = regexp_extract_all(_padded_line(), chunk_pattern, 0)

    def build_segment_fields(bound_chunks: Column) -> Column:
        ends = prefix_sums(transform(bound_chunks, lambda chunk: length(chunk)))
        may_repeat = (col("length") > PLACED_CHARS) | (
            2 * size(array_distinct(bound_chunks)) < size(bound_chunks)
        )
        starts = transform(ends, lambda end: (end - width).cast("int"))
        return struct(starts.alias("starts"), may_repeat.alias("may_repeat"))

    segmented = with_struct_fields(lines_with_width, let(chunks, build_segment_fields))
    return segmented.withColumn("is_dense", size("starts") <= max_line_edits(percent))


def segment_weight(percent: int) -> Column:
    """Return the per-segment `weight` for a line produced by `with_segments`."""
    return (
        when(col("is_dense"), 1.0)
        .otherwise(1 / (size("starts") - max_line_edits(percent)))
        .alias("weight")
    )


def segments(segmented: DataFrame, percent: int) -> DataFrame:
    """Explode `with_segments` output into segments. Those unchanged in a near duplicate have a total `weight` >= 1."""
    is_dense = col("is_dense")
    weighted = segmented.select("*", segment_weight(percent))
    exploded = explode_positions(
        weighted, when(is_dense, all_positions()).otherwise(col("starts"))
    )
    selected = exploded.filter(
        ~is_dense | (col("at") % col("width") == 0) | _is_word_start()
    )
    return selected.select(
        _segment_key(),
        _context_hash(0, 1, 2),
        "id",
        "length",
        "at",
        "length_class",
        "weight",
    )


def extract_substrings(segmented: DataFrame) -> DataFrame:
    """Explode `with_segments` output into the substrings that could match an unchanged segment of another line."""
    selected = explode_positions(segmented, all_positions()).filter(
        col("is_dense") | _is_word_start()
    )
    index_cols = [_segment_key(), _context_hash(1, 1, 1), "id", "length"]
    with_position = selected.filter("NOT may_repeat").select(*index_cols, "at")
    without_position = selected.filter("may_repeat").select(*index_cols)
    return union_by_name([with_position, without_position.distinct()])


def short_context() -> Column:
    """Truncate a substring's `context` to the two fields `contexts_match` needs; later fields repeat the second."""
    return col("context").bitwiseAND(4**CONTEXT_BITS - 1).alias("context")


def contexts_match() -> Column:
    """Check whether the text after an `asking` segment may be within one edit of that after a `listed` substring."""
    asking_fields, listed_fields = (
        _unpack_context(col(f"{side}.context")) for side in ("asking", "listed")
    )
    return any_of(
        field == listed_fields[min(index, 1)]
        for index, field in enumerate(asking_fields)
    )


def keys_with_context() -> Column:
    """Explode a row into join keys, such that two rows share one if their `key` is equal and their contexts match."""
    join_keys = [
        xxhash64("key", lit(index > 0), field)
        for index, field in enumerate(_unpack_context(col("context")))
    ]
    return explode_outer(array_distinct(array(*join_keys))).alias("key")


def parities(lines: DataFrame) -> DataFrame:
    """Compute a parity signature for each `id`, in which every character bigram of the line flips one bit."""
    bigrams = explode_positions(lines, sequence(lit(0), "length")).select(
        "id", F.hash(substring_at(0, 2)).alias("pair")
    )
    word_index = pmod(shiftright("pair", 6), lit(PARITY_WORDS))
    bit_mask = expr("shiftleft(1L, pair & 63)")
    parity_words = [
        bit_xor(when(word_index == index, bit_mask).otherwise(0))
        for index in range(PARITY_WORDS)
    ]
    return bigrams.groupBy("id").agg(array(*parity_words).alias("parities"))


def parity_distance() -> Column:
    """Return the Hamming distance between the `asking` and `listed` `parities`. One edit flips at most four bits."""
    return sum(
        expr(f"bit_count(asking.parities[{index}] ^ listed.parities[{index}])")
        for index in range(PARITY_WORDS)
    )


def char_counts() -> Column:
    """Count the occurrences of each of `COUNTED_CHARS` in a line, as `counts`."""
    stripped_lengths = transform(
        lit(list(COUNTED_CHARS)), lambda char: octet_length(replace("line", char))
    )
    return transform(
        stripped_lengths, lambda stripped_length: octet_length("line") - stripped_length
    ).alias("counts")


def char_count_distance() -> Column:
    """Return the L1 distance between the `asking` and `listed` `counts` and lengths. One edit adds at most two."""
    count_diffs = expr(
        "zip_with(asking.counts, listed.counts, (own, other) -> abs(own - other))"
    )
    return aggregate(
        count_diffs,
        expr("abs(asking.length - listed.length)"),
        lambda acc, diff: acc + diff,
    )


def word_hashes() -> Column:
    """Return the distinct word hashes of a line, as `words`."""
    return array_distinct(
        transform(split("line", " "), lambda word: F.hash(word))
    ).alias("words")


def word_set_distance() -> Column:
    """Return the size of the symmetric difference between the `asking` and `listed` `words`.

    One edit adds at most three, when it involves a space. This complements the parity filter: long lines in the same
    language share most of their character bigrams, but not their words.
    """
    return expr(
        "size(asking.words) + size(listed.words) - 2 * size(array_intersect(asking.words, listed.words))"
    )


def all_positions() -> Column:
    """Return every start position at which a substring of `width` characters fits."""
    return sequence(lit(0), greatest(col("length") + 1 - col("width"), lit(0)))


def explode_positions(lines: DataFrame, positions: Column) -> DataFrame:
    """Explode lines into one row per position `at`, for use with `substring_at`."""
    # UTF-32 is fixed-width, so a substring can be located without scanning the line from the start.
    return lines.withColumn("chars", encode(_padded_line(), "UTF-32")).withColumn(
        "at", explode_outer(positions)
    )


def substring_at(offset: Column | int, num_chars: Column | int) -> Column:
    """Return `num_chars` UTF-32 encoded characters, starting `offset` characters after position `at`."""
    return substring("chars", 4 * (col("at") + offset) + 1, 4 * num_chars)


def _padded_line() -> Column:
    """Prepend a space to the line, so that every word is preceded by one."""
    return concat(lit(" "), "line")


def _word_prefix_length() -> Column:
    """Cap `WORD_CHARS` to fit the segment, since only characters inside it are guaranteed to be unchanged."""
    return least(lit(WORD_CHARS), col("width") - 1)


def _is_word_start() -> Column:
    def is_space(offset: int) -> Column:
        return substring_at(offset, 1) == encode(lit(" "), "UTF-32")

    return is_space(0) & ~any_of(
        (_word_prefix_length() >= index) & is_space(index)
        for index in range(1, WORD_CHARS + 1)
    )


def _segment_key() -> Column:
    return xxhash64("length_class", substring_at(0, col("width"))).alias("key")


def _context_hash(*gaps: int) -> Column:
    """Pack short hashes of the span after a segment: one of its first half, and one of its second half for each gap.

    A single edit either leaves the first half unchanged or shifts the second half by at most one character.
    """
    width = col("width")
    first_half_length = shiftright(greatest(width - 2, lit(0)), 1)
    halves = [
        substring_at(width, first_half_length),
        *(
            substring_at(width + first_half_length + gap, width - 2 - first_half_length)
            for gap in gaps
        ),
    ]
    fields = [shiftrightunsigned(xxhash64(half), 64 - CONTEXT_BITS) for half in halves]
    return sum(
        shiftleft(field, CONTEXT_BITS * index) for index, field in enumerate(fields)
    ).alias("context")


def _unpack_context(context: Column) -> list[Column]:
    return [
        shiftright(context, bit_offset).bitwiseAND(2**CONTEXT_BITS - 1)
        for bit_offset in range(0, 64, CONTEXT_BITS)
    ]
