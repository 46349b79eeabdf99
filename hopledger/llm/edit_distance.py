"""Bounded edit distance for strings of any length, using only built-in column functions. Characters are code points.

Myers' bit-vector algorithm (1999) encodes a column of the distance matrix as bit vectors of +1 and -1 deltas: `vp` and
`vn` vertically, `hp` and `hn` horizontally. The matrix is split into stripes with one row per bit of a machine word.
Each stripe is evaluated only within the diagonal band that a path within the bound can reach (Ukkonen, 1985), using as
many machine words as the band needs.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_remove,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    repeat,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from hopledger.llm.columns import let

# A word plus the carry from one addition must fit in a signed 64-bit integer.
WORD_BITS = 62
WORD_MASK = (1 << WORD_BITS) - 1

# The band starts one word wide and grows by a factor of 2 ** GROWTH_BITS each time it is too narrow.
GROWTH_BITS = 2

# The built-in `levenshtein` takes quadratic time, so its inputs are truncated to this many characters.
PREFILTER_CHARS = 1024

# To realign two strings, look up to SLIP_WORDS tokens past the expected position, scanning at most REACH_WORDS tokens.
SLIP_WORDS, REACH_WORDS = 3, 16


def is_within(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether two non-null strings are within `max_edits` edits. The bound can be any size and may vary by row.

    The common prefix and suffix are skipped; the rest takes time proportional to its length and edit distance.
    """

    def check_distance(row_chars: Column, col_chars: Column) -> Column:
        def try_band(is_match: Column, attempt: Column) -> Column:
            band_width = least(
                WORD_BITS * _bit_mask(GROWTH_BITS * attempt), max_edits
            ).cast("int")
            return is_match | let(
                band_width,
                lambda bound: _banded_distance(row_chars, col_chars, bound) <= bound,
            )

        max_attempt = ceil(
            log2(greatest((max_edits - 0.5) / WORD_BITS, lit(1))) / GROWTH_BITS
        ).cast("int")
        return aggregate(sequence(lit(0), max_attempt), lit(False), try_band)

    def check_trimmed(trimmed_a: Column, trimmed_b: Column) -> Column:
        # Pad both strings with the same suffix to fill the last stripe; this does not change the distance.
        padding = repeat(lit(" "), WORD_BITS - length(trimmed_a) % WORD_BITS)
        row_chars, col_chars = (
            _split_chars(concat(text, padding)) for text in (trimmed_a, trimmed_b)
        )
        return let(
            row_chars,
            lambda rows: let(col_chars, lambda cols: check_distance(rows, cols)),
        )

    return _trim_common_affixes(a, b, check_trimmed)


def is_within_piecewise_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check for a distance within `max_edits`, with no false positives. Finds most matches that differ in a few tokens.

    The strings are aligned on equal tokens, and only the gaps between them are compared, using a band of one machine
    word. For any such alignment, the sum of the gap distances is an upper bound on the true distance.
    """

    def make_state(a_pos: Column, b_pos: Column, cost: Column) -> Column:
        return struct(a_pos.alias("row"), b_pos.alias("column"), cost.alias("spent"))

    def join_tokens(tokens: Column, start: Column, end: Column) -> Column:
        return concat_ws(" ", F.slice(tokens, start + 1, end - start), lit(""))

    def alignment_cost(a_tokens: Column, b_tokens: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            a_pos, b_pos, cost = (acc[name] for name in ("row", "column", "spent"))

            def realign(end: Column) -> Column:
                distance = _piece_distance(
                    join_tokens(a_tokens, a_pos, i), join_tokens(b_tokens, b_pos, end)
                )
                return when(end < b_pos, acc).otherwise(
                    make_state(i + 1, end + 1, cost + distance)
                )

            lookahead = F.slice(
                b_tokens, b_pos + 1, least(i - a_pos + SLIP_WORDS + 1, lit(REACH_WORDS))
            )
            match_pos = (
                b_pos + array_position(lookahead, get(a_tokens, i)).cast("int") - 1
            )
            end = when(i < size(a_tokens), match_pos).otherwise(size(b_tokens))
            is_aligned = (i == a_pos) & (get(a_tokens, i) == get(b_tokens, b_pos))
            return when(is_aligned, make_state(i + 1, b_pos + 1, cost)).otherwise(
                let(end, realign)
            )

        return aggregate(
            sequence(lit(0), size(a_tokens)), make_state(*[lit(0)] * 3), step
        )["spent"]

    return (
        let(
            split(a, " "),
            lambda a_tokens: let(
                split(b, " "), lambda b_tokens: alignment_cost(a_tokens, b_tokens)
            ),
        )
        <= max_edits
    )


def may_be_within(a: Column, b: Column, max_edits: Column) -> Column:
    """Prefilter string pairs with no false negatives: return false only if they are more than `max_edits` apart.

    Higher-order array functions are interpreted, so when nearly all pairs fail, the built-in `levenshtein` rejects them
    faster than the banded algorithm. Truncating two strings to the same length at most doubles their distance.
    """

    def prefilter(left: Column, right: Column) -> Column:
        is_untruncated = greatest(length(left), length(right)) <= PREFILTER_CHARS
        prefixes = (substring(text, 1, PREFILTER_CHARS) for text in (left, right))
        return (
            call_function(
                "levenshtein",
                *prefixes,
                when(is_untruncated, max_edits).otherwise(2 * max_edits).cast("int")
            )
            >= 0
        )

    return when(length(a) <= PREFILTER_CHARS, prefilter(a, b)).otherwise(
        _trim_common_affixes(a, b, prefilter)
    )


def _trim_common_affixes(
    a: Column, b: Column, compare: Callable[[Column, Column], Column]
) -> Column:
    min_len = least(length(a), length(b))

    def compare_trimmed(prefix_len: Column, suffix_len: Column) -> Column:
        return compare(
            *[
                substring(text, prefix_len + 1, length(text) - prefix_len - suffix_len)
                for text in (a, b)
            ]
        )

    return let(
        _common_affix_length(F.left, a, b, min_len),
        lambda prefix_len: let(
            _common_affix_length(F.right, a, b, min_len - prefix_len),
            lambda suffix_len: compare_trimmed(prefix_len, suffix_len),
        ),
    )


def _common_affix_length(
    get_affix: Callable[[Column, Column], Column], a: Column, b: Column, limit: Column
) -> Column:
    """Find the length of the common prefix or suffix, up to `limit`, by binary search."""

    def extend(matched_len: Column, exponent: Column) -> Column:
        candidate = matched_len + _bit_mask(exponent).cast("int")
        return when(
            (candidate <= limit) & (get_affix(a, candidate) == get_affix(b, candidate)),
            candidate,
        ).otherwise(matched_len)

    return aggregate(
        sequence(log2(limit + 1).cast("int"), lit(0), lit(-1)), lit(0), extend
    )


def _piece_distance(a: Column, b: Column) -> Column:
    """Return the edit distance if both strings have at most `WORD_BITS` characters, otherwise the longer length."""

    def make_state(vp: Column, vn: Column) -> Column:
        return struct(vp.alias("up"), vn.alias("down"))

    def compute_distance(reversed_rows: Column, col_chars: Column) -> Column:
        def build_match_mask(char: Column) -> Column:
            return aggregate(
                reversed_rows,
                _long_lit(0),
                lambda mask, row_char: _bitwise_or(
                    shiftleft(mask, 1), (row_char == char).cast("long")
                ),
            )

        def step(acc: Column, match_mask: Column) -> Column:
            return _advance_column(
                acc["up"],
                acc["down"],
                match_mask,
                _long_lit(1),
                _long_lit(0),
                lambda *deltas: make_state(*deltas[:2]),
            )

        def finish(acc: Column) -> Column:
            return size(col_chars) + _net_delta(
                _delta_vectors(acc["up"], acc["down"]),
                _low_bits_mask(size(reversed_rows)),
            )

        max_len = greatest(size(reversed_rows), size(col_chars))
        exact_distance = aggregate(
            transform(col_chars, build_match_mask),
            make_state(_long_lit(WORD_MASK), _long_lit(0)),
            step,
            finish,
        )
        return when(max_len <= WORD_BITS, exact_distance).otherwise(max_len)

    return let(
        reverse(_split_chars(a)),
        lambda rows: let(_split_chars(b), lambda cols: compute_distance(rows, cols)),
    )


def _banded_distance(row_chars: Column, col_chars: Column, bound: Column) -> Column:
    """Return the edit distance of two character arrays if it is at most `bound`, otherwise a value above `bound`.

    The state carried between stripes is the matrix row within the band: its first value, `corner`, and `edge`, an array
    of words holding its horizontal deltas. `edits` tracks the diagonal that ends in the last cell. It never decreases,
    so the remaining stripes are skipped once it exceeds the bound.
    """
    length_diff = size(col_chars) - size(row_chars)
    slack = shiftright(greatest(bound - F.abs(length_diff), lit(0)), 1)
    left_offset = slack + greatest(-length_diff, lit(0))
    band_width = WORD_BITS + F.abs(length_diff) + 2 * slack

    def make_state(corner: Column, edge: Column) -> Column:
        net_deltas = transform(
            edge,
            lambda word, i: _net_delta(
                word, _low_bits_mask(left_offset + length_diff - WORD_BITS * i)
            ),
        )
        edits = aggregate(net_deltas, corner, lambda total, delta: total + delta)
        return struct(corner.alias("corner"), edge.alias("edge"), edits.alias("edits"))

    def step(acc: Column, top_row: Column) -> Column:
        def shift_band(bottom_edge: Column) -> Column:
            edge = array_append(
                F.slice(bottom_edge, 2, size(bottom_edge)),
                _delta_vectors(_long_lit(WORD_MASK), _long_lit(0)),
            )
            return make_state(
                acc["corner"]
                + WORD_BITS
                + _net_delta(bottom_edge[0], _long_lit(WORD_MASK)),
                edge,
            )

        band_chars = transform(
            sequence(top_row - left_offset, top_row - left_offset + band_width - 1),
            lambda i: get(col_chars, i),
        )
        bottom_edge = let(
            _match_bitmasks(F.slice(row_chars, top_row + 1, WORD_BITS), band_chars),
            lambda masks: _process_stripe(masks, acc["edge"]),
        )
        return when(acc["edits"] > bound, acc).otherwise(let(bottom_edge, shift_band))

    def first_row_deltas(offset: Column) -> Column:
        hn = _low_bits_mask(left_offset - offset)
        return _delta_vectors(WORD_MASK - hn, hn)

    initial_state = let(
        transform(sequence(lit(0), band_width - 1, lit(WORD_BITS)), first_row_deltas),
        lambda edge: make_state(left_offset, edge),
    )
    return aggregate(
        sequence(lit(0), size(row_chars) - 1, lit(WORD_BITS)), initial_state, step
    )["edits"]


def _match_bitmasks(row_chars: Column, col_chars: Column) -> Column:
    """Return, for each matrix column, a bitmask of the rows with the same character."""

    def lookup_mask(reversed_rows: Column, masks: Column, char: Column) -> Column:
        return coalesce(
            get(masks, array_position(reversed_rows, char).cast("int") - 1),
            _long_lit(0),
        )

    def build_masks(reversed_rows: Column) -> Column:
        def add_row(masks: Column, row: Column) -> Column:
            prev_mask = lookup_mask(
                F.slice(reversed_rows, WORD_BITS + 1 - row, row),
                masks,
                reversed_rows[WORD_BITS - 1 - row],
            )
            return concat(array(prev_mask + _bit_mask(row)), masks)

        row_masks = aggregate(
            sequence(lit(0), lit(WORD_BITS - 1)), array().cast("array<long>"), add_row
        )
        return let(
            row_masks,
            lambda masks: transform(
                col_chars, lambda char: lookup_mask(reversed_rows, masks, char)
            ),
        )

    return let(reverse(row_chars), build_masks)


def _process_stripe(match_masks: Column, top_edge: Column) -> Column:
    """Compute a stripe's bottom edge from its top edge. The `up` and `down` fields hold a column's vertical deltas."""

    def make_state(vp: Column, vn: Column, hp: Column, hn: Column) -> Column:
        return struct(
            vp.alias("up"), vn.alias("down"), hp.alias("rises"), hn.alias("falls")
        )

    def step(acc: Column, match_mask: Column) -> Column:
        # Edge words act as shift registers: a top-edge bit shifts out at the low end, a bottom-edge bit in at the high end.
        vp, vn, edge_hp, edge_hn = (
            acc[name] for name in ("up", "down", "rises", "falls")
        )

        def next_state(vp: Column, vn: Column, hp: Column, hn: Column) -> Column:
            return make_state(
                vp,
                vn,
                _bitwise_or(shiftright(edge_hp, 1), hp.bitwiseAND(1 << WORD_BITS - 1)),
                _bitwise_or(shiftright(edge_hn, 1), hn.bitwiseAND(1 << WORD_BITS - 1)),
            )

        return _advance_column(
            vp, vn, match_mask, edge_hp.bitwiseAND(1), edge_hn.bitwiseAND(1), next_state
        )

    def process_word(states: Column, word: Column) -> Column:
        prev_state = element_at(states, -1)
        word_masks = F.slice(match_masks, WORD_BITS * (size(states) - 1) + 1, WORD_BITS)
        initial_state = make_state(
            prev_state["up"], prev_state["down"], word["rises"], word["falls"]
        )
        return array_append(states, aggregate(word_masks, initial_state, step))

    def align_word(word: Column, i: Column) -> Column:
        used_bits = least(size(match_masks) - WORD_BITS * i, lit(WORD_BITS))
        hp, hn = (
            call_function("shiftright", word[name], WORD_BITS - used_bits)
            for name in ("rises", "falls")
        )
        return _delta_vectors(hp + WORD_MASK - _low_bits_mask(used_bits), hn)

    states = aggregate(
        top_edge,
        array(make_state(_long_lit(WORD_MASK), *[_long_lit(0)] * 3)),
        process_word,
    )
    return transform(F.slice(states, 2, size(top_edge)), align_word)


def _advance_column(
    vp: Column,
    vn: Column,
    match_mask: Column,
    hp_in: Column,
    hn_in: Column,
    build_state: Callable[..., Column],
) -> Column:
    """Advance one column, given the carry bits from the cell above. `build_state` gets the new `vp`, `vn`, `hp`, `hn`."""
    match_mask = _bitwise_or(match_mask, hn_in)

    def update_deltas(diagonal_zero: Column) -> Column:
        hp = _bitwise_or(vn, bitwise_not(_bitwise_or(diagonal_zero, vp)))
        hn = diagonal_zero.bitwiseAND(vp)
        shifted_hp = _bitwise_or(shiftleft(hp, 1), hp_in)
        shifted_hn = _bitwise_or(shiftleft(hn, 1), hn_in)
        new_vp = _bitwise_or(
            shifted_hn, bitwise_not(_bitwise_or(diagonal_zero, shifted_hp))
        ).bitwiseAND(WORD_MASK)
        return build_state(new_vp, diagonal_zero.bitwiseAND(shifted_hp), hp, hn)

    return let(
        _bitwise_or(
            (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp), match_mask, vn
        ).bitwiseAND(WORD_MASK),
        update_deltas,
    )


def _split_chars(text: Column) -> Column:
    return array_remove(split(text, ""), "")


def _delta_vectors(positive: Column, negative: Column) -> Column:
    return struct(positive.alias("rises"), negative.alias("falls"))


def _net_delta(deltas: Column, mask: Column) -> Column:
    return bit_count(deltas["rises"].bitwiseAND(mask)) - bit_count(
        deltas["falls"].bitwiseAND(mask)
    )


def _long_lit(value: int) -> Column:
    return lit(value).cast("long")


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", _long_lit(1), position)


def _low_bits_mask(num_bits: Column) -> Column:
    return _bit_mask(least(greatest(num_bits, lit(0)), lit(WORD_BITS))) - 1


def _bitwise_or(*vectors: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), vectors)
