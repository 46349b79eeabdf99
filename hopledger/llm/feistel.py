"""A keyed permutation of sequences in which every symbol stays within its own range, in built-in functions."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    left,
    lit,
    pmod,
    sha2,
    struct,
    transform,
    when,
    zip_with,
)

from hopledger.llm.columns import let

NUM_ROUNDS = 10


def make_symbol(value: Column, low: Column | int, size: Column | int) -> Column:
    """A value that may become any of the `size` integers from `low`."""
    fields = {"value": value, "low": lit(low), "size": lit(size)}
    return struct(*[each.cast("long").alias(name) for name, each in fields.items()])


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network over mixed radices, with keyed SHA-256 as its round function.

    The halves are the symbols at even and at odd positions. Each round shifts those of one half, within their
    ranges, by amounts derived from the key and the other half. With `reverse`, the shifts are undone.
    """

    key: str = field(repr=False)
    reverse: bool = False

    def permute(self, symbols: Column, tweak: str) -> Column:
        """The new values for an array of `symbol`. Different tweaks give unrelated permutations."""
        rounds, sign = (
            (range(NUM_ROUNDS)[::-1], -1) if self.reverse else (range(NUM_ROUNDS), 1)
        )

        def one_round(ranges: Column, offsets: Column, number: Column) -> Column:
            other_half = array_join(
                F.filter(offsets, lambda _, at: at % 2 != number % 2).cast(
                    "array<string>"
                ),
                ",",
            )
            message = concat_ws(
                "/",
                sha2(lit(self.key), 256),
                lit(tweak),
                number,
                F.size(offsets),
                other_half,
            )

            def shifted(seed: Column, offset: Column, at: Column) -> Column:
                amount = conv(
                    left(sha2(concat_ws("/", seed, at), 256), lit(15)), 16, 10
                ).cast("long")
                moved = pmod(offset + sign * amount, ranges[at]["size"])
                return when(at % 2 == number % 2, moved).otherwise(offset)

            digest = sha2(message, 256)
            return let(
                digest,
                lambda seed: transform(
                    offsets, lambda each, at: shifted(seed, each, at)
                ),
            )

        def network(ranges: Column) -> Column:
            start = transform(ranges, lambda each: each["value"] - each["low"]).cast(
                "array<long>"
            )
            end = aggregate(
                lit(list(rounds)),
                start,
                lambda offsets, number: one_round(ranges, offsets, number),
            )
            return zip_with(ranges, end, lambda each, offset: each["low"] + offset)

        return let(symbols, network)
