r"""Chat template formatting for multimodal conversations with text, image, audio and document parts.

Each turn is rendered as `<|turn|>ROLE<|body|>PARTS<|end|>` plus a newline. A visitor converts each part to a fragment:
text is escaped, and attachments become placeholders such as `<|image_2|>`, numbered across the conversation. Every
control token begins with `<|`, which escaped text cannot contain: `\` is doubled, and a `|` that follows `<` or
starts a part is prefixed with `\`. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    format_string,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from hopledger.llm.columns import let, coalesce_empty, prefix_sums, with_struct_fields

TURN = "<|turn|>"
BODY = "<|body|>"
END = "<|end|>\n"
PLACEHOLDER_PATTERN = r"<\|[a-z]+_\d+\|>"
PAGE_CHARS = 1024

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def make_content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted fields are null."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *[
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )


def escape(text: Column) -> Column:
    """Escape text for safe concatenation with control tokens and other text. Null becomes an empty string."""
    return regexp_replace(coalesce_empty(text), r"\\|(?<=^|<)\|", r"\\$0")


def unescape(text: Column) -> Column:
    """Reverse `escape`. Also works on a concatenation of escaped strings."""
    return regexp_replace(text, r"\\([\\|])", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate tokens without a vocabulary: one per run of letters, group of up to three digits, or other symbol."""
    return regexp_count(text, lit(r"\p{L}+|\p{N}{1,3}|\S"))


@dataclass(frozen=True)
class PartVisitor:
    """Computes the token count for each content part type. Override a method to match another model's encoder.

    A null or non-positive size counts as one tile, token or page. Parts of an unknown type become one-token
    `file` attachments, and parts with a null type are treated as text.
    """

    count_text: Callable[[Column], Column] = estimate_tokens
    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Convert a content part to a fragment, dispatching on its type."""
        part_type = coalesce(part["type"], lit("text"))
        fragment = when(
            part_type == "text",
            _make_fragment("text", self.visit_text(part), text=escape(part["text"])),
        )
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        for name, handler in handlers.items():
            fragment = fragment.when(
                part_type == name, _make_fragment(name, handler(part), uri=part["uri"])
            )
        return fragment.otherwise(_make_fragment("file", lit(1), uri=part["uri"]))

    def visit_text(self, part: Column) -> Column:
        """Count the tokens in the text before escaping."""
        return self.count_text(coalesce_empty(part["text"]))

    def visit_image(self, part: Column) -> Column:
        """Count the tokens for the square tiles that cover the image."""
        tiles_x, tiles_y = (
            _ceil_at_least_one(part[dim] / self.tile_pixels)
            for dim in ("width", "height")
        )
        return tiles_x * tiles_y * self.tokens_per_tile

    def visit_audio(self, part: Column) -> Column:
        """Count audio tokens at a fixed rate per second."""
        return _ceil_at_least_one(part["seconds"] * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        """Count document tokens at a fixed rate per rendered page."""
        return _ceil_at_least_one(part["pages"]) * self.tokens_per_page


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int | None = None,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (`make_content_part` structs) as one row per conversation.

    Returns `conv_id`, `formatted`, `n_tokens` (including attachment tokens), `loss_spans` covering the text of the
    `loss_roles`, and `attachments` with their placeholder, URI, offset and token count. Offsets are zero-based and
    count code points. If a conversation may be too large for a single row, set `segment_turns` to get one row per
    `segment` of that many turn numbers instead.

    Null turn numbers sort last, and ties are broken by role and content. Duplicate rows are kept as repeated turns.
    A null role, text or parts array is treated as empty. Null IDs are grouped into one conversation. Empty input
    produces empty output.
    """
    keys = [
        col("conv_id"),
        *(
            [floor(col("turn") / segment_turns).alias("segment")]
            if segment_turns
            else []
        ),
    ]
    role = coalesce_empty("role")
    header = _make_fragment(
        "control",
        visitor.count_text(role) + 2,
        text=concat(lit(TURN), escape(role), lit(BODY)),
    )
    body = transform(array_compact("parts"), lambda part: visitor.visit(part))
    footer = _make_fragment("control", lit(1), text=lit(END))
    fragments = flatten(array_compact(array(array(header), body, array(footer))))
    fragments = transform(
        fragments,
        lambda x: x.withField("loss", role.isin(*loss_roles) & (x["type"] == "text")),
    )
    turn = struct(
        isnull("turn").alias("is_last"),
        "turn",
        role.alias("role"),
        fragments.alias("pieces"),
    )

    rendered_df = turns_df.select(*keys, turn.alias("rendered"))
    sorted_fragments = flatten(sort_array(collect_list("rendered"))["pieces"])
    conversations_df = rendered_df.groupBy(*rendered_df.columns[:-1]).agg(
        sorted_fragments.alias("pieces")
    )
    fragments_with_offsets = let(_fill_placeholders(col("pieces")), _add_start_offsets)
    return with_struct_fields(
        conversations_df, let(fragments_with_offsets, _summarize_fragments)
    ).drop("pieces")


def format_text_turns(turns_df: DataFrame) -> DataFrame:
    """Apply `format_conversations` to rows that have a single `text` column instead of `parts`."""
    return format_conversations(
        turns_df.withColumn("parts", array(make_content_part("text", text=col("text"))))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of `role` and `text` structs, dropping attachments."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, BODY, 1), lit(len(TURN) + 1))
        text = regexp_replace(substring_index(turn, BODY, -1), PLACEHOLDER_PATTERN, "")
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{END}\E"), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by the loss mask, concatenated in order with no separator."""

    # Spark scans from the start of a string to find an offset, so split long conversations into fixed-size pages first.
    def extract_span(pages: Column, span: Column) -> Column:
        first_page = floor(span["start"] / PAGE_CHARS) + 1
        num_pages = ceil(span["length"] / PAGE_CHARS) + 1
        page_text = array_join(
            F.slice(pages, first_page.cast("int"), num_pages.cast("int")), ""
        )
        return substring(page_text, span["start"] % PAGE_CHARS + 1, span["length"])

    text_pages = regexp_extract_all(formatted, lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
    span_texts = let(
        text_pages,
        lambda pages: transform(loss_spans, lambda span: extract_span(pages, span)),
    )
    return unescape(array_join(span_texts, ""))


def audit_formatting(conversations_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for round-trip validation against the source."""

    def build_audit_record(turns: Column, loss_text: Column) -> Column:
        serialized_turns = transform(
            turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
        )
        return struct(
            size(turns).cast("long").alias("n_turns"),
            sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            length("formatted").cast("long").alias("formatted_chars"),
        )

    formatted = col("formatted")
    loss_text = extract_loss_text(formatted, col("loss_spans"))
    record = let(
        parse_turns(formatted),
        lambda turns: let(loss_text, lambda text: build_audit_record(turns, text)),
    )
    return conversations_df.select(
        "conv_id", inline(array(record)), "n_tokens", "attachments"
    )


def _ceil_at_least_one(value: Column) -> Column:
    return greatest(ceil(value).try_cast("int"), lit(1)).cast("long")


def _make_fragment(
    fragment_type: str,
    num_tokens: Column,
    text: Column | None = None,
    uri: Column | None = None,
) -> Column:
    """Build a fragment of the formatted text. An attachment's placeholder is filled in once its number is known."""
    return struct(
        lit(fragment_type).alias("type"),
        lit(text).cast("string").alias("text"),
        lit(uri).cast("string").alias("uri"),
        num_tokens.cast("long").alias("tokens"),
        lit(text is None).alias("is_attachment"),
    )


def _fill_placeholders(pieces: Column) -> Column:
    def fill_placeholder(fragment: Column, number: Column) -> Column:
        return fragment.withField(
            "text",
            coalesce(
                fragment["text"], format_string("<|%s_%d|>", fragment["type"], number)
            ),
        )

    return zip_with(pieces, prefix_sums(pieces["is_attachment"]), fill_placeholder)


def _add_start_offsets(pieces: Column) -> Column:
    end_offsets = prefix_sums(transform(pieces, lambda x: length(x["text"])))
    return zip_with(
        pieces,
        end_offsets,
        lambda x, end: x.withField("start", end - length(x["text"])),
    )


def _summarize_fragments(pieces: Column) -> Column:
    def to_span(fragment: Column) -> Column:
        return struct(
            fragment["start"].alias("start"), length(fragment["text"]).alias("length")
        )

    def to_attachment(fragment: Column) -> Column:
        fields = [
            fragment[name].alias(name) for name in ("type", "uri", "start", "tokens")
        ]
        return struct(fragment["text"].alias("placeholder"), *fields)

    return struct(
        array_join(pieces["text"], "").alias("formatted"),
        aggregate(pieces["tokens"], lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_tokens"
        ),
        transform(F.filter(pieces, lambda x: x["loss"]), to_span).alias("loss_spans"),
        transform(F.filter(pieces, lambda x: x["is_attachment"]), to_attachment).alias(
            "attachments"
        ),
    )
