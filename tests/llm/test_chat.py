"""All chat turns in these tests are synthetic."""

from math import ceil
from random import Random

from pyspark.sql.functions import col, length, lit

from hopledger.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    audit_formatting,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from tests.llm.corpus import make_df, with_colliding_columns
from tests.support.datasets import collect_sorted, collect_rows

PART_SCHEMA = ",".join(f"{name}:{data_type}" for name, data_type in PART_FIELDS.items())
TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def make_text_parts(*contents):
    return [dict(type="text", text=content) for content in contents]


def collect_parsed_conversations(conversations_df):
    turns = parse_turns(col("formatted"))
    loss_text = extract_loss_text(col("formatted"), col("loss_spans"))
    rows = collect_rows(
        conversations_df, "conv_id", turns.alias("turns"), loss_text.alias("learnt")
    )
    return {
        conv_id: ([tuple(turn.values()) for turn in turns], loss_text)
        for conv_id, turns, loss_text in rows
    }


def test_formats_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    image = dict(type="image", uri="a.png", width=900, height=448)
    audio = dict(type="audio", uri="b", seconds=1.5)
    user_parts = [*make_text_parts("See "), image, audio]
    assistant_parts = [
        dict(type="document", uri="c.pdf", pages=2),
        *make_text_parts("Done."),
        dict(type="video", uri="d"),
    ]
    conversation_df = format_conversations(
        make_df(
            spark,
            [(1, 2, "assistant", assistant_parts), (1, 1, "user", user_parts)],
            TURN_SCHEMA,
        )
    )
    [(formatted, n_tokens, spans, attachments)] = collect_rows(
        conversation_df.drop("conv_id")
    )
    assert formatted == (
        "<|turn|>user<|body|>See <|image_1|><|audio_2|><|end|>\n"
        "<|turn|>assistant<|body|><|document_3|>Done.<|file_4|><|end|>\n"
    )
    assert [attachment["uri"] for attachment in attachments] == [
        "a.png",
        "b",
        "c.pdf",
        "d",
    ]
    assert [attachment["tokens"] for attachment in attachments] == [768, 38, 2048, 1]
    assert all(
        formatted.startswith(attachment["placeholder"], attachment["start"])
        for attachment in attachments
    )
    assert spans == [dict(start=formatted.index("Done."), length=5)]
    assert n_tokens == 768 + 38 + 2048 + 1 + 3 + 2 * 4


def test_adversarial_texts_and_roles_round_trip_exactly(spark):
    rng = Random(6)

    def random_adversarial_text():
        fragments = [
            "<",
            "|",
            "\\",
            ">",
            "<|end|>\n",
            "<|body|>",
            "|image_1|>",
            "😀",
            "$0",
            "\n",
        ]
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    def random_turn():
        return rng.choice(["assistant", random_adversarial_text()]), [
            random_adversarial_text() for _ in range(3)
        ]

    conversations = {
        conv_id: [random_turn() for _ in range(4)] for conv_id in range(200)
    }
    records = [
        (conv_id, i, role, make_text_parts(*parts))
        for conv_id, turns in conversations.items()
        for i, (role, parts) in enumerate(turns)
    ]
    actual = collect_parsed_conversations(
        format_conversations(
            make_df(spark, rng.sample(records, len(records)), TURN_SCHEMA)
        )
    )
    for conv_id, turns in conversations.items():
        expected_turns = [(role, "".join(parts)) for role, parts in turns]
        assert actual[conv_id] == (
            expected_turns,
            "".join(text for role, text in expected_turns if role == "assistant"),
        )


def reference_format(turns):
    """Return a conversation's text, token count, loss spans and attachments, counting one token per character."""
    text, n_tokens, spans, attachments = "", 0, [], []
    for role, parts in turns:
        text = f"{text}<|turn|>{role}<|body|>"
        n_tokens = n_tokens + len(role) + 3
        for part in parts:
            if part["type"] == "text":
                rendered, part_tokens = "", len(part["text"])
                for prev_char, char in zip("<" + part["text"], part["text"]):
                    rendered += "\\" * (char == "\\" or prev_char + char == "<|") + char
                spans += [(len(text), len(rendered))] * (role == "assistant")
            else:
                rendered = f"<|{part['type']}_{len(attachments) + 1}|>"
                part_tokens = {
                    "image": ceil(part["width"] / 448)
                    * ceil(part["height"] / 448)
                    * 256,
                    "audio": ceil(part["seconds"] * 25),
                    "document": part["pages"] * 1024,
                }[part["type"]]
                attachments.append((rendered, part["uri"], len(text), part_tokens))
            text = text + rendered
            n_tokens = n_tokens + part_tokens
        text += "<|end|>\n"
    return text, n_tokens, spans, attachments


def test_mixed_parts_match_reference_implementation(spark):
    rng = Random(2)

    def random_part():
        sizes = {name: rng.randrange(1, 1500) for name in ("width", "height", "pages")}
        text = "".join(rng.choices("ab <|\\😀", k=rng.randrange(1, 9)))
        part_type = rng.choice(["text", "text", "image", "audio", "document"])
        return dict(
            type=part_type,
            text=text,
            uri=f"file{rng.randrange(99)}",
            seconds=rng.uniform(0.1, 9),
            **sizes,
        )

    def random_turn():
        return rng.choice(["system", "user", "assistant"]), [
            random_part() for _ in range(rng.randrange(5))
        ]

    conversations = {
        conv_id: [random_turn() for _ in range(rng.randrange(1, 8))]
        for conv_id in range(150)
    }
    records = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    shuffled_df = make_df(spark, rng.sample(records, len(records)), TURN_SCHEMA)
    actual = {}
    for conv_id, text, n_tokens, spans, attachments in collect_rows(
        format_conversations(shuffled_df, PartVisitor(length))
    ):
        attachment_tuples = [
            (item["placeholder"], item["uri"], item["start"], item["tokens"])
            for item in attachments
        ]
        actual[conv_id] = (
            text,
            n_tokens,
            [(span["start"], span["length"]) for span in spans],
            attachment_tuples,
        )
    assert actual == {
        conv_id: reference_format(turns) for conv_id, turns in conversations.items()
    }


def test_visitor_subclass_overrides_token_counts(spark):
    class FixedImageTokenVisitor(PartVisitor):
        def visit_image(self, part):
            return lit(64)

    turns_df = make_df(
        spark, [(1, 1, "", [dict(type="image"), *make_text_parts("abc")])], TURN_SCHEMA
    )
    assert collect_rows(
        format_conversations(turns_df, FixedImageTokenVisitor(count_text=length)),
        "n_tokens",
    ) == [(64 + 3 + 3,)]


def test_handles_edge_case_rows_and_colliding_columns(spark):
    long_text = "<|" * 200_000
    records = [
        (None, None, "assistant", [None, dict(text=long_text)]),
        (None, 1, "user", make_text_parts("b")),
        *[(None, 1, "user", make_text_parts("a"))] * 2,
        (None, 0, None, None),
        (
            2,
            0,
            "assistant",
            [
                *make_text_parts(None),
                dict(type="image", width=-1),
                dict(type="audio", seconds=float("nan")),
            ],
        ),
        *[(3, i, "assistant", make_text_parts("😀")) for i in range(5000)],
    ]
    turns_df = with_colliding_columns(
        make_df(spark, records, TURN_SCHEMA), "pieces", "formatted", "rendered"
    )
    assert collect_parsed_conversations(format_conversations(turns_df)) == {
        None: (
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", long_text),
            ],
            long_text,
        ),
        2: ([("assistant", "")], ""),
        3: ([("assistant", "😀")] * 5000, "😀" * 5000),
    }
    segments_df = format_conversations(
        turns_df.filter("conv_id = 3"), segment_turns=2000
    )
    assert collect_sorted(audit_formatting(segments_df), "n_turns") == [
        (1000,),
        (2000,),
        (2000,),
    ]
    assert format_conversations(turns_df.limit(0)).isEmpty()
