"""Tests for chat layouts on handwritten records and for lossless template round trips. All chats are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from quakehouse.llm.chat_format import ChatTemplate, format_chats
from quakehouse.llm.chat_layouts import (
    ChatLayout,
    TurnSpec,
    extract_field_paths,
    records_from_rows,
)
from quakehouse.llm.queries import compute_chat_digests
from tests.comparison import assert_rows_equal
from tests.llm.texts import table, uses_python, with_clashing_columns

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
CONTENT_PARTS = [
    {"type": "text", "text": "A"},
    {"type": "image"},
    {"type": "text", "text": "B"},
]
RECORD_CASES = [
    (
        {"completion": "A", "prompt": "Q", "meta": {"prompt": 1}},
        "prompt",
        EXPECTED_TURNS,
    ),
    (
        {"system": "S", "question": "Q", "answer": 42},
        "question",
        [("system", "S"), ("user", "Q"), ("assistant", "42")],
    ),
    (
        {"system": None, "instruction": "Q", "input": "", "output": "A"},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Q", "input": "I", "output": ""},
        "instruction",
        [("user", "Q\n\nI"), ("assistant", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "conversations",
        EXPECTED_TURNS,
    ),
    (
        {"messages": [{"role": "tool", "content": CONTENT_PARTS}, {"content": None}]},
        "messages",
        [("tool", "A\n\nB"), ("", "")],
    ),
    (
        {"messages": [{"role": "user", "content": [{"type": "image"}]}]},
        "messages",
        [("user", "")],
    ),
    (
        {"turns": [{"role": "user", "text": '{"prompt": "Q"}'}]},
        "turns",
        [("user", '{"prompt": "Q"}')],
    ),
    ({"prompt": "Q"}, None, None),
    ({"prompt": "Q", "completion": "A", "question": "Q", "answer": "A"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def make_turns_df(spark, rows):
    return with_clashing_columns(
        table(
            spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
        )
    )


def compute_digests(turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_detects_and_converts_each_layout(spark):
    cases = [
        *((json.dumps(record), *expected) for record, *expected in RECORD_CASES),
        ("{broken", None, None),
        (None, None, None),
    ]
    rows = [(index, case[0], "mine") for index, case in enumerate(cases)]
    chats = format_chats(
        table(spark, rows, id="int", raw="string", layout="string"), "raw"
    )
    assert chats.columns == ["id", "fingerprint", "layout", "formatted", "loss_spans"]
    parsed_df = chats.select(
        "layout", ChatTemplate().parse(F.col("formatted"))
    ).orderBy("id")
    assert_rows_equal(parsed_df, [case[1:] for case in cases], ordered=True)
    assert not uses_python(chats)


def test_field_paths_traverse_nested_objects_and_arrays(spark):
    record = F.parse_json(
        F.lit('{"b": [{"x": 1}, {"x": 2, "y": [[3]]}], "a": {"c": null}}')
    )
    assert_rows_equal(
        spark.range(1).select(extract_field_paths(record, 5)),
        [(["a.c", "b[].x", "b[].y[][]"],)],
    )


def test_supports_custom_layout_and_template(spark):
    layout = ChatLayout(
        "ticket",
        [TurnSpec("customer", ["ticket.body"]), TurnSpec("agent", ["replies[].body"])],
    )
    records = table(
        spark,
        [('{"ticket": {"body": "é\\\\ #end"}, "replies": [{"body": "😀!"}]}',)],
        record="string",
    )
    chats = format_chats(
        records,
        template=ChatTemplate("#who ", "#says ", "#end\n", ["agent"]),
        layouts=[layout],
    )
    expected = "#who customer#says é\\0 #end#end\n#who agent#says 😀!#end\n"
    assert_rows_equal(chats.select("formatted", "loss_spans"), [(expected, [(48, 50)])])


@pytest.mark.parametrize(
    "markers", [("##", "<", ">"), ("<a", "<ab", "!"), ("<1", "!", "?"), ("", "!", "?")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(*markers)


def test_adversarial_turns_round_trip_at_any_conversation_length(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "</",
        "turn>",
        "\\",
        "0",
        "3",
        "\n",
        '"',
        "😀",
        "\0",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(length)
        ]
        for conv_id, length in enumerate([1, 2, 3, 8, 1500])
    } | {9: [("assistant", "<text>" * 200_000)]}
    rows = [
        (conv_id, index - 2, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted = format_chats(records_from_rows(make_turns_df(spark, rows)))
    assert_rows_equal(
        compute_chat_digests(formatted).drop("formatted_chars"),
        [(conv_id, *compute_digests(chat)) for conv_id, chat in chats.items()],
    )
    assert formatted.where("conv_id = 4").count() == 7


def test_turn_exceeding_json_parser_limit_is_not_truncated(spark):
    turns_df = spark.range(1).selectExpr(
        "id conv_id", "id turn", "'assistant' role", "repeat('a', 20000001 + id) text"
    )
    digests_df = compute_chat_digests(format_chats(records_from_rows(turns_df)))
    assert_rows_equal(digests_df.select("n_turns", "loss_chars"), [(1, 20_000_001)])


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (None, 0, None, None),
    ]
    rows += [(1, 1, "assistant", "c")] * 2
    ordered_turns = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", "c"),
        ("assistant", "c"),
        ("user", "last"),
    ]
    expected = [
        (1, *compute_digests(ordered_turns), 5 * 19 + 30 + 8),
        (None, *compute_digests([("", "")]), 19),
    ]
    assert_rows_equal(
        compute_chat_digests(
            format_chats(records_from_rows(make_turns_df(spark, rows)))
        ),
        expected,
    )
    assert compute_chat_digests(
        format_chats(records_from_rows(make_turns_df(spark, [])))
    ).isEmpty()
