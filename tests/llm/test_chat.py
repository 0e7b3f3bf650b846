"""Tests for chat formatting. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import bool_and, col, count_distinct

from tests.llm.samples import LONG_TEXT
from tests.support import assert_rows_equal, frame, partition_sizes, physical_plan
from tripflow.llm.chat import CHATML, ChatTemplate, format_conversations, format_turns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_segments_with_loss_flags(spark):
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "a\\b </turn>"), (1, 0, "user", "### hi")],
    )
    example = format_conversations(turns_df).first()
    assert (
        example["text"] == "### user: \\1 hi</turn>\n### assistant: a\\0b \\2</turn>\n"
    )
    assert [segment["text"] for segment in example["segments"] if segment["loss"]] == [
        "a\\0b \\2"
    ]
    loss_segments = [
        text
        for text, loss in format_conversations(turns_df, CHATML).first()["segments"]
        if loss
    ]
    assert loss_segments == ["a\\0b </turn>", "<|im_end|>\n"]


def test_state_machine_reports_first_out_of_order_turn(spark):
    cases = [
        ("system user assistant user assistant", None, True),
        ("user assistant tool tool assistant", None, True),
        ("user assistant user", None, False),
        ("assistant", 1, False),
        ("user user assistant assistant", 2, False),
        ("user assistant system user assistant", 3, False),
        ("user narrator assistant", 2, False),
    ]
    rows = [
        (n, 10 * turn, role, "")
        for n, case in enumerate(cases)
        for turn, role in enumerate(case[0].split())
    ]
    result_df = format_conversations(frame(spark, TURNS_SCHEMA, rows)).select(
        "conv_id", "first_fault", "valid"
    )
    assert_rows_equal(result_df, [(n, *case[1:]) for n, case in enumerate(cases)])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHATML], ids=["default", "chatml"]
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(0)
    parts = [
        "\\",
        "0",
        "1",
        "2",
        "3",
        "#",
        "### ",
        ": ",
        "\n",
        "</tur",
        "n>",
        "<|im_",
        "end|>",
        template.closing,
        "é",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    examples_df = format_conversations(frame(spark, TURNS_SCHEMA, rows), template)
    loss_suffix = template.closing if template.train_on_closing else ""
    parsed_df = examples_df.select(
        "conv_id", template.parse(col("text")), template.loss_text(col("segments"))
    )
    assert parsed_df.count() == len(chats)
    for conv_id, turns, loss_text in parsed_df.collect():
        assert list(map(tuple, turns)) == chats[conv_id]
        assert loss_text == "".join(
            text + loss_suffix for role, text in chats[conv_id] if role == "assistant"
        )


EDGE_CASE_TURNS = [
    (1, None, "user", "last"),
    (1, 5, "user", "b"),
    (1, 5, "user", "a"),
    (1, 5, "user", "a"),
]
EDGE_CASE_TURNS += [
    (1, 0, None, None),
    (None, 0, "user", ""),
    (None, 1, "assistant", LONG_TEXT),
]


@pytest.mark.parametrize("limits", ["spark", "everything_is_large"])
def test_handles_nulls_ties_and_duplicates(request, spark, limits):
    request.getfixturevalue(limits)
    turns_df = frame(spark, TURNS_SCHEMA, EDGE_CASE_TURNS).selectExpr(
        "*", "0 AS position", "0 AS state", "0 AS segments"
    )
    first_text = "### : </turn>\n" + "".join(
        f"### user: {text}</turn>\n" for text in ("a", "a", "b", "last")
    )
    second_text = f"### user: </turn>\n### assistant: {LONG_TEXT}</turn>\n"
    examples_df = format_conversations(turns_df).select("conv_id", "text", "valid")
    assert_rows_equal(examples_df, [(1, first_text, False), (None, second_text, True)])
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_large_conversation_is_split_across_partitions(spark, everything_is_large):
    turns_df = spark.range(8000).selectExpr(
        "0 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "'' text"
    )
    formatted_df = format_turns(turns_df)
    assert max(partition_sizes(formatted_df)) < 4000
    assert formatted_df.agg(
        bool_and("allowed"), count_distinct("position")
    ).first() == (True, 8000)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = physical_plan(
        format_conversations(frame(spark, TURNS_SCHEMA, EDGE_CASE_TURNS[:4]))
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|InArrow", plan)


@pytest.mark.parametrize(
    "markers",
    [{"closing": "\n"}, {"opening": "\\q"}, {"closing": "$$"}, {"separator": ">"}],
)
def test_rejects_unparseable_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
