"""Tests for chat formatting. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from counterflow.llm.chat import (
    chatml,
    format_conversations,
    parse_chatml,
    render_with_spans,
    unescape,
)
from tests.llm.corpus import CLASHING_NAMES
from tests.support import rows, create_df

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        ["<|im_start|>", "<|im_end|>", "assistant", *"<|>\\nab \n\U0001f6b2"]
    )
).map("".join)
CONVERSATION = [
    ("user", "2 + 2?"),
    ("assistant", "<think>easy</think>4"),
    ("user", "sure?"),
    ("assistant", "<think>hm</think>yes"),
]


def create_turns_df(spark, records):
    turns = create_df(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return turns.withColumns({name: lit(name) for name in CLASHING_NAMES})


def get_span_texts(result):
    return [result["formatted"][start:end] for *_, start, end, _ in result["spans"]]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), min_size=1, max_size=5))
def test_turns_round_trip_via_markers_and_spans(turns):
    result = render_with_spans(turns, chatml, ["assistant"])
    assert parse_chatml(result["formatted"]) == turns
    assert (
        result["formatted"].count("<|im_start|>")
        == result["formatted"].count("<|im_end|>")
        == len(turns)
    )
    assert list(map(unescape, get_span_texts(result))) == [text for _, text in turns]
    assert [
        result["formatted"][start:end] for _, start, end, *_ in result["spans"]
    ] == [chatml([t]) for t in turns]
    assert not result["rewrites_history"]


def test_spans_for_template_that_numbers_turns_and_transforms_text():
    def numbered_template(turns):
        return "Log\n" + "".join(
            f"{n}. {role}: {text.strip().upper()}\n"
            for n, (role, text) in enumerate(turns, 1)
        )

    result = render_with_spans(
        [("user", " user "), ("assistant", "straße")], numbered_template, ["assistant"]
    )
    assert result["spans"] == [
        ("user", 0, 18, 13, 17, False),
        ("assistant", 18, 40, 32, 39, True),
    ]


def test_templates_that_rewrite_history_are_detected_and_still_masked():
    def render_without_prior_reasoning(turns):
        return chatml(
            [
                *((role, text.split("</think>")[-1]) for role, text in turns[:-1]),
                turns[-1],
            ]
        )

    result = render_with_spans(
        CONVERSATION, render_without_prior_reasoning, ["assistant"]
    )
    assert result["rewrites_history"]
    assert get_span_texts(result) == ["2 + 2?", "4", "sure?", "<think>hm</think>yes"]

    truncated = render_with_spans(
        CONVERSATION, lambda turns: chatml(turns[-2:]), ["assistant"]
    )
    assert truncated["rewrites_history"]
    assert get_span_texts(truncated) == ["", "", "sure?", "<think>hm</think>yes"]


def test_handles_edge_case_rows_and_multipart_conversations(spark, spread_out):
    long_conversation = [(("user", "assistant")[i % 2], f"line {i}") for i in range(95)]
    records = [
        (1, None, "user", "last"),
        (1, 5, "user", "tie"),
        (1, 5, "assistant", "tie"),
        (1, 5, "assistant", "tie"),
        (1, -2, None, None),
        (None, 0, "assistant", "é" * 700_000),
        *((2, 1000 * i, *turn) for i, turn in enumerate(long_conversation)),
    ]
    parts = rows(
        format_conversations(create_turns_df(spark, records), turns_per_part=10)
    )
    assert [
        (conv_id, part, parse_chatml(formatted))
        for conv_id, part, formatted, *_ in parts
    ] == [
        (None, 0, [("assistant", "é" * 700_000)]),
        (
            1,
            0,
            [
                ("", ""),
                ("assistant", "tie"),
                ("assistant", "tie"),
                ("user", "tie"),
                ("user", "last"),
            ],
        ),
        *(
            (2, part, long_conversation[10 * part : 10 * part + 10])
            for part in range(10)
        ),
    ]
    _, _, formatted, _, spans = parts[-1]
    assert [
        formatted[span.text_start : span.text_end] for span in spans if span.loss
    ] == ["line 91", "line 93"]


def test_empty_table(spark):
    assert rows(format_conversations(create_turns_df(spark, []))) == []


@pytest.mark.parametrize("drops_reasoning", [False, True])
def test_long_conversation_matches_template_applied_to_all_turns(
    spark, drops_reasoning
):
    def template(turns):
        history = (
            [(role, text.split("</think>")[-1]) for role, text in turns[:-1]]
            if drops_reasoning
            else turns[:-1]
        )
        return "<s>" + chatml([*history, turns[-1]])

    conversation = [("system", "be brief"), *CONVERSATION * 128]
    result = format_conversations(
        create_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(conversation)]),
        template,
    )
    assert rows(result, "formatted", "rewrites_history") == [
        (template(conversation), drops_reasoning)
    ]
