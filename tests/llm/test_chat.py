"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from shelfwatch.llm.chat import (
    LocalTemplate,
    format_conversations,
    locate_turns,
    extract_loss_texts,
)
from shelfwatch.llm.chat_digests import digest_conversations
from shelfwatch.llm.chat_template import parse, render, unescape
from shelfwatch.llm.tables import read_corpus
from tests.llm.samples import create_df_with_conflicting_columns, generate_random_text
from tests.support import collect_dicts, read_input_records, collect_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "[/ROLE]",
    "/s>",
    "INST]",
    *"<[\\ab\n😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
MESSAGES = st.lists(
    st.tuples(st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS),
    min_size=1,
    max_size=5,
)


def reference_digests(conv_id, messages):
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        conv_id,
        len(messages),
        turns_sha256,
        len(loss_text),
        loss_sha256,
        len(render(messages)),
        False,
    )


@settings(deadline=None, database=None, max_examples=400)
@given(MESSAGES)
def test_message_content_cannot_inject_turns(messages):
    text, spans, rewrites_history = locate_turns(render, messages)
    assert parse(text) == messages and not rewrites_history
    assert [unescape(text[span.text_start : span.text_stop]) for span in spans] == [
        content for _, content in messages
    ]
    assert "".join(text[span.start : span.stop] for span in spans) == text


def trimming(messages):
    return "".join(f"<|{role}|>\n{text.strip()}<|end|>\n" for role, text in messages)


def forgetting(messages):
    return trimming(
        [
            *(
                (role, re.sub("<think>.*</think>", "", text))
                for role, text in messages[:-1]
            ),
            messages[-1],
        ]
    )


def closing(messages):
    return trimming(messages) + "<|done|>"


def numbering(messages):
    return trimming(
        [(f"{role} {turn}", text) for turn, (role, text) in enumerate(messages)]
    )


def make_reasoning_turns(n_turns: int) -> list[tuple[str, str]]:
    return [
        ("assistant", f"<think>hm</think>a{turn}") if turn % 2 else ("user", f"q{turn}")
        for turn in range(n_turns)
    ]


@pytest.mark.parametrize(
    ("template", "rewrites"), [(forgetting, True), (closing, True), (numbering, False)]
)
def test_custom_template_receives_full_history_of_long_conversations(
    spark, template, rewrites
):
    rows = [
        (n_turns, turn, *message)
        for n_turns in (32, 33, 34, 1001)
        for turn, message in enumerate(make_reasoning_turns(n_turns))
    ]
    formatted_df = format_conversations(
        create_df_with_conflicting_columns(spark, TURNS_SCHEMA, rows), template
    )
    actual = collect_sorted_tuples(
        formatted_df.select(
            "conv_id", "text", "rewrites_history", extract_loss_texts(formatted_df)
        )
    )
    assert [row[0] for row in actual] == [32, 33, 34, 1001]
    for n_turns, text, rewrites_history, loss_texts in actual:
        assert (text, rewrites_history) == (
            template(make_reasoning_turns(n_turns)),
            rewrites,
        )
        assert (
            loss_texts == re.findall(r"<\|assistant.*\n(.*)<\|end", text)
            and len(loss_texts) == n_turns // 2
        )


@pytest.mark.parametrize("template", [forgetting, closing, numbering])
def test_non_local_template_declared_local_raises(spark, template):
    turns_df = create_df_with_conflicting_columns(
        spark,
        TURNS_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(make_reasoning_turns(34))],
    )
    with pytest.raises(PythonException, match="looks further back"):
        format_conversations(turns_df, LocalTemplate(template)).collect()


@pytest.mark.parametrize(
    ("template", "rewrites", "first_answer"),
    [
        (trimming, False, "<think>hm</think>user"),
        (forgetting, True, "user"),
        (closing, True, "<think>hm</think>user"),
    ],
)
def test_locates_turns_and_detects_history_rewrites_in_custom_templates(
    template, rewrites, first_answer
):
    messages = [
        ("user", " hi "),
        ("assistant", "<think>hm</think>user"),
        ("user", ""),
        ("assistant", "assistant"),
    ]
    text, spans, rewrites_history = locate_turns(template, messages)
    assert (text, rewrites_history) == (template(messages), rewrites)
    assert [text[span.text_start : span.text_stop] for span in spans] == [
        "hi",
        first_answer,
        "",
        "assistant",
    ]


def test_edge_case_rows(spark):
    long_text = generate_random_text(1, 200_000)
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "😀</s>"),
        (1, 5, "assistant", "😀</s>"),
        (1, 5, None, None),
    ]
    rows += [
        (1, -1, "system", ""),
        (2, 0, "assistant", long_text),
        (None, 0, "user", "x"),
        (None, 1, "assistant", None),
    ]
    assert collect_sorted_tuples(
        digest_conversations(
            format_conversations(
                create_df_with_conflicting_columns(spark, TURNS_SCHEMA, rows)
            )
        )
    ) == [
        reference_digests(
            1,
            [
                ("system", ""),
                ("", ""),
                *[("assistant", "😀</s>")] * 2,
                ("user", "last"),
            ],
        ),
        reference_digests(2, [("assistant", long_text)]),
        reference_digests(None, [("user", "x"), ("assistant", "")]),
    ]


def test_hot_conversation_segments_concatenate_to_full_text(spark, slice_rows):
    slice_rows(100)
    messages = [
        (("user", "assistant")[turn % 2], f"[INST] {turn}") for turn in range(1001)
    ]
    turn_counts = {0: 1001, 1: 32, 2: 33, None: 500}
    rows = [
        (conv_id, turn, *messages[turn])
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    formatted_df = format_conversations(
        create_df_with_conflicting_columns(spark, TURNS_SCHEMA, rows)
    )
    segments = collect_sorted_tuples(
        formatted_df.filter("conv_id = 0"), "segment", "text"
    )
    assert len(segments) == 32 and "".join(text for _, text in segments) == render(
        messages
    )
    expected = [
        reference_digests(conv_id, messages[:n_turns])
        for conv_id, n_turns in turn_counts.items()
    ]
    assert collect_sorted_tuples(digest_conversations(formatted_df)) == expected


def test_empty_table(spark):
    assert (
        collect_dicts(
            digest_conversations(
                format_conversations(
                    create_df_with_conflicting_columns(spark, TURNS_SCHEMA, [])
                )
            )
        )
        == []
    )


def test_sample_conversations_match_reference(spark, data_dir):
    conversations = {}
    for row in sorted(
        read_input_records(data_dir, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    ):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    result_df = digest_conversations(
        format_conversations(read_corpus(spark, data_dir, "conversations"))
    )
    assert collect_sorted_tuples(result_df) == [
        reference_digests(*conversation) for conversation in conversations.items()
    ]
