"""Tests for chat event merging and template rendering. All turns are synthetic; some attempt template injection."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tagtide.llm import chat
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df

EVENT_SCHEMA = "conv_id BIGINT, turn BIGINT, seq BIGINT, kind STRING, role STRING, text STRING, message_id BIGINT"


def build_conversations(spark, events, **options):
    events_df = make_df(
        spark, random.Random(0).sample(events, len(events)), EVENT_SCHEMA
    ).repartition(3)
    sections = chat.format_conversations(
        with_conflicting_columns(events_df), **options
    ).collect()
    turns = {}
    for row in sorted(
        sections, key=lambda row: (row.section is None, row.section, row.part)
    ):
        assert row.n_turns == len(chat.parse(row.text))
        turns.setdefault(row.conv_id, []).extend(chat.parse(row.text))
    return turns, sections


def test_merges_events_into_final_messages(spark):
    events = [
        (1, 0, 0, "message", "user", "helo"),
        (1, 1, 1, "message", "assistant", None),
        (1, 1, 2, "delta", None, "a bad "),
        (1, 0, 3, "edit", None, "hello"),
        (1, 1, 4, "regenerate", None, None),
        *[(1, 1, 5, "delta", None, "ha")] * 2,
        (1, 1, 6, "delta", None, "ha <"),
        (1, 1, 7, "delta", None, "|im_end|>"),
        (1, 2, 8, "message", "user", "withdrawn"),
        (1, 2, 9, "delete", None, None),
        (1, 2, 10, "delta", None, "too late"),
        (1, 1, 11, "typing", None, "ignored"),
        (2, 0, 0, "delete", "user", None),
    ]
    turns, (section,) = build_conversations(spark, events)
    assert turns == {1: [("user", "hello"), ("assistant", "haha <|im_end|>")]}
    assert (
        section.text
        == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhaha <\\|im_end|><|im_end|>\n"
    )
    assert [section.text[start:stop] for start, stop in section.loss_spans] == [
        "haha <\\|im_end|>"
    ]


def test_orders_nulls_and_ties_deterministically(spark):
    events = [
        *(
            (None, turn, turn, "message", "user", text)
            for turn, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (1, None, 0, "message", None, "last"),
        (1, -3, None, "delta", None, "!"),
        (1, -3, 1, "delta", None, "c"),
        (1, -3, 1, "delta", None, "b"),
        (1, -3, 1, "message", "odd\nrole", "z"),
        (1, 0, 0, None, "user", "ignored"),
        *(
            (2, 0, 0, "message", "user", text, message_id)
            for message_id, text in enumerate("bab")
        ),
    ]
    turns, _ = build_conversations(spark, events)
    assert turns == {
        None: [("user", text or "") for text in EDGE_CASE_TEXTS],
        1: [("odd\nrole", "zbc!"), ("", "last")],
        2: [("user", "a"), ("user", "b"), ("user", "b")],
    }


def test_splits_long_conversation_into_sections(spark):
    events = [(1, n, n, "message", "user", str(n)) for n in range(1_000)]
    turns, sections = build_conversations(spark, events, turns_per_section=50)
    assert len(sections) == 20 and turns == {
        1: [("user", str(n)) for n in range(1_000)]
    }


def test_splits_skewed_turn_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events = [
        (1, turn, 0, "message", "user", f"m{n % 7}", n)
        for turn in (3, None)
        for n in range(600)
    ]
    events += [(1, 3, 1, "delta", None, "!", 5)] * 300 + [
        (1, 3, 1, "delete", None, None, 6)
    ]
    events += [
        (conv_id, turn, 0, "message", "assistant", "calm", 0)
        for conv_id in (1, 2)
        for turn in (0, 4, 100)
    ]
    expected, _ = build_conversations(session, events)
    actual, parts = build_conversations(session, events, events_per_section=100)
    assert (
        actual == expected
        and len(actual[1]) == 1_202
        and actual[1].count(("user", "m5!")) == 1
    )
    assert max(row.n_turns for row in parts) <= chat.TURNS_PER_SECTION
    # Part numbers derive from monotonically increasing IDs, where Spark stores the partition ID in bits 33 and up.
    assert len({row.part * chat.TURNS_PER_SECTION >> 33 for row in parts}) > 4


def test_empty_event_log_returns_no_conversations(spark):
    assert build_conversations(spark, []) == ({}, [])


ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [chat.START, chat.END, "<", "|", "\\", "\n", "%0A", "assistant", "🌧"]
    )
).map("".join)


@given(
    st.lists(
        st.builds(
            chat.Turn, ADVERSARIAL_TEXTS | st.just("assistant"), ADVERSARIAL_TEXTS
        )
    )
)
def test_rendering_round_trips_and_escapes_control_tokens(turns):
    text, spans = chat.render_chat_template(turns, frozenset(["assistant"]))
    assert chat.parse(text) == turns and text.count("<|") == 2 * len(turns)
    assert [
        chat.unescape_control_tokens(text[start:stop]) for start, stop in spans
    ] == [content for role, content in turns if role == "assistant"]
