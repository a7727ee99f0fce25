"""Reconstruct training conversations from an event log and render them with a loss mask.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number ``seq``, a ``kind``,
and an optional ``role`` and ``text``:

- ``message`` starts the message, and ``delta`` appends a streamed chunk to it;
- ``edit`` replaces its text, and ``regenerate`` discards it and starts another attempt;
- ``delete`` removes it until a later ``message``, ``edit`` or ``regenerate`` restores it.

The log is partitioned by conversation and sorted by message and sequence number. Long conversations are split into
*sections* of consecutive turns that are processed independently, so no task or row has to hold an entire conversation.
If a section is still skewed because many messages share its turns, its events are repartitioned by message across the
cluster and it is rendered in *parts*.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.texts import sanitize_text
from tagtide.llm.workers import map_slices
from tagtide.workspace import materialize

START, END = "<|im_start|>", "<|im_end|>"
TURNS_PER_SECTION = 64
EVENTS_PER_SECTION = 200_000

_MAX_SKEWED_SECTIONS = 10_000
_ROWS_PER_BATCH = 64
_EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
# Every control token begins with "<|". Escaping adds one backslash between the two characters and is always reversible.
_ESCAPABLE = re.compile(r"<(\\*\|)")
_ESCAPED = re.compile(r"<\\(\\*\|)")
_MESSAGES_SCHEMA = "conv_id BIGINT, section BIGINT, turn BIGINT, message_id BIGINT, role STRING, text STRING, part BIGINT"
_SECTIONS_SCHEMA = """
    conv_id BIGINT, section BIGINT, part BIGINT, n_turns BIGINT, text STRING,
    loss_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>
"""


class Turn(NamedTuple):
    """The final state of a message after all its events are applied."""

    role: str
    text: str


class _Event(NamedTuple):
    conv_id: int | None
    section: int | None
    turn: int | None
    message_id: int | None
    seq: int | None
    kind: str
    role: str | None
    text: str


class _Message(NamedTuple):
    conv_id: int | None
    section: int | None
    turn: int | None
    message_id: int | None
    role: str
    text: str
    part: int = 0


def format_conversations(
    events: DataFrame,
    loss_roles: Iterable[str] = ("assistant",),
    turns_per_section: int = TURNS_PER_SECTION,
    events_per_section: int = EVENTS_PER_SECTION,
) -> DataFrame:
    """Render one row per ``conv_id``, ``section`` and ``part``, with ``n_turns``, ``text`` and ``loss_spans``.

    Concatenating sections in order, nulls last, gives the full conversation. A section with at most
    ``events_per_section`` events has a single part numbered 0; the parts of a skewed section have ascending positive
    numbers. Loss spans are the code point ranges of message texts whose role is in ``loss_roles``.

    Duplicate events are applied once. Ties on ``seq`` are broken by kind (in ``_EVENT_KINDS`` order), then role and
    text. Messages that share a turn are ordered by role and text. A null turn or ``seq`` sorts last, and a null id is
    treated as a regular key. Null text and a role that was never set default to the empty string. Unknown event kinds
    and extra columns are ignored.
    """
    loss_role_set = frozenset(loss_roles)

    def render_events(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        turns = groupby(_resolve_final_messages(batches), attrgetter("conv_id", "turn"))
        messages = (
            message
            for _, group in turns
            for message in sorted(group, key=attrgetter("role", "text"))
        )
        return _to_column_batches(_render_parts(messages, loss_role_set))

    def render_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        return _to_column_batches(
            _render_parts(map(_Message._make, _iter_batch_rows(batches)), loss_role_set)
        )

    event_log = events.filter(F.col("kind").isin(*_EVENT_KINDS)).select(
        F.col("conv_id").cast("long"),
        F.expr(f"CAST(turn AS BIGINT) div {turns_per_section:d} AS section"),
        F.col("turn").cast("long"),
        F.col("message_id").cast("long"),
        F.col("seq").cast("long"),
        "kind",
        F.when(F.col("role").isNotNull(), sanitize_text("role")).alias("role"),
        sanitize_text().alias("text"),
    )
    section_key = F.xxhash64("conv_id", "section")
    skewed_counts = (
        event_log.groupBy(section_key.alias("place"))
        .count()
        .filter(F.col("count") > events_per_section)
    )
    # Only the largest sections get skew handling. Any other is a tiny fraction of the log and takes the regular path.
    skewed_keys = [
        row.place
        for row in skewed_counts.orderBy(F.desc("count"), "place")
        .limit(_MAX_SKEWED_SECTIONS)
        .collect()
    ]
    sections = map_slices(
        _repartition_and_sort_events(
            event_log.filter(~section_key.isin(skewed_keys)), "conv_id", "section"
        ),
        render_events,
        _SECTIONS_SCHEMA,
    )
    if not skewed_keys:
        return sections
    messages = _split_messages_into_parts(
        event_log.filter(section_key.isin(skewed_keys)), turns_per_section
    )
    return sections.union(map_slices(messages, render_messages, _SECTIONS_SCHEMA))


def render_chat_template(
    turns: Iterable[Turn], loss_roles: frozenset[str]
) -> tuple[str, list[tuple[int, int]]]:
    """Apply the chat template to the turns and return the rendered text and the spans included in the loss."""
    chunks, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{START}{quote(role)}\n"
        body = escape_control_tokens(text)
        footer = f"{END}\n"
        if role in loss_roles:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        chunks += header, body, footer
        offset += len(header) + len(body) + len(footer)
    return "".join(chunks), spans


def parse(rendered: str) -> list[Turn]:
    """Parse text produced by ``render_chat_template`` back into turns."""
    parts = (
        part.removesuffix(f"{END}\n").partition("\n")
        for part in rendered.split(START)[1:]
    )
    return [
        Turn(unquote(role), unescape_control_tokens(body)) for role, _, body in parts
    ]


def escape_control_tokens(text: str) -> str:
    """Escape all control tokens in ``text``. Text without ``<|`` or an escaped form of it is returned unchanged."""
    return _ESCAPABLE.sub(r"<\\\1", text)


def unescape_control_tokens(text: str) -> str:
    """Reverse ``escape_control_tokens``."""
    return _ESCAPED.sub(r"<\1", text)


def _repartition_and_sort_events(events: DataFrame, *partition_cols: str) -> DataFrame:
    kind_rank = F.array_position(F.lit(list(_EVENT_KINDS)), F.col("kind"))
    sort_cols = (
        *map(F.asc_nulls_last, ("conv_id", "section", "turn", "message_id", "seq")),
        kind_rank,
        "role",
        "text",
    )
    return events.repartition(*partition_cols).sortWithinPartitions(*sort_cols)


def _split_messages_into_parts(events: DataFrame, messages_per_part: int) -> DataFrame:
    """Repartition events by message, resolve and globally sort the messages, then split them into numbered parts."""
    partitioned = _repartition_and_sort_events(
        events.distinct(), "conv_id", "turn", "message_id"
    )
    messages = map_slices(
        partitioned,
        lambda batches: _to_column_batches(_resolve_final_messages(batches)),
        _MESSAGES_SCHEMA,
    )
    sort_cols = [
        F.asc_nulls_last(name)
        for name in ("conv_id", "turn", "role", "text", "message_id")
    ]
    sorted_messages = (
        materialize(messages, "messages")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return sorted_messages.withColumn(
        "part", F.expr(f"monotonically_increasing_id() div {messages_per_part:d} + 1")
    )


def _resolve_final_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Message]:
    distinct_events = (
        _Event(*values) for values, _ in groupby(_iter_batch_rows(batches))
    )
    for message_key, events in groupby(
        distinct_events, attrgetter("conv_id", "section", "turn", "message_id")
    ):
        if turn := _fold(events):
            yield _Message(*message_key, *turn)


def _render_parts(
    messages: Iterable[_Message], loss_roles: frozenset[str]
) -> Iterator[tuple]:
    for part_key, group in groupby(messages, attrgetter("conv_id", "section", "part")):
        turns = [Turn(message.role, message.text) for message in group]
        yield *part_key, len(turns), *render_chat_template(turns, loss_roles)


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (values for batch in batches for values in zip(*batch.to_pydict().values()))


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[Iterable]:
    return (zip(*batch) for batch in batched(rows, _ROWS_PER_BATCH))


def _fold(events: Iterable[_Event]) -> Turn | None:
    role, chunks, deleted = "", [], False
    for event in events:
        role = role if event.role is None else event.role
        if event.kind == "delta":
            chunks.append(event.text)
        else:
            chunks = [event.text]
            deleted = event.kind == "delete"
    return None if deleted else Turn(role, "".join(chunks))
