"""Reconstruct conversations from event logs and render them as training text with a loss mask.

An event has ``conv_id``, ``turn`` (the position of its message in the conversation), ``message_id``, ``seq`` (its
sequence number within the message), ``kind``, ``role`` and ``text``. The event kinds are:

``message``, ``edit``
    Overwrite the message text.
``delta``
    Append to the message text.
``regenerate``
    Start a new attempt, which replaces the text once it produces output. An aborted attempt changes nothing.
``delete``
    Remove the message. In-flight deltas do not restore it; any other event does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dealdesk.llm.frames import text_of

TURNS_PER_PART = 1024
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_CHARACTERS_PER_BATCH = 4 << 20
_RENDERED_SCHEMA = "conv_id long, part long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"


class Event(NamedTuple):
    conv_id: int | None
    part: int
    turn: int | None
    message_id: object
    seq: int | None
    kind: str
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``<turn>role<text>content</turn>`` followed by a newline.

    Tags inside a role or text, including already escaped ones, are escaped with a backslash after the ``<``. Content
    therefore cannot be mistaken for a delimiter, escaping is reversible, and all other backslashes are preserved.
    """

    turn_tag: str = "turn"
    text_tag: str = "text"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if (
            not (self.turn_tag.isidentifier() and self.text_tag.isidentifier())
            or self.turn_tag == self.text_tag
        ):
            raise ValueError("The tags must be two different plain names")

    def escape(self, text: str) -> str:
        return re.sub(rf"<(?=\\*/?(?:{self.turn_tag}|{self.text_tag})>)", r"<\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"<\\(?=\\*/?(?:{self.turn_tag}|{self.text_tag})>)", "<", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered turns and the code point spans of the content from ``loss_roles``."""
        chunks, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = f"<{self.turn_tag}>{self.escape(role)}<{self.text_tag}>"
            body = self.escape(text)
            if role in self.loss_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            chunks.append(f"{header}{body}</{self.turn_tag}>\n")
            offset += len(chunks[-1])
        return "".join(chunks), loss_spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse text produced by :meth:`render` back into ``(role, text)`` pairs."""
        turns = re.findall(
            rf"(?s)<{self.turn_tag}>(.*?)<{self.text_tag}>(.*?)</{self.turn_tag}>\n",
            rendered,
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def replay_message_events(events: Iterable[Event]) -> tuple[str, str] | None:
    """Replay a message's ordered events and return its final role and text, or None if it was deleted."""
    role = ""
    chunks = []
    exists = None
    pending_reset = False
    prev_event = None
    for event in events:
        if event.kind not in EVENT_KINDS or (
            event == prev_event and event.seq is not None
        ):
            continue
        role, prev_event = role or event.role, event
        if event.kind == "delete":
            chunks, exists = [], False
        elif event.kind in ("message", "edit"):
            chunks = [event.text]
            exists = True
            pending_reset = False
        elif event.kind == "regenerate" or exists is not False:
            exists = True
            pending_reset = pending_reset or event.kind == "regenerate"
            if event.text:
                chunks = [] if pending_reset else chunks
                pending_reset = False
                chunks.append(event.text)
    return (role, "".join(chunks)) if exists else None


def _render_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, row_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    events = (
        Event(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    rows, buffered_chars = [], 0
    for (conv_id, part), part_events in groupby(events, attrgetter("conv_id", "part")):
        messages = (
            replay_message_events(group)
            for _, group in groupby(part_events, attrgetter("turn", "message_id"))
        )
        turns = [message for message in messages if message]
        text, loss_spans = template.render(turns)
        rows.append((conv_id, part, len(turns), text, loss_spans))
        buffered_chars += len(text) + 1
        if buffered_chars >= _CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that contains each ``turn``. Null turns map to part 0."""
    return F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay an event log into final messages and render them, using a single shuffle.

    The result has ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans`` (code points, end exclusive). Each
    conversation produces one row unless its turn numbers reach ``turns_per_part``. It is then split into parts that
    separate tasks can render; concatenating their texts in order gives the full conversation.

    Events may arrive out of order. Identical events with a non-null ``seq`` are deduplicated as redeliveries. Messages
    within a turn are sorted by ``message_id``, and ties on ``seq`` are broken by kind, role and text. Null turns sort
    last in part 0, while null ids and sequence numbers sort first. A message takes the first non-empty role among its
    events. Null roles and texts become empty strings, a null kind defaults to ``message``, and unknown kinds are
    ignored. Events with a null ``conv_id`` form one conversation. Other columns are ignored, and an empty log gives an
    empty result.
    """
    normalized_events = events.select(
        F.col("conv_id").cast("bigint"),
        turn_part_index(turns_per_part),
        "turn",
        "message_id",
        "seq",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        text_of("role").alias("role"),
        text_of("text").alias("text"),
    )
    kind_rank = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    sorted_events = normalized_events.repartition(
        "conv_id", "part"
    ).sortWithinPartitions(
        "conv_id",
        "part",
        F.asc_nulls_last("turn"),
        "message_id",
        "seq",
        kind_rank,
        "role",
        "text",
    )
    schema = StructType.fromDDL(_RENDERED_SCHEMA)
    return sorted_events.mapInArrow(
        partial(_render_batches, template=template, row_type=to_arrow_type(schema)),
        schema,
    )
