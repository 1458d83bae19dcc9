"""Convert a chat service's event log into training text with a loss mask.

The log has the columns ``conv_id``, ``seq`` (event order), ``message_no`` (message position in the conversation),
``kind``, ``role`` and ``text``. The following event kinds modify a message:

- ``open`` starts it with a role and optional initial text,
- ``delta`` appends streamed text,
- ``edit`` and ``regenerate`` replace its content with the event's text,
- ``delete`` removes it until the next ``open``, ``edit`` or ``regenerate``.

The log is partitioned by conversation, so event replay and rendering share a single shuffle. Very long conversations
are split into parts of consecutive messages to avoid task skew and oversized rows.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    ifnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from callworthy.llm.corpus import text_or_empty

OPEN, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "open",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
MESSAGES_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Within roles and texts, these control tokens and the ``reserved`` tokens of other formats are escaped with a
    backslash after their first character, and backslashes are doubled. This prevents control token injection and is
    reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        for token in self.controls:
            suffixes = (token[start:] for start in range(1, len(token)))
            has_overlap = any(
                other.startswith(suffix)
                for suffix in suffixes
                for other in self.controls
            )
            if len(token) < 2 or "\\" in token or has_overlap:
                raise ValueError(
                    f"{token!r} cannot be escaped: it is too short, has a backslash or overlaps."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its original ``role`` and ``text``."""

        def parse_turn(body: Column) -> Column:
            role, text = (
                self.unescape(substring_index(body, self.role_end, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        turn_pattern = (
            f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        )
        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 1), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text selected by the loss mask, unescaped and concatenated without separators."""
        texts = transform(
            spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["length"])
            ),
        )
        return array_join(texts, "")


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Replay the event log and render each conversation with the chat template.

    Returns ``conv_id``, ``part``, ``n_turns``, the ``formatted`` text and its ``loss_spans``. Concatenating the parts
    in order gives the full conversation. Each span holds the zero-based ``start`` and the ``length``, in code points,
    of a trained role's text within the part. Conversations with no remaining messages are omitted. See ``fold_events``
    for edge cases.
    """
    role = template.escape(col("role"))
    text = template.escape(col("text"))
    turns = fold_events(events, messages_per_part).withColumns(
        {
            "head": concat(lit(template.turn_start), role, lit(template.role_end)),
            "body": text,
        }
    )
    preceding = (
        Window.partitionBy("conv_id", "part")
        .orderBy("message_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_offset = zeroifnull(
        F.sum(length("head") + length("body") + len(template.turn_end)).over(preceding)
    )
    span = struct(
        (turn_offset + length("head")).cast("int").alias("start"),
        length("body").alias("length"),
    )
    turn = struct(
        "message_no", concat("head", "body", lit(template.turn_end)).alias("text")
    )
    return (
        turns.withColumn("span", when(col("role").isin(*trained_roles), span))
        .groupBy("conv_id", "part")
        .agg(
            count("*").alias("n_turns"),
            array_join(sort_array(collect_list(turn))["text"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def fold_events(
    events: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Return the final state of each message: ``conv_id``, ``part``, ``message_no``, ``role`` and ``text``.

    A message takes the latest non-null role among its events, or an empty string. Null text is treated as empty.
    Events are deduplicated. Ties on ``seq`` are broken by ``KINDS`` order and then by text, and a null ``seq`` sorts
    first. Deltas without a start event still form a message. Events with a null or unknown kind are ignored. A null
    ``conv_id`` or ``message_no`` is a valid key and sorts first. Empty input returns an empty result.
    """
    keys = ("conv_id", "part", "message_no")
    part = floor(col("message_no") / messages_per_part).alias("part")
    log = events.where(col("kind").isin(*KINDS)).select(
        *keys[::2], part, "seq", "kind", "role", text_or_empty()
    )
    event = struct(
        "seq",
        array_position(lit(list(KINDS)), col("kind")).alias("rank"),
        "text",
        "kind",
    )
    message_window = Window.partitionBy(*keys)
    last_start = F.max(when(col("kind") != DELTA, event)).over(message_window)
    last_role = F.max(when(col("role").isNotNull(), struct("seq", "role"))).over(
        message_window
    )["role"]
    return (
        log.repartition("conv_id", "part")
        .select(
            *keys,
            event.alias("event"),
            last_start.alias("start"),
            ifnull(last_role, lit("")).alias("role"),
        )
        .where(
            isnull("start")
            | (col("event") >= col("start")) & (col("start.kind") != DELETE)
        )
        .groupBy(*keys, "role")
        .agg(array_join(sort_array(collect_set("event"))["text"], "").alias("text"))
    )
