"""Format chats by perspective rotation, using only built-in DataFrame functions.

A multi-speaker conversation produces one training text per speaker. That speaker is the assistant,
the others are named users, and loss is computed only on the assistant's messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from moodmill.cluster import Lookup, checkpointed
from moodmill.llm.frames import named
from moodmill.operators.ordering import with_running_totals

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. A message renders as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape template markers in ``text`` with a backslash to prevent message injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return text


def rotate_perspectives(
    turns_df: DataFrame,
    conversation_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Returns ``conv_id``, ``assistant`` (the participant), ``part``, ``n_turns``, ``text``,
    ``loss_spans`` and ``n_loss_chars``. Spans are end-exclusive code point ranges covering the
    assistant's messages and their end markers. Conversations longer than ``turns_per_part`` turns
    are split into parts; concatenating their texts in ``part`` order gives the full rendering. No
    task holds more than one part of a conversation at a time.

    System speakers keep their role and are not participants, so system-only conversations produce
    no rows. Null text is treated as empty, null speakers become ``unknown``, and null conversation
    ids form one conversation. Turns with a null order sort last, ties are broken by speaker then
    text, and duplicate rows are dropped. Other columns are ignored. Empty input returns no rows.
    """
    turn_order = named(order_column)
    message = struct(
        turn_order.isNull().alias("unplaced"),
        turn_order.alias("place"),
        coalesce(named(speaker_column).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        coalesce(named(text_column), lit("")).alias("text"),
    )
    key = struct(named(conversation_column).alias("id"))
    messages_df = turns_df.select(key.alias("key"), message.alias("message"))

    long_counts_df = (
        messages_df.groupBy("key").count().filter(col("count") > turns_per_part)
    )
    long_keys = Lookup.measure(
        checkpointed(long_counts_df.select("key")), octet_length(to_json("key"))
    )
    short_df = _collect_messages(
        long_keys.join(messages_df, ["key"], "left_anti", ["message"]), lit(0)
    )
    perspectives_df = short_df.withColumn(
        "assistant", explode(array_distinct("messages.speaker"))
    )
    if long_keys.n_bytes:
        long_df = long_keys.join(messages_df, ["key"], "left_semi", ["message"])
        perspectives_df = perspectives_df.unionByName(
            _split_long_conversations(long_df, turns_per_part)
        )
    participants_df = perspectives_df.filter(
        ~col("assistant").isin(list(system_speakers))
    )
    return _render_conversations(participants_df, system_speakers, template)


def _collect_messages(messages_df: DataFrame, part: Column) -> DataFrame:
    sorted_messages = sort_array(collect_set("message")).alias("messages")
    return messages_df.groupBy("key", part.cast("long").alias("part")).agg(
        sorted_messages
    )


def _split_long_conversations(messages_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Number turns by range partition, split them into parts, and join each part to all speakers."""
    deduped_df = checkpointed(messages_df.distinct().withColumn("turns", lit(1)))
    numbered_df = with_running_totals(deduped_df, ["key"], col("message"), ["turns"])
    parts_df = _collect_messages(
        numbered_df, expr(f"(running_turns - 1) div {turns_per_part}")
    )
    speakers_df = deduped_df.select(
        "key", col("message.speaker").alias("assistant")
    ).distinct()
    speaker_lookup = Lookup.measure(
        checkpointed(speakers_df), octet_length(to_json(struct("*")))
    )
    return speaker_lookup.join(parts_df, ["key"], "inner", ["part"])


def _render_conversations(
    perspectives_df: DataFrame, system_speakers: Sequence[str], template: ChatTemplate
) -> DataFrame:
    def render_segment(message: Column) -> Column:
        is_assistant = message.speaker == col("assistant")
        name = regexp_replace(template.defused(message.speaker), r"(?U)\s", "_")
        role = (
            when(is_assistant, "assistant")
            .when(message.speaker.isin(list(system_speakers)), "system")
            .otherwise(concat(lit("user name="), name))
        )
        return struct(
            is_assistant.alias("own"),
            concat(lit(template.start), role, lit("\n")).alias("head"),
            concat(template.defused(message.text), lit(template.end)).alias("body"),
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.at + length(segment.head)
        end = start + length(segment.body)
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(segment.own, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    lines = transform("segments", lambda seg: concat(seg.head, seg.body, lit("\n")))
    n_loss_chars = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return (
        perspectives_df.withColumn("segments", transform("messages", render_segment))
        .select(
            col("key.id").alias("conv_id"),
            "assistant",
            "part",
            size("segments").alias("n_turns"),
            array_join(lines, "").alias("text"),
            aggregate("segments", initial_state, accumulate_spans).spans.alias(
                "loss_spans"
            ),
        )
        .withColumn("n_loss_chars", n_loss_chars)
    )
