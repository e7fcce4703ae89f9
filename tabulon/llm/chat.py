"""Reconstruct chat transcripts from event logs and render them for training, using only built-in Spark functions.

An event has ``conv_id``, ``turn`` (the message's position in the conversation), ``message_id``, ``seq`` (the event
sequence number), ``kind``, ``role`` and ``text``. The event kinds are:

- ``message``: starts the message with this text;
- ``delta``: appends streamed text;
- ``edit``: replaces the text;
- ``regenerate``: discards the response and restarts it with this text;
- ``delete``: deletes the message, unless a later ``message``, ``edit`` or ``regenerate`` restores it.

The chat template is ``<s>``, then ``[INST]text[/INST]`` for a user, ``text</s>`` for the assistant, and
``[ROLE]role[TEXT]text[/ROLE]`` for any other role. When a marker occurs in message text, its opening bracket is
escaped as a character reference, so message content cannot open or close a turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column
from tabulon.runtime import broadcast_if_small, materialize_with_count

TURNS_PER_PART = 256

_TEXT_EVENT_TYPES = ("message", "edit", "regenerate")
_BEGIN, _END = "<s>", "</s>"
_USER, _USER_END = "[INST]", "[/INST]"
_OTHER = "[ROLE]"
_OTHER_TEXT = "[TEXT]"
_OTHER_END = "[/ROLE]"
# Each entry is (character, regex matching where it must be escaped, escape sequence).
_ESCAPES = (
    ("&", r"&(?=amp;|lt;|#91;)", "&amp;"),
    ("<", r"<(?=/?s>)", "&lt;"),
    ("[", r"\[(?=(?:/?INST|/?ROLE|TEXT)\])", "&#91;"),
)


def message_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log with one message per row."""
    return turns_df.select(
        "conv_id",
        "turn",
        F.monotonically_increasing_id().alias("message_id"),
        F.lit(0).alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )


def fold_events(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay events to get each message's final ``role`` and ``text``, with its ``conv_id``, ``part`` and ``turn``.

    The log is partitioned by conversation, with long conversations split into parts of ``turns_per_part`` turns.
    Events are deduplicated and ordered by ``seq`` (nulls first), with ties broken by kind and text.
    Events with a null or unknown kind are ignored. Each message takes its last non-null role. Null texts
    and roles become empty strings, and null keys are grouped like any other key.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    event = F.struct(
        "seq", "kind", text, F.col("role").cast("string").alias("role")
    ).alias("event")
    histories_df = (
        _assign_parts(events_df, turns_per_part)
        .select("conv_id", "part", "turn", "message_id", event)
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("history"))
    )

    # Track the index of the last text reset, since concatenating each delta would take quadratic time.
    def apply_event(state: Column, event: Column) -> Column:
        is_delta = event["kind"] == "delta"
        event_count = state["seen"] + 1
        return _state_struct(
            F.coalesce(event["role"], state["role"]),
            event_count,
            F.when(is_delta, state["began"]).otherwise(event_count),
            F.when(is_delta, state["stands"]).otherwise(event["kind"] != "delete"),
        )

    final_state = F.aggregate(
        "history",
        _state_struct(F.lit(""), F.lit(0), F.lit(1), F.lit(True)),
        apply_event,
    )
    active_df = histories_df.select("*", F.inline(F.array(final_state))).where("stands")
    final_text = F.array_join(
        F.slice("history.text", F.col("began"), F.col("seen")), ""
    )
    return active_df.select("conv_id", "part", "turn", "role", final_text.alias("text"))


def format_conversations(
    events_df: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Replay a log with ``fold_events`` and apply the chat template, shuffling the text only once.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the zero-based ``start`` and ``length``, in code points,
    of each assistant text, including its end marker if ``learn_to_stop``. A conversation consists of its parts in
    order. Only the first part has the begin marker; it is identified in an earlier pass that skips the text column.
    Messages are ordered by ``turn`` (nulls first), with ties broken by role and text. An empty log yields no rows.
    """
    messages_df = fold_events(events_df, turns_per_part)
    role, text = F.col("role"), escape("text")
    rendered = (
        F.when(role == "assistant", F.concat(text, F.lit(_END)))
        .when(role == "user", F.concat(F.lit(_USER), text, F.lit(_USER_END)))
        .otherwise(
            F.concat(
                F.lit(_OTHER), escape(role), F.lit(_OTHER_TEXT), text, F.lit(_OTHER_END)
            )
        )
    )
    turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", rendered.alias("rendered")))
    )
    excluded_suffix_length = 0 if learn_to_stop else len(_END)

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        length = F.length(turn["rendered"])
        span = F.struct(
            acc["end"].alias("start"), (length - excluded_suffix_length).alias("length")
        )
        spans = F.when(
            turn["role"] == "assistant", F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct((acc["end"] + length).alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    prefix = F.when(F.col("part") == F.col("first_part"), _BEGIN).otherwise("")
    initial_state = F.struct(F.length(prefix).alias("end"), empty_spans.alias("spans"))
    parts_df = messages_df.groupBy("conv_id", "part").agg(turns.alias("turns"))
    return _with_first_part(parts_df, _assign_parts(events_df, turns_per_part)).select(
        "conv_id",
        "part",
        F.concat_ws("", prefix, "turns.rendered").alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def escape(text: str | Column) -> Column:
    """Escape all chat template markers in the text. Use ``unescape`` to restore them."""
    escaped = column(text)
    for _, pattern, escape_sequence in _ESCAPES:
        escaped = F.regexp_replace(escaped, pattern, escape_sequence)
    return escaped


def unescape(text: str | Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    unescaped = column(text)
    for char, _, escape_sequence in reversed(_ESCAPES):
        unescaped = F.replace(unescaped, F.lit(escape_sequence), F.lit(char))
    return unescaped


def parse_turns(formatted: str | Column) -> Column:
    """Parse a rendered part into an array of ``role`` and ``text`` structs, one per turn."""

    def strip_markers(turn: Column, prefix: str, suffix: str) -> Column:
        return F.substring(
            turn, len(prefix) + 1, F.length(turn) - len(prefix) - len(suffix)
        )

    def build_message(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.split_part(
                strip_markers(turn, _OTHER, _OTHER_END), F.lit(_OTHER_TEXT), F.lit(i)
            )
            for i in (1, 2)
        )
        return (
            F.when(
                turn.endswith(_END),
                build_message(F.lit("assistant"), strip_markers(turn, "", _END)),
            )
            .when(
                turn.endswith(_USER_END),
                build_message(F.lit("user"), strip_markers(turn, _USER, _USER_END)),
            )
            .otherwise(build_message(unescape(role), text))
        )

    end_pattern = "|".join(map(re.escape, (_END, _USER_END, _OTHER_END)))
    return F.transform(
        F.regexp_extract_all(
            column(formatted), F.lit(f"(?s)(?:{_BEGIN})?(.*?(?:{end_pattern}))")
        ),
        parse_turn,
    )


def loss_texts(formatted: str | Column, spans: str | Column) -> Column:
    """Extract and unescape the text of each loss span."""
    return F.transform(
        column(spans),
        lambda span: unescape(
            F.substring(column(formatted), span["start"] + 1, span["length"])
        ),
    )


def _assign_parts(events_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Filter to known event kinds and add the ``part`` column."""
    valid_df = events_df.where(
        F.col("kind").isin(*_TEXT_EVENT_TYPES, "delta", "delete")
    )
    return valid_df.withColumn(
        "part", F.floor(F.coalesce("turn", F.lit(0)) / turns_per_part)
    )


def _with_first_part(parts_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Add ``first_part``, the conversation's first part with a non-deleted message. Only nonzero values are joined."""
    last_kind = F.max(F.when(F.col("kind") != "delta", F.struct("seq", "kind")))["kind"]
    messages_df = events_df.groupBy("conv_id", "part", "turn", "message_id").agg(
        last_kind.alias("kind")
    )
    active_df = messages_df.where(~F.col("kind").eqNullSafe("delete"))
    first_parts_df = active_df.groupBy(F.col("conv_id").alias("conversation")).agg(
        F.min("part").alias("first_part")
    )
    nonzero_df, count = materialize_with_count(first_parts_df.where("first_part != 0"))
    if not count:
        return parts_df.withColumn("first_part", F.lit(0))
    join_condition = F.col("conv_id").eqNullSafe(F.col("conversation"))
    return parts_df.join(
        broadcast_if_small(nonzero_df, count), join_condition, "left"
    ).fillna(0, "first_part")


def _state_struct(
    role: Column, event_count: Column, start_index: Column, is_active: Column
) -> Column:
    return F.struct(
        role.alias("role"),
        event_count.alias("seen"),
        start_index.alias("began"),
        is_active.alias("stands"),
    )
