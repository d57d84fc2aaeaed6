"""Convert chat logs to training text: reduce events to final messages and render with a loss mask.

Implemented entirely with DataFrame expressions. A turn is rendered as

    <|im_start|>role\\ntext<|im_end|>\\n

Roles and texts are escaped by inserting a backslash after each `<` followed by `|` or a backslash,
so they cannot contain special tokens. Removing the backslash after each `<` restores the original.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from skyledger.functions.exact import floor_div
from skyledger.operators.joins import join_null_safe
from skyledger.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Replacement events overwrite a message's text; delta events append to it.
REPLACE_KINDS = ("message", "edit", "regenerate")
DELTA_KIND = "delta"
TURNS_PER_SEGMENT = 256
# Hot-key threshold: messages with more events have superseded ones dropped before the shuffle.
BUSY_MESSAGE_EVENTS = 10_000

_MESSAGE_KEY = ("conv_id", "turn", "message_id")
_MAX_BIGINT = 2**63 - 1


def format_log(
    events: DataFrame,
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Combine `fold_events` and `render_conversations`, shuffling the log only once."""
    return _render(_fold(events, turns_per_segment), trained_role)


def fold_events(events: DataFrame) -> DataFrame:
    """Return the final `role` and `text` of each message (`conv_id`, `turn`, `message_id`).

    Events also have `seq`, `kind`, `role` and `text`, and apply in `seq` order: `delta` appends its
    text, while `message`, `edit` and `regenerate` overwrite it. The role is the latest non-null
    one, or empty. The log is partitioned by conversation and the turn's `segment_index`.

    Redelivered events are deduplicated. Ties on `seq` put replacements first, then sort by text.
    A null `seq` sorts last, null text is treated as empty, and null keys are grouped like any
    other key. Other event kinds and extra columns are ignored.
    """
    return _fold(events, TURNS_PER_SEGMENT).drop("segment")


def render_conversations(
    messages: DataFrame,
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render messages (`conv_id`, `turn`, `role`, `text`) as training text with a loss mask.

    Returns `conv_id`, `segment`, `formatted` and `loss_spans`. Concatenating segments in order
    gives the full conversation. Each covers `turns_per_segment` turn numbers, so most conversations
    fit in one row and very long ones are split across tasks. `loss_spans` holds the zero-based
    `start` and the `length`, in code points, of each `trained_role` message's text.

    A null role or text is treated as empty, and a null turn sorts last. Messages within a turn are
    sorted by role and text, keeping duplicates. Rows with a null `conv_id` form one conversation,
    and extra columns are ignored.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    segment = segment_index("turn", turns_per_segment)
    return _render(
        messages.select("conv_id", segment, "turn", role, text), trained_role
    )


def segment_index(turn_col: str, turns_per_segment: int = TURNS_PER_SEGMENT) -> Column:
    return floor_div(_null_last(turn_col), turns_per_segment).alias("segment")


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text back into the original `role` and `text` of each turn."""

    def parse_turn(turn_text: Column) -> Column:
        parts = split(substr(turn_text, lit(len(TURN_START) + 1)), "\n", 2)
        role = replace(parts[0], lit("<\\n"), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text of all loss spans, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return unescape(substr(formatted, span["start"] + 1, span["length"]))

    return array_join(transform(loss_spans, extract_span), "")


def escape(text: Column) -> Column:
    backslashes_escaped = replace(text, lit("<\\"), lit("<\\\\"))
    return replace(backslashes_escaped, lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _null_last(col_name: str) -> Column:
    return coalesce(col(col_name).cast("bigint"), lit(_MAX_BIGINT))


def _fold(events: DataFrame, turns_per_segment: int) -> DataFrame:
    events = events.filter(col("kind").isin(*REPLACE_KINDS, DELTA_KIND)).select(
        *_MESSAGE_KEY,
        segment_index("turn", turns_per_segment),
        "role",
        _null_last("seq").alias("seq"),
        (col("kind") != DELTA_KIND).alias("replaces"),
        coalesce("text", lit("")).alias("text"),
    )
    is_replacement = col("replaces")
    is_current = "replaced_at IS NULL OR seq >= replaced_at"
    replaced_at = F.max(when(is_replacement, col("seq")))
    last_role = F.max(when(isnotnull("role"), struct("seq", "role")))

    hot_keys = (
        events.groupBy(*_MESSAGE_KEY)
        .agg(
            replaced_at.alias("replaced_at"),
            last_role.alias("last"),
            count("*").alias("size"),
        )
        .filter(col("size") > BUSY_MESSAGE_EVENTS)
    )
    pruned = join_null_safe(events, materialize(hot_keys), _MESSAGE_KEY, "left").filter(
        is_current
    )
    pruned = pruned.withColumn("role", coalesce("last.role", "role")).select(
        events.columns
    )

    message_window = Window.partitionBy("segment", *_MESSAGE_KEY)
    base_text = F.max(when(is_replacement, col("text")))
    deltas = collect_set(
        when(~is_replacement & (col("text") != ""), struct("seq", "text"))
    )
    return (
        pruned.repartition("conv_id", "segment")
        .withColumn("replaced_at", replaced_at.over(message_window))
        .withColumn("role", coalesce(last_role.over(message_window)["role"], lit("")))
        .filter(is_current)
        .groupBy("segment", *_MESSAGE_KEY, "role")
        .agg(concat_ws("", base_text, sort_array(deltas)["text"]).alias("text"))
    )


def _render(messages: DataFrame, trained_role: str) -> DataFrame:
    body = escape(col("text"))
    escaped_role = replace(escape(col("role")), lit("\n"), lit("<\\n"))
    turn_text = concat(lit(TURN_START), escaped_role, lit("\n"), body, lit(TURN_END))
    window = Window.partitionBy("conv_id", "segment").orderBy(
        _null_last("turn"), "role", "text"
    )
    end = F.sum(length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (col("end") - len(TURN_END) - length(body)).cast("int")
    span = struct(start.alias("start"), length(body).alias("length"))
    loss_span = when(col("role") == trained_role, span)
    turn = struct("end", turn_text.alias("piece"), loss_span.alias("span"))
    return (
        messages.withColumn("end", end)
        .groupBy("conv_id", "segment")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            array_join("turns.piece", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )
