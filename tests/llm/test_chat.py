"""All conversations in this module are synthetic test data."""

import random

import pytest
from made_up_texts import sort_rows, get_executed_plan
from pyspark.sql.functions import col, lit

from skyledger.llm import chat
from skyledger.llm.chat import (
    fold_events,
    format_log,
    loss_text,
    parse_turns,
    render_conversations,
)

EVENTS_SCHEMA = "conv_id int, turn int, message_id int, seq int, kind string, role string, text string"
MESSAGES_SCHEMA = "conv_id int, turn int, role string, text string"


def collect_turns_and_loss_mask(rendered):
    formatted = col("formatted")
    columns = parse_turns(formatted), loss_text(formatted, col("loss_spans"))
    rows = rendered.orderBy("conv_id", "segment").select(*columns).collect()
    return [tuple(turn) for turns, _ in rows for turn in turns], "".join(
        loss for _, loss in rows
    )


@pytest.mark.parametrize("busy_events", [5, 10_000])
def test_fold_events_handles_out_of_order_and_duplicate_events(
    spark, monkeypatch, busy_events
):
    monkeypatch.setattr(chat, "BUSY_MESSAGE_EVENTS", busy_events)
    rng, events, expected = random.Random(0), [], []
    for turn in range(60):
        key, text = (turn % 7, turn, 0), ""
        for seq in range(rng.randint(1, 12)):
            kind = (
                rng.choice(["delta"] * 4 + ["edit", "regenerate"]) if seq else "message"
            )
            chunk = rng.choice([None, "", "ha", f"<{seq}>"])
            text = (text if kind == "delta" else "") + (chunk or "")
            events += [(*key, seq, kind, None if seq else "user", chunk)] * rng.randint(
                1, 2
            )
        expected.append((*key, "user", text))
    rng.shuffle(events)
    events_df = spark.createDataFrame(events, EVENTS_SCHEMA)
    folded = fold_events(events_df)
    formatted = format_log(events_df)
    assert sort_rows(folded.collect()) == sort_rows(expected)
    assert get_executed_plan(formatted).count("Exchange hashpartitioning") == 1
    assert sort_rows(formatted.collect()) == sort_rows(
        render_conversations(folded).collect()
    )


def test_fold_events_handles_ties_nulls_and_unknown_kinds(spark):
    events = [
        (None, None, None, None, "delta", None, "!"),
        (None, None, None, 1, "delta", "assistant", "d"),
        (None, None, None, 1, "delta", None, "c"),
        (None, None, None, 1, "edit", None, "b"),
        (None, None, None, 0, "message", "user", "a"),
        (None, None, None, 5, "typing", "user", "ignored"),
        (1, 0, 0, 3, "delta", None, "never opened"),
        (2, 0, 0, 0, None, "user", "ignored"),
    ]
    events_df = spark.createDataFrame(events, EVENTS_SCHEMA).withColumn(
        "replaces", lit("unrelated")
    )
    expected = [(1, 0, 0, "", "never opened"), (None, None, None, "assistant", "bcd!")]
    assert sort_rows(fold_events(events_df).collect()) == expected


def test_renders_chat_template_and_loss_mask(spark):
    messages = spark.createDataFrame(
        [(1, 1, "assistant", "<|x"), (1, 0, "user", "😀")], MESSAGES_SCHEMA
    )
    row = render_conversations(messages.withColumn("piece", lit(0))).first()
    user_turn = "<|im_start|>user\n😀<|im_end|>\n"
    assert row.formatted == user_turn + "<|im_start|>assistant\n<\\|x<|im_end|>\n"
    assert row.loss_spans == [(51, 4)]


def test_segmented_rendering_round_trips_arbitrary_roles_and_text(spark):
    rng = random.Random(1)
    tokens = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "😀",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(tokens, k=rng.randrange(6)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(2000)
    ]
    messages = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], MESSAGES_SCHEMA
    )
    rendered = render_conversations(messages, turns_per_segment=100)
    assert rendered.count() == 20
    assert collect_turns_and_loss_mask(rendered) == (
        turns,
        "".join(t for role, t in turns if role == "assistant"),
    )


def test_renders_null_tied_duplicate_and_very_long_turns(spark):
    long_text = "x" * 1_000_000
    rows = [(None, None, None, None), (None, 1, "user", "b"), (None, 1, "user", "a")]
    messages = spark.createDataFrame(
        rows + [(None, 0, "assistant", long_text)] * 2, MESSAGES_SCHEMA
    )
    expected = [("assistant", long_text)] * 2 + [("user", "a"), ("user", "b"), ("", "")]
    assert collect_turns_and_loss_mask(render_conversations(messages)) == (
        expected,
        long_text * 2,
    )


def test_format_log_handles_empty_input_and_uses_no_python_udfs(spark):
    rendered = format_log(spark.createDataFrame([], EVENTS_SCHEMA))
    assert not any(
        keyword in get_executed_plan(rendered)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert rendered.collect() == []
