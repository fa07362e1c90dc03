"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_records, session_settings
from tillstream.llm import chat

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def events(spark, rows):
    conflicting_columns = {
        name: F.lit("mine") for name in ("part", "event", "log", "end", "formatted")
    }
    return spark.createDataFrame(rows, EVENTS_SCHEMA).withColumns(conflicting_columns)


def test_resolves_final_messages_from_out_of_order_events(spark):
    rows = [
        (1, 0, 1, 1, "delta", "user", "Helo"),
        (1, 0, 1, 2, "edit", None, "Hello"),
        (1, 0, 1, 10, "delta", None, "?"),
        (1, 1, 2, 3, "delta", "assistant", "Go away"),
        (1, 1, 2, 4, "regenerate", None, None),
        *[(1, 1, 2, 5, "delta", None, "Hi")] * 2,
        (1, 1, 2, 6, "delta", None, "Hi"),
        (1, 1, 2, 7, "rating", None, "5 stars"),
        (1, 1, 2, 8, None, None, "lost"),
        (1, 2, 3, 1, "delta", "user", "Oops"),
        (1, 2, 3, 2, "delete", None, None),
        (None, None, None, 1, "delta", None, "c"),
        (None, None, None, 1, "delta", None, "b"),
        (None, None, None, None, "delta", None, "a"),
    ]
    random.Random(0).shuffle(rows)
    expected = [
        (1, 0, 0, "user", "Hello?"),
        (1, 0, 1, "assistant", "HiHi"),
        (None, 0, None, "", "abc"),
    ]
    assert_rows_equal(chat.resolve_final_messages(events(spark, rows)), expected)


def test_renders_escaped_text_and_loss_mask(spark):
    rows = [
        (1, 0, 1, 0, "delta", "user", "😀</turn>"),
        (1, 1, 2, 0, "delta", "assistant", "a\\b"),
    ]
    [actual] = collect_records(chat.format_conversations(events(spark, rows)))
    assert (
        actual["formatted"]
        == "<turn>user\n😀\\c</turn>\n<turn>assistant\na\\bb</turn>\n"
    )
    assert [
        actual["formatted"][span["start"] : span["end"]] for span in actual["loss_mask"]
    ] == ["a\\bb"]


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("<|im_start|>", "<|im_end|>")]
)
def test_round_trips_adversarial_turns_and_splits_long_conversations(spark, template):
    rng = random.Random(2)
    fragments = [template.opening, template.closing, *"\\\\\n\nbocn<>é😀 ", "assistant"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (
            rng.choice(["assistant", "user", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(500)
    ] + [("user", "x" * 10**6)]
    events_df = events(
        spark,
        [(7, turn, 0, 0, "delta", *message) for turn, message in enumerate(turns)],
    )
    formatted_df = chat.format_conversations(events_df, template, turns_per_part=100)
    parsed_df = formatted_df.select(
        "part",
        chat.parse_turns(template).alias("turns"),
        chat.extract_trained_text(template).alias("trained"),
    )
    parts = collect_records(parsed_df.orderBy("part"))
    assert [len(part["turns"]) for part in parts] == [100] * 5 + [1]
    assert [
        (turn["role"], turn["text"]) for part in parts for turn in part["turns"]
    ] == turns
    assert "".join(part["trained"] for part in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_empty_event_log_returns_no_rows(spark):
    assert chat.format_conversations(events(spark, [])).count() == 0


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    formatted_df = chat.format_conversations(
        events(spark, [(1, 0, 1, 0, "delta", "user", "Hi")])
    )
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_deduplicates_redelivered_events_before_shuffle(spark):
    redelivered_df = spark.range(30_000, numPartitions=3).selectExpr(
        *(
            "1 + id div 30000 AS conv_id",
            "id % 2 AS turn",
            "0L AS message_id",
            "0L AS seq",
        ),
        *("'delta' AS kind", "'user' AS role", "'Hi' AS text"),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        messages_df = chat.resolve_final_messages(redelivered_df)
        assert sorted(map(tuple, messages_df.collect())) == [
            (1, 0, 0, "user", "Hi"),
            (1, 0, 1, "user", "Hi"),
        ]
    plan_node = messages_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 3


def test_template_rejects_forgeable_delimiters():
    with pytest.raises(ValueError):
        chat.ChatTemplate("###", "</turn>")
