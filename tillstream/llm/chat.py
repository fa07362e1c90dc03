"""Conversion of chat event logs into training text, using only Spark's built-in functions.

An event has these columns:

- `conv_id`, `turn` and `message_id` identify the message.
- `seq` orders the events within a message.
- `kind` is `delta` (append `text`), `edit` (replace the message content with `text`), `regenerate`
  (discard the response and stream a new one, starting with `text`) or `delete`.
- `role` is the speaker. The last non-null value is used.

The log is shuffled once, by conversation, with map-side deduplication of events. Long conversations are
split into parts of `turns_per_part` turns, one output row each, so that no task has to process all of one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURNS_PER_PART = 512

_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders a turn as `opening`, the role, a newline, the text, `closing` and a newline.

    In roles and texts, a backslash is escaped as `\b`, `opening` as `\o` and `closing` as `\c`. In roles,
    a newline is also escaped as `\n`. Escaping prevents turn injection and is fully reversible. Delimiters
    must have the form `<...>` so that they cannot overlap or be produced by escaping.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        delimiters = {self.opening, self.closing}
        if len(delimiters) < 2 or not all(
            re.fullmatch(r"<[^<>\\\n]+>", delimiter) for delimiter in delimiters
        ):
            raise ValueError(
                "the marks must be two different strings of the form <...>"
            )

    def _escapes(self, is_role: bool) -> list[tuple[str, str]]:
        return [
            ("\\", r"\b"),
            (self.opening, r"\o"),
            (self.closing, r"\c"),
            *[("\n", r"\n")] * is_role,
        ]

    def escape(self, text: Column, is_role: bool = False) -> Column:
        for raw, escaped in self._escapes(is_role):
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column, is_role: bool = False) -> Column:
        for raw, escaped in reversed(self._escapes(is_role)):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text


def resolve_final_messages(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay the events and return each final message as `conv_id`, `part`, `turn`, `role` and `text`.

    Events are deduplicated, and unknown kinds are ignored. A null `seq` sorts first, and ties are broken
    by kind and text. A null text or role becomes an empty string. A null `conv_id`, `turn` or
    `message_id` is a valid grouping key, and a null or negative turn belongs to part 0.
    """
    event = F.struct(
        F.col("seq").cast("long").alias("seq"),
        "kind",
        F.coalesce(
            F.when(F.col("kind") != DELETE, F.col("text").cast("string")), F.lit("")
        ).alias("text"),
        F.col("role").cast("string").alias("role"),
    )
    reset_positions = F.transform(
        "log",
        lambda event, index: F.when(event["kind"] != DELTA, index + 1).otherwise(1),
    )
    events_since_reset = F.slice("log", F.array_max(reset_positions), F.size("log"))
    return (
        events_df.filter(F.col("kind").isin(DELTA, EDIT, REGENERATE, DELETE))
        .select("conv_id", "turn", "message_id", event.alias("event"))
        .withColumn("part", F.expr(f"greatest(turn, 0) div {turns_per_part:d}"))
        # Unlike a plain repartition, collect_set deduplicates redelivered events before the shuffle.
        .groupBy(*_PART_KEYS)
        .agg(F.collect_set(F.struct("turn", "message_id", "event")).alias("events"))
        .select(*_PART_KEYS, F.inline("events"))
        .groupBy(*_PART_KEYS, "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("log"))
        .filter(F.element_at("log", -1)["kind"] != DELETE)
        .select(
            *_PART_KEYS,
            "turn",
            F.coalesce(
                F.try_element_at(F.array_compact("log.role"), F.lit(-1)), F.lit("")
            ).alias("role"),
            F.array_join(events_since_reset["text"], "").alias("text"),
        )
    )


def render_messages(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Render each `conv_id` and `part` as `formatted` text, with a `loss_mask` over the `trained_role` texts.

    Messages are ordered by turn (nulls last), then by role and text. The mask is a list of zero-based,
    half-open (`start`, `end`) spans, measured in code points of the formatted text.
    """
    sort_keys = [F.isnull("turn").alias("unnumbered"), "turn", "role", "text"]
    cumulative_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role"), is_role=True),
        F.lit("\n"),
    )
    footer = f"{template.closing}\n"
    loss_span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return (
        messages_df.select(
            *_PART_KEYS,
            F.struct(*sort_keys).alias("place"),
            header.alias("head"),
            template.escape(F.col("text")).alias("body"),
        )
        .withColumn(
            "end",
            F.sum(F.length("head") + F.length("body") + len(footer)).over(
                cumulative_window
            )
            - len(footer),
        )
        .withColumn("trained", F.when(F.col("place.role") == trained_role, loss_span))
        .withColumn("written", F.concat("head", "body", F.lit(footer)))
        .groupBy(*_PART_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("end", "written", "trained"))).alias(
                "turns"
            )
        )
        .select(
            *_PART_KEYS,
            F.array_join("turns.written", "").alias("formatted"),
            F.array_compact("turns.trained").alias("loss_mask"),
        )
    )


def format_conversations(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay the event log and render the final messages. Conversations with no remaining messages are omitted."""
    return render_messages(resolve_final_messages(events_df, turns_per_part), template)


def parse_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse the `formatted` column into an array of (`role`, `text`) turns."""

    def parse_turn(rendered_turn: Column) -> Column:
        header = F.substring_index(rendered_turn, "\n", 1)
        return F.struct(
            template.unescape(
                F.substr(header, F.lit(len(template.opening) + 1)), is_role=True
            ).alias("role"),
            template.unescape(F.substr(rendered_turn, F.length(header) + 2)).alias(
                "text"
            ),
        )

    rendered_turns = F.split("formatted", f"\\Q{template.closing}\\E\n")
    return F.transform(F.array_remove(rendered_turns, ""), parse_turn)


def extract_trained_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Concatenate and unescape the spans of `formatted` covered by `loss_mask`."""
    span_texts = F.transform(
        "loss_mask",
        lambda span: F.substr(
            "formatted", span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return template.unescape(F.array_join(span_texts, ""))
