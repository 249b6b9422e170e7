"""Convert the event log of a chat service into training text with a loss mask.

An *event* is a row of ``conv_id``, ``seq`` (its order in the conversation), ``turn`` (the message it applies to),
``kind``, ``role`` and ``text``. Its kind is one of:

* ``message``: starts or restarts the turn with a role and a text;
* ``delta``: appends streamed text to the turn;
* ``edit``: replaces the turn's text;
* ``regenerate``: replaces the turn's text and discards any existing later turns, since they responded to the old text.

Conversations are partitioned into *parts* with a fixed number of turns, so that a very long one neither overloads a
task nor produces an oversized row. Nearly all have a single part. This module uses only built-in Spark functions.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from logsieve.errors import InvalidOptionError
from logsieve.functions.basics import all_of
from logsieve.llm.support.documents import sanitise_text

EVENT_KINDS = MESSAGE, EDIT, REGENERATE, DELTA = (
    "message",
    "edit",
    "regenerate",
    "delta",
)
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``role_start``, the role, ``role_end``, the text and ``turn_end``.

    These markers and the ``reserved`` strings are the control strings. In a role or text, each is escaped with a
    backslash after its first character, and backslashes are doubled. This prevents turn injection and is reversible.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self) -> None:
        strings = self.control_strings
        first_chars = {string[:1] for string in strings}
        if any(
            len(string) < 2 or "\\" in string or first_chars & set(string[1:])
            for string in strings
        ) or any(a.startswith(b) for a, b in permutations(strings, 2)):
            raise InvalidOptionError(
                f"Control strings need two characters, no backslash, and must not overlap: {self}"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        pattern = "|".join(map(re.escape, ("\\", *self.control_strings)))
        return regexp_replace(text, f"(?s)(?={pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


CHAT_ML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ("<|endoftext|>",))


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return the events ``reconstruct_messages`` ignores: unknown kind, or null ``conv_id``, ``seq`` or ``turn``."""
    return events.where(~_is_valid_event())


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay events to build the final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Events may arrive out of order and are deduplicated. Ties on ``seq`` are broken by the order of ``EVENT_KINDS``,
    then by role and text. A null role or text is treated as empty, and turns without a ``message`` event are dropped.
    """
    valid_events = events.where(_is_valid_event()).select(
        "conv_id",
        expr(f"turn div {turns_per_part:d}").alias("part"),
        col("turn").cast("bigint"),
        "seq",
        "kind",
        sanitise_text("role").alias("role"),
        sanitise_text().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id", "part", "turn")
    kind = col("kind")
    step = col("step")
    ordered_window = turn_window.orderBy(
        "seq", array_position(lit(list(EVENT_KINDS)), kind), "role", "text"
    )
    active_events = (
        _drop_superseded_events(valid_events)
        .withColumn("step", row_number().over(ordered_window))
        .withColumns(
            {
                "role": max_by("role", when(kind == MESSAGE, step)).over(turn_window),
                "replaced_at": F.max(when(kind != DELTA, step)).over(turn_window),
            }
        )
        .where(col("role").isNotNull() & (step >= col("replaced_at")))
    )
    text = array_join(_collect_ordered("step", col("text")), "")
    return active_events.groupBy("conv_id", "part", "turn", "role").agg(
        text.alias("text")
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Render the output of ``reconstruct_messages`` as ``conv_id``, ``part``, ``formatted`` text and ``loss_spans``.

    Each span gives the zero-based ``start`` and ``length``, in code points, of one escaped ``trained_role`` message.
    """
    header = concat(
        lit(template.role_start), template.escape(col("role")), lit(template.role_end)
    )
    turns = messages.withColumns(
        {"header": header, "body": template.escape(col("text"))}
    )
    rendered = concat("header", "body", lit(template.turn_end))
    cumulative_window = Window.partitionBy("conv_id", "part").orderBy("turn")
    start = (
        F.sum(length(rendered)).over(cumulative_window)
        - length("body")
        - len(template.turn_end)
    )
    span = when(
        col("role") == trained_role,
        struct(start.alias("start"), length("body").alias("length")),
    )
    return (
        turns.withColumn("span", span)
        .groupBy("conv_id", "part")
        .agg(
            array_join(_collect_ordered("turn", rendered), "").alias("formatted"),
            array_compact(_collect_ordered("turn", col("span"))).alias("loss_spans"),
        )
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Run ``reconstruct_messages``, then ``render_messages``. A conversation's text is its parts concatenated.

    Long texts are not truncated, extra columns are ignored, and an empty log produces no rows.
    """
    return render_messages(reconstruct_messages(events, turns_per_part), template)


def parse_formatted_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted text, adding its ``turns`` (``role`` and ``text``) and the ``loss_text`` covered by its spans."""

    def parse_turn(turn: Column) -> Column:
        fields = split(
            substr(turn, lit(len(template.role_start) + 1)),
            re.escape(template.role_end),
            2,
        )
        return struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    def extract_span(span: Column) -> Column:
        return template.unescape(
            substr("formatted", (span.start + 1).cast("int"), span["length"])
        )

    turns = transform(
        array_remove(split("formatted", re.escape(template.turn_end)), ""), parse_turn
    )
    return chats.withColumns(
        {
            "turns": turns,
            "loss_text": array_join(transform("loss_spans", extract_span), ""),
        }
    )


def _is_valid_event() -> Column:
    return all_of(
        col(name).isNotNull() for name in ("conv_id", "seq", "turn", "kind")
    ) & col("kind").isin(*EVENT_KINDS)


def _drop_superseded_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and drop those superseded by a later regeneration of an earlier turn."""
    last_regen_seq = F.max(when(col("kind") == REGENERATE, col("seq")))
    earlier_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    regen_by_part = events.groupBy("conv_id", "part").agg(
        last_regen_seq.alias("carried")
    )
    part_cutoffs = regen_by_part.withColumn(
        "carried", F.max("carried").over(earlier_parts)
    ).dropna()
    earlier_turns = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cutoff_seq = greatest("carried", last_regen_seq.over(earlier_turns), "seq")
    joined = (
        events.distinct()
        .join(part_cutoffs, ["conv_id", "part"], "left")
        .withColumn("void_before", cutoff_seq)
    )
    return joined.where("seq >= void_before")


def _collect_ordered(order_col: str, value: Column) -> Column:
    return sort_array(collect_list(struct(order_col, value.alias("value")))).value
