"""Test chat reconstruction and formatting, using sequential event replay as the reference. All turns are synthetic."""

import random

import pytest

from logsieve.errors import InvalidOptionError
from logsieve.llm.chat import (
    CHAT_ML,
    EVENT_KINDS,
    ChatTemplate,
    reconstruct_messages,
    format_chats,
    parse_formatted_chats,
    get_invalid_events,
)
from tests.llm.samples import make_df, random_text, with_clashing_columns
from tests.support import collect_sorted_values

EVENT_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)


def replay_events(events):
    unique_events = {
        (*event_key, EVENT_KINDS.index(kind), role or "", text or "")
        for *event_key, kind, role, text in events
    }
    messages = {}
    for conv_id, _, turn, kind_index, role, text in sorted(unique_events):
        kind = EVENT_KINDS[kind_index]
        if kind == "regenerate":
            messages = {
                key: value
                for key, value in messages.items()
                if key[0] != conv_id or key[1] <= turn
            }
        if kind == "message":
            messages[conv_id, turn] = role, text
        elif (conv_id, turn) in messages:
            role, previous_text = messages[conv_id, turn]
            messages[conv_id, turn] = role, (
                previous_text + text if kind == "delta" else text
            )
    return sorted((*key, *message) for key, message in messages.items())


@pytest.mark.parametrize("turns_per_part", [256, 2])
def test_reconstruction_matches_replay_for_unordered_tied_and_duplicate_events(
    spark, turns_per_part
):
    rng = random.Random(turns_per_part)
    events = [
        (
            rng.randrange(40),
            rng.randrange(60),
            rng.randrange(-3, 6),
            rng.choices(EVENT_KINDS, [4, 1, 0.5, 8])[0],
            rng.choice(["user", "assistant", None]),
            rng.choice([*"abcdé", "", None]),
        )
        for _ in range(3_000)
    ]
    events_df = with_clashing_columns(
        make_df(spark, EVENT_SCHEMA, events + events[::4])
    )
    assert collect_sorted_values(
        reconstruct_messages(events_df, turns_per_part),
        "conv_id",
        "turn",
        "role",
        "text",
    ) == replay_events(events)


def test_regenerate_replaces_response_and_drops_later_turns(spark):
    events = [
        (0, "message", "user", "Helo"),
        (0, "edit", None, "Hello </s>"),
        (1, "message", "assistant", "Go away"),
        (2, "message", "user", "Rude!"),
        (1, "regenerate", None, "Hi"),
        (1, "delta", None, " 😀"),
    ]
    (chat,) = format_chats(
        make_df(
            spark, EVENT_SCHEMA, [(1, seq, *event) for seq, event in enumerate(events)]
        )
    ).collect()
    assert (
        chat.formatted
        == r"[INST]user[/INST]Hello <\/s></s>[INST]assistant[/INST]Hi 😀</s>"
    )
    assert [
        chat.formatted[span.start :][: span.length] for span in chat.loss_spans
    ] == ["Hi 😀"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHAT_ML], ids=["default", "chat_ml"]
)
def test_formatting_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.control_strings,
        *"\\<[]|>\n😀$",
        "/s>",
        "<\\/s>",
        "INST]",
        "$0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)
    ] + [random_text(100_000, 0)]
    turns = [
        (rng.choice(["user", "assistant", "assistant", text[:9]]), text)
        for text in texts
    ]
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [(1, 0, turn, "message", *message) for turn, message in enumerate(turns)],
    )
    parts = (
        parse_formatted_chats(format_chats(events_df, template), template)
        .orderBy("part")
        .collect()
    )
    formatted = "".join(part.formatted for part in parts)
    assert len(parts) == 3
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert "".join(part.loss_text for part in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert [formatted.count(marker) for marker in template.control_strings] == [
        len(turns)
    ] * 3 + [0]


def test_invalid_events_are_reported_and_excluded(spark):
    valid_event = (1, 1, 1, "message", "user", "hello")
    invalid_events = [
        (*valid_event[:i], None, *valid_event[i + 1 :]) for i in range(4)
    ] + [(1, 2, 1, "typing", "user", "")]
    events_df = make_df(spark, EVENT_SCHEMA, [valid_event, *invalid_events])
    assert get_invalid_events(events_df).count() == len(invalid_events)
    assert collect_sorted_values(reconstruct_messages(events_df), "text") == ["hello"]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, EVENT_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "markers", [("<a>", "<a", "</a>"), ("<<a>", "<b>", "<c>"), ("<", "[b]", "[c]")]
)
def test_rejects_markers_that_cannot_be_safely_escaped(markers):
    with pytest.raises(InvalidOptionError):
        ChatTemplate(*markers)
