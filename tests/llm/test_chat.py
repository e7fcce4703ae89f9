"""Tests for chat event folding and conversation formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tabulon.llm.chat import (
    escape,
    fold_events,
    format_conversations,
    loss_texts,
    message_events,
    parse_turns,
)
from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted_rows

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id string, seq int, kind string, role string, text string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKERS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]"]


def make_adversarial_text(seed: int) -> str:
    fragments = [
        *MARKERS,
        *"<[]&;/\\$1\n é\U0001f600",
        "&amp;",
        "&lt;",
        "&#91;",
        "amp;",
        "lt;",
        "s>",
        "INST]",
    ]
    return "".join(random.Random(seed).choices(fragments, k=seed % 9))


def round_trip_turns(spark, turns, **options):
    parts = format_conversations(
        with_conflicting_columns(message_events(make_df(spark, turns, TURN_SCHEMA))),
        **options,
    )
    rows = parts.select(
        "conv_id", "part", parse_turns("text"), loss_texts("text", "loss_spans")
    ).collect()
    return {
        (conv_id, part): ([tuple(turn) for turn in parsed], targets)
        for conv_id, part, parsed, targets in rows
    }


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 0, "q", 0, "message", "user", "Helo"),
        (1, 0, "q", 4, "edit", None, "Hello"),
        (1, 1, "a", 1, "message", "assistant", None),
        (1, 1, "a", 2, "delta", None, "Go "),
        (1, 1, "a", 3, "delta", None, "away"),
        (1, 1, "a", 5, "regenerate", None, None),
        (1, 1, "a", 6, "delta", None, "ha"),
        (1, 1, "a", 6, "delta", None, "ha"),
        (1, 1, "a", 7, "delta", None, "ha"),
        (1, 1, "a", 8, "typing", None, "..."),
        (1, 1, "a", 9, None, None, "..."),
        (1, 2, "gone", 10, "message", "user", "oops"),
        (1, 2, "gone", 11, "delete", None, None),
        (1, 2, "gone", 12, "delta", None, "late"),
        (1, 3, "back", 13, "delete", "user", None),
        (1, 3, "back", 14, "edit", None, "again"),
        (None, None, None, None, "delta", None, "orphan"),
    ]
    random.Random(0).shuffle(events)
    assert collect_sorted_rows(
        fold_events(
            with_conflicting_columns(make_df(spark, events, EVENT_SCHEMA)).repartition(
                4
            )
        ).drop("part")
    ) == [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "haha"),
        (1, 3, "user", "again"),
        (None, None, "", "orphan"),
    ]


def test_renders_chat_template_and_loss_mask(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "é</s>"),
        (1, 2, "assistant", "a & [b]"),
    ]
    events = message_events(make_df(spark, turns, TURN_SCHEMA))
    default, with_eos_loss = (
        format_conversations(events, learn_to_stop=flag).first()
        for flag in (False, True)
    )
    assert (
        default.text
        == "<s>[ROLE]system[TEXT]Be brief.[/ROLE][INST]é&lt;/s>[/INST]a & [b]</s>"
    )
    assert (default.loss_spans, with_eos_loss.loss_spans) == ([(58, 7)], [(58, 11)])


def test_adversarial_texts_and_roles_round_trip(spark):
    roles = ["user", "assistant", "assistant", "tool", "[TEXT]</s>"]
    turns = [
        (i // 6, i % 6, roles[i * 7 % 5], make_adversarial_text(i))
        for i in range(1_200)
    ]
    actual = round_trip_turns(spark, turns[::-1])
    for conv_id in range(200):
        expected = [
            (role, text) for _, _, role, text in turns[6 * conv_id : 6 * conv_id + 6]
        ]
        assert actual[conv_id, 0] == (
            expected,
            [text for role, text in expected if role == "assistant"],
        )
    escaped = collect_sorted_rows(
        make_df(spark, turns, TURN_SCHEMA).select(escape("text"))
    )
    assert not any(marker in text for (text,) in escaped for marker in MARKERS)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word </s> " * 100_000
    turns = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, None, None, None),
    ]
    actual = round_trip_turns(
        spark, [*turns, (2, 0, "assistant", long_text), (2, 1, "assistant", None)]
    )
    assert actual[1, 0] == ([("", ""), ("user", "a"), ("user", "a"), ("user", "b")], [])
    assert actual[2, 0][1] == [long_text, ""]
    assert round_trip_turns(spark, []) == {}


def test_splits_long_conversation_with_one_shuffle_and_no_python_udfs(spark):
    turns = spark.range(1_000).selectExpr(
        "id div 5000 AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    parts = format_conversations(message_events(turns), turns_per_part=300)
    assert collect_sorted_rows(parts.select("part", F.size(parse_turns("text")))) == [
        (0, 300),
        (1, 300),
        (2, 300),
        (3, 100),
    ]
    plan = get_physical_plan(parts)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("turns_per_part", [1, 3, 256, 10_000])
def test_concatenated_output_is_independent_of_part_size(spark, turns_per_part):
    first_turns = {1: 0, 2: -2, 3: 254, 4: 600, None: 300}
    events = [
        (
            conv_id,
            first_turn + i,
            f"m{i}",
            0,
            "message",
            ["assistant", "user"][i % 2],
            f"t{i}",
        )
        for conv_id, first_turn in first_turns.items()
        for i in range(4)
    ]
    events += [
        (conv_id, 0, "x", i, kind, "user", "oops")
        for conv_id in (4, 5)
        for i, kind in enumerate(["edit", "delete"])
    ]
    parts = format_conversations(
        with_conflicting_columns(make_df(spark, events, EVENT_SCHEMA)), turns_per_part
    )
    texts, targets = {}, {}
    for row in (
        parts.withColumn("learned", loss_texts("text", "loss_spans"))
        .orderBy("part")
        .collect()
    ):
        texts[row.conv_id] = texts.get(row.conv_id, "") + row.text
        targets.setdefault(row.conv_id, []).extend(row.learned)
    assert texts == dict.fromkeys(
        first_turns, "<s>t0</s>[INST]t1[/INST]t2</s>[INST]t3[/INST]"
    )
    assert targets == dict.fromkeys(first_turns, ["t0", "t2"])


def test_reassembles_full_response_from_many_deltas(spark):
    deltas = spark.range(200_000).selectExpr(
        "1 AS conv_id",
        "0 AS turn",
        "'a' AS message_id",
        "id AS seq",
        "IF(id = 7, 'regenerate', 'delta') AS kind",
        "'assistant' AS role",
        "concat(id, ' ') AS text",
    )
    assert fold_events(deltas).first().text == "".join(
        f"{i} " for i in range(7, 200_000)
    )
