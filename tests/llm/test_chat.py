"""All conversations here are made up for the test."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, executed_operators, final_plan, sorted_rows
from tillroll.llm.chat import (
    DELETE,
    DELTA,
    EDIT,
    EVENT_KINDS,
    MAX_TURNS,
    MESSAGE,
    REGENERATE,
    ChatTemplate,
    fold_events,
    format_log,
    masked_text,
    render,
)
from tillroll.sources.parquet import create_literal_df

EVENTS_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def replay_events(events: list[tuple]) -> list[tuple]:
    """Apply one conversation's events sequentially and return the final messages."""
    roles, texts = {}, {}
    for _, _, turn, kind, role, text in events:
        roles[turn] = role or roles.get(turn)
        if kind == REGENERATE:
            texts = {
                prev_turn: prev_text
                for prev_turn, prev_text in texts.items()
                if prev_turn < turn
            }
        if kind == DELETE:
            texts[turn] = None
        elif kind != DELTA:
            texts[turn] = text or ""
        elif texts.get(turn, "") is not None:
            texts[turn] = texts.get(turn, "") + (text or "")
    return [
        (events[0][0], turn, roles[turn], text)
        for turn, text in texts.items()
        if text is not None
    ]


@pytest.mark.parametrize("max_turns", [1, 2, 256])
def test_fold_events_matches_replay_with_out_of_order_and_duplicate_events(
    spark, max_turns
):
    rng = random.Random(0)
    choices = (
        range(4),
        (*EVENT_KINDS, DELTA, DELTA),
        ("user", "assistant", None),
        ("a", "bc", "", None),
    )
    logs = [
        [(conv_id, seq, *map(rng.choice, choices)) for seq in range(rng.randint(1, 14))]
        for conv_id in range(300)
    ]
    events = [event for log in logs for event in log * rng.randint(1, 2)]
    rng.shuffle(events)
    messages_df = fold_events(
        create_literal_df(spark, events, EVENTS_SCHEMA), max_turns
    )
    assert_same_rows(messages_df, [row for log in logs for row in replay_events(log)])


def test_splitting_into_parts_preserves_null_and_tie_handling(spark):
    rng = random.Random(1)
    turns = (-(2**63), -1, 0, 1, 2, 2**63 - 1, None)
    choices = (
        (*range(200), None),
        (0, 1, 2, None),
        turns,
        EVENT_KINDS,
        ("user", "assistant", None),
        ("a", "b", None),
    )
    events_df = create_literal_df(
        spark, [tuple(map(rng.choice, choices)) for _ in range(2500)], EVENTS_SCHEMA
    )
    concatenated = defaultdict(str)
    for part in (
        format_log(events_df, max_turns=2).orderBy(F.asc_nulls_last("part")).collect()
    ):
        concatenated[part.conv_id] += part.formatted
    assert_same_rows(
        format_log(events_df, max_turns=None).select("conv_id", "formatted"),
        concatenated.items(),
    )


def test_large_conversation_is_partitioned_and_regenerate_applies_across_parts(spark):
    message_events_df = spark.range(20_000).selectExpr(
        "1L", "id", "id", f"'{MESSAGE}'", "'assistant'", "'x'"
    )
    events_df = create_literal_df(
        spark, [(1, 20_000, 14_999, REGENERATE, None, "y")], EVENTS_SCHEMA
    ).union(message_events_df)
    parts_df = format_log(events_df).select("part", masked_text().alias("masked"))
    (shuffle,) = executed_operators(parts_df, "ShuffleExchangeExec")
    assert "part#" in shuffle.outputPartitioning().toString()
    texts = [text for _, text in sorted_rows(parts_df)]
    assert "".join(texts) == "x" * 14_999 + "y" and max(map(len, texts)) == MAX_TURNS


def test_fold_events_handles_nulls_ties_and_unknown_kinds(spark):
    events = [
        (None, 1, None, DELTA, None, "b"),
        (None, 1, None, MESSAGE, None, "a"),
        (None, None, None, DELTA, None, "c"),
        (None, 2, None, "typing", "user", "x"),
        (None, 3, None, None, "user", "x"),
        (1, 1, 0, EDIT, "user", "second"),
        (1, 1, 0, EDIT, "user", "first"),
    ]
    events_df = create_literal_df(spark, events, EVENTS_SCHEMA).withColumns(
        {"position": F.lit(0), "branch": F.lit(9)}
    )
    assert sorted_rows(fold_events(events_df)) == [
        (1, 0, "user", "second"),
        (None, None, None, "abc"),
    ]


def test_renders_sample_with_loss_mask(spark):
    messages_df = create_literal_df(
        spark,
        [(1, 1, "assistant", "é</s>"), (1, 0, "user", "\U0001f600 \\n")],
        MESSAGES_SCHEMA,
    )
    sample = render(messages_df, train_on_end=True).first()
    question = "\U0001f600 \\n<|im_end|>"
    answer = "é<\\/s><|im_end|>"
    assert (
        sample.formatted
        == f"<|im_start|>user<|im_sep|>{question}<|im_start|>assistant<|im_sep|>{answer}"
    )
    assert [
        sample.formatted[start : start + length] for start, length in sample.loss_spans
    ] == [answer]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("<s>",))]
)
def test_adversarial_text_round_trips_without_marker_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        "<",
        "[",
        "\\",
        "|im_end|>",
        "|im_start|>",
        "|im_sep|>",
        "/s>",
        "INST]",
        "/INST]",
        "\n",
        "$1",
        "\U0001f600",
    ]
    roles = ["user", "assistant", "assistant", None, "</s><|im_sep|>"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(12))) or None,
        )
        for conv_id in range(150)
        for turn in range(4)
    ] + [(150, None, "assistant", "\ufeff<" + "\\" * 200_000 + "/s>")] * 2
    messages_df = create_literal_df(spark, rows, MESSAGES_SCHEMA).withColumns(
        {"number": F.lit(0), "part": F.lit(0)}
    )
    parsed_columns = template.parse("formatted"), masked_text(template)
    samples_df = render(messages_df, template).select(
        "conv_id", "formatted", *parsed_columns
    )
    for conv_id, formatted, turns, masked in samples_df.collect():
        expected = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert list(map(tuple, turns)) == expected
        assert masked == "".join(text for role, text in expected if role == "assistant")
        assert {
            formatted.count(marker)
            for marker in (template.start, template.separator, template.end)
        } == {len(expected)}
        assert not any(token in formatted for token in template.reserved)


def test_render_splits_conversation_at_max_turns(spark):
    messages_df = create_literal_df(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(7)], MESSAGES_SCHEMA
    )
    assert sorted_rows(
        render(messages_df, max_turns=3).select("part", masked_text())
    ) == [(0, "012"), (1, "345"), (2, "6")]


def test_masked_text_does_not_truncate_long_conversation(spark):
    messages_df = spark.range(60_000).selectExpr(
        "1L conv_id", "id turn", "'assistant' role", "repeat('é', 200) text"
    )
    assert sorted_rows(
        render(messages_df, max_turns=None).select(F.length(masked_text()))
    ) == [(12_000_000,)]


@pytest.mark.parametrize(
    "markers", [("<<a>", "<b>", "<c>"), ("<a", "<ab", "<c>"), ("<a>", "\n", "<c>")]
)
def test_template_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_format_log_uses_one_shuffle_and_no_python_udfs(spark):
    samples_df = format_log(
        create_literal_df(
            spark, [(n, 1, 1, MESSAGE, "user", "hi") for n in range(9)], EVENTS_SCHEMA
        )
    )
    assert len(
        executed_operators(samples_df, "ShuffleExchangeExec")
    ) == 1 and "Python" not in final_plan(samples_df)
    assert render(fold_events(create_literal_df(spark, [], EVENTS_SCHEMA))).isEmpty()
