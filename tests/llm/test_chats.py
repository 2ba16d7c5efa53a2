"""Exact round-trip tests for chat formatting. All turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from starsieve.llm.chats import ChatTemplate, audit_chats, format_chats, parse_turns
from starsieve.sources.inputs import read_table, create_small_df
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    to_records,
    to_sorted_tuples,
)
from tests.llm.corpus import EDGE_CASE_TEXTS

CHAT_TEMPLATE = ChatTemplate("<|begin|>", "<|role|>", "<|text|>", "<|more|>", "<|end|>")


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return create_small_df(spark, rows, schema).repartition(3)


def expected_digests(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, turns in chats.items():
        turns = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        }


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "🙂</s>"),
        (1, 0, "user", "a [b]"),
        (1, 1, "user", "<\\s>"),
        (1, 3, "assistant", "d"),
    ]
    (chat,) = to_records(format_chats(make_turns_df(spark, rows)))
    assert chat["formatted"] == (
        r"<s>[INST]user[/INST]a [b][MORE]<\\s></s>[INST]assistant[/INST]🙂<\/s>[MORE]d</s>"
    )
    loss_texts = [
        chat["formatted"][span["start"] :][: span["length"]]
        for span in chat["loss_spans"]
    ]
    assert loss_texts == [r"🙂<\/s>", "d"]
    assert chat["n_messages"] == 2


@pytest.mark.parametrize(
    ("template", "segment_turns"), [(ChatTemplate(), 1024), (CHAT_TEMPLATE, 3)]
)
def test_round_trip_preserves_adversarial_turns(spark, template, segment_turns):
    rng = random.Random(1)
    control_tokens = astuple(template)
    fragments = [
        *control_tokens,
        *(token[1:] for token in control_tokens),
        *"<[\\\\\n$ é🙂\ufeff\0",
    ]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, -1, *range(9)]),
            rng.choice(
                ["user", "assistant", "assistant", "tool", None, *control_tokens]
            ),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for _ in range(1500)
    ]
    rows += [
        (200, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "\\é<" * 400_000])
    ]
    turns_df = make_turns_df(spark, rows + rows[:50]).withColumns(
        {"turns": F.lit(1), "segment": F.lit("x")}
    )
    audit_df = audit_chats(format_chats(turns_df, template, segment_turns), template)
    assert_same_rows(
        audit_df.drop("formatted_chars"), list(expected_digests(rows + rows[:50]))
    )


def test_splits_long_conversation_into_bounded_segments(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], str(i)) for i in range(20_000)]
    formatted_df = format_chats(make_turns_df(spark, rows))
    assert max(row["n_messages"] for row in to_records(formatted_df)) == 1024
    assert_same_rows(
        audit_chats(formatted_df).drop("formatted_chars"), list(expected_digests(rows))
    )


def test_turn_number_gaps_do_not_split_conversation(spark):
    rows = [(1, 5, "user", "a"), (1, 5_000, "user", "b"), (1, 2**40, "assistant", "c")]
    (chat,) = to_records(format_chats(make_turns_df(spark, rows)))
    assert (
        chat["formatted"]
        == "<s>[INST]user[/INST]a[MORE]b</s>[INST]assistant[/INST]c</s>"
    )


def test_segment_limit_applies_to_tied_and_duplicate_turns(spark, salted):
    tied_rows = [(None, None, "assistant", str(i)) for i in range(250)]
    rows = [
        *tied_rows,
        *[(1, 0, "user", "again")] * 201,
        *[(2, 7, "user", "just fits")] * 100,
    ]
    formatted_df = format_chats(make_turns_df(spark, rows), segment_turns=100)
    assert to_sorted_tuples(
        formatted_df.select("conv_id", "segment", F.size(parse_turns()))
    ) == [
        *[(1, 0, 100), (1, 1, 100), (1, 2, 1)],
        (2, 0, 100),
        *[(None, 0, 100), (None, 1, 100), (None, 2, 50)],
    ]
    assert_same_rows(
        audit_chats(formatted_df).drop("formatted_chars"), list(expected_digests(rows))
    )


def test_sample_round_trips_without_python_udfs(spark, sample):
    turns_df = read_table(spark, sample.dir, "conversations")
    audit_df = audit_chats(format_chats(turns_df))
    assert_same_rows(
        audit_df.drop("formatted_chars"), list(expected_digests(turns_df.collect()))
    )
    assert "Python" not in get_physical_plan(audit_df)


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    assert audit_chats(format_chats(make_turns_df(spark, []))).count() == 0
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(end="<s></s>")
