"""Tests for chat formatting: turn order validation, loss masking and lossless round trips.

All conversations here are synthetic test data.
"""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from ratingloom.llm.chat import (
    INSTRUCT_TEMPLATE,
    START_STATE,
    ChatTemplate,
    Role,
    format_turns,
    parse_and_digest,
)
from ratingloom.llm.queries import chat_digests
from ratingloom.llm.queries_sql import CHAT_DIGESTS
from tests.helpers import assert_same_rows
from tests.llm.helpers import run_sql, table


def expected_digests(conv_id: int, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, assistant_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash


@pytest.mark.parametrize("train_closing", [False, True])
def test_segments_have_expected_text_and_loss_mask(spark, train_closing):
    rows = [(1, 5, "assistant", r"a\b</s>"), (1, 2, "user", "[INST]")]
    template = replace(INSTRUCT_TEMPLATE, train_closing=train_closing)
    formatted = format_turns(table(spark, "conversations", rows), template)
    first, second = formatted.sort("position").collect()
    assert first.segments == [
        (text, False) for text in ("<s>", "[INST]", r"[\INST]", "[/INST]")
    ]
    assert second.segments == [
        ("[REPLY]", False),
        (r"a\\b<\/s>", True),
        ("</s>", train_closing),
    ]


@pytest.mark.parametrize("stretch_turns", [1, 2, 1024])
def test_state_machine_flags_out_of_order_turns(spark, stretch_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "n": None}
    cases = {
        "suaua": "+++++",
        "au": "--",
        "uua": "+-+",
        "uasua": "++-++",
        "utan": "+---",
        "s": "-",
    }
    rows = [
        (conv_id, 3 * i - 4, roles[role_code], "")
        for conv_id, role_codes in enumerate(cases)
        for i, role_code in enumerate(role_codes)
    ]
    formatted = format_turns(
        table(spark, "conversations", rows), stretch_turns=stretch_turns
    )
    expected = [
        (conv_id, i, flag == "+")
        for conv_id, flags in enumerate(cases.values())
        for i, flag in enumerate(flags)
    ]
    assert_same_rows(formatted.select("conv_id", "position", "in_order"), expected)


def test_round_trip_preserves_text_containing_template_markers(spark):
    rng = random.Random(0)
    fragments = [*INSTRUCT_TEMPLATE.markers, *"\\<>[]/s\n$é😀", "INST]", "<<"]
    roles = [*INSTRUCT_TEMPLATE.roles, "tool", "[SAYS]\\"]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(1500 if conv_id == 0 else rng.randint(1, 5))
        ]
        for conv_id in range(1100)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id in chats
        for i, turn in enumerate(chats[conv_id])
    ]
    rng.shuffle(rows)
    actual = parse_and_digest(
        format_turns(table(spark, "conversations", rows), stretch_turns=64)
    )
    assert_same_rows(
        actual.select(actual.columns[:5]),
        [expected_digests(*chat) for chat in chats.items()],
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "</s>" * 200_000
    rows = [(1, None, "user", "last"), (1, 0, None, "b"), (1, 0, "user", None)]
    rows += [(None, 0, "user", "")]
    rows += [(1, 1, "assistant", long_text)] * 2 + [
        (2, 0, "user", "q"),
        (2, 1, "assistant", None),
    ]
    out_of_order_turns = [
        ("user", ""),
        ("", "b"),
        ("assistant", long_text),
        ("assistant", long_text),
        ("user", "last"),
    ]
    formatted = format_turns(table(spark, "conversations", rows))
    first, second = parse_and_digest(formatted).sort("conv_id").collect()
    assert (
        first[:5] == expected_digests(1, out_of_order_turns) and not first.well_ordered
    )
    well_ordered_digests = expected_digests(2, [("user", "q"), ("assistant", "")])
    assert second == (*well_ordered_digests, len("<s>[INST]q[/INST][REPLY]</s>"), True)


def test_round_trip_after_repartition_and_parquet_write(spark, tmp_path):
    chats = {
        conv_id: [("user", "q"), ("assistant", "a")] * conv_id
        for conv_id in range(1, 6)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id in chats
        for i, turn in enumerate(chats[conv_id])
    ]
    formatted = format_turns(table(spark, "conversations", rows), stretch_turns=4)
    formatted.repartition(7).write.parquet(f"{tmp_path}/turns")
    stored = spark.read.parquet(f"{tmp_path}/turns")
    assert_same_rows(
        stored.filter("is_split").select("conv_id").distinct(), [(3,), (4,), (5,)]
    )
    actual = parse_and_digest(stored)
    assert_same_rows(
        actual.select(actual.columns[:5]),
        [expected_digests(*chat) for chat in chats.items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        parse_and_digest(format_turns(table(spark, "conversations", []))).collect()
        == []
    )


@pytest.mark.parametrize(
    "opening, closing", [("<a>", "<a>"), ("<a>", "\\n"), ("ab", "bc")]
)
def test_rejects_ambiguous_markers(opening, closing):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate({"user": Role(opening, closing, follows=(START_STATE,))})


def test_chat_digests_match_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, CHAT_DIGESTS)
    assert_same_rows(
        chat_digests(spark, medium_dir).select(expected.column_names), expected
    )
