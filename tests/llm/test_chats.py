"""Tests for quote-based reply linking. All messages are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from pyspark.sql import functions as F

from streamtally.llm.chats import format_conversations, link_replies, split_quotes
from streamtally.llm.corpus import CONVERSATIONS
from tests.llm.corpora import generate_text
from tests.rows import collect_sorted_rows


def messages(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["thread", "number", "position", "parent", "level"], F.lit(0)
    )
    return (
        spark.createDataFrame(rows, CONVERSATIONS.schema)
        .coalesce(2)
        .withColumns(conflicting_columns)
    )


def hashes(text: str, quote_level: int) -> set[int]:
    return {
        hash_value
        for level, hash_value, _ in split_quotes(text)[1]
        if level == quote_level
    }


def test_strips_quotes_and_attributions_but_preserves_code_blocks():
    text = "Ann wrote:\r\n> Bob wrote:\n> > old\n>new\n\nMine.\n> more\n```\n>>> 1 > 0\n```"
    assert split_quotes(text)[0] == "Mine.\n```\n>>> 1 > 0\n```"
    assert (hashes(text, 2), hashes(text, 1)) == (
        hashes("Old", 0),
        hashes("new\n\nmore", 0),
    )


def test_matches_partial_and_rewrapped_quotes_ignoring_case():
    original_hashes = hashes("It rains, again, today. We stay in.", 0)
    assert hashes("> IT RAINS\n>   again today", 1) & original_hashes
    assert hashes("> We stay in!", 1) <= original_hashes
    assert not hashes("> We stay out.", 1) & original_hashes


def test_links_replies_to_quoted_messages(spark):
    rows = [
        (1, 10, "ann", "Tea? Or coffee?"),
        (1, 20, "bob", "> Tea?\nYes."),
        (1, 30, "cy", "> Or coffee?\nYes."),
        (1, 40, "ann", ">> Or coffee?\n> Yes.\nGood."),
        (1, 50, "di", ">> Tea?\n> A message that was lost.\nMe too."),
        (1, 60, "ed", "> Not said yet.\nHm."),
        (1, 70, "ed", "Not said yet."),
        (2, 1, "other", "> Tea?\nElsewhere."),
        (None, None, None, None),
        (None, 1, "same", generate_text(1, 30_000)),
        (None, 1, "same", generate_text(1, 30_000)),
        (3, 1, "tie", "one"),
        (3, 1, "tie", ""),
    ]
    linked_df = link_replies(messages(spark, rows))
    first_conv_df = linked_df.where("conv_id = 1")
    assert collect_sorted_rows(
        first_conv_df, "position", "turn", "text", "reply_to", "quote_level", "depth"
    ) == [
        (0, 10, "Tea? Or coffee?", None, None, 0),
        (1, 20, "Yes.", 10, 1, 1),
        (2, 30, "Yes.", 10, 1, 1),
        (3, 40, "Good.", 30, 1, 2),
        (4, 50, "Me too.", 10, 2, 1),
        (5, 60, "Hm.", 50, None, 2),
        (6, 70, "Not said yet.", 60, None, 3),
    ]
    assert collect_sorted_rows(linked_df.where("conv_id = 3"), "position") == [
        (0,),
        (1,),
    ]
    formatted_df = format_conversations(
        linked_df.where("conv_id IS DISTINCT FROM 3"), "%s: %s|", 4
    )
    assert collect_sorted_rows(formatted_df.drop("reply_to")) == [
        (None, 0, [None, 1], 0, f"unknown: |same: {generate_text(1, 30_000)}|"),
        (
            1,
            0,
            [10, 20, 30, 40],
            3,
            "ann: Tea? Or coffee?|bob: Yes.|cy: Yes.|ann: Good.|",
        ),
        (1, 1, [50, 60, 70], 1, "di: Me too.|ed: Hm.|ed: Not said yet.|"),
        (2, 0, [1], 0, "other: Elsewhere.|"),
    ]


def test_orders_large_conversation_depth_first(spark):
    rng = Random(0)
    replies = defaultdict(list)
    rows = [(1, 0, "user", "Point 0.")]
    for turn in range(1, 1500):
        parent = rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
        replies[parent].append(turn)
        rows.append((1, turn, "user", f"> Point {parent}.\nPoint {turn}. Thanks."))
    expected, stack = [], [(0, 0)]
    while stack:
        turn, depth = stack.pop()
        expected.append((len(expected), turn, depth))
        stack += [(reply, depth + 1) for reply in reversed(replies[turn])]
    assert (
        collect_sorted_rows(
            link_replies(messages(spark, rows)), "position", "turn", "depth"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(link_replies(messages(spark, []))).isEmpty()
