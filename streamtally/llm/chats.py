"""Reconstruct conversation threads from messages that quote each other, as in email and forums.

Each message has a ``conv_id``, a ``turn`` (its send order), a ``role`` and a ``text``. To find a
message's parent, its quoted passages are joined by hash to the messages that contain them
unquoted. Quotes are then stripped and the messages are arranged in reply order. No stage collects
an entire conversation in a single task.

Duplicate rows are dropped. Messages with a null ``conv_id`` form one conversation, null ``turn``
values sort first, and ties are broken by content hash. A null text is treated as empty and a null
role as ``unknown``. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.corpus import text_or_empty
from streamtally.llm.shuffles import materialize_and_clean_shuffles
from streamtally.llm.tasks import Batches, map_batches, rebatch_by_size, with_columns
from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.workspace import scratch_folder

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
MESSAGES_PER_PART = 64

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|said):\s*$")
_SENTENCE_END = re.compile(r"[.!?]\s+|\n\s*\n")
_SEPARATORS = re.compile(r"[^\w\s]+")
_MESSAGE_KEY = ["thread", "number"]


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message and compute its position in the reply tree.

    Returns ``(conv_id, position, turn, role, text, reply_to, quote_level, depth)``. A message's
    parent is the earlier message it quotes at the lowest ``quote_level``, with ties broken by
    longest quoted length, then by most recent. If no quote matches, the parent is the previous
    message and the level is null. ``reply_to`` is the parent's turn. ``position`` orders messages
    depth-first, with sibling replies in send order.
    """
    with scratch_folder(messages.sparkSession, "replies") as folder:
        parsed = materialize_and_clean_shuffles(
            _parse_messages(messages), f"{folder}/parsed"
        )
        send_order = [
            F.col("turn").isNotNull(),
            F.coalesce("turn", F.lit(0)),
            F.col("tie"),
        ]
        numbered = with_preceding_aggregates(
            parsed,
            ["thread"],
            send_order,
            sums={"number": F.lit(1)},
            previous={"before": F.col("turn")},
        )
        numbered = materialize_and_clean_shuffles(numbered, f"{folder}/numbered")
        has_quote_source = F.col("source").isNotNull()
        replies = numbered.join(
            _find_quote_sources(numbered), _MESSAGE_KEY, "left"
        ).select(
            *_MESSAGE_KEY,
            F.coalesce("source", F.col("number") - 1).alias("parent"),
            F.when(has_quote_source, F.col("source_turn"))
            .otherwise(F.col("before"))
            .alias("reply_to"),
            "quote_level",
        )
        replies = materialize_and_clean_shuffles(replies, f"{folder}/replies")
        linked = numbered.join(replies, _MESSAGE_KEY).join(
            _compute_reply_order(replies, folder), _MESSAGE_KEY
        )
        columns = [
            "position",
            "turn",
            "role",
            "text",
            "reply_to",
            "quote_level",
            "depth",
        ]
        return materialize_and_clean_shuffles(linked.select("thread.conv_id", *columns))


def format_conversations(
    linked: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Format the output of ``link_replies`` as transcripts.

    Returns ``(conv_id, part, turns, reply_to, n_quoting, transcript)``. ``template`` is a format
    string that takes a role and a text. Long conversations are split into multiple parts to keep
    rows small without dropping messages.
    """
    message = F.struct(
        "position",
        "turn",
        "reply_to",
        F.format_string(template, "role", "text").alias("line"),
    )
    return (
        linked.groupBy(
            "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
        )
        .agg(
            F.sort_array(F.collect_list(message)).alias("messages"),
            F.count("quote_level").alias("n_quoting"),
        )
        .select(
            "conv_id",
            "part",
            F.col("messages.turn").alias("turns"),
            "messages.reply_to",
            "n_quoting",
            F.array_join("messages.line", "").alias("transcript"),
        )
    )


def split_quotes(text: str) -> tuple[str, set[tuple[int, int, int]]]:
    """Return a message's unquoted text and the ``(level, hash, length)`` of each passage.

    A line's quote level is its number of leading ``>`` markers; unquoted text and fenced code are
    level 0. An attribution line ("Anna wrote:") is removed along with its quote. Both sentences
    and lines count as passages, so partial and rewrapped quotes still match. Case, punctuation
    and whitespace are normalized before hashing.
    """
    lines, in_code_block = [], False
    for line in re.split(r"\r\n?|\n", text):
        quote_prefix = "" if in_code_block else _QUOTE_PREFIX.match(line)[0]
        in_code_block ^= line.lstrip().startswith("```")
        level = quote_prefix.count(">")
        if lines and lines[-1][0] < level and _ATTRIBUTION.search(lines[-1][1]):
            lines.pop()
        lines.append((level, line[len(quote_prefix) :]))

    unquoted_blocks, passages = [], set()
    for level, group in itertools.groupby(lines, itemgetter(0)):
        block = "\n".join(map(itemgetter(1), group))
        if not level and block.strip():
            unquoted_blocks.append(block.strip("\n"))
        normalized = unicodedata.normalize("NFKC", block).casefold()
        for passage in {*_SENTENCE_END.split(normalized), *normalized.split("\n")}:
            if cleaned := " ".join(_SEPARATORS.sub("", passage).split()):
                passages.add(
                    (
                        level,
                        xxhash.xxh3_64_intdigest(cleaned.encode()) >> 1,
                        len(cleaned),
                    )
                )
    return "\n".join(unquoted_blocks), passages


def _parse_messages(messages: DataFrame) -> DataFrame:
    passage_type = pa.struct(
        {"level": pa.int32(), "hash": pa.int64(), "length": pa.int32()}
    )

    def parse_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            texts, passages = zip(*map(split_quotes, batch["text"].to_pylist()))
            passage_array = pa.array(map(list, passages), pa.list_(passage_type))
            yield with_columns(batch, text=pa.array(texts), passages=passage_array)

    df = messages.select(
        # Wrap the key in a struct so that null values compare equal in joins.
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("thread"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    df = df.distinct().withColumn("tie", F.xxhash64("role", "text"))
    schema = f"{df.schema.toDDL()}, passages array<struct<level:int, hash:bigint, length:int>>"
    return map_batches(df, parse_batches, schema)


def _find_quote_sources(numbered: DataFrame) -> DataFrame:
    """Return the ``source`` and ``quote_level`` of each message that has a matching quote.

    Each quoted passage is matched to the latest earlier message that contains it unquoted. Using
    a running maximum instead of a join avoids a row explosion when thousands of messages contain
    and quote the same passage.
    """
    passages = numbered.select(*_MESSAGE_KEY, "turn", F.inline("passages"))
    source_message = F.when(F.col("level") == 0, F.struct("number", "turn"))
    order_by = [F.col("number"), -F.col("level")]
    with_sources = with_preceding_aggregates(
        passages, ["thread", "hash"], order_by, maxima={"author": source_message}
    )
    ranking_key = F.struct((-F.col("level")).alias("nearness"), "length", "author")
    return (
        with_sources.where((F.col("level") > 0) & F.col("author").isNotNull())
        .groupBy(*_MESSAGE_KEY, "level", "author")
        .agg(F.sum("length").alias("length"))
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max(ranking_key).alias("best"))
        .select(
            *_MESSAGE_KEY,
            F.col("best.author.number").alias("source"),
            F.col("best.author.turn").alias("source_turn"),
            (-F.col("best.nearness")).alias("quote_level"),
        )
    )


def _compute_reply_order(replies: DataFrame, folder: str) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` in a depth-first traversal of its tree.

    Builds an Euler tour that enters message n at step 2n and exits it at step 2n + 1, with each
    step pointing to its predecessor. Pointer jumping then computes prefix sums over the tour,
    doubling the distance in each iteration (Tarjan and Vishkin, 1985). A conversation of any size
    or shape therefore needs only a logarithmic number of joins, all on unique keys.
    """
    tree = replies.select(*_MESSAGE_KEY, "parent")
    number = F.col("number")
    with_siblings = with_preceding_aggregates(
        tree, ["thread", "parent"], [number], previous={"elder": number}
    )
    last_children = (
        tree.groupBy("thread", "parent")
        .agg(F.max(number))
        .toDF(*_MESSAGE_KEY, "youngest")
    )

    def build_step(
        step_id: Column, exited_node_col: str, entered_node: Column, depth_delta: int
    ) -> Column:
        return F.struct(
            step_id.alias("step"),
            F.coalesce(2 * F.col(exited_node_col) + 1, 2 * entered_node).alias("back"),
            F.lit(max(depth_delta, 0)).cast("long").alias("entered"),
            F.lit(depth_delta).cast("long").alias("open"),
        )

    entry_step = build_step(2 * number, "elder", F.col("parent"), 1)
    exit_step = build_step(2 * number + 1, "youngest", number, -1)
    steps = with_siblings.join(last_children, _MESSAGE_KEY, "left")
    steps = steps.select("thread", F.inline(F.array(entry_step, exit_step)))
    is_entry_step = F.col("step") % 2 == 0
    finished = steps.limit(0)
    for iteration in itertools.count():
        steps = materialize_and_clean_shuffles(steps, f"{folder}/steps-{iteration}")
        all_steps = finished.union(steps)
        pending = steps.where(F.col("back") >= 0)
        if pending.where(is_entry_step).isEmpty():
            break
        # Steps that have reached the start of the tour are final and only needed for lookups.
        finished = finished.union(steps.where(F.col("back") < 0))
        predecessors = all_steps.toDF(
            "thread", "back", "further", "more_entered", "more_open"
        )
        steps = pending.join(predecessors, ["thread", "back"]).select(
            "thread",
            "step",
            F.col("further").alias("back"),
            (F.col("entered") + F.col("more_entered")).alias("entered"),
            (F.col("open") + F.col("more_open")).alias("open"),
        )
    return all_steps.where(is_entry_step).select(
        "thread",
        F.shiftright("step", 1).alias("number"),
        (F.col("entered") - 1).alias("position"),
        (F.col("open") - 1).alias("depth"),
    )
