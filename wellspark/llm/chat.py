"""Convert chat logs to training text using only built-in Spark functions.

A service that logs the full history with every request stores one snapshot of the conversation per
exchange. Each snapshot is a prefix of the next, so only the longest needs to be rendered.

Turns have ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are processed in consecutive
parts of bounded length, so a very long conversation is never collected in a single task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wellspark.functions.digests import row_digest
from wellspark.operators.joins import broadcast_if_small, join_null_safe, splittable
from wellspark.sources.workspace import materialize

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

PART_KEY = ["conv_id", "block", "slice"]
TURN_ORDER_COLUMNS = ("unnumbered", "turn", "digest_1", "digest_2")
PREFIX_HASH_COLUMNS = ["prefix_1", "prefix_2"]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``after_turn``.

    Defaults to ChatML. Only turns with the ``trained_role`` are used as training targets.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def _partition_turns(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's digests, its ``block`` of turn numbers and its ``slice`` within the block.

    A block has a single slice unless it is skewed by many rows sharing a turn number, e.g. under a
    placeholder id. Skewed blocks are split in turn order, using the row digest to position rows
    with the same turn number.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    cleaned_df = turns_df.filter(isnotnull("conv_id")).select(
        "conv_id",
        expr(f"coalesce(turn div {turns_per_part}, {2**63 - 1})").alias("block"),
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    block_window = Window.partitionBy("conv_id", "block")
    skewed_df = (
        cleaned_df.groupBy("conv_id", "block", "turn")
        .agg(count("*").alias("ties"))
        .withColumn(
            "earlier", F.sum("ties").over(block_window.orderBy("turn")) - col("ties")
        )
        .withColumn("rows", F.sum("ties").over(block_window))
        .filter(col("rows") > 2 * turns_per_part)
        .select("conv_id", "turn", "earlier", "ties")
    )
    position_sql = (
        "earlier + floor(ties * (shiftright(digest_1, 32) / pow(2, 32) + 0.5))"
    )
    return (
        join_null_safe(
            cleaned_df, broadcast_if_small(skewed_df), ["conv_id", "turn"], "left"
        )
        .select("*", *row_digest(["role", "text"]))
        .withColumn(
            "slice", expr(f"coalesce(({position_sql}) div {turns_per_part}, 0)")
        )
    )


def _compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute a 128-bit conversation prefix hash per turn; ``whole`` flags the last turn.

    Each turn is hashed with its position and combined by XOR. The rolling hash can therefore be
    computed independently within each part, with a single carry value for all earlier parts.
    """
    sorted_turns = sort_array(collect_set(struct(*TURN_ORDER_COLUMNS)))
    parts_df = materialize(turns_df.groupBy(*PART_KEY).agg(sorted_turns.alias("turns")))
    conversation_window = Window.partitionBy("conv_id")
    part_order_window = conversation_window.orderBy("block", "slice")
    preceding_window = part_order_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = Window.partitionBy(*PART_KEY).orderBy("position")

    part_offsets_df = parts_df.select(*PART_KEY, size("turns").alias("size")).select(
        *PART_KEY,
        (row_number().over(part_order_window) - 1).alias("part"),
        coalesce(F.sum("size").over(preceding_window), lit(0)).alias("before"),
        F.sum("size").over(conversation_window).alias("total"),
    )
    turn_hashes_df = (
        parts_df.join(part_offsets_df, PART_KEY)
        .select(*part_offsets_df.columns, posexplode("turns").alias("index", "turn"))
        .selectExpr(
            *PART_KEY,
            "part",
            "before + index AS position",
            "before + index + 1 = total AS whole",
            *(
                f"xxhash64(before + index, turn.digest_{half}) AS term_{half}"
                for half in (1, 2)
            ),
        )
    )
    xor_aggs = {half: bit_xor(f"term_{half}") for half in (1, 2)}
    carry_df = (
        turn_hashes_df.groupBy(*PART_KEY)
        .agg(*(xor_agg.alias(f"term_{half}") for half, xor_agg in xor_aggs.items()))
        .withColumns(
            {
                f"carry_{half}": xor_agg.over(preceding_window)
                for half, xor_agg in xor_aggs.items()
            }
        )
        .select(*PART_KEY, "carry_1", "carry_2")
        .fillna({"carry_1": 0, "carry_2": 0})
    )
    prefix_cols = (
        xor_agg.over(running_window)
        .bitwiseXOR(col(f"carry_{half}"))
        .alias(f"prefix_{half}")
        for half, xor_agg in xor_aggs.items()
    )
    return materialize(
        turn_hashes_df.join(carry_df, PART_KEY).select(
            *PART_KEY, "part", "whole", *prefix_cols
        )
    )


def _get_maximal_parts(turns_df: DataFrame) -> DataFrame:
    """Return the parts and ``copies`` count of conversations that are not a prefix of a longer one."""
    prefixes_df = _compute_prefix_hashes(turns_df)
    proper_prefixes_df = (
        prefixes_df.filter("NOT whole").select(*PREFIX_HASH_COLUMNS).distinct()
    )
    maximal_df = (
        prefixes_df.filter("whole")
        .groupBy(*PREFIX_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("copies"))
        .join(proper_prefixes_df, PREFIX_HASH_COLUMNS, "left_anti")
        .select("conv_id", "copies")
    )
    parts_df = prefixes_df.select(*PART_KEY, "part").distinct()
    return parts_df.join(splittable(maximal_df, "conv_id"), "conv_id")


def collapse_snapshots(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Deduplicate snapshots, returning ``conv_id``, ``part``, ``copies`` and each part's ``messages``.

    A conversation is dropped if its roles and texts, in turn order, are a prefix of a longer one.
    Among identical conversations, the smallest id is kept and ``copies`` counts them. Parts are
    numbered from 0, and each covers a range of about ``turns_per_part`` turn numbers.

    Rows with a null ``conv_id`` are dropped, and duplicate rows count once. Distinct turns with the
    same number are all kept, ordered deterministically by content, and turns with a null number
    sort last. A null role becomes ``unknown`` and null text becomes an empty string. Other columns
    are ignored, and empty input returns an empty result.
    """
    partitioned_df = _partition_turns(turns_df, turns_per_part)
    sorted_turns = sort_array(collect_set(struct(*TURN_ORDER_COLUMNS, "role", "text")))
    messages = transform(
        sorted_turns, lambda t: struct(t.role.alias("role"), t.text.alias("text"))
    )
    return (
        partitioned_df.join(_get_maximal_parts(partitioned_df), PART_KEY)
        .groupBy(*PART_KEY, "part", "copies")
        .agg(messages.alias("messages"))
        .drop("block", "slice")
    )


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    """Escape template markers by inserting a space, so that a message cannot inject a turn."""
    for marker in (template.opening, template.closing):
        if len(marker.strip()) > 1:
            escaped = re.sub(r"\S", r"\g<0> ", marker, count=1)
            text = replace(text, lit(marker), lit(escaped))
    return text


def render_conversations(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template, replacing ``messages`` with ``n_turns``, ``text`` and ``trained_spans``.

    Each span covers the text and closing marker of one turn of the trained role. Offsets are
    zero-based, measured in code points and end-exclusive.
    """

    def format_message(message: Column) -> Column:
        role = _escape_markers(message.role, template)
        text = _escape_markers(message.text, template)
        return struct(
            concat(lit(template.opening), role, lit(template.after_role)).alias("head"),
            concat(text, lit(template.closing)).alias("body"),
            (message.role == template.trained_role).alias("trained"),
        )

    def render_turn(turn: Column) -> Column:
        return concat(turn.head, turn.body, lit(template.after_turn))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + length(turn.head)
        end = start + length(turn.body)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + len(template.after_turn)).alias("length"),
            when(turn.trained, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return (
        conversations_df.withColumn("messages", transform("messages", format_message))
        .withColumns(
            {
                "n_turns": size("messages"),
                "text": array_join(transform("messages", render_turn), ""),
                "trained_spans": aggregate(
                    "messages", initial_acc, accumulate_spans, lambda acc: acc.spans
                ),
            }
        )
        .drop("messages")
    )
