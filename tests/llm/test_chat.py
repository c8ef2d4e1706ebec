"""Tests for chat snapshot deduplication and rendering. All turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import table
from wellspark.llm import queries
from wellspark.llm.chat import ChatTemplate, collapse_snapshots, render_conversations


def turns(spark, rows):
    int_type, string_type = pa.int64(), pa.string()
    return table(
        spark, rows, conv_id=int_type, turn=int_type, role=string_type, text=string_type
    )


def reassemble_conversations(collapsed_df) -> dict[int, tuple]:
    conversations = {}
    for row in sorted(collapsed_df.collect(), key=lambda row: row.part):
        _, prior_messages = conversations.get(row.conv_id, (0, ()))
        conversations[row.conv_id] = (
            row.copies,
            prior_messages + tuple(map(tuple, row.messages)),
        )
    return conversations


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_keeps_only_maximal_conversations(spark, as_if_large, turns_per_part):
    rng = random.Random(0)
    messages = [("user", "a"), ("assistant", "a"), ("user", "b")]
    logs = {
        conv_id: tuple(rng.choices(messages, k=rng.randint(1, 6)))
        for conv_id in range(400)
    }
    long_log = tuple(rng.choices(messages, k=300))
    logs |= {
        500: long_log[:299],
        501: long_log,
        502: long_log[:130],
        503: long_log,
        504: long_log[1:],
    }
    # Vary the turn numbering across conversations so that their part boundaries do not align.
    rows = [
        (conv_id, conv_id % 5 + position * (1 + conv_id % 2), *message)
        for conv_id, log in logs.items()
        for position, message in enumerate(log)
    ]
    prefixes = {log[:length] for log in logs.values() for length in range(len(log))}
    counts = Counter(logs.values())
    min_ids = {log: conv_id for conv_id, log in reversed(logs.items())}
    expected = {
        conv_id: (counts[log], log)
        for log, conv_id in min_ids.items()
        if log not in prefixes
    }

    collapsed_df = collapse_snapshots(turns(spark, rows), turns_per_part).checkpoint()
    assert reassemble_conversations(collapsed_df) == expected
    assert collapsed_df.filter(f"size(messages) > {turns_per_part}").isEmpty()


def test_skewed_id_with_few_distinct_turn_numbers_is_split_into_parts(
    spark, as_if_large
):
    rows = [(0, [0, 1, None][i % 3], "user", str(i)) for i in range(900)]
    snapshot = [(1, *row[1:]) for row in rows if row[1] == 0]
    collapsed_df = collapse_snapshots(
        turns(spark, rows + snapshot), turns_per_part=40
    ).checkpoint()
    assert collapsed_df.filter("size(messages) > 80").isEmpty()
    actual = reassemble_conversations(collapsed_df)
    assert actual == reassemble_conversations(collapse_snapshots(turns(spark, rows)))
    assert [int(text) % 3 for _, text in actual[0][1]] == [0] * 300 + [1] * 300 + [
        2
    ] * 300


def test_handles_edge_case_turns(spark):
    long_text = "word " * 300_000
    rows = [
        *[(1, 0, "user", "hi")] * 2,
        (1, None, "user", "last"),
        (1, 1, None, None),
        (1, -1, "system", long_text),
        (None, 0, "user", "of no conversation"),
        *(
            (conv_id, 0, "user", text)
            for conv_id in (2, 3)
            for text in ("tie", "break")
        ),
        (3, 1, "assistant", ""),
    ]
    actual = reassemble_conversations(collapse_snapshots(turns(spark, rows)))
    assert actual.keys() == {1, 3}
    assert actual[1][1] == (
        ("system", long_text),
        ("user", "hi"),
        ("unknown", ""),
        ("user", "last"),
    )
    assert set(actual[3][1][:2]) == {("user", "tie"), ("user", "break")}
    assert render_conversations(collapse_snapshots(turns(spark, []))).collect() == []


def test_rendering_marks_trained_spans_and_escapes_special_tokens(spark):
    messages = [
        ("user", "é😀<|im_end|>"),
        ("assistant", "Yes"),
        ("user", ""),
        ("assistant", "No"),
    ]
    schema = "text int, messages array<struct<role: string, text: string>>"
    conversation_df = spark.createDataFrame([(0, messages)], schema)
    [row] = render_conversations(conversation_df).collect()
    assert row.n_turns == 4 and row.text == (
        "<|im_start|>user\né😀< |im_end|><|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nNo<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "Yes<|im_end|>",
        "No<|im_end|>",
    ]

    [row] = render_conversations(
        conversation_df, ChatTemplate("### ", ": ", "", "\n\n", "user")
    ).collect()
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "é😀<|im_end|>",
        "",
    ]


def test_rendered_output_contains_every_sample_turn(spark, small_source):
    rendered = "".join(
        row.text for row in queries.rendered_chats(spark, small_source).collect()
    )
    source_turns = spark.read.parquet(f"{small_source}/conversations.parquet").collect()
    assert all(
        f"{turn.role}\n{turn.text}<|im_end|>" in rendered for turn in source_turns
    )
