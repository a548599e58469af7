"""Test branch selection against a reference tree traversal, and round-trip the chat template.

All conversation turns are synthetic.
"""

import random

from pyspark.sql import functions as F

from meander.llm.chat import (
    TURN_END,
    TURN_START,
    to_reply_chains,
    format_reply_trees,
    extract_masked_texts,
    parse_turns,
)
from meander.llm.tables import SCHEMAS
from tests.llm.texts import EDGE_CASE_TEXTS, collect_records, with_conflicting_columns
from tests.support.frames import frame

MESSAGE_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)


def parse_conversations(conversations) -> dict[tuple, dict]:
    text = F.col("formatted")
    parsed_cols = {
        "turns": parse_turns(text),
        "learned": extract_masked_texts(text, F.col("loss_mask")),
    }
    return {
        (row["conv_id"], row["rank_no"]): row
        for row in collect_records(conversations.withColumns(parsed_cols))
    }


def test_top_branches_match_leaf_to_root_traversal(any_spark):
    rng, rows, expected = random.Random(0), [], {}
    parent_fns = [
        lambda i: i - 1,
        lambda i: 0,
        rng.randrange,
        lambda i: max(0, i - rng.randint(1, 3)),
    ]
    for conv_id, size in enumerate([1, 60, 40, 70, 33, 2, 9, 17]):
        parents = [None, *map(parent_fns[conv_id % 4], range(1, size))]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (conv_id, i, parents[i], "user", str(i), scores[i]) for i in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-sum(scores[i] for i in path) / len(path), -len(path))
        )
        expected |= {(conv_id, rank): path for rank, path in enumerate(paths[:3], 1)}
    messages = with_conflicting_columns(
        frame(any_spark, MESSAGE_SCHEMA, rows), "above", "depth", "rank_no"
    )
    parsed = parse_conversations(format_reply_trees(messages, branches=3))
    actual = {
        key: [int(turn["text"]) for turn in row["turns"]] for key, row in parsed.items()
    }
    assert actual == expected


def test_special_tokens_round_trip_without_injecting_turns(spark):
    rng = random.Random(1)
    fragments = [
        TURN_START,
        TURN_END,
        *"<|&;\n\r\\$😀",
        "lt;",
        "amp;",
        "#10;",
        "assistant",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=i % 12)) for i in range(300)),
    ]
    roles = ["assistant", "user", "assistant", None, f"a\n{TURN_END}&#10;"]
    turns = [(i % 3, i, roles[i % 5], text) for i, text in enumerate(texts)]
    parsed = parse_conversations(
        format_reply_trees(
            to_reply_chains(frame(spark, SCHEMAS["conversations"], turns))
        )
    )
    for conv_id in range(3):
        expected = [
            {"role": role or "", "text": text or ""}
            for *_, role, text in turns[conv_id::3]
        ]
        row = parsed[conv_id, 1]
        assert row["turns"] == expected
        assert row["learned"] == [
            turn["text"] for turn in expected if turn["role"] == "assistant"
        ]
        assert row["formatted"].count("<|") == 2 * len(expected) == 2 * row["n_turns"]


def test_handles_orphans_cycles_and_duplicates(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 3.0),
        (1, 3, 4, "user", "cycle", 9.0),
        (1, 4, 3, "user", "cycle", 9.0),
        (1, 5, 4, "user", "below a cycle", 9.0),
        (2, 1, 1, "user", "its own parent", float("nan")),
        (None, 1, None, "user", "no tree", 0.0),
        (3, None, None, "user", "no id", 0.0),
    ]
    (row,) = collect_records(
        format_reply_trees(frame(spark, MESSAGE_SCHEMA, rows), branches=5)
    )
    assert row["formatted"] == (
        "<|im_start|>user\norphan<|im_end|>\n<|im_start|>assistant\nbetter<|im_end|>\n"
    )
    assert (row["score"], row["loss_mask"]) == (1.5, [{"start": 56, "end": 62}])


def test_tied_and_null_turn_numbers_sort_deterministically(spark):
    turns = [
        (1, None, "user", "d"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
    ]
    chain = to_reply_chains(
        with_conflicting_columns(frame(spark, SCHEMAS["conversations"], turns), "score")
    )
    assert [row["text"] for row in collect_records(chain.orderBy("message_id"))] == [
        "a",
        "b",
        "b",
        "d",
    ]


def test_preserves_turn_order_with_long_conversations_and_ties(any_spark):
    turns = [(1, i // 3, "user", f"{i % 3 // 2} {i // 3}") for i in range(30)]
    turns += [(2, i, "assistant", str(-i)) for i in range(12)]
    turns += [(3, 0, "assistant", "b"), (3, 0, "user", "a"), (4, 7, "user", "alone")]
    df = frame(any_spark, SCHEMAS["conversations"], turns[::-1])
    parsed = parse_conversations(format_reply_trees(to_reply_chains(df)))
    actual = [
        (key[0], *turn.values())
        for key in sorted(parsed)
        for turn in parsed[key]["turns"]
    ]
    assert actual == [(conv_id, role, text) for conv_id, _, role, text in turns]


def test_empty_tables(spark):
    assert format_reply_trees(frame(spark, MESSAGE_SCHEMA, [])).count() == 0
    assert to_reply_chains(frame(spark, SCHEMAS["conversations"], [])).count() == 0
