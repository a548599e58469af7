"""Tests for tokenization, word hashing, binomial tails and span expressions."""

import math
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meander.llm.binomial import binomial_critical_value
from meander.llm.spans import redact_spans, running
from meander.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    Words,
    iter_text_chunks,
)
from tests.llm.texts import bare_words_of, words_of
from tests.support.frames import frame

TEXTS = st.lists(st.text("aB1 \n\x0b.é😀\x00\x1f", max_size=30), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_match_reference_and_map_one_to_one_to_hashes(texts):
    for split_table, tokenize in (
        (WHITESPACE_SPLIT_TABLE, words_of),
        (PUNCTUATION_SPLIT_TABLE, bare_words_of),
    ):
        words = Words.of(pa.array(["skipped", *texts])[1:], split_table)
        tokens, hashes = words.strings().to_pylist(), words.hashes().tolist()
        assert [tokens[words.span(i)] for i in range(len(texts))] == list(
            map(tokenize, texts)
        )
        assert (
            len(set(zip(tokens, hashes, strict=True)))
            == len(set(tokens))
            == len(set(hashes))
        )


def test_chunking_preserves_text_boundaries_and_order():
    texts = ["a" * size for size in (0, 5, 30, 0, 2, 2, 9)]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), 8)]
    assert len(chunks) > 1 and sum(chunks, []) == texts


@pytest.mark.parametrize("trials", [0, 1, 25, 86, 400])
@pytest.mark.parametrize("rate, level", [(0.05, 0.0125), (0.8, 1e-6), (0.5, 0.3)])
def test_binomial_critical_value_matches_exact_cdf(trials, rate, level):
    pmf = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(trials + 1)
    )
    expected = sum(tail <= level for tail in accumulate(pmf)) - 1
    assert binomial_critical_value(trials, rate, level) == expected


def test_running_sums_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    df = frame(spark, "items array<int>", [(items,) for items in arrays])
    sums = [row[0] for row in df.select(running(F.col("items"))).collect()]
    assert sums == [list(accumulate(items)) for items in arrays]


def test_merges_overlapping_spans_into_one_placeholder(spark):
    text = "😀" * 600 + "abcdefghij"
    spans = [
        ("x", 600, 604),
        ("y", 601, 602),
        ("y", 603, 605),
        ("z", 605, 606),
        ("x", 608, 609),
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    df = frame(spark, schema, [(text, spans), ("plain", []), (None, [])])
    results = [
        row[0]
        for row in df.select(redact_spans(F.col("text"), F.col("spans"))).collect()
    ]
    assert results == ["😀" * 600 + "[X][Z]gh[X]j", "plain", None]
