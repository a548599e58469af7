"""Tests for quality metrics against reference counts and for the cutoffs' false rejection bound."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from meander.llm.quality import RiskControl, evaluate_quality
from meander.llm.tables import SCHEMAS, read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    collect_records,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.frames import frame


def make_labels_df(spark, pairs):
    return frame(
        spark, SCHEMAS["labels"], [(doc_id, quality, None) for doc_id, quality in pairs]
    )


def reference_quality_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigram_starts: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[i : i + 3]), []).append(i)
    is_repeated = np.zeros(len(words), bool)
    for i in (
        start
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
    ):
        is_repeated[i : i + 3] = True
    num_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 100 * is_repeated.sum() > 50 * len(words)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        is_repeated.sum(),
        failed,
        not failed,
    )


def make_uppercase_text(seed: int, uppercase_ratio: float) -> str:
    words = generate_words(seed, 100)
    num_uppercase = round(100 * uppercase_ratio)
    return " ".join(
        [word.upper() for word in words[:num_uppercase]] + words[num_uppercase:]
    )


def test_metrics_and_filtering_on_unlabelled_edge_case_rows(any_spark):
    rng = random.Random(0)
    fragments = ["a ", "A ", "é😀 ", "b\n", "\n", " \n", "#|", "\r", "c  "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(150)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, " ".join(generate_words(0, 50)))]
    docs_df = with_conflicting_columns(
        documents(any_spark, rows), "kept", "key", "n_words", "stratum"
    )
    result_df = evaluate_quality(docs_df, make_labels_df(any_spark, [])).documents
    column_names = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    expected = [
        (doc_id, *reference_quality_counts(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(result_df.select(column_names.split())), expected
    )


def test_false_rejections_are_bounded_per_stratum_when_classes_overlap(spark):
    rng, rows, true_labels = random.Random(1), [], {}
    for lang, mean_ratio, size in (
        ("aa", 0.1, 6000),
        (None, 0.4, 6000),
        ("rare", 0.1, 60),
    ):
        for _ in range(size):
            doc_id, is_good = len(rows), rng.random() < 0.4
            uppercase_ratio = min(
                max(rng.gauss(mean_ratio + 0.12 * (not is_good), 0.05), 0), 1
            )
            rows.append((doc_id, make_uppercase_text(doc_id, uppercase_ratio), lang))
            true_labels[doc_id] = int(is_good)
    label_rows = [
        *list(true_labels.items())[::2],
        (1, None),
        (0, true_labels[0]),
        (None, 1),
        (10**9, 0),
    ]
    risk = RiskControl(max_false_rejection=0.05)
    result = evaluate_quality(
        documents(spark, rows), make_labels_df(spark, label_rows), risk=risk
    )

    cutoffs = {row["stratum"]: row for row in collect_records(result.cutoffs)}
    assert set(cutoffs) == {"aa", None}
    held_out_rows = [
        row for row in collect_records(result.documents) if row["doc_id"] % 2
    ]
    for stratum, cutoff in cutoffs.items():
        assert cutoff["false_rejections"] <= cutoff["allowed_rejections"]
        assert cutoff["allowed_rejections"] < 0.05 * cutoff["holdout_good"]
        stratum_rows = [row for row in held_out_rows if row["stratum"] == stratum]
        assert (
            np.mean([row["kept"] for row in stratum_rows if true_labels[row["doc_id"]]])
            >= 0.95
        )
        assert (
            np.mean(
                [row["kept"] for row in stratum_rows if not true_labels[row["doc_id"]]]
            )
            < 0.55
        )
    assert all(row["kept"] for row in held_out_rows if row["stratum"] == "rare")


def test_predicts_held_out_sample_labels(spark, large_sample_dir):
    docs_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    predictions = collect_by_doc_id(
        evaluate_quality(docs_df, labels_df.where(~is_held_out)).documents
    )
    held_out = [
        (row["quality"], predictions[row["doc_id"]])
        for row in collect_records(labels_df.where(is_held_out))
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for is_good, row in held_out
                if is_good and not row["base_failed"]
            ]
        )
        > 0.98
    )
    assert np.mean([row["kept"] for is_good, row in held_out if not is_good]) < 0.05


def test_empty_tables(spark):
    result = evaluate_quality(documents(spark, []), make_labels_df(spark, [(1, 1)]))
    assert result.documents.count() == result.cutoffs.count() == 0
