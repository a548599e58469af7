"""Tests for strict PII rules against reference regexes and for boosted trees on held-out data.

All addresses and numbers are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from meander.llm.boosting import fit_boosted_trees
from meander.llm.jobs import personal_data_report
from meander.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    collect_records,
    with_conflicting_columns,
)
from tests.support.frames import frame

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)
SENTENCES = [
    ("phone", "please call ", "###-###-####"),
    ("phone", "my phone is ", "##########"),
    ("national_id", "with SSN ", "###-##-####"),
    ("email", "write to ", "kim## [at] example [dot] org"),
    (None, "the order ", "##########"),
    (None, "see invoice ", "###-###-####"),
    (None, "spare part ", "###-##-####"),
]


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) << i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def generate_examples(seed: int, count: int) -> list[tuple[str, list[tuple]]]:
    rng, rows = random.Random(seed), []
    for kind, prefix, template in rng.choices(SENTENCES, k=count):
        text = prefix + re.sub("#", lambda _: str(rng.randrange(10)), template)
        rows.append((f"{text} today", [(kind, len(prefix), len(text))] if kind else []))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(frame(spark, ANNOTATED_SCHEMA, generate_examples(0, 700)))


def test_strict_spans_match_reference_and_are_always_retained(spark):
    rng = random.Random(1)
    fragments = [
        *"@.. -+()😀é\n",
        "a",
        "b.c",
        "x@y.z",
        "1.2",
        "256",
        "007",
        "+49 ",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "+4111111111111111", "0000000001.2.3.4"]
    annotated_df = frame(spark, ANNOTATED_SCHEMA, generate_examples(0, 200))
    report = collect_by_doc_id(
        personal_data_report(documents(spark, enumerate(texts)), annotated_df)
    )
    for doc_id, text in enumerate(texts):
        expected_spans, row = find_strict_spans(text), report[doc_id]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        ), text
        assert [
            span for span in row["spans"].split(",") if span in expected_spans
        ] == expected_spans
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )
    assert all(
        any(row[f"n_{kind}"] for row in report.values()) for kind in REFERENCE_RULES
    )


def test_detects_pii_from_context_in_held_out_texts(spark, model):
    held_out_df = frame(spark, ANNOTATED_SCHEMA, generate_examples(7, 300))
    rows = collect_records(find_personal_data(held_out_df, model))
    is_correct = [
        [{**span, "score": 0} for span in row["personal_data"]]
        == [{**span, "score": 0} for span in row["spans"]]
        for row in rows
    ]
    assert np.mean(is_correct) >= 0.98


def test_margin_expression_matches_fitted_trees(spark):
    features = np.random.default_rng(0).integers(0, 6, (300, 4))
    labels = ((features[:, 0] > 2) ^ (features[:, 3] > 1)).astype(float)
    trees = fit_boosted_trees(features, labels, np.ones(300), trees=15, depth=3)
    features_df = frame(
        spark, "features array<int>", [(row,) for row in features.tolist()]
    )
    margins = [
        row[0] for row in features_df.select(trees.margin(F.col("features"))).collect()
    ]
    assert margins == pytest.approx(trees.margins(features))
    assert ((np.array(margins) > 0) == labels).all()


def test_redaction_handles_edge_case_rows(spark, model):
    adversarial_texts = [
        "7" * 100_000,
        "1 " * 20_000,
        "a" * 100_000 + "@",
        "a@b" + ".c" * 50_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "é a@b.org, " * 3000,
        "please call 202-555-0188 today",
        *adversarial_texts,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (3, "one")]), "personal_data", "kind"
    )
    redacted_df = redact_personal_data(docs_df, model)
    redacted_texts = [row["text"] for row in collect_records(redacted_df)]
    assert redacted_df.columns == docs_df.columns
    assert redacted_texts[: len(EDGE_CASE_TEXTS)] == EDGE_CASE_TEXTS
    assert redacted_texts[len(EDGE_CASE_TEXTS) :][:2] == [
        "é [EMAIL], " * 3000,
        "please call [PHONE] today",
    ]
    assert redacted_texts[-3:] == [adversarial_texts[2], "[EMAIL]", "one"]


def test_applies_only_strict_rules_without_training_examples(spark):
    untrained_model = fit_span_model(
        frame(spark, ANNOTATED_SCHEMA, [(None, None), ("", [])])
    )
    docs_df = documents(spark, [(1, "call 202-555-0188 or a@b.org")])
    assert (
        collect_records(redact_personal_data(docs_df, untrained_model))[0]["text"]
        == "call 202-555-0188 or [EMAIL]"
    )
    assert find_personal_data(documents(spark, []), untrained_model).count() == 0
