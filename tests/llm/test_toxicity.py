"""Tests for the toxicity classifier chain on held-out labels. The abusive texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meander.llm.tables import read_table
from meander.llm.toxicity import (
    ChainParams,
    drop_toxic,
    fit_toxicity_chain,
    score_toxicity,
    split_by_seed_words,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    collect_records,
    with_conflicting_columns,
)
from tests.support.frames import frame

LABEL_SCHEMA = "doc_id bigint, rude int, menacing int, toxic int"


def category_columns() -> dict:
    return {name: F.col(name) for name in ("rude", "menacing", "toxic")}


@pytest.fixture(scope="module")
def training(spark):
    doc_rows, label_rows = [], []
    for doc_id in range(600):
        rude = int(doc_id % 7 == 0)
        menacing = int(doc_id % 11 == 0)
        words = (
            generate_words(doc_id, 40, 400) + ["blörg!"] * rude + ["Zapzap"] * menacing
        )
        doc_rows.append((doc_id, " ".join(words)))
        label_rows.append((doc_id, rude, menacing, rude | menacing))
    doc_rows += [doc_rows[0], (700, None), (701, "unlabelled"), (None, "no id")]
    label_rows += [
        label_rows[1],
        (700, 0, 0, 0),
        (701, None, 1, 1),
        (None, 1, 1, 1),
        (999, 1, 1, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, doc_rows), "toxic", "fold", "answers"
    )
    return docs_df, with_conflicting_columns(
        frame(spark, LABEL_SCHEMA, label_rows), "text", "fold"
    )


@pytest.fixture(scope="module")
def chain(training):
    return fit_toxicity_chain(*training, category_columns())


def test_distinguishes_categories_and_uses_them_in_final_classifier(spark, chain):
    texts = ["BLÖRG", "a zapzap", " ".join(generate_words(9999, 40, 400))]
    scored_rows = collect_records(
        score_toxicity(documents(spark, enumerate(texts)), chain)
    )
    predictions = [
        [prob > 0.5 for prob in row["toxicity"].values()] for row in scored_rows
    ]
    assert predictions == [
        [True, False, True],
        [False, True, True],
        [False, False, False],
    ]
    assert (chain.links["toxic"].weights[-2:] > 1).all()


def test_keeps_edge_case_rows_and_drops_long_toxic_text(spark, chain):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "fine"),
        (50, "calm " * 100_000 + "blörg"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "toxicity")
    clean_df = drop_toxic(docs_df, chain)
    assert clean_df.columns == docs_df.columns
    assert [(row["doc_id"], row["text"]) for row in collect_records(clean_df)] == rows[
        :-1
    ]


def test_capped_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    params = ChainParams(max_examples=300)
    model = fit_toxicity_chain(docs_df, labels_df, category_columns(), params)
    repartitioned_model = fit_toxicity_chain(
        docs_df.repartition(7), labels_df.repartition(3), category_columns(), params
    )
    assert model.terms == repartitioned_model.terms
    assert np.array_equal(
        model.links["toxic"].weights, repartitioned_model.links["toxic"].weights
    )


def test_predicts_held_out_sample_labels(spark, large_sample_dir):
    docs_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_toxicity_chain(
        docs_df, labels_df.where(~is_held_out), split_by_seed_words()
    )
    scores = collect_by_doc_id(
        score_toxicity(docs_df, model).select("doc_id", "toxicity.toxic")
    )
    held_out = [
        (row["toxic"], scores[row["doc_id"]]["toxic"])
        for row in collect_records(labels_df.where(is_held_out))
    ]
    assert np.mean([prob >= 0.5 for toxic, prob in held_out if toxic]) >= 0.9
    assert np.mean([prob >= 0.5 for toxic, prob in held_out if not toxic]) <= 0.02


def test_generalizes_from_few_examples_in_each_sample_language(
    spark, sample_dir, large_sample_dir
):
    small_tables, large_tables = (
        [read_table(spark, data_dir, name) for name in ("documents", "labels")]
        for data_dir in (sample_dir, large_sample_dir)
    )
    model = fit_toxicity_chain(*small_tables, split_by_seed_words())
    held_out_df = (
        large_tables[0]
        .join(small_tables[0], "text", "anti")
        .join(large_tables[1], "doc_id")
    )
    flag_rate_expr = F.avg((F.col("toxicity.toxic") >= 0.5).cast("int"))
    flag_rates = (
        score_toxicity(held_out_df, model)
        .groupBy("lang", "toxic")
        .agg(flag_rate_expr)
        .collect()
    )
    assert len(flag_rates) == 8
    for lang, toxic, flag_rate in flag_rates:
        assert flag_rate > 0.5 if toxic else flag_rate <= 0.02, lang


def test_retains_examples_and_rare_terms_for_low_resource_language(spark):
    texts = [
        [*generate_words(doc_id, 30, 50), *["blörg"] * (doc_id % 10 == 0)]
        for doc_id in range(1000)
    ]
    rows = [(doc_id, " ".join(words), "en") for doc_id, words in enumerate(texts)]
    rows += [
        (doc_id, "ta ko mi" + " grr" * (doc_id % 10 == 0), "xx")
        for doc_id in range(1000, 1030)
    ]
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(doc_id, 0, 0, int(doc_id % 10 == 0)) for doc_id in range(1030)],
    )
    params = ChainParams(max_examples=200)
    model = fit_toxicity_chain(
        documents(spark, rows), labels_df, category_columns(), params
    )
    held_out_df = documents(spark, enumerate(["mi ta", "ko grr", "blörg"]))
    assert list(collect_by_doc_id(drop_toxic(held_out_df, model))) == [0]


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "anything")])
    labels_df = frame(spark, LABEL_SCHEMA, [])
    untrained_model = fit_toxicity_chain(docs_df, labels_df, category_columns())
    assert drop_toxic(docs_df, untrained_model).count() == 1
    assert drop_toxic(documents(spark, []), untrained_model).count() == 0
