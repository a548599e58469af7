"""Tests for running the pipeline stages in sequence. Insults and credentials are synthetic."""

from corpus_pipeline import STAGES, run
from meander.llm.tables import read_table
from meander.sources.scratch import store
from tests.llm.texts import (
    EDGE_CASE_TABLES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_words,
    collect_records,
    with_conflicting_columns,
    words_of,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows

BENCHMARK_ITEM = " ".join(generate_words(-1000, 30))
TOXIC_DOC_IDS = set(range(0, 200, 10))
COPIES, LEAKS, SECRET = {300, 301}, {302}, 303


def write_synthetic_corpus(spark, data_dir) -> str:
    texts = {
        doc_id: " ".join(
            generate_words(doc_id, 80) + ["idiot"] * (doc_id in TOXIC_DOC_IDS)
        )
        for doc_id in range(200)
    }
    texts |= {
        300: texts[1],
        301: f"{texts[2]} again",
        302: f"quoting {BENCHMARK_ITEM} here",
    }
    texts |= {
        SECRET: "with password=hunter2hunter2 inside",
        **dict(enumerate(EDGE_CASE_TEXTS, 400)),
    }
    doc_rows = [
        (doc_id, text, "en", ["a", "b", None][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    label_rows = [(doc_id, 1, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(150)]
    return write_corpus(
        spark,
        data_dir,
        documents=[*doc_rows, doc_rows[3]],
        labels=label_rows,
        benchmark=[(0, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_synthetic_corpus(spark, tmp_path)
    docs_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "toxic", "digest", "key"
    )
    for (_, stage), removed_ids in zip(
        STAGES[:-1], [TOXIC_DOC_IDS, COPIES, LEAKS, set()], strict=True
    ):
        output_df = store(stage(spark, docs_df, data_dir)).frame
        assert output_df.columns == docs_df.columns
        assert (
            set(collect_by_doc_id(docs_df)) - set(collect_by_doc_id(output_df))
            == removed_ids
        )
        docs_df = output_df
    assert docs_df.count() == len(collect_by_doc_id(docs_df))
    redacted = collect_by_doc_id(docs_df)[SECRET]
    assert (redacted["text"], redacted["n_chars"]) == ("with [ASSIGN] inside", 20)


def test_final_mix_excludes_filtered_documents_and_secrets(spark, tmp_path):
    blocks = collect_records(run(spark, write_synthetic_corpus(spark, tmp_path)))
    assert {block["source"] for block in blocks} == {"a", "b", None}
    assert all(
        (TOXIC_DOC_IDS | COPIES | LEAKS).isdisjoint(block["doc_ids"])
        for block in blocks
    )
    assert not any("hunter2" in block["text"] for block in blocks)


def test_all_stages_handle_nulls_and_duplicate_keys(any_spark, tmp_path):
    data_dir = write_corpus(any_spark, tmp_path, **EDGE_CASE_TABLES)
    docs_df = with_conflicting_columns(
        read_table(any_spark, data_dir, "documents"), "row", "copy", "TEXT_HASH"
    )
    for _, stage in STAGES[:-1]:
        docs_df = store(stage(any_spark, docs_df, data_dir)).frame
    remaining_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))
    ]
    assert remaining_ids == [None, None, None, *range(len(EDGE_CASE_TEXTS)), 20, 21]
    blocks = collect_records(STAGES[-1][1](any_spark, docs_df, data_dir))
    assert sum(block["n_words"] for block in blocks) == sum(
        len(words_of(row["text"])) for row in collect_records(docs_df)
    )
    assert [block["doc_ids"] for block in blocks if block["source"] is None] == [
        [20]
    ] * 3


def test_empty_tables(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path)).count() == 0
