"""Tests for benchmark decontamination against reference edit distances and n-gram overlap."""

import random
from dataclasses import replace

import pytest

from meander.llm.decontamination import (
    MatchParams,
    drop_contaminated,
    find_benchmark_items,
)
from meander.llm.edit_index import substring_edit_distance
from meander.llm.jobs import contamination_report
from meander.llm.tables import SCHEMAS, read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    bare_words_of,
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import frame


def reference_edit_distance(text: list, item: list) -> int:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def count_shared_ngrams(text: list[str], item: list[str], width: int = 13) -> int:
    text_ngrams, item_ngrams = (
        set(zip(*(words[i:] for i in range(width)))) for words in (text, item)
    )
    return len(text_ngrams & item_ngrams)


def has_excerpt(text: list[str], item: list[str]) -> bool:
    """Return whether the text contains 20+ consecutive item words with at most 15% edits."""
    return any(
        substring_edit_distance(text, item[start : start + size]) <= size * 15 // 100
        for size in range(20, len(item) + 1)
        for start in range(len(item) - size + 1)
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        num_removed, inserted = rng.choice([(1, []), (0, ["new"]), (1, ["other"])])
        pos = rng.randrange(len(words))
        words[pos : pos + num_removed] = inserted
    return words


def make_benchmark_df(spark, rows):
    return frame(spark, SCHEMAS["benchmark"], rows)


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(500):
        text, item = (
            rng.choices(range(3), k=rng.randint(min_length, 80))
            for min_length in (0, 1)
        )
        assert substring_edit_distance(text, item) == reference_edit_distance(
            text, item
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 6000])
def test_meets_recall_at_max_edits_without_false_positives(spark, block_bytes):
    rng = random.Random(1)
    items = [generate_words(size, size) for size in [*range(5, 64, 2), 130, 250]]
    rows = []
    expected_full = set()
    expected_passages = set()
    for doc_id in range(800):
        item_id = doc_id % len(items)
        item = items[item_id]
        max_edits = len(item) * 15 // 100
        edited = apply_random_edits(item, max_edits + 3 * (doc_id % 5 == 0), rng)
        prefix, suffix = (
            generate_words(1000 + 2 * doc_id + i, rng.choice([0, 20])) for i in (0, 1)
        )
        rows.append((doc_id, " ".join(prefix + edited + suffix)))
        if (
            edits := reference_edit_distance(prefix + edited + suffix, item)
        ) <= max_edits:
            expected_full.add((doc_id, item_id, len(item), edits))
        if num_passages := count_shared_ngrams(prefix + edited + suffix, item):
            expected_passages.add((doc_id, item_id, num_passages))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    params = replace(MatchParams(), block_bytes=block_bytes)
    matches = collect_sorted_rows(
        find_benchmark_items(documents(spark, rows), benchmark_df, params)
    )
    full_matches = {match[:4] for match in matches if match[3] is not None}
    assert full_matches <= expected_full
    assert len(full_matches) >= params.recall * len(expected_full)
    matched_pairs = {match[:2] for match in full_matches | expected_passages}
    for doc_id, text in rows:
        item_id = doc_id % len(items)
        if (doc_id, item_id) not in matched_pairs and has_excerpt(
            text.split(), items[item_id]
        ):
            expected_passages.add((doc_id, item_id, 0))
    assert {
        (*match[:2], match[4]) for match in matches if match[4] or match[3] is None
    } == expected_passages


@pytest.mark.parametrize("width", [5, 13, 70])
def test_finds_truncated_and_split_items_by_ngram_overlap(spark, width):
    rng = random.Random(width)
    items = [
        generate_words(1, 200),
        generate_words(2, 160),
        generate_words(3, 300, vocabulary=3),
        ["again"] * 400,
    ]
    texts = [items[0][:100] + generate_words(4, 90) + items[0][100:], ["again"] * 100]
    for i in range(150):
        start = rng.randrange(80)
        excerpt = items[i % 3][start : start + width + rng.randint(-2, 2)]
        texts.append(generate_words(10 + i, i % 2 * 30) + excerpt)
    # These adjacent documents would form a matching n-gram if concatenated.
    texts += [items[1][:2], items[1][2:width]]
    expected = [
        (doc_id, item_id, len(item), None, num_passages)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (num_passages := count_shared_ngrams(text, item, width))
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts))).coalesce(1)
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    params = MatchParams(passage_words=width)
    assert (
        collect_sorted_rows(find_benchmark_items(docs_df, benchmark_df, params))
        == expected
    )
    clean_by_id = collect_by_doc_id(drop_contaminated(docs_df, benchmark_df, params))
    assert 30 < len(clean_by_id) and set(clean_by_id) == set(range(len(texts))) - {
        row[0] for row in expected
    }


def test_fuzzy_excerpt_search_matches_brute_force(spark):
    # The corrupted excerpts are synthetic test data.
    rng = random.Random(2)
    item = generate_words(0, 50)
    texts = [["other" if i % 10 == 9 else word for i, word in enumerate(item[10:40])]]
    for i in range(300):
        start = rng.randrange(25)
        size = rng.randint(17, 40)
        excerpt = apply_random_edits(item[start : start + size], rng.randint(2, 8), rng)
        texts.append(
            generate_words(i + 1, i % 2 * 5) + excerpt + generate_words(i + 500, i % 3)
        )
    exact_ids = {
        doc_id for doc_id, text in enumerate(texts) if count_shared_ngrams(text, item)
    }
    fuzzy_ids = {doc_id for doc_id, text in enumerate(texts) if has_excerpt(text, item)}
    assert (
        0 in fuzzy_ids - exact_ids
        and len(fuzzy_ids - exact_ids) > 50
        and len(fuzzy_ids | exact_ids) < 280
    )
    docs_df = documents(spark, enumerate(map(" ".join, texts))).coalesce(1)
    matches_df = find_benchmark_items(
        docs_df, make_benchmark_df(spark, [(7, " ".join(item))])
    )
    assert set(collect_by_doc_id(matches_df)) == exact_ids | fuzzy_ids


def test_passage_matching_can_be_disabled(spark):
    item = generate_words(0, 40)
    docs_df = documents(spark, [(1, " ".join(item)), (2, " ".join(item[:20]))])
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(item))])
    matches_df = find_benchmark_items(
        docs_df, benchmark_df, MatchParams(passage_words=None)
    )
    assert collect_sorted_rows(matches_df) == [(1, 7, 40, 0, 0)]


def test_matching_ignores_case_and_unicode_punctuation(spark):
    item = 'l\'été über größe años οδός привет - "fin"'
    variants = [
        item.upper(),
        item.title(),
        "l’été\u00a0über größe… años οδός привет — «fin»",
    ]
    docs_df = documents(
        spark, enumerate([*variants, "l'ete uber grosse anos odos privet fin"])
    )
    matches_df = find_benchmark_items(docs_df, make_benchmark_df(spark, [(7, item)]))
    assert collect_sorted_rows(matches_df) == [
        (doc_id, 7, 8, 0, 0) for doc_id in range(len(variants))
    ]


def test_edge_case_rows(any_spark):
    item = " ".join(generate_words(0, 20))
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, "no id but six words here"),
    ]
    contaminated_rows = [
        (50, "x " * 50_000 + item),
        (51, item.upper().replace(" ", "!! ")),
        (None, item),
    ]
    contaminated_rows += [
        (52, "No id, but six words here."),
        (52, "No id, but six words here."),
    ]
    contaminated_rows += [(50, item[:-20])]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (51, "same id"),
        (None, "clean"),
        (60, item[:50]),
        (61, item[50:]),
    ]
    docs_df = with_conflicting_columns(
        documents(any_spark, clean_rows + contaminated_rows),
        "item_id",
        "text_hash",
        "edits",
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(any_spark, items), "doc_id"
    )

    matches = collect_sorted_rows(find_benchmark_items(docs_df, benchmark_df))
    assert matches == [
        (None, 1, 20, 0, 8),
        (50, 1, 20, 0, 8),
        (51, 1, 20, 0, 8),
        (52, None, 6, 0, 0),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert set(collect_sorted_rows(clean_df.select("doc_id", "text"))) == set(
        clean_rows
    )


def test_empty_tables(spark):
    doc_rows = [(1, "some words that are here")]
    items = [(1, "some words that are here")]
    assert (
        drop_contaminated(
            documents(spark, doc_rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_benchmark_items(
            documents(spark, []), make_benchmark_df(spark, items)
        ).count()
        == 0
    )


def test_finds_benchmark_items_in_sample_data(spark, sample_dir):
    def load_normalized_texts(table_name: str) -> dict[int, str]:
        rows = read_table(spark, sample_dir, table_name).collect()
        return {row[0]: f" {' '.join(bare_words_of(row['text']))} " for row in rows}

    items = load_normalized_texts("benchmark")
    report = collect_by_doc_id(contamination_report(spark, sample_dir))
    for doc_id, text in load_normalized_texts("documents").items():
        exact_item_ids = {item_id for item_id, item in items.items() if item in text}
        assert exact_item_ids <= set(report[doc_id]["item_ids"])
        assert bool(exact_item_ids) == (report[doc_id]["min_edits"] == 0)
    assert 0 < sum(row["contaminated"] for row in report.values()) < 50


def test_flags_all_sample_documents_with_ngram_overlap(spark, large_sample_dir):
    def load_ngrams(table_name: str) -> dict[int, zip]:
        rows = read_table(spark, large_sample_dir, table_name).collect()
        texts = {row[0]: bare_words_of(row["text"].casefold()) for row in rows}
        return {
            key: zip(*(words[i:] for i in range(13))) for key, words in texts.items()
        }

    benchmark_ngrams = set().union(*load_ngrams("benchmark").values())
    overlap_ids = {
        doc_id
        for doc_id, ngrams in load_ngrams("documents").items()
        if not benchmark_ngrams.isdisjoint(ngrams)
    }
    flagged = collect_by_doc_id(
        contamination_report(spark, large_sample_dir).where("contaminated")
    )
    full_match_ids = {
        doc_id for doc_id, row in flagged.items() if row["min_edits"] is not None
    }
    assert overlap_ids and set(flagged) == overlap_ids | full_match_ids
