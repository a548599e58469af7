"""Tests for automata against equivalent regexes and for license templates on synthetic notices."""

import random
import re

import pyarrow.parquet as pq
import pytest

from meander.llm.jobs import license_report
from meander.llm.licenses import Automaton, scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    bare_words_of,
    collect_by_doc_id,
    documents,
    collect_records,
    with_conflicting_columns,
)

REFERENCE_PHRASES = {
    "mit": ["under", "the", "mit", "license"],
    "apache-2": ["apache", "license", "version", "2"],
    "cc-by-nc": ["cc", "by", "nc"],
}


def test_automaton_matches_equivalent_regex():
    template = "A, b <<beginOptional>>c <<beginOptional>>a<<endOptional>><<endOptional>> b <<var>> c"
    automaton = Automaton.compile(template, max_replaced_words=3)
    rng = random.Random(0)
    for _ in range(3000):
        letters = "ab" + "".join(rng.choices("abc", k=rng.randrange(9)))
        match_lengths = [
            n for n in range(11) if re.fullmatch("ab(ca?)?b.{1,3}c", letters[:n])
        ]
        match = automaton.match(letters)
        assert (match and match[0]) == min(match_lengths, default=None), letters


@pytest.mark.parametrize(
    "template",
    [
        "one",
        "a <<var>> b",
        "a b <<beginOptional>> c",
        "a b <<endOptional>>",
        "a b <<other>>",
        "",
    ],
)
def test_rejects_invalid_templates(spark, template):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [("broken", template)])


def test_mandatory_words_must_match_exactly(spark):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of these "
        "FONTS to deal in the Fonts without restriction, including without limitation the rights "
        "to use, copy,\n * modify, merge, publish, distribute, sublicense, and/or sell copies"
    )
    cases = {
        grant: ["mit-opening"],
        grant.replace("free of charge", "for a fee"): [],
        grant.replace("these FONTS", "word " * 17): [],
        "under the GNU General Public License, version 3.": ["gpl-3"],
        "under the terms of the GNU Lesser General Public License as published by the Free Software"
        " Foundation; either version 2.1": ["lgpl-2.1"],
        "under the GNU General Public License as published by me, version 3": [],
        "ends under the MIT": [],
        "license begins the next text": [],
    }
    rows = collect_records(
        scan_licenses(documents(spark, enumerate(cases)).coalesce(1))
    )
    matches_per_doc = [row["licenses"]["matches"] for row in rows]
    assert [
        [match["label"] for match in matches] for matches in matches_per_doc
    ] == list(cases.values())
    assert matches_per_doc[0][0]["score"] == pytest.approx(
        1 - 3 / len(bare_words_of(grant))
    )


def test_full_license_label_requires_complete_text(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
    AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
    "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
    SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
    THE POSSIBILITY OF SUCH DAMAGE."""
    third_clause = """3. Neither the name of the copyright holder nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific prior written
    permission."""
    # The modified license terms are synthetic test data.
    cases = {
        mit: ["mit"],
        mit.replace("conditions:", "conditions: No commercial use."): ["mit-opening"],
        mit.replace("Software, and to", "Software to schools only, and to"): [
            "mit-opening"
        ],
        bsd.format(""): ["bsd-2-clause"],
        bsd.format("").replace("DISCLAIMED", "GRANTED"): ["bsd-2-clause-opening"],
        bsd.format(third_clause): ["bsd-3-clause"],
        bsd.format(f"{third_clause} 4. No commercial use."): ["bsd-3-clause-opening"],
    }
    rows = collect_records(scan_licenses(documents(spark, enumerate(cases))))
    matches_per_doc = [row["licenses"]["matches"] for row in rows]
    assert [
        [match["label"] for match in matches] for matches in matches_per_doc
    ] == list(cases.values())
    assert matches_per_doc[0][0]["n_words"] == len(bare_words_of(mit))


def test_report_finds_all_phrase_occurrences_in_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "CC BY-NC",
        "cc",
        "by",
        "under the",
        "MIT_license",
        "Apache License,\nVersion",
        "2.0",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=size % 30)) for size in range(300)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (3, "one")]), "licenses"
    )
    assert scan_licenses(docs_df).count() == len(texts) + 1
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    report = collect_by_doc_id(license_report(spark, str(tmp_path)))
    for doc_id, words in enumerate(map(bare_words_of, texts)):
        occurrences = [
            (start, label)
            for start in range(len(words))
            for label, phrase in REFERENCE_PHRASES.items()
            if words[start : start + len(phrase)] == phrase
        ]
        labels = ",".join(sorted({label for _, label in occurrences}))
        assert report[doc_id] == {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_base": len(occurrences),
            "first_word": occurrences[0][0] if occurrences else None,
            "last_word": occurrences[-1][0] if occurrences else None,
            "base_labels": labels,
            "labels": labels,
            "score": float(bool(occurrences)),
        }


def test_empty_tables_and_null_text(spark):
    assert collect_records(scan_licenses(documents(spark, []))) == []
    (row,) = collect_records(scan_licenses(documents(spark, [(1, None)])))
    assert row["licenses"] == {"n_words": 0, "matches": []}
