"""Detect license text with word-level automata compiled from SPDX-style templates.

Matching ignores ASCII case, punctuation and whitespace; required words must match exactly. A
vectorized prefilter finds the few positions where a template could start, and automata run only
at those positions.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meander.llm.license_templates import NOTICES, OPENING_SUFFIX, PHRASES
from meander.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    map_texts,
    lookup_word_indices,
    make_struct_array,
)
from meander.session import pickle_modules_by_value

_ANY_WORD = None
_MATCH_ARROW_TYPE = pa.struct(
    [
        ("template", pa.int32()),
        ("label", pa.string()),
        ("first_word", pa.int64()),
        ("n_words", pa.int64()),
        ("score", pa.float64()),
    ]
)
_SCAN_TYPE = (
    "n_words bigint, matches array<struct<"
    "template: int, label: string, first_word: bigint, n_words: bigint, score: double>>"
)


@dataclass(frozen=True)
class Automaton:
    """A nondeterministic finite automaton (NFA) over words.

    State ``s`` consumes ``expected[s]`` and transitions to ``s + 1``; state ``len(expected)``
    accepts. ``reachable[s]`` is the epsilon closure of ``s``: the states reachable by skipping
    optional regions.
    """

    expected: list[str | None]
    reachable: list[frozenset[int]]

    @classmethod
    def compile(cls, template: str, max_replaced_words: int) -> "Automaton":
        """Compile a template into an automaton.

        Optional regions may nest. A replaceable region matches 1 to ``max_replaced_words`` words.
        """
        expected, epsilon_edges, optional_starts = [], [], []
        for part in re.split(r"(<<.*?>>)", template):
            if part == "<<beginOptional>>":
                optional_starts.append(len(expected))
            elif part == "<<endOptional>>" and optional_starts:
                epsilon_edges.append((optional_starts.pop(), len(expected)))
            elif part.startswith("<<var"):
                var_end = len(expected) + max_replaced_words
                epsilon_edges += [
                    (state, var_end) for state in range(len(expected) + 1, var_end)
                ]
                expected += [_ANY_WORD] * max_replaced_words
            elif part.startswith("<<"):
                raise ValueError(f"unexpected markup {part}")
            else:
                expected += (
                    Words.of(pa.array([part]), PUNCTUATION_SPLIT_TABLE)
                    .strings()
                    .to_pylist()
                )
        if optional_starts:
            raise ValueError("an optional region isn't closed")

        reachable = [frozenset([state]) for state in range(len(expected) + 1)]
        for state, target in sorted(epsilon_edges, reverse=True):
            reachable[state] |= reachable[target]
        return cls(expected, reachable)

    def openings(self) -> set[tuple[str, str]]:
        """Return the word bigrams that a match can start with."""
        words = [*self.expected, _ANY_WORD]
        bigrams = {
            (words[first], words[second])
            for first in self.reachable[0]
            for second in self.reachable[min(first + 1, len(self.expected))]
        }
        if any(_ANY_WORD in bigram for bigram in bigrams):
            raise ValueError(
                "a template must begin with two words that aren't replaceable"
            )
        return bigrams

    def match(self, words: Iterable[str]) -> tuple[int, int] | None:
        """Return (length, literal word count) for the shortest accepted prefix, or None."""
        literal_counts = dict.fromkeys(self.reachable[0], 0)
        for length, word in enumerate(words, 1):
            transitions = (
                (count + (self.expected[state] == word), target)
                for state, count in literal_counts.items()
                if self.expected[state] in (word, _ANY_WORD)
                for target in self.reachable[state + 1]
            )
            literal_counts = {target: count for count, target in sorted(transitions)}
            if len(self.expected) in literal_counts:
                return length, literal_counts[len(self.expected)]
            if not literal_counts:
                break
        return None


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = PHRASES + NOTICES,
    max_replaced_words: int = 16,
) -> DataFrame:
    """Add a ``licenses`` struct column with each text's ``n_words`` and template ``matches``.

    ``templates`` holds (label, template) pairs. Each match has the ``template`` index, its
    ``label``, the zero-based ``first_word``, ``n_words`` and a ``score``, the fraction of those
    words that matched literally. Matches are ordered by first word and may overlap.

    Rows are scanned independently, including duplicates, and null texts are treated as empty. Other
    columns pass through, but an existing ``licenses`` column is overwritten.

    An ``-opening`` match is dropped when the full license matches at the same position.
    """
    labels = [label for label, _ in templates]
    automata = [
        Automaton.compile(template, max_replaced_words) for _, template in templates
    ]
    # The trailing empty string is a sentinel for out-of-vocabulary words (index -1).
    vocabulary = [
        *sorted({word for nfa in automata for word in nfa.expected if word}),
        "",
    ]
    word_to_id = {word: i for i, word in enumerate(vocabulary)}
    templates_by_bigram: dict[int, list[int]] = {}
    for template_id, automaton in enumerate(automata):
        for first, second in automaton.openings():
            templates_by_bigram.setdefault(
                word_to_id[first] * len(vocabulary) + word_to_id[second], []
            ).append(template_id)

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        ids = lookup_word_indices(pa.array(vocabulary), words.strings()).astype(
            np.int64
        ) % len(vocabulary)
        bigrams = ids[:-1] * len(vocabulary) + ids[1:]
        starts = np.flatnonzero(np.isin(bigrams, list(templates_by_bigram)))
        matches = [[] for _ in range(len(texts))]
        for start, text_index in zip(starts, words.text_of(starts), strict=True):
            text_span, rows = words.span(text_index), []
            for template_id in templates_by_bigram[bigrams[start]]:
                if match := automata[template_id].match(
                    vocabulary[i] for i in ids[start : text_span.stop]
                ):
                    length, n_literal = match
                    row = (
                        template_id,
                        labels[template_id],
                        start - text_span.start,
                        length,
                        n_literal / length,
                    )
                    rows.append(row)
            redundant_labels = {label + OPENING_SUFFIX for _, label, *_ in rows}
            matches[text_index] += [
                row for row in rows if row[1] not in redundant_labels
            ]
        return make_struct_array(
            n_words=words.counts, matches=pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))
        )

    return docs.withColumn("licenses", map_texts(scan_batch, _SCAN_TYPE))


pickle_modules_by_value(__name__)
