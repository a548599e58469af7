"""Column expressions to locate, sort, extract and redact spans of text.

A *span* is a struct (kind, start, end, ...) with code point offsets and an exclusive end. All
expressions are row-level, so they require no shuffle, and run in near-linear time in text length.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARS = 40
_SCAN_BLOCK = 256
_PAGE_CHARS = 512


@dataclass(frozen=True)
class Rule:
    """A regex rule that yields the leftmost non-overlapping matches passing an optional check."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        rule_matches = matches(text, self.pattern)
        if self.check:
            rule_matches = F.filter(
                rule_matches, lambda match: self.check(match["value"])
            )
        return F.transform(rule_matches, lambda match: span(F.lit(self.kind), match))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the prefix scan of an integer array, starting from 0. Defaults to a cumulative sum.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(items, F.array(initial), append_next)

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        block_prefixes = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        scans = F.zip_with(blocks, block_prefixes, scan)
        return F.flatten(F.transform(scans, lambda sums: F.slice(sums, 2, _SCAN_BLOCK)))

    return let(let(values, split_into_blocks), scan_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Return (start, end, value, before, after) for each match of ``pattern``.

    ``before`` and ``after`` are up to 40 characters of context, ending at the neighbouring matches.
    The pattern must not match the empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running(lengths),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def build_if_nonempty(values: Column) -> Column:
        match_structs = let(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_if_nonempty)


def span(kind: Column, bounds: Column, score: Column | None = None) -> Column:
    """Build a (kind, start, end, score) struct. Fixed-rule spans are certain, so score is null."""
    return F.struct(
        kind.alias("kind"),
        bounds["start"].alias("start"),
        bounds["end"].alias("end"),
        F.lit(score).cast("double").alias("score"),
    )


def is_certain(found: Column) -> Column:
    return found["score"].isNull()


def sort_array_by(items: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    def add_sort_keys(item: Column) -> Column:
        sort_keys = (sort_key.alias(f"key_{i}") for i, sort_key in enumerate(key(item)))
        return F.struct(*sort_keys, item.alias("item"))

    return F.sort_array(F.transform(items, add_sort_keys))["item"]


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the position of their kind in ``kinds``, then by end."""
    kind_order = F.lit(list(kinds))
    return sort_array_by(
        spans, lambda s: [s["start"], F.array_position(kind_order, s["kind"]), s["end"]]
    )


def with_reach(spans: Column) -> Column:
    """Return (span, reach) for spans sorted by start, where ``reach`` is the max preceding end."""
    max_ends = F.concat(
        F.array(F.lit(0)), running(spans["end"], lambda a, b: F.greatest(a, b))
    )
    return F.zip_with(
        spans,
        F.slice(max_ends, 1, F.size(spans)),
        lambda s, max_end: F.struct(s.alias("span"), max_end.alias("reach")),
    )


def text_range(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def extract_substrings(text: Column, ranges: Column) -> Column:
    """Return the substring for each (start, end) range, or an empty string if end precedes start.

    Seeking to a code point requires a scan from the start, so the text is first split into pages.
    """

    def extract_range(pages: Column, bounds: Column) -> Column:
        length = F.greatest(bounds["end"] - bounds["start"], F.lit(0))
        first_page, n_pages = (
            (value / _PAGE_CHARS).cast("int") for value in (bounds["start"], length)
        )
        page_text = F.array_join(F.slice(pages, first_page + 1, n_pages + 2), "")
        return F.substring(page_text, bounds["start"] % _PAGE_CHARS + 1, length)

    page_array = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return let(
        page_array,
        lambda pages: F.transform(ranges, lambda bounds: extract_range(pages, bounds)),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Spans must be sorted by start.

    Overlapping spans merge into one placeholder with the first span's kind. Null text stays null.
    """

    def build_placeholder(entry: Column) -> Column:
        label = F.format_string("[%s]", F.upper(entry["span"]["kind"]))
        return F.when(entry["span"]["start"] >= entry["reach"], label).otherwise("")

    def rebuild_text(entries: Column) -> Column:
        gaps = F.transform(
            entries, lambda entry: text_range(entry["reach"], entry["span"]["start"])
        )
        segments = F.zip_with(
            extract_substrings(text, gaps),
            entries,
            lambda gap, entry: F.concat(gap, build_placeholder(entry)),
        )
        suffix = F.substr(text, F.array_max(entries["span"]["end"]) + 1)
        return F.concat(F.array_join(segments, ""), suffix)

    def redact_if_nonempty(span_array: Column) -> Column:
        return F.when(
            F.size(span_array) > 0, let(with_reach(span_array), rebuild_text)
        ).otherwise(text)

    return let(spans, redact_if_nonempty)


def span_report_columns(spans: Column, rules: Sequence[Rule]) -> list[Column]:
    """Return columns that summarize sorted spans without exposing the matched text.

    ``n_<kind>`` counts each rule's spans, ``base_sha256`` hashes the list of fixed-rule spans, and
    ``spans`` lists all spans. Lists are serialized as comma-separated ``kind:start:end`` entries.
    """

    def serialize_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda s: s["kind"] == kind)).cast("bigint")

    rule_spans = F.filter(spans, is_certain)
    return [
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in rules),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
