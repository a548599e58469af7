"""Benchmark decontamination: find documents that contain or quote a benchmark item.

Sliding windows sized to the items are embedded and hashed as described in ``edit_index``, and each
collision is verified by the exact edit distance to the full item. A truncated or interrupted item
exceeds the edit limit, so its *passages* (all word n-grams of a fixed length) are indexed in the
same way and must match exactly. A longer *excerpt* may have the same edit rate as a full item.
Excerpts are found by seed-and-extend: if an excerpt with k edits is split into k + 1 segments, at
least one is unchanged, so the edit distance is computed around every such *seed*. Document texts
are never shuffled: the benchmark is sent to the executors in blocks of bounded size.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meander.llm.edit_index import (
    BitFilter,
    WindowIndex,
    to_symbols,
    substring_edit_distance,
    walks_for_recall,
    hash_bigrams,
)
from meander.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    concat_ranges,
    map_texts,
    mix64,
)
from meander.session import pickle_modules_by_value
from meander.sources.scratch import Stored, measure_table, store

_COUNT_FIELDS = ("item_words", "edits", "passages")
_MATCH_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), *((name, pa.int32()) for name in _COUNT_FIELDS)]
)
_MATCHES_TYPE = (
    "array<struct<item_id: bigint, item_words: int, edits: int, passages: int>>"
)

# Item lengths are rounded down to one of these widths, so items of similar length share windows.
_WINDOW_WIDTHS = np.array([*range(2, 9), 10, 12, 14, 17, 20, 24, 29, 35, 42, 50])
# Items with at least this many words are indexed as multiple windows.
_SPLIT_THRESHOLD = 60
# Non-ASCII spaces and punctuation from Latin-1 and the Unicode General Punctuation block.
_UNICODE_PUNCTUATION_PATTERN = "[\u00a0¡«·»¿\u2000-\u206f]"


@dataclass(frozen=True)
class MatchParams:
    """Parameters for matching documents against benchmark items.

    A text contains an item if it matches after editing at most ``max_edit_rate`` of the item's
    words. ``recall`` is the target recall for copies at that edit limit; recall is higher with
    fewer edits, and exact copies are always found. Items shorter than ``min_words`` words match by
    chance and are ignored. A text quotes an item if it has ``passage_words`` consecutive words of
    it, or an excerpt at least 1.5 times that long with an edit rate of at most ``max_edit_rate``.
    Set ``passage_words`` to ``None`` to match only full items. ``block_bytes`` is how much of the
    benchmark is indexed per pass over the documents.
    """

    max_edit_rate: float = 0.15
    recall: float = 0.99
    min_words: int = 5
    passage_words: int | None = 13
    block_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.min_words < _WINDOW_WIDTHS[0]:
            raise ValueError(f"min_words must be at least {_WINDOW_WIDTHS[0]}")
        if self.passage_words is not None and self.passage_words < self.min_words:
            raise ValueError("passage_words must be at least min_words")

    def max_edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(np.round(lengths * self.max_edit_rate, 9)).astype(int)


@dataclass(frozen=True)
class _WindowIndex:
    """Index of same-width windows, with each window's item and its word offset in that item."""

    width: int
    edits: int
    items: np.ndarray
    offsets: np.ndarray
    index: WindowIndex


@dataclass(frozen=True)
class _SeedIndex:
    """Index of the items' n-grams of ``width`` words.

    ``prints`` holds the sorted fingerprints and ``firsts`` their start positions. ``shapes`` lists
    the (length, max edits) of the excerpts to search for around a seed.
    """

    width: int
    shapes: list[tuple[int, int]]
    prints: np.ndarray
    firsts: np.ndarray


@dataclass(frozen=True)
class _Texts:
    """A batch of tokenized texts. ``known`` is the cumulative count of benchmark bigram hits."""

    words: Words
    hashes: np.ndarray
    symbols: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bigram_filter: BitFilter) -> "_Texts":
        words = _normalize_and_tokenize(texts)
        # Pad because, after deletions, the matching window may extend past the end of its text.
        hashes = np.pad(words.hashes(), (0, _WINDOW_WIDTHS[-1]))
        cumulative_hits = np.cumsum(
            np.append(False, bigram_filter.may_hold(hash_bigrams(hashes))),
            dtype=np.int32,
        )
        return cls(words, hashes, to_symbols(hashes), cumulative_hits)

    def hopeful(self, width: int, max_edits: int) -> np.ndarray:
        """Return the starts of candidate windows that may be within ``max_edits`` of an item span.

        An edit changes at most two bigrams, so a window with too few benchmark bigrams cannot
        match any item and can skip the index lookup.
        """
        n_bigrams = width - 1
        hit_counts = self.known[n_bigrams:] - self.known[: -n_bigrams or None]
        return np.flatnonzero(
            hit_counts[: self.words.bounds[-1]] >= n_bigrams - 2 * max_edits
        )

    def shared_seeds(self, seed_index: _SeedIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of each seed match in these texts and in the items."""
        starts = self.hopeful(seed_index.width, 0)
        fingerprints = _compute_fingerprints(self.hashes, starts, seed_index.width)
        low, high = (
            np.searchsorted(seed_index.prints, fingerprints, side)
            for side in ("left", "right")
        )
        match_indices = np.repeat(low, high - low) + concat_ranges(high - low)
        return np.repeat(starts, high - low), seed_index.firsts[match_indices]

    def collisions(self, windows: _WindowIndex) -> np.ndarray:
        """Return a (start, indexed window, text) row for each collision with an indexed window."""
        candidate_starts = self.hopeful(windows.width, windows.edits)
        hits = windows.index.lookup(self.symbols, candidate_starts, windows.width)
        return np.column_stack([hits, self.words.text_of(hits[:, 0])])


@dataclass(frozen=True)
class _BenchmarkBlock:
    """An indexed block of benchmark items. ``hashes`` holds their concatenated word hashes."""

    ids: list[int | None]
    hashes: np.ndarray
    bounds: np.ndarray
    max_edits: np.ndarray
    pairs: BitFilter
    by_width: list[_WindowIndex]
    passages: _WindowIndex | None
    seeds: _SeedIndex | None

    def search(self, texts: pa.Array) -> pa.Array:
        batch = _Texts.of(texts, self.pairs)
        distances = self._whole_items(batch)
        passage_counts = self._quoted_passages(batch)
        matches = [[] for _ in range(len(texts))]
        matched_pairs = distances.keys() | passage_counts.keys()
        for text, item in matched_pairs | self._edited_excerpts(batch, matched_pairs):
            counts = (
                len(self._words(item)),
                distances.get((text, item)),
                passage_counts[text, item],
            )
            matches[text].append((self.ids[item], *counts))
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _words(self, item: int) -> np.ndarray:
        return self.hashes[self.bounds[item] : self.bounds[item + 1]]

    def _whole_items(self, batch: _Texts) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each (text, item) pair with a full-item match."""
        candidate_starts = defaultdict(list)
        for windows in self.by_width:
            starts, window_ids, texts = batch.collisions(windows).T
            positions = starts - windows.offsets[window_ids] - batch.words.bounds[texts]
            hits = np.column_stack([texts, windows.items[window_ids], positions])
            for text, item, position in hits.tolist():
                candidate_starts[text, item].append(position)
        distances = {}
        for (text, item), positions in candidate_starts.items():
            distance = self._fewest_edits(
                batch.hashes[batch.words.span(text)], item, positions
            )
            if distance <= self.max_edits[item]:
                distances[text, item] = distance
        return distances

    def _quoted_passages(self, batch: _Texts) -> Counter[tuple[int, int]]:
        """Count the distinct passages shared by each (text, item) pair."""
        if self.passages is None:
            return Counter()
        starts, window_ids, texts = batch.collisions(self.passages).T
        passage_starts = (
            self.bounds[self.passages.items[window_ids]]
            + self.passages.offsets[window_ids]
        )
        is_match = starts + self.passages.width <= batch.words.bounds[texts + 1]
        for offset in range(self.passages.width):
            is_match &= (
                batch.hashes[starts + offset] == self.hashes[passage_starts + offset]
            )
        texts, window_ids = np.divmod(
            np.unique((texts << 32 | window_ids)[is_match]), 1 << 32
        )
        return Counter(
            zip(texts.tolist(), self.passages.items[window_ids].tolist(), strict=True)
        )

    def _edited_excerpts(
        self, batch: _Texts, matched_pairs: set[tuple[int, int]]
    ) -> set[tuple[int, int]]:
        """Return the (text, item) pairs with a fuzzy excerpt match, excluding ``matched_pairs``."""
        matches = set()
        if self.seeds is None:
            return matches
        starts, seed_starts = batch.shared_seeds(self.seeds)
        texts, items = (
            batch.words.text_of(starts),
            np.searchsorted(self.bounds, seed_starts, "right") - 1,
        )
        is_unmatched = ~np.isin(
            texts << 32 | items, [text << 32 | item for text, item in matched_pairs]
        )
        starts, seed_starts, texts, items = (
            array[is_unmatched] for array in (starts, seed_starts, texts, items)
        )
        for length, max_edits in self.seeds.shapes:
            for seed_offset in self.seeds.width * np.arange(max_edits + 1):
                excerpt_starts = seed_starts - seed_offset
                lows = np.maximum(
                    starts - seed_offset - max_edits, batch.words.bounds[texts]
                )
                highs = np.minimum(
                    starts - seed_offset + length + max_edits,
                    batch.words.bounds[texts + 1],
                )
                is_candidate = (excerpt_starts >= self.bounds[items]) & (
                    excerpt_starts + length <= self.bounds[items + 1]
                )
                is_candidate &= (
                    batch.known[highs - 1] - batch.known[lows]
                    >= length - 1 - 2 * max_edits
                )
                candidates = np.column_stack(
                    [texts, items, excerpt_starts, lows, highs]
                )[is_candidate]
                for text, item, excerpt_start, low, high in candidates.tolist():
                    if (text, item) not in matches:
                        excerpt = self.hashes[
                            excerpt_start : excerpt_start + length
                        ].tolist()
                        if (
                            substring_edit_distance(
                                batch.hashes[low:high].tolist(), excerpt
                            )
                            <= max_edits
                        ):
                            matches.add((text, item))
        return matches

    def _fewest_edits(
        self, text_hashes: np.ndarray, item: int, starts: list[int]
    ) -> int:
        """Return the minimum edit distance from the item to the text spans around ``starts``."""
        pattern = self._words(item).tolist()
        margin = 2 * self.max_edits[item]
        spans: list[list[int]] = []
        for start in sorted(starts):
            if not spans or start - margin > spans[-1][1]:
                spans.append([max(start - margin, 0), 0])
            spans[-1][1] = start + len(pattern) + margin
        return min(
            substring_edit_distance(text_hashes[low:high].tolist(), pattern)
            for low, high in spans
        )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, params: MatchParams = MatchParams()
) -> DataFrame:
    """Find the benchmark items, given as (item_id, text), that each document contains or quotes.

    Returns one (doc_id, item_id, item_words, edits, passages) row per match. ``edits`` is the edit
    distance to the full item, or null if the document only quotes it. ``passages`` counts the
    item's distinct passages that appear verbatim in the document; an edited excerpt may have none.

    Matching ignores punctuation and uses Unicode case folding. Null texts, empty texts and empty
    tables on either side produce no matches. Duplicate rows yield one result, chosen by fewest
    edits and then most passages. Null ids are reported as null. Other columns are ignored.
    """
    sort_key = F.expr("struct(edits IS NULL, edits, -passages, item_words)")
    best_match = F.min_by(F.struct(*_COUNT_FIELDS), sort_key).alias("closest")
    matches = (
        _find_matches(docs, benchmark, params)
        .frame.groupBy("doc_id", "item_id")
        .agg(best_match)
    )
    return matches.select("doc_id", "item_id", "closest.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, params: MatchParams = MatchParams()
) -> DataFrame:
    """Drop rows whose own text contains or quotes a benchmark item, preserving all columns."""
    matches = _find_matches(docs, benchmark, params)
    contaminated = matches.derived(
        matches.frame.select("doc_id", "text_hash").distinct()
    ).for_join()
    ids_match = docs["doc_id"].eqNullSafe(contaminated["doc_id"])
    return docs.join(
        contaminated,
        ids_match & (F.xxhash64(docs["text"]) == contaminated["text_hash"]),
        "anti",
    )


def _find_matches(docs: DataFrame, benchmark: DataFrame, params: MatchParams) -> Stored:
    items = (
        benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    )
    n_blocks = max(1, math.ceil(measure_table(items).size / params.block_bytes))

    def search_block(block_id: int) -> Stored:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        matches = map_texts(
            _build_index(block_items.toArrow(), params).search, _MATCHES_TYPE, 4 << 20
        )
        return store(
            docs.select(
                "doc_id", F.xxhash64("text").alias("text_hash"), F.inline(matches)
            )
        )

    parts = [search_block(block_id) for block_id in range(n_blocks)]
    all_matches = reduce(DataFrame.unionByName, (part.frame for part in parts))
    return Stored(
        all_matches,
        sum(part.rows for part in parts),
        sum(part.size for part in parts),
        {},
    )


def _normalize_and_tokenize(texts: pa.Array) -> Words:
    casefolded = pa.array(
        [text.casefold() for text in texts.to_pylist()], pa.large_string()
    )
    return Words.of(
        pc.replace_substring_regex(casefolded, _UNICODE_PUNCTUATION_PATTERN, " "),
        PUNCTUATION_SPLIT_TABLE,
    )


def _build_index(items: pa.Table, params: MatchParams) -> _BenchmarkBlock:
    """Index one window per item, or several for a long item.

    By the pigeonhole principle, at least one window has no more than its share of the edits.
    """
    words = _normalize_and_tokenize(items["text"].combine_chunks())
    hashes, lengths = words.hashes(), words.counts
    max_edits = params.max_edits(lengths)
    n_windows = 1 + lengths // _SPLIT_THRESHOLD
    widths = _WINDOW_WIDTHS[
        np.searchsorted(_WINDOW_WIDTHS, lengths // n_windows, "right") - 1
    ]
    widths[lengths < params.min_words] = 0

    def index_windows(width: int) -> _WindowIndex:
        item_indices = np.flatnonzero(widths == width)
        window_items = np.repeat(item_indices, n_windows[item_indices])
        offsets = width * concat_ranges(n_windows[item_indices])
        windows = to_symbols(
            hashes[(words.bounds[window_items] + offsets)[:, None] + np.arange(width)]
        )
        edits = int((max_edits // n_windows)[item_indices].max())
        n_walks = walks_for_recall(width, edits, params.recall, params.seed)
        return _WindowIndex(
            width,
            edits,
            window_items,
            offsets,
            WindowIndex.of(windows, n_walks, params.seed),
        )

    return _BenchmarkBlock(
        items["item_id"].to_pylist(),
        hashes,
        words.bounds,
        max_edits,
        BitFilter.of(hash_bigrams(hashes)),
        [index_windows(width) for width in np.unique(widths[widths > 0]).tolist()],
        _index_passages(words, hashes, params),
        _index_seeds(words, hashes, params),
    )


def _index_passages(
    words: Words, hashes: np.ndarray, params: MatchParams
) -> _WindowIndex | None:
    """Index each item's distinct passages. Equal windows always collide, so one walk is enough."""
    width = params.passage_words
    if width is None or not (words.counts >= width).any():
        return None
    counts = np.maximum(words.counts - width + 1, 0)
    items = np.repeat(np.arange(len(counts)), counts)
    offsets = concat_ranges(counts)
    windows = hashes[(words.bounds[items] + offsets)[:, None] + np.arange(width)]
    fingerprints = reduce(
        lambda acc, word: mix64(acc) + word, windows.T, items.astype(np.uint64)
    )
    _, unique_indices = np.unique(fingerprints, return_index=True)
    index = WindowIndex.of(to_symbols(windows[unique_indices]), 1, params.seed)
    return _WindowIndex(width, 0, items[unique_indices], offsets[unique_indices], index)


def _index_seeds(
    words: Words, hashes: np.ndarray, params: MatchParams
) -> _SeedIndex | None:
    """Index the seeds of the items that are long enough for an edited excerpt.

    An excerpt of twice the minimum length splits into shorter ones, at least one of which has the
    same or a lower edit rate. Below that, only the shortest length for each edit limit is needed.
    """
    if params.passage_words is None:
        return None
    min_length = math.ceil(1.5 * params.passage_words)
    edit_limits, extra_words = np.unique(
        params.max_edits(np.arange(min_length, 2 * min_length)), return_index=True
    )
    shapes = list(
        zip((min_length + extra_words).tolist(), edit_limits.tolist(), strict=True)
    )
    width = max(1, min(length // (max_edits + 1) for length, max_edits in shapes))
    counts = np.where(words.counts >= min_length, words.counts - width + 1, 0)
    seed_starts = np.repeat(words.bounds[:-1], counts) + concat_ranges(counts)
    fingerprints = _compute_fingerprints(hashes, seed_starts, width)
    order = np.argsort(fingerprints)
    return _SeedIndex(width, shapes, fingerprints[order], seed_starts[order])


def _compute_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute a 64-bit fingerprint of the ``width`` words at each start position."""
    columns = (hashes[starts + offset] for offset in range(width))
    return reduce(lambda acc, word: mix64(acc) + word, columns)


pickle_modules_by_value(__name__)
