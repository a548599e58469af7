"""A locality-sensitive hashing (LSH) index for word windows within a small edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each
step emits the current word, and a random bit derived from that word and step decides whether to
advance. Walks over similar sequences resynchronize after an edit, so their embeddings are close in
Hamming distance. Each hash table is keyed on a few sampled steps of one walk.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from meander.llm.words import concat_ranges, mix64
from meander.session import pickle_modules_by_value

# End padding, distinct from word symbols, which are odd. Its bit is always 0, so walks stop on it.
_PAD = 0
_SAMPLED_STEPS = 4
_TABLES_PER_WALK = 8
_FILTER_BITS = 24
_TRIALS = 1000
_MAX_WALKS = 512
_VALUES_PER_BATCH = 1 << 20


def to_symbols(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) | 1


@dataclass(frozen=True)
class Embedding:
    """The random parameters of a set of CGK walks and their hash tables.

    ``coins[step, walk]`` is the multiplier that hashes a word to its advance bit, and
    ``samples[walk, table]`` holds the steps sampled for a table's key.
    """

    coins: np.ndarray
    samples: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, seed: int) -> "Embedding":
        """Sample a random embedding.

        A walk advances on half its steps on average, so ``2 * width`` steps roughly cover a window.
        """
        rng = np.random.default_rng([seed, width])
        n_steps = max(2 * width, _SAMPLED_STEPS)
        coins = rng.integers(1 << 32, size=(n_steps, n_walks, 1), dtype=np.uint32) | 1
        samples = rng.random((n_walks, _TABLES_PER_WALK, n_steps)).argsort()[
            ..., :_SAMPLED_STEPS
        ]
        factors = rng.integers(1 << 64, size=(*samples.shape, 1), dtype=np.uint64)
        return cls(coins, samples.copy(), factors)

    @property
    def windows_at_once(self) -> int:
        return max(1, _VALUES_PER_BATCH // (self.coins.size + self.samples.size))

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute each window's hash key per table. The key is 0 if only padding was sampled."""
        n_steps, n_walks, _ = self.coins.shape
        padded = np.pad(windows, [(0, 0), (0, 1)], constant_values=_PAD)
        positions = np.tile(np.arange(len(windows)) * padded.shape[1], (n_walks, 1))
        embedded = np.empty((n_steps, *positions.shape), np.uint32)
        for step, multiplier in enumerate(self.coins):
            embedded[step] = words = padded.take(positions)
            positions += (words * multiplier) >> 31
        sampled = embedded[self.samples, np.arange(n_walks)[:, None, None]]
        return (
            (sampled * self.factors).sum(axis=2).reshape(n_walks * _TABLES_PER_WALK, -1)
        )


@dataclass(frozen=True)
class WindowIndex:
    """The keys of all hash tables in one sorted array. ``owners`` maps each key to its window."""

    embedding: Embedding
    keys: np.ndarray
    owners: np.ndarray
    occupied: "BitFilter"

    @classmethod
    def of(cls, windows: np.ndarray, n_walks: int, seed: int) -> "WindowIndex":
        embedding = Embedding.draw(windows.shape[1], n_walks, seed)
        batch_starts = range(0, len(windows), embedding.windows_at_once)
        keys_by_table = np.hstack(
            [embedding.keys(windows[i : i + batch_starts.step]) for i in batch_starts]
        )
        keys = keys_by_table.ravel()
        order = np.argsort(keys)[np.count_nonzero(keys == 0) :]
        window_ids = (order % len(windows)).astype(np.int32)
        return cls(embedding, keys[order], window_ids, BitFilter.of(keys[order]))

    def lookup(self, symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the distinct (start, indexed window) pairs that collide in at least one table."""
        matches = [np.empty(0, np.int64)]
        for offset in range(0, len(starts), self.embedding.windows_at_once):
            batch = starts[offset : offset + self.embedding.windows_at_once]
            keys = self.embedding.keys(
                symbols[batch[:, None] + np.arange(width)]
            ).ravel()
            probes = np.flatnonzero(self.occupied.may_hold(keys))
            low, high = (
                np.searchsorted(self.keys, keys[probes], side)
                for side in ("left", "right")
            )
            window_ids = self.owners[
                np.repeat(low, high - low) + concat_ranges(high - low)
            ]
            matches.append(
                np.unique(
                    np.repeat(batch[probes % len(batch)], high - low) << 32 | window_ids
                )
            )
        return np.column_stack(np.divmod(np.concatenate(matches), 1 << 32))


@dataclass(frozen=True)
class BitFilter:
    """A single-hash Bloom filter for well-mixed 64-bit values.

    Lookups may return false positives, but never false negatives.
    """

    marks: np.ndarray
    shift: int

    @classmethod
    def of(cls, values: np.ndarray) -> "BitFilter":
        n_bits = min(len(values).bit_length() + 5, _FILTER_BITS)
        bitmap = np.zeros(1 << n_bits, bool)
        bitmap[values >> 64 - n_bits] = True
        return cls(bitmap, 64 - n_bits)

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        return self.marks.take((values >> self.shift).view(np.int64))


def hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes[:-1]) + hashes[1:]


@cache
def walks_for_recall(width: int, edits: int, recall: float, seed: int) -> int:
    """Estimate the number of walks needed to reach ``recall`` by simulating random edits."""
    rng = np.random.default_rng([seed, width, edits])
    originals = to_symbols(rng.integers(1 << 32, size=(_TRIALS, width + edits)))
    edited, positions = originals, np.arange(width + edits)
    for _ in range(edits):
        # At the edit position, a shift of 1 deletes a word, -1 inserts one and 0 substitutes one.
        edit_position = rng.integers(width, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, size=(_TRIALS, 1))
        source_indices = np.clip(
            positions + shift * (positions >= edit_position), 0, positions[-1]
        )
        new_symbols = to_symbols(rng.integers(1 << 32, size=(_TRIALS, 1)))
        shifted = np.take_along_axis(edited, source_indices, axis=1)
        edited = np.where(
            (positions == edit_position) & (shift < 1), new_symbols, shifted
        )

    matched = np.zeros(_TRIALS, bool)
    for n_walks in range(1, _MAX_WALKS + 1):
        embedding = Embedding.draw(width, 1, seed + n_walks)
        original_keys, edited_keys = (
            embedding.keys(rows[~matched, :width]) for rows in (originals, edited)
        )
        matched[~matched] = ((original_keys == edited_keys) & (original_keys != 0)).any(
            axis=0
        )
        if matched.mean() >= recall:
            return n_walks
    raise ValueError(
        f"a recall of {recall} is out of reach with {edits} edits in {width} words"
    )


def substring_edit_distance(text: list[int], pattern: list[int]) -> int:
    """Return the minimum word-level edit distance from ``pattern`` to any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999). One column of the distance matrix is stored as
    two bit vectors, ``vp`` and ``vn``, which mark its positive and negative vertical deltas.
    """
    match_masks: dict[int, int] = {}
    for i, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp = full_mask
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        xv = match_masks.get(word, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance


pickle_modules_by_value(__name__)
