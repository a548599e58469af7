"""Shingles, MinHash signatures and their comparison in blocks, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from meander.llm.binomial import binomial_critical_value
from meander.llm.words import Words, concat_ranges, sizes_to_offsets, mix64
from meander.session import pickle_modules_by_value

_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class JoinParams:
    """Texts are linked if their sets of ``shingle_words``-grams have this Jaccard ``threshold``.

    Candidates agree in all ``band_width`` values of one of the ``bands``; by default a pair at the
    threshold fails to with a chance of 5 in a million. They are compared ``values_per_look`` at a
    time, and dropped once their chance of reaching the threshold is at most ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 6
    values_per_look: int = 24
    tolerance: float = 1e-6
    seed: int = 0

    @property
    def values(self) -> int:
        return self.bands * self.band_width

    def hopeless_matches(self, compared: int) -> int:
        """The most matching values, of so many compared, with which a pair is dropped.

        With a uniform prior, m matches make the similarity Beta(m + 1, compared - m + 1). Its mass
        above the threshold equals P(Binomial(compared + 1, threshold) <= m).
        """
        return binomial_critical_value(compared + 1, self.threshold, self.tolerance)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles, and how many each text has. A shorter text is one shingle."""
    words = Words.of(texts)
    spaced = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    hashes = spaced[:-width]
    for step in range(1, width):
        hashes = mix64(hashes) + spaced[step : step - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    firsts = words.bounds[:-1] + width * np.arange(len(texts))
    return hashes[np.repeat(firsts, counts) + concat_ranges(counts)], counts


def compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, params: JoinParams
) -> np.ndarray:
    """For each text, 16 bits of its least shingle under each of the random orders."""
    factors = np.random.default_rng(params.seed).integers(
        1 << 32, size=params.values, dtype="u4"
    )
    values = (mix64(hashes) >> 32).astype(np.uint32) | 1
    firsts = sizes_to_offsets(counts)[:-1][counts > 0]
    least = np.zeros((params.values, len(counts)), np.uint32)
    least[:, counts > 0] = [
        np.minimum.reduceat(values * factor, firsts) for factor in factors | 1
    ]
    return (least.T >> 1).astype(np.uint16)


def find_candidate_pairs(
    signed: np.ndarray, split: int, params: JoinParams
) -> np.ndarray:
    """Which rows share a band and survive pruning (BayesLSH; Satuluri and Parthasarathy, 2012).

    The rows before ``split`` are paired with the others, or with each other if there are no others.
    The result is a square matrix that is true only above its diagonal.
    """
    bands = np.zeros((params.bands, len(signed)), np.uint64)
    for at in range(params.band_width):
        bands = mix64(bands + signed[:, at :: params.band_width].T)
    other = split % len(signed)
    left, right = np.nonzero(
        (bands[:, :split, None] == bands[:, None, other:]).any(axis=0)
    )
    left, right = left[left < right + other], right[left < right + other] + other

    matches = np.zeros(len(left), np.int32)
    for first in range(0, params.values, params.values_per_look):
        look = signed[:, first : first + params.values_per_look].copy()
        matches += np.count_nonzero(
            look.take(left, axis=0) == look.take(right, axis=0), axis=1
        )
        alive = matches > params.hopeless_matches(first + look.shape[1])
        left = left[alive]
        right = right[alive]
        matches = matches[alive]
        if not len(left):
            break
    promising = np.zeros((len(signed), len(signed)), bool)
    promising[left, right] = True
    return promising


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a shingle and a text that has it, by shingle. Texts must have words."""
    hashes, counts = shingles(texts, width)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    owners = np.repeat(np.arange(len(texts)), counts)[order]
    distinct = np.append(
        True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    )
    return hashes[distinct], owners[distinct]


def find_majority_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """The shingles that over half of the texts have: for near copies, those of their original."""
    hashes, holders = np.unique(build_shingle_sets(texts, width)[0], return_counts=True)
    return hashes[2 * holders > len(texts)]


def find_clique_around(
    centre: np.ndarray, texts: pa.Array, params: JoinParams
) -> np.ndarray:
    """Which texts are so close to a set of shingles that any two such texts are linked.

    If two texts together miss m of the centre's c shingles and add e others, their similarity is at
    least (c - m) / (c + e). That reaches t if m + t * e <= (1 - t) * c, of which each may use half.
    """
    hashes, owners = build_shingle_sets(texts, params.shingle_words)
    inside = np.isin(hashes, centre)
    held, added = (
        np.bincount(owners[part], minlength=len(texts)) for part in (inside, ~inside)
    )
    cost = len(centre) - held + params.threshold * added
    return 2 * cost < (1 - params.threshold) * len(centre)


def pairwise_jaccard(texts: pa.Array, width: int) -> np.ndarray:
    """The exact Jaccard similarity of every two of these texts, which all have words."""
    hashes, owners = build_shingle_sets(texts, width)
    is_new = np.append(True, hashes[1:] != hashes[:-1])
    sizes = np.bincount(owners, minlength=len(texts))

    is_shared = ~(is_new & np.append(is_new[1:], True))
    columns = np.cumsum(is_new[is_shared]) - 1
    owners = owners[is_shared]
    common = np.zeros((len(texts), len(texts)))
    for first in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_BATCH):
        some = slice(*np.searchsorted(columns, [first, first + _SHINGLES_PER_BATCH]))
        incidence = np.zeros((len(texts), _SHINGLES_PER_BATCH), np.float32)
        incidence[owners[some], columns[some] - first] = 1
        common += incidence @ incidence.T
    return common / (sizes[:, None] + sizes - common)


def find_connected_groups(pairs: np.ndarray) -> Iterator[np.ndarray]:
    """The groups of rows that the true cells of a square matrix connect."""
    adjacent = pairs | pairs.T
    unseen = adjacent.any(axis=0)
    while unseen.any():
        layers = [np.flatnonzero(unseen)[:1]]
        while len(layers[-1]):
            unseen[layers[-1]] = False
            layers.append(np.flatnonzero(adjacent[layers[-1]].any(axis=0) & unseen))
        yield np.concatenate(layers)


pickle_modules_by_value(__name__)
