"""The words of many texts at once, as flat arrays, for the steps that run inside tasks."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from meander.session import pickle_modules_by_value

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    """A byte translation that lowers A to Z and turns every separator into a space."""
    before = string.ascii_uppercase + separators
    return bytes.maketrans(
        before.encode(), string.ascii_lowercase.ljust(len(before)).encode()
    )


WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


@dataclass(frozen=True)
class Words:
    """Word ``w`` is ``data[offsets[w]:offsets[w + 1]]``; text ``t`` has those of ``span(t)``."""

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cut: bytes = WHITESPACE_SPLIT_TABLE) -> "Words":
        """Split texts, none of them null, into words with A to Z in lower case."""
        line = b" ".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b""]
        ).translate(cut)
        in_word = np.frombuffer(line, np.uint8) != _SPACE
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        bounds = np.searchsorted(
            starts, sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        )
        return cls(line.translate(None, b" "), sizes_to_offsets(ends - starts), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def span(self, text: int) -> slice:
        return slice(self.bounds[text], self.bounds[text + 1])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each of these words belongs to."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def strings(self) -> pa.Array:
        buffers = pa.py_buffer(self.offsets.astype(np.int32)), pa.py_buffer(self.data)
        return pa.StringArray.from_buffers(len(self.offsets) - 1, *buffers)

    def hashes(self) -> np.ndarray:
        """64 bits for each word: the sum of a hash of each of its eight-byte pieces."""
        lengths = np.diff(self.offsets)
        pieces = (lengths + 7) >> 3
        skipped = 8 * concat_ranges(pieces)
        remaining = (np.repeat(lengths, pieces) - skipped).view(np.uint64)
        at_every_byte = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        values = at_every_byte[np.repeat(self.offsets[:-1], pieces) + skipped]
        values <<= 64 - 8 * np.minimum(remaining, 8)
        totals = sizes_to_offsets(mix64(mix64(values) + remaining))
        return np.diff(totals[sizes_to_offsets(pieces)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of so many consecutive runs starts, and then where the last one ends."""
    ends = np.cumsum(sizes)
    return np.concatenate([np.zeros(1, ends.dtype), ends])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ..., size - 1 for one size after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers; the constants are SplitMix64's."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Each word's place in the vocabulary, or -1."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_text_chunks(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``size`` bytes, which bound the memory of a task."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // size
    cuts = [0, *(np.flatnonzero(np.diff(starts)) + 1), len(texts)]
    return (texts[first:last] for first, last in pairwise(cuts))


def text_or_empty() -> Column:
    """The ``text`` column, with null read as empty."""
    return F.coalesce("text", F.lit(""))


def map_texts(
    function: Callable[[pa.Array], pa.Array], returns: str, chunk_bytes: int = 1 << 20
) -> Column:
    """A column computed from ``whole_text`` by a function with one result for each text."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [function(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )
        # Workers outlive their tasks, and Arrow would keep its peak memory through later stages.
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(apply, returns)(text_or_empty())


pickle_modules_by_value(__name__)
