"""Adjacency lists for the nodes in one task, stored as arrays for sampling and lookup."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meander.functions.matrices import decompress_numbers, compress_numbers
from meander.session import pickle_modules_by_value

pickle_modules_by_value(__name__)

ADJACENCY_SCHEMA = (
    "part int, nodes binary, degrees binary, targets binary, highs binary"
)

# Sum probabilities as integers so sampling intervals are contiguous regardless of partitioning.
WEIGHT_SCALE = 2.0**52


def pack_adjacency_lists(edges: pa.Table) -> pa.Table:
    """Pack (part, src, dst, weight) edges into one ``ADJACENCY_SCHEMA`` row.

    The input must contain all outgoing edges of each of its source nodes.
    """
    edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
    src, dst, weight = (edges[name].to_numpy() for name in ("src", "dst", "weight"))
    nodes, offsets, degrees = np.unique(src, return_index=True, return_counts=True)
    probs = weight / np.add.reduceat(weight, offsets).repeat(degrees)
    scaled_probs = np.fmax(np.floor(probs * WEIGHT_SCALE), 1).astype(np.uint64)
    # The cumulative sum over all nodes can overflow, but differences within a node stay exact.
    cumulative = scaled_probs.cumsum()
    cumulative -= (cumulative - scaled_probs)[offsets].repeat(degrees)
    cdf = cumulative / np.add.reduceat(scaled_probs, offsets).repeat(degrees)
    arrays = {"nodes": nodes, "degrees": degrees, "targets": dst, "highs": cdf}
    return pa.table(
        {
            "part": edges["part"][:1],
            **{k: [compress_numbers(v)] for k, v in arrays.items()},
        }
    )


class Neighbors:
    """Unpacked ``ADJACENCY_SCHEMA`` rows. A *span* is the [start, end) range of a node's edges."""

    def __init__(self, adjacency: pa.Table) -> None:
        self.nodes = decompress_numbers(adjacency["nodes"])
        self.targets = decompress_numbers(adjacency["targets"])
        self.highs = decompress_numbers(adjacency["highs"]).view(np.float64)
        self._bounds = np.concatenate(
            [[0], decompress_numbers(adjacency["degrees"]), [0]]
        ).cumsum()

    def spans(self, nodes: np.ndarray) -> np.ndarray:
        """Return one (start, end) column per node. Nodes without out-edges get an empty span."""
        indices = (
            pc.index_in(nodes, pa.array(self.nodes))
            .fill_null(len(self.nodes))
            .to_numpy()
        )
        return np.stack([self._bounds[indices], self._bounds[indices + 1]])

    def draw(self, spans: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one neighbour per span by inverse CDF lookup of the given uniform values."""
        return self.targets[_bisect_spans(self.highs, spans, uniforms)]

    def find(self, spans: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the index of the edge to the target for each span, or -1 if there is none."""
        indices = _bisect_spans(self.targets, spans, targets) - 1
        found = indices >= spans[0]
        found[found] = self.targets[indices[found]] == targets[found]
        return np.where(found, indices, -1)


def _bisect_spans(
    values: np.ndarray, spans: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Run a vectorized ``bisect_right`` over all spans. Values must be sorted within each span."""
    low, high = spans.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        start, end = low[active], high[active]
        middle = (start + end) >> 1
        go_right = values[middle] <= queries[active]
        start = np.where(go_right, middle + 1, start)
        end = np.where(go_right, end, middle)
        low[active], high[active] = start, end
        active = active[start < end]
    return low
