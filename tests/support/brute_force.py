"""Python/NumPy reference implementations of graphs, walk distributions and embedding metrics."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from meander.params import WalkParams

# node -> out-neighbor -> weight
Neighbors = dict[int, dict[int, float]]


def build_graph(
    edges: Iterable[tuple], directed: bool = True, max_degree: int | None = None
) -> Neighbors:
    """Build a weighted adjacency map from rows that start with (src, dst, weight)."""
    entries_by_node = defaultdict(set)
    for src, dst, weight, *_ in edges:
        entries_by_node[src].add((dst, weight))
        if not directed:
            entries_by_node[dst].add((src, weight))
    graph = {node: Counter() for node in entries_by_node}
    for node, entries in entries_by_node.items():
        for dst, weight in sorted(entries, key=lambda entry: (-entry[1], entry[0]))[
            :max_degree
        ]:
            graph[node][dst] += weight
    return graph


def get_pairs(graph: Neighbors) -> list[tuple[int, int]]:
    return [(src, dst) for src, neighbors in graph.items() for dst in neighbors]


def get_nodes(graph: Neighbors) -> set[int]:
    return {node for pair in get_pairs(graph) for node in pair}


def move_kind(graph: Neighbors, prev: int, candidate: int) -> str:
    return (
        "return"
        if candidate == prev
        else "near" if candidate in graph[prev] else "outward"
    )


def transition_probabilities(
    graph: Neighbors, prev: int | None, cur: int, params: WalkParams
) -> dict[int, float]:
    """Return the probability of each next node. No p/q bias applies if ``prev`` is None."""
    divisors = {"return": params.p, "near": 1, "outward": params.q}
    weights = {
        node: (
            weight if prev is None else weight / divisors[move_kind(graph, prev, node)]
        )
        for node, weight in graph.get(cur, {}).items()
    }
    total = sum(weights.values())
    return {node: weight / total for node, weight in weights.items()}


def expected_counts(graph: Neighbors, params: WalkParams) -> tuple[dict, dict]:
    """Return expected move counts in retained walks by (position, src, dst) and (position, kind)."""
    pairs = get_pairs(graph)
    edge_index = {pair: index for index, pair in enumerate(pairs)}
    transitions = [
        (
            edge_index[prev, cur],
            edge_index[cur, node],
            prob,
            move_kind(graph, prev, node),
        )
        for prev, cur in pairs
        for node, prob in transition_probabilities(graph, prev, cur, params).items()
    ]
    transitions = np.array(
        transitions, [("came", int), ("goes", int), ("chance", float), ("kind", "U7")]
    )
    in_edges = transitions["came"]
    out_edges = transitions["goes"]
    probs = transitions["chance"]
    kind_masks = {
        kind: transitions["kind"] == kind for kind in ("return", "near", "outward")
    }

    initial_probs = {
        node: transition_probabilities(graph, None, node, params) for node in graph
    }
    visits = [
        np.array([params.num_walks * initial_probs[src][dst] for src, dst in pairs])
    ]
    retention_probs = [np.ones(len(pairs))]
    for _ in range(params.walk_length):
        visits.append(np.bincount(out_edges, visits[-1][in_edges] * probs, len(pairs)))
        survival_probs = np.bincount(
            in_edges, retention_probs[0][out_edges] * probs, len(pairs)
        )
        retention_probs.insert(
            0, retention_probs[0] if params.keep_stuck else survival_probs
        )

    move_counts, kind_counts = {}, {}
    for position in range(params.moves):
        counts = (visits[position] * retention_probs[position]).tolist()
        move_counts.update(
            ((position, *pair), n) for pair, n in zip(pairs, counts, strict=True)
        )
        if position:
            flow = (
                visits[position - 1][in_edges]
                * probs
                * retention_probs[position][out_edges]
            )
            kind_counts.update(
                ((position, kind), flow[mask].sum())
                for kind, mask in kind_masks.items()
            )
    return move_counts, kind_counts


def stopping_probabilities(
    graph: Neighbors, source: int, stop_prob: float
) -> dict[int, float]:
    """Return the probability that a walk from ``source`` ends at each node.

    The walk stops with probability ``stop_prob`` before each move, and always at a sink node.
    """
    nodes = sorted(get_nodes(graph))
    src, dst = np.searchsorted(nodes, get_pairs(graph)).T
    weights = np.array(
        [weight for neighbors in graph.values() for weight in neighbors.values()]
    )
    out_weights = np.bincount(src, weights, len(nodes))
    active_mass = np.array([float(node == source) for node in nodes])
    stopped_mass = np.zeros(len(nodes))
    while active_mass.sum() > 1e-9:
        stopped_mass += active_mass * np.where(out_weights > 0, stop_prob, 1)
        active_mass = np.bincount(
            dst,
            (1 - stop_prob) * active_mass[src] * weights / out_weights[src],
            len(nodes),
        )
    return dict(zip(nodes, stopped_mass, strict=True))


def normalize_rows(vectors: Iterable[Sequence[float]]) -> np.ndarray:
    matrix = np.array(list(vectors), ndmin=2)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def roc_auc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Return the probability that a positive scores above a negative, counting ties as 0.5."""
    negatives = np.sort(negatives)
    ranks = [np.searchsorted(negatives, positives, side) for side in ("left", "right")]
    return np.mean(ranks) / len(negatives)


def link_auc(
    vectors: Mapping[int, Sequence[float]], pairs: Iterable[tuple[int, int]]
) -> float:
    """Return the ROC AUC of cosine similarity as a link predictor over all node pairs."""
    node_index = {node: index for index, node in enumerate(vectors)}
    adjacency = np.zeros((len(node_index), len(node_index)), bool)
    for src, dst in pairs:
        if src in node_index and dst in node_index:
            adjacency[node_index[src], node_index[dst]] = adjacency[
                node_index[dst], node_index[src]
            ] = True
    unit_vectors = normalize_rows(vectors.values()).astype(np.float32)
    similarities = unit_vectors @ unit_vectors.T
    lower_triangle = np.tri(len(node_index), k=-1, dtype=bool)
    return roc_auc(
        similarities[lower_triangle & adjacency],
        similarities[lower_triangle & ~adjacency],
    )
