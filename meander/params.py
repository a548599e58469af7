"""Embedding pipeline parameters, validated on construction so that invalid values fail fast."""

import math
from dataclasses import dataclass, field


def require_positive(**values: float) -> None:
    """Raise ``ValueError`` unless every value is positive and finite."""
    for name, value in values.items():
        if not 0 < value < math.inf:
            raise ValueError(f"{name} must be positive and finite, got {value!r}")


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters.

    Attributes:
        directed: If false, every edge is added in both directions.
        degree_cap: Maximum number of distinct (neighbour, weight) entries per node, keeping the
            highest weights. ``None`` means no limit.
    """

    directed: bool = True
    degree_cap: int | None = None

    def __post_init__(self) -> None:
        if self.degree_cap is not None:
            require_positive(degree_cap=self.degree_cap)


@dataclass(frozen=True)
class WalkParams:
    """Random walk sampling parameters.

    Attributes:
        num_walks: Number of walks started from each node with an outgoing edge.
        walk_length: Number of steps after the unbiased first step. A full walk has
            ``walk_length + 2`` nodes.
        p: Return parameter. Divides the weight of returning to the previous node.
        q: In-out parameter. Divides the weight of nodes that the previous node has no edge to.
        keep_stuck: Keep walks that reach a dead end early instead of dropping them.
        seed: Random seed. Walks are reproducible regardless of input order or partitioning.
    """

    num_walks: int = 20
    walk_length: int = 10
    p: float = 1.0
    q: float = 1.0
    keep_stuck: bool = False
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(
            num_walks=self.num_walks, walk_length=self.walk_length, p=self.p, q=self.q
        )

    @property
    def moves(self) -> int:
        return self.walk_length + 1

    @property
    def path_nodes(self) -> int:
        return self.walk_length + 2

    @property
    def biased(self) -> bool:
        return self.p != 1 or self.q != 1


@dataclass(frozen=True)
class TrainParams:
    """Skip-gram training parameters.

    Attributes:
        dimensions: Embedding vector size.
        window: Maximum distance between a node and its context nodes within a walk.
        passes: Number of training epochs.
        learning_rate: Initial learning rate, which decays linearly to zero.
        negatives: Weight of the negative samples per positive pair.
        shards: Number of training shards. Derived from the corpus size by default.
        max_teams: Maximum number of shard groups. With more shards than this, updates are
            pre-aggregated per group before the merge.
        seed: Random seed for vector initialization and negative sampling.
    """

    dimensions: int = 128
    window: int = 10
    passes: int = 5
    learning_rate: float = 0.02
    negatives: int = 5
    shards: int | None = None
    max_teams: int = 100_000
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(
            dimensions=self.dimensions,
            window=self.window,
            passes=self.passes,
            learning_rate=self.learning_rate,
            negatives=self.negatives,
            max_teams=self.max_teams,
        )
        if self.shards is not None:
            require_positive(shards=self.shards)


@dataclass(frozen=True)
class EmbeddingParams:
    """Parameters for the end-to-end embedding pipeline."""

    graph: GraphParams = field(default_factory=GraphParams)
    walks: WalkParams = field(default_factory=WalkParams)
    training: TrainParams = field(default_factory=TrainParams)


# Maximum entries per node in adjacency lists and in the streaming embedding job's graph.
DEFAULT_DEGREE_CAP = 1_000_000

# BFS-like walks that tend to stay near the start node, emphasizing community structure.
LOCAL_WALK_PARAMS = WalkParams(p=0.5, q=2.0)

# Fewer but longer walks, the default for a complete edge file.
LONG_WALK_PARAMS = WalkParams(num_walks=10, walk_length=20)
