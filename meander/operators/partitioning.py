"""Balanced graph partitioning with a low edge cut."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meander.functions.randomness import seeded_hash
from meander.operators.graph import Graph
from meander.operators.ordering import with_row_numbers
from meander.operators.propagation import own_arcs, relay
from meander.operators.skew import attach
from meander.params import require_positive
from meander.sources.scratch import Stored, store

logger = logging.getLogger(__name__)

_VOTE_SCALE = 1 << 30


def detect_communities(graph: Graph, seed: int, iterations: int) -> DataFrame:
    """Run label propagation on an undirected graph and return (node_id, community, stayed).

    A node's vote is weighted by its inverse degree, so that a hub doesn't collapse the whole graph
    into one community. Votes are integers, which makes ties independent of the row order.
    """
    vote_weight = F.ceil(F.col("probability") * _VOTE_SCALE)
    arcs = own_arcs(graph, 1).union(
        graph.probabilities().select("src", "dst", vote_weight)
    )
    top_label = F.max_by("community", F.struct("votes", seeded_hash(seed, "community")))
    vote_aggs = [
        F.expr("sum(factor) AS votes"),
        F.expr("some(sender = node_id) AS is_own"),
    ]
    is_unchanged = top_label == F.expr("max(if(is_own, community, NULL))")

    def update_labels(messages: DataFrame) -> DataFrame:
        vote_totals = messages.groupBy("node_id", "community").agg(*vote_aggs)
        return vote_totals.groupBy("node_id").agg(
            top_label.alias("community"), is_unchanged.alias("stayed")
        )

    initial_labels = graph.nodes.frame.select(
        "node_id", F.col("node_id").alias("community")
    )
    return relay(graph, arcs, initial_labels, iterations, update_labels)


def assign_balanced_partitions(
    graph: Graph, partitions: int, seed: int = 42, votes: int = 8
) -> Stored:
    """Partition an undirected graph and return (node_id, partition_no).

    Nodes are sorted by community and split into ranges whose sizes differ by at most one node.
    ``votes`` is the number of label propagation iterations. If any nodes changed community in the
    final iteration, their count is logged as a warning.
    """
    require_positive(partitions=partitions, votes=votes)
    labels = store(
        detect_communities(graph, seed, votes), moved=F.count_if(~F.col("stayed"))
    )
    if changed_count := labels.metrics["moved"]:
        logger.warning(
            "%d of %d nodes changed community in vote %d",
            changed_count,
            labels.rows,
            votes,
        )
    numbered = with_row_numbers(labels.frame, ["community", "node_id"], labels.rows)
    partition_no = F.expr(f"position * {partitions} DIV total").cast("int")
    return store(numbered.select("node_id", partition_no.alias("partition_no")))


def with_partitions(edges: DataFrame, assignment: Stored) -> DataFrame:
    """Add ``src_partition`` and ``dst_partition`` to distinct edges."""
    for endpoint in ("src", "dst"):
        columns = [
            F.col("node_id").alias(endpoint),
            F.col("partition_no").alias(f"{endpoint}_partition"),
        ]
        edges = attach(edges, assignment.select(*columns), [endpoint])
    return edges
