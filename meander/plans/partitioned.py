"""Per-partition graph embedding."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.functions.vectors import unit
from meander.operators.alignment import align_spaces
from meander.operators.edges import ENTRY_COLUMNS, PAIR_KEYS, unweighted_pairs
from meander.operators.graph import Graph
from meander.operators.partitioning import assign_balanced_partitions, with_partitions
from meander.params import EmbeddingParams
from meander.plans.embeddings import embed_graph, saved_vectors
from meander.plans.inputs import read_logged_edges
from meander.sources.scratch import (
    Stored,
    new_scratch_path,
    run_jobs_by_table_size,
    scratch_scope,
    store,
)
from meander.sources.tables import write_table

logger = logging.getLogger(__name__)


def partition_edges(graph: Graph, num_partitions: int, seed: int) -> Stored:
    """Assign each pair of an undirected graph to one training partition, in column ``space``.

    Each edge goes to the partition of its lower-degree endpoint. This replicates a hub across its
    neighbours' partitions instead of pulling all its neighbours into one partition.
    """
    pairs = with_partitions(
        graph.pairs.frame, assign_balanced_partitions(graph, num_partitions, seed)
    )
    for endpoint in PAIR_KEYS:
        pairs = graph.with_node(
            pairs, endpoint, **{f"{endpoint}_degree": F.col("out_degree")}
        )
    src_is_lower = "src_degree < dst_degree OR src_degree = dst_degree AND src < dst"
    space_expr = f"bigint(if({src_is_lower}, src_partition, dst_partition)) AS space"
    return store(pairs.selectExpr(*ENTRY_COLUMNS, space_expr))


def embed_by_partition(
    graph: Graph, num_partitions: int, params: EmbeddingParams, output: str
) -> DataFrame:
    """Train one model per partition of an undirected graph and align the embedding spaces.

    Each model is rotated into partition 0's space, using their shared nodes as anchors. Each node
    then gets its L2-normalised vector from the partition that holds the most of its edges.

    Writes each partition's run and ``<output>/node_vectors``, and returns that table:
    (node_id, partition_no, anchors, embedding). Logs a warning for partitions with fewer anchors
    than dimensions, because their rotation is underdetermined.
    """
    pairs = partition_edges(graph, num_partitions, params.walks.seed).frame

    def train_partition(partition_no: int) -> DataFrame:
        partition_dir = f"{output}/partition={partition_no}"
        with scratch_scope(graph.spark):
            embed_graph(
                Graph(pairs.where(F.col("space") == partition_no)),
                params,
                partition_dir,
            )
        space = F.lit(partition_no).cast("bigint").alias("space")
        unit_vector = unit(F.col("embedding")).alias("source")
        return saved_vectors(graph.spark, partition_dir).select(
            space, "node_id", unit_vector
        )

    models = run_jobs_by_table_size(
        graph.pairs, [partial(train_partition, i) for i in range(num_partitions)]
    )
    vectors = store(reduce(DataFrame.unionByName, models)).frame
    edge_counts = pairs.groupBy(F.col("src").alias("node_id"), "space").count()
    primary_partitions = edge_counts.groupBy("node_id").agg(
        F.expr("max_by(space, (count, -space)) AS space")
    )
    aligned = align_spaces(vectors, primary_partitions, onto=0)
    node_vectors = aligned.selectExpr(
        "node_id", "int(space) AS partition_no", "anchors", "embedding"
    )
    written = write_table(node_vectors, output, "node_vectors")
    underdetermined = written.where(
        F.col("anchors") < params.training.dimensions
    ).where("partition_no > 0")
    for partition_no, anchor_count in (
        underdetermined.select("partition_no", "anchors").distinct().collect()
    ):
        logger.warning(
            "partition %d is aligned on only %d anchors", partition_no, anchor_count
        )
    return written


def partitioned_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_partitions: int = 4,
    params: EmbeddingParams = EmbeddingParams(),
) -> DataFrame:
    """Train independent per-partition models on the undirected edge log and align their vectors.

    Returns (node_id, partition_no, anchors, embedding); see ``embed_by_partition``.
    """
    output = output or new_scratch_path(spark, "embedding")
    with scratch_scope(spark):
        graph = Graph(
            unweighted_pairs(read_logged_edges(spark, data_dir), directed=False)
        )
        return embed_by_partition(graph, num_partitions, params, output)
