"""Graph reconstruction scores: how well each model separates linked from unlinked node pairs.

Every link is scored. There are too many unlinked pairs to score, so they are sampled: nodes are
hashed into blocks, each block is scored with one matrix product within a task, and the task emits
only a histogram of the cosine similarities.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meander.functions.matrices import unpack_matrix
from meander.functions.randomness import seeded_hash
from meander.functions.vectors import packed
from meander.operators.edges import PAIR_KEYS, canonicalize_edges
from meander.operators.skew import attach, with_group_totals
from meander.operators.vectors import tiled_cosines
from meander.session import pickle_modules_by_value
from meander.sources.scratch import store

pickle_modules_by_value(__name__)

_BLOCK_NODES = 1024
# This many blocks hold 130 million pairs, which bounds the standard error of the AUC by 0.001.
_SCORED_BLOCKS = 256
# Bins have equal width in log(1 - cosine), so that nearly parallel vectors are still distinguished.
_BINS_PER_UNIT = 4096
_MIN_GAP = 1e-13


def reconstruction_scores(
    embeddings: DataFrame, edges: DataFrame, seed: int = 42
) -> DataFrame:
    """Compute each model's reconstruction ROC AUC as (batch_no, nodes, links, roc_auc).

    ``embeddings`` must hold distinct, valid (batch_no, node_id, embedding) rows. ``links`` counts
    the distinct undirected edges between the model's nodes, excluding self-loops. ``roc_auc`` is
    null unless there are both linked and unlinked pairs.
    """
    packed_vectors = store(
        embeddings.select("batch_no", "node_id", packed("embedding").alias("vector"))
    )
    with_counts = with_group_totals(packed_vectors, ["batch_no"], nodes=F.count("*"))
    block = F.pmod(seeded_hash(seed, "node_id"), F.ceil(F.col("nodes") / _BLOCK_NODES))
    block_vectors = store(
        with_counts.withColumn("block", block), largest=F.max("nodes")
    )

    node_blocks = store(block_vectors.frame.select("batch_no", "node_id", "block"))
    links = canonicalize_edges(edges).where("src < dst").select(PAIR_KEYS).distinct()
    for endpoint, join_keys in (("src", ["src"]), ("dst", ["batch_no", "dst"])):
        aliases = {
            "batch_no": "batch_no",
            endpoint: "node_id",
            f"{endpoint}_block": "block",
        }
        links = attach(links, node_blocks.renamed(**aliases), join_keys)
    vector_lookup = block_vectors.frame.selectExpr(
        "batch_no", "node_id", "vector AS embedding"
    )
    links = tiled_cosines(
        store(links),
        vector_lookup,
        PAIR_KEYS,
        block_vectors.metrics["largest"] or 0,
        ["batch_no"],
    )
    cosine_distance = F.greatest(1 - F.col("cosine"), F.lit(_MIN_GAP))
    # A block's histogram counts all its pairs as unlinked, so subtract the links within the block.
    in_scored_block = F.expr(
        f"bigint(src_block = dst_block AND src_block < {_SCORED_BLOCKS})"
    )
    link_bins = links.select(
        "batch_no",
        F.rint(_BINS_PER_UNIT * F.log(cosine_distance)).alias("bin"),
        F.lit(1).alias("linked"),
        (-in_scored_block).alias("unlinked"),
    )

    blocks = block_vectors.frame.where(F.col("block") < _SCORED_BLOCKS).groupBy(
        "batch_no", "block"
    )
    sampled_bins = blocks.applyInArrow(
        _histogram, "batch_no bigint, bin double, unlinked bigint"
    )
    bins = link_bins.unionByName(sampled_bins.withColumn("linked", F.lit(0))).groupBy(
        "batch_no", "bin"
    )
    bins = bins.agg(*(F.sum(kind).alias(kind) for kind in ("linked", "unlinked")))
    # Window partitions stay small: one row per bin, and at most 126,000 bins per model.
    cumulative_links = F.sum("linked").over(
        Window.partitionBy("batch_no").orderBy("bin")
    )
    concordant_counts = bins.withColumn(
        "wins", (cumulative_links - F.col("linked") / 2) * F.col("unlinked")
    )
    scores = concordant_counts.groupBy("batch_no").agg(
        F.sum("linked").alias("links"),
        F.expr("try_divide(sum(wins), double(sum(linked)) * sum(unlinked)) AS roc_auc"),
    )
    models = block_vectors.frame.select("batch_no", "nodes").distinct()
    return models.join(scores, "batch_no", "left").fillna(0, ["links"])


def _histogram(block: pa.Table) -> pa.Table:
    vectors = unpack_matrix(block["vector"], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    distances = np.maximum(
        1 - (vectors @ vectors.T)[np.triu_indices(len(vectors), 1)], _MIN_GAP
    )
    bins, counts = np.unique(
        np.rint(_BINS_PER_UNIT * np.log(distances)), return_counts=True
    )
    batch_no = np.full(len(bins), block["batch_no"][0].as_py())
    return pa.table({"batch_no": batch_no, "bin": bins, "unlinked": counts})
