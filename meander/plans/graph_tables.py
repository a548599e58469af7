"""Edge and node tables derived from the edge log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.operators.edges import (
    PAIR_KEYS,
    aggregate_by_pair,
    entries_with_first_batch,
    degrees,
    distinct_entries,
    explode_endpoints,
    top_entries_by_weight,
    unweighted_pairs,
    weighted_pairs,
)
from meander.operators.graph import Graph
from meander.operators.transitions import compute_arrival_stats
from meander.params import require_positive
from meander.plans.inputs import GRAPH_SQL, read_logged_edges

QUANTILES_PER_MILLE = (500, 900, 990, 999)
# The rank error of a quantile is at most the node count divided by this value.
_QUANTILE_ACCURACY = 10_000


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate duplicate and parallel edges into one sampling weight per (src, dst) pair.

    Returns (src, dst, entries, weight, first_batch): the count and sum of the pair's distinct
    weights, and the batch in which it first appeared. Redelivered edges have no effect.
    """
    entries = entries_with_first_batch(read_logged_edges(spark, data_dir))
    return aggregate_by_pair(entries, F.min("batch_no").alias("first_batch"))


WEIGHTED_EDGES_SQL = f"""
WITH {GRAPH_SQL}
SELECT src, dst, count(*) AS entries, sum(weight) AS weight, min(batch_no) AS first_batch
FROM entries GROUP BY ALL"""


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetrized weighted edges as (src, dst, entries, weight).

    Self-loops and weights logged in both directions are not double-counted.
    """
    return weighted_pairs(read_logged_edges(spark, data_dir), directed=False)


UNDIRECTED_EDGES_SQL = f"""
WITH {GRAPH_SQL}
SELECT src, dst, count(*) AS entries, sum(weight) AS weight
FROM (SELECT src, dst, weight FROM edges UNION SELECT dst, src, weight FROM edges) GROUP BY ALL"""


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node degrees over distinct (src, dst) pairs and flag nodes that can start a walk.

    Returns (node_id, out_degree, in_degree, out_weight, starts_walks).
    """
    nodes = degrees(weighted_pairs(read_logged_edges(spark, data_dir)))
    return nodes.withColumn("starts_walks", F.col("out_degree") > 0)


NODE_DEGREES_SQL = f"""
WITH {GRAPH_SQL}
SELECT node_id,
       (SELECT count(*) FROM pairs WHERE src = node_id) AS out_degree,
       (SELECT count(*) FROM pairs WHERE dst = node_id) AS in_degree,
       (SELECT coalesce(sum(weight), 0) FROM pairs WHERE src = node_id) AS out_weight,
       node_id IN (SELECT src FROM pairs) AS starts_walks
FROM nodes"""


def degree_capped_edges(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """Limit hub degree by keeping each node's top ``cap`` entries by weight.

    Returns (src, rank_no, dst, weight, dropped), where ``dropped`` is the number of entries removed
    from the node. Ties are broken by ascending dst.
    """
    require_positive(cap=cap)
    entries = distinct_entries(read_logged_edges(spark, data_dir))
    dropped_counts = entries.groupBy("src").agg(
        F.greatest(F.count("*") - cap, F.lit(0)).alias("dropped")
    )
    # Skew is bounded because each join key has at most ``cap`` rows.
    top_entries = top_entries_by_weight(entries, cap).join(dropped_counts, "src")
    return top_entries.select("src", "rank_no", "dst", "weight", "dropped")


DEGREE_CAPPED_EDGES_SQL = f"""
WITH {GRAPH_SQL}
SELECT src, row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst)::INT AS rank_no,
       dst, weight, greatest(count(*) OVER (PARTITION BY src) - 10, 0) AS dropped
FROM entries QUALIFY rank_no <= 10"""


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-edge neighbourhood statistics that determine the effect of p and q.

    Returns (src, dst, src_degree, dst_degree, shared, mutual). ``shared`` counts the common
    out-neighbours of both endpoints, excluding src. ``mutual`` is true if the reverse edge exists.
    """
    graph = Graph(unweighted_pairs(read_logged_edges(spark, data_dir)))
    return compute_arrival_stats(graph).select(
        *PAIR_KEYS,
        "src_degree",
        "dst_degree",
        F.col("near_count").alias("shared"),
        (F.col("back_weight") > 0).alias("mutual"),
    )


EDGE_TRIPLETS_SQL = f"""
WITH {GRAPH_SQL},
lists AS (SELECT src AS node_id, list(dst) AS ids FROM pairs GROUP BY ALL)
SELECT src, dst, len(a.ids) AS src_degree, coalesce(len(b.ids), 0) AS dst_degree,
       coalesce(len([x FOR x IN b.ids IF x <> src AND list_contains(a.ids, x)]), 0) AS shared,
       coalesce(list_contains(b.ids, src), false) AS mutual
FROM pairs JOIN lists a ON a.node_id = src LEFT JOIN lists b ON b.node_id = dst"""


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper quantiles of the degree distribution, for choosing a degree cap.

    Returns (metric, per_mille, estimate) for ``out_degree``, ``in_degree`` and ``entries`` over all
    nodes. Each estimate is an observed value with a rank error of at most 0.01% of the node count.
    """
    is_outgoing = F.col("outgoing")
    metrics = {
        "out_degree": F.count_if(is_outgoing),
        "in_degree": F.count_if(~is_outgoing),
        "entries": F.sum(F.when(is_outgoing, F.col("entries")).otherwise(0)),
    }
    endpoints = explode_endpoints(weighted_pairs(read_logged_edges(spark, data_dir)))
    nodes = endpoints.groupBy("node_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    probabilities = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]
    return (
        nodes.unpivot("node_id", list(metrics), "metric", "value")
        .groupBy("metric")
        .agg(
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            )
        )
        .withColumn("per_mille", F.lit(list(QUANTILES_PER_MILLE)))
        .select("metric", F.inline(F.arrays_zip("per_mille", "estimate")))
    )
