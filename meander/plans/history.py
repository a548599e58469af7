"""Reports on the micro-batches of the edge log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.operators.edges import entries_with_first_batch, unweighted_pairs
from meander.operators.graph import Graph
from meander.operators.history import (
    batch_quality,
    graph_growth,
    get_latest_batch_no,
    weight_versions,
)
from meander.operators.propagation import hops_to
from meander.params import WalkParams
from meander.plans.inputs import GRAPH_SQL, read_logged_edges
from meander.sources.scratch import new_scratch_path
from meander.sources.tables import read_table, write_table


def edge_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per micro-batch to detect faulty producers.

    ``total_rows`` is the sum of ``missing_node``, ``bad_weight`` and ``accepted``. Among accepted
    rows, ``defaulted`` counts those missing ``link_time``, ``self_loops`` those with src = dst, and
    ``new_entries`` the distinct entries not seen in an earlier batch.
    """
    return batch_quality(read_table(spark, data_dir, "edge_log"))


BATCH_QUALITY_SQL = f"""
WITH {GRAPH_SQL},
judged AS (
    SELECT *, src IS NULL OR dst IS NULL AS no_node,
           NOT no_node AND coalesce(isinf(link_time) OR link_time <= 0, false) AS no_weight,
           NOT no_node AND NOT no_weight AS ok
    FROM edge_log
)
SELECT batch_no, count(*) AS total_rows, count(*) FILTER (no_node) AS missing_node,
       count(*) FILTER (no_weight) AS bad_weight, count(*) FILTER (ok) AS accepted,
       count(*) FILTER (ok AND (link_time IS NULL OR isnan(link_time))) AS defaulted,
       count(*) FILTER (ok AND src = dst) AS self_loops,
       (SELECT count(*) FROM entries WHERE entries.batch_no = judged.batch_no) AS new_entries
FROM judged GROUP BY batch_no"""


def graph_growth_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative graph size after each micro-batch, which drives the next batch's cost.

    Returns (batch_no, nodes, start_nodes, dead_ends, pairs, entries), including batches with no
    valid edges.
    """
    return graph_growth(read_table(spark, data_dir, "edge_log"))


GRAPH_GROWTH_SQL = f"""
WITH {GRAPH_SQL},
ends AS (SELECT unnest([src, dst]) AS node_id, batch_no FROM edges),
sizes AS (
    SELECT b,
           (SELECT count(DISTINCT node_id) FROM ends WHERE batch_no <= b) AS nodes,
           (SELECT count(DISTINCT src) FROM edges WHERE batch_no <= b) AS start_nodes,
           (SELECT count(DISTINCT (src, dst)) FROM edges WHERE batch_no <= b) AS pairs,
           (SELECT count(*) FROM entries WHERE batch_no <= b) AS entries
    FROM (SELECT DISTINCT batch_no AS b FROM edge_log)
)
SELECT b AS batch_no, nodes, start_nodes, nodes - start_nodes AS dead_ends, pairs, entries
FROM sizes"""


def edge_weight_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of edge weights for querying the graph as of any micro-batch.

    Returns (src, dst, from_batch, to_batch, weight). A version is valid from ``from_batch``
    (inclusive) to ``to_batch`` (exclusive), which is null for the current version. Use
    ``pairs_as_of_batch`` to read a snapshot.
    """
    versions = weight_versions(read_logged_edges(spark, data_dir))
    return write_table(
        versions, output_dir or new_scratch_path(spark, "history"), "edge_versions"
    )


WEIGHT_HISTORY_SQL = f"""
WITH {GRAPH_SQL}
SELECT src, dst, batch_no AS from_batch, lead(batch_no) OVER history AS to_batch,
       sum(sum(weight)) OVER history AS weight
FROM entries GROUP BY src, dst, batch_no
WINDOW history AS (PARTITION BY src, dst ORDER BY batch_no)"""


def nodes_affected_by_batch(
    spark: SparkSession, data_dir: str, walk_length: int = WalkParams.walk_length
) -> DataFrame:
    """Find the start nodes whose walks the latest batch may invalidate; other walks are reusable.

    Returns (node_id, hops), where ``hops`` is the shortest distance, at most ``walk_length``, to a
    node that gained an entry in that batch.
    """
    edges = read_logged_edges(spark, data_dir)
    latest_batch_no = get_latest_batch_no(read_table(spark, data_dir, "edge_log"))
    new_entries = entries_with_first_batch(edges).where(
        F.col("batch_no") == F.lit(latest_batch_no)
    )
    return hops_to(
        Graph(unweighted_pairs(edges)),
        new_entries.selectExpr("src AS node_id"),
        walk_length,
    )


AFFECTED_NODES_SQL = f"""
WITH RECURSIVE {GRAPH_SQL},
reach AS (
    SELECT src AS node_id, 0 AS hops FROM entries
    WHERE batch_no = (SELECT max(batch_no) FROM edge_log)
    UNION
    SELECT src, hops + 1 FROM reach JOIN pairs ON dst = node_id WHERE hops < 10
)
SELECT node_id, min(hops) AS hops FROM reach GROUP BY ALL"""
