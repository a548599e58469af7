"""Reports on random-walk transition probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.operators.edges import entries_with_first_batch, unweighted_pairs
from meander.operators.graph import Graph
from meander.operators.history import get_latest_batch_no
from meander.operators.transitions import (
    first_order,
    move_kind_probabilities,
    second_order,
    compute_transition_shifts,
)
from meander.params import LOCAL_WALK_PARAMS, WalkParams
from meander.plans.inputs import GRAPH_SQL, read_logged_edges, read_logged_graph
from meander.sources.tables import read_table


def first_order_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's transition probabilities to its out-neighbours, for weighted sampling.

    Returns (src, dst, probability, cumulative), with the cumulative sum ordered by dst.
    """
    return first_order(read_logged_graph(spark, data_dir).pairs)


FIRST_ORDER_SQL = f"""
WITH {GRAPH_SQL}
SELECT *, sum(probability) OVER (PARTITION BY src ORDER BY dst) AS cumulative FROM steps"""


def effective_degrees(
    spark: SparkSession, data_dir: str, min_probability: float = 1e-6
) -> DataFrame:
    """Compute each node's effective out-degree from its transition probabilities.

    An edge without a timestamp has weight 1, while timestamped edges have weights of around a
    billion seconds, so it is almost never sampled. Returns (node_id, out_degree, effective_degree,
    starved). ``effective_degree`` is the equivalent number of equally weighted pairs (inverse
    Simpson index), and ``starved`` counts the pairs below ``min_probability``.
    """
    probability = F.col("probability")
    by_source = (
        read_logged_graph(spark, data_dir)
        .probabilities()
        .groupBy(F.col("src").alias("node_id"))
    )
    return by_source.agg(
        F.count("*").alias("out_degree"),
        (1 / F.sum(probability * probability)).alias("effective_degree"),
        F.count_if(probability < min_probability).alias("starved"),
    )


EFFECTIVE_DEGREES_SQL = f"""
WITH {GRAPH_SQL}
SELECT src AS node_id, count(*) AS out_degree, 1 / sum(probability ** 2) AS effective_degree,
       count(*) FILTER (probability < 1e-6) AS starved
FROM steps GROUP BY src"""


def transition_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the latest batch changed each node's transition probabilities.

    Use this to decide whether to retrain. Returns (node_id, new_entries, shift) for nodes with new
    entries; see ``compute_transition_shifts``.
    """
    latest_batch_no = get_latest_batch_no(read_table(spark, data_dir, "edge_log"))
    return compute_transition_shifts(
        entries_with_first_batch(read_logged_edges(spark, data_dir)),
        F.col("batch_no") == F.lit(latest_batch_no),
    )


TRANSITION_SHIFTS_SQL = f"""
WITH {GRAPH_SQL},
dated AS (SELECT *, batch_no = (SELECT max(batch_no) FROM edge_log) AS is_new FROM entries),
earlier AS (
    SELECT src, dst, sum(weight) / sum(sum(weight)) OVER (PARTITION BY src) AS was
    FROM dated WHERE NOT is_new GROUP BY src, dst
),
gained AS (SELECT src, count(*) AS new_entries FROM dated WHERE is_new GROUP BY src)
SELECT src AS node_id, new_entries,
       round(sum(greatest(probability - coalesce(was, 0), 0)), 9) AS shift
FROM steps LEFT JOIN earlier USING (src, dst) JOIN gained USING (src) GROUP BY ALL"""


def _candidates_sql(pairs_table: str) -> str:
    return f"""
candidates AS (
    SELECT came.src AS prev_node, came.dst AS cur_node, goes.dst AS next_node,
           CASE WHEN goes.dst = came.src THEN 'return'
                WHEN shortcut.src IS NOT NULL THEN 'near' ELSE 'outward' END AS move_kind,
           goes.weight / CASE move_kind WHEN 'return' THEN {LOCAL_WALK_PARAMS.p} WHEN 'near' THEN 1
                                        ELSE {LOCAL_WALK_PARAMS.q} END AS biased
    FROM {pairs_table} came JOIN {pairs_table} goes ON goes.src = came.dst
    LEFT JOIN {pairs_table} shortcut ON shortcut.src = came.src AND shortcut.dst = goes.dst
)"""


def second_order_transitions(
    spark: SparkSession, data_dir: str, params: WalkParams = LOCAL_WALK_PARAMS
) -> DataFrame:
    """Compute the biased second-order transition probabilities for each directed pair.

    Returns (prev_node, cur_node, next_node, move_kind, probability) for every two-hop path.
    Walk generation doesn't need this table, which grows quadratically with node degree.
    """
    return second_order(read_logged_graph(spark, data_dir), params.p, params.q)


SECOND_ORDER_SQL = f"""
WITH {GRAPH_SQL}, {_candidates_sql("pairs")}
SELECT prev_node, cur_node, next_node, move_kind,
       biased / sum(biased) OVER (PARTITION BY prev_node, cur_node) AS probability
FROM candidates"""


def second_order_move_shares(
    spark: SparkSession, data_dir: str, params: WalkParams = LOCAL_WALK_PARAMS
) -> DataFrame:
    """Report the effect of p and q on the undirected, unweighted graph without sampling walks.

    Returns (prev_node, cur_node, return_share, near_share, outward_share): the probabilities of
    the three transition types after each pair.
    """
    graph = Graph(unweighted_pairs(read_logged_edges(spark, data_dir), directed=False))
    return move_kind_probabilities(graph, params.p, params.q)


MOVE_SHARES_SQL = f"""
WITH {GRAPH_SQL},
links AS (SELECT src, dst, 1::DOUBLE AS weight FROM pairs UNION SELECT dst, src, 1 FROM pairs),
{_candidates_sql("links")}
SELECT prev_node, cur_node,
       sum(if(move_kind = 'return', biased, 0)) / sum(biased) AS return_share,
       sum(if(move_kind = 'near', biased, 0)) / sum(biased) AS near_share,
       sum(if(move_kind = 'outward', biased, 0)) / sum(biased) AS outward_share
FROM candidates GROUP BY ALL"""
