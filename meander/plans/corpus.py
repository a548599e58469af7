"""Parse, profile and validate the stored walk files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.operators.corpus import broken_moves, meetings, moves, build_vocabulary
from meander.operators.edges import PAIR_KEYS, weighted_pairs
from meander.operators.ordering import top_per_group
from meander.operators.skew import with_group_totals
from meander.params import TrainParams, WalkParams
from meander.plans.inputs import (
    GRAPH_SQL,
    WALKS_SQL,
    read_logged_edges,
    read_stored_walks,
)
from meander.session import get_full_parallelism
from meander.sources.scratch import new_scratch_path, store
from meander.sources.tables import read_table
from meander.sources.text_files import accepted, parse_walk_lines, quarantine_lines

_TOKENS_SQL = """
tokens AS (
    SELECT line_no, batch_no, generate_subscripts(path, 1) AS i, unnest(path) AS node_id FROM walks
)"""
_STEPS_SQL = f"""{_TOKENS_SQL},
moves AS (
    SELECT a.line_no, a.i, a.node_id AS src, b.node_id AS dst
    FROM tokens a JOIN tokens b ON b.line_no = a.line_no AND b.i = a.i + 1
)"""


def read_walk_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ``walk_lines`` into a typed table and quarantine malformed lines.

    Returns (line_no, batch_no, start_node, prev_node, cur_node, path), where the node columns hold
    the first, second-to-last and last nodes of the path.
    """
    parsed = parse_walk_lines(read_table(spark, data_dir, "walk_lines"))
    quarantine_lines(parsed, output_dir or new_scratch_path(spark, "quarantine"))
    node_positions = {"start_node": 1, "prev_node": -2, "cur_node": -1}
    node_cols = [
        F.try_element_at("path", F.lit(index)).alias(name)
        for name, index in node_positions.items()
    ]
    return accepted(parsed).select("line_no", "batch_no", *node_cols, "path")


PARSED_WALKS_SQL = f"""
WITH {WALKS_SQL}
SELECT line_no, batch_no, path[1] AS start_node, path[-2] AS prev_node, path[-1] AS cur_node, path
FROM walks"""


def walk_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training vocabulary by counting node occurrences in each batch's walks.

    Returns (batch_no, node_id, visits, walks, starts, visit_share): the node's occurrence count,
    the number of walks containing it, the number starting at it, and its share of the batch's visits.
    """
    counts = store(build_vocabulary(read_stored_walks(spark, data_dir), ["batch_no"]))
    totals = with_group_totals(counts, ["batch_no"], total=F.sum("visits"))
    return totals.selectExpr(*counts.frame.columns, "visits / total AS visit_share")


VOCABULARY_SQL = f"""
WITH {WALKS_SQL}, {_TOKENS_SQL}
SELECT batch_no, node_id, count(*) AS visits, count(DISTINCT line_no) AS walks,
       count(*) FILTER (i = 1) AS starts,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_no) AS visit_share
FROM tokens GROUP BY batch_no, node_id"""


def walk_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    window: int = TrainParams.window,
    limit: int = 10,
) -> DataFrame:
    """Rank each node's context nodes by co-occurrence count within the training window.

    Returns (node_id, rank_no, other_node, meetings) for the top ``limit`` per node, breaking ties
    by ascending id.
    """
    # Each id explodes into up to ``window`` rows, so the input splits give too little parallelism.
    walks = read_stored_walks(spark, data_dir).repartition(
        get_full_parallelism(spark), "line_no"
    )
    counts = meetings(walks, window)
    top_pairs = top_per_group(
        counts, ["node_id"], [F.desc("meetings"), "other_node"], limit
    )
    return top_pairs.select("node_id", "rank_no", "other_node", "meetings")


COOCCURRENCE_SQL = f"""
WITH {WALKS_SQL}, {_TOKENS_SQL}
SELECT a.node_id,
       row_number() OVER (PARTITION BY a.node_id ORDER BY count(*) DESC, b.node_id)::INT AS rank_no,
       b.node_id AS other_node, count(*) AS meetings
FROM tokens a JOIN tokens b USING (line_no)
WHERE abs(a.i - b.i) <= 10 AND a.node_id <> b.node_id
GROUP BY a.node_id, b.node_id QUALIFY rank_no <= 10"""


def audit_walks_against_graph(
    spark: SparkSession, data_dir: str, params: WalkParams = WalkParams()
) -> DataFrame:
    """Flag stored walks as reusable if they are full length and follow only current edges.

    Returns (line_no, node_count, broken_moves, first_broken, reusable). Step indices are 1-based.
    """
    audited_walks = broken_moves(
        read_stored_walks(spark, data_dir),
        "line_no",
        read_logged_edges(spark, data_dir),
    )
    is_reusable = (F.col("node_count") == params.path_nodes) & (
        F.col("broken_moves") == 0
    )
    return audited_walks.withColumn("reusable", is_reusable)


WALK_AUDIT_SQL = f"""
WITH {GRAPH_SQL}, {WALKS_SQL}, {_STEPS_SQL},
broken AS (SELECT * FROM moves ANTI JOIN pairs USING (src, dst))
SELECT line_no, len(path)::INT AS node_count, count(i)::INT AS broken_moves,
       min(i)::INT AS first_broken, len(path) = 12 AND count(i) = 0 AS reusable
FROM walks LEFT JOIN broken USING (line_no) GROUP BY line_no, path"""


def walk_step_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transition frequencies in the stored walks with the current graph to measure drift.

    Returns (src, dst, moves, observed, expected): the transition's count, its share of transitions
    from src, and its current probability, which is 0 if the edge doesn't exist.
    """
    step_counts = (
        moves(read_stored_walks(spark, data_dir))
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("moves"))
    )
    pairs = weighted_pairs(read_logged_edges(spark, data_dir)).drop("entries")
    joined = store(step_counts.join(pairs, PAIR_KEYS, "full"))
    joined = with_group_totals(
        joined, ["src"], all_moves=F.sum("moves"), all_weight=F.sum("weight")
    )
    return joined.where(F.col("moves").isNotNull()).select(
        *PAIR_KEYS,
        "moves",
        (F.col("moves") / F.col("all_moves")).alias("observed"),
        F.coalesce(F.col("weight") / F.col("all_weight"), F.lit(0.0)).alias("expected"),
    )


STEP_FREQUENCIES_SQL = f"""
WITH {GRAPH_SQL}, {WALKS_SQL}, {_STEPS_SQL}
SELECT src, dst, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY src) AS observed,
       coalesce(any_value(probability), 0) AS expected
FROM moves LEFT JOIN steps USING (src, dst) GROUP BY src, dst"""
