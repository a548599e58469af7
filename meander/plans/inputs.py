"""Readers for the cleaned inputs shared across jobs, with their equivalent SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.operators.edges import valid_edges, weighted_pairs
from meander.operators.graph import Graph
from meander.operators.history import get_latest_batch_no
from meander.operators.vectors import usable_vectors
from meander.params import TrainParams
from meander.sources.tables import read_table
from meander.sources.text_files import accepted, parse_walk_lines

# Embedding size of the vectors in ``node_vectors`` and ``vector_lines``.
DIMENSIONS = TrainParams.dimensions

STRIPPED_LINE_SQL = (
    "trim(raw_line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
)
NUMBER_PATTERN_SQL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def parse_id_sql(token: str) -> str:
    return f"if(regexp_full_match({token}, '[+-]?[0-9]+'), try_cast({token} AS BIGINT), NULL)"


def read_logged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``edge_log`` as (src, dst, weight, batch_no)."""
    return valid_edges(read_table(spark, data_dir, "edge_log"))


def read_logged_graph(
    spark: SparkSession, data_dir: str, directed: bool = True
) -> Graph:
    """Build the weighted graph from the full ``edge_log``, without a degree cap."""
    return Graph(weighted_pairs(read_logged_edges(spark, data_dir), directed))


GRAPH_SQL = """
edges AS (
    SELECT src, dst, if(link_time IS NULL OR isnan(link_time), 1, link_time) AS weight, batch_no
    FROM edge_log
    WHERE src IS NOT NULL AND dst IS NOT NULL AND weight > 0 AND isfinite(weight)
),
entries AS (SELECT src, dst, weight, min(batch_no) AS batch_no FROM edges GROUP BY ALL),
pairs AS (SELECT src, dst, sum(weight) AS weight FROM entries GROUP BY ALL),
steps AS (SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS probability FROM pairs),
nodes AS (SELECT src AS node_id FROM edges UNION SELECT dst FROM edges)"""


def read_stored_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``walk_lines`` as (line_no, batch_no, path)."""
    return accepted(parse_walk_lines(read_table(spark, data_dir, "walk_lines")))


WALKS_SQL = rf"""
walks AS (
    SELECT line_no, batch_no,
           [{parse_id_sql("t")} FOR t IN regexp_split_to_array({STRIPPED_LINE_SQL}, '[\s\v]+')] AS path
    FROM walk_lines
    WHERE list_count(path) = len(path)
)"""


def read_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest batch of ``node_vectors`` as (node_id, embedding), without validation."""
    vectors = read_table(spark, data_dir, "node_vectors")
    return vectors.where(F.col("batch_no") == F.lit(get_latest_batch_no(vectors))).drop(
        "batch_no"
    )


def read_latest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid vectors of the latest model, one per node."""
    return usable_vectors(read_latest_model(spark, data_dir), DIMENSIONS)


VECTORS_SQL = f"""
sound AS (
    SELECT DISTINCT * FROM node_vectors
    WHERE len(embedding) = {DIMENSIONS}
      AND len([x FOR x IN embedding IF isfinite(x)]) = {DIMENSIONS}
),
usable AS (SELECT * FROM sound WHERE len([x FOR x IN embedding IF x <> 0]) > 0),
newest AS (
    SELECT node_id, embedding::DOUBLE[] AS embedding
    FROM usable WHERE batch_no = (SELECT max(batch_no) FROM node_vectors)
)"""
