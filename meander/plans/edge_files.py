"""Load the tab-separated edge file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.operators.edges import PAIR_KEYS, canonicalize_edges
from meander.plans.inputs import NUMBER_PATTERN_SQL, STRIPPED_LINE_SQL, parse_id_sql
from meander.sources.scratch import new_scratch_path
from meander.sources.tables import read_table, write_table
from meander.sources.text_files import (
    accepted,
    parse_edge_endpoints,
    parse_edge_lines,
    quarantine_lines,
)


def load_edges(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse numbered lines into the ``edges`` and ``rejected_lines`` tables under ``output_dir``.

    Returns the validation status of every line, read back from both tables.
    """
    parsed = parse_edge_lines(lines)
    edges = write_table(accepted(parsed), output_dir, "edges")
    rejected_lines = quarantine_lines(parsed, output_dir, keep_blank=True).drop(
        "raw_line"
    )
    valid_lines = edges.select(
        "line_no", F.lit("ok").alias("status"), *PAIR_KEYS, "link_time"
    )
    return valid_lines.unionByName(rejected_lines, allowMissingColumns=True)


def load_edge_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``edge_lines`` into a typed table and report each line's validation status.

    Returns (line_no, status, src, dst, link_time). ``status`` is ``ok`` or the first failed check:
    ``blank``, ``field_count``, ``bad_node`` or ``bad_time``. Rejected lines have null edge fields.
    """
    lines = read_table(spark, data_dir, "edge_lines")
    return load_edges(lines, output_dir or new_scratch_path(spark, "edges"))


_FIELDS_SQL = f"fields AS (SELECT line_no, split({STRIPPED_LINE_SQL}, chr(9)) AS f FROM edge_lines)"

EDGE_LINES_SQL = rf"""
{_FIELDS_SQL},
verdicts AS (
    SELECT line_no, {parse_id_sql("f[1]")} AS src, {parse_id_sql("f[2]")} AS dst,
           if(regexp_full_match(f[3], {NUMBER_PATTERN_SQL}), try_cast(f[3] AS DOUBLE), NULL)
               AS link_time,
           CASE WHEN f[1] = '' THEN 'blank'
                WHEN len(f) NOT IN (2, 3) THEN 'field_count'
                WHEN src IS NULL OR dst IS NULL THEN 'bad_node'
                WHEN len(f) = 2 OR f[3] = '\N' OR isfinite(link_time) THEN 'ok'
                ELSE 'bad_time' END AS status
    FROM fields
),
valid_lines AS (SELECT line_no, src, dst, link_time FROM verdicts WHERE status = 'ok')"""

LINE_STATUS_SQL = f"""
WITH {EDGE_LINES_SQL}
SELECT line_no, status, ok.src, ok.dst, ok.link_time
FROM verdicts LEFT JOIN valid_lines ok USING (line_no)"""


def simple_graph_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the edge file into the undirected, unweighted graph used by the full-file job.

    Returns (node_a, node_b, line_count) with the smaller id first. Only the first two fields are
    parsed, so a line with an invalid time still produces an edge.
    """
    endpoints = parse_edge_endpoints(read_table(spark, data_dir, "edge_lines"))
    return (
        canonicalize_edges(endpoints)
        .groupBy(PAIR_KEYS)
        .count()
        .toDF("node_a", "node_b", "line_count")
    )


FILE_ENDPOINTS_SQL = f"""
{_FIELDS_SQL},
ends AS (
    SELECT {parse_id_sql("f[1]")} AS src, {parse_id_sql("f[2]")} AS dst
    FROM fields WHERE src IS NOT NULL AND dst IS NOT NULL
)"""

SIMPLE_GRAPH_SQL = f"""
WITH {FILE_ENDPOINTS_SQL}
SELECT least(src, dst) AS node_a, greatest(src, dst) AS node_b, count(*) AS line_count
FROM ends GROUP BY ALL"""
