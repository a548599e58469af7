"""Build, read and update persisted adjacency lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.operators.adjacency import (
    merge_adjacency_lists,
    to_edges,
    to_adjacency_lists,
)
from meander.operators.edges import distinct_entries
from meander.operators.skew import with_group_totals
from meander.params import DEFAULT_DEGREE_CAP
from meander.plans.inputs import GRAPH_SQL, read_logged_edges
from meander.sources.bucket_table import BucketTable
from meander.sources.scratch import new_scratch_path, scratch_scope, store
from meander.sources.tables import SCHEMAS, read_table, write_table

_DEGREE_CAP_SQL = f"QUALIFY row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst) <= {DEFAULT_DEGREE_CAP}"
_NEIGHBORS_SQL = "list({'id': dst, 'w': weight} ORDER BY dst, weight)"
_SAVED_ENTRIES_SQL = """
saved AS (
    SELECT DISTINCT node_id AS src, n.id AS dst, n.w AS weight
    FROM (SELECT node_id, unnest(neighbors) AS n FROM saved_adjacency)
    WHERE n.id IS NOT NULL AND n.w > 0 AND isfinite(n.w)
)"""


class AdjacencyTable:
    """Bucketed adjacency lists on disk. Upserts are atomic and rewrite only affected buckets."""

    def __init__(
        self, spark: SparkSession, table_dir: str, cap: int = DEFAULT_DEGREE_CAP
    ) -> None:
        schema = (
            f"{SCHEMAS['saved_adjacency']}, outcome string, added bigint, upsert_no int"
        )
        self._table = BucketTable(spark, table_dir, schema, "node_id")
        self._cap = cap

    def read(self) -> DataFrame:
        """Return the current adjacency lists, each with its outcome in the latest upsert."""
        is_latest_version = f"upsert_no = {self._table.latest()}"
        return self._table.read().selectExpr(
            "node_id",
            f"if({is_latest_version}, outcome, 'unchanged') AS outcome",
            f"if({is_latest_version}, added, 0) AS added",
            "neighbors",
        )

    def upsert(self, edges: DataFrame, seed: DataFrame | None = None) -> None:
        """Merge (src, dst, weight) rows into the table, ignoring edges that already exist.

        On the first write, the table is initialized from the adjacency lists in ``seed``.
        """
        version = self._table.latest() + 1

        def merge_edges(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            adjacency = existing if version or seed is None else seed
            adjacency = merge_adjacency_lists(
                adjacency, incoming.withColumnRenamed("node_id", "src"), self._cap
            )
            return adjacency.withColumn("upsert_no", F.lit(version))

        self._table.update(
            version, edges.selectExpr("src AS node_id", "dst", "weight"), merge_edges
        )


def build_adjacency_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = DEFAULT_DEGREE_CAP,
) -> DataFrame:
    """Write the graph as one adjacency list per source node, the format persisted between runs.

    Returns (node_id, entry_count, neighbors), where ``neighbors`` holds the node's top ``cap``
    entries by weight as (id, w) structs in ascending order.
    """
    entries = distinct_entries(read_logged_edges(spark, data_dir))
    with scratch_scope(spark):
        adjacency = to_adjacency_lists(entries, cap, F.count("*").alias("entry_count"))
        table = adjacency.select("node_id", "entry_count", "neighbors")
        return write_table(
            table, output_dir or new_scratch_path(spark, "adjacency"), "adjacency"
        )


ADJACENCY_LISTS_SQL = f"""
WITH {GRAPH_SQL}
SELECT src AS node_id, count(*) AS entry_count, {_NEIGHBORS_SQL} AS neighbors
FROM (SELECT * FROM entries {_DEGREE_CAP_SQL}) GROUP BY ALL"""


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``saved_adjacency`` into an edge list so that a previous run's graph can be reused.

    Returns (src, dst, weight, entry_count) for each distinct entry with a non-null id and a valid
    weight. ``entry_count`` is the number of rows with that source.
    """
    entries = store(to_edges(read_table(spark, data_dir, "saved_adjacency")).distinct())
    return with_group_totals(entries, ["src"], entry_count=F.count("*"))


SAVED_EDGES_SQL = f"""
WITH {_SAVED_ENTRIES_SQL}
SELECT *, count(*) OVER (PARTITION BY src) AS entry_count FROM saved"""


def merge_edges_into_adjacency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the edge log into a persisted copy of ``saved_adjacency``.

    Returns (node_id, outcome, added, neighbors): whether the node's list was ``inserted``,
    ``updated`` or ``unchanged``, the number of new entries, and the merged list.
    """
    table = AdjacencyTable(spark, output_dir or new_scratch_path(spark, "adjacency"))
    table.upsert(
        read_logged_edges(spark, data_dir),
        seed=read_table(spark, data_dir, "saved_adjacency"),
    )
    return table.read()


MERGED_ADJACENCY_SQL = f"""
WITH {GRAPH_SQL}, {_SAVED_ENTRIES_SQL},
merged AS (
    SELECT *, false AS is_new FROM saved
    UNION ALL
    SELECT *, true FROM (SELECT src, dst, weight FROM entries EXCEPT SELECT * FROM saved)
)
SELECT src AS node_id,
       CASE WHEN src NOT IN (SELECT node_id FROM saved_adjacency) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS outcome,
       count(*) FILTER (is_new) AS added, {_NEIGHBORS_SQL} AS neighbors
FROM (SELECT * FROM merged {_DEGREE_CAP_SQL}) GROUP BY src"""
