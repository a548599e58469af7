"""Statistics and validation for a walk corpus: any DataFrame with a ``path`` of node ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meander.operators.edges import PAIR_KEYS, add_reverse_edges, canonicalize_edges
from meander.operators.skew import attach


def moves(walks: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and (move_no, src, dst) for each walk step; ``move_no`` is 1-based."""
    steps = "arrays_zip(slice(path, 1, size(path) - 1), slice(path, 2, size(path)))"
    exploded = walks.selectExpr(*keep_cols, f"posexplode({steps}) AS (position, step)")
    return exploded.selectExpr(
        *keep_cols, "position + 1 AS move_no", "step.`0` src", "step.`1` dst"
    )


def build_vocabulary(walks: DataFrame, keys: list[str]) -> DataFrame:
    """Count each node's ``visits``, the ``walks`` containing it and its ``starts``, per group."""
    # Append each path's distinct nodes to compute all three counts in one pass.
    tokens = F.posexplode(F.concat("path", F.array_distinct("path"))).alias(
        "position", "node_id"
    )
    on_path = F.col("position") < F.col("length")
    return (
        walks.withColumn("length", F.size("path"))
        .select(*keys, "length", tokens)
        .groupBy(*keys, "node_id")
        .agg(
            F.count_if(on_path).alias("visits"),
            F.count_if(~on_path).alias("walks"),
            F.count_if(F.col("position") == 0).alias("starts"),
        )
    )


def meetings(walks: DataFrame, window: int) -> DataFrame:
    """Count node co-occurrences within ``window`` positions as (node_id, other_node, meetings).

    Each path is zipped with itself shifted by 1 to ``window``, so the work is linear in its length.
    """
    offsets = F.explode(
        F.sequence(F.lit(1), F.least(F.lit(window), F.size("path") - 1))
    )
    shifted = (
        "arrays_zip(slice(path, 1, size(path) - gap), slice(path, gap + 1, size(path)))"
    )
    pairs = (
        walks.where(F.size("path") > 1)
        .select("path", offsets.alias("gap"))
        .selectExpr(f"inline({shifted}) AS (src, dst)")
        .where("src <> dst")
    )
    pair_counts = canonicalize_edges(pairs).groupBy(PAIR_KEYS).count()
    return add_reverse_edges(pair_counts).toDF("node_id", "other_node", "meetings")


def broken_moves(walks: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Return each walk's ``node_count``, its number of steps not in ``edges`` and the first one."""
    missing = attach(
        moves(walks, key), edges.select(PAIR_KEYS).distinct(), PAIR_KEYS, "anti"
    )
    violations = missing.groupBy(key).agg(
        F.count("*").cast("int").alias("broken_moves"),
        F.min("move_no").alias("first_broken"),
    )
    lengths = walks.select(key, F.size("path").alias("node_count"))
    return lengths.join(violations, key, "left").fillna(0, ["broken_moves"])
