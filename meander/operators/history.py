"""How the graph grew, micro-batch by micro-batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meander.functions.numbers import is_valid_weight
from meander.operators.edges import (
    PAIR_KEYS,
    entries_with_first_batch,
    explode_endpoints,
    has_endpoints,
    edge_log_weight,
    valid_edges,
)


def list_batch_numbers(rows: DataFrame) -> list[int]:
    """The ascending ``batch_no`` values of a table: one per trigger, however many rows it has."""
    return sorted(row.batch_no for row in rows.select("batch_no").distinct().collect())


def get_latest_batch_no(rows: DataFrame) -> int | None:
    """The highest ``batch_no``. As a literal in a filter it prunes the scan."""
    return rows.agg(F.max("batch_no")).first()[0]


def batch_quality(log: DataFrame) -> DataFrame:
    """Per batch, how many logged rows were rejected, accepted, defaulted, self-loops or new."""
    usable = is_valid_weight(edge_log_weight())
    accepted = has_endpoints() & usable
    untimed = F.col("link_time").isNull() | F.isnan("link_time")
    counts = log.groupBy("batch_no").agg(
        F.count("*").alias("total_rows"),
        F.count_if(~has_endpoints()).alias("missing_node"),
        F.count_if(has_endpoints() & ~usable).alias("bad_weight"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(accepted & untimed).alias("defaulted"),
        F.count_if(accepted & (F.col("src") == F.col("dst"))).alias("self_loops"),
    )
    new = (
        entries_with_first_batch(valid_edges(log))
        .groupBy("batch_no")
        .agg(F.count("*").alias("new_entries"))
    )
    return counts.join(new, "batch_no", "left").fillna(0, ["new_entries"])


def graph_growth(log: DataFrame) -> DataFrame:
    """The size of the cumulative graph after each batch of an edge log."""
    return graph_sizes(entries_with_first_batch(valid_edges(log)), log)


def graph_sizes(entries: DataFrame, batches: DataFrame) -> DataFrame:
    """The size of the graph of dated entries after each ``batch_no`` that occurs in ``batches``.

    Everything is counted once, in the batch where it first appears, and these counts are added up.
    """
    pairs = entries.groupBy(PAIR_KEYS).agg(F.min("batch_no").alias("batch_no"))
    nodes = explode_endpoints(pairs).groupBy("node_id")
    nodes = nodes.agg(
        F.min("batch_no").alias("seen"),
        F.min(F.when(F.col("outgoing"), F.col("batch_no"))).alias("live"),
    )
    debuts = (
        batches.selectExpr("'rows' AS kind", "batch_no")
        .union(entries.selectExpr("'entries'", "batch_no"))
        .union(pairs.selectExpr("'pairs'", "batch_no"))
        .union(
            nodes.selectExpr("stack(2, 'nodes', seen, 'start_nodes', live)").dropna()
        )
    )
    kinds = ["nodes", "start_nodes", "pairs", "entries"]
    # This window sees one row per batch.
    so_far = Window.orderBy("batch_no")
    sizes = debuts.groupBy("batch_no").agg(
        *(
            F.sum(F.count_if(F.col("kind") == kind)).over(so_far).alias(kind)
            for kind in kinds
        )
    )
    dead_ends = (F.col("nodes") - F.col("start_nodes")).alias("dead_ends")
    return sizes.select(
        "batch_no", "nodes", "start_nodes", dead_ends, "pairs", "entries"
    )


def weight_versions(edges: DataFrame) -> DataFrame:
    """(src, dst, from_batch, to_batch, weight): a version for each batch in which a pair grew."""
    gains = (
        entries_with_first_batch(edges)
        .groupBy(*PAIR_KEYS, "batch_no")
        .agg(F.sum("weight").alias("gain"))
    )
    # A pair has at most one row per batch here.
    history = Window.partitionBy(PAIR_KEYS).orderBy("batch_no")
    return gains.select(
        *PAIR_KEYS,
        F.col("batch_no").alias("from_batch"),
        F.lead("batch_no").over(history).alias("to_batch"),
        F.sum("gain").over(history).alias("weight"),
    )


def pairs_as_of_batch(versions: DataFrame, batch_no: int) -> DataFrame:
    """The (src, dst, weight) that ``weight_versions`` holds for the graph after a batch."""
    current = F.col("to_batch").isNull() | (F.col("to_batch") > batch_no)
    return versions.where((F.col("from_batch") <= batch_no) & current).select(
        *PAIR_KEYS, "weight"
    )
