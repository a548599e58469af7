"""Adjacency lists: one row per node with its (id, w) entries, bounded by the degree cap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.functions.numbers import is_valid_weight
from meander.operators.edges import ENTRY_COLUMNS, cap_entries


def to_adjacency_lists(entries: DataFrame, cap: int, *extra_aggs: Column) -> DataFrame:
    """Return (node_id, neighbors) plus ``extra_aggs``. Entries are capped before aggregation."""
    entry = F.struct(F.col("dst").alias("id"), F.col("weight").alias("w"))
    neighbors = F.sort_array(F.collect_list(entry)).alias("neighbors")
    return (
        cap_entries(entries, cap)
        .groupBy(F.col("src").alias("node_id"))
        .agg(neighbors, *extra_aggs)
    )


def to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into (src, dst, weight), dropping null dst and invalid weights."""
    edges = adjacency.select("node_id", F.inline("neighbors")).toDF(*ENTRY_COLUMNS)
    return edges.where(F.col("dst").isNotNull() & is_valid_weight(F.col("weight")))


def merge_adjacency_lists(
    adjacency: DataFrame, edges: DataFrame, cap: int
) -> DataFrame:
    """Merge edges into adjacency lists and return (node_id, outcome, added, neighbors).

    ``added`` counts the new entries that remain after capping. ``outcome`` is ``'inserted'`` for a
    node that had no list, otherwise ``'updated'`` or ``'unchanged'``.
    """
    existing = to_edges(adjacency).withColumn("is_new", F.lit(False))
    incoming = edges.select(*ENTRY_COLUMNS, F.lit(True).alias("is_new"))
    entries = (
        existing.unionByName(incoming)
        .groupBy(ENTRY_COLUMNS)
        .agg(F.every("is_new").alias("is_new"))
    )
    merged = to_adjacency_lists(entries, cap, F.count_if("is_new").alias("added"))
    outcome = (
        F.when(F.col("had_list").isNull(), "inserted")
        .when(F.col("added") > 0, "updated")
        .otherwise("unchanged")
    )
    existing_nodes = adjacency.select("node_id", F.lit(True).alias("had_list"))
    return merged.join(existing_nodes, "node_id", "left").select(
        "node_id", outcome.alias("outcome"), "added", "neighbors"
    )
