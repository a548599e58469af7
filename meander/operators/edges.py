"""Validate, deduplicate and aggregate edge log rows into weighted pairs.

Three terms are used throughout. An *edge* is a (src, dst, weight) row and may have duplicates. An
*entry* is a distinct edge. A *pair* is a distinct (src, dst), weighted by the sum of its entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.functions.numbers import is_valid_weight
from meander.operators.ordering import top_per_group, supports_group_limit_pushdown
from meander.operators.skew import attach, find_large_groups
from meander.sources.scratch import Stored, as_frame, as_stored

PAIR_KEYS = ["src", "dst"]
ENTRY_COLUMNS = ["src", "dst", "weight"]


def edge_log_weight() -> Column:
    """Return a logged edge's weight: its ``link_time``, or 1 if that is null or NaN."""
    return F.coalesce(F.nanvl("link_time", F.lit(1.0)), F.lit(1.0))


def has_endpoints() -> Column:
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def valid_edges(edge_log: DataFrame) -> DataFrame:
    """Return (src, dst, weight, batch_no) for log rows with both endpoints and a valid weight."""
    weight = edge_log_weight()
    valid = edge_log.where(has_endpoints() & is_valid_weight(weight))
    return valid.select(*PAIR_KEYS, weight.alias("weight"), "batch_no")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge except self-loops, in a single scan."""
    endpoints = F.expr(
        "inline(slice(array(struct(src, dst), struct(dst AS src, src AS dst)),"
        " 1, if(src = dst, 1, 2)))"
    )
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in PAIR_KEYS)
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order endpoints so that src <= dst, giving an edge and its reverse the same key."""
    return edges.withColumns(
        {"src": F.least(*PAIR_KEYS), "dst": F.greatest(*PAIR_KEYS)}
    )


def distinct_entries(edges: DataFrame) -> DataFrame:
    return edges.select(ENTRY_COLUMNS).distinct()


def entries_with_first_batch(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, keeping the earliest ``batch_no`` of each entry."""
    return edges.groupBy(ENTRY_COLUMNS).agg(F.min("batch_no").alias("batch_no"))


def aggregate_by_pair(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per pair with its ``entries`` count, total ``weight`` and ``extra_aggs``."""
    totals = [F.count("*").alias("entries"), F.sum("weight").alias("weight")]
    return entries.groupBy(PAIR_KEYS).agg(*totals, *extra_aggs)


def weighted_pairs(edges: DataFrame, directed: bool = True) -> DataFrame:
    """Return (src, dst, entries, weight). Undirected pairs are aggregated once, then mirrored."""
    if directed:
        return aggregate_by_pair(distinct_entries(edges))
    return add_reverse_edges(weighted_pairs(canonicalize_edges(edges)))


def unweighted_pairs(edges: DataFrame, directed: bool = True) -> DataFrame:
    """Return (src, dst, weight) with a weight of 1 for every distinct pair."""
    if directed:
        return edges.select(PAIR_KEYS).distinct().withColumn("weight", F.lit(1.0))
    return add_reverse_edges(unweighted_pairs(canonicalize_edges(edges)))


def top_entries_by_weight(entries: DataFrame, cap: int) -> DataFrame:
    """Return each node's top ``cap`` entries by weight, with ``rank_no``; lower dst wins ties."""
    return top_per_group(entries, ["src"], [F.desc("weight"), "dst"], cap)


def cap_entries(entries: Stored | DataFrame, cap: int) -> DataFrame:
    """Return the same entries as ``top_entries_by_weight``, without ``rank_no``.

    For a large cap, only the entries of nodes that exceed it are sorted.
    """
    if supports_group_limit_pushdown(as_frame(entries), cap):
        return top_entries_by_weight(as_frame(entries), cap).drop("rank_no")
    stored = as_stored(entries)
    hubs = find_large_groups(stored, ["src"], cap)
    if not hubs.rows:
        return stored.frame
    capped = top_entries_by_weight(attach(stored, hubs, ["src"], "semi"), cap).drop(
        "rank_no"
    )
    return attach(stored, hubs, ["src"], "anti").unionByName(capped)


def count_entries_over_cap(entries: Stored, cap: int) -> int:
    """Count the entries that ``cap_entries`` would drop."""
    if entries.rows <= cap:
        return 0
    counts = entries.frame.groupBy("src").count().where(F.col("count") > cap)
    return counts.agg(F.sum(F.col("count") - cap)).first()[0] or 0


def undirected_entries(entries: DataFrame) -> DataFrame:
    return add_reverse_edges(distinct_entries(canonicalize_edges(entries)))


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one (node_id, outgoing) row per endpoint, keeping other columns."""
    endpoints = F.expr("stack(2, src, true, dst, false) AS (node_id, outgoing)")
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in PAIR_KEYS)
    )


def degrees(pairs: DataFrame) -> DataFrame:
    """Return (node_id, out_degree, in_degree, out_weight) for every node in ``pairs``."""
    is_outgoing = F.col("outgoing")
    return (
        explode_endpoints(pairs)
        .groupBy("node_id")
        .agg(
            F.count_if(is_outgoing).alias("out_degree"),
            F.count_if(~is_outgoing).alias("in_degree"),
            F.sum(F.when(is_outgoing, F.col("weight")).otherwise(0.0)).alias(
                "out_weight"
            ),
        )
    )
