"""Exact transition probabilities for random walks.

After a move from *prev* to *cur*, a candidate *x* is a *return* if it is *prev*, *near* if
(*prev*, *x*) is a pair, and *outward* otherwise. Its weight is divided by p, 1 or q respectively.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.operators.edges import PAIR_KEYS, canonicalize_edges
from meander.operators.graph import Graph
from meander.operators.ordering import with_running_totals
from meander.operators.skew import find_large_groups, with_group_totals
from meander.session import get_max_rows_per_key
from meander.sources.scratch import Stored, store


def first_order(pairs: Stored) -> DataFrame:
    """Return first-order transitions (src, dst, probability, cumulative), summed in dst order."""
    hubs = find_large_groups(
        pairs, ["src"], get_max_rows_per_key(pairs.frame.sparkSession)
    )
    totals = with_running_totals(
        pairs.frame, ["src"], ["dst"], {"weight": F.col("weight")}, hubs
    )
    return totals.selectExpr(
        *PAIR_KEYS,
        "weight / total_weight AS probability",
        "running_weight / total_weight AS cumulative",
    )


def compute_transition_shifts(entries: DataFrame, is_new: Column) -> DataFrame:
    """Return (node_id, new_entries, shift) for the source nodes of entries matching ``is_new``.

    ``shift`` is the total variation distance between the node's transition distributions before and
    after the new entries, rounded to nine decimals. It is 1 for a node with no previous entries.
    """
    pairs = entries.groupBy(PAIR_KEYS).agg(
        F.count_if(is_new).alias("new_entries"),
        F.sum(F.when(is_new, 0.0).otherwise(F.col("weight"))).alias("old"),
        F.sum(F.when(is_new, F.col("weight")).otherwise(0.0)).alias("gain"),
    )
    totals = {"all_old": F.sum("old"), "all_gain": F.sum("gain")}
    pairs = with_group_totals(store(pairs), ["src"], **totals).where("all_gain > 0")
    prob_decrease = (
        "(try_divide(old, all_old) * all_gain - gain) / (all_old + all_gain)"
    )
    return pairs.groupBy(F.col("src").alias("node_id")).agg(
        F.sum("new_entries").alias("new_entries"),
        F.expr(
            f"if(max(all_old) = 0, 1, round(sum(greatest({prob_decrease}, 0)), 9)) AS shift"
        ),
    )


def compute_arrival_stats(graph: Graph) -> DataFrame:
    """Summarize the next-move candidates after each pair without enumerating them.

    Returns one row per (src, dst) with ``src_degree``, ``dst_degree``, ``dst_weight`` (the total
    outgoing weight of dst), ``back_weight`` (the weight of the reverse pair, or 0), and the count
    and weight of the near candidates as ``near_count`` and ``near_weight``. ``near_bits`` is a
    64-bit Bloom filter in which each near candidate sets one bit.
    """
    links = _build_undirected_links(graph)
    link_stats = links.join(_common_neighbor_stats(graph, links), PAIR_KEYS, "left")

    def build_directed_stats(source: str, target: str) -> Column:
        return F.struct(
            F.col(source).alias("src"),
            F.col(target).alias("dst"),
            F.col(f"from_{source}").alias("weight"),
            F.col(f"{source}_degree").alias("src_degree"),
            F.col(f"{target}_degree").alias("dst_degree"),
            F.col(f"{target}_weight").alias("dst_weight"),
            F.coalesce(f"from_{target}", F.lit(0.0)).alias("back_weight"),
            F.coalesce(f"count_at_{target}", F.lit(0)).alias("near_count"),
            F.coalesce(f"weight_at_{target}", F.lit(0.0)).alias("near_weight"),
            F.coalesce("shared_bits", F.lit(0)).alias("near_bits"),
        )

    directions = F.array(
        build_directed_stats("src", "dst"),
        F.when(~_is_self_loop(), build_directed_stats("dst", "src")),
    )
    return link_stats.select(F.inline(directions)).where(F.col("weight").isNotNull())


def move_kind_probabilities(graph: Graph, p: float, q: float) -> DataFrame:
    """Compute the return, near and outward probabilities for each pair into a non-sink node."""
    weights = _move_kind_weights(p, q)
    total_weight = sum(weights.values())
    return _non_sink_arrivals(graph).select(
        "prev_node",
        "cur_node",
        *(
            (weight / total_weight).alias(f"{kind}_share")
            for kind, weight in weights.items()
        ),
    )


def second_order(graph: Graph, p: float, q: float) -> DataFrame:
    """Return (prev_node, cur_node, next_node, move_kind, probability) for every two-step path.

    Normalizing totals are computed before the candidates are expanded, so the result is never
    grouped or sorted. In a large graph, looking up a candidate requires a shuffle, so only those
    that pass the ``near_bits`` Bloom filter are looked up.
    """
    total_weight = sum(_move_kind_weights(p, q).values())
    columns = ["prev_node", "cur_node", "near_bits", total_weight.alias("total")]
    totals = store(_non_sink_arrivals(graph).select(columns))
    paths = graph.follow(totals.frame, "cur_node", "next_node", "weight")
    if graph.pairs.is_small:
        moves = graph.with_weight(paths, "prev_node", "next_node", "shortcut")
    else:
        may_be_near = F.col("near_bits").bitwiseAND(_bloom_bit("next_node")) != 0
        moves = graph.with_weight(
            paths.where(may_be_near), "prev_node", "next_node", "shortcut"
        )
        moves = moves.unionByName(paths.where(~may_be_near), allowMissingColumns=True)
    is_return = F.col("next_node") == F.col("prev_node")
    is_near = F.col("shortcut").isNotNull()
    divisor = F.when(is_return, p).when(is_near, 1.0).otherwise(q)
    return moves.select(
        "prev_node",
        "cur_node",
        "next_node",
        F.when(is_return, "return")
        .when(is_near, "near")
        .otherwise("outward")
        .alias("move_kind"),
        (F.col("weight") / divisor / F.col("total")).alias("probability"),
    )


def _bloom_bit(node_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int(pmod(hash({node_col}), 64)))")


def _is_self_loop() -> Column:
    return F.col("src") == F.col("dst")


def _build_undirected_links(graph: Graph) -> DataFrame:
    """Merge each pair and its reverse into one row with both weights and both endpoints' totals."""
    directed_pairs = graph.pairs.frame.select(
        *PAIR_KEYS,
        F.when(F.col("src") <= F.col("dst"), F.col("weight")).alias("from_src"),
        F.when(F.col("src") >= F.col("dst"), F.col("weight")).alias("from_dst"),
    )
    weight_aggs = [
        F.max(f"from_{endpoint}").alias(f"from_{endpoint}") for endpoint in PAIR_KEYS
    ]
    links = canonicalize_edges(directed_pairs).groupBy(PAIR_KEYS).agg(*weight_aggs)
    for endpoint in PAIR_KEYS:
        totals = {
            f"{endpoint}_degree": F.col("out_degree"),
            f"{endpoint}_weight": F.col("out_weight"),
        }
        links = graph.with_node(links, endpoint, **totals)
    return store(links).frame


def _common_neighbor_stats(graph: Graph, links: DataFrame) -> DataFrame:
    """Compute the count and total weight of a link's common neighbours from each endpoint.

    Only the lower-degree endpoint is expanded and the other is probed, so the cost of a link to a
    hub is proportional to the smaller degree.
    """
    src_is_smaller = F.col("src_degree") <= F.col("dst_degree")
    endpoints = links.select(
        F.when(src_is_smaller, F.col("src")).otherwise(F.col("dst")).alias("small"),
        F.when(src_is_smaller, F.col("dst")).otherwise(F.col("src")).alias("large"),
    )
    candidates = graph.follow(endpoints, "small", "shared", "at_small")
    join_keys = ["large", "shared"]
    common_neighbors = graph.attach(
        candidates, graph.pairs_as(*join_keys, "at_large"), join_keys
    )

    agg_exprs = [F.bit_or(_bloom_bit("shared")).alias("shared_bits")]
    for endpoint, other_endpoint in (PAIR_KEYS, PAIR_KEYS[::-1]):
        is_near = F.col("shared") != F.col(other_endpoint)
        weight = F.expr(f"if({endpoint} = small, at_small, at_large)")
        agg_exprs.append(F.count_if(is_near).alias(f"count_at_{endpoint}"))
        agg_exprs.append(F.sum(F.when(is_near, weight)).alias(f"weight_at_{endpoint}"))
    canonical_keys = {
        "src": F.least("small", "large"),
        "dst": F.greatest("small", "large"),
    }
    return (
        common_neighbors.withColumns(canonical_keys).groupBy(PAIR_KEYS).agg(*agg_exprs)
    )


def _non_sink_arrivals(graph: Graph) -> DataFrame:
    non_sink_stats = compute_arrival_stats(graph).where(F.col("dst_degree") > 0)
    return non_sink_stats.withColumnsRenamed({"src": "prev_node", "dst": "cur_node"})


def _move_kind_weights(p: float, q: float) -> dict[str, Column]:
    back_weight = F.col("back_weight")
    near_weight = F.col("near_weight")
    outward_weight = F.greatest(
        F.col("dst_weight") - back_weight - near_weight, F.lit(0.0)
    )
    return {
        "return": back_weight / p,
        "near": near_weight,
        "outward": outward_weight / q,
    }
