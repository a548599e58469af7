"""Connected components and longest paths, computed by iterative graph contraction."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.functions.randomness import seeded_hash
from meander.operators.edges import PAIR_KEYS, add_reverse_edges, canonicalize_edges
from meander.operators.skew import attach, with_group_totals
from meander.sources.scratch import Stored, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node_id, component, component_size), ignoring edge direction.

    A component is labelled with its smallest node id. Each node selects the lowest randomly ranked
    node in its neighbourhood as leader, then merges into that node's leader. The merged nodes form
    the next, smaller graph. This takes a logarithmic number of levels even on a chain (randomised
    contraction; Bögeholz, Brand and Todor, 2020).
    """
    pairs = store(canonicalize_edges(edges).select(PAIR_KEYS).distinct())
    levels: list[Stored] = []
    while pairs.rows or not levels:
        initial_leaders = store(_select_leaders(pairs.frame, len(levels)))
        leaders = _propagate_leaders(initial_leaders, initial_leaders)
        levels.append(leaders)
        with_leaders = pairs
        for endpoint in PAIR_KEYS:
            with_leaders = _with_leader(with_leaders, endpoint, leaders)
        contracted = with_leaders.selectExpr(
            "src_leader AS src", "dst_leader AS dst"
        ).where("src <> dst")
        pairs = pairs.replaced_by(canonicalize_edges(contracted).distinct())

    labels = levels.pop()
    for level in reversed(levels):
        labels = _propagate_leaders(level, labels)
    aggs = {"component": F.min("node_id"), "component_size": F.count("*")}
    return with_group_totals(store(labels.frame), ["leader"], **aggs).select(
        "node_id", *aggs
    )


def _select_leaders(pairs: DataFrame, level: int) -> DataFrame:
    dst_ranks_lower = seeded_hash(level, "dst") < seeded_hash(level, "src")
    candidate = F.when(dst_ranks_lower, F.col("dst")).otherwise(F.col("src"))
    leader = F.min_by(candidate, seeded_hash(level, candidate)).alias("leader")
    return add_reverse_edges(pairs).groupBy(F.col("src").alias("node_id")).agg(leader)


def _propagate_leaders(members: Stored, leaders: Stored) -> Stored:
    """Replace each member's leader with that node's own leader (pointer jumping)."""
    propagated = _with_leader(members, "leader", leaders)
    propagated = members.derived(
        propagated.selectExpr("node_id", "leader_leader AS leader")
    )
    # The result is read several times; recomputing is only cheaper than storing while it is small.
    return propagated if propagated.is_small else members.replaced_by(propagated.frame)


def _with_leader(rows: Stored | DataFrame, node_col: str, leaders: Stored) -> DataFrame:
    """Add ``<node_col>_leader``, defaulting to the node itself if it has no leader."""
    leader_col = f"{node_col}_leader"
    lookup = leaders.select(
        F.col("node_id").alias(node_col), F.col("leader").alias(leader_col)
    )
    return attach(rows, lookup, [node_col], "left").withColumn(
        leader_col, F.coalesce(leader_col, node_col)
    )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return (node_id, max_moves), the longest path length from each node that can't reach a cycle.

    The working table holds *routes* (src, dst, moves). A null dst marks a terminated route, whose
    length is infinite if it reached a cycle. A node is resolved once all its routes have terminated
    or one is infinite; routes into it then terminate too. Routes also shortcut nodes with a single
    open route, halving a chain in every iteration. When no new node resolves to a finite length,
    all remaining nodes reach a cycle.
    """
    routes = store(_keep_longest_routes(_initial_routes(edges)))
    is_finite = (F.col("open") == 0) & (F.col("longest") < math.inf)
    finite_count = 0
    while True:
        nodes = store(_summarize_routes(routes.frame), finite=F.count_if(is_finite))
        if nodes.metrics["finite"] == finite_count:
            return nodes.frame.where(is_finite).selectExpr(
                "src AS node_id", "int(longest) max_moves"
            )
        finite_count = nodes.metrics["finite"]
        routes = routes.replaced_by(_keep_longest_routes(_extend_routes(routes, nodes)))
        nodes.release()


def _keep_longest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy(PAIR_KEYS).agg(F.max("moves").alias("moves"))


def _route(src_col: str, dst: Column | None, length: Column) -> Column:
    target = F.lit(dst).cast("bigint")
    return F.struct(
        F.col(src_col).alias("src"), target.alias("dst"), length.alias("moves")
    )


def _initial_routes(edges: DataFrame) -> DataFrame:
    """Build the initial routes, marking self-loops and reciprocal edges as cycles.

    This resolves most of a social graph early.
    """
    directions = edges.selectExpr(
        *PAIR_KEYS, "src <= dst AS from_src", "src >= dst AS from_dst"
    )
    pairs = canonicalize_edges(directions).groupBy(PAIR_KEYS)
    pairs = pairs.agg(
        *(
            F.some(f"from_{endpoint}").alias(f"from_{endpoint}")
            for endpoint in PAIR_KEYS
        )
    )
    is_cycle = F.col("from_src") & F.col("from_dst")
    routes = [
        F.when(is_cycle, _route(endpoint, None, F.lit(math.inf)))
        .when(F.col(f"from_{endpoint}"), _route(endpoint, F.col(other), F.lit(1.0)))
        .otherwise(_route(endpoint, None, F.lit(0.0)))
        for endpoint, other in (PAIR_KEYS, PAIR_KEYS[::-1])
    ]
    return pairs.select(F.inline(F.array(*routes)))


def _summarize_routes(routes: DataFrame) -> DataFrame:
    is_terminated = F.col("dst").isNull()
    return routes.groupBy("src").agg(
        F.max(F.when(is_terminated, F.col("moves")).otherwise(0.0)).alias("longest"),
        F.count("dst").alias("open"),
        F.max("dst").alias("onward"),
        F.max(F.when(~is_terminated, F.col("moves"))).alias("onward_moves"),
    )


def _extend_routes(routes: Stored, nodes: Stored) -> DataFrame:
    is_resolved = (F.col("open") == 0) | (F.col("longest") == math.inf)
    pending = attach(routes, nodes.where(~is_resolved).select("src"), ["src"], "semi")
    dst_nodes = nodes.select(
        F.col("src").alias("dst"), "longest", "open", "onward", "onward_moves"
    )

    length = F.col("moves")
    terminated = _route("src", None, length + F.col("longest"))
    shortcut = F.when(
        F.col("onward") == F.col("src"), _route("src", None, F.lit(math.inf))
    )
    shortcut = shortcut.otherwise(
        _route("src", F.col("onward"), length + F.col("onward_moves"))
    )
    extended = (
        F.when(is_resolved, F.array(terminated))
        .when(F.col("open") == 1, F.array(terminated, shortcut))
        .otherwise(F.array(_route("src", F.col("dst"), length)))
    )
    resolved = nodes.frame.where(is_resolved).selectExpr(
        "src", "NULL AS dst", "longest AS moves"
    )
    return (
        attach(pending, dst_nodes, ["dst"], "left")
        .select(F.inline(extended))
        .unionByName(resolved)
    )
