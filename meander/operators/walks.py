"""Random walk generation. All walks advance in lockstep, with one join per step."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.functions.randomness import seeded_hash
from meander.operators.bundled import (
    biased_steps,
    bundled_walks,
    worth_bundling,
    worth_packing,
)
from meander.operators.graph import Graph
from meander.operators.sampling import Move, MoveSampler, can_move, node_slots
from meander.params import WalkParams
from meander.session import estimate_task_count
from meander.sources.scratch import Stored, scratch_scope, store

WALK_KEYS = ["start_node", "walk_no"]

# Materialize walkers after this many steps to bound both the query plan size and the
# recomputation needed when an executor is lost.
_MOVES_PER_SEGMENT = 11
_WALKS_PER_BUNDLE = 500


def first_steps(sampler: MoveSampler, params: WalkParams) -> DataFrame:
    """Return the first step of each ``random_walks`` walk as (start_node, walk_no, next_node)."""
    advanced = sampler.weighted_move(keep_idle=False)(_init_walkers(sampler, params))
    return advanced.select(*WALK_KEYS, F.col("cur").alias("next_node"))


def random_walks(sampler: MoveSampler, params: WalkParams) -> Stored:
    """Generate (start_node, walk_no, path) walks from every node with an outgoing edge."""
    walkers = _init_walkers(sampler, params)
    # Sampling trials can only carry the path when they don't shuffle, and they drop walkers that
    # reach a dead end.
    if params.biased and (params.keep_stuck or not sampler.table.is_small):
        return _generate_biased_walks(sampler, walkers.drop("path"), params)
    if not sampler.table.is_small:
        move = sampler.weighted_move(
            params.keep_stuck, seeded_hash(params.seed, *WALK_KEYS)
        )
        suffixes = _compute_walk_paths(
            move(walkers.drop("path", "walk_seed")), move, params.walk_length
        )
        return store(
            suffixes.selectExpr(*WALK_KEYS, "concat(array(start_node), trail) AS path")
        )
    first_move = sampler.weighted_move(params.keep_stuck)
    next_move = sampler.biased_move(params.p, params.q) if params.biased else first_move
    moves = [first_move] + [next_move] * params.walk_length
    return _advance_walkers(sampler, walkers, moves, params, [*WALK_KEYS, "path"])


def draw_walks(graph: Graph, params: WalkParams) -> Stored:
    """Generate walks like ``random_walks``, for a graph that is sampled only once."""
    if worth_bundling(graph, params):
        return bundled_walks(graph, params)
    return random_walks(MoveSampler(graph, with_returns=params.biased), params)


def extend_walks(
    network: Graph | MoveSampler,
    walks: DataFrame,
    key_cols: list[str],
    params: WalkParams,
) -> DataFrame:
    """Append one biased step to each ``path`` that ends with a graph edge to a non-sink node.

    ``key_cols`` uniquely identify a walk. For a large graph, this avoids building a sampler for a
    single step.
    """
    stored_walks = store(walks.where(F.size("path") >= 2).select(*key_cols, "path"))
    walkers = stored_walks.select(
        *key_cols,
        F.try_element_at("path", F.lit(-2)).alias("prev"),
        F.try_element_at("path", F.lit(-1)).alias("cur"),
        seeded_hash(params.seed, *key_cols, F.size("path")).alias("walk_seed"),
        F.lit(1).alias("moves_left"),
    )
    if isinstance(network, Graph) and worth_packing(network):
        steps = biased_steps(network, walkers, key_cols, params)
    else:
        sampler = (
            MoveSampler(network, with_returns=True)
            if isinstance(network, Graph)
            else network
        )
        advanced = sampler.biased_move(params.p, params.q)(
            sampler.resume(walkers.frame)
        )
        steps = store(advanced.select(*key_cols, "cur"))
    joined = stored_walks.frame.join(steps.for_join(), key_cols)
    return joined.selectExpr(*key_cols, "concat(path, array(cur)) AS path")


def refresh_walks(
    sampler: MoveSampler,
    walks: DataFrame,
    changed_nodes: DataFrame,
    batch_no: int,
    params: WalkParams,
) -> Stored:
    """Return the unbiased walks to upsert after ``changed_nodes`` gained outgoing weight.

    ``walks`` and the result have columns (start_node, walk_no, path, changed_in). Both include
    walks truncated at a dead end, which a later edge may extend. Each walk is resampled from its
    first changed node. Earlier steps have the same transition probabilities on the new graph, so
    the updated corpus has exactly the same distribution as a full regeneration. Nodes that gained
    their first edge get new walks.
    """
    if params.biased:
        raise ValueError("only walks with p = q = 1 can be refreshed")
    changed_nodes = store(changed_nodes.select("node_id").distinct())
    step_sources = F.posexplode(F.slice("path", 1, params.moves)).alias(
        "position", "node_id"
    )
    prefix_lengths = (
        sampler.graph.attach(
            walks.select(*WALK_KEYS, step_sources), changed_nodes, ["node_id"], "semi"
        )
        .groupBy(WALK_KEYS)
        .agg((F.min("position") + 1).alias("kept_nodes"))
    )
    truncated_walks = walks.join(store(prefix_lengths).for_join(), WALK_KEYS).select(
        *WALK_KEYS,
        F.slice("path", 1, F.col("kept_nodes")).alias("path"),
        F.xxhash64("path").alias("old_path_hash"),
        "changed_in",
    )
    new_start_nodes = changed_nodes.frame.toDF("start_node").join(
        walks.where(F.col("walk_no") == 0), "start_node", "anti"
    )
    new_walks = new_start_nodes.select(
        "start_node",
        _explode_range(params.num_walks, "walk_no"),
        F.array("start_node").alias("path"),
    )

    prefixes = truncated_walks.unionByName(new_walks, allowMissingColumns=True)
    if not sampler.table.is_small:
        prefixes = store(prefixes).frame
    walkers = prefixes.withColumns(
        {
            "cur": F.try_element_at("path", F.lit(-1)),
            "moves_left": params.path_nodes - F.size("path"),
        }
    )
    walkers = sampler.graph.with_node(walkers, "cur", slots=node_slots())
    seed = seeded_hash(params.seed, F.lit(batch_no), *WALK_KEYS)
    is_unchanged = F.xxhash64("path") == F.col("old_path_hash")
    changed_in = (
        F.when(is_unchanged, F.col("changed_in"))
        .otherwise(batch_no)
        .alias("changed_in")
    )
    columns = [*WALK_KEYS, "path", changed_in]
    if sampler.table.is_small:
        moves = [sampler.weighted_move(keep_idle=True)] * params.moves
        return _advance_walkers(
            sampler, walkers.withColumn("walk_seed", seed), moves, params, columns
        )
    suffixes = store(
        _compute_walk_paths(
            walkers, sampler.weighted_move(keep_idle=True, seed=seed), params.moves
        )
    )
    path = F.expr("concat(slice(path, 1, size(path) - 1), trail)")
    full_walks = prefixes.join(suffixes.for_join(), WALK_KEYS).withColumn("path", path)
    return suffixes.replaced_by(full_walks.select(*columns))


def estimate_personalized_pagerank(
    sampler: MoveSampler,
    sources: DataFrame,
    stop_probability: float,
    walks: int,
    seed: int,
) -> DataFrame:
    """Estimate personalized PageRank from the endpoints of randomly terminated walks.

    Runs ``walks`` walks per ``source_node``. Walk lengths are quantiles of the geometric
    distribution given by ``stop_probability``, which has lower variance than sampling them.
    Finished walks leave the active set after each segment.

    Returns (source_node, node_id, proximity).
    """
    source_nodes = store(
        sampler.graph.with_node(sources, "source_node", slots=node_slots())
    )
    num_partitions = estimate_task_count(
        sources.sparkSession, source_nodes.rows * walks
    )
    bundles = source_nodes.frame.select(
        "*", _explode_range(math.ceil(walks / _WALKS_PER_BUNDLE), "bundle")
    )
    bundles = bundles.repartition(num_partitions, "source_node", "bundle")
    walk_no = F.col("bundle") * _WALKS_PER_BUNDLE + F.col("member")
    walk_length = F.floor(
        F.log((walk_no + 0.5) / walks) / math.log1p(-stop_probability)
    )
    walkers = (
        bundles.select("*", _explode_range(_WALKS_PER_BUNDLE, "member"))
        .where(walk_no < walks)
        .select(
            "source_node",
            F.col("source_node").alias("cur"),
            "slots",
            seeded_hash(seed, "source_node", walk_no).alias("walk_seed"),
            walk_length.alias("moves_left"),
        )
    )

    is_active = can_move()
    segment_moves = [sampler.weighted_move(keep_idle=True)] * _MOVES_PER_SEGMENT
    finished = []
    while True:
        checkpoint = store(
            _apply_moves(segment_moves, walkers), under_way=F.count_if(is_active)
        )
        finished.append(checkpoint.frame.where(~is_active))
        if not checkpoint.metrics["under_way"]:
            break
        walkers = checkpoint.frame.where(is_active)
    endpoints = reduce(DataFrame.unionByName, finished)
    return endpoints.groupBy("source_node", F.col("cur").alias("node_id")).agg(
        (F.count("*") / walks).alias("proximity")
    )


def _explode_range(count: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)


def _init_walkers(sampler: MoveSampler, params: WalkParams) -> DataFrame:
    walkers = sampler.graph.nodes.frame.where(F.col("out_degree") > 0).select(
        F.col("node_id").alias("start_node"),
        _explode_range(params.num_walks, "walk_no"),
        node_slots().alias("slots"),
    )
    initial_state = {
        "cur": F.col("start_node"),
        "path": F.array("start_node"),
        "walk_seed": seeded_hash(params.seed, *WALK_KEYS),
        "moves_left": F.lit(params.moves),
    }
    if params.biased:
        initial_state.update(prev=F.col("start_node"), prev_slots=F.col("slots"))
        initial_state.update(back_low=F.lit(0.0), back_high=F.lit(0.0))
    return walkers.withColumns(initial_state)


def _apply_moves(moves: Sequence[Move], walkers: DataFrame) -> DataFrame:
    """Apply ``moves`` in order, recording the walker count after each as an observed metric.

    ``observe`` also acts as a whole-stage codegen boundary. Without it, the broadcast joins would
    be fused into a single method too large for the JVM to compile.
    """
    count = F.expr("count(*) AS walkers")
    for step, move in enumerate(moves):
        walkers = move(walkers).observe(f"move_{step}", count)
    return walkers


def _repartition_walkers(
    sampler: MoveSampler, walkers: DataFrame, params: WalkParams
) -> DataFrame:
    """Repartition walkers by seed if the graph is small enough to broadcast.

    Broadcast joins preserve this partitioning, so later steps need no further shuffle.
    """
    num_partitions = estimate_task_count(
        walkers.sparkSession, sampler.graph.nodes.rows * params.num_walks
    )
    return (
        walkers.repartition(num_partitions, "walk_seed")
        if sampler.table.is_small
        else walkers
    )


def _advance_walkers(
    sampler: MoveSampler,
    walkers: DataFrame,
    moves: Sequence[Move],
    params: WalkParams,
    columns: Sequence[Column | str],
) -> Stored:
    """Apply all ``moves``, materializing after each segment, and select ``columns``."""
    checkpoint = None
    for start in range(0, len(moves), _MOVES_PER_SEGMENT):
        end = start + _MOVES_PER_SEGMENT
        walkers = _apply_moves(
            moves[start:end], _repartition_walkers(sampler, walkers, params)
        )
        if end >= len(moves):
            walkers = walkers.select(*columns)
        checkpoint = checkpoint.replaced_by(walkers) if checkpoint else store(walkers)
        walkers = checkpoint.frame
    return checkpoint


def _compute_walk_paths(walkers: DataFrame, move: Move, num_steps: int) -> DataFrame:
    """Return (start_node, walk_no, trail) with the nodes visited in ``num_steps`` from ``cur``.

    Intended for shuffle joins. Each row carries only the nodes from the current segment, and the
    segments are joined at the end, so the cost per step doesn't grow with walk length.
    """

    def make_recording_move(name: str) -> Move:
        return lambda df: move(df.withColumn(name, F.when(can_move(), F.col("cur"))))

    state_cols = [*WALK_KEYS, "cur", "slots", "moves_left"]
    step_cols = [f"departure_{step}" for step in range(num_steps)]
    previous_segments = []
    for start in range(0, num_steps, _MOVES_PER_SEGMENT):
        segment_cols = step_cols[start : start + _MOVES_PER_SEGMENT]
        walkers = _apply_moves(
            [make_recording_move(name) for name in segment_cols],
            walkers.select(state_cols),
        )
        if start + _MOVES_PER_SEGMENT < num_steps:
            checkpoint = store(walkers)
            previous_segments.append(checkpoint.select(*WALK_KEYS, *segment_cols))
            walkers = checkpoint.frame
    for segment in previous_segments:
        walkers = walkers.join(segment.for_join(), WALK_KEYS)
    return walkers.select(
        *WALK_KEYS, F.array_compact(F.array(*step_cols, "cur")).alias("trail")
    )


def _generate_biased_walks(
    sampler: MoveSampler, walkers: DataFrame, params: WalkParams
) -> Stored:
    """Sample and materialize each step without a path column, then assemble the paths once."""
    move = sampler.biased_move(params.p, params.q)
    step_cols = [*WALK_KEYS, "moves_left", "cur"]
    with scratch_scope(walkers.sparkSession):
        checkpoint = store(
            sampler.weighted_move(keep_idle=False)(
                _repartition_walkers(sampler, walkers, params)
            )
        )
        steps = []
        for _ in range(params.walk_length):
            steps.append(store(checkpoint.frame.select(step_cols)).frame)
            checkpoint = checkpoint.replaced_by(
                move(_repartition_walkers(sampler, checkpoint.frame, params))
            )
        # No partition holds two steps of the same walk, so map-side aggregation saves nothing.
        all_steps = reduce(
            DataFrame.unionByName, steps, checkpoint.frame.select(step_cols)
        )
        num_partitions = estimate_task_count(
            walkers.sparkSession, sampler.graph.nodes.rows * params.num_walks
        )
        steps_by_walk = all_steps.repartition(num_partitions, *WALK_KEYS).groupBy(
            WALK_KEYS
        )
        node_exprs = (
            f"max(if(moves_left = {moves_left}, cur, NULL))"
            for moves_left in reversed(range(params.moves))
        )
        walks = steps_by_walk.agg(
            F.array_compact(F.array("start_node", *map(F.expr, node_exprs))).alias(
                "path"
            )
        )
        if not params.keep_stuck:
            walks = walks.where(F.size("path") == params.path_nodes)
        return store(walks).outliving_scope()
