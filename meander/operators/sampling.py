"""Weighted random walk moves, implemented as equi-joins.

Moves use inverse transform sampling. A node's outgoing pairs divide [0, 1) into intervals as wide
as their probabilities, and a walker follows the pair whose interval contains its uniform random
draw, the ``ticket`` column. Intervals are stored in *blocks* of a few dozen, so a typical node takes
one row and a hub takes many. To look up a block by join key, [0, 1) is also divided into at least
as many equal *slots* as the node has blocks, and intervals are indexed by the slots that they
overlap (the guide table of Chen and Asau, 1974). A move is then a join on (node, slot) that examines
at most two rows on average, regardless of degree. The slots also salt the join: a hub's pairs and
the walkers at a high in-degree node are distributed evenly over them. Skew that degree does not
predict, such as at the only neighbour of such a node, is handled by Spark's adaptive skew join.

A walker is a row with the following columns. Any other columns are passed through.

* ``cur``, ``slots``: the current node and its number of slots, which is 0 for a sink;
* ``walk_seed``: the seed for its random draws;
* ``moves_left``: the number of moves remaining;
* optionally ``path``, to which each move is appended;
* for biased moves, ``prev`` and ``prev_slots`` for the previous node, and the interval
  ``back_low``, ``back_high`` of the pair that returns to it.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.functions.neighbors import WEIGHT_SCALE
from meander.functions.randomness import RETURN, TICKET, TRIALS, uniform
from meander.operators.graph import Graph
from meander.operators.ordering import with_running_totals
from meander.operators.skew import attach
from meander.session import run_concurrently, enable_codegen_reuse
from meander.sources.scratch import Stored, store

Move = Callable[[DataFrame], DataFrame]

_BLOCK_PAIRS = 36
# A block is searched in two steps: first for the right run of this many intervals, then within it.
_RUN_PAIRS = 6
_ARRIVING_PAIRS_PER_SLOT = 256
_MAX_SLOTS = 1 << 24
_CONSUMED_COLUMNS = ("prev", "prev_slots", "back_low", "back_high")


def node_slots() -> Column:
    """Return the number of slots for a row of ``Graph.nodes``."""
    required_slots = f"ceil(greatest(out_degree / {_BLOCK_PAIRS}, in_degree / {_ARRIVING_PAIRS_PER_SLOT}))"
    return F.expr(f"if(out_degree > 0, int(least({required_slots}, {_MAX_SLOTS})), 0)")


def can_move() -> Column:
    """Return a predicate for walkers that have moves left and are not at a sink."""
    return F.expr("slots > 0 AND moves_left > 0")


class MoveSampler:
    """Samples moves from a graph's materialized block table. Biased moves need ``with_returns``."""

    def __init__(self, graph: Graph, with_returns: bool = False) -> None:
        enable_codegen_reuse(graph.spark)
        self.graph = graph
        self._with_returns = with_returns
        # The walker columns that a move updates from the sampled pair.
        landing = ["cur", "slots"]
        if with_returns:
            landing += ["back_low", "back_high"]
            self._intervals = store(_intervals(graph))
            blocks = _build_blocks(_with_reverse_interval(self._intervals), landing)
            writes = [
                partial(store, blocks),
                partial(store, _build_neighbor_lists(self._intervals)),
            ]
            self.table, self._neighbors = run_concurrently(graph.spark, writes)
        else:
            self.table = store(_build_blocks(_intervals(graph), landing))
        self._chosen = {name: f"get(each_{name}, choice)" for name in landing}

    def resume(self, walkers: DataFrame) -> DataFrame:
        """Add the columns a biased move needs, dropping rows whose (prev, cur) is not a pair."""
        self._require_returns()
        incoming_pairs = self._intervals.renamed(
            prev="from_node", cur="to_cur", prev_slots="from_slots", slots="to_slots"
        )
        reverse_pairs = self._intervals.renamed(
            cur="from_node", prev="to_cur", back_low="low", back_high="high"
        )
        joined = attach(
            attach(walkers, incoming_pairs, ["prev", "cur"]),
            reverse_pairs,
            ["prev", "cur"],
            "left",
        )
        return joined.fillna(0.0, ["back_low", "back_high"])

    def weighted_move(self, keep_idle: bool, seed: Column | None = None) -> Move:
        """Return a transform that samples one move per walker in proportion to edge weight.

        Walkers at a sink or with no moves left pass through unchanged if ``keep_idle``, and are
        dropped otherwise. ``seed`` is an expression to use instead of ``walk_seed``. If it is given,
        the random draw is recomputed after the shuffle, since random numbers don't compress.
        """
        walk_seed = F.col("walk_seed") if seed is None else seed
        draw = self._draw(
            uniform(walk_seed, "moves_left", F.lit(TICKET)), keep_idle, seed
        )
        return lambda walkers: _land(
            draw(walkers), walkers.columns, self._chosen, keep_idle
        )

    def biased_move(self, p: float, q: float) -> Move:
        """Return a transform that samples one exact second-order move per walker.

        Walkers that can't move are dropped. This is rejection sampling with the trials evaluated in
        parallel, so no table of two-step paths is needed. A trial either returns to the previous
        node, or proposes another neighbour by weight and accepts it in proportion to its bias. Some
        trials are *guaranteed*: they accept any proposal. The number of trials before the first
        guaranteed one is geometrically distributed and needs no lookup, so a walker evaluates only
        those trials, at most max(q, 1/q) on average, in one join, and takes the first that is
        accepted. The walker's extra columns are copied to every trial, so omit ``path`` when the
        joins require a shuffle.
        """
        self._require_returns()
        random_draw, trials = _trials(p, q)
        draw = self._draw(random_draw, keep_idle=False)
        proposal_exprs = [f"{expr} AS to_{name}" for name, expr in self._chosen.items()]
        landing = {name: f"to_{name}" for name in self._chosen}

        def move(walkers: DataFrame) -> DataFrame:
            drawn = draw(walkers.withColumn("trial", trials))
            passthrough_cols = [
                name for name in walkers.columns if name not in _CONSUMED_COLUMNS
            ]
            proposals = drawn.selectExpr(
                *passthrough_cols, "prev", "prev_slots", "trial", *proposal_exprs
            )
            # With q = 1, near and outward moves have the same bias and the only trial is guaranteed.
            if q != 1:
                proposals = self._first_success(
                    proposals, passthrough_cols, near_succeeds=q > 1
                )
            return _land(proposals, walkers.columns, landing, keep_idle=False)

        return move

    def _require_returns(self) -> None:
        if not self._with_returns:
            raise ValueError("biased moves need a sampler built with_returns")

    def _draw(
        self, random_draw: Column, keep_idle: bool, seed: Column | None = None
    ) -> Move:
        """Return a transform that joins each row to the block containing its random draw.

        The index of the matching interval within the block is added as ``choice``.
        """
        drawn, idle_key = (
            (F.col("ticket"), _salted_unmatched_key())
            if seed is None
            else (random_draw, _salted_unmatched_key(seed))
        )
        slot = F.when(can_move(), F.floor(drawn * F.col("slots"))).otherwise(idle_key)
        join_condition = (
            F.expr("cur = from_node")
            & (F.col("low") <= drawn)
            & (drawn < F.col("high"))
        )
        join_condition &= slot == F.col("from_slot")
        blocks = self.table.for_join()
        how = "left" if keep_idle else "inner"
        search_exprs = [
            f"{_intervals_passed_sql('0', _BLOCK_PAIRS, _RUN_PAIRS)} AS run",
            f"run + {_intervals_passed_sql('run', _RUN_PAIRS, 1)} AS choice",
        ]

        def draw(df: DataFrame) -> DataFrame:
            if seed is None:
                joined = df.withColumn("ticket", random_draw).join(
                    blocks, join_condition, how
                )
            else:
                joined = df.join(blocks, join_condition, how).withColumn(
                    "ticket", random_draw
                )
            return joined.selectExpr("*", *search_exprs)

        return draw

    def _first_success(
        self, proposals: DataFrame, walker: list[str], near_succeeds: bool
    ) -> DataFrame:
        """Keep the first accepted trial for each walker."""
        is_guaranteed = F.col("trial") == 0
        bucket = F.when(is_guaranteed, _salted_unmatched_key()).otherwise(
            F.expr("pmod(xxhash64(to_cur), prev_slots)")
        )
        join_condition = F.expr("prev = near_node") & (bucket == F.col("near_list"))
        is_near = F.expr("array_contains(near, to_cur) IS TRUE")
        first_trial_aggs = [
            F.expr(f"max_by(to_{name}, trial) AS to_{name}") for name in self._chosen
        ]
        return (
            proposals.join(self._neighbors.for_join(), join_condition, "left")
            .where(is_guaranteed | (is_near if near_succeeds else ~is_near))
            .groupBy(walker)
            .agg(*first_trial_aggs)
        )


def _land(
    drawn: DataFrame, walker: list[str], landing: dict[str, str], keep_idle: bool
) -> DataFrame:
    """Apply the sampled moves and select the columns listed in ``walker``."""
    updates = {
        **landing,
        "prev": "cur",
        "prev_slots": "slots",
        "moves_left": "moves_left - 1",
        "path": f"concat(path, array({landing['cur']}))",
    }
    if keep_idle:
        is_idle = f"{landing['cur']} IS NULL"
        updates = {
            name: f"if({is_idle}, {name}, {expr})" for name, expr in updates.items()
        }
    return drawn.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in walker)
    )


def _walker_uniform(stream_id: int, *extra_cols: str) -> Column:
    return uniform("walk_seed", "moves_left", F.lit(stream_id), *extra_cols)


def _salted_unmatched_key(seed: Column | str = "walk_seed") -> Column:
    """Return a negative join key that never matches and is salted to avoid skew."""
    return -1 - F.shiftrightunsigned(seed, 1)


def _intervals_passed_sql(start: str, length: int, stride: int) -> str:
    """Build SQL that counts how many of ``length`` intervals from ``start`` lie below ``ticket``.

    The count is rounded down to a multiple of ``stride``.
    """
    counts = reversed(range(stride, length, stride))
    cases = (
        f"WHEN get(highs, {start} + {count - 1}) <= ticket THEN {count}"
        for count in counts
    )
    return f"CASE {' '.join(cases)} ELSE 0 END"


def _trials(p: float, q: float) -> tuple[Column, Column]:
    """Return a trial's random draw and a generator expression for a walker's trial numbers.

    Trials are numbered in descending order, ending with the guaranteed trial 0.
    """
    back_low = F.col("back_low")
    back_high = F.col("back_high")
    back_prob = back_high - back_low
    return_mass = back_prob / p
    guaranteed_mass = return_mass + min(1.0, 1 / q) * (1 - back_prob)
    rejectable_mass = abs(1 - 1 / q) * (1 - back_prob)

    is_return = (F.col("trial") == 0) & (
        _walker_uniform(RETURN) * guaranteed_mass < return_mass
    )
    # Starting at the end of the return interval and wrapping around at 1 covers all other intervals.
    non_return_draw = (
        back_high + _walker_uniform(TICKET, "trial") * (1 - back_prob)
    ) % 1
    # Keep the draw non-nullable. Otherwise Spark copies it into a filter, and a move's generated
    # code becomes too large for the JVM to compile.
    random_draw = F.coalesce(
        F.when(is_return, back_low).otherwise(non_return_draw), F.lit(0.0)
    )
    rejectable_count = F.floor(
        F.log1p(-_walker_uniform(TRIALS))
        / F.log(rejectable_mass / (guaranteed_mass + rejectable_mass))
    )
    first_trial = F.when(
        can_move() & (rejectable_mass > 0), rejectable_count
    ).otherwise(0)
    return random_draw, F.explode(F.sequence(F.lit(0), first_trial))


def _intervals(graph: Graph) -> DataFrame:
    """Compute each pair's CDF interval [low, high), its block, and both endpoints' slot counts."""
    src_cols = {"from_slots": node_slots(), "out_weight": F.col("out_weight")}
    pairs = graph.with_node(graph.pairs.frame, "src", **src_cols)
    pairs = graph.with_node(pairs, "dst", to_slots=node_slots())
    quantized_weight = f"greatest(floor(weight / out_weight * {WEIGHT_SCALE}D), 1)"
    values = {"units": F.expr(quantized_weight), "pairs": F.lit(1)}
    return with_running_totals(pairs, ["src"], ["dst"], values, graph.hubs).selectExpr(
        "src AS from_node",
        "from_slots",
        f"(running_pairs - 1) DIV {_BLOCK_PAIRS} AS block",
        f"(running_units - {quantized_weight}) / total_units AS low",
        "running_units / total_units AS high",
        "dst AS to_cur",
        "to_slots",
    )


def _with_reverse_interval(intervals: Stored) -> DataFrame:
    """Add the interval of each pair's reverse, or an empty interval if there is no reverse pair."""
    reverse_pairs = intervals.frame.selectExpr(
        "to_cur AS from_node",
        "from_node AS to_cur",
        "low AS to_back_low",
        "high AS to_back_high",
    )
    reverse_pairs = reverse_pairs.hint(intervals.shuffle_hint)
    joined = intervals.frame.join(reverse_pairs, ["from_node", "to_cur"], "left")
    return joined.fillna(0.0, ["to_back_low", "to_back_high"])


def _build_neighbor_lists(intervals: Stored) -> DataFrame:
    """Hash each node's out-neighbours into short adjacency lists, one bucket per slot."""
    buckets = intervals.frame.groupBy(
        F.expr("from_node AS near_node"),
        F.expr("pmod(xxhash64(to_cur), from_slots) AS near_list"),
    )
    return buckets.agg(F.collect_list("to_cur").alias("near"))


def _build_blocks(intervals: DataFrame, landing: list[str]) -> DataFrame:
    """Build the block table, with one row per node, slot and block.

    Each row holds arrays of the upper bounds (``highs``) and ``landing`` columns of the block's
    intervals that overlap the slot.
    """
    overlapping_slots = "sequence(floor(low * from_slots), least(floor(high * from_slots), from_slots - 1))"
    pair = F.struct("high", "low", *(f"to_{name}" for name in landing))
    return (
        intervals.selectExpr("*", f"explode({overlapping_slots}) AS from_slot")
        .groupBy("from_node", "from_slot", "block")
        .agg(F.sort_array(F.collect_list(pair)).alias("pairs"))
        .selectExpr(
            "from_node",
            "from_slot",
            "pairs[0].low AS low",
            "element_at(pairs, -1).high AS high",
            "pairs.high AS highs",
            *(f"pairs.to_{name} AS each_{name}" for name in landing),
        )
    )
