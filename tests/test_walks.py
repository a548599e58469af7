"""Tests for random walks on small synthetic graphs, with enough samples to detect slight bias."""

from itertools import pairwise
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from meander.operators import walks as walk_operators
from meander.operators.graph import Graph
from meander.operators.sampling import MoveSampler
from meander.operators.transitions import second_order
from meander.operators.walks import draw_walks, random_walks
from meander.params import WalkParams
from meander.sources.scratch import scratch_scope, get_scratch_root, store
from tests.support.brute_force import build_graph
from tests.support.compare import (
    assert_walk_distribution,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.frames import EDGE_SCHEMA, frame, make_graph

# A hub spanning several blocks with highly skewed weights, triangles, self-loops and sink nodes.
PAIRS = [
    *((0, node, 1.0 + node % 7) for node in range(100)),
    *((node, 0, 2.0) for node in range(1, 100, 2)),
    *((*pair, 1.0) for pair in pairwise(range(1, 101))),
    (0, 200, 300.0),
    (200, 0, 1.0),
    (200, 200, 1.0),
    (200, 3, 2.0),
    (0, 201, 1e-30),
]


@pytest.fixture(scope="module")
def sampler(spark):
    return MoveSampler(make_graph(spark, PAIRS), with_returns=True)


@pytest.mark.parametrize(
    ("p", "q", "keep_stuck"),
    [
        (1, 1, False),
        (0.25, 4, True),
        (4, 0.25, False),
        (3, 1, True),
        (1, 100, False),
        (1, 0.01, True),
    ],
)
def test_walks_match_expected_distribution(sampler, p, q, keep_stuck):
    params = WalkParams(num_walks=500, walk_length=3, p=p, q=q, keep_stuck=keep_stuck)
    paths = random_walks(sampler, params).frame.toArrow()["path"].to_pylist()
    assert_walk_distribution(paths, build_graph(PAIRS), params)


def test_walks_depend_on_seed_but_not_row_order_or_query_plan(large_spark, sampler):
    params = WalkParams(num_walks=2, walk_length=2, p=0.5, q=2)
    baseline_walks = collect_sorted_rows(random_walks(sampler, params).frame)
    reordered_graph = Graph(frame(large_spark, EDGE_SCHEMA, PAIRS[::-1]).repartition(3))
    assert (
        collect_sorted_rows(draw_walks(reordered_graph, params).frame) == baseline_walks
    )
    reseeded_params = WalkParams(num_walks=2, walk_length=2, p=0.5, q=2, seed=1)
    assert (
        collect_sorted_rows(random_walks(sampler, reseeded_params).frame)
        != baseline_walks
    )


def test_sampler_is_reusable_across_scratch_scopes(spark):
    shared_sampler = MoveSampler(make_graph(spark, [(1, 2), (2, 1)]), with_returns=True)
    for _ in range(2):
        with scratch_scope(spark):
            assert (
                random_walks(
                    shared_sampler, WalkParams(num_walks=1, walk_length=1, q=2)
                ).rows
                == 2
            )


def test_walks_reaching_sink_are_kept_only_at_full_length(spark):
    walks = draw_walks(
        make_graph(spark, [(1, 2), (2, 3)]), WalkParams(num_walks=2, walk_length=1)
    )
    assert collect_sorted_rows(walks.frame) == [(1, 0, [1, 2, 3]), (1, 1, [1, 2, 3])]


def test_second_order_probabilities_for_return_near_and_outward_moves(spark):
    graph = make_graph(spark, [(1, 2), (2, 1), (2, 3), (2, 4), (1, 3)])
    transitions_df = (
        second_order(graph, p=0.5, q=2)
        .where("prev_node = 1")
        .drop("prev_node", "cur_node")
    )
    expected = [(1, "return", 2 / 3.5), (3, "near", 1 / 3.5), (4, "outward", 0.5 / 3.5)]
    assert_same_rows(collect_sorted_rows(transitions_df), expected)


def test_biased_walks_retain_full_state_only_for_latest_move(
    spark, sampler, monkeypatch
):
    scratch_root = Path(get_scratch_root(spark))
    state_table_counts = []
    existing_tables = set(scratch_root.iterdir())

    def store_spy(df):
        schemas = (
            ds.dataset(table).schema
            for table in set(scratch_root.iterdir()) - existing_tables
        )
        state_table_counts.append(
            sum("walk_seed" in schema.names for schema in schemas)
        )
        return store(df)

    monkeypatch.setattr(walk_operators, "store", store_spy)
    random_walks(sampler, WalkParams(num_walks=1, walk_length=3, q=2, keep_stuck=True))
    assert max(state_table_counts) == 1
