"""Tests for inputs where naive algorithms are slow or wrong: chains, duplicates, dense graphs."""

import random
from itertools import pairwise

import numpy as np

from meander.operators.alignment import align_spaces
from meander.operators.contraction import connected_components, longest_paths
from tests.support.brute_force import normalize_rows
from tests.support.compare import collect_sorted_rows
from tests.support.frames import frame

PAIR_SCHEMA = "src bigint, dst bigint"
UNIT_VECTOR_SCHEMA = "node_id bigint, unit array<double>"
CHAIN = random.Random(2).sample(range(10_000), 300)


def test_long_chain_is_single_connected_component(spark):
    components_df = connected_components(
        frame(spark, PAIR_SCHEMA, [*pairwise(CHAIN), (-1, -1)])
    )
    assert collect_sorted_rows(components_df) == [
        (-1, -1, 1),
        *((node, min(CHAIN), 300) for node in sorted(CHAIN)),
    ]


def test_longest_paths_returns_exact_chain_depths_and_excludes_cycles(spark):
    cycle = [-1 - node for node in [*CHAIN, CHAIN[0]]]
    pairs = [*pairwise(CHAIN), *pairwise(cycle), (cycle[5], CHAIN[0])]
    depths_df = longest_paths(frame(spark, PAIR_SCHEMA, pairs))
    assert dict(collect_sorted_rows(depths_df)) == {
        node: depth for depth, node in enumerate(reversed(CHAIN))
    }


def test_alignment_recovers_vectors_present_only_in_rotated_space(any_spark):
    rng = np.random.default_rng(4)
    targets = normalize_rows(rng.normal(size=(50, 6)))
    sources = targets @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    rows = [(1, *row) for row in enumerate(sources)] + [
        (2, *r) for r in enumerate(targets[:10])
    ]
    vectors_df = frame(
        any_spark, "space bigint, node_id bigint, source array<double>", rows
    )
    aligned_rows = collect_sorted_rows(
        align_spaces(vectors_df, vectors_df.where("node_id >= 10"), onto=2)
    )
    assert [row[:3] for row in aligned_rows] == [
        (node, 1, 10) for node in range(10, 50)
    ]
    assert np.allclose([row[3] for row in aligned_rows], targets[10:])
