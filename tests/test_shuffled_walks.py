"""Tests for unbiased walks on a graph that is too large to broadcast."""

import pytest

from meander.operators.walks import draw_walks
from meander.params import WalkParams
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_graph
from tests.support.walkers import PAIRS, record_carried_columns


@pytest.mark.parametrize("keep_stuck", [False, True])
def test_shuffled_walks_match_broadcast_and_prune_path_and_seed_columns(
    spark, large_spark, monkeypatch, keep_stuck
):
    params = WalkParams(walk_length=13, keep_stuck=keep_stuck)
    expected = collect_sorted_rows(draw_walks(make_graph(spark, PAIRS), params).frame)
    carried_columns = record_carried_columns(monkeypatch)
    assert (
        collect_sorted_rows(draw_walks(make_graph(large_spark, PAIRS), params).frame)
        == expected
    )
    assert carried_columns and not carried_columns & {"path", "walk_seed"}
