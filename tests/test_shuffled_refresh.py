"""Tests for refreshing walks on a graph that is too large to broadcast."""

from meander.operators.sampling import MoveSampler
from meander.operators.walks import refresh_walks
from meander.params import WalkParams
from tests.support.compare import collect_sorted_rows
from tests.support.frames import frame, make_graph
from tests.support.walkers import PAIRS, record_carried_columns


def test_shuffled_refresh_matches_broadcast_and_prunes_path_and_seed_columns(
    spark, large_spark, monkeypatch
):
    def run_refresh(session):
        schema = "start_node bigint, walk_no int, path array<bigint>, changed_in bigint"
        existing_walks_df = frame(
            session, schema, [(1, i, [1, 2, 3, 1][: 2 + i % 3], 0) for i in range(30)]
        )
        changed_nodes_df = frame(session, "node_id bigint", [(2,), (4,)])
        sampler = MoveSampler(make_graph(session, PAIRS))
        params = WalkParams(30, walk_length=2)
        return collect_sorted_rows(
            refresh_walks(sampler, existing_walks_df, changed_nodes_df, 1, params).frame
        )

    expected = run_refresh(spark)
    carried_columns = record_carried_columns(monkeypatch)
    assert run_refresh(large_spark) == expected
    assert carried_columns and not carried_columns & {
        "path",
        "old_path_hash",
        "walk_seed",
    }
