"""Tests for reconstruction scores of models that cover only part of the graph."""

from meander.operators import reconstruction
from meander.operators.skew import attach
from tests.support.compare import collect_sorted_rows
from tests.support.frames import frame


def test_edge_to_model_join_includes_only_id_columns(large_spark, monkeypatch):
    joined_dtypes = set()

    def attach_spy(*args):
        joined_df = attach(*args)
        joined_dtypes.update(dtype for _, dtype in joined_df.dtypes)
        return joined_df

    monkeypatch.setattr(reconstruction, "attach", attach_spy)
    rows = [
        (1, 1, [1.0, 0.0]),
        (1, 2, [1.0, 0.1]),
        (1, 3, [0.0, 1.0]),
        (2, 1, [1.0, 1.0]),
    ]
    models_df = frame(
        large_spark, "batch_no bigint, node_id bigint, embedding array<float>", rows
    )
    edges_df = frame(large_spark, "src bigint, dst bigint", [(2, 1), (1, 8), (3, 9)])
    scores_df = reconstruction.reconstruction_scores(models_df, edges_df)
    assert collect_sorted_rows(scores_df) == [(1, 3, 1, 1.0), (2, 1, 0, None)]
    assert joined_dtypes == {"bigint"}
