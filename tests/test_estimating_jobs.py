"""Tests that sketches, searches and splits match exact results within their error bounds."""

from itertools import accumulate

import numpy as np
import pytest

from meander.plans import release
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    read_saved_models,
    write_tables,
)


def read_latest_model(data_dir):
    models = read_saved_models(data_dir)
    return models[max(models)] if models else {}


def test_release_is_unchanged_when_no_newer_model_passes_validation(spark, tmp_path):
    def run_release(batch_no, *axes):
        vectors = [
            (node, batch_no, np.eye(128)[axis]) for node, axis in enumerate(axes)
        ]
        vectors += [(0, 8, np.zeros(128)), (0, 9, np.ones(128))]
        data_dir = write_tables(
            tmp_path / "data", node_vectors=vectors, edge_log=[(1, 0, None, 0)]
        )
        return collect_sorted_rows(
            release.release_saved_model(spark, data_dir, str(tmp_path))
        )

    unscored_rows = [(8, 0, 0, None, False), (9, 1, 0, None, False)]
    assert run_release(1, 0, 0, 1) == [(1, 3, 1, 1.0, True), *unscored_rows]
    assert run_release(2, 0, 1, 1) == [(2, 3, 1, 0.25, False), *unscored_rows]
    assert (
        collect_sorted_rows(
            release.get_release_table(spark, str(tmp_path)).at().select("batch_no")
        )
        == [(1,)] * 3
    )
