"""Tests that independent jobs run concurrently only when their input table is small."""

from threading import Barrier, get_ident

from meander.sources.scratch import run_jobs_by_table_size, store


def test_jobs_run_sequentially_for_large_table(large_spark):
    assert (
        run_jobs_by_table_size(store(large_spark.range(9)), [get_ident] * 3)
        == [get_ident()] * 3
    )


def test_jobs_run_concurrently_for_small_table(spark):
    barrier = Barrier(3, timeout=60)
    assert sorted(
        run_jobs_by_table_size(store(spark.range(9)), [barrier.wait] * 3)
    ) == [0, 1, 2]
