"""Tests that intermediate data is deleted from disk as soon as it is no longer needed."""

import time
from pathlib import Path
from meander.sources.scratch import store


def list_shuffle_files(spark):
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*")
    }


def test_store_cleans_up_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    table = store(spark.newSession().range(1000).repartition(4, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    assert table.frame.count() == 1000
