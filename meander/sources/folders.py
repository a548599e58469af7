"""Utilities for Hadoop-compatible file systems."""

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from operator import itemgetter
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def claim_output_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Mark an output folder as owned by this library and return its path.

    Reruns and retried batches overwrite their own folders. To protect other data, an ownership
    marker is created before the first write. An existing folder without a marker raises
    ``FileExistsError``.
    """
    path = f"{parent}/{name}"
    marker_path = f"{parent}/_claimed/{name}"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was written by something else; choose another output"
            )
        make_folder(spark, marker_path)
    return path


def archive_output(
    spark: SparkSession, parent: str, name: str, archive_root: str | None = None
) -> None:
    """Archive an outdated output, if it exists, under ``<parent>/_superseded``.

    ``name`` is a claimed folder or a path within one. If ``parent`` is itself read as a table, set
    ``archive_root`` to put ``_superseded`` elsewhere, so readers don't pick up archived rows.
    """
    if exists(spark, f"{parent}/{name}"):
        claim_output_folder(spark, parent, name.partition("/")[0])
        archive_dir = f"{archive_root or parent}/_superseded/{uuid.uuid4().hex}"
        make_folder(spark, archive_dir)
        move(spark, f"{parent}/{name}", f"{archive_dir}/{name.replace('/', '-')}")


def prepare_output_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Archive any existing output and return the claimed path without creating the folder."""
    archive_output(spark, parent, name)
    return claim_output_folder(spark, parent, name)


@contextmanager
def replacing_partitions(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging folder whose partitions replace the table's matching partitions on exit.

    Replaced partitions are archived and the rest are untouched. A failed write leaves the table
    unchanged.
    """
    table_dir = claim_output_folder(spark, parent, name)
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging_dir
        make_folder(spark, table_dir)
        for partition in (
            entry for entry in list_names(spark, staging_dir) if "=" in entry
        ):
            archive_output(spark, parent, f"{name}/{partition}")
            move(spark, f"{staging_dir}/{partition}", f"{table_dir}/{partition}")
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def touch_files(spark: SparkSession, folder: str) -> None:
    """Update modification times in file name order, so streams read the files in that order."""
    for name in sorted(list_names(spark, folder)):
        fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, time.time_ns() // 1_000_000, -1)
        # Modification times have millisecond resolution and must be unique per file.
        time.sleep(0.001)


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write one JSON object as a one-line file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(f"{json.dumps(record)}\n".encode())


def read_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the object written by ``write_record``, or ``None`` if it is missing or truncated."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    return json.loads(content) if content.endswith(b"\n") else None


class Journal:
    """Single-writer store for the latest record in a sequence.

    Writes alternate between two files, so an interrupted write leaves the previous record
    readable, and read cost is constant regardless of the number of writes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._paths = [f"{folder}/{name}.json" for name in ("even", "odd")]

    def read(self) -> Any:
        """Return the last value written, or ``None`` if there is none."""
        return self._newest()["value"]

    def write(self, value: Any) -> None:
        sequence_no = self._newest()["number"] + 1
        write_record(
            self._spark,
            self._paths[sequence_no % 2],
            {"number": sequence_no, "value": value},
        )

    def _newest(self) -> dict[str, Any]:
        records = filter(None, (read_record(self._spark, path) for path in self._paths))
        return max(
            records, key=itemgetter("number"), default={"number": 0, "value": None}
        )
