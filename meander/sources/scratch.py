"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage and protects it from executor loss. Size statistics
are collected during the write, so later steps can use the actual size to decide on broadcasting.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from meander.session import (
    get_broadcast_threshold,
    run_concurrently,
    enable_shuffle_cleanup,
    is_local,
    get_shuffle_partitions,
)
from meander.sources.folders import resolve_hadoop_path

# Broadcast tables are built on a single thread; above this row count, a shuffle is faster.
_MAX_BROADCAST_ROWS = 2_000_000
_MAX_HASHED_PARTITION_BYTES = 96 << 20
# Skip dictionary encoding (IDs and weights rarely repeat) and _SUCCESS markers (never read).
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Directories to clean up for each active scope, innermost scope last.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())

T = TypeVar("T")


@dataclass(frozen=True)
class Stored:
    """A materialized table with its row count, uncompressed size in bytes and observed metrics."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]
    _folder: str | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        threshold = get_broadcast_threshold(self.frame.sparkSession)
        return self.size <= threshold and self.rows <= _MAX_BROADCAST_ROWS

    @property
    def shuffle_hint(self) -> str:
        """The join hint: shuffle hash for small partitions, else sort-merge, which can spill."""
        spark = self.frame.sparkSession
        fits_in_memory = (
            self.size / get_shuffle_partitions(spark) <= _MAX_HASHED_PARTITION_BYTES
        )
        return "shuffle_hash" if fits_in_memory else "merge"

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a join hint based on its measured size.

        Without a hint, Spark may broadcast the other side, as its estimate ignores ``explode``.
        """
        return self.frame.hint("broadcast" if self.is_small else self.shuffle_hint)

    def derived(self, frame: DataFrame) -> "Stored":
        """Wrap a derived DataFrame, reusing this table's statistics as upper bounds.

        ``frame`` must not have more rows or wider rows than this table.
        """
        return replace(self, frame=frame)

    def select(self, *columns: Column | str) -> "Stored":
        return self.derived(self.frame.select(*columns))

    def where(self, condition: Column) -> "Stored":
        return self.derived(self.frame.where(condition))

    def renamed(self, **old_names: str) -> "Stored":
        """Select and rename columns, given as ``new_name="old_name"``."""
        return self.select(
            *(F.expr(f"{old} AS {new}") for new, old in old_names.items())
        )

    def emptied(self) -> "Stored":
        """Return an empty table with the same schema, without running a job."""
        return Stored(self.frame.limit(0), 0, 0, {})

    def release(self) -> None:
        """Delete the files written by ``store``. Call only after their last read."""
        if self._folder:
            _remove(self.frame.sparkSession, self._folder)

    def replaced_by(self, frame: DataFrame, **metrics: Column) -> "Stored":
        """Materialize the next iteration's table, which may read this one, then release this one."""
        next_table = store(frame, **metrics)
        self.release()
        return next_table

    def outliving_scope(self) -> "Stored":
        """Retain this table after the ``scratch_scope`` that created it exits."""
        *outer_scopes, current_scope = _scopes.get()
        current_scope.remove(self._folder)
        _schedule_removal(self.frame.sparkSession, self._folder, outer_scopes)
        return self


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meander-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/meander-{label}-{uuid.uuid4().hex}"


def store(frame: DataFrame, **metrics: Column) -> Stored:
    """Write the DataFrame to Parquet and read it back, aggregating ``metrics`` during the write.

    The table is deleted when the enclosing ``scratch_scope`` exits, or on application exit if
    there is no scope.
    """
    spark = frame.sparkSession
    enable_shuffle_cleanup(spark)
    path = new_scratch_path(spark, "scratch")
    observation = Observation()
    aggregates = {
        "rows": F.expr("count(*)"),
        "size": F.sum(_row_bytes(frame)),
        **metrics,
    }
    metric_cols = [expr.alias(name) for name, expr in aggregates.items()]
    try:
        frame.observe(observation, *metric_cols).write.options(
            **_WRITE_OPTIONS
        ).parquet(path)
    finally:
        _schedule_removal(spark, path, _scopes.get())

    observed = observation.get
    stored_df = spark.read.schema(frame.schema).parquet(path)
    return Stored(
        stored_df, observed.pop("rows"), observed.pop("size") or 0, observed, path
    )


def measure_table(df: DataFrame) -> Stored:
    """Compute size statistics, without a copy, for a DataFrame that only scans an on-disk table."""
    row_count, size_bytes = df.agg(F.count("*"), F.sum(_row_bytes(df))).first()
    return Stored(df, row_count, size_bytes or 0, {})


def as_stored(table: Stored | DataFrame) -> Stored:
    return table if isinstance(table, Stored) else store(table)


def as_frame(table: Stored | DataFrame) -> DataFrame:
    return table.frame if isinstance(table, Stored) else table


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables created by ``store`` inside the block and delete them on exit."""
    created_paths: list[str] = []
    token = _scopes.set((*_scopes.get(), created_paths))
    try:
        yield
    finally:
        _scopes.reset(token)
        for path in created_paths:
            _remove(spark, path)


def run_jobs_by_table_size(table: Stored, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs whose inputs are about the size of ``table`` and return their results.

    Small jobs leave cores idle, so they run concurrently. Large jobs saturate the cluster, so they
    run sequentially, which also keeps only one job's intermediate data on disk at a time.
    """
    if table.is_small:
        return run_concurrently(table.frame.sparkSession, jobs)
    return [job() for job in jobs]


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def _schedule_removal(
    spark: SparkSession, path: str, scopes: Sequence[list[str]]
) -> None:
    if scopes:
        scopes[-1].append(path)
    else:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)


def _row_bytes(frame: DataFrame) -> Column:
    size_exprs = (
        _value_bytes(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return F.expr(" + ".join(["8L", *size_exprs]))


def _value_bytes(column: str, dtype: DataType) -> str:
    if isinstance(dtype, NumericType | BooleanType):
        return "8L"
    if isinstance(dtype, StringType | BinaryType):
        return f"8L + coalesce(octet_length({column}), 0)"
    if isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, NumericType | StringType
    ):
        base_size = f"24L + 8L * coalesce(array_size({column}), 0)"
        if isinstance(dtype.elementType, StringType):
            return f"{base_size} + octet_length(concat_ws('', {column}))"
        return base_size
    if isinstance(dtype, StructType):
        return " + ".join(
            _value_bytes(f"{column}.`{field.name}`", field.dataType) for field in dtype
        )
    raise TypeError(f"can't measure column {column} of type {dtype.simpleString()}")
