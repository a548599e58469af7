"""Helpers for building small DataFrames from Python values."""

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meander.operators.graph import Graph

EDGE_SCHEMA = "src bigint, dst bigint, weight double"


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_graph(spark: SparkSession, edges: Iterable[tuple]) -> Graph:
    """Build a graph from distinct (src, dst, weight) or (src, dst) edges. Weight defaults to 1."""
    return Graph(frame(spark, EDGE_SCHEMA, [(*edge, 1.0)[:3] for edge in edges]))


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return frame(spark, "line_no bigint, raw_line string", enumerate(lines, 1))


def payload(src: int, dst: int, timestamp: float | None = None) -> bytes:
    return json.dumps({"src": src, "dst": dst, "timestamp": timestamp}).encode()


def executed_plan(df: DataFrame) -> str:
    """Collect a small DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
