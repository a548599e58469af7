"""Schemas and read/write helpers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meander.sources.folders import replacing_partitions, prepare_output_folder

SCHEMAS = {
    "edge_log": "src bigint, dst bigint, link_time double, batch_no bigint",
    "edge_messages": "offset_no bigint, partition_no bigint, sent_at timestamp_ntz, payload binary",
    "edge_lines": "line_no bigint, raw_line string",
    "saved_adjacency": "node_id bigint, neighbors array<struct<id: bigint, w: double>>",
    "walk_lines": "line_no bigint, batch_no bigint, raw_line string",
    "node_vectors": "node_id bigint, batch_no bigint, embedding array<float>",
    "vector_lines": "line_no bigint, batch_no bigint, raw_line string",
    "node_labels": "node_id bigint, interest string",
    "node_requests": "request_id bigint, node_id bigint",
    "progress_events": (
        "run_id string, event_kind string, logged_at timestamp_ntz, batch_no bigint,"
        " input_rows bigint, trigger_ms bigint, rows_per_second double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    df: DataFrame, output: str, name: str, by: str | None = None
) -> DataFrame:
    """Write the DataFrame to ``<output>/<name>`` and read it back.

    Overwrites the whole table or, with a partition column ``by``, only the partitions written.
    """
    spark = df.sparkSession
    if by:
        with replacing_partitions(spark, output, name) as path:
            df.write.parquet(path, partitionBy=by)
    else:
        df.write.parquet(prepare_output_folder(spark, output, name))
    return spark.read.schema(df.schema).parquet(f"{output}/{name}").select(df.columns)
