"""Monitor the edge stream's throughput, graph size and hub nodes.

Both sketches are Spark streaming aggregations. Their state is a single bounded-size row in the
stream's checkpoint, and each task pre-aggregates its input into one sketch before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meander.functions.numbers import is_valid_weight
from meander.operators.edges import (
    PAIR_KEYS,
    has_endpoints,
    edge_log_weight,
    valid_edges,
)
from meander.sources.batch_table import BatchTable
from meander.sources.messages import decode_messages, valid_messages
from meander.sources.tables import read_table
from meander.streaming.progress import read_progress, summarize_runs
from meander.streaming.replay import replay_log, replay_messages
from meander.streaming.runner import Run
from meander.streaming.state import GrowingGraph

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14
# Enough counters to keep each count's error below 0.01% of the total.
_COUNTERS = 30_000
# Far enough below 0.1% to avoid false negatives for nodes with that share.
_HUB_SHARE = 0.0008
# Exceeds the number of nodes that can reach that share, allowing for estimation error.
_MAX_HUBS = 1500


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Collect metrics for each micro-batch while merging the edge log into a stored graph.

    Returns (batch_no, input_rows, rows_so_far, latency_ms, rows_per_second), taken from the
    streaming query's progress reports.
    """
    run = run or Run.fresh(spark)
    graph = GrowingGraph(spark, run.output)
    replay = replay_log(spark, data_dir, run)
    stream = replay.stream().observe("input", F.max("batch_no").alias("batch_no"))
    replay.play(
        lambda df, batch_id: graph.merge(valid_edges(df), batch_id), run, stream
    )

    reports = read_progress(spark, run.folder("progress")).where(
        F.col("input_rows") > 0
    )
    # This unpartitioned window only processes one row per batch.
    cumulative_window = Window.orderBy("batch_no")
    return reports.withColumn("batch_no", F.col("observed")["batch_no"]).select(
        "batch_no",
        "input_rows",
        F.sum("input_rows").over(cumulative_window).alias("rows_so_far"),
        F.col("trigger_ms").alias("latency_ms"),
        "rows_per_second",
    )


def progress_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each streaming run in ``progress_events`` to identify runs that fell behind.

    Returns (run_id, batches, total_rows, overruns, mean_latency_s, max_latency_s, mean_throughput,
    ended). An overrun is a batch that took longer than the 30-second trigger interval.
    """
    return summarize_runs(read_table(spark, data_dir, "progress_events"))


RUN_REPORT_SQL = """
WITH reports AS (
    SELECT DISTINCT *, event_kind = 'progress' AND input_rows > 0 AS working FROM progress_events
)
SELECT run_id, count(*) FILTER (working) AS batches,
       coalesce(sum(input_rows) FILTER (working), 0)::BIGINT AS total_rows,
       count(*) FILTER (working AND trigger_ms > 30000) AS overruns,
       avg(trigger_ms) FILTER (working) / 1000 AS mean_latency_s,
       max(trigger_ms) FILTER (working) / 1000 AS max_latency_s,
       avg(rows_per_second) FILTER (working AND isfinite(rows_per_second)) AS mean_throughput,
       bool_or(event_kind = 'terminated') AS ended
FROM reports GROUP BY run_id"""


def running_size(edge_log: DataFrame) -> DataFrame:
    """Aggregate the log to one row: latest batch, edge count, estimated distinct nodes and pairs."""
    is_valid = has_endpoints() & is_valid_weight(edge_log_weight())

    def build_sketch(value: Column) -> Column:
        return F.hll_sketch_agg(F.when(is_valid, value), _REGISTER_BITS)

    node_sketch = F.hll_union(build_sketch(F.col("src")), build_sketch(F.col("dst")))
    return edge_log.agg(
        F.max("batch_no").alias("batch_no"),
        F.count_if(is_valid).alias("edge_rows"),
        F.hll_sketch_estimate(node_sketch).alias("nodes"),
        F.hll_sketch_estimate(build_sketch(F.xxhash64("src", "dst"))).alias("pairs"),
    )


def approx_stream_size(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate graph size with a few kilobytes of state, for walk and model capacity planning.

    Returns cumulative (batch_no, edge_rows, nodes, pairs) per batch; the last two are estimates.
    """
    run = run or Run.fresh(spark)
    schema = "batch_no bigint, edge_rows bigint, nodes bigint, pairs bigint"
    sizes = BatchTable(spark, f"{run.output}/sizes", schema)
    replay = replay_log(spark, data_dir, run)
    stream = running_size(replay.stream())
    replay.play(lambda df, batch_id: sizes.write(batch_id, df), run, stream, "complete")
    return sizes.through().drop("batch")


def running_hubs(edges: DataFrame) -> DataFrame:
    """Return (side, node_id, messages, total) for nodes with about 0.1% or more of either side."""
    top_k_cols = [
        F.expr(f"approx_top_k({side}, {_MAX_HUBS}, {_COUNTERS}) AS {side}")
        for side in PAIR_KEYS
    ]
    return (
        edges.agg(*top_k_cols, F.count("*").alias("total"))
        .selectExpr("stack(2, 'src', src, 'dst', dst) AS (side, top)", "total")
        .selectExpr("side", "inline(top) AS (node_id, messages)", "total")
        .where(F.col("messages") >= _HUB_SHARE * F.col("total"))
    )


def approx_stream_hubs(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Detect heavy-hitter nodes in the message stream before they skew the walks.

    Returns (side, node_id, messages, total) for the nodes that are the ``src`` or the ``dst`` of
    about 0.1% or more of all valid messages.
    """
    run = run or Run.fresh(spark)
    schema = "side string, node_id bigint, messages bigint, total bigint"
    hubs = BatchTable(spark, f"{run.output}/hubs", schema)
    replay = replay_messages(spark, data_dir, run)
    stream = running_hubs(valid_messages(decode_messages(replay.stream())))
    replay.play(lambda df, batch_id: hubs.write(batch_id, df), run, stream, "complete")
    return hubs.at()
