"""Publish an edge file as JSON messages."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.operators.edges import PAIR_KEYS
from meander.operators.ordering import with_row_numbers
from meander.params import require_positive
from meander.plans.edge_files import EDGE_LINES_SQL
from meander.sources.batch_table import BatchTable
from meander.sources.channels import Channel, FileChannel
from meander.sources.messages import decode_messages, edge_payload
from meander.sources.scratch import new_scratch_path, scratch_scope
from meander.sources.tables import read_table
from meander.sources.text_files import accepted, parse_edge_lines, validate_edge_lines
from meander.streaming.publication import parse_attempt, publish
from meander.streaming.replay import Replay
from meander.streaming.runner import Run


def publish_edges(
    lines: DataFrame,
    channel: Channel,
    output: str,
    rate: int | None = None,
    name: str = "edges",
    max_slices: int | None = None,
) -> None:
    """Publish each valid line to a topic or directory and quarantine the rest under ``output``.

    Sends ``rate`` messages per second in file order, or all at once if ``rate`` is unset.
    Rerunning with the same ``name`` sends only the lines that have not been published yet.
    """
    with scratch_scope(lines.sparkSession):
        parsed = validate_edge_lines(lines, output)
        messages = parsed.derived(accepted(parsed.frame).select(_message_columns()))
        publish(messages, channel, output, name, rate, max_slices)


def stage_edges(
    lines: DataFrame,
    inbox_dir: str,
    output: str,
    rate: int | None = None,
    batches: int = 10,
) -> Replay:
    """Stage the valid lines as messages, ``rate`` per batch in file order.

    ``rate`` defaults to the smallest batch size that needs at most ``batches`` batches.
    """
    require_positive(batches=batches, rate=1 if rate is None else rate)
    batch_size = rate or f"(total + {batches - 1}) DIV {batches}"
    delivery_col = F.expr(f"position DIV ({batch_size})").alias("delivery")
    with scratch_scope(lines.sparkSession):
        parsed = validate_edge_lines(lines, output)
        numbered = with_row_numbers(
            accepted(parsed.frame), ["line_no"], at_most=parsed.rows
        )
        return Replay(numbered.select(*_message_columns(), delivery_col), inbox_dir)


def _message_columns() -> list[Column]:
    """Build the message columns, using the line number as the offset."""
    return [
        F.lit(0).cast("bigint").alias("partition_no"),
        F.col("line_no").alias("offset_no"),
        edge_payload().cast("binary").alias("payload"),
    ]


def publish_edge_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each valid line of ``edge_lines`` as a JSON message and quarantine the rest.

    Returns (line_no, payload, src, dst, link_time) as a consumer decodes it from the channel.
    Duplicate lines and non-positive times are also sent; handling them is left to the consumer.
    """
    output = output or new_scratch_path(spark, "published")
    channel = FileChannel(f"{output}/messages")
    publish_edges(read_table(spark, data_dir, "edge_lines"), channel, output)
    return decode_messages(channel.read(spark)).select(
        F.col("offset_no").alias("line_no"),
        F.col("payload").cast("string"),
        *PAIR_KEYS,
        "link_time",
    )


# Omits the payload because its number formatting is unspecified.
PUBLISHED_EDGES_SQL = f"WITH {EDGE_LINES_SQL} SELECT * FROM valid_lines"


def resume_edge_publication(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate recovery: publish two of four slices of ``edge_lines``, resume, then rerun.

    Returns (line_no, attempt, topic, payload, src, dst, link_time) for every message in the sink,
    which ends up with each valid line exactly once. The attempts share only on-disk state.
    """
    output = output or new_scratch_path(spark, "published")
    lines = read_table(spark, data_dir, "edge_lines")
    channel = FileChannel(f"{output}/messages")
    rate = max(1, math.ceil(accepted(parse_edge_lines(lines)).count() / 4))
    for max_slices in (2, None, None):
        publish_edges(lines, channel, output, rate, max_slices=max_slices)
    return decode_messages(channel.read(spark)).select(
        F.col("offset_no").alias("line_no"),
        parse_attempt(F.col("label")).alias("attempt"),
        "topic",
        F.col("payload").cast("string"),
        *PAIR_KEYS,
        "link_time",
    )


# Omits the payload because its number formatting is unspecified.
RESUMED_PUBLICATION_SQL = f"""
WITH {EDGE_LINES_SQL}
SELECT line_no,
       if(row_number() OVER (ORDER BY line_no) <= (count(*) OVER () + 3) // 4 * 2, 1, 2) AS attempt,
       'graphs' AS topic, src, dst, link_time
FROM valid_lines"""


def replay_edge_file(
    spark: SparkSession, data_dir: str, run: Run | None = None, rate: int | None = None
) -> DataFrame:
    """Stream the edge file in order at a bounded rate to test a consumer under a known load.

    Returns the received edges as (line_no, batch_no, src, dst, link_time). ``rate`` is the number
    of edges per micro-batch and defaults to a tenth of the valid lines.
    """
    run = run or Run.fresh(spark)
    schema = "line_no bigint, src bigint, dst bigint, link_time double"
    received = BatchTable(spark, f"{run.output}/received", schema)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        edges = decode_messages(messages).selectExpr(
            "offset_no AS line_no", *PAIR_KEYS, "link_time"
        )
        received.write(batch_id, edges)

    lines = read_table(spark, data_dir, "edge_lines")
    stage_edges(lines, run.folder("inbox"), run.output, rate).play(write_batch, run)
    return received.through().selectExpr(
        "line_no", "batch AS batch_no", *PAIR_KEYS, "link_time"
    )


REPLAYED_EDGES_SQL = f"""
WITH {EDGE_LINES_SQL}
SELECT line_no,
       (row_number() OVER (ORDER BY line_no) - 1) // ((count(*) OVER () + 9) // 10) AS batch_no,
       src, dst, link_time
FROM valid_lines"""
