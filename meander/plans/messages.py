"""Batch jobs that publish or validate JSON edge messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.functions.numbers import is_finite
from meander.operators.edges import PAIR_KEYS, has_endpoints
from meander.operators.ordering import with_row_numbers
from meander.plans.inputs import parse_id_sql
from meander.sources.channels import Channel, FileChannel
from meander.sources.messages import decode_messages, edge_payload, rejected_messages
from meander.sources.scratch import new_scratch_path, scratch_scope, store
from meander.sources.tables import read_table, write_table
from meander.streaming.publication import publish


def republish_edge_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: Channel | None = None,
) -> DataFrame:
    """Republish the edge log to a topic or folder for another consumer.

    Returns (batch_no, src, dst, link_time, payload) for each row with both endpoints. JSON cannot
    represent NaN or infinity, so NaN times become null and rows with infinite times are dropped.
    The channel defaults to ``<output>/messages``. A rerun with the same ``output`` publishes only
    the batches logged since the previous run.
    """
    link_time = F.nanvl("link_time", F.lit(None).cast("double"))
    encoded = (
        read_table(spark, data_dir, "edge_log")
        .where(has_endpoints() & (link_time.isNull() | is_finite(link_time)))
        .select("batch_no", *PAIR_KEYS, link_time.alias("link_time"))
        .withColumn("payload", edge_payload())
    )
    output = output or new_scratch_path(spark, "republished")
    with scratch_scope(spark):
        payloads = store(encoded.selectExpr("batch_no", "binary(payload) AS payload"))
        numbered = with_row_numbers(
            payloads.frame, ["batch_no", "payload"], payloads.rows
        )
        messages = store(
            numbered.selectExpr(
                "0L AS partition_no", "position AS offset_no", "payload"
            )
        )
        publish(
            messages, channel or FileChannel(f"{output}/messages"), output, "edge-log"
        )
    return encoded


# Omits the payload because its number formatting is unspecified.
REPUBLISHED_EDGES_SQL = """
SELECT batch_no, src, dst, if(isnan(link_time), NULL, link_time) AS link_time
FROM edge_log WHERE src IS NOT NULL AND dst IS NOT NULL AND isinf(link_time) IS NOT TRUE"""


def quarantine_edge_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid edge messages to help debug their producer.

    Writes and returns (partition_no, offset_no, reason, payload), with the original payload and
    the rejection reason from ``decode_messages``.
    """
    rejected = rejected_messages(
        decode_messages(read_table(spark, data_dir, "edge_messages"))
    )
    return write_table(
        rejected, output or new_scratch_path(spark, "quarantine"), "rejected_messages"
    )


MESSAGES_SQL = f"""
texts AS (SELECT *, try(decode(payload)) AS text FROM edge_messages),
objects AS (SELECT *, if(try(json_type(text)) = 'OBJECT', text, NULL) AS body FROM texts),
decoded AS (
    SELECT partition_no, offset_no, payload,
           {parse_id_sql("(body -> 'src')::VARCHAR")} AS src,
           {parse_id_sql("(body -> 'dst')::VARCHAR")} AS dst,
           if(json_type(body, 'timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(body ->> 'timestamp' AS DOUBLE), 1) AS weight,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN src IS NULL OR dst IS NULL THEN 'bad_node'
                WHEN weight <= 0 OR NOT isfinite(weight) THEN 'bad_weight' END AS reason
    FROM objects
),
messages AS (SELECT partition_no, offset_no, src, dst, weight FROM decoded WHERE reason IS NULL)"""

REJECTED_MESSAGES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT partition_no, offset_no, reason, payload FROM decoded WHERE reason IS NOT NULL"""
