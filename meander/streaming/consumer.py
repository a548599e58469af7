"""Consume a Kafka topic or directory in size-limited micro-batches."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meander.operators.ordering import with_row_numbers
from meander.params import require_positive
from meander.session import get_full_parallelism
from meander.sources.channels import Channel, KafkaChannel, read_parquet_stream
from meander.sources.messages import MESSAGE_SCHEMA
from meander.sources.scratch import store
from meander.streaming.progress import TRIGGER_SECONDS
from meander.streaming.replay import Replay
from meander.streaming.runner import BatchHandler, Run, running

# Maximum messages per file, and therefore per task, for a file source with a batch limit.
_MESSAGES_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Pace:
    """Trigger interval and maximum micro-batch size. Excess messages wait for later batches."""

    trigger_seconds: float = TRIGGER_SECONDS
    batch_limit: int | None = None

    def __post_init__(self) -> None:
        if self.batch_limit is not None:
            require_positive(batch_limit=self.batch_limit)


@dataclass(frozen=True)
class Consumer:
    """A chain of active streaming queries, each feeding the next."""

    queries: list[StreamingQuery]

    def drain(self) -> None:
        """Block until all available messages have been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def follow(self) -> None:
        """Block until any query terminates, raising its exception if it failed."""
        while not any(query.awaitTermination(1) for query in self.queries):
            pass


@contextmanager
def consuming(
    spark: SparkSession,
    source: Channel,
    handle_batch: BatchHandler,
    run: Run,
    pace: Pace = Pace(),
) -> Iterator[Consumer]:
    """Stream a channel's messages to ``handle_batch`` until the context exits.

    The Kafka source enforces the batch limit natively. Spark can only limit a file source by whole
    files, so one query splits incoming messages into files in offset order, and a second reads as
    many files per trigger as the limit allows. A run on a file source must not add, change or
    remove its limit across restarts.
    """
    spool_dir = run.folder("spool")
    num_files = math.ceil((pace.batch_limit or 1) / _MESSAGES_PER_FILE)

    def spool_batch(messages: DataFrame, batch_id: int) -> None:
        replay = Replay(
            _partition_into_deliveries(messages, pace.batch_limit, num_files),
            spool_dir,
            f"arrival{batch_id}",
        )
        while replay.deliver_next():
            pass

    with ExitStack() as stack:
        queries = []
        if isinstance(source, KafkaChannel):
            stream = source.stream(spark, pace.batch_limit)
        elif pace.batch_limit is None:
            stream = source.stream(spark)
        else:
            spool_run = replace(run, name=f"{run.name}/cutter")
            spool_context = running(
                source.stream(spark), spool_batch, spool_run, pace.trigger_seconds
            )
            queries.append(stack.enter_context(spool_context))
            stream = read_parquet_stream(
                spark, spool_dir, MESSAGE_SCHEMA, maxFilesPerTrigger=str(num_files)
            )
        handler_context = running(stream, handle_batch, run, pace.trigger_seconds)
        yield Consumer([*queries, stack.enter_context(handler_context)])


def _partition_into_deliveries(
    messages: DataFrame, batch_limit: int, num_files: int
) -> DataFrame:
    """Assign every ``batch_limit`` messages a ``delivery`` and ``num_files`` consecutive partitions.

    File boundaries fall at multiples of ``batch_limit / num_files``, rounded down. Any
    ``num_files`` consecutive files therefore stay within the limit, even when they span a partial
    final delivery and the next input batch.
    """
    stored = store(messages)
    numbered = with_row_numbers(
        stored.frame, ["offset_no", "partition_no"], stored.rows
    )
    num_partitions = num_files * math.ceil(
        get_full_parallelism(messages.sparkSession) / num_files
    )
    partition_id = F.expr(
        f"int((((position + 1) * {num_files} - 1) DIV {batch_limit}) % {num_partitions})"
    )
    partitioned = numbered.repartitionById(num_partitions, partition_id)
    return partitioned.selectExpr(
        *messages.columns, f"position DIV {batch_limit} AS delivery"
    )
