"""Resumable, retry-safe publishing of a message table to a channel."""

import time
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.operators.ordering import with_row_numbers
from meander.params import require_positive
from meander.sources.channels import Channel
from meander.sources.folders import Journal
from meander.sources.scratch import Stored, scratch_scope, store

# Read slices from materialized chunks of about this many messages to avoid a full scan per slice.
_RANGE_MESSAGES = 2_000_000


def publish(
    messages: Stored,
    channel: Channel,
    output: str,
    name: str,
    rate: int | None = None,
    max_slices: int | None = None,
) -> None:
    """Send the messages not yet published under ``name``. Offsets must be unique.

    Sends one slice of ``rate`` messages per second in offset order, or a single slice if ``rate``
    is unset. ``max_slices`` ends this attempt early. Progress is checkpointed under ``output``,
    with a checksum that prevents resuming if previously sent messages have changed.

    Each slice is recorded in a write-ahead journal, and the next attempt retries an unfinished
    slice under the same label. Delivery is exactly-once for a directory and at-least-once for a
    Kafka topic, which may receive the retried slice twice.
    """
    if rate is not None:
        require_positive(rate=rate)
    spark = messages.frame.sparkSession
    offset = F.col("offset_no")
    journal = Journal(spark, f"{output}/_publications/{name}")
    state = journal.read() or {"attempt": 0, "after": -1, "through": -1, "checksum": 0}

    def save_state(**changes: object) -> None:
        state.update(changes)
        journal.write(state)

    def send_slice(df: DataFrame) -> None:
        channel.send(
            df.where(offset.between(state["after"] + 1, state["through"])),
            state["label"],
        )
        save_state(label=None)

    journaled = messages.frame.where(offset <= state["through"])
    if state["attempt"] and journaled.agg(_checksum()).first()[0] != state["checksum"]:
        raise ValueError(
            f"other messages were published as {name!r}; choose another name"
        )
    save_state(attempt=state["attempt"] + 1)
    if state.get("label"):
        send_slice(messages.frame)

    with scratch_scope(spark):
        next_send_time = 0.0
        for slice_df in islice(
            _iter_slices(messages.where(offset > state["through"]), rate), max_slices
        ):
            last_offset, checksum = slice_df.agg(F.max(offset), _checksum()).first()
            if last_offset is None:
                break
            time.sleep(max(0.0, next_send_time - time.monotonic()))
            next_send_time = time.monotonic() + 1
            label = f"{name}-{last_offset:019}-attempt{state['attempt']}"
            checksum ^= state["checksum"]
            save_state(
                after=state["through"],
                through=last_offset,
                checksum=checksum,
                label=label,
            )
            send_slice(slice_df)


def parse_attempt(label: Column) -> Column:
    """Extract the 1-based number of the attempt that journaled a slice from its label."""
    return F.substring_index(label, "-attempt", -1).cast("int")


def _checksum() -> Column:
    return F.expr("coalesce(bit_xor(xxhash64(offset_no, payload)), 0)")


def _iter_slices(messages: Stored, rate: int | None) -> Iterator[DataFrame]:
    if rate is None:
        yield messages.frame
        return
    numbered = store(with_row_numbers(messages.frame, ["offset_no"], messages.rows))
    position = F.col("position")
    chunk_size = rate * max(1, _RANGE_MESSAGES // rate)
    for start in range(0, numbered.rows, chunk_size):
        chunk = store(
            numbered.frame.where(position.between(start, start + chunk_size - 1))
        )
        for slice_start in range(start, start + chunk.rows, rate):
            yield chunk.frame.where(
                position.between(slice_start, slice_start + rate - 1)
            )
        chunk.release()
