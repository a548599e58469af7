"""Tests for channel parsing, mocked Kafka writes, and rate-limited, resumable publishing."""

import time

import pytest
from pyspark.sql import DataFrameWriter

from meander.plans.messages import republish_edge_log
from meander.sources.channels import FileChannel, KafkaChannel, parse_channel
from meander.streaming import publication
from meander.streaming.producer import publish_edge_file, publish_edges
from tests.support.compare import collect_sorted_rows, read_parquet_rows
from tests.support.frames import frame, make_lines_df

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint,"
    " timestamp timestamp, timestampType int"
)
SSL_OPTIONS = {"kafka.security.protocol": "SSL"}
LINES = ["1\t2", "no edge", "2\t3", "3\t4", "4\t5", "5\t6"]


def test_parse_channel_returns_kafka_or_file_channel():
    assert parse_channel("kafka://one:9092,two:9092/edges") == KafkaChannel(
        "one:9092,two:9092", "edges"
    )
    assert parse_channel("kafka://one:9092", SSL_OPTIONS) == KafkaChannel(
        "one:9092", "graphs", SSL_OPTIONS
    )
    assert parse_channel("/data/inbox") == FileChannel("/data/inbox")
    with pytest.raises(ValueError, match="expected kafka://"):
        parse_channel("kafka:///edges")


def test_kafka_channel_writes_each_slice_once_as_keyless_records(
    spark, tmp_path, monkeypatch
):
    save_calls = []

    def mock_save(writer, **options):
        save_calls.append((options, writer._df.dtypes, collect_sorted_rows(writer._df)))

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    channel = parse_channel("kafka://one:9092/edges", SSL_OPTIONS)
    for max_slices in (1, None, None):
        publish_edges(
            make_lines_df(spark, LINES),
            channel,
            str(tmp_path),
            3,
            max_slices=max_slices,
        )

    expected_options = {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "one:9092",
        **SSL_OPTIONS,
    }
    assert [call[:2] for call in save_calls] == [
        (expected_options, [("topic", "string"), ("value", "binary")])
    ] * 2
    assert [len(rows) for *_, rows in save_calls] == [3, 2]
    assert save_calls[0][2][0] == ("edges", b'{"src":1,"dst":2,"timestamp":null}')


def test_rate_limit_throttles_messages_and_preserves_file_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publication, "_RANGE_MESSAGES", 4)
    channel_dir = tmp_path / "channel"
    start_time = time.monotonic()
    publish_edges(
        make_lines_df(spark, LINES),
        FileChannel(str(channel_dir)),
        str(tmp_path),
        rate=2,
    )
    assert time.monotonic() - start_time >= 2
    batch_offsets = [
        read_parquet_rows(batch_dir, "offset")
        for batch_dir in sorted(channel_dir.glob("[!_]*"))
    ]
    assert batch_offsets == [[(1,), (3,)], [(4,), (5,)], [(6,)]]


@pytest.mark.parametrize("arrives", [False, True])
def test_interrupted_slice_is_delivered_exactly_once(spark, tmp_path, arrives):
    class FailingChannel(FileChannel):
        def send(self, df, label):
            if arrives:
                super().send(df, label)
            raise InterruptedError("made-up stop")

    lines_df = make_lines_df(spark, LINES)
    path = str(tmp_path / "channel")
    with pytest.raises(InterruptedError):
        publish_edges(lines_df, FailingChannel(path), str(tmp_path), rate=2)
    publish_edges(lines_df, FileChannel(path), str(tmp_path))
    assert collect_sorted_rows(FileChannel(path).read(spark).select("offset_no")) == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert read_parquet_rows(tmp_path / "rejected_lines", "line_no") == [(2,)]


def test_publish_resumes_appended_file_and_rejects_modified_file(spark, tmp_path):
    channel = FileChannel(str(tmp_path / "channel"))
    for lines in (LINES[:3], LINES):
        publish_edges(make_lines_df(spark, lines), channel, str(tmp_path))
    with pytest.raises(ValueError, match="another name"):
        publish_edges(make_lines_df(spark, LINES[::-1]), channel, str(tmp_path))
    assert channel.read(spark).count() == 5


@pytest.mark.parametrize("job", [publish_edge_file, republish_edge_log])
def test_publish_is_idempotent(spark, odd_data, tmp_path, job):
    counts = [job(spark, odd_data, str(tmp_path)).count() for _ in range(2)]
    assert counts == [FileChannel(str(tmp_path / "messages")).read(spark).count()] * 2
