"""Message channels backed by Kafka topics or folders.

Both use the record schema of Spark's Kafka connector, so they share one column mapping.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.sources.folders import exists, make_folder, move, prepare_output_folder

DEFAULT_TOPIC = "graphs"
RECORD_SCHEMA = "topic string, partition int, offset bigint, value binary"

_TOPIC_PREFIX = "kafka://"


def to_records(messages: DataFrame, topic: str) -> DataFrame:
    """Convert messages to Kafka records without a key."""
    return messages.withColumn("topic", F.lit(topic)).selectExpr(
        "topic",
        "int(partition_no) AS partition",
        "offset_no AS offset",
        "payload AS value",
    )


def from_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    return records.selectExpr(
        "bigint(partition) AS partition_no",
        "offset AS offset_no",
        "value AS payload",
        *extra_columns,
    )


@dataclass(frozen=True)
class KafkaChannel:
    """A Kafka topic. ``options`` go to Spark's connector, such as ``kafka.security.protocol``."""

    servers: str
    topic: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offset, deferring messages over the limit to the next batch."""
        options = {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self._connection,
        }
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return from_records(spark.readStream.load(format="kafka", **options))

    def send(self, messages: DataFrame, label: str) -> None:
        """Append messages. Kafka assigns the offsets and does not deduplicate by ``label``."""
        records = to_records(messages, self.topic).select("topic", "value")
        records.write.save(format="kafka", mode="append", **self._connection)

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FileChannel:
    """A folder of records in Parquet files. ``options`` configure Spark's file source."""

    path: str
    topic: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_records(
            read_parquet_stream(spark, self.path, RECORD_SCHEMA, **self.options)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages, each with its ``topic`` and the ``label`` it was sent with."""
        make_folder(spark, self.path)
        records = spark.read.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        label = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
        return from_records(records.withColumn("label", label), "topic", "label")

    def send(self, messages: DataFrame, label: str) -> None:
        """Append messages atomically, skipping the write if this ``label`` was already sent."""
        spark = messages.sparkSession
        target = f"{self.path}/{label}"
        if not exists(spark, target):
            staging_dir = prepare_output_folder(spark, f"{self.path}/_sending", label)
            to_records(messages, self.topic).write.parquet(staging_dir)
            move(spark, staging_dir, target)


Channel = KafkaChannel | FileChannel


def parse_channel(address: str, options: Mapping[str, str] | None = None) -> Channel:
    """Parse ``kafka://host:port[,host:port][/topic]`` as a topic and anything else as a folder."""
    if not address.startswith(_TOPIC_PREFIX):
        return FileChannel(address, options=options or {})
    servers, _, topic = address.removeprefix(_TOPIC_PREFIX).partition("/")
    if not servers:
        raise ValueError(f"expected kafka://host:port/topic, got {address!r}")
    return KafkaChannel(servers, topic or DEFAULT_TOPIC, options or {})


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, **options: str
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    make_folder(spark, folder)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(folder)
