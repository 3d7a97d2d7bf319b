"""Streaming sources and the topic sink.

A *topic* is addressed either as ``kafka://host:port[,host:port]/name``, which requires Spark's
Kafka connector on the classpath, or as a directory of Parquet files used in place of Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from hexmill.sources import schemas
from hexmill.sources.files import CSV_DIALECT, with_log_file

_KAFKA_SCHEME = "kafka://"
_MAX_PARTITIONS = 1 << 16
# Caps the micro-batch size when processing a backlog.
_MESSAGES_PER_BATCH = 10_000_000


def parse_kafka_address(topic: str) -> tuple[str, str] | None:
    """Return the brokers and topic name of a Kafka address, or None for a directory path."""
    if not topic.startswith(_KAFKA_SCHEME):
        return None
    brokers, _, topic_name = topic.removeprefix(_KAFKA_SCHEME).partition("/")
    if not brokers or not topic_name:
        raise ValueError(f"Expected kafka://host:port/topic, got {topic!r}")
    return brokers, topic_name


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files over a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def record_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records with an explicit schema from a directory, oldest file first."""
    reader = (
        _file_stream_reader(spark, files_per_batch).schema(schema).format(file_format)
    )
    if file_format == "csv":
        reader = reader.options(**CSV_DIALECT, header=True, enforceSchema=False)
    return reader.load(path)


def text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one ``value`` row per line of a directory's files, or per Kafka message."""
    if parse_kafka_address(path):
        return topic_stream(spark, path).select("value")
    return _file_stream_reader(spark, files_per_batch).text(
        path, recursiveFileLookup=True
    )


def feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read :func:`text_stream` with ``received_at``, the Kafka timestamp or the file's mtime."""
    if parse_kafka_address(path):
        return topic_stream(spark, path).select("value", "received_at")
    received_at = F.col("_metadata.file_modification_time").alias("received_at")
    return text_stream(spark, path, files_per_batch).select("value", received_at)


def log_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of log files under a directory as (value, log_file)."""
    return with_log_file(text_stream(spark, path, files_per_batch))


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to topic records; ``msg_offset`` orders by offset, then partition."""
    return kafka_df.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("msg_offset"),
        F.col("value").cast("string"),
        F.col("timestamp").alias("received_at"),
    )


def topic_stream(
    spark: SparkSession, topic: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a topic from its earliest offset as (msg_offset, value, received_at)."""
    address = parse_kafka_address(topic)
    if address is None:
        return record_stream(
            spark, topic, schemas.TOPIC_RECORDS, files_per_batch=files_per_batch
        )
    brokers, topic_name = address
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic_name,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": _MESSAGES_PER_BATCH,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def topic_writer(
    messages_df: DataFrame, topic: str, keyed: bool = False
) -> DataStreamWriter:
    """Build a writer that publishes ``messages_df`` (msg_offset, msg_key, value) to a topic.

    The Kafka sink assigns its own offsets and is at-least-once: an interrupted batch may produce
    duplicates. The file sink preserves ``msg_offset`` and is exactly-once.
    """
    key = F.col("msg_key") if keyed else F.lit(None).cast("string")
    address = parse_kafka_address(topic)
    if address is None:
        records_df = messages_df.select(
            "msg_offset",
            key.alias("msg_key"),
            "value",
            F.current_timestamp().alias("received_at"),
        )
        return records_df.writeStream.format("parquet").option("path", topic)
    brokers, topic_name = address
    options = {"kafka.bootstrap.servers": brokers, "topic": topic_name}
    return (
        messages_df.select(key.alias("key"), "value")
        .writeStream.format("kafka")
        .options(**options)
    )
