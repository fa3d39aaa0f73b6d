"""The click topic as a source: Kafka, or files with the same columns.

A Kafka source yields ``key, value, topic, partition, offset, timestamp,
timestampType``.  Landed copies of a topic (Parquet files with exactly these
columns) stand in for it offline and in replays: the same transformations
run on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a Kafka record as Spark's Kafka source exposes them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Subscribe to a Kafka topic; lost offsets (retention) do not fail the query."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
        .load()
    )


def read_topic_batch(
    spark: SparkSession, servers: str, topic: str, starting: str = "earliest", ending: str = "latest"
) -> DataFrame:
    """Bounded read of a Kafka topic between two offset specs (replay and audit)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
    )


def read_landed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Stream landed topic files (Parquet with the Kafka columns) as they arrive."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value`` binary rows to a Kafka topic."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def write_topic_files(messages: DataFrame, path: str) -> None:
    """The offline stand-in for publishing: keyed messages as Parquet files."""
    messages.select("key", "value").write.mode("overwrite").parquet(path)


def arrival_date(col: str = "timestamp"):
    return F.to_date(F.col(col))
