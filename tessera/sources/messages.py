"""Message sources and sinks: a topic of unkeyed values, as Kafka or as files.

With ``fmt='kafka'`` the reader subscribes to a topic through the options (brokers,
topic) and the writer publishes to one; any other format reads or writes the same
columns as files, which is how the jobs run where no broker is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                  "value binary")


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select("topic", F.col("partition").alias("kafka_partition"),
                     F.col("offset").alias("kafka_offset"),
                     F.col("timestamp").alias("kafka_ts"), "value")


def read_messages(spark: SparkSession, fmt: str = "kafka", options: dict[str, str] | None = None,
                  path: str | None = None, stream: bool = True) -> DataFrame:
    """Messages as (topic, kafka_partition, kafka_offset, kafka_ts, value).

    Kafka needs ``kafka.bootstrap.servers`` and ``subscribe`` in ``options``; files
    are read from ``path`` with the message schema."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return _from_kafka(reader.load())
    return reader.schema(MESSAGE_SCHEMA).load(path)


def message_values(df: DataFrame, text_col: str, topic: str) -> DataFrame:
    """Rows to publish: ``topic`` and the text as UTF-8 bytes, no key."""
    return df.select(F.lit(topic).alias("topic"), F.col(text_col).cast("binary").alias("value"))


def publish(df: DataFrame, text_col: str, topic: str, fmt: str = "kafka",
            options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Publish each row's text as one message (batch)."""
    writer = message_values(df, text_col, topic).write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def publish_stream(df: DataFrame, text_col: str, topic: str, checkpoint: str, fmt: str = "kafka",
                   options: dict[str, str] | None = None, path: str | None = None,
                   trigger: dict | None = None):
    """Publish each row of a stream as one message; returns the started query."""
    writer = (message_values(df, text_col, topic).writeStream.format(fmt)
              .options(**(options or {})).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "1 second"})))
    if fmt != "kafka":
        writer = writer.option("path", path)
    return writer.start()
