"""Unbounded sources: topic records as Structured Streaming DataFrames.

In production the topics live in Kafka (``format("kafka")``, read from the
earliest offset).  The same records can also arrive as Parquet files landing
in a folder; ``read_record_stream`` reads those with a fixed schema and a
file-name pattern, processing existing files first, as Kafka's earliest
offset would.  Both give the record schema of ``RECORD_SCHEMA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([f for f in RECORD_SCHEMA.fields if f.name != "event_ts"])


def read_record_stream(spark: SparkSession, folder: str, file_pattern: str, schema: T.StructType = RECORD_SCHEMA,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files in ``folder`` whose names match ``file_pattern``,
    and the files of folders with such names, as Spark writes tables."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_pattern}")


def read_kafka_stream(spark: SparkSession, servers: str, topics: str, max_offsets_per_trigger: int | None = None
                      ) -> DataFrame:
    """Stream Kafka topics from the earliest offset as records.

    Needs the Kafka connector on the classpath.  The log-append timestamp is
    the record's ``ingest_ts``; the producer's own time is not carried by
    Kafka's default schema, so ``event_ts`` is null.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ingest_ts"), F.lit(None).cast("timestamp").alias("event_ts"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))


def point_stream(records: DataFrame, topic: str) -> DataFrame:
    """The raw records of one point topic, replayed copies included.

    Nothing is dropped for its age, as a lagging partition may deliver hours
    late.  Skylines are the same with copies; jobs that publish records remove
    copies from what they have written, without state that grows with the log.
    """
    return records.where(F.col("topic") == topic).select(
        "kafka_partition", "kafka_offset", "ingest_ts", "event_ts", "msg_key", "value")


def request_stream(records: DataFrame, topic: str) -> DataFrame:
    """Snapshot requests of one trigger topic: partition, offset, time.  The
    message text carries no meaning and is dropped.  Each request comes once;
    the state for this holds one key per request, and requests are few."""
    rows = records.where(F.col("topic") == topic).dropDuplicates(["kafka_partition", "kafka_offset"])
    return rows.select(F.col("kafka_partition").alias("request_partition"),
                       F.col("kafka_offset").alias("request_offset"),
                       F.col("ingest_ts").alias("request_ts"))
