"""Relay of one topic's values to another topic, keeping each record's timestamp.

Spark's Kafka sink sets no record timestamp from a column, so the source
timestamp, partition and offset travel in record headers.  With brokers the
relay writes through ``format("kafka")``; a failed send fails the batch and so
the query.  Without them it appends to a topic archive folder in the same
record shape.  Delivery is at least once: a batch replayed after a restart
sends its records again, and the archive replaces that batch's file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.topics import READINGS_TOPIC
from rillet.sources.kafka import select_topics, sink_options
from rillet.sources.landing import stream_table_files
from rillet.streaming.batches import batch_path
from rillet.streaming.enrichment import RECORD_SCHEMA

RELAYED_SCHEMA = "source_partition int, source_offset bigint, value binary, timestamp timestamp"


def relay_rows(records: DataFrame, source_topic: str, target_topic: str) -> DataFrame:
    """Source records in the Kafka sink's shape, with provenance in headers."""
    r = select_topics(records, [source_topic])
    headers = F.array(
        F.struct(F.lit("source.timestamp").alias("key"), F.unix_millis("timestamp").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("source.partition").alias("key"), F.col("partition").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("source.offset").alias("key"), F.col("offset").cast("string").cast("binary").alias("value")),
    )
    return r.select(
        F.lit(target_topic).alias("topic"),
        "value",
        headers.alias("headers"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "timestamp",
    )


def relay_batch(target_topic: str, archive: str | None, brokers: str | None):
    def on_batch(rows: DataFrame, batch_id: int) -> None:
        if brokers:
            rows.select("topic", "value", "headers").write.format("kafka").options(**sink_options(brokers, target_topic)).save()
        if archive:
            rows.write.mode("overwrite").parquet(batch_path(archive, batch_id))

    return on_batch


def relay_stream(
    spark: SparkSession,
    records: DataFrame,
    work: str,
    source_topic: str = READINGS_TOPIC,
    target_topic: str = f"{READINGS_TOPIC}.copy",
    brokers: str | None = None,
    checkpoint_every: str = "5 seconds",
    catch_up: bool = True,
):
    """Start the relay, with a micro-batch and a checkpoint every ``checkpoint_every``.

    With ``catch_up`` it stops when everything that has arrived is sent.
    """
    archive = f"{work}/topic={target_topic}"
    writer = (
        relay_rows(records, source_topic, target_topic)
        .writeStream.foreachBatch(relay_batch(target_topic, archive, brokers))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    q = writer.trigger(processingTime=checkpoint_every).start()
    if catch_up:
        try:
            q.processAllAvailable()
        finally:
            q.stop()
    return q


def relayed(spark: SparkSession, work: str, target_topic: str = f"{READINGS_TOPIC}.copy") -> DataFrame:
    """What the relay wrote: source partition and offset, value and timestamp."""
    return spark.read.schema(RELAYED_SCHEMA).parquet(f"{work}/topic={target_topic}").select(
        "source_partition", "source_offset", "value", "timestamp"
    )


def run_relay(spark: SparkSession, folder: str, work: str) -> DataFrame:
    relay_stream(spark, stream_table_files(spark, folder, "kafka_records", RECORD_SCHEMA), work)
    return relayed(spark, work)


def relay_from_broker(
    spark: SparkSession,
    settings,
    work: str,
    source_topic: str = READINGS_TOPIC,
    target_topic: str = f"{READINGS_TOPIC}.copy",
    checkpoint_every: str = "5 seconds",
):
    """Relay a live topic through Spark's Kafka source and sink (needs the Kafka connector).

    ``settings`` is a :class:`rillet.sources.kafka.ConsumerSettings`; the relay
    runs until stopped, with a micro-batch and checkpoint every ``checkpoint_every``.
    """
    from rillet.sources.kafka import stream_topics

    records = stream_topics(spark, settings.source_options(topics=[source_topic]))
    return relay_stream(
        spark, records, work, source_topic, target_topic,
        brokers=settings.bootstrap_servers, checkpoint_every=checkpoint_every, catch_up=False,
    )
