"""Checkpointed enrichment streams.

* Person lines from a topic, parsed, quarantined when bad, and labelled with the
  latest label update at the record's time (falling back to the label file).
* Person records from landed files, enriched from the label file loaded before
  any fact, with raw and enriched outputs.

Both write every micro-batch under its batch id, so a restart after a stop at
any point replays the unfinished batch onto the same outputs: nothing is lost
or repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from rillet.functions.render import labelled, record_text
from rillet.operators.joins import broadcast_if_small, lookup
from rillet.plans.people import file_labels, label_history
from rillet.plans.topics import PEOPLE_TOPIC, enrich_people_records, person_fields
from rillet.sources.kafka import select_topics
from rillet.sources.landing import stream_table_files
from rillet.sources.tables import code_labels, code_updates
from rillet.streaming.batches import batch_path, first_deliveries, run_until_done

RECORD_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

PEOPLE_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("id", IntegerType()),
    StructField("name", StringType()),
    StructField("code", IntegerType()),
    StructField("address", StringType()),
    StructField("price", DoubleType()),
    StructField("event_ts", TimestampType()),
])

ENRICHED_TOPIC_SCHEMA = "topic string, partition int, offset bigint, id int, name string, label string, address string, price double"
ENRICHED_PEOPLE_SCHEMA = "seq bigint, id int, name string, label string, address string, price double, event_ts timestamp"


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def people_text(label: str):
    return labelled(
        label,
        record_text("People", F.col("id").cast("string"), F.col("name"), F.col("label"), F.col("address"), F.col("price").cast("string")),
    )


def labels_between(ranges: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """The label updates that hold at some time from ``first`` to ``last``, from rows of ``label_history``."""
    held = ranges.where((F.col("valid_from") <= F.lit(last)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(first))))
    return held.select("code", "seq", "label", F.col("valid_from").alias("update_ts"))


def topic_enrichment_batch(ranges: DataFrame, labels: DataFrame, work: str):
    """``ranges`` is the stored label history, so a batch reads only the labels of its own time."""

    def on_batch(records: DataFrame, batch_id: int) -> None:
        records = records.persist()
        first, last = records.agg(F.min("timestamp"), F.max("timestamp")).first()
        updates = labels_between(ranges, first, last) if first else ranges.withColumnRenamed("valid_from", "update_ts").limit(0)
        enriched = enrich_people_records(records, updates, labels).persist()
        enriched.write.mode("overwrite").parquet(batch_path(f"{work}/enriched", batch_id))
        enriched.select(people_text(PEOPLE_TOPIC)).write.mode("overwrite").text(batch_path(f"{work}/lines", batch_id))
        bad = person_fields(records).where(~F.col("_ok")).select("topic", "partition", "offset", "value")
        bad.write.mode("overwrite").parquet(batch_path(f"{work}/quarantine", batch_id))
        enriched.unpersist()
        records.unpersist()

    return on_batch


def topic_enrichment_stream(
    spark: SparkSession,
    records: DataFrame,
    updates: DataFrame,
    labels: DataFrame,
    work: str,
    starts: Mapping[int, int] | None = None,
    timeout_s: int | None = None,
) -> DataFrame:
    """Run the person-topic enrichment over a record stream until caught up.

    The label updates are put in order once at the start, not in every batch.
    """
    r = select_topics(records, [PEOPLE_TOPIC])
    if starts:
        start_df = spark.createDataFrame([(int(p), int(o)) for p, o in starts.items()], "partition int, _start long")
        r = r.join(F.broadcast(start_df), "partition", "left").where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start")
    history = f"{work}/label-ranges-{uuid.uuid4().hex[:12]}"
    label_history(updates).write.parquet(history)
    run_until_done(r, topic_enrichment_batch(spark.read.parquet(history), labels, work), f"{work}/checkpoint", timeout_s)
    return spark.read.schema(ENRICHED_TOPIC_SCHEMA).parquet(f"{work}/enriched").select(*_columns(ENRICHED_TOPIC_SCHEMA))


def run_topic_enrichment(spark: SparkSession, folder: str, work: str, starts: Mapping[int, int] | None = None) -> DataFrame:
    updates, labels = code_updates(spark, folder), code_labels(spark, folder)
    records = stream_table_files(spark, folder, "kafka_records", RECORD_SCHEMA)
    return topic_enrichment_stream(spark, records, updates, labels, work, starts)


def people_enrichment_batch(dimension: DataFrame, work: str):
    def on_batch(people: DataFrame, batch_id: int) -> None:
        people = people.persist()
        people.write.mode("overwrite").parquet(batch_path(f"{work}/raw", batch_id))
        enriched = lookup(people, dimension, "code", "label", None)
        enriched.select(*_columns(ENRICHED_PEOPLE_SCHEMA)).write.mode("overwrite").parquet(batch_path(f"{work}/enriched", batch_id))
        people.unpersist()

    return on_batch


def people_enrichment_stream(
    spark: SparkSession,
    people: DataFrame,
    labels: DataFrame,
    work: str,
    timeout_s: int | None = None,
) -> DataFrame:
    """Enrich a stream of person records with the label file's last label per code.

    Each ``seq`` counts once, so records may arrive in any order and however late.
    """
    dimension = broadcast_if_small(file_labels(labels).persist())
    run_until_done(first_deliveries(people, "seq"), people_enrichment_batch(dimension, work), f"{work}/checkpoint", timeout_s)
    return enriched_people(spark, work)


def enriched_people(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(ENRICHED_PEOPLE_SCHEMA).parquet(f"{work}/enriched").select(*_columns(ENRICHED_PEOPLE_SCHEMA))


def raw_people(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(PEOPLE_SCHEMA).parquet(f"{work}/raw").select(*PEOPLE_SCHEMA.fieldNames())


def run_people_enrichment(spark: SparkSession, folder: str, work: str) -> DataFrame:
    labels = code_labels(spark, folder)
    people = stream_table_files(spark, folder, "work_people", PEOPLE_SCHEMA)
    return people_enrichment_stream(spark, people, labels, work)


def topic_enrichment_from_broker(
    spark: SparkSession,
    settings,
    folder: str,
    work: str,
    starts: Mapping[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Enrich the live person topic (needs the Kafka connector); labels come from ``folder``.

    Start offsets, when given, go to the Kafka source; the settings' offset reset
    applies to those of the topic's ``partitions`` that have none.
    """
    from rillet.sources.kafka import stream_topics

    options = settings.source_options(topics=[PEOPLE_TOPIC], start_offsets=starts, topic=PEOPLE_TOPIC, partitions=partitions)
    records = stream_topics(spark, options)
    updates, labels = code_updates(spark, folder), code_labels(spark, folder)
    return topic_enrichment_stream(spark, records, updates, labels, work)
