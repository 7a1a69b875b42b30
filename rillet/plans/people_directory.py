"""A directory with the current record of each person, kept up to date from the people table and the people topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.joins import broadcast_if_small
from rillet.operators.sequence import shared
from rillet.plans.people import dimension_from_file, merge_updates
from rillet.plans.topics import PEOPLE_TOPIC, person_fields
from rillet.session import run_folder
from rillet.sources.buckets import BucketedTable
from rillet.sources.kafka import select_topics
from rillet.sources.tables import code_labels, code_updates, kafka_records, work_people

RECORD = "source string, name string, code int, address string, price double"
# What decides between records of a person: time, then the table before the topic, then the place in the source.
ORDER = "record_ts timestamp, typed boolean, major bigint, minor bigint"
DIRECTORY = f"id int, {RECORD}, {ORDER}, n_records bigint"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def newest_records(records: DataFrame) -> DataFrame:
    """One row for each id: its newest record, and how many records it stands for."""
    order = F.struct(*_names(ORDER))
    newest = records.groupBy("id").agg(F.max_by(F.struct(*_names(RECORD)), order).alias("r"), F.max(order).alias("o"), F.sum("n_records").alias("n_records"))
    return newest.select("id", "r.*", "o.*", "n_records")


def table_records(people: DataFrame) -> DataFrame:
    """Typed person records as directory rows."""
    return people.select(
        "id", F.lit("table").alias("source"), "name", "code", "address", "price",
        F.col("event_ts").alias("record_ts"), F.lit(True).alias("typed"), F.col("seq").alias("major"), F.lit(0).cast("long").alias("minor"),
        F.lit(1).cast("long").alias("n_records"),
    )


def topic_records(parsed: DataFrame) -> DataFrame:
    """Parsed person records of the topic as directory rows."""
    return parsed.where("_ok").select(
        "id", F.lit("topic").alias("source"), "name", "code", "address", "price",
        F.col("timestamp").alias("record_ts"), F.lit(False).alias("typed"), F.col("partition").cast("long").alias("major"), F.col("offset").alias("minor"),
        F.lit(1).cast("long").alias("n_records"),
    )


def directory_table(spark: SparkSession, path: str, buckets: int = 64) -> BucketedTable:
    return BucketedTable(spark, path, "id", DIRECTORY, buckets)


def add_records(directory: BucketedTable, records: DataFrame) -> None:
    """Bring new records into the directory; each must be added once.  Only buckets of their ids are rewritten."""
    directory.upsert(shared(newest_records(records)), newest_records)


def with_current_labels(directory: DataFrame, labels: DataFrame, updates: DataFrame) -> DataFrame:
    """The directory with the label that each code has now: of its last update, else of its last file line."""
    current = merge_updates(dimension_from_file(labels), updates).where("code IS NOT NULL").select("code", "label")
    joined = directory.join(broadcast_if_small(current), "code", "left")
    return joined.select("id", "source", "name", "code", "address", "price", "record_ts", "n_records", "label")


def people_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of each person with its code's current label; unreadable topic values are quarantined."""
    work = run_folder(spark, "people_directory")
    directory = directory_table(spark, f"{work}/directory")
    add_records(directory, table_records(work_people(spark, folder)))
    parsed = person_fields(select_topics(kafka_records(spark, folder), [PEOPLE_TOPIC]))
    parsed.where(~F.col("_ok")).select("topic", "partition", "offset", "value").write.parquet(f"{work}/quarantine")
    add_records(directory, topic_records(parsed))
    return with_current_labels(directory.read(), code_labels(spark, folder), code_updates(spark, folder))
