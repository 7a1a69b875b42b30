"""Jobs over a message log in the Kafka record shape: decoding, topic and
offset selection, replay, partition statistics, producer-retry detection,
payload event time with a watermark, and person-line parsing and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.render import labelled
from rillet.functions.text import DECIMAL, WHOLE, full_match, to_whole, trim_control
from rillet.operators.joins import as_of_latest, lookup
from rillet.operators.keyed import with_previous
from rillet.operators.lateness import max_before
from rillet.operators.sequence import bucket_width
from rillet.plans.people import file_labels
from rillet.session import run_folder
from rillet.sources.kafka import ConsumerSettings, from_offsets, require_partitions, select_topics, utf8
from rillet.sources.tables import code_labels, code_updates, kafka_records, order_width

PEOPLE_TOPIC = "hr.workers.v1"
READINGS_TOPIC = "plant.readings.raw"
TICKS_TOPIC = "plant.ticks"
SAMPLE_STARTS = {0: 23, 1: 24, 2: 25}
PLANT_PATTERN = r"plant\..*"


def _offset_width(spark: SparkSession, folder: str) -> int:
    return order_width(spark, folder, "kafka_records", "offset")


def key_values(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset", utf8("key").alias("key"), utf8("value").alias("value"))


def kafka_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its key and value decoded as UTF-8."""
    return key_values(kafka_records(spark, folder))


def replay_values(records: DataFrame, topic: str) -> DataFrame:
    return select_topics(records, [topic]).select("topic", "partition", "offset", utf8("value").alias("value"))


def write_labelled_values(values: DataFrame, label: str, out: str) -> None:
    """Values as ``label> value`` text lines (null written as 'null')."""
    values.select(labelled(label, F.coalesce("value", F.lit("null")))).write.mode("overwrite").text(out)


def kafka_replay_from_earliest(spark: SparkSession, folder: str, properties: str | None = None) -> DataFrame:
    """The person topic from its earliest offset, consumer settings from a properties file."""
    settings = ConsumerSettings.from_file(properties) if properties else ConsumerSettings.from_file()
    if settings.offset_reset != "earliest":
        raise ValueError("this replay starts from the earliest offset")
    values = replay_values(kafka_records(spark, folder), PEOPLE_TOPIC)
    write_labelled_values(values, PEOPLE_TOPIC, run_folder(spark, "kafka_replay_from_earliest"))
    return values


def kafka_replay_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The person topic from start offsets 23, 24 and 25 of partitions 0, 1 and 2."""
    records = kafka_records(spark, folder)
    require_partitions(records, PEOPLE_TOPIC, SAMPLE_STARTS)
    r = from_offsets(spark, records, PEOPLE_TOPIC, SAMPLE_STARTS)
    return r.select("topic", "partition", "offset", "timestamp", "value")


def kafka_topic_select(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the topics whose names match ``plant\\..*``."""
    r = select_topics(kafka_records(spark, folder), pattern=PLANT_PATTERN)
    return r.select("topic", "partition", "offset", "timestamp", "key", "value")


def partition_offsets(records: DataFrame, width: int | None = None) -> DataFrame:
    """Per topic partition: counts, offset and time ranges and out-of-order timestamps."""
    r = records.withColumn("_ts", F.unix_micros("timestamp"))
    bucket = F.floor(F.col("offset") / (width or bucket_width(r, "offset"))).cast("long")
    r = max_before(r, "_ts", ["offset"], "_max_before", keys=["topic", "partition"], bucket=bucket)
    return r.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if(F.col("_ts") < F.col("_max_before")).alias("n_out_of_order"),
    )


def kafka_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offsets, times and out-of-order records."""
    return partition_offsets(kafka_records(spark, folder), width=_offset_width(spark, folder))


def retry_copies(records: DataFrame, width: int | None = None) -> DataFrame:
    """Records equal in key, value and timestamp to the previous record of their partition."""
    keys = ["topic", "partition"]
    r = with_previous(records, keys, ["offset"], F.struct("key", "value", "timestamp"), "_prev", width=width)
    same = (
        F.col("_prev").isNotNull()
        & F.col("_prev.key").eqNullSafe(F.col("key"))
        & F.col("_prev.value").eqNullSafe(F.col("value"))
        & F.col("_prev.timestamp").eqNullSafe(F.col("timestamp"))
    )
    r = r.withColumn("_copy", same)
    w = width or bucket_width(r, "offset")
    r = max_before(r, F.when(~F.col("_copy"), F.col("offset")), ["offset"], "original_offset", keys=keys,
                   bucket=F.floor(F.col("offset") / w).cast("long"), inclusive=True)
    return r.where("_copy").select("topic", "partition", "offset", "original_offset")


def kafka_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retry copies and the offset of the record they repeat."""
    return retry_copies(kafka_records(spark, folder), width=_offset_width(spark, folder))


# Milliseconds of the years 1 to 9999, which a timestamp can hold.
TIMES_MS = (-62_135_596_800_000, 253_402_300_799_999)


def payload_times(
    records: DataFrame, topic: str = TICKS_TOPIC, delay_ms: int = 5_000, width: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Event time from the value text, a watermark ``delay_ms`` behind the greatest
    time seen (in partition, offset order), and lateness against the previous watermark.
    Returns the parsed rows and the quarantined ones."""
    r = select_topics(records, [topic]).withColumn("_text", trim_control(utf8("value")))
    ms = to_whole("_text", "bigint")
    r = r.withColumn("_ms", F.when(ms.between(*TIMES_MS), ms))
    bad = r.where(F.col("_ms").isNull()).select("topic", "partition", "offset", "value")
    good = r.where(F.col("_ms").isNotNull())
    w = width or bucket_width(good, "offset")
    bucket = F.col("partition").cast("long") * F.lit(1 << 40) + F.floor(F.col("offset") / w).cast("long")
    good = max_before(good, "_ms", ["partition", "offset"], "_seen", bucket=bucket)
    upto = F.greatest("_seen", "_ms")
    out = good.select(
        "partition",
        "offset",
        F.timestamp_millis("_ms").alias("event_time"),
        F.timestamp_millis(upto - F.lit(delay_ms)).alias("watermark"),
        F.coalesce(F.col("_ms") <= F.col("_seen") - F.lit(delay_ms), F.lit(False)).alias("late"),
    )
    return out, bad


def payload_time_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Tick records with their payload event time, watermark and lateness; non-times quarantined."""
    out, bad = payload_times(kafka_records(spark, folder), width=_offset_width(spark, folder))
    bad.write.mode("overwrite").parquet(run_folder(spark, "payload_time_watermark_quarantine"))
    return out


def person_fields(records: DataFrame) -> DataFrame:
    """Person lines ``id,name,code,address,price`` parsed from values; ``_ok`` marks good ones."""
    d = records.withColumn("_text", utf8("value")).withColumn("_parts", F.split("_text", ",", -1))
    f = [trim_control(F.get(F.col("_parts"), i)) for i in range(5)]
    ok = (
        F.col("_text").isNotNull()
        & (F.size("_parts") >= 5)
        & F.coalesce(full_match(f[0], WHOLE) & f[0].try_cast("int").isNotNull(), F.lit(False))
        & F.coalesce(full_match(f[2], WHOLE) & f[2].try_cast("int").isNotNull(), F.lit(False))
        & F.coalesce(full_match(f[4], DECIMAL), F.lit(False))
    )
    return d.select(
        "*", ok.alias("_ok"),
        F.when(ok, f[0].try_cast("int")).alias("id"),
        F.when(ok, f[1]).alias("name"),
        F.when(ok, f[2].try_cast("int")).alias("code"),
        F.when(ok, f[3]).alias("address"),
        F.when(ok, f[4].try_cast("double")).alias("price"),
    ).drop("_parts")


def parse_people(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed person records with status, and the rejected records with their raw value."""
    d = person_fields(select_topics(records, [PEOPLE_TOPIC]))
    parsed = d.select(
        "topic", "partition", "offset", F.when(F.col("_ok"), "ok").otherwise("rejected").alias("status"),
        "id", "name", "code", "address", "price",
    )
    rejected = d.where(~F.col("_ok")).select("topic", "partition", "offset", "value")
    return parsed, rejected


def parse_people_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Person lines of the person topic parsed into typed records; failures quarantined."""
    parsed, rejected = parse_people(kafka_records(spark, folder))
    rejected.write.mode("overwrite").parquet(run_folder(spark, "parse_people_lines_quarantine"))
    return parsed


def enrich_people_records(records: DataFrame, updates: DataFrame, labels: DataFrame, width: int | None = None) -> DataFrame:
    """Parsed person records labelled with the latest update at or before the
    record's timestamp, else the label file's last line for the code, else null."""
    people = person_fields(records).where("_ok").select(
        "topic", "partition", "offset", "timestamp", "id", "name", "code", "address", "price"
    )
    r = as_of_latest(people, updates, "code", "timestamp", "update_ts", "seq", ["label"], width=width)
    r = lookup(r, file_labels(labels), "code", "label", None, out="_file_label")
    label = F.when(F.col("_asof").isNotNull(), F.col("_asof.label")).otherwise(F.col("_file_label"))
    return r.select("topic", "partition", "offset", "id", "name", label.alias("label"), "address", "price")


def kafka_people_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Person lines from the topic (earliest offset) enriched with the latest broadcast label."""
    from rillet.streaming.enrichment import run_topic_enrichment

    return run_topic_enrichment(spark, folder, run_folder(spark, "kafka_people_enrichment"))


def kafka_topic_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the readings topic copied to a second topic with its timestamp."""
    from rillet.streaming.relay import run_relay

    return run_relay(spark, folder, run_folder(spark, "kafka_topic_relay"))


_K = "kafka_records"
_DEC = "CASE WHEN value IS NULL THEN NULL ELSE decode(value) END"

KAFKA_TOPIC_SELECT_SQL = f"""
SELECT topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, key, value FROM {_K}
WHERE regexp_full_match(topic, 'plant\\..*')
"""

KAFKA_REPLAY_FROM_OFFSETS_SQL = f"""
SELECT topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, value FROM {_K}
WHERE topic = 'hr.workers.v1' AND "offset" >= CASE partition WHEN 0 THEN 23 WHEN 1 THEN 24 WHEN 2 THEN 25 ELSE 0 END
"""

KAFKA_PARTITION_OFFSETS_SQL = f"""
WITH m AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM {_K})
SELECT topic, partition, count(*)::BIGINT AS n, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AT TIME ZONE 'UTC' AS min_ts, max(timestamp) AT TIME ZONE 'UTC' AS max_ts,
       count(*) FILTER (WHERE timestamp < mx)::BIGINT AS n_out_of_order
FROM m GROUP BY topic, partition
"""

KAFKA_RETRY_DUPLICATES_SQL = f"""
WITH l AS (SELECT *, lag(key) OVER w AS pk, lag(value) OVER w AS pv, lag(timestamp) OVER w AS pt,
                  lag("offset") OVER w AS po FROM {_K} WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset")),
c AS (SELECT *, (po IS NOT NULL AND pk IS NOT DISTINCT FROM key AND pv IS NOT DISTINCT FROM value
                 AND pt IS NOT DISTINCT FROM timestamp) AS copy FROM l),
s AS (SELECT *, max(CASE WHEN NOT copy THEN "offset" END) OVER (PARTITION BY topic, partition ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS original_offset FROM c)
SELECT topic, partition, "offset", original_offset FROM s WHERE copy
"""

PAYLOAD_TIME_WATERMARK_SQL = f"""
WITH t AS (SELECT partition, "offset", regexp_replace({_DEC}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS txt
           FROM {_K} WHERE topic = 'plant.ticks'),
p AS (SELECT partition, "offset", TRY_CAST(txt AS BIGINT) AS ms FROM t WHERE regexp_full_match(txt, '[+-]?[0-9]+')),
m AS (SELECT *, max(ms) OVER (ORDER BY partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM p WHERE ms IS NOT NULL)
SELECT partition, "offset", epoch_ms(ms) AS event_time, epoch_ms(greatest(ms, coalesce(seen, ms)) - 5000) AS watermark,
       coalesce(ms <= seen - 5000, false) AS late
FROM m
"""

KAFKA_TOPIC_RELAY_SQL = f"""
SELECT partition AS source_partition, "offset" AS source_offset, value, timestamp AT TIME ZONE 'UTC' AS timestamp
FROM {_K} WHERE topic = 'plant.readings.raw'
"""
