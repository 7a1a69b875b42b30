"""One clean history of readings from three feeds: typed readings, landed lines and topic lines."""

from __future__ import annotations

import string
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import is_decimal, to_double, to_whole, trim_control
from rillet.operators.windows import tumbling_start_ms
from rillet.plans.lines import reading_fields
from rillet.plans.topics import READINGS_TOPIC, TIMES_MS
from rillet.session import run_folder
from rillet.sources.kafka import select_topics, utf8
from rillet.sources.tables import kafka_records, read_table, tasks_for

# One bit for each feed, so that a merged reading tells where it was seen.
TYPED, LINES, TOPIC = 1, 2, 4
MERGED = "name string, ts_ms bigint, temperature double, feeds int"
REJECTED = "rejected string, feeds int"
HOUR_MS = 3_600_000


def _checked(feed: int, rows: DataFrame, name: Column, ts_ms: Column, temperature: Column, text: Column) -> DataFrame:
    """Good readings as columns, others as ``rejected`` text."""
    name = F.translate(trim_control(name), string.ascii_uppercase, string.ascii_lowercase)
    finite = temperature.between(-sys.float_info.max, sys.float_info.max)
    good = F.coalesce((name != "") & ts_ms.between(*TIMES_MS) & finite, F.lit(False))
    return rows.select(
        *[F.when(good, c).alias(n) for n, c in (("name", name), ("ts_ms", ts_ms), ("temperature", temperature))],
        F.when(~good, F.coalesce(text, F.lit(""))).alias("rejected"), F.lit(feed).alias("feed"),
    )


def typed_feed(readings: DataFrame) -> DataFrame:
    text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("name", "ts_ms", "temperature")])
    return _checked(TYPED, readings, F.col("name"), F.col("ts_ms"), F.col("temperature"), text)


def line_feed(feed: int, lines: DataFrame) -> DataFrame:
    """Lines ``id,name,ts_ms,temperature`` in column ``line``."""
    temperature = F.when(is_decimal("_f3"), to_double("_f3"))
    return _checked(feed, reading_fields(lines), F.col("_f1"), to_whole("_f2", "bigint"), temperature, F.col("line"))


def write_history(feeds: DataFrame, path: str, tasks: int | None = None) -> None:
    """Merge equal readings of all feeds and store them under ``path``, good and rejected ones apart.

    Rows that agree in every value are one reading whose ``feeds`` has the bits of
    all feeds that hold it, so a feed that comes twice changes nothing.  Good and
    rejected rows go through the same grouping and are written in one pass, by
    ``tasks`` tasks if given.
    """
    if tasks:
        feeds = feeds.repartition(tasks, "name", "ts_ms", "rejected")
    merged = feeds.groupBy("name", "ts_ms", "temperature", "rejected").agg(F.bit_or("feed").alias("feeds"))
    merged.withColumn("good", F.col("rejected").isNull()).write.partitionBy("good").parquet(path)


def _part(spark: SparkSession, path: str, good: str, schema: str) -> DataFrame:
    stored = spark.read.schema(f"{MERGED}, rejected string, good boolean").parquet(path)
    return stored.where(F.col("good") == F.lit(good == "true")).select(*[c.split()[0] for c in schema.split(", ")])


def merged_readings(spark: SparkSession, path: str) -> DataFrame:
    return _part(spark, path, "true", MERGED)


def rejected_readings(spark: SparkSession, path: str) -> DataFrame:
    """Text of the readings that could not be used, with the bits of their feeds."""
    return _part(spark, path, "false", REJECTED)


def hourly_summary(merged: DataFrame) -> DataFrame:
    """Per sensor and hour: readings, those seen in each feed, and temperatures."""
    hour = F.timestamp_millis(tumbling_start_ms("ts_ms", HOUR_MS)).alias("hour_start")
    return merged.groupBy("name", hour).agg(
        F.count("*").alias("n"),
        *[F.count_if(F.col("feeds").bitwiseAND(bit) > 0).alias(f"n_{n}") for n, bit in (("typed", TYPED), ("lines", LINES), ("topic", TOPIC))],
        F.min("temperature").alias("min_t"), F.max("temperature").alias("max_t"), F.avg("temperature").alias("avg_t"),
    )


def sensor_history_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly summary of all readings that any of the three feeds holds."""
    readings, lines = (read_table(spark, folder, name) for name in ("sensor_readings", "reading_lines"))
    topic = select_topics(kafka_records(spark, folder), [READINGS_TOPIC])
    feeds = [
        typed_feed(readings),
        line_feed(LINES, lines),
        line_feed(TOPIC, topic.select(utf8("value").alias("line"))),
    ]
    path = f"{run_folder(spark, 'sensor_history')}/readings"
    write_history(feeds[0].union(feeds[1]).union(feeds[2]), path, tasks_for(readings, lines, topic))
    return hourly_summary(merged_readings(spark, path))


_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_SPLIT = f"""
SELECT {_TRIM.format("p[2]")} AS name, {_TRIM.format("p[3]")} AS ts, {_TRIM.format("p[4]")} AS t, feed
FROM (SELECT string_split(line, ',') AS p, 2 AS feed FROM reading_lines
      UNION ALL SELECT string_split(decode(value), ',') AS p, 4 AS feed FROM kafka_records WHERE topic = 'plant.readings.raw' AND value IS NOT NULL)
"""

SENSOR_HISTORY_HOURLY_SQL = rf"""
WITH l AS (SELECT name, TRY_CAST(ts AS BIGINT) AS ts_ms, TRY_CAST(t AS DOUBLE) AS t, feed FROM ({_SPLIT})
           WHERE regexp_full_match(ts, '[+-]?[0-9]+') AND regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')),
a AS (SELECT {_TRIM.format("name")} AS name, ts_ms, temperature AS t, 1 AS feed FROM sensor_readings UNION ALL SELECT * FROM l),
g AS (SELECT translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS name, ts_ms, t, bit_or(feed) AS feeds
      FROM a WHERE name <> '' AND ts_ms BETWEEN {TIMES_MS[0]} AND {TIMES_MS[1]} AND NOT (t IS NULL) AND isfinite(t) GROUP BY 1, 2, 3)
SELECT name, epoch_ms(ts_ms - ((ts_ms % {HOUR_MS}) + {HOUR_MS}) % {HOUR_MS}) AS hour_start, count(*) AS n,
       count(*) FILTER (feeds & 1 > 0) AS n_typed, count(*) FILTER (feeds & 2 > 0) AS n_lines, count(*) FILTER (feeds & 4 > 0) AS n_topic,
       min(t) AS min_t, max(t) AS max_t, avg(t) AS avg_t
FROM g GROUP BY ALL
"""
