"""Screening, routing, rendering, cleaning and summaries of typed sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from rillet.functions.render import double_text, labelled, record_text
from rillet.operators.screening import above, with_counters, write_counted, write_split
from rillet.operators.sequence import shared
from rillet.operators.stats import kth_smallest
from rillet.operators.windows import assign_window, event_time, top_k_per_group
from rillet.session import run_folder
from rillet.sources import snapshots
from rillet.sources.tables import sensor_readings

ABNORMAL_AT = 36.2
MAIN_ABOVE = 36.0

READING_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("id", IntegerType()),
    StructField("name", StringType()),
    StructField("ts_ms", LongType()),
    StructField("temperature", DoubleType()),
    StructField("arrived", TimestampType()),
])


def utc_day(ts_ms: str = "ts_ms"):
    return F.to_date(F.timestamp_millis(F.col(ts_ms)))


def screen(readings: DataFrame, threshold: float = ABNORMAL_AT, base: float = 36.0) -> DataFrame:
    """Status 'abnormal' at ``threshold`` or more (NaN is normal), excess over ``base`` and a message."""
    bad = above("temperature", threshold, inclusive=True)
    name = F.coalesce(F.col("name"), F.lit("null"))
    excess = F.col("temperature") - F.lit(base)
    return readings.select(
        "seq",
        "name",
        "temperature",
        F.when(bad, "abnormal").otherwise("normal").alias("status"),
        F.when(bad, excess).alias("excess"),
        F.when(bad, F.concat(F.lit("sensor "), name, F.lit(" abnormal: "), F.col("temperature").cast("string")))
        .otherwise(F.concat(F.lit("sensor "), name, F.lit(" normal: "), F.col("temperature").cast("string")))
        .alias("message"),
    )


def screen_readings_counted(spark: SparkSession, folder: str):
    """Screened readings and an observation holding normal, abnormal and total counts."""
    screened = screen(sensor_readings(spark, folder, "name", "temperature").where(F.col("temperature").isNotNull()))
    return with_counters(screened, F.col("status") == "abnormal")


def screen_to(readings: DataFrame, out: str) -> DataFrame:
    """Screen readings into a table under ``out`` with its counters."""
    return write_counted(screen(readings.where(F.col("temperature").isNotNull())), F.col("status") == "abnormal", out)


def screen_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with a temperature, screened at 36.2 with its excess over 36; the counters are stored with the result."""
    return screen_to(sensor_readings(spark, folder, "name", "temperature"), run_folder(spark, "screen_readings"))


def route(readings: DataFrame, threshold: float = MAIN_ABOVE) -> DataFrame:
    """Route 'main' above ``threshold`` (a number), 'normals' otherwise."""
    main = above("temperature", threshold)
    return readings.select(
        F.when(main, "main").otherwise("normals").alias("route"), "seq", "id", "name", "ts_ms", "temperature"
    )


def reading_text(suffix: str = ""):
    return record_text(
        "SensorReading",
        F.col("id").cast("string"),
        F.col("name"),
        F.col("ts_ms").cast("string"),
        double_text("temperature"),
        suffix=suffix,
    )


def write_routes(routed: DataFrame, out: str) -> DataFrame:
    """Write the routes as one table, and main, side and union outputs as labelled text lines from it."""
    written = write_split(routed, "route", f"{out}/readings")
    for route in ("main", "normals"):
        written.where(F.col("route") == route).select(labelled(route, reading_text())).write.text(f"{out}/{route}")
    written.select(labelled("union", reading_text())).write.text(f"{out}/union")
    return written


def route_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings routed 'main' above 36 degrees, else 'normals'; both routes written with their union."""
    routed = route(sensor_readings(spark, folder, "id", "name", "ts_ms", "temperature"))
    return write_routes(routed, run_folder(spark, "route_readings"))


def render(readings: DataFrame, suffix: str = "") -> DataFrame:
    return readings.select("seq", reading_text(suffix).alias("text"))


def render_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading as ``SensorReading(id,name,ts_ms,temperature)``."""
    return render(sensor_readings(spark, folder, "id", "name", "ts_ms", "temperature"))


def write_by_day(readings: DataFrame, table: str, max_records_per_file: int = 5_000_000) -> None:
    """Write readings partitioned by event day, replacing only the days present.

    Rows are dealt by day into tasks of even size: small days go to one task and
    give one file, large ones are split over several.
    """
    (
        readings.withColumn("day", utc_day())
        .hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )


def read_by_day(spark: SparkSession, table: str) -> DataFrame:
    schema = StructType([*READING_SCHEMA.fields, StructField("day", DateType())])
    return spark.read.schema(schema).parquet(table)


def dedupe_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per reading, written as a day-partitioned table and read back."""
    table = run_folder(spark, "dedupe_sensor_readings")
    write_by_day(sensor_readings(spark, folder), table)
    return read_by_day(spark, table)


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """The valid reading with the greatest (ts_ms, seq) per name."""
    valid = readings.where(F.col("name").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    top = valid.groupBy("name").agg(
        F.max_by(F.struct("seq", "id", "ts_ms", "temperature"), F.struct("ts_ms", "seq")).alias("_r")
    )
    return top.select("name", "_r.seq", "_r.id", "_r.ts_ms", "_r.temperature")


LATEST_SCHEMA = "name string, seq bigint, id int, ts_ms bigint, temperature double"


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of readings into the latest-reading table at ``table``.

    Each upsert writes the next snapshot from the previous one and the batch,
    so rerunning a batch leaves the rows unchanged.  Returns the new snapshot.
    """
    merged = latest_per_sensor(batch)
    now = snapshots.current(spark, table, LATEST_SCHEMA)
    if now is not None:
        merged = latest_per_sensor(now.unionByName(merged))
    return snapshots.commit(spark, table, merged, LATEST_SCHEMA)


def latest_reading_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid reading per sensor, upserted into a table keyed by name."""
    return upsert_latest(spark, run_folder(spark, "latest_reading_per_sensor"), sensor_readings(spark, folder, "id", "name", "ts_ms", "temperature"))


def daily_summary(readings: DataFrame) -> DataFrame:
    valid = F.when(F.col("temperature").isNotNull() & ~F.isnan("temperature"), F.col("temperature"))
    return (
        readings.where(F.col("name").isNotNull())
        .withColumn("day", utc_day())
        .groupBy("name", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(valid).alias("n_valid"),
            F.count_if(above("temperature", ABNORMAL_AT, inclusive=True)).alias("n_abnormal"),
            F.min(valid).alias("min_t"),
            F.max(valid).alias("max_t"),
            F.avg(valid).alias("avg_t"),
        )
    )


def sensor_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: counts, abnormal count and temperature range and mean."""
    return daily_summary(sensor_readings(spark, folder, "name", "ts_ms", "temperature"))


def hot_sensors(readings: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` names with the most abnormal readings (ties by name)."""
    per = (
        readings.where(F.col("name").isNotNull())
        .withColumn("day", utc_day())
        .groupBy("day", "name")
        .agg(
            F.count_if(above("temperature", ABNORMAL_AT, inclusive=True)).alias("n_abnormal"),
            F.count(F.lit(1)).alias("n"),
        )
        .where(F.col("n_abnormal") > 0)
    )
    top = top_k_per_group(per, ["day"], [F.col("n_abnormal").desc(), F.col("name").asc()], k, spread="name")
    return top.select("day", F.col("rank").cast("int"), "name", "n_abnormal", "n")


def hot_sensor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each day, the ten sensors with the most readings at 36.2 degrees or more."""
    return hot_sensors(sensor_readings(spark, folder, "name", "ts_ms", "temperature"))


def distinct_sensors_per_hour(readings: DataFrame) -> DataFrame:
    """Readings and distinct names per event-time hour, counted by (hour, name) first so no hour is one task."""
    r = assign_window(readings.where(F.col("name").isNotNull()), event_time("ts_ms"), 3_600_000)
    per_name = r.groupBy(F.col("window_start").alias("hour_start"), "name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("hour_start").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("sensors"))


def approx_distinct_sensors_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of event time: readings and approximate distinct sensors."""
    return distinct_sensors_per_hour(sensor_readings(spark, folder, "name", "ts_ms"))


def temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 per sensor and day (rank error about n / accuracy)."""
    valid = readings.where(F.col("name").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    q = F.percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy)
    out = valid.withColumn("day", utc_day()).groupBy("name", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("name", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile temperature per sensor and day."""
    return temperature_quantiles(sensor_readings(spark, folder, "name", "ts_ms", "temperature"))


def delay_stats(readings: DataFrame, late_ms: float = 5000.0) -> DataFrame:
    """Per sensor: how far arrival trails event time (counts, maximum, exact median)."""
    d = readings.where(F.col("name").isNotNull()).select(
        "name", ((F.unix_micros("arrived") - F.col("ts_ms") * 1000) / F.lit(1000.0)).alias("delay_ms")
    )
    d = shared(d)
    stats = d.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("delay_ms") > late_ms).alias("n_late"),
        F.count_if(F.col("delay_ms") < 0).alias("n_early"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
    median = kth_smallest(d, ["name"], "delay_ms", F.ceil(F.col("_n") / 2), "median_delay_ms", bin_widths=(60_000.0, 1.0))
    return stats.join(median, "name", "left")


def arrival_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: readings, late (> 5 s) and early counts, maximum and median delay."""
    return delay_stats(sensor_readings(spark, folder, "name", "ts_ms", "arrived"))


def sub_key_counts(readings: DataFrame) -> DataFrame:
    """Per sensor name, the count of readings for each device id."""
    return readings.where(F.col("name").isNotNull()).groupBy("name", "id").agg(F.count(F.lit(1)).alias("n"))


def keyed_sub_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, readings per device id (the final per-key map state)."""
    return sub_key_counts(sensor_readings(spark, folder, "name", "id"))


_R = "(SELECT DISTINCT * FROM sensor_readings)"

SCREEN_READINGS_SQL = f"""
SELECT seq, name, temperature,
  CASE WHEN temperature >= 36.2 AND NOT isnan(temperature) THEN 'abnormal' ELSE 'normal' END AS status,
  CASE WHEN temperature >= 36.2 AND NOT isnan(temperature) THEN temperature - 36 END AS excess,
  'sensor ' || coalesce(name, 'null') ||
  CASE WHEN temperature >= 36.2 AND NOT isnan(temperature) THEN ' abnormal: ' ELSE ' normal: ' END ||
  CASE WHEN isnan(temperature) THEN 'NaN' ELSE temperature::VARCHAR END AS message
FROM {_R} WHERE NOT (temperature IS NULL)
"""

ROUTE_READINGS_SQL = f"""
SELECT CASE WHEN temperature > 36 AND NOT isnan(temperature) THEN 'main' ELSE 'normals' END AS route,
       seq, id, name, ts_ms, temperature
FROM {_R}
"""

RENDER_READINGS_SQL = f"""
SELECT seq, 'SensorReading(' || coalesce(id::VARCHAR, 'null') || ',' || coalesce(name, 'null') || ',' ||
       coalesce(ts_ms::VARCHAR, 'null') || ',' ||
       coalesce(CASE WHEN isnan(temperature) THEN 'NaN' ELSE temperature::VARCHAR END, 'null') || ')' AS text
FROM {_R}
"""

DEDUPE_SENSOR_READINGS_SQL = f"""
SELECT seq, id, name, ts_ms, temperature, arrived AT TIME ZONE 'UTC' AS arrived, CAST(epoch_ms(ts_ms) AS DATE) AS day
FROM {_R}
"""

LATEST_READING_PER_SENSOR_SQL = f"""
SELECT name, seq, id, ts_ms, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts_ms DESC, seq DESC) AS rk
  FROM {_R} WHERE name IS NOT NULL AND NOT (temperature IS NULL) AND NOT isnan(temperature)
) WHERE rk = 1
"""

SENSOR_DAILY_SUMMARY_SQL = f"""
WITH v AS (SELECT name, CAST(epoch_ms(ts_ms) AS DATE) AS day, temperature,
                  CASE WHEN NOT isnan(temperature) THEN temperature END AS t
           FROM {_R} WHERE name IS NOT NULL)
SELECT name, day, count(*)::BIGINT AS n, count(t)::BIGINT AS n_valid,
       count(*) FILTER (WHERE t >= 36.2)::BIGINT AS n_abnormal, min(t) AS min_t, max(t) AS max_t, avg(t) AS avg_t
FROM v GROUP BY name, day
"""

HOT_SENSOR_RANKING_SQL = f"""
WITH p AS (SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, name,
                  count(*) FILTER (WHERE temperature >= 36.2 AND NOT isnan(temperature))::BIGINT AS n_abnormal,
                  count(*)::BIGINT AS n
           FROM {_R} WHERE name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_abnormal DESC, name ASC) AS rank FROM p WHERE n_abnormal > 0)
SELECT day, rank::INTEGER AS rank, name, n_abnormal, n FROM r WHERE rank <= 10
"""

APPROX_DISTINCT_SENSORS_PER_HOUR_SQL = f"""
SELECT epoch_ms((ts_ms // 3600000) * 3600000) AS hour_start, count(*)::BIGINT AS n, count(DISTINCT name)::BIGINT AS sensors
FROM {_R} WHERE name IS NOT NULL GROUP BY ts_ms // 3600000
"""

ARRIVAL_DELAY_STATS_SQL = f"""
WITH d AS (SELECT name, (epoch_us(arrived) - ts_ms * 1000) / 1000.0 AS delay_ms FROM {_R} WHERE name IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY delay_ms) AS pos, count(*) OVER (PARTITION BY name) AS cnt FROM d)
SELECT name, count(*)::BIGINT AS n, count(*) FILTER (WHERE delay_ms > 5000)::BIGINT AS n_late,
       count(*) FILTER (WHERE delay_ms < 0)::BIGINT AS n_early, max(delay_ms) AS max_delay_ms,
       max(CASE WHEN pos = (cnt + 1) // 2 THEN delay_ms END) AS median_delay_ms
FROM r GROUP BY name
"""

KEYED_SUB_KEY_COUNTS_SQL = f"""
SELECT name, id, count(*)::BIGINT AS n FROM {_R} WHERE name IS NOT NULL GROUP BY name, id
"""
