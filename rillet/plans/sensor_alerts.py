"""Alerts over each sensor's sequence of readings: temperature jumps (with and
without expiring state), rolling z-scores, silences, and event-time sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.keyed import with_previous, with_rolling_stats, with_running
from rillet.operators.sequence import BUCKET, bucket_of, bucket_width, by_key_size, shared
from rillet.sources.tables import order_width, read_table, sensor_readings, tasks_for


def _jumped(t: Column, prev: Column, threshold: float) -> Column:
    """|t - prev| > threshold with a previous value of 0 counting as none; NaN never alerts."""
    return (
        prev.isNotNull() & ~F.isnan(prev) & (prev != 0) & ~F.isnan(t) & (F.abs(t - prev) > F.lit(threshold))
    )


def jump_alerts(readings: DataFrame, threshold: float = 1.0, ttl_ms: int | None = None, width: int | None = None) -> DataFrame:
    """Readings whose temperature differs by more than ``threshold`` from the
    sensor's previous reading in arrival order.  With ``ttl_ms`` the previous
    value is usable only while the arrival gap is below the TTL."""
    r = readings.where(F.col("name").isNotNull() & F.col("temperature").isNotNull())
    r = with_previous(r, ["name"], ["seq"], F.struct("temperature", "arrived"), "_prev", width=width)
    ok = _jumped(F.col("temperature"), F.col("_prev.temperature"), threshold)
    if ttl_ms is not None:
        ok = ok & ((F.unix_micros("arrived") - F.unix_micros("_prev.arrived")) < F.lit(ttl_ms * 1000))
    return r.where(ok).select(
        "seq", "name", "id", "ts_ms", "temperature", F.col("_prev.temperature").alias("prev_temperature")
    )


def temperature_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts when a sensor's temperature moves more than 1 degree from its previous reading."""
    return jump_alerts(sensor_readings(spark, folder), width=order_width(spark, folder, "sensor_readings", "seq"))


def temperature_jump_alerts_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts whose remembered previous value expires 1 second after it was written."""
    return jump_alerts(sensor_readings(spark, folder), ttl_ms=1_000, width=order_width(spark, folder, "sensor_readings", "seq"))


def zscore_alerts(readings: DataFrame, history: int = 100, min_history: int = 30, limit: float = 3.0, width: float | None = None) -> DataFrame:
    """Readings more than ``limit`` population standard deviations from the mean
    of the sensor's previous ``history`` valid readings (by event time)."""
    r = readings.where(F.col("name").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    s = with_rolling_stats(r, ["name"], ["ts_ms", "seq"], "temperature", history, width=width)
    z = (F.col("temperature") - F.col("_mean")) / F.col("_std")
    return s.where((F.col("_earlier") >= min_history) & (F.col("_std") > 0) & (F.abs(z) > limit) & ~F.isnan(z)).select(
        "seq", "name", "ts_ms", "temperature", F.col("_mean").alias("mean_prev"), F.col("_std").alias("std_prev"), z.alias("z")
    )


def rolling_zscore_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than 3 standard deviations from the sensor's previous 100 valid readings."""
    readings = sensor_readings(spark, folder, "name", "ts_ms", "temperature")
    width = order_width(spark, folder, "sensor_readings", "ts_ms")
    tasks = tasks_for(read_table(spark, folder, "sensor_readings"))
    return by_key_size(readings, ["name"], width, tasks, lambda rows, width: zscore_alerts(rows, width=width))


def gap_alerts(readings: DataFrame, threshold_ms: int = 60_000, width: int | None = None) -> DataFrame:
    """Silences: consecutive readings of a sensor further apart in event time than the threshold."""
    r = readings.where(F.col("name").isNotNull())
    r = with_previous(r, ["name"], ["ts_ms", "seq"], F.col("ts_ms"), "_prev_ts", width=width)
    gap = F.col("ts_ms") - F.col("_prev_ts")
    return r.where(gap > threshold_ms).select(
        "name",
        F.timestamp_millis("_prev_ts").alias("gap_start"),
        F.timestamp_millis("ts_ms").alias("gap_end"),
        gap.alias("gap_ms"),
        F.col("seq").alias("after_seq"),
    )


def sensor_gap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than 60 seconds between consecutive readings of a sensor."""
    return gap_alerts(sensor_readings(spark, folder, "name", "ts_ms"), width=order_width(spark, folder, "sensor_readings", "ts_ms"))


def sessions(readings: DataFrame, gap_ms: int = 10_000, width: float | None = None) -> DataFrame:
    """Per sensor, event-time sessions closing after more than ``gap_ms`` without readings."""
    r = readings.where(F.col("name").isNotNull())
    r = with_previous(r, ["name"], ["ts_ms", "seq"], F.col("ts_ms"), "_prev_ts", width=width)
    starts = (F.col("_prev_ts").isNull() | (F.col("ts_ms") - F.col("_prev_ts") > gap_ms)).cast("long")
    r = with_running(r, ["name"], ["ts_ms", "seq"], sums={"_session": starts}, width=width)
    valid = F.when(F.col("temperature").isNotNull() & ~F.isnan("temperature"), F.col("temperature"))
    return r.groupBy("name", "_session").agg(
        F.timestamp_millis(F.min("ts_ms")).alias("session_start"),
        F.timestamp_millis(F.max("ts_ms") + F.lit(gap_ms)).alias("session_end"),
        F.count(F.lit(1)).alias("n"),
        F.max(valid).alias("max_t"),
    ).drop("_session")


def sensor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, sessions of readings separated by at most 10 seconds."""
    readings = sensor_readings(spark, folder, "name", "ts_ms", "temperature")
    width = order_width(spark, folder, "sensor_readings", "ts_ms")
    tasks = tasks_for(read_table(spark, folder, "sensor_readings"))
    return by_key_size(readings, ["name"], width, tasks, lambda rows, width: sessions(rows, width=width))


def alarm_episodes(readings: DataFrame, start: float = 36.4, end: float = 36.0, width: int | None = None) -> DataFrame:
    """Alarms of each sensor: from a reading above ``start`` until the next one at or below ``end``.

    Readings between the limits keep the state as it is.  A sensor's readings are
    cut into buckets of event time.  What a bucket does to the state on entry is
    known without it: only its readings before the first one outside the limits
    depend on that state.  So all buckets are worked out at once, for both states,
    and a window over one row for each bucket finds the state that each begins in.
    """
    if start < end:
        raise ValueError("an alarm must start above the temperature that ends it")
    r = shared(readings.where(F.col("name").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature")))
    r = r.select("seq", "name", "ts_ms", "temperature").withColumn(BUCKET, bucket_of("ts_ms", width or bucket_width(r, "ts_ms")))
    keys, place = ["name", BUCKET], F.struct("ts_ms", "seq")
    hot, cold = F.col("temperature") > start, F.col("temperature") <= end
    sets = F.when(hot, True).when(cold, False)
    ordered = Window.partitionBy(*keys).orderBy("ts_ms", "seq")
    # Whether an alarm is on before each reading; null where the bucket itself does not tell.
    r = r.withColumn("_on", F.last(sets, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)))

    begins = {entry: hot & ~F.coalesce("_on", F.lit(entry)) for entry in (False, True)}
    buckets = r.groupBy(*keys).agg(
        F.max_by(sets, F.when(sets.isNotNull(), place)).alias("_leaves"),
        *[F.max_by("seq", F.when(begun, place)).alias(f"_began_{entry}") for entry, begun in begins.items()],
    )
    earlier = Window.partitionBy("name").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_entry", F.coalesce(F.last("_leaves", ignorenulls=True).over(earlier), F.lit(False)))
    began = F.when(F.col("_entry"), F.col("_began_True")).otherwise(F.col("_began_False"))
    buckets = buckets.select(*keys, "_entry", F.last(began, ignorenulls=True).over(earlier).alias("_open"))

    r = r.join(buckets, keys).withColumn("_on", F.coalesce("_on", "_entry"))
    begun = hot & ~F.col("_on")
    r = r.withColumn("start_seq", F.coalesce(F.last(F.when(begun, F.col("seq")), ignorenulls=True).over(ordered), "_open"))
    inside = (F.col("_on") & ~cold) | begun
    return r.where(F.col("_on") | begun).groupBy("start_seq", "name").agg(
        F.timestamp_millis(F.min(F.when(inside, F.col("ts_ms")))).alias("started_at"),
        F.timestamp_millis(F.max(F.when(~inside, F.col("ts_ms")))).alias("ended_at"),
        F.count_if(inside).alias("n"),
        F.max(F.when(inside, F.col("temperature"))).alias("peak_t"),
    )


def sensor_alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's alarms: above 36.4 degrees until back at 36 or below."""
    return alarm_episodes(sensor_readings(spark, folder, "name", "ts_ms", "temperature"), width=order_width(spark, folder, "sensor_readings", "ts_ms"))


_R = "(SELECT DISTINCT * FROM sensor_readings)"

_JUMPS = f"""
WITH r AS (SELECT * FROM {_R} WHERE name IS NOT NULL AND NOT (temperature IS NULL)),
p AS (SELECT *, lag(temperature) OVER w AS prev, lag(arrived) OVER w AS prev_arrived
      FROM r WINDOW w AS (PARTITION BY name ORDER BY seq))
SELECT seq, name, id, ts_ms, temperature, prev AS prev_temperature FROM p
WHERE NOT (prev IS NULL) AND NOT isnan(prev) AND prev <> 0 AND NOT isnan(temperature) AND abs(temperature - prev) > 1
"""

TEMPERATURE_JUMP_ALERTS_SQL = _JUMPS
TEMPERATURE_JUMP_ALERTS_TTL_SQL = _JUMPS + " AND epoch_us(arrived) - epoch_us(prev_arrived) < 1000000"

ROLLING_ZSCORE_ALERTS_SQL = f"""
WITH r AS (SELECT * FROM {_R} WHERE name IS NOT NULL AND NOT (temperature IS NULL) AND NOT isnan(temperature)),
s AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts_ms, seq) - 1 AS earlier,
             avg(temperature) OVER w AS mean_prev, stddev_pop(temperature) OVER w AS std_prev
      FROM r WINDOW w AS (PARTITION BY name ORDER BY ts_ms, seq ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING))
SELECT seq, name, ts_ms, temperature, mean_prev, std_prev, (temperature - mean_prev) / std_prev AS z
FROM s WHERE earlier >= 30 AND std_prev > 0 AND abs((temperature - mean_prev) / std_prev) > 3
"""

SENSOR_GAP_ALERTS_SQL = f"""
WITH p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY name ORDER BY ts_ms, seq) AS prev FROM {_R} WHERE name IS NOT NULL)
SELECT name, epoch_ms(prev) AS gap_start, epoch_ms(ts_ms) AS gap_end, ts_ms - prev AS gap_ms, seq AS after_seq
FROM p WHERE ts_ms - prev > 60000
"""

SENSOR_SESSIONS_SQL = f"""
WITH p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY name ORDER BY ts_ms, seq) AS prev FROM {_R} WHERE name IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 10000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY name ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT name, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 10000) AS session_end, count(*)::BIGINT AS n,
       max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_t
FROM s GROUP BY name, sid
"""

SENSOR_ALARM_EPISODES_SQL = f"""
WITH r AS (SELECT *, CASE WHEN temperature > 36.4 THEN 1 WHEN temperature <= 36 THEN 0 END AS sets
           FROM {_R} WHERE name IS NOT NULL AND NOT (temperature IS NULL) AND NOT isnan(temperature)),
o AS (SELECT *, coalesce(last_value(sets IGNORE NULLS) OVER (PARTITION BY name ORDER BY ts_ms, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS was FROM r),
e AS (SELECT *, sum(CASE WHEN sets = 1 AND was = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY name ORDER BY ts_ms, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS alarm FROM o),
i AS (SELECT *, coalesce(sets, was) = 1 AS inside FROM e WHERE was = 1 OR sets = 1)
SELECT arg_min(seq, (ts_ms, seq)) AS start_seq, name, epoch_ms(min(ts_ms)) AS started_at,
       epoch_ms(max(ts_ms) FILTER (NOT inside)) AS ended_at, count(*) FILTER (inside) AS n, max(temperature) FILTER (inside) AS peak_t
FROM i GROUP BY name, alarm
"""
