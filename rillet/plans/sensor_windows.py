"""Windowed views of sensor readings: hottest reading per sliding window,
tumbling statistics, eviction, and lateness against a per-arrival watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.lateness import lateness_class, max_before, with_watermark_ms
from rillet.operators.screening import write_split
from rillet.operators.sequence import bucket_of
from rillet.operators.windows import assign_window, event_time, top_k_per_group, tumbling_start_ms
from rillet.session import run_folder
from rillet.sources.tables import order_width, read_table, sensor_readings, tasks_for

READING = ["seq", "id", "ts_ms", "temperature"]


def _seq_width(spark: SparkSession, folder: str) -> int:
    return order_width(spark, folder, "sensor_readings", "seq")


def valid_readings(df: DataFrame) -> DataFrame:
    """Readings with a name and a temperature that is a number."""
    return df.where(F.col("name").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature"))


def hottest_per_window(
    readings: DataFrame,
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
    delay_ms: int = 5_000,
    last_wins_ties: bool = False,
    zero_seed: bool = False,
    width: int | None = None,
) -> DataFrame:
    """Hottest reading per sensor name and sliding event-time window.

    A reading enters a window only while the window is open: its watermark
    (greatest earlier event time minus ``delay_ms``) must be absent or below
    ``window_end - 1 ms``.  Ties go to the first arrival, or the last with
    ``last_wins_ties``.  With ``zero_seed`` the fold starts from a zero record
    that only a temperature above 0 replaces.
    """
    r = with_watermark_ms(readings, "ts_ms", ["seq"], delay_ms, width=width)
    r = assign_window(r, event_time("ts_ms"), size_ms, slide_ms)
    r = r.where(F.col("wm_ms").isNull() | (F.col("wm_ms") < F.unix_millis("window_end") - 1))
    tie = F.col("seq") if last_wins_ties else -F.col("seq")
    top = r.groupBy("name", "window_start", "window_end").agg(
        F.max_by(F.struct(*READING), F.struct("temperature", tie)).alias("_top")
    )
    out = top.select("name", "window_start", "window_end", *[F.col(f"_top.{c}").alias(c) for c in READING])
    if zero_seed:
        hot = F.col("temperature") > 0
        out = out.select(
            "name",
            "window_start",
            "window_end",
            F.when(hot, F.col("seq")).alias("seq"),
            F.when(hot, F.col("id")).otherwise(F.lit(0)).alias("id"),
            F.when(hot, F.col("ts_ms")).otherwise(F.lit(0).cast("long")).alias("ts_ms"),
            F.when(hot, F.col("temperature")).otherwise(F.lit(0.0)).alias("temperature"),
        )
    return out


def hottest_reading_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hottest reading per sensor, 10 s windows sliding by 5 s, 5 s watermark delay; first arrival wins ties."""
    return hottest_per_window(valid_readings(sensor_readings(spark, folder, "id", "name", "ts_ms", "temperature")), width=_seq_width(spark, folder))


def sliding_reduce_last_tie(spark: SparkSession, folder: str) -> DataFrame:
    """As the hottest reading per window with a 1 s delay, the latest arrival winning ties."""
    return hottest_per_window(
        valid_readings(sensor_readings(spark, folder, "id", "name", "ts_ms", "temperature")), delay_ms=1_000, last_wins_ties=True, width=_seq_width(spark, folder)
    )


def sliding_aggregate_zero_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Hottest reading per window folded from a zero record (1 s delay)."""
    return hottest_per_window(
        valid_readings(sensor_readings(spark, folder, "id", "name", "ts_ms", "temperature")), delay_ms=1_000, zero_seed=True, width=_seq_width(spark, folder)
    )


def window_report(hottest: DataFrame) -> DataFrame:
    """A report line naming the sensor and its hottest temperature per window."""
    message = F.concat(F.lit("sensor "), F.col("name"), F.lit(" hottest "), F.col("temperature").cast("string"))
    return hottest.select("name", "window_start", "window_end", "temperature", message.alias("message"))


def sliding_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and sliding window, a message with the hottest temperature (zero seeded)."""
    return window_report(sliding_aggregate_zero_seed(spark, folder))


def temperature_stats(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Count, valid count, min, max and mean temperature per sensor and tumbling window."""
    return window_stats(assign_window(readings.where(F.col("name").isNotNull()), event_time("ts_ms"), size_ms))


def window_stats(readings: DataFrame) -> DataFrame:
    """Count, valid count, min, max and mean temperature of readings that have their window."""
    valid = F.when(F.col("temperature").isNotNull() & ~F.isnan("temperature"), F.col("temperature"))
    return readings.groupBy("name", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(valid).alias("n_valid"),
        F.min(valid).alias("min_t"),
        F.max(valid).alias("max_t"),
        F.avg(valid).alias("avg_t"),
    )


def tumbling_temperature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s tumbling window: n, n_valid, min, max and mean temperature."""
    table = read_table(spark, folder, "sensor_readings")
    windows = assign_window(table.where(F.col("name").isNotNull()), event_time("ts_ms"), 10_000)
    # Copies of a reading share its window, so one shuffle serves to remove them and to group.
    met = windows.select("seq", "name", "temperature", "window_start", "window_end").repartition(tasks_for(table), "name", "window_start")
    return window_stats(met.distinct())


def evict_last_n(readings: DataFrame, size_ms: int = 10_000, n: int = 2) -> DataFrame:
    """Per sensor and tumbling window, keep only the ``n`` latest arrivals."""
    r = assign_window(readings.where(F.col("name").isNotNull()), event_time("ts_ms"), size_ms)
    kept = top_k_per_group(r, ["name", "window_start"], [F.col("seq").desc()], n)
    return kept.select("name", "window_start", "seq", "temperature", "rank")


def window_evict_last_n(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s window, the last 2 arrivals."""
    return evict_last_n(sensor_readings(spark, folder, "name", "ts_ms", "temperature"))


def classify_lateness(
    readings: DataFrame, size_ms: int = 5_000, delay_ms: int = 0, lateness_ms: int = 2_000, width: int | None = None
) -> DataFrame:
    """Class of every reading for tumbling event-time windows: on_time, accepted or late."""
    r = with_watermark_ms(readings, "ts_ms", ["seq"], delay_ms, width=width)
    r = assign_window(r, event_time("ts_ms"), size_ms)
    return r.withColumn("class", lateness_class("wm_ms", F.unix_millis("window_end"), lateness_ms))


def write_classes(classified: DataFrame, out: str) -> DataFrame:
    """Store classified readings under ``out``; its part ``class=late`` is the side output of those that came too late."""
    return write_split(classified, "class", out)


def classify_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's class for 5 s windows with no delay and 2 s allowed lateness."""
    classified = classify_lateness(sensor_readings(spark, folder), width=_seq_width(spark, folder))
    return write_classes(classified, run_folder(spark, "classify_late_readings")).select("seq", "name", "window_start", "class")


def late_side_output(classified: DataFrame) -> DataFrame:
    """The readings too late for their window."""
    return classified.where(F.col("class") == "late")


def late_reading_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that came too late for their 5 s window, with the window they missed."""
    late = late_side_output(classify_lateness(sensor_readings(spark, folder), width=_seq_width(spark, folder)))
    return late.select("seq", "id", "name", "ts_ms", "temperature", "arrived", "window_start", "window_end")


def count_updates(classified: DataFrame) -> DataFrame:
    """Every result of a window's count: the on-time one, then one more for each accepted late reading."""
    r = classified.where(F.col("name").isNotNull() & (F.col("class") != "late"))
    window = ["name", "window_start", "window_end"]
    on_time = r.where(F.col("class") == "on_time").groupBy(*window).agg(F.count(F.lit(1)).alias("n"))
    # Accepted readings of one sensor and window all fall into its few seconds.
    place = F.row_number().over(Window.partitionBy(*window).orderBy("seq"))
    accepted = r.where(F.col("class") == "accepted").select(*window, "seq", place.alias("_place"))
    met = on_time.join(accepted, window, "full")
    first = F.struct("n", F.lit(None).cast("long").alias("late_seq"))
    renewed = F.struct((F.coalesce("n", F.lit(0)) + F.col("_place")).alias("n"), F.col("seq").alias("late_seq"))
    # A window's on-time result stands on the row of its first accepted reading, if it has any.
    results = (
        F.when(F.col("_place").isNull(), F.array(first))
        .when(F.col("n").isNotNull() & (F.col("_place") == 1), F.array(first, renewed))
        .otherwise(F.array(renewed))
    )
    return met.select(*window, F.inline(results))


def window_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """First and renewed reading counts per sensor and 5 s window, up to 2 s late."""
    return count_updates(classify_lateness(sensor_readings(spark, folder, "name", "ts_ms"), width=_seq_width(spark, folder)))


def counts_with_lateness(readings: DataFrame, size_ms: int = 5_000, lateness_ms: int = 2_000, width: int | None = None) -> DataFrame:
    """Readings per sensor and window, counting late-but-accepted rows and reporting left-out ones."""
    return window_counts(classify_lateness(readings.where(F.col("name").isNotNull()), size_ms, 0, lateness_ms, width=width))


def window_counts(classified: DataFrame) -> DataFrame:
    """Final counts of accepted and left-out readings per sensor and window."""
    counted = F.col("class") != "late"
    return (
        classified.where(F.col("name").isNotNull())
        .groupBy("name", "window_start", "window_end")
        .agg(F.count(F.when(counted, 1)).alias("n"), F.count(F.when(~counted, 1)).alias("late_n"))
        .where(F.col("n") > 0)
    )


def window_counts_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 5 s window: accepted count and left-out late count.

    Every result that a window had on the way is stored too, and late readings go to a side output.
    """
    work = run_folder(spark, "window_counts_with_lateness")
    readings = sensor_readings(spark, folder).where(F.col("name").isNotNull())
    classified = write_classes(classify_lateness(readings, width=_seq_width(spark, folder)), f"{work}/readings")
    count_updates(classified).write.parquet(f"{work}/updates")
    return window_counts(classified)


DELAYS_S = (0, 1, 5, 60, 3600)


def delay_losses(readings: DataFrame, delays_s: Sequence[int] = DELAYS_S, size_ms: int = 5_000, width: int | None = None) -> DataFrame:
    """What tumbling windows lose under each candidate watermark delay, in one pass for all delays.

    A reading's excess is how far the latest earlier event time lies past the end
    of its window; a delay of up to that much loses it.  Windows count their own
    losses under each delay and keep the greatest excess, which tells the delays
    that leave them short.
    """
    ms = [1_000 * d for d in sorted(set(delays_s))]
    r = max_before(readings.select("seq", "name", "ts_ms"), "ts_ms", ["seq"], "_seen", bucket=bucket_of("seq", width) if width else None)
    start = tumbling_start_ms("ts_ms", size_ms)
    r = r.select("name", start.alias("_w"), (F.col("_seen") - (start + size_ms - 1)).alias("_excess"))
    windows = r.groupBy("name", "_w").agg(
        F.count("*").alias("n"), F.max("_excess").alias("_most"), *[F.count_if(F.col("_excess") >= d).alias(f"_lost_{d}") for d in ms]
    )
    rows = [
        F.struct(
            F.lit(d // 1_000).cast("long").alias("delay_s"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            F.coalesce(F.sum(f"_lost_{d}"), F.lit(0)).alias("n_lost"),
            F.count_if(F.col("_most") >= d).alias("n_windows_short"),
        )
        for d in ms
    ]
    return windows.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def watermark_delay_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and 5 s windows that delays from none to an hour would lose, to choose the delay."""
    return delay_losses(sensor_readings(spark, folder, "name", "ts_ms"), width=_seq_width(spark, folder))


_VALID = (
    "SELECT DISTINCT seq, id, name, ts_ms, temperature FROM sensor_readings "
    "WHERE name IS NOT NULL AND NOT (temperature IS NULL) AND NOT isnan(temperature)"
)


def _hottest_sql(delay_ms: int, order: str, zero_seed: bool) -> str:
    pick = "seq, id, ts_ms, temperature"
    if zero_seed:
        pick = (
            "CASE WHEN temperature > 0 THEN seq END AS seq, CASE WHEN temperature > 0 THEN id ELSE 0 END AS id, "
            "CASE WHEN temperature > 0 THEN ts_ms ELSE 0 END AS ts_ms, "
            "CASE WHEN temperature > 0 THEN temperature ELSE 0.0 END AS temperature"
        )
    return f"""
WITH r AS ({_VALID}),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_ms} AS wm FROM r),
x AS (SELECT *, unnest([(ts_ms // 5000) * 5000 - 5000, (ts_ms // 5000) * 5000]) AS ws FROM m),
e AS (SELECT *, row_number() OVER (PARTITION BY name, ws ORDER BY temperature DESC, seq {order}) AS rk
      FROM x WHERE wm IS NULL OR wm < ws + 10000 - 1)
SELECT name, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, {pick}
FROM e WHERE rk = 1
"""


HOTTEST_READING_WINDOWS_SQL = _hottest_sql(5000, "ASC", False)
SLIDING_REDUCE_LAST_TIE_SQL = _hottest_sql(1000, "DESC", False)
SLIDING_AGGREGATE_ZERO_SEED_SQL = _hottest_sql(1000, "ASC", True)
SLIDING_WINDOW_REPORT_SQL = f"""
SELECT name, window_start, window_end, temperature, 'sensor ' || name || ' hottest ' || temperature::VARCHAR AS message
FROM ({SLIDING_AGGREGATE_ZERO_SEED_SQL})
"""

TUMBLING_TEMPERATURE_STATS_SQL = """
WITH r AS (SELECT DISTINCT seq, name, ts_ms, temperature FROM sensor_readings WHERE name IS NOT NULL),
v AS (SELECT *, (ts_ms // 10000) * 10000 AS ws, CASE WHEN NOT isnan(temperature) THEN temperature END AS t FROM r)
SELECT name, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*)::BIGINT AS n, count(t)::BIGINT AS n_valid, min(t) AS min_t, max(t) AS max_t, avg(t) AS avg_t
FROM v GROUP BY name, ws
"""

WINDOW_EVICT_LAST_N_SQL = """
WITH r AS (SELECT DISTINCT seq, name, ts_ms, temperature FROM sensor_readings WHERE name IS NOT NULL),
k AS (SELECT name, epoch_ms((ts_ms // 10000) * 10000) AS window_start, seq, temperature,
             row_number() OVER (PARTITION BY name, ts_ms // 10000 ORDER BY seq DESC) AS rank FROM r)
SELECT name, window_start, seq, temperature, rank::INTEGER AS rank FROM k WHERE rank <= 2
"""

_CLASSIFIED = """
WITH r AS (SELECT DISTINCT seq, name, ts_ms FROM sensor_readings {where}),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
             (ts_ms // 5000) * 5000 AS ws FROM r),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 5000 - 1 THEN 'on_time'
                     WHEN wm < ws + 5000 - 1 + 2000 THEN 'accepted' ELSE 'late' END AS class FROM m)
"""

CLASSIFY_LATE_READINGS_SQL = _CLASSIFIED.format(where="") + """
SELECT seq, name, epoch_ms(ws) AS window_start, class FROM c
"""

WINDOW_COUNTS_WITH_LATENESS_SQL = _CLASSIFIED.format(where="WHERE name IS NOT NULL") + """
SELECT name, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       count(*) FILTER (WHERE class <> 'late')::BIGINT AS n, count(*) FILTER (WHERE class = 'late')::BIGINT AS late_n
FROM c GROUP BY name, ws HAVING count(*) FILTER (WHERE class <> 'late') > 0
"""

_CLASSES = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
m AS (SELECT *, (ts_ms // 5000) * 5000 AS ws, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM r),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 4999 THEN 'on_time' WHEN wm < ws + 6999 THEN 'accepted' ELSE 'late' END AS class FROM m)
"""
LATE_READING_SIDE_OUTPUT_SQL = (
    _CLASSES + "SELECT seq, id, name, ts_ms, temperature, arrived, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end "
    "FROM c WHERE class = 'late'"
)
WINDOW_COUNT_UPDATES_SQL = (
    _CLASSES + ", n AS (SELECT *, row_number() OVER (PARTITION BY name, ws ORDER BY seq) AS k FROM c WHERE name IS NOT NULL AND class <> 'late') "
    "SELECT name, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, max(k) AS n, NULL::BIGINT AS late_seq "
    "FROM n WHERE class = 'on_time' GROUP BY name, ws UNION ALL "
    "SELECT name, epoch_ms(ws), epoch_ms(ws + 5000), k, seq FROM n WHERE class = 'accepted'"
)

WATERMARK_DELAY_TRADEOFF_SQL = """
WITH r AS (SELECT DISTINCT seq, name, ts_ms FROM sensor_readings),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen,
             ts_ms // 5000 * 5000 AS w FROM r),
d AS (SELECT unnest([0, 1, 5, 60, 3600])::BIGINT AS delay_s),
l AS (SELECT delay_s, name, w, coalesce(seen - 1000 * delay_s >= w + 5000 - 1, false) AS lost FROM m, d)
SELECT delay_s, count(*)::BIGINT AS n, count(*) FILTER (lost) AS n_lost,
       count(DISTINCT (coalesce('n' || name, ''), w)) FILTER (lost) AS n_windows_short
FROM l GROUP BY delay_s
"""
