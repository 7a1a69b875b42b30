"""Raw reading lines (``id,name,ts_ms,temperature``) as landed: parsing with
quarantine, screening, routing, per-file validity reports and a typed CSV view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import WHOLE, full_match, is_double_text, to_double, to_whole, trim_control, trim_spaces
from rillet.operators.screening import above, below, counter_totals, with_counters, write_counted, write_split
from rillet.operators.sequence import shared
from rillet.plans.sensor_quality import screen
from rillet.session import run_folder
from rillet.sources.tables import reading_lines, sensor_readings

OK, REJECTED = "ok", "rejected"


def reading_fields(lines: DataFrame) -> DataFrame:
    """Add ``_parts`` (comma-split line), ``_nf`` and the trimmed fields ``_f0`` to ``_f3``."""
    d = lines.withColumn("_parts", F.split("line", ",", -1)).withColumn("_nf", F.size("_parts"))
    for i in range(4):
        d = d.withColumn(f"_f{i}", trim_control(F.get(F.col("_parts"), i)))
    return d


def readable(d: DataFrame) -> Column:
    """At least four fields and a temperature field that reads as a double."""
    return (F.col("_nf") >= 4) & F.coalesce(is_double_text("_f3"), F.lit(False))


def _drop_fields(d: DataFrame) -> DataFrame:
    return d.drop("_parts", "_nf", "_f0", "_f1", "_f2", "_f3")


def parse_lines(lines: DataFrame, *also: str) -> DataFrame:
    """Status 'ok' or 'rejected' per line; typed fields for 'ok' lines (id and time leniently).

    ``also`` names further columns of ``lines`` to keep.
    """
    d = reading_fields(lines)
    ok = readable(d)
    return d.select(
        "path",
        "line_no",
        F.when(ok, OK).otherwise(REJECTED).alias("status"),
        F.when(ok, to_whole("_f0", "int")).alias("id"),
        F.when(ok, F.col("_f1")).alias("name"),
        F.when(ok, to_whole("_f2", "bigint")).alias("ts_ms"),
        F.when(ok, to_double("_f3")).alias("temperature"),
        *also,
    )


def parse_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed reading line, parsed or rejected."""
    return parse_lines(reading_lines(spark, folder))


def screen_lines(lines: DataFrame, threshold: float = 36.4) -> tuple[DataFrame, DataFrame]:
    """Readable lines with status 'too_high' above ``threshold`` (NaN is normal),
    and the unreadable lines for quarantine."""
    d = reading_fields(lines)
    ok = readable(d)
    t = to_double("_f3")
    hot = above(t, threshold)
    screened = d.where(ok).select(
        "path",
        "line_no",
        F.col("_f1").alias("name"),
        t.alias("temperature"),
        F.when(hot, "too_high").otherwise("normal").alias("status"),
        F.concat(
            F.lit("sensor "), F.coalesce(F.col("_f1"), F.lit("null")),
            F.when(hot, F.lit(" too high: ")).otherwise(F.lit(" normal: ")), t.cast("string"),
        ).alias("message"),
    )
    return screened, _drop_fields(d.where(~ok))


def screen_lines_to(lines: DataFrame, out: str, threshold: float = 36.4) -> DataFrame:
    """Screen lines into a table under ``out`` with its counters, and unreadable lines into ``out``/quarantine."""
    lines = shared(lines)
    screened, bad = screen_lines(lines, threshold)
    bad.write.parquet(f"{out}/quarantine")
    return write_counted(screened, F.col("status") == "too_high", out)


def screen_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Readable reading lines flagged above 36.4 degrees; unreadable ones are quarantined and counters stored."""
    return screen_lines_to(reading_lines(spark, folder), run_folder(spark, "screen_reading_lines"))


def screen_reading_lines_counted(spark: SparkSession, folder: str):
    """Screened lines with an observation of normal, abnormal and total counts."""
    screened, _ = screen_lines(reading_lines(spark, folder))
    return with_counters(screened, F.col("status") == "too_high")


def screening_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Normal, abnormal and total counts of both temperature screenings, one row each."""
    lines, _ = screen_lines(reading_lines(spark, folder))
    readings = screen(sensor_readings(spark, folder, "temperature").where(F.col("temperature").isNotNull()).withColumn("name", F.lit("")))
    totals = counter_totals(lines, F.col("status") == "too_high").withColumn("screening", F.lit("lines"))
    totals = totals.unionByName(counter_totals(readings, F.col("status") == "abnormal").withColumn("screening", F.lit("readings")))
    return totals.select("screening", "normal", "abnormal", "total")


def route_lines(lines: DataFrame, threshold: float = 37.0) -> DataFrame:
    """Route 'main' when the temperature field is below ``threshold``, 'hot' when not
    (NaN included), 'rejected' when there is no readable temperature."""
    d = reading_fields(lines)
    ok = readable(d)
    route = F.when(~ok, "rejected").when(below(to_double("_f3"), threshold), "main").otherwise("hot")
    return d.select("path", "line_no", "line", route.alias("route"))


def write_line_routes(routed: DataFrame, out: str) -> DataFrame:
    """Write the routes as one table, whose part ``route=rejected`` is the quarantine, and main and hot lines as text from it."""
    written = write_split(routed, "route", f"{out}/lines")
    for route in ("main", "hot"):
        written.where(F.col("route") == route).select("line").write.text(f"{out}/{route}")
    return written


def route_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Reading lines routed to main (below 37), hot, or quarantine."""
    routed = route_lines(reading_lines(spark, folder))
    return write_line_routes(routed, run_folder(spark, "route_reading_lines"))


def line_reasons(lines: DataFrame) -> DataFrame:
    """One reason per line: blank, few_fields, bad_temperature or ok."""
    d = reading_fields(lines)
    reason = (
        F.when(F.length(trim_control("line")) == 0, "blank")
        .when(F.col("_nf") < 4, "few_fields")
        .when(~F.coalesce(is_double_text("_f3"), F.lit(False)), "bad_temperature")
        .otherwise("ok")
    )
    return d.select("path", "line_no", reason.alias("reason"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    r = line_reasons(lines)
    return r.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("reason") == k).alias(f"n_{k}") for k in ("blank", "few_fields", "bad_temperature", "ok")],
    )


def invalid_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed reading file: blank, short, unreadable-temperature and good lines."""
    return invalid_lines(reading_lines(spark, folder))


CSV_VIEW = "reading_lines_csv"
CSV_COLUMNS = "id int, name string, ts_ms bigint, temperature double"


def csv_records(lines: DataFrame) -> DataFrame:
    """Lines read as four comma-separated fields trimmed of spaces, with declared
    types: id int, name string, ts_ms bigint, temperature double (a decimal or NaN)."""
    parts = F.split("line", ",", -1)
    f = [trim_spaces(F.get(parts, i)) for i in range(4)]
    good = (
        (F.size(parts) == 4)
        & F.coalesce(full_match(f[0], WHOLE) & f[0].try_cast("int").isNotNull(), F.lit(False))
        & F.coalesce(full_match(f[2], WHOLE) & f[2].try_cast("bigint").isNotNull(), F.lit(False))
        & F.coalesce(full_match(f[3], r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"), F.lit(False))
    )
    rec = lines.select(
        "path", "line_no", good.alias("_good"),
        f[0].try_cast("int").alias("id"), f[1].alias("name"), f[2].try_cast("bigint").alias("ts_ms"),
        f[3].try_cast("double").alias("temperature"),
    )
    return rec


def csv_view(spark: SparkSession, lines: DataFrame, out: str, view: str = CSV_VIEW) -> DataFrame:
    """Store the lines as typed records under ``out``, register the well-formed ones as ``view`` and select them.

    The counters beside the table tell how many lines became records (normal) and were dropped (abnormal).
    """
    records = write_counted(csv_records(lines), ~F.col("_good"), out)
    records.where("_good").drop("_good").createOrReplaceTempView(view)
    return spark.sql(f"SELECT path, line_no, id, name, ts_ms, temperature FROM {view}")


def csv_folder_view(spark: SparkSession, folder: str, view: str = CSV_VIEW) -> DataFrame:
    """Register CSV files under ``folder`` as a typed view, dropping malformed lines."""
    df = (
        spark.read.schema(CSV_COLUMNS)
        .option("mode", "DROPMALFORMED")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("quote", "\u0000")
        .csv(folder)
    )
    df.createOrReplaceTempView(view)
    return spark.table(view)


def csv_readings_view(spark: SparkSession, folder: str) -> DataFrame:
    """Landed reading lines exposed as a typed CSV view and selected in full."""
    return csv_view(spark, reading_lines(spark, folder), run_folder(spark, "csv_readings_view"))


def ingest_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed reading lines into a typed table, quarantining bad lines."""
    from rillet.streaming.ingest import run_ingest

    return run_ingest(spark, folder, run_folder(spark, "ingest_reading_lines"))


_L = "(SELECT DISTINCT * FROM reading_lines)"
_FIELDS = f"""
SELECT *, string_split(line, ',') AS parts, len(string_split(line, ',')) AS nf,
       regexp_replace(string_split(line, ',')[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f0,
       regexp_replace(string_split(line, ',')[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f1,
       regexp_replace(string_split(line, ',')[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f2,
       regexp_replace(string_split(line, ',')[4], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f3
FROM {_L}
"""
_NUM = "regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')"
_OK = f"(nf >= 4 AND coalesce({_NUM}, false))"

PARSE_READING_LINES_SQL = f"""
SELECT path, line_no, CASE WHEN {_OK} THEN 'ok' ELSE 'rejected' END AS status,
  CASE WHEN {_OK} AND regexp_full_match(f0, '[+-]?[0-9]+') THEN TRY_CAST(f0 AS INTEGER) END AS id,
  CASE WHEN {_OK} THEN f1 END AS name,
  CASE WHEN {_OK} AND regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS ts_ms,
  CASE WHEN {_OK} THEN CAST(f3 AS DOUBLE) END AS temperature
FROM ({_FIELDS})
"""

SCREEN_READING_LINES_SQL = f"""
WITH r AS (SELECT path, line_no, f1 AS name, CAST(f3 AS DOUBLE) AS t FROM ({_FIELDS}) WHERE {_OK})
SELECT path, line_no, name, t AS temperature,
       CASE WHEN t > 36.4 AND NOT isnan(t) THEN 'too_high' ELSE 'normal' END AS status,
       'sensor ' || coalesce(name, 'null') || CASE WHEN t > 36.4 AND NOT isnan(t) THEN ' too high: ' ELSE ' normal: ' END ||
       CASE WHEN isnan(t) THEN 'NaN' WHEN isinf(t) AND t > 0 THEN 'Infinity' WHEN isinf(t) THEN '-Infinity' ELSE t::VARCHAR END AS message
FROM r
"""

ROUTE_READING_LINES_SQL = f"""
SELECT path, line_no, line,
       CASE WHEN NOT {_OK} THEN 'rejected'
            WHEN CAST(f3 AS DOUBLE) < 37 AND NOT isnan(CAST(f3 AS DOUBLE)) THEN 'main' ELSE 'hot' END AS route
FROM ({_FIELDS})
"""

INVALID_LINE_REPORT_SQL = f"""
WITH r AS (SELECT path, CASE WHEN length(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 0 THEN 'blank'
                             WHEN nf < 4 THEN 'few_fields' WHEN NOT coalesce({_NUM}, false) THEN 'bad_temperature'
                             ELSE 'ok' END AS reason FROM ({_FIELDS}))
SELECT path, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE reason = 'blank')::BIGINT AS n_blank,
       count(*) FILTER (WHERE reason = 'few_fields')::BIGINT AS n_few_fields,
       count(*) FILTER (WHERE reason = 'bad_temperature')::BIGINT AS n_bad_temperature,
       count(*) FILTER (WHERE reason = 'ok')::BIGINT AS n_ok
FROM r GROUP BY path
"""

CSV_READINGS_VIEW_SQL = f"""
WITH s AS (SELECT path, line_no, string_split(line, ',') AS p FROM {_L}),
f AS (SELECT path, line_no, len(p) AS nf, trim(p[1], ' ') AS f0, trim(p[2], ' ') AS f1, trim(p[3], ' ') AS f2, trim(p[4], ' ') AS f3 FROM s)
SELECT path, line_no, CAST(f0 AS INTEGER) AS id, f1 AS name, CAST(f2 AS BIGINT) AS ts_ms, CAST(f3 AS DOUBLE) AS temperature
FROM f WHERE nf = 4 AND regexp_full_match(f0, '[+-]?[0-9]+') AND TRY_CAST(f0 AS INTEGER) IS NOT NULL
  AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
  AND regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN')
"""

INGEST_READING_LINES_SQL = f"""
SELECT path, line_no, id, name, ts_ms, temperature FROM ({PARSE_READING_LINES_SQL}) WHERE status = 'ok'
"""
