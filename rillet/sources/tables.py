"""Parquet tables of a data folder, read by name.

Every job reads its inputs through :func:`read_table`, so column pruning and
filters reach the Parquet scan.  Redelivered rows (copies that share a
delivery key such as ``seq``) are removed with :func:`once`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.session import use_utc

ROWS_IN_TASK = 250_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    use_utc(spark)
    if spark.conf.get("spark.sql.parquet.aggregatePushdown", "false") != "true":
        spark.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def once(df: DataFrame, *keys: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row per delivery key.

    Copies of a delivery are identical in every column, so ``distinct`` over
    the key and the needed ``columns`` (a hash aggregate) removes them; naming
    the columns lets the scan read only those.
    """
    if columns:
        df = df.select(*dict.fromkeys([*keys, *columns]))
    return df.distinct()


def tasks_for(*tables: DataFrame) -> int:
    """A number of tasks that get about ROWS_IN_TASK rows of stored tables each, however large they are.

    Grouping keeps the different keys of a task in memory, so with a fixed number
    of tasks its memory would grow with the tables.  Counts come from Parquet footers.
    """
    rows = sum(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_IN_TASK))


def order_width(spark: SparkSession, folder: str, name: str, column, rows_per_bucket: int | None = None) -> int:
    """Bucket width for ordering column ``column`` of table ``name``, from the raw
    table (min, max and count come from Parquet footers)."""
    from rillet.operators.sequence import bucket_width

    return bucket_width(read_table(spark, folder, name), column, rows_per_bucket)


def sensor_readings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Typed readings, one row per ``seq`` (only ``columns`` and ``seq`` when given)."""
    return once(read_table(spark, folder, "sensor_readings"), "seq", columns=columns)


def work_people(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Person records, one row per ``seq``."""
    return once(read_table(spark, folder, "work_people"), "seq", columns=columns)


def code_updates(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Label changes, one row per ``seq``."""
    return once(read_table(spark, folder, "code_updates"), "seq", columns=columns)


def counter_values(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Keyed whole numbers, one row per ``seq``."""
    return once(read_table(spark, folder, "counter_values"), "seq", columns=columns)


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed reading lines, one row per (path, line_no)."""
    return once(read_table(spark, folder, "reading_lines"), "path", "line_no")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed free-text lines; the table holds each (path, line_no) once."""
    return read_table(spark, folder, "text_lines")


def code_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The code-to-label side table in file line order."""
    return read_table(spark, folder, "code_labels")


def kafka_records(spark: SparkSession, folder: str) -> DataFrame:
    """An archived message log in the Kafka source's record shape."""
    return read_table(spark, folder, "kafka_records")
