"""Landing folders of text files, read as lines with their file, number and arrival time.

Every line keeps the ``path`` of its file and its ``line_no``; the file's
modification time is its arrival time.  A stream reads each new file whole to
number its lines, a batch read splits large files.  Archived line tables with the same columns can be streamed too.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from rillet.operators.keyed import with_running
from rillet.session import is_folder, use_utc

LINE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("landed", TimestampType()),
])


def _numbered(files: DataFrame) -> DataFrame:
    body = F.regexp_replace("value", "\n$", "")
    lines = files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
    )
    return lines.select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "landed")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file under ``folder``; large files are read in splits by many tasks."""
    use_utc(spark)
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_place"),
    )
    return with_running(lines, ["path"], ["_split", "_place"], rank="line_no", width=1).select("path", "line_no", "line", "landed")


def stream_text_files(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """New text files under ``folder`` as a stream of numbered lines."""
    use_utc(spark)
    files = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder, wholetext=True)
    return _numbered(files.select("value", "_metadata"))


def stream_table_files(spark: SparkSession, folder: str, name: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """New Parquet files of table ``name`` in ``folder`` as a stream: the part files of its own folder, or its one file."""
    use_utc(spark)
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path := f"{folder.rstrip('/')}/{name}.parquet"):
        return files.parquet(path)
    return files.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


# Rows of one micro-batch of a replay, and of one of its files.
BATCH_ROWS = 50_000_000
FILE_ROWS = 1_000_000

# The event time of a row that ends a stream: later than any real one.
END_OF_INPUT = datetime(9999, 1, 1, tzinfo=UTC)


def replay(rows: DataFrame, order: str, path: str, last: Mapping[str, object] | None = None, batches: int = 4) -> DataFrame:
    """A stored table as a stream in the order of column ``order``, however it is stored.

    The rows are written once under ``path``, in files of consecutive ranges;
    rows of equal order share a file.  A file stream takes files by modification
    time, so the files get times in the order of their ranges.  The stream comes
    in ``batches`` micro-batches, or in more where those would be very large.
    ``last`` names the values of one more row behind all others.  With the event
    time ``END_OF_INPUT`` it moves the watermark past every window, so that those
    still open at the end of the table come out.
    """
    spark = rows.sparkSession
    use_utc(spark)
    count = rows.count()
    batches = max(batches, -(-count // BATCH_ROWS))
    per_batch = max(1, -(-count // (batches * FILE_ROWS)))
    rows.repartitionByRange(batches * per_batch, order).sortWithinPartitions(order).write.parquet(path)
    files = _data_files(spark, path)
    if last is not None:
        closing = spark.range(1).select(*[F.lit(last.get(f.name)).cast(f.dataType).alias(f.name) for f in rows.schema])
        closing.coalesce(1).write.mode("append").parquet(path)
        files += [name for name in _data_files(spark, path) if name not in files]
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    start = int(time.time() * 1000) - 10 * len(files)
    for at, name in enumerate(files):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(path, name), start + 10 * at, -1)
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", per_batch).parquet(path)


def _data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a folder that Spark wrote, in the order of their partitions."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(name for name in (f.getPath().getName() for f in fs.listStatus(folder)) if name.startswith("part-"))


def stamp_arrival(df: DataFrame, column: str = "landed") -> DataFrame:
    """Stamp rows that carry no arrival time with the time they are processed.

    File sources use the file's modification time instead (see the readers
    above), which stays the same when a batch is replayed.
    """
    return df.withColumn(column, F.current_timestamp())
