"""Tables kept as numbered Parquet snapshots, for upserts and merges without a
table format: each change writes the next snapshot from the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, table: str) -> list[int]:
    root, fs = _fs(spark, table)
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and fs.exists(_fs(spark, f"{table}/{n}/_SUCCESS")[0]))


def current(spark: SparkSession, table: str, schema: str) -> DataFrame | None:
    """The latest complete snapshot, or None for a new table."""
    v = versions(spark, table)
    return spark.read.schema(schema).parquet(f"{table}/v={v[-1]}") if v else None


def commit(spark: SparkSession, table: str, df: DataFrame, schema: str) -> DataFrame:
    """Write ``df`` as the next snapshot and return it as read back."""
    v = versions(spark, table)
    path = f"{table}/v={(v[-1] + 1) if v else 0}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
