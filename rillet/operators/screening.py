"""Threshold screening of temperatures, with normal/abnormal/total counters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COUNTERS = "normal bigint, abnormal bigint, total bigint"


def above(t: str | Column, threshold: float, inclusive: bool = False) -> Column:
    """``t > threshold`` (or ``>=``) that is false for NaN and null, as on the JVM."""
    c = F.col(t) if isinstance(t, str) else t
    cmp = c >= F.lit(threshold) if inclusive else c > F.lit(threshold)
    return F.coalesce(cmp & ~F.isnan(c), F.lit(False))


def below(t: str | Column, threshold: float) -> Column:
    """``t < threshold``, false for NaN and null."""
    c = F.col(t) if isinstance(t, str) else t
    return F.coalesce((c < F.lit(threshold)) & ~F.isnan(c), F.lit(False))


def with_counters(df: DataFrame, flag: Column, name: str = "screening") -> tuple[DataFrame, Observation]:
    """Attach normal/abnormal/total counters, filled when the result is computed."""
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    observed = df.observe(
        obs,
        F.count_if(~flag).alias("normal"),
        F.count_if(flag).alias("abnormal"),
        F.count(F.lit(1)).alias("total"),
    )
    return observed, obs


def write_split(df: DataFrame, by: str, path: str) -> DataFrame:
    """Write ``df`` once under ``path``, a folder for each value of column ``by``, and return it as written.

    Outputs that differ by route or class are then parts of one table, and
    whoever needs one of them reads its folder only.
    """
    df.write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_counted(df: DataFrame, flag: Column, path: str) -> DataFrame:
    """Write ``df`` once under ``path`` with the counters of its rows beside it (see :func:`read_counters`); return it as written."""
    observed, totals = with_counters(df, flag)
    observed.write.parquet(f"{path}/rows")
    written = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")
    counts = totals.get
    values = [(int(counts["normal"]), int(counts["abnormal"]), int(counts["total"]))]
    df.sparkSession.createDataFrame(values, COUNTERS).coalesce(1).write.parquet(f"{path}/counters")
    return written


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    """The row of counters normal, abnormal and total that belongs to the table under ``path``."""
    return spark.read.schema(COUNTERS).parquet(f"{path}/counters")


def counter_totals(df: DataFrame, flag: Column) -> DataFrame:
    """The same counters as one aggregate row, for totals that are stored."""
    return df.agg(
        F.count_if(~flag).alias("normal"),
        F.count_if(flag).alias("abnormal"),
        F.count(F.lit(1)).alias("total"),
    )
