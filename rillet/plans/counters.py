"""Keyed counter jobs over whole numbers in arrival order: count windows,
count-triggered sums and last-n values per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.keyed import with_last_values, with_running
from rillet.sources.tables import counter_values, order_width


def _width(spark: SparkSession, folder: str) -> int:
    return order_width(spark, folder, "counter_values", "seq")


def count_window_means(values: DataFrame, n: int = 2, width: int | None = None) -> DataFrame:
    """Per key, the whole-number mean (truncated toward zero) of every ``n`` consecutive values."""
    r = with_running(values, ["key"], ["seq"], width=width)
    g = r.withColumn("_grp", F.floor((F.col("_rank") - 1) / n).cast("long"))
    full = g.groupBy("key", "_grp").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("value").alias("_s"), F.max("seq").alias("last_seq")
    ).where(F.col("_c") == n)
    return full.select(
        "key", (F.col("_grp") + 1).alias("pair_no"), "last_seq", F.expr(f"_s div {n}").alias("average")
    )


def count_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the integer mean of every two consecutive values."""
    return count_window_means(counter_values(spark, folder), width=_width(spark, folder))


def count_trigger(values: DataFrame, n: int = 4, purge: bool = False, width: int | None = None) -> DataFrame:
    """Per key, a firing after every ``n``-th row with the running sum (or, with
    ``purge``, the sum since the previous firing)."""
    r = with_running(values, ["key"], ["seq"], sums={"_total": F.col("value")}, width=width)
    if purge:
        g = r.withColumn("_grp", F.floor((F.col("_rank") - 1) / n).cast("long"))
        full = g.groupBy("key", "_grp").agg(
            F.count(F.lit(1)).alias("_c"), F.sum("value").alias("total"), F.max("seq").alias("last_seq")
        ).where(F.col("_c") == n)
        return full.select("key", (F.col("_grp") + 1).alias("fire_no"), "last_seq", "total")
    fires = r.where(F.col("_rank") % n == 0)
    return fires.select("key", (F.col("_rank") / n).cast("long").alias("fire_no"), F.col("seq").alias("last_seq"), F.col("_total").alias("total"))


def count_trigger_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the running sum at every 4th row, without purging."""
    return count_trigger(counter_values(spark, folder), width=_width(spark, folder))


def last_values(values: DataFrame, n: int = 3, width: int | None = None) -> DataFrame:
    """At each row, the key's last ``n`` values up to it, oldest first."""
    r = with_last_values(values, ["key"], ["seq"], "value", n, "last_values", width=width)
    return r.select("seq", "key", "last_values")


def keyed_last_values(spark: SparkSession, folder: str) -> DataFrame:
    """At each row, the last three values of its key."""
    return last_values(counter_values(spark, folder), width=_width(spark, folder))


_V = "(SELECT DISTINCT * FROM counter_values)"

COUNT_WINDOW_AVERAGE_SQL = f"""
WITH r AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 2 AS grp FROM {_V})
SELECT key, (grp + 1)::BIGINT AS pair_no, max(seq) AS last_seq, CAST(trunc(sum(value) / 2) AS BIGINT) AS average
FROM r GROUP BY key, grp HAVING count(*) = 2
"""

COUNT_TRIGGER_SUMS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER w AS rk, sum(value) OVER w AS total FROM {_V}
           WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT key, (rk // 4)::BIGINT AS fire_no, seq AS last_seq, total::BIGINT AS total FROM r WHERE rk % 4 = 0
"""

KEYED_LAST_VALUES_SQL = f"""
SELECT seq, key, list(value) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS last_values
FROM {_V}
"""
