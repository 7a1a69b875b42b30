"""Event-time windows over epoch-millisecond columns.

Windows are epoch-aligned and half-open, assigned with Spark's ``window``
function, so the same expressions serve tables and streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def event_time(ts_ms: str = "ts_ms") -> Column:
    """A UTC timestamp from epoch milliseconds."""
    return F.timestamp_millis(F.col(ts_ms))


def assign_window(df: DataFrame, time: Column, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Add ``window_start``/``window_end`` (one row per window holding the row)."""
    size = f"{size_ms} milliseconds"
    w = F.window(time, size) if slide_ms is None or slide_ms == size_ms else F.window(time, size, f"{slide_ms} milliseconds")
    return (
        df.withColumn("_w", w)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def tumbling_start_ms(ts_ms: str | Column, size_ms: int) -> Column:
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.floor(c / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def top_record(
    df: DataFrame,
    group: Sequence[str],
    record: Sequence[str],
    rank_by: Column,
    out: str = "_top",
) -> DataFrame:
    """Per group, the record with the greatest ``rank_by`` (partial aggregation)."""
    return df.groupBy(*group).agg(F.max_by(F.struct(*record), rank_by).alias(out))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread: str | None = None,
    parts: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    With ``spread`` (a column that varies inside a group) each group is first
    cut into ``parts`` slices; every slice keeps its own top ``k`` and the
    final ranking runs over at most ``parts * k`` candidates per group.  The
    top ``k`` of a group is always among the slices' top ``k``, so the result
    is exact while no task sorts a whole large group.
    """
    d = df
    if spread is not None:
        d = d.withColumn("_slice", F.pmod(F.xxhash64(spread), F.lit(parts)))
        w0 = Window.partitionBy(*group, "_slice").orderBy(*order)
        d = d.withColumn("_r0", F.row_number().over(w0)).where(F.col("_r0") <= k).drop("_r0", "_slice")
    w = Window.partitionBy(*group).orderBy(*order)
    return d.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
