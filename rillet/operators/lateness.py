"""Watermarks as if they advanced after every arrival, and late-row classes.

Spark's streaming watermark moves between micro-batches, so which rows it drops
depends on batch boundaries.  These operators define lateness per row instead:
a row's watermark is the greatest event time among rows that arrived before
it, minus a delay.  The greatest-so-far is a running maximum over the whole
input in arrival order; it is computed per arrival bucket and carried across
buckets from a one-row-per-bucket summary, so no task sees the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.sequence import BUCKET, bucket_of, bucket_width, carry, shared

ON_TIME, ACCEPTED, LATE = "on_time", "accepted", "late"


def max_before(
    df: DataFrame,
    value: str | Column,
    order: Sequence[str],
    out: str,
    keys: Sequence[str] = (),
    bucket: Column | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out`` = greatest ``value`` over earlier rows (in ``order``) of the key.

    With ``inclusive`` the row itself counts.  ``bucket`` must be monotone in
    ``order``; by default it is derived from the first ordering column.
    """
    v = F.col(value) if isinstance(value, str) else value
    df = shared(df)
    if bucket is None:
        bucket = bucket_of(order[0], bucket_width(df, order[0]))
    d = df.withColumn(BUCKET, bucket).withColumn("_v", v)
    frame = (Window.partitionBy(*keys, BUCKET) if keys else Window.partitionBy(BUCKET)).orderBy(*order)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumn("_local", F.max("_v").over(frame))
    earlier = carry(d, list(keys), BUCKET, _carried=(F.max("_v"), "max"))
    return (
        d.join(earlier, [*keys, BUCKET], "left")
        .withColumn(out, F.greatest("_local", "_carried"))
        .drop("_local", "_carried", "_v", BUCKET)
    )


def with_watermark_ms(
    df: DataFrame, time_ms: str, order: Sequence[str], delay_ms: int, out: str = "wm_ms", width: int | None = None
) -> DataFrame:
    """Add ``out`` = greatest ``time_ms`` among earlier arrivals minus ``delay_ms``."""
    bucket = bucket_of(order[0], width) if width else None
    d = max_before(df, time_ms, order, "_seen", bucket=bucket)
    return d.withColumn(out, F.col("_seen") - F.lit(delay_ms)).drop("_seen")


def lateness_class(wm_ms: str | Column, window_end_ms: str | Column, lateness_ms: int) -> Column:
    """'on_time' if the window has not fired, 'accepted' within allowed lateness, else 'late'."""
    wm = F.col(wm_ms) if isinstance(wm_ms, str) else wm_ms
    end = F.col(window_end_ms) if isinstance(window_end_ms, str) else window_end_ms
    last = end - F.lit(1)
    return (
        F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
        .when(wm < last + F.lit(lateness_ms), F.lit(ACCEPTED))
        .otherwise(F.lit(LATE))
    )
