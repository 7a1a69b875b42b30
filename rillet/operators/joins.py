"""Lookups, as-of joins and window joins between facts and a code dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.keyed import with_previous, with_running
from rillet.operators.sequence import BUCKET, bucket_of, bucket_width, carry, shared

# Dimensions within both bounds are shipped to every task.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 << 20


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``dim`` only after checking its size; larger ones are left to the planner.

    The row count is measured (reading at most ``max_rows + 1`` rows) and the
    byte size is the optimizer's estimate, which errs on the large side.
    """
    if dim.limit(max_rows + 1).count() > max_rows:
        return dim
    estimate = int(str(dim._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(dim) if estimate <= max_bytes else dim


def last_per_key(df: DataFrame, key: str, value: str | Column, order: str | Column, out: str) -> DataFrame:
    """Per key (non-null), the value on the row with the greatest ``order``."""
    v = F.col(value) if isinstance(value, str) else value
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(v, order).alias(out))


def lookup(facts: DataFrame, dim: DataFrame, key: str, value: str, default: str | None, out: str = "label") -> DataFrame:
    """Exactly one output row per fact: the dimension's value for its key, or ``default`` on a miss.

    A stored null value is kept; only a missing key gives the default.
    """
    d = dim.select(F.col(key), F.col(value).alias("_dv"), F.lit(True).alias("_hit"))
    joined = facts.join(broadcast_if_small(d), key, "left")
    return joined.withColumn(out, F.when(F.col("_hit"), F.col("_dv")).otherwise(F.lit(default))).drop("_dv", "_hit")


def as_of_latest(
    facts: DataFrame,
    updates: DataFrame,
    key: str,
    fact_time: str,
    update_time: str,
    update_seq: str,
    payload: Sequence[str],
    out: str = "_asof",
    width: int | None = None,
) -> DataFrame:
    """For each fact, the latest update of its key at or before the fact's time.

    Updates at the same instant as the fact apply; among updates with equal
    times the larger ``update_seq`` wins.  ``out`` is a struct of the update's
    ``payload`` columns and its time, or null when no update qualifies.  Facts
    and updates are merged into one time-ordered sequence per key, split into
    time buckets; the latest update before each bucket comes from a one row
    per bucket summary, so a hot key does not land in one task.
    """
    fact = F.struct(*[F.col(c) for c in facts.columns])
    upd = F.struct(*[F.col(c) for c in payload], F.col(update_time).alias("_time"))
    fact_type = facts.select(fact.alias("x")).schema["x"].dataType
    updates = updates.where(F.col(key).isNotNull())
    upd_type = updates.select(upd.alias("x")).schema["x"].dataType
    f = facts.select(
        fact.alias("_fact"),
        F.col(key).alias("_k"),
        F.unix_micros(F.col(fact_time)).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_useq"),
        F.lit(None).cast(upd_type).alias("_upd"),
    )
    u = updates.select(
        F.lit(None).cast(fact_type).alias("_fact"),
        F.col(key).alias("_k"),
        F.unix_micros(F.col(update_time)).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(update_seq).cast("long").alias("_useq"),
        upd.alias("_upd"),
    )
    both = shared(f.unionByName(u))
    both = both.withColumn(BUCKET, bucket_of("_t", width or bucket_width(both, "_t")))
    order = ["_t", "_kind", "_useq"]
    w = Window.partitionBy("_k", BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_local", F.last("_upd", ignorenulls=True).over(w))
    rank = F.when(F.col("_kind") == 0, F.struct("_t", "_useq"))
    earlier = carry(both, ["_k"], BUCKET, _carried=(F.max_by("_upd", rank), "last"))
    out_df = both.where(F.col("_kind") == 1).join(earlier, ["_k", BUCKET], "left")
    return out_df.select("_fact.*", F.coalesce("_local", "_carried").alias(out))


def window_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    size: str,
    slide: str | None = None,
) -> DataFrame:
    """Every left/right pair with the same key in the same event-time window (once per shared window)."""
    def win(df: DataFrame, t: str) -> DataFrame:
        w = F.window(F.col(t), size) if slide is None else F.window(F.col(t), size, slide)
        return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end")).drop("_w")

    return win(left, left_time).join(win(right, right_time), [key, "window_start", "window_end"])


def session_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    gap_us: int,
    left_seq: str,
    right_seq: str,
    width: int | None = None,
) -> DataFrame:
    """Left/right pairs with the same key in the same session window.

    Sessions form over both inputs together per key: a row joins the previous
    row's session when at most ``gap_us`` after it.  A session holding rows of
    only one side gives nothing.  Adds ``session_start`` and ``session_end``
    (last row's time plus the gap).
    """
    kinds = [df.select(F.struct("*").alias("x")).schema["x"].dataType for df in (left, right)]

    def side(number: int, df: DataFrame, time: str, seq: str) -> DataFrame:
        rows = [(F.struct("*") if i == number else F.lit(None).cast(kind)).alias(f"_r{i}") for i, kind in enumerate(kinds)]
        return df.select(F.col(key).alias("_k"), F.unix_micros(time).alias("_t"), F.lit(number).alias("_side"), F.col(seq).alias("_s"), *rows)

    both = side(0, left, left_time, left_seq).unionByName(side(1, right, right_time, right_seq)).where(F.col("_k").isNotNull())
    order = ["_t", "_side", "_s"]
    both = with_previous(both, ["_k"], order, F.col("_t"), "_prev", width=width)
    starts = (F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_us)).cast("long")
    both = shared(with_running(both, ["_k"], order, sums={"_sid": starts}, width=width))
    # Sessions of one side only give nothing and are dropped before the rows meet.
    sessions = both.groupBy("_k", "_sid").agg(
        F.timestamp_micros(F.min("_t")).alias("session_start"),
        F.timestamp_micros(F.max("_t") + F.lit(gap_us)).alias("session_end"),
        F.min("_side").alias("_least"), F.max("_side").alias("_most"),
    ).where("_least < _most").drop("_least", "_most")
    left_rows = both.where("_side = 0").select("_k", "_sid", "_r0").join(sessions, ["_k", "_sid"])
    pairs = left_rows.join(both.where("_side = 1").select("_k", "_sid", "_r1"), ["_k", "_sid"])
    payload = [F.col(f"_r1.{c}") for c in right.columns if c != key]
    return pairs.select("_r0.*", *payload, "session_start", "session_end")
