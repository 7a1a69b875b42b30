"""Per-key sequential logic (previous value, running counts, last n values)
expressed as bucketed window functions, so a hot key is spread over tasks.

Each function takes the ordering columns explicitly: Spark rows have no order
of their own, and stateful results depend on arrival order.  With the width
``WHOLE`` the rows of a key stay together, which suits keys that have few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.sequence import BUCKET, WHOLE, bucket_of, bucket_width, carry, shared, with_halo


def _bucketed(df: DataFrame, order: str, width: float | None) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(order, width or bucket_width(df, order)))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    k: int = 1,
    width: float | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add ``out`` = ``value`` of the row ``k`` places earlier in the key (null at the start).

    With ``descending`` the order is reversed, which gives the next row instead.
    """
    sort = [F.col(c).desc() if descending else F.col(c) for c in order]
    if width == WHOLE:
        return df.withColumn(out, F.lag(value, k).over(Window.partitionBy(*keys).orderBy(*sort)))
    d = _bucketed(df.withColumn("_val", value), order[0], width)
    h = with_halo(d, keys, BUCKET, order, k, descending=descending)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*sort)
    return h.withColumn(out, F.lag("_val", k).over(w)).where(~F.col("_halo")).drop("_val", "_halo", "_before", BUCKET)


def with_last_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    n: int,
    out: str,
    width: int | None = None,
) -> DataFrame:
    """Add ``out`` = the values of the key's last ``n`` rows up to this one, oldest first."""
    d = _bucketed(df, order[0], width)
    h = with_halo(d, keys, BUCKET, order, max(n - 1, 1))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(-(n - 1), 0)
    return h.withColumn(out, F.collect_list(value).over(w)).where(~F.col("_halo")).drop("_halo", "_before", BUCKET)


def with_rolling_stats(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    n: int,
    width: float | None = None,
) -> DataFrame:
    """Add ``_earlier`` (rows before this one in the key), and ``_cnt``, ``_mean``
    and ``_std`` (population) of ``value`` over the previous ``n`` rows.

    Each frame holds those rows only, so an extreme value stops counting once it
    is ``n`` rows back.
    """
    whole = width == WHOLE
    h = df if whole else with_halo(_bucketed(df, order[0], width), keys, BUCKET, order, n)
    part = Window.partitionBy(*keys) if whole else Window.partitionBy(*keys, BUCKET)
    ordered = part.orderBy(*order)
    frame = ordered.rowsBetween(-n, -1)
    earlier = F.row_number().over(ordered).cast("long") - 1
    if not whole:
        earlier = F.col("_before") + earlier - F.sum(F.col("_halo").cast("long")).over(part)
    h = (
        h.withColumn("_earlier", earlier)
        .withColumn("_cnt", F.count(value).over(frame))
        .withColumn("_mean", F.avg(value).over(frame))
        .withColumn("_std", F.stddev_pop(value).over(frame))
    )
    return h if whole else h.where(~F.col("_halo")).drop("_halo", "_before", BUCKET)


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rank: str = "_rank",
    sums: dict[str, Column] | None = None,
    width: float | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in its key (``rank``) and running sums.

    ``sums`` maps output names to the values summed over the key's rows up to
    and including this one.
    """
    sums = sums or {}
    if width == WHOLE:
        w = Window.partitionBy(*keys).orderBy(*order)
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        totals = {name: F.sum(expr).over(upto) for name, expr in sums.items()}
        return df.withColumns({rank: F.row_number().over(w).cast("long"), **totals})
    d = _bucketed(shared(df), order[0], width)
    for name, expr in sums.items():
        d = d.withColumn(f"_v_{name}", expr)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_lrank", F.row_number().over(w))
    for name in sums:
        d = d.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(upto))
    aggs = {"_c_rank": (F.count(F.lit(1)), "sum")}
    aggs.update({f"_c_{name}": (F.sum(f"_v_{name}"), "sum") for name in sums})
    earlier = carry(d, list(keys), BUCKET, **aggs)
    d = d.join(earlier, [*keys, BUCKET], "left")
    d = d.withColumn(rank, F.coalesce(F.col("_c_rank"), F.lit(0)) + F.col("_lrank"))
    for name in sums:
        d = d.withColumn(name, F.coalesce(F.col(f"_c_{name}"), F.lit(0)) + F.col(f"_l_{name}"))
    drop = ["_lrank", "_c_rank", BUCKET] + [f"_{p}_{n}" for n in sums for p in ("v", "l", "c")]
    return d.drop(*drop)
