"""Order-dependent computations over keyed sequences, split into ordered buckets.

A per-key window such as ``lag`` or a running total puts every row of a key
into one task.  When one key holds a third of all rows that task is the whole
job.  The helpers here split each key's sequence into consecutive buckets of
the ordering column, compute inside each (key, bucket), and then stitch
buckets together with a small per-bucket summary:

* :func:`carry` gives each (key, bucket) an aggregate (sum, max or last value)
  over all earlier buckets of its key, computed from one summary row per
  bucket; row-level values inside the bucket are combined with it.
* :func:`with_halo` adds to each (key, bucket) copies of the ``k`` rows that
  come right before it in key order, so bounded look-back windows (previous
  row, previous ``k`` rows) see across bucket edges.
* :func:`by_key_size` keeps the keys that have few rows whole and cuts only
  the others, so that summaries and copies do not outgrow the rows.

Summaries hold one row per non-empty bucket, a tiny fraction of the input, so
the only windows without a bucket in their partition run over those.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Plan nodes whose work is worth saving when one input feeds several branches.
_COSTLY = ("Aggregate", "Join", "Window", "Union", "Repartition", "Deduplicate")


def shared(df: DataFrame) -> DataFrame:
    """``df``, computed once although several branches of a plan read it.

    Spark recomputes a DataFrame for every branch that uses it.  When its plan
    holds shuffles or joins, a reliable checkpoint under ``spark.checkpoint.dir``
    keeps the rows, so a lost executor does not replay the steps before.  Spark
    removes the files once the result is no longer referenced.  Plain scans are
    read again.
    """
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    if not any(node in plan for node in _COSTLY):
        return df
    from rillet.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` in which a null key matches a null key."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, on).drop(*[f"_r_{k}" for k in keys])


def bucket_of(order: str | Column, width: float) -> Column:
    """Bucket index of an ordering value: monotone, ``width`` values per bucket."""
    c = F.col(order) if isinstance(order, str) else order
    return F.floor(c.cast("double") / F.lit(float(width))).cast("long")


MIN_BUCKET_ROWS = 1 << 14
MAX_BUCKET_ROWS = 1 << 20


def bucket_width(df: DataFrame, order: str | Column, rows_per_bucket: int | None = None) -> int:
    """A bucket width giving about ``rows_per_bucket`` rows per bucket.

    By default buckets hold enough rows for every core to get several of them,
    between 16K and 1M rows each.  Runs one small aggregate (min, max and count
    of a single column).
    """
    c = F.col(order) if isinstance(order, str) else order
    lo, hi, n = df.agg(F.min(c).cast("long"), F.max(c).cast("long"), F.count(F.lit(1))).first()
    if not n or lo is None:
        return 1
    if rows_per_bucket is None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        rows_per_bucket = min(MAX_BUCKET_ROWS, max(MIN_BUCKET_ROWS, n // (4 * cores)))
    buckets = max(1, -(-n // rows_per_bucket))
    return max(1, -(-(hi - lo + 1) // buckets))


# A bucket width that leaves the sequence of each key in one piece.
WHOLE = math.inf
MAX_WHOLE_ROWS = MIN_BUCKET_ROWS
MAX_CUT_KEYS = 10_000


def by_key_size(df: DataFrame, keys: Sequence[str], width: int, tasks: int, job: Callable[[DataFrame, float], DataFrame]) -> DataFrame:
    """``job(rows, width)`` over all of ``df``, cutting only keys of more than MAX_WHOLE_ROWS rows into buckets.

    Buckets are made for the rows of all keys together.  With many keys each has
    few rows in a bucket, often fewer than are copied into it.  Such keys get the
    width WHOLE, and then one shuffle by key serves all steps of ``job``.  It
    deals them to ``tasks`` tasks, each of which holds the state of all steps, so
    that number must grow with the input.

    Every task gets the list of keys to cut.  It holds the MAX_CUT_KEYS largest
    at most, so any other key has less than that fraction of the rows.  Rows with
    a null key stay whole.
    """
    df = shared(df)
    counts = df.groupBy(*keys).count().where(F.col("count") > MAX_WHOLE_ROWS)
    large = shared(counts.orderBy(F.desc("count")).limit(MAX_CUT_KEYS).select(*keys))
    if large.isEmpty():
        return job(df.repartition(tasks, *keys), WHOLE)
    large = F.broadcast(large)
    whole, cut = (df.join(large, list(keys), how) for how in ("left_anti", "left_semi"))
    return job(whole.repartition(tasks, *keys), WHOLE).unionByName(job(cut, width))


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def carry(df: DataFrame, keys: Sequence[str], bucket: str, **aggs: tuple[Column, str]) -> DataFrame:
    """Per (keys, bucket): aggregates over all *earlier* buckets of the key.

    ``aggs`` maps an output name to ``(per_bucket_expression, how)`` where
    ``how`` is ``"sum"``, ``"max"``, ``"min"`` or ``"last"`` (the latest
    non-null per-bucket value).  Buckets with no earlier bucket get nulls.
    """
    summary = df.groupBy(*keys, bucket).agg(*(expr.alias(name) for name, (expr, _) in aggs.items()))
    w = _window(keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    how = {
        "sum": F.sum,
        "max": F.max,
        "min": F.min,
        "last": lambda c: F.last(c, ignorenulls=True),
    }
    return summary.select(
        *keys, bucket, *(how[h](F.col(name)).over(w).alias(name) for name, (_, h) in aggs.items())
    )


def with_halo(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    k: int,
    descending: bool = False,
) -> DataFrame:
    """Rows of ``df`` plus, per (keys, bucket), copies of the ``k`` preceding rows.

    Order within a key is ``order`` ascending (or descending); ``bucket`` must
    be monotone in that order.  Returned columns: those of ``df`` plus
    ``_halo`` (true on copies, whose ``bucket`` is set to the bucket they
    precede) and ``_before`` (rows of the key before the bucket).  A window
    partitioned by (keys, bucket) and ordered by ``order`` then sees the
    ``k`` previous rows of every own row.
    """
    df = shared(df)
    rsort = [F.col(c).asc() if descending else F.col(c).desc() for c in order]
    bsort = F.col(bucket).desc() if descending else F.col(bucket).asc()

    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_h_n"))
    wk = _window(keys).orderBy(bsort)
    counts = counts.withColumn("_h_cum", F.sum("_h_n").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
    counts = counts.withColumn("_before", F.col("_h_cum") - F.col("_h_n"))

    # Each source bucket feeds the next (at most k) buckets whose first row
    # lies within k rows after the source's last row.
    targets = counts.withColumn(
        "_h_next",
        F.collect_list(F.struct(F.col(bucket).alias("b"), F.col("_before").alias("sb"))).over(wk.rowsBetween(1, k)),
    ).select(*keys, F.col(bucket).alias("_h_src"), "_h_cum", F.explode("_h_next").alias("_h_t")).where(
        F.col("_h_t.sb") < F.col("_h_cum") + k
    )

    tail_rank = F.row_number().over(Window.partitionBy(*keys, bucket).orderBy(*rsort))
    tail = df.withColumn("_h_rd", tail_rank).where(F.col("_h_rd") <= k).withColumnRenamed(bucket, "_h_src")
    halo = (
        join_keys(tail, targets, [*keys, "_h_src"])
        .withColumn("_h_idx", F.col("_h_cum") - F.col("_h_rd"))
        .where(F.col("_h_idx") >= F.col("_h_t.sb") - k)
        .withColumn(bucket, F.col("_h_t.b"))
        .withColumn("_before", F.col("_h_t.sb"))
        .withColumn("_halo", F.lit(True))
        .drop("_h_src", "_h_cum", "_h_t", "_h_rd", "_h_idx")
    )
    own = join_keys(df, counts.select(*keys, bucket, "_before"), [*keys, bucket]).withColumn("_halo", F.lit(False))
    return own.unionByName(halo.select(*own.columns))
