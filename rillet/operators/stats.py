"""Exact order statistics per key without sorting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    k: Column,
    out: str,
    bin_widths: Sequence[float],
) -> DataFrame:
    """Per key, the ``k``-th smallest ``value`` (1-based; ``k`` may use ``_n``, the key's count).

    Values are counted per (key, bin) with partial aggregation, and the bin holding
    the ``k``-th value is found from running counts over that small summary.
    ``bin_widths`` go from coarse to fine: each one cuts up the bin found before,
    so a key has few bins at a time however wide its values range.  Only the rows
    of the last bin are ranked.  Returns ``keys`` and ``out``.
    """
    d = df.where(F.col(value).isNotNull()).withColumn("_k", F.lit(None).cast("long"))
    wk = Window.partitionBy(*keys).orderBy("_bin")
    for width in bin_widths:
        d = d.withColumn("_bin", F.floor(F.col(value) / F.lit(width)).cast("long"))
        bins = d.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"), F.max("_k").alias("_k"))
        bins = (
            bins.withColumn("_cum", F.sum("_c").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
            .withColumn("_k", F.coalesce("_k", k.cast("long")))
            .where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
            .select(*keys, "_bin", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"))
        )
        d = d.drop("_k").join(bins, [*keys, "_bin"])
    ranked = d.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(value)))
    return ranked.where(F.col("_pos") == F.col("_k")).select(*keys, F.col(value).alias(out))
