"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.  The
rates stay as close as possible, by entropy weighted with words, to one copy of
everything while each source's expected words meet its target.  The solution of
that convex problem tilts the starting rates exponentially, with one multiplier
for each source; Newton steps on the dual find the multipliers from sums that
Spark takes over all documents.  Rates lie between 0 and ``MOST_COPIES``.

Rounding to whole copies carries the words still owed from one document to the
next, largest documents first, so each source ends within a few words of its
target.  A source is dealt into slices by a hash, each rounded on its own, so no
task orders a whole large source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.common import only, stored, word_count
from rillet.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
SLICE_DOCUMENTS = 20_000

# A text of half as many words is less wanted by this much, in log-odds, from FULL_WORDS down.
LESS_BY_HALF = 0.5
FULL_WORDS = 256
TOLERANCE = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """Target words of each source, from rows (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``total_share`` of all words by weight.  A source never gets more than
    ``MOST_COPIES`` times its words; the excess goes to the others by weight.

    Sources fill up in the order of capacity over weight, so the level at which
    the rest share is found with running sums instead of repeated rounds.  The
    table has one row for each source and only its sums are windowed.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    )
    weighed = (
        ranked.withColumn("weight", F.get(cycle, (F.col("_rank") % len(weights)).cast("int")))
        .withColumn("_room", MOST_COPIES * F.col("source_size").cast("double"))
        .withColumn("_fills_at", F.col("_room") / F.col("weight"))
    )
    everything = Window.partitionBy()
    before = Window.orderBy("_fills_at", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("_fills_at", "_rank").rowsBetween(0, Window.unboundedFollowing)
    level = (total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_room").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    # The level that holds is that of the first source which it does not fill; a full source lies below it.
    open_level = weighed.withColumn("_level", level).withColumn(
        "_holds", F.min(F.when(F.col("_level") <= F.col("_fills_at"), F.struct("_fills_at", "_rank", "_level"))).over(everything)
    )
    share = F.coalesce(F.col("_holds._level"), F.lit(float("inf"))) * F.col("weight")
    return open_level.select("source", "source_size", F.least("_room", share).alias("target"))


def length_preference(size: str) -> Column:
    """Log-odds by which a document is preferred within its source: short texts give a model little context.

    Sizes are rounded to powers of two, so a source has few different values.
    """
    halvings = F.round(F.log2(F.lit(float(FULL_WORDS)) / F.greatest(F.col(size), F.lit(1))))
    return -LESS_BY_HALF * F.greatest(halvings, F.lit(0.0))


def _rate(prior: Column, tilt: Column) -> Column:
    return MOST_COPIES / (1 + F.exp(-(prior + tilt)))


def balance(cells: DataFrame, targets: DataFrame, steps: int = 60) -> DataFrame:
    """Multiplier ``tilt`` of each source, so that its documents' rates give the target.

    ``cells`` holds the words of the documents that share a source and a prior
    (source, prior, words); ``targets`` holds (source, source_size, target).  A
    rate is ``MOST_COPIES / (1 + exp(-(prior + tilt)))``.  The dual's gradient is
    target minus expected words and its curvature a sum over the same cells, so
    each Newton step is one aggregation.  Targets of nothing or of the full room
    have no finite multiplier and get an infinite one.
    """
    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    start = F.when(full, F.lit(float("inf"))).when(F.col("target") <= 0, F.lit(float("-inf"))).otherwise(F.lit(0.0))
    tilts = stored(targets.select("source", "source_size", "target", start.alias("tilt")), "tilts")
    cells = cells.select(F.col("source").alias("_source"), "prior", "words")
    for _ in range(steps):
        rate = _rate(F.col("prior"), F.col("tilt"))
        moved = (
            tilts.join(cells, F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("source", "source_size", "target", "tilt")
            .agg(
                (F.col("target") - F.sum(rate * F.col("words"))).alias("gap"),
                F.sum(rate * (1 - rate / MOST_COPIES) * F.col("words")).alias("curvature"),
            )
            .withColumn("settled", (F.abs("tilt") == float("inf")) | (F.abs("gap") <= TOLERANCE * F.col("source_size")))
            .withColumn("step", F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.try_divide("gap", "curvature"))))
            .withColumn("tilt", F.when(F.col("settled"), F.col("tilt")).otherwise(F.col("tilt") + F.coalesce("step", F.lit(0.0))))
        )
        tilts = stored(moved.select("source", "source_size", "target", "tilt", "settled"), "tilts")
        if tilts.where(~F.col("settled")).isEmpty():
            break
    return tilts.select("source", "source_size", "target", "tilt")


def rounded_copies(rates: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whole copies for documents in order, carrying the words still owed to the next one."""
    copies, owed = np.zeros(len(sizes), np.int64), 0.0
    for i, (rate, size) in enumerate(zip(rates.tolist(), sizes.tolist(), strict=True)):
        if size:
            owed += rate * size
            copies[i] = min(MOST_COPIES, max(0, round(owed / size)))
            owed -= float(copies[i]) * size
    return copies


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """Copies of each document in a mix with the given source weights.

    ``docs`` has (doc_id, source, size), with size in words, and optionally
    ``prior``, the log-odds by which a document is preferred within its source
    (default 0).  Returns doc_id, source, size, source_size, target, rate and
    copies.  Null sources form one source; a document without words gets no
    copies; rows that repeat a doc_id each count as a document.  The same input
    gives the same mix.
    """
    prior = F.coalesce(F.col("prior").cast("double"), F.lit(0.0)) if "prior" in docs.columns else F.lit(0.0)
    docs = stored(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), prior.alias("prior")), "sizes")
    cells = stored(docs.groupBy("source", "prior").agg(F.sum("size").alias("words"), F.count("*").alias("documents")), "cells")
    sources = cells.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("documents").alias("documents"))
    tilts = balance(cells, source_targets(sources.drop("documents"), weights, total_share))
    slices = tilts.join(sources.select(F.col("source").alias("_source"), "documents"), F.col("source").eqNullSafe(F.col("_source")))
    slices = slices.select("_source", "source_size", "target", "tilt", F.ceil(F.col("documents") / SLICE_DOCUMENTS).alias("_slices"))
    rated = (
        docs.join(slices, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("rate", _rate(F.col("prior"), F.col("tilt")))
        .withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.col("_slices")))
        .select("doc_id", "source", "size", "source_size", "target", "rate", "_slice")
    )

    def round_slice(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        return rows.assign(copies=rounded_copies(rows["rate"].to_numpy(), rows["size"].to_numpy())).drop(columns="_slice")

    kinds = dict(rated.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in ("doc_id", "source", "size", "source_size", "target", "rate"))
    return rated.groupBy("source", "_slice").applyInPandas(round_slice, f"{schema}, copies long")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """The documents of the mix: each as often as it has copies, columns unchanged.

    Within a source, short documents get fewer copies than long ones.
    Rows that share doc_id, source and size share one decision.
    """
    docs = docs.withColumn("_size", word_count())
    sizes = docs.select("doc_id", "source", F.col("_size").alias("size"), length_preference("_size").alias("prior"))
    copies = mix(sizes, weights, total_share).where("copies > 0")
    copies = copies.groupBy(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_words")
    ).agg(F.max("copies").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("_size") == F.col("_words"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "_size"]
    repeated = docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return repeated.select(*columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    docs = only(read_table(spark, folder, "documents"), ["doc_id", "source", "text"])
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    mixed = mix(sizes.withColumn("prior", length_preference("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "rate", "copies")
