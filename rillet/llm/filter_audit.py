"""What each quality filter removes, alone and behind the others, in every order.

A chain of filters hides how they overlap: a filter that runs late removes only
what the earlier ones left.  Each document is reduced to one bit for each filter
(1: it fails), and the documents of a part are counted in a tensor with one axis
of length 2 for each filter.  Every figure of every order is then a contraction
of that tensor: along each axis it takes the passing half, the failing half or
both.  The corpus is read once, whatever the number of orders.

A null text counts as empty, a null source as the part with the empty name.
Documents with equal texts are copies of the one with the smallest doc_id; rows
without a doc_id come last, and rows that repeat a doc_id are documents of their own.
An empty table gives an empty report.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import only, stored
from rillet.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKS = b"#$%&*|"

CAPITALS = bytes(range(65, 91))
CONTINUATIONS = bytes(range(0x80, 0xC0))
SPACE = re.compile(rb"[\x20\x09-\x0D]")

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def count_words(text: bytes, piece: int = 1 << 20) -> tuple[int, int]:
    """Words and distinct words of a text, read in pieces so that a long text needs no list of all its words."""
    total, seen, at = 0, set(), 0
    while at < len(text):
        border = SPACE.search(text, at + piece)
        end = border.start() if border else len(text)
        words = text[at:end].split()
        total += len(words)
        seen.update(words)
        at = end
    return total, len(seen)


def failed_rules(text: bytes) -> int:
    """The rules A to D that a whole UTF-8 text fails, as bits with A first."""
    words, distinct = count_words(text)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATIONS))
    fails = (
        words < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * words,
        100 * capitals > MAX_CAPITALS_PERCENT * characters,
        len(text.translate(None, MARKS)) < len(text),
    )
    return sum(bit << (3 - i) for i, bit in enumerate(fails))


def judged_texts(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, part, fails, digest): the rules A to D that each document fails, and a digest that equal texts share."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value.as_py() for value in batch.column("text")]
            fails = pa.array([failed_rules(t) for t in texts], pa.int32())
            digests = pa.array([hashlib.sha256(t).digest()[:16] for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), fails, digests], ["doc_id", "part", "fails", "digest"]
            )

    rows = only(docs, ["doc_id", "source", "text"]).select(
        F.col("doc_id").cast("long"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    return rows.mapInArrow(judge, "doc_id long, part string, fails int, digest binary")


def tensor_cells(judged: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones for each part and combination of failed filters.

    Takes rows (doc_id, part, fails, digest, good, toxic).  One document of each
    text passes the last filter, so its cell moves by one; the copies themselves
    are only counted, and a text with millions of them needs no join.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "good", "toxic", "fails")
    firsts = judged.groupBy("digest").agg(F.min(order).alias("first")).select("first.*")
    tallies = [F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    every = judged.groupBy("part", "fails").agg(*tallies)
    first = firsts.groupBy("part", "fails").agg(*tallies)
    signed = (
        every.withColumn("copy", F.lit(1))
        .unionByName(first.withColumn("copy", F.lit(0)))
        .unionByName(first.select("part", "fails", *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")], F.lit(1).alias("copy")))
    )
    return signed.groupBy("part", (F.col("fails") * 2 + F.col("copy")).alias("cell")).agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    )


def order_steps() -> tuple[list[tuple[str, int]], np.ndarray, dict[str, np.ndarray]]:
    """Every (order, step), the filter of each, and what each contraction takes of every axis."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = [(order, step) for order in orders for step in range(1, len(FILTERS) + 1)]
    at = np.array([FILTERS.index(order[step - 1]) for order, step in steps])
    earlier = [order[: step - 1] for order, step in steps]

    def take(own: tuple[int, int], before: tuple[int, int], after: tuple[int, int]) -> np.ndarray:
        return np.array([
            [own if i == at[row] else before if name in earlier[row] else after for i, name in enumerate(FILTERS)]
            for row in range(len(steps))
        ])

    return steps, at, {
        "kept": take(PASS, PASS, ALL),
        "removed": take(FAIL, PASS, ALL),
        "failing": take(FAIL, ALL, ALL),
        "unique_fails": take(FAIL, PASS, PASS),
    }


def contract(tensors: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """For each part's tensor and each row of ``halves``, the sum over the halves taken along the axes."""
    return np.einsum("pabcde,sa,sb,sc,sd,se->ps", tensors, *halves.transpose(1, 0, 2), optimize=True)


def audit_parts(cells: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from the cells of :func:`tensor_cells`."""
    shape = (-1, *[2] * len(FILTERS))

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, at, halves = order_steps()
        for batch in batches:
            for start in range(0, len(batch), 100):
                rows = batch.iloc[start : start + 100]
                flat = np.zeros((3, len(rows), 1 << len(FILTERS)), np.int64)
                for i, found in enumerate(rows["cells"]):
                    for cell in found:
                        flat[:, i, cell["cell"]] = cell["n"], cell["good"], cell["toxic"]
                documents, good, toxic = (x.reshape(shape) for x in flat)
                removed = contract(documents, halves["removed"])
                by_filter = np.stack([removed[:, at == i].sum(1) for i in range(len(FILTERS))], 1)
                figures = {
                    "kept": contract(documents, halves["kept"]),
                    "removed": removed,
                    "redundant": contract(documents, halves["failing"]) - removed,
                    "unique_fails": contract(documents, halves["unique_fails"]),
                    "good_lost": contract(good, halves["removed"]),
                    "toxic_lost": contract(toxic, halves["removed"]),
                    "shapley": by_filter[:, at],
                }
                yield pd.DataFrame({
                    "part": np.repeat(rows["part"].to_numpy(), len(steps)),
                    "filter_order": [order for order, _ in steps] * len(rows),
                    "step": np.tile([step for _, step in steps], len(rows)).astype("int32"),
                    **{name: figures[name].ravel() for name in COUNTS},
                })

    parts = cells.groupBy("part").agg(F.collect_list(F.struct("cell", "n", "good", "toxic")).alias("cells"))
    return parts.mapInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the filters A to E and step: documents kept, removed and failing for other reasons.

    The filters fail texts of few words (A), of few distinct words (B), of many
    capitals (C), with markup signs (D), and copies of an earlier text (E).
    ``labels`` (doc_id, quality, toxic) marks good and toxic documents; a
    document without labels is neither.
    """
    marks = only(labels, ["doc_id", "quality", "toxic"]).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = judged_texts(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    return audit_parts(tensor_cells(stored(judged, "judged-texts")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The filter audit over the documents and labels of ``folder``."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
