"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import checkpoint_root

# White space that separates words: the space and the controls U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\v\f\r"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The folder behind each frame that ``stored`` has returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps read the written rows, so a lost executor never replays the
    steps before, and several readers share one computation.  The shuffle files of
    the steps before are removed as soon as the rows are written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    cleanup = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
    rows = spark.read.schema(df.schema).parquet(path)
    _folders[rows] = path
    return rows


def discard(*frames: DataFrame) -> None:
    """Remove what ``stored`` wrote for these frames, once no later step reads them."""
    for rows in frames:
        spark = rows.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(rows))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_or_empty(text: str | Column = "text") -> Column:
    """The text with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column = "text") -> Column:
    """Number of words of a text; 0 for null."""
    trimmed = F.btrim(text_or_empty(text), F.lit(BLANKS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, SPACES))).cast("long")


def spark_partitions(spark: SparkSession) -> int:
    """Number of partitions that a shuffle of this session makes."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def only(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns of ``df``, which keeps clashing extra columns out of later joins."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def numbered_unnamed(docs: DataFrame) -> DataFrame:
    """The documents with column ``_row``: 0, or a stored number that tells those without a doc_id apart."""
    unnamed = docs.where("doc_id IS NULL").withColumn("_row", F.monotonically_increasing_id())
    return docs.where("doc_id IS NOT NULL").withColumn("_row", F.lit(0).cast("long")).union(stored(unnamed, "unnamed-documents"))


def runs_of_texts(texts: Sequence[str], limit: int = 1 << 20) -> list[slice]:
    """Slices of consecutive texts with about ``limit`` characters each, to bound the memory of array work."""
    out, start, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= limit:
            out.append(slice(start, i + 1))
            start, size = i + 1, 0
    return [*out, slice(start, len(texts))] if start < len(texts) else out


def complete_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Frames that hold whole groups, from batches of rows sorted by ``keys``."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        place = batch[list(keys)].to_numpy()
        last = int(np.argmax((place == place[-1]).all(1)))
        if last or (rest and (rest[-1][list(keys)].to_numpy()[-1] != place[0]).any()):
            ready = [*rest, batch.iloc[:last]]
            rest = []
            yield pd.concat([x for x in ready if len(x)], ignore_index=True)
        rest.append(batch.iloc[last:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def in_blocks(rows: DataFrame, group: str, member: str, block: int, label: str) -> DataFrame:
    """Rows of groups of two or more, dealt so that every two members of a group meet and no task gets a whole large one.

    A group is cut into blocks of about ``block`` members.  A member of block i
    (column ``own``) meets block j in the piece (``low``, ``high``) = (min(i, j), max(i, j)).
    The rows are stored; ``discard`` takes the returned frame.
    """
    sizes = rows.groupBy(group).count().where("count > 1").select(group, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    placed = stored(rows.join(sizes, group).withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")), label)
    pieces = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pieces = pieces.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "other")
    _folders[pieces] = _folders[placed]
    return pieces


def met_blocks(batches: Iterator[pd.DataFrame], group: str) -> Iterator[tuple[int, pd.DataFrame, pd.DataFrame | None]]:
    """Group and both blocks of each piece, from batches sorted by group, ``low`` and ``high``.

    The second block is None where a block meets itself.
    """
    keys = [group, "low", "high"]
    for rows in complete_groups(batches, keys):
        place = rows[keys].to_numpy()
        borders = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(1)) + 1), len(rows)]
        for start, end in zip(borders, borders[1:], strict=False):
            piece, (key, low, high) = rows.iloc[start:end], place[start]
            left, right = (piece, None) if low == high else (piece[piece["own"] == low], piece[piece["own"] == high])
            if len(left) and (right is None or len(right)):
                yield int(key), left, right
