"""Near-duplicate vectors by cross-polytope hashing.

Each table turns a unit vector a few times with random signs and a fast Hadamard
transform, and names the axis to which it then lies closest; several such names
make a bucket.  Close vectors often share a bucket.  A vector also enters the
bucket with its least certain name replaced by the runner-up, which saves
tables.  Within a bucket all cosines are computed in double precision, so no
link lies below the threshold; a pair counts in the first bucket that its vectors
share, so no pair has to be written down.

Equal vectors are compared once.  A bucket with many vectors is cut into blocks,
and each pair of blocks is a piece of work of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import in_blocks, met_blocks, only, stored
from rillet.llm.components import connected_components
from rillet.llm.hashing import mixed
from rillet.sources.tables import read_table

LEAST_COSINE = 0.9
TURNS = 3
BLOCK = 1500
SEED = 11
# A name is shared by two vectors at the threshold with about this probability.
SHARED_NAME = 0.72
MISSED = 0.005


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    size, step = rows.shape[1], 1
    while step < size:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), size)
        step *= 2
    return rows / np.sqrt(size)


def plan(vectors: int, dimensions: int) -> tuple[int, int]:
    """Names for each bucket, and tables, for a number of vectors.

    Buckets grow in number with the vectors, so that a bucket's expected size
    stays the same; tables make up for the lower chance to share a bucket.
    """
    axes = 2 * (1 << max(0, dimensions - 1).bit_length())
    names = max(2, round(math.log(max(vectors, 2)) / math.log(axes)))
    return names, math.ceil(math.log(MISSED) / math.log(1 - SHARED_NAME**names))


def buckets(vectors: np.ndarray, names: int, tables: int) -> np.ndarray:
    """Two bucket keys for each unit vector and table: the nearest one and its neighbour."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    random, out = np.random.default_rng(SEED), np.zeros((len(vectors), 2 * tables), np.uint64)
    at = np.arange(len(vectors))
    for table in range(tables):
        best, second, doubt = [], [], []
        for _ in range(names):
            turned = padded
            for _ in range(TURNS):
                turned = hadamard(turned * random.choice([-1.0, 1.0], size))
            strength = np.abs(turned)
            first = strength.argmax(1)
            top = strength[at, first]
            strength[at, first] = -1
            next_ = strength.argmax(1)
            best.append(2 * first + (turned[at, first] > 0))
            second.append(2 * next_ + (turned[at, next_] > 0))
            doubt.append(top - strength[at, next_])
        best, second = np.array(best), np.array(second)
        other = best.copy()
        weakest = np.array(doubt).argmin(0)
        other[weakest, at] = second[weakest, at]
        for k, chosen in enumerate((best, other)):
            key = np.full(len(vectors), table, np.uint64)
            for name in chosen:
                key = mixed(key * np.uint64(4 * size) + name.astype(np.uint64))
            out[:, 2 * table + k] = key
    return out


def unit(rows: pd.Series) -> np.ndarray:
    """Packed double vectors scaled to length one."""
    values = np.frombuffer(b"".join(rows), "<f8").reshape(len(rows), -1)
    scaled = values / np.abs(values).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def packed(vectors: DataFrame, column: str) -> DataFrame:
    """Usable vectors as packed doubles: rows (vec_id, vector, dimensions)."""
    value = F.col(f"`{column}`")
    usable = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(value, lambda x: x != 0)

    @F.pandas_udf("binary")
    def pack(rows: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(x, "<f8").tobytes() for x in rows], dtype=object)

    chosen = vectors.where(usable).select("vec_id", value.cast("array<double>").alias("value"))
    return chosen.select("vec_id", pack("value").alias("vector"), F.size("value").alias("dimensions"))


def with_buckets(classes: DataFrame, names: int, tables: int) -> DataFrame:
    """Add array column ``keys`` with the buckets of each packed vector."""

    @F.pandas_udf("array<long>")
    def keys(rows: pd.Series) -> pd.Series:
        parts = [buckets(unit(rows.iloc[i : i + 4096]), names, tables) for i in range(0, len(rows), 4096)]
        return pd.Series(list(np.concatenate(parts).view(np.int64)) if parts else [], dtype=object)

    return classes.withColumn("keys", keys("vector"))


def linked_in_bucket(key: int, left: pd.DataFrame, right: pd.DataFrame | None) -> pd.DataFrame | None:
    """Links counted in one bucket, or between two blocks of it, and each vector's component there."""
    rows = left if right is None else pd.concat([left, right], ignore_index=True)
    start = 0 if right is None else len(left)
    vectors, keys = unit(rows["vector"]), np.array(rows["keys"].tolist(), np.int64)
    cosines = vectors[: len(left)] @ vectors[start:].T
    a, b = np.nonzero(cosines >= LEAST_COSINE)
    b += start
    a, b = a[a < b], b[a < b]
    if not len(a):
        return None
    first = np.zeros(len(a), bool)
    for i in range(0, len(a), 1 << 16):
        x, y = keys[a[i : i + (1 << 16)]], keys[b[i : i + (1 << 16)]]
        shared = np.full(len(x), np.iinfo(np.int64).max)
        for column in range(y.shape[1]):
            hit = (x == y[:, column : column + 1]).any(1)
            shared = np.where(hit, np.minimum(shared, y[:, column]), shared)
        first[i : i + (1 << 16)] = shared == key
    copies, ids = rows["copies"].to_numpy(np.int64), rows["vec_id"].to_numpy(np.int64)
    links = np.bincount(a[first], copies[b[first]], len(rows)) + np.bincount(b[first], copies[a[first]], len(rows))
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            break
    touched = (links > 0) | (least != ids)
    return pd.DataFrame({"vec_id": ids, "links": links.astype(np.int64), "least": least})[touched]


def linked_classes(classes: DataFrame) -> DataFrame:
    """Rows (vec_id, links, least) from each bucket in which a vector has links."""
    members = classes.select("vec_id", F.explode(F.array_distinct("keys")).alias("bucket"))
    pieces = in_blocks(members, "bucket", "vec_id", BLOCK, "buckets")
    rows = pieces.join(classes.select("vec_id", "vector", "copies", "keys"), "vec_id")
    dealt = rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket, left, right in met_blocks(batches, "bucket"):
            if (found := linked_in_bucket(bucket, left, right)) is not None:
                yield found

    return dealt.mapInPandas(compare, "vec_id long, links long, least long")


def near_duplicate_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Links and component of every vector (vec_id, ``column``).

    Returns vec_id, n_links (other vectors at cosine 0.9 or more), component_id
    (the smallest vec_id that links reach) and kept (vec_id is that smallest
    one).  A vector that is null, empty, all zeros, or has a null or non-finite
    component has no links.  Vectors of different lengths are never linked.
    """
    vectors = vectors.select("vec_id", F.col(f"`{column}`"))
    usable = stored(packed(vectors, column), "vectors")
    results = []
    for row in usable.groupBy("dimensions").count().orderBy("dimensions").collect():
        names, tables = plan(row["count"], row["dimensions"])
        own = usable.where(F.col("dimensions") == row["dimensions"])
        # Doubles compare bit by bit here; -0.0 and 0.0 only make a class of their own.
        classes = own.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        results.append(linked_classes(stored(with_buckets(classes, names, tables), "classes")))
    same = usable.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    members = usable.join(same, "vector").select(F.col("vec_id").alias("_id"), "first", "copies").distinct()
    if results:
        found = results[0]
        for more in results[1:]:
            found = found.union(more)
        found = stored(found, "vector-links")
    else:
        found = vectors.sparkSession.createDataFrame([], "vec_id long, links long, least long")
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "_linked")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    placed = (
        members.join(totals, members["first"] == totals["_linked"], "left")
        .join(components, members["first"] == components["node"], "left")
        .select("_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
    )
    return vectors.select("vec_id").join(placed, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"),
    )


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every row of the embeddings table, whatever its label."""
    return near_duplicate_vectors(only(read_table(spark, folder, "embeddings"), ["vec_id", "embedding"]))
