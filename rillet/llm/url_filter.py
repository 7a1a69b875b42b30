"""Exact allow and block decisions for web addresses without a join.

Rules name a host and a path; the longest one that fits decides.  For a corpus
with a known set of addresses the blocked ones fit in a cascade of Bloom
filters: the first filter holds the blocked keys, the second the other keys that
the first one lets through by mistake, the third the blocked keys that the
second one lets through, and so on until no mistake is left.  A key's verdict is
the parity of the level at which it is first refused.  For every key of the
corpus this is exact, in a few bits for each blocked key.

Keys are dealt into shards by hash and each shard's cascade is built by one
task.  Cascades are broadcast while their measured size stays below a limit;
beyond it the shards are applied in several passes, each within the limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import only, stored
from rillet.sources.tables import read_table


class Rule(NamedTuple):
    """``host`` with its subdomains, for addresses whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

SHARD_KEYS = 500_000
BROADCAST_BYTES = 64 << 20
FALSE_SHARE = (2**-8, 0.5)  # of the first filter, and of those after it
MOST_LEVELS = 64


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; nulls if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def probes(keys: np.ndarray, level: int, count: int, size: int) -> np.ndarray:
    """Bit positions of each 64-bit key in the filter of a level, one row for each probe."""
    mixed = keys ^ np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    low, high = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
    return np.stack([(low + np.uint64(i) * high) % np.uint64(size) for i in range(count)])


class Level(NamedTuple):
    """One Bloom filter of a cascade."""

    count: int
    size: int
    bits: bytes

    def holds(self, keys: np.ndarray, level: int) -> np.ndarray:
        bits, found = np.frombuffer(self.bits, np.uint8), np.ones(len(keys), bool)
        for at in probes(keys, level, self.count, self.size):
            found &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[Level]:
    """Filters that tell ``listed`` keys from ``others`` without a mistake."""
    levels: list[Level] = []
    inside, outside = np.unique(listed), np.unique(others)
    while len(inside):
        if len(levels) >= MOST_LEVELS:
            raise ValueError("two different addresses share one 64-bit key")
        share = FALSE_SHARE[min(len(levels), 1)]
        count = max(1, round(-np.log2(share)))
        size = max(64, int(len(inside) * count / np.log(2)) + 1)
        bits = np.zeros((size + 7) // 8 * 8, bool)
        bits[probes(inside, len(levels), count, size).ravel().astype(np.int64)] = True
        level = Level(count, size, np.packbits(bits, bitorder="little").tobytes())
        passed = outside[level.holds(outside, len(levels))]
        levels.append(level)
        inside, outside = passed, inside
    return levels


def in_cascade(levels: Sequence[Level], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: it is if the first level that refuses it is an odd one."""
    listed, open_keys = np.zeros(len(keys), bool), np.arange(len(keys))
    for i, level in enumerate(levels):
        held = level.holds(keys[open_keys], i)
        listed[open_keys[~held]] = i % 2 == 1
        open_keys = open_keys[held]
    listed[open_keys] = len(levels) % 2 == 1
    return listed


def cascades(universe: DataFrame, shards: int) -> DataFrame:
    """One row for each shard and level from the distinct keys of the corpus (key long, listed boolean)."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        values, listed = keys["key"].to_numpy(np.int64).view(np.uint64), keys["listed"].to_numpy(bool)
        levels = build_cascade(values[listed], values[~listed])
        return pd.DataFrame(
            {
                "shard": int(keys["shard"].iloc[0]),
                "level": range(len(levels)),
                "probes": [x.count for x in levels],
                "size": [x.size for x in levels],
                "bits": [x.bits for x in levels],
            }
        )

    dealt = universe.select(F.pmod("key", F.lit(shards)).cast("int").alias("shard"), "key", "listed")
    return dealt.groupBy("shard").applyInPandas(build, "shard int, level int, probes int, size long, bits binary")


def passes(levels: DataFrame, limit: int) -> list[list[int]]:
    """Shards grouped so that the filters of each group have at most ``limit`` bytes (a single shard is small by design)."""
    groups: list[list[int]] = []
    room = 0
    for row in levels.groupBy("shard").agg(F.sum(F.octet_length("bits")).alias("bytes")).orderBy("shard").toLocalIterator():
        if not groups or row["bytes"] > room:
            groups.append([])
            room = limit
        groups[-1].append(row["shard"])
        room -= row["bytes"]
    return groups


def with_membership(rows: DataFrame, key: str, levels: DataFrame, shards: int, to: str, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add boolean column ``to``: whether the row's ``key``, one of the corpus's keys, is listed."""
    context = rows.sparkSession.sparkContext

    def judged(part: DataFrame, group: list[int] | None) -> DataFrame:
        found: dict[int, list[Level]] = {}
        own = levels if group is None else levels.where(F.col("shard").between(group[0], group[-1]))
        for row in own.orderBy("shard", "level").toLocalIterator():
            found.setdefault(row["shard"], []).append(Level(row["probes"], row["size"], bytes(row["bits"])))
        shared = context.broadcast(found)

        @F.pandas_udf("boolean")
        def listed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                keys, out = batch.to_numpy(np.int64), np.zeros(len(batch), bool)
                shard = keys % shards
                for s in np.unique(shard):
                    own = np.flatnonzero(shard == s)
                    out[own] = in_cascade(shared.value.get(int(s), []), keys[own].view(np.uint64))
                yield pd.Series(out)

        return part.withColumn(to, listed(key))

    groups = passes(levels, limit)
    if len(groups) <= 1:
        return judged(rows, None)
    shard = F.pmod(key, F.lit(shards))
    borders = [-1, *[group[-1] for group in groups[:-1]], shards]
    parts = [judged(rows.where((shard > low) & (shard <= high)), g) for low, high, g in zip(borders, borders[1:], groups, strict=False)]
    return reduce(DataFrame.unionByName, parts)


def judged_pages(spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    The rules are applied once to each distinct address of the corpus; the
    pages then ask the cascade of blocked addresses.
    """
    pages = only(read_table(spark, folder, "pages"), ["page_id", "url"])
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("_key", F.xxhash64("host", "path"))
    name, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    blocked = F.coalesce(verdict == "block", F.lit(False))
    universe = stored(pages.select(F.col("_key").alias("key"), blocked.alias("listed")).distinct(), "addresses")
    shards = max(1, -(-universe.count() // SHARD_KEYS))
    levels = stored(cascades(universe, shards), "cascades")
    asked = with_membership(pages, "_key", levels, shards, "_blocked")
    return asked.select("page_id", "host", "path", name.alias("rule"), F.when(F.col("_blocked"), "block").otherwise("allow").alias("verdict"))
