"""The trie of conversation prefixes: how much of a corpus could be stored or computed once.

Every distinct sequence of first turns is a node, from the empty one at the top.
Conversations that start alike share its nodes, so the trie tells how many
tokens of prefixes repeat, and where.

A node is known by a 128-bit digest of its turns.  Spark counts the members of
each node, and the smallest member owns it.  Sums over subtrees come from shards
of whole conversations: a shard enumerates the distinct digests on its paths, a
minimal perfect hash gives each one a slot in flat arrays, and figures of the
nodes owned there go up through the parents' slots, deepest first.  A node that
lies in many shards adds up their sums.  Every node is owned once, so nothing
counts twice, and a first turn or conversation with a third of all copies is
spread over all shards.  A shard holds the digests of its conversations, about a
hundred bytes a turn; only a single conversation is never cut.

A null role or text counts as empty.  Turns are ordered by turn, null first,
equal ones by content.  Repeated rows are turns of their own.  Rows without a
conv_id belong to no conversation and are left out.  Without conversations there
is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import only, stored

SHARD_ROWS = 1 << 19
IDS_A_STRING = 16
ROOT = bytes(16)
NODE = ["high", "low"]
PATH = "conv_id long, depth int, high long, low long, up_high long, up_low long, bytes long, ends long"
SUMS = "high long, low long, conv_id long, depth int, up_high long, up_low long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Evenly spread 64-bit hashes of 64-bit keys."""
    x = keys + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class SlotTable:
    """A minimal perfect hash: the n distinct 128-bit digests given get the slots 0 to n - 1.

    On each level, keys that are alone in their cell get the next free slots and
    the others go on to the next level.  The table keeps the digest of each slot;
    two digests that fall on one 64-bit key start the table again with another seed.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        self.seed = 0
        while True:
            keys = self._keys(high, low)
            rest, first, at = np.unique(keys, return_index=True, return_inverse=True)
            if (high[first][at] == high).all() and (low[first][at] == low).all():
                break
            self.seed += 1
        self.size, self.levels, taken = len(rest), [], 0
        while len(rest):
            cells = (_mixed(rest, len(self.levels)) % np.uint64(2 * len(rest))).astype(np.int64)
            alone = np.bincount(cells, minlength=2 * len(rest)) == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
            taken += int(alone.sum())
            rest = rest[~alone[cells]]
        self.high, self.low = np.zeros((2, self.size), np.int64)
        slots = self._slots(keys[first])
        self.high[slots], self.low[slots] = high[first], low[first]

    def _keys(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return _mixed(high.astype(np.uint64) ^ _mixed(low.astype(np.uint64), self.seed), self.seed)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for number, level in enumerate(self.levels):
            slots[open_] = level[(_mixed(keys[open_], number) % np.uint64(len(level))).astype(np.int64)]
            open_ = open_[slots[open_] < 0]
        return slots

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that the table does not hold."""
        slots = self._slots(self._keys(high, low))
        return np.where((slots >= 0) & (self.high[slots] == high) & (self.low[slots] == low), slots, -1) if self.size else slots


def prefix_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and prefix of it, the empty one included.

    ``high`` and ``low`` are the prefix digest, ``up_high`` and ``up_low`` that of
    the prefix one turn shorter, ``bytes`` the size of the last text; ``ends`` is 1
    for the whole conversation.
    """

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, depth, digest = None, 0, ROOT
        for batch in batches:
            depths, digests, before = [], [], []
            for own in batch["digest"]:
                before.append(digest if own is not None else ROOT)
                depth, digest = (depth + 1, hashlib.md5(digest + own).digest()) if own is not None else (0, ROOT)
                depths.append(depth)
                digests.append(digest)
            rows = batch[["conv_id", "bytes"]].assign(depth=np.array(depths, "int32"))
            rows[NODE] = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            rows[["up_high", "up_low"]] = np.frombuffer(b"".join(before), "<i8").reshape(-1, 2)
            held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if len(held) > 1:
                ends = (held["conv_id"].to_numpy()[1:] != held["conv_id"].to_numpy()[:-1]).astype("int64")
                yield held.iloc[:-1].assign(ends=ends)
                held = held.iloc[-1:]
        if held is not None and len(held):
            yield held.assign(ends=np.int64(1))

    turns = only(turns, ["conv_id", "turn", "role", "text"]).where("conv_id IS NOT NULL")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        only(conversations, ["conv_id"]).where("conv_id IS NOT NULL")
    )
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat_ws("", F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(content)).alias("digest"), F.octet_length(text).cast("long").alias("bytes")
    )
    starts = ids.distinct().select(
        F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"),
        F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("bytes"),
    )
    ordered = rows.union(starts).repartition("conv_id").sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "digest")
    return ordered.mapInPandas(chain, PATH).select(*[c.split()[0] for c in PATH.split(", ")])


def shard_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtrees of one shard's nodes, of what the nodes owned in the shard bring.

    ``rows`` are path rows with ``n_convs`` 0, and owned nodes with their members.
    """
    high, low, depth = rows["high"].to_numpy(), rows["low"].to_numpy(), rows["depth"].to_numpy()
    table = SlotTable(high, low)
    slots = table.find(high, low)
    up = np.full(table.size, -1)
    up[slots] = np.where(depth > 0, table.find(rows["up_high"].to_numpy(), rows["up_low"].to_numpy()), -1)
    depths = np.zeros(table.size, "int32")
    depths[slots] = depth
    owned = rows["n_convs"].to_numpy() > 0
    own, at = rows[owned], slots[owned]
    columns = {}
    for name in ("conv_id", "up_high", "up_low", "n_convs"):
        columns[name] = np.zeros(table.size, np.int64)
        columns[name][at] = own[name]
    children, leaves, saved = np.zeros((3, table.size), np.int64)
    np.add.at(children, up[at[own["depth"] > 0]], 1)
    leaves[at] = own["n_convs"] == own["ends"]
    saved[at] = (own["n_convs"] - 1) * own["bytes"]
    by_depth = np.argsort(-depths, kind="stable")
    for nodes in np.split(by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1):
        if depths[nodes[0]] > 0:
            np.add.at(leaves, up[nodes], leaves[nodes])
            np.add.at(saved, up[nodes], saved[nodes])
    sums = pd.DataFrame({
        "high": table.high, "low": table.low, "depth": depths, **columns, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
    })
    mine = sums["n_convs"] > 0
    sums[["conv_id", "up_high", "up_low"]] = sums[["conv_id", "up_high", "up_low"]].astype("Int64").where(mine)
    brings = mine | (sums[["n_children", "n_leaves", "saved_tokens"]] > 0).any(axis=1)
    return sums[brings][[c.split()[0] for c in SUMS.split(", ")]]


def end_digests(paths: DataFrame, ids_a_string: int = IDS_A_STRING) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined in ranges of 2 ** ``ids_a_string`` first, so a task hashes
    strings of bounded size one after the other, however many copies end in one node.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for high, low, ids in zip(batch["high"], batch["low"], batch["ids"], strict=True):
                if (high, low) != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (high, low), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    strings = paths.where("ends = 1").groupBy(*NODE, F.shiftright("conv_id", ids_a_string).alias("range")).agg(ids.alias("ids"))
    ordered = strings.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return ordered.select(*NODE, "ids").mapInPandas(digest, "high long, low long, ends_sha256 string")


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, the smallest member of each node's parent (null at the top).

    Parents with over a thousandth of all nodes are fewer than a thousand, so
    they go to every task and their many children stay where they are.
    """
    owners = nodes.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.broadcast(owners.where(F.col("n_children") * 1000 > nodes.count()).drop("n_children"))
    up = ["up_high", "up_low"]
    below = nodes.where("depth > 0")
    rest = below.join(busy, up, "left_anti").join(owners.drop("n_children"), up)
    top = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.join(busy, up).unionByName(rest).unionByName(top)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name conversations that have no turn.
    Returns conv_id (smallest member) and depth, which name the node,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes at or below
    it), saved_tokens (UTF-8 bytes of texts at or below it that are copies of
    shared turns) and ends_sha256 (digest of the ids that end in it).
    """
    paths = stored(prefix_paths(turns, conversations), "prefix-paths")
    nodes = paths.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"), F.sum("ends").alias("ends"), *[F.min(c).alias(c) for c in ("conv_id", "depth", "up_high", "up_low", "bytes")]
    )
    both = paths.withColumn("n_convs", F.lit(0).cast("long")).unionByName(nodes)
    shards = max(1, -(-2 * paths.count() // shard_rows))
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")
    sums = both.groupBy(shard).applyInPandas(shard_sums, SUMS)
    added = sums.groupBy(*NODE).agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "up_high", "up_low", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
    )
    whole = with_parents(stored(added, "prefix-nodes")).join(end_digests(paths), NODE, "left")
    nobody = hashlib.sha256().hexdigest()
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
    )
