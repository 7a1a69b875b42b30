"""Removal of long byte strings that occur more than once in a corpus.

Two places that share ``LEAST`` bytes also share the substring in them with the
smallest hash, their anchor.  So texts are compared only around anchors that
occur twice: everything that can belong to a shared string lies in the bytes
around the anchor, its context.  Equal contexts are told by their hashes alone.
Different contexts of one anchor come together in one task, which builds an
enhanced suffix array over them and scans it with a stack.  The common-prefix
intervals found this way, if the bytes to the left of their occurrences differ,
are the maximal repeats with all their occurrences.

Each task reports a context that it has met before only once, so a passage that
stands in very many documents stays small.  An anchor with very many different
contexts is not gathered at all: there, strings of ``LEAST`` bytes are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import complete_groups, only, stored, text_or_empty
from rillet.llm.hashing import RangeHashes, mixed
from rillet.sources.tables import read_table

LEAST = 200
ANCHOR = 64
WIDE = 20_000  # contexts of one anchor from which on they are no longer gathered
SPANS = "doc_id long, start long, end long"


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbouring values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of a text's anchors, and hash, start and end of each one's context."""
    if len(raw) < LEAST:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none.astype(np.uint64), none, none
    ranges, width = RangeHashes(raw), LEAST - ANCHOR + 1
    hashes = ranges.every(ANCHOR)
    least = sliding(hashes, width, np.minimum)
    # A place is an anchor if it is the smallest of any window that it lies in.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(sliding(padded, width, np.maximum) == hashes)
    start, end = np.maximum(at - (LEAST - ANCHOR), 0), np.minimum(at + LEAST, len(raw))
    return hashes[at], at, mixed(ranges.of(start, end) + (at - start).astype(np.uint64)), start, end


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint spans, in order, that cover the same bytes as the given ones; touching spans join."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.ones(len(start), bool)
    first[1:] = start[1:] > reach[:-1]
    return start[first], reach[np.append(np.flatnonzero(first)[1:] - 1, len(reach) - 1)] if len(start) else reach


def maximal_repeats(parts: list[bytes], least: int = LEAST) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats of at least ``least`` bytes within and between ``parts``.

    Yields the length and all occurrences, as places in the joined parts.  The
    suffix array holds only suffixes that begin with a string of ``least`` bytes
    found twice, not always after the same byte: no other can begin a maximal
    repeat.
    """
    joined = b"".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.repeat(np.cumsum(sizes), sizes)
    places = np.flatnonzero(ends - np.arange(len(joined)) >= least)
    if len(places) < 2:
        return
    before = np.frombuffer(b"\0" + joined[:-1], np.uint8).astype(np.int64)
    firsts = np.cumsum(sizes)[sizes > 0] - sizes[sizes > 0]
    before[firsts] = -1 - np.arange(len(firsts))  # nothing stands before a part, which is different each time
    hashes = RangeHashes(joined).every(least)[places]
    order = np.argsort(hashes, kind="stable")
    places, hashes = places[order], hashes[order]
    run = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    left = before[places]
    diverse = np.minimum.reduceat(left, run) != np.maximum.reduceat(left, run)
    borders = np.append(run, len(places))
    for i in np.flatnonzero(diverse):
        suffixes = sorted((joined[p : ends[p]], p) for p in places[borders[i] : borders[i + 1]].tolist())
        array = np.array([p for _, p in suffixes])
        common = [common_prefix(a, b, least) for (a, _), (b, _) in zip(suffixes, suffixes[1:], strict=False)]
        for length, low, high in prefix_intervals(common):
            own = before[array[low : high + 1]]
            if own.min() != own.max():
                yield length, array[low : high + 1]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, high = known, size
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals of a suffix array with a common prefix (length, first, last), inner ones first.

    ``common`` holds the common prefix of each suffix and the next one.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common, 0]):
        first = i
        while stack and stack[-1][0] > length:
            deeper, first = stack.pop()
            yield deeper, first, i
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def anchored(docs: DataFrame) -> DataFrame:
    """Anchors of all texts (doc_id, raw): anchor, context, doc_id, start, end, copied.

    A context met before in the same task is not reported again: its bytes come
    as spans without an anchor, and the first report is marked ``copied``.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [[np.zeros(0, t)] for t in ("u8", "u8", "i8", "i8", "i8")]
        for batch in batches:
            for doc, raw in zip(batch["doc_id"], batch["raw"], strict=True):
                anchor, at, context, start, end = anchors(raw)
                for column, values in zip(found, (anchor, context, np.full(len(at), doc, np.int64), start, end), strict=True):
                    column.append(values)
        anchor, context, doc, start, end = map(np.concatenate, found)
        both = mixed(context, 9) ^ anchor
        order = np.argsort(both, kind="stable")
        fresh = np.ones(len(both), bool)
        fresh[1:] = both[order][1:] != both[order][:-1]
        run = np.flatnonzero(fresh)
        copied = np.diff(np.append(run, len(both))) > 1
        one = order[run]
        yield pd.DataFrame(
            {
                "anchor": pd.array(anchor[one].view(np.int64), "Int64"),
                "context": context[one].view(np.int64),
                "doc_id": doc[one],
                "start": start[one],
                "end": end[one],
                "copied": copied,
            }
        )
        again = order[np.repeat(copied, np.diff(np.append(run, len(both))))]
        for doc_id, start_, end_ in spans_by_document(doc[again], start[again], end[again]):
            yield pd.DataFrame(
                {
                    "anchor": pd.array([None] * len(start_), "Int64"),
                    "context": np.int64(0),
                    "doc_id": doc_id,
                    "start": start_,
                    "end": end_,
                    "copied": True,
                }
            )

    return docs.mapInPandas(find, f"anchor long, context long, {SPANS}, copied boolean")


def spans_by_document(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merged spans of at least LEAST bytes, in one set of arrays for up to a few thousand documents."""
    order = np.argsort(doc, kind="stable")
    doc, start, end = doc[order], start[order], end[order]
    long = end - start >= LEAST
    doc, start, end = doc[long], start[long], end[long]
    if len(doc):
        # Documents are laid one after another with a gap, so all are merged at once.
        number = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])).astype(np.int64)
        shift = number * (int(end.max()) + 2)
        first, last = merged(start + shift, end + shift)
        owner = first // (int(end.max()) + 2)
        ids = doc[np.searchsorted(number, owner)]
        yield ids, first - owner * (int(end.max()) + 2), last - owner * (int(end.max()) + 2)


def shared_anchors(found: DataFrame) -> DataFrame:
    """Spans whose whole context occurs twice (no anchor), and contexts to compare (anchor, copied, wide)."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        rows = rows.iloc[np.lexsort((rows["context"], rows["anchor"].to_numpy(np.int64)))]
        anchor, context = rows["anchor"].to_numpy(np.int64), rows["context"].to_numpy()
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new_context = new_anchor | np.concatenate([[True], context[1:] != context[:-1]])
        group, kind = np.cumsum(new_anchor) - 1, np.cumsum(new_context) - 1
        known = rows["copied"].to_numpy(bool)
        again = (np.bincount(kind)[kind] > 1) | known
        kinds = np.bincount(group[new_context])[group]
        # A context that is covered already helps only to cover others, once.
        text = (kinds > 1) & new_context
        covered = rows[again & ~known][["doc_id", "start", "end"]]
        yield covered.assign(anchor=pd.array([None] * len(covered), "Int64"), copied=True, wide=False)
        yield rows[text][["doc_id", "start", "end", "anchor"]].assign(copied=again[text], wide=kinds[text] > WIDE)

    rows = found.where("anchor IS NOT NULL").repartition("anchor")
    return rows.mapInPandas(compare, f"{SPANS}, anchor long, copied boolean, wide boolean")


def with_contexts(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The bytes of each wanted span: anchor, doc_id, start, wide, bytes."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "end", "wide")).alias("spans"))
    spans = docs.join(lists, "doc_id").select("doc_id", "raw", F.explode("spans").alias("s"))
    return spans.select(
        "doc_id", "s.anchor", "s.start", "s.wide", F.substring("raw", F.col("s.start").cast("int") + 1, (F.col("s.end") - F.col("s.start")).cast("int")).alias("bytes")
    )


def joined_contexts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Document, start and bytes of the contexts, overlapping ones of a document joined, so no byte stands for itself twice."""
    doc_ids: list[int] = []
    starts: list[int] = []
    parts: list[bytearray] = []
    rows = rows.sort_values(["doc_id", "start"])
    for doc, start, raw in zip(rows["doc_id"].tolist(), rows["start"].tolist(), rows["bytes"], strict=True):
        if doc_ids and doc_ids[-1] == doc and start <= starts[-1] + len(parts[-1]):
            parts[-1] += raw[starts[-1] + len(parts[-1]) - start :]
        else:
            doc_ids.append(doc)
            starts.append(start)
            parts.append(bytearray(raw))
    return np.array(doc_ids), np.array(starts), [bytes(p) for p in parts]


def compared(contexts: DataFrame) -> DataFrame:
    """Spans covered by maximal repeats among the contexts of each anchor."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in complete_groups(batches, ["anchor"]):
            doc_ids, starts, parts = joined_contexts(rows)
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            firsts = np.cumsum(sizes) - sizes
            found = [(places, np.full(len(places), length)) for length, places in maximal_repeats(parts)]
            if found:
                places, lengths = (np.concatenate(x) for x in zip(*found, strict=True))
                owner = np.searchsorted(firsts, places, "right") - 1
                start = starts[owner] + places - firsts[owner]
                for doc, start_, end_ in spans_by_document(doc_ids[owner], start, start + lengths):
                    yield pd.DataFrame({"doc_id": doc, "start": start_, "end": end_})

    narrow = contexts.where("NOT wide").select("anchor", "doc_id", "start", "bytes")
    return narrow.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(scan, SPANS)


def counted(contexts: DataFrame) -> DataFrame:
    """Spans of LEAST bytes that occur twice among the contexts of anchors with very many of them."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, start, raw in zip(batch["doc_id"], batch["start"], batch["bytes"], strict=True):
                hashes = RangeHashes(raw).every(LEAST).view(np.int64)
                yield pd.DataFrame({"string": hashes, "doc_id": doc, "start": start + np.arange(len(hashes))})

    found = contexts.where("wide").select("doc_id", "start", "bytes").mapInPandas(strings, "string long, doc_id long, start long")
    places = stored(found.distinct(), "strings")
    again = places.groupBy("string").count().where("count > 1")
    return places.join(again, "string").select("doc_id", "start", (F.col("start") + LEAST).alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, spans): disjoint byte spans covered by strings of LEAST bytes that occur elsewhere too."""
    docs = docs.where("doc_id IS NOT NULL")
    found = stored(anchored(docs), "anchors")
    shared = stored(shared_anchors(found), "shared-anchors")
    contexts = stored(with_contexts(shared.where("anchor IS NOT NULL"), docs), "contexts")
    spans = found.where("anchor IS NULL").select("doc_id", "start", "end")
    spans = spans.union(shared.where("anchor IS NULL").select("doc_id", "start", "end")).union(compared(contexts))
    if not contexts.where("wide").isEmpty():
        spans = spans.union(counted(contexts))
    return spans.where(F.col("end") - F.col("start") >= LEAST).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """What is left of each text (doc_id, ``text``) without repeated strings.

    Texts are UTF-8 bytes, null counts as empty.  Returns doc_id, n_bytes, spans
    (start and end of each removed run) and kept (the other bytes).  A removed
    run may end inside a character.  Rows that repeat a doc_id must repeat its
    text; they are copies, so all strings long enough go from each.  Texts without
    a doc_id are compared with nothing and stay whole.
    """
    docs = docs.select("doc_id", text_or_empty(F.col(f"`{text}`")).cast("binary").alias("raw"))
    spans = stored(repeated_spans(docs), "repeated-spans")

    @F.pandas_udf("spans array<struct<start:long,end:long>>, kept binary")
    def cut(raws: pd.Series, lists: pd.Series) -> pd.DataFrame:
        runs, rests = [], []
        for raw, found in zip(raws, lists, strict=True):
            start, end = merged(*(np.array([s[k] for s in found], np.int64) for k in ("start", "end")))
            pairs = list(zip(start.tolist(), end.tolist(), strict=True))
            runs.append([{"start": a, "end": b} for a, b in pairs])
            rests.append(b"".join(raw[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(raw)], strict=True)))
        return pd.DataFrame({"spans": runs, "kept": rests})

    none = F.array().cast("array<struct<start:long,end:long>>")
    joined = docs.join(spans, "doc_id", "left")
    result = joined.withColumn("cut", F.when(F.col("spans").isNotNull(), cut("raw", F.coalesce("spans", none))))
    return result.select(
        "doc_id",
        F.octet_length("raw").cast("long").alias("n_bytes"),
        F.coalesce("cut.spans", none).alias("spans"),
        F.coalesce("cut.kept", "raw").alias("kept"),
    )


def repeated_strings_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its bytes, how many of them repeat in how many runs, and a digest of the rest."""
    kept = without_repeats(only(read_table(spark, folder, "documents"), ["doc_id", "text"]))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return kept.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
