"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles share at least
75 of 100 parts of their union.  Such sets of sizes r and s differ in at most
(r + s) / 7 shingles.  The universe of shingles is partitioned by hash into
segments, with a number of segments for each band of set sizes.  What a document
holds in one segment is a subset; its hash is a signature.  A difference spoils
one segment only, so among any chosen signatures of a document, one more than
the possible differences, at least one is shared by every linked document.
Very small sets differ in one shingle at most: they are one segment whose
signatures are the set and its neighbourhood of sets with one shingle removed.

Any order will do for choosing signatures as long as it is the same everywhere.
Cost decides it: subsets made only of shingles that stand in a large share of
all documents come last, so common passages bring no documents together unless
a document has nothing else.

Documents with a common signature are first compared with one document of the
group each.  Groups that fall into one component need no more comparisons; in
the others, documents of different components are compared by outlines, which
tell most differing sets apart.  Documents that outlines leave open, directly or
through others, form a family, and the whole shingle sets of a family decide.
Both comparisons run block by block within tasks, which report a link only if it
joins what they have not joined yet.  So no step writes more rows than documents
enter it, however many pairs of them are similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import complete_groups, discard, in_blocks, met_blocks, only, stored, text_or_empty
from rillet.llm.components import connected_components
from rillet.llm.hashing import RangeHashes, mixed
from rillet.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
SMALL_SET = 6  # up to this size, linked sets differ in one shingle at most
BAND_RATIO = 4
# A shingle is common when it stands in this share of all documents.  At most
# (mean set size) / COMMON_SHARE shingles are, so their list has a fixed bound.
COMMON_SHARE = 1 / 1000
COMMON_IN_PART = 4
RANDOM_CENTRES = 16
LARGE_GROUP = 200
BLOCK = 1000
SLICES = 4  # parts of the signatures that are grouped one after the other, which bounds the disk in use


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text."""
    raw = b" ".join(text.encode().lower().split())
    if not raw:
        return np.zeros(0, np.uint64)
    ends = np.append(np.flatnonzero(np.frombuffer(raw, np.uint8) == 32), len(raw))
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(SHINGLE_WORDS, len(ends))
    return np.unique(RangeHashes(raw).of(starts[: len(ends) - width + 1], ends[width - 1 :]))


def outline(tokens: np.ndarray) -> bytes:
    """A bit for each of about as many cells as the set has shingles: whether the cell holds an odd number."""
    cells = 1 << max(6, (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(a: bytes, b: bytes, size_a: int, size_b: int) -> bool:
    """False only if two outlines differ in more cells than linked sets of these sizes can."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) != len(y):  # halves of the larger one fold onto each other
        if len(x) > len(y):
            x = x[: len(x) // 2] ^ x[len(x) // 2 :]
        else:
            y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum()) * (100 + PERCENT) <= (100 - PERCENT) * (size_a + size_b)


def folded(outlines: pd.Series, words: int) -> np.ndarray:
    """Outlines of one length as rows of 64-bit words, folded to ``words`` of them."""
    cells = np.frombuffer(b"".join(outlines), np.uint64).reshape(len(outlines), -1)
    while cells.shape[1] > words:
        half = cells.shape[1] // 2
        cells = cells[:, :half] ^ cells[:, half:]
    return cells


class Outlines:
    """Outlines of documents of known set sizes, compared by position."""

    def __init__(self, outlines: pd.Series, sizes: np.ndarray) -> None:
        self.sizes, self.words = sizes, outlines.str.len().to_numpy(np.int64) // 8
        self.row = np.zeros(len(sizes), np.int64)
        self.cells: dict[tuple[int, int], np.ndarray] = {}  # by length and number of folds
        for words in np.unique(self.words).tolist():
            at = np.flatnonzero(self.words == words)
            self.row[at] = np.arange(len(at))
            for folds in (0, 1) if words > 1 else (0,):
                self.cells[words, folds] = folded(outlines.iloc[at], words >> folds)

    def allow(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether the documents at ``i`` and ``j``, whose sizes allow a link, may be linked."""
        out = np.zeros(len(i), bool)
        kinds = self.words[i] * (1 << 32) + self.words[j]
        for kind in np.unique(kinds).tolist():
            at, x, y = np.flatnonzero(kinds == kind), kind >> 32, kind & 0xFFFFFFFF
            cells = self.cells[x, int(x > y)][self.row[i[at]]] ^ self.cells[y, int(y > x)][self.row[j[at]]]
            apart = np.bitwise_count(cells).sum(1, dtype=np.int64)
            out[at] = apart * (100 + PERCENT) <= (100 - PERCENT) * (self.sizes[i[at]] + self.sizes[j[at]])
        return out


class Forest:
    """Links that join what earlier links have not joined."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def top(self, node: int) -> int:
        while (above := self.above.get(node, node)) != node:
            self.above[node] = node = self.above.get(above, above)
        return node

    def added(self, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        """Those of the links (a, b) that join two trees."""
        kept = []
        for link in zip(a.tolist(), b.tolist(), strict=True):
            x, y = map(self.top, link)
            if x != y:
                self.above[x] = y
                kept.append(link)
        return pd.DataFrame(kept, columns=["a", "b"], dtype="int64")


def met_in_pieces(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of documents that share a piece, lie in different components and have sizes that allow a link.

    The rows are whole pieces of ``in_blocks``, sorted by signature, ``low``,
    ``high`` and size.  As two documents of a piece's main component need no
    comparison, the others are compared with their neighbours at growing distance.
    """
    place = rows[["signature", "low", "high"]].to_numpy()
    borders = np.concatenate([[0], np.flatnonzero((place[1:] != place[:-1]).any(1)) + 1, [len(rows)]])
    piece = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    size, component, own = (rows[c].to_numpy(np.int64) for c in ("size", "component", "own"))
    whole = place[:, 1] == place[:, 2]
    order = np.lexsort((component, piece))
    first = np.flatnonzero(np.diff(component[order], prepend=-1) | np.diff(piece[order], prepend=-1))
    runs = np.diff(np.append(first, len(rows)))
    largest = np.lexsort((runs, piece[order][first]))
    main = component[order][first][largest[np.append(np.flatnonzero(np.diff(piece[order][first][largest])), len(first) - 1)]]
    outside = component != main[piece]
    for direction in (1, -1):
        at, step = np.flatnonzero(outside), 0
        while len(at):
            step += direction
            at = at[(at + step >= borders[piece[at]]) & (at + step < borders[piece[at] + 1])]
            at = at[100 * np.minimum(size[at], size[at + step]) >= PERCENT * np.maximum(size[at], size[at + step])]
            other = at + step
            met = (component[at] != component[other]) & (whole[at] | (own[at] != own[other]))
            if direction < 0:
                met &= ~outside[other]
            yield at[met], other[met]


def gathered(pairs: Iterator[tuple[np.ndarray, np.ndarray]], least: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer and larger arrays."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for some in pairs:
        held.append(some)
        size += len(some[0])
        if size >= least:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def links_of_piece(rows: pd.DataFrame, across: bool) -> pd.DataFrame:
    """Links (a, b) that join the components of a family's documents, as far as their shingle sets do.

    Columns are doc, size, component, own, outline and tokens; with ``across``,
    only documents of different blocks are compared.  In a large piece a few
    documents are compared with all others first, which joins most components;
    from then on only documents outside the main component are.
    """
    doc, size, group, own = (rows[c].to_numpy(np.int64) for c in ("doc", "size", "component", "own"))
    group = group.copy()
    sets = [np.frombuffer(x, np.uint64) for x in rows["tokens"]]
    outlines = Outlines(rows["outline"], size)
    links = []

    def join(i: int) -> None:
        fits = (group != group[i]) & (100 * np.minimum(size, size[i]) >= PERCENT * np.maximum(size, size[i]))
        at = np.flatnonzero(fits & (own != own[i]) if across else fits)
        for j in at[outlines.allow(np.full(len(at), i), at)].tolist():
            if group[j] != group[i]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= PERCENT * (size[i] + size[j] - shared):
                    links.append((doc[i], doc[j]))
                    group[group == group[j]] = group[i]

    if len(rows) > LARGE_GROUP:
        for i in np.linspace(0, len(rows) - 1, RANDOM_CENTRES, dtype=int):
            join(i)
    names, members = np.unique(group, return_counts=True)
    inside = int(np.flatnonzero(group == names[members.argmax()])[0])
    for i in range(len(rows)):
        if group[i] != group[inside]:
            join(i)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def bands(size: int) -> list[tuple[int, int]]:
    """Lower bounds and largest sizes of the bands in which a set of this size can meet a partner.

    A band belongs to the larger set of a pair, so a set also enters the next
    band if that begins within 4/3 of its size.
    """
    found = [(0, SMALL_SET)] if size <= SMALL_SET else []
    low = SMALL_SET + 1
    while 3 * low <= 4 * size:
        high = low * BAND_RATIO - 1
        if size <= high:
            found.append((low, high))
        low = high + 1
    return found


def signatures(tokens: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Signatures of one shingle set; linked sets have at least one in common."""
    out, size = [], len(tokens)
    for low, high in bands(size) if size else []:
        spread = mixed(tokens, 1 + low)
        if not low:
            whole = spread.sum(keepdims=True)
            out.append(mixed(np.concatenate([whole, whole - spread]), 2))
            continue
        needed = (size + min(high, 4 * size // 3)) * (100 - PERCENT) // (100 + PERCENT) + 1
        # Small bands give each shingle a segment of its own, so no set can run short of subsets.
        segment = mixed(tokens, 3) % np.uint64(high) if low > 100 else tokens
        order = np.argsort(segment, kind="stable")
        first = np.flatnonzero(np.diff(segment[order], prepend=segment[order[:1]] + np.uint64(1)))
        subsets = mixed(np.add.reduceat(spread[order], first), 4 + low)
        if len(subsets) > needed:
            rare = np.ones(size, bool)
            if len(common):
                at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
                rare = common[at] != tokens
            costly = ~np.logical_or.reduceat(rare[order], first)
            subsets = subsets[np.lexsort((subsets, costly))[:needed]]
        out.append(subsets)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def common_shingles(docs: DataFrame, documents: int) -> np.ndarray:
    """Sorted shingles that stand in at least COMMON_SHARE of all documents.

    Every partition counts all its shingles and reports those found several
    times, which any common one is in nearly every partition.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for at in range(0, len(texts), 500):
                keys_here, n_here = np.unique(np.concatenate([shingles(t) for t in texts[at : at + 500]]), return_counts=True)
                again = n_here > 1
                keys, place = np.unique(np.concatenate([keys, keys_here[again]]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n, n_here[again]]), len(keys)).astype(np.int64)
        yield pd.DataFrame({"key": keys.view(np.int64), "n": n})[n >= COMMON_IN_PART]

    counted = docs.select("text").mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    common = counted.where(F.col("n") >= max(COMMON_IN_PART, documents * COMMON_SHARE)).select("key").toPandas()
    return np.sort(common["key"].to_numpy(np.int64).view(np.uint64))


def signed_sets(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """For each document (doc_id, text): its set's size, the set's hash, outline and signatures.

    Copies of a set that one task has already met get no outline or signatures of
    their own; the set's hash ties them together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                sizes, keys, outlines, signed = [], [], [], []
                for text in rows["text"]:
                    tokens = shingles(text)
                    key = int(mixed(mixed(tokens, 5).sum(keepdims=True), len(tokens)).view(np.int64)[0]) if len(tokens) else None
                    signed.append(None if key is None or key in seen else signatures(tokens, shared.value).view(np.int64))
                    outlines.append(None if signed[-1] is None else outline(tokens))
                    seen.add(key)
                    sizes.append(len(tokens))
                    keys.append(key)
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].to_numpy(),
                        "n_shingles": sizes,
                        "set_key": pd.array(keys, "Int64"),
                        "outline": outlines,
                        "signatures": pd.Series(signed, dtype=object),
                    }
                )

    return docs.mapInPandas(sign, "doc_id long, n_shingles long, set_key long, outline binary, signatures array<long>")


def shared_signatures(signed: DataFrame, part: int) -> DataFrame:
    """Rows (signature, doc) of signatures that at least two documents have, for one of the SLICES parts of all signatures."""

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["signature"].to_numpy(), b["doc"].to_numpy()) for b in batches]
        if parts:
            signature, doc = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(signature)
            signature, doc = signature[order], doc[order]
            same = signature[1:] == signature[:-1]
            again = np.concatenate([same, [False]]) | np.concatenate([[False], same])
            yield pd.DataFrame({"signature": signature[again], "doc": doc[again]})

    rows = signed.where("signatures IS NOT NULL").select(F.explode("signatures").alias("signature"), F.col("doc_id").alias("doc"))
    rows = rows.where(F.pmod("signature", F.lit(SLICES)) == part)
    return rows.repartition("signature").mapInPandas(groups, "signature long, doc long")


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows (doc_id, tokens) with the packed shingle sets of the wanted documents (doc)."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).tobytes() for t in texts], dtype=object)

    texts = docs.join(wanted.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return texts.select("doc_id", packed("text").alias("tokens"))


def verified(pairs: DataFrame, outlines: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough.

    The sets themselves are fetched only for pairs whose outlines (doc, size,
    outline) leave it open.
    """

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        return pd.Series([may_be_similar(*x) for x in zip(a, b, size_a, size_b, strict=True)], dtype=bool)

    left = outlines.select(F.col("doc").alias("a"), F.col("size").alias("size_a"), F.col("outline").alias("outline_a"))
    right = outlines.select(F.col("doc").alias("b"), F.col("size").alias("size_b"), F.col("outline").alias("outline_b"))
    pairs = pairs.join(left, "a").join(right, "b").where(possible("outline_a", "outline_b", "size_a", "size_b"))
    pairs = stored(pairs.select("a", "b"), "open-pairs")
    sets = stored(shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc"))), "shingle-sets")

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right, strict=True):
            both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * shared >= PERCENT * (len(both) - shared))
        return pd.Series(out)

    a = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("tokens_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("tokens_b"))
    return pairs.join(a, "a").join(b, "b").where(similar("tokens_a", "tokens_b")).select("a", "b")


def open_groups(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Rows (signature, doc, size, component) of the signatures whose documents lie in several components."""
    placed = groups.join(components, groups["doc"] == components["node"], "left").select(
        "signature", "doc", "size", F.coalesce("component", "doc").alias("component")
    )
    placed = stored(placed, "placed")
    split = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_rows = stored(placed.join(split.select("signature"), "signature", "left_semi"), "open-groups")
    discard(placed)
    return open_rows


def possible_links(rows: DataFrame, outlines: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all documents of different components whose common signature, sizes and outlines allow a link."""
    blocks = in_blocks(rows, "signature", "doc", BLOCK, "blocks")
    piece = ["signature", "low", "high"]
    dealt = blocks.join(outlines.select("doc", "outline"), "doc").repartition(*piece).sortWithinPartitions(*piece, "size")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = Forest()
        for met in complete_groups(batches, piece):
            doc, known = met["doc"].to_numpy(np.int64), Outlines(met["outline"], met["size"].to_numpy(np.int64))
            for pairs in gathered(met_in_pieces(met)):
                i, j = (x[known.allow(*pairs)] for x in pairs)
                yield forest.added(doc[i], doc[j])

    pairs = stored(dealt.mapInPandas(compare, "a long, b long").distinct(), "pairs")
    discard(blocks)
    return pairs


def links_within_families(families: DataFrame, components: DataFrame, outlines: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join the components of each family (node, component) as far as whole shingle sets do."""
    known = components.select(F.col("node").alias("doc"), F.col("component").alias("known"))
    rows = families.select(F.col("node").alias("doc"), F.col("component").alias("family")).join(known, "doc", "left")
    rows = rows.select("doc", "family", F.coalesce("known", "doc").alias("component"))
    sets = stored(shingle_sets(docs, rows.select("doc")).withColumnRenamed("doc_id", "doc").join(outlines, "doc"), "shingle-sets")
    blocks = in_blocks(rows, "family", "doc", BLOCK, "blocks")
    piece = ["family", "low", "high"]
    dealt = blocks.join(sets, "doc").repartition(*piece).sortWithinPartitions(*piece, F.xxhash64("doc"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, left, right in met_blocks(batches, "family"):
            yield links_of_piece(left if right is None else pd.concat([left, right]), right is not None)

    links = stored(dealt.mapInPandas(compare, "a long, b long"), "found")
    discard(blocks, sets)
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of each document (doc_id, text) under links of similar shingle sets.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach.  A document without words, null text included, has an empty set and
    is linked with nothing; with fewer than five words its whole text is one
    shingle.  Rows that repeat a doc_id must repeat its text.  Rows without a
    doc_id are compared with nothing and have no component.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(shingles(t)) for t in texts], dtype="int64")

    docs = only(docs, ["doc_id", "text"]).withColumn("text", text_or_empty())
    unnamed = docs.where("doc_id IS NULL").select("doc_id", count("text").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    docs = docs.where("doc_id IS NOT NULL")
    signed = stored(signed_sets(docs, common_shingles(docs, docs.count())), "signatures")
    classes = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("size"), F.max("outline").alias("outline")
    )
    classes = stored(classes, "set-classes")
    members = stored(
        signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").select("doc_id", "n_shingles", "first", "size"),
        "classes",
    )
    outlines = classes.select(F.col("first").alias("doc"), "size", "outline")
    # From here on one document stands for all with the same set.
    sets = members.select(F.col("doc_id").alias("doc"), "first", "size")
    slices = [
        stored(shared_signatures(signed, i).join(sets, "doc").select("signature", F.col("first").alias("doc"), "size").distinct(), "groups")
        for i in range(SLICES)
    ]
    groups = reduce(DataFrame.union, slices)
    discard(signed)

    centres = groups.groupBy("signature").agg(F.min("doc").alias("centre"), F.min_by("size", "doc").alias("centre_size"))
    fits = "100 * least(size, centre_size) >= 75 * greatest(size, centre_size)"
    stars = groups.join(centres, "signature").where(f"doc <> centre AND {fits}").groupBy("doc", "centre").count()
    nearest = stars.groupBy("doc").agg(F.max_by("centre", F.struct("count", -F.col("centre"))).alias("centre"))
    first_links = stored(verified(stored(nearest.select(F.col("centre").alias("a"), F.col("doc").alias("b")), "pairs"), outlines, docs), "found")
    components = connected_components(first_links)
    rest = open_groups(groups, components)
    discard(*slices)
    families = connected_components(possible_links(rest, outlines))
    discard(rest)
    found = connected_components(first_links.union(links_within_families(families, components, outlines, docs)))

    reached = members.join(found, members["first"] == found["node"], "left")
    return reached.select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")).unionByName(unnamed)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of smaller doc_id, columns unchanged.

    Rows are told apart by a stored number, so documents without an id are
    compared like others; they come after those with one.  Repeated rows of a
    kept document leave one row.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    # A document without words is a near-duplicate of nothing but its own repeated rows.
    wordless = F.col("n_shingles") == 0
    group = [F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc_id")), F.when(wordless & F.isnull("doc_id"), F.col("_row"))]
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(found, "_row").groupBy(*[g.alias(f"g{i}") for i, g in enumerate(group)]).agg(first)
    return rows.join(kept.select(F.col("first._row").alias("_row")), "_row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
