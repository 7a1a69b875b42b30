"""Language of a text, by character models with interpolated Kneser-Ney smoothing.

Each language has a model of the next letter given the three before it.  A text
goes to the language whose model spends the fewest bits for each letter.  A text
whose bits lie far above what is usual for its language is marked as rejected.

Texts are read as lower-case letters with one blank between words.  Four letters
are packed into one 64-bit key, so a model is a set of sorted key arrays with
the log-probabilities of all languages beside each key.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import only, runs_of_texts, stored, text_or_empty
from rillet.sources.tables import read_table

ORDER = 4
UNKNOWN = "und"
REJECTED_DEVIATIONS = 6.0

_LETTERS: list[np.ndarray] = []


def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter as a 16-bit code; 0 for what is no letter."""
    if not _LETTERS:
        table = np.zeros(0x110000, np.uint64)
        for point in range(0x110000):
            if unicodedata.category(char := chr(point))[0] == "L":
                low = ord(char.lower()[0])
                table[point] = low if low < 0x10000 else 1 + low % 0xFFFF
        _LETTERS.append(table)
    return _LETTERS[0]


def letter_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each letter or single blank of the texts: the key of the four last ones, and the text's number."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    codes, owner = letter_codes()[points], np.repeat(np.arange(len(texts)), lengths)
    first = np.ones(len(codes), bool)
    first[1:] = owner[1:] != owner[:-1]
    keep = codes != 0
    keep[1:] |= (codes[:-1] != 0) & ~first[1:]
    codes, owner = codes[keep], owner[keep]
    starts = np.searchsorted(owner, np.arange(len(texts)))
    place = np.arange(len(codes)) - starts[owner]
    keys = codes.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(codes)
        earlier[back:] = codes[:-back] if len(codes) > back else codes[:0]
        earlier[place < back] = 0
        keys |= earlier << np.uint64(16 * back)
    return keys, owner


def sequence_counts(docs: DataFrame) -> DataFrame:
    """Counts of letter sequences by language from rows (lang, text): lang, key, n.

    Every partition counts its own texts first.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for part in runs_of_texts(texts):
                    keys, n = np.unique(letter_sequences(texts[part])[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "key": keys.view(np.int64), "n": n})

    return docs.select("lang", "text").mapInPandas(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """Log2-probabilities of all languages, for each order from 1 to ``ORDER``.

    ``keys[k]`` holds the known sequences of k+1 letters and ``bits[k]`` their
    cost by language; ``contexts[k]`` and ``backoff[k]`` hold the cost of
    falling back from a context of k letters.
    """

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    bits: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    unseen: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def costs(self, wanted: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of the last letter of each sequence in each language."""
        if order == 0:
            return np.broadcast_to(self.unseen, (len(wanted), len(self.languages)))
        at, found = _lookup(self.keys[order - 1], wanted)
        out = self.bits[order - 1][at] if len(self.keys[order - 1]) else np.zeros((len(wanted), len(self.languages)), np.float32)
        if not found.all():
            missing = wanted[~found]
            shorter = missing & np.uint64((1 << 16 * (order - 1)) - 1)
            rest = self.costs(shorter, order - 1).copy()
            place, known = _lookup(self.contexts[order - 1], missing >> np.uint64(16))
            rest[known] += self.backoff[order - 1][place[known]]
            out[~found] = rest
        return out


def fit(counts: pd.DataFrame) -> LanguageModel:
    """Interpolated Kneser-Ney models from the counts of ``ORDER``-letter sequences (lang, key, n).

    Lower orders count the different letters before a sequence, not its
    occurrences.  The discount of each order follows from how many sequences
    were seen once and twice.
    """
    model = LanguageModel(sorted(counts["lang"].unique()))
    n_languages = len(model.languages)
    levels: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {k: [] for k in range(1, ORDER + 1)}
    for lang in model.languages:
        own = counts[counts["lang"] == lang]
        keys, n = own["key"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy(float)
        by_key = np.argsort(keys)
        keys, n = keys[by_key], n[by_key]
        levels[ORDER].append((keys, n))
        for k in range(ORDER - 1, 0, -1):
            keys, n = np.unique(keys & np.uint64((1 << 16 * k) - 1), return_counts=True)
            levels[k].append((keys, n.astype(float)))
    letters = len(np.unique(np.concatenate([keys for keys, _ in levels[1]]))) if n_languages else 1
    model.unseen = np.full(n_languages, np.log2(letters + 1), np.float32)
    for k in range(1, ORDER + 1):
        known = np.unique(np.concatenate([keys for keys, _ in levels[k]])) if n_languages else np.zeros(0, np.uint64)
        contexts = np.unique(known >> np.uint64(16))
        shorter = model.costs(known & np.uint64((1 << 16 * (k - 1)) - 1), k - 1)
        bits = np.zeros((len(known), n_languages), np.float32)
        backoff = np.zeros((len(contexts), n_languages), np.float32)
        place = np.searchsorted(contexts, known >> np.uint64(16))
        for column, (keys, n) in enumerate(levels[k]):
            once, twice = np.count_nonzero(n == 1), np.count_nonzero(n == 2)
            discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
            own = np.searchsorted(contexts, keys >> np.uint64(16))
            total = np.bincount(own, n, len(contexts))
            left = np.where(total > 0, discount * np.bincount(own, minlength=len(contexts)) / np.maximum(total, 1), 1.0)
            direct = np.zeros(len(known))
            direct[np.searchsorted(known, keys)] = (n - discount) / total[own]
            bits[:, column] = -np.log2(direct + left[place] * np.exp2(-shorter[:, column].astype(float)))
            backoff[:, column] = -np.log2(left)
        model.keys.append(known)
        model.bits.append(bits)
        model.contexts.append(contexts)
        model.backoff.append(backoff)
    return model


def learn(docs: DataFrame) -> LanguageModel:
    """Models of all languages in rows (lang, text).

    Rare letter sequences count too: discounts and the costs of unseen ones rest
    on them.  The driver holds the counts of all different sequences.
    """
    return fit(sequence_counts(docs).toPandas())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", to: str = "language") -> DataFrame:
    """Add struct column ``to``: lang, score (share of belief, 0 to 1) and bits for each letter.

    Texts without letters, null included, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: list[str]) -> pd.DataFrame:
        model = shared.value
        keys, owner = letter_sequences(texts)
        letters = np.bincount(owner[(keys & np.uint64(0xFFFF)) != 0], minlength=len(texts))
        n = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        if not model.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "bits": 0.0})
        costs = model.costs(keys)
        means = np.stack([np.bincount(owner, costs[:, j], len(texts)) / n for j in range(costs.shape[1])], 1)
        best = means.argmin(1)
        least = means.min(1)
        # Belief from the mean bits, as if every text had at most 64 letters: long texts would all get 1.
        weight = np.exp2(-(means - least[:, None]) * np.minimum(n, 64)[:, None])
        return pd.DataFrame(
            {
                "lang": np.where(letters > 0, np.array(model.languages, object)[best], UNKNOWN),
                "score": np.where(letters > 0, 1 / weight.sum(1), 0.0),
                "bits": np.where(letters > 0, least, 0.0),
            }
        )

    @F.pandas_udf("lang string, score double, bits double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            parts = [judge(texts[part]) for part in runs_of_texts(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": [], "bits": []})

    return docs.withColumn(to, predict(text_or_empty(F.col(f"`{text}`"))))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from learning.

    ``rejected`` marks texts whose bits exceed the usual of their language, as
    seen on the documents that were learned from, by six standard deviations.
    """
    docs = only(read_table(spark, folder, "documents"), ["doc_id", "lang", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    model = learn(docs.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL"))
    found = stored(with_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "language.*"), "languages")
    usual = (
        found.where("NOT held_out").groupBy("lang").agg((F.avg("bits") + REJECTED_DEVIATIONS * F.stddev_pop("bits")).alias("most_bits"))
    )
    return found.join(usual, "lang", "left").select(
        "doc_id",
        "held_out",
        F.col("lang").alias("lang_pred"),
        "score",
        "bits",
        F.coalesce(F.col("bits") > F.col("most_bits"), F.lit(False)).alias("rejected"),
    )
