"""Document quality from how a published vocabulary splits a text.

Clean prose of a language takes a steady number of characters for each token,
few tokens that are single bytes, and tokens of a steady variety.  Symbol
strings, tables, shouting and garbled bytes leave that range.  For every
document three figures are taken from its whole text: characters per token,
share of tokens that are single bytes, and the tokens' entropy as a share of
its highest value.  A document is rejected when a figure lies outside the band
around its language's median; medians cover all documents of the language.

Plain rules come first: too few words, or too many words in repeated passages.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.bpe import PATTERN
from rillet.llm.common import BLANKS, only, stored, text_or_empty, tokenizer_file
from rillet.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# The vocabulary's split pattern fails on very long runs of blanks, so these are encoded in pieces.
BLANK_PIECE = 1000
LONG_BLANKS = re.compile(rf"(?<!\s)\s{{{BLANK_PIECE},}}")

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Bands around a language's median.  Short texts vary more, so each band widens with 1 / sqrt(tokens).
LEAST_CHARS_PER_TOKEN = 0.94
MOST_CHARS_PER_TOKEN = 1.35
MOST_BYTE_SHARE_ABOVE = 0.12
LEAST_ENTROPY = 0.55
WIDER_FOR_SHORT = 0.45

FIGURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double"
)

_ENCODINGS: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def _encoding(content: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and which of its ids are single bytes."""
    key = hash(content)
    if key not in _ENCODINGS:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line)}
        single = np.zeros(max(ranks.values()) + 1, bool)
        single[[i for token, i in ranks.items() if len(token) == 1]] = True
        encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
        _ENCODINGS[key] = encoding, single
    return _ENCODINGS[key]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words that stand in a window of ``window`` words found twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = codes[:n].copy()
    for i in range(1, window):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += codes[i : i + n]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.flatnonzero(np.isin(mixed, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[again] += 1
    edges[again + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: str) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def token_ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """Ids of a whole text; a blank before a word stays with the word."""
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        ids += encoding.encode_ordinary(text[at : run.start()])
        at = run.end() - 1
        for start in range(run.start(), at, BLANK_PIECE):
            ids += encoding.encode_ordinary(text[start : min(start + BLANK_PIECE, at)])
    return ids + encoding.encode_ordinary(text[at:])


def text_figures(text: str, encoding: tiktoken.Encoding, single: np.ndarray) -> tuple:
    """All figures of one text, in the order of ``FIGURES``."""
    words = text.encode().split()
    ids = np.sort(np.array(token_ids(text, encoding), np.int32))
    per_token = byte_share = entropy = 0.0
    if n := len(ids):
        borders = np.flatnonzero(ids[1:] != ids[:-1]) + 1
        counts = np.diff(borders, prepend=0, append=n)
        entropy = float(np.log2(n) - (counts * np.log2(counts)).sum() / n) / max(1.0, float(np.log2(n)))
        per_token, byte_share = len(text) / n, float(np.count_nonzero(single[ids]) / n)
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeated_words(words),
        len(ids),
        per_token,
        byte_share,
        entropy,
    )


def with_figures(docs: DataFrame, vocabulary: bytes, text: str = "text", to: str = "figures") -> DataFrame:
    """Add struct column ``to`` with the figures of each whole text (null: those of an empty text)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [part.split()[0] for part in FIGURES.split(", ")]

    @F.pandas_udf(FIGURES)
    def figures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding, single = _encoding(shared.value)
        for texts in batches:
            yield pd.DataFrame([text_figures(t, encoding, single) for t in texts], columns=names)

    return docs.withColumn(to, figures(text_or_empty(F.col(f"`{text}`"))))


def with_verdicts(measured: DataFrame, language: str = "lang", figures: str = "figures") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that hold ``figures``.

    Bands come from the medians of all rows of the same language that pass the
    plain rules; rows without a language form a group of their own.  ``measured``
    is read twice, so give a stored table.
    """
    f = lambda name: F.col(f"`{figures}`.`{name}`")
    failed = (f("n_words") < MIN_WORDS) | (100 * f("n_repeat_words") > MAX_REPEATED_PERCENT * f("n_words"))
    bands = (
        measured.where(~failed)
        .groupBy(F.col(f"`{language}`").alias("_band_language"))
        .agg(
            F.percentile_approx(f("chars_per_token"), 0.5, 1000).alias("_chars"),
            F.percentile_approx(f("byte_share"), 0.5, 1000).alias("_bytes"),
            F.percentile_approx(f("entropy"), 0.5, 1000).alias("_entropy"),
        )
    )
    wider = F.lit(WIDER_FOR_SHORT) / F.sqrt(F.greatest(f("n_tokens"), F.lit(1)))
    inside = (
        (f("chars_per_token") >= F.col("_chars") * (LEAST_CHARS_PER_TOKEN - wider))
        & (f("chars_per_token") <= F.col("_chars") * (MOST_CHARS_PER_TOKEN + wider))
        & (f("byte_share") <= F.col("_bytes") + MOST_BYTE_SHARE_ABOVE + wider)
        & (f("entropy") >= F.col("_entropy") * (LEAST_ENTROPY - wider))
    )
    return (
        measured.join(bands, F.col(f"`{language}`").eqNullSafe(F.col("_band_language")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(inside, F.lit(False)))
        .drop("_band_language", "_chars", "_bytes", "_entropy")
    )


def reject_poor_documents(docs: DataFrame, vocabulary: bytes | None = None) -> DataFrame:
    """The documents whose text passes the plain rules and the bands of its language, columns unchanged."""
    measured = stored(with_figures(docs, vocabulary or tokenizer_file(VOCABULARY), to="_figures"), "fertility")
    return with_verdicts(measured, figures="_figures").where("kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def quality_verdicts(spark: SparkSession, folder: str, vocabulary: bytes | None = None) -> DataFrame:
    """Figures and verdict of every document."""
    docs = only(read_table(spark, folder, "documents"), ["doc_id", "lang", "text"])
    measured = stored(with_figures(docs, vocabulary or tokenizer_file(VOCABULARY)).drop("text"), "fertility")
    return with_verdicts(measured).select(
        "doc_id",
        *[f"figures.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        "kept",
        *[f"figures.{name}" for name in ("n_tokens", "chars_per_token", "byte_share", "entropy")],
    )
