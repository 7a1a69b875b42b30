"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The encoder walks a word once.  An Aho-Corasick automaton gives the longest
token that starts at each byte; the walk takes it if the token may stand after
the one before it, tries its next shorter prefix otherwise, and steps back when
none is left.  Two tokens may stand side by side exactly if merging their
joined bytes by rank gives the same two tokens again; a table remembers the
answers.  A split in which every neighbouring pair is allowed is the one that
merging the whole word would give, and positions that led nowhere are marked,
so time grows linearly even for words of many thousand characters.

The decoder keeps all tokens' bytes in one array with an offset table and
copies each token's range.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from rillet.llm.common import only, text_or_empty, tokenizer_file
from rillet.sources.tables import read_table

# The published split pattern of this family of vocabularies.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Letters and signs outside these ranges may belong to newer Unicode tables than PATTERN's.
SETTLED = regex.compile(r"[\x00-\u0557\u2000-\u2069\u3000-\u30FF\u4E00-\u9FA5]*")

# Answers that a Python worker keeps: about 10 MB each.
REMEMBERED_WORDS = 1 << 16
REMEMBERED_PAIRS = 1 << 17


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, and its byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class Encoder:
    """Encoder for one vocabulary file in the tokenizers JSON form."""

    def __init__(self, content: bytes) -> None:
        data = json.loads(content)
        letters = byte_letters()
        vocabulary = data["model"]["vocab"]
        self.ids = {bytes(letters[c] for c in token).decode("latin-1"): i for token, i in vocabulary.items()}
        self.lengths = [0] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            self.lengths[i] = len(token)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (vocabulary[left], vocabulary[right])
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], pair)
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.shorter = {
            i: next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None)
            for t, i in self.ids.items()
        }
        self.matcher = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.matcher.add_word(token, i)
        self.matcher.make_automaton()
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.allowed: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that form the right (1) or left (0) edge of ``token`` while it is merged, each with the rank that ends it."""
        found = [(token, float("inf"))]
        while token in self.parts:
            ended = self.rank[self.parts[token]]
            token = self.parts[token][side]
            found.append((token, ended))
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens.

        It does unless some merge across the border comes before both of its
        parts are used up; of equal merges the leftmost is done first.
        """
        known = self.allowed.get((left, right))
        if known is None:
            rights = self.edge(right, 0)
            known = not any(
                (rank := self.rank.get((a, b))) is not None and rank < a_ends and rank <= b_ends
                for a, a_ends in self.edge(left, 1)
                for b, b_ends in rights
            )
            if len(self.allowed) >= REMEMBERED_PAIRS:
                self.allowed.clear()
            self.allowed[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given as one character for each byte."""
        lengths, allowed, size = self.lengths, self.allowed, len(word)
        longest: list[int | None] = [None] * size
        # Matches come in the order of their ends, so the last one from a start is the longest.
        for end, i in self.matcher.iter(word):
            longest[end + 1 - lengths[i]] = i
        ids: list[int] = []
        at, dead, candidate = 0, bytearray(size + 1), longest[0]
        while True:
            while candidate is not None:
                if not dead[at + lengths[candidate]]:
                    if not ids:
                        break
                    known = allowed.get((ids[-1], candidate))
                    if known or (known is None and self.compatible(ids[-1], candidate)):
                        break
                candidate = self.shorter[candidate]
            if candidate is None:
                dead[at] = 1
                candidate = ids.pop()
                at -= lengths[candidate]
                continue
            ids.append(candidate)
            at += lengths[candidate]
            if at == size:
                return ids
            candidate = longest[at]

    def packed_word(self, word: str) -> bytes:
        ids = self.encode_word(word.encode().decode("latin-1"))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= 40:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            self.words[word] = packed
        return packed

    def split(self, text: str) -> list[str]:
        """The words that are merged separately."""
        if SETTLED.fullmatch(text):
            return PATTERN.findall(text)
        return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        known, out, at = self.words.get, [], 0
        specials = self.special_pattern.finditer(text) if self.special_pattern else ()
        pieces = [(m.start(), m.end(), self.special[m.group()]) for m in specials]
        for start, end, special in [*pieces, (len(text), len(text), None)]:
            out += [known(w) or self.packed_word(w) for w in self.split(text[at:start])]
            if special is not None:
                out.append(np.array([special], "<u4").tobytes())
            at = end
        return b"".join(out)


class Decoder:
    """Decoder for the same files: the bytes of all tokens in one array, with an offset table."""

    def __init__(self, content: bytes) -> None:
        data = json.loads(content)
        letters = byte_letters()
        tokens = {i: bytes(letters[c] for c in token) for token, i in data["model"]["vocab"].items()}
        tokens |= {x["id"]: x["content"].encode() for x in data["added_tokens"]}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.blob = np.frombuffer(b"".join(ordered), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in ordered])]).astype(np.int64)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
        out = []
        for at in range(0, len(packed), 1 << 20):
            ids = np.frombuffer(packed[at : at + (1 << 20)], "<u4").astype(np.int64)
            starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
            ends = np.cumsum(lengths)
            take = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
            out.append(self.blob[take].tobytes())
        return b"".join(out).decode("utf-8", "replace")


_CODERS: dict[tuple[type, int], Encoder | Decoder] = {}


def _coder(kind: type, content: bytes) -> Encoder | Decoder:
    """One encoder or decoder for each vocabulary and Python worker."""
    key = kind, hash(content)
    if key not in _CODERS:
        _CODERS[key] = kind(content)
    return _CODERS[key]


def encode_documents(docs: DataFrame, vocabulary: bytes, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add column ``to``: the text's token ids as packed little-endian unsigned 32-bit integers.

    A null text counts as empty and gives no ids.  All other columns stay; a
    column that is already called ``to`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _coder(Encoder, shared.value)
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return docs.withColumn(to, encode(text_or_empty(F.col(f"`{text}`"))))


def decode_documents(docs: DataFrame, vocabulary: bytes, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add column ``to``: the text that the packed token ids of column ``ids`` stand for (null: empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = _coder(Decoder, shared.value)
        for packed in batches:
            yield pd.Series([decoder.decode(p) if p else "" for p in packed], dtype=object)

    return docs.withColumn(to, decode(F.col(f"`{ids}`")))


def token_digests(spark: SparkSession, folder: str, vocabulary: bytes | None = None) -> DataFrame:
    """Encode and decode every document; return token counts with digests of the ids and of the decoded text."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.json")
    docs = only(read_table(spark, folder, "documents"), ["doc_id", "text"])
    encoded = encode_documents(docs, vocabulary).drop("text")
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
