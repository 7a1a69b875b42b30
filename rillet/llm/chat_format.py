r"""Chat conversations as training text, with the spans that a model learns from.

A turn is written as ``<turn>role``, the text, and ``</turn>``, each on lines of
their own.  Inside a text, ``<turn>`` and ``</turn>`` get a backslash in front, so
only real borders start a line with them unescaped and every text can be read
back exactly.  In a role, backslashes, line breaks and ``<`` are escaped.

Texts are assembled by column: the lengths of all segments of a batch give their
places, and numpy copies headers, texts and footers into one buffer that becomes
the Arrow column.  Texts are shuffled once, to bring conversations together; a
conversation is streamed, and one of more than ``PART_BYTES`` comes out in
several parts, cut between turns.

Null roles and texts count as empty.  Turns are ordered by turn, null first,
equal ones by content; repeated rows are turns of their own.  Rows without a
conv_id form one conversation without an id.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import only

PART_BYTES = 32 << 20
COPY_BYTES = 1 << 20
OPEN, CLOSE = b"<turn>", b"</turn>"
FOOTER = b"\n" + CLOSE + b"\n"
LEARNED_ROLE = "assistant"

ESCAPED = re.compile(rb"\\(</?turn>)")
ROLE_ESCAPES = {"\\": "\\\\", "\n": "\\n", "<": "\\<"}
CONTINUATIONS = bytes(range(0x80, 0xC0))

FORMATTED = "conv_id long, part int, formatted string, loss array<struct<start: long, end: long>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def copy_segments(out: np.ndarray, to: np.ndarray, source: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
    """Copy segments of ``source`` to their places in ``out`` through index arrays of bounded size."""
    pieces = -(-length // COPY_BYTES)
    row = np.repeat(np.arange(len(length)), pieces)
    skip = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * COPY_BYTES
    to, start, length = to[row] + skip, start[row] + skip, np.minimum(length[row] - skip, COPY_BYTES)
    group = np.cumsum(length) // COPY_BYTES
    for part in np.split(np.arange(len(length)), np.flatnonzero(np.diff(group)) + 1):
        size = length[part]
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(to[part], size) + inner] = source[np.repeat(start[part], size) + inner]


def string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column without nulls, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    borders = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), borders


def control_strings(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the texts hold ``<turn>`` or ``</turn>``, and the number of the text of each place."""
    at = np.flatnonzero(data[borders[0] : borders[-1]] == OPEN[0]) + borders[0]
    text = np.searchsorted(borders[:-1], at, "right") - 1
    found = np.zeros(len(at), bool)
    for mark in (OPEN, CLOSE):
        inside = np.flatnonzero(at + len(mark) <= borders[text + 1])
        equal = data[at[inside, None] + np.arange(len(mark))] == np.frombuffer(mark, np.uint8)
        found[inside[equal.all(1)]] = True
    return at[found], text[found]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer: its bytes, the borders of the turns, and where each turn's text starts and ends."""
    n = len(texts)
    coded = roles.dictionary_encode()
    headers = [OPEN + role.translate(str.maketrans(ROLE_ESCAPES)).encode() + b"\n" for role in coded.dictionary.to_pylist()]
    kind, sizes = coded.indices.to_numpy().astype(np.int64), np.array([len(h) for h in headers], np.int64)
    header = sizes[kind]
    data, borders = string_buffers(texts)
    cuts, owner = control_strings(data, borders)
    text = np.diff(borders) + np.bincount(owner, minlength=n)
    turns = np.concatenate([[0], np.cumsum(header + text + len(FOOTER))])
    text_start = turns[:-1] + header

    # Texts fall into segments at their control strings; each of those moves what follows by its backslash.
    row = np.concatenate([np.arange(n), owner])
    start = np.concatenate([borders[:-1], cuts])
    escaped = np.repeat([0, 1], [n, len(cuts)])
    order = np.lexsort((escaped, start, row))
    row, start, escaped = row[order], start[order], escaped[order]
    last = np.append(row[1:] != row[:-1], True)
    end = np.where(last, borders[row + 1], np.append(start[1:], 0))
    moved = np.cumsum(escaped)
    moved -= moved[np.searchsorted(row, row)]
    to = text_start[row] + start - borders[row] + moved

    out = np.empty(turns[-1], np.uint8)
    copy_segments(out, turns[:-1], np.frombuffer(b"".join(headers), np.uint8), (np.cumsum(sizes) - sizes)[kind], header)
    copy_segments(out, to, data, start, end - start)
    out[to[escaped == 1] - 1] = ord("\\")
    copy_segments(out, text_start + text, np.frombuffer(FOOTER, np.uint8), np.zeros(n, np.int64), np.full(n, len(FOOTER)))
    return out, turns, text_start, text_start + text


def conversation_starts(rows: pa.Table) -> np.ndarray:
    """Positions where another conversation than that of the row before starts."""
    ids = rows.column("conv_id").combine_chunks()
    missing, number = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    return np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (missing[1:] != missing[:-1])))


def parts(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[tuple[int, pa.Table]]:
    """Rows of whole conversations, or of a piece of a long one, with the part number of the first conversation."""
    held, number, current = None, 0, None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        first = rows.column("conv_id")[0].as_py()
        if held is None and first != current:
            number = 0
        current = rows.column("conv_id")[-1].as_py()
        rows = rows if held is None else pa.concat_tables([held, rows])
        last = int(conversation_starts(rows)[-1])
        if last:
            yield number, rows.slice(0, last)
            number, rows = 0, rows.slice(last)
        held = rows
        if rows.column("text").nbytes >= part_bytes:
            yield number, rows
            number, held = number + 1, None
    if held is not None:
        yield number, held


def formatted_rows(number: int, rows: pa.Table) -> pa.RecordBatch:
    """One row for each conversation in ``rows``."""
    rows = rows.combine_chunks()
    roles, texts = (rows.column(c).combine_chunks() for c in ("role", "text"))
    out, turns, text_start, text_end = assemble(roles, texts)
    starts = conversation_starts(rows)
    borders = turns[np.append(starts, len(rows))].astype(np.int32)
    formatted = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(out)])
    learned = np.flatnonzero(pa.compute.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False))
    base = turns[starts][np.searchsorted(starts, learned, "right") - 1]
    spans = pa.StructArray.from_arrays([text_start[learned] - base, text_end[learned] - base], ["start", "end"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, np.append(starts, len(rows))).astype(np.int32)), spans)
    numbers = np.zeros(len(starts), np.int32)
    numbers[0] = number
    ids = rows.column("conv_id").combine_chunks().take(pa.array(starts))
    return pa.RecordBatch.from_arrays([ids, pa.array(numbers), formatted, loss], ["conv_id", "part", "formatted", "loss"])


def format_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The training text of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, part (0, or counting on where a long conversation is cut),
    formatted, and loss: the byte spans of ``formatted`` that hold assistant
    texts.  The parts of a conversation follow each other in one partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in parts(batches, part_bytes):
            yield formatted_rows(number, rows)

    rows = only(turns, ["conv_id", "turn", "role", "text"]).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Roles and texts of a formatted conversation, as they were before formatting."""
    out = []
    for turn in formatted.split(FOOTER)[:-1]:
        role, text = turn[len(OPEN) :].split(b"\n", 1)
        role = re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], role) if b"\\" in role else role
        out.append((role, plain(text)))
    return out


def plain(text: bytes) -> bytes:
    """A formatted text, or a span of it, without the backslashes of formatting."""
    return ESCAPED.sub(rb"\1", text)


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: their turns, what lies under the loss spans, and sizes.

    Takes the rows as :func:`format_conversations` returns them.  ``turns_sha256``
    covers role, line break, text and line break of every turn, ``loss_sha256`` and
    ``loss_chars`` the assistant texts one after the other.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current = [], None
        for batch in batches:
            for conv, part, text, loss in zip(*[batch.column(i) for i in range(4)], strict=True):
                if part.as_py() == 0:
                    done += [current] if current else []
                    current = [conv.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                raw = text.as_buffer().to_pybytes()
                for role, content in read_turns(raw):
                    current[1] += 1
                    current[2].update(b"%b\n%b\n" % (role, content))
                for span in loss.as_py():
                    learned = plain(raw[span["start"] : span["end"]])
                    current[3] += len(learned.translate(None, CONTINUATIONS))
                    current[4].update(learned)
                current[5] += len(raw.translate(None, CONTINUATIONS))
            yield finished(done)
            done = []
        yield finished([current] if current else [])

    def finished(rows: list[list]) -> pa.RecordBatch:
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        kinds = [pa.string() if c.endswith("string") else pa.int64() for c in DIGESTS.split(", ")]
        values = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in row] for row in rows]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in values], kind) for i, kind in enumerate(kinds)], names)

    return formatted.select("conv_id", "part", "formatted", "loss").mapInArrow(digest, DIGESTS)
