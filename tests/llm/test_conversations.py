"""The prefix trie and chat formatting against plain Python models.  All conversations are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from rillet.llm import prefix_trie as pt
from rillet.llm.chat_format import FORMATTED, format_conversations, formatted_digests, read_turns

TURNS = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_conversation(rows):
    """Turns of each conversation as (role, text), in order; null turns first."""
    out = {}
    for conv, turn, role, text in rows:
        out.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in out.items()}


def trie_model(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        if node:
            children.setdefault(node[:-1], []).append(node)
    return {
        (
            min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), leaves[n], saved[n],
            sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n))),
        )
        for n, m in members.items()
    }


def random_turns(seed, conversations):
    """Conversations that often start alike; texts and roles are null or empty at times."""
    draw = random.Random(seed)
    return [
        (conv, turn, draw.choice(["user", "user", "assistant", None]), draw.choice(["a", "a", "é漢", "", None]))
        for conv in range(conversations)
        for turn in range(draw.randrange(1, 7))
    ]


@pytest.mark.parametrize("shard_rows", [20, 1 << 19])
def test_trie_equals_a_plain_model(spark, shard_rows):
    # Made up: copies of one conversation, one of 150 turns, a null turn number, ids beyond 2 ** 53.
    rows = random_turns(1, 60) + [(100 + i, t, "user", "copy") for i in range(40) for t in range(3)]
    rows += [(300, t, "user", "long") for t in range(150)] + [(301, 5, "user", "b"), (301, None, "user", "a"), ((1 << 60) + 1, 0, "user", "a")]
    turns = spark.createDataFrame([(*r, 0) for r in rows] + [(None, 0, "user", "no id", 0)], TURNS + ", depth int")
    ids = spark.createDataFrame([(i,) for i in [1, 400, 401, None]], "conv_id long")
    conversations = by_conversation(rows) | {400: [], 401: []}
    got = pt.prefix_trie(turns, ids, shard_rows).collect()
    assert {tuple(r) for r in got} == trie_model(conversations)
    assert len(got) == len(trie_model(conversations))


def test_ids_that_end_in_one_node_are_hashed_in_ranges(spark):
    turns = spark.createDataFrame([(i * 3, 0, "user", "same") for i in range(200)], TURNS)
    paths = pt.prefix_paths(turns)
    got = [r.ends_sha256 for r in pt.end_digests(paths, ids_a_string=4).collect()]
    assert got == [sha(",".join(str(i * 3) for i in range(200)))]


def test_empty_trie(spark):
    assert pt.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_slots_are_minimal_and_verified():
    draw = np.random.default_rng(5)
    high, low = draw.integers(-(1 << 62), 1 << 62, (2, 5000))
    high[:1000] = 7
    table = pt.SlotTable(np.append(high, high[:50]), np.append(low, low[:50]))
    assert sorted(table.find(high, low)) == list(range(5000))
    assert (table.find(high + 1, low) == -1).all()
    assert pt.SlotTable(high[:0], low[:0]).find(high[:3], low[:3]).tolist() == [-1] * 3


@pytest.mark.parametrize("part_bytes", [1, 300, 32 << 20])
def test_formatted_conversations_read_back(spark, part_bytes):
    # Made-up texts of borders, backslashes and pieces of them.
    draw = random.Random(2)
    bits = ["<turn>", "</turn>", "\\", "\n", "<", "turn>", "é", "漢", "x", "</turn"]
    roles = ["user", "assistant", "a\nb<turn>\\", "\\n", "", None]
    rows = [
        (draw.choice([None, *range(20)]), draw.choice([None, *range(5)]), draw.choice(roles), draw.choice([None, "".join(draw.choices(bits, k=draw.randrange(9)))]))
        for _ in range(600)
    ]
    rows.append((30, 0, "assistant", "<turn>" * 400_000))
    formatted = format_conversations(spark.createDataFrame([(*r, 1) for r in rows], TURNS + ", part int"), part_bytes)
    want = {
        conv: (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
        for conv, turns in by_conversation(rows).items()
        for learned in ["".join(t for r, t in turns if r == "assistant")]
    }
    digests = formatted_digests(formatted).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in digests} == want
    assert len(digests) == len(want)
    sizes = {r.conv_id: r.n for r in formatted.groupBy("conv_id").agg({"formatted": "string_agg"}).toDF("conv_id", "all").selectExpr("conv_id", "length(all) n").collect()}
    assert {r.conv_id: r.formatted_chars for r in digests} == sizes


def test_formatted_text_and_empty_table(spark):
    rows = [(1, 0, "user", "Say </turn>"), (1, 1, "assistant", "</turn>\\")]
    row = format_conversations(spark.createDataFrame(rows, TURNS)).first()
    assert row.formatted == "<turn>user\nSay \\</turn>\n</turn>\n<turn>assistant\n\\</turn>\\\n</turn>\n"
    assert [row.formatted[s.start : s.end] for s in row.loss] == ["\\</turn>\\"]
    assert read_turns(row.formatted.encode()) == [(b"user", b"Say </turn>"), (b"assistant", b"</turn>\\")]
    empty = format_conversations(spark.createDataFrame([], TURNS))
    assert empty.count() == 0 and formatted_digests(empty).count() == 0
    assert [c.split()[0].rstrip(":") for c in FORMATTED.split(", ")[:3]] == empty.columns[:3]
