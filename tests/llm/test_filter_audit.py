"""The filter audit against a document-at-a-time run of every order.  All texts are made up for the tests."""

import random
import re
from itertools import permutations

import pytest

from rillet.llm.filter_audit import audit_filters, count_words

WORDS = ["alpha", "beta", "Gamma", "DELTA", "e$psilon", "ζ", "#"]


def failures(text, seen):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": text in seen,
    }


def model(docs, labels):
    """All figures from running the filters over one document after the other."""
    seen, out, removed_by = set(), {}, {}
    for _, text, source in sorted(docs, key=lambda d: d[0]):
        text, part = text or "", source or ""
        fails = failures(text, seen)
        seen.add(text)
        good, toxic = labels.get(_, (0, 0))
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = out.setdefault((part, "".join(order), step), [0] * 6)
                if fails[name]:
                    row[3] += sum(fails.values()) == 1
                    if gone:
                        row[2] += 1
                    else:
                        row[1], row[4], row[5] = row[1] + 1, row[4] + (good == 1), row[5] + (toxic == 1)
                        removed_by[part, name] = removed_by.get((part, name), 0) + 1
                        gone = True
                row[0] += not gone
    return {k: (*v, removed_by.get((k[0], k[1][k[2] - 1]), 0)) for k, v in out.items()}


def test_equals_running_every_order(spark):
    draw = random.Random(3)
    texts = [" ".join(f"{draw.choice(WORDS[: draw.randint(1, 7)])}{draw.randrange(n)}" for _ in range(draw.choice([3, 210, 260]))) for n in [5, 400] * 20]
    texts += [*texts[:9], None, "", "", " \t ", "x " * 3000, "plain"]
    docs = [(i * 7 % 101, t, [None, "", "s1", "s2"][draw.randrange(4)]) for i, t in enumerate(texts)]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 101, 2)}
    rows = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, source string, good string, fails int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(rows, marks).collect()}
    assert got == model(docs, labels)


def test_empty_tables_and_rows_without_ids(spark):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = "doc_id long, text string, source string"
    assert audit_filters(spark.createDataFrame([], docs), marks).count() == 0
    copies = audit_filters(spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (3, "a", "t")], docs), marks)
    removed = {r.part: r.removed for r in copies.where("filter_order = 'EABCD' AND step = 1").collect()}
    assert removed == {"s": 2, "t": 0}


@pytest.mark.parametrize("piece", [1, 5, 1 << 20])
def test_words_of_long_texts_are_counted_in_pieces(piece):
    text = b"  one two\tone\n\nthree \x1c two\x0b\x0cone "
    assert count_words(text, piece) == (len(text.split()), len(set(text.split())))
    assert count_words(b" " * 100_000, piece if piece > 1 else 10) == (0, 0)
