"""Result columns of the jobs over a folder of documents, against plain Python.  All texts are made up for the tests."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from rillet.llm import bpe, mixing, repeats, shingle_join
from tests.llm.test_corpus_operators import prose

BIG = (1 << 60) + 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with one documents table: four sources, copies, empty texts, a null id beside a very large one."""
    draw = random.Random(6)
    rows = [(i, prose(i, draw.choice([3, 30, 150, 400])), draw.choice(["a", "b", "ä", None])) for i in range(150)]
    rows += [(200, rows[4][1], "a"), (BIG, rows[5][1], "b"), (None, rows[5][1], "b"), (201, None, "a"), (202, "", None)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{path}/documents.parquet")
    return str(path), rows


def test_digests_of_token_ids_round_trip(spark, folder):
    path, rows = folder
    got = {r.doc_id: r.decoded_sha256 for r in bpe.token_digests(spark, path).collect()}
    assert got == {i: hashlib.sha256((text or "").encode()).hexdigest() for i, text, _ in rows}


def model_rates(documents, target):
    """Rates that meet the target, with the multiplier found by bisection."""
    def rate(size, tilt):
        prior = -0.5 * max(0, round(math.log2(256 / max(size, 1))))
        return 2 / (1 + math.exp(-(prior + tilt)))

    low, high = -50.0, 50.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(s * rate(s, middle) for s in documents) < target else (low, middle)
    return {s: rate(s, low) for s in documents}


def test_mix_prefers_long_documents_and_meets_its_targets(spark, folder):
    path, rows = folder
    got = mixing.mixed_sources(spark, path).collect()
    assert sorted(r.size for r in got) == sorted(len((text or "").split()) for _, text, _ in rows)
    for source in ("a", "b", "ä", None):
        own = [r for r in got if r.source == source]
        total = sum(r.size for r in own)
        assert {r.source_size for r in own} == {total}
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
        if own[0].target < 2 * total:
            rates = model_rates([r.size for r in own], own[0].target)
            assert all(abs(r.rate - rates[r.size]) < 1e-5 for r in own)
            assert len({round(x, 6) for x in rates.values()}) > 2


def test_a_null_id_leaves_large_ids_whole(spark, folder):
    path, rows = folder
    linked = shingle_join.linked_documents(spark, path).collect()
    assert len(linked) == len(rows)
    found = {r.doc_id: r.component_id for r in linked}
    assert found[BIG] == 5 and found[200] == 4 and found[None] is None
    cut = {r.doc_id: r for r in repeats.repeated_strings_report(spark, path).collect()}
    long_copy = len(rows[5][1].encode()) >= 200
    assert (cut[BIG].n_removed == cut[BIG].n_bytes) == long_copy and cut[None].n_removed == 0
