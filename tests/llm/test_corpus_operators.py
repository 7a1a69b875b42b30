"""Corpus operators against brute force, exact round trips and held-out rows.  All texts are made up for the tests."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import bpe, fertility, language_id, mixing, quality_model, repeats, shingle_join, url_filter, vector_links
from rillet.llm.common import discard, in_blocks, stored, tokenizer_file, word_count
from rillet.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
SYLLABLES = {"xx": ["ba", "ko", "ri", "mun", "tel", "sa"], "yy": ["ött", "ël", "zy", "wen", "qu", "ish"]}


def prose(seed: int, words: int, lang: str = "xx") -> str:
    draw = random.Random(seed)
    out = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + 25]) + "." for i in range(0, words, 25))


def documents(spark, texts, **columns):
    rows = [(i, t, "xx", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({k: F.lit(v) for k, v in columns.items()})


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 120) for i in range(12)]
    edited = [t.replace(" ", " changed ", 1) for t in base[:4]]
    mixed = [base[5][:400] + prose(90, 60), prose(91, 60) + base[6][100:420], "é漢" * 300, "#" * 900]
    return [*base, *base[:3], *edited, *mixed, None, "", " \t\n", "one two three", "one two three", "Only", "x" * 5000]


def test_encoding_equals_the_published_tokenizer(spark, texts):
    content = tokenizer_file("byte_bpe_50k.json")
    reference = Tokenizer.from_str(content.decode())
    odd = ["<|endoftext|>a<|endoftext|>", "ab" * 3000, "it's  12\u0085  ²xᲀ", " " * 50, "a\0b"]
    docs = documents(spark, [*texts, *odd], token_ids="replaced")
    rows = bpe.decode_documents(bpe.encode_documents(docs, content), content).collect()
    for row in rows:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert bytes(row["token_ids"]) == np.array(ids, "<u4").tobytes()
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False) == (row["text"] or "")


def removed_by_brute_force(texts, least):
    raws = [(t or "").encode() for t in texts]
    counts = Counter(r[i : i + least] for r in raws for i in range(len(r) - least + 1))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - least + 1):
            if counts[raw[i : i + least]] > 1:
                gone[i : i + least] = True
        out.append(bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("wide", [repeats.WIDE, 1])
def test_repeated_strings_are_removed_exactly(spark, texts, monkeypatch, wide):
    monkeypatch.setattr(repeats, "WIDE", wide)
    kept = {r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeats(documents(spark, texts, spans="clash")).collect()}
    assert [kept[i] for i in range(len(texts))] == removed_by_brute_force(texts, repeats.LEAST)


def test_maximal_repeats_have_all_occurrences():
    parts = [b"xabcdey", b"zabcdew", b"qabcq"]
    found = {(length, tuple(sorted(places.tolist()))) for length, places in repeats.maximal_repeats(parts, 3)}
    assert found == {(5, (1, 8)), (3, (1, 8, 15))}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize(
    ("work", "steps"), [(shingle_join.near_duplicates, {"signatures", "groups"})]
)
def test_finished_steps_leave_no_files(spark, work, steps):
    def folders():
        return set(os.listdir(spark.conf.get("spark.checkpoint.dir")))

    before = folders()
    assert work(documents(spark, [prose(1, 60), prose(1, 60), prose(2, 60)])).count() > 0
    assert not steps & {name.rsplit("-", 1)[0] for name in folders() - before}


def test_parts_of_signatures_add_up_to_all_shared_ones(spark):
    rows = [(1, [5, -7, 8, 3]), (2, [-7, 8, 9]), (3, [8, 3, 10]), (4, None)]
    signed = spark.createDataFrame(rows, "doc_id long, signatures array<long>")
    parts = [{tuple(r) for r in shingle_join.shared_signatures(signed, i).collect()} for i in range(shingle_join.SLICES)]
    assert set().union(*parts) == {(-7, 1), (-7, 2), (8, 1), (8, 2), (8, 3), (3, 1), (3, 3)}
    assert sum(map(len, parts)) == 7 and all(len(p) < 7 for p in parts)


def test_dealt_groups_can_be_removed(spark):
    before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    pieces = in_blocks(spark.range(6).selectExpr("id % 2 AS pair", "id"), "pair", "id", 2, "dealt")
    assert pieces.count() > 6
    discard(pieces)
    assert set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == before


def test_plain_rules_and_bands(spark):
    vocabulary = tokenizer_file(fertility.VOCABULARY)
    good = [prose(i, 150) for i in range(20)]
    texts = [*good, good[0].replace(" ", "### "), "word " * 200, "few words", None, ""]
    docs = documents(spark, texts, figures=1)
    kept = fertility.reject_poor_documents(docs, vocabulary)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(20))


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 20)
    draw = np.random.default_rng(3)
    centre = draw.normal(size=16)
    rows = [centre + draw.normal(size=16) * 0.05 for _ in range(60)] + [draw.normal(size=16) for _ in range(60)]
    rows = [r.tolist() for r in rows] + [rows[0].tolist(), [0.0] * 16, None, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_links.near_duplicate_vectors(frame).collect()}
    usable = [i for i, r in enumerate(rows) if r and None not in r and np.isfinite(r).all() and any(r)]
    links = Counter()
    for a, b in combinations(usable, 2):
        if len(rows[a]) == len(rows[b]):
            x, y = np.array(rows[a]), np.array(rows[b])
            if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9:
                links[a] += 1
                links[b] += 1
    assert [found[i]["n_links"] for i in range(len(rows))] == [links[i] for i in range(len(rows))]
    assert {found[i]["component_id"] for i in range(60)} == {0} and not found[120]["kept"] and found[121]["kept"]


@pytest.mark.parametrize("blocks", [False, True])
def test_shingle_join_equals_brute_force(spark, texts, monkeypatch, blocks):
    if blocks:  # every group that stays open counts as large and is cut up
        monkeypatch.setattr(shingle_join, "LARGE_GROUP", 1)
        monkeypatch.setattr(shingle_join, "BLOCK", 4)
        monkeypatch.setattr(shingle_join, "RANDOM_CENTRES", 1)
    family = [prose(40, 60).split() for _ in range(14)]
    for i, words in enumerate(family):
        words[4 * i : 4 * i + 2] = [f"new{i}", "word"]
    draw = random.Random(8)
    far = [prose(41, 80).split() for _ in range(30)]  # some are linked with few others, some with none
    for i, words in enumerate(far):
        for at in draw.sample(range(80), 1 + i % 5):
            words[at] = f"far{i}"
    texts = [*texts, *(" ".join(w) for w in [*family, *far]), "a b c d e f g h", "A b c d e f g", "p q r s t u v w x", "z p q r s t u v w"]
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(documents(spark, texts, size=1)).collect()}
    assert [found[i] for i in range(len(texts))] == [(len(s), c) for s, c in zip(sets, least, strict=True)]
    kept = shingle_join.keep_one_of_each_group(documents(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(least))


def test_pairs_of_a_large_group_grow_with_its_documents(spark, monkeypatch):
    written = Counter()

    def counted(rows, label):
        out = stored(rows, label)
        written[label] = max(written[label], out.count())
        return out

    monkeypatch.setattr(shingle_join, "stored", counted)
    draw = random.Random(9)
    family = [prose(43, 80).split() for _ in range(120)]
    for i, words in enumerate(family):
        for at in draw.sample(range(80), 1 + i % 3):
            words[at] = f"own{i}"
    assert shingle_join.near_duplicates(documents(spark, [" ".join(w) for w in family])).count() == len(family)
    assert 0 < written["pairs"] < 3 * len(family)


def test_linked_sets_share_a_signature():
    draw, none = np.random.default_rng(5), np.zeros(0, np.uint64)
    for size in [*range(3, 60), 110, 130, 450, 1000]:
        tokens = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
        most = size // 4  # that many removed shingles leave a similarity of 0.75
        other = np.sort(draw.permutation(tokens)[most:])
        assert set(shingle_join.signatures(tokens, none)) & set(shingle_join.signatures(other, none))


def test_languages_are_told_apart_on_unseen_texts(spark):
    learned = [(lang, prose(i, 80, lang)) for i in range(20) for lang in SYLLABLES]
    model = language_id.learn(spark.createDataFrame(learned, "lang string, text string"))
    asked = [prose(99, 30, "xx"), prose(98, 30, "yy"), None, "", "123 --"]
    rows = language_id.with_language(documents(spark, asked, language="clash"), model).select("doc_id", "language.*").collect()
    assert [r["lang"] for r in sorted(rows)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    keys, _ = language_id.letter_sequences(["".join(SYLLABLES["xx"])])
    assert (model.costs(keys) > 0).all()


def test_rare_letter_sequences_stay_in_large_models(spark):
    learned = [("xx", "ba ko " * 50_000)] * 12 + [("xx", "zyqu")]
    model = language_id.learn(spark.createDataFrame(learned, "lang string, text string"))
    assert np.isin(language_id.letter_sequences(["zyqu"])[0], model.keys[-1]).all()


def test_mix_meets_targets_with_whole_copies(spark):
    draw = random.Random(4)
    sizes = [(i, source, draw.randint(0, 400)) for i, source in enumerate(draw.choices(["a", "b", "ä", None], [6, 1, 2, 1], k=900))]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    rows = mixing.mix(docs).collect()
    again = mixing.mix(docs.repartition(5)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in rows) == sorted((r["doc_id"], r["copies"]) for r in again)
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 400 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(s for _, _, s in sizes)) < 1e-3


def test_quality_scores_hold_on_unseen_texts(spark):
    texts = [prose(i, 90) if i % 2 else prose(i, 90).replace(" ", "%% ") for i in range(120)]
    measured = quality_model.with_statistics(documents(spark, texts, statistics=1))
    labelled = measured.where("doc_id < 100").select("statistics", (F.col("doc_id") % 2).alias("label"), (F.col("doc_id") % 5 == 4).alias("calibrate"))
    rows = quality_model.with_scores(measured.where("doc_id >= 100"), quality_model.train(labelled)).collect()
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in rows)
    empty = quality_model.train(labelled.where("false"))
    assert {r["score"] for r in quality_model.with_scores(quality_model.with_statistics(documents(spark, [None, ""])), empty).collect()} == {0.5}


def test_cascade_is_exact_in_one_pass_and_in_several(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = url_filter.cascades(keys, 8)
    for limit in (url_filter.BROADCAST_BYTES, 1000):
        asked = url_filter.with_membership(keys, "key", levels, 8, "found", limit)
        assert asked.count() == 20_000 and asked.where("found <> listed").isEmpty()


def test_hosts_paths_and_rules(spark):
    urls = ["HTTP://WWW.Example.com/en/1?q#f", "http://a.example.com/en/", "http://xexample.com/en/", "x.net/es/", None, "http://b.net?/es/", "http://b.net/es/2"]
    host, path = url_filter.host_and_path(F.col("url"))
    name, verdict = url_filter.longest_rule(host, path)
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(host, path, name, verdict).collect()
    assert [tuple(r) for r in rows] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("a.example.com", "/en/", "example.com/en/", "block"),
        ("xexample.com", "/en/", "com/", "allow"),
        ("", "", None, None),
        ("", "", None, None),
        ("b.net", "", None, None),
        ("b.net", "/es/2", "net/es/", "block"),
    ]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {i: 200 for i in range(200, 203)}


def test_long_runs_of_blanks(spark):
    texts = [prose(1, 100) + " " * 1_000_000 + prose(2, 100), "\n" * 1_000_000, *[prose(i, 200) for i in range(3, 9)]]
    docs = documents(spark, texts)
    figures = fertility.with_figures(docs, tokenizer_file(fertility.VOCABULARY)).orderBy("doc_id").select("figures.*").collect()
    assert [f.n_words for f in figures] == [len(t.split()) for t in texts]
    assert [r.n for r in docs.orderBy("doc_id").select(word_count().alias("n")).collect()] == [len(t.split()) for t in texts]
