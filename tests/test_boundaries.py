"""Boundary cases: thresholds, ties, zero seeds, window edges, session gaps,
lateness classes and window joins, on small rows built here."""

import time

from pyspark.sql import functions as F

from rillet.functions.text import trim_spaces
from rillet.operators.lateness import with_watermark_ms, lateness_class
from rillet.plans import people as pp
from rillet.plans import sensor_alerts as sa
from rillet.plans import sensor_quality as sq
from rillet.plans import sensor_windows as sw
from rillet.plans.lines import parse_lines
from rillet.plans.words import space_tokens

READING = "seq long, id int, name string, ts_ms long, temperature double"


def readings(spark, rows):
    df = spark.createDataFrame(rows, READING)
    return df.withColumn("arrived", F.timestamp_millis("ts_ms"))


def test_thresholds_keep_their_strictness(spark):
    r = readings(spark, [(i, 1, "s", i * 1000, t) for i, t in enumerate([36.0, 36.2, 36.4, 37.0, float("nan")])])
    routed = {x.seq: x.route for x in sq.route(r).collect()}
    assert [routed[i] for i in range(5)] == ["normals", "main", "main", "main", "normals"]
    screened = {x.seq: x.status for x in sq.screen(r).collect()}
    assert [screened[i] for i in range(5)] == ["normal", "abnormal", "abnormal", "abnormal", "normal"]


def test_ties_first_or_last_arrival(spark):
    r = readings(spark, [(1, 1, "s", 1000, 37.0), (2, 2, "s", 2000, 37.0)])
    first = sw.hottest_per_window(r).where("window_start = timestamp'1970-01-01 00:00:00'").first()
    last = sw.hottest_per_window(r, last_wins_ties=True).where("window_start = timestamp'1970-01-01 00:00:00'").first()
    assert (first.seq, last.seq) == (1, 2)


def test_zero_seed_wins_without_positive_values(spark):
    r = readings(spark, [(1, 1, "s", 1000, -3.0), (2, 1, "s", 2000, -1.0)])
    plain = sw.hottest_per_window(r).orderBy("window_start").first()
    seeded = sw.hottest_per_window(r, zero_seed=True).orderBy("window_start").first()
    assert plain.temperature == -1.0
    assert (seeded.seq, seeded.id, seeded.ts_ms, seeded.temperature) == (None, 0, 0, 0.0)


def test_tumbling_window_edge(spark):
    r = readings(spark, [(1, 1, "s", 4999, 36.0), (2, 1, "s", 5000, 36.0)])
    assert sw.temperature_stats(r, size_ms=5000).count() == 2


def test_session_gap_is_inclusive(spark):
    r = readings(spark, [(1, 1, "s", 0, 36.0), (2, 1, "s", 1000, 36.0), (3, 1, "s", 2001, 36.0)])
    got = sorted((x.n, x.session_start.timestamp() if hasattr(x.session_start, "timestamp") else x.session_start)
                 for x in sa.sessions(r, gap_ms=1000).collect())
    assert [n for n, _ in got] == [1, 2]
    rows = {x.n: x for x in sa.sessions(r, gap_ms=1000).collect()}
    assert rows[2].session_end == rows[2].session_start + __import__("datetime").timedelta(seconds=2)


def test_lateness_classes(spark):
    # event times 1, 6, 2, 8, 3 seconds in arrival order; 5 s windows, no delay, 2 s lateness
    r = readings(spark, [(i, 1, "s", t * 1000, 36.0) for i, t in enumerate([1, 6, 2, 8, 3])])
    got = {x.seq: x["class"] for x in sw.classify_lateness(r, 5000, 0, 2000).collect()}
    assert got == {0: "on_time", 1: "on_time", 2: "accepted", 3: "on_time", 4: "late"}
    counts = sw.counts_with_lateness(r, 5000, 2000).orderBy("window_start").collect()
    assert [(c.n, c.late_n) for c in counts] == [(2, 1), (2, 0)]


def test_watermark_ignores_the_row_itself(spark):
    r = readings(spark, [(1, 1, "s", 10_000, 36.0), (2, 1, "s", 3_000, 36.0), (3, 1, "s", 20_000, 36.0)])
    wm = {x.seq: x.wm_ms for x in with_watermark_ms(r, "ts_ms", ["seq"], 1000).collect()}
    assert wm == {1: None, 2: 9000, 3: 9000}
    assert lateness_class(F.lit(None).cast("long"), F.lit(5000), 0) is not None


def _people(spark, rows):
    df = spark.createDataFrame(rows, "seq long, id int, name string, code int, address string, price double, t long")
    return df.withColumn("event_ts", F.timestamp_millis("t")).drop("t")


def _updates(spark, rows):
    df = spark.createDataFrame(rows, "seq long, code int, label string, t long")
    return df.withColumn("update_ts", F.timestamp_millis("t")).drop("t")


def test_sliding_join_once_per_shared_window(spark):
    people = _people(spark, [(1, 1, "a", 7, "x", 1.0, 101_000), (2, 2, "b", 7, "x", 1.0, 103_000)])
    updates = _updates(spark, [(10, 7, "L", 100_000)])
    got = pp.sliding_join(people, updates).groupBy("seq").count().orderBy("seq").collect()
    assert [(g.seq, g["count"]) for g in got] == [(1, 3), (2, 2)]


def test_session_join_over_both_inputs(spark):
    people = _people(spark, [(1, 1, "a", 7, "x", 1.0, 100_000), (2, 2, "b", 7, "x", 1.0, 102_000), (3, 3, "c", 7, "x", 1.0, 110_000)])
    updates = _updates(spark, [(10, 7, "L", 101_000)])
    got = pp.session_join(people, updates, gap_us=1_000_000).collect()
    assert sorted(g.seq for g in got) == [1, 2]
    assert {(g.session_start.second, g.session_end.second) for g in got} == {(40, 43)}


def test_lookup_misses_and_duplicates(spark):
    people = _people(spark, [(1, 1, "a", 1, "x", 1.0, 0), (2, 2, "b", 9, "x", 1.0, 0)])
    labels = spark.createDataFrame([(1, "a", 1), (1, "b", 2)], "code int, label string, line_no long")
    inner = sorted((r.seq, r.label) for r in pp.code_join(people, labels).collect())
    assert inner == [(1, "a"), (1, "b")]
    assert {r.seq: r.label for r in pp.label_lookup(people, labels).collect()} == {1: "b", 2: "x"}


def test_broadcast_only_within_bounds(spark):
    from rillet.operators.joins import broadcast_if_small

    dim = spark.range(10).withColumnRenamed("id", "code")
    small = broadcast_if_small(dim)
    assert "ResolvedHint (strategy=broadcast)" in small._jdf.queryExecution().analyzed().toString()
    assert broadcast_if_small(dim, max_rows=5) is dim
    assert broadcast_if_small(dim, max_bytes=1) is dim


def test_long_blanks_inside_a_line_take_no_time(spark):
    # A made-up line with 1,000,000 blanks between two fields.
    lines = spark.createDataFrame([("f", 1, "7, a" + " " * 1_000_000 + "b ,\x00 1000\t, 36.5 "), ("f", 2, " " * 1_000_000)], "path string, line_no long, line string")
    start = time.monotonic()
    row = parse_lines(lines).where("line_no = 1").first()
    assert (row.id, row.ts_ms, row.temperature, row.name[0], row.name[-1]) == (7, 1000, 36.5, "a", "b")
    assert space_tokens(lines.where("line_no = 2")).count() == 0
    assert [r.n for r in lines.select(F.length(trim_spaces("line")).alias("n")).collect()][1] == 0
    assert time.monotonic() - start < 30
