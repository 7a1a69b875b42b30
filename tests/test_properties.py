"""Random inputs against small row-at-a-time Python models of the same rules."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.plans import people as pp
from rillet.plans import sensor_alerts as sa
from rillet.plans import sensor_windows as sw

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def lateness_model(times, size, delay, lateness):
    out, seen = [], None
    for t in times:
        wm = None if seen is None else seen - delay
        last = (t // size) * size + size - 1
        out.append("on_time" if wm is None or wm < last else "accepted" if wm < last + lateness else "late")
        seen = t if seen is None else max(seen, t)
    return out


@SETTINGS
@given(st.lists(st.integers(0, 60_000), min_size=1, max_size=40), st.sampled_from([1, 97, 10**9]))
def test_lateness_matches_model(spark, times, width):
    df = spark.createDataFrame([(i * 10, 1, "s", t, 36.0) for i, t in enumerate(times)], "seq long, id int, name string, ts_ms long, temperature double")
    got = [r["class"] for r in sw.classify_lateness(df, 5000, 1000, 2000, width=width).orderBy("seq").collect()]
    assert got == lateness_model(times, 5000, 1000, 2000)


def jump_model(rows, threshold=1.0):
    prev, out = {}, []
    for seq, name, t in rows:
        p = prev.get(name)
        if p is not None and not math.isnan(p) and p != 0 and not math.isnan(t) and abs(t - p) > threshold:
            out.append((seq, p))
        prev[name] = t
    return out


temps = st.one_of(st.floats(30, 40, allow_nan=False), st.just(0.0), st.just(float("nan")))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), temps), min_size=1, max_size=40), st.sampled_from([7, 10**9]))
def test_jump_alerts_match_model(spark, rows, width):
    data = [(i * 3, 1, n, i * 1000, t) for i, (n, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, id int, name string, ts_ms long, temperature double")
    df = df.withColumn("arrived", F.timestamp_millis("ts_ms"))
    got = sorted((r.seq, r.prev_temperature) for r in sa.jump_alerts(df, width=width).collect())
    assert got == sorted(jump_model([(s, n, t) for s, _, n, _, t in data]))


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 2)), min_size=1, max_size=25),
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 2), st.sampled_from(["a", "b", None])), max_size=25),
    st.sampled_from([3_000_000, 10**12]),
)
def test_latest_label_matches_model(spark, facts, updates, width):
    people = spark.createDataFrame(
        [(i, 1, "p", c, "addr", 1.0, t) for i, (t, c) in enumerate(facts)],
        "seq long, id int, name string, code int, address string, price double, t long",
    ).withColumn("event_ts", F.timestamp_seconds("t")).drop("t")
    ups = spark.createDataFrame(
        [(100 + i, c, lab, t) for i, (t, c, lab) in enumerate(updates)] or [(0, 0, None, 0)],
        "seq long, code int, label string, t long",
    ).withColumn("update_ts", F.timestamp_seconds("t")).drop("t")
    if not updates:
        ups = ups.where("false")
    got = {r.seq: r.label for r in pp.latest_label(people, ups, width=width).collect()}
    for i, (t, c) in enumerate(facts):
        cands = [(ut, 100 + j, lab) for j, (ut, uc, lab) in enumerate(updates) if uc == c and ut <= t]
        assert got[i] == (max(cands)[2] if cands else None)


def session_model(facts, updates, gap):
    rows = sorted([(t, 0, i, c) for i, (t, c) in enumerate(facts)] + [(t, 1, 100 + j, c) for j, (t, c) in enumerate(updates)],
                  key=lambda r: (r[3], r[0], r[1], r[2]))
    pairs, session, last = set(), {}, {}
    sid = {}
    for t, side, seq, c in rows:
        if c not in last or t - last[c] > gap:
            session[c] = session.get(c, 0) + 1
        last[c] = t
        sid[(side, seq)] = (c, session[c])
    for (side, seq), key in sid.items():
        if side == 0:
            pairs |= {(seq, useq) for (s2, useq), k2 in sid.items() if s2 == 1 and k2 == key}
    return pairs


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 2)), min_size=1, max_size=15),
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 2)), min_size=1, max_size=15),
    st.sampled_from([2_000_000, 10**12]),
)
def test_session_join_matches_model(spark, facts, updates, width):
    people = spark.createDataFrame(
        [(i, 1, "p", c, "addr", 1.0, t) for i, (t, c) in enumerate(facts)],
        "seq long, id int, name string, code int, address string, price double, t long",
    ).withColumn("event_ts", F.timestamp_seconds("t")).drop("t")
    ups = spark.createDataFrame(
        [(100 + j, c, "L", t) for j, (t, c) in enumerate(updates)], "seq long, code int, label string, t long"
    ).withColumn("update_ts", F.timestamp_seconds("t")).drop("t")
    got = {(r.seq, r.update_seq) for r in pp.session_join(people, ups, gap_us=1_000_000, width=width).collect()}
    assert got == session_model(facts, updates, 1)
