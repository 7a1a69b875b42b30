"""Streams that compute as rows arrive: several batches, late rows, stops and restarts."""

import pytest
from pyspark.sql import functions as F

from rillet.plans import people as pp
from rillet.plans import sensor_alerts as sa
from rillet.plans import streams
from rillet.sources.landing import END_OF_INPUT, replay
from rillet.sources.tables import read_table
from rillet.streaming import batches
from rillet.streaming.joins import session_pairs_stream
from rillet.streaming.screening import SCREENING_TOTALS_SQL, screening_totals
from rillet.streaming.state import jump_alerts_stream
from tests.compare import assert_same


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_replay_keeps_the_order_across_batches(spark, tmp_path):
    rows = spark.range(500).select((F.col("id") * 37 % 251).alias("seq"), F.lit("x").alias("v")).repartition(5)
    stream = replay(rows, "seq", str(tmp_path / "in"), {"seq": -1}, batches=6)
    seen = []
    batches.run_until_done(stream, lambda df, _: seen.append(sorted(r.seq for r in df.collect())), str(tmp_path / "c"))
    assert len(seen) == 7 and seen[-1] == [-1]
    assert sum(seen[:-1], []) == sorted(r.seq for r in rows.collect())


def test_hottest_windows_hold_every_reading_in_time(spark, sf001):
    readings = {r.seq: r for r in read_table(spark, sf001, "sensor_readings").collect()}
    must, allowed, latest = {}, {}, None
    for _, r in sorted(readings.items()):
        if r.name is not None and r.temperature is not None and r.temperature == r.temperature:
            for start in (r.ts_ms // 5000 * 5000, r.ts_ms // 5000 * 5000 - 5000):
                allowed.setdefault((r.name, start), set()).add(r.seq)
                if latest is None or latest - 5000 < start + 10_000 - 1:
                    best = must.get((r.name, start))
                    if best is None or r.temperature > best.temperature:
                        must[r.name, start] = r
        latest = r.ts_ms if latest is None else max(latest, r.ts_ms)
    out = streams.hottest_reading_windows_stream(spark, sf001).withColumn("start", F.unix_millis("window_start")).collect()
    got = {(r.name, r.start): r for r in out}
    assert len(got) == len(out)
    assert must.keys() <= got.keys() <= allowed.keys()
    assert all(r.seq in allowed[k] and readings[r.seq].temperature == r.temperature for k, r in got.items())
    assert all(got[k].temperature >= r.temperature for k, r in must.items())
    assert all(got[k].seq <= r.seq for k, r in must.items() if got[k].temperature == r.temperature)


def test_jump_alerts_survive_a_failed_batch_and_redeliveries(spark, odd, tmp_path, monkeypatch):
    table = read_table(spark, odd, "sensor_readings")
    path, work = str(tmp_path / "in"), str(tmp_path / "work")
    middle = table.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    replay(table.where(F.col("seq") <= middle), "seq", path)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(path)
    real, calls = batches.batch_path, []

    def fail_once(root, batch_id):
        calls.append(batch_id)
        if calls.count(2) == 1 and batch_id == 2:
            raise OSError("stopped for the test")
        return real(root, batch_id)

    monkeypatch.setattr(batches, "batch_path", fail_once)
    with pytest.raises(Exception, match="stopped for the test"):
        batches.batch_results(jump_alerts_stream(stream, ttl_ms=1000), work)
    batches.batch_results(jump_alerts_stream(stream, ttl_ms=1000), work)
    assert calls.count(2) == 2
    # The rest lands later, together with readings that came before.
    table.where(F.col("seq") > middle - 500).coalesce(1).write.mode("append").parquet(path)
    got = batches.batch_results(jump_alerts_stream(stream, ttl_ms=1000), work)
    assert _rows(got) == _rows(sa.temperature_jump_alerts_ttl(spark, odd))


def _on_time(df, time):
    """Rows that are at most 5 seconds behind the latest time among smaller seqs."""
    latest, kept = None, []
    for r in sorted(set(df.collect()), key=lambda r: r.seq):
        if latest is None or (latest - r[time]).total_seconds() < 5:
            kept.append(r)
        latest = r[time] if latest is None else max(latest, r[time])
    return df.sparkSession.createDataFrame(kept, df.schema)


@pytest.mark.parametrize("step", [0.05, 0.4])
def test_session_join_equals_the_table_join(spark, tmp_path, step):
    # Made-up records a fraction of a second apart; every 25th runs back by 20 seconds, every 40th is delivered twice.
    def table(n, shift, columns):
        rows = [(i, i % 7 % 3, i * step + shift - (20 if i % 25 == 24 else 0)) for i in range(n) for _ in range(1 + (i % 40 == 39))]
        df = spark.createDataFrame(rows, "seq long, code int, at double")
        return df.select("seq", "code", F.timestamp_seconds("at").alias(columns[0]), *[F.lit(None).cast(t).alias(c) for c, t in columns[1:]])

    people = table(300, 100, ["event_ts", ("id", "int"), ("name", "string"), ("address", "string"), ("price", "double")])
    updates = table(200, 101.03, ["update_ts", ("label", "string")])
    left = replay(people, "seq", str(tmp_path / "p"), {"code": 0, "event_ts": END_OF_INPUT}, batches=7)
    right = replay(updates, "seq", str(tmp_path / "u"), {"code": 0, "update_ts": END_OF_INPUT}, batches=5)
    pairs = session_pairs_stream(left, right, "code", "event_ts", "update_ts")
    kept = []

    def on_batch(df, _):
        kept.extend((r.left.seq, r.right.seq) for r in df.collect())

    query = batches.run_until_done(pairs, on_batch, str(tmp_path / "c"))
    every = {(r.seq, r.update_seq) for r in pp.session_join(people.distinct(), updates.distinct()).collect()}
    least = {(r.seq, r.update_seq) for r in pp.session_join(_on_time(people, "event_ts"), _on_time(updates, "update_ts")).collect()}
    assert least and len(kept) == len(set(kept))
    assert least <= set(kept) <= every
    # Only the session of the closing rows is left in the state.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_session_join_keeps_one_state_row_for_a_busy_key(spark, tmp_path):
    # Made-up rows of one code, each in a session of its own, but for every tenth, which has a partner.
    rows = spark.range(2000).select(F.col("id").alias("seq"), F.lit(1).alias("code"), F.timestamp_seconds(F.col("id") * 3).alias("at"))
    partners = rows.where("seq % 10 = 0")
    last = {"code": 0, "at": END_OF_INPUT}
    sides = [replay(df, "seq", str(tmp_path / name), last, batches=2) for name, df in (("a", rows), ("b", partners))]
    seen = []
    query = batches.run_until_done(
        session_pairs_stream(*sides, "code", "at", "at"), lambda df, _: seen.extend((r.left.seq, r.right.seq) for r in df.collect()), str(tmp_path / "c")
    )
    assert sorted(seen) == [(i, i) for i in range(0, 2000, 10)]
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 2


def test_joined_stream_has_the_columns_of_the_table_join(spark, sf001):
    got = streams.people_window_join_stream(spark, sf001)
    assert _rows(got) == _rows(pp.people_session_window_join(spark, sf001).select(got.columns))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_screening_counters_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(streams.screening_counters_stream(spark, folder), folder, SCREENING_TOTALS_SQL)


def test_screening_counters_after_a_restart_with_old_lines(spark, tmp_path):
    path, work = str(tmp_path / "in"), str(tmp_path / "work")

    def land(*rows):
        df = spark.createDataFrame(rows, "path string, line_no long, line string, landed long")
        df = df.withColumn("landed", F.timestamp_seconds("landed"))
        df.coalesce(1).write.mode("append").parquet(path)
        stream = spark.readStream.schema(df.schema).parquet(path)
        return [tuple(r)[1:] for r in screening_totals(stream, work).orderBy("landed").collect()]

    assert land(("a", 1, "1,s,1,36.5", 10), ("a", 2, "1,s,1,NaN", 10), ("b", 1, "bad", 20)) == [(1, 1, 2), (1, 1, 2)]
    assert land(("a", 1, "1,s,1,36.5", 10), ("c", 1, "1,s,1, Infinity ", 15)) == [(1, 1, 2), (1, 2, 3), (1, 2, 3)]
