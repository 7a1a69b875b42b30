"""Alarm episodes, delay trade-offs, relabelling, the merged sensor history and the people directory."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.plans import people as pp
from rillet.plans import people_directory as directories
from rillet.plans import sensor_alerts as sa
from rillet.plans import sensor_history as sh
from rillet.plans import sensor_windows as sw
from rillet.plans.topics import PEOPLE_TOPIC
from rillet.sources import tables
from rillet.sources.tables import sensor_readings
from tests.compare import assert_same
from tests.test_topics import _py_person

CASES = [
    (sa.sensor_alarm_episodes, sa.SENSOR_ALARM_EPISODES_SQL),
    (sw.watermark_delay_tradeoff, sw.WATERMARK_DELAY_TRADEOFF_SQL),
    (pp.relabel_backlog, pp.RELABEL_BACKLOG_SQL),
    (sh.sensor_history_hourly, sh.SENSOR_HISTORY_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _episodes(readings, start, end):
    """Row-at-a-time alarms of each sensor."""
    on, out = {}, []
    for name, ts, seq, t in sorted(readings):
        alarm = on.get(name)
        if alarm is None and t > start:
            on[name] = [seq, name, ts, None, 1, t]
            out.append(on[name])
        elif alarm is not None and t <= end:
            alarm[3] = ts
            on[name] = None
        elif alarm is not None:
            alarm[4], alarm[5] = alarm[4] + 1, max(alarm[5], t)
    return sorted(map(tuple, out))


@pytest.mark.parametrize("width", [1, 7, 50, 1 << 40])
def test_alarms_across_tiny_buckets_equal_a_row_model(spark, width):
    # Made-up readings, four fifths from one sensor, many between the limits.
    draw = random.Random(width)
    rows = [(draw.choice("aaaab"), draw.randrange(300), i, draw.choice([35.0, 36.0, 36.1, 36.2, 36.2, 36.3, 36.4, 36.5, 40.0])) for i in range(600)]
    df = spark.createDataFrame(rows, "name string, ts_ms long, seq long, temperature double")
    for start, end in ((36.4, 36.0), (36.2, 36.2)):
        got = sa.alarm_episodes(df, start, end, width=width)
        got = got.select("start_seq", "name", F.unix_millis("started_at"), F.unix_millis("ended_at"), "n", "peak_t")
        assert sorted(map(tuple, got.collect())) == _episodes(rows, start, end)
    with pytest.raises(ValueError):
        sa.alarm_episodes(df, 36.0, 36.4)


def test_delay_losses_of_other_delays_and_no_readings(spark, sf001):
    readings = sensor_readings(spark, sf001, "name", "ts_ms")
    few = {tuple(r) for r in sw.delay_losses(readings, [5, 60]).collect()}
    many = [tuple(r) for r in sw.delay_losses(readings, [*range(0, 100, 5), 5], width=40).collect()]
    assert few <= set(many) and len(many) == 20
    assert [r[2] for r in many] == sorted((r[2] for r in many), reverse=True)
    assert [tuple(r) for r in sw.delay_losses(readings.limit(0), [1]).collect()] == [(1, 0, 0, 0)]


def test_a_feed_delivered_twice_changes_nothing(spark, tmp_path):
    # Made-up readings in three feeds.
    typed = spark.createDataFrame([(" S1", 5, 1.5), ("s1", 5, float("nan")), ("s2", 7, 0.0), (None, 7, 1.0)], "name string, ts_ms long, temperature double")
    lines = spark.createDataFrame([("9,s1 ,+5,1.50",), ("9,s2,7,-0",), ("9,s2,7,1e999",), ("9,,7,1",), ("#",), (None,)], "line string")
    feeds = sh.typed_feed(typed).union(sh.line_feed(sh.LINES, lines))
    twice = feeds.union(feeds).union(sh.line_feed(sh.TOPIC, lines.limit(1)))
    sh.write_history(feeds, str(tmp_path / "a"))
    sh.write_history(twice, str(tmp_path / "b"))
    assert sorted(map(tuple, sh.merged_readings(spark, str(tmp_path / "a")).collect())) == [("s1", 5, 1.5, 3), ("s2", 7, 0.0, 3)]
    assert sorted(map(tuple, sh.merged_readings(spark, str(tmp_path / "b")).collect())) == [("s1", 5, 1.5, 7), ("s2", 7, 0.0, 3)]
    bad = [sorted(map(tuple, sh.rejected_readings(spark, str(tmp_path / p)).collect())) for p in "ab"]
    assert bad[0] == bad[1] == sorted([("", 2), ("#", 2), (",7,1.0", 1), ("9,,7,1", 2), ("9,s2,7,1e999", 2), ("s1,5,NaN", 1)])


def test_history_takes_more_tasks_for_more_rows(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_IN_TASK", 100)
    monkeypatch.setattr(sh, "run_folder", lambda *_: str(tmp_path))
    assert_same(sh.sensor_history_hourly(spark, sf001), sf001, sh.SENSOR_HISTORY_HOURLY_SQL)
    assert len(list(tmp_path.glob("readings/good=true/*.parquet"))) > 20


def test_directory_like_a_row_model(spark, odd):
    def table(name):
        return pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pylist()

    records = {}
    for r in {tuple(x.items()) for x in table("work_people")}:
        r = dict(r)
        row = ("table", r["name"], r["code"], r["address"], r["price"])
        records.setdefault(r["id"], []).append(((r["event_ts"].replace(tzinfo=None), 1, r["seq"], 0), row))
    for r in table("kafka_records"):
        person = _py_person(r["value"]) if r["topic"] == PEOPLE_TOPIC else None
        if person:
            row = ("topic", person[1], person[2], person[3], person[4])
            records.setdefault(person[0], []).append(((r["timestamp"].replace(tzinfo=None), 0, r["partition"], r["offset"]), row))
    labels = {r["code"]: r["label"] for r in sorted(table("code_labels"), key=lambda r: r["line_no"])}
    labels |= {r["code"]: r["label"] for r in sorted(table("code_updates"), key=lambda r: (r["update_ts"], r["seq"]))}
    want = {}
    for i, found in records.items():
        order, row = max(found, key=lambda x: x[0])
        want[i] = (i, *row, order[0], len(found), labels.get(row[2]))
    got = directories.people_directory(spark, odd).collect()
    assert {r.id: tuple(r) for r in got} == want and len(got) == len(want)


def test_a_small_upsert_leaves_other_buckets_untouched(spark, tmp_path):
    # Made-up persons; the second change brings one known and one new id.
    def records(*rows):
        df = spark.createDataFrame([(i, name, 1, "road", 2.0, seq) for i, name, seq in rows], "id int, name string, code int, address string, price double, seq long")
        return directories.table_records(df.withColumn("event_ts", F.timestamp_seconds("seq")))

    directory = directories.directory_table(spark, str(tmp_path / "d"), buckets=16)
    assert directory.read().count() == 0
    directories.add_records(directory, records(*[(i, f"n{i}", 10) for i in range(200)]))
    before = directory.versions()
    directories.add_records(directory, records((7, "newer", 11), (7, "older", 9), (500, "new", 1)))
    after = directory.versions()
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(before) == 16 and 1 <= len(changed) <= 2
    rows = {r.id: (r.name, r.n_records) for r in directory.read().collect()}
    assert len(rows) == 201 and rows[7] == ("newer", 3) and rows[500] == ("new", 1) and rows[8] == ("n8", 1)
    directories.add_records(directory, records((1, "nobody", 1)).limit(0))
    assert directory.versions() == after
