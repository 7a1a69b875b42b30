"""Sequence jobs against reference SQL, and the bucketed helpers against a
plain per-key window with buckets small enough that keys span many of them."""

import pytest
from pyspark.sql import functions as F

from rillet.operators import sequence
from rillet.plans import counters as ct
from rillet.plans import sensor_alerts as sa
from rillet.sources import tables
from rillet.sources.tables import counter_values, sensor_readings
from tests.compare import assert_same

CASES = [
    (sa.temperature_jump_alerts, sa.TEMPERATURE_JUMP_ALERTS_SQL),
    (sa.temperature_jump_alerts_ttl, sa.TEMPERATURE_JUMP_ALERTS_TTL_SQL),
    (sa.rolling_zscore_alerts, sa.ROLLING_ZSCORE_ALERTS_SQL),
    (sa.sensor_gap_alerts, sa.SENSOR_GAP_ALERTS_SQL),
    (sa.sensor_sessions, sa.SENSOR_SESSIONS_SQL),
    (ct.count_window_average, ct.COUNT_WINDOW_AVERAGE_SQL),
    (ct.count_trigger_sums, ct.COUNT_TRIGGER_SUMS_SQL),
    (ct.keyed_last_values, ct.KEYED_LAST_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _rounded(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def _same(a, b):
    assert sorted(map(_rounded, a.collect())) == sorted(map(_rounded, b.collect()))


@pytest.mark.parametrize("width", [700, 5_000, 40_000])
def test_tiny_buckets_match_one_bucket(spark, odd, width):
    r = sensor_readings(spark, odd)
    v = counter_values(spark, odd)
    big = 1 << 62
    _same(sa.jump_alerts(r, width=width), sa.jump_alerts(r, width=big))
    _same(sa.jump_alerts(r, ttl_ms=1000, width=width), sa.jump_alerts(r, ttl_ms=1000, width=big))
    _same(sa.sessions(r, width=width * 1000), sa.sessions(r, width=big))
    _same(sa.gap_alerts(r, width=width * 1000), sa.gap_alerts(r, width=big))
    _same(sa.zscore_alerts(r, width=width * 1000), sa.zscore_alerts(r, width=big))
    _same(ct.count_window_means(v, width=width), ct.count_window_means(v, width=big))
    _same(ct.count_trigger(v, width=width), ct.count_trigger(v, width=big))
    _same(ct.count_trigger(v, purge=True, width=width), ct.count_trigger(v, purge=True, width=big))
    _same(ct.last_values(v, width=width), ct.last_values(v, width=big))


def test_fixture_cases(spark):
    # Keyed numbers 3, 5, 7, 4, 2 give means 4 and 5; the 2 is left over.
    v = spark.createDataFrame([(i, 1, x) for i, x in enumerate([3, 5, 7, 4, 2])], "seq long, key long, value long")
    assert [r.average for r in ct.count_window_means(v).orderBy("pair_no").collect()] == [4, 5]
    neg = spark.createDataFrame([(0, 1, -7), (1, 1, 2)], "seq long, key long, value long")
    assert ct.count_window_means(neg).first().average == -2
    # Temperatures 36, 37, 38.5, 0, 36 alert on 38.5 and on 0 only.
    rows = [(i, 1, "s", i * 1000, t) for i, t in enumerate([36.0, 37.0, 38.5, 0.0, 36.0])]
    r = spark.createDataFrame(rows, "seq long, id int, name string, ts_ms long, temperature double")
    r = r.withColumn("arrived", F.timestamp_millis("ts_ms"))
    assert [x.temperature for x in sa.jump_alerts(r).orderBy("seq").collect()] == [38.5, 0.0]
    # TTL of 1 s: 36 at 0, 38 at 0.999 and 40 at 1.999 alert on 38 only.
    rows = [(0, 1, "s", 0, 36.0), (1, 1, "s", 999, 38.0), (2, 1, "s", 1999, 40.0)]
    r = spark.createDataFrame(rows, "seq long, id int, name string, ts_ms long, temperature double")
    r = r.withColumn("arrived", F.timestamp_millis("ts_ms"))
    assert [x.temperature for x in sa.jump_alerts(r, ttl_ms=1000).collect()] == [38.0]


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


BY_KEY_SIZE = [
    (sa.rolling_zscore_alerts, sa.zscore_alerts, sa.ROLLING_ZSCORE_ALERTS_SQL),
    (sa.sensor_sessions, sa.sessions, sa.SENSOR_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,_,sql", BY_KEY_SIZE, ids=[c[0].__name__ for c in BY_KEY_SIZE])
def test_sensors_with_few_readings_stay_whole(spark, sf001, job, _, sql):
    got = job(spark, sf001)
    assert _shuffles(got) == 1
    assert_same(got, sf001, sql)


def test_whole_sensors_take_more_tasks_for_more_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_IN_TASK", 100)
    rows = tables.read_table(spark, sf001, "sensor_readings").count()
    assert sa.sensor_sessions(spark, sf001).rdd.getNumPartitions() >= rows / 100


@pytest.mark.parametrize("job,_,sql", BY_KEY_SIZE, ids=[c[0].__name__ for c in BY_KEY_SIZE])
@pytest.mark.parametrize("whole_rows,cut_keys", [(0, 10_000), (300, 10_000), (0, 2)])
def test_sensors_with_many_readings_are_cut(spark, odd, monkeypatch, job, _, sql, whole_rows, cut_keys):
    monkeypatch.setattr(sequence, "MAX_WHOLE_ROWS", whole_rows)
    monkeypatch.setattr(sequence, "MAX_CUT_KEYS", cut_keys)
    got = job(spark, odd)
    assert _shuffles(got) > 1
    assert_same(got, odd, sql)


@pytest.mark.parametrize("operator", [c[1] for c in BY_KEY_SIZE], ids=[c[1].__name__ for c in BY_KEY_SIZE])
def test_key_sizes_do_not_change_odd_rows(spark, monkeypatch, operator):
    monkeypatch.setattr(sequence, "MAX_WHOLE_ROWS", 60)
    odd_values = {7: None, 11: float("nan"), 45: 90.0, 50: -0.0}
    rows = [
        (i * 3 + n, name, (i // 2) * 9_000 + (i // 20) * 5_000, odd_values.get(i, 36.0 + i % 3))
        for n, (name, size) in enumerate([("many", 90), ("few", 50), (None, 80)])
        for i in range(size)
    ]
    r = spark.createDataFrame(rows + rows[40:60], "seq long, name string, ts_ms long, temperature double")
    for readings in (r, r.limit(0)):
        _same(sequence.by_key_size(readings, ["name"], 50_000, 4, lambda part, width: operator(part, width=width)), operator(readings, width=1 << 62))
    assert operator(r, width=1 << 62).count() > 0
