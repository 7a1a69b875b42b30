import pytest

from rillet.plans import sensor_windows as sw
from rillet.sources import tables
from tests.compare import assert_same

CASES = [
    (sw.hottest_reading_windows, sw.HOTTEST_READING_WINDOWS_SQL),
    (sw.sliding_reduce_last_tie, sw.SLIDING_REDUCE_LAST_TIE_SQL),
    (sw.sliding_aggregate_zero_seed, sw.SLIDING_AGGREGATE_ZERO_SEED_SQL),
    (sw.sliding_window_report, sw.SLIDING_WINDOW_REPORT_SQL),
    (sw.tumbling_temperature_stats, sw.TUMBLING_TEMPERATURE_STATS_SQL),
    (sw.window_evict_last_n, sw.WINDOW_EVICT_LAST_N_SQL),
    (sw.classify_late_readings, sw.CLASSIFY_LATE_READINGS_SQL),
    (sw.window_counts_with_lateness, sw.WINDOW_COUNTS_WITH_LATENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_statistics_take_more_tasks_for_more_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_IN_TASK", 100)
    got = sw.tumbling_temperature_stats(spark, sf001)
    assert got.rdd.getNumPartitions() >= tables.read_table(spark, sf001, "sensor_readings").count() / 100
    assert_same(got, sf001, sw.TUMBLING_TEMPERATURE_STATS_SQL)


def test_count_updates_count_on_time_readings_once(spark):
    classes = [
        ("a", 0, "on_time"), ("a", 0, "on_time"), ("a", 0, "accepted"), ("a", 0, "late"), ("a", 0, "accepted"),
        ("a", 5, "on_time"), ("b", 0, "accepted"), ("b", 0, "accepted"), ("b", 5, "late"), (None, 0, "on_time"), (None, 0, "accepted"),
    ]
    rows = [(seq, name, start, start + 5, kind) for seq, (name, start, kind) in enumerate(classes)]
    classified = spark.createDataFrame(rows, "seq long, name string, window_start long, window_end long, class string")
    got = sw.count_updates(classified)
    # One shuffle of on-time counts and one of accepted readings.
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert got.columns == ["name", "window_start", "window_end", "n", "late_seq"]
    assert {(*r,) for r in got.collect()} == {
        ("a", 0, 5, 2, None), ("a", 0, 5, 3, 2), ("a", 0, 5, 4, 4), ("a", 5, 10, 1, None), ("b", 0, 5, 1, 6), ("b", 0, 5, 2, 7),
    }
    assert got.count() == 6
    assert sw.count_updates(classified.limit(0)).count() == 0
