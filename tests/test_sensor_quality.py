import pytest
from pyspark.sql import functions as F

from rillet.plans import sensor_quality as sq
from tests.compare import assert_same, duck

CASES = [
    (sq.screen_readings, sq.SCREEN_READINGS_SQL),
    (sq.route_readings, sq.ROUTE_READINGS_SQL),
    (sq.render_readings, sq.RENDER_READINGS_SQL),
    (sq.dedupe_sensor_readings, sq.DEDUPE_SENSOR_READINGS_SQL),
    (sq.latest_reading_per_sensor, sq.LATEST_READING_PER_SENSOR_SQL),
    (sq.sensor_daily_summary, sq.SENSOR_DAILY_SUMMARY_SQL),
    (sq.hot_sensor_ranking, sq.HOT_SENSOR_RANKING_SQL),
    (sq.approx_distinct_sensors_per_hour, sq.APPROX_DISTINCT_SENSORS_PER_HOUR_SQL),
    (sq.arrival_delay_stats, sq.ARRIVAL_DELAY_STATS_SQL),
    (sq.keyed_sub_key_counts, sq.KEYED_SUB_KEY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_screen_counters_add_up(spark, odd):
    df, obs = sq.screen_readings_counted(spark, odd)
    rows = df.collect()
    m = obs.get
    assert m["normal"] + m["abnormal"] == m["total"] == len(rows)
    assert m["abnormal"] == sum(r.status == "abnormal" for r in rows)


def test_quantile_ranks_within_error(spark, odd):
    got = sq.approx_temperature_quantiles(spark, odd).toPandas()
    raw = duck(odd, "SELECT DISTINCT seq, name, ts_ms, temperature FROM sensor_readings "
                    "WHERE name IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)")
    raw["day"] = (raw.ts_ms // 86_400_000)
    got["dayn"] = got.day.map(lambda d: (d - __import__("datetime").date(1970, 1, 1)).days)
    groups = {k: sorted(v.temperature) for k, v in raw.groupby(["name", "day"])}
    assert len(groups) == len(got)
    for r in got.itertuples():
        vals = groups[(r.name, r.dayn)]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = sum(x < v for x in vals) + 1
            hi = sum(x <= v for x in vals)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_latest_upsert_rerun_is_stable(spark, odd, tmp_path):
    batch = sq.sensor_readings(spark, odd)
    first = sq.upsert_latest(spark, str(tmp_path / "t"), batch).collect()
    again = sq.upsert_latest(spark, str(tmp_path / "t"), batch).collect()
    assert sorted(first) == sorted(again)


def test_render_plain_notation(spark):
    df = spark.createDataFrame([(1e12,), (36.0,), (-12.5,), (0.0,), (float("nan"),), (None,), (1.5e-5,)], "t double")
    from rillet.functions.render import double_text
    got = [r[0] for r in df.select(double_text("t")).collect()]
    assert got == ["1000000000000.0", "36.0", "-12.5", "0.0", "NaN", None, "0.000015"]
