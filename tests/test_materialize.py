"""Inputs that several branches read are kept once under the checkpoint folder."""

import pytest

from rillet.operators.sequence import shared
from rillet.plans import people as pp
from rillet.plans import sensor_alerts as sa
from rillet.plans import sensor_windows as sw
from rillet.sources.tables import read_table


@pytest.mark.parametrize("job", [sw.hottest_reading_windows, sa.temperature_jump_alerts, pp.people_session_window_join, pp.people_latest_label])
def test_materialised_equals_recomputed(spark, odd, job, monkeypatch):
    kept = sorted(map(tuple, job(spark, odd).collect()))
    for module in ("sequence", "keyed", "joins", "lateness"):
        monkeypatch.setattr(f"rillet.operators.{module}.shared", lambda df: df)
    assert kept == sorted(map(tuple, job(spark, odd).collect()))


def test_only_costly_plans_are_kept(spark, odd):
    scan = read_table(spark, odd, "sensor_readings").select("seq")
    assert shared(scan) is scan
    counted = scan.groupBy("seq").count()
    kept = shared(counted)
    assert "Aggregate" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(kept.collect()) == sorted(counted.collect())


def test_run_folders_live_under_the_checkpoint_setting(spark):
    from rillet.session import checkpoint_root, run_folder

    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a.startswith(root.rstrip("/") + "/") and a != b
