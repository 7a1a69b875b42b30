"""What jobs leave behind: routes, side outputs, quarantines and counters, as written."""

import os

import pytest
from pyspark.sql import functions as F

from rillet.operators.screening import read_counters
from rillet.plans import lines as ln
from rillet.plans import sensor_quality as sq
from rillet.plans import sensor_windows as sw
from rillet.plans import topics as tp
from rillet.sources.kafka import ConsumerSettings
from rillet.sources.landing import read_text_files, replay
from rillet.sources.tables import kafka_records, reading_lines, sensor_readings
from rillet.streaming import relay


def _text(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_reading_routes_are_written_as_labelled_lines(spark, odd, tmp_path):
    routed = sq.write_routes(sq.route(sensor_readings(spark, odd, "id", "name", "ts_ms", "temperature")), str(tmp_path / "r"))
    texts = {r.seq: r.text for r in sq.render_readings(spark, odd).collect()}
    rows = routed.collect()
    for route in ("main", "normals"):
        assert _text(spark, str(tmp_path / "r" / route)) == sorted(f"{route}> {texts[r.seq]}" for r in rows if r.route == route)
    assert _text(spark, str(tmp_path / "r" / "union")) == sorted(f"union> {t}" for t in texts.values())
    assert len(rows) == len(texts)


def test_line_routes_and_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "r")
    rows = ln.write_line_routes(ln.route_lines(reading_lines(spark, odd)), out).collect()
    for route in ("main", "hot"):
        assert _text(spark, f"{out}/{route}") == sorted(r.line for r in rows if r.route == route)
    rejected = spark.read.parquet(f"{out}/lines/route=rejected")
    assert rejected.count() == sum(r.route == "rejected" for r in rows) > 0
    assert {os.path.basename(p) for p in os.listdir(f"{out}/lines")} >= {"route=main", "route=hot", "route=rejected"}


def test_screenings_store_their_counters(spark, odd, tmp_path):
    readings = sq.screen_to(sensor_readings(spark, odd, "name", "temperature"), str(tmp_path / "a"))
    lines = ln.screen_lines_to(reading_lines(spark, odd), str(tmp_path / "b"))
    for table, path, bad in ((readings, "a", "abnormal"), (lines, "b", "too_high")):
        n, abnormal = table.count(), table.where(F.col("status") == bad).count()
        assert [tuple(r) for r in read_counters(spark, str(tmp_path / path)).collect()] == [(n - abnormal, abnormal, n)]
    assert spark.read.parquet(str(tmp_path / "b" / "quarantine")).count() + lines.count() == reading_lines(spark, odd).count()


def test_csv_view_counts_dropped_lines(spark, odd, tmp_path):
    kept = ln.csv_view(spark, reading_lines(spark, odd), str(tmp_path / "v"), "csv_view_of_the_test").count()
    counts = read_counters(spark, str(tmp_path / "v")).first()
    assert (counts.normal, counts.total) == (kept, reading_lines(spark, odd).count()) and counts.abnormal > 0


def test_late_readings_go_to_a_side_output(spark, odd, tmp_path):
    classified = sw.write_classes(sw.classify_lateness(sensor_readings(spark, odd)), str(tmp_path / "c"))
    late = spark.read.parquet(str(tmp_path / "c" / "class=late"))
    assert {r.seq for r in late.collect()} == {r.seq for r in sw.late_reading_side_output(spark, odd).collect()}
    assert "temperature" in late.columns and classified.count() == sensor_readings(spark, odd).count()


def test_relay_resumes_after_a_failed_send(spark, odd, tmp_path, monkeypatch):
    records, work = kafka_records(spark, odd), str(tmp_path / "w")
    stream = replay(records.withColumn("_n", F.xxhash64("topic", "partition", "offset")), "_n", str(tmp_path / "in")).drop("_n")
    real, failed = relay.batch_path, []

    def fail_once(root, batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise OSError("send failed for the test")
        return real(root, batch_id)

    monkeypatch.setattr(relay, "batch_path", fail_once)
    with pytest.raises(Exception, match="send failed"):
        relay.relay_stream(spark, stream, work, checkpoint_every="100 milliseconds")
    relay.relay_stream(spark, stream, work, checkpoint_every="100 milliseconds")
    got = relay.relayed(spark, work)
    want = records.where(F.col("topic") == tp.READINGS_TOPIC).select("partition", "offset", "value", "timestamp")
    assert failed and sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_start_offsets_name_every_partition():
    settings = ConsumerSettings("broker:9092", "earliest")
    options = settings.source_options(["t"], start_offsets={1: 7}, topic="t", partitions=4)
    assert options["startingOffsets"] == '{"t": {"0": -2, "1": 7, "2": -2, "3": -2}}'
    with pytest.raises(ValueError):
        ConsumerSettings("broker:9092", "none").source_options(["t"], start_offsets={1: 7}, topic="t", partitions=4)


def test_lines_of_a_split_file_keep_their_numbers(spark, tmp_path):
    # Made-up lines; the file is read in many small splits.
    lines = [f"{i} " + "x" * (i % 50) for i in range(2000)]
    (tmp_path / "a.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.txt").write_text("one\r\n\nthree")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        read = read_text_files(spark, str(tmp_path))
        assert read.select("path").distinct().count() == 2
        rows = {(r.path[-5:], r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("a.txt", i + 1): line for i, line in enumerate(lines)} | {("b.txt", i + 1): line for i, line in enumerate(["one\r", "", "three"])}
    assert rows == want
