"""Values at the edges of what parsers, renderers and joins accept, and files that land out of order."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rillet.functions.render import double_text
from rillet.functions.text import to_double, to_whole
from rillet.operators.joins import as_of_latest
from rillet.plans import lines as ln
from rillet.plans import people as pp
from rillet.plans import sensor_alerts as sa
from rillet.plans import sensor_windows as sw
from rillet.plans import streams
from rillet.plans import topics as tp
from rillet.plans import words as wd
from tests.compare import assert_same


def test_line_terminators_do_not_belong_to_numbers(spark):
    rows = spark.createDataFrame([("36.5",), ("36.5\u0085",), ("36.5\n",), ("7 ",)], "t string")
    assert [tuple(r) for r in rows.select(to_double("t"), to_whole("t")).collect()] == [(36.5, None), (None, None), (None, None), (None, None)]


def test_doubles_keep_all_digits(spark):
    values = [1.2345678901234567e-5, 1e21, -2.5e-300, 1.7976931348623157e308, 12345678.9, -0.0, 5e-324, 36.5]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(double_text("x")).collect()]
    assert [float(t) for t in texts] == values
    assert not any("E" in t for t in texts) and texts[1] == "1" + "0" * 21 + ".0"


def test_ticks_outside_the_calendar_are_quarantined(spark):
    records = [("plant.ticks", 0, i, v.encode()) for i, v in enumerate(["1772409600000", "999999999999999999"])]
    good, bad = tp.payload_times(spark.createDataFrame(records, "topic string, partition int, offset long, value binary"))
    assert [r["offset"] for r in good.collect()] == [0] and [r["offset"] for r in bad.collect()] == [1]


def test_null_codes_match_no_update_but_keep_their_history(spark):
    at = dt.datetime(2026, 3, 2)
    facts = spark.createDataFrame([(1, None, at), (2, 5, at)], "seq long, code int, event_ts timestamp")
    updates = spark.createDataFrame([(1, None, "a", at), (2, 5, "b", at)], "seq long, code int, label string, update_ts timestamp")
    found = as_of_latest(facts, updates, "code", "event_ts", "update_ts", "seq", ["label"]).select("seq", "_asof.label")
    assert sorted(map(tuple, found.collect())) == [(1, None), (2, "b")]
    assert sorted(r["seq"] for r in pp.label_history(updates).collect()) == [1, 2]


@pytest.mark.parametrize("extreme", [float("inf"), 1e9])
def test_an_extreme_reading_leaves_the_history_after_a_hundred(spark, extreme):
    temperatures = [36.0 + (i % 7) / 10 for i in range(400)]
    temperatures[50], temperatures[300] = extreme, 99.0
    rows = [(i, "s", 1000 * i, t) for i, t in enumerate(temperatures)]
    readings = spark.createDataFrame(rows, "seq long, name string, ts_ms long, temperature double")
    assert 300 in [r["seq"] for r in sa.zscore_alerts(readings).collect()]
    assert len(sa.zscore_alerts(readings, width=20_000).collect()) == len(sa.zscore_alerts(readings).collect()) <= 2


def test_csv_folder_fields_may_have_spaces(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1000, hall-1 ,1772409600000, 36.5 \n")
    row = ln.csv_folder_view(spark, str(tmp_path), "spaced").first()
    assert (row["name"], row["temperature"]) == ("hall-1", 36.5)


def test_thousand_distinct_words_are_counted_exactly(spark):
    days = spark.range(40).select(F.timestamp_seconds(F.col("id") * 86_400).alias("landed"), F.lit("p").alias("path"), F.col("id").alias("line_no"))
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: F.concat(F.lit("w"), i.cast("string"), F.lit("x"), F.col("line_no").cast("string"))))
    assert {r["distinct_words"] for r in wd.distinct_words_per_day(days.withColumn("line", text)).collect()} == {1000}


@pytest.mark.parametrize("job, sql", [(sw.late_reading_side_output, sw.LATE_READING_SIDE_OUTPUT_SQL), (sw.window_count_updates, sw.WINDOW_COUNT_UPDATES_SQL)])
def test_late_readings_and_renewed_counts(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_counters_of_both_screenings(spark, odd):
    totals = {r["screening"]: r for r in ln.screening_counters(spark, odd).collect()}
    assert set(totals) == {"lines", "readings"}
    assert all(r["normal"] + r["abnormal"] == r["total"] > 0 for r in totals.values())


@pytest.mark.parametrize(
    "table, order, stream, batch",
    [
        ("work_people", "seq", pp.resumable_people_enrichment, None),
        ("text_lines", "landed", wd.streaming_word_count, lambda s, d: wd.running_word_counts(s.read.parquet(f"{d}/text_lines.parquet"))),
        ("sensor_readings", "seq", streams.temperature_jump_alerts_stream, sa.temperature_jump_alerts),
        ("reading_lines", "landed", ln.ingest_reading_lines, None),
    ],
)
def test_streams_read_every_part_file_in_any_order(spark, odd, tmp_path, table, order, stream, batch):
    for name in os.listdir(odd):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(odd, name), tmp_path / name)
    rows = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
    rows.repartitionByRange(4, F.col(order).desc()).write.parquet(str(tmp_path / f"{table}.parquet"))
    got = sorted(map(repr, stream(spark, str(tmp_path)).collect()))
    assert got and got == sorted(map(repr, (batch or stream)(spark, odd).collect()))
