"""Stream forms of the keyed-state jobs equal their table forms when the
input lands as several files in arrival order."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.plans import counters as ct
from rillet.plans import people as pp
from rillet.plans import sensor_alerts as sa
from rillet.streaming import state as st


def _land(tmp_path, table, order, parts=3):
    t = table.sort_by([(order, "ascending")])
    folder = tmp_path / "landing"
    folder.mkdir()
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), folder / f"part{i}.parquet")
        time.sleep(0.02)
    return str(folder)


def _run(spark, stream, tmp_path):
    sink = str(tmp_path / "out")
    q = (stream.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", str(tmp_path / "ckpt")).outputMode("append").trigger(availableNow=True).start())
    assert q.awaitTermination(600)
    return spark.read.parquet(sink)


def _rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v) for v in r) for r in rows)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("ttl", [None, 1000])
def test_jump_alerts_stream_equals_table(spark, odd, tmp_path, ttl):
    raw = pq.read_table(os.path.join(odd, "sensor_readings.parquet"))
    table = spark.read.parquet(os.path.join(odd, "sensor_readings.parquet")).distinct()
    folder = _land(tmp_path, raw, "seq")
    stream = _stream(spark, folder, table.schema).dropDuplicates(["seq"])
    got = _run(spark, st.jump_alerts_stream(stream, ttl_ms=ttl), tmp_path)
    want = sa.jump_alerts(table, ttl_ms=ttl)
    assert _rounded(got.collect()) == _rounded(want.select(got.columns).collect())


@pytest.mark.parametrize("kind", ["average", "trigger", "purge", "last"])
def test_counter_streams_equal_tables(spark, odd, tmp_path, kind):
    raw = pq.read_table(os.path.join(odd, "counter_values.parquet"))
    table = spark.read.parquet(os.path.join(odd, "counter_values.parquet")).distinct()
    folder = _land(tmp_path, raw, "seq")
    stream = _stream(spark, folder, table.schema).dropDuplicates(["seq"])
    if kind == "average":
        got, want = st.count_window_stream(stream), ct.count_window_means(table)
    elif kind == "trigger":
        got, want = st.count_trigger_stream(stream), ct.count_trigger(table)
    elif kind == "purge":
        got, want = st.count_trigger_stream(stream, purge=True), ct.count_trigger(table, purge=True)
    else:
        got, want = st.last_values_stream(stream), ct.last_values(table)
    got = _run(spark, got, tmp_path)
    assert _rounded(got.collect()) == _rounded(want.select(got.columns).collect())


def test_latest_label_stream_equals_table(spark, odd, tmp_path):
    people = spark.read.parquet(os.path.join(odd, "work_people.parquet")).distinct()
    updates = spark.read.parquet(os.path.join(odd, "code_updates.parquet")).distinct()
    merged = people.select(F.lit(1).alias("kind"), "code", F.unix_micros("event_ts").alias("t"), "seq", "id", "name",
                           "address", "price", F.lit(None).cast("string").alias("label")).unionByName(
        updates.select(F.lit(0).alias("kind"), "code", F.unix_micros("update_ts").alias("t"), "seq",
                       F.lit(None).cast("int").alias("id"), F.lit(None).cast("string").alias("name"),
                       F.lit(None).cast("string").alias("address"), F.lit(None).cast("double").alias("price"), "label"))
    folder = tmp_path / "landing"
    folder.mkdir()
    ordered = merged.toPandas().sort_values(["t", "kind", "seq"]).reset_index(drop=True)
    import pyarrow as pa
    schema = pa.schema([("kind", pa.int32()), ("code", pa.int32()), ("t", pa.int64()), ("seq", pa.int64()), ("id", pa.int32()),
                        ("name", pa.string()), ("address", pa.string()), ("price", pa.float64()), ("label", pa.string())])
    step = -(-len(ordered) // 3)
    for i in range(3):
        part = pa.Table.from_pandas(ordered.iloc[i * step:(i + 1) * step], schema=schema, preserve_index=False)
        pq.write_table(part, folder / f"p{i}.parquet")
        time.sleep(0.02)
    stream = spark.readStream.schema(merged.schema).option("maxFilesPerTrigger", 1).parquet(str(folder))
    got = _run(spark, st.latest_label_on(stream), tmp_path)
    want = pp.latest_label(people, updates)
    assert _rounded(got.collect()) == _rounded(want.select(got.columns).collect())


def test_hottest_window_stream_matches_table_when_nothing_is_late(spark, tmp_path):
    rows = [(i, 1000 + i % 2, f"s{i % 3}", 1_000_000 + i * 700, 30.0 + (i * 7) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, id int, name string, ts_ms long, temperature double")
    folder = tmp_path / "landing"
    folder.mkdir()
    pdf = df.toPandas()
    for i in range(4):
        pq.write_table(__import__("pyarrow").Table.from_pandas(pdf.iloc[i * 50:(i + 1) * 50], preserve_index=False), folder / f"p{i}.parquet")
        time.sleep(0.02)
    # a closing row far in the future lets the watermark pass every real window
    closing = spark.createDataFrame([(10_000, 0, "zz", 9_000_000_000, 0.0)], df.schema).toPandas()
    pq.write_table(__import__("pyarrow").Table.from_pandas(closing, preserve_index=False), folder / "p9.parquet")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(str(folder))
    got = _run(spark, st.hottest_window_stream(stream), tmp_path).where("name <> 'zz'")
    from rillet.plans.sensor_windows import hottest_per_window
    want = hottest_per_window(df)
    assert _rounded(got.collect()) == _rounded(want.select(got.columns).collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_registered_stream_forms_match_sql(spark, request, which):
    from rillet.plans import streams
    from tests.compare import assert_same

    folder = request.getfixturevalue(which)
    assert_same(streams.temperature_jump_alerts_stream(spark, folder), folder, sa.TEMPERATURE_JUMP_ALERTS_SQL)
    assert_same(streams.count_window_average_stream(spark, folder), folder, ct.COUNT_WINDOW_AVERAGE_SQL)
    assert_same(streams.people_latest_label_stream(spark, folder), folder, pp.PEOPLE_LATEST_LABEL_SQL)


def test_sql_over_a_stream_view(spark, odd, tmp_path):
    from rillet.streaming.views import list_views, stream_sql

    folder = os.path.join(odd)
    schema = spark.read.parquet(os.path.join(odd, "work_people.parquet")).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", "work_people.parquet").parquet(folder)
    out = stream_sql(spark, stream, "people_stream", "SELECT seq, code FROM people_stream WHERE code = 1")
    assert out.isStreaming and "people_stream" in list_views(spark)
    got = _run(spark, out, tmp_path)
    want = spark.read.parquet(os.path.join(odd, "work_people.parquet")).where("code = 1").select("seq", "code")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sub_key_counts_stream_equals_table(spark, odd, tmp_path):
    raw = pq.read_table(os.path.join(odd, "sensor_readings.parquet"))
    table = spark.read.parquet(os.path.join(odd, "sensor_readings.parquet")).distinct()
    folder = _land(tmp_path, raw, "seq")
    stream = _stream(spark, folder, table.schema).dropDuplicates(["seq"])
    q = (st.sub_key_counts_stream(stream).writeStream.format("memory").queryName("sub_key_counts_test")
         .outputMode("complete").option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    assert q.awaitTermination(300)
    got = spark.table("sub_key_counts_test")
    from rillet.plans.sensor_quality import sub_key_counts
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, sub_key_counts(table).collect()))


def test_stamp_arrival(spark):
    from rillet.sources.landing import stamp_arrival

    df = stamp_arrival(spark.range(3))
    assert df.where("landed IS NULL").count() == 0
