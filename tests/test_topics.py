import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.plans import people as pp
from rillet.plans import topics as tp
from rillet.sources.kafka import ConsumerSettings, read_properties
from rillet.sources.tables import kafka_records
from rillet.streaming.enrichment import PEOPLE_SCHEMA, labels_between, people_enrichment_stream, raw_people
from tests.compare import assert_same

CASES = [
    (tp.kafka_topic_select, tp.KAFKA_TOPIC_SELECT_SQL),
    (tp.kafka_replay_from_offsets, tp.KAFKA_REPLAY_FROM_OFFSETS_SQL),
    (tp.kafka_partition_offsets, tp.KAFKA_PARTITION_OFFSETS_SQL),
    (tp.kafka_retry_duplicates, tp.KAFKA_RETRY_DUPLICATES_SQL),
    (tp.payload_time_watermark, tp.PAYLOAD_TIME_WATERMARK_SQL),
    (pp.resumable_people_enrichment, pp.RESUMABLE_PEOPLE_ENRICHMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _py_decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_key_values_decode_like_python(spark, odd):
    got = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in tp.kafka_key_values(spark, odd).collect()}
    raw = pq.read_table(os.path.join(odd, "kafka_records.parquet")).to_pylist()
    assert len(got) == len(raw)
    for r in raw:
        assert got[(r["topic"], r["partition"], r["offset"])] == (_py_decode(r["key"]), _py_decode(r["value"]))


def _py_person(value):
    """Row-at-a-time reading of a person line, for comparison."""
    import re

    if value is None:
        return None
    text = bytes(value).decode("utf-8", "replace")
    parts = [re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", p) for p in text.split(",")]
    if len(parts) < 5:
        return None
    whole = re.compile(r"[+-]?[0-9]+\Z")
    dec = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
    if not (whole.match(parts[0]) and whole.match(parts[2]) and dec.match(parts[4])):
        return None
    i, c = int(parts[0]), int(parts[2])
    if not (-2**31 <= i < 2**31 and -2**31 <= c < 2**31):
        return None
    return (i, parts[1], c, parts[3], float(parts[4]))


def test_parse_people_like_python(spark, odd):
    got = {(r.partition, r.offset): r for r in tp.parse_people_lines(spark, odd).collect()}
    raw = [r for r in pq.read_table(os.path.join(odd, "kafka_records.parquet")).to_pylist() if r["topic"] == tp.PEOPLE_TOPIC]
    assert len(got) == len(raw)
    for r in raw:
        want = _py_person(r["value"])
        row = got[(r["partition"], r["offset"])]
        if want is None:
            assert row.status == "rejected" and row.id is None
        else:
            assert row.status == "ok" and (row.id, row.name, row.code, row.address, row.price) == want


def test_topic_enrichment_like_row_model(spark, odd):
    got = {(r.partition, r.offset): r.label for r in tp.kafka_people_enrichment(spark, odd).collect()}
    recs = [r for r in pq.read_table(os.path.join(odd, "kafka_records.parquet")).to_pylist() if r["topic"] == tp.PEOPLE_TOPIC]
    ups = {tuple(x.values()) for x in pq.read_table(os.path.join(odd, "code_updates.parquet")).to_pylist()}
    labels = pq.read_table(os.path.join(odd, "code_labels.parquet")).to_pylist()
    last_line = {}
    for l in sorted(labels, key=lambda x: x["line_no"]):
        if l["code"] is not None:
            last_line[l["code"]] = l["label"]
    by_code = {}
    for seq, code, label, ts in ups:
        by_code.setdefault(code, []).append((ts, seq, label))
    n = 0
    for r in recs:
        p = _py_person(r["value"])
        if p is None:
            assert (r["partition"], r["offset"]) not in got
            continue
        cands = [u for u in by_code.get(p[2], []) if u[0] <= r["timestamp"]]
        want = max(cands)[2] if cands else last_line.get(p[2])
        assert got[(r["partition"], r["offset"])] == want
        n += 1
    assert n == len(got)


def test_relay_copies_every_record(spark, odd):
    got = tp.kafka_topic_relay(spark, odd)
    src = kafka_records(spark, odd).where(F.col("topic") == tp.READINGS_TOPIC)
    want = src.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "value", "timestamp")
    assert sorted(map(tuple, got.distinct().collect())) == sorted(map(tuple, want.collect()))


def test_consumer_settings_are_validated(tmp_path):
    s = ConsumerSettings.from_file()
    assert s.offset_reset == "earliest"
    opts = s.source_options(topics=[tp.PEOPLE_TOPIC])
    assert opts["subscribe"] == tp.PEOPLE_TOPIC and opts["startingOffsets"] == "earliest"
    bad = tmp_path / "bad.properties"
    bad.write_text("bootstrap.servers=h:1\nauto.offset.reset=lastest\n")
    with pytest.raises(ValueError):
        ConsumerSettings.from_file(str(bad))
    nob = tmp_path / "nobroker.properties"
    nob.write_text("# no brokers\ngroup.id=g\n")
    with pytest.raises(ValueError):
        ConsumerSettings.from_file(str(nob))
    assert read_properties(str(bad))["auto.offset.reset"] == "lastest"
    offs = s.source_options(start_offsets={0: 23, 1: 24}, topic="t")
    assert offs["startingOffsets"] == '{"t": {"0": 23, "1": 24}}'


def test_replay_from_offsets_checks_partitions(spark, odd):
    from rillet.sources.kafka import require_partitions

    with pytest.raises(ValueError):
        require_partitions(kafka_records(spark, odd), tp.PEOPLE_TOPIC, [0, 7])
    with pytest.raises(ValueError):
        require_partitions(kafka_records(spark, odd), "no.such.topic", [0])


def test_people_stream_resumes_without_loss_or_repeats(spark, odd, tmp_path):
    table = pq.read_table(os.path.join(odd, "work_people.parquet")).sort_by([("seq", "ascending")])
    half = table.num_rows // 2
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    labels = pp.code_labels(spark, odd)
    stream = lambda: spark.readStream.schema(PEOPLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    pq.write_table(table.slice(0, half + 3), os.path.join(landing, "a.parquet"))
    people_enrichment_stream(spark, stream(), labels, work)
    time.sleep(0.05)
    # the second file repeats the last rows of the first, as a redelivery would
    pq.write_table(table.slice(half, table.num_rows - half), os.path.join(landing, "b.parquet"))
    got = people_enrichment_stream(spark, stream(), labels, work)
    n = pp.work_people(spark, odd).count()
    assert got.count() == n and got.select("seq").distinct().count() == n
    assert raw_people(spark, work).select("seq").distinct().count() == raw_people(spark, work).count() == n


def test_label_ranges_of_a_batch_give_the_same_labels(spark, odd):
    people = pp.work_people(spark, odd).where("pmod(hash(seq), 20) = 1")
    updates = pp.code_updates(spark, odd)
    first, last = people.agg(F.min("event_ts"), F.max("event_ts")).first()
    middle = first + (last - first) / 2
    for start, end in ((first, middle), (middle, last), (middle, middle)):
        batch = people.where(F.col("event_ts").between(start, end))
        held = labels_between(pp.label_history(updates), start, end)
        assert held.count() < updates.count()
        assert sorted(map(str, pp.latest_label(batch, held).collect())) == sorted(map(str, pp.latest_label(batch, updates).collect()))
