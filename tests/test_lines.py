import os
import time

import pyarrow.parquet as pq
import pytest

from rillet.plans import lines as ln
from rillet.sources.landing import LINE_SCHEMA
from rillet.streaming.ingest import ingest_stream, quarantine_table
from tests.compare import assert_same

CASES = [
    (ln.parse_reading_lines, ln.PARSE_READING_LINES_SQL),
    (ln.screen_reading_lines, ln.SCREEN_READING_LINES_SQL),
    (ln.route_reading_lines, ln.ROUTE_READING_LINES_SQL),
    (ln.invalid_line_report, ln.INVALID_LINE_REPORT_SQL),
    (ln.csv_readings_view, ln.CSV_READINGS_VIEW_SQL),
    (ln.ingest_reading_lines, ln.INGEST_READING_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_parse_fixture(spark):
    # made-up reading lines for the test, some malformed on purpose
    df = spark.createDataFrame(
        [("p", 1, " 1 , a ,2, 3.5 ,z"), ("p", 2, "1,a"), ("p", 3, "1,a,2,nan"), ("p", 4, "x,b,2026-03-02,NaN")],
        "path string, line_no long, line string",
    )
    got = {r.line_no: (r.status, r.id, r.name, r.ts_ms, r.temperature) for r in ln.parse_lines(df).collect()}
    assert got[1] == ("ok", 1, "a", 2, 3.5)
    assert got[2][0] == "rejected" and got[3][0] == "rejected"
    assert got[4][:4] == ("ok", None, "b", None)


def test_screen_counters(spark, odd):
    screened, obs = ln.screen_reading_lines_counted(spark, odd)
    n = screened.count()
    assert obs.get["normal"] + obs.get["abnormal"] == obs.get["total"] == n


def test_ingest_resumes_and_partitions(spark, odd, tmp_path):
    table = pq.read_table(os.path.join(odd, "reading_lines.parquet"))
    paths = sorted(set(table.column("path").to_pylist()))
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    import pyarrow.compute as pc
    for i, p in enumerate(paths):
        pq.write_table(table.filter(pc.equal(table.column("path"), p)), os.path.join(landing, f"f{i:03d}.parquet"))
        time.sleep(0.01)
        if i == len(paths) // 2:
            stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing)
            ingest_stream(spark, stream, work)
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing)
    kept = ingest_stream(spark, stream, work)
    bad = quarantine_table(spark, work)
    distinct = spark.read.parquet(os.path.join(odd, "reading_lines.parquet")).select("path", "line_no").distinct().count()
    k, b = kept.count(), bad.count()
    assert k + b == distinct
    assert kept.select("path", "line_no").distinct().count() == k
    want = ln.parse_lines(spark.read.parquet(os.path.join(odd, "reading_lines.parquet")).dropDuplicates(["path", "line_no"]))
    assert want.where("status = 'ok'").count() == k


def test_ingest_from_raw_text_files(spark, tmp_path):
    from rillet.sources.landing import stream_text_files

    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up reading lines for the test, with one bad temperature and a blank line
    (landing / "a.txt").write_text("1001,s1,1587778791011,34.1\n1002,s2,1587778791012,n/a\n", encoding="utf-8")
    time.sleep(0.02)
    (landing / "b.txt").write_text("\n 1003 , s3 ,x, 36.5 ,extra\n", encoding="utf-8")
    work = str(tmp_path / "work")
    kept = ingest_stream(spark, stream_text_files(spark, str(landing)), work)
    rows = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.id, r.name, r.ts_ms, r.temperature) for r in kept.collect())
    assert rows == [("a.txt", 1, 1001, "s1", 1587778791011, 34.1), ("b.txt", 2, 1003, "s3", None, 36.5)]
    bad = sorted((r.path.rsplit("/", 1)[-1], r.line_no) for r in quarantine_table(spark, work).collect())
    assert bad == [("a.txt", 2), ("b.txt", 1)]
