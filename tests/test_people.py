import pytest
from pyspark.sql import functions as F

from rillet.plans import people as pp
from rillet.sources.tables import code_updates, work_people
from tests.compare import assert_same

CASES = [
    (pp.people_code_join, pp.PEOPLE_CODE_JOIN_SQL),
    (pp.people_label_lookup, pp.PEOPLE_LABEL_LOOKUP_SQL),
    (pp.people_label_side_file, pp.PEOPLE_LABEL_SIDE_FILE_SQL),
    (pp.label_spend_summary, pp.LABEL_SPEND_SUMMARY_SQL),
    (pp.enrichment_miss_report, pp.ENRICHMENT_MISS_REPORT_SQL),
    (pp.people_latest_label, pp.PEOPLE_LATEST_LABEL_SQL),
    (pp.code_label_history, pp.CODE_LABEL_HISTORY_SQL),
    (pp.code_label_current, pp.CODE_LABEL_CURRENT_SQL),
    (pp.people_sliding_window_join, pp.PEOPLE_SLIDING_WINDOW_JOIN_SQL),
    (pp.people_tumbling_join_view, pp.PEOPLE_TUMBLING_JOIN_VIEW_SQL),
    (pp.people_session_window_join, pp.PEOPLE_SESSION_WINDOW_JOIN_SQL),
    (pp.catalog_table_query, pp.CATALOG_TABLE_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.mark.parametrize("width", [5_000_000, 600_000_000])
def test_tiny_buckets_match_one_bucket(spark, odd, width):
    p, u = work_people(spark, odd), code_updates(spark, odd)
    big = 1 << 62
    _same(pp.latest_label(p, u, width=width), pp.latest_label(p, u, width=big))
    _same(pp.label_history(u, width=width), pp.label_history(u, width=big))
    _same(pp.session_join(p, u, width=width), pp.session_join(p, u, width=big))


def test_lookup_fixture(spark):
    people = spark.createDataFrame(
        [(1, 1001, "a", 2, "addr", 8888.0), (2, 1002, "b", 1, "addr", 1000.0), (3, 1003, "c", 9, "addr", 1.0)],
        "seq long, id int, name string, code int, address string, price double",
    )
    labels = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, None, 3)], "code int, label string, line_no long")
    got = {r.seq: r.label for r in pp.label_lookup(people, labels).collect()}
    assert got == {1: None, 2: "b", 3: "x"}
    joined = sorted((r.seq, r.label) for r in pp.code_join(people, labels).collect())
    assert joined == [(1, None), (2, "a"), (2, "b")]


def test_side_file_reader(spark, tmp_path):
    f = tmp_path / "codes.txt"
    # made-up side-file lines for the test
    f.write_text("1,女\n2,男\n1,  xyz \n3,\n", encoding="utf-8")
    lines = pp.side_file_lines(spark, str(f))
    got = {r.code: r.label for r in pp.side_file_labels(lines).collect()}
    assert got == {1: "x", 2: "男"}


def test_latest_label_fixture(spark):
    # Fact, update a, fact, update b, fact: default, a, b.
    ts = lambda s: F.timestamp_seconds(F.lit(s))
    people = spark.range(3).select(
        F.col("id").alias("seq"), F.lit(1).alias("id"), F.lit("p").alias("name"), F.lit(7).alias("code"),
        F.lit("addr").alias("address"), F.lit(1.0).alias("price"), F.timestamp_seconds(F.col("id") * 10).alias("event_ts"),
    )
    updates = spark.createDataFrame([(1, 7, "a", 5), (2, 7, "b", 15)], "seq long, code int, label string, t long")
    updates = updates.withColumn("update_ts", F.timestamp_seconds("t")).drop("t")
    got = [r.label for r in pp.latest_label(people, updates).orderBy("seq").collect()]
    assert got == [None, "a", "b"]
    del ts
