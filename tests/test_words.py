import os
import time

import pyarrow.parquet as pq
import pytest

from rillet.plans import words as wd
from rillet.sources.landing import LINE_SCHEMA, read_text_files
from rillet.streaming.words import word_count_stream
from tests.compare import assert_same, duck

CASES = [
    (wd.batch_word_count, wd.BATCH_WORD_COUNT_SQL),
    (wd.streaming_word_count, wd.STREAMING_WORD_COUNT_SQL),
    (wd.tokenize_space, wd.TOKENIZE_SPACE_SQL),
    (wd.top_words_per_day, wd.TOP_WORDS_PER_DAY_SQL),
    (wd.word_count_per_file, wd.WORD_COUNT_PER_FILE_SQL),
    (wd.tumbling_line_count, wd.TUMBLING_LINE_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_words_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.day: r.distinct_words for r in wd.approx_distinct_words_per_day(spark, folder).collect()}
    want = {r.day: r.distinct_words for r in duck(folder, wd.EXACT_DISTINCT_WORDS_PER_DAY_SQL).itertuples()}
    assert got.keys() == want.keys()
    for day, exact in want.items():
        if exact <= 1000:
            assert got[day] == exact
        else:
            assert abs(got[day] - exact) <= 0.05 * exact


def test_fixture_word_counts(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "hello.txt").write_text("this this\nhe    he    he\nnice nice\none this\n", encoding="utf-8")
    got = {r.word: r.n for r in wd.count_words_in_folder(spark, str(src), str(tmp_path / "out")).collect()}
    assert got == {"this": 3, "he": 3, "nice": 2, "one": 1}
    lines = read_text_files(spark, str(src))
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4]


def test_space_tokens_fixture(spark):
    df = spark.createDataFrame([("p", 1, " a  b "), ("p", 2, ""), ("p", 3, "  ")], "path string, line_no long, line string")
    got = [(r.line_no, r.token) for r in wd.space_tokens(df).orderBy("line_no", "pos").collect()]
    assert got == [(1, ""), (1, "a"), (1, ""), (1, "b"), (2, "")]


def test_stream_resumes_without_loss_or_repeats(spark, odd, tmp_path):
    """Land the lines as three files in order; stop after the first, then resume."""
    table = pq.read_table(os.path.join(odd, "text_lines.parquet")).sort_by(
        [("landed", "ascending"), ("path", "ascending"), ("line_no", "ascending")]
    )
    third = table.num_rows // 3
    parts = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    pq.write_table(parts[0], os.path.join(landing, "a.parquet"))
    stream = lambda: spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    first = word_count_stream(spark, stream(), work).count()
    for name, part in (("b", parts[1]), ("c", parts[2])):
        time.sleep(0.05)
        pq.write_table(part, os.path.join(landing, f"{name}.parquet"))
    got = word_count_stream(spark, stream(), work)
    want = wd.running_word_counts(spark.read.parquet(os.path.join(odd, "text_lines.parquet")))
    assert 0 < first < want.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
