"""Word and line counting over landed text: batch totals written as CSV,
running totals in arrival order, single-space tokens, per-day rankings and
sketches, per-file statistics, and whole-line counts per arrival window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rillet.functions.text import words
from rillet.operators.keyed import with_running
from rillet.operators.sequence import bucket_of
from rillet.operators.lateness import LATE, lateness_class, max_before
from rillet.operators.windows import assign_window, top_k_per_group
from rillet.session import run_folder
from rillet.sources.tables import order_width, text_lines

COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def _landed_width(spark: SparkSession, folder: str) -> int:
    return order_width(spark, folder, "text_lines", F.unix_micros("landed"))


def tokens(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with its 1-based position in the line."""
    return lines.select("*", F.posexplode(words("line")).alias("pos", "word")).withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct word (exact, case and punctuation kept)."""
    return tokens(lines.select("line")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def write_counts_csv(counts: DataFrame, out: str) -> None:
    """Write word counts as a CSV folder, replacing what was there."""
    counts.write.mode("overwrite").options(**CSV_OPTIONS).csv(out)


def read_counts_csv(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(COUNT_SCHEMA).options(**CSV_OPTIONS).csv(out)


def count_words_in_folder(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Count the words of every text file under ``source`` into a CSV folder ``out``."""
    lines = spark.read.text(source).withColumnRenamed("value", "line")
    write_counts_csv(word_count(lines), out)
    return read_counts_csv(spark, out)


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals over all landed text lines, written as CSV and read back."""
    out = run_folder(spark, "batch_word_count")
    write_counts_csv(word_count(text_lines(spark, folder)), out)
    return read_counts_csv(spark, out)


def running_word_counts(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Per word occurrence, the word's running total in arrival order
    (landed, path, line_no, then position)."""
    t = tokens(lines.select("path", "line_no", "line", "landed")).withColumn("_lt", F.unix_micros("landed"))
    r = with_running(t, ["word"], ["_lt", "path", "line_no", "pos"], rank="n", width=width)
    return r.select("path", "line_no", "pos", "word", "n")


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of every word, one row per token occurrence, final over the whole input."""
    from rillet.streaming.words import run_word_count_stream

    return run_word_count_stream(spark, folder, run_folder(spark, "streaming_word_count"))


def space_tokens(lines: DataFrame) -> DataFrame:
    """Split on single spaces after dropping trailing spaces; pair each token with 1.

    Leading and inner empty tokens stay; an empty line gives one empty token
    and a line of spaces only gives none.
    """
    body = F.rtrim("line")
    kept = lines.where(~((F.length("line") > 0) & (F.length(body) == 0)))
    exploded = kept.select("path", "line_no", F.posexplode(F.split(body, " ", -1)).alias("pos", "token"))
    return exploded.select("path", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "token", F.lit(1).alias("one"))


def tokenize_space(spark: SparkSession, folder: str) -> DataFrame:
    """Single-space tokens of every landed text line, each paired with 1."""
    return space_tokens(text_lines(spark, folder))


def landed_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("day", F.to_date("landed"))


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per landed day, the ``k`` most frequent words (ties by word)."""
    counts = tokens(landed_day(lines).select("day", "line")).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["day"], [F.col("n").desc(), F.col("word").asc()], k, spread="word")
    return top.select("day", F.col("rank").cast("int"), "word", "n")


def top_words_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of each day's landed text."""
    return top_words(text_lines(spark, folder))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct tokens and landed time."""
    per_line = lines.select("path", "landed", F.size(words("line")).alias("_k"))
    stats = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_k") == 0).alias("n_blank"),
        F.sum("_k").cast("long").alias("n_tokens"),
        F.min("landed").alias("landed"),
    )
    distinct = tokens(lines.select("path", "line")).select("path", "word").distinct().groupBy("path").agg(
        F.count(F.lit(1)).alias("n_distinct")
    )
    out = stats.join(distinct, "path", "left").withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0).cast("long")))
    return out.select("path", "n_lines", "n_blank", "n_tokens", "n_distinct", "landed")


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed text file: lines, blank lines, tokens and distinct tokens."""
    return file_stats(text_lines(spark, folder))


def distinct_words_per_day(lines: DataFrame) -> DataFrame:
    """Per landed day, its distinct words, reduced to one row for each word first."""
    t = tokens(landed_day(lines).select("day", "line"))
    return t.select("day", "word").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("distinct_words"))


def approx_distinct_words_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct words per day of landed text."""
    return distinct_words_per_day(text_lines(spark, folder))


def line_counts(
    lines: DataFrame, size_ms: int = 5_000, lateness_ms: int = 2_000, width: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Whole-line counts per arrival-time window, and the rows too late for their window.

    Lines are stamped with their arrival time (``landed``).  A row is late when
    the greatest arrival time seen before it has passed its window's end plus
    the allowed lateness; arrival time never runs back, so normally none is.
    """
    stamped = assign_window(lines.select("path", "line_no", "line", "landed"), F.col("landed"), size_ms)
    counts = stamped.groupBy("line", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n"))
    stamped = stamped.withColumn("_lt", F.unix_micros("landed"))
    bucket = bucket_of("_lt", width) if width else None
    seen = max_before(stamped, F.unix_millis("landed"), ["_lt", "path", "line_no"], "_wm", bucket=bucket)
    late = seen.where(lateness_class("_wm", F.unix_millis("window_end"), lateness_ms) == LATE).drop("_wm", "_lt")
    return counts, late


def tumbling_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Identical whole lines per 5 s arrival window; late rows go to a side output."""
    counts, late = line_counts(text_lines(spark, folder), width=_landed_width(spark, folder))
    late.write.mode("overwrite").parquet(run_folder(spark, "tumbling_line_count_late"))
    return counts


_TOK = (
    "SELECT *, list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '') AS toks FROM text_lines"
)
_OCC = f"SELECT path, line_no, landed, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos FROM ({_TOK})"

BATCH_WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM ({_OCC}) GROUP BY word"

STREAMING_WORD_COUNT_SQL = f"""
SELECT path, line_no, pos::INTEGER AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY landed, path, line_no, pos) AS n
FROM ({_OCC})
"""

TOKENIZE_SPACE_SQL = """
WITH b AS (SELECT path, line_no, line, regexp_replace(line, ' +$', '') AS body FROM text_lines),
k AS (SELECT * FROM b WHERE NOT (length(line) > 0 AND length(body) = 0)),
s AS (SELECT path, line_no, string_split(body, ' ') AS parts FROM k)
SELECT path, line_no, generate_subscripts(parts, 1)::INTEGER AS pos, unnest(parts) AS token, 1 AS one FROM s
"""

TOP_WORDS_PER_DAY_SQL = f"""
WITH c AS (SELECT CAST(landed AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*)::BIGINT AS n FROM ({_OCC}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, word ASC) AS rank FROM c)
SELECT day, rank::INTEGER AS rank, word, n FROM r WHERE rank <= 10
"""

WORD_COUNT_PER_FILE_SQL = f"""
WITH t AS ({_TOK}),
d AS (SELECT path, count(DISTINCT word)::BIGINT AS n_distinct FROM ({_OCC}) GROUP BY path)
SELECT t.path, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE len(toks) = 0)::BIGINT AS n_blank,
       sum(len(toks))::BIGINT AS n_tokens, coalesce(any_value(d.n_distinct), 0)::BIGINT AS n_distinct,
       min(landed) AT TIME ZONE 'UTC' AS landed
FROM t LEFT JOIN d ON d.path = t.path GROUP BY t.path
"""

EXACT_DISTINCT_WORDS_PER_DAY_SQL = f"""
SELECT CAST(landed AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT word)::BIGINT AS distinct_words FROM ({_OCC}) GROUP BY 1
"""

TUMBLING_LINE_COUNT_SQL = """
SELECT line, make_timestamp((epoch_us(landed) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(landed) // 5000000) * 5000000 + 5000000) AS window_end, count(*)::BIGINT AS n
FROM text_lines GROUP BY line, epoch_us(landed) // 5000000
"""
