"""Running word totals over a stream of landed text files.

Lines are stored as their files land, each once.  The totals are then numbered
over all stored lines in order of landing, path and line, so the order in which
the stream meets the files makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.plans.words import running_word_counts
from rillet.sources.landing import LINE_SCHEMA, stream_table_files
from rillet.streaming.batches import land


def word_count_stream(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Run the stream of lines until caught up; return every word occurrence so far with its running total."""
    return running_word_counts(land(lines, ["path", "line_no"], work))


def run_word_count_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Stream the landed text-line files of ``folder`` through the running word count."""
    return word_count_stream(spark, stream_table_files(spark, folder, "text_lines", LINE_SCHEMA), work)
