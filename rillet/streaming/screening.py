"""Screening counters of a running stream of reading lines.

Each batch stores what it counted, by landing time, under its batch id.  The
totals at a landing are the sums of all stored counts up to it, so a stop, a
restart or a batch that runs twice never counts a line again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import to_double
from rillet.operators.keyed import with_running
from rillet.operators.screening import above
from rillet.plans.lines import reading_fields
from rillet.streaming.batches import batch_path, first_deliveries, run_until_done

COUNTS = "landed timestamp, normal bigint, abnormal bigint"


def landing_counts(lines: DataFrame, threshold: float = 36.4) -> DataFrame:
    """Normal and abnormal readings of each landing; lines without a readable temperature count as neither."""
    t = to_double("_f3")
    hot = above(t, threshold)
    return reading_fields(lines).groupBy("landed").agg(
        F.count_if(t.isNotNull() & ~hot).alias("normal"), F.count_if(hot).alias("abnormal")
    )


def screening_totals(lines: DataFrame, work: str, threshold: float = 36.4) -> DataFrame:
    """Run a stream of lines until caught up; return the counters as they stood after each landing so far.

    A (path, line_no) counts once over the whole life of the stream under ``work``.
    """

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        landing_counts(rows, threshold).write.mode("overwrite").parquet(batch_path(f"{work}/counts", batch_id))

    run_until_done(first_deliveries(lines, "path", "line_no"), on_batch, f"{work}/checkpoint")
    stored = lines.sparkSession.read.schema(COUNTS).parquet(f"{work}/counts")
    landings = stored.groupBy("landed").agg(F.sum("normal").alias("_n"), F.sum("abnormal").alias("_a")).withColumn("_us", F.unix_micros("landed"))
    totals = with_running(landings, [], ["_us"], sums={"normal": F.col("_n"), "abnormal": F.col("_a")})
    return totals.select("landed", "normal", "abnormal", (F.col("normal") + F.col("abnormal")).alias("total"))


SCREENING_TOTALS_SQL = r"""
WITH l AS (SELECT DISTINCT path, line_no, line, landed FROM reading_lines),
f AS (SELECT landed, regexp_replace(string_split(line, ',')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM l),
v AS (SELECT landed, CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(NaN|Infinity)')
                          THEN CASE WHEN NOT contains(t, 'NaN') AND CAST(t AS DOUBLE) > 36.4 THEN 'abnormal' ELSE 'normal' END END AS kind FROM f),
n AS (SELECT landed, count(*) FILTER (kind = 'normal') AS a, count(*) FILTER (kind = 'abnormal') AS b FROM v GROUP BY landed)
SELECT landed, (sum(a) OVER w)::BIGINT AS normal, (sum(b) OVER w)::BIGINT AS abnormal, (sum(a + b) OVER w)::BIGINT AS total
FROM n WINDOW w AS (ORDER BY landed)
"""
