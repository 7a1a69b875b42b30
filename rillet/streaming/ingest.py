"""Streaming ingest of landed reading lines into a typed table with a quarantine.

Each (path, line_no) counts once, whenever its copies arrive, so files may land in
any order.  Each batch writes its kept and quarantined rows under its batch id, so
a batch replayed after a restart replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.lines import parse_lines
from rillet.sources.landing import LINE_SCHEMA, stream_table_files
from rillet.streaming.batches import batch_path, first_deliveries, run_until_done

KEPT_SCHEMA = "path string, line_no bigint, id int, name string, ts_ms bigint, temperature double"
QUARANTINE_SCHEMA = "path string, line_no bigint, line string"


def ingest_batch(work: str):
    def on_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(lines, "line").persist()
        kept = parsed.where(F.col("status") == "ok").drop("status", "line")
        kept.write.mode("overwrite").parquet(batch_path(f"{work}/kept", batch_id))
        bad = parsed.where(F.col("status") == "rejected").select("path", "line_no", "line")
        bad.write.mode("overwrite").parquet(batch_path(f"{work}/quarantine", batch_id))
        parsed.unpersist()

    return on_batch


def ingest_stream(spark: SparkSession, lines: DataFrame, work: str, timeout_s: int | None = None) -> DataFrame:
    """Run the ingest until caught up; return the kept table."""
    run_until_done(first_deliveries(lines, "path", "line_no"), ingest_batch(work), f"{work}/checkpoint", timeout_s)
    return kept_table(spark, work)


def kept_table(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(KEPT_SCHEMA).parquet(f"{work}/kept").select(*[c.split()[0] for c in KEPT_SCHEMA.split(", ")])


def quarantine_table(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{work}/quarantine").select("path", "line_no", "line")


def run_ingest(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Ingest the landed reading-line files of ``folder``."""
    return ingest_stream(spark, stream_table_files(spark, folder, "reading_lines", LINE_SCHEMA), work)
