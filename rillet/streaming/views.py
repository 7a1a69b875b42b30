"""SQL over streams: a streaming DataFrame registered as a view and queried.

Spark plans a SQL query over a streaming view like any other streaming
DataFrame; the result is itself a stream to start with a sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_sql(spark: SparkSession, stream: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``stream`` as ``view`` and return ``query`` (which reads the view) as a stream."""
    if not stream.isStreaming:
        raise ValueError("stream_sql expects a streaming DataFrame")
    stream.createOrReplaceTempView(view)
    return spark.sql(query)


def list_views(spark: SparkSession) -> list[str]:
    """Names of the temporary views of the session."""
    return [t.name for t in spark.catalog.listTables() if t.isTemporary]
