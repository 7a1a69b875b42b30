"""Helpers for exactly-once micro-batch outputs.

Each micro-batch writes its outputs under ``b=<batch id>`` with overwrite.  What
a stream remembers is in its state store, which Spark keeps for each batch.  A
batch replayed after a restart starts from the state of the batch before it and
rewrites the same outputs, so nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/b={batch_id:012d}"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of new streams in RocksDB, which holds more than memory and stores only what a batch changed.

    A session that names another state store keeps it.
    """
    for key, value in (("providerClass", ROCKSDB), ("rocksdb.changelogCheckpointing.enabled", "true")):
        if spark.conf.get(f"spark.sql.streaming.stateStore.{key}", None) in (None, DEFAULT_STORE, "false"):
            spark.conf.set(f"spark.sql.streaming.stateStore.{key}", value)


def first_deliveries(stream: DataFrame, *keys: str) -> DataFrame:
    """One row for each key over the whole life of a stream, whenever copies arrive.

    The keys seen so far are the stream's own state: kept in hash partitions with
    Bloom filters, so a batch looks up its own keys and never reads the history.
    The state survives restarts, and a replayed batch gives the same rows again.
    """
    keep_state_on_disk(stream.sparkSession)
    return stream.dropDuplicates(list(keys))


def finish(q: StreamingQuery, timeout_s: int | None = None) -> StreamingQuery:
    """Wait until a query has processed everything, as long as it takes unless a limit is given."""
    if timeout_s is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout_s):
        q.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def run_until_done(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    timeout_s: int | None = None,
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return finish(writer.trigger(availableNow=True).start(), timeout_s)


def batch_results(stream: DataFrame, work: str) -> DataFrame:
    """Run a stream until caught up and return all rows that it has given so far.

    Each batch writes its rows under its batch id, so a batch that runs twice
    writes the same rows again.
    """
    keep_state_on_disk(stream.sparkSession)

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(batch_path(f"{work}/rows", batch_id))

    run_until_done(stream, on_batch, f"{work}/checkpoint")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{work}/rows").select(*stream.columns)


def land(stream: DataFrame, keys: list[str], work: str) -> DataFrame:
    """Store a stream's rows, one for each key, and return all that are stored under ``work``."""
    return batch_results(first_deliveries(stream, *keys), work)
