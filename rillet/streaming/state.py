"""Keyed state for streams: the stream forms of the per-key sequence jobs.

Each function groups a streaming DataFrame by key and keeps a small state row
per key: the previous temperature (and its arrival time) for jump alerts, the
pending pair for count windows, running
totals for count triggers, the last values for last-n lists, and the latest
label for as-of enrichment.  Within a micro-batch a key's rows are sorted by
the arrival column; across batches each key's rows must arrive in that order,
which holds when files land in arrival order.  Results equal the table forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.streaming.batches import keep_state_on_disk

JUMP_OUT = "seq long, name string, id int, ts_ms long, temperature double, prev_temperature double"


def _rows(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable").reset_index(drop=True)


class JumpDetector(StatefulProcessor):
    """Remembers the last reading of each sensor and compares the next one with it.

    Readings must come in ``seq`` order from batch to batch; within a batch they
    are sorted here.  A reading that is not behind the remembered one is a
    redelivery and counts as seen.
    """

    def __init__(self, threshold: float, ttl_ms: int | None) -> None:
        self.threshold, self.ttl_ms = threshold, ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "seq long, temperature double, arrived_us long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        readings = _rows(rows, ["seq"]).drop_duplicates("seq")
        before = self.last.get()
        if before is not None:
            readings = readings[readings["seq"] > before[0]]
        if readings.empty:
            return
        seq, t, at = (readings[c].to_numpy() for c in ("seq", "temperature", "arrived_us"))
        first = (np.nan, 0) if before is None else before[1:]
        prev, prev_at = np.append(first[0], t[:-1]), np.append(first[1], at[:-1])
        with np.errstate(invalid="ignore"):
            jumped = (prev != 0) & (np.abs(t - prev) > self.threshold)
        if self.ttl_ms is not None:
            jumped &= at - prev_at < self.ttl_ms * 1000
        self.last.update((int(seq[-1]), float(t[-1]), int(at[-1])))
        yield readings.assign(prev_temperature=prev)[jumped].drop(columns="arrived_us")

    def close(self) -> None:
        pass


def jump_alerts_stream(readings: DataFrame, threshold: float = 1.0, ttl_ms: int | None = None) -> DataFrame:
    """Temperature jump alerts over a reading stream in ``seq`` order, each with the batch of its reading.

    The state is one reading for each sensor name.  With ``ttl_ms`` it is usable
    only by a reading that arrived less than that time later.
    """
    keep_state_on_disk(readings.sparkSession)
    src = readings.where(F.col("name").isNotNull() & F.col("temperature").isNotNull()).select(
        "seq", "name", "id", "ts_ms", "temperature", F.unix_micros("arrived").alias("arrived_us")
    )
    return src.groupBy("name").transformWithStateInPandas(JumpDetector(threshold, ttl_ms), JUMP_OUT, "Append", "None")


def count_window_stream(values: DataFrame, n: int = 2) -> DataFrame:
    """Per key, the truncated mean of every ``n`` values; state holds the
    unfinished window and the number of windows emitted."""

    def step(key, chunks, state: GroupState):
        rows = _rows(chunks, ["seq"])
        if rows.empty:
            return
        done, pend_seq, pend_val = (state.get if state.exists else (0, [], []))
        seqs = list(pend_seq) + rows["seq"].tolist()
        vals = list(pend_val) + rows["value"].tolist()
        full = len(vals) // n
        out = []
        for i in range(full):
            s = sum(vals[i * n:(i + 1) * n])
            mean = abs(s) // n * (1 if s >= 0 else -1)
            out.append((key[0], done + i + 1, seqs[(i + 1) * n - 1], mean))
        state.update((done + full, seqs[full * n:], vals[full * n:]))
        yield pd.DataFrame(out, columns=["key", "pair_no", "last_seq", "average"])

    return values.groupBy("key").applyInPandasWithState(
        step,
        "key long, pair_no long, last_seq long, average long",
        "done long, pend_seq array<long>, pend_val array<long>",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def count_trigger_stream(values: DataFrame, n: int = 4, purge: bool = False) -> DataFrame:
    """Per key, a firing every ``n`` rows with the running (or, with ``purge``,
    since-last-firing) sum; state holds the row count and both sums."""

    def step(key, chunks, state: GroupState):
        rows = _rows(chunks, ["seq"])
        if rows.empty:
            return
        count, total, since = state.get if state.exists else (0, 0, 0)
        out = []
        for seq, v in zip(rows["seq"].tolist(), rows["value"].tolist()):
            count, total, since = count + 1, total + v, since + v
            if count % n == 0:
                out.append((key[0], count // n, seq, since if purge else total))
                since = 0
        state.update((count, total, since))
        yield pd.DataFrame(out, columns=["key", "fire_no", "last_seq", "total"])

    return values.groupBy("key").applyInPandasWithState(
        step, "key long, fire_no long, last_seq long, total long", "count long, total long, since long",
        "append", GroupStateTimeout.NoTimeout,
    )


def last_values_stream(values: DataFrame, n: int = 3) -> DataFrame:
    """At each row, its key's last ``n`` values; state is a list of the last ``n - 1``."""

    def step(key, chunks, state: GroupState):
        rows = _rows(chunks, ["seq"])
        if rows.empty:
            return
        kept = list(state.get[0]) if state.exists else []
        out = []
        for seq, v in zip(rows["seq"].tolist(), rows["value"].tolist()):
            kept = (kept + [v])[-n:]
            out.append((seq, key[0], list(kept)))
        state.update((kept[-(n - 1):] if n > 1 else [],))
        yield pd.DataFrame(out, columns=["seq", "key", "last_values"])

    return values.groupBy("key").applyInPandasWithState(
        step, "seq long, key long, last_values array<long>", "kept array<long>", "append", GroupStateTimeout.NoTimeout
    )


def latest_label_stream(people: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of labels over one stream holding person records and label updates
    (a ``kind`` column tells them apart); state is each code's latest label.
    An update applies to records at or after its time in the same or later batches."""
    p = people.select(
        F.lit(1).alias("kind"), "code", F.unix_micros("event_ts").alias("t"), "seq", "id", "name", "address", "price",
        F.lit(None).cast("string").alias("label"),
    )
    u = updates.select(
        F.lit(0).alias("kind"), "code", F.unix_micros("update_ts").alias("t"), "seq", F.lit(None).cast("int").alias("id"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("address"),
        F.lit(None).cast("double").alias("price"), "label",
    )
    return latest_label_on(p.unionByName(u))


def latest_label_on(both: DataFrame) -> DataFrame:
    """As :func:`latest_label_stream`, on an already merged stream."""

    def step(key, chunks, state: GroupState):
        rows = _rows(chunks, ["t", "kind", "seq"])
        if rows.empty:
            return
        has, label, lt = state.get if state.exists else (False, None, None)
        out = []
        for r in rows.itertuples(index=False):
            if r.kind == 0:
                has, label, lt = True, r.label, int(r.t)
            else:
                out.append((r.seq, r.id, r.name, key[0], label if has else None, r.address, r.price, int(r.t), lt if has else None))
        state.update((has, label, lt))
        df = pd.DataFrame(out, columns=["seq", "id", "name", "code", "label", "address", "price", "event_us", "label_us"])
        yield df

    out = both.groupBy("code").applyInPandasWithState(
        step,
        "seq long, id int, name string, code int, label string, address string, price double, event_us long, label_us long",
        "has boolean, label string, label_us long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return out.select(
        "seq", "id", "name", "code", "label", "address", "price",
        F.timestamp_micros("event_us").alias("event_ts"), F.timestamp_micros("label_us").alias("label_ts"),
    )


def hottest_window_stream(readings: DataFrame, size: str = "10 seconds", slide: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """Hottest reading per sensor and sliding event-time window with Spark's
    watermark; windows are emitted once the watermark passes their end."""
    r = readings.where(F.col("name").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    r = r.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
    agg = r.groupBy("name", F.window("event_time", size, slide).alias("w")).agg(
        F.max_by(F.struct("seq", "id", "ts_ms", "temperature"), F.struct("temperature", -F.col("seq"))).alias("_top")
    )
    return agg.select(
        "name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "_top.seq", "_top.id", "_top.ts_ms", "_top.temperature",
    )


def sub_key_counts_stream(readings: DataFrame) -> DataFrame:
    """Per sensor name, the running count of readings for each device id.

    Spark keeps the per-(name, id) counts in its state store; run it in update
    mode for changed counts or complete mode for the whole map.
    """
    return readings.where(F.col("name").isNotNull()).groupBy("name", "id").agg(F.count(F.lit(1)).alias("n"))
