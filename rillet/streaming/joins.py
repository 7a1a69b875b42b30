"""Window joins of two running streams."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rillet.streaming.batches import keep_state_on_disk

PAIRS = "left string, right string, start long, end long"
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class SessionJoiner(StatefulProcessor):
    """Keeps the rows of a key's open sessions and gives the pairs of those that have closed.

    A session is closed when the stream's watermark has passed it, or when the
    latest times of both sides of the key itself are further ahead than rows may
    be late.  So a busy key keeps a few seconds of rows, not a whole batch.
    """

    def __init__(self, gap_us: int, delay_us: int) -> None:
        self.gap_us, self.delay_us = gap_us, delay_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "latest_left long, latest_right long, rows binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        return self._close([r[["time", "side", "row"]] for r in rows if len(r)], timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._close([], timerValues.getCurrentWatermarkInMs())

    def _close(self, frames: list[pd.DataFrame], watermark_ms: int) -> Iterator[pd.DataFrame]:
        before = self.open.get()
        latest = [None, None] if before is None else list(before[:2])
        if before is not None:
            frames = [pickle.loads(before[2]), *frames]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).drop_duplicates().sort_values("time", kind="stable", ignore_index=True)
        time, side = rows["time"].to_numpy(), rows["side"].to_numpy()
        for i in (0, 1):
            if (side == i).any():
                newest = int(time[side == i][-1])
                latest[i] = newest if latest[i] is None else max(latest[i], newest)
        passed = watermark_ms * 1000
        if None not in latest:
            passed = max(passed, min(latest) - self.delay_us)
        firsts = np.flatnonzero(np.append(True, np.diff(time) > self.gap_us))
        lasts = np.append(firsts[1:], len(time)) - 1
        session = np.repeat(np.arange(len(firsts)), lasts - firsts + 1)
        ends = time[lasts] + self.gap_us
        closed = (ends <= passed)[session]
        self._keep(latest, rows[~closed], ends[ends > passed])
        done = rows.assign(session=session)[closed]
        left, right = (done[done["side"] == i][["session", "row"]] for i in (0, 1))
        pairs = left.merge(right, on="session", suffixes=("_left", "_right"))
        if len(pairs):
            at = pairs["session"].to_numpy()
            yield pd.DataFrame({"left": pairs["row_left"], "right": pairs["row_right"], "start": time[firsts[at]], "end": ends[at]})

    def _keep(self, latest: list[int | None], rows: pd.DataFrame, ends: np.ndarray) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if not len(rows):
            self.open.clear()
            return
        self.open.update((*latest, pickle.dumps(rows.reset_index(drop=True))))
        # One timer, for the last session: until then, new rows of the key close the others.
        self.handle.registerTimer(int(-(-int(ends.max()) // 1000)))

    def close(self) -> None:
        pass


def session_pairs_stream(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
    gap: timedelta = timedelta(seconds=1), delay: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Pairs of left and right rows with the same key in the same session window, as sessions close.

    Sessions form over both streams together: rows at most ``gap`` apart share
    one.  Each stream has its own watermark, ``delay`` behind its latest time, and
    the slower one counts.  Once it has passed a session, the session's pairs
    come out and its rows leave the state.  Repeated rows count once.  Gives the
    columns ``left`` and ``right`` (structs), ``session_start`` and ``session_end``
    (last time plus the gap).
    """
    keep_state_on_disk(left.sparkSession)
    gap_us, delay_us = (x // timedelta(microseconds=1) for x in (gap, delay))
    kinds = [df.select(F.struct("*").alias("row")).schema["row"].dataType for df in (left, right)]

    def half(side: int, df: DataFrame, time: str) -> DataFrame:
        rows = df.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(side).alias("side"), F.to_json(F.struct("*"), EXACT_TIMES).alias("row"))
        return rows.withWatermark("_time", f"{delay_us} microseconds")

    both = half(0, left, left_time).unionByName(half(1, right, right_time)).where("_key IS NOT NULL AND _time IS NOT NULL")
    both = both.select("_key", F.unix_micros("_time").alias("time"), "side", "row")
    pairs = both.groupBy("_key").transformWithStateInPandas(SessionJoiner(gap_us, delay_us), PAIRS, "Append", "EventTime")
    return pairs.select(
        *[F.from_json(side, kind, EXACT_TIMES).alias(side) for side, kind in zip(("left", "right"), kinds, strict=True)],
        F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
    )
