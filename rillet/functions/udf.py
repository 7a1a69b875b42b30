"""Extension points for user logic, run as Arrow-batched Python over Spark partitions.

Built-in column expressions stay the fast path; these helpers cover logic that
expressions cannot state.  Every helper hands Python whole Arrow batches, never
single rows, and per-task set-up runs once per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def map_with_setup(
    df: DataFrame,
    setup: Callable[[], Any],
    fn: Callable[[pd.DataFrame, Any], pd.DataFrame],
    schema: str,
    teardown: Callable[[Any], None] | None = None,
) -> DataFrame:
    """One output row per input row: ``setup`` once per task, ``fn(batch, ctx)`` per batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = setup()
        try:
            for batch in batches:
                out = fn(batch, ctx)
                if len(out) != len(batch):
                    raise ValueError("a row map must return one row per input row")
                yield out
        finally:
            if teardown is not None:
                teardown(ctx)

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Any number of output rows per input row (``fn`` maps a batch to a batch)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def grouped_aggregate(fn: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """A user aggregate over the values of each group, for ``groupBy(...).agg``.

    Spark hands the function each group's values as pandas Series; prefer the
    built-in aggregates, which combine partial results before the shuffle.
    """
    return F.pandas_udf(fn, return_type)


def keyed_process_stream(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Callable[[tuple, pd.DataFrame, Any], tuple[pd.DataFrame, Any]],
    output_schema: str,
    state_schema: str,
    initial: Callable[[], Any],
) -> DataFrame:
    """A user step function over each key's rows of every micro-batch, in
    ``order``, with a state row carried between batches.

    ``step(key, rows, state) -> (output_rows, new_state)``; ``initial()``
    gives the state of a new key.  State is a tuple matching ``state_schema``.
    """

    def run(key, chunks: Iterator[pd.DataFrame], state: GroupState):
        frames = [c for c in chunks if len(c)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values(list(order), kind="stable")
        current = state.get if state.exists else initial()
        out, new_state = step(key, rows, current)
        state.update(tuple(new_state))
        yield out

    return df.groupBy(*keys).applyInPandasWithState(run, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
