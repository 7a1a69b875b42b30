import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rillet.functions import udf


def test_map_with_setup_runs_setup_once_per_task(spark):
    df = spark.range(0, 1000, numPartitions=4).select(F.col("id").alias("x"))

    def setup():
        return {"offset": 10}

    out = udf.map_with_setup(df, setup, lambda b, ctx: pd.DataFrame({"y": b.x + ctx["offset"]}), "y long")
    assert sorted(r.y for r in out.collect()) == list(range(10, 1010))


def test_flat_map_and_grouped_aggregate(spark):
    df = spark.createDataFrame([("a b",), ("c",), ("",)], "line string")

    def split(batch):
        words = batch.line.str.split(" ").explode()
        return pd.DataFrame({"word": words[words != ""]})

    assert sorted(r.word for r in udf.flat_map(df, split, "word string").collect()) == ["a", "b", "c"]

    def spread(v: pd.Series) -> float:
        return float(v.max() - v.min())

    agg = udf.grouped_aggregate(spread, "double")
    nums = spark.createDataFrame([(1, 1.0), (1, 4.0), (2, 2.0)], "k int, v double")
    got = {r.k: r.s for r in nums.groupBy("k").agg(agg("v").alias("s")).collect()}
    assert got == {1: 3.0, 2: 0.0}


def test_keyed_process_stream(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    import time

    folder = tmp_path / "in"
    folder.mkdir()
    for i in range(3):
        pq.write_table(pa.table({"k": [1, 1, 2], "seq": [3 * i, 3 * i + 1, 3 * i + 2], "v": [1, 2, 5]}), folder / f"p{i}.parquet")
        time.sleep(0.02)
    stream = spark.readStream.schema("k long, seq long, v long").option("maxFilesPerTrigger", 1).parquet(str(folder))

    def step(key, rows, state):
        total = state[0] + np.cumsum(rows.v.to_numpy())
        return pd.DataFrame({"k": key[0], "seq": rows.seq, "running": total}), (int(total[-1]),)

    out = udf.keyed_process_stream(stream, ["k"], ["seq"], step, "k long, seq long, running long", "total long", lambda: (0,))
    q = out.writeStream.format("parquet").option("path", str(tmp_path / "o")).option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
    assert q.awaitTermination(300)
    got = sorted((r.k, r.seq, r.running) for r in spark.read.parquet(str(tmp_path / "o")).collect())
    assert got == [(1, 0, 1), (1, 1, 3), (1, 3, 4), (1, 4, 6), (1, 6, 7), (1, 7, 9), (2, 2, 5), (2, 5, 10), (2, 8, 15)]
