"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "sensor_readings", "reading_lines", "text_lines", "kafka_records",
    "work_people", "code_labels", "code_updates", "counter_values",
]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    tbl = con.sql(sql).to_arrow_table()
    if hasattr(tbl, "read_all"):
        tbl = tbl.read_all()
    return tbl.to_pandas(date_as_object=True)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return str(v)
    if hasattr(v, "hour") and hasattr(v, "year"):
        return _norm_value(pd.Timestamp(v))
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        r = []
        for v in rec:
            if not isinstance(v, (list, tuple, np.ndarray, bytes, bytearray)) and pd.isna(v) is True:
                r.append(None)
            else:
                r.append(_norm_value(v))
        out.append(tuple(r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, folder: str, sql: str):
    got = spark_df.toPandas()
    want = duck(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, got.columns), rows(want, want.columns)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
