"""Compare a job's DataFrame with its DuckDB SQL over the same tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

from tagflow.plans import sql

TABLES = ["location_hist", "location_msgs", "crossing_hist", "crossing_msgs", "tag_master", "upc_inv_loc",
          "item_master", "dept", "prefix_catalog", "tag_reads", "zone_capacity"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    return df


def _isnull(v):
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _key(v):
    if _isnull(v):
        return (0, 0.0, "")
    if isinstance(v, (int, float, np.integer, np.floating)) and not isinstance(v, bool):
        return (1, round(float(v), 6), "")
    return (2, 0.0, str(v))


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    got, want = _norm(got), _norm(want)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: got {len(got)} want {len(want)}"
    g = sorted(got.itertuples(index=False, name=None), key=lambda r: [_key(v) for v in r])
    w = sorted(want.itertuples(index=False, name=None), key=lambda r: [_key(v) for v in r])
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, got.columns):
            xn, yn = _isnull(x), _isnull(y)
            if xn or yn:
                assert xn and yn, (c, a, b)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            else:
                assert pd.Timestamp(x) == pd.Timestamp(y) if hasattr(x, "year") else x == y, (c, a, b)


def check(spark_df, root: str, name: str, **kw):
    want = duck(root).execute(sql.load(name)).df()
    got = spark_df.toPandas()
    frames_equal(got, want, **kw)
    return len(want)
