"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["cdc_messages", "landed_lines", "alert_rules", "rollup_cells", "rollup_members"]


def run_sql(folder: str, sql: str, extra: dict[str, pd.DataFrame] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat") \
                and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s)
    return out


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str]) -> None:
    got = _normal(spark_df.toPandas())
    want = _normal(expected)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    assert len(got) == len(want), (len(got), len(want))
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            np.testing.assert_allclose(a.astype(float).to_numpy(), b.astype(float).to_numpy(), rtol=1e-9,
                                       equal_nan=True, err_msg=c)
        elif pd.api.types.is_datetime64_any_dtype(a):
            assert (a.astype("datetime64[us]") == b.astype("datetime64[us]")).all(), c
        else:
            assert [None if pd.isna(x) else str(x) for x in a] == [None if pd.isna(x) else str(x) for x in b], c
