"""Compare a Spark job with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = df[cols].copy()
    for c in cols:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
    keys = out.copy()
    for c in cols:
        if pd.api.types.is_float_dtype(keys[c]):
            keys[c] = keys[c].round(6)
        elif keys[c].dtype == object:
            keys[c] = keys[c].map(lambda v: "" if v is None else str(v))
    order = keys.sort_values(cols, na_position="first", kind="mergesort").index
    return out.loc[order].reset_index(drop=True)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    g, w = _normalise(got, cols), _normalise(want, cols)
    for c in cols:
        a, b = g[c], w[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            av, bv = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            both_nan = np.isnan(av) & np.isnan(bv)
            same_inf = np.isinf(av) & np.isinf(bv) & (np.sign(av) == np.sign(bv))
            ok = both_nan | same_inf | np.isclose(av, bv, rtol=rtol, atol=atol)
            assert ok.all(), f"column {c}: {np.flatnonzero(~ok)[:5]} {av[~ok][:5]} vs {bv[~ok][:5]}"
        else:
            av = a.astype(object).where(a.notna(), None).tolist()
            bv = b.astype(object).where(b.notna(), None).tolist()
            bad = [i for i, (x, y) in enumerate(zip(av, bv)) if x != y]
            assert not bad, f"column {c}: rows {bad[:5]}: {[av[i] for i in bad[:5]]} vs {[bv[i] for i in bad[:5]]}"
