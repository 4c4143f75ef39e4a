"""Run a reference SQL query with DuckDB over a data folder and compare it
with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("flow_records", "flows_legacy", "traffic_to_score", "score_requests", "scaler_params",
          "detector_weights", "report_files")


def run_reference(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def frames_match(spark_rows: pd.DataFrame, ref_rows: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9,
                 key: list[str] | None = None) -> tuple[bool, str]:
    cols = list(ref_rows.columns)
    if sorted(cols) != sorted(spark_rows.columns):
        return False, f"columns differ: {list(spark_rows.columns)} vs {cols}"
    if len(spark_rows) != len(ref_rows):
        return False, f"row counts differ: spark {len(spark_rows)} vs reference {len(ref_rows)}"
    order = key or [c for c in cols if ref_rows[c].dtype == object or str(ref_rows[c].dtype).startswith("int")]

    def rows(df: pd.DataFrame) -> list[tuple]:
        recs = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
        idx = [cols.index(c) for c in order] if order else list(range(len(cols)))
        return sorted(recs, key=lambda r: (_sort_key(tuple(r[i] for i in idx)), _sort_key(r)))

    for a, b in zip(rows(spark_rows), rows(ref_rows)):
        for c, x, y in zip(cols, a, b):
            if x is None or y is None:
                if x is not None or y is not None:
                    return False, f"{c}: {x!r} vs {y!r} in {a} / {b}"
            elif isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{c}: {x!r} vs {y!r} in {a} / {b}"
            elif str(x) != str(y):
                return False, f"{c}: {x!r} vs {y!r} in {a} / {b}"
    return True, ""
