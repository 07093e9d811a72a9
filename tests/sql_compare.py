"""Compare a job's DataFrame with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 1e-7, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def rows_of_duck(con, sql: str, cols: list[str]) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = {n: i for i, n in enumerate(names)}
    missing = [c for c in cols if c not in idx]
    if missing:
        raise AssertionError(f"oracle lacks columns {missing}; has {names}")
    return names, Counter(tuple(_norm(r[idx[c]]) for c in cols) for r in data)


def compare(spark_df, con, sql: str, show: int = 5) -> str | None:
    cols, got = rows_of_spark(spark_df)
    _, want = rows_of_duck(con, sql, cols)
    if got == want:
        return None
    extra = got - want
    lack = want - got
    msg = [f"rows spark={sum(got.values())} oracle={sum(want.values())}"]
    msg.append(f"only in spark ({sum(extra.values())}): {list(extra)[:show]}")
    msg.append(f"only in oracle ({sum(lack.values())}): {list(lack)[:show]}")
    return "\n".join(msg)
