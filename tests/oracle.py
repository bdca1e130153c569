"""Compare a Spark result with the same result computed by DuckDB SQL."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["members", "follows", "member_changes", "score_runs", "web_pages", "web_links",
          "edge_list_lines", "text_lines", "documents"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v + 1e-11, digits)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").value if ts.tzinfo else ts.tz_localize("UTC").value
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def rows_of(records, digits):
    out = [tuple(_norm_value(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql, digits=6):
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall(), digits)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
