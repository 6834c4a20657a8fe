"""Helpers to compare a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

LEDGER_TABLES = ("ledger_lines", "ledger_uploads", "search_terms", "households", "closing_notices")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duck_rows(con, sql: str) -> pd.DataFrame:
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.date() if value == value.normalize() else value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def _key(row: dict, key: list[str]):
    return tuple((v is None, "" if v is None else v) for v in (row[k] for k in key))


def compare(spark_result: list[dict], reference: pd.DataFrame, key: list[str],
            rel: float = 1e-9, abs_tol: float = 1e-6) -> list[str]:
    """Differences between two results matched on ``key`` (empty when equal)."""
    ref_rows = [{k: _norm(v) for k, v in r.items()} for r in reference.to_dict("records")]
    got_rows = [{k: _norm(v) for k, v in r.items()} for r in spark_result]
    problems = []
    if len(ref_rows) != len(got_rows):
        problems.append(f"row count {len(got_rows)} != reference {len(ref_rows)}")
    ref_map = {_key(r, key): r for r in ref_rows}
    got_map = {_key(r, key): r for r in got_rows}
    if len(got_map) != len(got_rows):
        problems.append("key not unique in result")
    for k in list(got_map)[:]:
        if k not in ref_map:
            problems.append(f"unexpected row {k}")
            if len(problems) > 10:
                return problems
    for k, ref in ref_map.items():
        got = got_map.get(k)
        if got is None:
            problems.append(f"missing row {k}")
        else:
            for col, rv in ref.items():
                gv = got.get(col)
                if isinstance(rv, float) or isinstance(gv, float):
                    if rv is None or gv is None:
                        ok = rv is None and gv is None
                    else:
                        ok = math.isclose(float(gv), float(rv), rel_tol=rel, abs_tol=abs_tol)
                else:
                    ok = gv == rv
                if not ok:
                    problems.append(f"{k} {col}: {gv!r} != {rv!r}")
        if len(problems) > 10:
            break
    return problems
