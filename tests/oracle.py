"""Compare a Spark job with the SQL that states what it returns.

The SQL runs in DuckDB over the same Parquet tables, each registered as a
view under its table name.  Rows are compared as multisets after a
normalisation that makes decimals, doubles, dates, timestamps and nested
values comparable across the two engines.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

PLANS_DIR = Path(__file__).resolve().parent.parent / "obralens" / "plans"


def sql_text(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep="T")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, sql: str, tables_dir: str, max_report: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and the SQL's result; empty when equal."""
    cols, drows = duck_rows(sql, tables_dir)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    srows = normalise([tuple(r) for r in spark_df.collect()])
    drows = normalise(drows)
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} sql {len(drows)}")
    sset, dset = {}, {}
    for r in srows:
        sset[r] = sset.get(r, 0) + 1
    for r in drows:
        dset[r] = dset.get(r, 0) + 1
    only_s = [r for r in sset if sset[r] != dset.get(r, 0)]
    only_d = [r for r in dset if dset[r] != sset.get(r, 0)]
    for r in only_s[:max_report]:
        problems.append(f"spark only: {r}")
    for r in only_d[:max_report]:
        problems.append(f"sql only:   {r}")
    if only_s or only_d:
        problems.append(f"{len(only_s)} spark-only and {len(only_d)} sql-only rows")
    return problems
