"""Run reference SQL in DuckDB over a folder of Parquet tables and compare with Spark rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

import quire

PLANS = Path(quire.__file__).parent / "plans"


def duck_rows(sql_name: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    cur = con.execute((PLANS / f"{sql_name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(spark_df, sql_name: str, folder: str):
    cols, expected = duck_rows(sql_name, folder)
    got = spark_df.select(*cols).collect()
    exp_bag, got_bag = as_bag(expected), as_bag(got)
    missing = exp_bag - got_bag
    extra = got_bag - exp_bag
    assert not missing and not extra, (
        f"{sql_name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
    return len(expected)
