"""Comparing Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["station_lines", "catalog_files", "hourly_lines", "api_responses", "wind_messages", "observation_hits",
          "text_objects", "published_messages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql: str, digits: int = 6):
    expected = normalise(con.execute(sql).fetchall(), digits)
    got = normalise(spark_rows(spark_df), digits)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"{a} != {b}"


def assert_same_in_duck(spark_df, con, sql: str, folder: str, digits: int = 6):
    """Compare large results inside DuckDB: multiset difference both ways, doubles rounded."""
    path = f"{folder}/spark_result"
    spark_df.write.mode("overwrite").parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW want AS {sql}")
    cols = con.execute("DESCRIBE got").fetchall()
    exprs = ", ".join(f'round("{c[0]}", {digits}) AS "{c[0]}"' if c[1] == "DOUBLE" else f'"{c[0]}"' for c in cols)
    names = ", ".join(f'"{c[0]}"' for c in cols)
    n_got, n_want = (con.execute(f"SELECT count(*) FROM {v}").fetchone()[0] for v in ("got", "want"))
    assert n_got == n_want, f"row count {n_got} != {n_want}"
    extra = con.execute(f"SELECT count(*) FROM (SELECT {exprs} FROM got EXCEPT ALL "
                        f"SELECT {exprs} FROM (SELECT {names} FROM want))").fetchone()[0]
    assert extra == 0, f"{extra} rows differ"
