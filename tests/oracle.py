"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def _spark_comparable(df):
    """Instants as epoch microseconds and dates as day numbers, so that values
    outside Python's datetime range still compare."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _duck_comparable(con, sql: str) -> str:
    desc = con.execute(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
    cols = []
    for name, typ, *_ in desc:
        q = '"' + name.replace('"', '""') + '"'
        if typ.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}::TIMESTAMP) AS {q}")
        elif typ == "DATE":
            cols.append(f"({q} - DATE '1970-01-01')::BIGINT AS {q}")
        else:
            cols.append(q)
    return f"SELECT {', '.join(cols)} FROM ({sql})"


def assert_same(df, con, sql: str, digits: int = 6, ordered: bool = False):
    """Same columns, and the same multiset of rows (or sequence when ``ordered``)."""
    names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert list(df.columns) == names, (df.columns, names)
    df = _spark_comparable(df)
    sql = _duck_comparable(con, sql)
    if ordered:
        got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
        want = [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]
    else:
        got = spark_rows(df, digits)
        want = duck_rows(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first: {diff}")
