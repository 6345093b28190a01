"""Compare a Spark result with the same result computed by DuckDB's SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = [
    "card_customers",
    "score_requests",
    "campaign_messages",
    "message_templates",
    "experiment_runs",
    "fold_predictions",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def sql_rows(tables_dir: str, sql: str):
    return normalise(duck(tables_dir).execute(sql).fetchall())


def assert_same(df, sql: str, tables_dir: str) -> None:
    got = spark_rows(df)
    want = sql_rows(tables_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for a, b in zip(got, want):
        assert a == b, f"Spark {a} != SQL {b}"
