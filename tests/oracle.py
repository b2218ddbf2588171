"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "accounts", "org_members", "licenses", "repositories", "commits", "repo_tags",
    "repo_languages", "repo_activity", "api_responses", "listing_pages",
    "staged_commits", "seed_orgs",
)


def duck(data_dir: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of_sql(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    index = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in index) for r in got)


def rows_of_frame(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same(df, con, sql: str) -> None:
    spark_rows = rows_of_frame(df)
    duck_rows = rows_of_sql(con, sql, df.columns)
    missing = duck_rows - spark_rows
    extra = spark_rows - duck_rows
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
