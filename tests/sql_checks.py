"""Compare the rows of a job with reference SQL run by DuckDB."""

from __future__ import annotations

import collections
import datetime
import math

TABLES = ["url_manifest", "fetched_pages", "model_answers", "kg_entities", "kg_relations"]


def duck_over(folder: str):
    """A DuckDB connection with the stored tables of ``folder`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalize(value):
    """Make Spark and DuckDB values comparable."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def row_bag(rows):
    return collections.Counter(tuple(normalize(v) for v in r) for r in rows)


def assert_same_rows(df, con, sql):
    got = df.collect()
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == cols, (df.columns, cols)
    g, e = row_bag(got), row_bag(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
