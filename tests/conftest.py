"""Shared Spark session, sample folders and the DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from collections import Counter
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

TABLES = ("pos_records", "erp_orders", "iot_events", "landed_files")


def data_dir(name: str) -> str:
    """Folder of landed sample tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (SparkSession.builder.master("local[8]")
         .appName("tezgah-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "8g")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str):
    """A DuckDB connection with the landed tables of `folder` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def _close(a, b, rel_tol):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, want, cols, rel_tol=1e-9):
    """Two row lists hold the same multiset of rows, floats compared with a tolerance."""
    got = sorted(got, key=_sort_key)
    want = sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel_tol)]
    if len(got) != len(want) or bad:
        extra = list((Counter(got) - Counter(want)).items())[:5]
        missing = list((Counter(want) - Counter(got)).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; columns {cols}\n"
            f"first mismatches: {bad[:3]}\nunexpected: {extra}\nmissing: {missing}")


def assert_same(spark_df, con, sql, drop=(), rel_tol=1e-9):
    """Spark result and DuckDB statement hold the same multiset of rows."""
    cols, got = rows_of_spark(spark_df, drop)
    want = rows_of_duck(con, sql, cols)
    assert_same_rows(got, want, cols, rel_tol)
