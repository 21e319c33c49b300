import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("cohorts", "workbooks", "sheet_rows", "stored_features", "model_scores")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("insolelab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="insolelab-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="insolelab-test-")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple) and not (a and a[0] == "nan"):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(actual_rows, expected_rows, tol=1e-9):
    """Compare two lists of row tuples as multisets, doubles within a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=repr)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    # Sort on the non-float columns first so near-equal doubles do not reorder rows.
    def key(r):
        return tuple(repr(v) if not isinstance(v, float) else format(v, ".6g") for v in r)
    a = sorted(a, key=key)
    e = sorted(e, key=key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            assert _close(x, y, tol), f"{ra}\n!=\n{re_}"


def compare_with_sql(df, folder, sql, tol=1e-9):
    cols, expected = duck_rows(folder, sql)
    assert list(df.columns) == cols, f"{df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, tol)
    return actual
