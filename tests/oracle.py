"""Compare a Spark result with DuckDB running reference SQL over the same
Parquet tables (each registered as a view under its table name)."""

import math
import os

import duckdb

TABLES = (
    "churn_extract",
    "scoring_requests",
    "churn_outcomes",
    "prediction_store",
    "source_registry",
    "landed_files",
    "file_manifest",
)


def duck_rows(base_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row, cols):
    return tuple((v is None, str(type(v)), v) if v is not None else (True, "", "") for v in (row[c] for c in cols))


def assert_same(spark_df, base_dir, sql, rel_tol=1e-9):
    """Rows of ``spark_df`` equal the SQL's rows as a multiset (doubles
    compared within a small relative tolerance)."""
    cols, expected = duck_rows(base_dir, sql)
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    assert set(spark_df.columns) == set(cols), (spark_df.columns, cols)
    names = spark_df.columns
    norm_e = sorted((tuple(_norm(r[c]) for c in names) for r in expected), key=repr)
    norm_g = sorted((tuple(_norm(r[c]) for c in names) for r in got), key=repr)
    assert len(norm_e) == len(norm_g), (len(norm_g), len(norm_e))
    for g, e in zip(norm_g, norm_e):
        for a, b, name in zip(g, e, names):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), (name, a, b, g, e)
            else:
                assert a == b, (name, a, b, g, e)
