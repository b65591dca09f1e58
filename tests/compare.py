"""Helpers to compare a Spark result with expected-result SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "taxi_trips",
    "taxi_zones",
    "corpus_lines",
    "stop_words",
    "lexicon",
    "lemma_exceptions",
    "suffix_rules",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (
            isinstance(a, tuple)
            and isinstance(b, tuple)
            and len(a) == len(b)
            and all(_close(x, y) for x, y in zip(a, b))
        )
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def assert_same_bag(spark_df, data_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame and the DuckDB query give the same bag of rows.

    Columns are matched by name; floats compare with a relative tolerance, since
    sums in different orders differ in the last bits. Returns the row count.
    """
    cols, ref_rows = duckdb_rows(data_dir, sql)
    columns = columns or spark_df.columns
    assert set(columns) <= set(cols), f"expected-result SQL lacks {set(columns) - set(cols)}"
    idx = [cols.index(c) for c in columns]
    ref = [tuple(_norm(r[i]) for i in idx) for r in ref_rows]
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    assert len(got) == len(ref), f"row count {len(got)} != expected {len(ref)}"
    got.sort(key=_sort_key)
    ref.sort(key=_sort_key)
    for g, r in zip(got, ref):
        assert all(_close(a, b) for a, b in zip(g, r)), f"row differs:\n spark {g}\n   ref {r}"
    return len(got)
