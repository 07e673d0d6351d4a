"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["telemetry", "telemetry_feed", "telemetry_csv_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    """Hashable form; floats become ('f', value) so they can be compared with a tolerance."""
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes, list, tuple, dict)):
        try:
            v = v.item()
        except Exception:
            pass
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    return v


def _skeleton(v):
    """The value with every float replaced by a placeholder: the exact part of a row."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
        return "<f>"
    if isinstance(v, tuple):
        return tuple(_skeleton(x) for x in v)
    return v


def _floats(v, out):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
        out.append(v[1])
    elif isinstance(v, tuple):
        for x in v:
            _floats(x, out)
    return out


def _close(a: float, b: float, rel: float) -> bool:
    return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, digits: int = 9, label: str = "", rounding_unit: float = 0.0):
    """Multiset equality; floats equal within 10**-digits (relative or absolute).

    ``rounding_unit`` allows one unit of a rounded column's last digit: engines may
    round a value that sits on a rounding boundary either way.
    """
    rel = 10.0 ** (-digits)
    groups: dict = {}
    for side, rows in ((0, spark_rows), (1, duck_rows)):
        for r in rows:
            c = _canon(tuple(r))
            groups.setdefault(_skeleton(c), ([], []))[side].append(_floats(c, []))
    problems = []
    for key, (a, b) in groups.items():
        if len(a) != len(b):
            problems.append((key, len(a), len(b)))
            continue
        a.sort()
        b.sort()
        for x, y in zip(a, b):
            if not all(_close(p, q, rel) or abs(p - q) <= rounding_unit * (1 + 1e-9) for p, q in zip(x, y)):
                problems.append((key, x, y))
                break
    if problems:
        raise AssertionError(
            f"{label}: {len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows; "
            f"first differences: {problems[:4]}"
        )


def check(df, data_dir: str, sql: str, digits: int = 9, label: str = "", rounding_unit: float = 0.0):
    con = duck(data_dir)
    assert df.columns == [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description], (
        df.columns,
        [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description],
    )
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql), digits, label, rounding_unit)
