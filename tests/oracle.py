"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb

SPARK_TO_DUCK = {
    "string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP", "date": "DATE", "boolean": "BOOLEAN",
    "array<string>": "VARCHAR[]", "array<double>": "DOUBLE[]",
}


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _close(a, b) -> bool:
    """Equal, except that rounded doubles may sit one step apart.

    Two engines can compute the same double a few ulps apart; when it lies on
    a rounding boundary, the two six-place roundings differ by one step.
    """
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1.5e-6
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_up(missing: list, extra: list) -> bool:
    """Whether the rows left over on each side match one to one as ``_close``."""
    if len(missing) != len(extra) or len(missing) > 1000:
        return False
    left = list(extra)
    for row in missing:
        hit = next((i for i, other in enumerate(left) if _close(row, other)), None)
        if hit is None:
            return False
        left.pop(hit)
    return True


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_matches(df, sql: str, data_dir: str, check_types: bool = True) -> None:
    """Same columns, types, and rows as a multiset (doubles rounded to 6 places).

    Rows that differ only by one rounding step of a double still match.
    """
    con = duck_connection(data_dir)
    cols, types, expected = duck_rows(con, sql)
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    if check_types:
        got = [SPARK_TO_DUCK.get(t, t) for _, t in df.dtypes]
        for name, g, e in zip(cols, got, types):
            if g.startswith("struct") or e.startswith("STRUCT"):
                continue
            assert g == e, f"type of {name}: spark {g} vs duckdb {e}"
    actual = spark_rows(df)
    ca, ce = Counter(actual), Counter(expected)
    if ca != ce and not _pair_up(list((ce - ca).elements()), list((ca - ce).elements())):
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(
            f"rows differ: {len(actual)} vs {len(expected)} expected;\n"
            f" missing {missing}\n extra {extra}")
