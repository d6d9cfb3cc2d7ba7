"""Compare a Spark job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("judged_pairs", "unjudged_pairs", "held_out_grades", "product_texts",
          "product_attrs", "spelling_corpus")


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    return v


def normalize_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duckdb_rows(sql: str, data_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df: DataFrame, sql: str, data_dir: str, digits: int = 6) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (doubles rounded)."""
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != list(cols):
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = normalize_rows(got, digits), normalize_rows(expected, digits)
    if a == b:
        return True, f"{len(got)} rows"
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return False, (f"{len(got)} vs {len(expected)} rows; only in Spark: {only_spark}; "
                   f"only in SQL: {only_sql}")
