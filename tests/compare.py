"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = [
    "match_log", "fixture_payloads", "schedule_pages", "knockout_ties",
    "odds_documents", "leagues", "league_aliases",
]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    return tuple(
        (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v) for v in row
    )


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(result: DataFrame, expected: pd.DataFrame, tol: float = 1e-9, columns: list[str] | None = None) -> None:
    """The Spark rows equal the expected rows as multisets, doubles within ``tol``."""
    columns = columns or list(expected.columns)
    assert list(result.columns) == list(expected.columns), (result.columns, list(expected.columns))
    got = sorted(_rows(result.toPandas(), columns), key=_sort_key)
    want = sorted(_rows(expected, columns), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        same = all(_close(a, b, tol) for a, b in zip(g, w))
        assert same, f"row {i} differs:\n got  {g}\n want {w}"
