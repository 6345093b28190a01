"""Helpers for small, size-checked tables that are safe to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class TooLarge(ValueError):
    """A table meant to be small exceeded its row bound."""


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list[Row]:
    """Collect ``df`` only if it has at most ``max_rows`` rows; raise otherwise."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLarge(f"{what}: more than {max_rows} rows")
    return rows


def small_table(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Materialise a provably small result as a local table.

    The row count is checked, so a later broadcast of the result has a proven
    size bound, and the local table carries no lineage back to the scan.
    """
    rows = collect_bounded(df, max_rows, what)
    return df.sparkSession.createDataFrame(rows, df.schema)


def one_row(df: DataFrame, what: str) -> Row:
    rows = collect_bounded(df, 1, what)
    if not rows:
        raise ValueError(f"{what}: no rows")
    return rows[0]
