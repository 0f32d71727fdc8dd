"""Printing results from the command line."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_rows(df: DataFrame) -> None:
    """Print every row, tab-separated under a header; one partition at a time is held in memory."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")
