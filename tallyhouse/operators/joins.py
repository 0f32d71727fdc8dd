"""Join helpers: broadcast a lookup side only when its size is proven small."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may have and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


_KNOWN: dict[tuple, bool] = {}
_KNOWN_LOCK = threading.Lock()


def has_at_most(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (default ``BROADCAST_MAX_ROWS``).

    Stops counting after ``max_rows + 1`` rows, so a large table is not counted in full. Inputs are
    append-only feeds, so the answer is remembered per plan and set of input files: a new file
    changes the key and the rows are counted again.
    """
    bound = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    files = tuple(sorted(df.inputFiles()))
    key = (df.semanticHash(), files, bound) if files else None
    if key is not None:
        with _KNOWN_LOCK:
            if key in _KNOWN:
                return _KNOWN[key]
    small = df.limit(bound + 1).count() <= bound
    if key is not None:
        with _KNOWN_LOCK:
            _KNOWN[key] = small
    return small


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast hint when ``small`` was proven; otherwise a shuffle join, with skew splitting by AQE."""
    return F.broadcast(df) if small else df
