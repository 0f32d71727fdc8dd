"""Ruling out pairs of lines that differ by too many edits, for many pairs at once.

An edit changes at most two of the pairs of neighbouring characters in a line. So the numbers of these pairs, counted in
``BINS`` bins, rule out most lines that differ more, and only the others need their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BINS = 256
_SLICE = 256


def _neighbours(lines: list[str]) -> np.ndarray:
    """For each line the number of its pairs of neighbouring characters in every bin."""
    chars = np.frombuffer("".join(["\n" + line for line in lines] + ["\n"]).encode("utf-32-le"), np.uint32)
    owners = np.repeat(np.arange(len(lines)) * BINS, [len(line) + 1 for line in lines])
    bins = (chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(24)
    return np.bincount(owners + bins, minlength=len(lines) * BINS).reshape(-1, BINS)


def maybe_within_edits(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The rows whose ``a_line`` and ``b_line`` may differ by ``percent`` edits per 100 characters, and all that do so."""
    for batch in batches:
        near = [np.empty(0, bool)]
        for first in range(0, batch.num_rows, _SLICE):
            ones, others = ([line.decode("utf-8", "replace") for line in column.cast(pa.binary()).to_pylist()]
                            for column in map(batch.slice(first, _SLICE).column, ("a_line", "b_line")))
            edits = np.array([max(len(one), len(other)) * percent // 100 for one, other in zip(ones, others)])
            near.append(np.abs(_neighbours(ones) - _neighbours(others)).sum(axis=1) <= 4 * edits)
        yield batch.filter(pa.array(np.concatenate(near)))
