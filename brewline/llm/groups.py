"""Whole groups of rows from a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by their first ``keys`` columns, with group offsets."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        starts = _group_starts(table, keys)
        last = int(starts[-1]) if len(starts) else 0
        if last:
            yield table.slice(0, last), starts
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest, np.array([0, rest.num_rows])


def _group_starts(table: pa.Table, keys: int) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, np.int64)
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for k in range(keys):
        column = table.column(k).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)
