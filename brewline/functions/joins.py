"""Join helpers with an explicit size check before any broadcast."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task; above it the
# join falls back to a shuffle join that adaptive execution may still convert.
BROADCAST_MAX_ROWS = 200_000

# Outcome of the size check per (plan, input files, limit). A table whose
# files change gets new file names and so a new check.
_checked: dict[tuple, bool] = {}
_lock = threading.Lock()


def _fits(df: DataFrame, max_rows: int) -> bool:
    try:
        key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    except Exception:
        key = None
    if key is not None:
        with _lock:
            if key in _checked:
                return _checked[key]
    fits = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        with _lock:
            _checked[key] = fits
    return fits


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` is proven to hold at most ``max_rows`` rows."""
    return _fits(df, max_rows)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows of the (pruned) input, so it
    stays cheap whatever the table size, and its outcome is remembered for the
    same plan over the same files; a larger table is returned unmarked.
    """
    return F.broadcast(df) if _fits(df, max_rows) else df
