"""Repeatable random draws that do not depend on partitioning.

``rand(seed)`` changes with the number and order of partitions. A draw here is
a hash of (seed, salt, key) instead, so one row gets the same value however the
data is split, and different salts give independent draws for one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_hex(seed: int, salt: str, *keys: Column | str) -> Column:
    """md5 hex digest of ``seed|salt|key...`` as text."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [_col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) from the first 32 bits of the md5 of ``seed|salt|key``."""
    hexed = F.substring(hash_hex(seed, salt, *keys), 1, 8)
    return F.conv(hexed, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def uniform_int(seed: int, salt: str, lo: int | Column, hi: int | Column,
                *keys: Column | str) -> Column:
    """An integer from lo to hi, both included."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(uniform(seed, salt, *keys) * (hi_c - lo_c + 1))).cast("int")


def weighted_pick(u: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """Map a uniform draw to one of ``values`` by relative weights.

    The weights need not sum to one; a value of weight zero is never picked.
    """
    if len(values) != len(weights) or not values:
        raise ValueError("values and weights must be non-empty and of equal length")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    expr = None
    cumulative = 0.0
    last = max(i for i, w in enumerate(weights) if w > 0)
    for i, (value, weight) in enumerate(zip(values, weights)):
        if weight <= 0:
            continue
        cumulative += weight
        if i == last:
            expr = F.lit(value) if expr is None else expr.otherwise(F.lit(value))
            break
        cond = u < F.lit(cumulative / total)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def uuid4_text(seed: int, salt: str, *keys: Column | str) -> Column:
    """A version-4 UUID laid out from the md5 of ``seed|salt|key``.

    The 13th hex digit is '4' and the 17th one of 8, 9, a, b, as RFC 4122 asks.
    """
    h = hash_hex(seed, salt, *keys)
    variant = F.substring(F.lit("89ab"),
                          (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
