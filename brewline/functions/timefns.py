"""Zone-free time arithmetic on TIMESTAMP_NTZ columns.

Every conversion goes through whole numbers of micro- or milliseconds from the
zone-free epoch, so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 of a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts).cast("timestamp_ntz"))


def ntz_from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def ntz_from_seconds(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def ntz_from_epoch_millis(millis: Column | str) -> Column:
    """Epoch milliseconds with no zone, as in change events, to TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", _col(millis).cast("bigint"), epoch_ntz())


def ntz_to_epoch_millis(ts: Column | str) -> Column:
    return F.timestamp_diff("MILLISECOND", epoch_ntz(), _col(ts).cast("timestamp_ntz"))


def round_to_second(ts: Column | str) -> Column:
    """Nearest whole second, exactly half a second rounding up.

    ``floor((micros + 500000) / 1e6)`` rounds halves up for times before the
    epoch as well, where integer division would truncate toward zero.
    """
    micros = ntz_micros(ts)
    seconds = F.floor((micros + F.lit(500_000)) / F.lit(1_000_000)).cast("bigint")
    return ntz_from_seconds(seconds)


def ltz_epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of an instant (TIMESTAMP with zone), e.g. broker time."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def ntz_literal(value) -> Column:
    """A Python datetime as a zone-free timestamp literal, whole seconds.

    The value goes through its text form, so neither the Python process's
    nor the session's time zone shifts it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
