"""Time conversions that do not depend on the session time zone.

Event times are zone-less (``timestamp_ntz``) values read as UTC. Casting them to
``timestamp`` would go through the session zone, so conversions here go through
epoch offsets instead: the same job gives the same answer in any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    return F.expr(_EPOCH_NTZ)


def epoch_millis(ntz: Column | str) -> Column:
    """Epoch milliseconds of a zone-less time read as UTC (``toEpochMilli``)."""
    return F.floor(epoch_micros(ntz) / 1000)


def epoch_micros(ntz: Column | str) -> Column:
    """Epoch microseconds of a zone-less time read as UTC.

    ``timestampdiff`` would read both times in the session's zone, an hour off in summer.
    """
    seconds = (_col(ntz) - epoch_ntz()).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def ntz_from_millis(millis: Column | str) -> Column:
    """Zone-less UTC time of epoch milliseconds (``ofEpochMilli`` without a zone)."""
    return F.timestamp_add("MILLISECOND", _col(millis), epoch_ntz())


def ntz_from_micros(micros: Column | str) -> Column:
    return F.timestamp_add("MICROSECOND", _col(micros), epoch_ntz())


def instant(ntz: Column | str) -> Column:
    """The instant (``timestamp``) a zone-less UTC time names, as watermarks need."""
    return F.timestamp_micros(epoch_micros(ntz))


def ntz_of_instant(ts: Column | str) -> Column:
    """The zone-less UTC reading of an instant; the inverse of :func:`instant`."""
    return ntz_from_micros(F.unix_micros(_col(ts)))


def parse_local_datetime(text: Column | str) -> Column:
    """ISO-8601 text without a zone (``2021-08-21T13:00:00``) as a zone-less time."""
    return F.to_timestamp_ntz(_col(text))


def to_millisecond(ts: Column | str) -> Column:
    """Cut a time to millisecond precision (``CAST(ts AS TIMESTAMP_LTZ(3))``)."""
    return F.date_trunc("millisecond", _col(ts))


def tumble_start(ts: Column | str, size: str) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)`` holding ``ts``."""
    return F.window(_col(ts), size).start


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
