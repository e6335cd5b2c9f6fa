"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime | str) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds elapsed from ``start`` to ``end``."""
    return (end - start).cast("long")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, for descending sorts and time bucketing."""
    return (
        (timestamp - timestamp_literal(_EPOCH)).cast("decimal(20, 6)") * 1_000_000
    ).cast("long")


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of the fixed-length period containing the timestamp, in epoch microseconds."""
    epoch_micros = to_epoch_micros(timestamp)
    return epoch_micros - F.pmod(
        epoch_micros, F.lit(duration // timedelta(microseconds=1))
    )
