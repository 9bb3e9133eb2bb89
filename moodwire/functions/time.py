"""Time keys. Batch times are epoch seconds; all keys are UTC whatever the
session time zone, computed with integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
DAY = 86400


def batch_time(arrival: Column, seconds: int = MINUTE) -> Column:
    """End of the arrival's interval in epoch seconds: (floor(s / n) + 1) * n."""
    s = F.unix_seconds(arrival)
    return s - F.pmod(s, F.lit(seconds)) + F.lit(seconds)


def _date(seconds: Column) -> Column:
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(DAY))) / F.lit(DAY)).cast("int"))


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def day_key(seconds: Column) -> Column:
    """'yyyyMMdd' of epoch seconds."""
    return F.date_format(_date(seconds), "yyyyMMdd")


def hour_key(seconds: Column) -> Column:
    """'yyyyMMddHH' of epoch seconds."""
    return F.concat(day_key(seconds), _two((F.pmod(seconds, F.lit(DAY)) / 3600).cast("int")))


def datetime_key(seconds: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of epoch seconds."""
    in_day = F.pmod(seconds, F.lit(DAY))
    return F.concat(
        F.date_format(_date(seconds), "yyyy-MM-dd"), F.lit(" "),
        _two((in_day / 3600).cast("int")), F.lit(":"),
        _two((F.pmod(in_day, F.lit(3600)) / 60).cast("int")), F.lit(":"),
        _two(F.pmod(in_day, F.lit(60))))


def time_keys(seconds: Column) -> Column:
    """All report keys of epoch seconds as struct(day, hour, datetime)."""
    return F.struct(day_key(seconds).alias("day"), hour_key(seconds).alias("hour"),
                    datetime_key(seconds).alias("datetime"))
