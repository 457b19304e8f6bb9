"""Epoch milliseconds to local time text and calendar parts.

Everything is computed on TIMESTAMP_NTZ values, so results depend only on the
``zone`` argument and never on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Seconds from the epoch to 0001-01-01 00:00:00 and to 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
# A local time differs from UTC by well under this many seconds.
ZONE_MARGIN_SECONDS = 2 * 86400


def whole_seconds(ms: Column) -> Column:
    """Epoch milliseconds truncated toward zero to whole seconds, as a decimal."""
    exact = ms.cast("decimal(20,0)")
    return ((exact - exact % F.lit(1000)) / F.lit(1000)).cast("decimal(18,6)")


def epoch_ms_to_local(ms: Column, zone: str = "UTC") -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of epoch milliseconds in ``zone``.

    Milliseconds are truncated toward zero, so -1 ms is the epoch itself and
    -1500 ms is one second before it. NULL when the value is NULL or its local
    time falls outside years 1 to 9999.
    """
    in_range = ms.between(
        F.lit((MIN_EPOCH_SECONDS - ZONE_MARGIN_SECONDS) * 1000),
        F.lit((MAX_EPOCH_SECONDS + ZONE_MARGIN_SECONDS) * 1000),
    )
    utc_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.when(in_range, whole_seconds(ms))
    )
    if zone.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        local = utc_wall
    else:
        local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.when(F.year(local).between(1, 9999), local)


def time_text(local: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a TIMESTAMP_NTZ value, NULL for NULL."""
    return F.when(local.isNotNull(), F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(local),
        F.month(local),
        F.dayofmonth(local),
        F.hour(local),
        F.minute(local),
        F.second(local),
    ))


def calendar_parts(local: Column) -> dict[str, Column]:
    """Year, month, day, weekday (1 = Sunday to 7 = Saturday), hour and minute."""
    return {
        "year": F.year(local),
        "month": F.month(local),
        "day": F.dayofmonth(local),
        "weekday": F.dayofweek(local),
        "hour": F.hour(local),
        "minute": F.minute(local),
    }


# Time text of the history table; the last two digits are seconds below 60.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def text_to_local(text: Column) -> Column:
    """The TIMESTAMP_NTZ value of ``yyyy-MM-dd HH:mm:ss`` text, NULL unless it names a real time."""
    places = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
    parts = [F.substring(text, start, length).cast("int") for start, length in places]
    return F.when(text.rlike(TIME_TEXT_PATTERN), F.try_make_timestamp_ntz(*parts))


def local_to_epoch_ms(local: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ value on the clock of ``zone``."""
    return local_seconds(F.convert_timezone(F.lit(zone), F.lit("UTC"), local)) * 1000


def local_seconds(local: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ value on the same clock."""
    days = F.unix_date(local.cast("date")).cast("bigint")
    return days * 86400 + F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)


def utc_date(time: Column) -> Column:
    """UTC calendar date of a TIMESTAMP value, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
