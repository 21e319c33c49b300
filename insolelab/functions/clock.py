"""Clock hours from the date and time cells of a sheet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
#: Days since 1899-12-30, as spreadsheets count them.
DAY_SERIAL = r"^[0-9]{5}\z"
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?\z"
DAY_FRACTION = r"^0\.[0-9]+\z"


def _day(d: Column) -> Column:
    """Days since 1970 of a date cell."""
    turned = F.concat_ws("-", F.substring(d, 7, 4), F.substring(d, 4, 2), F.substring(d, 1, 2))
    day = (
        F.when(d.rlike(ISO_DATE), d.try_cast("date"))
        .when(d.rlike(DOTTED_DATE), turned.try_cast("date"))
        .when(d.rlike(DAY_SERIAL), F.date_add(F.lit("1899-12-30").cast("date"), d.try_cast("int")))
    )
    return F.unix_date(day)


def clock_hour(date: str, time: str) -> Column:
    """Hours since 1970 of a sample, from its date and time cells.

    Null when a cell is null, impossible (February 30) or in none of the forms above. A fraction of a
    day is rounded to the nearest second, so the last half second belongs to the next day.
    """
    t = F.col(time)
    hour = F.when(t.rlike(CLOCK_TIME), F.substring(t, 1, 2).try_cast("int")).when(
        t.rlike(DAY_FRACTION), F.floor(F.round(t.try_cast("double") * 86400) / 3600).cast("int"))
    return _day(F.col(date)) * 24 + hour


def clock_millis(date: str, time: str) -> Column:
    """Milliseconds since 1970 of a sample, read like :func:`clock_hour`."""
    t = F.col(time)
    part = lambda start, size: F.coalesce(F.substring(t, start, size).try_cast("long"), F.lit(0))
    millis = F.when(t.rlike(CLOCK_TIME), part(1, 2) * 3_600_000 + part(4, 2) * 60_000 + part(7, 2) * 1000 + part(10, 3)).when(
        t.rlike(DAY_FRACTION), F.round(t.try_cast("double") * 86400).cast("long") * 1000)
    return _day(F.col(date)).cast("long") * 86_400_000 + millis


def second_text(millis: Column) -> Column:
    """:func:`clock_millis` as 'YYYY-MM-DD HH:MM:SS', fractions cut off, whatever the session's time zone."""
    day, left = F.floor(millis / 86_400_000), F.floor(F.pmod(millis, F.lit(86_400_000)) / 1000)
    two = lambda n: F.lpad(n.cast("string"), 2, "0")
    return F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(" "), F.concat_ws(
        ":", two(F.floor(left / 3600)), two(F.floor(left / 60) % 60), two(left % 60)))


def hour_text(hour: str) -> Column:
    """The start of a :func:`clock_hour` as 'YYYY-MM-DD HH:00:00', whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.col(hour) / 24).cast("int"))
    return F.concat(day.cast("string"), F.lit(" "), F.lpad(F.pmod(hour, F.lit(24)).cast("string"), 2, "0"), F.lit(":00:00"))
