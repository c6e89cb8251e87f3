"""Calendar arithmetic for ``yyyymm`` months, weekdays and timezone-naive timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName

# 1970-01-01, day 0 of ``unix_date``, was a Thursday.
_EPOCH_WEEKDAY_OFFSET = 3


def to_month_rank(date: ColumnOrName) -> Column:
    return F.year(date) * 100 + F.month(date)


def month_index(month_rank: Column) -> Column:
    """Convert ``yyyymm`` to months since year 0, so December and the following January differ by one."""
    return (month_rank / 100).cast("int") * 12 + month_rank % 100 - 1


def month_from_index(index: Column) -> Column:
    """Convert a ``month_index`` value back to ``yyyymm``."""
    return (index / 12).cast("int") * 100 + index % 12 + 1


def weekday_index(date: ColumnOrName) -> Column:
    """Return a sequential Monday-to-Friday index. Weekend dates map to the following Monday."""
    days = F.unix_date(date) + _EPOCH_WEEKDAY_OFFSET
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def weekday_from_index(index: Column) -> Column:
    """Convert a ``weekday_index`` value back to a weekday date."""
    days = F.floor(index / 5) * 7 + F.pmod(index, F.lit(5))
    return F.date_from_unix_date((days - _EPOCH_WEEKDAY_OFFSET).cast("int"))


# ``date_format`` and ``date_trunc`` convert through the session time zone, which shifts local times
# that fall in a daylight saving gap. The next two functions avoid that conversion.


def time_of_day(local_time: ColumnOrName) -> Column:
    """Format the time component as ``HH:MM:SS.ffffff``."""
    seconds = F.lpad(F.extract(F.lit("SECOND"), local_time).cast("string"), 9, "0")
    return F.format_string(
        "%02d:%02d:%s", F.hour(local_time), F.minute(local_time), seconds
    )


def start_of_hour(local_time: ColumnOrName) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(local_time), F.to_date(local_time).cast("timestamp_ntz")
    )
