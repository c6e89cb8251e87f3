"""Parse raw quote fields into typed contract months, prices, volumes, dates and timestamps.

Leading and trailing spaces are ignored, and only ASCII spaces, letters and digits are recognized.
Values are validated by regex before casting, because a cast alone accepts ``NaN`` or ``64.2d``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName

# English month abbreviations used in contract labels and timestamps.
MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
# Placeholder that quote pages show for a missing value.
MISSING_VALUE_MARKER = "-"

_MONTH_PATTERN = "[A-Za-z]{3}"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_MONTH_LABEL_PATTERN = (
    rf"{_MONTH_PATTERN}[ -](?:\d{{4}}|\d\d)|(?:\d{{4}}|\d\d)[ -]{_MONTH_PATTERN}"
)
# More than 308 integer digits could overflow a double to infinity.
_PRICE_PATTERN = r"[+-]?(?:\d{1,308}+(?:\.\d*+)?+|\.\d++)"
_VOLUME_PATTERN = r"\d{1,12}|\d{1,3}(?:,\d{3}){1,3}"
_YEAR_FIRST_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d?-\d\d?"
_MONTH_FIRST_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_TIMESTAMP_PATTERN = rf"{_TIME_PATTERN} ++[^ ]++ ++(?s:.* )??(\d\d? ++{_MONTH_PATTERN} ++{_YEAR_PATTERN})"


def _anchor_pattern(pattern: str) -> str:
    return rf"^ *+(?:{pattern}) *+\z"


def _full_match(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(_anchor_pattern(pattern)))


def has_value(text: ColumnOrName) -> Column:
    """Return whether the field is neither null nor the missing-value marker (a dash)."""
    return F.coalesce(F.trim(text) != MISSING_VALUE_MARKER, F.lit(False))


def month_number(name: ColumnOrName) -> Column:
    """Map a case-insensitive, three-letter English month abbreviation to 1-12."""
    map_entries = ", ".join(
        f"'{month}', {number}" for number, month in enumerate(MONTH_NAMES, 1)
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), F.upper(name))


def parse_contract_month(label: ColumnOrName) -> Column:
    """Parse ``MAY 2024``, ``May-24`` or ``24-May`` as 202405. The number is always read as a year in 2000-2099."""
    text = F.trim(label)
    year_first = text < "A"
    month_name = F.when(year_first, F.substring(text, -3, 3)).otherwise(
        F.substring(text, 1, 3)
    )
    year = F.when(year_first, F.substring(text, -6, 2)).otherwise(
        F.substring(text, -2, 2)
    )
    month_rank = (year.try_cast("int") + 2000) * 100 + month_number(month_name)
    return F.when(_full_match(label, _MONTH_LABEL_PATTERN), month_rank)


def parse_price(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a plain, optionally signed decimal. With ``strict``, malformed values other than a dash fail the job."""
    price = F.when(_full_match(text, _PRICE_PATTERN), F.trim(text).try_cast("double"))
    if strict:
        return price.when(
            has_value(text), F.raise_error(F.concat(F.lit("Not a price: "), text))
        )
    return price


def parse_volume(text: ColumnOrName) -> Column:
    """Parse a traded volume in lots, formatted as ``4657`` or ``4,657``."""
    return F.when(
        _full_match(text, _VOLUME_PATTERN),
        F.replace(text, F.lit(",")).try_cast("bigint"),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``YYYY-M-D`` format, or ``M/D/YYYY`` as saved by spreadsheets."""
    reordered = F.regexp_replace(
        text, _anchor_pattern(_MONTH_FIRST_DATE_PATTERN), "$3-$1-$2"
    )
    return (
        F.when(_full_match(text, _YEAR_FIRST_DATE_PATTERN), F.trim(text))
        .when(_full_match(text, _MONTH_FIRST_DATE_PATTERN), reordered)
        .try_cast("date")
    )


def parse_timestamp_date(stamp: ColumnOrName) -> Column:
    """Extract the date from an update timestamp such as ``16:38:47 CT 03 Apr 2020``; null if any part is invalid."""
    date_text = F.regexp_extract(stamp, _anchor_pattern(_TIMESTAMP_PATTERN), 1)
    day = F.substring_index(date_text, " ", 1)
    year = F.substring(date_text, -4, 4)
    month = month_number(F.substring(F.replace(date_text, F.lit(" ")), -7, 3)).cast(
        "string"
    )
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def parse_stamp_time(stamp: ColumnOrName) -> Column:
    """Extract ``time_24``, ``time_12`` and ``zone`` from a timestamp validated by ``parse_timestamp_date``.

    The zone is only a label; no time zone conversion is applied.
    """
    text = F.ltrim(stamp)
    time_24 = F.substring_index(text, " ", 1)
    zone = F.substring_index(F.ltrim(F.substr(text, F.instr(text, " "))), " ", 1)
    return F.struct(
        time_24.alias("time_24"),
        _format_12_hour_time(time_24).alias("time_12"),
        zone.alias("zone"),
    )


def _format_12_hour_time(time_24: Column) -> Column:
    hour = F.substring_index(time_24, ":", 1).try_cast("int")
    minute = F.substring_index(F.substring_index(time_24, ":", 2), ":", -1)
    return F.concat(
        F.lpad(((hour + 11) % 12 + 1).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(minute, 2, "0"),
        F.when(hour < 12, " AM").otherwise(" PM"),
    )
