"""Numeric price expressions: NaN handling, medians of small arrays and formatted widths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName

# Enough significant digits to uniquely identify any double.
_MAX_SIGNIFICANT_DIGITS = 17


def nan_to_null(price: ColumnOrName) -> Column:
    return F.nanvl(price, F.lit(None))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its length is even."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def decimal_width(price: Column) -> Column:
    """Return the length of the shortest fixed-point string that round-trips to ``price``."""
    text = price.cast("string")
    sign_width = (price < 0).cast("int")
    return (
        F.when(text.contains("E"), sign_width + _width_without_exponent(F.abs(price)))
        .when(text.contains("Inf"), sign_width + len("inf"))
        .otherwise(F.length(text))
    )


def _width_without_exponent(magnitude: Column) -> Column:
    """Return the fixed-point width of a value that the JVM formats in scientific notation.

    The JVM may emit more digits than necessary, so search for the fewest that round-trip.
    """
    text = magnitude.cast("string")
    digits = F.rpad(F.regexp_replace(text, r"\.|E.*", ""), _MAX_SIGNIFICANT_DIGITS, "0")
    exponent = F.substring_index(text, "E", -1).try_cast("int")

    def round_trips(n_digits: Column) -> Column:
        significand = F.left(digits, n_digits).cast("bigint")
        scale = exponent - n_digits + 1
        lower, upper = (
            F.format_string("%dE%d", n, scale).cast("double")
            for n in (significand, significand + 1)
        )
        return magnitude.isin(lower, upper)

    min_digits = F.array_min(
        F.filter(F.expr(f"sequence(1, {_MAX_SIGNIFICANT_DIGITS})"), round_trips)
    )
    return F.greatest(exponent + 2, F.lit(2)) + F.greatest(
        min_digits - exponent - 1, F.lit(1)
    )
