"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of the columns for use as a join or grouping key. Never null."""
    return F.struct(
        F.xxhash64(*columns).alias("low"), F.xxhash64(F.lit(1), *columns).alias("high")
    )


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements ``<= value`` in an ascending array by binary search. A null array is treated as empty."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    top_bit = F.floor(
        F.log2(F.greatest(F.array_size(sorted_array), F.lit(1)) + 0.5)
    ).cast("int")
    return F.aggregate(F.sequence(top_bit, F.lit(0)), F.lit(0), search_step)


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))
