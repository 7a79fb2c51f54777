"""Binary search over sorted array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(bounds: Column, key: Column) -> Column:
    """Count the elements of the sorted array ``bounds`` that are less than ``key``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(bounds, candidate - 1) < key, candidate).otherwise(count)

    return F.aggregate(
        F.sequence(F.length(F.bin(F.array_size(bounds))) - 1, F.lit(0)),
        F.lit(0),
        search_step,
    )
