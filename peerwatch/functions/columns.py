"""Reusable Column builders: finiteness tests, timestamp arithmetic, exact array medians and MADs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal; string-to-NTZ casts do not depend on the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def is_nonfinite(c: Column) -> Column:
    """True for NaN or +-infinity, False otherwise (NULL included)."""
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(False))


def any_nonfinite(columns: list[str]) -> Column:
    """True if one of the columns is NaN or +-infinity. Times 0, such a value is NaN and any other is 0, so one sum tells."""
    return F.isnan(reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) * 0 for c in columns]))


def is_finite(c: Column) -> Column:
    """True when the value is non-NULL, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 for a TIMESTAMP_NTZ, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), ts)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from start to end after truncating both to the second (a count of second boundaries)."""
    return F.floor(epoch_micros(end) / F.lit(1_000_000)) - F.floor(epoch_micros(start) / F.lit(1_000_000))


def iso_weekday(date: Column) -> Column:
    """Monday 1 ... Sunday 7."""
    return (F.weekday(date) + 1).cast("int")


def sunday_weekday(date: Column) -> Column:
    """Sunday 0 ... Saturday 6."""
    return (F.dayofweek(date) - 1).cast("int")


def sorted_values(arr: Column) -> Column:
    """The non-NULL elements of an array, ascending."""
    return F.sort_array(F.array_compact(arr))


def median_of_sorted(sorted_arr: Column) -> Column:
    """Exact median of an ascending array: the mean of the two middle values; NULL when empty."""
    n = F.size(sorted_arr)
    lower = F.get(sorted_arr, F.floor((n - 1) / 2).cast("int"))
    upper = F.get(sorted_arr, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (lower + upper) / F.lit(2.0))


def array_sum(arr: Column) -> Column:
    """Sum of a numeric array in element order (0.0 for an empty array)."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def six_decimals(x: Column) -> Column:
    """A share in [0, 1] as text with exactly six decimals, rounded half up."""
    return x.cast("decimal(7,6)").cast("string")


def normalized_status(status: Column) -> Column:
    """Review status trimmed, lower-cased, with inner white space runs turned into '_'."""
    trimmed = F.regexp_replace(status, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"\s+", "_")
