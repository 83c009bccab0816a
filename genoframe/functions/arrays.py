"""Array column helpers. In genomic records, a null array is equivalent to an empty one."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_length(values: Column | str) -> Column:
    """Return the array length, or 0 for null."""
    return F.coalesce(F.array_size(values), F.lit(0))


def null_if_empty(values: Column) -> Column:
    """Replace an empty array with null."""
    return F.when(F.array_size(values) > 0, values)


def empty_if_null(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(values, F.array())


def list_sum(values: Column | str) -> Column:
    """Return the sum of an integer array, or 0 for null."""
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return F.coalesce(total, F.lit(0))


def joined(values: Column, separator: str = ",") -> Column:
    """Concatenate the elements with `separator`, returning an empty string for null."""
    return F.concat_ws(separator, values.cast("array<string>"))
