"""Numeric conversions that return null on overflow, whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when
from pyspark.sql.types import DecimalType

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def truncate_to_int(number: Column) -> Column:
    """Truncate to an integer, returning null for NaN and values outside the 32-bit range.

    Uses a range check because `try_cast` creates a JVM exception for every invalid value.
    """
    return when((number > INT_MIN - 1) & (number < INT_MAX + 1), number.cast("int"))


def round_to_decimal(number: Column, target_type: DecimalType) -> Column:
    """Round a double's shortest decimal representation (HALF_UP), returning null on overflow."""
    limit = 10.0 ** (target_type.precision - target_type.scale)
    return when(F.abs(number) < limit, number.try_cast(target_type))


def floor_to_multiple(number: Column, width: int) -> Column:
    """Round `number` down to the nearest multiple of `width`."""
    return floor(number / width) * width
