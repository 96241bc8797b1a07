"""Column helpers for finiteness checks, unit conversion and quality flags."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from peakcast.spec import SCALE


def is_finite(value: Column) -> Column:
    """Return false for NaN or infinity, null for null. Spark orders NaN above infinity, so one check covers both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def to_scaled(raw: Column) -> Column:
    """Convert raw flux to model units. It is cast to double first, so a float32 1e-6 falls just below the C class."""
    return raw.cast("double") * SCALE


def to_raw(scaled: Column) -> Column:
    """Convert model units back to W/m^2."""
    return scaled / SCALE


def flag_bits(flag: Column) -> Column:
    """Truncate a flag stored as a float to an integer; null if it isn't finite or overflows 32 bits."""
    return when((flag >= -(2.0**31)) & (flag < 2.0**31), flag.cast("int"))


def has_any_bit(bits: Column, mask: int) -> Column:
    """Check whether any bit of ``mask`` is set; null for a null flag."""
    return bits.bitwiseAND(mask) != 0


def round_for_comparison(score: Column) -> Column:
    """Round a score so that floating-point noise from summation order doesn't break ties."""
    return F.round(score, 12)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
