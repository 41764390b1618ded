"""Parse and round numeric values. Internally, missing values are always represented as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when

# Placeholder for missing values in the processed panel and, optionally, in the JSON outputs.
MISSING_VALUE_TOKEN = "-"

_DECIMAL_NUMBER = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def to_number(text: Column) -> Column:
    """Parse a finite decimal number. Return null for anything else, such as ``-``, ``7,5``, ``1d`` or ``inf``."""
    return when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def to_year(text: Column) -> Column:
    """Parse a 32-bit integer, accepting forms such as ``2019.0``. Return null for anything else."""
    number = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_NUMBER) & (number == rint(number)), number.try_cast("int")
    )


def round_scaled(value: Column) -> Column:
    """Round to two decimals like NumPy: scale, round half to even, scale back. 2.675 rounds to 2.68."""
    return rint(value * 100) / 100


def round_display(value: Column) -> Column:
    """Round to two decimals like Python, using the double's exact binary value. 2.675 rounds to 2.67.

    Multiplying by 100 can produce a tie at .5 that the exact product does not have. Splitting the value into
    high and low parts (Dekker, 1971) recovers the product's rounding error, whose sign breaks such ties.
    """
    scaled = value * 100
    split_product = value * float(2**27 + 1)
    high = split_product - (split_product - value)
    error = (high * 100 - scaled) + (value - high) * 100
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    hundredths = rint(when(is_tie, scaled + signum(error) * 0.5).otherwise(scaled))
    # At 2**46 and above, adjacent doubles are more than 0.01 apart, so no rounding is needed.
    return when(F.abs(value) < float(2**46), hundredths / 100).otherwise(value)
