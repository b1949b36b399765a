"""Temperature conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# At or above this magnitude, adjacent doubles are more than 0.1 apart.
_ROUNDING_PRECISION_LIMIT = 2.0**53 / 10


def round_to_tenth(number: Column) -> Column:
    """Round the exact binary value of a double to one decimal, ties to even, as Python does.

    Spark's `round` and `bround` use the decimal string representation, so they treat 32.45 as a
    tie although that double is slightly larger. This function multiplies by ten by summing two
    exact products. The rounding error of that sum can be recovered exactly, and its sign breaks
    the apparent ties.
    """
    times_eight, times_two = number * 8, number * 2
    scaled = times_eight + times_two
    error = times_two - (scaled - times_eight)
    is_apparent_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    adjusted = F.when(is_apparent_tie, scaled + F.signum(error) * 0.5).otherwise(scaled)
    return F.when(
        F.abs(number) < _ROUNDING_PRECISION_LIMIT, F.rint(adjusted) / 10
    ).otherwise(number)


def to_fahrenheit(celsius: Column) -> Column:
    """Convert to Fahrenheit with one decimal. Using 1.8 would round some values differently."""
    return round_to_tenth(celsius * 9 / 5 + 32)
