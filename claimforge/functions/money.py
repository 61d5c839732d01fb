"""Rounding and aggregation of dollar amounts.

Amounts are stored as doubles but summed as decimals, so a total never depends on how the rows
were partitioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)


def round_half_up(value: Column, places: int) -> Column:
    """Round a double's shortest decimal representation, with ties away from zero.

    Matches Spark's `round`, which converts every value to a string first. Plain arithmetic gives
    the same result several times faster, so `round` is only used for very large or near-tie values.
    """
    scale = 10.0**places
    scaled = value * scale
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero normalizes -0.0 to 0.0.
    return when(use_fast_path, nearest / scale + 0.0).otherwise(F.round(value, places))


def to_money(amount: Column | str) -> Column:
    """Cast an amount that is already rounded to cents to a decimal."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Return the decimal sum of amounts rounded to cents, or null if all are null."""
    return F.sum(to_money(amount))


def share(part: Column | str, total: Column | str) -> Column:
    """Return `part / total` as a double, or null if `total` is zero."""
    part, total = (F.col(col) if isinstance(col, str) else col for col in (part, total))
    return try_divide(part.cast("double"), total.cast("double"))
