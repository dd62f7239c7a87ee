"""Column expressions for exact monetary amounts with two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from galley.schemas import MONEY, MONEY_TOTAL


def to_money(value: Column) -> Column:
    """Cast a number or numeric string to MONEY, rounding half up to cents. Invalid input or overflow yields null."""
    return value.try_cast(MONEY)


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to the wider decimal type used for totals, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are no non-null values."""
    return cast_to_total(F.sum(amount))


def mean_amount(total: Column, count: Column) -> Column:
    """Compute the mean from a sum and a count, matching SQL's decimal average: round to 6 places, then to 2."""
    return F.round(try_divide(total.cast(MONEY_TOTAL), count), 6).cast(MONEY)


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
