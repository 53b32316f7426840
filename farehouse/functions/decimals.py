"""Exact decimal arithmetic with a single rounding step (half away from zero).

Spark rounds a decimal quotient or average to as few as six places. Rounding that again to two
places turns 0.0049996 into 0.01, so metrics that must reconcile use `safe_divide` to avoid double
rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
LARGE_AMOUNT_TYPE = "decimal(28,2)"
PERCENTAGE_TYPE = "decimal(5,2)"


def safe_divide(
    dividend: Column, divisor: Column, result_type: str = AMOUNT_TYPE
) -> Column:
    """Divide decimals or integers and round to two places. Return null if the divisor is zero."""
    # Subtracting this remainder truncates the quotient to three decimal places. The third place
    # alone determines the rounding direction.
    remainder = F.try_mod(dividend, divisor * F.expr("0.001"))
    return F.try_divide(dividend - remainder, divisor).try_cast(result_type)


def safe_divide_sql(dividend: str, divisor: str, result_type: str = AMOUNT_TYPE) -> str:
    """Build the SQL equivalent of `safe_divide` for use in view definitions."""
    remainder = f"try_mod({dividend}, ({divisor}) * 0.001)"
    return (
        f"try_cast(try_divide(({dividend}) - {remainder}, {divisor}) AS {result_type})"
    )


def mean_sql(expr: str) -> str:
    """Build SQL for the mean of non-null values to two decimal places (null if there are none)."""
    return safe_divide_sql(f"sum({expr})", f"count({expr})")


def percentage(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total` to two places, or null if `total` is zero."""
    return safe_divide(count * 100, total, PERCENTAGE_TYPE)
