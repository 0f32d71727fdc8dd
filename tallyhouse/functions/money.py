"""Exact money aggregates over two-decimal amounts.

Amounts are doubles that carry two decimal places. Summing the doubles directly depends on the
order of addition, which changes with partitioning, so sums run on ``decimal(18,2)`` (exact) and only
the final value is turned back into a double. Means are rounded half away from zero to cents from
the exact cent sum and the count, so they never suffer double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_WHOLE = "decimal(38,0)"


def cents_sum(amount: Column) -> Column:
    """Exact sum as a decimal with two places; null when no amount is non-null."""
    return F.sum(amount.cast(MONEY))


def money_total(amount: Column) -> Column:
    """Exact sum of amounts as a double (exact to the cent, so rounding to cents changes nothing)."""
    return cents_sum(amount).cast("double")


def money_mean(amount: Column) -> Column:
    """Mean of non-null amounts rounded half away from zero to cents, as a double; null if none.

    With S the exact cent sum and n the count, the rounded mean in cents is
    ``sign(S) * floor((2|S| + n) / 2n)``, computed with exact integer arithmetic.
    """
    total_cents = (cents_sum(amount) * 100).cast(_WHOLE)
    n = F.count(amount).cast(_WHOLE)
    numerator = F.abs(total_cents) * 2 + n
    denominator = n * 2
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast(_WHOLE)
    signed = F.when(total_cents < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, (signed / 100).cast("double"))
