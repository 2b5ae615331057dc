"""Amount handling.

Amounts are signed doubles: credits are positive, debits negative.  NaN is
treated as missing everywhere.  Every other amount counts in every total and
mean, whatever its size and number of decimals.
"""

from pyspark.sql import Column, functions as F


def clean_amount(col="amount") -> Column:
    """The amount with NaN turned into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def signed_totals(amount: Column):
    """Sums of negative and of positive amounts, 0 when there are none."""
    debit = F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0))
    credit = F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0))
    return debit, credit


def mean_amount(total: Column, count: Column) -> Column:
    """Mean from a total and a count; null when the count is 0."""
    return F.when(count > 0, total / count.cast("double"))
