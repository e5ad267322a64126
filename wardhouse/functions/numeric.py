"""Integer division and exact sums of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit

from wardhouse.functions import ColumnOrName


def int_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def sum_money(amount: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate the non-null amounts into an exact decimal sum, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(f"decimal(38,{scale})")
