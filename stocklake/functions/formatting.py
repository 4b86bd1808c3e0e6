"""Display formatting of report cards.

Money is shown in United States English form ('$' then ',' every three digits,
at most three decimals); ratios with exactly two decimals.  Rounding follows the
exact binary value of the stored double, and an exact tie rounds away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_tie(c: Column, decimals: int) -> Column:
    # A double lies exactly halfway between two `decimals`-place numbers only when
    # it is an odd multiple of 2^-(decimals+1); those are the exact ties.
    scaled = c * F.lit(float(2 ** (decimals + 1)))
    return (F.abs(c) < F.lit(2.0 ** 50)) & (scaled == F.floor(scaled)) & (F.pmod(scaled, F.lit(2.0)) == 1.0)


def _format(c: Column, pattern: str) -> Column:
    return F.call_function("format_number", c, F.lit(pattern))


def _fixed(c: Column, decimals: int, pattern: str) -> Column:
    # format_number rounds from the exact binary value but sends exact ties to the
    # even neighbour; exact ties have a short exact decimal form, rounded half up here.
    tie_text = _format(F.round(c.cast(f"decimal(38,{decimals + 1})"), decimals), pattern)
    return (F.when(F.isnan(c), F.lit("NaN"))
            .when(_exact_tie(c, decimals), tie_text)
            .otherwise(_format(c, pattern)))


def format_money(c) -> Column:
    """'$' then the grouped value (at most three decimals); '$' alone for NULL."""
    c = _col(c)
    return F.concat(F.lit("$"), F.coalesce(_fixed(c, 3, "#,##0.###"), F.lit("")))


def format_ratio(c) -> Column:
    """The value with exactly two decimals and no grouping; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), _fixed(c, 2, "0.00"))
