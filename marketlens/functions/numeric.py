"""Exact rounded quotients.

Reports show KPIs such as CPC or ROMI rounded to a few places. Dividing
doubles gives wrong last digits (23 / 80 * 100 is 28.749999... in binary), so
every quotient is taken in decimals: both sides are cast to DECIMAL(24,4),
which makes Spark return a DECIMAL(38,14) quotient, and that is rounded half
away from zero. Fourteen places round exactly for any denominator below
10^10 at up to four output places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORK = "decimal(24,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_decimal(num, den, places: int, scale: int = 1, num_type: str = _WORK,
                  den_type: str = _WORK) -> Column:
    """``round(scale * num / den, places)`` as an exact decimal; NULL when ``den`` is 0 or NULL.

    The default working types suit integer-valued inputs. For a numerator
    with more places (such as summed prices) pass ``num_type="decimal(28,6)"``
    and ``den_type="decimal(20,0)"``: narrow inputs keep 16 places in the
    quotient, so it is never rounded twice.
    """
    n = _col(num).cast(num_type)
    if scale != 1:
        n = (n * F.lit(scale)).cast(num_type)
    q = F.try_divide(n, _col(den).cast(den_type))
    return F.round(q, places)


def ratio(num, den, places: int, scale: int = 1, num_type: str = _WORK,
          den_type: str = _WORK) -> Column:
    """``ratio_decimal`` as a double, the type reports carry."""
    return ratio_decimal(num, den, places, scale, num_type, den_type).cast("double")


def change_ratio(current, previous, places: int = 2) -> Column:
    """Relative change ``(current - previous) / previous`` rounded exactly.

    Both inputs are already-rounded decimals. NULL when ``previous`` is NULL
    or 0 or ``current`` is NULL; the denominator keeps its sign.
    """
    c, p = _col(current), _col(previous)
    return ratio(c - p, p, places)


def half_up(x, places: int) -> Column:
    """Round half away from zero (Spark's ``round``; not banker's ``bround``)."""
    return F.round(_col(x), places)
