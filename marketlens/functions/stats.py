"""Guarded statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x, y, places: int | None = 2) -> Column:
    """Pearson correlation as an aggregate; NULL when either side is constant.

    Built from population covariance and standard deviations (numerically
    stable, mergeable partial aggregates), with a guarded division instead of
    ``corr``'s division by zero on a constant column.
    """
    xd, yd = _col(x).cast("double"), _col(y).cast("double")
    sx, sy = F.stddev_pop(xd), F.stddev_pop(yd)
    r = F.when((sx > 0) & (sy > 0), F.covar_pop(xd, yd) / (sx * sy))
    return r if places is None else F.round(r, places)
