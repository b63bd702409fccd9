"""Lasting changes of the level of a daily series."""

from __future__ import annotations

import numpy as np


def period_starts(values: np.ndarray, least_days: int) -> list[int]:
    """First days of the periods into which a series is divided at least cost.

    A period has at least ``least_days`` days and costs the squared differences from its
    mean, plus a penalty that grows with the usual change from day to day. Of equally cheap
    divisions the one with the fewest periods wins, then the one with the earliest starts.
    A series too short for two periods is one.

    The best division of the days from each day on follows from those of later days, so
    all divisions are weighed in steps that grow with the square of the days.
    """
    n = len(values)
    if n < 2 * least_days:
        return [0]
    centred = values - values.mean()
    penalty = 1.5 * np.mean(np.diff(values) ** 2) * np.log(n)
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred ** 2))
    near = 1e-9 * (squares[-1] + penalty)  # costs closer than this are equal but for rounding
    cost, periods = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    following = np.full(n + 1, n)
    cost[n] = 0
    for day in range(n - least_days, -1, -1):
        ends = np.arange(day + least_days, n + 1)
        spread = squares[ends] - squares[day] - (sums[ends] - sums[day]) ** 2 / (ends - day)
        total = spread + penalty + cost[ends]
        cheap = ends[total <= total.min() + near]
        end = cheap[np.argmin(periods[cheap])]
        cost[day], periods[day], following[day] = total[end - ends[0]], periods[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts
