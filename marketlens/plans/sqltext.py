"""Helpers that write DuckDB SQL text for the reference queries kept beside each report.

DuckDB divides decimals into doubles, so exact half-away-from-zero rounding
is written in integer arithmetic: ``sign * ((2|n|P + |d|) div 2|d|) / P``.
"""

from __future__ import annotations


def exact_div(num: str, den: str, places: int) -> str:
    """``num / den`` rounded half away from zero to ``places``, as DOUBLE; NULL if ``den`` is 0/NULL.

    ``num`` and ``den`` must be integer-valued expressions.
    """
    p = 10 ** places
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) * {p} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {p} END)")


def units(x: str, places: int) -> str:
    """A value with at most ``places`` decimals as an integer count of 10^-places."""
    return f"CAST(round(({x}) * {10 ** places}) AS HUGEINT)"


def change(cur: str, prev: str, kpi_places: int, places: int = 2) -> str:
    """``(cur - prev) / prev`` of two rounded KPIs, exact; NULL if prev is 0/NULL or cur NULL."""
    c, p = units(cur, kpi_places), units(prev, kpi_places)
    return exact_div(f"{c} - {p}", p, places)


def utm(url: str, decode: bool = True) -> str:
    """Normalised UTM campaign of a query string."""
    text = f"url_decode({url})" if decode else url
    cap = f"nullif(regexp_extract({text}, 'utm_campaign=([^&#$]+)', 1), '')"
    return f"nullif(lower({cap}), 'nan')"


def param(key: str, slot: str, params: str = "event_params") -> str:
    """First ``event_params`` entry's slot for ``key``."""
    return f"(list_filter({params}, lambda p: p.key = '{key}')[1]).value.{slot}"


def event_date(col: str = "event_timestamp") -> str:
    return f"CAST(make_timestamp({col}) AS DATE)"


def session_key(user: str = "user_pseudo_id") -> str:
    return f"({user} || CAST({param('ga_session_id', 'int_value')} AS VARCHAR))"


def dround(x: str, places: int) -> str:
    """Round a DOUBLE half away from zero on its shortest decimal text, as Spark's ``round`` does."""
    return (f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,12)), {places}) AS DOUBLE)")
