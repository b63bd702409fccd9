"""Expressions over the nested web-event export.

``event_params`` is a list of ``{key, value: {string_value, int_value,
float_value}}`` entries used as a map. A key may repeat; the first entry wins.
Lookups are row-local higher-order functions, so no explode or shuffle is
needed to lift a parameter into a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_param(key: str, slot: str | None = None, params="event_params") -> Column:
    """The first entry's value struct for ``key`` (or one slot of it); NULL if absent."""
    entry = F.get(F.filter(_col(params), lambda p: p["key"] == F.lit(key)), 0)
    value = entry["value"]
    return value if slot is None else value[slot]


def session_id(params="event_params") -> Column:
    """The session number: first ``ga_session_id`` entry's integer."""
    return event_param("ga_session_id", "int_value", params)


def concat_key(user, sid) -> Column:
    """User id followed directly by the decimal text of the session id; NULL if either is."""
    return F.concat(_col(user), _col(sid).cast("string"))


def session_key(user="user_pseudo_id", params="event_params") -> Column:
    """Session key of an event: visitor id followed by its session number."""
    return concat_key(user, session_id(params))


def engaged_value(params="event_params", default: int | None = 0) -> Column:
    """Engagement value of an event from its first ``session_engaged`` entry.

    The string slot read as an integer (unreadable text counts as missing),
    else the integer slot, else the float slot rounded half away from zero,
    else ``default`` (0 for session sums; NULL to keep "no readable value").
    """
    v = event_param("session_engaged", None, params)
    parts = [v["string_value"].try_cast("bigint"), v["int_value"],
             F.round(v["float_value"], 0).try_cast("bigint")]
    if default is not None:
        parts.append(F.lit(default).cast("bigint"))
    return F.coalesce(*parts)


def event_ts(col="event_timestamp") -> Column:
    """Epoch microseconds as a UTC timestamp."""
    return F.timestamp_micros(_col(col))


def event_date(col="event_timestamp") -> Column:
    """UTC calendar date of an epoch-microsecond timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_col(col) / F.lit(86_400_000_000)).cast("int"))
