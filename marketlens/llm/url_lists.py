"""Block lists of web addresses, applied as they stood when a page was fetched.

A list is a log of dated additions and removals. Those become intervals in which an
entry was active. Every capture is looked up under each host and path prefix that an
entry could name, and matches the entries whose interval holds its fetch time. So a
corpus can be filtered again by the same rules, whatever the lists say today.

Only DataFrame functions run here; no Python code touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which captures under one key are dealt: one host may hold most of them.
SALTS = 16


def address(url: Column) -> Column:
    """``host/path`` of a web address in lower-case host letters; null without a host.

    Scheme, user, port, query and fragment are dropped, and so is a dot behind the host.
    """
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//", "")
    rest = F.regexp_extract(rest, r"^[^?#]*", 0)
    host = F.regexp_extract(rest, r"^(?:[^/@]*@)?([^/:]*)", 1)
    host = F.regexp_replace(F.lower(host), r"\.+$", "")
    return F.when(host != "", F.concat(host, F.regexp_extract(rest, r"/.*$", 0)))


def lookup_keys(place: Column) -> Column:
    """All entries that would cover an address: its host, the domains above it, and the
    host with each directory and the whole of its path."""
    host = F.substring_index(place, "/", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.split(F.regexp_replace(place, r"/+$", ""), "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)),
                        lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def active_intervals(log: DataFrame) -> DataFrame:
    """``entry``, ``since`` and ``until`` (exclusive, null if still active) from a list's log.

    ``log`` has ``entry`` (a domain, or a host with a path), ``changed_at`` and ``listed``
    (true where it was added). Rows with a null are left out. Of changes at one time an
    addition counts last.
    """
    log = log.select(F.regexp_replace(address(F.col("entry")), r"/+$", "").alias("entry"),
                     "changed_at", "listed").dropna().distinct()
    order = Window.partitionBy("entry").orderBy("changed_at", "listed")
    return (log.withColumn("until", F.lead("changed_at").over(order))
            .where(F.col("listed") & (F.col("until").isNull() | (F.col("until") > F.col("changed_at"))))
            .select("entry", F.col("changed_at").alias("since"), "until"))


def listed_captures(captures: DataFrame, log: DataFrame) -> DataFrame:
    """``captures`` with the list entry that covered each when it was fetched.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_at``; other columns are ignored.
    Adds ``entry``, the longest one active then, and ``since``, both null if there was none, as
    for a null address or time. Repeated rows stay.
    """
    captures = captures.select("capture_id", "url", "fetched_at")
    # Equal captures are looked up once.
    looked_up = (captures.dropna(subset=["url", "fetched_at"]).select("url", "fetched_at").distinct()
                 .withColumn("salt", F.pmod(F.xxhash64("url", "fetched_at"), F.lit(SALTS)))
                 .withColumn("entry", F.explode(lookup_keys(address(F.col("url"))))))
    intervals = active_intervals(log).withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    active = (F.col("fetched_at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = (looked_up.join(intervals, ["entry", "salt"]).where(active)
             .groupBy("url", "fetched_at")
             .agg(F.max(F.struct(F.length("entry").alias("n"), "entry", "since")).alias("best"))
             .select("url", "fetched_at", "best.entry", "best.since"))
    return captures.join(found, ["url", "fetched_at"], "left").select(
        "capture_id", "url", "fetched_at", "entry", "since")
