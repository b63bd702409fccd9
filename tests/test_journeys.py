"""Reports on visitors against plain recomputations over all events."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketlens.functions.events import event_param
from marketlens.plans import attribution, journeys, visitors
from marketlens.plans.web import page_views
from marketlens.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1)


def _contains(journey, path):
    steps = iter(journey)
    return all(section in steps for section in path)


def test_frequent_paths_equal_counting_all(spark, sf0001):
    by_session = defaultdict(set)
    for r in page_views(read_table(spark, sf0001, "web_events")).collect():
        by_session[r.user_pseudo_id, r.sid].add((r.event_timestamp, "/".join(r.page_path.split("/")[:2])))
    walks = []
    for views in by_session.values():
        sections = [s for _, s in sorted(views)]
        walks.append([s for i, s in enumerate(sections) if i == 0 or s != sections[i - 1]])
    need = -(-len(walks) // 20)  # 5%
    expected, level = {}, [(s,) for s in sorted({s for w in walks for s in w})]
    singles = level
    while level:  # each frequent path extends a frequent one by a section
        counted = {p: sum(_contains(w, p) for w in walks) for p in level}
        kept = [p for p, n in counted.items() if n >= need]
        expected |= {p: counted[p] for p in kept if len(p) > 1}
        level = [p + s for p in kept for s in singles]
    got = journeys.web_frequent_paths(spark, sf0001, min_share=0.05).collect()
    assert {tuple(r.path.split(" > ")): r.sessions for r in got} == expected and expected
    assert all(abs(r.share - r.sessions / len(walks)) <= 5.0001e-5 for r in got)


def test_last_campaign_equals_a_scan(spark, sf0001):
    events = read_table(spark, sf0001, "web_events").select(
        "user_pseudo_id", "event_timestamp", "event_name", F.col("ecommerce.purchase_revenue").alias("revenue"),
        event_param("campaign", "string_value").alias("campaign")).collect()
    touches = [(r.user_pseudo_id, r.event_timestamp, r.campaign.lower()) for r in events
               if r.event_name == "session_start" and r.campaign and r.campaign[0] not in "(<"]
    expected = {}
    for r in events:
        if r.event_name == "purchase":
            revenue = [x for x in (r.revenue, expected.get((r.user_pseudo_id, r.event_timestamp), (None,))[0])
                       if x is not None]
            near = [(-t, c) for u, t, c in touches if u == r.user_pseudo_id
                    and 0 <= r.event_timestamp - t <= 10 * 86_400_000_000]
            at, campaign = min(near, default=(None, None))
            expected[r.user_pseudo_id, r.event_timestamp] = (max(revenue, default=None), campaign, at and -at)
    got = attribution.web_purchase_last_campaign(spark, sf0001, lookback_days=10).collect()
    micros = lambda t: t and (t - EPOCH) // dt.timedelta(microseconds=1)
    assert {(r.user_pseudo_id, micros(r.purchase_ts)): (r.revenue, r.campaign, micros(r.touch_ts))
            for r in got} == expected
    assert len(got) == len(expected) and any(v[1] for v in expected.values())


def test_last_touch_worked_case(spark):
    day = 86_400_000_000
    purchases = spark.createDataFrame([("a", 5 * day + 7), ("a", 5 * day + 1), ("b", day)],
                                      "user_pseudo_id string, event_timestamp long")
    touches = spark.createDataFrame([("a", 2 * day, "old"), ("a", 3 * day, "newer"), ("a", 5 * day + 7, "same time"),
                                     ("a", 5 * day + 8, "after"), ("c", 0, "other visitor")],
                                    "user_pseudo_id string, event_timestamp long, campaign string")
    got = {(r[0], r[1]): r[2:] for r in attribution.last_touch(purchases, touches).collect()}
    assert got == {("a", 5 * day + 7): ("same time", 5 * day + 7), ("a", 5 * day + 1): ("newer", 3 * day),
                   ("b", day): (None, None)}


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_visitors_of_ranges_are_close_to_exact(spark, scale, request, tmp_path):
    root = request.getfixturevalue(scale)
    rows = (read_table(spark, root, "web_events")
            .groupBy(F.to_date(F.timestamp_micros("event_timestamp")).alias("day"),
                     F.col("traffic_source.medium").alias("medium"), "user_pseudo_id").count().collect())
    days = sorted({r.day for r in rows})
    users, events = defaultdict(set), defaultdict(int)
    calendar = [days[0] + dt.timedelta(i) for i in range((days[-1] - days[0]).days + 1)]
    for r in rows:
        for length in (1, 7, 28):
            for i in range(length):
                last = r.day + dt.timedelta(i)
                if last <= calendar[-1]:
                    users[last, length, r.medium].add(r.user_pseudo_id)
                    events[last, length, r.medium] += r["count"]
    got = {(r.last_date, r.days, r.medium): r
           for r in visitors.web_visitors_any_range(spark, root, store=str(tmp_path)).collect()}
    assert got.keys() == users.keys()
    for key, r in got.items():
        exact = len(users[key])
        assert abs(r.approx_visitors - exact) <= max(2, 0.03 * exact) and r.events == events[key]


def test_attribution_refuses_a_matrix_of_too_many_channels(spark, sf0001, monkeypatch):
    channels = len(attribution.web_markov_channel_attribution(spark, sf0001).collect())
    monkeypatch.setattr(attribution, "MAX_CHANNELS", channels)
    assert attribution.web_markov_channel_attribution(spark, sf0001).count() == channels
    monkeypatch.setattr(attribution, "MAX_CHANNELS", channels - 1)
    with pytest.raises(ValueError, match="too many channels"):
        attribution.web_markov_channel_attribution(spark, sf0001)
