import datetime as dt
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from marketlens.functions.urls import utm_campaign
from marketlens.operators.level_shifts import period_starts
from marketlens.operators.similarity import most_similar
from marketlens.plans import budgets
from marketlens.sources.tables import load, read_table


def divisions(n, least):
    """All ways to cut n days into periods of at least ``least`` days, as their first days."""
    places = range(least, n - least + 1)
    for k in range(n // least):
        for cuts in combinations(places, k):
            starts = [0, *cuts]
            if all(b - a >= least for a, b in zip(starts, [*cuts, n])):
                yield starts


def test_periods_equal_an_exhaustive_search():
    rng = np.random.default_rng(1)
    shifted = 0
    for i in range(150):
        n = int(rng.integers(2, 18))
        values = rng.integers(0, 4, n) + 20 * (np.arange(n) > rng.integers(0, n)) * (i % 3 > 0)
        values = values.astype(float) if i % 10 else np.zeros(n)
        if n < 4:
            assert period_starts(values, 2) == [0]
            continue
        penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
        cost = lambda starts: round(sum(penalty + part.var() * len(part) for part in np.split(values, starts[1:])), 6)
        best = min(divisions(n, 2), key=lambda s: (cost(s), len(s), s))
        assert period_starts(values, 2) == best
        shifted += len(best) > 1
    assert shifted > 20


def test_planted_shifts_are_found():
    spend = np.concatenate([np.full(40, 100.0), np.full(30, 400.0), np.full(50, 50.0)])
    spend += np.random.default_rng(2).normal(0, 5, 120)
    assert period_starts(spend, 7) == [0, 40, 70]


def test_level_shifts_report(spark, sf0001):
    rows = budgets.ads_spend_level_shifts(spark, sf0001).collect()
    daily = defaultdict(lambda: defaultdict(int))
    fb, google = load(spark, sf0001, "facebook_ads_basic_daily", "google_ads_basic_daily")
    for channel, ref, ads in (("facebook", "campaign_id", fb), ("google", "campaign_name", google)):
        for r in ads.collect():
            daily[channel, r[ref]][r.ad_date] += r.spend or 0
    by_campaign = defaultdict(list)
    for r in rows:
        by_campaign[r.channel, r.campaign_ref].append(r)
    assert by_campaign
    for key, shifts in by_campaign.items():
        first, last = min(daily[key]), max(daily[key])
        spend = [daily[key].get(first + dt.timedelta(i), 0) for i in range((last - first).days + 1)]
        cuts = sorted((r.shift_date - first).days for r in shifts)
        parts = np.split(np.array(spend, float), cuts)
        assert min(map(len, parts)) >= 7
        for r, before, after in zip(sorted(shifts, key=lambda r: r.shift_date), parts, parts[1:]):
            assert (r.mean_before, r.mean_after) == pytest.approx((before.mean(), after.mean()))


def grams(text):
    return {text[i:i + 3] for i in range(max(1, len(text) - 2))}


def nearest(text, known, least):
    def similarity(other):
        a, b = grams(text), grams(other)
        return len(a & b) / len(a | b)
    best = min(known, key=lambda other: (-similarity(other), other), default=None)
    return best if best is not None and similarity(best) >= least else None


def test_most_similar_equals_all_pairs(spark):
    rng = np.random.default_rng(4)
    words = lambda n: sorted({"".join(rng.choice(list("abcé1"), rng.integers(1, 9))) for _ in range(n)})
    typed, known = words(300), words(120)
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    for least in (0.2, 0.5, 1.0):
        got = {r.text: r.match for r in most_similar(frame(typed), frame(known), least).collect()}
        assert {t: got.get(t) for t in typed} == {t: nearest(t, known, least) for t in typed}


def test_plan_vs_actual_equals_all_pairs(spark, sf0001):
    reduce = lambda text: "".join(c for c in (text or "").lower() if re.match(r"[^\W_]", c)) or None
    fb, google = load(spark, sf0001, "facebook_ads_basic_daily", "google_ads_basic_daily")
    expected = defaultdict(lambda: [0, 0, 0])
    for ads in (fb, google):
        for r in ads.select("ad_date", "spend", utm_campaign("url_parameters").alias("c")).collect():
            expected[r.ad_date.replace(day=1), reduce(r.c)][2] += r.spend or 0
    known = {c for _, c in expected} - {None}
    for r in read_table(spark, sf0001, "campaign_plan").collect():
        typed = reduce(r.campaign)
        row = expected[r.plan_month, typed and nearest(typed, known, 0.35)]
        row[0] += 1
        row[1] += r.planned_spend or 0
    got = budgets.ads_plan_vs_actual(spark, sf0001).collect()
    assert {(r.month, r.campaign): list(r[2:]) for r in got} == expected and len(got) == len(expected)
