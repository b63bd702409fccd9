"""Stretches of words that repeat with a period, such as looping text.

A run is a stretch whose words equal those one period (a lag) earlier. In a table of words
against words, each lag is a diagonal, and a run is a row of matches on it. The table is
never built: each word looks up its nearest earlier occurrence and lengthens that one
diagonal, and a diagonal that ends with enough matches gives a run.

The nearest equal word may lie closer than one period. So words are looked up together with
those before them, in groups of 1, 2, 4, ... words. A group at least as long as the period
occurs again exactly one period later and not sooner, so a run of smallest period q is one
unbroken row of matches at lag q among the groups of q to 2q - 1 words. Groups that occur
once are dropped before their length is doubled, which ends the search early in usual text;
in the worst case it takes time in proportion to n log n for n words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import prepare_workers, unused

LEAST_WORDS, LEAST_REPEATS = 6, 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def _previous(groups: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distance to the nearest earlier equal group (0: none), whether any is equal, and
    numbers from 0 for the distinct groups."""
    order = np.argsort(groups, kind="stable")
    same = np.zeros(len(groups) + 1, bool)
    same[1:-1] = groups[order[1:]] == groups[order[:-1]]
    lags, repeated, numbers = np.zeros(len(groups), np.int64), np.zeros(len(groups), bool), groups.copy()
    later = np.flatnonzero(same)
    lags[order[later]] = places[order[later]] - places[order[later - 1]]
    repeated[order] = same[:-1] | same[1:]
    numbers[order] = np.cumsum(~same[:-1]) - 1
    return lags, repeated, numbers


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS,
              least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All runs among ``words`` (numbers): rows of start, length and smallest period.

    A run has at least ``least_words`` words and ``least_repeats`` (3 or more) periods, and
    no word beside it continues it. Negative numbers separate texts and equal nothing.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be at least 3")
    places = np.flatnonzero(words >= 0)
    groups, size, found = words[places].astype(np.int64), 1, []
    while len(places):
        lags, repeated, groups = _previous(groups, places)
        here = (lags > size // 2) & (lags <= size)
        ends, lags = places[here], lags[here]
        first = np.ones(len(ends), bool)
        first[1:] = (np.diff(ends) != 1) | (np.diff(lags) != 0)
        begins = np.flatnonzero(first)
        matches = np.diff(np.append(begins, len(ends)))
        period = lags[begins]
        length = matches + size - 1 + period
        enough = length >= np.maximum(least_words, least_repeats * period)
        start = ends[begins] - size - period + 1
        found.append(np.stack([start, length, period], 1)[enough])
        # Groups of twice the size: a repeated one right after another repeated one.
        places, groups = places[repeated], groups[repeated]
        before = np.searchsorted(places, places - size)
        joined = (before < len(places)) & (places[np.minimum(before, len(places) - 1)]
                                           == places - size)
        pairs = groups[before[joined]] * (groups.max(initial=0) + 1) + groups[joined]
        places, groups, size = places[joined], pairs, 2 * size
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``runs`` of each text and the text without the repeats.

    Words are what ASCII white space separates. ``runs`` lists ``start`` (number of a run's
    first word, from 0), ``length`` and ``period`` in words, by start and period.
    ``collapsed`` holds the words that no run repeats: of each run, the first period stays.
    They are joined by single blanks. A null or empty text has no runs and an empty
    ``collapsed``. Existing columns of these two names are replaced, all others kept.
    """
    prepare_workers(docs.sparkSession)
    result = unused(docs, "result")

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        split = [(t or "").encode().split() for t in texts]
        firsts = np.cumsum([0, *(len(words) + 1 for words in split)])
        numbers: dict[bytes, int] = {}
        coded = np.full(firsts[-1], -1, np.int64)
        for first, words in zip(firsts, split):
            coded[first:first + len(words)] = [numbers.setdefault(w, len(numbers)) for w in words]
        found = find_runs(coded)
        cuts = np.searchsorted(found[:, 0], firsts)
        runs, collapsed = [], []
        for i, words in enumerate(split):
            own = (found[cuts[i]:cuts[i + 1]] - [firsts[i], 0, 0]).tolist()
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period:start + length] = False
                words = [words[j] for j in np.flatnonzero(kept)]
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
            collapsed.append(b" ".join(words).decode())
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return (docs.withColumn(result, search("text"))
            .select(*kept, f"{result}.runs", f"{result}.collapsed"))


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often for its period; null without runs.

    Of equal ones the first wins, then that of the smallest period. The quotients are
    exact enough to tell apart any two runs of texts under 2**26 words.
    """
    ranked = F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"),
        (-r["period"]).alias("shortness"), r.alias("run")))
    return F.array_max(ranked)["run"]


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and checksums of all runs
    and of the text without repeats."""
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.col("top")
    return periodic_runs(docs.select("doc_id", "text")).withColumn("top", strongest_run(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        top["start"].alias("start"), top["length"].alias("length"), top["period"].alias("period"),
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
