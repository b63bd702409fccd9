"""Operators over the daily ad tables of the two channels.

The first channel stores ids and keeps names in two small dimension tables;
the second stores names inline. Analyses stack both channels on common
columns, attribute rows to UTM campaigns, and aggregate measures into KPIs
that are always ratios of group sums, never averages of row ratios.

Dimension joins are plain equi-joins: Spark broadcasts a dimension when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
execution re-checks the size at run time) and falls back to a shuffle join
otherwise, so nothing here assumes a dimension stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio, ratio_decimal
from marketlens.functions.urls import utm_campaign
from marketlens.sources.schemas import AD_MEASURES

FACEBOOK = "facebook"
GOOGLE = "google"


def with_dimensions(fb: DataFrame, campaigns: DataFrame | None = None,
                    adsets: DataFrame | None = None) -> DataFrame:
    """Inner-join first-channel rows to the given dimensions.

    Rows without a dimension row drop; a dimension id with several rows
    repeats the fact row once per dimension row (the rows are paired).
    """
    out = fb
    if campaigns is not None:
        out = out.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "inner")
    if adsets is not None:
        out = out.join(adsets.select("adset_id", "adset_name"), "adset_id", "inner")
    return out


def unify_channels(fb: DataFrame, google: DataFrame, columns: Sequence[str],
                   campaigns: DataFrame | None = None, adsets: DataFrame | None = None,
                   channel: bool = False) -> DataFrame:
    """Stack both channels on ``columns`` after joining the first to its dimensions.

    Names in ``columns`` come from the dimensions for the first channel and
    from the row itself for the second. With ``channel`` a ``channel`` column
    tells the two apart.
    """
    left = with_dimensions(fb, campaigns, adsets)
    cols = list(columns)
    left = left.select(*cols)
    right = google.select(*cols)
    if channel:
        left = left.withColumn("channel", F.lit(FACEBOOK))
        right = right.withColumn("channel", F.lit(GOOGLE))
    return left.unionByName(right)


def stack_channels(fb: DataFrame, google: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Both channels with ``channel`` and ``campaign_ref`` (id for the first, name for the second)."""
    cols = ["ad_date", *AD_MEASURES, "url_parameters", *columns]
    left = fb.select(F.lit(FACEBOOK).alias("channel"),
                     F.col("campaign_id").alias("campaign_ref"), *cols)
    right = google.select(F.lit(GOOGLE).alias("channel"),
                          F.col("campaign_name").alias("campaign_ref"), *cols)
    return left.unionByName(right)


def zero_fill(df: DataFrame, measures: Sequence[str] = AD_MEASURES) -> DataFrame:
    """Replace NULL measures by 0."""
    return df.fillna(0, subset=list(measures))


def attribute_utm_campaign(df: DataFrame, url_col: str = "url_parameters", decode: bool = True,
                           name: str = "utm_campaign") -> DataFrame:
    """Label each row with its normalised UTM campaign (decoded or raw)."""
    return df.withColumn(name, utm_campaign(url_col, decode))


def ad_month(col: str = "ad_date") -> Column:
    """First day of the row's month."""
    return F.trunc(F.col(col), "month")


def sum_measures(df: DataFrame, keys: Sequence, names: dict[str, str],
                 extra: Sequence[Column] = ()) -> DataFrame:
    """Group by ``keys`` and sum measures, renaming them ``{measure: output}``.

    Sums ignore NULLs and are NULL only when every input is NULL. Partial
    aggregation runs before the shuffle, so a campaign holding a large share
    of the rows still shuffles one partial row per task.
    """
    aggs = [F.sum(m).alias(out) for m, out in names.items()]
    return df.groupBy(*keys).agg(*aggs, *extra)


def kpi(kind: str, spend: str, impressions: str | None = None, clicks: str | None = None,
        value: str | None = None, places: int = 1, guard: str = "none",
        decimal: bool = False) -> Column:
    """One ad KPI from group sums, exact and rounded half away from zero.

    ``kind`` is ``cpc`` (spend/clicks), ``cpm`` (1000*spend/impressions),
    ``ctr`` (clicks/impressions) or ``romi`` (100*(value-spend)/spend).
    ``guard`` decides when the denominator is usable: ``positive`` requires
    it to be above 0, ``nonzero`` only not 0, ``none`` relies on the
    division giving NULL for 0.
    """
    fn = ratio_decimal if decimal else ratio
    s = F.col(spend)
    if kind == "cpc":
        num, den, scale = s, F.col(clicks), 1
    elif kind == "cpm":
        num, den, scale = s, F.col(impressions), 1000
    elif kind == "ctr":
        num, den, scale = F.col(clicks), F.col(impressions), 1
    elif kind == "romi":
        num, den, scale = F.col(value) - s, s, 100
    else:
        raise ValueError(f"unknown KPI {kind!r}")
    out = fn(num, den, places, scale)
    if guard == "positive":
        return F.when(den > 0, out)
    if guard == "nonzero":
        return F.when(den != 0, out)
    return out


def ad_kpis(df: DataFrame, keys: Sequence, places: dict[str, int],
            names: dict[str, str] | None = None, guard: str = "none",
            guards: dict[str, str] | None = None) -> DataFrame:
    """Sum the measures per ``keys`` and derive the KPIs in ``places`` from the sums.

    ``names`` renames the four summed measures (spend, impressions, clicks,
    value); KPIs are exact ratios of the sums rounded to ``places``.
    """
    names = names or {"spend": "spend", "impressions": "impressions", "clicks": "clicks",
                      "value": "value"}
    sums = sum_measures(df, keys, names)
    guards = guards or {}
    cols = [kpi(k, names["spend"], names["impressions"], names["clicks"], names["value"], p,
                guards.get(k, guard)).alias(k) for k, p in places.items()]
    return sums.select(*sums.columns, *cols)


def top_by_romi(df: DataFrame, key: str, min_spend: int, k: int = 1,
                spend_name: str = "spend", romi_places: int = 1) -> DataFrame:
    """The ``k`` groups of ``key`` with the highest ROMI among those spending above ``min_spend``.

    Sums are taken over all rows (partial aggregation first); ROMI is rounded
    before ranking, NULL ROMI ranks first and ties go to the smaller key.
    ``orderBy(...).limit(k)`` becomes a per-partition top-k and one small merge.
    """
    sums = df.groupBy(key).agg(F.sum("spend").alias(spend_name), F.sum("value").alias("_val"))
    scored = (sums.where(F.col(spend_name) > F.lit(min_spend))
              .select(key, spend_name,
                      kpi("romi", spend_name, value="_val", places=romi_places).alias("romi")))
    return scored.orderBy(F.desc_nulls_first("romi"), F.asc_nulls_last(key)).limit(k)


def change_vs_previous_row(df: DataFrame, keys: Sequence[str], period: str,
                           metrics: dict[str, str], places: int = 2) -> DataFrame:
    """Add ``<m>_1month`` = relative change from the key's latest earlier period.

    ``metrics`` maps the output metric to the exact (decimal) column to
    compare. NULL keys form one series.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    out = df
    for name, exact in metrics.items():
        prev = F.lag(exact).over(w)
        out = out.withColumn(f"{name}_1month", ratio(F.col(exact) - prev, prev, places))
    return out


def change_vs_previous_month(df: DataFrame, keys: Sequence[str], month: str,
                             metrics: dict[str, str], places: int = 2) -> DataFrame:
    """Add ``<m>_1month`` = relative change from exactly one calendar month earlier.

    The previous row of the key counts only if it is the adjacent month and
    the key is not NULL, which equals a self-join on ``month - 1`` without a
    second shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(month)
    adjacent = (F.lag(month).over(w) == F.add_months(F.col(month), -1))
    for k in keys:
        adjacent = adjacent & F.col(k).isNotNull()
    out = df
    for name, exact in metrics.items():
        prev = F.when(adjacent, F.lag(exact).over(w))
        out = out.withColumn(f"{name}_1month", ratio(F.col(exact) - prev, prev, places))
    return out


def daily_spend(fb: DataFrame, google: DataFrame) -> DataFrame:
    """Spend per (channel, campaign_ref, ad_date); NULL spend counts as 0."""
    rows = stack_channels(fb, google)
    return (rows.groupBy("channel", "campaign_ref", "ad_date")
            .agg(F.sum(F.coalesce(F.col("spend"), F.lit(0))).alias("daily_spend")))


def first_name_per_id(dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One name per id: the smallest non-NULL name (NULL if the id has none)."""
    return dim.groupBy(id_col).agg(F.min(name_col).alias(name_col))
