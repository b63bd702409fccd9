"""Paid-advertising reports over the two ad channels.

Each report reads the daily ad tables (and, where names are needed, the
first channel's campaign and ad-set dimensions) and returns one DataFrame.
KPIs are exact ratios of group sums rounded half away from zero:

* CPC  = spend / clicks
* CPM  = 1000 * spend / impressions
* CTR  = clicks / impressions (a fraction)
* ROMI = 100 * (value - spend) / spend (a percentage)
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio
from marketlens.functions.urls import utm_campaign, utm_capture
from marketlens.operators import ads as ops
from marketlens.operators.ranking import top_k_per_group
from marketlens.sources.schemas import AD_MEASURES
from marketlens.sources.tables import load, read_table

def _positive_delivery():
    """Rows with clicks, spend and impressions all above 0 (NULL fails)."""
    return (F.col("clicks") > 0) & (F.col("spend") > 0) & (F.col("impressions") > 0)


def _kpis(places: dict[str, int], guard: str = "none", sp="sp", impr="impr", clc="clc",
          val="val", decimal: bool = False, guards: dict[str, str] | None = None):
    guards = guards or {}
    cols = []
    for kind in ("cpc", "cpm", "ctr", "romi"):
        if kind in places:
            cols.append(ops.kpi(kind, sp, impr, clc, val, places[kind],
                                guards.get(kind, guard), decimal).alias(kind))
    return cols


_SHORT = {"spend": "sp", "impressions": "impr", "clicks": "clc", "value": "val"}


def daily_campaign_kpis(fb: DataFrame) -> DataFrame:
    """Daily totals and KPIs per first-channel campaign over rows with positive delivery."""
    out = ops.ad_kpis(fb.where(_positive_delivery()), ["campaign_id", "ad_date"],
                      {"cpc": 1, "cpm": 1, "ctr": 2, "romi": 1}, _SHORT)
    return out.orderBy(F.desc("ad_date"), F.asc_nulls_last("campaign_id"))


def ads_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend, impressions, clicks, value, CPC, CPM, CTR and ROMI per first-channel campaign."""
    return daily_campaign_kpis(read_table(spark, root, "facebook_ads_basic_daily"))


def ads_top_campaign(spark: SparkSession, root: str, min_spend: int = 500000) -> DataFrame:
    """The first-channel campaign with the highest ROMI among those spending above a floor."""
    fb = read_table(spark, root, "facebook_ads_basic_daily")
    return ops.top_by_romi(fb, "campaign_id", min_spend, spend_name="spe")


def ads_cross_channel_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs per campaign name over both channels (first channel named by its dimension)."""
    fb, camp, google = load(spark, root, "facebook_ads_basic_daily", "facebook_campaign",
                            "google_ads_basic_daily")
    rows = ops.unify_channels(fb, google, ["ad_date", "campaign_name", *AD_MEASURES],
                              campaigns=camp)
    out = ops.ad_kpis(rows.where(_positive_delivery()), ["ad_date", "campaign_name"],
                      {"cpc": 1, "cpm": 1, "ctr": 3, "romi": 1}, _SHORT)
    return out.orderBy(F.desc("ad_date"), F.asc_nulls_last("campaign_name"))


def ads_top_adset(spark: SparkSession, root: str, min_spend: int = 500000) -> DataFrame:
    """The ad-set name with the highest ROMI over both channels among those spending above a floor."""
    fb, adsets, google = load(spark, root, "facebook_ads_basic_daily", "facebook_adset",
                              "google_ads_basic_daily")
    rows = ops.unify_channels(fb, google, ["adset_name", "spend", "value"], adsets=adsets)
    return ops.top_by_romi(rows, "adset_name", min_spend, spend_name="spe")


def ads_best_adset_in_best_campaign(spark: SparkSession, root: str,
                                    min_spend: int = 500000) -> DataFrame:
    """The best campaign above a spend floor over both channels, and the best ad set inside it."""
    fb, camp, adsets, google = load(spark, root, "facebook_ads_basic_daily", "facebook_campaign",
                                    "facebook_adset", "google_ads_basic_daily")
    rows = ops.unify_channels(fb, google, ["campaign_name", "adset_name", "spend", "value"],
                              campaigns=camp, adsets=adsets)
    # Facts are summed once; campaign totals follow from the few sums.
    sums = rows.groupBy("campaign_name", "adset_name").agg(
        F.sum("spend").alias("adset_spend"), F.sum("value").alias("_val"))
    campaign = Window.partitionBy("campaign_name")
    sums = (sums.withColumn("campaign_spend", F.sum("adset_spend").over(campaign))
            .withColumn("_all", F.sum("_val").over(campaign))
            .where(F.col("campaign_spend") > F.lit(min_spend)))
    return (sums.withColumn("campaign_romi",
                            ops.kpi("romi", "campaign_spend", value="_all", places=1))
            .withColumn("adset_romi", ops.kpi("romi", "adset_spend", value="_val", places=1))
            .orderBy(F.desc_nulls_first("campaign_romi"), F.asc_nulls_last("campaign_name"),
                     F.desc_nulls_first("adset_romi"), F.asc_nulls_last("adset_name"))
            .limit(1)
            .select("campaign_name", "campaign_spend", "campaign_romi", "adset_name",
                    "adset_spend", "adset_romi"))


def _campaign_names(name) -> Column:
    """A campaign name for comparison; NULL if nothing is left of it."""
    return F.nullif(F.lower(F.regexp_replace(name, r"^[ \t\r\n]+|[ \t\r\n]+$", "")), F.lit(""))


def campaign_groups(named: DataFrame) -> DataFrame:
    """The smallest name of every group of references that share names, by any chain.

    ``named`` has ``ref`` and ``name``. Each round passes the smallest name known to a
    reference on to its names, and to their references; renamed campaigns make short
    chains, so few rounds do. Returns ``ref`` and ``campaign``.
    """
    labels = named.select("ref", "name", F.col("name").alias("campaign"))
    while True:
        low = labels.withColumn("low", F.min("campaign").over(Window.partitionBy("ref")))
        low = low.withColumn("low", F.min("low").over(Window.partitionBy("name"))).checkpoint()
        if not low.where(F.col("low") < F.col("campaign")).limit(1).count():
            return low.select("ref", "campaign").distinct()
        labels = low.select("ref", "name", F.col("low").alias("campaign"))


def ads_campaign_identity(spark: SparkSession, root: str) -> DataFrame:
    """Which campaign ids and names of both channels are one campaign, with their rows and spend."""
    fb, camp, google = load(spark, root, "facebook_ads_basic_daily", "facebook_campaign",
                            "google_ads_basic_daily")

    def totals(rows, channel, ref):
        return rows.groupBy(F.lit(channel).alias("channel"), F.col(ref).alias("campaign_ref")).agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"))

    google_refs = totals(google, ops.GOOGLE, "campaign_name")
    dimension = camp.select(F.lit(ops.FACEBOOK).alias("channel"),
                            F.col("campaign_id").alias("campaign_ref"),
                            F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("spend"))
    refs = (totals(fb, ops.FACEBOOK, "campaign_id").unionByName(dimension.distinct())
            .unionByName(google_refs).groupBy("channel", "campaign_ref")
            .agg(F.sum("rows").alias("rows"), F.sum("spend").alias("spend"))
            .where(F.col("campaign_ref").isNotNull()))
    named = (camp.select(F.lit(ops.FACEBOOK).alias("channel"), F.col("campaign_id").alias("campaign_ref"),
                         _campaign_names("campaign_name").alias("name"))
             .unionByName(google_refs.select("channel", "campaign_ref",
                                             _campaign_names("campaign_ref").alias("name")))
             .dropna().distinct())
    groups = campaign_groups(named.select(F.struct("channel", "campaign_ref").alias("ref"), "name"))
    groups = groups.select("ref.channel", "ref.campaign_ref", "campaign")
    return refs.join(groups, ["channel", "campaign_ref"], "left").select(
        "channel", "campaign_ref", F.coalesce("campaign", "campaign_ref").alias("campaign"), "rows",
        "spend")


def _utm_rows(spark: SparkSession, root: str, decode: bool, fill: bool) -> DataFrame:
    fb, adsets, camp, google = load(spark, root, "facebook_ads_basic_daily", "facebook_adset",
                                    "facebook_campaign", "google_ads_basic_daily")
    rows = ops.unify_channels(fb, google, ["ad_date", *AD_MEASURES, "url_parameters"],
                              campaigns=camp, adsets=adsets)
    if fill:
        rows = ops.zero_fill(rows)
    return ops.attribute_utm_campaign(rows, decode=decode)


def ads_utm_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend, totals and guarded KPIs per decoded, lower-cased UTM campaign, both channels."""
    rows = _utm_rows(spark, root, decode=True, fill=True)
    out = ops.ad_kpis(rows, ["ad_date", "utm_campaign"], {"cpc": 1, "cpm": 1, "ctr": 3, "romi": 1},
                      {"spend": "ad_spend", "impressions": "total_impressions",
                       "clicks": "total_clicks", "value": "total_value"}, guard="positive")
    return out.orderBy("ad_date", F.asc_nulls_last("utm_campaign"))


_MONTHLY_OUT = ["ad_month", "utm_campaign", "spend", "impressions", "reach", "clicks", "value",
                "cpc", "cpc_1month", "cpm", "cpm_1month", "ctr", "ctr_1month", "romi",
                "romi_1month"]


def _monthly_utm_kpis(rows: DataFrame, cpc_guard: str) -> DataFrame:
    sums = ops.sum_measures(rows.withColumn("ad_month", ops.ad_month()),
                            ["ad_month", "utm_campaign"],
                            {m: m for m in ("spend", "impressions", "reach", "clicks", "value")})
    exact = _kpis({"cpc": 1, "cpm": 1, "ctr": 3, "romi": 1}, guard="positive", sp="spend",
                  impr="impressions", clc="clicks", val="value", decimal=True,
                  guards={"cpc": cpc_guard})
    names = ("cpc", "cpm", "ctr", "romi")
    return sums.select("*", *[c.alias(f"_{k}") for c, k in zip(exact, names)])


def _finish_monthly(df: DataFrame) -> DataFrame:
    out = df
    for k in ("cpc", "cpm", "ctr", "romi"):
        out = out.withColumn(k, F.col(f"_{k}").cast("double"))
    return out.select(*_MONTHLY_OUT).orderBy(F.asc_nulls_last("utm_campaign"), "ad_month")


def ads_monthly_change_observed(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs per decoded UTM campaign with change against the campaign's previous month with data."""
    rows = _utm_rows(spark, root, decode=True, fill=False)
    monthly = _monthly_utm_kpis(rows, cpc_guard="nonzero")
    changed = ops.change_vs_previous_row(monthly, ["utm_campaign"], "ad_month",
                                         {k: f"_{k}" for k in ("cpc", "cpm", "ctr", "romi")})
    return _finish_monthly(changed)


def ads_monthly_change_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs per raw UTM campaign with change against exactly the previous calendar month."""
    rows = _utm_rows(spark, root, decode=False, fill=False)
    monthly = _monthly_utm_kpis(rows, cpc_guard="positive")
    changed = ops.change_vs_previous_month(monthly, ["utm_campaign"], "ad_month",
                                           {k: f"_{k}" for k in ("cpc", "cpm", "ctr", "romi")})
    return _finish_monthly(changed)


def ads_channel_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals and guarded CPC, CPM, CTR and ROMI per ad channel."""
    fb, google = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily")
    rows = ops.stack_channels(fb, google).withColumn("ad_month", ops.ad_month())
    sums = ops.sum_measures(rows, ["channel", "ad_month"], {m: m for m in AD_MEASURES},
                            extra=[F.count(F.lit(1)).alias("rows")])
    kp = _kpis({"cpc": 2, "cpm": 2, "ctr": 4, "romi": 2}, guard="positive", sp="spend",
               impr="impressions", clc="clicks", val="value")
    return (sums.select("channel", "ad_month", "rows", *AD_MEASURES, *kp)
            .orderBy("channel", "ad_month"))


def ads_spend_share_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend of each channel and the first channel's share of the total."""
    fb, google = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily")
    rows = ops.stack_channels(fb, google).withColumn("ad_month", ops.ad_month())
    by_month = rows.groupBy("ad_month").agg(
        F.coalesce(F.sum(F.when(F.col("channel") == ops.FACEBOOK, F.col("spend"))),
                   F.lit(0)).alias("facebook_spend"),
        F.coalesce(F.sum(F.when(F.col("channel") == ops.GOOGLE, F.col("spend"))),
                   F.lit(0)).alias("google_spend"))
    total = F.col("facebook_spend") + F.col("google_spend")
    return (by_month.select("ad_month", "facebook_spend", "google_spend",
                            total.alias("total_spend"))
            .withColumn("facebook_share", ratio("facebook_spend", "total_spend", 4))
            .orderBy("ad_month"))


def ads_cumulative_spend(spark: SparkSession, root: str) -> DataFrame:
    """Daily and running spend per campaign and channel, for budget pacing."""
    fb, google = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily")
    daily = ops.daily_spend(fb, google)
    w = Window.partitionBy("channel", "campaign_ref").orderBy("ad_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("channel", "campaign_ref", "ad_date", "daily_spend",
                        F.sum("daily_spend").over(running).alias("cumulative_spend"),
                        F.row_number().over(w).alias("day_number"))


def ads_campaign_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime summary per campaign and channel: active dates, totals, CPC and ROMI."""
    fb, google = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily")
    rows = ops.stack_channels(fb, google)
    sums = rows.groupBy("channel", "campaign_ref").agg(
        F.min("ad_date").alias("first_date"), F.max("ad_date").alias("last_date"),
        F.count_distinct("ad_date").cast("int").alias("active_days"),
        *[F.sum(m).alias(m) for m in ("spend", "impressions", "clicks", "value")])
    kp = _kpis({"cpc": 2, "romi": 2}, guard="positive", sp="spend", clc="clicks", val="value")
    return sums.select("channel", "campaign_ref", "first_date", "last_date", "active_days",
                       "spend", "impressions", "clicks", "value", *kp)


def ads_top_campaigns_monthly(spark: SparkSession, root: str, k: int = 3,
                              min_spend: int = 100000) -> DataFrame:
    """Per month, the k campaign names with the highest ROMI above a monthly spend floor."""
    fb, camp, google = load(spark, root, "facebook_ads_basic_daily", "facebook_campaign",
                            "google_ads_basic_daily")
    rows = (ops.unify_channels(fb, google, ["ad_date", "campaign_name", "spend", "value"],
                               campaigns=camp)
            .withColumn("ad_month", ops.ad_month()))
    sums = (rows.groupBy("ad_month", "campaign_name")
            .agg(F.sum("spend").alias("spend"), F.sum("value").alias("_val"))
            .where(F.col("spend") > F.lit(min_spend))
            .withColumn("romi", ops.kpi("romi", "spend", value="_val", places=1)))
    top = top_k_per_group(sums, ["ad_month"], [F.desc_nulls_first("romi"),
                                               F.asc_nulls_last("campaign_name")], k,
                          rank_name="rank_in_month", salt_key="campaign_name")
    return top.select("ad_month", F.col("rank_in_month").cast("int").alias("rank_in_month"),
                      "campaign_name", "spend", "romi")


def utm_attribution(fb: DataFrame, google: DataFrame) -> DataFrame:
    """Every ad row of both channels with its decoded and raw normalised UTM campaign."""
    rows = ops.stack_channels(fb, google)
    return rows.select("channel", "ad_date", "campaign_ref", "url_parameters",
                       utm_campaign("url_parameters", True).alias("utm_campaign"),
                       utm_campaign("url_parameters", False).alias("utm_campaign_raw"))


def ads_utm_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Label every ad row of both channels with its decoded and raw UTM campaign."""
    fb, google = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily")
    return utm_attribution(fb, google)


def ads_utm_campaign_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of normalised UTM campaigns with raw spellings, channels, dates, rows and spend."""
    fb, google = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily")
    rows = (ops.stack_channels(fb, google)
            .withColumn("_capture", utm_capture("url_parameters", True))
            .withColumn("utm_campaign", F.nullif(F.lower("_capture"), F.lit("nan")))
            .where(F.col("utm_campaign").isNotNull()))
    return rows.groupBy("utm_campaign").agg(
        F.sort_array(F.collect_set("_capture")).alias("spellings"),
        F.count_distinct("channel").cast("int").alias("channels"),
        F.min("ad_date").alias("first_date"), F.max("ad_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"))


def ads_spend_anomalies(spark: SparkSession, root: str, window_days: int = 28,
                        min_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Campaign days whose spend deviates by more than three standard deviations from the previous 28 days.

    Days without rows count as 0, so the baseline sums are range-window sums
    over present days and the day count comes from the calendar. The outlier
    test is done on exact integers: ``(n*d - S1)^2 > t^2 * (n*S2 - S1^2)``.
    """
    fb, google = load(spark, root, "facebook_ads_basic_daily", "google_ads_basic_daily")
    daily = ops.daily_spend(fb, google).withColumn("_day", F.unix_date("ad_date"))
    part = Window.partitionBy("channel", "campaign_ref")
    base = part.orderBy("_day").rangeBetween(-window_days, -1)
    d = F.col("daily_spend").cast("decimal(38,0)")
    with_base = daily.select(
        "*",
        F.min("_day").over(part).alias("_first"),
        F.coalesce(F.sum(d).over(base), F.lit(0).cast("decimal(38,0)")).alias("_s1"),
        F.coalesce(F.sum(d * d).over(base), F.lit(0).cast("decimal(38,0)")).alias("_s2"))
    n = F.least(F.lit(window_days), F.col("_day") - F.col("_first"))
    nd = n.cast("decimal(38,0)")
    var_num = nd * F.col("_s2") - F.col("_s1") * F.col("_s1")
    dev = nd * d - F.col("_s1")
    t2 = F.lit(int(threshold * threshold)) if float(threshold * threshold).is_integer() \
        else F.lit(threshold * threshold)
    scored = (with_base.withColumn("baseline_days", n.cast("int"))
              .where((F.col("baseline_days") >= min_days) & (var_num > 0)
                     & (dev * dev > t2 * var_num)))
    mean = F.col("_s1").cast("double") / F.col("baseline_days")
    std = F.sqrt(var_num.cast("double")) / F.col("baseline_days")
    return scored.select("channel", "campaign_ref", "ad_date", "daily_spend", "baseline_days",
                         mean.alias("baseline_mean"), std.alias("baseline_std"),
                         ((F.col("daily_spend") - mean) / std).alias("z"))


QUALITY_CHECKS = ["repeated_row", "null_measure", "negative_measure", "all_zero", "null_url",
                  "no_utm_campaign", "orphan_campaign", "orphan_adset"]


def quality_counts(rows: DataFrame, channel: str, checks: dict) -> DataFrame:
    """Rows failing each check, for one table, with repeated rows counted beyond the first copy.

    Identical rows are grouped first (partial aggregation collapses copies
    before the shuffle); the flags are functions of the row, so they are
    constant within a group.
    """
    data_cols = rows.columns
    flagged = rows.select("*", *[c.cast("int").alias(f"_f_{n}") for n, c in checks.items()])
    groups = flagged.groupBy(*data_cols, *[f"_f_{n}" for n in checks]).agg(
        F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"),
        *[F.coalesce(F.sum(F.col("_n") * F.col(f"_f_{n}")), F.lit(0)).alias(n) for n in checks])
    names = ["repeated_row", *checks]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"),
                                           F.col(n).cast("bigint").alias("bad_rows"))
                                  for n in names]))
    return (totals.select(F.lit(channel).alias("channel"), "total_rows", stacked.alias("_c"))
            .select("channel", "_c.check_name", "_c.bad_rows", "total_rows"))


def ads_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Count rows failing each data-quality check of the ad tables, per channel."""
    fb, camp, adsets, google = load(spark, root, "facebook_ads_basic_daily", "facebook_campaign",
                                    "facebook_adset", "google_ads_basic_daily")
    ms = [F.col(m) for m in AD_MEASURES]

    def base_checks():
        return {
            "null_measure": F.greatest(*[m.isNull() for m in ms]),
            "negative_measure": F.coalesce(F.greatest(*[F.coalesce(m < 0, F.lit(False))
                                                        for m in ms]), F.lit(False)),
            "all_zero": F.coalesce(F.least(*[F.coalesce(m == 0, F.lit(False)) for m in ms]),
                                   F.lit(False)),
            "null_url": F.col("url_parameters").isNull(),
            "no_utm_campaign": F.col("url_parameters").isNotNull()
            & utm_campaign("url_parameters", True).isNull(),
        }

    camp_ids = camp.select(F.col("campaign_id").alias("_cid")).distinct()
    adset_ids = adsets.select(F.col("adset_id").alias("_aid")).distinct()
    fb_marked = (fb.join(camp_ids, fb["campaign_id"] == camp_ids["_cid"], "left")
                 .join(adset_ids, fb["adset_id"] == adset_ids["_aid"], "left"))
    fb_checks = base_checks()
    fb_checks["orphan_campaign"] = F.col("_cid").isNull()
    fb_checks["orphan_adset"] = F.col("_aid").isNull()
    fb_counts = quality_counts(fb_marked.select(*fb.columns, "_cid", "_aid"), ops.FACEBOOK,
                               fb_checks)
    g_counts = quality_counts(google, ops.GOOGLE, base_checks())
    return fb_counts.unionByName(g_counts)
