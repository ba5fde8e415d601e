"""Active users and stickiness.

Distinct-user counts are exact. Every metric first reduces events to distinct
(user, period, segment) keys; the partial aggregation before the shuffle
collapses heavy users, so a service account with a large share of all events
costs no more than an ordinary user after the map side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import event_date, month_start, ratio_pct, round_half_up, week_start


def daily_active_users(ev: DataFrame) -> DataFrame:
    """event_date, dau (all tiers), events."""
    return ev.groupBy(event_date("event_time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count(F.lit(1)).alias("events"),
    )


def monthly_active_users(ev: DataFrame, all_label: str = "all") -> DataFrame:
    """event_month, plan_tier, mau: one row per month and tier plus an all-tier row.

    A user's month comes down to the set of its tiers, so users are shuffled once.
    """
    users = ev.groupBy(month_start("event_time").alias("event_month"), "user_id").agg(F.collect_set("plan_tier").alias("tiers"))
    # NULL stands for all tiers until the end, since a tier may have any name.
    counted = users.select("event_month", F.explode(F.concat("tiers", F.array(F.lit(None).cast("string")))).alias("plan_tier"))
    counted = counted.groupBy("event_month", "plan_tier").agg(F.count(F.lit(1)).alias("mau"))
    return counted.withColumn("plan_tier", F.coalesce("plan_tier", F.lit(all_label)))


def weekly_active_users(ev: DataFrame, segment: str = "plan_tier") -> DataFrame:
    """week_start, segment, wau for non-NULL segments."""
    return (
        ev.where(F.col(segment).isNotNull())
        .groupBy(week_start("event_time").alias("week_start"), segment)
        .agg(F.count_distinct("user_id").alias("wau"))
    )


def _monthly_counts(ev: DataFrame, keys: list[str]) -> DataFrame:
    """event_month, keys, mau, daily: distinct users of a month, and of each of its days in order.

    A user's month is a bitmap of active days in one integer, so one shuffle
    of users with a few bytes each serves months and days.
    """
    users = ev.groupBy(month_start("event_time").alias("event_month"), *keys, "user_id").agg(
        F.bit_or(F.expr("shiftleft(1, dayofmonth(event_time) - 1)")).alias("days")
    )
    daily = F.array(*[F.count_if(F.col("days").bitwiseAND(1 << day) != 0) for day in range(31)])
    return users.groupBy("event_month", *keys).agg(F.count(F.lit(1)).alias("mau"), daily.alias("daily"))


def stickiness(ev: DataFrame, segment: str = "plan_tier") -> DataFrame:
    """event_date, segment, dau, mau, stickiness_pct.

    mau covers the whole calendar month of the row's day, later days included.
    """
    months = _monthly_counts(ev.where(F.col(segment).isNotNull()), [segment])
    days = months.select("event_month", segment, "mau", F.posexplode("daily").alias("day", "dau")).where("dau > 0")
    return days.select(
        F.date_add("event_month", F.col("day")).alias("event_date"), segment, "dau", "mau",
        round_half_up(ratio_pct("dau", "mau"), 2).alias("stickiness_pct"),
    )


def monthly_stickiness(ev: DataFrame, segment: str | None = None) -> DataFrame:
    """Per month (and segment): active_days, dau_sum, mau, stickiness_pct = dau_sum / (active_days * mau)."""
    keys = [segment] if segment else []
    months = _monthly_counts(ev.where(F.col(segment).isNotNull()) if segment else ev, keys).select(
        "event_month", *keys,
        F.size(F.filter("daily", lambda n: n > 0)).cast("long").alias("active_days"),
        F.aggregate("daily", F.lit(0).cast("long"), lambda total, n: total + n).alias("dau_sum"),
        "mau",
    )
    return months.withColumn("stickiness_pct", round_half_up(ratio_pct("dau_sum", F.col("active_days") * F.col("mau")), 2))


def approx_stickiness(ev: DataFrame, segment: str = "plan_tier", lg_k: int = 14) -> DataFrame:
    """Estimated DAU and calendar-month MAU from mergeable HLL sketches.

    One pass builds a sketch per (day, segment); month sketches are unions of
    the day sketches, so the events are never read or shuffled twice and no
    per-user state is kept. lg_k=14 gives about 0.8% relative standard error.
    """
    daily = (
        ev.where(F.col(segment).isNotNull())
        .groupBy(event_date("event_time").alias("event_date"), segment)
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"), F.count(F.lit(1)).alias("events"))
    )
    monthly = daily.groupBy(F.trunc("event_date", "month").alias("event_month"), segment).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("mau_est")
    )
    d = daily.select(
        "event_date",
        segment,
        F.trunc("event_date", "month").alias("event_month"),
        F.least(F.hll_sketch_estimate("sk"), F.col("events")).cast("double").alias("dau_est"),
    )
    out = d.join(monthly, ["event_month", segment], "inner")
    return out.select(
        "event_date",
        segment,
        "dau_est",
        F.col("mau_est").cast("double").alias("mau_est"),
        round_half_up(ratio_pct("dau_est", "mau_est"), 2).alias("stickiness_pct_est"),
    )


def approx_daily_active_users(ev: DataFrame, segment: str = "plan_tier", lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per (day, segment), capped at the day's events."""
    daily = (
        ev.where(F.col(segment).isNotNull())
        .groupBy(event_date("event_time").alias("event_date"), segment)
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"), F.count(F.lit(1)).alias("events"))
    )
    return daily.select(
        "event_date",
        segment,
        F.least(F.hll_sketch_estimate("sk"), F.col("events")).cast("double").alias("dau_est"),
    )
