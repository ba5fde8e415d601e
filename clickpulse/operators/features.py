"""Which features bring users back: adoption in the first month, weekly return, and switches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import month_start, pct_of, round_half_up, week_start
from clickpulse.operators.retention import user_periods
from clickpulse.operators.sessions import ACTION


def feature_uses(ev: DataFrame) -> DataFrame:
    return ev.where((F.col("event_type") == ACTION) & F.col("feature_name").isNotNull())


def first_month_feature_lift(ev: DataFrame) -> DataFrame:
    """Per feature: retention of new users who used it in their first month against that of all others, in points.

    Only cohorts whose next month is over count. Users without the feature
    are all users less those with it, so no user is paired with a feature
    that they didn't use.
    """
    months = user_periods(ev, "month")
    last_month = months.select(F.max(F.array_max("periods"))).scalar()
    following = F.add_months("month", 1)
    users = months.select("user_id", F.array_min("periods").alias("month"), "periods").where(following < last_month)
    users = users.select("user_id", "month", F.array_contains("periods", following).alias("retained"))
    uses = feature_uses(ev).select("user_id", month_start("event_time").alias("month"), "feature_name").distinct()
    found = uses.join(users, ["user_id", "month"]).groupBy("feature_name").agg(
        F.count("*").alias("users"), F.count_if("retained").alias("retained_users")
    )
    found = found.select(
        "*",
        (users.select(F.count("*")).scalar() - F.col("users")).alias("other_users"),
        (users.select(F.count_if("retained")).scalar() - F.col("retained_users")).alias("other_retained"),
    )
    lift = pct_of("retained_users", "users") - pct_of("other_retained", "other_users")
    return found.withColumn("lift_pts", round_half_up(lift, 2))


def weekly_feature_retention(ev: DataFrame) -> DataFrame:
    """Per week and feature: users, and how many of them use it again the week after.

    Each use counts for its own week and as a return for the week before, so
    one grouping answers both and the uses are never joined with themselves.
    The last week with events and the one before it have no complete next week.
    """
    last_week = ev.select(F.max(week_start("event_time"))).scalar()
    week = week_start("event_time")
    marks = F.array(F.struct(week.alias("week_start"), F.lit(True).alias("now")), F.struct(F.date_sub(week, 7).alias("week_start"), F.lit(False).alias("now")))
    marked = feature_uses(ev).select("user_id", "feature_name", F.explode(marks).alias("m"))
    users = marked.groupBy("user_id", "feature_name", "m.week_start").agg(F.max("m.now").alias("now"), F.max(~F.col("m.now")).alias("next"))
    users = users.where(F.col("now") & (F.date_add("week_start", 7) < last_week))
    out = users.groupBy("week_start", "feature_name").agg(F.count("*").alias("users"), F.count_if("next").alias("retained_users"))
    return out.withColumn("retention_pct", round_half_up(pct_of("retained_users", "users"), 1))


def feature_switches(ev: DataFrame) -> DataFrame:
    """from_feature, to_feature, switches, share_pct: where users go who stop using a feature for a month.

    A stop leads to the first feature of the next month that the user didn't
    use before, or to NULL. A user's months come with their features, each
    with its first use, so next month's are found by shifting, not by a join
    of uses.
    """
    last_month = ev.select(F.max(month_start("event_time"))).scalar()
    uses = feature_uses(ev).groupBy("user_id", month_start("event_time").alias("month"), "feature_name").agg(
        F.min(F.struct("event_time", "event_id")).alias("first")
    )
    # Whether a feature is used in the month before and after: its own months, in order.
    own = Window.partitionBy("user_id", "feature_name").orderBy("month")
    uses = uses.select(
        "*",
        F.coalesce(F.lag("month").over(own) == F.add_months("month", -1), F.lit(False)).alias("before"),
        F.coalesce(F.lead("month").over(own) == F.add_months("month", 1), F.lit(False)).alias("after"),
    )
    fresh = uses.where("not before").groupBy("user_id", F.add_months("month", -1).alias("month")).agg(F.min_by("feature_name", "first").alias("to_feature"))
    stops = uses.where(~F.col("after") & (F.add_months("month", 1) < last_month)).join(fresh, ["user_id", "month"], "left")
    out = stops.groupBy(F.col("feature_name").alias("from_feature"), "to_feature").agg(F.count("*").alias("switches"))
    total = F.sum("switches").over(Window.partitionBy("from_feature"))
    return out.withColumn("share_pct", round_half_up(pct_of("switches", total), 2))
