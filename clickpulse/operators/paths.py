"""What users do next, and which users a change in retention comes from."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import month_start, pct_of, round_half_up
from clickpulse.operators.sessions import ACTION


def session_paths(ev: DataFrame, gap_minutes: int = 90) -> DataFrame:
    """How often each step is followed by another in a session; the last step of a session is followed by NULL.

    A step is the feature used, or else the event type. The next event is
    looked up within the user's hour, and only an hour's last event looks at
    the first one of a later hour, so a user of any size is spread out.
    """
    step = F.when(F.col("event_type") == ACTION, F.col("feature_name"))
    hour = ["user_id", "day", "hour"]
    e = ev.select(
        "user_id", F.to_date("event_time").alias("day"), F.hour("event_time").alias("hour"),
        F.struct("event_time", "event_id", F.coalesce(step, "event_type").alias("step")).alias("event"),
    )
    e = e.withColumn("next", F.lead("event").over(Window.partitionBy(*hour).orderBy("event")))
    hours = e.groupBy(*hour).agg(F.min("event").alias("first"))
    later = hours.select(*hour, F.lead("first").over(Window.partitionBy("user_id").orderBy("day", "hour")).alias("next"))
    last = e.where("next is null").drop("next").join(later, hour)
    pairs = e.where("next is not null").select("event", "next").union(last.select("event", "next"))
    same_session = F.col("next.event_time") <= F.col("event.event_time") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    counts = pairs.groupBy(F.col("event.step").alias("from_step"), F.when(same_session, F.col("next.step")).alias("to_step"))
    counts = counts.agg(F.count("*").alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("from_step"))
    return counts.withColumn("share_pct", round_half_up(pct_of("transitions", total), 2))


def retention_change_by_segment(ev: DataFrame, changed_at: str) -> DataFrame:
    """Month-1 retention before and after a change, split into each segment's own change and the changed user mix.

    A user's first event gives their segments. rate_pts and mix_pts of a
    dimension add up to the change in its overall retention percentage.
    """
    first = F.struct("event_time", "event_id", "plan_tier", "platform")
    months = ev.groupBy("user_id", month_start("event_time").alias("month")).agg(F.min(first).alias("first"))
    users = months.groupBy("user_id").agg(F.min("first").alias("first"), F.collect_set("month").alias("months"))
    segments = [F.struct(F.lit(c).alias("dimension"), F.col(f"first.{c}").alias("segment")) for c in ("plan_tier", "platform")]
    users = users.select(
        F.add_months(F.array_min("months"), 1).alias("next_month"), "months", F.explode(F.array(*segments)).alias("s")
    )
    cohorts = users.groupBy("next_month", "s.dimension", "s.segment").agg(
        F.count("*").alias("users"),
        F.count_if(F.array_contains("months", F.col("next_month"))).alias("retained"),
        F.max(F.array_max("months")).alias("latest"),
    )
    # Every user is in each dimension, so its latest month is that of all events.
    cohorts = cohorts.withColumn("latest", F.max("latest").over(Window.partitionBy("dimension")))
    start = F.trunc(F.to_date(F.lit(changed_at)), "month")
    before = F.col("next_month") < start
    after = ~before & (F.col("next_month") < F.col("latest"))
    part = lambda period, count: F.coalesce(F.sum(F.when(period, F.col(count))), F.lit(0))
    sums = cohorts.where(before | after).groupBy("dimension", "segment").agg(
        part(before, "users").alias("before_users"), part(before, "retained").alias("before_retained"),
        part(after, "users").alias("after_users"), part(after, "retained").alias("after_retained"),
    )
    total = lambda c: F.sum(c).over(Window.partitionBy("dimension"))
    rate = lambda period: F.try_divide(F.col(f"{period}_retained") * 100, F.col(f"{period}_users"))
    share = lambda period: F.try_divide(F.col(f"{period}_users"), total(f"{period}_users"))
    overall = lambda period: F.try_divide(total(f"{period}_retained") * 100, total(f"{period}_users"))
    rb, ra = F.coalesce(rate("before"), rate("after")), F.coalesce(rate("after"), rate("before"))
    mix = (share("after") - share("before")) * ((ra + rb) / 2 - (overall("after") + overall("before")) / 2)
    return sums.select(
        "*",
        round_half_up((ra - rb) * (share("after") + share("before")) / 2, 2).alias("rate_pts"),
        round_half_up(mix, 2).alias("mix_pts"),
    )
