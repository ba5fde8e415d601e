"""How new users get on: their first steps, and why a cohort's second month went badly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import month_start, pct_of, ratio_pct, round_half_up
from clickpulse.operators.reliability import FAILED, PASSED
from clickpulse.operators.sessions import ACTION


def activation_funnel(ev: DataFrame, dimension: DataFrame, days: int = 28) -> DataFrame:
    """signup_month, step, users, signup_pct: how far users get within this many days of their first signup.

    The steps are signup, login, feature_use at or after that login, and
    return: another feature_use on a later day. Users whose days aren't over
    yet are left out. Each step needs one time per user from the step before,
    so events come down to a minimum and a maximum per user.
    """
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    latest = ev.select(F.max("event_time")).scalar()
    users = dimension.select("user_id", "signup_month", F.col("first_signup_time").alias("start"), (F.col("first_signup_time") + span).alias("end"))
    users = users.where(F.col("end") <= latest)
    time = F.col("event_time")
    logins = ev.where(F.col("event_type").isin("login", PASSED)).join(users, "user_id").where((time >= F.col("start")) & (time < F.col("end")))
    logins = logins.groupBy("user_id").agg(F.min(time).alias("login_at"), F.first("end").alias("end"))
    uses = ev.where(F.col("event_type") == ACTION).join(logins, "user_id").where((time >= F.col("login_at")) & (time < F.col("end")))
    uses = uses.groupBy("user_id").agg(F.min(time).alias("first_use"), F.max(time).alias("last_use"))
    reached = users.join(logins.select("user_id", "login_at"), "user_id", "left").join(uses, "user_id", "left")
    steps = {
        "signup": F.count("*"),
        "login": F.count("login_at"),
        "feature_use": F.count("first_use"),
        "return": F.count_if(F.to_date("last_use") > F.to_date("first_use")),
    }
    counts = reached.groupBy("signup_month").agg(*[n.alias(step) for step, n in steps.items()], F.count("*").alias("all_users"))
    out = counts.unpivot(["signup_month", "all_users"], list(steps), "step", "users")
    return out.select("signup_month", "step", "users", round_half_up(pct_of("users", "all_users"), 1).alias("signup_pct"))


def cohort_drop_evidence(ev: DataFrame, releases: DataFrame) -> DataFrame:
    """Per cohort whose next month is over: its retention there against all earlier cohorts, 2FA trouble and releases.

    Only aggregates come out. locked_out_users did nothing in that month but
    fail to sign in, and yet count as retained.
    """
    kind = F.col("event_type")
    months = ev.groupBy("user_id", month_start("event_time").alias("month")).agg(
        F.count("*").alias("events"), F.count_if(kind == FAILED).alias("failed"), F.count_if(kind == PASSED).alias("passed")
    )
    last_month = months.select(F.max("month")).scalar()
    cohort = F.min("month").over(Window.partitionBy("user_id"))  # a row for each month
    months = months.withColumn("cohort_month", cohort).where(F.add_months("cohort_month", 1) < last_month)
    after = F.col("month") == F.add_months("cohort_month", 1)
    cohorts = months.groupBy("cohort_month").agg(
        F.count_if(F.col("month") == F.col("cohort_month")).alias("cohort_size"),
        F.count_if(after).alias("retained"),
        F.count_if(after & (F.col("failed") > 0)).alias("failed_users"),
        F.count_if(after & (F.col("failed") > 0) & (F.col("failed") == F.col("events"))).alias("locked_out_users"),
        F.coalesce(F.sum(F.when(after, F.col("failed"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(after, F.col("passed"))), F.lit(0)).alias("passed"),
    )
    earlier = Window.orderBy("cohort_month").rowsBetween(Window.unboundedPreceding, -1)  # a row for each cohort
    rate, before = pct_of("retained", "cohort_size"), pct_of(F.sum("retained").over(earlier), F.sum("cohort_size").over(earlier))
    titles = releases.groupBy(F.add_months(month_start("released_at"), -1).alias("cohort_month")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("released_at", "release_id", "title"))), lambda r: r["title"]).alias("releases")
    )
    return cohorts.withColumns({"rate": rate, "before": before}).join(titles, "cohort_month", "left").select(
        "cohort_month", "cohort_size",
        round_half_up("rate", 1).alias("month1_pct"), round_half_up("before", 1).alias("earlier_pct"),
        round_half_up(F.col("rate") - F.col("before"), 1).alias("change_pts"),
        "failed_users", "locked_out_users",
        round_half_up(ratio_pct("failed", F.col("failed") + F.col("passed")), 2).alias("failure_pct"),
        F.coalesce("releases", F.array().cast("array<string>")).alias("releases"),
    )
