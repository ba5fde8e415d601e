"""Cohort retention, churn, survival and reactivation.

Each user's activity is reduced to the set of periods (months or weeks) in
which they were active: collect_set runs as a partial aggregation, so a heavy
user's events collapse map-side and the set per user is bounded by the number
of calendar periods, never by events. Cohort, offsets, next-period return,
gaps and last activity are then array expressions on that set, with no
self-join of the activity table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import month_offset, month_start, pct_of, round_half_up, week_start

SIGNUP = "signup"


def user_periods(ev: DataFrame, grain: str = "month", keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """keys..., periods: the set of activity periods of each key."""
    period = month_start("event_time") if grain == "month" else week_start("event_time")
    return ev.groupBy(*keys).agg(F.collect_set(period).alias("periods"))


def _offset(cohort: str, period: str, grain: str):
    if grain == "month":
        return month_offset(cohort, period)
    return (F.datediff(F.col(period), F.col(cohort)) / 7).cast("long")


def _cohort_cells(sets: DataFrame, grain: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """From per-user period sets: (keys..., cohort, offset, retained_users)."""
    exploded = sets.select(
        *keys,
        F.array_min("periods").alias("cohort"),
        F.explode("periods").alias("period"),
    )
    return exploded.groupBy(*keys, "cohort", _offset("cohort", "period", grain).alias("offset")).agg(
        F.count(F.lit(1)).alias("retained_users")
    )


def cohort_retention(ev: DataFrame, grain: str = "month") -> DataFrame:
    """Distinct users active at each period offset from their first active period.

    Month grain: cohort_month, months_since_signup, retained_users.
    Week grain: cohort_week, weeks_since_signup, retained_users.
    """
    cells = _cohort_cells(user_periods(ev, grain), grain)
    unit = "month" if grain == "month" else "week"
    return cells.select(
        F.col("cohort").alias(f"cohort_{unit}"),
        F.col("offset").alias(f"{unit}s_since_signup"),
        "retained_users",
    )


def _with_size_and_pct(cells: DataFrame, part: list[str]) -> DataFrame:
    """Adds cohort_size (the offset-0 count within part) and a 1-place retention_pct."""
    w = Window.partitionBy(*part)
    size = F.max(F.when(F.col("months_since_signup") == 0, F.col("retained_users"))).over(w)
    return cells.withColumn("cohort_size", size).withColumn(
        "retention_pct", round_half_up(pct_of("retained_users", "cohort_size"), 1)
    )


def retention_rates(ev: DataFrame) -> DataFrame:
    """cohort_month, months_since_signup, retained_users, cohort_size, retention_pct."""
    cells = cohort_retention(ev, "month")
    return _with_size_and_pct(cells, ["cohort_month"]).select(
        "cohort_month", "months_since_signup", "retained_users", "cohort_size", "retention_pct"
    )


def dense_retention_rates(ev: DataFrame) -> DataFrame:
    """retention_rates plus zero rows for every observed but empty cell.

    Each cohort gets offsets 0 up to the month of the latest clean event, so a
    month not yet observed never reads as 0%.
    """
    sets = user_periods(ev, "month").select(
        F.array_min("periods").alias("cohort_month"), "periods"
    )
    last_month = sets.select(F.max(F.array_max("periods"))).scalar()
    cells = (
        sets.select("cohort_month", F.explode("periods").alias("m"))
        .groupBy("cohort_month", month_offset("cohort_month", "m").alias("months_since_signup"))
        .agg(F.count(F.lit(1)).alias("retained_users"))
    )
    sizes = cells.where(F.col("months_since_signup") == 0).select(
        "cohort_month", F.col("retained_users").alias("cohort_size")
    )
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0).cast("long"), month_offset(F.col("cohort_month"), last_month))).alias(
            "months_since_signup"
        ),
    )
    out = grid.join(cells, ["cohort_month", "months_since_signup"], "left")
    retained = F.coalesce(F.col("retained_users"), F.lit(0).cast("long"))
    return out.select(
        "cohort_month",
        "months_since_signup",
        retained.alias("retained_users"),
        "cohort_size",
        round_half_up(pct_of(retained, "cohort_size"), 1).alias("retention_pct"),
    )


def retention_matrix(dense: DataFrame, start: str, end: str, horizon: int = 2) -> DataFrame:
    """One row per cohort in [start, end], columns m0_pct..m{horizon}_pct; unobserved cells NULL."""
    rows = dense.where(
        F.col("cohort_month").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & (F.col("months_since_signup") <= horizon)
    )
    wide = rows.groupBy("cohort_month", "cohort_size").pivot(
        "months_since_signup", list(range(horizon + 1))
    ).agg(F.first("retention_pct"))
    return wide.select(
        "cohort_month",
        "cohort_size",
        *[F.col(str(k)).alias(f"m{k}_pct") for k in range(horizon + 1)],
    )


def signed_up_users(ev: DataFrame, signup: str = SIGNUP) -> DataFrame:
    return ev.where(F.col("event_type") == signup).select("user_id").distinct()


def segment_retention(
    ev: DataFrame,
    segment: str = "plan_tier",
    value: str | None = "pro",
    horizon: int = 2,
    signup: str = SIGNUP,
) -> DataFrame:
    """Retention of signed-up users keyed by (user, segment on the event).

    A (user, segment)'s cohort is its first month active in that segment;
    cohort size is the offset-0 count of the same cohort and segment. value
    restricts to one segment; None keeps every non-NULL segment.
    """
    src = ev.where(F.col(segment).isNotNull())
    if value is not None:
        src = src.where(F.col(segment) == value)
    sets = user_periods(src, "month", ("user_id", segment))
    sets = sets.join(signed_up_users(ev, signup), "user_id", "left_semi")
    cells = _cohort_cells(sets, "month", (segment,)).where(F.col("offset") <= horizon)
    cells = cells.select(
        F.col("cohort").alias("cohort_month"),
        segment,
        F.col("offset").alias("months_since_signup"),
        "retained_users",
    )
    return _with_size_and_pct(cells, ["cohort_month", segment]).select(
        "cohort_month", segment, "months_since_signup", "retained_users", "retention_pct"
    )


def combined_signup_retention(ev: DataFrame, horizon: int = 2, signup: str = SIGNUP, label: str = "all") -> DataFrame:
    """Signed-up users' retention ignoring segment (NULL segments included)."""
    sets = user_periods(ev, "month").join(signed_up_users(ev, signup), "user_id", "left_semi")
    cells = _cohort_cells(sets, "month").where(F.col("offset") <= horizon)
    cells = cells.select(
        F.col("cohort").alias("cohort_month"),
        F.lit(label).alias("plan_tier"),
        F.col("offset").alias("months_since_signup"),
        "retained_users",
    )
    return _with_size_and_pct(cells, ["cohort_month"]).select(
        "cohort_month", "plan_tier", "months_since_signup", "retained_users", "retention_pct"
    )


def retention_all_segments(ev: DataFrame, horizon: int = 2, signup: str = SIGNUP) -> DataFrame:
    """segment_retention for every tier plus the combined all-tier curve."""
    tiers = segment_retention(ev, "plan_tier", None, horizon, signup)
    return tiers.unionByName(combined_signup_retention(ev, horizon, signup))


def signup_segment_retention(ev: DataFrame, dimension: DataFrame, horizon: int = 2) -> DataFrame:
    """Retention keyed by the tier of each user's first signup (from user_dimension)."""
    tiers = dimension.where(F.col("signup_tier").isNotNull()).select(
        "user_id", F.col("signup_tier").alias("plan_tier")
    )
    sets = user_periods(ev, "month").join(tiers, "user_id", "inner")
    cells = _cohort_cells(sets, "month", ("plan_tier",)).where(F.col("offset") <= horizon)
    cells = cells.select(
        F.col("cohort").alias("cohort_month"),
        "plan_tier",
        F.col("offset").alias("months_since_signup"),
        "retained_users",
    )
    return _with_size_and_pct(cells, ["cohort_month", "plan_tier"]).select(
        "cohort_month", "plan_tier", "months_since_signup", "retained_users", "retention_pct"
    )


def profile_cohort_retention(ev: DataFrame, profiles: DataFrame) -> DataFrame:
    """Retention of export cohorts (cohort_month from the profile) measured on events.

    cohort_size counts every profile user, including users without events.
    Activity before the cohort month is ignored.
    """
    cohorts = profiles.select("user_id", "cohort_month")
    active = ev.select("user_id", month_start("event_time").alias("m")).distinct()
    cells = (
        active.join(cohorts, "user_id", "inner")
        .select("cohort_month", month_offset("cohort_month", "m").alias("months_since_signup"))
        .where(F.col("months_since_signup") >= 0)
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("retained_users"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = cells.join(sizes, "cohort_month", "inner")
    return out.select(
        "cohort_month",
        "months_since_signup",
        "retained_users",
        "cohort_size",
        round_half_up(pct_of("retained_users", "cohort_size"), 1).alias("retention_pct"),
    )


def _month_sets(ev: DataFrame) -> DataFrame:
    return user_periods(ev, "month").select(
        "user_id", F.array_min("periods").alias("cohort_month"), "periods"
    )


def period_churn(ev: DataFrame) -> DataFrame:
    """Per cohort and activity month (last observed month left out): active, back next month, churn %."""
    sets = _month_sets(ev)
    last_month = sets.select(F.max(F.array_max("periods"))).scalar()
    rows = sets.select(
        "cohort_month", "periods", F.explode("periods").alias("activity_month")
    ).where(F.col("activity_month") != last_month)
    back = F.array_contains("periods", F.add_months("activity_month", 1))
    out = rows.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if(back).alias("retained_next")
    )
    return out.withColumn(
        "churn_pct",
        round_half_up(pct_of(F.col("active_users") - F.col("retained_next"), "active_users"), 1),
    )


def cohort_survival_curve(ev: DataFrame) -> DataFrame:
    """Share of each cohort whose last active month is at or after each offset.

    Users are counted once, by the offset of their last month; the curve is
    the sum of these counts from each offset on.
    """
    users = ev.groupBy("user_id").agg(month_start(F.min("event_time")).alias("cohort_month"), month_start(F.max("event_time")).alias("last"))
    ends = users.groupBy("cohort_month", "last").agg(F.count("*").alias("users"))
    last_month = ends.select(F.max("last")).scalar()
    offsets = F.sequence(F.lit(0).cast("long"), month_offset(F.col("cohort_month"), last_month))
    every = ends.select("cohort_month").distinct().select("cohort_month", F.explode(offsets).alias("months_since_signup"), F.lit(0).cast("long").alias("users"))
    counts = ends.select("cohort_month", month_offset("cohort_month", "last").alias("months_since_signup"), "users").union(every)
    counts = counts.groupBy("cohort_month", "months_since_signup").agg(F.sum("users").alias("users"))
    from_here = Window.partitionBy("cohort_month").orderBy(F.desc("months_since_signup")).rowsBetween(Window.unboundedPreceding, 0)
    size = F.sum("users").over(Window.partitionBy("cohort_month"))
    curve = counts.select("cohort_month", "months_since_signup", F.sum("users").over(from_here).alias("surviving_users"), size.alias("size"))
    return curve.select(
        "cohort_month", "months_since_signup", "surviving_users", round_half_up(pct_of("surviving_users", "size"), 1).alias("survival_pct")
    )


def reactivation_split(ev: DataFrame) -> DataFrame:
    """Active users per month split into new, retained from last month and reactivated."""
    sets = _month_sets(ev)
    rows = sets.select("cohort_month", "periods", F.explode("periods").alias("activity_month"))
    is_new = F.col("activity_month") == F.col("cohort_month")
    was_active = F.array_contains("periods", F.add_months("activity_month", -1))
    return rows.groupBy("activity_month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(is_new).alias("new_users"),
        F.count_if(~is_new & was_active).alias("retained_users"),
        F.count_if(~is_new & ~was_active).alias("reactivated_users"),
    )


def feature_adoption_by_cohort(ev: DataFrame, action: str = "feature_use") -> DataFrame:
    """Share of each monthly cohort using each feature at each month offset."""
    cohorts = ev.groupBy("user_id").agg(month_start(F.min("event_time")).alias("cohort_month"))
    usage = (
        ev.where((F.col("event_type") == action) & F.col("feature_name").isNotNull())
        .select("user_id", month_start("event_time").alias("m"), "feature_name")
        .distinct()
    )
    cells = (
        usage.join(cohorts, "user_id", "inner")
        .groupBy("cohort_month", month_offset("cohort_month", "m").alias("months_since_signup"), "feature_name")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = cells.join(sizes, "cohort_month", "inner")
    return out.select(
        "cohort_month",
        "months_since_signup",
        "feature_name",
        "users",
        round_half_up(pct_of("users", "cohort_size"), 1).alias("adoption_pct"),
    )
