"""Sessions: runs of a user's events with no gap longer than the inactivity limit.

A plain window partitioned by user puts every event of the heaviest user
(a service account can hold a large share of all rows) into one sorted task.
Here the window runs per (user, hour): each bucket is split into partial
sessions, partials strictly inside a bucket are already complete, and only
the first and last partial of each bucket (at most two per user-hour) go
through a second, per-user window that joins partials across bucket
borders. Both windows stay bounded no matter how skewed users are.

Per session the operator also keeps small mergeable facts that the funnel,
platform and length reports need, so no event has to be joined back to its
session.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import minutes_between, pct_of, round_half_up

LOGIN_OUTCOMES = {"login": "plain", "login_2fa_challenge": "passed", "login_2fa_failed": "failed"}
ACTION = "feature_use"


def _outcome_expr(col: str) -> F.Column:
    expr = F.lit(None).cast("string")
    for event_type, outcome in LOGIN_OUTCOMES.items():
        expr = F.when(F.col(col) == event_type, F.lit(outcome)).otherwise(expr)
    return expr


def sessionize(ev: DataFrame, gap_minutes: int = 90) -> DataFrame:
    """user_id, session_start, session_end, event_count, first_event, first_login, last_action.

    A new session starts at an event more than gap_minutes after the user's
    previous event; events exactly gap_minutes apart, or at the same time,
    share a session. first_event is a struct (event_time, event_id, platform);
    first_login is (event_time, event_id, outcome) of the earliest login-type
    event; last_action is the time of the latest feature action.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    login_types = list(LOGIN_OUTCOMES)
    e = ev.select(
        "user_id",
        "event_id",
        "event_time",
        "event_type",
        "platform",
        F.to_date("event_time").alias("b_day"),
        F.hour("event_time").alias("b_hour"),
    )
    w = Window.partitionBy("user_id", "b_day", "b_hour").orderBy("event_time", "event_id")
    prev = F.lag("event_time").over(w)
    e = e.withColumn("starts", (prev.isNull() | (F.col("event_time") > prev + gap)).cast("int"))
    e = e.withColumn("is_tail", F.lead("event_time").over(w).isNull())
    e = e.withColumn("local_sid", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    partial_aggs = [
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.min(F.struct("event_time", "event_id", "platform")).alias("first_event"),
        F.min(
            F.when(
                F.col("event_type").isin(login_types),
                F.struct("event_time", "event_id", _outcome_expr("event_type").alias("outcome")),
            )
        ).alias("first_login"),
        F.max(F.when(F.col("event_type") == ACTION, F.col("event_time"))).alias("last_action"),
    ]
    partials = e.groupBy("user_id", "b_day", "b_hour", "local_sid").agg(
        *partial_aggs, F.max("is_tail").alias("is_tail")
    )
    border = (F.col("local_sid") == 1) | F.col("is_tail")
    cols = ["user_id", "session_start", "session_end", "event_count", "first_event", "first_login", "last_action"]
    inner = partials.where(~border).select(*cols)

    edges = partials.where(border).select(*cols)
    w2 = Window.partitionBy("user_id").orderBy("session_start")
    prev_end = F.lag("session_end").over(w2)
    edges = edges.withColumn(
        "starts", (prev_end.isNull() | (F.col("session_start") > prev_end + gap)).cast("int")
    )
    edges = edges.withColumn("sid", F.sum("starts").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edges.groupBy("user_id", "sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.min("first_event").alias("first_event"),
        F.min("first_login").alias("first_login"),
        F.max("last_action").alias("last_action"),
    )
    return inner.unionByName(merged.select(*cols))


def session_table(sessions: DataFrame) -> DataFrame:
    """The public session shape: user_id, session_start, session_end, event_count."""
    return sessions.select("user_id", "session_start", "session_end", F.col("event_count").cast("long"))


def login_funnel(sessions: DataFrame) -> DataFrame:
    """Sessions by first login outcome and the share that reach a feature action at or after it."""
    outcome = F.coalesce(F.col("first_login.outcome"), F.lit("none"))
    has_action = F.when(
        F.col("first_login").isNull(), F.col("last_action").isNotNull()
    ).otherwise(F.coalesce(F.col("last_action") >= F.col("first_login.event_time"), F.lit(False)))
    out = sessions.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(has_action).alias("sessions_with_action")
    )
    return out.withColumn(
        "action_rate_pct", round_half_up(pct_of("sessions_with_action", "sessions"), 2)
    )


def login_funnel_by_platform(sessions: DataFrame) -> DataFrame:
    """login_funnel split by the platform of each session's first event (NULL is its own group)."""
    outcome = F.coalesce(F.col("first_login.outcome"), F.lit("none"))
    has_action = F.when(
        F.col("first_login").isNull(), F.col("last_action").isNotNull()
    ).otherwise(F.coalesce(F.col("last_action") >= F.col("first_login.event_time"), F.lit(False)))
    out = sessions.groupBy(F.col("first_event.platform").alias("platform"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(has_action).alias("sessions_with_action")
    )
    return out.withColumn(
        "action_rate_pct", round_half_up(pct_of("sessions_with_action", "sessions"), 2)
    )


def daily_session_stats(sessions: DataFrame) -> DataFrame:
    """Per session_start date: sessions, distinct users, mean events and mean minutes."""
    return sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("event_count").alias("avg_events"),
        F.avg(minutes_between("session_start", "session_end")).alias("avg_minutes"),
    )


def session_length_quantiles(
    sessions: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000, all_label: str = "all"
) -> DataFrame:
    """Approximate length quantiles (minutes) per first-event platform and overall.

    percentile_approx keeps a bounded summary per group (rank error about
    1/accuracy) and returns lengths that were actually observed.
    """
    s = sessions.select(
        F.col("first_event.platform").alias("platform"),
        minutes_between("session_start", "session_end").alias("minutes"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    # rollup gives each platform (NULL included) and the overall group from one pass.
    both = s.rollup("platform").agg(
        F.percentile_approx("minutes", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("sessions"),
        F.grouping("platform").alias("is_total"),
    )
    both = both.select(
        F.when(F.col("is_total") == 1, F.lit(all_label)).otherwise(F.col("platform")).alias("platform"),
        "values",
        "sessions",
    )
    exploded = both.select("platform", F.posexplode("values").alias("i", "minutes"), "sessions")
    return exploded.select(
        "platform", F.element_at(qs, F.col("i") + 1).alias("q"), "minutes", "sessions"
    )
