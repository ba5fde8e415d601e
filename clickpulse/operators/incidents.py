"""What an incident cost: the release behind it, the users it hit and what became of them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import week_start
from clickpulse.operators.reliability import FAILED, PASSED


def suspected_releases(incidents: DataFrame, releases: DataFrame, shift: DataFrame, days: int = 28) -> DataFrame:
    """start_week, release_id, release_title, extra_failures for incidents that follow a release with more failures after it.

    Releases from this many days before the incident to its end are looked
    at. Incidents and releases meet on the calendar day, so neither is
    compared with all of the other.
    """
    day = F.explode(F.sequence(F.date_sub("start_week", days), F.date_add("end_week", 6)))
    extra = (F.col("after_failed") - F.col("before_failed")).alias("extra")
    dated = releases.select("release_id", "title", F.to_date("released_at").alias("day")).join(shift.select("release_id", extra), "release_id")
    near = incidents.select("start_week", day.alias("day")).join(dated.where("extra > 0"), "day")
    worst = near.groupBy("start_week").agg(F.min(F.struct((-F.col("extra")).alias("less"), "release_id", "title")).alias("r"))
    return worst.select("start_week", F.col("r.release_id").alias("release_id"), F.col("r.title").alias("release_title"), (-F.col("r.less")).alias("extra_failures"))


def incident_impact(ev: DataFrame, incidents: DataFrame, releases: DataFrame, shift: DataFrame) -> DataFrame:
    """Per incident (start_week, end_week): the suspected release, users with a failed challenge, and how many recovered or were lost.

    Looking ahead from a user's last failure in an incident takes only the
    times of their last sign-in and last event of all: recovered if the
    former comes later, lost if not even the latter does. So events are
    reduced to one row for each user and incident before any shuffle.
    """
    weeks = incidents.select("start_week", F.explode(F.sequence("start_week", "end_week", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    time, kind = F.col("event_time"), F.col("event_type")
    users = ev.select("user_id", "event_time", "event_type", week_start("event_time").alias("week")).join(weeks, "week", "left")
    users = users.groupBy("user_id", "start_week").agg(
        F.max(F.when(kind == FAILED, time)).alias("failed_at"), F.max(time).alias("seen_at"), F.max(F.when(kind.isin("login", PASSED), time)).alias("signed_in_at")
    )
    whole = Window.partitionBy("user_id")  # a row for each incident
    users = users.withColumns({c: F.max(c).over(whole) for c in ("seen_at", "signed_in_at")})
    hit = users.where("start_week is not null and failed_at is not null").groupBy("start_week").agg(
        F.count("*").alias("affected_users"), F.count_if(F.col("signed_in_at") > F.col("failed_at")).alias("recovered_users"),
        F.count_if(F.col("seen_at") == F.col("failed_at")).alias("lost_users"),
    )
    out = incidents.select("start_week", "end_week").join(suspected_releases(incidents, releases, shift), "start_week", "left")
    return out.join(hit, "start_week", "left").na.fill(0, ["affected_users", "recovered_users", "lost_users"])
