"""Refresh functions run after each micro-batch's Silver merge.

Each keeps one result exact for all clean events seen so far. From the events
that a batch added and took back it works out what changes in the result, and
stores that difference under the batch's number. Readers add the differences
up. A batch that runs again starts from the batches before it and replaces
its own difference, so nothing is lost or counted twice.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions import event_date, month_offset, pct_of, ratio_pct, round_half_up, week_start
from clickpulse.operators.behavior import SIGNUP
from clickpulse.operators.reliability import FAILED, PASSED
from clickpulse.operators.sessions import session_table, sessionize
from clickpulse.plans.merge import Silver
from clickpulse.plans.store import current, difference, read_batches, write_batch
from clickpulse.sources import SILVER_COLUMNS, stored

_COUNTS = ["challenges_issued", "challenges_failed", "events"]
_WEEKS = "week_start date, challenges_issued long, challenges_failed long, events long"


def _signed(condition: Column) -> Column:
    """Events that meet a condition: added less taken back."""
    return F.coalesce(F.sum(F.when(condition, F.col("change"))), F.lit(0)).cast("long")


def _rate(passed: Column, failed: Column) -> Column:
    return round_half_up(ratio_pct(failed, passed + failed), 2)


class WeeklyFailureRate:
    """Weekly 2FA table (weeks with any clean event)."""

    def __init__(self, path: str):
        self.path = path

    def counts(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return read_batches(spark, self.path, _WEEKS, before).groupBy("week_start").agg(*[F.sum(c).alias(c) for c in _COUNTS])

    def read(self, spark: SparkSession) -> DataFrame:
        rate = _rate(F.col("challenges_issued"), F.col("challenges_failed"))
        return self.counts(spark).where("events > 0").select("week_start", *_COUNTS[:2], rate.alias("two_fa_failure_rate_pct"))

    def __call__(self, spark: SparkSession, batch: int, changed: DataFrame, silver: Silver) -> None:
        kind = F.col("event_type")
        weeks = changed.groupBy(week_start("event_time").alias("week_start")).agg(
            _signed(kind == PASSED).alias("challenges_issued"), _signed(kind == FAILED).alias("challenges_failed"), _signed(F.lit(True)).alias("events")
        )
        write_batch(weeks, self.path, batch)


class IncidentAlerts:
    """First moment each week's 2FA failure rate reached the limit, in landing order.

    A row that replaces an earlier one for its event counts from when it
    landed, also in the week that loses the event. An alert stays, and is
    never repeated.
    """

    def __init__(self, path: str, weekly: WeeklyFailureRate, limit_pct: float):
        self.path = path
        self.weekly = weekly
        self.limit = float(limit_pct)

    def _alerts(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return read_batches(spark, self.path, "week_start date, first_alert_at timestamp_ntz", before).drop("batch_id")

    def __call__(self, spark: SparkSession, batch: int, changed: DataFrame, silver: Silver) -> None:
        base = self.weekly.counts(spark, batch).select("week_start", F.col("challenges_issued").alias("p0"), F.col("challenges_failed").alias("f0"))
        # An event that stays in its week with the same outcome changes nothing there.
        steps = changed.where(F.col("event_type").isin(PASSED, FAILED)).groupBy(
            week_start("event_time").alias("week_start"), F.date_trunc("minute", "landed_at").alias("minute"), "landed_at", "landed_in", "event_id"
        )
        steps = steps.agg(_signed(F.col("event_type") == PASSED).alias("p"), _signed(F.col("event_type") == FAILED).alias("f"))
        # Counts before each minute first, so that no task has to sort all rows of a week.
        earlier = Window.partitionBy("week_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
        minutes = steps.groupBy("week_start", "minute").agg(F.sum("p").alias("mp"), F.sum("f").alias("mf")).join(base, "week_start", "left")
        total = lambda start, part: F.coalesce(start, F.lit(0)) + F.coalesce(F.sum(part).over(earlier), F.lit(0))
        minutes = minutes.select("week_start", "minute", total("p0", "mp").alias("p0"), total("f0", "mf").alias("f0"))
        order = Window.partitionBy("week_start", "minute").orderBy("landed_at", "landed_in", "event_id")
        order = order.rowsBetween(Window.unboundedPreceding, 0)
        rate = _rate(F.col("p0") + F.sum("p").over(order), F.col("f0") + F.sum("f").over(order))
        reached = steps.join(minutes, ["week_start", "minute"]).withColumn("rate", rate).where(F.col("rate") >= self.limit)
        alerts = reached.groupBy("week_start").agg(F.min("landed_at").alias("first_alert_at"))
        write_batch(alerts.join(self._alerts(spark, batch), "week_start", "left_anti"), self.path, batch)
        self.weekly(spark, batch, changed, silver)

    def read(self, spark: SparkSession) -> DataFrame:
        """Alerts of the weeks whose rate is still at the limit or above."""
        reached = self.weekly.read(spark).where(F.col("two_fa_failure_rate_pct") >= self.limit)
        return reached.join(self._alerts(spark), "week_start").select(
            "week_start", F.col("two_fa_failure_rate_pct").alias("failure_rate_pct"), F.lit(self.limit).alias("limit_pct"), "first_alert_at"
        )


_ACTIVITY = ["user_id", "event_date", "plan_tier", "signup"]
_ACTIVITY_TYPES = "user_id long, event_date date, plan_tier string, signup boolean, change long"


class Activity:
    """Which users were active on which day and in which tier, as numbers of events by batch.

    From it a refresh learns what a batch changes for the users it touches,
    without reading events.
    """

    def __init__(self, path: str):
        self.path = path

    def store(self, spark: SparkSession, batch: int, changed: DataFrame) -> None:
        signup = (F.col("event_type") == SIGNUP).alias("signup")
        days = changed.groupBy("user_id", event_date("event_time").alias("event_date"), "plan_tier", signup).agg(F.sum("change").alias("change"))
        write_batch(days.where("change != 0"), self.path, batch)

    def touched(self, spark: SparkSession, batch: int, keys: list[str]) -> DataFrame:
        """Activity that shares these columns with the batch's, with events before it and after it.

        Most batches hold recent days, so where the day is one of the columns,
        earlier activity on other days is dropped before any shuffle.
        """
        rows = read_batches(spark, self.path, _ACTIVITY_TYPES)
        own, earlier = rows.where(F.col("batch_id") == batch), rows.where(F.col("batch_id") < batch)
        if "event_date" in keys:
            earlier = earlier.join(F.broadcast(own.select("event_date").distinct()), "event_date", "left_semi")
        earlier = earlier.join(own.select(*keys).distinct(), keys, "left_semi")
        before = F.coalesce(F.sum(F.when(F.col("batch_id") < batch, F.col("change"))), F.lit(0))
        return own.unionByName(earlier).groupBy(*_ACTIVITY).agg(before.alias("before"), F.sum("change").alias("after"))


class DailyActiveUsers:
    """Exact DAU per (date, tier): users who came to a day, less those whose last event of the day was taken back."""

    def __init__(self, path: str):
        self.activity, self.path = Activity(f"{path}/activity"), f"{path}/counts"

    def read(self, spark: SparkSession) -> DataFrame:
        counts = read_batches(spark, self.path, "event_date date, plan_tier string, dau long")
        return counts.groupBy("event_date", "plan_tier").agg(F.sum("dau").alias("dau")).where("dau > 0")

    def __call__(self, spark: SparkSession, batch: int, changed: DataFrame, silver: Silver) -> None:
        self.activity.store(spark, batch, changed.where("plan_tier is not null"))
        day = ["user_id", "event_date", "plan_tier"]
        users = self.activity.touched(spark, batch, day).groupBy(*day).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        came = (F.col("after") > 0).cast("long") - (F.col("before") > 0).cast("long")
        counts = users.groupBy("event_date", "plan_tier").agg(F.sum(came).alias("dau"))
        write_batch(counts.where("dau != 0"), self.path, batch)


def _cells(days: Column, signed_up: Column, tier: str) -> Column:
    """The cells of the Gold tables that a user with these active days counts in."""
    months = lambda days: F.array_distinct(F.transform(days, lambda d: F.trunc(d["event_date"], "month")))

    def cell(table: str, period: Column, plan_tier: Column | str | None = None, offset: Column | None = None) -> Column:
        part = plan_tier if isinstance(plan_tier, Column) else F.lit(plan_tier).cast("string")
        offset = F.lit(None).cast("long") if offset is None else offset
        return F.struct(F.lit(table).alias("cell"), period.alias("period"), part.alias("plan_tier"), offset.alias("months"))

    def cohort(table: str, active: Column, plan_tier: str | None = None) -> Column:
        first = F.array_min(active)
        return F.transform(active, lambda m: cell(table, first, plan_tier, month_offset(first, m)))

    tiered = F.filter(days, lambda d: d["plan_tier"].isNotNull())
    in_tier = F.filter(days, lambda d: (d["plan_tier"] == tier) & signed_up)
    return F.concat(
        F.transform(tiered, lambda d: cell("dau", d["event_date"], d["plan_tier"])),
        F.array_distinct(F.transform(tiered, lambda d: cell("mau", F.trunc(d["event_date"], "month"), d["plan_tier"]))),
        cohort("cohort", months(days)),
        cohort("tier_cohort", months(in_tier), tier),
    )


class GoldTables:
    """Cohort retention, stickiness and one tier's retention, changed only where a batch touches them.

    A late event can move a user into an earlier cohort and so change all
    of that user's cells. The cells that touched users counted in are taken
    off and those that they count in now are added; the tables follow from
    the sums and are stored anew for each batch.
    """

    def __init__(self, lake_dir: str, tier: str = "pro", horizon: int = 2):
        self.activity, self.cells, self.gold = Activity(f"{lake_dir}/activity"), f"{lake_dir}/gold_cells", f"{lake_dir}/gold"
        self.tier, self.horizon = tier, horizon

    def __call__(self, spark: SparkSession, batch: int, changed: DataFrame, silver: Silver) -> None:
        self.activity.store(spark, batch, changed)
        write_batch(self._moves(self.activity.touched(spark, batch, ["user_id"])), self.cells, batch)
        for name, table in self._tables(spark, batch).items():
            write_batch(table, f"{self.gold}/{name}", batch)

    def _moves(self, activity: DataFrame) -> DataFrame:
        """How many users each cell gains or loses, from all activity of the users touched.

        A cell that a user keeps is counted once each way. Comparing a user's
        old and new cells would take the square of the active days.
        """
        day = F.struct("event_date", "plan_tier")
        held = lambda when: [
            F.collect_set(F.when(F.col(when) > 0, day)).alias(f"{when}_days"),
            F.coalesce(F.max((F.col(when) > 0) & F.col("signup")), F.lit(False)).alias(f"{when}_signup"),
        ]
        users = activity.groupBy("user_id").agg(*held("before"), *held("after"))
        old, new = (_cells(F.col(f"{when}_days"), F.col(f"{when}_signup"), self.tier) for when in ("before", "after"))
        moved = lambda cells, by: F.transform(cells, lambda c: F.struct(c.alias("c"), F.lit(by).alias("by")))
        moves = users.select(F.explode(F.concat(moved(new, 1), moved(old, -1))).alias("m")).groupBy("m.c.cell", "m.c.period", "m.c.plan_tier", "m.c.months")
        return moves.agg(F.sum("m.by").alias("users")).where("users != 0")

    def _tables(self, spark: SparkSession, batch: int) -> dict[str, DataFrame]:
        cells = read_batches(spark, self.cells, "cell string, period date, plan_tier string, months long, users long").where(F.col("batch_id") <= batch)
        cells = cells.groupBy("cell", "period", "plan_tier", "months").agg(F.sum("users").alias("users")).where("users > 0")
        of = lambda cell: cells.where(F.col("cell") == cell)
        month = F.trunc("event_date", "month")
        daily = of("dau").select(F.col("period").alias("event_date"), "plan_tier", F.col("users").alias("dau")).withColumn("month", month)
        monthly = of("mau").select(F.col("period").alias("month"), "plan_tier", F.col("users").alias("mau"))
        cohorts = lambda cell: of(cell).select(
            F.col("period").alias("cohort_month"), "plan_tier", F.col("months").alias("months_since_signup"), F.col("users").alias("retained_users")
        )
        size = F.max(F.when(F.col("months_since_signup") == 0, F.col("retained_users"))).over(Window.partitionBy("cohort_month"))
        return {
            "cohort_retention": cohorts("cohort").drop("plan_tier"),
            "dau_mau_stickiness": daily.join(monthly, ["month", "plan_tier"]).select(
                "event_date", "plan_tier", "dau", "mau", round_half_up(ratio_pct("dau", "mau"), 2).alias("stickiness_pct")
            ),
            "tier_cohort_retention": cohorts("tier_cohort").where(F.col("months_since_signup") <= self.horizon).withColumn(
                "retention_pct", round_half_up(pct_of("retained_users", size), 1)
            ),
        }

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The tables as the last batch left them."""
        found = {}
        for name in ("cohort_retention", "dau_mau_stickiness", "tier_cohort_retention"):
            stored = spark.read.parquet(f"{self.gold}/{name}")
            last = stored.select(F.max("batch_id")).scalar()
            found[name] = stored.where(F.col("batch_id") == last).drop("batch_id")
        return found


_SESSION = ["user_id", "session_start", "session_end", "event_count"]
_SESSION_TYPES = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, event_count long, change int"


def _at(time: datetime | None) -> Column:
    """A zoneless time as a literal."""
    return F.lit(time and str(time)).cast("timestamp_ntz")


class Sessions:
    """Sessions kept exact as events are added and replaced.

    Added events form sessions of their own, which are joined with the stored
    ones that they reach. Only sessions that lose an event are built anew
    from the events in Silver.
    """

    def __init__(self, path: str, gap_minutes: int = 90):
        self.path = path
        self.gap_minutes = int(gap_minutes)
        self.gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return current(read_batches(spark, self.path, _SESSION_TYPES, before), _SESSION)

    def _broken(self, spark: SparkSession, batch: int, lost: DataFrame) -> DataFrame:
        """Stored sessions that lose one of these events (user_id, event_time)."""
        first, last = map(_at, lost.select(F.min("event_time"), F.max("event_time")).first())
        held = self.read(spark, batch).where((F.col("session_end") >= first) & (F.col("session_start") <= last))
        # A row for each day of a session, so that the join stays small for any user.
        held = held.withColumn("day", F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))))
        inside = F.col("event_time").between(F.col("session_start"), F.col("session_end"))
        lost = lost.withColumn("lost_day", event_date("event_time")).withColumnRenamed("user_id", "lost_user")
        return held.join(lost, (F.col("user_id") == F.col("lost_user")) & (F.col("day") == F.col("lost_day")) & inside, "left_semi").select(*_SESSION).distinct()

    def _left(self, spark: SparkSession, batch: int, broken: DataFrame, silver: Silver) -> DataFrame:
        """The sessions that the events of broken ones form without those that this batch took back."""
        first, last = map(_at, broken.select(F.min("session_start"), F.max("session_end")).first())
        rows = silver.changes(spark).where(F.col("event_time").between(first, last))
        rows = rows.where((F.col("batch_id") < batch) | (F.col("batch_id") == batch) & (F.col("change") == -1))
        spans = broken.select(
            F.col("user_id").alias("of"), "session_start", "session_end", F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))).alias("day")
        )
        inside = (F.col("user_id") == F.col("of")) & (event_date("event_time") == F.col("day")) & F.col("event_time").between(F.col("session_start"), F.col("session_end"))
        return session_table(sessionize(current(rows.join(spans, inside, "left_semi"), SILVER_COLUMNS), self.gap_minutes))

    def __call__(self, spark: SparkSession, batch: int, changed: DataFrame, silver: Silver) -> None:
        parts = session_table(sessionize(changed.where("change = 1"), self.gap_minutes))
        lost = changed.where("change = -1").select("user_id", "event_time")
        broken = self.read(spark, batch).where("false")
        if not lost.isEmpty():
            broken = stored(self._broken(spark, batch, lost), "broken-sessions")
            parts = parts.unionByName(self._left(spark, batch, broken, silver))
        parts = stored(parts, "session-parts")
        first, last = map(_at, parts.select(F.min("session_start"), F.max("session_end")).first())
        held = self.read(spark, batch).where((F.col("session_end") >= first - self.gap) & (F.col("session_start") <= last + self.gap))
        held = held.join(broken, _SESSION, "left_anti")
        write_batch(self._joined(parts, held).unionByName(broken.withColumn("change", F.lit(-1))), self.path, batch)

    def _joined(self, parts: DataFrame, held: DataFrame) -> DataFrame:
        """What changes as parts are joined with each other and with the held sessions that they reach."""
        both = parts.withColumn("held", F.lit(False)).unionByName(held.withColumn("held", F.lit(True)))
        order = Window.partitionBy("user_id").orderBy("session_start")
        reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        both = both.withColumn("starts", (reach.isNull() | (F.col("session_start") > reach + self.gap)).cast("int"))
        both = both.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        session = lambda by, *columns: F.struct(*[c.alias(name) for c, name in zip(columns, _SESSION[1:])], F.lit(by).alias("change"))
        whole = session(1, F.min("session_start"), F.max("session_end"), F.sum("event_count"))
        old = F.collect_list(F.when(F.col("held"), session(-1, *map(F.col, _SESSION[1:]))))
        runs = both.groupBy("user_id", "run").agg(F.array(whole).alias("whole"), old.alias("old"), F.bool_and("held").alias("as_before")).where("not as_before")
        return runs.select("user_id", F.explode(F.concat("whole", "old")).alias("s")).select("user_id", "s.*")


Refresh = Callable[[SparkSession, int, DataFrame, Silver], None]
