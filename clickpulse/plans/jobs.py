"""Named jobs. Each takes a SparkSession and the folder holding the input
tables (clickstream, user_profiles, releases, kpi_targets as Parquet) and
returns the result DataFrame; jobs that store tables write them under the
lake root (see clickpulse.sources.lake).

Metric jobs derive clean events from the raw clickstream and write nothing.
The operators they call also take a stored Silver table.
"""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import (
    activity,
    behavior,
    cleaning,
    diagnostics,
    experiments,
    features,
    incidents,
    onboarding,
    paths,
    profiling,
    reliability,
    retention,
    sessions,
)
from clickpulse.plans.store import latest_version, register, write_version
from clickpulse.sources import (
    SILVER_COLUMNS,
    ensure_checkpoint_dir,
    lake_path,
    read_clickstream,
    read_kpi_targets,
    read_releases,
    read_user_profiles,
    stored,
)

# The mandatory 2FA rollout, as listed in the release calendar.
TWO_FA_ROLLOUT_AT = "2026-06-01 00:00:00"
FAILURE_KPI = "two_fa_failure_rate_pct"
PSEUDONYM_SALT = "retention-salt-01"
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260601
MATRIX_FIRST_COHORT = "2026-01-01"
MATRIX_LAST_COHORT = "2026-06-01"
SESSION_GAP_MINUTES = 90
EXPERIMENT_MONTH = "2026-07-01"
# Landing times of a collector's faulty month; files with a row from it are withdrawn.
FAULTY_FROM, FAULTY_UNTIL = "2026-06-01", "2026-07-01"


def clean(spark: SparkSession, src: str) -> DataFrame:
    """Clean events of the clickstream in src."""
    return cleaning.clean_events(read_clickstream(spark, src))


# ---- log shape and quality -------------------------------------------------


def event_type_counts(spark: SparkSession, src: str) -> DataFrame:
    return profiling.event_type_counts(clean(spark, src))


def log_totals(spark: SparkSession, src: str) -> DataFrame:
    return profiling.log_totals(read_clickstream(spark, src), clean(spark, src))


def duplicate_event_report(spark: SparkSession, src: str) -> DataFrame:
    return profiling.duplicate_event_report(read_clickstream(spark, src))


def late_arrival_profile(spark: SparkSession, src: str) -> DataFrame:
    return profiling.late_arrival_profile(clean(spark, src))


def data_quality_summary(spark: SparkSession, src: str) -> DataFrame:
    return cleaning.data_quality_counts(read_clickstream(spark, src))


def events_per_user_quantiles(spark: SparkSession, src: str) -> DataFrame:
    return profiling.events_per_user_quantiles(clean(spark, src))


def heaviest_users(spark: SparkSession, src: str) -> DataFrame:
    return behavior.heaviest_users(clean(spark, src), 10)


def event_sample_for_review(spark: SparkSession, src: str) -> DataFrame:
    return behavior.bernoulli_sample(clean(spark, src), SAMPLE_FRACTION, SAMPLE_SEED)


def pseudonymize_user_ids(spark: SparkSession, src: str) -> DataFrame:
    return behavior.pseudonymize(clean(spark, src), PSEUDONYM_SALT)


# ---- active users ------------------------------------------------------------


def daily_active_users(spark: SparkSession, src: str) -> DataFrame:
    return activity.daily_active_users(clean(spark, src))


def monthly_active_users(spark: SparkSession, src: str) -> DataFrame:
    return activity.monthly_active_users(clean(spark, src))


def weekly_active_users_by_tier(spark: SparkSession, src: str) -> DataFrame:
    return activity.weekly_active_users(clean(spark, src), "plan_tier")


def user_active_months(spark: SparkSession, src: str) -> DataFrame:
    return profiling.user_active_months(clean(spark, src))


def user_cohort_assignment(spark: SparkSession, src: str) -> DataFrame:
    return profiling.user_cohort_assignment(clean(spark, src))


def weekly_event_type_counts(spark: SparkSession, src: str) -> DataFrame:
    return profiling.weekly_event_type_counts(clean(spark, src))


def dau_mau_stickiness(spark: SparkSession, src: str) -> DataFrame:
    return activity.stickiness(clean(spark, src), "plan_tier")


def platform_stickiness(spark: SparkSession, src: str) -> DataFrame:
    return activity.stickiness(clean(spark, src), "platform")


def monthly_stickiness(spark: SparkSession, src: str) -> DataFrame:
    return activity.monthly_stickiness(clean(spark, src))


def monthly_stickiness_by_tier(spark: SparkSession, src: str) -> DataFrame:
    return activity.monthly_stickiness(clean(spark, src), "plan_tier")


def approx_daily_active_users(spark: SparkSession, src: str) -> DataFrame:
    return activity.approx_daily_active_users(clean(spark, src), "plan_tier")


def approx_dau_mau_stickiness(spark: SparkSession, src: str) -> DataFrame:
    return activity.approx_stickiness(clean(spark, src), "plan_tier")


# ---- usage -------------------------------------------------------------------


def feature_usage_mix(spark: SparkSession, src: str) -> DataFrame:
    ev = clean(spark, src).where(F.col("event_type") == "feature_use")
    return behavior.usage_mix(ev, "feature_name")


def platform_usage_mix(spark: SparkSession, src: str) -> DataFrame:
    return behavior.usage_mix(clean(spark, src), "platform")


def tier_usage_mix(spark: SparkSession, src: str) -> DataFrame:
    return behavior.usage_mix(clean(spark, src), "plan_tier")


def feature_adoption_by_cohort(spark: SparkSession, src: str) -> DataFrame:
    return retention.feature_adoption_by_cohort(clean(spark, src))


# ---- users -------------------------------------------------------------------


def user_dimension(spark: SparkSession, src: str) -> DataFrame:
    return behavior.user_dimension(clean(spark, src))


def monthly_signups(spark: SparkSession, src: str) -> DataFrame:
    return behavior.monthly_signups(behavior.user_dimension(clean(spark, src)))


def tier_changes(spark: SparkSession, src: str) -> DataFrame:
    return behavior.tier_changes(clean(spark, src))


def user_profiles_ref(spark: SparkSession, src: str) -> DataFrame:
    return behavior.user_profiles_table(read_user_profiles(spark, src))


def load_user_profiles(spark: SparkSession, src: str) -> DataFrame:
    path = write_version(user_profiles_ref(spark, src), lake_path(spark, src, "reference", "user_profiles"))
    return register(spark, "user_profiles_ref", path).select(
        "user_id", "cohort_month", "signup_timestamp", "plan_tier"
    )


def signup_reconciliation(spark: SparkSession, src: str) -> DataFrame:
    return behavior.signup_reconciliation(
        user_profiles_ref(spark, src), behavior.user_dimension(clean(spark, src))
    )


# ---- sessions ------------------------------------------------------------------


def _sessions(spark: SparkSession, src: str) -> DataFrame:
    return sessions.sessionize(clean(spark, src), SESSION_GAP_MINUTES)


def sessionize(spark: SparkSession, src: str) -> DataFrame:
    return sessions.session_table(_sessions(spark, src))


def login_funnel(spark: SparkSession, src: str) -> DataFrame:
    return sessions.login_funnel(_sessions(spark, src))


def login_funnel_by_platform(spark: SparkSession, src: str) -> DataFrame:
    return sessions.login_funnel_by_platform(_sessions(spark, src))


def daily_session_stats(spark: SparkSession, src: str) -> DataFrame:
    return sessions.daily_session_stats(_sessions(spark, src))


def session_length_quantiles(spark: SparkSession, src: str) -> DataFrame:
    return sessions.session_length_quantiles(_sessions(spark, src))


def user_activity_summary(spark: SparkSession, src: str) -> DataFrame:
    ev = clean(spark, src)
    return behavior.user_activity_summary(ev, sessions.sessionize(ev, SESSION_GAP_MINUTES))


# ---- retention -------------------------------------------------------------------


def cohort_retention(spark: SparkSession, src: str) -> DataFrame:
    return retention.cohort_retention(clean(spark, src), "month")


def weekly_cohort_retention(spark: SparkSession, src: str) -> DataFrame:
    return retention.cohort_retention(clean(spark, src), "week")


def retention_rates(spark: SparkSession, src: str) -> DataFrame:
    return retention.retention_rates(clean(spark, src))


def dense_retention_rates(spark: SparkSession, src: str) -> DataFrame:
    return retention.dense_retention_rates(clean(spark, src))


def retention_matrix(spark: SparkSession, src: str) -> DataFrame:
    dense = retention.dense_retention_rates(clean(spark, src))
    return retention.retention_matrix(dense, MATRIX_FIRST_COHORT, MATRIX_LAST_COHORT, 2)


def tier_cohort_retention(spark: SparkSession, src: str) -> DataFrame:
    return retention.segment_retention(clean(spark, src), "plan_tier", "pro", 2)


def retention_all_tiers(spark: SparkSession, src: str) -> DataFrame:
    return retention.retention_all_segments(clean(spark, src), 2)


def signup_tier_retention(spark: SparkSession, src: str) -> DataFrame:
    ev = clean(spark, src)
    return retention.signup_segment_retention(ev, behavior.user_dimension(ev), 2)


def profile_cohort_retention(spark: SparkSession, src: str) -> DataFrame:
    return retention.profile_cohort_retention(clean(spark, src), user_profiles_ref(spark, src))


def period_churn(spark: SparkSession, src: str) -> DataFrame:
    return retention.period_churn(clean(spark, src))


def cohort_survival_curve(spark: SparkSession, src: str) -> DataFrame:
    return retention.cohort_survival_curve(clean(spark, src))


def reactivated_users(spark: SparkSession, src: str) -> DataFrame:
    return retention.reactivation_split(clean(spark, src))


# ---- 2FA reliability -----------------------------------------------------------------


def weekly_2fa_failure_rate(spark: SparkSession, src: str) -> DataFrame:
    return reliability.weekly_failure_rate(clean(spark, src))


def weekly_2fa_pivot(spark: SparkSession, src: str) -> DataFrame:
    return reliability.weekly_failure_pivot(clean(spark, src))


def failure_rate_by_segment(spark: SparkSession, src: str) -> DataFrame:
    return reliability.failure_rate_by_segment(clean(spark, src))


def repeat_2fa_failures(spark: SparkSession, src: str) -> DataFrame:
    return reliability.repeat_failures(clean(spark, src))


def failure_exposed_retention(spark: SparkSession, src: str) -> DataFrame:
    return reliability.failure_exposed_retention(clean(spark, src))


def decision_brief_evidence(spark: SparkSession, src: str) -> DataFrame:
    pivot = reliability.weekly_failure_pivot(clean(spark, src))
    release_at = diagnostics.release_time(read_releases(spark, src), TWO_FA_ROLLOUT_AT)
    limit = diagnostics.kpi_target(read_kpi_targets(spark, src), FAILURE_KPI)
    return diagnostics.decision_evidence(pivot, release_at, limit)


def failure_summary_since_release(spark: SparkSession, src: str) -> DataFrame:
    weekly = reliability.weekly_failure_rate(clean(spark, src))
    release_at = diagnostics.release_time(read_releases(spark, src), TWO_FA_ROLLOUT_AT)
    return diagnostics.failure_summary(weekly, release_at)


def incident_windows(spark: SparkSession, src: str) -> DataFrame:
    weekly = reliability.weekly_failure_rate(clean(spark, src))
    limit = diagnostics.kpi_target(read_kpi_targets(spark, src), FAILURE_KPI)
    return diagnostics.incident_windows(weekly, limit)


def kpi_guardrails(spark: SparkSession, src: str) -> DataFrame:
    ev = clean(spark, src)
    return diagnostics.kpi_guardrails(
        activity.monthly_stickiness(ev),
        retention.dense_retention_rates(ev),
        reliability.weekly_failure_rate(ev),
        read_kpi_targets(spark, src),
    )


def release_impact(spark: SparkSession, src: str) -> DataFrame:
    return diagnostics.release_impact(
        retention.dense_retention_rates(clean(spark, src)), read_releases(spark, src)
    )


def release_failure_shift(spark: SparkSession, src: str) -> DataFrame:
    return diagnostics.release_failure_shift(clean(spark, src), read_releases(spark, src), 28)


def incident_impact_report(spark: SparkSession, src: str) -> DataFrame:
    """Each 2FA incident's suspected release, and the users it hit, recovered and lost."""
    ev, releases = clean(spark, src), read_releases(spark, src)
    limit = diagnostics.kpi_target(read_kpi_targets(spark, src), FAILURE_KPI)
    found = diagnostics.incident_windows(reliability.weekly_failure_rate(ev), limit)
    return incidents.incident_impact(ev, found, releases, diagnostics.release_failure_shift(ev, releases, 28))


def first_month_feature_lift(spark: SparkSession, src: str) -> DataFrame:
    return features.first_month_feature_lift(clean(spark, src))


def weekly_feature_retention(spark: SparkSession, src: str) -> DataFrame:
    return features.weekly_feature_retention(clean(spark, src))


def feature_switches(spark: SparkSession, src: str) -> DataFrame:
    return features.feature_switches(clean(spark, src))


def activation_funnel(spark: SparkSession, src: str) -> DataFrame:
    ev = clean(spark, src)
    return onboarding.activation_funnel(ev, behavior.user_dimension(ev))


def cohort_drop_evidence(spark: SparkSession, src: str) -> DataFrame:
    return onboarding.cohort_drop_evidence(clean(spark, src), read_releases(spark, src))


def experiment_readout(spark: SparkSession, src: str) -> DataFrame:
    """The sign-in experiment of EXPERIMENT_MONTH, in which users with an odd id had the changed flow."""
    return experiments.sign_in_readout(clean(spark, src), EXPERIMENT_MONTH, F.pmod("user_id", F.lit(2)) == 1)


def session_paths(spark: SparkSession, src: str) -> DataFrame:
    return paths.session_paths(clean(spark, src), SESSION_GAP_MINUTES)


def retention_change_by_segment(spark: SparkSession, src: str) -> DataFrame:
    """Where the change in month-1 retention since the mandatory 2FA rollout comes from."""
    return paths.retention_change_by_segment(clean(spark, src), TWO_FA_ROLLOUT_AT)


# ---- stored tables ---------------------------------------------------------------------


def quarantine_path(spark: SparkSession, src: str) -> str:
    return lake_path(spark, src, "quarantine", "clickstream")


def _store_silver(spark: SparkSession, src: str, ev: DataFrame) -> DataFrame:
    ev = ev.withColumn("event_date", F.to_date("event_time")).repartitionByRange("event_date", "event_id")
    path = write_version(ev, lake_path(spark, src, "silver", "clickstream"), "event_date")
    return spark.read.parquet(path).select(*SILVER_COLUMNS)


def ingest_bronze_to_silver(spark: SparkSession, src: str) -> DataFrame:
    """Write Silver (partitioned by event date) and the quarantine table; return Silver."""
    quarantined_events(spark, src)
    return _store_silver(spark, src, clean(spark, src))


def quarantined_events(spark: SparkSession, src: str) -> DataFrame:
    """Write the quarantine table next to Silver and return it."""
    path = write_version(cleaning.quarantined_rows(read_clickstream(spark, src)), quarantine_path(spark, src))
    return register(spark, "quarantined_events", path)


# The Gold tables, each from clean events.
GOLD_TABLES = {
    "cohort_retention": retention.cohort_retention,
    "dau_mau_stickiness": activity.stickiness,
    "weekly_2fa_failure_rate": reliability.weekly_failure_rate,
    "tier_cohort_retention": retention.segment_retention,
}


def _gold_path(spark: SparkSession, src: str, name: str) -> str:
    return lake_path(spark, src, "gold", name)


def materialize_gold_tables(spark: SparkSession, src: str) -> DataFrame:
    """Store the four Gold tables, name them in the catalog, and report their row counts.

    The log is cleaned once; all four read the stored clean events.
    """
    ensure_checkpoint_dir(spark)
    return _store_gold(spark, src, clean(spark, src).select("user_id", "event_time", "event_type", "plan_tier").checkpoint())


def _store_gold(spark: SparkSession, src: str, ev: DataFrame) -> DataFrame:
    counts = []
    for name, table in GOLD_TABLES.items():
        gold = register(spark, name, write_version(table(ev), _gold_path(spark, src, name)))
        counts.append(gold.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def rows_left(silver: DataFrame, raw: DataFrame, files: DataFrame) -> DataFrame:
    """The raw rows that other files have for events of Silver that came from these files.

    Few of these events have such rows. Their ids are found first and stored,
    as the files should be: Spark then knows that both are small, and doesn't
    shuffle all raw rows with all of their columns to look them up.
    """
    lost = silver.join(files, "source_file", "left_semi").select("event_id")
    others = raw.join(files, "source_file", "left_anti")
    again = stored(others.select("event_id").join(lost, "event_id", "left_semi").distinct(), "events-left")
    return others.join(again, "event_id", "left_semi")


def withdraw_files(spark: SparkSession, src: str, files: DataFrame) -> DataFrame:
    """Bring Silver, quarantine and Gold in line as if these files (source_file) had never landed; returns Silver.

    Events that came from other files stay as they are. For those that the
    files delivered, the best row that another file has takes the place.
    """
    silver, raw = stored_silver(spark, src), read_clickstream(spark, src)
    files = stored(files.select("source_file"), "withdrawn-files")
    left = silver.join(files, "source_file", "left_anti").select(*SILVER_COLUMNS).union(cleaning.clean_events(rows_left(silver, raw, files)))
    silver = _store_silver(spark, src, left)
    rejected = spark.read.parquet(latest_version(spark, quarantine_path(spark, src))).join(files, "source_file", "left_anti")
    register(spark, "quarantined_events", write_version(rejected.select(*cleaning.RAW_COLUMNS, "reason"), quarantine_path(spark, src)))
    _store_gold(spark, src, silver)
    return silver


def stored_silver(spark: SparkSession, src: str) -> DataFrame:
    """Silver as it is stored, or ingested now if it isn't."""
    path = latest_version(spark, lake_path(spark, src, "silver", "clickstream"))
    return spark.read.parquet(path).select(*SILVER_COLUMNS) if path else ingest_bronze_to_silver(spark, src)


def withdraw_landed_files(spark: SparkSession, src: str) -> DataFrame:
    """Load everything, then withdraw all files with a row that landed in the faulty month."""
    ingest_bronze_to_silver(spark, src)
    landed = F.col("ingested_at")
    faulty = (landed >= F.lit(FAULTY_FROM).cast("timestamp_ntz")) & (landed < F.lit(FAULTY_UNTIL).cast("timestamp_ntz"))
    return withdraw_files(spark, src, read_clickstream(spark, src).where(faulty).select("source_file").distinct())


def name_gold_tables(spark: SparkSession, src: str) -> list[str]:
    """Name the Gold tables that an earlier application stored; returns the names found."""
    found = {name: latest_version(spark, _gold_path(spark, src, name)) for name in GOLD_TABLES}
    return [name for name, path in found.items() if path and register(spark, name, path)]


# Of each Gold table: the period of a row, and its value.
_GOLD_COLUMNS = {
    "cohort_retention": ("cohort_month", "retained_users"),
    "dau_mau_stickiness": ("event_date", "stickiness_pct"),
    "weekly_2fa_failure_rate": ("week_start", "two_fa_failure_rate_pct"),
    "tier_cohort_retention": ("cohort_month", "retention_pct"),
}


def publish_gold_catalog(spark: SparkSession, src: str) -> DataFrame:
    """Store the Gold tables under lasting names, and return what a later session reads from them by name."""
    materialize_gold_tables(spark, src)
    later = spark.newSession()
    rows = []
    for name, (period, value) in _GOLD_COLUMNS.items():
        table = later.table(name)
        own = lambda column, kind: (F.col(column) if column in table.columns else F.lit(None)).cast(kind).alias(column)
        rows.append(table.select(
            F.lit(name).alias("table_name"), F.col(period).alias("period"), own("plan_tier", "string"), own("months_since_signup", "long"),
            F.col(value).cast("double").alias("value"),
        ))
    return reduce(DataFrame.unionByName, rows)


EXPORT_COLUMNS = ["event_id", "user_id", "event_time", "event_type", "feature_name", "platform", "plan_tier"]


def export_events_csv(spark: SparkSession, src: str) -> DataFrame:
    """Write clean events as a CSV folder with headers and read it back with the declared schema."""
    from clickpulse.sources.csv import read_events_csv, write_events_csv

    path = lake_path(spark, src, "exports", f"clean_events_csv-{uuid4().hex}")
    write_events_csv(clean(spark, src).select(*EXPORT_COLUMNS), path)
    return read_events_csv(spark, path)


def ordered_event_log(spark: SparkSession, src: str) -> DataFrame:
    """Clean events in (event_time, event_id) order with a 1-based seq, written in that order."""
    from clickpulse.operators.ordering import number_in_order

    ensure_checkpoint_dir(spark)
    ev = clean(spark, src).select("event_id", "user_id", "event_time", "event_type")
    numbered = number_in_order(ev, ["event_time", "event_id"])
    log = numbered.select("seq", "event_id", "user_id", "event_time", "event_type")
    register(spark, "ordered_event_log", write_version(log, lake_path(spark, src, "exports", "ordered_event_log")))
    return log  # in order as it is; files may be read in any order


# ---- learned and written outputs ---------------------------------------------------------


def churn_risk_scores(spark: SparkSession, src: str) -> DataFrame:
    from clickpulse.operators.scoring import churn_risk_scores as score

    return score(clean(spark, src), user_profiles_ref(spark, src))


def root_cause_brief(spark: SparkSession, src: str) -> DataFrame:
    """Build the evidence prompt, write the brief (offline summary by default) and store it."""
    from clickpulse.operators.brief import build_prompt, write_briefs

    releases = read_releases(spark, src)
    evidence = decision_brief_evidence(spark, src)
    title = releases.where(
        F.col("released_at") == F.lit(TWO_FA_ROLLOUT_AT).cast("timestamp_ntz")
    ).select(F.min("title")).scalar()
    release_at = diagnostics.release_time(releases, TWO_FA_ROLLOUT_AT)
    briefs = write_briefs(build_prompt(evidence, title, release_at))
    path = write_version(briefs, lake_path(spark, src, "briefs", "root_cause_brief"))
    return register(spark, "root_cause_brief", path)
