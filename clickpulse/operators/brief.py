"""Root-cause brief: aggregate evidence to a prompt, a model's written answer to a table.

Spark builds the prompt from the aggregate-only weekly evidence (one line per
week, a calendar-bounded list) and the release it concerns. The model call
runs inside a task through mapInPandas, never on the driver, and only the
prompt (aggregates, no user ids) leaves the cluster. Any callable that maps
a prompt to text can be the model; without one, an offline summary written
from the same aggregates by Spark expressions is stored and labelled as such.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTIONS = [
    "What changed in the weekly 2FA failure rate around the release?",
    "Which weeks breach the limit, and is the breach sustained?",
    "What is the most likely root cause, given the evidence?",
    "What should the team check or change first?",
]


def build_prompt(evidence: DataFrame, release_title, release_at) -> DataFrame:
    """One row: prompt text plus the headline aggregates used by the offline summary."""
    line = F.format_string(
        "%s | passed %d | failed %d | rate %s%% | post_release %s | breach %s",
        F.col("week_start").cast("string"),
        F.col("login_2fa_challenge"),
        F.col("login_2fa_failed"),
        F.coalesce(F.col("failure_rate_pct").cast("string"), F.lit("n/a")),
        F.col("post_release").cast("string"),
        F.coalesce(F.col("breach").cast("string"), F.lit("n/a")),
    )
    rows = F.array_sort(F.collect_list(F.struct("week_start", line.alias("line"))))
    agg = evidence.agg(
        F.array_join(F.transform(rows, lambda x: x["line"]), "\n").alias("table"),
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(F.col("breach")).alias("breach_weeks"),
        F.max("failure_rate_pct").alias("peak_rate_pct"),
        F.avg(F.when(F.col("post_release"), F.col("failure_rate_pct"))).alias("mean_after_pct"),
        F.avg(F.when(~F.col("post_release"), F.col("failure_rate_pct"))).alias("mean_before_pct"),
        F.max("limit_pct").alias("limit_pct"),
    )
    header = F.concat(
        F.lit("Weekly two-factor sign-in evidence around the release '"),
        release_title,
        F.lit("' at "),
        release_at.cast("string"),
        F.lit(".\nweek | passed | failed | failure rate | after release | breach\n"),
    )
    questions = F.lit("\n\nQuestions:\n" + "\n".join(f"{i + 1}. {q}" for i, q in enumerate(QUESTIONS)))
    return agg.select(
        F.concat(header, F.col("table"), questions).alias("prompt"),
        "weeks",
        "breach_weeks",
        "peak_rate_pct",
        F.round("mean_before_pct", 2).alias("mean_before_pct"),
        F.round("mean_after_pct", 2).alias("mean_after_pct"),
        "limit_pct",
    )


def offline_summary() -> F.Column:
    """A brief written from the aggregates alone, for runs without a model endpoint."""
    before, after = F.col("mean_before_pct"), F.col("mean_after_pct")
    finding = (
        F.when(after > before, "The rate is higher since the release, so the first suspect is the new sign-in step: "
               "check code delivery and expiry, then the clients that fail most.")
        .when(after < before, "The rate is lower since the release, which speaks against the release as the cause.")
        .when(after == before, "The rate is the same before and after the release, which gives no sign of an effect.")
        .otherwise("Without attempts on both sides of the release, its effect can't be told.")
    )
    return F.format_string(
        "Across %d weeks with 2FA attempts, %d breach the %s%% limit (peak %s%%). Mean weekly failure rate "
        "is %s%% before the release and %s%% after it. %s",
        F.col("weeks"),
        F.col("breach_weeks"),
        F.col("limit_pct").cast("string"),
        F.col("peak_rate_pct").cast("string"),
        F.coalesce(F.col("mean_before_pct").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("mean_after_pct").cast("string"), F.lit("n/a")),
        finding,
    )


def write_briefs(prompts: DataFrame, model: Callable[[str], str] | None = None, model_name: str | None = None) -> DataFrame:
    """Brief per prompt row: the model's answer (called inside a task) or the offline summary."""
    if model is None:
        return prompts.select(
            F.lit(model_name or "offline-summary").alias("model"), "prompt", offline_summary().alias("brief")
        )
    label = model_name or "custom"

    def run(batches):
        for pdf in batches:
            yield pd.DataFrame({"model": label, "prompt": pdf["prompt"], "brief": pdf["prompt"].map(model)})

    return prompts.select("prompt").mapInPandas(run, "model string, prompt string, brief string")
