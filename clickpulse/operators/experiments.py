"""Reading out a controlled experiment, with how sure the result is."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import month_start
from clickpulse.operators.reliability import FAILED, PASSED

# Metrics and the sign of a change for the better.
METRICS = {"two_fa_failure_rate_pct": -1, "next_month_retention_pct": 1}


def sign_in_readout(ev: DataFrame, month: str, treated: Column) -> DataFrame:
    """One row per metric: both groups' size and percentage, the difference with its 95% limits, and the outcome.

    Participants have a 2FA attempt in the month (its first day as text);
    treated tells which group a user_id is in. A percentage is a ratio of
    sums over users, whose events are not independent, so its variance comes
    from the users' deviations from the ratio. A group of one has no limits.
    """
    start = F.lit(month).cast("date")
    now, kind = month_start("event_time") == start, F.col("event_type")
    users = ev.where(now | (month_start("event_time") == F.add_months(start, 1))).groupBy("user_id").agg(
        F.count_if(now & (kind == FAILED)).alias("failed"), F.count_if(now & kind.isin(FAILED, PASSED)).alias("attempts"), F.max(~now).alias("back")
    )
    value = lambda metric, x, y: F.struct(F.lit(metric).alias("metric"), x.cast("double").alias("x"), y.cast("double").alias("y"))
    failure, retention = METRICS
    values = F.array(value(failure, F.col("failed"), F.col("attempts")), value(retention, F.col("back"), F.lit(1)))
    users = users.where("attempts > 0").select(treated.alias("treated"), F.explode(values).alias("v")).select("treated", "v.*")

    keys = ["metric", "treated"]
    groups = users.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("y").alias("total"), (F.sum("x") / F.sum("y")).alias("ratio"))
    off = users.join(F.broadcast(groups.select(*keys, "ratio")), keys)  # four rows
    off = off.groupBy(*keys).agg(F.sum((F.col("x") - F.col("ratio") * F.col("y")) ** 2).alias("off"))
    n = F.col("n")
    variance = F.when(n > 1, 10000 * n / F.nullif(n - 1, F.lit(0)) * F.col("off") / F.col("total") ** 2)
    groups = groups.join(off, keys).select(*keys, "n", (F.col("ratio") * 100).alias("pct"), variance.alias("variance"))

    of = lambda group, column: F.max(F.when(F.col("treated") == group, F.col(column)))
    sides = {"control": False, "treatment": True}
    wide = groups.groupBy("metric").agg(*[of(group, c).alias(f"{side}_{c}") for side, group in sides.items() for c in ("n", "pct", "variance")])
    every = ev.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, METRICS))).alias("metric"))
    wide = every.join(wide, "metric", "left").withColumn("diff_pts", F.col("treatment_pct") - F.col("control_pct"))
    margin = 1.96 * F.sqrt(F.col("control_variance") + F.col("treatment_variance"))
    better = F.when(F.col("metric") == failure, F.lit(METRICS[failure])).otherwise(F.lit(METRICS[retention]))
    low, high = F.col("low_pts") * better, F.col("high_pts") * better
    return wide.withColumns({"low_pts": F.col("diff_pts") - margin, "high_pts": F.col("diff_pts") + margin}).select(
        "metric", *[F.coalesce(f"{side}_n", F.lit(0)).cast("long").alias(f"{side}_users") for side in sides], "control_pct", "treatment_pct",
        "diff_pts", "low_pts", "high_pts",
        F.when((low > 0) & (high > 0), F.lit("win")).when((low < 0) & (high < 0), F.lit("loss")).otherwise(F.lit("unclear")).alias("outcome"),
    )
