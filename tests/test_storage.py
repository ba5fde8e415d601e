"""Stored tables, CSV files and micro-batches that are run again. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from clickpulse.functions import parse_event_time
from clickpulse.operators import activity, retention
from clickpulse.operators.brief import write_briefs
from clickpulse.operators.cleaning import clean_events
from clickpulse.plans import jobs
from clickpulse.plans.store import latest_version, register, write_version
from clickpulse.sources.csv import CSV_OPTIONS, read_clickstream_csv
from tests.rows import raw_frame, raw_row


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_building_a_metric_writes_nothing(spark, sf0001, monkeypatch):
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.parquet", lambda *a, **k: pytest.fail("wrote a table"))
    assert jobs.cohort_retention(spark, sf0001).count() > 0


def test_versions_leave_older_readers_alone(spark, scratch):
    path = f"{scratch}/versions"
    assert latest_version(spark, path) is None
    old = spark.read.parquet(write_version(spark.range(3), path))
    new = write_version(spark.range(5), path)
    assert old.count() == 3 and latest_version(spark, path) == new


def test_names_last_beyond_the_session(spark, scratch):
    first, second = write_version(spark.range(3), f"{scratch}/named"), write_version(spark.range(5), f"{scratch}/named")
    spark.range(1).createOrReplaceTempView("numbers")  # a view of the same name hides the table in this session only
    for path, count in ((first, 3), (second, 5), (second, 5)):
        assert register(spark, "numbers", path).count() == count
        assert spark.newSession().table("numbers").count() == count
    register(spark, "numbers", write_version(spark.range(2).selectExpr("'x' AS name"), f"{scratch}/named"))
    assert spark.newSession().table("numbers").columns == ["name"]
    assert spark.read.parquet(first).count() == 3
    spark.range(4).write.saveAsTable("owned")
    with pytest.raises(ValueError, match="data of its own"):
        register(spark, "owned", first)
    assert spark.table("owned").count() == 4


def test_gold_tables_are_published(spark, sf0001):
    rows = jobs.publish_gold_catalog(spark, sf0001)
    counts = {r.table_name: r["count"] for r in rows.groupBy("table_name").count().collect()}
    assert rows.columns == ["table_name", "period", "plan_tier", "months_since_signup", "value"]
    assert counts == {name: spark.newSession().table(name).count() for name in jobs.GOLD_TABLES} and min(counts.values()) > 0
    want = jobs.tier_cohort_retention(spark, sf0001).select("cohort_month", "plan_tier", "months_since_signup", "retention_pct")
    assert sorted_rows(rows.where("table_name = 'tier_cohort_retention'").drop("table_name")) == sorted_rows(want)
    for name in counts:  # as in a later application, which knows no names yet
        spark.sql(f"DROP TABLE default.{name}")
    assert jobs.name_gold_tables(spark, sf0001) == list(jobs.GOLD_TABLES)
    assert {name: spark.newSession().table(name).count() for name in counts} == counts


def test_a_time_with_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2026-01-01 10:00:00\n",), ("2026-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [True, False]


def test_raw_csv_gives_the_same_clean_events(spark, scratch):
    odd = [raw_row(90 + i, 1, "2026-05-01 09:00:00", "feature_use", x) for i, x in enumerate(['\na "b", c\r', "x\\", " y "])]
    raw = raw_frame(spark).union(raw_frame(spark, odd))
    raw.write.options(**CSV_OPTIONS).csv(f"{scratch}/raw-csv")
    assert sorted_rows(clean_events(read_clickstream_csv(spark, f"{scratch}/raw-csv"))) == sorted_rows(clean_events(raw))


def test_one_csv_file_is_read_by_many_tasks(spark, scratch):
    names = ["chart", '5" screen, wide', "two\nlines", '\n\n"', "a\r\n,b\n" * 30, "\n" * 200 + "x", None, ' "q"\t', 'end"\r']
    raw = raw_frame(spark, [raw_row(i, i % 7, "2026-05-01 09:00:00", "feature_use", names[i % len(names)], source=f"f{i}\n") for i in range(300)])
    raw.coalesce(1).write.options(**CSV_OPTIONS).csv(f"{scratch}/one-file")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (500, 5000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = read_clickstream_csv(spark, f"{scratch}/one-file")
            assert sorted_rows(got) == sorted_rows(raw)
            assert got.select(F.spark_partition_id()).distinct().count() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_of_other_programs(spark, scratch):
    times = "2026-05-01 09:00:00,login"
    lines = ["event_id,user_id,event_timestamp,event_type,feature_name,platform,plan_tier,ingested_at,source_file", "",
             f'1,2,{times},5" screen,web,,2026-07-31 00:00:00.000000,a', f'2,,{times},"x\r\ny",web,"",2026-07-31 00:00:00.000000,"b"']
    with open(f"{scratch}/other.csv", "w", newline="") as file:
        file.write("\r\n".join(lines))
    got = read_clickstream_csv(spark, f"{scratch}/other.csv").select("event_id", "user_id", "feature_name", "plan_tier", "source_file")
    assert sorted_rows(got) == [(1, 2, '5" screen', None, "a"), (2, None, "x\r\ny", None, "b")]


def test_stickiness_and_retention_by_hand(spark):
    rows = [(1, "2026-05-01"), (2, "2026-05-01"), (1, "2026-05-02"), (3, "2026-05-02"), (4, "2026-05-03"), (1, "2026-06-01")]
    ev = clean_events(raw_frame(spark, [raw_row(i, u, f"{d} 10:00:00", "login", tier="pro") for i, (u, d) in enumerate(rows)]))
    for segment in ("plan_tier", "platform"):
        got = {str(r[0]): tuple(r)[2:] for r in activity.stickiness(ev, segment).collect()}
        assert got == {"2026-05-01": (2, 4, 50.0), "2026-05-02": (2, 4, 50.0), "2026-05-03": (1, 4, 25.0), "2026-06-01": (1, 1, 100.0)}
    got = {(str(r["cohort_month"]), r["months_since_signup"]): r["retained_users"] for r in retention.cohort_retention(ev).collect()}
    assert got == {("2026-05-01", 0): 4, ("2026-05-01", 1): 1}


@pytest.mark.parametrize("before, after, says", [(5.0, 20.0, "higher"), (20.0, 5.0, "lower"), (5.0, 5.0, "the same")])
def test_brief_says_what_the_rates_say(spark, before, after, says):
    prompt = spark.createDataFrame([("p", 4, 1, 20.0, before, after, 10.0)], "prompt string, weeks long, breach_weeks long, peak_rate_pct double, mean_before_pct double, mean_after_pct double, limit_pct double")
    assert says in write_briefs(prompt).select("brief").first()[0]
    assert write_briefs(prompt, model=str.upper).select("brief").first()[0] == "P"
