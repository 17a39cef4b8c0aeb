"""Analyses of app events: releases, languages, usage times, funnel,
sessions and active users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import materialize
from ledgerlens.functions import dates as D
from ledgerlens.functions import text as T
from ledgerlens.operators import ordered as O
from ledgerlens.operators.features import first_attributes
from ledgerlens.operators.quality import share_of_total


def app_version_adoption(events: DataFrame) -> DataFrame:
    """Per cleaned app version: first and last event time, events and users."""
    rows = events.withColumn("app_version", T.normalize_version(F.col("app_version")))
    return rows.groupBy("app_version").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def device_language_distribution(events: DataFrame) -> DataFrame:
    """Users per language of their first recorded attributes, with shares."""
    first = first_attributes(events).select(T.normalize_language(F.col("language")).alias("language"))
    counts = first.groupBy("language").agg(F.count(F.lit(1)).alias("users"))
    return share_of_total(counts, "users")


def hourly_activity_heatmap(events: DataFrame) -> DataFrame:
    """Events and users by UTC weekday (Monday 1) and hour."""
    secs = F.unix_seconds(F.col("event_time"))
    days = F.floor(secs / F.lit(86400))
    rows = events.where(F.col("event_time").isNotNull()).select(
        (F.pmod(days + F.lit(3), F.lit(7)) + 1).cast("int").alias("weekday"),
        F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int").alias("hour"), "user_id")
    return rows.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def app_event_funnel(events: DataFrame) -> DataFrame:
    """Users reaching first_open, then add_transaction at or after it, then
    send_reminder at or after that add_transaction."""
    rows = materialize(events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
                                    & F.col("event_name").isin("first_open", "add_transaction", "send_reminder"))
                       .select("user_id", "event_name", "event_time"))
    opened = rows.where(F.col("event_name") == "first_open").groupBy("user_id") \
        .agg(F.min("event_time").alias("t1"))
    later = rows.where(F.col("event_name").isin("add_transaction", "send_reminder")).join(opened, "user_id")
    per_user = later.groupBy("user_id").agg(
        F.min(F.when((F.col("event_name") == "add_transaction") & (F.col("event_time") >= F.col("t1")),
                     F.col("event_time"))).alias("t2"),
        F.max(F.when(F.col("event_name") == "send_reminder", F.col("event_time"))).alias("t3"))
    steps = per_user.agg(F.count_if(F.col("t2").isNotNull()).alias("s2"),
                         F.count_if(F.col("t3") >= F.col("t2")).alias("s3"))
    first = opened.agg(F.count(F.lit(1)).alias("s1"))
    s1 = first.select(F.lit(1).alias("step"), F.lit("first_open").alias("step_name"), F.col("s1").alias("users"))
    s23 = steps.select(F.expr("stack(2, 2, 'add_transaction', s2, 3, 'send_reminder', s3) AS (step, step_name, users)"))
    return s1.unionByName(s23).select(F.col("step").cast("int"), "step_name", F.col("users").cast("bigint"))


def app_sessions(events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions of each user's events split by more than ``gap_minutes`` of
    inactivity. Event times are first reduced to distinct (user, time) with
    counts, then split by hour for the ordered steps."""
    gap_us = int(gap_minutes * 60 * 1_000_000)
    times = materialize(events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
                        .groupBy("user_id", F.unix_micros("event_time").alias("t")).agg(F.count(F.lit(1)).alias("n")))
    bucket = (F.col("t") / F.lit(3_600_000_000)).cast("bigint")
    prev = materialize(O.with_previous(times, ["user_id"], "t", bucket, "prev_t"))
    starts = prev.withColumn("start", F.when(F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > gap_us), 1)
                             .otherwise(0))
    numbered = O.running_sum(starts, ["user_id"], ["t"], bucket, "start", "session_no")
    return numbered.groupBy("user_id", F.col("session_no").cast("int").alias("session_no")).agg(
        F.timestamp_micros(F.min("t")).alias("session_start"),
        F.timestamp_micros(F.max("t")).alias("session_end"),
        F.sum("n").alias("events"))


def rolling_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """For every UTC day from the first to the last event day: distinct users
    and events over that day and the ``window_days - 1`` days before."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    daily = materialize(rows.groupBy("user_id", D.timestamp_to_utc_date(F.col("event_time")).alias("d"))
                        .agg(F.count(F.lit(1)).alias("n")))
    spread = daily.select("user_id", "n", F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), window_days - 1)))
                          .alias("day"))
    per_day = spread.groupBy("day").agg(F.count_distinct("user_id").alias("active_users"),
                                        F.sum("n").alias("events"))
    span = daily.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = calendar.join(per_day, "day", "left")
    return out.select("day", F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
                      F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def approx_distinct_users_per_month(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC month, exact events."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    month = D.year_month(D.timestamp_to_utc_date(F.col("event_time")))
    return rows.groupBy(month.alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"), F.count(F.lit(1)).alias("events"))
