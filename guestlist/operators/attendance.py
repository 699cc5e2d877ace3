"""Attendance metrics: headcounts, sign-up curves and member retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.functions.times import (
    DAY_MS,
    HOUR_MS,
    parse_iso_timestamp_ms,
    parse_utc_date,
    week_start,
)
from guestlist.functions.values import expected_attendees, floor_div, is_non_empty, once
from guestlist.operators.combine import join_skewed
from guestlist.operators.history import with_response_times
from guestlist.operators.state import current_state
from guestlist.operators.timeline import Timeline, lag


def event_attendance(records: DataFrame) -> DataFrame:
    """Return each event's response counts and expected headcount, based on the current state of its RSVPs."""
    states = current_state(
        records, ["response", "guests", "event_id", "event_name", "event_time"]
    )
    response = F.col("response")
    return (
        states.where(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(
            F.max_by("event_name", "last_seq").alias("event_name"),
            F.max_by("event_time", "last_seq").alias("event_time"),
            F.count_if(response == "yes").alias("yes_rsvps"),
            F.count_if(response == "no").alias("no_rsvps"),
            F.count_if(~response.isin("yes", "no")).alias("other_rsvps"),
            F.sum(expected_attendees()).alias("headcount"),
        )
    )


def find_double_bookings(records: DataFrame, within_ms: int = 2 * HOUR_MS) -> DataFrame:
    """Find accepted events that start less than ``within_ms`` after the member's previous accepted event.

    An event's start time comes from its latest message with a parseable time, regardless of sender. Each event is
    compared only with the member's previous one, so n conflicting events produce n - 1 rows.
    """
    event_times = (
        records.where(is_non_empty("event_id"))
        .groupBy("event_id", "event_time")
        .agg(F.max("seq").alias("seq"))
    )
    valid_times = event_times.withColumn(
        "start_ms", once(parse_iso_timestamp_ms("event_time"))
    ).dropna(subset="start_ms")
    start_times = valid_times.groupBy("event_id").agg(
        F.max_by("start_ms", "seq").alias("start_ms")
    )
    states = current_state(records, ["response", "mem_id", "event_id"])
    accepted = states.where(
        (F.col("response") == "yes") & is_non_empty("mem_id")
    ).groupBy("mem_id", "event_id")
    bookings = materialize(
        join_skewed(
            accepted.agg(F.max("last_seq").alias("seq")), start_times, "event_id"
        )
    )
    timeline = Timeline.of(bookings, "mem_id", "start_ms", "seq")
    with_previous = timeline.scan(
        bookings, before=lag(F.struct("event_id", "start_ms"))
    )
    return with_previous.select(
        "mem_id",
        "event_id",
        F.timestamp_millis("start_ms").alias("starts_at"),
        F.col("before.event_id").alias("clashing_event_id"),
        (F.col("start_ms") - F.col("before.start_ms")).alias("gap_ms"),
    ).where(F.col("gap_ms") < within_ms)


def compute_signup_curve(records: DataFrame) -> DataFrame:
    """Compute each event's cumulative sign-ups by days before its start. A sign-up is an RSVP's first yes."""
    accepted = with_response_times(records.where(F.col("response") == "yes"))
    days_before = (
        floor_div(F.col("start_ms") - F.col("answered_ms"), DAY_MS)
        .cast("int")
        .alias("days_before")
    )
    signups = accepted.groupBy("id").agg(
        F.min_by(F.struct("event_id", days_before), "seq").alias("first")
    )
    daily = (
        signups.select("first.*")
        .groupBy("event_id", "days_before")
        .agg(F.count("*").alias("signups"))
    )
    event_window = Window.partitionBy("event_id")
    cumulative = daily.withColumn(
        "running_signups",
        F.sum("signups").over(event_window.orderBy(F.desc("days_before"))),
    )
    return cumulative.withColumn(
        "running_share", F.col("running_signups") / F.sum("signups").over(event_window)
    )


def compute_retention_cohorts(records: DataFrame) -> DataFrame:
    """Compute weekly retention for member cohorts, defined by the week of each member's first response."""
    member_weeks = records.where(is_non_empty("mem_id")).select(
        "mem_id", once(week_start(parse_utc_date("mtime"))).alias("week")
    )
    # Deduplicate to one row per member and week to bound the window size, however often a member responds.
    active_weeks = member_weeks.where(F.col("week").isNotNull()).distinct()
    members = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("mem_id"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    counts = members.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("active_members")
    )
    cohort_size = F.max("active_members").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("active_members") / cohort_size)
