"""Change history of RSVPs and events across consecutive archived messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.functions.times import DAY_MS, parse_iso_timestamp_ms
from guestlist.functions.values import floor_div, is_non_empty, once
from guestlist.functions.words import topic_names
from guestlist.operators.combine import join_skewed
from guestlist.operators.timeline import Timeline, lead, max_before, lag, sum_before


def version_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each RSVP's response and guest count, with ``seq`` validity ranges."""
    timeline = Timeline.of(records, "id", "seq")
    rsvp_state = F.struct("response", "guests")
    messages = timeline.scan(
        timeline.distinct(records.select("id", "seq", "response", "guests", "mtime")),
        answer_before=lag(rsvp_state),
        after=lead(F.struct("seq", rsvp_state.alias("answer"))),
        position=sum_before(F.lit(1)),
    )
    is_version_start = ~rsvp_state.eqNullSafe(F.col("answer_before"))
    is_version_end = ~rsvp_state.eqNullSafe(F.col("after.answer"))
    start_marker = F.when(is_version_start, F.struct("seq", "mtime", "position"))
    boundaries = timeline.scan(
        messages.where(is_version_start | is_version_end),
        last_opening=max_before(start_marker),
        closed_before=sum_before(is_version_end.cast("int")),
    )
    version_start = F.coalesce(start_marker, "last_opening")
    return boundaries.where(is_version_end).select(
        "id",
        (F.col("closed_before") + 1).cast("int").alias("version"),
        "response",
        "guests",
        version_start["mtime"].alias("mtime"),
        version_start["seq"].alias("from_seq"),
        F.col("after.seq").alias("to_seq"),
        (F.col("position") - version_start["position"] + 1).alias("messages"),
    )


def response_transitions(records: DataFrame) -> DataFrame:
    """Count transitions between consecutive responses, including those where the later message is backdated."""
    timeline = Timeline.of(records, "id", "seq")
    messages = records.select(
        "id",
        "seq",
        "response",
        "guests",
        parse_iso_timestamp_ms("mtime").alias("answered_ms"),
    )
    transitions = timeline.scan(
        timeline.distinct(messages),
        before=lag(F.struct("response", "guests", "answered_ms")),
    ).where(F.col("before").isNotNull())
    group_cols = [
        F.col("before.response").alias("from_response"),
        F.col("response").alias("to_response"),
    ]
    return transitions.groupBy(*group_cols).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("id").alias("rsvp_count"),
        F.sum(F.col("guests").cast("bigint") - F.col("before.guests")).alias(
            "guest_change"
        ),
        F.count_if(F.col("answered_ms") < F.col("before.answered_ms")).alias(
            "backdated"
        ),
    )


def event_reschedules(records: DataFrame) -> DataFrame:
    """Return the messages where an event's start time changes, comparing messages in response-time order."""
    messages = materialize(_filter_rescheduled_events(records))
    first_responses = messages.groupBy("event_id", "id").agg(
        F.min(F.struct("answered_ms", "seq")).alias("first")
    )
    flagged = messages.join(
        first_responses.select("first.seq", F.lit(1).alias("new_rsvps")), "seq", "left"
    )
    with_previous = Timeline.of(messages, "event_id", "answered_ms", "seq").scan(
        flagged,
        old_start_ms=lag(F.col("start_ms")),
        earlier_rsvps=sum_before(F.col("new_rsvps")),
    )
    old_start = F.col("old_start_ms")
    new_start = F.col("start_ms")
    return with_previous.where(old_start != new_start).select(
        "seq",
        "event_id",
        F.timestamp_millis("answered_ms").alias("noticed_at"),
        F.timestamp_millis(old_start).alias("old_start"),
        F.timestamp_millis(new_start).alias("new_start"),
        (floor_div(old_start, DAY_MS) != floor_div(new_start, DAY_MS)).alias(
            "date_changed"
        ),
        "earlier_rsvps",
    )


def topic_changes(records: DataFrame) -> DataFrame:
    """Return the messages where a group's topics change, with the added and removed topic names."""
    with_topics = records.where(
        is_non_empty("group_id") & F.col("group_topics").isNotNull()
    )
    list_counts = with_topics.groupBy("group_id").agg(
        F.count_distinct("group_topics").alias("lists")
    )
    candidates = join_skewed(
        with_topics, list_counts.where(F.col("lists") > 1), "group_id"
    ).select("group_id", "seq", "group_topics")
    timeline = Timeline.of(with_topics, "group_id", "seq")
    with_previous = timeline.scan(
        timeline.distinct(candidates), old_topics=lag(F.col("group_topics"))
    )
    old = topic_names(F.col("old_topics"))
    new = topic_names(F.col("group_topics"))
    return with_previous.where(
        (F.col("old_topics") != F.col("group_topics")) & (old != new)
    ).select(
        "group_id",
        "seq",
        F.array_except(new, old).alias("added"),
        F.array_except(old, new).alias("removed"),
    )


def with_response_times(records: DataFrame) -> DataFrame:
    """Add ``answered_ms`` and ``start_ms``, dropping records with no event ID or an unparseable timestamp."""
    times = F.struct(
        parse_iso_timestamp_ms("mtime").alias("answered_ms"),
        parse_iso_timestamp_ms("event_time").alias("start_ms"),
    )
    parsed = records.where(is_non_empty("event_id")).withColumn("times", once(times))
    return parsed.select(*records.columns, "times.*").dropna(
        subset=["answered_ms", "start_ms"]
    )


def _filter_rescheduled_events(records: DataFrame) -> DataFrame:
    """Keep events with multiple start times. These are rare, so filter before parsing or sorting."""
    scheduled = records.where(is_non_empty("event_id") & is_non_empty("event_time"))
    start_counts = scheduled.groupBy("event_id").agg(
        F.count_distinct("event_time").alias("starts")
    )
    rescheduled = join_skewed(
        scheduled, start_counts.where(F.col("starts") > 1), "event_id"
    )
    return (
        with_response_times(rescheduled)
        .select("seq", "id", "event_id", "answered_ms", "start_ms")
        .distinct()
    )
