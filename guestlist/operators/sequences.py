"""Order-dependent operators: deduplication, cancellation matching, stale update detection and sessionization.

Results are exact for any table of messages, even if ``seq`` and ``arrived_at`` give different orderings. The
streaming jobs apply these operators to each micro-batch combined with the state from earlier batches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.functions.values import floor_div
from guestlist.operators.combine import union_all
from guestlist.operators.timeline import Timeline, max_before


def deduplicate_messages(messages: DataFrame, lookback_ms: int) -> DataFrame:
    """Drop a message if another with the same ``digest`` and a lower ``seq`` arrived within its lookback window.

    Time is split into buckets of ``lookback_ms``. A message's lookback window covers the start of its own bucket
    and the end of the previous one, so two running minima replace a pairwise comparison of all duplicates.
    """
    value_cols = [
        name for name in messages.columns if name not in ("digest", "arrived_at")
    ]
    # Only the lowest seq per digest and timestamp can be kept, which bounds bucket size regardless of duplicate count.
    candidates = messages.groupBy("digest", "arrived_at").agg(
        *(F.min_by(name, "seq").alias(name) for name in value_cols)
    )
    replicated = candidates.withColumn("slots_ahead", F.explode(F.lit([0, 1])))
    arrival_us = F.unix_micros("arrived_at")
    lookback_us = 1000 * lookback_ms
    bucketed = replicated.withColumns(
        {
            "slot": floor_div(arrival_us, lookback_us) + F.col("slots_ahead"),
            "offset": F.pmod(arrival_us, F.lit(lookback_us)),
        }
    )
    bucket_window = Window.partitionBy("digest", "slot")
    is_replica = F.col("slots_ahead") == 1
    first_seq = F.least(
        F.min(F.when(~is_replica, F.col("seq"))).over(bucket_window.orderBy("offset")),
        F.min(F.when(is_replica, F.col("seq"))).over(
            bucket_window.orderBy(F.desc("offset"))
        ),
    )
    deduplicated = bucketed.withColumn("first_seq", first_seq).where(
        ~is_replica & (F.col("seq") == F.col("first_seq"))
    )
    return deduplicated.select(*messages.columns)


def quick_cancellations(responses: DataFrame, lookback_ms: int) -> DataFrame:
    """Match each 'no' to its RSVP's latest 'yes' that has a lower ``seq`` and arrived within the lookback window.

    This is normally the preceding 'yes', which a single ordered scan finds. The RSVP's other acceptances
    only need to be searched when arrival timestamps are out of order.
    """
    with_arrival = responses.withColumn("at", F.unix_micros("arrived_at"))
    lookback_us = 1000 * lookback_ms
    is_yes = F.col("response") == "yes"
    scanned = Timeline.of(responses, "id", "seq").scan(
        with_arrival,
        yes=max_before(F.when(is_yes, F.struct("seq", "at"))),
        latest_yes_at=max_before(F.when(is_yes, F.col("at"))),
    )
    declines = materialize(
        scanned.where(
            (F.col("response") == "no")
            & (F.col("at") - F.col("latest_yes_at") <= lookback_us)
        )
    )
    matches = declines.where(_is_cancelled(lookback_us))
    out_of_order = declines.where(~_is_cancelled(lookback_us)).drop("yes")
    if not out_of_order.isEmpty():
        matches = matches.unionByName(
            _match_latest_acceptance(
                out_of_order, with_arrival.where(is_yes), lookback_us
            )
        )
    gap_ms = floor_div(F.col("at"), 1000) - floor_div(F.col("yes.at"), 1000)
    return matches.select(
        F.col("seq").alias("no_seq"),
        F.col("yes.seq").alias("yes_seq"),
        "id",
        "event_id",
        gap_ms.alias("gap_ms"),
    )


def _is_cancelled(lookback_us: int) -> Column:
    """Check whether the acceptance in column ``yes`` precedes the decline and is within its lookback window."""
    return (F.col("yes.seq") < F.col("seq")) & (F.col("at") - F.col("yes.at")).between(
        0, lookback_us
    )


def _match_latest_acceptance(
    declines: DataFrame, acceptances: DataFrame, lookback_us: int
) -> DataFrame:
    """Join each decline to its latest matching ``yes`` without pairwise comparison, dropping unmatched declines.

    Time is split into dyadic intervals of 1, 2, 4, ... microseconds. An acceptance falls in one interval per level,
    and at most two intervals per level cover a decline's lookback window exactly. A single ordered scan of each
    interval finds its latest acceptance.
    """
    levels = F.explode(F.lit(list(range((lookback_us + 1).bit_length()))))
    first_index = F.expr(f"-shiftright({lookback_us}L - at, level)")
    last_index = F.expr("shiftright(at + 1, level) - 1")
    probes = (
        declines.select("id", "seq", "at")
        .withColumn("level", levels)
        .where(first_index <= last_index)
    )
    probes = probes.withColumn(
        "number", F.explode(F.array_distinct(F.array(first_index, last_index)))
    )
    candidates = acceptances.join(
        declines.select("id").distinct(), "id", "left_semi"
    ).withColumn("level", levels)
    candidates = candidates.withColumns(
        {"number": F.expr("shiftright(at, level)"), "yes": F.struct("seq", "at")}
    )
    interval_key = F.struct("id", "level", "number").alias("span")
    entries = materialize(
        union_all(
            [
                probes.select(interval_key, "seq"),
                candidates.select(interval_key, "seq", "yes"),
            ]
        )
    )
    scanned = Timeline.of(entries, "span", "seq").scan(
        entries, match=max_before(F.col("yes"))
    )
    matches = (
        scanned.where("yes IS NULL AND match IS NOT NULL")
        .groupBy("seq")
        .agg(F.max("match").alias("yes"))
    )
    return declines.join(matches, "seq")


def find_stale_responses(responses: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Return responses whose RSVP already had a later ``answered_ms`` in ``responses`` or ``previous_state``."""
    timeline = Timeline.of(responses, "id", "seq")
    history = responses.unionByName(previous_state, allowMissingColumns=True)
    scanned = timeline.scan(history, newest_ms=max_before(F.col("answered_ms")))
    return scanned.where(F.col("answered_ms") < F.col("newest_ms")).select(
        *responses.columns
    )


def merge_sessions(intervals: DataFrame, gap_ms: int) -> DataFrame:
    """Extend each interval's ``session_start`` and ``session_end`` to the bounds of its merged session.

    An interval is a single message or a previously computed session. Intervals that start in the same time bucket
    of ``gap_ms`` always share a session, so the window sorts a member's buckets rather than individual messages.
    """
    gap_us = 1000 * gap_ms
    bucketed = intervals.withColumn(
        "slot", floor_div(F.unix_micros("session_start"), gap_us)
    )
    buckets = bucketed.groupBy("mem_id", "slot").agg(
        F.min("session_start").alias("start"), F.max("session_end").alias("end")
    )
    member_window = Window.partitionBy("mem_id").orderBy("slot")
    previous_end = F.max("end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = buckets.withColumn(
        "follows_pause", F.unix_micros("start") - F.unix_micros(previous_end) > gap_us
    )
    with_session_id = with_gap_flag.withColumn(
        "session", F.count_if("follows_pause").over(member_window)
    )
    session_window = Window.partitionBy("mem_id", "session")
    session_bounds = with_session_id.select(
        "mem_id",
        "slot",
        F.min("start").over(session_window).alias("session_start"),
        F.max("end").over(session_window).alias("session_end"),
    )
    return (
        bucketed.drop("session_start", "session_end")
        .join(session_bounds, ["mem_id", "slot"])
        .select(*intervals.columns)
    )
