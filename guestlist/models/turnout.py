"""Forecasts an event's final sign-up count at a given lead time before it starts."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.functions.times import DAY_MS
from guestlist.functions.values import null_if_empty
from guestlist.models.encoding import epoch_ms, with_target_encoding
from guestlist.operators.combine import join_skewed
from guestlist.operators.history import with_response_times

# Weight of the global mean in each group's target encoding, as a number of events.
_PRIOR_STRENGTH = 0.5


def forecast_turnout(
    records: DataFrame, cutoff: datetime, until: datetime, lead_ms: int = 3 * DAY_MS
) -> DataFrame:
    """Train on events starting before ``cutoff`` and forecast those starting in ``[cutoff, until)``.

    The forecast is the sign-up count as of ``lead_ms`` before the start plus the predicted late sign-ups. These are
    predicted by a linear regression on the early sign-ups and the late sign-ups of the group's past events. An
    event's group is used only if it appears in a message by the forecast time.
    """
    is_training = F.col("start_ms") < epoch_ms(cutoff)
    late_signups = F.when(
        is_training, (F.col("signups") - F.col("early_signups")).cast("double")
    )
    events = _events(records, lead_ms).where(F.col("start_ms") < epoch_ms(until))
    events = materialize(events.withColumn("label", late_signups))
    global_mean, variance = events.agg(F.avg("label"), F.var_pop("label")).first()
    if variance:
        encoded = with_target_encoding(
            events, events.where(is_training), "group_id", global_mean, _PRIOR_STRENGTH
        )
        features = F.array(
            "early_signups", "group_id_mean", F.col("group_id").isNull().cast("double")
        )
        features_df = encoded.withColumn("features", array_to_vector(features))
        model = LinearRegression(regParam=0.01, solver="normal").fit(
            features_df.where(is_training)
        )
        predictions = model.transform(features_df.where(~is_training))
    else:
        predictions = events.where(~is_training).withColumn(
            "prediction", F.lit(global_mean or 0.0)
        )
    forecast = F.col("early_signups") + F.greatest("prediction", F.lit(0.0))
    return predictions.select(
        "event_id", "early_signups", "signups", forecast.alias("forecast")
    )


def _events(records: DataFrame, lead_ms: int) -> DataFrame:
    """Return each event's latest start time, early and final sign-up counts, and group if known at forecast time."""
    response_time = F.col("answered_ms")
    group_seen_at = F.when(null_if_empty("group_id").isNotNull(), response_time)
    signup = F.when(F.col("response") == "yes", F.col("id")).alias("signup")
    rsvps = materialize(
        with_response_times(records)
        .groupBy("event_id", signup)
        .agg(
            F.min(response_time).alias("answered_ms"),
            F.max("seq").alias("seq"),
            F.max_by("start_ms", "seq").alias("start_ms"),
            F.min(
                F.when(group_seen_at.isNotNull(), F.struct(response_time, "group_id"))
            ).alias("naming"),
        )
    )
    events = rsvps.groupBy("event_id").agg(
        F.max_by("start_ms", "seq").alias("start_ms"), F.min("naming").alias("naming")
    )
    forecast_time = F.col("start_ms") - lead_ms
    known_group = F.when(
        F.col("naming.answered_ms") <= forecast_time, F.col("naming.group_id")
    )
    return (
        join_skewed(
            rsvps.select("event_id", "signup", response_time),
            events.withColumn("group_id", known_group),
            "event_id",
        )
        .groupBy("event_id", "start_ms", "group_id")
        .agg(
            F.count(F.when(response_time <= forecast_time, F.col("signup"))).alias(
                "early_signups"
            ),
            F.count("signup").alias("signups"),
        )
    )
