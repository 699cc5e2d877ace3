"""Predicts whether a member's first response to an event is a decline."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.functions.times import HOUR_MS, parse_iso_timestamp_ms
from guestlist.functions.values import null_if_empty
from guestlist.models.encoding import epoch_ms, with_target_encoding

# ID columns to target-encode, each with the weight of the prior (the overall decline rate) as a number of responses.
_PRIOR_STRENGTHS = {"group_id": 10.0, "mem_id": 5.0}


def predict_declines(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on first responses before ``cutoff`` and predict the ``probability`` of a 'no' for each later one.

    The model is a logistic regression on the member's and group's historical decline rates and the lead time
    from response to event. Outcomes at or after the cutoff are only passed through as ``declined``.
    """
    label = F.when(
        F.col("answered_ms") < epoch_ms(cutoff), F.col("declined").cast("double")
    )
    examples = materialize(_get_first_responses(records).withColumn("label", label))
    is_training = F.col("label").isNotNull()
    num_responses, num_declines = examples.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    decline_rate = (num_declines + 1) / (num_responses + 2)
    if num_declines in (0, num_responses):
        return examples.where(~is_training).select(
            "id", "declined", F.lit(decline_rate).alias("probability")
        )
    features_df = materialize(
        _with_features(examples, examples.where(is_training), decline_rate)
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        features_df.where(is_training)
    )
    predictions = model.transform(features_df.where(~is_training))
    return predictions.select(
        "id", "declined", vector_to_array(F.col("probability"))[1].alias("probability")
    )


def _get_first_responses(records: DataFrame) -> DataFrame:
    columns = ("response", "mtime", "event_time", *_PRIOR_STRENGTHS)
    earliest = (
        records.groupBy("id")
        .agg(F.min_by(F.struct(*columns), "seq").alias("first"))
        .select("id", "first.*")
    )
    responses = earliest.where(F.col("response").isin("yes", "no")).select(
        "id",
        (F.col("response") == "no").alias("declined"),
        parse_iso_timestamp_ms("mtime").alias("answered_ms"),
        parse_iso_timestamp_ms("event_time").alias("start_ms"),
        *(null_if_empty(key).alias(key) for key in _PRIOR_STRENGTHS),
    )
    return responses.where(F.col("answered_ms").isNotNull())


def _with_features(examples: DataFrame, train_df: DataFrame, prior: float) -> DataFrame:
    for key, strength in _PRIOR_STRENGTHS.items():
        examples = with_target_encoding(examples, train_df, key, prior, strength)
    log_odds = (
        F.expr(f"ln({key}_mean / (1 - {key}_mean))") for key in _PRIOR_STRENGTHS
    )
    lead_hours = (F.col("start_ms") - F.col("answered_ms")) / HOUR_MS
    features = F.array(
        *log_odds,
        F.log1p(F.greatest(lead_hours, F.lit(0))),
        lead_hours.isNull().cast("double"),
    )
    return examples.select(
        "id", "declined", "label", array_to_vector(features).alias("features")
    )
