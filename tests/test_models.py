"""Tests for model accuracy on holdout weeks, data leakage and behaviour with insufficient data."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from guestlist.functions.times import parse_iso_timestamp
from guestlist.models.declines import predict_declines
from guestlist.models.recommendations import recommend_groups
from guestlist.models.regions import cluster_venues
from guestlist.models.turnout import forecast_turnout
from guestlist.plans.expected_sql import with_shared_relations
from guestlist.plans.learning import queries
from guestlist.sources import datasets
from tests.builders import make_df, record
from tests.comparing import assert_same_rows, duckdb_rows

EDGE_CASE_CUTOFF = datetime(2024, 3, 8, tzinfo=UTC)


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def query_records(data_dir, sql):
    return pd.DataFrame(
        duckdb_rows(data_dir, with_shared_relations(f"-- uses: records\n{sql}"))
    )


def assert_regions_converged(regions, k):
    points = regions[["event_lon", "event_lat"]].to_numpy()
    weights = regions["events_num"].to_numpy()
    centroids = (
        regions[["region", "centre_lon", "centre_lat"]]
        .drop_duplicates()
        .sort_values("region")
    )
    assert list(centroids["region"]) == list(range(k))
    sq_distances = ((points[:, None] - centroids.to_numpy()[None, :, 1:]) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), regions["region"]]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).all()

    def cost_around_mean(mask):
        mean = np.average(points[mask], axis=0, weights=weights[mask])
        return weights[mask] @ ((points[mask] - mean) ** 2).sum(axis=1)

    cost = weights @ assigned_sq_distances
    assert (
        sum(cost_around_mean(regions["region"] == region) for region in range(k))
        >= 0.99 * cost
    )
    assert cost <= 0.1 * cost_around_mean(slice(None))


def test_venue_clustering_converges(spark, sample_dir, awkward_dir):
    sql = "SELECT event_lon, event_lat, count(*) FROM records WHERE is_on_map GROUP BY ALL"
    for data_dir in (sample_dir, awkward_dir):
        regions = queries.venue_regions(spark, data_dir).toPandas()
        points = query_records(data_dir, sql)
        assert_same_rows(
            regions.iloc[:, :3].itertuples(index=False), points.itertuples(index=False)
        )
        assert_regions_converged(regions, 12)


@pytest.mark.parametrize("locations", [3, 13])
def test_no_region_is_empty_with_few_locations(spark, locations):
    rows = [record(seq, venue_lon=float(min(seq, locations - 1))) for seq in range(200)]
    assert_regions_converged(
        cluster_venues(make_df(spark, "rsvp_archive", rows)).toPandas(),
        min(locations, 12),
    )


def test_decline_model_auc_and_calibration_on_holdout(spark, sample_dir):
    predictions = queries.decline_prediction(spark, sample_dir).toPandas()
    expected = query_records(
        sample_dir,
        """SELECT id, response = 'no' FROM (SELECT DISTINCT ON (id) * FROM records ORDER BY seq)
           WHERE response IN ('yes', 'no') AND answered_at >= '2024-03-25'""",
    )
    assert_same_rows(
        predictions[["id", "declined"]].itertuples(index=False),
        expected.itertuples(index=False),
    )
    num_positive = predictions["declined"].sum()
    num_negative = (~predictions["declined"]).sum()
    rank_sum = predictions["probability"].rank()[predictions["declined"]].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.65
    assert predictions["probability"].mean() == pytest.approx(
        predictions["declined"].mean(), abs=0.03
    )


def test_post_cutoff_responses_do_not_leak_into_decline_probabilities(
    spark, awkward_dir
):
    records = datasets.archive(spark, awkward_dir)
    is_holdout_yes = (parse_iso_timestamp("mtime") >= EDGE_CASE_CUTOFF) & (
        F.col("response") == "yes"
    )
    modified_records = records.withColumns(
        {
            name: F.when(is_holdout_yes, value).otherwise(F.col(name))
            for name, value in [("response", "no"), ("guests", 9)]
        }
    )
    predictions = predict_declines(records, EDGE_CASE_CUTOFF).drop("declined")
    assert (
        predictions.where(F.col("probability").between(0, 1)).count()
        == predictions.count()
        > 0
    )
    assert_same_rows(
        predict_declines(modified_records, EDGE_CASE_CUTOFF).drop("declined"),
        predictions,
    )


def test_decline_model_handles_training_data_without_declines(spark):
    rows = [
        record(1),
        record(2),
        record(3, mtime="2024-04-01T00:00:00Z", response="no", mem_id=None),
    ]
    assert_same_rows(
        predict_declines(make_df(spark, "rsvp_archive", rows), queries.CUTOFF),
        [("r3", True, 0.25)],
    )


def test_turnout_forecast_outperforms_naive_baselines(spark, sample_dir):
    forecasts = queries.event_turnout_forecast(spark, sample_dir).toPandas()
    events = query_records(
        sample_dir,
        """SELECT event_id,
                  count(DISTINCT id) FILTER (response = 'yes' AND answered_at <= start - INTERVAL 72 HOUR) AS early,
                  count(DISTINCT id) FILTER (response = 'yes') AS signups, start < '2024-03-25' AS is_training
           FROM (SELECT *, arg_max(starts_at, seq) OVER (PARTITION BY event_id) AS start FROM records
                 WHERE event_id <> '' AND answered_at IS NOT NULL AND starts_at IS NOT NULL)
           WHERE start < '2024-04-22' GROUP BY ALL""",
    )
    training = events[events["is_training"]]
    holdout = events[~events["is_training"]]
    assert_same_rows(
        forecasts.iloc[:, :3].itertuples(index=False),
        holdout.iloc[:, :3].itertuples(index=False),
    )

    def mse(forecast):
        return ((forecast - forecasts["signups"]) ** 2).mean()

    assert (forecasts["forecast"] >= forecasts["early_signups"]).all()
    assert mse(forecasts["forecast"]) < min(
        mse(forecasts["early_signups"]), mse(training["signups"].mean())
    )


def test_late_signups_do_not_leak_into_turnout_forecast(spark):
    training = [
        record(seq, event_id=f"e{seq % 3}", mtime=f"2024-01-0{seq}T00:00:00Z")
        for seq in range(1, 10)
    ]
    upcoming_event = {"event_id": "new", "event_time": "2024-04-01T00:00:00Z"}
    early_signup = record(
        20, mtime="2024-03-29T00:00:00Z", group_id=None, **upcoming_event
    )
    late_signups = [
        record(seq, mtime="2024-03-29T00:00:00.001Z", **upcoming_event)
        for seq in range(21, 30)
    ]

    def forecast(rows):
        until = queries.CUTOFF + timedelta(weeks=4)
        return forecast_turnout(
            make_df(spark, "rsvp_archive", rows), queries.CUTOFF, until
        ).drop("signups")

    assert_same_rows(
        forecast([*training, early_signup, *late_signups]),
        forecast([*training, early_signup]),
    )
    assert_same_rows(forecast([early_signup, *late_signups]), [("new", 1, 1.0)])


def memberships(data_dir, condition):
    sql = f"SELECT mem_id, list(group_id) FROM records WHERE mem_id <> '' AND group_id <> '' AND {condition} GROUP BY 1"
    return {
        member: set(groups)
        for member, groups in query_records(data_dir, sql).itertuples(index=False)
    }


def validate_recommendations(result, known_groups):
    """Assert that recommendations are new to each member, complete and correctly ranked, and return them by member."""
    recommendations = {member: [] for member in known_groups}
    for row in sorted(result.collect(), key=lambda row: (-row.score, row.group_id)):
        recommendations[row.mem_id].append(row.group_id)
        assert row.place == len(recommendations[row.mem_id])
    all_groups = set().union(*known_groups.values())
    for member, groups in recommendations.items():
        eligible = all_groups - known_groups[member]
        assert set(groups) <= eligible
        assert len(set(groups)) == len(groups) == min(5, len(eligible))
    return recommendations


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, sample_dir):
    training, holdout = (
        memberships(sample_dir, f"answered_at {op} '2024-03-25'") for op in ("<", ">=")
    )
    recommendations = validate_recommendations(
        queries.group_recommendations(spark, sample_dir), training
    )
    popular = (
        pd.Series([name for groups in training.values() for name in groups])
        .value_counts()
        .index
    )
    baseline = {
        member: [name for name in popular if name not in groups][:5]
        for member, groups in training.items()
    }

    def count_hits(predictions):
        return sum(
            not holdout.get(member, set()).isdisjoint(groups)
            for member, groups in predictions.items()
        )

    assert count_hits(recommendations) > 2 * count_hits(baseline)


@pytest.mark.usefixtures("small_limits")
def test_recommendations_handle_member_of_nearly_all_groups_without_leakage(
    spark, awkward_dir
):
    records = datasets.archive(spark, awkward_dir)
    result = recommend_groups(records, EDGE_CASE_CUTOFF)
    validate_recommendations(
        result, memberships(awkward_dir, "answered_at < '2024-03-08'")
    )
    assert_same_rows(
        recommend_groups(
            records.where(parse_iso_timestamp("mtime") < EDGE_CASE_CUTOFF),
            EDGE_CASE_CUTOFF,
        ),
        result,
    )
