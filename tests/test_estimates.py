"""Compare sketch estimates with exact results, and models with baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from landfall.captures.forecast import forecast_day
from landfall.catalogue import QUERIES
from landfall.dataset import POLICY, Dataset
from landfall.functions.times import commit_time
from landfall.images.lapse import HORIZON, score_lapse_risk
from landfall.operators.scoring import train_and_score
from tests.building import make_capture, captures, get_sorted_column_values, make_df
from tests.comparing import (
    assert_rows_equal,
    parametrize_datasets,
    run_reference_sql,
    rows_of,
)

# Compare a model with its baseline only if each class has at least this many scored samples.
MIN_SAMPLE_SIZE = 100


@pytest.fixture
def run(spark, data_dir):
    return lambda name: rows_of(QUERIES[name](spark, str(data_dir)))


@pytest.fixture
def exact(data_dir):
    return lambda name, query: rows_of(run_reference_sql(data_dir, name, query))


def assert_close_counts(estimated_rows: list[tuple], exact_rows: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to differ by the larger of 5% and 2."""
    estimates, counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert len(estimated_rows) == len(exact_rows) and estimates.keys() == counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in counts.items()
    )


def compute_auc(predictions: list[tuple[bool, float]]) -> float:
    negative_scores = sorted(score for label, score in predictions if not label)
    doubled_ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for label, score in predictions
        if label
    ]
    return fmean(doubled_ranks) / (2 * len(negative_scores))


def assert_comparable_to_baseline(
    predictions: list[tuple], baseline: list[tuple], mean: float
) -> None:
    """Assert that the model beats the baseline AUC and its average score is close to `mean`.

    Both lists hold (label, score) pairs. For small samples, only the score range is checked.
    """
    assert predictions and all(0 <= score <= 1 for _, score in predictions)
    positive_count = sum(label for label, _ in predictions)
    if min(positive_count, len(predictions) - positive_count) >= MIN_SAMPLE_SIZE:
        assert compute_auc(predictions) > compute_auc(baseline)
        assert fmean(score for _, score in predictions) == pytest.approx(mean, abs=0.05)


@parametrize_datasets("sf0.1", "awkward")
def test_approx_visitor_counts_are_within_tolerance(run, exact):
    exact_rows = exact(
        "event_rows",
        """SELECT depth, date_trunc(depth, folder_time), count(*), count(DISTINCT visitor)
           FROM (SELECT folder_time, filled['ut.visitor_id'] AS visitor FROM result),
                unnest(['hour', 'day', 'month', 'year']) AS depths(depth)
           WHERE visitor <> 'NV' AND folder_time IS NOT NULL GROUP BY ALL""",
    )
    assert_close_counts(run("web_visitors_approx"), exact_rows)


@parametrize_datasets("sf0.1", "awkward")
def test_approx_column_profile_is_within_tolerance(run, exact):
    exact_rows = exact(
        "change_rows",
        """SELECT source_table, key, count(value), max(length(value)), count(DISTINCT value)
           FROM (SELECT source_table, unnest(map_entries(data), recursive := true) FROM result)
           WHERE key <> 'schema_table' GROUP BY ALL""",
    )
    assert_close_counts(run("cdc_column_profile_approx"), exact_rows)


@parametrize_datasets("sf0.1", "awkward")
def test_approx_lag_quantiles_are_within_tolerance(run, exact):
    query = "SELECT source_table, list(lag_ms ORDER BY lag_ms) FROM result GROUP BY ALL"
    lags = dict(exact("message_lags", query))
    estimated_rows = run("cdc_lag_quantiles_approx")
    assert {table: count for table, count, *_ in estimated_rows} == {
        t: len(v) for t, v in lags.items()
    }
    for table, count, *quantiles in estimated_rows:
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(lags[table], lag) + 1
            max_rank = bisect_right(lags[table], lag)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@parametrize_datasets("sf0.1", "awkward")
def test_approx_hot_keys_are_within_tolerance(run, exact):
    exact_rows = exact(
        "capture_rows",
        """SELECT hub, message_key, count(*), (sum(count(*)) OVER (PARTITION BY hub))::BIGINT
           FROM result WHERE message_key IS NOT NULL GROUP BY hub, message_key""",
    )
    hot_keys = {
        (hub, key): counts for hub, key, *counts in run("capture_hot_keys_approx")
    }
    assert hot_keys and hot_keys.keys() <= {row[:2] for row in exact_rows}
    for hub, key, count, total in exact_rows:
        if (hub, key) in hot_keys:
            estimate, keyed_row_count = hot_keys[hub, key]
            assert (
                keyed_row_count == total
                and abs(estimate - count) <= 0.005 * total <= count
            )
        else:
            assert count < 0.01 * total


def test_forecast_uses_full_history_and_ignores_outliers(spark):
    daily_counts = {
        "2024-01-07": 2,
        "2024-01-08": 2,
        "2024-01-09": 9,
        "2024-01-10": 5,
        "2024-01-11": 7,
    }
    rows = [
        make_capture(None, f"{day} 03:00:00")
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    rows += [
        make_capture(None, "2020-01-01 03:00:00", 1),
        make_capture(None, "2024-01-10 03:00:00", 2),
    ]
    captures_df = captures(spark, rows).withColumn("hub", F.lit("cdc"))
    assert_rows_equal(
        forecast_day(captures_df, date(2024, 1, 10)).drop("hub"),
        [
            (
                partition,
                datetime(2024, 1, 10, hour),
                *(volumes if hour == 3 else (0, 0.0)),
            )
            for partition, volumes in enumerate([(5, 2.0), (0, 1.0)])
            for hour in range(24)
        ],
    )


@parametrize_datasets("sf0.1")
def test_forecast_beats_previous_day_baseline(run, exact):
    query = "SELECT hub, hub_partition, slice_hour, count(*) FROM result GROUP BY ALL"
    counts = defaultdict(int, {row[:3]: row[3] for row in exact("capture_rows", query)})
    forecast = run("capture_volume_forecast")
    assert len(forecast) == 24 * len({key[:2] for key in counts})
    error_deltas = defaultdict(list)
    for hub, partition, hour, actual, predicted in forecast:
        assert actual == counts[hub, partition, hour] and predicted >= 0
        previous_day_count = counts[hub, partition, hour - timedelta(days=1)]
        error_deltas[hub].append(
            abs(actual - predicted) - abs(actual - previous_day_count)
        )
    assert all(fmean(deltas) < 0 for deltas in error_deltas.values())


@parametrize_datasets("sf0.1", "awkward")
def test_join_propensity_beats_channel_rate_baseline(run, exact):
    sessions = exact(
        "session_events",
        """SELECT ut_visitor_id, ut_session_id, joined,
                  coalesce(avg(joined::INT) FILTER (is_past) OVER (PARTITION BY channel),
                           avg(joined::INT) FILTER (is_past) OVER ())
           FROM (SELECT ut_visitor_id, ut_session_id, bool_or(page_type = 'confirm') AS joined,
                        arg_min(channel, arrival) AS channel,
                        min(enqueued) < '2024-02-02' AS is_past
                 FROM result GROUP BY ALL)
           QUALIFY NOT is_past""",
    )
    scored_rows = run("web_join_propensity")
    assert sorted(row[:3] for row in scored_rows) == sorted(row[:3] for row in sessions)
    predictions, baseline = (
        [row[2:] for row in rows] for rows in (scored_rows, sessions)
    )
    assert_comparable_to_baseline(
        predictions, baseline, mean=fmean(score for _, score in baseline)
    )


@parametrize_datasets("sf0.1", "awkward")
def test_lapse_risk_beats_arrears_flag_baseline(run, exact):
    def get_labeled_policies(day: str) -> list[tuple]:
        return exact(
            "policy_log",
            f"""SELECT row_key, row_key IN (
                    SELECT row_key FROM result WHERE is_live AND cells[3] = 'LAPSED'
                    AND committed > DATE '{day}' AND committed <= DATE '{day}' + INTERVAL 72 HOUR
                ), coalesce(cells[8] = 'true', false)
                FROM (SELECT DISTINCT ON (row_key) * FROM result WHERE committed <= DATE '{day}'
                      ORDER BY log_no DESC)
                WHERE is_live AND cells[3] IS DISTINCT FROM 'LAPSED'""",
        )

    train_rows = get_labeled_policies("2024-01-29")
    holdout_rows = get_labeled_policies("2024-02-01")
    scored_rows = run("policy_lapse_risk")
    assert sorted(row[:2] for row in scored_rows) == sorted(
        row[:2] for row in holdout_rows
    )
    predictions, baseline = (
        [row[1:] for row in rows] for rows in (scored_rows, holdout_rows)
    )
    assert_comparable_to_baseline(
        predictions, baseline, mean=fmean(row[1] for row in train_rows)
    )


def test_lapse_scores_do_not_leak_future_data(spark, data_root, tmp_path):
    as_of = datetime(2024, 2, 1, tzinfo=UTC)
    log_df = Dataset(spark, str(data_root / "sf0.01")).log([POLICY])
    scores_with_future, scores_without_future = (
        score_lapse_risk(df, POLICY, as_of - HORIZON, as_of, str(tmp_path / name))
        .drop("lapsed")
        .collect()
        for name, df in (
            ("all", log_df),
            ("past", log_df.filter(commit_time() <= as_of)),
        )
    )
    assert dict(scores_with_future) == pytest.approx(dict(scores_without_future))


@pytest.mark.parametrize(
    ("outcomes", "score"), [([], 0.5), ([False] * 2, 0.0), ([True], 1.0)]
)
def test_scoring_handles_empty_or_single_class_training_data(
    spark, tmp_path, outcomes, score
):
    train_df = make_df(
        spark, [("seen", label) for label in outcomes], "kind string, won boolean"
    )
    unlabeled_df = make_df(spark, [("unseen",), (None,)], "kind string")
    scored_df = train_and_score(
        train_df, unlabeled_df, ["kind"], "won", str(tmp_path / "model")
    )
    assert get_sorted_column_values(scored_df, "score") == [score, score]
