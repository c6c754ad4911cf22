"""Predict policy lapse risk from the change log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.logs import cells_as_of
from landfall.operators.scoring import train_and_score
from landfall.plans.feeds import Feed
from landfall.storage import materialize

LAPSED = "LAPSED"
HORIZON = timedelta(hours=72)

FEATURES = ("IN_ARREARS", "POLICY_STATUS", "COVER_TYPE")


def build_lapse_examples(
    log: DataFrame, policy_feed: Feed, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Build features and a `lapsed` label for each live, non-lapsed policy as of each cutoff."""
    is_lapse = F.col("is_live") & (policy_feed.cell("POLICY_STATUS") == LAPSED)
    committed_at = F.col("commit_time")

    def build_example(cutoff: datetime) -> Column:
        is_within_horizon = (committed_at > cutoff) & (committed_at <= cutoff + HORIZON)
        return F.struct(
            F.lit(cutoff).alias("time"),
            cells_as_of(cutoff).alias("cells"),
            (F.count_if(is_lapse & is_within_horizon) > 0).alias("lapsed"),
        )

    examples = log.groupBy("row_key").agg(
        F.array(*map(build_example, cutoffs)).alias("cases")
    )
    return (
        examples.select(F.col("row_key").alias("policy_id"), F.inline("cases"))
        .filter(
            F.col("cells").isNotNull()
            & ~policy_feed.cell("POLICY_STATUS").eqNullSafe(LAPSED)
        )
        .select("policy_id", "time", "lapsed", *policy_feed.named_cells(*FEATURES))
    )


def score_lapse_risk(
    log: DataFrame,
    policy_feed: Feed,
    train_at: datetime,
    score_at: datetime,
    model_path: str,
) -> DataFrame:
    """Train a model as of `train_at`, save it to `model_path` and score policies at `score_at`."""
    if train_at + HORIZON > score_at:
        raise ValueError(
            "the outcomes to learn from must be known by the time of scoring"
        )
    examples = materialize(build_lapse_examples(log, policy_feed, [train_at, score_at]))
    train_df, score_df = (
        examples.filter(F.col("time") == cutoff) for cutoff in (train_at, score_at)
    )
    feature_cols = [name.lower() for name in FEATURES]
    predictions = train_and_score(
        train_df, score_df, feature_cols, "lapsed", model_path
    )
    return predictions.select("policy_id", "lapsed", "score")
