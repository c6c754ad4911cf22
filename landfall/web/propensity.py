"""Model a session's sign-up propensity using only features of its first event."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.scoring import train_and_score
from landfall.storage import materialize
from landfall.web.sessions import SESSION_KEYS, is_sign_up, session_events

FEATURES = ("channel", "page_type", "logged_in_state")


def build_session_features(captures: DataFrame) -> DataFrame:
    """Return each session's start time, first-event features and `joined` label."""
    return (
        session_events(captures, *FEATURES)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("at.time").alias("started_at"),
            F.bool_or(is_sign_up()).alias("joined"),
            F.min_by(F.struct(*FEATURES), "at").alias("first"),
        )
        .select(*SESSION_KEYS, "started_at", "joined", "first.*")
    )


def score_join_propensity(
    captures: DataFrame, training_cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on sessions started before `training_cutoff` and score those started at or after it."""
    sessions = materialize(build_session_features(captures))
    is_training = F.col("started_at") < training_cutoff
    training_set = sessions.filter(is_training)
    scoring_set = sessions.filter(~is_training)
    scored = train_and_score(training_set, scoring_set, FEATURES, "joined", model_path)
    return scored.select(*SESSION_KEYS, "joined", "score")
