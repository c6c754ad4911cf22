"""Train and apply a binary classifier on a few categorical features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.storage import Scratch

DEFAULT_SCORE = 0.5

# Feature hashing keeps the model size fixed and gives unseen categories no weight.
_HASHED_FEATURES = 1 << 12

# Precision of the Gaussian prior on each weight (L2 penalty). It only matters for rare categories.
_PRIOR_PRECISION = 4.0


def train(
    train_df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    model_path: str,
) -> bool:
    """Fit and save a logistic regression. If `train_df` is empty, save nothing and return False.

    Rows with identical features and label are aggregated first, so each optimiser iteration reads
    one weighted row per group instead of the full training set.
    """
    label = F.col(label_column).cast("double").alias("label")
    weighted_df, metrics = Scratch(train_df.sparkSession, "cases").hold_measuring(
        train_df.groupBy(*feature_columns, label).count(), total=F.sum("count")
    )
    row_count = metrics["total"]
    if not row_count:
        return False
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / row_count,
        standardization=False,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, regression]).fit(weighted_df).save(model_path)
    return True


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add `score`, the positive-class probability predicted by the saved model."""
    predictions = PipelineModel.load(model_path).transform(df)
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def train_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    model_path: str,
) -> DataFrame:
    if train(train_df, feature_columns, label_column, model_path):
        return score(scoring_df, model_path)
    return scoring_df.withColumn("score", F.lit(DEFAULT_SCORE))
