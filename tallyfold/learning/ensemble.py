"""Stacked ensemble that blends diverse classifiers' probabilities with a logistic regression."""

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tallyfold.learning.feature_spec import FeatureSpec
from tallyfold.learning.features import Encoding, fit_encoding
from tallyfold.learning.logistic import (
    fit_classifier,
    logistic_regression,
    require_both_labels,
)
from tallyfold.learning.penalty import Penalty
from tallyfold.learning.term_model import TermModel
from tallyfold.operators.execution import cached, run_concurrently

SEED = 1993
# Base model probabilities are highly correlated; a small L2 penalty stabilizes their weights.
BLEND_PENALTY = Penalty(reg=0.001)


def _member_probabilities(
    df: DataFrame, encoding: Encoding, base_models: dict[str, Model]
) -> DataFrame:
    scored_df = encoding.vectors(df)
    for name, model in base_models.items():
        probability = vector_to_array("probability")[1].alias(name)
        scored_df = model.transform(scored_df).select(*scored_df.columns, probability)
    return scored_df.drop("features")


@dataclass(frozen=True)
class Ensemble:
    """Fitted base models that share a feature encoding, and the meta-model that blends them."""

    encoding: Encoding
    members: dict[str, Model]
    blend: TermModel

    def score(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Add a probability column named after each base model, then the meta-model's scores."""
        probabilities_df = _member_probabilities(df, self.encoding, self.members)
        return self.blend.score(probabilities_df, prediction_col)


def fit_ensemble(
    train_df: DataFrame, validation_df: DataFrame, spec: FeatureSpec, label_col: str
) -> Ensemble:
    """Fit the base models on ``train_df`` and the meta-model on ``validation_df``.

    The base models are a logistic regression, a random forest and gradient-boosted trees. Using
    held-out data keeps the meta-model from favouring the base model that overfits most.
    """
    require_both_labels(train_df, label_col)
    require_both_labels(validation_df, label_col)
    estimators = {
        "linear": logistic_regression(label_col),
        "forest": RandomForestClassifier(
            labelCol=label_col, numTrees=20, maxDepth=6, seed=SEED
        ),
        "boosted": GBTClassifier(
            labelCol=label_col, maxIter=8, maxDepth=3, stepSize=0.3, seed=SEED
        ),
    }
    encoding = fit_encoding(train_df, spec)
    with cached(encoding.vectors(train_df, label_col)) as features_df:
        fitted_models = run_concurrently(
            train_df.sparkSession,
            lambda estimator: estimator.fit(features_df),
            estimators.values(),
        )
    base_models = dict(zip(estimators, fitted_models))
    probabilities_df = _member_probabilities(
        validation_df, encoding, base_models
    ).select(*base_models, label_col)
    with cached(probabilities_df):
        meta_model = fit_classifier(
            probabilities_df,
            FeatureSpec(numerics=tuple(base_models)),
            label_col,
            BLEND_PENALTY,
        )
    return Ensemble(encoding, base_models, TermModel.from_pipeline(meta_model))
