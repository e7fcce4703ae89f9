"""Binary bag-of-words text classification using MLlib sparse vectors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.learning.base import ConstantModel, FittedModel, with_probabilities
from tabulon.learning.mllib import drop_training_summary
from tabulon.operators.sampling import value_for_stratum

# Number of feature hashing buckets. Every word is hashed, with no minimum frequency.
WORD_FEATURES = 1 << 17


def word_indices(words_col: str, width: int = WORD_FEATURES) -> Column:
    """Hash an array of words and return the distinct feature indices in ``[0, width)``."""
    return F.array_distinct(
        F.transform(words_col, lambda word: F.pmod(F.hash(word), F.lit(width)))
    )


@dataclass(eq=False)
class WordClassifier(FittedModel):
    """Logistic regression on binary word-presence features from the ``words`` column."""

    model: LogisticRegressionModel

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            _hash_features(df, self.model.numFeatures)
        ).drop("features", "rawPrediction")
        return with_probabilities(scored_df, vector_to_array("probability"))


def fit_word_classifier(
    train_df: DataFrame,
    class_weights: Mapping[int, float],
    reg_param: float = 1e-3,
    width: int = WORD_FEATURES,
    max_iter: int = 25,
) -> FittedModel:
    """Fit a classifier on ``(words, label)`` rows, hashing all words into ``width`` binary features."""
    if len(class_weights) < 2 or train_df.where("size(words) > 0").isEmpty():
        classes = class_weights or (0, 1)
        return ConstantModel(
            0, shares=[(label in classes) / len(classes) for label in (0, 1)]
        )
    weighted_df = _hash_features(train_df, width).withColumn(
        "weight", value_for_stratum("label", class_weights)
    )
    estimator = LogisticRegression(
        regParam=reg_param, weightCol="weight", standardization=False, maxIter=max_iter
    )
    return WordClassifier(drop_training_summary(estimator.fit(weighted_df)))


def _hash_features(df: DataFrame, width: int) -> DataFrame:
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=width, binary=True
    ).transform(df)
