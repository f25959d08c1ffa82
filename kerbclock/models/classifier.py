"""Logistic regression on categorical features.

Examples with the same features and label are pre-aggregated into one weighted row, so training
iterates over distinct combinations instead of the full history. Feature hashing keeps the model
size fixed and handles unseen values.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.sources.scratch import materialize

# The optimiser requires an iteration limit. This one is high enough that it runs to convergence.
_UNLIMITED_ITERATIONS = 2**31 - 1


def with_probabilities(
    df: DataFrame,
    training: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    regularisation: float,
    hashed_features: int = 2**12,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Fit on ``training`` and add ``probabilities`` for labels 0 to ``classes - 1`` to ``df``.

    Features are string columns, and fitting runs until it converges within ``tolerance``. With
    fewer than two distinct training labels, no model is fitted and every row gets the smoothed
    class priors, which are uniform if the training set is empty.
    """
    weighted_examples = materialize(
        training.groupBy(*features, label).agg(F.count("*").alias("examples"))
    )
    label_counts = dict(
        weighted_examples.groupBy(label).agg(F.sum("examples")).collect()
    )
    if len(label_counts) < 2:
        total = sum(label_counts.values()) + classes
        priors = [(label_counts.get(k, 0) + 1) / total for k in range(classes)]
        return df.withColumn("probabilities", F.lit(priors))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=hashed_features
    )
    regression = LogisticRegression(
        labelCol=label,
        weightCol="examples",
        regParam=regularisation,
        tol=tolerance,
        maxIter=_UNLIMITED_ITERATIONS,
    )
    model = Pipeline(stages=[hasher, regression]).fit(weighted_examples)
    predicted = vector_to_array(F.col("probability"))
    class_probs = [F.coalesce(F.get(predicted, k), F.lit(0.0)) for k in range(classes)]
    return model.transform(df).select(
        *df.columns, F.array(*class_probs).alias("probabilities")
    )
