"""Logistic regression on binned features: fitted with MLlib and applied as a lookup table of weights."""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    desc,
    exp,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    xxhash64,
)

from riskloom.functions.exact import zero_if_null
from riskloom.operators.rows import deduplicate_with_counts, literal_rows, union_by_name
from riskloom.session import run_concurrently
from riskloom.sources.storage import Workspace, materialize_temp

EXAMPLES_PER_TASK = 250_000
REGULARIZATION = 0.01
# Training stops when the relative change in loss falls below this tolerance, with no iteration limit.
TOLERANCE = 1e-6
UNLIMITED_ITERATIONS = 2**31 - 1

INTERCEPT = ("intercept", "")


def _feature_as_string(feature: str) -> Column:
    return expr(f"coalesce(string({feature}), '(none)')")


@dataclass(frozen=True)
class Classifier:
    """Maps each (feature, value) to its contribution to the log odds of labels 1, 2, ... relative to label 0.

    Analysts can read the weights as a scorecard, and Spark applies them with a few lookups per row in generated code.
    """

    weights: dict[tuple[str, str], list[float]]

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "Classifier":
        """Load a classifier from a DataFrame produced by :meth:`as_table`."""
        return cls(
            {(row.feature, row.value): row.weights for row in weights_df.collect()}
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with one row per feature value and one for the intercept."""
        rows = [
            (feature, value, weights)
            for (feature, value), weights in self.weights.items()
        ]
        return literal_rows(
            spark, rows, "feature string, value string, weights array<double>"
        ).coalesce(1)

    def probability(self) -> Column:
        """Return the predicted probability of label 1 for a binary classifier."""
        return 1 / (1 + exp(-self._log_odds()[0]))

    def label(self) -> Column:
        """Return the most probable label."""
        log_odds = array(lit(0.0), *self._log_odds())
        return (array_position(log_odds, array_max(log_odds)) - 1).cast("int")

    def _log_odds(self) -> list[Column]:
        features = sorted({feature for feature, _ in self.weights.keys() - {INTERCEPT}})
        terms = [
            self._weights_by_value(feature)[_feature_as_string(feature)]
            for feature in features
        ]
        return [
            reduce(add, [zero_if_null(term[index]) for term in terms], lit(intercept))
            for index, intercept in enumerate(self.weights[INTERCEPT])
        ]

    def _weights_by_value(self, feature: str) -> Column:
        by_value = {
            value: weights
            for (name, value), weights in self.weights.items()
            if name == feature
        }
        return from_json(lit(json.dumps(by_value)), "map<string, array<double>>")


@contextmanager
def training_set(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield the examples partitioned and sorted deterministically, so that the same data gives the same model."""
    with Workspace(examples.sparkSession) as workspace:
        materialized = workspace.keep(examples)
        num_partitions = max(math.ceil(materialized.count() / EXAMPLES_PER_TASK), 1)
        yield materialized.repartition(
            num_partitions, *materialized.columns
        ).sortWithinPartitions(*materialized.columns)


def fit_classifier(examples: DataFrame, features: Sequence[str]) -> Classifier:
    """Fit a classifier for ``label`` (0, 1, ...) on categorical features, deduplicating examples into weighted rows.

    Every observed value gets a weight, so features must be binned or hashed, never free text. Unseen values have
    zero weight. With fewer than two distinct labels, training is skipped and the model gives labels 0 and 1 equal
    probability.
    """
    terms = array(
        [
            concat(lit(f"{feature}="), _feature_as_string(feature))
            for feature in features
        ]
    )
    with training_set(
        deduplicate_with_counts(examples.select("label", *features))
    ) as train_df:
        if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
            return Classifier({INTERCEPT: [0.0]})
        term_counts = (
            train_df.withColumn("term", explode(terms))
            .groupBy("term")
            .agg(F.sum("copies").alias("uses"))
        )
        vocabulary = [
            row.term for row in term_counts.orderBy(desc("uses"), "term").collect()
        ]
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="terms", outputCol="features"
        )
        regression = LogisticRegression(
            weightCol="copies",
            regParam=REGULARIZATION,
            tol=TOLERANCE,
            maxIter=UNLIMITED_ITERATIONS,
        )
        model = regression.fit(encoder.transform(train_df.withColumn("terms", terms)))

    weight_matrix = np.column_stack(
        [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
    )
    if model.numClasses > 2:
        weight_matrix = weight_matrix[1:] - weight_matrix[0]
    weight_keys = [INTERCEPT, *[tuple(term.split("=", 1)) for term in vocabulary]]
    return Classifier(dict(zip(weight_keys, weight_matrix.T.tolist(), strict=True)))


def cross_fitted_scores(
    df: DataFrame, key: str, label_col: str, features: Sequence[str], num_folds: int
) -> DataFrame:
    """Return ``key``, ``label_col`` and an out-of-fold ``score`` for every row, labelled or not.

    Rows are assigned to folds by key hash. Each fold is scored by a model trained on the others to avoid label leakage.
    """
    with_folds = materialize_temp(
        df.withColumn("fold", pmod(xxhash64(key), lit(num_folds)))
    )
    labelled = with_folds.withColumnRenamed(label_col, "label").filter(
        "label IS NOT NULL"
    )

    def score_fold(fold: int) -> DataFrame:
        model = fit_classifier(labelled.filter(col("fold") != fold), features)
        return with_folds.filter(col("fold") == fold).select(
            key, label_col, model.probability().alias("score")
        )

    return union_by_name(
        run_concurrently(df.sparkSession, score_fold, range(num_folds))
    )
