"""Supervised models for transaction flags, fraud types, targeted customers and shell merchants."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from riskloom.functions.measures import false_if_null, is_flagged, all_not_null
from riskloom.models.features import (
    CUSTOMER_FEATURES,
    MERCHANT_FEATURES,
    TRANSACTION_FEATURES,
    customer_features,
    find_burst_days,
    merchant_features,
    transaction_features,
)
from riskloom.models.training import (
    UNLIMITED_ITERATIONS,
    Classifier,
    cross_fitted_scores,
    fit_classifier,
    training_set,
)
from riskloom.operators.rows import deduplicate_with_counts, literal_rows
from riskloom.scoring.signals import POINTS, get_scored_customers
from riskloom.sources.storage import (
    Location,
    replace_table,
    materialize_temp,
    table_path,
)
from riskloom.sources.warehouse import Source, Warehouse

TRAIN_BEFORE = date(2024, 8, 1)

ID_COLUMNS = ("transaction_key", "transaction_id")

FLAG_MODEL_TABLE = "transaction_flag_model"


def _dated_before(day: date) -> Column:
    return col("transaction_date") < day


def _predict_flag_scores(
    warehouse: Warehouse, model: Classifier, bursts: DataFrame, since: date
) -> DataFrame:
    scoring_df = warehouse.transactions.filter(
        ~_dated_before(since) | ~all_not_null("transaction_date")
    )
    passthrough_cols = (*ID_COLUMNS, "is_flagged")
    return transaction_features(
        warehouse, scoring_df, bursts, *passthrough_cols
    ).select(*passthrough_cols, model.probability().alias("score"))


def transaction_flag_model(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train a classifier on historical fraud flags, then score later and undated transactions.

    ``score`` is the estimated probability of a flag. The model's weights are saved as the table
    ``transaction_flag_model`` in ``output``, for :func:`score_transactions` and for review.
    """
    warehouse = Warehouse(spark, source)
    output_folder = warehouse.output_folder(output)
    bursts_df = materialize_temp(find_burst_days(warehouse.transactions))
    labelled_df = warehouse.transactions.filter(
        _dated_before(train_before) & col("is_flagged").isin(0, 1)
    )
    train_df = transaction_features(
        warehouse,
        labelled_df.withColumnRenamed("is_flagged", "label"),
        bursts_df,
        "label",
    )
    model = fit_classifier(train_df, TRANSACTION_FEATURES)
    replace_table(model.as_table(spark), output_folder, FLAG_MODEL_TABLE)
    return _predict_flag_scores(warehouse, model, bursts_df, train_before)


def score_transactions(
    spark: SparkSession, source: Source, model_folder: Location, since: date
) -> DataFrame:
    """Score transactions from ``since`` onward with a saved model. The source should include the prior four weeks."""
    warehouse = Warehouse(spark, source)
    model = Classifier.from_table(
        spark.read.parquet(table_path(model_folder, FLAG_MODEL_TABLE))
    )
    return _predict_flag_scores(
        warehouse, model, find_burst_days(warehouse.transactions), since
    )


def fraud_type_model(
    spark: SparkSession, source: Source, *, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the fraud type of flagged transactions, for routing later, undated and unlabelled cases.

    The model trains on labelled cases before ``train_before`` and assigns all others a type seen in training.
    """
    warehouse = Warehouse(spark, source)
    in_training = false_if_null(
        _dated_before(train_before) & all_not_null("fraud_type")
    )
    flagged_df = warehouse.transactions.filter(is_flagged()).withColumn(
        "in_training", in_training
    )
    passthrough_cols = (*ID_COLUMNS, "fraud_type")
    bursts_df = find_burst_days(warehouse.transactions)
    features_df = materialize_temp(
        transaction_features(
            warehouse, flagged_df, bursts_df, *passthrough_cols, "in_training"
        )
    )
    train_df = features_df.filter("in_training")
    scoring_df = features_df.filter("NOT in_training")

    indexer = StringIndexer(
        inputCol="fraud_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if len(indexer.labels) < 2:
        return scoring_df.select(
            *passthrough_cols,
            lit(next(iter(indexer.labels), None)).cast("string").alias("predicted_type")
        )
    model = fit_classifier(indexer.transform(train_df), TRANSACTION_FEATURES)
    return scoring_df.select(
        *passthrough_cols, lit(indexer.labels)[model.label()].alias("predicted_type")
    )


def fraud_target_model(
    spark: SparkSession, source: Source, *, folds: int = 3
) -> DataFrame:
    """Predict which customers are fraud targets from their behaviour, as a challenger to the rule-based score.

    Every known customer gets an out-of-fold probability, from a model that used neither that customer's label nor
    any transaction flag.
    """
    warehouse = Warehouse(spark, source)
    features_df = warehouse.fraud_targets.join(
        customer_features(warehouse), "customer_key", "left"
    )
    return cross_fitted_scores(
        features_df, "customer_key", "is_fraud_target", CUSTOMER_FEATURES, folds
    )


def shell_merchant_model(
    spark: SparkSession, source: Source, *, folds: int = 3
) -> DataFrame:
    """Detect unidentified shell merchants from the payment patterns of known ones.

    Every merchant with transactions gets an out-of-fold probability, from a model that used neither its label nor
    any transaction flag. Merchants with a high ``score`` and a 0 or null label are candidates for review.
    """
    warehouse = Warehouse(spark, source)
    features_df = merchant_features(warehouse).join(
        warehouse.shell_marks, "merchant_key", "left"
    )
    return cross_fitted_scores(
        features_df, "merchant_key", "is_shell_merchant", MERCHANT_FEATURES, folds
    )


def learned_score_weights(
    spark: SparkSession,
    source: Source,
    *,
    penalty: float = 0.005,
    watchlist: Location | None = None
) -> DataFrame:
    """Fit weights for the watchlist's five signals against known fraud targets, to validate the manually set points.

    The fit minimises the mean log loss plus ``penalty`` times the squared weights. Equal weights would mean that
    the scorecard's points are in the right proportions. The points are read from the folder ``watchlist``, if given.
    """
    warehouse = Warehouse(spark, source)
    labels_df = warehouse.fraud_targets.filter(all_not_null("is_fraud_target")).toDF(
        "customer_key", "label"
    )
    train_df = (
        get_scored_customers(warehouse, stored=watchlist)
        .join(labels_df, "customer_key")
        .select("label", *POINTS)
    )
    weight_rows = []
    with training_set(deduplicate_with_counts(train_df)) as weighted_df:
        num_examples, num_classes = weighted_df.agg(
            F.sum("copies"), count_distinct("label")
        ).first()
        if num_classes == 2:
            regression = LogisticRegression(
                weightCol="copies",
                regParam=2 * penalty,
                standardization=False,
                tol=1e-12,
                maxIter=UNLIMITED_ITERATIONS,
            )
            model = regression.fit(
                VectorAssembler(inputCols=list(POINTS), outputCol="features").transform(
                    weighted_df
                )
            )
            weights = {
                "intercept": model.intercept,
                **dict(zip(POINTS, model.coefficients.toArray(), strict=True)),
            }
            weight_rows = [
                (term, float(weight), num_examples) for term, weight in weights.items()
            ]
    return literal_rows(
        spark, weight_rows, "term string, weight double, examples bigint"
    )
