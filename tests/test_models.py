"""Tests for model accuracy on held-out data and for label leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from riskloom.models import supervised, training, unsupervised
from riskloom.models.features import find_burst_days
from riskloom.plans.statements import load_statement
from riskloom.sources.schemas import WAREHOUSE_TABLES
from riskloom.sources.warehouse import Warehouse
from tests.builders import EARLY, make_payments, read_rows
from tests.comparison import assert_same_rows, records, run_sql, values

AUGUST = date(2024, 8, 1)


def area_under_roc(result, label_col: str, score_col: str) -> float:
    pdf = pd.DataFrame(records(result)).query(f"{label_col} in (0, 1)")
    ranks = pdf[score_col].rank()
    is_positive = pdf[label_col] == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def override_columns(spark, source_dir, **overrides: dict[str, str]) -> dict:
    """Return the source tables with the given columns replaced by SQL expressions."""
    tables = {
        name: Warehouse(spark, source_dir).table(name) for name in WAREHOUSE_TABLES
    }
    for name, columns in overrides.items():
        tables[name] = tables[name].withColumns(
            {column: expr(sql) for column, sql in columns.items()}
        )
    return tables


def test_flag_model_is_accurate_reusable_and_has_no_label_leakage(
    spark, sample, tmp_path
):
    scores = records(supervised.transaction_flag_model(spark, sample, tmp_path))
    assert area_under_roc(scores, "is_flagged", "score") >= 0.95

    assert_same_rows(
        supervised.score_transactions(spark, sample, tmp_path, AUGUST), scores
    )

    flag_holdout_expr = f"if(transaction_date < '{AUGUST}', is_flagged, 1)"
    label_overrides = {
        "is_flagged": flag_holdout_expr,
        "fraud_type": "'x'",
        "status": "'y'",
    }
    source = override_columns(
        spark,
        sample,
        fact_transactions=label_overrides,
        dim_customer={"is_fraud_target": "1"},
    )
    rerun_df = supervised.transaction_flag_model(spark, source)
    assert Counter(values(rerun_df, "transaction_key", "score")) == Counter(
        values(scores, "transaction_key", "score")
    )


def test_flag_model_scores_each_holdout_or_undated_row_once(spark, awkward):
    scores = records(supervised.transaction_flag_model(spark, awkward))
    holdout = [
        row
        for row in read_rows(awkward, "fact_transactions")
        if (row["transaction_date"] or AUGUST) >= AUGUST
    ]
    passthrough_cols = ("transaction_key", "transaction_id", "is_flagged")
    assert Counter(values(scores, *passthrough_cols)) == Counter(
        values(holdout, *passthrough_cols)
    )
    assert all(0 <= score <= 1 for score in values(scores, "score"))


@pytest.mark.parametrize("history", [0, 5])
def test_flag_model_returns_constant_score_without_both_classes(
    spark, make_source, history
):
    rows = make_payments(history, transaction_date=EARLY, is_flagged=1, amount_usd="5")
    rows += [{"amount_usd": "5"}, {"channel": "Web"}]
    assert values(
        supervised.transaction_flag_model(spark, make_source(fact_transactions=rows)),
        "score",
    ) == [0.5, 0.5]


def test_flag_model_learns_rare_shell_feature_with_high_cardinality_channel(
    spark, make_source, tmp_path, monkeypatch
):
    models = []
    original_fit = training.LogisticRegression.fit
    monkeypatch.setattr(
        training.LogisticRegression,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[-1],
    )
    rows = [
        {"channel": f"web {n % 2_000}", "transaction_date": EARLY, "is_flagged": 0}
        for n in range(12_000)
    ]
    rows += make_payments(
        5, merchant_key=1, channel="web 1", transaction_date=EARLY, is_flagged=1
    )
    rows += [
        {"transaction_key": key, "merchant_key": key, "channel": "web 1"}
        for key in (1, 2)
    ]
    source = make_source(
        fact_transactions=rows,
        dim_merchant=[{"merchant_key": 1, "is_shell_merchant": 1}],
    )

    scores = dict(
        values(
            supervised.transaction_flag_model(spark, source, tmp_path),
            "transaction_key",
            "score",
        )
    )
    assert scores[1] > 0.5 > 10 * scores[2]
    (model,) = models
    *_, previous_loss, final_loss = model.summary.objectiveHistory
    assert (
        model.summary.totalIterations < model.getMaxIter()
        and previous_loss - final_loss < training.TOLERANCE
    )


def test_burst_baseline_spans_28_days_and_includes_single_transaction_days(
    spark, make_source
):
    """Customer 1 averages (27 + 29) / 28 = 2 per day. Customer 2's spike is a day before the window, so it averages 1."""
    rows = []
    for customer, spike_offset in ((1, 28), (2, 29)):
        for offset, count in {
            0: 4,
            spike_offset: 29,
            **dict.fromkeys(range(1, 28), 1),
        }.items():
            rows += make_payments(
                count,
                customer_key=customer,
                transaction_date=AUGUST - timedelta(days=offset),
            )
    bursts_df = find_burst_days(
        Warehouse(spark, make_source(fact_transactions=rows)).transactions
    )
    target_day_df = bursts_df.select("customer_day.*", "burst_band").where(
        col("transaction_date") == AUGUST
    )
    assert sorted(values(target_day_df, "customer_key", "burst_band")) == [
        (1, 1),
        (2, 2),
    ]


def test_type_model_is_accurate_and_has_no_label_leakage(spark, sample):
    predictions = records(supervised.fraud_type_model(spark, sample))
    flagged = [
        row for row in read_rows(sample, "fact_transactions") if row["is_flagged"] == 1
    ]
    rows_to_score = [
        row
        for row in flagged
        if not row["fraud_type"] or (row["transaction_date"] or AUGUST) >= AUGUST
    ]
    passthrough_cols = ("transaction_key", "fraud_type")
    assert Counter(values(predictions, *passthrough_cols)) == Counter(
        values(rows_to_score, *passthrough_cols)
    )
    assert (
        np.mean(
            [
                row["predicted_type"] == row["fraud_type"]
                for row in predictions
                if row["fraud_type"]
            ]
        )
        >= 0.75
    )

    label_overrides = {
        "fraud_type": f"if(transaction_date < '{AUGUST}', fraud_type, 'Unheard of')"
    }
    rerun_df = supervised.fraud_type_model(
        spark, override_columns(spark, sample, fact_transactions=label_overrides)
    )
    prediction_cols = ("transaction_key", "predicted_type")
    assert Counter(values(rerun_df, *prediction_cols)) == Counter(
        values(predictions, *prediction_cols)
    )


@pytest.mark.parametrize("only_type", [None, "Takeover"])
def test_type_model_with_at_most_one_known_type(spark, make_source, only_type):
    rows = make_payments(is_flagged=1, transaction_date=EARLY, fraud_type=only_type)
    rows += make_payments(is_flagged=1, fraud_type="New")
    predictions_df = supervised.fraud_type_model(
        spark, make_source(fact_transactions=rows)
    )
    assert set(values(predictions_df, "predicted_type")) == {only_type}


def test_target_model_is_accurate_and_has_no_label_leakage(spark, sample):
    scores = records(supervised.fraud_target_model(spark, sample))
    keys = set(values(read_rows(sample, "dim_customer"), "customer_key")) - {None}
    assert sorted(values(scores, "customer_key")) == sorted(keys)
    assert area_under_roc(scores, "is_fraud_target", "score") >= 0.85

    target = next(row for row in scores if row["is_fraud_target"] == 1)
    source = override_columns(
        spark,
        sample,
        dim_customer={
            "is_fraud_target": f"if(customer_key = {target['customer_key']}, 0, is_fraud_target)"
        },
        fact_transactions={"is_flagged": "0", "fraud_type": "'x'"},
    )
    rerun_scores = dict(
        values(supervised.fraud_target_model(spark, source), "customer_key", "score")
    )
    assert rerun_scores[target["customer_key"]] == target["score"]


def test_target_model_returns_constant_score_without_both_classes(spark, make_source):
    labels = [(1, 0), (1, 2), (2, None), (None, 1)]
    customers = [
        {"customer_key": key, "is_fraud_target": label} for key, label in labels
    ]
    source = make_source(
        dim_customer=customers, fact_transactions=make_payments(customer_key=1)
    )
    scores_df = supervised.fraud_target_model(spark, source)
    assert sorted(values(scores_df, "customer_key", "is_fraud_target", "score")) == [
        (1, 0, 0.5),
        (2, None, 0.5),
    ]


def test_shell_model_detects_shell_merchants_with_masked_labels(spark, sample):
    shell_keys = {
        row["merchant_key"]
        for row in read_rows(sample, "dim_merchant")
        if row["is_shell_merchant"] == 1
    }
    source = override_columns(
        spark,
        sample,
        dim_merchant={
            "is_shell_merchant": "if(merchant_key % 3 = 0, 0, is_shell_merchant)"
        },
        fact_transactions={"is_flagged": "0", "fraud_type": "'x'"},
    )
    scores = records(supervised.shell_merchant_model(spark, source))
    active_merchant_keys = set(
        values(read_rows(sample, "fact_transactions"), "merchant_key")
    ) - {None}
    assert sorted(values(scores, "merchant_key")) == sorted(active_merchant_keys)

    unlabelled = [
        row | {"hidden": int(row["merchant_key"] in shell_keys)}
        for row in scores
        if row["is_shell_merchant"] != 1
    ]
    assert area_under_roc(unlabelled, "hidden", "score") >= 0.9


@pytest.mark.parametrize("warehouse", ["sample", "awkward"])
def test_learned_weights_match_newtons_method_solution(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    actual = records(supervised.learned_score_weights(spark, source))
    labels_sql = """
        SELECT customer_key, max(is_fraud_target) AS label
        FROM dim_customer WHERE is_fraud_target IN (0, 1) GROUP BY customer_key
    """
    query = f"SELECT 1 AS intercept, * FROM ({load_statement('customer_watchlist')}) JOIN ({labels_sql}) USING (customer_key)"
    examples = run_sql(query, source).to_pandas()

    features = examples[values(actual, "term")].to_numpy(float)
    penalty = np.diag([0, *[0.01] * 5])
    weights = np.zeros(6)
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (predicted - examples["label"]) / len(features)
            + penalty @ weights
        )
        weights -= np.linalg.solve(
            (features.T * predicted * (1 - predicted)) @ features / len(features)
            + penalty,
            gradient,
        )
    assert values(actual, "weight") == pytest.approx(list(weights), rel=1e-3, abs=1e-5)
    assert set(values(actual, "examples")) == {len(examples)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_converged(spark, data_dir, scale):
    customers = pd.DataFrame(
        records(unsupervised.customer_behaviour_clusters(spark, data_dir / scale))
    )
    shares = customers.filter(like="_share")
    points = shares / shares.std()
    centroids = points.groupby(customers["cluster"]).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == list(range(6))
    assert (sq_distances.argmin(axis=1) == customers["cluster"]).mean() >= 0.97
    assert (
        sq_distances[customers.index, customers["cluster"]].sum()
        <= 0.40 * ((points - points.mean()) ** 2).sum().sum()
    )


def test_cluster_features_count_each_transaction_once(spark, awkward):
    shares_sql = f"""
        SELECT customer_key,
               count(*) FILTER (is_off_hours = 1) / count(*) AS off_hours_share,
               count(*) FILTER (is_shell) / count(*) AS shell_share,
               count(*) FILTER (is_high_risk) / count(*) AS high_risk_share,
               count(*) FILTER (transaction_date >= '2024-05-01') / count(*) AS late_share
        FROM ({load_statement("checked_transactions")}) WHERE customer_key IS NOT NULL GROUP BY customer_key
    """
    assert_same_rows(
        unsupervised.customer_behaviour_clusters(spark, awkward).drop("cluster"),
        run_sql(shares_sql, awkward),
    )


@pytest.mark.parametrize(("off_hours", "groups"), [([1, 1, 1], 1), ([0, 1, 1], 2)])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, make_source, off_hours, groups
):
    rows = [
        {"customer_key": key, "is_off_hours": flag}
        for key, flag in enumerate(off_hours)
    ]
    cluster_ids = values(
        unsupervised.customer_behaviour_clusters(
            spark, make_source(fact_transactions=rows)
        ),
        "cluster",
    )
    assert len(cluster_ids) == 3 and len(set(cluster_ids)) == groups


def test_anomaly_scores_detect_fraud_without_labels(spark, sample):
    scores = records(unsupervised.transaction_anomaly_scores(spark, sample))
    assert area_under_roc(scores, "is_flagged", "anomaly_score") >= 0.88

    source = override_columns(
        spark,
        sample,
        fact_transactions={"is_flagged": "0", "fraud_type": "'x'", "status": "'y'"},
    )
    score_cols = ("transaction_key", "anomaly_score")
    rerun_df = unsupervised.transaction_anomaly_scores(spark, source)
    assert Counter(values(rerun_df, *score_cols)) == Counter(
        values(scores, *score_cols)
    )


def test_every_row_gets_a_finite_anomaly_score(spark, awkward):
    scores = records(unsupervised.transaction_anomaly_scores(spark, awkward))
    passthrough_cols = ("transaction_key", "transaction_id", "is_flagged")
    assert Counter(values(scores, *passthrough_cols)) == Counter(
        values(read_rows(awkward, "fact_transactions"), *passthrough_cols)
    )
    assert np.isfinite(values(scores, "anomaly_score")).all()


def test_forecast_outperforms_seven_day_moving_average(spark, data_dir):
    source = data_dir / "sf0.1"
    count_rows = run_sql(
        "SELECT channel, transaction_date, count(*) AS n FROM fact_transactions GROUP BY ALL",
        source,
    )
    count_rows = values(count_rows, "channel", "transaction_date", "n")
    counts = Counter({row[:2]: row[2] for row in count_rows if None not in row})
    columns = (
        "channel",
        "transaction_date",
        "actual_transactions",
        "expected_transactions",
    )
    forecast = values(unsupervised.daily_activity_forecast(spark, source), *columns)

    channels, days = ({key[index] for key in counts} for index in (0, 1))
    actuals = [
        (channel, day, counts[channel, day])
        for channel in channels
        for day in days
        if day >= AUGUST
    ]
    assert sorted(row[:3] for row in forecast) == sorted(actuals)
    forecast_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in forecast
    )
    moving_average_error = sum(
        abs(
            actual
            - sum(
                counts[channel, day - timedelta(days=offset)] for offset in range(1, 8)
            )
            / 7
        )
        for channel, day, actual, _ in forecast
    )
    assert forecast_error <= 0.7 * moving_average_error


def test_forecast_has_no_lookahead_bias(spark, sample):
    cutoff = date(2024, 8, 20)
    source = override_columns(
        spark,
        sample,
        fact_transactions={
            "channel": f"if(transaction_date < '{cutoff}', channel, 'New')"
        },
    )
    original_df, rerun_df = (
        unsupervised.daily_activity_forecast(spark, tables)
        .where(col("transaction_date") <= cutoff)
        .drop("actual_transactions")
        for tables in (sample, source)
    )
    assert_same_rows(rerun_df.where("channel != 'New'"), original_df)
    assert set(values(rerun_df.where("channel = 'New'"), "expected_transactions")) == {
        0.0
    }


@pytest.mark.parametrize(
    "job",
    [
        supervised.fraud_target_model,
        supervised.shell_merchant_model,
        supervised.learned_score_weights,
        unsupervised.customer_behaviour_clusters,
        unsupervised.transaction_anomaly_scores,
        unsupervised.daily_activity_forecast,
    ],
)
def test_empty_input_returns_empty_result(spark, empty, job):
    assert records(job(spark, empty)) == []
