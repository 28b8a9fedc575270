"""Unsupervised models: customer clustering, anomaly scoring and daily activity forecasting."""

from datetime import date
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    log,
    percentile,
    stddev_pop,
    try_divide,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from riskloom import policy
from riskloom.functions.exact import zero_if_null
from riskloom.functions.measures import false_if_null, all_not_null, row_count
from riskloom.models.features import compute_daily_velocity, log2_band, with_burst_band
from riskloom.models.training import UNLIMITED_ITERATIONS, training_set
from riskloom.operators.joins import look_up
from riskloom.operators.rows import deduplicate_with_counts, literal_rows
from riskloom.operators.skew import HotKeys, is_hot_key_candidate
from riskloom.session import run_concurrently
from riskloom.sources.storage import materialize_temp
from riskloom.sources.warehouse import Source, Warehouse

# Grid cell width in standard deviations. Customers in the same cell are aggregated into one weighted k-means point.
CELL_WIDTH = 0.02

FORECAST_FROM = date(2024, 8, 1)
LEVEL_DAYS = 28
WEEKDAY_WEEKS = 20


def _compute_behaviour_shares(warehouse: Warehouse) -> DataFrame:
    columns = [
        "customer_key",
        "merchant_key",
        "location_key",
        "is_off_hours",
        "transaction_date",
    ]
    enriched = look_up(
        warehouse.transactions.filter(all_not_null("customer_key")).select(columns),
        merchant_key=warehouse.shell_merchants,
        location_key=warehouse.high_risk_locations,
    )
    conditions = {
        "off_hours_share": col("is_off_hours") == 1,
        "shell_share": col("is_shell"),
        "high_risk_share": col("is_high_risk"),
        "late_share": col("transaction_date") >= policy.CUTOFF,
    }
    return enriched.groupBy("customer_key").agg(
        *[
            avg(false_if_null(cond).cast("int")).alias(name)
            for name, cond in conditions.items()
        ]
    )


def _fit_best_k_means(grid_cells: DataFrame, clusters: int, starts: int) -> KMeansModel:
    """Fit k-means with ``starts`` different seeds and return the model with the lowest training cost.

    A single run often places most centroids on the few risky customers and leaves everyone else in one cluster.
    """
    with training_set(grid_cells) as train_df:
        points = train_df.withColumn("features", array_to_vector(col("centre")))

        def fit(seed: int) -> KMeansModel:
            k_means = KMeans(
                k=clusters,
                weightCol="customers",
                predictionCol="cluster",
                seed=seed,
                tol=0.002,
            )
            return k_means.setMaxIter(UNLIMITED_ITERATIONS).fit(points)

        models = run_concurrently(grid_cells.sparkSession, fit, range(starts))
    return min(models, key=lambda model: model.summary.trainingCost)


def customer_behaviour_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 6, starts: int = 4
) -> DataFrame:
    """Cluster customers into peer groups by risk behaviour.

    Runs k-means on four standardised features: the share of a customer's transactions in off hours, at shell
    merchants, at high-risk locations and on or after the cutoff. Cluster IDs are arbitrary.
    """
    customers = materialize_temp(_compute_behaviour_shares(Warehouse(spark, source)))
    share_cols = customers.columns[1:]
    stddevs = customers.agg(
        *[when(F.min(name) < F.max(name), stddev_pop(name)) for name in share_cols]
    ).first()
    scaled = [
        col(name) / stddev
        for name, stddev in zip(share_cols, stddevs, strict=True)
        if stddev
    ]
    if not scaled:
        return customers.withColumn("cluster", lit(0))

    grid_cells = customers.groupBy(
        array([floor(value / CELL_WIDTH) for value in scaled]).alias("cell")
    ).agg(
        array([F.round(avg(value), 9) for value in scaled]).alias("centre"),
        row_count().alias("customers"),
    )
    model = _fit_best_k_means(grid_cells, clusters, starts)
    return model.transform(
        customers.withColumn("features", array_to_vector(array(scaled)))
    ).drop("features")


def _find_burst_or_hot_days(transactions: DataFrame) -> DataFrame:
    """Filter :func:`riskloom.models.features.compute_daily_velocity` to burst days and hot key candidates."""
    return compute_daily_velocity(transactions).filter(
        (col("burst_band") > 0) | is_hot_key_candidate(col("transactions"))
    )


def transaction_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an unsupervised anomaly score for every transaction, to surface fraud that no rule covers.

    The score is the sum of the negative log frequencies of the transaction's amount band, hour, location and burst
    band. This is the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012).
    """
    transactions = Warehouse(spark, source).transactions
    # Hashing maps null to its own non-null value, which makes the joins null-safe.
    features = {
        "amount": log2_band("amount_usd"),
        "hour": "transaction_hour",
        "location": "location_key",
    }
    hashed = [xxhash64(feature).alias(name) for name, feature in features.items()]
    unpivoted = deduplicate_with_counts(transactions.select(hashed)).unpivot(
        "copies", list(features), "trait", "value"
    )
    histograms = materialize_temp(
        unpivoted.groupBy("trait", "value").agg(F.sum("copies").alias("copies"))
    )
    total_rows = histograms.agg(zero_if_null(F.sum("copies"))).first()[0] // len(
        features
    )
    frequencies = {
        name: histograms.filter(col("trait") == name).select("value", "copies")
        for name in features
    }

    # The daily counts provide both the burst histogram and the hot keys for the only join that needs a shuffle.
    customer_days = materialize_temp(_find_burst_or_hot_days(transactions))
    bursts = customer_days.filter("burst_band > 0")
    band_counts = dict(
        bursts.groupBy("burst_band").agg(F.sum("transactions")).collect()
    )
    band_counts[0] = total_rows - sum(band_counts.values())
    frequencies["burst_band"] = literal_rows(
        spark, list(band_counts.items()), "value int, copies bigint"
    )
    hot_keys = HotKeys.from_counts(
        customer_days, "customer_day", "transactions", total_rows
    )

    output_cols = ["transaction_key", "transaction_id", "is_flagged"]
    features_df = transactions.select(
        *output_cols, "customer_key", "transaction_date", *hashed
    )
    score_lookups = {
        name: counts.select(
            col("value").alias(name),
            log(try_divide(lit(total_rows), "copies")).alias(f"{name}_nats"),
        )
        for name, counts in frequencies.items()
    }
    scored = look_up(
        with_burst_band(features_df, bursts.drop("transactions"), hot_keys),
        **score_lookups,
    )
    return scored.select(
        *output_cols,
        reduce(add, [col(f"{name}_nats") for name in score_lookups]).alias(
            "anomaly_score"
        ),
    )


def daily_activity_forecast(
    spark: SparkSession, source: Source, *, since: date = FORECAST_FROM
) -> DataFrame:
    """Forecast each channel's daily transaction count, so that weekly seasonality is not mistaken for a spike.

    The forecast is the channel's recent level times its seasonal factor for that weekday, both computed from earlier
    days only. Both are rolling medians, so a real spike does not inflate later forecasts.
    """
    daily_counts = (
        Warehouse(spark, source)
        .transactions.filter(all_not_null("channel", "transaction_date"))
        .groupBy("channel", "transaction_date")
        .agg(row_count().alias("actual_transactions"))
    )
    daily_counts = materialize_temp(daily_counts)
    observed_dates = daily_counts.agg(collect_set("transaction_date")).scalar()
    filled_counts = (
        daily_counts.select("channel")
        .distinct()
        .withColumn("transaction_date", observed_dates)
        .withColumn("transaction_date", explode("transaction_date"))
        .join(daily_counts, ["channel", "transaction_date"], "left")
        .withColumn("actual_transactions", zero_if_null("actual_transactions"))
    )

    epoch_day = unix_date("transaction_date")
    level_window = (
        Window.partitionBy("channel").orderBy(epoch_day).rangeBetween(-LEVEL_DAYS, -1)
    )
    weekday_window = Window.partitionBy("channel", weekday("transaction_date")).orderBy(
        epoch_day
    )
    weekday_factor = percentile(try_divide("actual_transactions", "level"), 0.5).over(
        weekday_window.rangeBetween(-7 * WEEKDAY_WEEKS, -1)
    )
    return (
        filled_counts.withColumn(
            "level", percentile("actual_transactions", 0.5).over(level_window)
        )
        .withColumn(
            "expected_transactions",
            zero_if_null("level") * coalesce(weekday_factor, lit(1)),
        )
        .filter(col("transaction_date") >= since)
        .drop("level")
    )
