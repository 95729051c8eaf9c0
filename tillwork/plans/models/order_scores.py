"""Predict an order's time to bill and tampering risk from features available when it is taken."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import truncate_to_day, iso_weekday
from tillwork.operators.joins import flag_key_exists, isolated_lookup
from tillwork.plans.revenue.visits import get_visits
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.scratch import materialize

# Added to the wait before the log transform, so that instant bills do not dominate the fit.
_WAIT_OFFSET_SECONDS = 300
# Prior strength: the expected case count at which a feature value's tampering rate and the base rate have equal weight.
_PRIOR_CASES = 3.0


def predict_time_to_bill(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2024, 3, 1),
    max_seconds: int = 21_600,
) -> DataFrame:
    """Return the predicted and actual time to bill for each order on or after ``cutoff``.

    Waits above ``max_seconds`` indicate forgotten bills rather than real visits and are excluded. The model is a
    ridge regression of the log-transformed wait on the order's size, hour and weekday.
    """
    db = open_database(spark, source)
    log_lines = F.log1p("lines")
    features = F.array(
        log_lines,
        F.greatest(log_lines - 1, F.lit(0.0)),
        F.greatest(log_lines - 3, F.lit(0.0)),
        F.log1p("portions"),
        *(F.expr(f"CAST(hour = {hour} AS DOUBLE)") for hour in range(24)),
        *(F.expr(f"CAST(weekday = {weekday} AS DOUBLE)") for weekday in range(1, 8)),
    )
    visits = materialize(
        _with_features(
            db, get_visits(db).filter(F.col("wait") <= max_seconds), cutoff
        ).select("order_id", "wait", "is_past", "lines", "portions", "hour", "weekday")
    ).withColumns(
        {
            "features": array_to_vector(features),
            "label": F.log(F.col("wait") + _WAIT_OFFSET_SECONDS),
        }
    )
    train = visits.filter("is_past")
    test = visits.filter("NOT is_past")
    if train.isEmpty():
        predictions = test.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=1e-4, solver="normal").fit(train).transform(test)
        )
    seconds = F.least(
        F.greatest(F.exp("prediction") - _WAIT_OFFSET_SECONDS, F.lit(0.0)),
        F.lit(float(max_seconds)),
    )
    return predictions.select(
        "order_id",
        F.col("wait").alias("actual_seconds"),
        seconds.alias("predicted_seconds"),
    )


def score_tampering_risk(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Estimate the probability of an edit attempt for each billed order on or after ``cutoff``.

    The model is naive Bayes over the order's waiter, card, hour and size, with each rate shrunk towards
    the base rate. A waiter or card unseen in training adds no evidence. ``tampered`` is the ground-truth label.
    """
    db = open_database(spark, source)
    feature_columns = ("waiter", "discount", "hour", "size_band")
    edited_ids = (
        db.changes.filter(F.col("op") == "update").select("order_id").distinct()
    )
    billed = _with_features(
        db,
        db.orders.filter(db.rules.is_billed() & F.col("order_date").isNotNull()),
        cutoff,
    )
    orders = materialize(
        flag_key_exists(billed, "order_id", edited_ids, "tampered")
        .withColumn("size_band", F.floor(2 * F.log1p("lines")))
        .select("order_id", "tampered", "is_past", *feature_columns)
    )
    train = orders.filter("is_past")
    base_rate = train.agg((F.count_if("tampered") + 1) / (F.count("*") + 2)).first()[0]
    smoothed_rate = (F.count_if("tampered") + _PRIOR_CASES) / (
        F.count("*") + _PRIOR_CASES / base_rate
    )
    evidence = materialize(
        train.select(
            "tampered", F.posexplode(F.array(*feature_columns)).alias("trait", "value")
        )
        .groupBy("trait", "value")
        .agg((_log_odds(smoothed_rate) - _log_odds(F.lit(base_rate))).alias("evidence"))
    )

    scored = orders.filter("NOT is_past").withColumn(
        "log_odds", _log_odds(F.lit(base_rate))
    )
    for index, feature in enumerate(feature_columns):
        weights = evidence.filter(F.col("trait") == index).select(
            F.col("value").alias(feature), "evidence"
        )
        scored = (
            isolated_lookup(scored, weights, feature, "left", match_nulls=True)
            .withColumn(
                "log_odds", F.col("log_odds") + F.coalesce("evidence", F.lit(0.0))
            )
            .drop("evidence")
        )
    return scored.select(
        "order_id", "tampered", (1 / (1 + F.exp(-F.col("log_odds")))).alias("risk")
    )


def _with_features(db: Database, orders: DataFrame, cutoff: date) -> DataFrame:
    order_sizes = db.lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum(F.greatest("qty", F.lit(0))).alias("portions"),
    )
    return (
        orders.join(order_sizes, "order_id", "left")
        .fillna(0, ["lines", "portions"])
        .withColumns(
            {"hour": F.hour("order_date"), "weekday": iso_weekday("order_date")}
        )
        .withColumn("is_past", truncate_to_day("order_date") < cutoff)
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
