"""Tests that models outperform naive baselines on held-out orders and have no target leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_table, expected_table
from tests.tables import NOON, bistro, collect_rows
from tillwork import Database
from tillwork.plans.models.demand import forecast_meal_demand
from tillwork.plans.models.order_scores import (
    predict_time_to_bill,
    score_tampering_risk,
)
from tillwork.plans.models.segments import segment_orders
from tillwork.plans.models.suggestions import recommend_meals, recommend_dishes

CUTOFF = datetime(2024, 3, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_root):
    return data_root / request.param


@pytest.fixture
def db(spark, awkward_dir):
    return Database.from_folders(spark, awkward_dir)


def validate_against_sql(result_df: DataFrame, query_name: str, folder) -> pd.DataFrame:
    """Check the model-independent columns against the reference SQL and return ``result_df`` as a pandas DataFrame."""
    actual = result_df.toArrow()
    expected = expected_table(query_name, folder)
    assert_same_table(actual.select(expected.column_names), expected)
    return actual.to_pandas()


@pytest.mark.parametrize(
    ("job", "facts"),
    [
        (forecast_meal_demand, "actual_and_baseline_portions"),
        (score_tampering_risk, "tampered_orders"),
        (segment_orders, "order_measures"),
    ],
)
def test_predictions_are_finite_for_edge_case_rows(spark, awkward_dir, job, facts):
    assert np.isfinite(
        validate_against_sql(job(spark, awkward_dir), facts, awkward_dir).iloc[:, -1]
    ).all()


def test_forecast_outperforms_last_week_baseline(spark, sample):
    result = validate_against_sql(
        forecast_meal_demand(spark, sample), "actual_and_baseline_portions", sample
    )
    assert ((result.forecast - result.actual) ** 2).sum() < 0.8 * (
        (result.baseline - result.actual) ** 2
    ).sum()


def test_forecast_has_no_leakage_from_forecast_period(spark, db):
    train_db = db.replace(guest_orders=db.orders.where("order_date < '2024-04-03'"))
    with_holdout, without_holdout = (
        sorted(collect_rows(forecast_meal_demand(spark, input_db)))
        for input_db in (db, train_db)
    )
    assert [row[4] for row in with_holdout] == pytest.approx(
        [row[4] for row in without_holdout]
    )
    assert all(0 <= row[4] < float("inf") for row in with_holdout) and any(
        row[2] for row in with_holdout
    )


def test_recommendations_outperform_popularity_baseline(spark, sample):
    sales_counts = Counter()
    baskets = defaultdict(list)
    for row in expected_table("order_baskets", sample).drop_null().to_pylist():
        if row["order_date"] < CUTOFF:
            sales_counts[row["meal_id"]] += 1
        else:
            baskets[row["order_id"]].append(row["meal_id"])
    best_sellers = sorted(sales_counts, key=lambda meal: (-sales_counts[meal], meal))

    result = collect_rows(recommend_meals(spark, sample))
    assert sorted(row[0] for row in result) == sorted(
        order for order, meals in baskets.items() if len(meals) > 1
    )
    baseline_hits = 0
    for order_id, held_out, recommendations, hit in result:
        input_meals = sorted(baskets[order_id])
        assert held_out == input_meals.pop(order_id % len(input_meals))
        assert len(set(recommendations) - set(input_meals)) == len(
            recommendations
        ) == 10 and hit == (held_out in recommendations)
        baseline_hits += (
            held_out
            in [
                meal
                for meal in best_sellers[: 10 + len(input_meals)]
                if meal not in input_meals
            ][:10]
        )
    assert sum(row[3] for row in result) > 2 * baseline_hits


def test_recommendations_rank_by_neighbour_votes_then_popularity(spark):
    history_df = spark.sql(
        "VALUES array(1L, 2), array(1, 2), array(1, 3), array(4), array(4), array(4) AS past (items)"
    )
    baskets_df = spark.sql(
        "VALUES (1, array(1L)), (2, array(5)), (3, array(1, 2, 3, 4, 5)) AS now (order_id, items)"
    )
    recommendations_df = recommend_dishes(
        baskets_df, history_df, spark.range(1, 6), count=3, neighbours=1
    )
    assert dict(collect_rows(recommendations_df, "order_id", "suggestions")) == {
        1: [2, 4, 3],
        2: [1, 4, 2],
        3: [],
    }


def test_time_to_bill_outperforms_median_baseline(spark, sample):
    visits = expected_table("order_visits", sample).to_pandas().query("wait <= 21600")
    train = visits[visits.order_date < CUTOFF]
    holdout = visits[visits.order_date >= CUTOFF]
    result = predict_time_to_bill(spark, sample).toArrow().to_pandas()
    assert sorted(zip(result.order_id, result.actual_seconds)) == sorted(
        zip(holdout.order_id, holdout.wait)
    )
    mae = (result.predicted_seconds - result.actual_seconds).abs().mean()
    assert mae < 0.6 * (holdout.wait - train.wait.median()).abs().mean()


def test_time_to_bill_has_no_leakage_from_holdout_bills(spark, db):
    billed_orders_df = db.bills.join(db.orders, "order_id")
    predictions = []
    for minutes in (5, 200):
        delay = F.expr(
            f"make_dt_interval(0, 0, if(order_date < '2024-03-01', abs(bill_id), {minutes}))"
        )
        bills_df = billed_orders_df.withColumn("date_paid", F.col("order_date") + delay)
        predicted_df = predict_time_to_bill(spark, db.replace(bills=bills_df))
        predictions.append(
            dict(collect_rows(predicted_df, "order_id", "predicted_seconds"))
        )
    assert (
        predictions[0] == pytest.approx(predictions[1])
        and min(predictions[0].values()) >= 0
    )


def test_tampered_orders_score_higher(spark, sample):
    result = validate_against_sql(
        score_tampering_risk(spark, sample), "tampered_orders", sample
    )
    score_diffs = np.subtract.outer(
        result.risk[result.tampered].to_numpy(),
        result.risk[~result.tampered].to_numpy(),
    )
    assert (
        result.risk.between(0, 1).all() and (np.sign(score_diffs).mean() + 1) / 2 > 0.65
    )


def test_risk_has_no_leakage_from_commands_on_scored_orders(spark, db):
    train_changes_df = db.changes.join(
        db.orders.where("order_date < '2024-03-01'"), "order_id", "left_semi"
    )
    with_holdout_df, without_holdout_df = (
        score_tampering_risk(spark, input_db)
        for input_db in (db, db.replace(order_changes=train_changes_df))
    )
    assert dict(collect_rows(with_holdout_df, "order_id", "risk")) == pytest.approx(
        dict(collect_rows(without_holdout_df, "order_id", "risk"))
    )


def test_segmentation_converges_to_compact_clusters(spark, sample):
    result = validate_against_sql(
        segment_orders(spark, sample), "order_measures", sample
    )
    avg_price = result.gross.astype(float) / result.portions
    features = np.column_stack(
        [np.log(result.portions), np.log(avg_price), result.order_hour]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() > 0.98
    assert (
        squared_distances[np.arange(len(features)), result.segment].sum()
        < 0.45 * (features**2).sum()
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    assert collect_rows(segment_orders(spark, bistro(spark))) == [(7, 2, 200, 12, 0)]
    orders = [(order_id, 1, NOON, 1, "open") for order_id in range(3)]
    db = bistro(
        spark, guest_orders=orders, orders_details=[(0, 1, 1), (1, 1, 1), (2, 1, 5)]
    )
    segments = dict(collect_rows(segment_orders(spark, db), "order_id", "segment"))
    assert segments[0] == segments[1] != segments[2]
