"""Forecast dish demand, in portions, for purchasing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import truncate_to_day
from tillwork.operators.joins import lookup
from tillwork.sources.database import Source, open_database
from tillwork.sources.scratch import materialize

# Weight of each week relative to the following week.
_WEEKLY_DECAY_FACTOR = 0.9
# Prior strength: the decay-weighted portions sold at which a dish's weekday pattern and the chain's have equal weight.
_PATTERN_PORTIONS = 500.0


def forecast_meal_demand(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2024, 4, 3),
    days: int = 28,
) -> DataFrame:
    """Forecast the daily portions of every dish for ``days`` days from ``first_day``.

    The forecast is the dish's exponentially smoothed weekly demand, distributed by its day-of-week
    seasonality blended with the chain's. The result also includes the ``actual`` portions and a seasonal
    naive ``baseline``: the portions sold on the same weekday in the last week before ``first_day``.
    """
    db = open_database(spark, source)
    order_offsets = db.orders.filter(
        truncate_to_day("order_date") < first_day + timedelta(days)
    ).select(
        "order_id",
        F.datediff(truncate_to_day("order_date"), F.lit(first_day)).alias("offset"),
    )
    daily_demand = materialize(
        lookup(db.lines.filter(F.col("qty") > 0), order_offsets, "order_id")
        .groupBy("meal_id", "offset")
        .agg(F.sum("qty").alias("actual"))
    )
    weekday = F.pmod("offset", F.lit(7))
    forecasts = _forecast_by_weekday(
        daily_demand.filter(F.col("offset") < 0).withColumn("weekday", weekday)
    )
    return (
        db.meals.select(
            "meal_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset")
        )
        .withColumns(
            {"weekday": weekday, "forecast_day": F.date_add(F.lit(first_day), "offset")}
        )
        .join(daily_demand, ["meal_id", "offset"], "left")
        .join(forecasts, ["meal_id", "weekday"], "left")
        .fillna(0)
        .select("meal_id", "forecast_day", "actual", "baseline", "forecast")
    )


def _forecast_by_weekday(history: DataFrame) -> DataFrame:
    """Compute the ``forecast`` and ``baseline`` for all seven weekdays for each dish with sales history."""
    weeks_ago = F.floor((-1 - F.col("offset")) / 7)
    # Decimal weights make the sums independent of row order, so the forecast is exactly reproducible.
    weighted_qty = F.col("actual") * F.pow(F.lit(_WEEKLY_DECAY_FACTOR), weeks_ago).cast(
        "decimal(7,6)"
    )
    weekday_totals = _sum_by_weekday(weighted_qty).cast("array<double>")
    demand_aggs = [
        F.sum(weighted_qty).cast("double").alias("sold"),
        weekday_totals.alias("pattern"),
    ]
    effective_weeks = (1 - F.pow(F.lit(_WEEKLY_DECAY_FACTOR), F.max(weeks_ago) + 1)) / (
        1 - _WEEKLY_DECAY_FACTOR
    )

    weekday, sold = F.col("weekday"), F.col("sold")
    chain_share = F.try_divide(F.col("chain.pattern")[weekday], "chain.sold")
    smoothed_share = (F.col("pattern")[weekday] + _PATTERN_PORTIONS * chain_share) / (
        sold + _PATTERN_PORTIONS
    )
    return (
        history.groupBy("meal_id")
        .agg(
            *demand_aggs,
            _sum_by_weekday(F.when(weeks_ago == 0, F.col("actual")).otherwise(0)).alias(
                "last_week"
            )
        )
        .select("*", F.posexplode("last_week").alias("weekday", "baseline"))
        .withColumn(
            "chain",
            history.agg(
                F.struct(*demand_aggs, effective_weeks.alias("weeks"))
            ).scalar(),
        )
        .select(
            "meal_id",
            "weekday",
            "baseline",
            (sold / F.col("chain.weeks") * smoothed_share).alias("forecast"),
        )
    )


def _sum_by_weekday(value: Column) -> Column:
    """Sum ``value`` per weekday into a seven-element array."""
    return F.array(
        *(
            F.sum(F.when(F.col("weekday") == day, value).otherwise(0))
            for day in range(7)
        )
    )
