"""Upsert a price list into the meals table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.literals import parse_literal
from tillwork.operators.joins import isolated_lookup, union_all
from tillwork.operators.ordering import max_key, number_rows
from tillwork.plans.loading.staged import literal, get_well_formed_rows
from tillwork.sources.changes import Change, patch_option, write_changes
from tillwork.sources.database import Source
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import MEALS, PRICE
from tillwork.sources.scratch import materialize


def upsert_price_list(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Upsert staged meals by name, updating the prices of existing meals and inserting new ones.

    If a name appears more than once, its last price is used. Writes ``meals``, in full or as a ``patch``, and
    returns it with each meal's previous price.
    """
    db, out = open_run(
        upsert_price_list, spark, source, out_dir, options=patch_option(patch)
    )
    latest_prices = materialize(
        get_well_formed_rows(db, [MEALS])
        .withColumns(
            {
                "meal_name": literal("meal_name"),
                "price": parse_literal(literal("meal_cost"), PRICE),
            }
        )
        .dropna(subset=["meal_name", "price"])
        .groupBy("meal_name")
        .agg(
            F.max("row_no").alias("row_no"), F.max_by("price", "row_no").alias("price")
        )
    )

    def reprice(meals: DataFrame) -> DataFrame:
        return isolated_lookup(meals, latest_prices, "meal_name", "left").select(
            "meal_id",
            "meal_name",
            F.coalesce("price", "meal_cost").alias("meal_cost"),
            F.col("meal_cost").alias("old_cost"),
            F.when(F.col("price") != F.col("meal_cost"), "updated")
            .otherwise("unchanged")
            .alias("action"),
        )

    repriced = reprice(db.meals)
    new_meals = latest_prices.join(
        db.meals.select("meal_name").distinct(), "meal_name", "left_anti"
    )
    inserted = number_rows(
        new_meals, ["row_no"], "meal_id", max_key(db.meals, "meal_id")
    ).selectExpr("meal_id", "meal_name", "price AS meal_cost", "'inserted' AS action")
    updated_keys = repriced.filter("action = 'updated'").select("meal_id")
    change = Change(
        inserted, updated_keys, lambda meals: reprice(meals).select(*MEALS.columns)
    )
    write_changes(db, out, {MEALS: change}, patch)
    return union_all([repriced, inserted])
