"""Orders, lines and bills bucketed on the same key, so that they can be joined without a shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import AMOUNT_TYPE, GROSS_TYPE, line_gross, net_amount
from tillwork.operators.joins import lookup
from tillwork.plans.loading.catalog import create_tables, default_namespace
from tillwork.plans.orders.billing import bill_totals
from tillwork.plans.orders.pricing import with_rate
from tillwork.plans.staff.directory import get_employee_names
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location
from tillwork.sources.layouts import bucket_by_order, find_skewed_orders, order_id_in
from tillwork.sources.runs import open_run
from tillwork.sources.schema import BILLS, DISCOUNTS, EMPLOYEES, LINES, MEALS, ORDERS
from tillwork.sources.scratch import materialize


def create_bucketed_tables(
    db: Database, out: Folder, namespace: str, buckets: int
) -> None:
    """Create the orders, lines and bills tables missing from ``namespace``, in ``buckets`` buckets by order."""
    skewed_ids = sorted(
        {*find_skewed_orders(db.lines, buckets), *find_skewed_orders(db.bills, buckets)}
    )
    layouts = {
        ORDERS: bucket_by_order(buckets),
        LINES: bucket_by_order(buckets, skewed_ids),
        BILLS: bucket_by_order(buckets, skewed_ids),
    }
    create_tables(db, out, namespace, list(layouts), layouts)


def billed_lines(spark: SparkSession, namespace: str) -> DataFrame:
    """Join each line of an order that has a bill to that order and its first ``bill_id``, using bucketed tables.

    The bucketed joins need no shuffle. Skewed orders, at most two per bucket, use a broadcast join instead.
    """
    orders, lines, bills = (
        spark.table(f"{namespace}.{table.name}") for table in (ORDERS, LINES, BILLS)
    )
    first_bill = F.min("bill_id").alias("bill_id")
    billed = orders.join(
        bills.filter("NOT crowded").groupBy("order_id").agg(first_bill), "order_id"
    )
    joined = lines.filter("NOT crowded").join(billed, "order_id")

    unbucketed_id = _unbucketed_order_id()
    if skewed_ids := [
        row.order_id
        for row in lines.filter("crowded")
        .select(unbucketed_id)
        .dropna()
        .distinct()
        .collect()
    ]:
        first_bills = bills.filter("crowded").groupBy(unbucketed_id).agg(first_bill)
        billed = materialize(
            orders.filter(order_id_in(skewed_ids)).join(first_bills, "order_id")
        )
        joined = joined.unionByName(
            lines.filter("crowded").join(F.broadcast(billed), "order_id")
        )
    return joined.drop("crowded")


def order_ledger(spark: SparkSession, namespace: str) -> DataFrame:
    """Return every order with its line and bill totals, using bucketed tables.

    Lines and bills are aggregated and joined within each bucket, without a shuffle. Those of skewed orders, at most
    two orders per bucket, are pre-aggregated across many tasks, and the totals are broadcast.
    """
    db = Database.from_catalog(spark, namespace)

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        priced = lookup(
            lines, db.meals.select("meal_id", "meal_cost"), "meal_id", "left"
        ).groupBy("order_id")
        return priced.agg(
            F.count("*").alias("line_count"),
            F.sum(line_gross()).cast(GROSS_TYPE).alias("gross"),
        )

    ledger = spark.table(f"{namespace}.{ORDERS.name}")
    for table, aggregate in ((LINES, aggregate_lines), (BILLS, bill_totals)):
        df = spark.table(f"{namespace}.{table.name}").filter("order_id IS NOT NULL")
        skewed_totals = materialize(
            aggregate(
                df.filter("crowded").withColumn("order_id", _unbucketed_order_id())
            )
        )
        skewed_aliases = {name: f"crowded_{name}" for name in skewed_totals.columns[1:]}
        ledger = (
            ledger.join(aggregate(df.filter("NOT crowded")), "order_id", "left")
            .join(
                F.broadcast(skewed_totals.withColumnsRenamed(skewed_aliases)),
                "order_id",
                "left",
            )
            .withColumns(
                {
                    name: F.coalesce(name, alias)
                    for name, alias in skewed_aliases.items()
                }
            )
        )
    net = net_amount(F.col("gross"), F.col("rate"))
    return with_rate(db, ledger.fillna(0, ["line_count", "bill_count"]), "left").select(
        "order_id",
        "waiter",
        "status",
        "line_count",
        "gross",
        net.alias("net"),
        "bill_count",
        "paid_total",
        (F.zeroifnull(net) - F.zeroifnull("paid_total"))
        .cast(AMOUNT_TYPE)
        .alias("balance"),
    )


def bucketed_order_ledger(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    namespace: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Reconcile each order's value at current prices with its billed amount, using bucketed tables.

    The tables are created as in ``bucketed_line_details``, unless they already exist in ``namespace``. Returns each
    order with its lines, gross, net and bills, and the ``balance`` of net minus billed, treating nulls as 0.
    """
    db, out = open_run(bucketed_order_ledger, spark, source, out_dir)
    return order_ledger(spark, _ensure_bucketed_tables(db, out, namespace, buckets))


def bucketed_line_details(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    namespace: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store orders, lines and bills bucketed by order in a namespace, and use them to denormalize the billed lines.

    The tables are shuffled once into ``buckets`` buckets, which defaults to the session's shuffle partition
    count. Later joins between them on ``order_id``, including in SQL, need no shuffle. A rerun reuses the tables
    and only builds the report. Returns each billed line with its first bill, waiter, discount card and meal.
    """
    db, out = open_run(bucketed_line_details, spark, source, out_dir)
    namespace = _ensure_bucketed_tables(db, out, namespace, buckets)
    catalog_db = Database.from_catalog(spark, namespace, db.rules)
    lines = lookup(
        billed_lines(spark, namespace),
        get_employee_names(catalog_db).toDF("waiter", "waiter_name"),
        "waiter",
    )
    lines = lookup(
        lines,
        catalog_db.discounts.withColumnRenamed("discount_id", "discount"),
        "discount",
    )
    return lookup(lines, catalog_db.meals, "meal_id").select(
        "bill_id", "order_id", "waiter_name", "discount_name", "meal_name", "qty"
    )


def _ensure_bucketed_tables(
    db: Database, out: Folder, namespace: str | None, buckets: int | None
) -> str:
    """Create any missing bucketed tables and their dimension tables, and return the namespace."""
    namespace = namespace or default_namespace(out)
    if not all(
        db.spark.catalog.tableExists(f"{namespace}.{table.name}")
        for table in (ORDERS, LINES, BILLS)
    ):
        create_bucketed_tables(db, out, namespace, _resolve_bucket_count(out, buckets))
    create_tables(db, out, namespace, (EMPLOYEES, DISCOUNTS, MEALS))
    return namespace


def _unbucketed_order_id() -> Column:
    """Return ``order_id`` as a grouping key that bypasses bucketing, so Spark reads a skewed order in many tasks."""
    return F.col("order_id").bitwiseOR(0).alias("order_id")


def _resolve_bucket_count(out: Folder, requested_buckets: int | None) -> int:
    """Return the bucket count recorded by the first attempt, since tables added on a retry must match existing ones."""
    if not (out / "_buckets").names():
        (
            out
            / "_buckets"
            / str(
                requested_buckets or out.spark.conf.get("spark.sql.shuffle.partitions")
            )
        ).create()
    return int((out / "_buckets").names()[0])
