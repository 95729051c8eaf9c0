"""Parse attempted order rows from audit messages, since the audit table only stores them as text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.row_text import parse_field, text_to_fields
from tillwork.operators.joins import lookup
from tillwork.rules import Rules
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import FRAUDS, FRAUDS_ARCHIVE, ORDERS
from tillwork.sources.scratch import materialize


def recover_audit_log(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    archive: bool = True,
) -> DataFrame:
    """Parse the audit archive (or the current audit table if ``archive`` is false) into typed attempts.

    Writes parsed rows to ``attempts`` and the rest, with their raw text, to ``unparsed_messages``. Returns
    every row with its parse status (``verdict``) and, if parsing succeeded, its order columns.
    """
    db, out = open_run(recover_audit_log, spark, source, out_dir)
    parse_results = materialize(
        parse_messages(db.rules, db[FRAUDS_ARCHIVE if archive else FRAUDS])
    )
    out.write_tables(
        {
            "attempts": _filter_parsed(parse_results),
            "unparsed_messages": _filter_unparsed(parse_results),
        }
    )
    return parse_results.drop("action_text")


def parse_messages(rules: Rules, messages: DataFrame) -> DataFrame:
    """Parse ``action_text``, adding a parse status (``verdict``) and, for ``parsed`` rows, the order columns.

    The other statuses are ``other_text`` if the audit prefix is missing, ``malformed`` if the remainder is not a
    five-field row, and ``unreadable`` if a field is invalid for its data type. Whitespace is not trimmed.
    """
    text = F.col("action_text")
    fields = F.col("fields")
    parsed_cols = {
        name: parse_field(fields[i], data_type)
        for i, (name, data_type) in enumerate(ORDERS.columns.items())
    }
    parse_failures = (
        fields[i].isNotNull() & F.isnull(name) for i, name in enumerate(parsed_cols)
    )
    parse_status = (
        F.when(~text.startswith(rules.audit_prefix).eqNullSafe(True), "other_text")
        .when(fields.isNull(), "malformed")
        .when(reduce(or_, parse_failures), "unreadable")
        .otherwise("parsed")
    )
    output_cols = (
        F.when(F.col("verdict") == "parsed", F.col(name)).alias(name)
        for name in parsed_cols
    )
    return (
        messages.withColumn(
            "fields",
            text_to_fields(
                F.substr(text, F.lit(len(rules.audit_prefix) + 1)), len(parsed_cols)
            ),
        )
        .withColumns(parsed_cols)
        .withColumn("verdict", parse_status)
        .select(*messages.columns, "verdict", *output_cols)
    )


def parse_audit_attempts(db: Database, messages: DataFrame, out: Folder) -> DataFrame:
    """Replace ``action_text`` in ``messages`` with the order columns parsed from it.

    ``changed_cols`` lists the columns that differ from the stored order, and is null if the order does not
    exist. Messages that fail to parse are quarantined in ``unparsed_messages``.
    """
    parse_results = materialize(parse_messages(db.rules, messages))
    out.table("unparsed_messages").write(_filter_unparsed(parse_results))

    def get_name_if_changed(name: str) -> Column:
        return F.when(~F.col(name).eqNullSafe(F.col("stored")[name]), name)

    stored_orders = db.orders.select(
        "order_id", F.struct(*ORDERS.columns).alias("stored")
    )
    changed_cols = F.when(
        F.col("stored").isNotNull(),
        F.concat_ws(",", *map(get_name_if_changed, ORDERS.columns)),
    )
    return (
        lookup(_filter_parsed(parse_results), stored_orders, "order_id", "left")
        .withColumn("changed_cols", changed_cols)
        .drop("stored")
    )


def _filter_parsed(judged: DataFrame) -> DataFrame:
    return judged.filter("verdict = 'parsed'").drop("action_text", "verdict")


def _filter_unparsed(judged: DataFrame) -> DataFrame:
    return judged.filter("verdict != 'parsed'").drop(*ORDERS.columns)
