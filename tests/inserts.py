"""Row-by-row Python reference implementation of staged inserts, used to verify the set-based load."""

import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

from tests.tables import Tables
from tillwork.sources.schema import STORED_TABLES, Table

_STORED = {table.name: table for table in STORED_TABLES}


def read(literal: str | None, data_type: str) -> object:
    """Parse a literal as ``data_type``, raising an error if it is invalid."""
    if literal is None or data_type == "string":
        return literal
    text = literal.strip(" ")
    if data_type == "timestamp_ntz":
        if not (
            match := re.fullmatch(
                r"(\d{4})-(\d\d)-(\d\d) (\d\d?):(\d\d)(?::(\d\d))?", text, re.ASCII
            )
        ):
            raise ValueError(literal)
        return datetime(*map(int, match.groups("0")))
    if data_type.startswith("decimal") and re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?", text
    ):
        precision, scale = map(int, re.findall(r"\d+", data_type))
        return Decimal(text).quantize(
            Decimal(10) ** -scale, context=Context(precision, ROUND_HALF_UP)
        )
    limit = 2**63 if data_type == "bigint" else 2**31
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -limit <= int(text) < limit:
        raise ValueError(literal)
    return int(text)


def simulate_sequential_inserts(
    stored: Tables, staged: list[tuple]
) -> tuple[list[tuple], dict[str, Counter]]:
    """Return each staged row's number, table, key and load status, and the final contents of the ten tables."""
    database = _ReferenceDatabase(stored)
    deduplicated = {row[0]: row for row in staged}
    results = [
        (row_no, row[3], *database.insert(*row[2:]))
        for row_no, row in sorted(deduplicated.items())
    ]
    return results, {
        name: Counter(tuple(row.values()) for row in rows)
        for name, rows in database.rows.items()
    }


class _ReferenceDatabase:
    def __init__(self, stored: Tables):
        self.rows = {name: [] for name in _STORED}
        self.by_value = {}
        for name, table in _STORED.items():
            for values in stored.get(name, []):
                self.add(table, dict(zip(table.columns, values)))
        keyed_tables = [name for name, table in _STORED.items() if table.key]
        self.last_ids = {
            name: max((row[0] for row in stored.get(name, [])), default=0)
            for name in keyed_tables
        }

    def add(self, table: Table, row: dict) -> None:
        self.rows[table.name].append(row)
        for column in table.distinct_columns:
            if row[column] is not None:
                self.by_value[table.name, column, row[column]] = row

    def find(self, table_name: str, key: int | None) -> dict:
        return self.by_value.get((table_name, _STORED[table_name].key, key), {})

    def insert(
        self, now: datetime, table_name: str, cols: list | None, vals: list | None
    ) -> tuple[int | None, str]:
        table = _STORED.get(table_name)
        if None in (table, cols, vals) or not len(table.columns.keys() & cols) == len(
            cols
        ) == len(vals):
            return None, "malformed"
        defaults = {
            "order_date": now,
            "discount": 1,
            "status": "open",
            "qty": 1,
            "paid_amount": 0,
            "date_paid": now,
        }
        row = {column: defaults.get(column) for column in table.columns}
        if table.key and table.key not in cols:
            row[table.key] = self.last_ids[table_name] = self.last_ids[table_name] + 1
        try:
            row |= {
                column: read(literal, table.columns[column])
                for column, literal in zip(cols, vals)
            }
        except (ValueError, InvalidOperation):
            return None, "unreadable"
        if violation := self.fault(table, row):
            return None, violation
        self.add(table, row)
        if table_name == "bills":
            self.find("guest_orders", row["order_id"])["status"] = "billed"
        return row.get(table.key), "accepted"

    def fault(self, table: Table, row: dict) -> str | None:
        position = self.find(
            "positions", self.find("employees", row.get("waiter")).get("job_title")
        )
        if table.name == "guest_orders" and position.get("title_name") not in (
            "waiter",
            "administrator",
        ):
            return "wrong_role"
        if any(
            row[column] is None for column in (table.key, *table.required) if column
        ):
            return "not_null"
        if any(
            row[fk] is not None and not self.find(parent, row[fk])
            for fk, parent in table.parents.items()
        ):
            return "orphan"
        if any(
            (table.name, column, row[column]) in self.by_value
            for column in table.distinct_columns
        ):
            return "duplicate"
        return None
