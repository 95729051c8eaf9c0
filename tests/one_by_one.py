"""Row-by-row Python reference implementation of the business rules, used to verify the set-based jobs."""

from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

from tests.tables import Tables, collect_row_counts
from tillwork import Database
from tillwork.sources.schema import CHANGES, TABLES

_FIELDS = ("waiter", "order_date", "discount", "status")


def format_audit_row(values: Collection) -> str:
    """Format a row as it appears in an audit message."""

    def format_value(value) -> str:
        if value is None:
            return ""
        text = (
            str(value).rstrip("0")
            if isinstance(value, datetime) and value.microsecond
            else str(value)
        )
        if text and not set(text) & set(' \t\n\r\f\v,()"\\'):
            return text
        return '"' + text.replace("\\", "\\\\").replace('"', '""') + '"'

    return f"({','.join(map(format_value, values))})"


@dataclass
class Order:
    first_id: int
    values: dict
    opened_seq: int | None = None
    lines: list = field(default_factory=list)
    amounts: list = field(default_factory=list)
    new_bill: tuple = (None, None, None)
    moves: int = 0
    audits: int = 0

    @property
    def paid(self) -> Decimal | None:
        non_null_amounts = [amount for amount in self.amounts if amount is not None]
        return sum(non_null_amounts) if non_null_amounts else None


class Till:
    """Replay the commands in ``feed`` against in-memory tables, optionally filtered to ``ops``.

    An order adopts any orphaned lines and bills that reference its new ID, unless ``set_aside`` is true.
    """

    def __init__(
        self,
        tables: Tables,
        ops: Collection[str] = (),
        feed: str = "order_changes",
        set_aside: bool = False,
    ):
        position_titles = {row[0]: row[1] for row in tables["positions"]}
        self.titles = {
            row[0]: position_titles.get(row[4]) for row in tables["employees"]
        }
        self.rates = {row[0]: row[1] for row in tables["discounts"]}
        self.prices = {row[0]: row[2] for row in tables["meals"]}
        self.bills = list(tables.get("bills", []))
        self.frauds = []
        self.outcomes = []
        self.trace = []
        self.stray_lines = defaultdict(list)
        self.stray_amounts = defaultdict(list)
        self.orders, self.set_aside = {}, False
        for order_id, *line in tables["orders_details"]:
            self.stray_lines[order_id].append(line)
        for _, order_id, amount, _ in self.bills:
            self.stray_amounts[order_id].append(amount)
        for order_id, *values in tables["guest_orders"]:
            self.place(Order(order_id, dict(zip(_FIELDS, values))), order_id)
        self.last_order_id = max(self.orders, default=0)
        self.set_aside = set_aside
        self.last_bill_id = max((bill[0] for bill in self.bills), default=0)

        for seq, row in sorted(
            {row[0]: row for row in tables[feed] if not ops or row[4] in ops}.items()
        ):
            command = dict(zip(CHANGES.columns, row))
            command["assigned"] = {
                name: command[name]
                for name in _FIELDS
                if name in (command["set_cols"] or [])
            }
            op, order = command["op"], None
            if op == "insert":
                outcome = self.insert(command, may_bring_id=feed == "order_commands")
                order = (
                    self.orders[command["order_id"]] if outcome == "admitted" else None
                )
            elif op not in ("update", "bill", "delete", "rekey"):
                outcome = "ignored"
            elif order := self.orders.get(command["order_id"]):
                outcome = getattr(self, op)(command, order)
            else:
                outcome = "no_order"
            self.outcomes.append((seq, command["order_id"], op, outcome))
            stored_id = order.first_id if order and order.opened_seq is None else None
            amount = order.amounts[0] if outcome.startswith("issued") else None
            self.trace.append(
                (
                    seq,
                    op,
                    command["order_id"],
                    outcome,
                    stored_id,
                    order and order.opened_seq,
                    amount,
                )
            )

    def tables(self) -> dict[str, Counter]:
        lines = Counter(
            (order_id, *line)
            for order_id, order in self.orders.items()
            for line in order.lines
        )
        orphaned_lines = [
            (order_id, *line)
            for order_id, lines in self.stray_lines.items()
            for line in lines
        ]
        return {
            "guest_orders": Counter(
                (order_id, *order.values.values())
                for order_id, order in self.orders.items()
            ),
            "orders_details": lines
            + Counter(line for line in orphaned_lines if line[0] not in self.orders),
            "dangling_lines": Counter(
                line for line in orphaned_lines if line[0] in self.orders
            ),
            "bills": Counter(self.bills),
            "frauds": Counter(self.frauds),
            "outcomes": Counter(self.outcomes),
        }

    def place(self, order: Order, order_id: int) -> None:
        self.orders[order_id] = order
        if not self.set_aside:
            order.lines += self.stray_lines.pop(order_id, [])
            order.amounts += self.stray_amounts.pop(order_id, [])

    def insert(self, command: dict, may_bring_id: bool) -> str:
        if command["order_id"] is None or not may_bring_id:
            command["order_id"] = self.last_order_id = self.last_order_id + 1
        values = {
            "waiter": None,
            "order_date": command["ts"],
            "discount": 1,
            "status": "open",
        } | command["assigned"]
        if self.titles.get(values["waiter"]) not in ("waiter", "administrator"):
            return "wrong_role"
        if command["order_id"] in self.orders:
            return "taken"
        if values["discount"] not in (None, *self.rates):
            return "unknown_discount"
        self.place(
            Order(command["order_id"], values, command["seq"]), command["order_id"]
        )
        return "admitted"

    def update(self, command: dict, order: Order) -> str:
        assignments = command["assigned"]
        if self.stops(command, order, command["order_id"], assignments):
            return "blocked"
        if "waiter" in assignments and assignments["waiter"] not in self.titles:
            return "invalid"
        if assignments.get("discount") not in (None, *self.rates):
            return "invalid"
        order.values |= assignments
        return "applied"

    def bill(self, command: dict, order: Order) -> str:
        if order.amounts:
            return "duplicate"
        rate = self.rates.get(order.values["discount"])
        line_totals = [
            self.prices[meal] * qty
            for meal, qty in order.lines
            if meal in self.prices and qty is not None
        ]
        order.amounts.append(
            sum(line_totals) * (1 - rate) if line_totals and rate is not None else None
        )
        self.last_bill_id += 1
        self.bills.append(
            (self.last_bill_id, command["order_id"], order.amounts[0], command["ts"])
        )
        order.new_bill = (self.last_bill_id, order.amounts[0], command["ts"])
        if self.stops(command, order, command["order_id"], {}):
            return "issued_audited"
        order.values["status"] = "billed"
        return "issued"

    def delete(self, command: dict, order: Order) -> str:
        if order.amounts:
            return "refused"
        del self.orders[command["order_id"]]
        return "deleted"

    def rekey(self, command: dict, order: Order) -> str:
        new_id = command["new_order_id"]
        if self.stops(command, order, new_id, {}):
            return "blocked"
        if new_id is None:
            return "null_key"
        if new_id == command["order_id"]:
            return "unchanged"
        if order.amounts:
            return "refused"
        if new_id in self.orders:
            return "taken"
        self.place(self.orders.pop(command["order_id"]), new_id)
        order.moves += 1
        return "moved"

    def stops(
        self, command: dict, order: Order, order_id: int | None, assignments: dict
    ) -> bool:
        """Return whether the order's billed status blocks the change, and if so, audit the attempt."""
        if order.values["status"] != "billed":
            return False
        message = "Attempt to change a closed order " + format_audit_row(
            [order_id, *(order.values | assignments).values()]
        )
        self.frauds.append(
            (len(self.frauds) + 1, command["actor"], command["ts"], message)
        )
        order.audits += 1
        return True


def assert_tables_match(db: Database, simulator: Till, *table_names: str) -> None:
    expected = simulator.tables()
    for name in table_names:
        assert collect_row_counts(db[TABLES[name]]) == expected[name], name


def simulate_atomic_batch_load(rows: list[dict], existing_keys: set) -> Counter:
    """Return each batch's outcome, given each row's validation result (``verdict``) and unique keys (``claims``)."""
    batches = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["batch_id"], row["row_no"])):
        batches[row["batch_id"]].append(row)
    committed_keys = set(existing_keys)
    outcomes = Counter()
    for batch_id, batch_rows in batches.items():
        eligible_rows = [row for row in batch_rows if row["verdict"] != "wrong_role"]
        batch_keys, failed_row_nos = set(), []
        for row in eligible_rows:
            row_keys = set(row["claims"] or [])
            if (
                row["verdict"] not in ("accepted", "duplicate")
                or row_keys & committed_keys
                or row_keys & batch_keys
            ):
                failed_row_nos.append(row["row_no"])
            batch_keys |= row_keys
        if not failed_row_nos:
            committed_keys |= batch_keys
        outcomes[
            batch_id,
            len(batch_rows),
            not failed_row_nos,
            min(failed_row_nos, default=None),
            0 if failed_row_nos else len(eligible_rows),
        ] += 1
    return outcomes
