"""Table definitions: columns, keys, constraints and defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.functions.money import AMOUNT_TYPE
from tillwork.rules import Rules

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"
PRICE = "decimal(12,2)"
RATE = "decimal(5,4)"
BILL_AMOUNT = "decimal(28,6)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. ``parents`` maps each foreign key column to the table it references."""

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    cascading: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def distinct_columns(self) -> tuple[str, ...]:
        """The columns that must not contain duplicates: the primary key and the unique columns."""
        return (self.key, *self.unique) if self.key else self.unique


class ForeignKey(NamedTuple):
    """A child column referencing a parent's primary key. If ``cascades`` is set, parent changes propagate to children."""

    child: Table
    column: str
    parent: Table
    cascades: bool


POSITIONS = Table(
    "positions",
    {"title_id": ID, "title_name": TEXT, "title_salary": PRICE, "work_hours": "int"},
    key="title_id",
)
EMPLOYEES = Table(
    "employees",
    {
        "employee_id": ID,
        "firstname": TEXT,
        "secondname": TEXT,
        "middlename": TEXT,
        "job_title": ID,
    },
    key="employee_id",
    parents={"job_title": "positions"},
)
TIME_SHEET = Table(
    "time_sheet",
    {"employee_id": ID, "time_start": TIME, "time_finish": TIME},
    parents={"employee_id": "employees"},
)
MENUS = Table(
    "menu_level1",
    {"menu_l1_id": ID, "menu_l1_name": TEXT},
    key="menu_l1_id",
    unique=("menu_l1_name",),
)
MEALS = Table(
    "meals",
    {"meal_id": ID, "meal_name": TEXT, "meal_cost": PRICE},
    key="meal_id",
    required=("meal_cost",),
    unique=("meal_name",),
)
PLACEMENTS = Table(
    "menu_level2",
    {"menu_l2_id": ID, "menu_l1": ID, "meal": ID, "menu_l2_name": TEXT},
    key="menu_l2_id",
    parents={"menu_l1": "menu_level1", "meal": "meals"},
)
DISCOUNTS = Table(
    "discounts",
    {"discount_id": ID, "discount_sum": RATE, "discount_name": TEXT},
    key="discount_id",
    unique=("discount_name",),
)
ORDERS = Table(
    "guest_orders",
    {"order_id": ID, "waiter": ID, "order_date": TIME, "discount": ID, "status": TEXT},
    key="order_id",
    required=("waiter",),
    parents={"waiter": "employees", "discount": "discounts"},
)
LINES = Table(
    "orders_details",
    {"order_id": ID, "meal_id": ID, "qty": "int"},
    required=("meal_id",),
    parents={"order_id": "guest_orders", "meal_id": "meals"},
    cascading=("order_id",),
)
BILLS = Table(
    "bills",
    {"bill_id": ID, "order_id": ID, "paid_amount": BILL_AMOUNT, "date_paid": TIME},
    key="bill_id",
    unique=("order_id",),
    parents={"order_id": "guest_orders"},
)
FRAUDS = Table(
    "frauds",
    {"fraud_id": ID, "fraud_user": TEXT, "date_action": TIME, "action_text": TEXT},
    key="fraud_id",
)
FRAUDS_ARCHIVE = Table("frauds_archive", FRAUDS.columns, key=FRAUDS.key)

# State that jobs persist for later jobs. Like the audit table, each is empty until a job writes it.
OUTCOMES = Table("outcomes", {"seq": ID, "order_id": ID, "op": TEXT, "outcome": TEXT})
ID_COUNTERS = Table("id_counters", {"table_name": TEXT, "last_id": ID})
ORDER_ORIGINS = Table(
    "order_origins",
    {"order_id": ID, "first_id": ID, "opened_seq": ID, "audited_count": "bigint"},
)
ARCHIVED_REVENUE = Table(
    "archived_revenue", {"waiter": ID, "bill_count": "bigint", "revenue": AMOUNT_TYPE}
)

# The feeds hold pending writes. All have at-least-once delivery.
CHANGES = Table(
    "order_changes",
    {
        "seq": ID,
        "ts": TIME,
        "actor": TEXT,
        "order_id": ID,
        "op": TEXT,
        "set_cols": "array<string>",
        "waiter": ID,
        "order_date": TIME,
        "discount": ID,
        "status": TEXT,
        "new_order_id": ID,
    },
)
# An extended feed, used instead of CHANGES, in which an insert may specify an explicit ID.
COMMANDS = Table("order_commands", CHANGES.columns)
STAGED_ROWS = Table(
    "staged_rows",
    {
        "row_no": ID,
        "batch_id": ID,
        "received_at": TIME,
        "target_table": TEXT,
        "cols": "array<string>",
        "vals": "array<string>",
    },
)

STORED_TABLES = (
    POSITIONS,
    EMPLOYEES,
    TIME_SHEET,
    MENUS,
    MEALS,
    PLACEMENTS,
    DISCOUNTS,
    ORDERS,
    LINES,
    BILLS,
)
KEYED_TABLES = tuple(table for table in STORED_TABLES if table.key)
INPUT_TABLES = (*STORED_TABLES, FRAUDS_ARCHIVE, CHANGES, COMMANDS, STAGED_ROWS)
TABLES = {
    table.name: table
    for table in (
        *INPUT_TABLES,
        FRAUDS,
        OUTCOMES,
        ID_COUNTERS,
        ORDER_ORIGINS,
        ARCHIVED_REVENUE,
    )
}
FOREIGN_KEYS = tuple(
    ForeignKey(child, column, TABLES[parent], column in child.cascading)
    for child in STORED_TABLES
    for column, parent in child.parents.items()
)


def get_column_defaults(table: Table, rules: Rules, now: Column) -> dict[str, Column]:
    """Return the default values for columns omitted from an insert into ``table`` at time ``now``."""
    defaults = {
        ORDERS.name: {
            "order_date": now,
            "discount": rules.default_discount,
            "status": rules.open_status,
        },
        LINES.name: {"qty": 1},
        BILLS.name: {"paid_amount": 0, "date_paid": now},
        FRAUDS.name: {"date_action": now},
    }
    return {
        name: F.lit(value).cast(table.columns[name])
        for name, value in defaults.get(table.name, {}).items()
    }
