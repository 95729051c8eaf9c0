"""Random synthetic test tables covering the edge cases that the schemas allow.

Values come from small pools to force collisions, ties and adjacent intervals. Keys are skewed, with one order
and one account making up a third of their tables. The data includes ids that are negative or exceed double
precision, unusual strings, and timestamps in the daylight saving gap.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.tables import SAMPLE_TABLES, NOON, Tables, command
from tillwork.sources.schema import STORED_TABLES

LARGE_BIGINT = 2**53 + 1

_TEXTS = [
    *(
        "Soup",
        "soup",
        " Soup ",
        "",
        None,
        "Ёрш",
        "ерш",
        "Яблоко",
        "café",
        "café",
        "\U0001f372",
        "～",
    ),
    *(
        'say "hi", (please)',
        "back\\slash\\",
        "two\nlines",
        "cr\rlf\r\n",
        "#1",
        '""',
        "null",
        "tab\there",
        "\x0b",
    ),
]
_STATUSES = (
    ["open"] * 8
    + ["billed"] * 6
    + [None, "", "Open", "billed ", 'on "hold", (door\\2)\n']
)
_DAYS = [
    datetime(1969, 12, 31, 23),
    datetime(2023, 11, 5),
    datetime(2024, 2, 29, 22),
    datetime(2024, 3, 10, 1),
    datetime(2024, 3, 30, 12),
    datetime(2024, 4, 25, 23),
    datetime(2024, 4, 26, 22),
]
_LITERAL_SAMPLES = {
    "int": ["1", "+2", "-3", "0", " 007 ", "2147483647"] * 3
    + ["2147483648", "two", "", "1.0", "1\n", "١"],
    "decimal": ["1", "0.12345", "-0.005", "+9.99995", " 3.5 "] * 3
    + ["12,50", "1e3", ".5", "5.", "9" * 30],
    "timestamp_ntz": [
        "2024-03-10 2:30",
        "2023-06-09 07:05:59",
        " 0001-01-01 0:00 ",
        "2024-02-29 23:59",
    ]
    * 5
    + [
        "2023-02-30 10:00",
        "2023-01-01 24:00",
        "2023-01-01",
        "0000-01-01 1:00",
        "2023-01-01 1:00:60",
    ],
}


def generate_edge_case_tables(seed: int) -> Tables:
    tables = _RandomDataGenerator(seed).tables()
    return {
        **tables,
        "order_commands": _with_auto_generated_ids(tables["order_changes"]),
    }


def _with_auto_generated_ids(changes: list[tuple]) -> list[tuple]:
    """Adapt ``changes`` for the feed that honors explicit insert ids by nulling the id of odd-numbered inserts."""
    return [
        (*row[:3], None, *row[4:]) if row[4] == "insert" and row[0] % 2 else row
        for row in changes
    ]


class _RandomDataGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.staff = [-1, 0, *range(2, 10), LARGE_BIGINT]
        self.dishes = [-2, *range(1, 14), LARGE_BIGINT]
        self.cards = [1, 2, 3, 4, 5, 6, 7][seed % 3 == 0 :]
        self.orders = [1, -5, 0, *self.sample(range(2, 150), 110), LARGE_BIGINT]
        self.spare = [-7, *range(150, 160), *range(LARGE_BIGINT + 1, LARGE_BIGINT + 30)]

    def tables(self) -> Tables:
        titles = ["waiter", "waiter", "administrator", "Waiter", None]
        rates = ["0", "0.1", "0.0025", "-0.05", "1.25", None, "0.3333"]
        return {
            "positions": [
                (i, title, self.maybe(self.money()), self.maybe(i))
                for i, title in enumerate(titles)
            ],
            "employees": [
                (i, *self.name(), self.choice([0, 0, 1, 1, 2, 2, 3, 4, 9, None]))
                for i in self.staff
            ],
            "time_sheet": self.repeat([self.shift() for _ in range(150)]),
            "menu_level1": [(i, self.choice(_TEXTS)) for i in range(5)],
            "meals": [(i, self.choice(_TEXTS), self.money()) for i in self.dishes],
            "menu_level2": [
                (
                    i,
                    self.pick(range(5)),
                    self.pick(self.dishes),
                    self.choice(_TEXTS[:5]),
                )
                for i in range(90)
            ],
            "discounts": [
                (i, rates[i - 1] and Decimal(rates[i - 1]), self.choice(_TEXTS))
                for i in self.cards
            ],
            "guest_orders": [
                (i, self.choice([*self.staff, 99]), *self.order_values()[1:])
                for i in self.orders
            ],
            "orders_details": self.repeat([self.line() for _ in range(800)]),
            "bills": [self.bill(3 * i - 20) for i in range(90)],
            "order_changes": self.repeat(
                [self.change(7 * i - 100) for i in range(900)]
            ),
            "staged_rows": self.repeat([self.staged_row(i - 10) for i in range(900)]),
            "frauds_archive": [
                (i, self.choice(_TEXTS), self.maybe(NOON), self.audit_text())
                for i in range(400)
            ],
        }

    def audit_text(self):
        ids = ["7", "-1", "+007", '"3"', ""] * 8 + [
            str(2**63),
            '""',
            '" 1"',
            "1.0",
            "1e2",
            "١",
        ]
        times = ['"2024-03-10 02:30:00"', '"0001-01-01 00:00:00.250"', ""] * 5 + [
            "2024-03-10",
            '"2024-01-01 1:00:00"',
        ]
        times += [
            f'"{time}"'
            for time in (
                "2023-02-29 10:00:00",
                "2023-01-01 24:00:00",
                "0000-01-01 01:00:00",
            )
        ]
        times += ['"2023-01-01 23:59:60"', '"2023-01-01 10:00:00.1234567"']
        statuses = ["billed", "", '""', '"a ""b"", (c)\\\\\n"'] * 4 + [
            "a b",
            '"a"b"',
            '"a\\b"',
            "a,b",
        ]
        fields = ",".join(
            self.choice(pool) for pool in (ids, ids, times, ids, statuses)
        )
        text = f"Attempt to change a closed order ({fields})"
        return self.choice(
            [text] * 12 + [None, text[:-1], text + "\n", " " + text, text[:33]]
        )

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def pick(self, known_ids):
        return self.maybe(999 if self.random() < 0.05 else self.choice(known_ids))

    def repeat(self, rows):
        rows += self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        self.shuffle(rows)
        return rows

    def money(self):
        return Decimal(
            self.choice(
                ["0", "0.01", "2.5", "2.5", "100", "30000", "50000", "9999999999.99"]
            )
        )

    def name(self):
        return [self.choice(["Ann", "Ann", "Ann", "", " Ив ", None]) for _ in range(3)]

    def time(self):
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 0, -1, 1, 250_000]))
        return self.choice(_DAYS) + timedelta(minutes=10 * self.randrange(18)) + jitter

    def order_id(self):
        return self.orders[0] if self.random() < 0.33 else self.pick(self.orders)

    def order_values(self):
        return (
            self.pick(self.staff),
            self.maybe(self.time()),
            self.pick(self.cards),
            self.choice(_STATUSES),
        )

    def shift(self):
        start = self.time()
        duration = timedelta(
            minutes=self.choice([-10, 0, 10, 10, 20, 30, 60, 90, 3000])
        )
        return (
            self.pick(self.staff[:6]),
            self.maybe(start),
            self.maybe(start + duration),
        )

    def line(self):
        return (
            self.order_id(),
            self.choice([*self.dishes, 999]),
            self.maybe(self.choice([1, 1, 1, 2, 3, 0, -2])),
        )

    def bill(self, bill_id):
        amount = self.money() * self.choice([1, 1, 1, -1, Decimal("1.0001")])
        return bill_id, self.order_id(), self.maybe(amount), self.maybe(self.time())

    def change(self, seq):
        op = self.choices(
            ["update", "bill", "insert", "delete", "rekey", "UPDATE"],
            [45, 9, 8, 5, 30, 3],
        )[0]
        order_id = self.choice(self.spare) if self.random() < 0.3 else self.order_id()
        columns = self.maybe(
            self.sample(
                [
                    "waiter",
                    "order_date",
                    "discount",
                    "discount",
                    "status",
                    "Status",
                    None,
                ],
                2,
            )
        )
        actor = self.choice(
            [
                "service",
                "service",
                "service",
                "Service",
                "a",
                "b",
                "c",
                "d",
                "",
                "смена",
            ]
        )
        new_id = self.pick(self.choice([self.spare, self.orders]))
        return (
            seq,
            self.time(),
            actor,
            order_id,
            op,
            columns,
            *self.order_values(),
            new_id,
        )

    def staged_row(self, row_no):
        table = self.choice(STORED_TABLES)
        columns = [
            column
            for column in table.columns
            if self.random() < (0.5 if column == table.key else 0.85)
        ]
        self.shuffle(columns)
        literals = [self.maybe(self.literal(table, column)) for column in columns]
        malformed_payloads = [
            (table.name.upper(), columns, literals),
            (None, columns, literals),
            (table.name, None, literals),
            (table.name, columns, None),
            (table.name, columns, [*literals, "1"]),
            (table.name, [*columns, None], [*literals, "1"]),
            (table.name, [*columns, "tip"], [*literals, "1"]),
            (table.name, columns * 2, literals * 2),
        ]
        payload = (
            self.choice(malformed_payloads)
            if self.random() < 0.06
            else (table.name, columns, literals)
        )
        return row_no, self.randrange(-5, 600), self.time(), *payload

    def literal(self, table, column):
        base_type = table.columns[column].partition("(")[0]
        if base_type == "string":
            return self.choice([*_TEXTS, *"abcdefgh"])
        if base_type != "bigint":
            return self.choice(_LITERAL_SAMPLES[base_type])
        number = (
            self.randrange(145, 165)
            if column == table.key
            else self.randrange(30 if column == "order_id" else 8)
        )
        return self.choice(
            [f"{number}"] * 12 + [f"+0{number}", f" {number} ", "3", str(2**63)]
        )


def generate_id_reuse_tables(seed: int) -> Tables:
    """Generate a few orders that are frequently rekeyed, including to ids that upcoming inserts will be assigned."""
    rng, last_id, changes = Random(seed), 6, []
    for seq in range(500):
        op = rng.choices(
            ["rekey", "insert", "update", "delete", "bill"], [50, 17, 20, 9, 4]
        )[0]
        last_id += op == "insert"
        old_id, new_id = (last_id + rng.randrange(-6, 5) for _ in range(2))
        status = rng.choices(["open", "billed"], [9, 1])[0]
        changes.append(
            command(
                seq,
                op,
                old_id,
                to=new_id,
                waiter=rng.choice([1, 1, 1, 3, 99]),
                status=status,
            )
        )
    return {
        **SAMPLE_TABLES,
        "guest_orders": [(order_id, 1, NOON, 2, "open") for order_id in (1, 3, 4, 6)],
        "orders_details": [(order_id, 1, order_id) for order_id in range(40)],
        "bills": [(1, 5, Decimal(1), NOON), (2, 9, Decimal(1), NOON)],
        "order_changes": changes,
        "order_commands": _with_auto_generated_ids(changes),
    }
