"""Small randomized source tables with as many edge cases as key and NOT NULL constraints allow.

All names, addresses and emails are synthetic, and the malformed text is intentional. Values
are drawn from low-cardinality pools, so ties, duplicates and hot keys are common.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from martwright.sources.tables import SCHEMAS
from tests.support import create_arrow_table

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        "a;b",
        '"',
        'say "hi"',
        "back\\slash",
        "end\\",
        "\\N",
        "null",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "#hash",
        "007",
        "Ёлка",
        "😀",
        "\ufeffmark",
    ),
]
MONEY_AMOUNTS = [
    Decimal(text) for text in ("0", "0.99", "0.99", "4.50", "-3.25", "120")
]
EXTREME_MONEY_AMOUNTS = [
    Decimal("9999999999.99"),
    Decimal("9999999998.58"),
    Decimal("-9999999999.99"),
]


class MessyTableGenerator:
    """Generates rows for each source table from a single random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        """Write each table as multiple Parquet files in random row order."""
        for name, schema in SCHEMAS.items():
            rows = getattr(self, name)()
            self.random.shuffle(rows)
            (output_dir / f"{name}.parquet").mkdir()
            for part in range(2):
                path = output_dir / f"{name}.parquet" / f"{part}.parquet"
                pq.write_table(create_arrow_table(schema, rows[part::2]), path)
        return str(output_dir)

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases, share=0.15):
        return self.pick(*edge_cases) if self.random.random() < share else default

    def hot_key(self, max_key: int) -> int:
        return 1 if self.random.random() < 1 / 3 else self.random.randint(-1, max_key)

    def money(self) -> Decimal | None:
        return self.mostly(
            self.pick(*MONEY_AMOUNTS), None, None, None, *EXTREME_MONEY_AMOUNTS
        )

    def moment(self, *dates: date) -> datetime:
        microseconds = self.pick(
            0, 1, 999_999, 3_600_000_000, 9_000_500_000, 86_399_999_999
        )
        return datetime(*self.pick(*dates).timetuple()[:3]) + timedelta(
            microseconds=microseconds
        )

    def shop_moment(self) -> datetime:
        boundary_dates = (
            date(2005, 7, 31),
            date(2005, 8, 1),
            date(2005, 8, 31),
            date(2005, 9, 1),
        )
        return self.moment(*boundary_dates, *[date(2005, 8, 20)] * 4)

    def airports(self) -> list[tuple]:
        cities = [
            "Ash",
            "ash",
            "Ash ",
            "",
            "Élan",
            "E\u0301lan",
            "Юг",
            "Ａ",
            "😀",
            "Zed",
        ]
        edge_cases = [
            (0.0, 0.0),
            (0.0, 180.0),
            (90.0, 5.0),
            (90.0, 99.0),
            (12.5, 30.0),
            (12.5, 30.0),
        ]
        edge_cases += [(-12.5, -150.0), (None, 3.0), (math.nan, 1.0), (4.0, math.inf)]
        uniform = self.random.uniform
        points = edge_cases + [
            (uniform(-80, 80), uniform(-180, 180)) for _ in range(14)
        ]
        return [
            (
                f"A{n}",
                self.pick("Field", f"Port {n}"),
                self.pick(*cities, f"Town {n}"),
                *point,
            )
            for n, point in enumerate(points)
        ]

    def aircrafts(self) -> list[tuple]:
        seat_maps = [
            None,
            [],
            [None],
            ["1A", None, "1A"],
            ["1A", "1B", "2A"],
            list("abcdefg"),
        ]
        return [
            (f"T{n}", "Model", self.pick(0, 9000, 9000), seats)
            for n, seats in enumerate(seat_maps)
        ]

    def flights(self) -> list[tuple]:
        routes = [
            (f"A{self.hot_key(25)}", f"A{self.random.randint(0, 25)}")
            for _ in range(60)
        ]
        rows = []
        for flight_id in range(150):
            scheduled_departure = self.moment(
                date(2019, 3, 31), date(2019, 4, 9), date(2019, 4, 10)
            )
            delay = timedelta(
                seconds=self.pick(-1.7, -0.2, 0, 0, 900, 900.5, 7200.1, 7200.9)
            )
            actual_departure = self.mostly(scheduled_departure + delay, None)
            aircraft = f"T{self.random.randint(0, 6)}"
            route = self.pick(*routes)
            rows.append(
                (
                    flight_id,
                    f"N{flight_id % 7}",
                    aircraft,
                    *route,
                    scheduled_departure,
                    actual_departure,
                )
            )
        return rows

    def leg(self) -> tuple[str, int]:
        return (
            self.pick("", "0") + str(self.random.randint(1, 25)),
            self.hot_key(40) * 4,
        )

    def ticket_flights(self) -> list[tuple]:
        fare_classes = [
            "Economy",
            "Economy",
            "Business",
            "Business",
            "business",
            "Economy ",
        ]
        legs = sorted(
            {self.leg() for _ in range(700)} | {(f"no show {n}", n) for n in range(9)}
        )
        return [
            (*leg, f"B{self.hot_key(9)}", self.pick(*fare_classes), self.money())
            for leg in legs
        ]

    def boarding_passes(self) -> list[tuple]:
        seats = ["1A", "1a", "", "2B", None]
        return [
            (*self.leg(), self.pick(1, 2, 3, None), self.pick(*seats))
            for _ in range(400)
        ]

    def film(self) -> list[tuple]:
        titles = [
            None,
            "Return To Quilmur",
            "return to quilmur",
            "x" * 255,
            "x" * 256,
            "😀" * 255,
        ]
        titles += ["O'KESS-VOR_3ZAN", "  двойной  пробел", "a😀b²c", *EDGE_CASE_STRINGS]
        features = ["Behind the Scenes"] * 3 + [
            "behind the scenes",
            "More Behind the Scenes!",
        ]
        features += ["Outtakes", "Outtakes", None]
        rates = [
            Decimal(r)
            for r in ("2.99", "98.58", "98.59", "99.99", "100", "-99.99", "-100")
        ]
        return [
            (
                film_id,
                self.pick(*titles),
                self.mostly(
                    self.random.choices(features, k=self.random.randint(0, 4)), None
                ),
                self.pick(None, 0, -1, 1999, 1999, 2000, 2000),
                self.pick(None, *rates),
                self.mostly(self.pick(1, 3, 133, 195, 2**31 - 1), None, 0, -5),
            )
            for film_id in range(120)
        ]

    def rental(self) -> list[tuple]:
        return [
            (
                rental_id,
                self.mostly(rental_id, None),
                self.mostly(self.hot_key(130), None),
                self.pick(1, 2, 3, None),
                self.mostly(self.hot_key(70), None),
                self.shop_moment(),
            )
            for rental_id in range(300)
        ]

    def payment(self) -> list[tuple]:
        return [
            (
                payment_id * 3,
                self.hot_key(70),
                self.hot_key(6),
                self.pick(1, 2, 4, None),
                self.mostly(self.hot_key(320), None),
                self.money(),
                self.shop_moment(),
            )
            for payment_id in range(-20, 500)
        ]

    def crm_feed(self) -> list[dict]:
        def random_text(*typical_values: str) -> str | None:
            edge_cases = [
                None,
                None,
                "x" * 100,
                "x" * 101,
                "😀" * 100,
                *EDGE_CASE_STRINGS,
            ]
            return self.mostly(self.pick(*typical_values), *edge_cases, share=0.5)

        return [
            {
                "line_id": line_id,
                "file_kind": self.pick(
                    "clients", "clients", "ages", "attributes", "Clients"
                ),
                "client_id": self.mostly(self.hot_key(60), None, share=0.05),
                "client_firstname": random_text("Ann"),
                "client_lastname": random_text("Oak", "Elm"),
                "client_email": random_text(f"{line_id}@test.example"),
                "client_phone": random_text("0012"),
                "client_city": random_text("Ash"),
                "client_country": self.pick(None, "", "North", "north"),
                "age": self.pick(None, -3, 17, 18, 25, 26, 30, 31, 40, 41, 55, 56, 999),
                "utm_campaign": self.pick(None, "", "mail", "Mail"),
            }
            for line_id in range(-10, 450)
        ]

    def user_activity_log(self) -> list[tuple]:
        actions = ["visit", "visit", "registration", "Visit", "registration ", "", None]
        rows = [
            (
                self.mostly(self.hot_key(80), None),
                self.pick(*actions),
                self.mostly(self.shop_moment(), None, share=0.3),
                self.shop_moment(),
            )
            for _ in range(250)
        ]
        return rows + rows[:40]

    def hr_export(self) -> list[tuple]:
        def maybe_corrupt(value: str, *invalid_values: str) -> str | None:
            return self.mostly(value, None, "", *invalid_values, share=0.04)

        def random_name(*extra_names: str) -> str | None:
            valid_name = self.pick(
                "Ann Oak", "ann oak", "Bo  Elm ", "Cy de\nLa", 'Ян "Б;"', *extra_names
            )
            return maybe_corrupt(valid_name, "Ann", " Ann Oak", "Ann ")

        def random_address() -> str | None:
            valid_address = self.pick(
                "Ash, 1 Row", "Ash, 01 Row", "Юг, Studio 2 A, 3 B\r\n", " , 4  "
            )
            invalid_addresses = [
                "Ash 1 Row",
                "A, B, 1 Row",
                "Ash, Loft 1 Row",
                "Ash, 1 ",
                "Ash, ٣ Row",
            ]
            return maybe_corrupt(valid_address, *invalid_addresses)

        def random_date() -> str:
            valid_date = self.pick(
                "31.01.2020", "01.02.2020", "28.02.2020", "29.02.2020", "30.06.2020"
            )
            invalid_dates = [
                "29.02.2019",
                "1.02.2020",
                "2020-02-01",
                "01.13.2020",
                "29.02.1500",
            ]
            return self.mostly(
                valid_date, *invalid_dates, "01.01.0000", "01.02.2020\n", share=0.03
            )

        def random_period() -> str:
            return f"{random_date()} - {self.mostly(random_date(), 'now', share=0.2)}"

        salaries = ["100", "0100", "0", "9999999999"]
        rows = [
            (
                random_name(f"Only {self.random.randint(0, 9)}"),
                maybe_corrupt(self.mostly(random_date(), "10.10.1582", "01.01.0001")),
                maybe_corrupt(
                    f"{self.pick('e', 'E', '😀', 'ｅ')}{self.hot_key(12)}@test.example"
                ),
                random_address(),
                maybe_corrupt(self.pick("Clerk", "clerk", "t" * 50, "t" * 51)),
                maybe_corrupt(
                    self.mostly(self.pick("Desk", "d" * 51), *EDGE_CASE_STRINGS)
                ),
                random_address(),
                random_name(
                    "Out Sider", "Other Outsider", f"Only {self.random.randint(0, 9)}"
                ),
                maybe_corrupt(random_period(), "now - now", f"{random_date()}-now"),
                maybe_corrupt(self.pick(*salaries), "1" * 11, "1.5", "-1", "7\n", "٣"),
            )
            for _ in range(400)
        ]
        return [
            (line_id, *row)
            for line_id, row in enumerate([*rows, *rows[:30], (None,) * 10])
        ]

    def hr_later_exports(self) -> list[tuple]:
        rows = [row[1:] for row in self.hr_export()]
        for overflow in (0, 1):
            name = f"{'n' * (250 + overflow)} {'😀' * (250 + overflow)}"
            long_text = "w" * (100 + overflow)
            address = (
                f"{'c' * (50 + overflow)}, Studio {'1' * (3 + overflow)} {long_text}"
            )
            employee = (
                self.pick("Out Sider", "New Comer"),
                None,
                long_text,
                address,
                long_text,
                long_text,
                address,
            )
            rows += [(*employee, name, "01.01.2021 - now", "5")] * 9
        sampled_rows = [
            (export_no, *row)
            for export_no in (1, 4)
            for row in self.random.sample(rows, 200)
        ]
        return [
            (line_id, *row)
            for line_id, row in enumerate([*sampled_rows, (2, *[None] * 10)])
        ]

    def salary_order_log(self) -> list[dict]:
        def build_statement(seq: int) -> dict:
            row = {
                **self.salary_statement(),
                "seq": seq,
                "logged_at": self.shop_moment(),
            }
            delete_fields = {
                "op": "delete",
                "emp_id": None,
                "salary": None,
                "effective_from": None,
            }
            return self.mostly(row, row | delete_fields, share=0.3)

        return [build_statement(seq) for seq in range(-70, 4200, 7)]

    def hr_change_log(self) -> list[dict]:
        rows = [
            {"target_table": "employee", "emp_id": self.mostly(n, None)}
            for n in range(14)
        ]
        rows += [{"target_table": "employee", "emp_id": 1}]
        grades = [1, 2, 2, self.pick(3, None)]
        rows += [{"target_table": "grade_salary", "grade": grade} for grade in grades]
        rows += [self.salary_statement() for _ in range(350)]
        rows += [self.position_statement() for _ in range(200)]
        rows += [self.vacancy() for _ in range(200)]
        self.random.shuffle(rows)
        transactions = [self.transaction(txn_id) for txn_id in (None, *range(40))]
        interleaved_queues = [queue for queue in (rows, *transactions) for _ in queue]
        self.random.shuffle(interleaved_queues)
        dates = (date(2017, 12, 31), date(2018, 1, 1))
        return [
            {
                "op": "insert",
                **queue.pop(0),
                "seq": n * 7,
                "logged_at": self.moment(*dates),
            }
            for n, queue in enumerate(interleaved_queues, start=-50)
        ]

    def salary_statement(self) -> dict:
        dates = [
            date(2019, 11, 30),
            date(2020, 1, 1),
            date(2020, 1, 31),
            date(2020, 5, 15),
        ]
        return {
            "target_table": "employee_salary",
            "op": self.mostly(
                self.pick("insert", "update"), "delete", "INSERT", share=0.05
            ),
            "order_id": self.mostly(self.hot_key(70), None, share=0.05),
            "emp_id": self.mostly(self.hot_key(16), None, share=0.05),
            "salary": self.money(),
            "effective_from": self.mostly(self.pick(*dates), None, share=0.05),
        }

    def position_statement(self) -> dict:
        titles = [
            None,
            "",
            "специалист",
            "спец%",
            "_пециалист",
            "%ал%ст",
            "спе\\циалист",
        ]
        titles += ["%", "__"]
        titles += [
            "Спец%",
            "спец%\\",
            "a\\%b",
            "a%b",
            "a\\\\b",
            "a\\b",
            "ab",
            "a\nb",
            "😀_",
            "a.b",
        ]
        pos_id = self.random.randint(0, 50)
        return {
            "target_table": "position",
            "op": self.mostly(
                self.pick("insert", "update"), "delete", "delete", "truncate"
            ),
            "pos_id": self.mostly(pos_id, None, share=0.05),
            "pos_title": self.pick(*titles),
            "grade": self.pick(None, 1, 2, 3, 9),
            "manager_pos_id": self.mostly(pos_id - 1, None, pos_id, pos_id + 2),
        }

    def vacancy(self) -> dict:
        dates = [
            None,
            date(2013, 6, 19),
            date(2013, 6, 20),
            date(2016, 1, 27),
            date(2016, 1, 28),
        ]
        pos_id = self.mostly(self.hot_key(55), None)
        return {
            "target_table": "vacancy",
            "pos_id": pos_id,
            "create_date": self.pick(*dates),
        }

    def transaction(self, txn_id: int | None) -> list[dict]:
        def build_statement(op: str) -> dict:
            if op in ("begin", "commit", "savepoint", "rollback_to"):
                savepoint_name = self.mostly(self.pick("a", "b"), None, "A", share=0.04)
                return {"op": op, "txn_id": txn_id, "savepoint_name": savepoint_name}
            return {
                "op": op,
                "txn_id": txn_id,
                "target_table": self.mostly("projects", None, share=0.03),
                "project_id": self.mostly(self.hot_key(25), None, share=0.05),
                "project_name": self.pick(
                    None, "p" * 50, "p" * 51, f"p{txn_id}", *EDGE_CASE_STRINGS
                ),
                "employees_id": self.pick(None, [], [1, None, 1]),
                "amount": self.money(),
            }

        ops = [
            "insert",
            "insert",
            "update",
            "update",
            "delete",
            "savepoint",
            "rollback_to",
        ]
        body_ops = self.random.choices(ops, k=self.pick(2, 6, 10, 40))
        opening_ops = self.pick(
            [], ["begin"], ["savepoint"] * 4, ["insert", *["savepoint"] * 4]
        )
        double_commit_ops = ["commit", "insert", "rollback_to", "commit"]
        closing_ops = self.pick(["commit"], ["commit"], double_commit_ops, [])
        return [build_statement(op) for op in (*opening_ops, *body_ops, *closing_ops)]


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty Parquet file for each source table."""
    for name, schema in SCHEMAS.items():
        pq.write_table(create_arrow_table(schema, []), output_dir / f"{name}.parquet")
    return str(output_dir)
