"""Raw tables dominated by edge cases. All rows are synthetic and deliberately corrupted.

Values are drawn from small pools so that ties, duplicates and boundary values are frequent. Foreign keys
are skewed: one customer and one subscription each account for about a third of the referencing rows.
"""

import random
from datetime import date, timedelta

from tests.sources import parse_utc_timestamp

BAD_DATES = [
    None,
    "",
    "  ",
    "n/a",
    "2026-02-30",
    "2026-7-04",
    "2026",
    "0000-01-01",
    "2026-07-04\t",
    "2026-07-04\n",
]
ALTERNATE_FORMAT_DATES = [
    "20260704",
    "2026/07/04",
    "07/04/2026",
    "13/04/2026",
    "Jul 4 2026",
    "jUL 04 2026",
    "Jul  4 2026",
    "Foo 4 2026",
    "Feb 29 2025",
    "2026-07-04 13:05:00",
    "2026-07-04 24:00:00",
    "00000704",
    " 20240229 ",
    "٢٠٢٦-07-04",
]
AMOUNTS = [
    "100",
    "100.00",
    "1200",
    "0.01",
    "0.07",
    "10.005",
    "-10.005",
    "+7.5",
    ".5",
    "5.",
    "0",
    "-250",
    "33.33",
    "0099.994",
    "9999999999.99",
    None,
    "",
    "1e3",
    "1,200",
    "9999999999.995",
    "12\t",
    "-",
    "NaN",
]
PLANS = (
    ["Monthly"] * 8
    + ["Annual"] * 6
    + ["annual", "Annual\t", "Mon-thly", "Trial", "", None]
)
STATUSES = (
    ["Success"] * 10
    + ["Failed"] * 6
    + ["Refunded"] * 3
    + ["success", "Success\t", "Pending", "", None]
)
COUNTRIES = ["Norland"] * 5 + ["Sudria", "Sudria", "SUDRIA", "岚屿国", "", None]
NAMES = [
    "Northwind Mills",
    "northwind-mills",
    "Northwind Mill",
    "Northwind Hills",
    "Northwind Hill",
    "Nortwhind Mills",
    "Café Ümlaut 12",
    "Cafe Ümlaut 12",
    "Tiny Co",
    "Tiny Co.",
    "Eight ch 1",
    "Eight ch",
    "𝒜𝒜 Long Names",
    "𝒜ℬ Long Names",
    'Quote "and", comma',
    "Two\nlines\r\nand more",
    " No break ",
    "",
    None,
]
MONTH_BOUNDARY_DATES = [
    "2024-02-29",
    "2025-01-31",
    "2025-08-31",
    "2026-01-31",
    "2026-05-31",
    "2026-06-30",
    "2026-07-01",
]
GAP_SECONDS = [0, 0, 1, 59, 1799, 1800, 1801, 3600, 7200, 72 * 3600, 72 * 3600 + 1]
EXPORT_LINES = [
    "",
    "a,b,c,d",
    "a,b,c,d,e,f",
    ",,,",
    '"",,"",',
    '"a,1","b ""2""", c ,""""',
    'a,b"c,d,e',
    '"a"b,c,d,e',
    '"a,b,c,d',
    "a;b;c;d",
    "a,b,c",
    "a,b,c,d,",
    ' "a",b,c,d',
    "tx_id,sub_id,tx_date,status",
    " ",
    "岚,𝒜,\t,\\",
    "customer_id,company_name,country,signup_date",
    '"tx_id",sub_id,tx_date,status',
    '"' + 'x""' * 20_000 + '",b,c,d',
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def padded(self, text: str | None) -> str | None:
        return (
            self.pick([f" {text}", f"{text}  "])
            if text is not None and self.sometimes(0.1)
            else text
        )

    def day(self, lookback_days: int = 900) -> str:
        if self.sometimes(0.1):
            return self.pick(MONTH_BOUNDARY_DATES)
        return str(
            date(2026, 10, 15)
            - timedelta(self.random.randrange(lookback_days // 5) * 5)
        )

    def date_text(self, iso_date: str) -> str | None:
        return self.pick(BAD_DATES) if self.sometimes(0.06) else self.padded(iso_date)

    def link(self, prefix: str, num_keys: int) -> str | None:
        if self.sometimes(0.3):
            return f"{prefix}-0"
        if self.sometimes(0.08):
            return self.pick(
                [
                    None,
                    "",
                    "--",
                    f"{prefix.lower()}_1",
                    f"{prefix}-1\t",
                    f"{prefix}-{num_keys + 1}",
                ]
            )
        return self.padded(f"{prefix}-{self.random.randrange(num_keys)}")

    def customer(self, customer_id: str | None) -> tuple:
        name = self.padded(self.pick(NAMES))
        country = self.padded(self.pick(COUNTRIES))
        return customer_id, name, country, self.date_text(self.day(1400))

    def subscription(self, sub_id: str | None) -> tuple:
        start = self.day()
        end = date.fromisoformat(start) + timedelta(
            self.pick([-40, -1, 0, 4, 4, 9, 29, 30, 59, 364, 364, 3000])
        )
        end_text = (
            self.pick([None, " "]) if self.sometimes(0.25) else self.date_text(str(end))
        )
        plan = self.padded(self.pick(PLANS))
        amount = self.padded(self.pick(AMOUNTS))
        return (
            sub_id,
            self.link("CU", 60),
            plan,
            self.date_text(start),
            end_text,
            amount,
        )

    def transaction(self) -> tuple:
        n = self.random.randrange(120)
        id_variants = [
            f"TX-{n}",
            f"tx{n:05d}",
            f" TX-{n}",
            f"a{n}-10",
            "0",
            "000",
            "abc",
            "Abc",
            "",
            None,
            "é",
            "𝒜",
            "￮",
        ]
        tx_id = self.pick(
            id_variants
            + [
                "9223372036854775807",
                "x9223372036854775808",
                "1" + "0" * 40,
                "0" * 30 + "7",
            ]
        )
        return (
            tx_id,
            self.link("SB", 300),
            self.date_text(self.day(400)),
            self.padded(self.pick(STATUSES)),
        )

    def records(self, make_row, prefix: str, num_keys: int) -> list[tuple]:
        rows = [make_row(self.padded(f"{prefix}-{n}")) for n in range(num_keys)]
        conflicting_rows = [
            make_row(self.pick([None, f"{prefix}-{n}"])) for n in range(5, num_keys, 17)
        ]
        return self.shuffled(
            rows
            + conflicting_rows
            + self.random.sample(rows, 9)
            + [make_row(""), (None,) * len(rows[0])]
        )

    def changes(
        self, make_row, prefix: str, num_keys: int, num_rows: int
    ) -> list[tuple]:
        change_log = []
        value_pool = [make_row(None)[1:] for _ in range(4)]
        for change_id in self.random.sample(range(10 * num_rows), num_rows):
            days = self.random.randrange(12)
            minutes = 20 * self.random.randrange(9)
            changed_at = parse_utc_timestamp("2026-07-01") + timedelta(
                days=days, minutes=minutes
            )
            op = self.pick(
                [
                    "insert",
                    "insert",
                    "update",
                    "update",
                    "update",
                    "delete",
                    " delete",
                    "Delete",
                    " insert",
                ]
            )
            row = self.pick(value_pool) if self.sometimes(0.7) else make_row(None)[1:]
            change_log.append(
                (change_id, changed_at, op, self.link(prefix, num_keys + 10), *row)
            )
        return self.shuffled(
            change_log + self.random.sample(change_log, num_rows // 10)
        )

    def feed(self, redelivery_pool: list[tuple], num_rows: int) -> list[tuple]:
        delivered_at = parse_utc_timestamp("2026-07-01")
        deliveries = []
        for delivery_id in range(num_rows):
            delivered_at = (
                parse_utc_timestamp("2026-07-01")
                if self.sometimes(0.03)
                else delivered_at + timedelta(seconds=self.pick(GAP_SECONDS))
            )
            tx_id, sub_id, tx_date, status = (
                self.pick(redelivery_pool)
                if self.sometimes(0.3)
                else self.transaction()
            )
            if self.sometimes(0.3):
                tx_id = self.transaction()[0]
            if self.sometimes(0.08):
                tx_date = self.pick(ALTERNATE_FORMAT_DATES)
            deliveries.append(
                (delivery_id, delivered_at, tx_id, sub_id, tx_date, status)
            )
        return self.shuffled(deliveries)

    def shuffled(self, rows: list[tuple]) -> list[tuple]:
        return self.random.sample(rows, len(rows))


def tables(seed: int) -> dict[str, list[tuple]]:
    generator = EdgeCaseGenerator(seed)
    transactions = [generator.transaction() for _ in range(4000)]
    lines = [
        (entity, line)
        for entity in ("customers", "subscriptions", "transactions", "Customers")
        for line in EXPORT_LINES
    ]
    return {
        "raw_customers": generator.records(generator.customer, "CU", 60),
        "raw_subscriptions": generator.records(generator.subscription, "SB", 300),
        "raw_transactions": transactions + transactions[:200],
        "raw_customer_changes": generator.changes(generator.customer, "CU", 60, 150),
        "raw_subscription_changes": generator.changes(
            generator.subscription, "SB", 300, 500
        ),
        "raw_transaction_feed": generator.feed(transactions, 1200),
        "raw_export_lines": [
            (n, f"export_{n % 3}.csv", *line)
            for n, line in enumerate(lines + lines[:5])
        ],
    }
