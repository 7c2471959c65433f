"""A synthetic dataset small enough to calculate expected results by hand."""

from datetime import date

AS_OF = date(2025, 4, 10)

CUSTOMERS = [
    ("K1", "Kestrel Press", "Norland", "2024-12-20"),
    (" K2 ", " Marrow & Vine ", "Sudria", "2025-02-03"),
    ("K3", "Quiet Harbour", None, "2025-03-31"),  # no subscriptions
]
SUBSCRIPTIONS = [
    (
        "A",
        "K1",
        "Annual",
        "2024-11-20",
        "2025-11-19",
        "1000",
    ),  # annual term spanning 13 calendar months
    (
        "B",
        "K2",
        "Monthly",
        "2025-02-03",
        " ",
        "45.505",
    ),  # no end date; the price rounds up
    (
        "C",
        "K2",
        "annual",
        "2025-03-20",
        "2025-03-05",
        "30",
    ),  # lowercase plan; end before start, same month
    ("D", "K9", "Monthly", "2025-01-31", "2025-02-27", "12.5"),  # unknown customer
    (
        "E",
        "K1",
        "Monthly",
        "2025-02-10",
        "2025-01-10",
        "70",
    ),  # end before start, different months
    (
        "F",
        "K1",
        "Annual",
        "2025-01-01",
        "2025-12-31",
        "1200",
    ),  # the only active subscription in its last month
]
TRANSACTIONS = [
    ("pay-100", "A", "2024-11-20", "Success"),  # before the customer's signup month
    ("pay-120", "A", "2025-01-05", "success"),  # invalid status (lowercase)
    ("pay-150", "F", "2025-01-02", "Success"),
    ("pay-210", "B", "2025-02-03", "Success"),
    (
        "pay-99",
        " B",
        "2025-02-03 ",
        "Success ",
    ),  # duplicate of pay-210; sorts first numerically, last lexically
    ("pay-300", "B", "2025-03-03", "Failed"),
    ("pay-310", "B", "2025-03-06", "Success"),
    ("pay-320", "B", "2025-03-09", "Refunded"),
    ("pay-330", "C", "2025-03-20", "Success"),  # after the subscription's end date
    ("pay-400", "B", "2025-05-03", "Success"),  # after the as-of date
    ("pay-500", "Z", "2025-01-15", "Success"),  # unknown subscription
]
TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_subscriptions": SUBSCRIPTIONS,
    "raw_transactions": TRANSACTIONS,
}


def with_extra_rows(**extra_rows: list[tuple]) -> dict[str, list[tuple]]:
    """Return the base tables with the given rows appended."""
    return {
        name: TABLES.get(name, []) + extra_rows.get(name, [])
        for name in TABLES | extra_rows
    }
