"""Default reporting dates for queries. They are fixed so that no result implicitly depends on the system clock."""

from datetime import date

# The date of the full CRM extract.
EXTRACT_DAY = date(2026, 6, 30)

# The last day covered by the change logs and the transaction feed that followed the extract.
DELIVERY_DAY = date(2026, 9, 30)
