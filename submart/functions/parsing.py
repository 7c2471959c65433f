"""Parse dates and amounts from CRM strings. Unparseable values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim, when

AMOUNT_TYPE = "decimal(12,2)"

# Spark's casts alone would also accept '2026', '2026-7-4', '1e3' and tab-padded values.
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)\z"


def parse_date(text: Column | str) -> Column:
    """Parse the trimmed text as a yyyy-MM-dd date, or return null if it is invalid."""
    trimmed = trim(text)
    return when(trimmed.rlike(ISO_DATE_PATTERN), trimmed.try_cast("date"))


def parse_amount(text: Column | str) -> Column:
    """Parse the trimmed text as a plain decimal, rounded half away from zero to cents. Null if invalid or too large."""
    trimmed = trim(text)
    return when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(AMOUNT_TYPE))


def normalize_text(text: Column | str, keep: str) -> Column:
    """Remove characters outside the regex character class `keep` and lowercase the result."""
    return lower(regexp_replace(text, f"[^{keep}]+", ""))
