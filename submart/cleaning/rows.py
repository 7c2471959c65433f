"""Cast raw columns to their warehouse types and detect unparseable values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, trim, when

from submart.functions.parsing import parse_amount, parse_date
from submart.schemas import Entity


def cast_raw_column(entity: Entity, col_name: str) -> Column:
    """Cast a raw column to its warehouse type, trimming strings and turning unparseable values into null."""
    if col_name in entity.date_columns:
        return parse_date(col_name)
    if col_name in entity.amount_columns:
        return parse_amount(col_name)
    return col(col_name) if col_name in entity.kept_as_delivered else trim(col_name)


def typed(raw: DataFrame, entity: Entity) -> DataFrame:
    """Cast the entity's columns in `raw`. Other columns pass through unchanged."""
    return raw.withColumns(
        {col_name: cast_raw_column(entity, col_name) for col_name in entity.columns}
    )


def is_unparseable(entity: Entity, col_name: str) -> Column:
    """Check whether a raw date or amount is present but fails to parse. The result is never null."""
    is_present = col(col_name).isNotNull()
    if col_name in entity.blank_means_null:
        is_present &= trim(col_name) != ""
    return is_present & cast_raw_column(entity, col_name).isNull()


def first_unparseable_column(entity: Entity) -> Column:
    """Return the name of the row's first unparseable column, or null if there is none."""
    col_names = (*entity.date_columns, *entity.amount_columns)
    return coalesce(
        *(when(is_unparseable(entity, col_name), col_name) for col_name in col_names)
    )
