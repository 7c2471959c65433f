"""What stops a strict load: missing columns, values that cannot be typed, and ids that cannot be primary keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    trim,
    when,
)

from submart.cleaning.rows import is_unparseable, cast_raw_column
from submart.cleaning.tables import dedupe_transactions
from submart.functions.ids import IdOrder, number_too_large
from submart.functions.statuses import is_free_text
from submart.operators.dedupe import find_key_violations, may_violate_key
from submart.operators.joins import MAX_HOT_KEYS, union_by_name
from submart.schemas import CUSTOMERS, ENTITIES, SUBSCRIPTIONS, TRANSACTIONS, Entity
from submart.sources.raw import (
    MISSING_COLUMN_SENTINEL,
    RawTables,
    read_raw_with_deliveries,
)

BLOCKER_COLUMNS = ("entity", "column_name", "rule", "value", "row_count")
MAX_BLOCKERS_SHOWN = 5
MISSING_COLUMN = "missing_column"

# Two transaction counters computed in the same query as the blocker checks.
ALL_ROWS, FREE_TEXT_ROWS = TALLIES = ("all_rows", "free_text_rows")
# A subscription with fewer free-text status rows than this cannot skew its bucket.
HOT_SUBSCRIPTION_MIN_ROWS = 5_000


class LoadValidationError(Exception):
    """Raised when the input to a strict load fails validation. `blockers` holds the first few violations."""

    def __init__(self, blockers: Sequence[Row]):
        self.blockers = blockers
        super().__init__(
            "Load stopped, nothing was replaced. "
            + "; ".join(map(self._describe, blockers))
        )

    @staticmethod
    def _describe(blocker: Row) -> str:
        prefix = f"{blocker.rule} in {blocker.entity}.{blocker.column_name}"
        return (
            prefix
            if blocker.rule == MISSING_COLUMN
            else f"{prefix}: {blocker.value!r} (rows: {blocker.row_count})"
        )


@dataclass(frozen=True)
class InputStats:
    """The raw transaction count and the subscription ids that may still be hot keys after deduplication."""

    transactions: int
    busy: tuple[str | None, ...]


def inspect_input(raw: RawTables, order: IdOrder, strict: bool) -> InputStats:
    """Collect transaction stats and, if `strict`, raise `LoadValidationError` for blockers found before deduplication.

    Stats and validation share one scan of the transaction values, plus a row count.
    """
    if raw.absent:
        raise LoadValidationError(
            [
                Row(*BLOCKER_COLUMNS)(*column, MISSING_COLUMN, None, None)
                for column in raw.absent
            ]
        )
    if strict:
        read_entity = raw.marking_gaps or raw.__getitem__
        checks = {
            entity: [
                *_build_missing_column_checks(entity),
                *_build_value_checks(entity, order),
            ]
            for entity in ENTITIES
        }
        checks[TRANSACTIONS] += _build_volume_counters()
        counts = [
            _count_violations(read_entity(entity), entity, checks[entity])
            for entity in ENTITIES
        ] + _find_record_key_blockers(raw)
    else:
        counts = [
            _count_violations(raw.transactions, TRANSACTIONS, _build_volume_counters())
        ]
    counts.append(
        raw.transactions.agg(lit(ALL_ROWS).alias("rule"), count("*").alias("row_count"))
    )
    rule = col("rule")
    row_count = col("row_count")
    relevant_counts = union_by_name(counts).filter(
        (rule != FREE_TEXT_ROWS) | (row_count >= HOT_SUBSCRIPTION_MIN_ROWS)
    )
    blockers_first = (
        rule != MISSING_COLUMN,
        when(rule.isin(*TALLIES), -row_count),
        *BLOCKER_COLUMNS,
    )
    results = relevant_counts.orderBy(*blockers_first).take(1 + MAX_HOT_KEYS)
    missing_columns = [row for row in results if row.rule == MISSING_COLUMN]
    if blockers := missing_columns or [
        row for row in results if row.rule not in TALLIES
    ]:
        raise LoadValidationError(blockers[:MAX_BLOCKERS_SHOWN])
    transaction_count = sum(row.row_count for row in results if row.rule == ALL_ROWS)
    return InputStats(
        transaction_count,
        tuple(row.value for row in results if row.rule == FREE_TEXT_ROWS),
    )


def stop_on_clashing_ids(rows: DataFrame, entity: Entity) -> None:
    if may_violate_key(rows, entity.id_column):
        if (
            blockers := find_key_blockers(rows, entity)
            .orderBy(*BLOCKER_COLUMNS)
            .take(MAX_BLOCKERS_SHOWN)
        ):
            raise LoadValidationError(blockers)


def _build_value_checks(entity: Entity, order: IdOrder) -> list[Column]:
    """Build date, amount and id overflow checks. Text ordering does not parse ids, so it skips the overflow check."""
    rules: list[tuple[str, str, Column]] = [
        *(
            (name, "bad_date", is_unparseable(entity, name))
            for name in entity.date_columns
        ),
        *(
            (name, "bad_amount", is_unparseable(entity, name))
            for name in entity.amount_columns
        ),
    ]
    if entity is TRANSACTIONS and order is IdOrder.NUMBER:
        rules.append(("tx_id", "number_too_large", number_too_large(col("tx_id"))))
    return [
        when(is_invalid, _build_violation(name, rule, col(name)))
        for name, rule, is_invalid in rules
    ]


def _build_missing_column_checks(entity: Entity) -> list[Column]:
    return [
        when(
            col(name) == MISSING_COLUMN_SENTINEL, _build_violation(name, MISSING_COLUMN)
        )
        for name in entity.columns
    ]


def _build_volume_counters() -> list[Column]:
    free_text_counter = _build_violation("sub_id", FREE_TEXT_ROWS, trim("sub_id"))
    return [when(is_free_text(trim("status")), free_text_counter)]


def _build_violation(
    column_name: str, rule: str, value: Column | None = None
) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        lit(rule).alias("rule"),
        lit(value).alias("value"),
    )


def _count_violations(
    raw_df: DataFrame, entity: Entity, checks: Sequence[Column]
) -> DataFrame:
    """Count violations in one scan. Only failing rows are exploded per rule, and only invalid values are shuffled."""
    return (
        raw_df.filter(coalesce(*checks).isNotNull())
        .select(inline(array(*checks)))
        .dropna(subset="rule")
        .groupBy(lit(entity.name).alias("entity"), "column_name", "rule", "value")
        .agg(count("*").alias("row_count"))
    )


def find_key_blockers(rows: DataFrame, entity: Entity) -> DataFrame:
    """Find null and duplicate primary keys in the typed rows to be loaded."""
    key = col(entity.id_column)
    return find_key_violations(rows, entity.id_column).select(
        lit(entity.name).alias("entity"),
        lit(entity.id_column).alias("column_name"),
        when(key.isNull(), "null_key").otherwise("repeated_key").alias("rule"),
        key.alias("value"),
        "row_count",
    )


def _find_record_key_blockers(raw: RawTables) -> list[DataFrame]:
    def select_ids(entity: Entity) -> DataFrame:
        return raw[entity].select(
            cast_raw_column(entity, entity.id_column).alias(entity.id_column)
        )

    return [
        find_key_blockers(select_ids(entity), entity)
        for entity in (CUSTOMERS, SUBSCRIPTIONS)
    ]


def find_all_blockers(raw: RawTables, order: IdOrder = IdOrder.NUMBER) -> DataFrame:
    value_blockers = [
        _count_violations(raw[entity], entity, _build_value_checks(entity, order))
        for entity in ENTITIES
    ]
    deduped_transactions = dedupe_transactions(raw.transactions, order)
    return union_by_name(
        [
            *value_blockers,
            *_find_record_key_blockers(raw),
            find_key_blockers(deduped_transactions, TRANSACTIONS),
        ]
    )


def load_blockers(spark: SparkSession, source: str) -> DataFrame:
    """Report every value and key that would block a strict load once the deliveries are appended.

    Deliveries include all feed rows and the logged inserts. An empty result means the load would pass validation.
    """
    return find_all_blockers(read_raw_with_deliveries(spark, source))
