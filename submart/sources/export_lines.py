"""Ingest a legacy system's CSV exports, which are delivered line by line."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substr,
    when,
)

from submart.runtime import run_concurrently
from submart.schemas import ENTITIES, Entity
from submart.sinks.tables import TableSet
from submart.sources.raw import RawTables, read_export_lines

LINES = "export_lines"
QUARANTINE = "export_quarantine"
ACCEPTED = "accepted"
REJECTION_REASONS = ("unknown_entity", "malformed", "field_count")
FIELD_COLUMNS = tuple(
    f"field_{n + 1}" for n in range(max(len(entity.columns) for entity in ENTITIES))
)

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes. Possessive
# quantifiers keep matching linear and prevent stack overflows on long lines.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
RECORD_PATTERN = rf"^(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `outcome` and, for accepted lines, the parsed fields.

    Spark's CSV parser is not used because it tolerates stray quotes and cannot report why a line is invalid.
    """
    line = col("line")
    entity = col("entity")
    fields = col("fields")
    expected_header = coalesce(
        *(when(entity == e.name, ",".join(e.columns)) for e in ENTITIES)
    )
    expected_field_count = coalesce(
        *(when(entity == e.name, len(e.columns)) for e in ENTITIES)
    )
    outcome = (
        when(expected_header.isNull(), "unknown_entity")
        .when(line == "", "empty")
        .when(line == expected_header, "header")
        .when(fields.isNull(), "malformed")
        .when(size(fields) != expected_field_count, "field_count")
        .otherwise(ACCEPTED)
    )
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({FIELD_PATTERN})"), 1
    )
    is_accepted = col("outcome") == ACCEPTED
    return (
        lines.withColumn("fields", when(line.rlike(RECORD_PATTERN), raw_fields))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: when(is_accepted, _unquote(get(fields, i)))
                for i, name in enumerate(FIELD_COLUMNS)
            }
        )
        .drop("fields")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def ingest(stored: TableSet, lines: DataFrame) -> None:
    """Record each new line, appending accepted lines to their raw table and rejected lines to the quarantine."""
    if LINES in stored:
        lines = lines.join(stored.read(LINES), "line_id", "left_anti")
    outcome = col("outcome")
    is_rejected = outcome.isin(*REJECTION_REASONS)
    parsed_df = stored.append(
        LINES, parse_lines(lines).withColumn("line", when(is_rejected, col("line")))
    )

    def get_accepted_records(entity: Entity) -> DataFrame:
        accepted_df = parsed_df.filter(
            (outcome == ACCEPTED) & (col("entity") == entity.name)
        )
        return accepted_df.select(*FIELD_COLUMNS[: len(entity.columns)]).toDF(
            *entity.columns
        )

    rejected_df = parsed_df.filter(is_rejected).select(
        "line_id", "file_name", "entity", "line", outcome.alias("reason")
    )
    rows_by_table = {
        QUARANTINE: rejected_df,
        **{entity.raw_table: get_accepted_records(entity) for entity in ENTITIES},
    }
    run_concurrently(
        stored.spark,
        *(partial(stored.append, name, df) for name, df in rows_by_table.items()),
    )
    stored.publish()


def read_ingested(spark: SparkSession, target: str) -> RawTables:
    """Read the accepted records in an ingestion target as raw tables for a load."""
    stored = TableSet(spark, target)
    return RawTables(*(stored.read(entity.raw_table) for entity in ENTITIES))


def export_files_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse export lines into string-typed raw tables and return the outcome of every line.

    Empty lines and headers are skipped at any position. Lines with an unknown entity, malformed quoting or
    the wrong field count are quarantined. The job is idempotent: each line is ingested only once.
    """
    stored = TableSet(spark, target, job="export_files_ingest")
    ingest(stored, read_export_lines(spark, source))
    return stored.read(LINES).select("line_id", "entity", "outcome", *FIELD_COLUMNS)
