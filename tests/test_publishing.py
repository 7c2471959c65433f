"""Tests for catalog publishing: atomicity on failure, conflicting tables and access from later sessions."""

from contextlib import suppress
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from submart.plans.audit import audit_reports
from submart.plans.checks import qa_report
from submart.plans.loads import (
    REBUILD,
    RELOAD,
    LoadPlan,
    dm_sales_performance,
    load,
    warehouse_reload,
)
from submart.plans.warehouse import MART, Warehouse
from submart.quality.blockers import LoadValidationError
from submart.quality.issues import ISSUE_LOG
from submart.reports.mart import DURATION, PAYMENTS
from submart.schemas import ENTITIES
from submart.sinks.errors import InvalidTargetError
from submart.sources.catalog_tables import read_catalog_tables
from submart.sources.raw import read_raw
from tests.comparing import assert_rows, assert_tables_equal, rows_of
from tests.crashes import Crash
from tests.small_business import AS_OF, TABLES, with_extra_rows
from tests.sources import write_source

MART_ONLY = LoadPlan(strict=False, derived=())


def test_view_update_is_atomic_when_any_ddl_statement_fails(
    spark, small_source, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark)
    original_sql = spark.sql
    load(warehouse, read_raw(spark, small_source), MART_ONLY, AS_OF)
    updated_tables = with_extra_rows(
        raw_customers=[("K4", "Fern", None, "2025-01-01")],
        raw_subscriptions=[("G", "K4", "Monthly", "2025-01-01", None, "5")],
        raw_transactions=[("pay-800", "G", "2025-01-01", "Success")],
    )
    monkeypatch.setattr("submart.plans.loads.ROWS_PER_BUCKET", 2)
    with patch.object(Warehouse, "register"):
        load(
            warehouse,
            read_raw(spark, write_source(tmp_path, **updated_tables)),
            MART_ONLY,
            AS_OF,
        )

    observed_states = []
    for failure_index in count():
        ddl_counter = count()

        def failing_sql(statement: str):
            if (
                statement.startswith(("CREATE", "ALTER", "DROP"))
                and next(ddl_counter) == failure_index
            ):
                raise Crash
            return original_sql(statement)

        with suppress(Crash), patch.object(spark, "sql", failing_sql):
            warehouse.register()
        view_df = spark.table(warehouse.schema.qualified(MART))
        observed_states.append(
            tuple(
                rows_of(view_df.filter("sub_id = 'G'").select("company_name", PAYMENTS))
            )
        )
        if next(ddl_counter) <= failure_index:
            break
    assert len(observed_states) > 8
    assert observed_states == sorted(observed_states)
    assert set(observed_states) == {(), (("Fern", 1),)}


def test_reload_rejects_managed_table_and_rebuild_renames_it(
    spark, small_source, target
):
    warehouse = Warehouse(spark, target)
    raw = read_raw(spark, small_source)
    warehouse.schema.create(target)
    spark.range(3).write.saveAsTable(warehouse.schema.qualified(ISSUE_LOG))
    with pytest.raises(InvalidTargetError, match="managed table"):
        load(warehouse, raw, RELOAD, AS_OF)
    assert warehouse.published().release == 0

    load(warehouse, raw, REBUILD, AS_OF)
    (backup_table,) = (
        name
        for name in warehouse.schema.names()
        if name.startswith(f"{ISSUE_LOG}_set_aside")
    )
    assert (
        warehouse.read(ISSUE_LOG).count(),
        warehouse.read(backup_table).count(),
    ) == (5, 3)
    assert_rows(
        audit_reports(warehouse).select("report", "status").distinct(),
        [("mrr", "PASS"), ("ltv", "PASS")],
    )


@pytest.mark.parametrize(
    ("entity", "column"),
    [
        ("transactions", "status"),
        ("subscriptions", "end_date"),
        ("customers", "country"),
    ],
)
def test_load_aborts_when_one_part_file_is_missing_a_column(
    spark, tmp_path, target, caplog, entity, column
):
    table_dir = (
        Path(write_source(tmp_path / "source", **TABLES)) / f"raw_{entity}.parquet"
    )
    table = pq.read_table(table_dir)
    pq.write_table(table[1:], table_dir / "part-000.parquet")
    pq.write_table(
        table[:1].rename_columns({column: "renamed"}), table_dir / "part-001.parquet"
    )
    assert_rows(
        warehouse_reload(spark, str(table_dir.parent), target), [("stopped", 0, 0)]
    )
    assert caplog.messages == [
        f"Load stopped, nothing was replaced. missing_column in {entity}.{column}"
    ]
    assert not Path(target).exists()


def test_catalog_load_resolves_columns_by_name_and_fails_on_missing_column(
    spark, small_source
):
    warehouse = Warehouse(spark)
    raw = read_raw(spark, small_source)
    spark.sql("CREATE SCHEMA crm")
    for entity in ENTITIES:
        raw[entity].selectExpr(
            "1 AS extra", *reversed(entity.columns)
        ).write.saveAsTable(f"crm.{entity.raw_table}")
    load(warehouse, read_catalog_tables(spark, "crm"), MART_ONLY, AS_OF)
    raw.transactions.withColumnRenamed("status", "state").write.saveAsTable(
        "crm.raw_transactions", mode="overwrite"
    )
    with pytest.raises(
        LoadValidationError, match="missing_column in transactions.status"
    ):
        load(warehouse, read_catalog_tables(spark, "crm"), RELOAD, AS_OF)
    assert warehouse.published().release == 1
    assert_tables_equal(
        warehouse.read(MART), dm_sales_performance(spark, small_source, as_of=AS_OF)
    )


def test_later_session_opens_warehouse_with_its_own_as_of_date(
    spark, small_source, target
):
    def get_duration(mart_df) -> int:
        return mart_df.filter("sub_id = 'B'").first()[DURATION]

    assert get_duration(dm_sales_performance(spark, small_source, target, AS_OF)) == 66
    assert (
        get_duration(
            dm_sales_performance(spark, small_source, target, date(2025, 2, 4))
        )
        == 1
    )
    loader = Warehouse(spark, target)
    reader = Warehouse(spark, target, "opened_later")
    assert get_duration(loader.read(MART)) == 66
    loader.close()
    assert loader.schema.names() == []
    for _ in range(2):
        reader.open(date(2025, 2, 13))
        assert get_duration(spark.table(f"opened_later.{MART}")) == 10
    assert reader.published().release == 1


def test_qa_report_is_read_only_and_consistent_across_load_plans(spark, tmp_path):
    # This month's payments lower LTV on a cash basis, but raise it when the annual payment counts as one twelfth.
    raw_tables = with_extra_rows(
        raw_subscriptions=[
            ("G", "K3", "Annual", None, None, "-120"),
            ("H", "K3", "Monthly", None, None, "50"),
        ],
        raw_transactions=[
            ("pay-800", "G", "2025-04-01", "Success"),
            ("pay-810", "H", "2025-04-02", "Success"),
        ],
    )
    source = write_source(tmp_path, **raw_tables)
    expected = qa_report(spark, source, as_of=AS_OF).toArrow()
    assert ("cumulative_ltv_non_decreasing", "PASS", "OK") in rows_of(expected)
    for plan in (RELOAD, REBUILD, MART_ONLY):
        warehouse = Warehouse(spark)
        load(warehouse, read_raw(spark, source), plan, AS_OF)
        assert_tables_equal(
            qa_report(spark, "no source is needed", warehouse.target), expected
        )
        assert warehouse.published().release == 1
