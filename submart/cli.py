"""Command-line interface. Run `python -m submart <command>`, or pass the same arguments to spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from submart.plans.audit import audit_reports
from submart.plans.catch_up import run_incremental_load
from submart.plans.checks import rebuild_with_checks, run_checks
from submart.plans.layout import optimize_layout, look_up
from submart.plans.listings import LISTING_ORDER, in_listing_order
from submart.plans.loads import REBUILD, RELOAD, try_load
from submart.plans.sorted_copies import LAYOUTS
from submart.plans.warehouse import Warehouse
from submart.queries import QUERIES
from submart.runtime import build_session, disposable_steps
from submart.sinks.catalog import CATALOG_SETTING
from submart.sinks.errors import InvalidTargetError
from submart.sinks.tables import TableSet
from submart.sources.catalog_tables import read_catalog_tables
from submart.sources.csv_folders import read_csv_folders
from submart.sources.export_lines import read_ingested
from submart.sources.raw import RawTables, read_raw
from submart.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

OK, STOPPED = 0, 1
READERS = {
    "parquet": read_raw,
    "csv": read_csv_folders,
    "csv-lines": partial(read_csv_folders, splittable=True),
    "catalog": read_catalog_tables,
    "ingested": read_ingested,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is non-zero if a step could not run."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("submart").setLevel(
        logging.INFO if arguments.verbose else logging.WARNING
    )
    if arguments.command is _list_queries:
        return _list_queries(arguments.query)
    spark = build_session(arguments.master)
    try:
        with disposable_steps(spark):
            return arguments.command(spark, arguments)
    except (AnalysisException, InvalidTargetError) as error:
        log.error("%s", error, exc_info=arguments.verbose)
        return STOPPED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="submart", description="Subscription reporting on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log each step of a load, and where an error arose",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=list(parents)
        )
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--target", required=True, help="folder of the warehouse"
    )
    warehouse_opts.add_argument(
        "--schema", default="dwh", help="catalog schema for its tables (default: dwh)"
    )
    load_opts = argparse.ArgumentParser(add_help=False)
    load_opts.add_argument(
        "--source",
        required=True,
        help="folder of the raw tables, or their catalog schema",
    )
    load_opts.add_argument("--format", choices=READERS, default="parquet")
    load_opts.add_argument(
        "--as-of", type=date.fromisoformat, help="reporting day (default: today)"
    )
    check_opts = argparse.ArgumentParser(add_help=False)
    check_opts.add_argument(
        "--probe",
        help="subscription that must have one payment (default: first annual one)",
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="new folder to write all rows to, as Parquet"
    )
    output_opts.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows to print without --output (default: 20)",
    )

    add_command(
        "reload", _load, "refill the warehouse", warehouse_opts, load_opts
    ).set_defaults(plan=RELOAD)
    add_command(
        "rebuild", _load, "drop and recreate the warehouse", warehouse_opts, load_opts
    ).set_defaults(plan=REBUILD)
    catch_up_cmd = add_command(
        "catch-up",
        _catch_up,
        "apply new changes and deliveries to the warehouse",
        warehouse_opts,
    )
    catch_up_cmd.add_argument(
        "--source", required=True, help="folder of the change logs and the feed"
    )
    catch_up_cmd.add_argument(
        "--as-of", type=date.fromisoformat, help="last day to apply (default: today)"
    )
    add_command(
        "check", _check, "print the acceptance report", warehouse_opts, check_opts
    )
    add_command(
        "rebuild-and-check",
        _rebuild_and_check,
        "rebuild, then check",
        warehouse_opts,
        load_opts,
        check_opts,
    )
    add_command(
        "audit",
        _audit,
        "compare the stored reports with what the tables give",
        warehouse_opts,
        output_opts,
    )
    open_cmd = add_command(
        "open",
        _open,
        "show a loaded warehouse in this session's catalog",
        warehouse_opts,
        output_opts,
    )
    open_cmd.add_argument(
        "--today",
        type=date.fromisoformat,
        help="end of open subscriptions (default: day of reading)",
    )
    open_cmd.add_argument("--sql", help="a query to run on it")
    add_command(
        "arrange",
        _arrange,
        "sort the warehouse's files for look-ups, now and in every load",
        warehouse_opts,
    )
    lookup_cmd = add_command(
        "look-up",
        _run_lookup,
        "find rows in the files sorted for the purpose",
        warehouse_opts,
        output_opts,
    )
    lookup_cmd.add_argument("by", choices=LAYOUTS)
    lookup_cmd.add_argument(
        "condition", help="in SQL, such as \"customer_id = 'CU-7'\""
    )
    list_cmd = add_command(
        "list",
        _list,
        "list a table or the mart in a set order",
        warehouse_opts,
        output_opts,
    )
    list_cmd.add_argument("name", choices=LISTING_ORDER)
    read_cmd = add_command(
        "read",
        _read,
        "read a table that a job has stored, such as a quarantine",
        output_opts,
    )
    read_cmd.add_argument("table")
    read_cmd.add_argument("--target", required=True)
    superseded_cmd = add_command(
        "superseded",
        _handle_superseded,
        "print the files and folders that a target no longer needs",
    )
    superseded_cmd.add_argument("--target", required=True)
    queries_cmd = add_command(
        "queries",
        _list_queries,
        "print the purposes of all queries, or the rules of one",
    )
    queries_cmd.add_argument("query", nargs="?", choices=QUERIES, metavar="query")
    run_cmd = add_command("run", _run, "run a query or job by name", output_opts)
    run_cmd.add_argument("query", choices=QUERIES, metavar="query")
    run_cmd.add_argument("--source", required=True, help="folder of the raw tables")
    run_cmd.add_argument(
        "--target",
        help="folder of the job's stored tables (default: a new scratch folder)",
    )
    run_cmd.add_argument(
        "--as-of", type=date.fromisoformat, help="reporting day (default: today)"
    )
    run_cmd.add_argument(
        "--every",
        help="keep a stream running, with a batch at this interval ('1 minute')",
    )
    run_cmd.add_argument(
        "--files-per-batch",
        type=int,
        help="most files that a stream takes in one batch",
    )
    run_cmd.add_argument(
        "--months",
        type=int,
        help="number of month ends to backfill, up to the reporting day",
    )
    run_cmd.add_argument(
        "--redo",
        action="store_true",
        default=None,
        help="backfill those that are stored already too",
    )
    run_cmd.set_defaults(refuse=run_cmd.error)
    return parser


def _warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, arguments.target, arguments.schema)


def _read_raw_tables(spark: SparkSession, arguments: argparse.Namespace) -> RawTables:
    return READERS[arguments.format](spark, arguments.source)


def _load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, arguments)
    if not try_load(
        warehouse, _read_raw_tables(spark, arguments), arguments.plan, arguments.as_of
    ):
        return STOPPED
    warehouse.summary().show(truncate=False)
    _warn_if_schema_not_persistent(warehouse)
    return OK


def _catch_up(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, arguments)
    run_incremental_load(warehouse, arguments.source, arguments.as_of)
    warehouse.summary().show(truncate=False)
    return OK


def _open(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, arguments)
    warehouse.open(arguments.today)
    if arguments.sql:
        return _output_rows(spark.sql(arguments.sql), arguments)
    _warn_if_schema_not_persistent(warehouse)
    return OK


def _warn_if_schema_not_persistent(warehouse: Warehouse) -> None:
    if not warehouse.schema.outlives_session():
        message = "The schema %s ends with this command; its files stay. Set %s=hive to keep it, or use `open` later."
        log.warning(message, warehouse.schema.name, CATALOG_SETTING)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    return _output_rows(
        audit_reports(_warehouse(spark, arguments)).orderBy(
            "status", "report", "month_start"
        ),
        arguments,
    )


def _check(spark: SparkSession, arguments: argparse.Namespace) -> int:
    _print_report(run_checks(_warehouse(spark, arguments), arguments.probe))
    return OK


def _rebuild_and_check(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, arguments)
    result = rebuild_with_checks(
        warehouse, _read_raw_tables(spark, arguments), arguments.as_of, arguments.probe
    )
    _print_report(result.report)
    if result.report:
        _warn_if_schema_not_persistent(warehouse)
    return result.exit_status


def _arrange(spark: SparkSession, arguments: argparse.Namespace) -> int:
    optimize_layout(_warehouse(spark, arguments))
    return OK


def _run_lookup(spark: SparkSession, arguments: argparse.Namespace) -> int:
    return _output_rows(
        look_up(_warehouse(spark, arguments), arguments.by, arguments.condition),
        arguments,
    )


def _list(spark: SparkSession, arguments: argparse.Namespace) -> int:
    df = _warehouse(spark, arguments).read(arguments.name)
    return _output_rows(in_listing_order(arguments.name, df), arguments)


def _read(spark: SparkSession, arguments: argparse.Namespace) -> int:
    tables = TableSet(spark, arguments.target)
    if arguments.table not in tables:
        raise InvalidTargetError(
            f"{tables.target} has no table {arguments.table}. Its tables are {sorted(tables)}."
        )
    return _output_rows(tables.read(arguments.table), arguments)


def _handle_superseded(spark: SparkSession, arguments: argparse.Namespace) -> int:
    for path in TableSet(spark, arguments.target).superseded():
        print(path)
    return OK


def _list_queries(chosen: str | None) -> int:
    summaries = (
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    print(inspect.getdoc(QUERIES[chosen]) if chosen else "\n".join(summaries))
    return OK


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    query = QUERIES[arguments.query]
    trigger = TriggerConfig(arguments.files_per_batch, arguments.every)
    cli_options = {
        name: getattr(arguments, name) for name in ("target", "as_of", "months", "redo")
    }
    cli_options["pace"] = trigger if trigger != TriggerConfig() else None
    options = {name: value for name, value in cli_options.items() if value is not None}
    query_params = inspect.signature(query).parameters
    unsupported = sorted(options.keys() - query_params.keys())
    if unsupported:
        arguments.refuse(f"{arguments.query} takes no {' and no '.join(unsupported)}")
    if "as_of" in query_params:
        # A streaming query can run past midnight, so pass a callable instead of a fixed date.
        options.setdefault(
            "as_of", date.today if "pace" in query_params else date.today()
        )
    if "today" in query_params:
        options["today"] = None
    return _output_rows(query(spark, arguments.source, **options), arguments)


def _output_rows(df: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.show, truncate=False)
    return OK


def _print_report(report: Sequence[Row]) -> None:
    for row in report:
        print(f"{row.check_name} | {row.status} | {row.details or ''}")
