"""Turn exam result spreadsheets into clean, audited relational tables.

The exit status is 1 when a load is rejected or a validation check fails.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marksheet.catalog import QUERIES
from marksheet.plans.build import rebuild
from marksheet.plans.exchange import export, restore
from marksheet.plans.ingest.staging import sheet_entries
from marksheet.plans.models import passing
from marksheet.plans.updates import append
from marksheet.plans.validation import suite
from marksheet.schema.tables import DATA_MODEL
from marksheet.session import build_session
from marksheet.sinks.database import Database, load_tables, table_figures
from marksheet.sinks.dialects import ORACLE, SQLITE
from marksheet.sinks.store import Store
from marksheet.sources.dataset import Dataset
from marksheet.sources.sheets import read_sheets
from marksheet.sources.workbooks import stream_workbook_files, read_workbook_files
from marksheet.streaming.workbooks import ingest_workbooks

_SCRIPT_DIALECTS = {dialect.name: dialect for dialect in (SQLITE, ORACLE)}
_MAX_DISPLAY_ROWS = 40

Command = Callable[[SparkSession, argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    return 0 if options.command(build_session(dict(options.conf)), options) else 1


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build and publish the five tables and their SQL script from XLSX workbooks."""
    store = Store(spark, options.output)
    load, log_df = rebuild.from_workbooks(
        read_workbook_files(spark, options.sources),
        store,
        dialects=[
            _SCRIPT_DIALECTS[name]
            for name in dict.fromkeys(options.dialect or [SQLITE.name])
        ],
        sessions=[label for label, _ in options.sources],
        strict=options.strict,
        allow_empty=False,
    )
    _show_dataframe(log_df.drop("published"))
    rejected_df = rebuild.get_run_report_store(store).read("refused_workbooks")
    if not rejected_df.isEmpty():
        print("Refused workbooks:")
        _show_dataframe(
            rejected_df.select("file_name", "verdict", "rows_without_code", "error")
        )
    return _show_load_result(load, store)


def _rebuild_sheets(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build and publish the five tables from sheets stored as Parquet."""
    store = Store(spark, options.output)
    load, log_df = rebuild.from_sheets(read_sheets(spark, options.sources), store)
    _show_dataframe(log_df.drop("published"))
    return _show_load_result(load, store)


def _append(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Append new exam sessions from Parquet sheets to the published tables."""
    try:
        appended_df = append.append_sessions(
            read_sheets(spark, options.sources), Store(spark, options.tables)
        )
    except append.ChangedSheetError as error:
        print(error)
        return False
    _show_dataframe(appended_df.groupBy("exam_session", "new_candidate").count())
    return True


def _export(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Export stored tables as a SQL load script."""
    return _write_script(
        spark, export.in_value_order(Dataset(spark, options.tables).tables()), options
    )


def _export_sheets(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Generate a SQL load script directly from Parquet sheets."""
    return _write_script(
        spark,
        export.row_order_from_sheets(read_sheets(spark, options.sources)),
        options,
    )


def _write_script(
    spark: SparkSession, row_order: export.RowOrder, options: argparse.Namespace
) -> bool:
    store = Store(spark, options.output)
    export.write_scripts(row_order, [_SCRIPT_DIALECTS[options.dialect]], store)
    store.commit()
    return _show_store(store)


def _validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Validate stored tables, saving the ten reports and their pass/fail results."""
    store = Store(spark, options.output)
    results_df = suite.run_suite(Dataset(spark, options.tables).tables(), store)
    for name in (*suite.REPORT_NAMES, "verdicts"):
        print(name)
        _show_dataframe(store.read(name))
    return results_df.where("NOT ok").isEmpty()


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a Spark SQL query on the five stored tables."""
    for name, df in Dataset(spark, options.tables).tables().items():
        df.createOrReplaceTempView(name)
    return _save_or_show(spark.sql(options.query), options.save)


def _load_database(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Overwrite the five tables in a relational database with the stored tables."""
    database = Database(spark, options.url, connections=options.connections)
    loaded = load_tables(database, Dataset(spark, options.tables).tables(), DATA_MODEL)
    _show_dataframe(table_figures(database, DATA_MODEL))
    return loaded


def _restore(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Restore tables from archived SQL scripts or an export's output directory."""
    store = Store(spark, options.output)
    restore.restore_archive(restore.read_archive_files(spark, options.scripts), store)
    error_reports = {
        name: store.read(name) for name in ("refused_scripts", "unfit_cells")
    }
    for name, df in error_reports.items():
        print(name)
        _show_dataframe(df)
    return _show_store(store) and error_reports["refused_scripts"].isEmpty()


def _watch(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Watch directories and ingest each new XLSX workbook exactly once."""
    job = ingest_workbooks(stream_workbook_files(spark, options.sources))
    job.start(options.output, options.every).awaitTermination()
    return _show_store(Store(spark, options.output))


def _score(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Predict the pass probability for each row of the Parquet sheets using a saved model."""
    model_df = Store(spark, options.model).read(passing.MODEL_TABLE)
    scored_df = passing.predict_pass_probability(
        sheet_entries(read_sheets(spark, options.sources)), model_df
    )
    store = Store(spark, options.output)
    store.replace(
        "scores",
        scored_df.select("exam_session", "row_no", "candidate_id", "pass_probability"),
    )
    store.commit()
    return _show_store(store)


def _status(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the directories that make up an output's current load."""
    return _show_store(Store(spark, options.output))


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run one of the listed queries on a data directory."""
    query = QUERIES[options.query]
    writes_output = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, options.folder, options.output)
        if writes_output
        else query(spark, options.folder)
    )
    return _save_or_show(result_df, options.save)


def _save_or_show(df: DataFrame, output_dir: str | None) -> bool:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show_dataframe(df)
        print(
            f"At most {_MAX_DISPLAY_ROWS} rows of shortened values are shown. --save FOLDER writes the whole result."
        )
    return True


def _show_dataframe(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _show_load_result(load: rebuild.Load, store: Store) -> bool:
    _show_dataframe(load.checks)
    if not load.published:
        print("Not published, for the reasons above. Any earlier load still stands.")
    return load.published and _show_store(store)


def _show_store(store: Store) -> bool:
    print(
        f"Load {store.version} in {store.root}"
        if store.version
        else f"No complete load in {store.root}"
    )
    for name in store.names:
        for folder in store.folders(name):
            print(f"{name}\t{folder}")
    return True


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not (key and value):
        raise argparse.ArgumentTypeError(f"{text!r} is not two words joined by '='")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marksheet", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add_command(
        name: str, command: Command, *arg_names: str, sources: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        if sources:
            subparser.add_argument(
                "sources",
                type=_parse_key_value,
                nargs="+",
                metavar="SESSION=PATH",
                help="in load order",
            )
        return subparser

    rebuild_parser = add_command("rebuild", _rebuild, "output", sources=True)
    rebuild_parser.add_argument(
        "--dialect",
        choices=_SCRIPT_DIALECTS,
        action="append",
        help="repeatable (default: sqlite)",
    )
    rebuild_parser.add_argument(
        "--strict", action="store_true", help="publish nothing if a workbook is refused"
    )
    add_command("rebuild-sheets", _rebuild_sheets, "output", sources=True)
    add_command("append", _append, "tables", sources=True)
    for export_parser in (
        add_command("export", _export, "tables", "output"),
        add_command("export-sheets", _export_sheets, "output", sources=True),
    ):
        export_parser.add_argument(
            "--dialect", choices=_SCRIPT_DIALECTS, default=SQLITE.name
        )
    add_command("validate", _validate, "tables", "output")
    sql_parser = add_command("sql", _sql, "tables", "query")
    add_command("load-database", _load_database, "tables", "url").add_argument(
        "--connections", type=int, help="tasks that write at once"
    )
    add_command("restore", _restore, "scripts", "output")
    add_command("watch", _watch, "output", sources=True).add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute' (default: stop when caught up)",
    )
    add_command("score", _score, "model", "output", sources=True)
    add_command("status", _status, "output")
    run_parser = add_command("run", _run)
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument("folder")
    run_parser.add_argument(
        "--output", help="where a query that writes tables keeps them"
    )
    for subparser in (sql_parser, run_parser):
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result as Parquet instead of showing some",
        )
    return parser
