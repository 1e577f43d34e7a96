"""Build, maintain, check and query a payments warehouse."""

import argparse
import datetime
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import jobs
from tillhouse.analytics import reports
from tillhouse.layers import bronze, rates
from tillhouse.plans import (
    daily_run,
    deliveries,
    documentation,
    full_run,
    incremental,
    maintenance,
    payment_files,
)
from tillhouse.plans.catalog import BRONZE_VIEWS, MODELS
from tillhouse.plans.models import Models
from tillhouse.quality import audits, suite
from tillhouse.session import build_session
from tillhouse.sources.schemas import EXPORT_TABLES, SCHEMAS
from tillhouse.sources.warehouse import MissingTableError, Warehouse
from tillhouse.streaming import landing, raw_files

# Row limit for console output only; stored tables and --output exports are never truncated.
MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, args: argparse.Namespace, subdir: str = "") -> None:
    """Write the full result to a new ``--output`` directory if given, else show its first rows."""
    if args.output:
        writer = df.write.format(args.format).options(header=True, escape='"')
        writer.save(path := f"{args.output}/{subdir}".rstrip("/"))
        print("Written to", path)
    else:
        _show(df)


def _read_parquet(models: Models, table: str, path: str) -> DataFrame:
    return models.spark.read.schema(SCHEMAS[table]).parquet(path)


def _report_check_outcome(suite_result: suite.SuiteResult) -> int:
    if suite_result.passed:
        print(f"All {len(suite.CHECKS)} checks passed.")
        return 0
    print("Failed checks:")
    _show(suite_result.results.filter(~F.col("passed")).orderBy(*suite.Check._fields))
    return 1


def _cmd_run(models: Models, args: argparse.Namespace) -> int:
    """load the CSV sources, build every layer and run the quality checks"""
    run_result = full_run.run_warehouse(
        models.warehouse,
        args.source,
        args.skip_checks,
        args.run_id,
        models.rate_strategy,
        args.single_line,
    )
    _show(run_result.models.inventory().orderBy("layer", "model_name"))
    return _report_check_outcome(run_result.checks) if run_result.checks else 0


def _cmd_load(models: Models, args: argparse.Namespace) -> None:
    """replace the raw tables with the CSV sources that are present"""
    load_results = bronze.load_export(models.warehouse, args.source, args.single_line)
    _show(bronze.build_load_report(models.spark, load_results))


def _cmd_land_files(models: Models, args: argparse.Namespace) -> None:
    """ingest CSV files from external processors and show the rejected lines"""
    bronze.land_payment_files(
        models.warehouse, _read_parquet(models, "payment_files", args.files)
    )
    _show(bronze.rejected_lines(models.warehouse))


def _cmd_build(models: Models, args: argparse.Namespace) -> None:
    """materialize all or selected models from the existing raw tables"""
    incremental.build_with_merges(models, args.only)


def _cmd_rebuild(models: Models, args: argparse.Namespace) -> None:
    """rebuild everything that depends on a model"""
    print(
        "Rebuilt:",
        ", ".join(maintenance.rebuild_downstream(models, args.model)) or "nothing",
    )


def _cmd_check(models: Models, _: argparse.Namespace) -> int:
    """run the quality checks"""
    return _report_check_outcome(suite.run_checks(models))


def _cmd_failures(models: Models, args: argparse.Namespace) -> None:
    """store and show the rows that fail one check"""
    _show(
        suite.store_failures(models, suite.Check(args.model, args.check, args.column))
    )


def _cmd_report(models: Models, args: argparse.Namespace) -> None:
    """show reports from the stored marts"""
    for name in args.only or reports.REPORTS:
        build_report, input_models = reports.REPORTS[name]
        print(name)
        _write_or_show(build_report(*map(models.read, input_models)), args, name)


def _cmd_show_model(models: Models, args: argparse.Namespace) -> None:
    """show the first rows of a model, sorting marts in their display order"""
    df = models[args.model]
    has_sort_order = args.model in reports.MART_SORT_COLUMNS
    _write_or_show(
        df.orderBy(*reports.get_sort_order(args.model)) if has_sort_order else df, args
    )


def _cmd_sql(models: Models, args: argparse.Namespace) -> None:
    """run a Spark SQL query; each stored table is a view under its unqualified name"""
    full_run.register_views(models.warehouse)
    _write_or_show(models.spark.sql(args.query), args)


def _cmd_docs(models: Models, _: argparse.Namespace) -> None:
    """print the data dictionary of the stored models as Markdown"""
    print(documentation.data_dictionary(models))


def _cmd_analyze(models: Models, args: argparse.Namespace) -> None:
    """compute an analysis and store it in the analytics namespace"""
    _show(jobs.run_analysis(models, args.name))


def _cmd_predict(models: Models, args: argparse.Namespace) -> None:
    """train on data before a cutoff date and store predictions from that date onward"""
    _show(jobs.run_analysis(models, args.name, cutoff=args.cutoff))


def _cmd_merge(models: Models, args: argparse.Namespace) -> None:
    """validate daily deliveries and merge the valid ones into the fact table and its marts"""
    batches = _read_parquet(models, "raw_payment_batches", args.deliveries)
    _show(
        deliveries.land_or_quarantine_deliveries(models.warehouse, batches).orderBy(
            "delivered_on"
        )
    )
    if args.rates:
        snapshots = _read_parquet(models, "raw_rate_batches", args.rates)
        deliveries.land_rate_deliveries(models.warehouse, snapshots)
    print("Merged:", ", ".join(incremental.run_incremental_update(models)) or "nothing")


def _cmd_merge_files(models: Models, args: argparse.Namespace) -> None:
    """merge CSV files from external processors as a delivery and report line counts per file"""
    report = payment_files.load_files(
        models, _read_parquet(models, "payment_files", args.files)
    )
    _write_or_show(report.orderBy("file_id"), args)
    incremental.run_incremental_update(models)


def _cmd_daily(models: Models, args: argparse.Namespace) -> int:
    """for each unfinished day, apply user changes and merge the delivery; then run the checks"""
    payments = _read_parquet(models, "raw_payment_batches", args.deliveries)
    user_changes = _read_parquet(models, "raw_user_changes", args.changes)
    if args.day:
        daily_run.run_day(models, args.day, payments, user_changes)
        return _report_check_outcome(suite.run_checks(models))
    return _report_check_outcome(daily_run.run_days(models, payments, user_changes))


def _cmd_withdraw(models: Models, args: argparse.Namespace) -> None:
    """roll back a merged delivery and restore the payments it overwrote"""
    _write_or_show(maintenance.withdraw_delivery(models, args.day), args)
    incremental.run_incremental_update(models)


def _cmd_switch_rates(models: Models, args: argparse.Namespace) -> None:
    """switch the fact table, and with it all marts and analyses, to another rate strategy"""
    maintenance.switch_rate_strategy(models, args.strategy)


def _cmd_update_users(models: Models, args: argparse.Namespace) -> None:
    """apply user changes to the dimension, its history and the payments of late-arriving users"""
    maintenance.apply_user_changes(
        models, _read_parquet(models, "raw_user_changes", args.changes)
    )


def _cmd_restate(models: Models, args: argparse.Namespace) -> None:
    """restate one month of the fact table at month-end exchange rates and rebuild the marts"""
    maintenance.restate_month(models, args.month)
    models.rebuild_dependents("fct_payments")


def _cmd_refresh_rates(models: Models, _: argparse.Namespace) -> None:
    """set the fixed exchange rates to the latest snapshots and rebuild downstream models"""
    print("Rebuilt:", ", ".join(maintenance.refresh_fixed_rates(models)))


def _cmd_stream(models: Models, args: argparse.Namespace) -> None:
    """ingest the live feed and keep the streaming tables up to date"""
    landing_query = landing.start_landing(models.warehouse, args.feed, args.every)
    if not args.every:
        landing_query.awaitTermination()
    selected_jobs = (
        jobs.STREAMING_JOBS[name] for name in args.only or jobs.STREAMING_JOBS
    )
    queries = [start_query(models, args.every) for start_query, _ in selected_jobs]
    if args.every:
        models.spark.streams.awaitAnyTermination()
    else:
        for query in queries:
            query.awaitTermination()


def _cmd_live(models: Models, args: argparse.Namespace) -> None:
    """show the latest output rows of a streaming job"""
    _, read_output = jobs.STREAMING_JOBS[args.name]
    df = read_output(models.warehouse)
    timestamp_col = next(
        column for column, data_type in df.dtypes if data_type == "timestamp_ntz"
    )
    _write_or_show(df.orderBy(F.desc(timestamp_col)), args)


def _cmd_stream_files(models: Models, args: argparse.Namespace) -> None:
    """stream incoming raw files into a cleaned payments table"""
    raw_files.start_silver_payments(
        models.warehouse, args.inbox, args.every
    ).awaitTermination()


def _cmd_reconcile(models: Models, args: argparse.Namespace) -> None:
    """store and show every discrepancy between the ingested feed and the batch export"""
    messages = landing.read_landed_messages(models.warehouse)
    discrepancies = audits.feed_breaks(
        models["silver_payments"], messages, args.feed_start
    )
    _show(models.warehouse.replace("quality.feed_breaks", discrepancies))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.set_defaults(rate_strategy=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser(
        "lineage", help="print the model graph as a Mermaid flowchart"
    )
    date_kwargs = {
        "type": datetime.date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
    }
    model_kwargs = {"choices": [*BRONZE_VIEWS, *MODELS], "metavar": "model"}

    def add_command(
        name: str, handler: Callable, exports: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        if exports:
            subparser.add_argument(
                "--output", help="a new folder to write the whole result to"
            )
            subparser.add_argument(
                "--format", choices=("parquet", "csv", "json"), default="parquet"
            )
        subparser.set_defaults(job=handler)
        return subparser

    run_parser = add_command("run", _cmd_run)
    load_parser = add_command("load", _cmd_load)
    build_parser = add_command("build", _cmd_build)
    for subparser in (run_parser, load_parser):
        subparser.add_argument(
            "--source", required=True, help="the folder with the CSV sources"
        )
        subparser.add_argument(
            "--single-line",
            nargs="+",
            default=(),
            choices=EXPORT_TABLES,
            metavar="table",
            help="raw tables without line breaks in their values, whose files can be split",
        )
    for subparser in (run_parser, build_parser):
        subparser.add_argument("--rate-strategy", choices=rates.RATE_STRATEGIES)
    run_parser.add_argument("--skip-checks", action="store_true")
    run_parser.add_argument(
        "--run-id", help="give the id of a stopped run to finish it"
    )
    build_parser.add_argument("--only", nargs="+", choices=MODELS, metavar="model")
    add_command("land-files", _cmd_land_files).add_argument(
        "files", help="Parquet rows with csv_text"
    )
    add_command("rebuild", _cmd_rebuild).add_argument("model", **model_kwargs)

    add_command("check", _cmd_check)
    failures_parser = add_command("failures", _cmd_failures)
    failures_parser.add_argument("model", **model_kwargs)
    failures_parser.add_argument(
        "check", help="a check type such as not_null, or a rule's name"
    )
    failures_parser.add_argument("column", nargs="?")

    report_parser = add_command("report", _cmd_report, exports=True)
    report_parser.add_argument("--only", nargs="+", choices=reports.REPORTS)
    add_command("show", _cmd_show_model, exports=True).add_argument(
        "model", **model_kwargs
    )
    add_command("sql", _cmd_sql, exports=True).add_argument("query")
    add_command("docs", _cmd_docs)
    add_command("analyze", _cmd_analyze).add_argument("name", choices=jobs.ANALYSES)
    predict_parser = add_command("predict", _cmd_predict)
    predict_parser.add_argument("name", choices=jobs.PREDICTIONS)
    predict_parser.add_argument("--cutoff", **date_kwargs)

    merge_parser = add_command("merge", _cmd_merge)
    daily_parser = add_command("daily", _cmd_daily)
    for subparser in (merge_parser, daily_parser):
        subparser.add_argument("deliveries", help="Parquet rows with delivered_on")
    for subparser in (daily_parser, add_command("update-users", _cmd_update_users)):
        subparser.add_argument("changes", help="Parquet user changes")
    merge_parser.add_argument(
        "--rates", help="Parquet rate snapshots with delivered_on"
    )
    daily_parser.add_argument(
        "--day", **date_kwargs | {"required": False}, help="run only this day"
    )
    merge_files_parser = add_command("merge-files", _cmd_merge_files, exports=True)
    merge_files_parser.add_argument("files", help="Parquet rows with csv_text")
    add_command("withdraw", _cmd_withdraw, exports=True).add_argument(
        "--day", **date_kwargs
    )
    add_command("switch-rates", _cmd_switch_rates).add_argument(
        "strategy", choices=rates.RATE_STRATEGIES
    )
    add_command("restate", _cmd_restate).add_argument("month", help="YYYY-MM")
    add_command("refresh-rates", _cmd_refresh_rates)

    stream_parser = add_command("stream", _cmd_stream)
    stream_files_parser = add_command("stream-files", _cmd_stream_files)
    stream_parser.add_argument(
        "feed", help="the folder in which Parquet files of messages arrive"
    )
    stream_parser.add_argument("--only", nargs="+", choices=jobs.STREAMING_JOBS)
    stream_files_parser.add_argument(
        "inbox", help="the folder in which Parquet files of payments arrive"
    )
    for subparser in (stream_parser, stream_files_parser):
        subparser.add_argument(
            "--every", help='such as "1 minute"; without it, catch up and stop'
        )
    add_command("live", _cmd_live, exports=True).add_argument(
        "name", choices=jobs.STREAMING_JOBS
    )
    add_command("reconcile", _cmd_reconcile).add_argument("--feed-start", **date_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a quality check failed, 2 if an input is missing."""
    args = _build_parser().parse_args(argv)
    if args.command == "lineage":
        print(documentation.lineage())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.warehouse)
    try:
        return args.job(Models(warehouse, rate_strategy=args.rate_strategy), args) or 0
    except (MissingTableError, FileNotFoundError) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 2
