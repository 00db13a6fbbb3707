"""Spark jobs for police incident records. Each command runs one job and can be rerun safely."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from blotter import schemas
from blotter.operators.cleaning import CITY_NAMES, CleaningRules
from blotter.plans import incremental, ingest, load, maintenance, refresh, report
from blotter.plans.refresh import INCIDENTS, MONTHLY_REPORT, SNAPSHOT
from blotter.registry import QUERIES
from blotter.reports import dashboard
from blotter.session import build_session
from blotter.sources.batches import BATCH_NO, compact_batches
from blotter.sources.download import DownloadError, PagedSource, download
from blotter.sources.inputs import read_parquet
from blotter.sources.layouts import MB
from blotter.sources.lines import read_line_files
from blotter.sources.pages import take_first_records
from blotter.sources.tables import Warehouse
from blotter.streaming import closed_days, counts, episodes, logs
from blotter.streaming.runner import read_parquet_stream, read_line_stream

log = logging.getLogger(__name__)

LAYOUTS = {**load.CANDIDATE_LAYOUTS, "daily": load.BY_DAY}

DASHBOARD_METRICS = {
    "all": dashboard.panels,
    "total": dashboard.grand_total,
    "categories": dashboard.category_distribution,
    "trend": dashboard.monthly_trend,
    "top-types": dashboard.top_types,
    "peak-months": dashboard.peak_months,
    "drill-down": dashboard.drill_down,
}

# Maps each streaming job name to its function and Parquet input schema (None for JSON Lines input).
STREAMS = {
    "ingest-lines": (logs.ingest_lines, None),
    "monthly-report": (counts.keep_monthly_report, schemas.INCIDENT),
    "update-log": (logs.log_updates, schemas.UPDATE),
    "current-counts": (counts.keep_current_counts, schemas.UPDATE),
    "sliding-counts": (counts.keep_sliding_counts, schemas.UPDATE),
    "volume-alerts": (counts.keep_volume_alerts, schemas.UPDATE),
    "closed-days": (closed_days.publish_closed_days, schemas.UPDATE),
    "episodes": (episodes.keep_address_episodes, schemas.UPDATE),
    "reclassifications": (logs.log_reclassifications, schemas.UPDATE),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    try:
        args.run(build_session(f"blotter {args.command}"), args)
    except (
        ingest.BatchValidationError,
        load.SnapshotSchemaError,
        DownloadError,
        FileNotFoundError,
    ) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline: ingest, load and report."""
    refresh.full_refresh(
        _get_warehouse(spark, args),
        lambda: _download_responses(spark, args),
        _build_cleaning_rules(args),
        args.strict,
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest source records and overwrite the cleaned snapshot."""
    snapshot = _get_warehouse(spark, args).table(SNAPSHOT)
    rules = _build_cleaning_rules(args)
    if args.lines:
        ingest.ingest_lines(
            read_line_files(spark.read, args.lines), snapshot, rules, args.strict
        )
    elif args.records:
        publish = ingest.publish_if_valid if args.strict else ingest.ingest_records
        publish(
            read_parquet(spark, args.records, schemas.RAW_INCIDENT), snapshot, rules
        )
    else:
        ingest.ingest_pages(
            _download_responses(spark, args), snapshot, rules, args.strict
        )


def _run_trial(spark: SparkSession, args: Namespace) -> None:
    """Preview the first source records without writing to the warehouse."""
    _write_or_show(
        take_first_records(_download_responses(spark, args, args.limit), args.limit),
        args,
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse table with the snapshot."""
    warehouse = _get_warehouse(spark, args)
    load.load_snapshot(
        _get_snapshot_path(warehouse, args),
        warehouse.table(args.table),
        LAYOUTS[args.layout],
    )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Publish monthly counts from a table."""
    warehouse = _get_warehouse(spark, args)
    if args.changed_months:
        report.sync_monthly_report(
            warehouse.table(args.source), warehouse.table(args.target)
        )
    else:
        source = (
            args.source
            if "." in args.source
            else warehouse.table(args.source).register()
        )
        report.publish_monthly_report(source, warehouse.table(args.target))


def _run_daily_report(spark: SparkSession, args: Namespace) -> None:
    """Publish daily counts from the snapshot."""
    warehouse = _get_warehouse(spark, args)
    report.publish_daily_report(
        _get_snapshot_path(warehouse, args), warehouse.table(args.table)
    )


def _run_append(spark: SparkSession, args: Namespace) -> None:
    """Append the cases added since the last run; the first run also loads the snapshot."""
    warehouse = _get_warehouse(spark, args)
    table = warehouse.table(args.table)
    if table.current() is None:
        incremental.run_initial_load(
            read_parquet(spark, _get_snapshot_path(warehouse, args), schemas.INCIDENT),
            table,
        )
    incremental.append_additions(_read_updates(spark, args), table)


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge case inserts, updates and deletes into the warehouse table."""
    incremental.merge_updates(
        _read_updates(spark, args), _get_warehouse(spark, args).table(args.table)
    )


def _run_history(spark: SparkSession, args: Namespace) -> None:
    """Publish every version of each case with its validity period (SCD Type 2)."""
    incremental.publish_history(
        _read_updates(spark, args), _get_warehouse(spark, args).table(args.table)
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one year of the warehouse table with a fresh download."""
    raw_df = read_parquet(spark, args.records, schemas.RAW_INCIDENT)
    load.backfill_year(
        raw_df,
        _get_warehouse(spark, args).table(args.table),
        args.year,
        _build_cleaning_rules(args),
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from incoming files."""
    warehouse = _get_warehouse(spark, args)
    job, schema = STREAMS[args.job]
    job_kwargs = (
        {"history": warehouse.table(INCIDENTS).read()}
        if job is counts.keep_volume_alerts
        else {}
    )
    stream_df = (
        read_parquet_stream(spark, args.input, schema)
        if schema
        else read_line_stream(spark, args.input)
    )
    job(stream_df, warehouse.table(args.table), every=args.every, **job_kwargs)


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that batch or streaming appends leave in a table."""
    table = _get_warehouse(spark, args).table(args.table)
    if BATCH_NO in table.read().columns:
        compact_batches(table)
    else:
        maintenance.compact_months(table, args.target_mb * MB)


def _run_list_unused(spark: SparkSession, args: Namespace) -> None:
    """List files and directories that are no longer referenced by any table."""
    for table in _get_warehouse(spark, args).tables():
        for path in table.unused_paths(timedelta(days=args.retention_days)):
            print(path)


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute a dashboard metric from the stored monthly report."""
    monthly_df = _get_warehouse(spark, args).table(args.table).read()
    if args.start or args.end:
        monthly_df = dashboard.filter_by_period(
            monthly_df, args.start or date.min, args.end or date.max
        )
    _write_or_show(
        DASHBOARD_METRICS[args.figure](
            dashboard.filter_by_year(monthly_df, args.year) if args.year else monthly_df
        ),
        args,
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the warehouse tables and the incidents_by_day view."""
    warehouse = _get_warehouse(spark, args)
    for table in warehouse.tables():
        table.register()
    if warehouse.table(INCIDENTS).current():
        report.register_incident_view(warehouse.table(INCIDENTS).read())
    _write_or_show(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _get_snapshot_path(warehouse: Warehouse, args: Namespace) -> str:
    return args.snapshot or warehouse.table(SNAPSHOT).data_folder()


def _read_updates(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.updates, schemas.UPDATE)


def _download_responses(
    spark: SparkSession, args: Namespace, record_limit: int | None = None
) -> DataFrame:
    if args.pages:
        return read_parquet(spark, args.pages, schemas.RESPONSE)
    return download(
        spark,
        PagedSource(args.url, args.page_size, connections=args.connections),
        record_limit,
    )


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    city_overrides = args.city_names
    return CleaningRules(
        (
            CITY_NAMES
            if city_overrides is None
            else dict(pair.split("=", 1) for pair in city_overrides)
        ),
        args.time_format,
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="blotter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable, table: str | None = None
    ) -> Callable:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(job)
        if table:
            job.add_argument(
                "--table",
                default=table,
                help="table of the warehouse (default: %(default)s)",
            )
        return job.add_argument

    add_command(
        "refresh",
        _run_refresh,
        _add_warehouse_options,
        _add_pagination_options,
        _add_cleaning_options,
        _add_strict_option,
    )
    add_command(
        "ingest",
        _run_ingest,
        _add_warehouse_options,
        _add_source_options,
        _add_cleaning_options,
        _add_strict_option,
    )

    add_argument = add_command(
        "trial", _run_trial, _add_pagination_options, _add_output_options
    )
    add_argument(
        "--limit",
        type=int,
        default=300,
        help="number of records (default: %(default)s)",
    )

    add_argument = add_command(
        "load", _run_load, _add_warehouse_options, _add_snapshot_option, table=INCIDENTS
    )
    add_argument("--layout", choices=LAYOUTS, default="partitioned_clustered")

    add_argument = add_command("report", _run_report, _add_warehouse_options)
    add_argument(
        "--source",
        default=INCIDENTS,
        help="a table of the warehouse, or any database.table",
    )
    add_argument(
        "--target", default=MONTHLY_REPORT, help="table to write (default: %(default)s)"
    )
    add_argument(
        "--changed-months",
        action="store_true",
        help="recount only what changed since the last such run",
    )

    add_command(
        "daily-report",
        _run_daily_report,
        _add_warehouse_options,
        _add_snapshot_option,
        table="daily_type_counts",
    )
    add_command(
        "append",
        _run_append,
        _add_warehouse_options,
        _add_snapshot_option,
        _add_updates_option,
        table="appended_incidents",
    )
    add_command(
        "merge",
        _run_merge,
        _add_warehouse_options,
        _add_updates_option,
        table=INCIDENTS,
    )
    add_command(
        "history",
        _run_history,
        _add_warehouse_options,
        _add_updates_option,
        table="incident_history",
    )

    add_argument = add_command(
        "backfill",
        _run_backfill,
        _add_warehouse_options,
        _add_cleaning_options,
        table=INCIDENTS,
    )
    add_argument("--records", required=True, help="Parquet with the ten source fields")
    add_argument("--year", required=True, type=int)

    add_argument = add_command("stream", _run_stream, _add_warehouse_options)
    add_argument("job", choices=STREAMS)
    add_argument("--input", required=True, help="folder in which the files land")
    add_argument(
        "--table",
        required=True,
        help="table to keep current; it also holds the stream's progress",
    )
    add_argument(
        "--every",
        help="keep polling at this interval, such as '1 minute', instead of ending",
    )

    add_argument = add_command("compact", _run_compact, _add_warehouse_options)
    add_argument("--table", required=True)
    add_argument(
        "--target-mb",
        type=int,
        default=maintenance.TARGET_FILE_BYTES // MB,
        help="size of a month's files",
    )

    add_argument = add_command("unused", _run_list_unused, _add_warehouse_options)
    add_argument(
        "--retention-days",
        type=float,
        default=0,
        help="list only what has been unused for this long",
    )

    add_argument = add_command(
        "dashboard",
        _run_dashboard,
        _add_warehouse_options,
        _add_output_options,
        table=MONTHLY_REPORT,
    )
    add_argument("figure", choices=DASHBOARD_METRICS)
    add_argument("--year", type=int, help="restrict the figure to one year")
    add_argument(
        "--start",
        type=date.fromisoformat,
        help="first month of the period, such as 2021-07-01",
    )
    add_argument("--end", type=date.fromisoformat, help="first month after the period")

    add_command("sql", _run_sql, _add_warehouse_options, _add_output_options)(
        "statement"
    )

    add_argument = add_command("query", _run_query, _add_output_options)
    add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    add_argument(
        "--data",
        required=True,
        help="folder with incidents.parquet and the other inputs",
    )
    return parser


def _add_warehouse_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--warehouse", required=True, help="shared folder that holds the tables"
    )
    job.add_argument(
        "--database",
        default="blotter",
        help="database that names them (default: %(default)s)",
    )


def _add_pagination_options(job: ArgumentParser, **other_sources: str) -> None:
    source_group = job.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="paged source, with {page} or {offset}, {limit} and {fields}"
    )
    source_group.add_argument(
        "--pages", help="Parquet with the responses of a download"
    )
    for name, description in other_sources.items():
        source_group.add_argument(f"--{name}", help=description)
    job.add_argument(
        "--page-size",
        type=int,
        default=PagedSource.page_size,
        help="records per request",
    )
    job.add_argument(
        "--connections",
        type=int,
        default=PagedSource.connections,
        help="requests at once",
    )


def _add_source_options(job: ArgumentParser) -> None:
    _add_pagination_options(
        job, records="Parquet with the ten source fields", lines="JSON-lines files"
    )


def _add_cleaning_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--city-names", nargs="*", metavar="OLD=NEW", help="city spellings to recode"
    )
    job.add_argument(
        "--time-format", help="Spark datetime pattern of offense_date, if it is not ISO"
    )


def _add_strict_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--strict",
        action="store_true",
        help="fail, and keep the old snapshot, on any bad input",
    )


def _add_snapshot_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--snapshot", help="Parquet to read instead of the warehouse's own snapshot"
    )


def _add_updates_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--updates",
        required=True,
        help="Parquet with the update feed, or any part of it",
    )


def _add_output_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    job.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )
