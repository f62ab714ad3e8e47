"""Run the nightly pipeline, a job, a stream or a query, and inspect their state."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from salesops.functions.dates import DateRange
from salesops.jobs import intake
from salesops.jobs.nightly import NightlyPipeline
from salesops.queries.catalog import discover_queries
from salesops.session import get_session
from salesops.sources.readers import FolderSource
from salesops.sources.store import Store
from salesops.streaming import changes, monitors, sales, updates
from salesops.streaming.batches import TriggerConfig

STREAMS = {
    "change_dedup": changes.deduplicate_changes,
    "account_corrections": changes.correct_accounts,
    "merge_status_sync": changes.publish_merge_statuses,
    "catering_sales_sync": sales.sync_sales,
    "placeholder_resolution": sales.resolve_placeholders,
    "discounts_with_sales": sales.release_discounts,
    "source_updates": updates.follow_updates,
    "cafe_silence": monitors.watch_cafe_sales,
    "error_ledger": monitors.watch_failing_records,
    "delivery_failure_rate": monitors.watch_failure_rates,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesops").setLevel(logging.INFO)
    options.command(spark or get_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source", required=True, help="folder with a <table>.parquet for each table"
    )
    state_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    state_parser.add_argument(
        "--state", required=True, help="folder for all that the jobs write"
    )
    run_parser = argparse.ArgumentParser(add_help=False, parents=[state_parser])
    run_parser.add_argument(
        "--now",
        required=True,
        type=datetime.fromisoformat,
        help="the run time, without a zone; give the same one to resume a stopped run",
    )
    run_parser.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="sync only these business days; changes to others are never sent (default: all)",
    )
    run_parser.add_argument(
        "--feeds",
        nargs="*",
        default=[],
        choices=[feed.name for feed in intake.LATER_FEEDS],
        help="later deliveries in the source folder to take in as well",
    )
    run_parser.add_argument(
        "--load-id", type=int, help="id in the audit (default: from the run time)"
    )
    run_parser.add_argument(
        "--recipients", nargs="*", default=[], help="of the no-sales report"
    )

    parser = argparse.ArgumentParser(prog="salesops", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    nightly_parser = subparsers.add_parser(
        "nightly", parents=[run_parser], help="run or resume all jobs"
    )
    nightly_parser.set_defaults(command=_run_nightly)

    job_parser = subparsers.add_parser(
        "job", parents=[run_parser], help="take in the source and run one job"
    )
    job_parser.add_argument("name")
    job_parser.set_defaults(command=_run_job)

    stream_parser = subparsers.add_parser(
        "stream", parents=[state_parser], help="run or resume a stream"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="keep polling, e.g. every '1 minute' (default: once)"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    stream_parser.add_argument(
        "--forget-after",
        type=int,
        metavar="DAYS",
        help="for discounts_with_sales: let go of rows older than this (default: keep all)",
    )
    stream_parser.set_defaults(command=_run_stream)

    query_parser = subparsers.add_parser(
        "query", parents=[source_parser], help="run a query with its defaults"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--output", help="new folder for the result (default: show some rows)"
    )
    query_parser.set_defaults(command=_run_query)

    queries_parser = subparsers.add_parser(
        "queries", help="list the queries and what each returns"
    )
    queries_parser.set_defaults(command=None)

    table_parser = subparsers.add_parser(
        "table", parents=[state_parser], help="read a table that jobs wrote"
    )
    table_parser.add_argument("name")
    table_parser.add_argument(
        "--output", help="new folder for a full copy (default: show some rows)"
    )
    table_parser.set_defaults(command=_read_table)

    folders_parser = subparsers.add_parser(
        "folders", parents=[state_parser], help="list the folders in use"
    )
    folders_parser.set_defaults(command=_list_active_dirs)
    return parser


def _build_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    return Store(FolderSource(spark, options.source), options.state)


def _build_nightly_pipeline(
    spark: SparkSession, options: argparse.Namespace
) -> NightlyPipeline:
    now = options.now
    load_id = int(f"{now:%Y%m%d%H%M%S}") if options.load_id is None else options.load_id
    days = DateRange(*options.days) if options.days else None
    feeds = [feed for feed in intake.LATER_FEEDS if feed.name in options.feeds]
    return NightlyPipeline(
        _build_store(spark, options), now, load_id, options.recipients, days, feeds
    )


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    summary_df = _build_nightly_pipeline(spark, options).run()
    summary_df.show(summary_df.count(), truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    pipeline = _build_nightly_pipeline(spark, options)
    jobs = pipeline.jobs()
    job = _get_by_name(jobs, options.name, "job")
    if options.name != intake.SOURCE_JOB:
        jobs[intake.SOURCE_JOB]()
    job()
    for table, count in pipeline.store.last_run(options.name).rows_written.items():
        print(f"{table}: {count} rows written")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    start_stream = STREAMS[options.name]
    stream_kwargs = {}
    if options.forget_after is not None:
        if start_stream is not sales.release_discounts:
            raise SystemExit(f"The stream {options.name} does not take --forget-after")
        stream_kwargs["forget_after"] = timedelta(days=options.forget_after)
    store = Store(
        FolderSource(spark, options.source, options.files_per_batch), options.state
    )
    start_stream(
        store, TriggerConfig(options.interval), **stream_kwargs
    ).awaitTermination()


def _list_queries() -> None:
    for name, query in discover_queries().items():
        print(f"{name:36}{query.run.__doc__.splitlines()[0]}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        discover_queries()[options.name].run(spark, options.source), options.output
    )


def _read_table(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _build_store(spark, options)
    _write_or_show(
        store.read(_get_by_name(store.written_tables(), options.name, "table")),
        options.output,
    )


def _list_active_dirs(spark: SparkSession, options: argparse.Namespace) -> None:
    print(*_build_store(spark, options).folders_in_use(), sep="\n")


def _get_by_name(registry: Mapping[str, Any], name: str, kind: str) -> Any:
    if name not in registry:
        raise SystemExit(
            f"Unknown {kind} {name}. There are: {', '.join(sorted(registry))}"
        )
    return registry[name]


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()
