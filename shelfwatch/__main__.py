"""Command-line entry point for the tracker's jobs, run with ``python -m shelfwatch`` or ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import functions as F

from shelfwatch.operators import summaries
from shelfwatch.operators.history import product_history
from shelfwatch.operators.search import list_catalog
from shelfwatch.operators.url_lists import combine_urls
from shelfwatch.plans.archiving import archive_old_captures, migrate_external_tables
from shelfwatch.plans.exporting import export_scrape_results
from shelfwatch.plans.reporting import export_product_reports, refresh_product_reports
from shelfwatch.plans.scraping import ingest_landed_runs, scrape_given_urls
from shelfwatch.plans.storing import store_snapshots
from shelfwatch.session import build_session
from shelfwatch.sources.store import TrackerStore
from shelfwatch.sources.tables import (
    read_partitions,
    read_table,
    stream_table,
    table_path,
)
from shelfwatch.sources.url_files import read_url_files
from shelfwatch.sources.workspace import materialize, short_lived_tables
from shelfwatch.streaming.batches import DEFAULT_INTERVAL_SECONDS
from shelfwatch.streaming.runs import stream_scrape_log

_CLI_URL_LIST_ID = 0


def _scrape(store: TrackerStore, options: argparse.Namespace) -> None:
    spark = store.spark
    runs = read_table(spark, options.data_dir, "scrape_runs")
    if options.run:
        runs = runs.filter(F.col("run_id").isin(options.run))
    if options.url or options.urls_file:
        if not options.run:
            raise SystemExit("Name the runs that are to use these URLs with --run.")
        try:
            file_urls = (
                read_url_files(spark, options.urls_file) if options.urls_file else None
            )
            url_lines = combine_urls(spark, _CLI_URL_LIST_ID, options.url, file_urls)
            responses = read_partitions(options.data_dir, "responses", runs, "run_id")
            new_captures = scrape_given_urls(
                store, runs, options.run, url_lines, responses
            )
        except ValueError as exc:
            raise SystemExit(str(exc)) from exc
    else:
        new_captures = ingest_landed_runs(
            store, runs, options.data_dir, options.reports
        )
    output_dir = _get_output_dir(store, options)
    export_scrape_results(store, output_dir, options.reports)
    print(
        f"Stored {new_captures.count()} captures. The log, alerts, errors, outcomes and reports are in {output_dir}"
    )


def _export(store: TrackerStore, options: argparse.Namespace) -> None:
    export_scrape_results(store, options.folder, options.reports)


def _watch(store: TrackerStore, options: argparse.Namespace) -> None:
    runs = stream_table(
        store.spark, table_path(options.data_dir, "scrape_runs"), "scrape_runs"
    )
    interval = None if options.catch_up else options.interval
    output_dir = _get_output_dir(store, options)
    print(
        f"Each batch's log, alerts, errors, outcomes and reports are added to {output_dir}"
    )
    query = stream_scrape_log(
        runs,
        options.data_dir,
        store,
        output_dir,
        options.reports,
        interval,
        options.product_reports,
    )
    query.awaitTermination()


def _get_output_dir(store: TrackerStore, options: argparse.Namespace) -> str:
    return options.output or f"{store.root}/results"


def _store(store: TrackerStore, options: argparse.Namespace) -> None:
    store_snapshots(store, read_table(store.spark, options.data_dir, "snapshots"))


def _report(store: TrackerStore, options: argparse.Namespace) -> None:
    if options.changed:
        refresh_product_reports(store, options.folder)
    else:
        export_product_reports(store, options.folder, options.product)


def _list(store: TrackerStore, options: argparse.Namespace) -> None:
    list_catalog(store.read("products")).orderBy("pos").select("line").write.text(
        options.folder
    )


def _history(store: TrackerStore, options: argparse.Namespace) -> None:
    captures = (
        store.captures_with_archive()
        if options.with_archive
        else store.read("captures")
    )
    product_history(captures, options.product_id).write.parquet(options.folder)


def _summary(store: TrackerStore, options: argparse.Namespace) -> None:
    latest = materialize(
        summaries.latest_per_name(*store.recent(options.since)), "latest-per-name"
    )
    for report in (
        summaries.run_summary,
        summaries.stock_distribution,
        summaries.top_priced_products,
    ):
        report(latest).write.parquet(table_path(options.folder, report.__name__))


def _archive(store: TrackerStore, options: argparse.Namespace) -> None:
    print(f"Archived {archive_old_captures(store, options.before)} captures.")


def _arrange(store: TrackerStore, options: argparse.Namespace) -> None:
    print(
        f"Arranged {', '.join(migrate_external_tables(store)) or 'nothing: no table is read in place'}."
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwatch", description="Track prices and stock in web shops."
    )
    parser.add_argument(
        "--store",
        required=True,
        help="the tracker's folder; created by the first write",
    )
    parser.add_argument(
        "--base",
        help="a folder of existing products and captures tables to continue from",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job, help_text: str) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(job=job)
        return command_parser

    scrape = add_command(
        "scrape", _scrape, "apply the scrape runs that are not yet stored"
    )
    watch = add_command(
        "watch",
        _watch,
        "apply scrape runs as their files land, and publish what each did",
    )
    export = add_command(
        "export",
        _export,
        "write out the log, alerts, errors, outcomes and reports of all scrapes",
    )
    store = add_command("store", _store, "apply already extracted snapshots")
    report = add_command(
        "report", _report, "write the products' price and stock series"
    )
    listing = add_command(
        "list", _list, "write the catalogue as lines of text, in name order"
    )
    history = add_command(
        "history", _history, "write one product's captures, numbered from the oldest"
    )
    summary = add_command(
        "summary",
        _summary,
        "write the totals, stock split and top prices of the recent captures",
    )
    archive = add_command(
        "archive", _archive, "move old captures that showed no change to the archive"
    )
    add_command(
        "arrange",
        _arrange,
        "copy the tables adopted with --base into the store, by day and with Bloom filters",
    )

    for subparser in (scrape, watch, store):
        subparser.add_argument("data_dir", help="the folder of input tables")
    for subparser in (scrape, watch, export):
        subparser.add_argument(
            "--reports",
            help="the folder of the summaries of whole-shop runs; default STORE/reports",
        )
    export.add_argument(
        "folder", help="the results folder; runs that it lacks are added"
    )
    for subparser in (scrape, watch):
        subparser.add_argument(
            "--output", help="the results folder, as for export; default STORE/results"
        )
    scrape.add_argument(
        "--run",
        action="append",
        type=int,
        default=[],
        help="apply only this run; may be repeated",
    )
    scrape.add_argument(
        "--url",
        action="append",
        default=[],
        help="a URL for the named runs, instead of their own",
    )
    scrape.add_argument(
        "--urls-file", help="a text file, or a folder of them, with further such URLs"
    )
    watch.add_argument(
        "--interval",
        type=int,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds between batches",
    )
    watch.add_argument(
        "--catch-up", action="store_true", help="stop once all landed runs are applied"
    )
    watch.add_argument(
        "--product-reports",
        help="a folder of product reports to bring up to date after each batch",
    )
    report.add_argument(
        "folder", help="the reports folder; reports of the same name are replaced"
    )
    filter_group = report.add_mutually_exclusive_group()
    filter_group.add_argument(
        "--product", help="only products whose name or URL contains this"
    )
    filter_group.add_argument(
        "--changed",
        action="store_true",
        help="only products whose reports are out of date",
    )
    history.add_argument("product_id", type=int, help="the id that list shows")
    history.add_argument(
        "--with-archive",
        action="store_true",
        help="include the captures that were archived",
    )
    for subparser in (listing, history, summary):
        subparser.add_argument("folder", help="a folder that does not exist yet")
    for subparser, option in ((summary, "--since"), (archive, "--before")):
        subparser.add_argument(
            option,
            type=_instant,
            required=True,
            help="an ISO date or time; UTC unless it has a zone",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    options = _build_arg_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session()
    with short_lived_tables(spark):
        options.job(TrackerStore(spark, options.store, options.base), options)


if __name__ == "__main__":
    main()
