"""Command-line interface. See ``python -m tenorline --help``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tenorline.operators.runs import RunRules
from tenorline.plans.backfill import rebuild_folders, run_backfill_on_folders
from tenorline.plans.daily import run_daily
from tenorline.plans.history import run_history_on_folder
from tenorline.plans.nightly import run_nightly_on_folders, run_nightly_on_saved_pages
from tenorline.plans.replay import replay_pages
from tenorline.queries.registry import get_all_queries
from tenorline.session import build_session, materialize
from tenorline.sinks.publisher import Publisher
from tenorline.sinks.store import Store
from tenorline.sources.csv_files import read_catalogs, read_template
from tenorline.sources.folders import read_named_files, read_saved_pages
from tenorline.sources.schemas import SCHEMAS
from tenorline.spec import DEFAULT_SPEC, CurveSpec

_SNAPSHOT_ROOT_HELP = "the root of feed_id=<n>/outputs_csv/ folders"
_PAGE_ROOT_HELP = "the root of feed_id=<n>/outputs_txt/ folders"


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tenorline", description="Forward curve jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show every job and report").set_defaults(
        action=_list
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job or report on a folder of input tables"
    )
    run_parser.add_argument(
        "query",
        choices=get_all_queries(),
        metavar="query",
        help="a name shown by 'list'",
    )
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "options", nargs="*", metavar="name=value", help="such as out_dir=/curves"
    )
    run_parser.add_argument(
        "--result", help="write the result to this new Parquet folder, not the screen"
    )
    run_parser.set_defaults(action=_run)

    def add_publish_command(
        name: str, job: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, parents=[_build_publish_parser()]
        )
        subparser.set_defaults(action=_publish, job=job)
        return subparser

    nightly_parser = add_publish_command(
        "nightly", _nightly, "add new pages to a standing installation"
    )
    page_source_group = nightly_parser.add_mutually_exclusive_group(required=True)
    page_source_group.add_argument("--pages", help="a Parquet table of page captures")
    page_source_group.add_argument("--page-folders", help=_PAGE_ROOT_HELP)

    replay_parser = add_publish_command(
        "replay", _replay, "publish all daily curves again from archived pages"
    )
    replay_parser.add_argument("page_folders", help=_PAGE_ROOT_HELP)
    for subparser in (nightly_parser, replay_parser):
        subparser.add_argument(
            "--gap-minutes",
            type=float,
            default=15,
            help="a longer pause between pages ends a run",
        )
        subparser.add_argument(
            "--longest-run-hours",
            type=float,
            default=4,
            help="a longer run is split at midnight",
        )

    daily_parser = add_publish_command(
        "daily", _daily, "publish the curves of single snapshot files"
    )
    daily_parser.add_argument(
        "files", nargs="+", help="files named '<date> ~ <label> ~ v<n>.csv'"
    )
    daily_parser.add_argument(
        "--feed-id", type=int, required=True, help="the feed that the files belong to"
    )

    backfill_parser = add_publish_command(
        "backfill", _backfill, "publish every date from its highest snapshot version"
    )
    backfill_parser.add_argument("snapshots", help=_SNAPSHOT_ROOT_HELP)
    history_parser = add_publish_command(
        "history", _history, "stack published daily curves into the history"
    )
    history_parser.add_argument(
        "source", help="a folder that daily curves were published to"
    )
    add_publish_command("rebuild", _rebuild, "backfill, then history").add_argument(
        "snapshots", help=_SNAPSHOT_ROOT_HELP
    )

    args = parser.parse_args(argv)
    args.action(args)


def _build_publish_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--to", required=True, nargs="+", help="the folders to publish to"
    )
    parser.add_argument(
        "--store", required=True, help="the folder for archive, snapshots and reports"
    )
    parser.add_argument(
        "--catalogs", required=True, help="the root of feed_id=<n>/catalog/ folders"
    )
    parser.add_argument(
        "--template",
        help="a CSV file whose header names the columns and products to publish",
    )
    parser.add_argument(
        "--standard-products",
        action="store_true",
        help="take only the six standard products, by their exact names, and refuse a template with others",
    )
    parser.add_argument(
        "--history-name", default=Publisher.history_name, help="the history's folder"
    )
    parser.add_argument(
        "--source-label",
        default=DEFAULT_SPEC.source_label,
        help="the source that contexts show",
    )
    return parser


def _list(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_all_queries().items()
    }
    sys.stdout.write(
        "".join(f"{name:27}{summary}\n" for name, summary in summaries.items())
    )


def _run(args: argparse.Namespace) -> None:
    query = get_all_queries()[args.query]
    try:
        options = parse_options(query, args.options)
    except ValueError as error:
        raise SystemExit(f"tenorline: {error}") from None
    result_df = query(build_session(args.master), args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=False)


def _publish(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    spec = CurveSpec(source_label=args.source_label)
    template = (
        read_template(spark, args.template)
        if args.template
        else list(spec.display_names.values())
    )
    if args.template and not args.standard_products:
        spec = spec.for_template(template)
    catalog_df = materialize(read_catalogs(spark, args.catalogs))
    publisher = Publisher(
        args.to, template, catalog_df, spec, history_name=args.history_name
    )
    print(
        f"Published {args.job(args, publisher, Store(spark, args.store)).count()} rows"
    )


def _nightly(args: argparse.Namespace, publisher: Publisher, store: Store) -> DataFrame:
    if args.page_folders:
        return run_nightly_on_saved_pages(
            args.page_folders, publisher, store, _build_run_rules(args)
        )
    captures_df = store.spark.read.schema(SCHEMAS["page_captures"]).parquet(args.pages)
    return run_nightly_on_folders(captures_df, publisher, store)


def _replay(args: argparse.Namespace, publisher: Publisher, store: Store) -> DataFrame:
    return replay_pages(
        read_saved_pages(store.spark, args.page_folders),
        publisher,
        store,
        _build_run_rules(args),
    )


def _daily(args: argparse.Namespace, publisher: Publisher, store: Store) -> DataFrame:
    return run_daily(
        read_named_files(store.spark, args.files, args.feed_id), publisher, store
    )


def _backfill(
    args: argparse.Namespace, publisher: Publisher, store: Store
) -> DataFrame:
    return run_backfill_on_folders(args.snapshots, publisher, store)


def _history(args: argparse.Namespace, publisher: Publisher, store: Store) -> DataFrame:
    return run_history_on_folder(args.source, publisher, store)


def _rebuild(args: argparse.Namespace, publisher: Publisher, store: Store) -> DataFrame:
    return rebuild_folders(args.snapshots, publisher, store)


def _build_run_rules(args: argparse.Namespace) -> RunRules:
    return RunRules(
        timedelta(minutes=args.gap_minutes), timedelta(hours=args.longest_run_hours)
    )


def parse_options(query: Callable, options: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments, cast to the type of each parameter's default."""
    parameters = inspect.signature(query).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    kwargs = {}
    for name, _, raw_value in (option.partition("=") for option in options):
        if name not in defaults:
            raise ValueError(
                f"unknown option {name!r}; {query.__name__} takes {list(defaults)}"
            )
        value_type = str if defaults[name] is None else type(defaults[name])
        if value_type is bool and raw_value not in ("true", "false"):
            raise ValueError(f"{name} must be true or false")
        kwargs[name] = (
            raw_value == "true" if value_type is bool else value_type(raw_value)
        )
    return kwargs
