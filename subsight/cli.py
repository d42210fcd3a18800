"""Run subsight's jobs, live tables and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from subsight.functions.dates import Days
from subsight.functions.paths import DIRECT, MISSING, Labels
from subsight.jobs.attribution import ENVIRONMENTS, AttributionJob, RunWindow
from subsight.jobs.campaigns import rebuild_campaign_credit
from subsight.jobs.portfolio_marts import rebuild_portfolio_marts
from subsight.jobs.retention_marts import rebuild_island_months
from subsight.jobs.transition_marts import MART_TABLES, TransitionMarts, summarize_marts
from subsight.operators.orders.flags import FLAGS_START_DATE
from subsight.operators.retention.islands import VALIDATED_FROM
from subsight.operators.retention.metrics import compute_subscriber_metrics
from subsight.plans.catalog import discover_queries
from subsight.session import get_session
from subsight.sources.schemas import SCHEMAS
from subsight.sources.shop import Shop
from subsight.sources.tables import rebuild_table
from subsight.streaming.change_log import COMPACTION_INTERVAL
from subsight.streaming.feeds import FEEDS
from subsight.streaming.live_table import FILES_PER_BATCH, read_file_stream

_OPTION_TYPES = {date: date.fromisoformat, int: int, str: str}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("subsight").setLevel(logging.INFO)
    options.run(options)


def _marts(options: argparse.Namespace) -> None:
    """Rebuild the flag, transition and last-touch tables."""
    marts = TransitionMarts(
        _load_shop(options),
        options.output,
        options.since,
        options.run_id,
        options.direct_label,
    )
    summarize_marts(marts.rebuild(options.through)).show(truncate=False)


def _portfolio(options: argparse.Namespace) -> None:
    """Rebuild the portfolio, cross-sell and cross-sell attribution tables."""
    rebuild_portfolio_marts(_load_shop(options), options.output, options.direct_label)


def _retention(options: argparse.Namespace) -> None:
    """Rebuild the island tables and the monthly subscriber report."""
    months = rebuild_island_months(
        _load_shop(options), options.output, options.as_of, options.validated_from
    )
    rebuild_table(
        compute_subscriber_metrics(months),
        f"{options.output}/subscriber_monthly_metrics",
    )


def _attribute(options: argparse.Namespace) -> None:
    """Recompute and publish multi-touch credit: the weekly window, or a backfill."""
    job = AttributionJob(
        _load_shop(options), options.output, options.environment, _labels(options)
    )
    job.run(RunWindow.of(options.run_date, options.start, options.end))


def _campaigns(options: argparse.Namespace) -> None:
    """Rebuild the table of multi-touch credit per campaign."""
    date_range = Days(options.start, options.end)
    rebuild_campaign_credit(
        _load_shop(options), options.output, date_range, _labels(options)
    )


def _stream(options: argparse.Namespace) -> None:
    """Bring a live table up to date with the files that have arrived."""
    shop = _load_shop(options)
    feed = FEEDS[options.table]
    stream_df = read_file_stream(
        shop.spark, feed.source, options.arrivals, options.files_per_batch
    )
    table = feed.connect(
        shop, stream_df, f"{options.output}/{options.table}", options.compact_every
    )
    if options.follow:
        table.follow(options.follow).awaitTermination()
    else:
        table.catch_up()


def _query(options: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_keyword_params(options.query)
    }
    result = options.query(get_session(), options.data, **kwargs)
    if options.save:
        rebuild_table(result, f"{options.save}/{options.query.__name__}")
    else:
        result.show(truncate=40)


def _load_shop(options: argparse.Namespace) -> Shop:
    if options.data:
        return Shop.from_folder(get_session(), options.data)
    default_names = {table: f"{options.catalog}.{table}" for table in SCHEMAS}
    return Shop.from_tables(get_session(), default_names | dict(options.renamed))


def _labels(options: argparse.Namespace) -> Labels:
    return Labels(options.missing_label, options.direct_label)


def _get_keyword_params(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(query).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="subsight", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_job_parser(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--data", help="folder that holds <table>.parquet")
        source.add_argument("--catalog", help="namespace that holds the input tables")
        command.add_argument(
            "--renamed",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "NAME"),
            help="with --catalog: the full name of a table that is called otherwise there",
        )
        command.add_argument("--output", required=True, help="folder to publish under")
        return command

    marts = add_job_parser("marts", _marts)
    marts.add_argument("--since", type=date.fromisoformat, default=FLAGS_START_DATE)
    marts.add_argument("--run-id", help="repeat the id of a stopped run to resume it")
    marts.add_argument("--through", choices=MART_TABLES, default=MART_TABLES[-1])

    portfolio = add_job_parser("portfolio", _portfolio)

    retention = add_job_parser("retention", _retention)
    retention.add_argument("--as-of", type=date.fromisoformat, required=True)
    retention.add_argument(
        "--validated-from", type=date.fromisoformat, default=VALIDATED_FROM
    )

    attribute = add_job_parser("attribute", _attribute)
    attribute.add_argument("--run-date", type=date.fromisoformat, required=True)
    attribute.add_argument(
        "--start", type=date.fromisoformat, help="default: 35 days back"
    )
    attribute.add_argument(
        "--end", type=date.fromisoformat, help="default: the run date"
    )
    attribute.add_argument("--environment", choices=ENVIRONMENTS, default="dev")

    campaigns = add_job_parser("campaigns", _campaigns)
    campaigns.add_argument(
        "--start", type=date.fromisoformat, help="default: the first day"
    )
    campaigns.add_argument(
        "--end", type=date.fromisoformat, help="default: the last day"
    )

    for command in (marts, portfolio, attribute, campaigns):
        command.add_argument(
            "--direct-label", default=DIRECT, help="source of unreferred visits"
        )
    for command in (attribute, campaigns):
        command.add_argument(
            "--missing-label", default=MISSING, help="source of untracked visits"
        )

    stream = add_job_parser("stream", _stream)
    stream.add_argument("table", choices=FEEDS)
    stream.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files land"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--compact-every", type=int, default=COMPACTION_INTERVAL, metavar="BATCHES"
    )
    stream.add_argument(
        "--follow", metavar="INTERVAL", help='keep running, e.g. "1 minute"'
    )

    query = subparsers.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    _add_query_subcommands(query)
    return parser


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per query, with an option for each keyword-only parameter."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        command = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        command.set_defaults(run=_query, query=query)
        command.add_argument(
            "--data", required=True, help="folder that holds <table>.parquet"
        )
        command.add_argument(
            "--save", help="write the result under this folder; default: show it"
        )
        for param in _get_keyword_params(query):
            param_type, *_ = get_args(param.annotation) or [param.annotation]
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_OPTION_TYPES[param_type],
                nargs="*" if get_origin(param.annotation) is Sequence else None,
                default=param.default,
                help="default: %(default)s",
            )
