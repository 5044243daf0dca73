"""Command-line interface to load games, write reports, maintain the store, and run jobs by name."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from lateclock.catalog import JOBS
from lateclock.operators.loading import DEFAULT_LOAD, FeedGames, LoadOptions, load_games
from lateclock.plans.files.repair import repair_tree
from lateclock.plans.files.rewriting import compact_store, compact_tree
from lateclock.plans.ingest.documents import DocumentGames, load_documents
from lateclock.plans.ingest.download import fetch_games, select_games_to_fetch
from lateclock.plans.reports.publishing import (
    write_plays_report,
    write_store_report,
    write_tree_report,
)
from lateclock.session import use_small_reader_batches
from lateclock.settings import DEFAULT_RULES, DEFAULT_SEASONS, ClockRules, SeasonRange
from lateclock.sources import paths
from lateclock.sources.fetching import Service
from lateclock.sources.inputs import (
    FEED_RESPONSES,
    GAME_LISTING,
    LANDED_PLAYS,
    PLAY_FEED,
)
from lateclock.sources.play_store import PlayStore, open_store
from lateclock.sources.responses import FETCHED_PLAYS_SCHEMA
from lateclock.streaming.runner import CATCH_UP_TRIGGER, Pace
from lateclock.workspace import scratch_space


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Download documents for the listed playoff games, with rate limiting and retries."""
    service_config = Service(args.url, args.connections, args.pause)
    store = open_store(spark, args.store) if args.store else None
    listing = GAME_LISTING.read_path(spark, args.listing)
    games = select_games_to_fetch(listing, store, _parse_seasons(args), args.max_games)
    print(
        f"games fetched: {fetch_games(games, service_config, FEED_RESPONSES.path(args.data))}"
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the listed playoff games from the feed or fetched documents."""
    listing = GAME_LISTING.read_path(spark, args.listing)
    options = _parse_load_options(args)
    if args.feed:
        store = open_store(spark, args.store, args.folder_per_game)
        feed = FeedGames(PLAY_FEED.read_path(spark, args.feed))
        n_written = load_games(store, feed, listing, options)
    else:
        store = open_store(
            spark, args.store, args.folder_per_game, FETCHED_PLAYS_SCHEMA
        )
        with use_small_reader_batches(spark):
            documents = DocumentGames(FEED_RESPONSES.read_path(spark, args.responses))
            n_written = load_documents(store, documents, listing, options)
    print(f"games written: {n_written}")


def report(spark: SparkSession, args: Namespace) -> None:
    """Compare window shots with patient shots and write the Markdown report."""
    settings = (
        args.output,
        _parse_clock_rules(args),
        _parse_seasons(args),
        args.lower_median,
    )
    if args.tree:
        write_tree_report(spark, args.tree, *settings)
    elif args.plays:
        write_plays_report(LANDED_PLAYS.read_path(spark, args.plays), *settings)
    else:
        write_store_report(_open_existing_store(spark, args.store), *settings)
    print(paths.read_text(spark, args.output))
    print(f"report written to {args.output}")


def run(spark: SparkSession, args: Namespace) -> None:
    """Load games, then report on the entire store if the load succeeds."""
    load(spark, args)
    report(spark, args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a directory tree of game files or a fragmented store into a new store."""
    target = open_store(spark, args.output)
    if args.tree:
        compact_tree(args.tree, target)
    else:
        compact_store(_open_existing_store(spark, args.store), target)
    print(f"plays in {args.output}: {target.read().count()}")


def repair(spark: SparkSession, args: Namespace) -> None:
    """Reload a file tree's corrupt and incomplete games from the feed into a new directory."""
    games = repair_tree(
        args.tree, PLAY_FEED.read_path(spark, args.feed), args.output, args.whole
    )
    for status, n_games in games.groupBy("status").count().orderBy("status").collect():
        print(f"games {status}: {n_games}")


def narrow(spark: SparkSession, args: Namespace) -> None:
    """Remove seasons outside the given range from a store."""
    store = _open_existing_store(spark, args.store)
    store.narrow_to(_parse_seasons(args))
    print(f"plays in {args.store}: {store.read().count()}")


def job(spark: SparkSession, args: Namespace) -> None:
    """Run one job on a directory of input tables and show or save its result."""
    job_func = JOBS[args.name]
    result = job_func(spark, args.data, **_build_job_kwargs(job_func, args))
    if args.result:
        result.write.parquet(args.result)
        print(f"result written to {args.result}")
    else:
        result.show(truncate=False)


def _build_job_kwargs(job_func: Callable, args: Namespace) -> dict[str, object]:
    """Build job kwargs from non-default options. Raise ValueError for unsupported options."""
    params = inspect.signature(job_func).parameters
    kwargs = {
        "output": args.output,
        "rules": _parse_clock_rules(args),
        "pace": _parse_stream_options(args),
    }
    if "seasons" in params:
        kwargs["seasons"] = args.seasons and _parse_seasons(args)
        kwargs["options"] = _parse_load_options(args, DEFAULT_SEASONS)
    else:
        kwargs["options"] = _parse_load_options(args)
    defaults = (None, DEFAULT_RULES, DEFAULT_LOAD, CATCH_UP_TRIGGER)
    kwargs = {name: value for name, value in kwargs.items() if value not in defaults}
    if unsupported := kwargs.keys() - params.keys():
        raise ValueError(
            f"{job_func.__name__} takes no {', '.join(sorted(unsupported))}"
        )
    return kwargs


def _open_existing_store(spark: SparkSession, root: str) -> PlayStore:
    store = open_store(spark, root)
    if not store.log.numbers():
        raise FileNotFoundError(f"no games have been loaded into {root}")
    return store


def _parse_seasons(args: Namespace) -> SeasonRange:
    return SeasonRange(*args.seasons) if args.seasons else DEFAULT_SEASONS


def _parse_load_options(
    args: Namespace, seasons: SeasonRange | None = None
) -> LoadOptions:
    return LoadOptions(
        seasons or _parse_seasons(args),
        args.max_games,
        args.force,
        args.audit,
        args.seasons_per_commit,
    )


def _parse_clock_rules(args: Namespace) -> ClockRules:
    return ClockRules(
        *args.window, args.min_late, args.heave_ft, not args.with_overtime
    )


def _parse_stream_options(args: Namespace) -> Pace:
    return Pace(args.files_per_batch, args.follow)


def _add_season_options(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--seasons",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        required=required,
        help="the years in which the first and the last season end",
    )


def _add_fetch_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--listing",
        required=True,
        help="the schedule: Parquet, or a .json or .csv path",
    )
    add(
        "--url",
        required=True,
        help="address of a game's document, with {game_id} in it",
    )
    add(
        "--data",
        required=True,
        help="folder of the input tables; feed_responses is added to",
    )
    add("--store", help="a play store whose games need no fetching")
    add(
        "--max-games",
        type=int,
        metavar="N",
        help="ask for at most N games, newest season first",
    )
    add("--connections", type=int, default=Service.connections, metavar="N")
    add(
        "--pause",
        type=float,
        default=Service.pause_seconds,
        help="seconds before each request",
    )


def _add_load_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("load options").add_argument
    add(
        "--max-games",
        type=int,
        metavar="N",
        help="write at most N games, newest season first",
    )
    add("--force", action="store_true", help="reload games that are already stored")
    add(
        "--audit",
        action="store_true",
        help="keep a JSON record of each game's raw rows",
    )
    add(
        "--seasons-per-commit",
        type=int,
        metavar="N",
        help="commit after every N seasons",
    )


def _add_load_path_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed", help="raw plays: Parquet, or a .json or .csv path"
    )
    source_group.add_argument(
        "--responses", help="fetched documents, as `fetch` logs them"
    )
    add = parser.add_argument
    add(
        "--listing",
        required=True,
        help="the schedule: Parquet, or a .json or .csv path",
    )
    add("--store", required=True, help="folder of the play store; made if it is new")
    add(
        "--folder-per-game",
        action="store_true",
        help="partition a new store by game too",
    )


def _add_rule_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("clock rules").add_argument
    add(
        "--window",
        type=int,
        nargs=2,
        metavar=("LOW", "HIGH"),
        help="seconds left; %(default)s",
    )
    add(
        "--min-late",
        type=int,
        help="seconds left below which heaves occur; %(default)s",
    )
    add(
        "--heave-ft",
        type=float,
        help="feet beyond which such a shot is one; %(default)s",
    )
    add("--with-overtime", action="store_true", help="count overtime periods too")
    parser.set_defaults(
        window=(DEFAULT_RULES.window_low, DEFAULT_RULES.window_high),
        min_late=DEFAULT_RULES.min_late,
        heave_ft=DEFAULT_RULES.heave_ft,
    )


def _add_report_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="path of the markdown report")
    parser.add_argument(
        "--lower-median", action="store_true", help="don't average the middle two"
    )
    _add_rule_options(parser)


def _add_job_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "name",
        choices=JOBS,
        metavar="NAME",
        help="one of those that `lateclock jobs` lists",
    )
    add("--data", required=True, help="folder of the input tables")
    add(
        "--output",
        help="folder for the job's store, state or report; else these are discarded",
    )
    add(
        "--result",
        help="new folder for the whole result as Parquet; else a few rows are shown",
    )
    add = parser.add_argument_group("pace of live jobs").add_argument
    add(
        "--files-per-batch",
        type=int,
        default=CATCH_UP_TRIGGER.files_per_batch,
        metavar="N",
    )
    add(
        "--follow",
        metavar="INTERVAL",
        help="keep polling for new files, such as '1 minute'",
    )


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lateclock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(action: Callable) -> ArgumentParser:
        summary = _get_docstring_summary(action)
        subparser = subparsers.add_parser(
            action.__name__, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    subparser = add_command(fetch)
    _add_fetch_options(subparser)
    _add_season_options(subparser)

    subparser = add_command(load)
    _add_load_path_options(subparser)
    _add_season_options(subparser)
    _add_load_options(subparser)

    subparser = add_command(report)
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="a play store")
    source_group.add_argument("--tree", help="a folder tree of per-game Parquet files")
    source_group.add_argument("--plays", help="one table of normalized plays")
    _add_season_options(subparser)
    _add_report_options(subparser)

    subparser = add_command(run)
    subparser.set_defaults(tree=None, plays=None)
    _add_load_path_options(subparser)
    _add_season_options(subparser)
    _add_load_options(subparser)
    _add_report_options(subparser)

    subparser = add_command(compact)
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="a play store")
    source_group.add_argument("--tree", help="a folder tree of per-game Parquet files")
    subparser.add_argument("--output", required=True, help="folder of the new store")

    subparser = add_command(repair)
    subparser.add_argument(
        "--tree", required=True, help="a folder tree of per-game Parquet files"
    )
    subparser.add_argument(
        "--feed", required=True, help="raw plays to reload games from"
    )
    subparser.add_argument(
        "--output", required=True, help="folder in which to make the new tree"
    )
    subparser.add_argument(
        "--whole", action="store_true", help="copy the sound files there too"
    )

    subparser = add_command(narrow)
    subparser.add_argument("--store", required=True, help="a play store")
    _add_season_options(subparser, required=True)

    subparser = add_command(job)
    _add_job_options(subparser)
    _add_season_options(subparser)
    _add_load_options(subparser)
    _add_rule_options(subparser)

    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(action=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The master, memory and shared directory come from the Spark config."""
    args = build_parser().parse_args(argv)
    if args.action is None:
        for name, job_func in JOBS.items():
            print(f"{name:30}{_get_docstring_summary(job_func)}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lateclock").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("lateclock").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    try:
        with scratch_space(spark):
            args.action(spark, args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        sys.exit(f"lateclock: {error}")
