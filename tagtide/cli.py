"""Command-line interface for load jobs, hashtag lookups and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from tagtide.jobs import loads, maintenance, serving, staging
from tagtide.plans.catalog import all_queries
from tagtide.session import build_session
from tagtide.settings import Settings
from tagtide.sources.shards import read_posts, stream_posts
from tagtide.storage.export import FileStore
from tagtide.streaming.tiers import LiveHistory
from tagtide.workspace import working_space

_LOAD_COMMANDS = {
    "load-history": loads.load_history,
    "load-week": loads.load_week,
    "load-day": loads.load_day,
    "load-archives": loads.load_archives,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28} {_get_docstring_summary(query)}")
    else:
        spark = build_session(f"tagtide {arguments.command}")
        with working_space(spark, arguments.command):
            arguments.run(spark, arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagtide", description="Hashtag trend analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, needs_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="the end of the horizons, a full hour",
        )
        if needs_config:
            subparser.add_argument(
                "--config", required=True, help="the JSON file with the settings"
            )
            subparser.add_argument(
                "--load-id",
                help="the name of this load, instead of the one in the file",
            )
        return subparser

    add_command("stage", _run_stage, _get_docstring_summary(staging.stage_downloads))
    for name, job in _LOAD_COMMANDS.items():
        sink_group = add_command(
            name, _run_load, _get_docstring_summary(job)
        ).add_mutually_exclusive_group()
        sink_group.add_argument(
            "--publish",
            metavar="MODULE:FACTORY",
            help="send what it touches through this client",
        )
        sink_group.add_argument(
            "--publish-to",
            metavar="FOLDER",
            help="send it to a folder instead, as a dry run",
        )
    answer = add_command(
        "answer", _run_answer, "Answer the table of searches from the tiers."
    )
    answer.add_argument(
        "--output", required=True, help="a new folder for the answers as Parquet"
    )
    compact = add_command(
        "compact", _run_compact, "Fold the history's loads into one set of large files."
    )
    compact.add_argument(
        "--before",
        required=True,
        metavar="LOAD_ID",
        help="fold the loads whose ids sort before this",
    )
    add_command(
        "withdraw", _run_withdraw, "Take one load out of the history tier."
    ).add_argument("load")
    add_command(
        "rebuild-week",
        _run_rebuild_week,
        "Set the week tier to --as-of and fill it again from the history.",
    )
    add_command(
        "obsolete",
        _run_list_obsolete,
        "Print the tiers' folders that are no longer in use.",
    )
    backfill = add_command(
        "backfill",
        _run_backfill,
        "Rebuild a range of days in the history tier from the shards.",
    )
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    follow = add_command(
        "follow", _run_follow, "Add shards to the history tier as they land."
    )
    follow.add_argument(
        "--state", required=True, help="the shared folder for the stream's checkpoint"
    )
    follow.add_argument(
        "--name",
        default="stream",
        help="the stream's name in the tier; one for each state folder",
    )
    follow.add_argument(
        "--every",
        help="such as '15 minutes'; without it the job stops when it has caught up",
    )
    follow.add_argument(
        "--remember-days",
        type=_parse_days,
        help="how long redeliveries are recognised; by default for ever",
    )
    trend = add_command(
        "trend",
        _run_trend,
        "Print a hashtag's day, week and all-history trend as JSON lines.",
    )
    trend.add_argument("keyword")
    query = add_command(
        "query",
        _run_query,
        "Run a ready-made query over a data set.",
        needs_config=False,
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'list'"
    )
    query.add_argument("--data", required=True, help="the folder of the data set")
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it some rows are shown",
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _load_settings(spark: SparkSession, arguments: argparse.Namespace) -> Settings:
    overrides = {
        name: getattr(arguments, name)
        for name in ("as_of", "load_id")
        if getattr(arguments, name)
    }
    return replace(Settings.load(spark, arguments.config), **overrides)


def _run_stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    staging.stage_downloads(spark, _load_settings(spark, arguments))


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    client_factory = arguments.publish and pkgutil.resolve_name(arguments.publish)
    if arguments.publish_to:
        client_factory = FileStore(spark, arguments.publish_to).connector()
    report = _LOAD_COMMANDS[arguments.command](
        spark, _load_settings(spark, arguments), client_factory
    )
    if report.refused:
        raise SystemExit(
            f"load {report.load_id} is refused: the time format fits none of its {report.posts} posts"
        )


def _run_answer(spark: SparkSession, arguments: argparse.Namespace) -> None:
    serving.answer_searches(spark, _load_settings(spark, arguments)).write.parquet(
        arguments.output
    )


def _run_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    history = _load_settings(spark, arguments).tiers(spark).history
    history.compact(
        [load_id for load_id in history.table.loads() if load_id < arguments.before]
    )


def _run_withdraw(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _load_settings(spark, arguments).tiers(spark).history.correct(arguments.load, None)


def _run_rebuild_week(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = _load_settings(spark, arguments)
    maintenance.rebuild_week(settings.tiers(spark), settings.as_of)


def _run_list_obsolete(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for path in _load_settings(spark, arguments).tiers(spark).obsolete():
        print(path)


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = _load_settings(spark, arguments)
    date_range = (arguments.first_day, arguments.last_day)
    history = settings.tiers(spark).history
    posts = read_posts(spark, settings.location("shards"))
    maintenance.backfill_history(
        history, posts, *date_range, settings.language, settings.time_format
    )


def _run_follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = _load_settings(spark, arguments)
    history = settings.tiers(spark).history
    job = LiveHistory(
        spark,
        arguments.state,
        history,
        arguments.name,
        settings.language,
        settings.time_format,
    )
    job.forgetting_after(arguments.remember_days)
    posts = stream_posts(
        spark, settings.location("shards"), language=job.language, tagged=True
    )
    for query in job.start(posts, arguments.every):
        query.awaitTermination()


def _run_trend(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = _load_settings(spark, arguments)
    trends = serving.get_keyword_trend(
        settings.tiers(spark), arguments.keyword, settings.as_of
    )
    for (line,) in sorted(
        trends.selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        ).collect()
    ):
        print(line)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.name]
    options = {"as_of": arguments.as_of} if arguments.as_of else {}
    if options and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{arguments.name} does not depend on --as-of")
    result = query(spark, arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _parse_days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
