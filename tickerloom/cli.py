"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.learning.folds import FOLDS, REPEATS
from tickerloom.operators.calls import Pace
from tickerloom.plans.quality import quality_suite
from tickerloom.sentiment.augment import RATIOS
from tickerloom.sentiment.labelling import (
    SAMPLE_SIZE,
    label_with_model,
    sample_for_labelling,
)
from tickerloom.sentiment.scoring import run_scoring
from tickerloom.sentiment.training import train
from tickerloom.session import build_session
from tickerloom.sources.feeds import FEEDS
from tickerloom.sources.folders import list_names
from tickerloom.sources.journal import last_run_time, pull_with_journal, read_journal
from tickerloom.sources.labels_csv import read_labels
from tickerloom.sources.provider import PULL_PACE, live_provider
from tickerloom.sources.replies import MAX_BARS
from tickerloom.sources.schemas import REPLIES_TABLE, SCHEMAS, SCORES_TABLE
from tickerloom.sources.score_table import (
    import_scores,
    read_scores,
    replace_scores,
    score_table_in,
)
from tickerloom.sources.tables import MissingColumnError, load_table, read_raw_table
from tickerloom.sources.versions import (
    MissingTableError,
    get_snapshot_folders,
    publish_table,
    list_superseded_versions,
)
from tickerloom.warehouse.audit import read_feed_as_of, rebuild_history
from tickerloom.warehouse.backfill import backfill_gaps
from tickerloom.warehouse.chat import TEMPERATURE, answer_questions
from tickerloom.warehouse.ingest import import_history, ingest_replies
from tickerloom.warehouse.marts import NEWS_MART, WIDE_MART, rebuild_marts
from tickerloom.warehouse.pages import serve_pages
from tickerloom.warehouse.recovery import daily_calls, resume_pull
from tickerloom.warehouse.refresh import refresh_warehouse
from tickerloom.warehouse.release import MAX_FAILURE_RATE, release_marts
from tickerloom.warehouse.rescoring import retrain_and_rescore

logger = logging.getLogger(__name__)

Options = argparse.Namespace


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[REPLIES_TABLE]).parquet(path)


def _resolve_function(name: str, package: str = "") -> Callable:
    try:
        return pkgutil.resolve_name(package + name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot find {name}: {error}") from None


def _build_rate_limit(options: Options) -> Pace:
    return Pace(options.pause, options.callers)


def _import(spark: SparkSession, options: Options) -> None:
    """Import exported historical feed data and scores into a warehouse."""
    import_history(spark, options.source, options.warehouse)
    import_scores(
        read_raw_table(spark, options.source, SCORES_TABLE),
        score_table_in(options.warehouse),
    )


def _fetch(spark: SparkSession, options: Options) -> None:
    """Fetch all feeds for the warehouse's symbols into a response journal, skipping calls recorded for this run."""
    provider = live_provider(
        options.client, options.run_time, _build_rate_limit(options)
    )
    pull_with_journal(
        daily_calls(spark, options.warehouse),
        provider,
        options.replies,
        options.run_time,
    )


def _resume(spark: SparkSession, options: Options) -> None:
    """Resume the last run in a response journal and upsert its responses into the raw tables."""
    run_time = options.run_time or last_run_time(read_journal(spark, options.replies))
    if run_time is None:
        raise MissingTableError(f"There is no run to finish in {options.replies}.")
    provider = live_provider(options.client, run_time, _build_rate_limit(options))
    calls_df = resume_pull(
        spark, options.replies, options.warehouse, provider, run_time
    )
    calls_df.groupBy("action", "outcome").count().orderBy("action", "outcome").show()


def _ingest(spark: SparkSession, options: Options) -> None:
    """Upsert provider responses into the raw tables."""
    ingest_replies(_read_responses(spark, options.replies), options.warehouse)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Fetch and upsert the bars missing from the stored price history."""
    provider = live_provider(
        options.client, options.run_time, _build_rate_limit(options), options.journal
    )
    gaps_df = backfill_gaps(
        spark, options.warehouse, provider, options.run_time, options.bars
    )
    logger.info(
        "Filled %d of %d holes.", gaps_df.filter("filled").count(), gaps_df.count()
    )


def _history(spark: SparkSession, options: Options) -> None:
    """Rebuild the version history of every key from a full export of the raw feeds."""
    rebuild_history(spark, options.source, options.target)


def _rewind(spark: SparkSession, options: Options) -> None:
    """Write a point-in-time snapshot of a feed's table, using the output of the history command."""
    publish_table(
        read_feed_as_of(spark, options.history, options.feed, options.at),
        options.output,
    )


def _marts(spark: SparkSession, options: Options) -> None:
    """Rebuild the four marts from the raw tables."""
    rebuild_marts(spark, options.source, options.target)


def _release(spark: SparkSession, options: Options) -> int:
    """Rebuild the marts and publish them only if they pass the column rules. Exit with status 1 otherwise."""
    results_df = release_marts(
        spark, options.source, options.target, allowed_share=options.allowed_share
    )
    results_df.show(100, truncate=False)
    return 0 if results_df.first().published else 1


def _serve(spark: SparkSession, options: Options) -> None:
    """Serve dashboard page requests from the marts and write the page summaries to a table."""
    requests_df = spark.read.parquet(options.requests) if options.requests else None
    publish_table(
        serve_pages(spark, options.marts, requests_df).summaries(), options.output
    )


def _chat(spark: SparkSession, options: Options) -> None:
    """Answer questions about tickers with an LLM and store the answers alongside the marts."""
    llm_kwargs = {
        "temperature": options.temperature,
        "pace": _build_rate_limit(options),
        "journal": options.journal,
    }
    answers_df = answer_questions(
        spark,
        options.marts,
        spark.read.parquet(options.questions),
        options.client,
        **llm_kwargs,
    )
    logger.info(
        "Answered %d of %d questions.",
        answers_df.filter("NOT failed").count(),
        answers_df.count(),
    )


def _label(spark: SparkSession, options: Options) -> None:
    """Label a sample of the wide table with an LLM and write the training CSV."""
    wide_df = load_table(spark, options.warehouse, WIDE_MART)
    sample_df = (
        sample_for_labelling(wide_df, options.sample).drop("position")
        if options.sample
        else wide_df
    )
    label_with_model(
        sample_df,
        options.client,
        options.csv,
        _build_rate_limit(options),
        journal=options.journal,
    )


def _train(spark: SparkSession, options: Options) -> None:
    """Tune hyperparameters by cross-validation on a label CSV and save the best model."""
    train(
        spark, options.csv, options.model, repeats=options.repeats, folds=options.folds
    )


def _score(spark: SparkSession, options: Options) -> None:
    """Score the unscored articles in the news fact table."""
    news_df = load_table(spark, options.warehouse, NEWS_MART)
    new_scores_df = run_scoring(
        news_df, options.model, score_table_in(options.warehouse), options.run_time
    )
    logger.info("Scored %d new articles.", new_scores_df.count())


def _rescore(spark: SparkSession, options: Options) -> None:
    """Train a new model on a label CSV, rescore all articles and republish the wide table."""
    changes_df = retrain_and_rescore(
        read_labels(spark, options.csv),
        RATIOS,
        options.model,
        options.warehouse,
        options.run_time,
    )
    logger.info(
        "The new model changed %d labels.", changes_df.filter("changed").count()
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Run the daily pipeline: ingestion, fact tables, scoring and the wide table."""
    refresh_warehouse(
        _read_responses(spark, options.replies),
        options.warehouse,
        options.model,
        options.run_time,
    )


def _check(spark: SparkSession, options: Options) -> int:
    """Run all data quality checks and store the results. Exit with status 1 if any check fails."""
    results_df = quality_suite(spark, options.source, options.target, options.run_time)
    results_df.show(100, truncate=False)
    return 0 if results_df.filter("NOT passed").isEmpty() else 1


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query, such as dashboard.ticker_kpis, and show or store its result."""
    result_df = options.query(spark, options.source)
    if options.output:
        publish_table(result_df, options.output)
    else:
        result_df.show()


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact each multi-layer table in a warehouse into a single layer to speed up reads."""
    for feed in FEEDS.values():
        feed.stored_in(options.warehouse).compact(spark)
    for table in list_names(spark, options.warehouse):
        path = f"{options.warehouse}/{table}"
        if len(get_snapshot_folders(spark, path)) < 2:
            continue
        if table == SCORES_TABLE:
            replace_scores(read_scores(spark, path), path)
        else:
            publish_table(load_table(spark, options.warehouse, table), path)


def _superseded(spark: SparkSession, options: Options) -> None:
    """List the superseded table versions in a warehouse that a retention policy may expire."""
    for table in list_names(spark, options.warehouse):
        for folder in list_superseded_versions(spark, f"{options.warehouse}/{table}"):
            print(folder)


def _build_api_call_parser(default_rate_limit: Pace) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--client",
        type=_resolve_function,
        required=True,
        help="a function, as module:name",
    )
    parser.add_argument(
        "--pause",
        type=float,
        default=default_rate_limit.pause_seconds,
        help="seconds between the job's calls",
    )
    parser.add_argument(
        "--callers", type=int, help="tasks that take turns, so that slow calls overlap"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    run_time_args = argparse.ArgumentParser(add_help=False)
    run_time_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    provider_args = _build_api_call_parser(PULL_PACE)
    llm_args = _build_api_call_parser(Pace())
    journal_args = argparse.ArgumentParser(add_help=False)
    journal_args.add_argument(
        "--journal",
        help="a folder for this client's answers, from which a stopped run resumes",
    )

    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        positionals: str,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for positional in positionals.split():
            subparser.add_argument(positional)
        return subparser

    add_command("import", _import, "source warehouse")
    add_command("fetch", _fetch, "warehouse replies", run_time_args, provider_args)
    resume_parser = add_command("resume", _resume, "warehouse replies", provider_args)
    resume_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: that of the last run"
    )
    add_command("ingest", _ingest, "replies warehouse")
    backfill_parser = add_command(
        "backfill", _backfill, "warehouse", run_time_args, provider_args, journal_args
    )
    backfill_parser.add_argument(
        "--bars", type=int, default=MAX_BARS, help="bars to ask for in one call"
    )
    add_command("history", _history, "source target")
    rewind_parser = add_command("rewind", _rewind, "history output")
    rewind_parser.add_argument("--feed", choices=FEEDS, required=True)
    rewind_parser.add_argument("--at", type=datetime.fromisoformat, required=True)
    add_command("marts", _marts, "source target")
    release_parser = add_command("release", _release, "source target")
    release_parser.add_argument(
        "--allowed-share",
        type=float,
        default=MAX_FAILURE_RATE,
        help="of rows that may fail a rule",
    )
    serve_parser = add_command("serve", _serve, "marts output")
    serve_parser.add_argument(
        "--requests",
        help="Parquet with ticker, start_date and end_date; default: all tickers",
    )
    chat_parser = add_command("chat", _chat, "marts questions", llm_args, journal_args)
    chat_parser.add_argument("--temperature", type=float, default=TEMPERATURE)
    label_parser = add_command("label", _label, "warehouse csv", llm_args, journal_args)
    label_parser.add_argument(
        "--sample", type=int, default=SAMPLE_SIZE, help="articles to label; 0 for all"
    )
    train_parser = add_command("train", _train, "csv model")
    train_parser.add_argument("--repeats", type=int, default=REPEATS)
    train_parser.add_argument("--folds", type=int, default=FOLDS)
    add_command("score", _score, "warehouse model", run_time_args)
    add_command("rescore", _rescore, "csv model warehouse", run_time_args)
    add_command("refresh", _refresh, "replies warehouse model", run_time_args)
    add_command("check", _check, "source target", run_time_args)
    query_parser = add_command("query", _query, "")
    query_parser.add_argument(
        "query", type=partial(_resolve_function, package="tickerloom.plans.")
    )
    query_parser.add_argument("source")
    query_parser.add_argument("--output", help="a table to replace with the result")
    add_command("compact", _compact, "warehouse")
    add_command("superseded", _superseded, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except (MissingTableError, MissingColumnError) as error:
        logger.error("%s", error)
        return 2
